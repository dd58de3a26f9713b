"""Reading vendor CSV files: declared text schema, positional mapping, malformed lines kept."""

from __future__ import annotations

import os
import tempfile

from feedmart.sources.feeds import STOCK
from feedmart.sources.text_feed import read_feed_files

# Made-up stock file with a spaced header, a quoted comma, a short line and a long line.
LINES = [
    "Product ID,product_name,Category,stock_qty,reorder_level,unit_cost,last_updated,supplier",
    "GD-1,Garden hose,Outdoor,31,6,7.40,2025-05-02,Fern",
    'GD-2,"Rake, steel",outdoor,004,9,11.15,05/02/2025,',
    "GD-3,Seed tray,Outdoor",
    "GD-4,Watering can,OUTDOOR,17,3,5.05,2025-05-02,Fern,unasked",
]


def test_csv_rows_land_as_text_with_corrupt_lines_kept(spark):
    folder = tempfile.mkdtemp(prefix="feedmart-csv-")
    with open(os.path.join(folder, "inventory_20250502.csv"), "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    rows = {r["Product_ID"]: r for r in read_feed_files(spark, folder, STOCK).collect()}
    assert set(rows) == {"GD-1", "GD-2", "GD-3", "GD-4"}
    assert rows["GD-2"]["product_name"] == "Rake, steel"
    assert rows["GD-2"]["stock_qty"] == "004"
    assert rows["GD-2"]["supplier"] is None
    assert rows["GD-1"]["_corrupt_record"] is None
    assert rows["GD-3"]["_corrupt_record"] == LINES[3]
    assert rows["GD-4"]["_corrupt_record"] == LINES[4]
    assert rows["GD-1"]["_source_file"] == "inventory_20250502.csv"
    assert rows["GD-1"]["received_at"] is not None
