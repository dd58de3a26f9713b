"""Landing, layer runs, merges, history and incremental jobs against their reference SQL."""

from __future__ import annotations

import pytest

from feedmart.operators import merges_sql
from feedmart.plans import incremental, layers, layers_sql, merging

from conftest import assert_same_rows, data_dir

CASES = [
    (layers.land_sale_feed, layers_sql.LAND_SALE_FEED_SQL),
    (layers.land_stock_feed, layers_sql.LAND_STOCK_FEED_SQL),
    (layers.land_shopper_feed, layers_sql.LAND_SHOPPER_FEED_SQL),
    (layers.bronze_layer_run, layers_sql.BRONZE_LAYER_RUN_SQL),
    (layers.silver_layer_run, layers_sql.SILVER_LAYER_RUN_SQL),
    (layers.gold_layer_run, layers_sql.GOLD_LAYER_RUN_SQL),
    (layers.refresh_all, layers_sql.REFRESH_ALL_SQL),
    (merging.latest_sale_versions, merges_sql.LATEST_SALE_VERSIONS_SQL),
    (merging.upsert_customers, merges_sql.UPSERT_CUSTOMERS_SQL),
    (merging.upsert_inventory, merges_sql.UPSERT_INVENTORY_SQL),
    (merging.customer_history, merges_sql.CUSTOMER_HISTORY_SQL),
    (merging.stock_history, merges_sql.STOCK_HISTORY_SQL),
    (incremental.incremental_daily_revenue, merges_sql.INCREMENTAL_DAILY_REVENUE_SQL),
    (incremental.incremental_landing, merges_sql.INCREMENTAL_LANDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql, request):
    con = request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")
    assert_same_rows(job(spark, data_dir(folder)), con, sql)
