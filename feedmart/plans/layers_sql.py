"""Reference SQL (DuckDB dialect) for the landing tables and the layer-run summaries."""

from __future__ import annotations

from feedmart.operators.cleaning_sql import LOAD_TIME_SQL
from feedmart.operators.reports_sql import with_gold
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK


def _land_sql(feed) -> str:
    cols = ", ".join(f'"{c}"' for c in feed.columns)
    return f"SELECT {cols}, received_at, {LOAD_TIME_SQL} AS _ingested_at, source_file AS _source_file FROM {feed.name}"


LAND_SALE_FEED_SQL = _land_sql(SALES)
LAND_STOCK_FEED_SQL = _land_sql(STOCK)
LAND_SHOPPER_FEED_SQL = _land_sql(SHOPPERS)

BRONZE_LAYER_RUN_SQL = """
SELECT 'raw_sales' AS table_name, count(*) AS rows FROM sale_feed
UNION ALL SELECT 'raw_inventory', count(*) FROM stock_feed
UNION ALL SELECT 'raw_customers', count(*) FROM shopper_feed"""

_SILVER_COUNTS = """
SELECT 'sales' AS table_name, count(*) AS rows, count(*) FILTER (WHERE is_valid_record) AS valid_rows FROM silver_sales
UNION ALL SELECT 'inventory', count(*), CAST(NULL AS BIGINT) FROM silver_inventory
UNION ALL SELECT 'customers', count(*), CAST(NULL AS BIGINT) FROM silver_customers"""

SILVER_LAYER_RUN_SQL = with_gold(_SILVER_COUNTS)

_GOLD_COUNTS = """
SELECT 'daily_revenue' AS table_name, count(*) AS rows FROM daily
UNION ALL SELECT 'product_performance', count(*) FROM product_perf
UNION ALL SELECT 'inventory_health', count(*) FROM health
UNION ALL SELECT 'customer_summary', count(*) FROM cust_summary
UNION ALL SELECT 'executive_kpis', count(*) FROM kpis"""

GOLD_LAYER_RUN_SQL = with_gold(_GOLD_COUNTS)

REFRESH_ALL_SQL = with_gold(
    f"""SELECT 'bronze' AS layer, table_name, rows FROM ({BRONZE_LAYER_RUN_SQL})
UNION ALL SELECT 'silver', table_name, rows FROM ({_SILVER_COUNTS})
UNION ALL SELECT 'gold', table_name, rows FROM ({_GOLD_COUNTS})"""
)
