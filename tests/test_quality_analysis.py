"""Quality, analysis and reconciliation jobs agree with their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from feedmart.operators import analysis_sql, quality, quality_sql
from feedmart.plans import jobs, layers
from feedmart.sources.feeds import SALES, SHOPPERS, STOCK

from conftest import assert_same_rows, data_dir

CASES = [
    (jobs.profile_feeds, quality_sql.PROFILE_FEEDS_SQL),
    (jobs.enforce_schema, quality_sql.ENFORCE_SCHEMA_SQL),
    (jobs.excluded_records, quality_sql.EXCLUDED_RECORDS_SQL),
    (jobs.quarantine_bad_values, quality_sql.QUARANTINE_BAD_VALUES_SQL),
    (jobs.duplicate_sale_groups, quality_sql.DUPLICATE_SALE_GROUPS_SQL),
    (jobs.inventory_conflicts, quality_sql.INVENTORY_CONFLICTS_SQL),
    (jobs.repeated_customer_ids, quality_sql.REPEATED_CUSTOMER_IDS_SQL),
    (jobs.file_ingest_audit, quality_sql.FILE_INGEST_AUDIT_SQL),
    (jobs.vendor_scorecard, quality_sql.VENDOR_SCORECARD_SQL),
    (jobs.date_format_mix, quality_sql.DATE_FORMAT_MIX_SQL),
    (jobs.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    (jobs.incomplete_contacts, quality_sql.INCOMPLETE_CONTACTS_SQL),
    (jobs.unknown_product_sales, analysis_sql.UNKNOWN_PRODUCT_SALES_SQL),
    (jobs.unknown_customer_sales, analysis_sql.UNKNOWN_CUSTOMER_SALES_SQL),
    (jobs.price_points_by_product, analysis_sql.PRICE_POINTS_BY_PRODUCT_SQL),
    (jobs.customer_retention, analysis_sql.CUSTOMER_RETENTION_SQL),
    (jobs.stock_out_forecast, analysis_sql.STOCK_OUT_FORECAST_SQL),
    (jobs.store_daily_revenue, analysis_sql.STORE_DAILY_REVENUE_SQL),
    (jobs.top_products_by_revenue, analysis_sql.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_customers_by_spend, analysis_sql.TOP_CUSTOMERS_BY_SPEND_SQL),
    (jobs.top_turnover_products, analysis_sql.TOP_TURNOVER_PRODUCTS_SQL),
    (jobs.day_over_day_revenue, analysis_sql.DAY_OVER_DAY_REVENUE_SQL),
    (jobs.loyalty_tier_breakdown, analysis_sql.LOYALTY_TIER_BREAKDOWN_SQL),
    (jobs.category_performance, analysis_sql.CATEGORY_PERFORMANCE_SQL),
    (jobs.supplier_performance, analysis_sql.SUPPLIER_PERFORMANCE_SQL),
    (jobs.supplier_reorder_list, analysis_sql.SUPPLIER_REORDER_LIST_SQL),
    (jobs.monthly_category_rollup, analysis_sql.MONTHLY_CATEGORY_ROLLUP_SQL),
    (jobs.revenue_calendar, analysis_sql.REVENUE_CALENDAR_SQL),
    (jobs.running_revenue_to_date, analysis_sql.RUNNING_REVENUE_TO_DATE_SQL),
    (jobs.revenue_restatements, analysis_sql.REVENUE_RESTATEMENTS_SQL),
    (jobs.revenue_reconciliation, analysis_sql.REVENUE_RECONCILIATION_SQL),
    (jobs.sales_count_reconciliation, analysis_sql.SALES_COUNT_RECONCILIATION_SQL),
    (jobs.partitioned_sales_export, analysis_sql.PARTITIONED_SALES_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql, request):
    con = request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")
    assert_same_rows(job(spark, data_dir(folder)), con, sql)


def test_reconciliations_balance(spark):
    row = jobs.sales_count_reconciliation(spark, data_dir("odd")).collect()[0]
    assert row["balanced"]
    rev = jobs.revenue_reconciliation(spark, data_dir("odd")).collect()[0]
    assert rev["daily_ok"] and rev["product_ok"]


def test_a_feed_that_breaks_its_schema_leaves_its_table_as_it_was(spark, tmp_path):
    received = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)

    def deliver(name, quantity, stock_qty):
        # Made-up deliveries: one sales line, one stock row and no customers.
        tables = {
            "sale_feed": ([("S1", "PRD-00000001", "C1", "2024-03-01", quantity, "10.00", "ST01", None, "s.csv", received)], SALES),
            "stock_feed": ([("PRD-00000001", "Lamp", "Lighting", stock_qty, "10", "5.00", "2024-03-01", "Acme", "i.csv", received)], STOCK),
            "shopper_feed": ([], SHOPPERS),
        }
        for table, (rows, feed) in tables.items():
            spark.createDataFrame(rows, feed.schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return jobs.enforce_schema(spark, f"{tmp_path}/{name}")

    def stored(table, column):
        return [row[0] for row in layers.stored_silver(spark)[table].select(column).collect()]

    deliver("sound", "1", "40")
    assert (stored("sales", "quantity"), stored("inventory", "stock_qty")) == ([1], [40])
    report = deliver("broken", "2", "forty")
    assert (stored("sales", "quantity"), stored("inventory", "stock_qty")) == ([2], [40])
    with pytest.raises(quality.SchemaRejected, match="stock_qty"):
        quality.require_accepted(report, STOCK)
