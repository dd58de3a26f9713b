"""The silver tables and the five reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from feedmart.operators import cleaning_sql, reports_sql
from feedmart.plans import layers

from conftest import assert_same_rows, data_dir

CASES = [
    (layers.clean_sales, cleaning_sql.CLEAN_SALES_SQL),
    (layers.clean_inventory, cleaning_sql.CLEAN_INVENTORY_SQL),
    (layers.clean_customers, cleaning_sql.CLEAN_CUSTOMERS_SQL),
    (layers.daily_revenue, reports_sql.DAILY_REVENUE_SQL),
    (layers.product_performance, reports_sql.PRODUCT_PERFORMANCE_SQL),
    (layers.inventory_health, reports_sql.INVENTORY_HEALTH_SQL),
    (layers.customer_summary, reports_sql.CUSTOMER_SUMMARY_SQL),
    (layers.executive_kpis, reports_sql.EXECUTIVE_KPIS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql, request):
    con = request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")
    assert_same_rows(job(spark, data_dir(folder)), con, sql)
