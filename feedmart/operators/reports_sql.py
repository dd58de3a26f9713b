"""Reference SQL (DuckDB dialect) for the reports, over the silver CTEs.

Rounding is written out in whole numbers, half away from zero:
round(n / d) = sign(n) * ((2|n| + d) // (2d)) for d > 0.
"""

from __future__ import annotations

from feedmart.operators.cleaning_sql import SILVER_CTES


def sql_round_ratio(num: str, den: str) -> str:
    """round(num / den) half away from zero for whole numbers and a positive den; NULL for den 0."""
    return (
        f"CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) + abs(CAST({den} AS HUGEINT))) // (2 * abs(CAST({den} AS HUGEINT)))) END"
    )


def sql_scaled(units: str, places: int) -> str:
    return f"CAST({units} AS DOUBLE) / {10**places}.0"


def sql_money(micros: str) -> str:
    """Millionths rounded to cents, as a double."""
    return sql_scaled(sql_round_ratio(micros, "10000"), 2)


def sql_mean_cents(micros_sum: str, n: str) -> str:
    return sql_round_ratio(micros_sum, f"CAST({n} AS HUGEINT) * 10000")


def sql_mean_money(micros_sum: str, n: str) -> str:
    return sql_scaled(sql_mean_cents(micros_sum, n), 2)


def sql_cents(x: str) -> str:
    """Whole cents of a 2-place double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,2)) * 100) AS HUGEINT)"


DAILY_REVENUE_SELECT = f"""
daily AS (
  SELECT sale_date,
         {sql_money('sum(revenue_micros)')} AS total_revenue,
         count(sale_id) AS total_transactions,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         {sql_mean_money('sum(revenue_micros)', 'count(revenue_micros)')} AS avg_order_value
  FROM valid_sales GROUP BY sale_date
)"""

PRODUCT_PERFORMANCE_SELECT = f"""
per_product AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         sum(revenue_micros) AS rev, count(revenue_micros) AS rev_n,
         {sql_mean_cents('sum(price_micros)', 'count(price_micros)')} AS price_cents
  FROM valid_sales GROUP BY product_id
),
product_perf AS (
  SELECT p.product_id, i.product_name, i.category, p.total_units_sold,
         {sql_money('p.rev')} AS total_revenue,
         {sql_scaled('p.price_cents', 2)} AS avg_selling_price,
         i.unit_cost,
         {sql_scaled(sql_round_ratio('(p.price_cents * 10000 - i.cost_micros) * 1000', 'p.price_cents * 10000'), 1)}
           AS gross_margin_pct
  FROM per_product p LEFT JOIN silver_inventory i ON p.product_id = i.product_id
)"""

INVENTORY_HEALTH_SELECT = """
units AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS u FROM valid_sales GROUP BY product_id),
health AS (
  SELECT i.product_id, i.product_name, i.category, i.supplier, i.stock_qty, i.reorder_level,
         coalesce(u.u, 0) AS units_sold_period,
         {turnover} AS inventory_turnover_ratio,
         CASE WHEN i.stock_qty = 0 THEN 'OUT OF STOCK'
              WHEN i.is_low_stock THEN 'REORDER NOW'
              WHEN 2 * CAST(i.stock_qty AS BIGINT) <= 3 * CAST(i.reorder_level AS BIGINT) THEN 'WATCH'
              ELSE 'OK' END AS reorder_urgency,
         i.is_low_stock
  FROM silver_inventory i LEFT JOIN units u ON i.product_id = u.product_id
)""".replace(
    "{turnover}",
    sql_scaled(sql_round_ratio("coalesce(u.u, 0) * 100", "greatest(coalesce(i.stock_qty, 1), 1)"), 2),
)

CUSTOMER_SUMMARY_SELECT = f"""
cust_totals AS (
  SELECT customer_id, count(sale_id) AS total_orders,
         {sql_money('sum(revenue_micros)')} AS total_spend,
         {sql_mean_money('sum(revenue_micros)', 'count(revenue_micros)')} AS avg_order_value,
         min(sale_date) AS first_purchase, max(sale_date) AS last_purchase
  FROM valid_sales GROUP BY customer_id
),
cust_summary AS (
  SELECT c.*, t.total_orders, t.total_spend, t.avg_order_value, t.first_purchase, t.last_purchase
  FROM silver_customers c LEFT JOIN cust_totals t ON c.customer_id = t.customer_id
)"""

KPI_SELECT = f"""
kpis AS (
  SELECT {sql_money('sum(revenue_micros)')} AS total_revenue,
         count(sale_id) AS total_transactions,
         {sql_mean_money('sum(revenue_micros)', 'count(revenue_micros)')} AS avg_order_value,
         CAST(sum(quantity) AS BIGINT) AS total_units_sold,
         count(DISTINCT customer_id) AS unique_customers,
         count(DISTINCT product_id) AS unique_products_sold,
         min(sale_date) AS period_start, max(sale_date) AS period_end
  FROM valid_sales
)"""

GOLD_CTES = ",".join(
    [DAILY_REVENUE_SELECT, PRODUCT_PERFORMANCE_SELECT, INVENTORY_HEALTH_SELECT, CUSTOMER_SUMMARY_SELECT, KPI_SELECT]
)


def with_gold(select: str) -> str:
    """A statement over the silver and gold CTEs."""
    return f"WITH {SILVER_CTES},{GOLD_CTES}\n{select}"


DAILY_REVENUE_SQL = with_gold("SELECT * FROM daily")
PRODUCT_PERFORMANCE_SQL = with_gold("SELECT * FROM product_perf")
INVENTORY_HEALTH_SQL = with_gold("SELECT * FROM health")
CUSTOMER_SUMMARY_SQL = with_gold("SELECT * FROM cust_summary")
EXECUTIVE_KPIS_SQL = with_gold("SELECT * FROM kpis")

