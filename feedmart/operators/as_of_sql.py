"""Reference SQL (DuckDB dialect) for reports that value sales by what applied on their day."""

from __future__ import annotations

from feedmart.operators.cleaning_sql import with_silver
from feedmart.operators.reports_sql import sql_money, sql_round_ratio, sql_scaled

PROFIT_AT_COST_OF_DAY_SQL = with_silver(
    f"""
SELECT product_id, sale_month, {sql_money('revenue')} AS revenue, {sql_money('costed')} AS costed_revenue, {sql_money('cost')} AS cost,
       {sql_money('costed - cost')} AS gross_profit,
       {sql_scaled(sql_round_ratio('(costed - cost) * 1000', 'costed'), 1)} AS gross_margin_pct
FROM (
  SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, sum(revenue_micros) AS revenue,
         sum(revenue_micros) FILTER (WHERE unit IS NOT NULL) AS costed, sum(quantity * unit) AS cost
  FROM (
    SELECT v.*, (SELECT r.cost_micros FROM stock_rows r
                 WHERE r.product_id = v.product_id AND r.last_updated <= v.sale_date AND r.unit_cost IS NOT NULL
                 ORDER BY r.last_updated DESC, product_name NULLS FIRST, category NULLS FIRST, stock_qty NULLS FIRST,
                          reorder_level NULLS FIRST, unit_cost NULLS FIRST, supplier NULLS FIRST LIMIT 1) AS unit
    FROM valid_sales v)
  GROUP BY ALL)"""
)

SPEND_BY_TIER_HELD_SQL = with_silver(
    f"""
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, profile IS NOT NULL AS has_profile, profile.tier AS loyalty_tier,
       count(DISTINCT customer_id) AS customers, count(*) AS transactions, {sql_money('sum(revenue_micros)')} AS revenue
FROM (
  SELECT v.*, (SELECT {{'tier': c.loyalty_tier}} FROM customer_rows c
               WHERE c.customer_id = v.customer_id AND CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) <= v.sale_date
               ORDER BY c.received_at DESC, email DESC NULLS LAST, phone DESC NULLS LAST, customer_name DESC NULLS LAST,
                        loyalty_tier DESC NULLS LAST LIMIT 1) AS profile
  FROM valid_sales v)
GROUP BY ALL"""
)
