"""Reference SQL (DuckDB dialect) for the derived reports, over the silver and gold CTEs."""

from __future__ import annotations

from feedmart.operators.reports_sql import sql_cents, sql_money, sql_round_ratio, sql_scaled, with_gold

UNKNOWN_PRODUCT_SALES_SQL = with_gold(
    f"""SELECT product_id, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       {sql_money('sum(revenue_micros)')} AS revenue, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM valid_sales v
WHERE NOT EXISTS (SELECT 1 FROM silver_inventory i WHERE i.product_id = v.product_id)
GROUP BY product_id"""
)

UNKNOWN_CUSTOMER_SALES_SQL = with_gold(
    f"""SELECT customer_id, count(*) AS transactions, {sql_money('sum(revenue_micros)')} AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM valid_sales v
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = v.customer_id)
GROUP BY customer_id"""
)

PRICE_POINTS_BY_PRODUCT_SQL = with_gold(
    """SELECT product_id, unit_price, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM valid_sales GROUP BY product_id, unit_price"""
)

STORE_DAILY_REVENUE_SQL = with_gold(
    f"""SELECT store_id, sale_date, {sql_money('sum(revenue_micros)')} AS revenue, count(*) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT customer_id) AS customers
FROM valid_sales GROUP BY store_id, sale_date"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = with_gold(
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER)
           AS rank, product_id, product_name, total_units_sold, total_revenue, gross_margin_pct
  FROM product_perf) WHERE rank <= 20"""
)

TOP_CUSTOMERS_BY_SPEND_SQL = with_gold(
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_spend DESC, customer_id ASC) AS INTEGER) AS rank,
         customer_id, customer_name, loyalty_tier, total_orders, total_spend
  FROM (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id
                 ORDER BY customer_name NULLS FIRST, email NULLS FIRST) AS rk
          FROM cust_summary WHERE total_spend IS NOT NULL) WHERE rk = 1)
) WHERE rank <= 20"""
)

TOP_TURNOVER_PRODUCTS_SQL = with_gold(
    """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY inventory_turnover_ratio DESC NULLS LAST, product_id ASC NULLS LAST)
           AS INTEGER) AS rank,
         product_id, product_name, stock_qty, units_sold_period, inventory_turnover_ratio, reorder_urgency
  FROM health) WHERE rank <= 20"""
)

_CHANGE = f"({sql_cents('total_revenue')} - {sql_cents('prev_revenue')})"
DAY_OVER_DAY_REVENUE_SQL = with_gold(
    f"""SELECT sale_date, total_revenue, prev_sale_date, prev_revenue,
       {sql_scaled(_CHANGE, 2)} AS revenue_change,
       {sql_scaled(sql_round_ratio(_CHANGE + ' * 1000', sql_cents('prev_revenue')), 1)} AS pct_change
FROM (SELECT sale_date, total_revenue, lag(sale_date) OVER (ORDER BY sale_date) AS prev_sale_date,
             lag(total_revenue) OVER (ORDER BY sale_date) AS prev_revenue FROM daily)"""
)

LOYALTY_TIER_BREAKDOWN_SQL = with_gold(
    f"""SELECT loyalty_tier, count(*) AS customers, count(total_orders) AS buyers,
       {sql_scaled('sum(CASE WHEN total_orders IS NOT NULL THEN ' + sql_cents('total_spend') + ' END)', 2)}
         AS total_spend,
       {sql_scaled(sql_round_ratio('sum(CASE WHEN total_orders IS NOT NULL THEN ' + sql_cents('total_spend') + ' END)',
                                   'count(total_orders)'), 2)} AS avg_spend_per_buyer
FROM (SELECT loyalty_tier, customer_id, max(total_orders) AS total_orders, max(total_spend) AS total_spend
      FROM cust_summary GROUP BY loyalty_tier, customer_id)
GROUP BY loyalty_tier"""
)

CATEGORY_PERFORMANCE_SQL = with_gold(
    f"""SELECT category, products, total_units_sold, {sql_scaled('rev_cents', 2)} AS total_revenue,
       {sql_scaled(sql_round_ratio('rev_cents * 1000', 'sum(rev_cents) OVER ()'), 1)} AS revenue_share_pct
FROM (SELECT category, count(*) AS products, CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold,
             sum({sql_cents('total_revenue')}) AS rev_cents
      FROM product_perf GROUP BY category)"""
)

SUPPLIER_PERFORMANCE_SQL = with_gold(
    f"""SELECT i.supplier, count(*) AS products, count(p.product_id) AS sold_products,
       CAST(coalesce(sum(p.total_units_sold), 0) AS BIGINT) AS units,
       {sql_scaled('coalesce(sum(' + sql_cents('p.total_revenue') + '), 0)', 2)} AS revenue,
       count(*) FILTER (WHERE i.is_low_stock) AS low_stock
FROM silver_inventory i LEFT JOIN product_perf p ON i.product_id = p.product_id
GROUP BY i.supplier"""
)

SUPPLIER_REORDER_LIST_SQL = with_gold(
    """SELECT supplier, product_id, product_name, stock_qty, reorder_level, reorder_urgency,
       reorder_level - stock_qty AS shortfall
FROM health WHERE reorder_urgency IN ('OUT OF STOCK', 'REORDER NOW')"""
)

MONTHLY_CATEGORY_ROLLUP_SQL = with_gold(
    f"""SELECT CASE GROUPING(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'all' END
         AS level,
       month, category, {sql_money('sum(revenue_micros)')} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS transactions
FROM (SELECT CAST(date_trunc('month', v.sale_date) AS DATE) AS month, i.category, v.revenue_micros, v.quantity
      FROM valid_sales v LEFT JOIN silver_inventory i ON v.product_id = i.product_id)
GROUP BY ROLLUP (month, category)"""
)

REVENUE_CALENDAR_SQL = with_gold(
    """SELECT CAST(c.d AS DATE) AS sale_date,
       CASE WHEN d.sale_date IS NULL THEN 0.0 ELSE d.total_revenue END AS total_revenue,
       CASE WHEN d.sale_date IS NULL THEN 0 ELSE d.total_transactions END AS total_transactions,
       CASE WHEN d.sale_date IS NULL THEN 0 ELSE d.total_units_sold END AS total_units_sold,
       d.avg_order_value, d.sale_date IS NOT NULL AS has_sales
FROM (SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS d FROM daily
      HAVING count(*) > 0) c
LEFT JOIN daily d ON CAST(c.d AS DATE) = d.sale_date"""
)

RUNNING_REVENUE_TO_DATE_SQL = with_gold(
    f"""SELECT sale_date, total_revenue,
       {sql_scaled('sum(' + sql_cents('total_revenue') + ') OVER (PARTITION BY year(sale_date) ORDER BY sale_date '
                   'ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 2)} AS ytd_revenue,
       CAST(sum(total_transactions) OVER (PARTITION BY year(sale_date) ORDER BY sale_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS ytd_transactions
FROM daily"""
)

REVENUE_RECONCILIATION_SQL = with_gold(
    f"""SELECT k.total_revenue AS kpi_revenue, {sql_scaled('d.c', 2)} AS daily_sum, {sql_scaled('p.c', 2)} AS product_sum,
       d.n AS daily_rows, p.n AS product_rows,
       2 * abs(coalesce(d.c, 0) - coalesce({sql_cents('k.total_revenue')}, 0)) <= d.n + 1 AS daily_ok,
       2 * abs(coalesce(p.c, 0) - coalesce({sql_cents('k.total_revenue')}, 0)) <= p.n + 1 AS product_ok
FROM kpis k,
     (SELECT sum({sql_cents('total_revenue')}) AS c, count(*) AS n FROM daily) d,
     (SELECT sum({sql_cents('total_revenue')}) AS c, count(*) AS n FROM product_perf) p"""
)

SALES_COUNT_RECONCILIATION_SQL = with_gold(
    """SELECT landed, duplicates_removed, silver_rows, valid_rows, invalid_rows, excluded, reported,
       landed = silver_rows + duplicates_removed AND landed = valid_rows + excluded AND reported = valid_rows
         AS balanced
FROM (SELECT
  (SELECT count(*) FROM sale_feed) AS landed,
  (SELECT count(*) FROM ranked_lines WHERE dup_rank > 1) AS duplicates_removed,
  (SELECT count(*) FROM silver_sales) AS silver_rows,
  (SELECT count(*) FROM silver_sales WHERE is_valid_record) AS valid_rows,
  (SELECT count(*) FROM silver_sales WHERE NOT is_valid_record) AS invalid_rows,
  (SELECT count(*) FROM ranked_lines WHERE dup_rank > 1 OR NOT is_valid_record) AS excluded,
  (SELECT CAST(coalesce(sum(total_transactions), 0) AS BIGINT) FROM daily) AS reported)"""
)

PARTITIONED_SALES_EXPORT_SQL = with_gold(
    """SELECT sale_id, product_id, customer_id, quantity, unit_price, store_id, _ingested_at, _source_file,
       sale_date, has_null_customer, has_null_price, is_valid_record, line_revenue
FROM silver_sales WHERE is_valid_record"""
)

CUSTOMER_RETENTION_SQL = with_gold(
    f"""SELECT cohort_month, months_later, cohort_size, customers,
       {sql_scaled(sql_round_ratio('customers * 1000', 'cohort_size'), 1)} AS retention_pct,
       {sql_money('revenue_micros')} AS revenue
FROM (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, v.sale_date) AS INTEGER) AS months_later,
             any_value(f.cohort_size) AS cohort_size, count(DISTINCT v.customer_id) AS customers,
             sum(v.revenue_micros) AS revenue_micros
      FROM valid_sales v
      JOIN (SELECT customer_id, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
            FROM (SELECT customer_id, CAST(date_trunc('month', min(sale_date)) AS DATE) AS cohort_month
                  FROM valid_sales GROUP BY customer_id)) f USING (customer_id)
      GROUP BY ALL)"""
)

# Forecast as of 2025-12-31 from the sales rate of 28 days.
STOCK_OUT_FORECAST_SQL = with_gold(
    """SELECT *, CASE WHEN recent_units > 0 THEN CAST(stock_now * 28 // recent_units AS BIGINT) END AS days_left,
       stock_now <= reorder_level AS needs_reorder
FROM (SELECT product_id, product_name, stock_qty, reorder_level, last_updated, sold_since_count,
             CASE WHEN stock_qty < sold_since_count THEN 0 ELSE stock_qty - sold_since_count END AS stock_now, recent_units
      FROM (SELECT i.product_id, i.product_name, i.stock_qty, i.reorder_level, i.last_updated,
                   CASE WHEN i.last_updated IS NOT NULL THEN CAST(coalesce((SELECT sum(quantity) FROM valid_sales v
                     WHERE v.product_id = i.product_id AND v.sale_date > i.last_updated
                       AND v.sale_date <= DATE '2025-12-31'), 0) AS BIGINT) END AS sold_since_count,
                   CAST(coalesce((SELECT sum(quantity) FROM valid_sales v WHERE v.product_id = i.product_id
                     AND v.sale_date > DATE '2025-12-03' AND v.sale_date <= DATE '2025-12-31'), 0) AS BIGINT) AS recent_units
            FROM silver_inventory i))"""
)

# Every report drawn anew over the lines received before it, then compared with the one before.
REVENUE_RESTATEMENTS_SQL = with_gold(
    f"""SELECT sale_month, reported_on, transactions, {sql_money('revenue_micros')} AS revenue,
       {sql_money('(coalesce(revenue_micros, 0) - coalesce(micros_before, 0))')} AS revenue_change
FROM (SELECT *, lag(transactions, 1, 0) OVER reports AS transactions_before, lag(revenue_micros) OVER reports AS micros_before
      FROM (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, reported_on, count(*) AS transactions,
                   sum(CAST(quantity AS HUGEINT) * price_micros) AS revenue_micros
            FROM (SELECT DISTINCT CAST(r.drawn_at AS DATE) AS reported_on, product_id, customer_id, sale_date, quantity, price_micros
                  FROM ranked_lines l
                  JOIN (SELECT unnest(generate_series(date_trunc('month', min(received_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                                      date_trunc('month', max(received_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                                      INTERVAL 1 MONTH)) AS drawn_at FROM sale_feed) r
                    ON l.received_at AT TIME ZONE 'UTC' < r.drawn_at
                  WHERE is_valid_record)
            GROUP BY ALL)
      WINDOW reports AS (PARTITION BY sale_month ORDER BY reported_on))
WHERE transactions <> transactions_before"""
)
