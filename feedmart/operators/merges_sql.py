"""Reference SQL (DuckDB dialect) for the merged, history and incremental tables."""

from __future__ import annotations

from feedmart.operators.cleaning_sql import LOAD_TIME_SQL, with_silver
from feedmart.operators.reports_sql import DAILY_REVENUE_SQL

LATEST_SALE_VERSIONS_SQL = """
SELECT sale_id, Product_ID, customer_id, Sale_Date, quantity, unit_price, store_id, notes, source_file, received_at,
       versions
FROM (SELECT *, count(*) OVER (PARTITION BY sale_id) AS versions,
             row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, source_file DESC NULLS LAST,
               Product_ID DESC NULLS LAST, customer_id DESC NULLS LAST, Sale_Date DESC NULLS LAST,
               quantity DESC NULLS LAST, unit_price DESC NULLS LAST, store_id DESC NULLS LAST,
               notes DESC NULLS LAST) AS rk
      FROM sale_feed)
WHERE rk = 1"""

UPSERT_CUSTOMERS_SQL = with_silver(
    """SELECT customer_id, customer_name, email, city, signup_date, loyalty_tier, phone, has_full_contact,
       received_at AS updated_at, versions
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) AS versions,
             row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, email DESC NULLS LAST,
               phone DESC NULLS LAST, customer_name DESC NULLS LAST, city DESC NULLS LAST,
               signup_date DESC NULLS LAST, loyalty_tier DESC NULLS LAST) AS rk
      FROM customer_rows)
WHERE rk = 1"""
)

UPSERT_INVENTORY_SQL = with_silver(
    """SELECT product_id, product_name, category, stock_qty, reorder_level, unit_cost, supplier, last_updated,
       stock_qty <= reorder_level AS is_low_stock, received_at AS updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC NULLS LAST,
               received_at DESC, stock_qty DESC NULLS LAST, product_name DESC NULLS LAST, supplier DESC NULLS LAST,
               category DESC NULLS LAST, reorder_level DESC NULLS LAST, unit_cost DESC NULLS LAST) AS rk
      FROM stock_rows)
WHERE rk = 1"""
)

CUSTOMER_HISTORY_SQL = with_silver(
    """SELECT customer_id, CAST(version_no AS INTEGER) AS version_no, customer_name, email, phone, city,
       signup_date, loyalty_tier, has_full_contact, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       lead(version_no) OVER (PARTITION BY customer_id ORDER BY version_no) IS NULL AS is_current
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY received_at, email NULLS FIRST,
             phone NULLS FIRST, customer_name NULLS FIRST, city NULLS FIRST, signup_date NULLS FIRST,
             loyalty_tier NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_no
  FROM (
    SELECT *, CASE WHEN lag(row(customer_name, email, phone, city, signup_date, loyalty_tier)) OVER w
                        IS NOT DISTINCT FROM row(customer_name, email, phone, city, signup_date, loyalty_tier)
                   THEN 0 ELSE 1 END AS starts
    FROM (SELECT DISTINCT customer_id, received_at, customer_name, email, phone, city, signup_date, loyalty_tier,
                 has_full_contact FROM customer_rows)
    WINDOW w AS (PARTITION BY customer_id ORDER BY received_at, email NULLS FIRST, phone NULLS FIRST,
                 customer_name NULLS FIRST, city NULLS FIRST, signup_date NULLS FIRST, loyalty_tier NULLS FIRST)))
WHERE starts = 1"""
)

STOCK_HISTORY_SQL = with_silver(
    """SELECT product_id, last_updated, stock_qty, reorder_level, stock_qty <= reorder_level AS is_low_stock,
       lag(last_updated) OVER w AS prev_last_updated, stock_qty - lag(stock_qty) OVER w AS stock_change
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, last_updated ORDER BY product_name NULLS FIRST,
               category NULLS FIRST, stock_qty NULLS FIRST, reorder_level NULLS FIRST, unit_cost NULLS FIRST,
               supplier NULLS FIRST) AS rk
        FROM stock_rows WHERE last_updated IS NOT NULL) WHERE rk = 1)
WINDOW w AS (PARTITION BY product_id ORDER BY last_updated)"""
)

INCREMENTAL_DAILY_REVENUE_SQL = DAILY_REVENUE_SQL

_SECOND_LOAD_SQL = "TIMESTAMPTZ '2026-01-02 00:00:00+00'"
_CUTOFF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

INCREMENTAL_LANDING_SQL = f"""
SELECT sale_id, Product_ID, customer_id, Sale_Date, quantity, unit_price, store_id, notes, received_at,
       CASE WHEN max(received_at) OVER (PARTITION BY source_file) <= {_CUTOFF_SQL}
            THEN {LOAD_TIME_SQL} ELSE {_SECOND_LOAD_SQL} END AS _ingested_at,
       source_file AS _source_file
FROM sale_feed"""
