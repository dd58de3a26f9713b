"""Reference SQL (DuckDB dialect) for the cleaning step.

These statements state, independently of the Spark code, what the silver
tables contain.  They run over views named after the feed tables and are
used by the tests to check the Spark jobs row for row.  Money is carried as
whole millionths (BIGINT/HUGEINT), so the figures are exact.
"""

from __future__ import annotations

from feedmart.functions.parsing import (
    DATE_PATTERN_SHAPES,
    DECIMAL_TEXT,
    DOUBLE_TEXT,
    INTEGER_TEXT,
    SALE_DATE_PATTERNS,
    SIGNUP_DATE_PATTERNS,
    STOCK_DATE_PATTERNS,
    WS,
)
from feedmart.functions.text import EMAIL_PATTERN

LOAD_TIME_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

_STRPTIME = {
    "yyyy-MM-dd": "%Y-%m-%d",
    "MM/dd/yyyy": "%m/%d/%Y",
    "MMM dd yyyy": "%b %d %Y",
    "MMM d yyyy": "%b %d %Y",
    "yyyy/MM/dd": "%Y/%m/%d",
}


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def sql_int(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{INTEGER_TEXT}') THEN TRY_CAST({_strip(col)} AS INTEGER) END"


def sql_decimal_double(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') THEN TRY_CAST({_strip(col)} AS DOUBLE) END"


def sql_double(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{DOUBLE_TEXT}') THEN TRY_CAST({_strip(col)} AS DOUBLE) END"


def sql_micros(col: str) -> str:
    """Whole millionths of a decimal-text amount."""
    return (
        f"CASE WHEN regexp_matches({col}, '{DECIMAL_TEXT}') "
        f"THEN CAST(TRY_CAST({_strip(col)} AS DECIMAL(20,6)) * 1000000 AS BIGINT) END"
    )


def sql_date_with(col: str, pattern: str) -> str:
    shape = DATE_PATTERN_SHAPES[pattern]
    return f"CASE WHEN regexp_matches({col}, '{shape}') THEN CAST(try_strptime({col}, '{_STRPTIME[pattern]}') AS DATE) END"


def sql_date(col: str, patterns) -> str:
    return "coalesce(" + ", ".join(sql_date_with(col, p) for p in patterns) + ")"


def sql_initcap(expr: str) -> str:
    """Lower-case, then capitalise the first letter at the start and after each space."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"
    )


def sql_phone(col: str) -> str:
    d = f"regexp_replace({col}, '[^0-9]', '', 'g')"
    return f"CASE WHEN length({d}) = 7 THEN substr({d}, 1, 3) || '-' || substr({d}, 4, 4) END"


def sql_email(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '{EMAIL_PATTERN}') THEN lower(trim({col}, ' ')) END"


# Converted sales lines before deduplication, with the exact price in millionths.
SALES_LINES_CTE = f"""
sales_lines AS (
  SELECT sale_id,
         upper(trim(Product_ID, ' ')) AS product_id,
         customer_id,
         {sql_int('quantity')} AS quantity,
         {sql_decimal_double('unit_price')} AS unit_price,
         {sql_micros('unit_price')} AS price_micros,
         store_id,
         {LOAD_TIME_SQL} AS _ingested_at,
         source_file AS _source_file,
         {sql_date('Sale_Date', SALE_DATE_PATTERNS)} AS sale_date,
         received_at,
         Sale_Date AS sale_date_text,
         quantity AS quantity_text,
         unit_price AS unit_price_text
  FROM sale_feed
),
ranked_lines AS (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, customer_id, sale_date, quantity, unit_price
           ORDER BY sale_id NULLS FIRST, store_id NULLS FIRST, _source_file NULLS FIRST) AS dup_rank,
         customer_id IS NOT NULL AND unit_price IS NOT NULL AND sale_date IS NOT NULL AS is_valid_record
  FROM sales_lines
),
silver_sales AS (
  SELECT sale_id, product_id, customer_id, quantity, unit_price, store_id, _ingested_at, _source_file,
         sale_date, customer_id IS NULL AS has_null_customer, unit_price IS NULL AS has_null_price,
         is_valid_record,
         CASE WHEN is_valid_record THEN (quantity * price_micros) / 1000000.0 END AS line_revenue,
         CASE WHEN is_valid_record THEN CAST(quantity AS HUGEINT) * price_micros END AS revenue_micros,
         price_micros
  FROM ranked_lines WHERE dup_rank = 1
),
valid_sales AS (SELECT * FROM silver_sales WHERE is_valid_record)
"""

# Converted inventory rows before the one-row-per-product step.
STOCK_ROWS_CTE = f"""
stock_rows AS (
  SELECT upper(trim(Product_ID, ' ')) AS product_id,
         trim(product_name, ' ') AS product_name,
         {sql_initcap("trim(Category, ' ')")} AS category,
         {sql_int('stock_qty')} AS stock_qty,
         {sql_int('reorder_level')} AS reorder_level,
         {sql_decimal_double('unit_cost')} AS unit_cost,
         {sql_micros('unit_cost')} AS cost_micros,
         coalesce(nullif(trim(supplier, ' '), ''), 'Unknown') AS supplier,
         {LOAD_TIME_SQL} AS _ingested_at,
         {sql_date('last_updated', STOCK_DATE_PATTERNS)} AS last_updated,
         received_at,
         source_file
  FROM stock_feed
),
silver_inventory AS (
  SELECT product_id, product_name, category, stock_qty, reorder_level, unit_cost, supplier, _ingested_at,
         last_updated, stock_qty <= reorder_level AS is_low_stock, cost_micros
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY product_id
             ORDER BY last_updated DESC NULLS LAST, product_name NULLS FIRST, category NULLS FIRST,
                      stock_qty NULLS FIRST, reorder_level NULLS FIRST, unit_cost NULLS FIRST,
                      supplier NULLS FIRST) AS rk
    FROM stock_rows)
  WHERE rk = 1
)
"""

CUSTOMER_ROWS_CTE = f"""
customer_rows AS (
  SELECT customer_id,
         {sql_initcap("trim(Full_Name, ' ')")} AS customer_name,
         {sql_email('email')} AS email,
         city,
         {sql_date('signup_date', SIGNUP_DATE_PATTERNS)} AS signup_date,
         {sql_initcap('loyalty_tier')} AS loyalty_tier,
         {LOAD_TIME_SQL} AS _ingested_at,
         {sql_phone('phone')} AS phone,
         {sql_email('email')} IS NOT NULL AND {sql_phone('phone')} IS NOT NULL AS has_full_contact,
         received_at,
         source_file,
         email AS email_text,
         phone AS phone_text
  FROM shopper_feed
),
silver_customers AS (
  SELECT customer_id, customer_name, email, city, signup_date, loyalty_tier, _ingested_at, phone,
         has_full_contact
  FROM customer_rows
)
"""

SILVER_CTES = SALES_LINES_CTE + "," + STOCK_ROWS_CTE + "," + CUSTOMER_ROWS_CTE


def with_silver(select: str) -> str:
    """A statement over the silver CTEs."""
    return f"WITH {SILVER_CTES}\n{select}"


CLEAN_SALES_SQL = with_silver(
    """SELECT sale_id, product_id, customer_id, quantity, unit_price, store_id, _ingested_at, _source_file,
       sale_date, has_null_customer, has_null_price, is_valid_record, line_revenue FROM silver_sales"""
)
CLEAN_INVENTORY_SQL = with_silver(
    """SELECT product_id, product_name, category, stock_qty, reorder_level, unit_cost, supplier, _ingested_at,
       last_updated, is_low_stock FROM silver_inventory"""
)
CLEAN_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
