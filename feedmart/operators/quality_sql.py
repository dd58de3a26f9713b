"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from __future__ import annotations

from feedmart.functions.parsing import SALE_DATE_PATTERNS
from feedmart.operators.cleaning_sql import (
    sql_date,
    sql_date_with,
    sql_decimal_double,
    sql_int,
    with_silver,
)
from feedmart.operators.quality import DECLARED_COLUMNS
from feedmart.operators.reports_sql import sql_round_ratio, sql_scaled
from feedmart.sources.feeds import FEEDS


def _q(c: str) -> str:
    return f'"{c}"'


PROFILE_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL OR {_q(c)} = '') AS blanks FROM {f.name}"
    for f in FEEDS
    for c in f.columns
)


def _declared_check(feed, column, declared):
    if declared == "int":
        conv = sql_int(_q(column))
    elif declared == "double":
        from feedmart.operators.cleaning_sql import sql_double

        conv = sql_double(_q(column))
    else:
        from feedmart.functions.parsing import SIGNUP_DATE_PATTERNS, STOCK_DATE_PATTERNS

        patterns = {"sale_feed": SALE_DATE_PATTERNS, "stock_feed": STOCK_DATE_PATTERNS}.get(
            feed.name, SIGNUP_DATE_PATTERNS
        )
        conv = sql_date(_q(column), patterns)
    v = f"count(*) FILTER (WHERE {_q(column)} IS NOT NULL AND ({conv}) IS NULL)"
    return (
        f"SELECT '{feed.name}' AS table_name, '{column}' AS column_name, '{declared}' AS declared_type, "
        f"count({_q(column)}) AS non_null, {v} AS violations, {v} = 0 AS accepted FROM {feed.name}"
    )


ENFORCE_SCHEMA_SQL = "\nUNION ALL\n".join(_declared_check(f, c, t) for f, c, t, _ in DECLARED_COLUMNS)

EXCLUDED_RECORDS_SQL = with_silver(
    """SELECT sale_id, product_id, _source_file,
       concat_ws(', ', CASE WHEN customer_id IS NULL THEN 'no customer' END,
                       CASE WHEN unit_price IS NULL THEN 'no price' END,
                       CASE WHEN sale_date IS NULL THEN 'bad date' END,
                       CASE WHEN dup_rank > 1 THEN 'duplicate' END) AS reasons
FROM ranked_lines WHERE dup_rank > 1 OR NOT is_valid_record"""
)

QUARANTINE_BAD_VALUES_SQL = f"""
SELECT * FROM (
  SELECT sale_id, source_file, quantity, unit_price,
         concat_ws(', ',
           CASE WHEN quantity IS NOT NULL AND ({sql_int('quantity')}) IS NULL THEN 'bad quantity' END,
           CASE WHEN ({sql_int('quantity')}) <= 0 THEN 'non-positive quantity' END,
           CASE WHEN unit_price IS NOT NULL AND ({sql_decimal_double('unit_price')}) IS NULL THEN 'bad price' END
         ) AS problems
  FROM sale_feed)
WHERE problems <> ''"""

DUPLICATE_SALE_GROUPS_SQL = with_silver(
    """SELECT product_id, customer_id, sale_date, quantity, unit_price, count(*) AS copies,
       min(sale_id) AS kept_sale_id, list_sort(list_distinct(list(sale_id))) AS sale_ids,
       count(DISTINCT store_id) AS stores
FROM sales_lines GROUP BY product_id, customer_id, sale_date, quantity, unit_price HAVING count(*) >= 2"""
)

INVENTORY_CONFLICTS_SQL = with_silver(
    """SELECT g.product_id, g.last_updated, g.rows, g.stock_values,
       coalesce(g.last_updated = n.newest_date, false) AS newest
FROM (
  SELECT product_id, last_updated, count(*) AS rows,
         coalesce(list_sort(list_distinct(list(stock_qty) FILTER (WHERE stock_qty IS NOT NULL))), []) AS stock_values,
         count(DISTINCT stock_qty) + max(CASE WHEN stock_qty IS NULL THEN 1 ELSE 0 END) AS n_values
  FROM stock_rows GROUP BY product_id, last_updated) g
LEFT JOIN (SELECT product_id, max(last_updated) AS newest_date FROM stock_rows GROUP BY product_id) n
  ON g.product_id = n.product_id
WHERE g.n_values >= 2"""
)

REPEATED_CUSTOMER_IDS_SQL = with_silver(
    """SELECT r.customer_id, r.rows, v.versions, l.received_at AS latest_received_at,
       l.email AS latest_email, l.phone AS latest_phone
FROM (SELECT customer_id, count(*) AS rows FROM customer_rows GROUP BY customer_id HAVING count(*) > 1) r
JOIN (SELECT customer_id, count(*) AS versions FROM (
        SELECT DISTINCT customer_id, customer_name, email, phone, city, signup_date, loyalty_tier
        FROM customer_rows) GROUP BY customer_id) v ON r.customer_id = v.customer_id
JOIN (SELECT customer_id, received_at, email, phone FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
               ORDER BY received_at DESC, email DESC NULLS LAST, phone DESC NULLS LAST) AS rk
        FROM customer_rows) WHERE rk = 1) l ON r.customer_id = l.customer_id"""
)

FILE_INGEST_AUDIT_SQL = with_silver(
    """SELECT _source_file AS source_file, max(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE unit_price IS NULL) AS bad_price,
       count(*) FILTER (WHERE sale_date IS NULL) AS bad_date,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND unit_price IS NOT NULL AND sale_date IS NOT NULL)
         AS valid_lines,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM sales_lines GROUP BY _source_file"""
)


def _pct(n: str) -> str:
    return sql_scaled(sql_round_ratio(f"({n}) * 100 * 100", "count(*)"), 2)


VENDOR_SCORECARD_SQL = with_silver(
    f"""SELECT split_part(_source_file, '/', 1) AS vendor, count(DISTINCT _source_file) AS files, count(*) AS lines,
       {_pct("count(*) FILTER (WHERE dup_rank = 1 AND is_valid_record)")} AS valid_pct,
       {_pct("count(*) FILTER (WHERE dup_rank > 1)")} AS duplicate_pct,
       {_pct("count(*) FILTER (WHERE sale_date IS NULL)")} AS bad_date_pct,
       {_pct("count(*) FILTER (WHERE sale_date IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - sale_date > 7)")}
         AS late_pct
FROM ranked_lines GROUP BY 1"""
)

_PATTERN_CASE = (
    "CASE WHEN Sale_Date IS NULL THEN 'null' "
    + " ".join(f"WHEN ({sql_date_with('Sale_Date', p)}) IS NOT NULL THEN '{p}'" for p in SALE_DATE_PATTERNS)
    + " ELSE 'unparsed' END"
)

DATE_FORMAT_MIX_SQL = f"""
SELECT vendor, pattern, lines,
       {sql_scaled(sql_round_ratio("lines * 100 * 100", "sum(lines) OVER (PARTITION BY vendor)"), 2)} AS share_pct
FROM (SELECT split_part(source_file, '/', 1) AS vendor, {_PATTERN_CASE} AS pattern, count(*) AS lines
      FROM sale_feed GROUP BY 1, 2)"""

LATE_ARRIVALS_SQL = with_silver(
    """SELECT sale_id, _source_file AS source_file, sale_date, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - sale_date AS INTEGER) AS days_late
FROM sales_lines WHERE sale_date IS NOT NULL AND CAST(timezone('UTC', received_at) AS DATE) - sale_date > 7"""
)

INCOMPLETE_CONTACTS_SQL = with_silver(
    """SELECT customer_id, customer_name,
       concat_ws(', ', CASE WHEN email IS NULL THEN 'email' END, CASE WHEN phone IS NULL THEN 'phone' END) AS missing,
       email_text AS raw_email, phone_text AS raw_phone
FROM customer_rows WHERE NOT has_full_contact"""
)
