"""Column functions on odd values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.functions import metrics, parsing, text


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark, ansi):
    got = one(spark, ["3", " 3 ", "+7", "-1", "2.7", "two", "", "99999999999", "\t12\n", "1e3", None], parsing.parse_int)
    assert got == [3, 3, 7, -1, None, None, None, None, 12, None, None]


def test_parse_decimal_and_double(spark, ansi):
    values = ["12.99", " 0.00 ", "$12.99", "1,299.00", ".5", "5.", "1e3", "NaN", "Infinity", "1.5d", None]
    assert one(spark, values, parsing.parse_decimal_double) == [12.99, 0.0, None, None, 0.5, 5.0, None, None, None,
                                                                None, None]
    assert one(spark, values, parsing.parse_double)[6] == 1000.0


def test_sale_dates(spark, ansi):
    values = ["2024-01-05", "01/07/2024", "Jan 15 2024", "2024/01/20", "Mar 5 2021", "2021-02-30", " 2024-01-12",
              "2024-01-09 08:44:27", "31/08/2024", "n/a", "jan 15 2024", "2024-1-5", None]
    got = one(spark, values, lambda c: parsing.parse_date(c, parsing.SALE_DATE_PATTERNS))
    d = dt.date
    assert got == [d(2024, 1, 5), d(2024, 1, 7), d(2024, 1, 15), d(2024, 1, 20), None, None, None, None, None, None,
                   None, None, None]


def test_stock_dates_allow_one_digit_day(spark, ansi):
    got = one(spark, ["Jan 1 2024", "Mar 5 2021", "Dec 31 2025", "2024/01/20"],
              lambda c: parsing.parse_date(c, parsing.STOCK_DATE_PATTERNS))
    assert got == [dt.date(2024, 1, 1), dt.date(2021, 3, 5), dt.date(2025, 12, 31), None]


def test_date_pattern_names(spark):
    got = one(spark, ["2024-01-05", "01/07/2024", "Jan 15 2024", "2024/01/20", "n/a", None],
              lambda c: parsing.matched_date_pattern(c, parsing.SALE_DATE_PATTERNS))
    assert got == ["yyyy-MM-dd", "MM/dd/yyyy", "MMM dd yyyy", "yyyy/MM/dd", "unparsed", "null"]


def test_text_rules(spark):
    # Made-up names and addresses for the test.
    names = ["anne-marie o'neil", "  SARAH  JONES ", "ñabelth o'ansøra", "tab\tname", None]
    assert one(spark, names, text.title_case) == ["Anne-marie O'neil", "Sarah  Jones", "Ñabelth O'ansøra",
                                                  "Tab\tname", None]
    emails = ["John@Email.COM ", "a b@c.d", "a@...", "a@b", "a@b.", "a@@b.c", "mike.davis@", None]
    assert one(spark, emails, text.clean_email) == ["john@email.com", "a b@c.d", "a@...", None, None, None, None,
                                                    None]
    phones = ["555-1234", "5551234", "555.1234", "(215) 555-0105", "+1 600 555 2800", "0555123", None]
    assert one(spark, phones, text.format_phone) == ["555-1234", "555-1234", "555-1234", None, None, "055-5123",
                                                     None]
    assert one(spark, [" PRD-1 ", "prd-2\t", None], text.normalize_key) == ["PRD-1", "PRD-2\t", None]
    assert one(spark, [None, " ", "", "  Acme "], text.default_blank) == ["Unknown", "Unknown", "Unknown", "Acme"]


@pytest.mark.parametrize("num,den,want", [(5, 2, 3), (-5, 2, -3), (4, 2, 2), (1, 3, 0), (2, 3, 1), (-1, 3, 0),
                                          (10**30 + 1, 2, 5 * 10**29 + 1), (7, 0, None)])
def test_rounded_ratio_half_away_from_zero(spark, num, den, want):
    df = spark.createDataFrame([(str(num), str(den))], "n string, d string")
    got = df.select(metrics.rounded_ratio(F.col("n").cast("decimal(38,0)"), F.col("d").cast("decimal(38,0)"))).first()[0]
    assert got == want


def test_money_rounding_is_exact(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("44.985",), ("0.004999",)], "v string")
    got = [r[0] for r in df.select(metrics.round_money(F.col("v").cast("decimal(20,6)"))).collect()]
    assert got == [1.01, -1.01, 44.99, 0.0]
    mean = spark.createDataFrame([("100", 20001)], "s string, n long").select(
        metrics.mean_money(F.col("s").cast("decimal(20,6)"), F.col("n"))).first()[0]
    assert mean == 0.0
