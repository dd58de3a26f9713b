"""Text-to-value conversion for vendor columns.

Every vendor value arrives as text.  Each converter here is a plain Column
expression: a regular-expression guard decides whether the text has the
required shape, and a ``try_`` conversion turns it into a value.  The guard
makes the result independent of the session's ANSI setting and of the
leniency of Spark's own parsers (which accept ``NaN``, ``1.5d`` or ``jan``),
so a value is either converted exactly or becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.columns import as_col

# White space allowed around a number: space, tab, line feed, vertical tab, form feed, return.
WS = r"[ \t\n\x0B\f\r]"
# An integer: optional sign and ASCII digits, surrounding white space allowed.
INTEGER_TEXT = rf"^{WS}*[+-]?[0-9]+{WS}*$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = rf"^{WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){WS}*$"
# A decimal number that may carry an exponent, as a double column accepts.
DOUBLE_TEXT = rf"^{WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*$"

# Money is carried as a decimal with ten fractional digits and seventeen before the point,
# the most that stay exact when multiplied by a 32-bit quantity.
MONEY_TYPE = "decimal(27,10)"

# English month abbreviations as they appear in ``MMM`` dates.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# Shape of the whole text accepted for each supported date pattern.  A
# pattern only parses text of exactly this shape; the date itself must
# also exist (no 2024-02-30).
DATE_PATTERN_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "MM/dd/yyyy": r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "MMM dd yyyy": rf"^({MONTH_ABBREVIATIONS}) [0-9]{{2}} [0-9]{{4}}\z",
    "MMM d yyyy": rf"^({MONTH_ABBREVIATIONS}) [0-9]{{1,2}} [0-9]{{4}}\z",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z",
}

# Date patterns tried in order for each feed.
SALE_DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "MMM dd yyyy", "yyyy/MM/dd")
STOCK_DATE_PATTERNS = ("yyyy-MM-dd", "MM/dd/yyyy", "MMM d yyyy")
SIGNUP_DATE_PATTERNS = ("yyyy-MM-dd",)


def parse_int(text: Column | str) -> Column:
    """32-bit integer from integer text; NULL for '2.7', 'two' or overflow."""
    c = as_col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def is_bad_int(text: Column | str) -> Column:
    """True when the text is present but does not convert to an integer."""
    c = as_col(text)
    return c.isNotNull() & parse_int(c).isNull()


def parse_money(text: Column | str) -> Column:
    """Exact decimal amount from plain decimal text; NULL for '$1.00' or '1,299.00'."""
    c = as_col(text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(MONEY_TYPE))


def parse_decimal_double(text: Column | str) -> Column:
    """Double from plain decimal text, NULL when the text is not a decimal number."""
    c = as_col(text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_double(text: Column | str) -> Column:
    """Double from decimal text that may carry an exponent."""
    c = as_col(text)
    return F.when(c.rlike(DOUBLE_TEXT), c.try_cast("double"))


def money_of(value: Column | str) -> Column:
    """The exact decimal amount behind a double that came from decimal text; NULL from 10^17 on."""
    return as_col(value).try_cast(MONEY_TYPE)


def money_times(quantity: Column | str, price: Column | str) -> Column:
    """Exact decimal value of a quantity at a price held as a double.

    A price with more digits than the money type has is multiplied as a double, so that no
    price loses its revenue; NULL only from 10^28 on.
    """
    units, value = as_col(quantity), as_col(price)
    exact = money_of(value)
    return F.when(exact.cast("double") == value, units * exact).otherwise((units * value).try_cast("decimal(38,10)"))


# Month abbreviations in calendar order, numbered 01 to 12.
MONTH_NUMBERS = {m: f"{i:02d}" for i, m in enumerate(MONTH_ABBREVIATIONS.split("|"), start=1)}


def _iso_text(c: Column, pattern: str) -> Column:
    """Text of the pattern's shape rearranged as yyyy-MM-dd."""
    if pattern == "yyyy-MM-dd":
        return c
    if pattern == "yyyy/MM/dd":
        return F.translate(c, "/", "-")
    if pattern == "MM/dd/yyyy":
        return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 1, 2), F.lit("-"), F.substring(c, 4, 2))
    # MMM dd yyyy and MMM d yyyy: month name, day of one or two digits, year.
    month = F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])[F.substring(c, 1, 3)]
    day = F.lpad(F.regexp_extract(c, r"^... ([0-9]{1,2}) ", 1), 2, "0")
    return F.concat(F.substring_index(c, " ", -1), F.lit("-"), month, F.lit("-"), day)


def parse_date_with(text: Column | str, pattern: str) -> Column:
    """Date from text of exactly one pattern's shape that names a real date, NULL otherwise."""
    c = as_col(text)
    return F.when(c.rlike(DATE_PATTERN_SHAPES[pattern]), _iso_text(c, pattern).try_cast("date"))


def parse_date(text: Column | str, patterns: Sequence[str]) -> Column:
    """Date from the first pattern that parses the whole text, NULL when none does.

    The shapes of the supported patterns exclude each other, so the text is
    rearranged as yyyy-MM-dd by the one shape it has and converted once.
    """
    c = as_col(text)
    iso = None
    for p in patterns:
        cond = c.rlike(DATE_PATTERN_SHAPES[p])
        iso = F.when(cond, _iso_text(c, p)) if iso is None else iso.when(cond, _iso_text(c, p))
    return iso.try_cast("date")


def matched_date_pattern(text: Column | str, patterns: Sequence[str]) -> Column:
    """Name of the first pattern that parses the text; 'unparsed' or 'null' otherwise."""
    c = as_col(text)
    chain = F.when(c.isNull(), F.lit("null"))
    for p in patterns:
        chain = chain.when(parse_date_with(c, p).isNotNull(), F.lit(p))
    return chain.otherwise(F.lit("unparsed"))
