"""Exact money arithmetic and rounding for report figures.

Reports round half away from zero.  Rounding a quotient that was first cut
to a fixed number of decimals can round twice, so every rounded ratio here is
computed with exact integral division: for whole numbers n and d,
round(n / d) = sign(n * d) * floor((2|n| + |d|) / (2|d|)), the floor taken
exactly on whole decimals.
The result is a whole count of hundredths (or tenths) and becomes a double by
one correctly rounded division, which gives the double nearest the decimal
figure.  All of it stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.columns import as_col

# Money decimals carry ten fractional digits (see parsing.MONEY_TYPE).
MONEY_SCALE = 10
WHOLE = "decimal(38,0)"
LARGE_TOTAL = 10**17


def whole(c: Column | str) -> Column:
    return as_col(c).cast(WHOLE)


def money_units(amount: Column | str) -> Column:
    """An exact money amount (a single price or a large sum) as a whole number of its smallest fraction."""
    return whole(as_col(amount).cast(f"decimal(38,{MONEY_SCALE})") * F.lit(10**MONEY_SCALE))


def floor_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of non-negative whole decimals, as a whole decimal (no 64-bit limit)."""
    return whole((a - a % b) / b)


def rounded_ratio(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero for whole numbers; NULL when den is 0 or NULL."""
    n = whole(num)
    d = whole(den)
    two = F.lit(2).cast(WHOLE)
    magnitude = floor_div(two * F.abs(n) + F.abs(d), two * F.abs(d))
    sign = whole(F.signum(n)) * whole(F.signum(d))
    return F.when(d != 0, whole(magnitude * sign))


def scaled(count: Column, places: int) -> Column:
    """A whole count of 10^-places units as a double."""
    return count.cast("double") / F.lit(float(10**places))


def round_money(amount: Column | str, places: int = 2) -> Column:
    """Exact decimal amount rounded half away from zero, as a double."""
    return F.round(as_col(amount), places).cast("double")


def mean_units(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact mean of money values as a whole count of 10^-places, rounded half away from zero."""
    den = whole(count) * F.lit(10 ** (MONEY_SCALE - places)).cast(WHOLE)
    exact = rounded_ratio(money_units(total), den)
    # Larger totals have no room for exact division; a double holds no smaller digits of them either.
    large = F.abs(as_col(total)) >= F.lit(LARGE_TOTAL)
    mean = as_col(total).cast("double") / as_col(count) * F.lit(float(10**places))
    return F.when(large, F.round(mean.try_cast("decimal(38,4)"), 0).cast(WHOLE)).otherwise(exact)


def mean_money(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """Exact mean of money values (their exact sum over their count), rounded, as a double."""
    return scaled(mean_units(total, count, places), places)


def cents(value: Column | str) -> Column:
    """Whole hundredths of a double that holds a 2-place figure."""
    return whole(F.round(as_col(value).cast("decimal(38,2)") * F.lit(100), 0))


def percent_of(part_hundredths: Column, whole_hundredths: Column, places: int = 1) -> Column:
    """part / whole * 100 rounded to the given places, from whole numbers; NULL when whole is 0."""
    num = whole(part_hundredths) * F.lit(100 * 10**places).cast(WHOLE)
    return scaled(rounded_ratio(num, whole(whole_hundredths)), places)


def ratio_places(num: Column, den: Column, places: int) -> Column:
    """num / den rounded to the given places for whole numbers, as a double."""
    return scaled(rounded_ratio(whole(num) * F.lit(10**places).cast(WHOLE), den), places)
