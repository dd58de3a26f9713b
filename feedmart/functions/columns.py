"""Small helpers shared by the column-expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def join_present(labels: list[tuple[Column, str]], sep: str = ", ") -> Column:
    """Join the labels whose condition holds, in order; empty string when none does."""
    return F.concat_ws(sep, *[F.when(cond, F.lit(label)) for cond, label in labels])


def vendor_of(source_file: Column | str) -> Column:
    """Vendor folder of a delivered file: the name up to its first '/', else the whole name."""
    return F.substring_index(as_col(source_file), "/", 1)
