"""Normalisation of keys, names and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.columns import as_col

# An e-mail address is accepted when the text as sent has one '@', something
# before it and a dot with something on both sides after it.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

UNKNOWN_SUPPLIER = "Unknown"


def normalize_key(c: Column | str) -> Column:
    """Product key: spaces trimmed (tabs kept), upper-cased."""
    return F.upper(F.trim(as_col(c)))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only."""
    return F.trim(as_col(c))


def title_case(c: Column | str, trim: bool = True) -> Column:
    """Lower-case, then capitalise the first letter at the start and after each space.

    Only spaces start a word, so 'anne-marie o'neil' becomes 'Anne-marie O'neil'.
    """
    v = as_col(c)
    if trim:
        v = F.trim(v)
    return F.initcap(F.lower(v))


def default_blank(c: Column | str, default: str = UNKNOWN_SUPPLIER) -> Column:
    """Trimmed text, or the default when NULL or empty after trimming."""
    return F.coalesce(F.nullif(F.trim(as_col(c)), F.lit("")), F.lit(default))


def clean_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """Trimmed, lower-cased address when the untrimmed text matches the pattern, else NULL."""
    v = as_col(c)
    return F.when(v.rlike(pattern), F.lower(F.trim(v)))


def digits_only(c: Column | str) -> Column:
    """The ASCII digits of a value, in order."""
    return F.regexp_replace(as_col(c), "[^0-9]", "")


def format_phone(c: Column | str) -> Column:
    """Exactly seven digits become NNN-NNNN; anything else is NULL."""
    d = digits_only(c)
    return F.when(F.length(d) == 7, F.concat(F.substring(d, 1, 3), F.lit("-"), F.substring(d, 4, 4)))
