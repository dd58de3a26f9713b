"""Raw vendor files as text lines: CSV splitting, parsing and malformed-line tracing.

A delivered file arrives as one row per line (``source_file``, ``line_no``,
``line``).  Lines are split into fields with built-in regular-expression
functions, so the work runs in Spark's generated code on every executor and
no line ever leaves the JVM.  Splitting follows the usual CSV quoting rules:

* a comma separates fields except inside double quotes;
* a quote opens or closes a quoted stretch anywhere in a field and is removed;
* inside quotes a doubled quote stands for one quote;
* a quote that is never closed runs to the end of the line.

The patterns use possessive quantifiers, so a line of any length is matched
without backtracking.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.sources.feeds import FEEDS, SALES, Feed, load_time_col

# A comma and the field after it: quoted stretches (possibly unclosed) and unquoted characters, up to
# an unquoted comma.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+(?:"|$)|[^,"]++)*+)'
# A closed quoted stretch; what remains of the line after removing these shows an unclosed quote.
CLOSED_QUOTES = r'"(?:[^"]|"")*+"'
# A quoted stretch and its content, for unquoting a field.
QUOTED_STRETCH = r'"((?:[^"]|"")*+)(?:"|$)'
BYTE_ORDER_MARK = "\ufeff"


def without_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def without_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text with quoting removed; an empty field is NULL."""
    text = F.regexp_replace(F.regexp_replace(field, QUOTED_STRETCH, "$1"), '""', '"')
    return F.nullif(text, F.lit(""))


def has_unclosed_quote(line: Column) -> Column:
    return F.regexp_replace(line, CLOSED_QUOTES, "").contains('"')


def is_blank(line: Column) -> Column:
    return line.rlike(r"^[ \t]*$")


def feed_of(source_file: Column) -> Column:
    """The feed a file belongs to, from the feed name in its file name; NULL when none is named."""
    chain = None
    for feed in FEEDS:
        cond = source_file.contains(feed.text_marker)
        chain = F.when(cond, F.lit(feed.text_marker)) if chain is None else chain.when(cond, F.lit(feed.text_marker))
    return chain


def _expected_fields() -> Column:
    chain = None
    for feed in FEEDS:
        cond = F.col("feed") == feed.text_marker
        n = F.lit(len(feed.columns))
        chain = F.when(cond, n) if chain is None else chain.when(cond, n)
    return chain


def _feed_header() -> Column:
    chain = None
    for feed in FEEDS:
        cond = F.col("feed") == feed.text_marker
        chain = F.when(cond, F.lit(feed.header)) if chain is None else chain.when(cond, F.lit(feed.header))
    return chain


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line with its text (carriage return removed), raw fields and quoting state."""
    text = without_carriage_return(F.col("line"))
    return lines.select(
        "source_file",
        "line_no",
        "received_at",
        text.alias("text"),
    ).select(
        "*",
        split_fields(F.col("text")).alias("fields"),
        has_unclosed_quote(F.col("text")).alias("unclosed"),
    )


def corrupt_records(lines: DataFrame) -> DataFrame:
    """Every malformed line of the vendor files, with its feed, field count and reason."""
    split = split_lines(lines.where(F.col("line_no") != 1)).withColumn("feed", feed_of(F.col("source_file")))
    candidates = split.where(
        F.col("feed").isNotNull() & ~is_blank(F.col("text")) & (without_bom(F.col("text")) != _feed_header())
    )
    count = F.size("fields")
    expected = _expected_fields()
    bad = candidates.where(F.col("unclosed") | (count != expected))
    reason = F.when(F.col("unclosed"), "unclosed quote").when(count < expected, "short").otherwise("long")
    return bad.select(
        "source_file",
        "line_no",
        "feed",
        count.alias("field_count"),
        reason.alias("reason"),
        F.col("text").alias("line"),
    )


def parse_feed_files(lines: DataFrame, feed: Feed = SALES, load_time: dt.datetime | None = None) -> DataFrame:
    """Parse one feed's files into its bronze layout, keeping malformed lines in ``_corrupt_record``.

    Line 1 of each file is its header; blank lines and repeats of the header
    give no row.  Each file's header is matched to its lines with a join on
    the file name (one header row per file).
    """
    own = lines.where(F.col("source_file").contains(feed.text_marker))
    split = split_lines(own)
    headers = split.where(F.col("line_no") == 1).select(
        "source_file", without_bom(F.col("text")).alias("header")
    )
    body = split.where(F.col("line_no") != 1).join(headers, "source_file", "left")
    return _parsed(body, feed, load_time).select(
        *[F.col(f"`{c}`") for c in feed.columns], "line_no", "_corrupt_record", "_source_file", "_ingested_at"
    )


def read_feed_files(spark: SparkSession, folder: str, feed: Feed, load_time: dt.datetime | None = None) -> DataFrame:
    """Bronze rows of a feed's CSV files in a folder, parsed by the rules above, with ``_corrupt_record``.

    A file belongs to the feed that its path below the folder names.  Large files are read in
    pieces; the first line of a file's first piece is its header.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    located = lines.select(
        F.col("value").alias("line"),
        F.element_at(F.split("_metadata.file_path", re.escape(f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/"), 2), -1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("starts_at"),
        F.monotonically_increasing_id().alias("line_no"),
    ).where(F.col("source_file").contains(feed.text_marker))
    first = located.where("starts_at = 0").groupBy("source_file").agg(F.min_by("line", "line_no").alias("header"))
    headers = first.select("source_file", without_bom(without_carriage_return(F.col("header"))).alias("header"))
    body = split_lines(located).join(headers, "source_file").withColumn("text", without_bom(F.col("text")))
    return _parsed(body, feed, load_time).select(
        *[F.col(f"`{c}`") for c in feed.columns], "received_at", "_ingested_at", "_source_file", "_corrupt_record"
    )


def _parsed(body: DataFrame, feed: Feed, load_time: dt.datetime | None) -> DataFrame:
    """Feed columns of split lines, but for blank ones and those equal to their file's ``header``."""
    rows = body.where(~is_blank(F.col("text")) & ~F.coalesce(F.col("text") == F.col("header"), F.lit(False)))
    n = len(feed.columns)
    malformed = F.col("unclosed") | (F.size("fields") != n)
    values = [unquote(F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(feed.columns)]
    return rows.select(
        *values,
        "line_no",
        "received_at",
        F.when(malformed, F.col("text")).alias("_corrupt_record"),
        F.col("source_file").alias("_source_file"),
        load_time_col(load_time).alias("_ingested_at"),
    )
