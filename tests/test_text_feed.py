"""Raw-file parsing and malformed-line tracing, against reference SQL and hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedmart.plans import jobs
from feedmart.sources import text_feed
from feedmart.sources.text_feed_sql import CORRUPT_RECORDS_SQL, PARSE_SALES_FILES_SQL

from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("job,sql", [(jobs.parse_sales_files, PARSE_SALES_FILES_SQL),
                                     (jobs.corrupt_records, CORRUPT_RECORDS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, job, sql, request):
    con = request.getfixturevalue("duck_sf001" if folder == "sf0.01" else "duck_odd")
    assert_same_rows(job(spark, data_dir(folder)), con, sql)


def split_reference(line: str) -> tuple[list[str], bool]:
    """A plain character-by-character CSV splitter, as a brute-force reference."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields, quoted


# Made-up lines for the test, covering quoting corner cases.
LINES = [
    "a,b,c",
    "",
    ",",
    'a,"b,c",d',
    '"a""b",c',
    '"unterminated, still open',
    'x"y"z,w',
    '"",""""',
    'a,,b,',
    '"a"b"c,d"',
    "plain " * 500 + ',"' + "long quoted, text " * 300 + '"',
]


def test_split_matches_brute_force(spark):
    received = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("t.csv", i + 1, line, received) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string, received_at timestamp")
    values = F.transform("fields", lambda f: F.coalesce(text_feed.unquote(f), F.lit("")))
    out = text_feed.split_lines(df).select("line_no", "unclosed", values.alias("values")).orderBy("line_no").collect()
    for row, line in zip(out, LINES):
        want, unclosed = split_reference(line)
        assert row["values"] == want, line[:60]
        assert row["unclosed"] == unclosed, line[:60]


def test_commas_after_an_unclosed_quote_start_no_field(spark):
    from feedmart.sources.text_feed import split_fields

    lines = {'a,"b,,': 2, ",": 2, "": 1, "a,": 2, ",b": 2, '"a,b",c': 2, 'x,"': 2}  # made-up broken lines
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    found = {r["line"]: len(r["fields"]) for r in df.select("line", split_fields(df["line"]).alias("fields")).collect()}
    assert found == lines
