"""Reference SQL (DuckDB dialect) for parsing raw vendor files and tracing malformed lines.

RE2 has no look-behind, so the line is prefixed with a comma and every
``,field`` token is matched; each token then starts at its separator.
"""

from __future__ import annotations

from feedmart.operators.cleaning_sql import LOAD_TIME_SQL
from feedmart.sources.feeds import FEEDS, SALES

_TEXT = r"regexp_replace(line, '\r\z', '')"
_FIELDS = f"""regexp_extract_all(',' || {_TEXT}, ',((?:"(?:[^"]|"")*(?:"|$)|[^,"])*)', 1)"""
_UNCLOSED = f"""strpos(regexp_replace({_TEXT}, '"(?:[^"]|"")*"', '', 'g'), '"') > 0"""


def _nobom(x: str) -> str:
    return f"CASE WHEN starts_with({x}, chr(65279)) THEN substr({x}, 2) ELSE {x} END"


def _unquote(x: str) -> str:
    return f"""nullif(replace(regexp_replace({x}, '"((?:[^"]|"")*)(?:"|$)', '\\1', 'g'), '""', '"'), '')"""


_SPLIT = f"""
split AS (
  SELECT source_file, line_no, {_TEXT} AS text, {_FIELDS} AS fields, {_UNCLOSED} AS unclosed,
         CASE {' '.join(f"WHEN contains(source_file, '{f.text_marker}') THEN '{f.text_marker}'" for f in FEEDS)} END
           AS feed
  FROM feed_text
)"""

_EXPECTED = "CASE feed " + " ".join(f"WHEN '{f.text_marker}' THEN {len(f.columns)}" for f in FEEDS) + " END"
_HEADER = "CASE feed " + " ".join(f"WHEN '{f.text_marker}' THEN '{f.header}'" for f in FEEDS) + " END"

CORRUPT_RECORDS_SQL = f"""
WITH {_SPLIT}
SELECT source_file, line_no, feed, CAST(len(fields) AS INTEGER) AS field_count,
       CASE WHEN unclosed THEN 'unclosed quote' WHEN len(fields) < {_EXPECTED} THEN 'short' ELSE 'long' END AS reason,
       text AS line
FROM split
WHERE line_no <> 1 AND feed IS NOT NULL AND NOT regexp_matches(text, '^[ \t]*$')
  AND {_nobom('text')} <> {_HEADER}
  AND (unclosed OR len(fields) <> {_EXPECTED})"""

_VALUES = ", ".join(f"{_unquote(f'fields[{i + 1}]')} AS {c}" for i, c in enumerate(SALES.columns))

PARSE_SALES_FILES_SQL = f"""
WITH {_SPLIT},
headers AS (SELECT source_file, {_nobom('text')} AS header FROM split WHERE line_no = 1)
SELECT {_VALUES}, s.line_no,
       CASE WHEN unclosed OR len(fields) <> {len(SALES.columns)} THEN text END AS _corrupt_record,
       s.source_file AS _source_file, {LOAD_TIME_SQL} AS _ingested_at
FROM split s LEFT JOIN headers h ON s.source_file = h.source_file
WHERE contains(s.source_file, '{SALES.text_marker}') AND s.line_no <> 1
  AND NOT regexp_matches(text, '^[ \t]*$') AND NOT coalesce(text = h.header, false)"""
