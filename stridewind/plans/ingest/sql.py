"""DuckDB SQL equivalents of the ingestion queries, over views named after the recorded tables."""

from __future__ import annotations

from collections.abc import Mapping

from stridewind.schemas import WEATHER_FIELDS

_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MARKS = "('null', 'none', 'nan', '-', 'varias')"
_DIGITS = "[0-9](_?[0-9])*"
_WEATHER_COLUMNS = ", ".join(WEATHER_FIELDS)
_WEATHER_NAMES = str(list(WEATHER_FIELDS))


def strip_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from the expression ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _is_number_sql(cell: str) -> str:
    decimal_pattern = rf"({_DIGITS}[.,]({_DIGITS})?|[.,]{_DIGITS})([eE][-+]?{_DIGITS})?"
    return f"regexp_full_match({cell}, '[-+]?({_DIGITS}|{decimal_pattern})')"


def _numeric_prefix_sql(cell: str) -> str:
    return f"regexp_extract({cell}, '^[-+]?[0-9]*[.,]?[0-9]+')"


def _clean_cell_sql(cell: str, kind: str) -> str:
    if kind == "string":
        return (
            f"CASE WHEN {cell} <> '' AND lower({cell}) NOT IN {_MARKS} THEN {cell} END"
        )
    text_sql = f"CASE WHEN {_is_number_sql(cell)} THEN replace({cell}, '_', '') ELSE {_numeric_prefix_sql(cell)} END"
    number_sql = f"TRY_CAST(replace({text_sql}, ',', '.') AS DOUBLE)"
    if kind == "int":
        return f"TRY_CAST(trunc({number_sql}) AS INTEGER)"
    return f"CASE WHEN isfinite({number_sql}) THEN {number_sql} END"


def clean_cells_sql(
    rows: str, passthrough_cols: str, fields: Mapping[str, str] = WEATHER_FIELDS
) -> str:
    """Build a query that selects ``passthrough_cols`` and the cleaned ``fields`` from ``rows``."""
    stripped_cols = ", ".join(f"{strip_sql(name)} AS raw_{name}" for name in fields)
    cleaned_cols = ", ".join(
        f"{_clean_cell_sql(f'raw_{name}', kind)} AS {name}"
        for name, kind in fields.items()
    )
    return f"SELECT {passthrough_cols}, {cleaned_cols} FROM (SELECT {passthrough_cols}, {stripped_cols} FROM {rows})"


def _parse_integer_sql(token: str, kind: str) -> str:
    number_sql = f"TRY_CAST(replace({token}, '_', '') AS {kind})"
    return (
        f"CASE WHEN regexp_full_match({token}, '[-+]?{_DIGITS}') THEN {number_sql} END"
    )


def _parse_decimal_sql(token: str) -> str:
    pattern = rf"[-+]?({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][-+]?{_DIGITS})?"
    return f"CASE WHEN regexp_full_match({token}, '{pattern}') THEN TRY_CAST(replace({token}, '_', '') AS DOUBLE) END"


_JUDGED_LINES = f"""
    SELECT *, CASE WHEN length(text) <= 1 THEN 'blank'
                   WHEN len(f) <> 6 THEN 'field_count'
                   WHEN usid IS NULL THEN 'usid'
                   WHEN ts IS NULL THEN 'ts'
                   WHEN (isfinite(x) AND isfinite(y) AND isfinite(z)) IS NOT TRUE THEN 'axis' END AS reason
    FROM (
        SELECT *, split_part(file_path, '/', 2) || '_' || split_part(file_path, '/', 3) AS sensor,
               {_parse_integer_sql("f[1]", "INTEGER")} AS usid, f[2] AS action, {_parse_integer_sql("f[3]", "BIGINT")} AS ts,
               {_parse_decimal_sql("f[4]")} AS x, {_parse_decimal_sql("f[5]")} AS y, {_parse_decimal_sql("f[6]")} AS z
        FROM (
            SELECT *, [{strip_sql("part")} FOR part IN string_split(regexp_replace(text, ';$', ''), ',')] AS f
            FROM (SELECT *, {strip_sql("raw_line")} AS text FROM motion_log_lines)
            WHERE regexp_full_match(file_path, 'raw/(phone|watch)/(accel|gyro)/[^/]*')))
"""
ACCEPTED_LINES = f"""
    SELECT file_path, line_no, sensor, usid, action, ts, x, y, z FROM ({_JUDGED_LINES}) WHERE reason IS NULL
"""

_CSV_LINES = """
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
           [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(raw_line || ',', '("(?:""|[^"])*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_path, line_no,
               CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_path)
                    THEN regexp_replace(raw_line, '^\\x{feff}', '') ELSE raw_line END AS raw_line
        FROM weather_csv_lines)
"""

MOTION_INGEST = f"SELECT sensor, usid, action, ts, x, y, z FROM ({ACCEPTED_LINES})"

MOTION_JSONL = f"SELECT usid, action, ts, x, y, z FROM ({ACCEPTED_LINES})"

MOTION_INGEST_RESUME = f"SELECT * EXCLUDE (line_no) FROM ({ACCEPTED_LINES})"

MOTION_LINE_REJECTS = f"SELECT file_path, line_no, raw_line, reason FROM ({_JUDGED_LINES}) WHERE reason IS NOT NULL"

MOTION_SOURCE_ORDER = f"""
    SELECT sensor, row_number() OVER (PARTITION BY sensor ORDER BY file_path, line_no) AS seq,
           file_path, line_no, usid, ts
    FROM ({ACCEPTED_LINES})
"""

MOTION_ROW_CAP = (
    f"SELECT * FROM ({ACCEPTED_LINES}) ORDER BY file_path, line_no LIMIT 2500"
)

MOTION_FILE_CAP = f"""
    SELECT * FROM ({ACCEPTED_LINES}) QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) <= 50
"""

WEATHER_HEADER_MAP = f"""
    SELECT file_path, column_name, len(places)::INTEGER AS matches, list_max(places)::INTEGER AS header_position
    FROM (
        SELECT *, [i FOR i IN generate_series(1, len(cells)) IF lower({strip_sql("cells[i]")}) = column_name] AS places
        FROM (SELECT *, unnest({_WEATHER_NAMES}) AS column_name FROM ({_CSV_LINES}) WHERE is_header))
"""

_POSITIONS = ", ".join(
    f"max(header_position) FILTER (column_name = '{name}') AS {name}_at"
    for name in WEATHER_FIELDS
)
_EXPORT_CELLS = f"""(
    SELECT file_path, line_no, {", ".join(f"cells[{name}_at] AS {name}" for name in WEATHER_FIELDS)}
    FROM ({_CSV_LINES})
    JOIN (SELECT file_path, {_POSITIONS} FROM ({WEATHER_HEADER_MAP}) GROUP BY 1 HAVING sum(matches) > 0)
    USING (file_path)
    WHERE NOT is_header AND raw_line <> ''
)"""
EXPORT_READINGS = clean_cells_sql(_EXPORT_CELLS, "file_path, line_no")

WEATHER_INGEST = f"SELECT {_WEATHER_COLUMNS} FROM ({EXPORT_READINGS})"

WEATHER_ROW_CAP = (
    f"SELECT * FROM ({EXPORT_READINGS}) ORDER BY file_path, line_no LIMIT 1500"
)

WEATHER_CLEAN_CELLS = clean_cells_sql("weather_daily_cells", "row_no")

WEATHER_CELL_QUALITY = f"""
    SELECT {_clean_cell_sql("province", "string")} AS provincia, measure,
           count(*) FILTER (coalesce(cell, '') = '') AS missing,
           count(*) FILTER (lower(cell) IN {_MARKS}) AS marked,
           count(*) FILTER ({_is_number_sql("cell")}) AS whole,
           count(*) FILTER (NOT {_is_number_sql("cell")} AND {_numeric_prefix_sql("cell")} <> '') AS salvaged,
           count(*) - missing - marked - whole - salvaged AS unreadable
    FROM (
        SELECT {strip_sql("provincia")} AS province, measure, {strip_sql("raw")} AS cell
        FROM weather_daily_cells
        UNPIVOT INCLUDE NULLS (raw FOR measure IN (altitud, tmed, prec, dir, velmedia, racha, hrmedia, sol)))
    GROUP BY 1, 2
"""

INGEST_COUNTS = f"""
    SELECT feed, file_path, count(*) AS line_count, count(kept) AS published, count(*) - count(kept) AS skipped
    FROM (
        SELECT 'motion' AS feed, file_path, kept
        FROM motion_log_lines LEFT JOIN (SELECT *, 1 AS kept FROM ({ACCEPTED_LINES})) USING (file_path, line_no)
        UNION ALL
        SELECT 'weather', file_path, kept
        FROM weather_csv_lines LEFT JOIN (SELECT *, 1 AS kept FROM ({EXPORT_READINGS})) USING (file_path, line_no))
    GROUP BY 1, 2
"""

COPIED_LOG_FILES = """
    SELECT file_path, min(file_path) OVER (PARTITION BY content) AS original_path, len(content) AS line_count
    FROM (SELECT file_path, list(line_no || ':' || raw_line ORDER BY line_no) AS content
          FROM motion_log_lines WHERE regexp_full_match(file_path, 'raw/(phone|watch)/(accel|gyro)/[^/]*')
          GROUP BY file_path)
    QUALIFY file_path <> original_path
"""
