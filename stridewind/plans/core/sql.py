"""DuckDB SQL equivalents of the streaming jobs, run against views named after the recorded tables."""

from __future__ import annotations

from collections.abc import Mapping

from stridewind.plans.ingest.sql import ACCEPTED_LINES, EXPORT_READINGS
from stridewind.schemas import MOTION_FIELDS, WEATHER_FIELDS

ARRIVAL = "make_timestamp(epoch_us(arrival_ts))"
MINUTE = f"date_trunc('minute', {ARRIVAL})"
HOUR = f"date_trunc('hour', {ARRIVAL})"
MAGNITUDE = "sqrt(x * x + y * y + z * z)"
AREA = "(abs(x) + abs(y) + abs(z)) / 3"
PROVINCE_MEASURES = """
    count(*) AS num_lecturas, avg(tmed) AS tmed_promedio, coalesce(sum(prec), 0) AS prec_acumulada,
    max(racha) AS racha_maxima
"""
_ISO = "'%Y-%m-%dT%H:%M:%S.%gZ'"


def _documents_sql(table: str) -> str:
    """Build a query that exposes valid JSON object payloads as ``doc``.

    DuckDB's parser accepts NaN, Infinity and trailing commas, so a regex rejects them outside string literals.
    """
    return rf"""
        SELECT msg_id, {ARRIVAL} AS arrival_ts, payload,
               CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{') AND NOT regexp_matches(
                        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
                    THEN payload END AS doc
        FROM {table}
    """


def _judged(table: str, fields: Mapping[str, str], truncates: bool) -> str:
    select_exprs, checks = [], []
    for name, data_type in fields.items():
        text = f"(doc ->> '$.{name}')"
        json_type = f"coalesce(json_type(doc, '$.{name}'), 'NULL')"
        if data_type == "string":
            select_exprs.append(f"{text} AS {name}")
        elif data_type == "double" or truncates:
            number = f"TRY_CAST({text} AS DOUBLE)"
            select_exprs.append(
                f"{number} AS {name}"
                if data_type == "double"
                else f"TRY_CAST(trunc({number}) AS INT) AS {name}"
            )
            checks.append(
                f"({json_type} = 'NULL' OR {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite({number}))"
            )
        else:
            select_exprs.append(f"TRY_CAST({text} AS {data_type}) AS {name}")
            checks.append(
                f"({json_type} = 'NULL' OR {json_type} IN ('BIGINT', 'UBIGINT') AND {name} IS NOT NULL)"
            )
    return rf"""
        SELECT *, CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                       WHEN doc IS NULL THEN 'not_object'
                       WHEN ({" AND ".join(checks)}) IS NOT TRUE THEN 'bad_field' END AS reason
        FROM (SELECT *, {", ".join(select_exprs)} FROM ({_documents_sql(table)}))
    """


_JUDGED_MOTION = _judged("motion_messages", MOTION_FIELDS, truncates=False)
_JUDGED_WEATHER = _judged("weather_messages", WEATHER_FIELDS, truncates=True)
_MOTION = f"(SELECT * FROM ({_JUDGED_MOTION}) WHERE reason IS NULL)"
_WEATHER = f"(SELECT * FROM ({_JUDGED_WEATHER}) WHERE reason IS NULL)"

JUDGED_MESSAGES = f"""
    SELECT 'motion' AS topic, msg_id, arrival_ts, payload, reason FROM ({_JUDGED_MOTION})
    UNION ALL
    SELECT 'weather', msg_id, arrival_ts, payload, reason FROM ({_JUDGED_WEATHER})
"""


def build_signal_stats_sql(samples: str) -> str:
    """Build a query for per-minute signal statistics over a table or subquery of samples."""
    stddev_exprs = ", ".join(f"stddev_pop({axis}) AS std_{axis}" for axis in "xyz")
    range_exprs = ", ".join(
        f"max({axis}) - min({axis}) AS range_{axis}" for axis in "xyz"
    )
    return f"""
        SELECT sensor, action, avg({MAGNITUDE}) AS avg_magnitude, avg({AREA}) AS sma, {stddev_exprs}, {range_exprs},
               count(DISTINCT usid) AS unique_users, count(*) AS sample_cnt, {MINUTE} AS window_start
        FROM {samples} GROUP BY ALL
    """


MOTION_RAW = f"SELECT {', '.join(MOTION_FIELDS)} FROM {_MOTION}"

ACTIVITY_COUNT = f"SELECT sensor, action, count(*) AS cnt, {MINUTE} AS window_start FROM {_MOTION} GROUP BY ALL"

SIGNAL_STATS = build_signal_stats_sql(_MOTION)

WEATHER_RAW = f"SELECT {', '.join(WEATHER_FIELDS)}, strftime(arrival_ts, {_ISO}) AS ts FROM {_WEATHER}"

PROVINCE_STATS = f"""
    SELECT provincia, strftime({MINUTE} + INTERVAL 1 MINUTE, {_ISO}) AS window_end, {PROVINCE_MEASURES}
    FROM {_WEATHER} GROUP BY ALL
"""

MOTION_ARCHIVE = f"""
    SELECT msg_id, arrival_ts, payload, doc IS NOT NULL AS is_document, len(json_keys(doc))::INTEGER AS field_count
    FROM ({_documents_sql("motion_messages")})
"""

ARCHIVE_REPLAY = f"""
    SELECT sensor, action, {HOUR} AS window_start, count(*) AS cnt, count(DISTINCT usid) AS unique_users
    FROM {_MOTION} GROUP BY ALL
"""

ARCHIVE_FIELD_CENSUS = f"""
    SELECT key AS field,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS messages, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
           key IN {tuple(MOTION_FIELDS)} AS declared
    FROM ({_documents_sql("motion_messages")}), json_each(doc) GROUP BY ALL
"""

MESSAGE_QUARANTINE = f"SELECT * FROM ({JUDGED_MESSAGES}) WHERE reason IS NOT NULL"

MOTION_END_TO_END = f"""
    SELECT sensor, action, count(*) AS raw_rows, count(*) AS archived, count(*) AS counted, count(*) AS sampled,
           avg({MAGNITUDE}) AS avg_magnitude, avg({AREA}) AS sma
    FROM ({ACCEPTED_LINES}) GROUP BY ALL
"""

WEATHER_END_TO_END = f"""
    SELECT provincia, num_lecturas AS raw_rows, num_lecturas, prec_acumulada, racha_maxima
    FROM (SELECT provincia, {PROVINCE_MEASURES} FROM ({EXPORT_READINGS}) GROUP BY ALL)
"""

LAUNCH_ALL = f"""
    SELECT unnest(['motion_raw', 'activity_count', 'signal_stats']) AS job,
           (SELECT count(*) FROM ({ACCEPTED_LINES})) + (SELECT count(*) FROM {_MOTION}) AS messages
    UNION ALL
    SELECT 'motion_archive', (SELECT count(*) FROM ({ACCEPTED_LINES})) + (SELECT count(*) FROM motion_messages)
    UNION ALL
    SELECT unnest(['weather_raw', 'province_stats']),
           (SELECT count(*) FROM ({EXPORT_READINGS})) + (SELECT count(*) FROM {_WEATHER})
"""

_NUMBER = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

DOCUMENT_SEARCH = f"""
    SELECT unnest(list_filter([
               if(json_type(doc, '$.sensor') = 'VARCHAR' AND (doc ->> '$.sensor') = 'watch_accel', 'watch', NULL),
               if(coalesce(json_type(doc, '$.action'), 'NULL') = 'NULL', 'unlabelled', NULL),
               if(json_type(doc, '$.meta.link.rssi') {_NUMBER} AND TRY_CAST(doc ->> '$.meta.link.rssi' AS DOUBLE) < -60,
                  'weak_link', NULL),
               if(json_type(doc, '$.battery') {_NUMBER} AND TRY_CAST(doc ->> '$.battery' AS DOUBLE) < 0.5,
                  'low_battery', NULL),
               if(list_contains(json_extract(doc, '$.tags[*]')::VARCHAR[], '"lab"'), 'lab', NULL)
           ], lambda name: name IS NOT NULL)) AS search, msg_id, doc AS document
    FROM ({_documents_sql("motion_messages")}) WHERE doc IS NOT NULL
"""

WEARER_ERASURE = f"""
    SELECT sensor, action, window_start, * EXCLUDE (sensor, action, window_start),
           sample_cnt AS cnt, sample_cnt AS archived
    FROM ({build_signal_stats_sql(f"(SELECT * FROM {_MOTION} WHERE usid % 7 IS DISTINCT FROM 0)")})
"""
