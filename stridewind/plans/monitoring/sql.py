"""DuckDB SQL for the final results of the monitoring jobs, run over views named after the recorded tables."""

from __future__ import annotations

from stridewind.plans.core.sql import AREA, ARRIVAL, JUDGED_MESSAGES, MAGNITUDE, MINUTE
from stridewind.plans.motion.sql import ACCELEROMETER, DISTINCT_COMPLETE
from stridewind.plans.weather.sql import WEATHER_DAILY_MERGE

_SAMPLES = f"(SELECT * REPLACE ({ARRIVAL} AS arrival_ts) FROM motion_samples)"
_READINGS = (
    f"(SELECT DISTINCT * REPLACE ({ARRIVAL} AS arrival_ts) FROM weather_readings)"
)

MOTION_LATEST_UPSERT = f"""
    SELECT sensor, usid, msg_id, action, ts, x, y, z, arrival_ts
    FROM {_SAMPLES} QUALIFY msg_id = max(msg_id) OVER (PARTITION BY sensor, usid)
"""

MOTION_DEDUP_STREAM = f"""
    SELECT * FROM {_SAMPLES}
    QUALIFY sensor IS NULL OR usid IS NULL OR ts IS NULL OR msg_id = min(msg_id) OVER (PARTITION BY sensor, usid, ts)
"""

SIGNAL_STATS_SLIDING = f"""
    SELECT sensor, action, {MINUTE} - to_minutes(back) AS window_start, count(*) AS sample_cnt,
           count(DISTINCT usid) AS unique_users, avg({MAGNITUDE}) AS avg_magnitude,
           max({MAGNITUDE}) AS max_magnitude, avg({AREA}) AS sma
    FROM (SELECT *, unnest(range(5)) AS back FROM motion_samples) GROUP BY ALL
"""

ACTIVITY_COUNT_LATE_ROWS = f"""
    SELECT sensor, action, window_start, count(*) FILTER (NOT late) AS cnt, count(*) FILTER (late) AS late_cnt
    FROM (SELECT *, {MINUTE} AS window_start,
                 max(arrival_ts) OVER (ORDER BY msg_id) >= window_start + INTERVAL 3 MINUTE AS late
          FROM {_SAMPLES})
    GROUP BY ALL
"""

WEAR_SESSIONS = f"""
    SELECT usid, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, count(*) AS messages,
           count(DISTINCT sensor) AS sensors, count(DISTINCT action) AS actions
    FROM (
        SELECT *, count(*) FILTER (arrival_ts > previous + INTERVAL 30 SECOND)
                  OVER (PARTITION BY usid ORDER BY arrival_ts) AS session
        FROM (SELECT *, lag(arrival_ts) OVER (PARTITION BY usid ORDER BY arrival_ts) AS previous
              FROM {_SAMPLES} WHERE usid IS NOT NULL))
    GROUP BY usid, session
"""

PHONE_WATCH_AGREEMENT = f"""
    WITH sides AS (
        SELECT sensor, usid, window_start, sum(votes)::BIGINT AS cnt,
               first(action ORDER BY votes DESC, action) FILTER (action IS NOT NULL) AS usual
        FROM (SELECT sensor, usid, action, {MINUTE} AS window_start, count(*) AS votes
              FROM motion_samples WHERE usid IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT usid, window_start, coalesce(p.cnt, 0) AS phone_cnt, coalesce(w.cnt, 0) AS watch_cnt,
           p.usual AS phone_action, w.usual AS watch_action, p.usual = w.usual AS agree
    FROM (FROM sides WHERE sensor = 'phone_accel') p
    FULL JOIN (FROM sides WHERE sensor = 'watch_accel') w USING (usid, window_start)
"""

IMPACT_ALERTS = f"""
    WITH kept AS (SELECT * FROM {DISTINCT_COMPLETE} WHERE {ACCELEROMETER})
    SELECT a.sensor, a.usid, a.ts, a.m AS magnitude, count(b.m) AS after_samples,
           count(b.m) >= 5 AND max(b.m) - min(b.m) < 1 AS possible_fall
    FROM kept a LEFT JOIN kept b
      ON a.sensor = b.sensor AND a.usid = b.usid AND b.ts::HUGEINT - a.ts BETWEEN 500000001 AND 2000000000
    WHERE a.m > 30 GROUP BY ALL
"""

_LAST_KNOWN = ", ".join(
    f"last({name} ORDER BY arrival_ts, msg_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("provincia", "tmed", "prec", "racha", "hrmedia")
)
STATION_CURRENT_CONDITIONS = f"""
    SELECT indicativo, {_LAST_KNOWN}, max(arrival_ts) AS last_seen,
           max(arrival_ts) < max(max(arrival_ts)) OVER () - INTERVAL 10 MINUTE AS silent
    FROM {_READINGS} WHERE indicativo IS NOT NULL GROUP BY indicativo
"""

PROVINCE_RUNNING_RAIN = f"""
    SELECT *, sum(prec_minute) OVER (PARTITION BY provincia, window_start::DATE ORDER BY window_start) AS prec_today
    FROM (SELECT provincia, {MINUTE} AS window_start, coalesce(sum(prec), 0) AS prec_minute
          FROM {_READINGS} GROUP BY ALL)
"""

GUST_ALERTS = f"""
    WITH gusts AS (SELECT * FROM {_READINGS} WHERE indicativo IS NOT NULL AND racha IS NOT NULL),
    alerts AS (
        SELECT s.indicativo, min(s.msg_id) AS opened_id, arg_min(s.arrival_ts, s.msg_id) AS opened_at,
               c.msg_id AS closed_id, c.arrival_ts AS closed_at
        FROM (FROM gusts WHERE racha >= 15) s
        ASOF LEFT JOIN (FROM gusts WHERE racha < 10) c ON s.indicativo = c.indicativo AND s.msg_id < c.msg_id
        GROUP BY ALL)
    SELECT a.*, count(*) AS readings, max(g.racha) AS peak_racha
    FROM alerts a JOIN gusts g
      ON g.indicativo = a.indicativo AND g.msg_id >= a.opened_id AND (g.msg_id < a.closed_id OR a.closed_id IS NULL)
    GROUP BY ALL
"""

FEED_THROUGHPUT = f"""
    WITH arrivals AS (
        SELECT topic, msg_id, {MINUTE} AS window_start, strlen(payload) AS bytes
        FROM (SELECT 'motion' AS topic, * FROM motion_messages UNION ALL SELECT 'weather', * FROM weather_messages)),
    calendar AS (
        SELECT topic, unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start
        FROM arrivals GROUP BY topic)
    SELECT topic, window_start, count(msg_id) AS messages, coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
           (sum(count(msg_id)) OVER (PARTITION BY topic ORDER BY window_start))::BIGINT AS messages_so_far
    FROM calendar LEFT JOIN arrivals USING (topic, window_start) GROUP BY topic, window_start
"""

TOPIC_STRICT_CHECK = f"""
    SELECT topic, count(msg_id) AS messages, count(reason) AS bad_messages, min(first_bad) AS first_bad_id,
           count(msg_id) FILTER (first_bad IS NULL OR msg_id < first_bad) AS delivered_before,
           count(reason) = 0 AS passes
    FROM (VALUES ('motion'), ('weather')) topics(topic)
    LEFT JOIN (SELECT *, min(msg_id) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic) AS first_bad
               FROM ({JUDGED_MESSAGES})) USING (topic)
    GROUP BY topic
"""

FEED_LATENESS_PROFILE = """
    SELECT topic, minutes_late, count(*) AS messages,
           sum(count(*)) OVER (PARTITION BY topic ORDER BY minutes_late)
           / sum(count(*)) OVER (PARTITION BY topic) AS covered_share
    FROM (
        SELECT topic, (max(arrival) OVER (PARTITION BY topic ORDER BY msg_id) - arrival + 59999999) // 60000000
                      AS minutes_late
        FROM (SELECT 'motion' AS topic, msg_id, epoch_us(arrival_ts) AS arrival FROM motion_messages
              UNION ALL SELECT 'weather', msg_id, epoch_us(arrival_ts) FROM weather_messages))
    GROUP BY topic, minutes_late
"""


def _record_scores_sql(source: str) -> str:
    return f"""
        SELECT *, sign * CASE kind WHEN 'wettest' THEN prec WHEN 'windiest' THEN racha ELSE tmed END AS score
        FROM {source}, (VALUES ('warmest', 1, -50, 60), ('coldest', -1, -50, 60), ('wettest', 1, 0, 900),
                               ('windiest', 1, 0, 120)) AS kinds(kind, sign, low, high)
        WHERE sign * score BETWEEN low AND high
    """


WEATHER_RECORD_ALERTS = f"""
    WITH records AS (
        SELECT indicativo, kind, max(score) AS standing FROM ({_record_scores_sql(f"({WEATHER_DAILY_MERGE})")})
        GROUP BY ALL HAVING count(*) >= 30)
    SELECT msg_id, kind, indicativo, arrival_ts, sign * score AS new_record,
           sign * greatest(standing, max(score) OVER earlier) AS previous_record
    FROM ({_record_scores_sql(_READINGS)}) JOIN records USING (indicativo, kind)
    WINDOW earlier AS (PARTITION BY indicativo, kind ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY score > sign * previous_record
"""
