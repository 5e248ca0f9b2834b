"""DuckDB reference queries for the motion analyses, run against a view named ``motion_samples``."""

from __future__ import annotations

from stridewind.plans.core.sql import AREA, HOUR, MAGNITUDE, MINUTE

ACCELEROMETER = "sensor IN ('phone_accel', 'watch_accel')"
_IDENTIFIED = "sensor IS NOT NULL AND usid IS NOT NULL AND ts IS NOT NULL"
_FIRST_COPY = (
    "QUALIFY row_number() OVER (PARTITION BY sensor, usid, ts ORDER BY msg_id) = 1"
)
_SERIES = "WINDOW series AS (PARTITION BY sensor, usid ORDER BY ts)"

_SAMPLES = f"(SELECT *, {MAGNITUDE} AS m FROM motion_samples)"
_COMPLETE = f"(SELECT * FROM {_SAMPLES} WHERE m IS NOT NULL)"
_DISTINCT = f"(SELECT * FROM {_SAMPLES} WHERE {_IDENTIFIED} {_FIRST_COPY})"
DISTINCT_COMPLETE = f"(SELECT * FROM {_COMPLETE} WHERE {_IDENTIFIED} {_FIRST_COPY})"


def _period_sql(length: int) -> str:
    return f"(ts // {length} - (ts % {length} < 0)::BIGINT)"


SIGNAL_STATS_ROLLUP = f"""
    SELECT CASE grouping(sensor, action, hour_start) WHEN 0 THEN 'hour' WHEN 1 THEN 'action' WHEN 3 THEN 'sensor'
                ELSE 'total' END AS level,
           sensor, action, hour_start, count(*) AS sample_cnt, count(DISTINCT usid) AS unique_users,
           avg(m) AS avg_magnitude, avg({AREA}) AS sma
    FROM (SELECT *, {HOUR} AS hour_start FROM {_SAMPLES})
    GROUP BY ROLLUP (sensor, action, hour_start) HAVING count(*) > 0
"""

ACTIVITY_SHARE = f"""
    WITH counts AS (SELECT sensor, action, {MINUTE} AS window_start, count(*) AS cnt FROM motion_samples GROUP BY ALL)
    SELECT c.*, c.cnt / sum(c.cnt) OVER (PARTITION BY c.sensor, c.window_start) AS share,
           (rank() OVER (PARTITION BY c.sensor, c.window_start ORDER BY c.cnt DESC))::INTEGER AS action_rank,
           c.cnt - coalesce(p.cnt, 0) AS cnt_change
    FROM counts c LEFT JOIN counts p
      ON c.sensor IS NOT DISTINCT FROM p.sensor AND c.action IS NOT DISTINCT FROM p.action
     AND c.window_start = p.window_start + INTERVAL 1 MINUTE
"""

WEARER_ACTIVITY_PROFILE = f"""
    SELECT usid, action,
           count(*) FILTER (sensor = 'phone_accel') AS phone_accel_cnt,
           count(*) FILTER (sensor = 'phone_gyro') AS phone_gyro_cnt,
           count(*) FILTER (sensor = 'watch_accel') AS watch_accel_cnt,
           count(*) FILTER (sensor = 'watch_gyro') AS watch_gyro_cnt,
           count(DISTINCT {MINUTE}) AS active_minutes,
           avg(m) FILTER (sensor = 'phone_accel') AS phone_magnitude,
           avg(m) FILTER (sensor = 'watch_accel') AS watch_magnitude
    FROM {_SAMPLES}
    WHERE usid IS NOT NULL AND sensor IN ('phone_accel', 'phone_gyro', 'watch_accel', 'watch_gyro')
    GROUP BY usid, action
"""

MAGNITUDE_HISTOGRAM = f"""
    SELECT *, sum(cnt) OVER (PARTITION BY sensor, action ORDER BY bin_no)
              / sum(cnt) OVER (PARTITION BY sensor, action) AS cumulative_share
    FROM (SELECT sensor, action, floor(2 * m)::BIGINT AS bin_no, count(*) AS cnt FROM {_COMPLETE} GROUP BY ALL)
"""

MAGNITUDE_OUTLIERS = f"""
    SELECT msg_id, sensor, action, usid, m AS magnitude, median_magnitude, mad,
           0.6745 * (m - median_magnitude) / mad AS score
    FROM (
        SELECT *, median(abs(m - median_magnitude)) OVER (PARTITION BY sensor, action) AS mad
        FROM (SELECT *, median(m) OVER (PARTITION BY sensor, action) AS median_magnitude FROM {_COMPLETE}))
    WHERE mad > 0 AND abs(score) > 3.5
"""

_CLIPPING_PASSES = ", ".join(
    f"""pass{pass_no} AS (
        SELECT sensor, action, m, samples,
               passes + (count(*) OVER (PARTITION BY sensor, action) < size)::INTEGER AS passes
        FROM (SELECT *, count(*) OVER alike AS size FROM pass{pass_no - 1} WINDOW alike AS (PARTITION BY sensor, action)
              QUALIFY abs(m - avg(m) OVER alike) <= 3 * stddev_pop(m) OVER alike + 1e-9))"""
    for pass_no in range(1, 11)
)
MAGNITUDE_CLIPPED_BASELINE = f"""
    WITH pass0 AS (
        SELECT sensor, action, m, count(*) OVER (PARTITION BY sensor, action) AS samples, 0 AS passes FROM {_COMPLETE}),
    {_CLIPPING_PASSES}
    SELECT sensor, action, samples, count(*) AS kept, passes AS rounds,
           avg(m) AS baseline_mean, stddev_pop(m) AS baseline_std
    FROM pass10 GROUP BY ALL
"""

SAMPLING_GAPS = f"""
    SELECT sensor, usid, count(*) AS samples, sum(copies - 1)::BIGINT AS repeats, usual::BIGINT AS median_interval,
           count(*) FILTER (step > 5000000000) AS pauses, count(*) FILTER (is_gap) AS gaps,
           coalesce(sum((2 * step + usual) // (2 * usual) - 1) FILTER (is_gap), 0)::BIGINT AS lost_samples
    FROM (
        SELECT *, quantile_disc(step, 0.5) OVER (PARTITION BY sensor, usid) AS usual,
               step <= 5000000000 AND 2 * step > 3 * usual AS is_gap
        FROM (SELECT sensor, usid, count(*) AS copies, ts::HUGEINT - lag(ts) OVER series AS step
              FROM motion_samples WHERE {_IDENTIFIED} GROUP BY sensor, usid, ts {_SERIES}))
    GROUP BY sensor, usid, usual
"""

STUCK_SENSOR_RUNS = f"""
    SELECT sensor, usid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
           min(x) AS x, min(y) AS y, min(z) AS z
    FROM (
        SELECT *, count(*) FILTER (same IS NOT TRUE) OVER series AS run
        FROM (SELECT *, x = lag(x) OVER series AND y = lag(y) OVER series AND z = lag(z) OVER series AS same
              FROM {DISTINCT_COMPLETE} {_SERIES}) {_SERIES})
    GROUP BY sensor, usid, run HAVING count(*) >= 5
"""

ACTIVITY_BOUTS = f"""
    SELECT sensor, usid, min(ts) AS start_ts, max(ts) AS end_ts, action, count(*) AS samples, avg(m) AS avg_magnitude
    FROM (
        SELECT *, count(*) FILTER (same IS NOT TRUE) OVER series AS bout
        FROM (SELECT *, (action IS NOT DISTINCT FROM lag(action) OVER series)
                        AND ts::HUGEINT - lag(ts) OVER series <= 5000000000 AS same
              FROM {_DISTINCT} {_SERIES}) {_SERIES})
    GROUP BY sensor, usid, bout, action
"""

ACTIVITY_TRANSITIONS = f"""
    SELECT sensor, from_action, action AS to_action, count(*) AS transitions, count(DISTINCT usid) AS wearers,
           count(*) / sum(count(*)) OVER (PARTITION BY sensor, from_action) AS probability
    FROM (SELECT *, lag(action) OVER series AS from_action, ts::HUGEINT - lag(ts) OVER series AS step
          FROM {_DISTINCT} WHERE action <> '' {_SERIES})
    WHERE from_action <> action AND step <= 5000000000
    GROUP BY sensor, from_action, action
"""

ACCEL_GYRO_ALIGN = f"""
    WITH kept AS {DISTINCT_COMPLETE}
    SELECT left(a.sensor, 5) AS device, a.usid, a.ts, a.action, a.x, a.y, a.z,
           g.ts AS gyro_ts, g.x AS gyro_x, g.y AS gyro_y, g.z AS gyro_z
    FROM kept a LEFT JOIN kept g
      ON g.sensor = left(a.sensor, 5) || '_gyro' AND g.usid = a.usid AND abs(g.ts::HUGEINT - a.ts) <= 100000000
    WHERE a.{ACCELEROMETER}
    QUALIFY row_number() OVER (PARTITION BY a.msg_id ORDER BY abs(g.ts - a.ts), g.ts) = 1
"""

_INTERPOLATED = ", ".join(
    f"CASE WHEN grid_ts = ts THEN {axis} ELSE {axis} + (next.{axis} - {axis}) * ((grid_ts - ts) / (next.ts - ts)) END AS {axis}"
    for axis in "xyz"
)
MOTION_RESAMPLE = f"""
    SELECT sensor, usid, grid_ts::BIGINT AS grid_ts, action, {_INTERPOLATED}
    FROM (
        SELECT *, ({_period_sql(10**8)}::HUGEINT + unnest(range(7))) * 100000000 AS grid_ts
        FROM (SELECT *, lead(struct_pack(ts, x, y, z)) OVER series AS next FROM {DISTINCT_COMPLETE} {_SERIES}))
    WHERE grid_ts = ts OR grid_ts > ts AND grid_ts < next.ts AND next.ts::HUGEINT - ts <= 500000000
"""

GRAVITY_REMOVAL = f"""
    SELECT *, sqrt(body_x * body_x + body_y * body_y + body_z * body_z) AS body_magnitude
    FROM (
        SELECT sensor, usid, ts, x - avg(x) OVER near AS body_x, y - avg(y) OVER near AS body_y,
               z - avg(z) OVER near AS body_z
        FROM {DISTINCT_COMPLETE} WHERE {ACCELEROMETER}
        WINDOW near AS (
            PARTITION BY sensor, usid ORDER BY ts::HUGEINT RANGE BETWEEN 1000000000 PRECEDING AND 1000000000 FOLLOWING))
"""

STEP_COUNTS = f"""
    WITH marked AS (
        SELECT *, m > 11 AND m > lag(m) OVER series AND m >= lead(m) OVER series AS is_peak
        FROM {DISTINCT_COMPLETE} WHERE {ACCELEROMETER} {_SERIES}),
    steps AS (
        SELECT sensor, usid, true AS is_step, unnest(list_reduce(list([ts] ORDER BY ts), lambda taken, peak:
                   CASE WHEN peak[1]::HUGEINT - taken[-1] >= 300000000 THEN taken || peak ELSE taken END)) AS ts
        FROM marked WHERE is_peak GROUP BY sensor, usid)
    SELECT sensor, usid, action, count(*) AS samples, count(*) FILTER (is_peak) AS peaks, count(is_step) AS step_count
    FROM marked LEFT JOIN steps USING (sensor, usid, ts) GROUP BY ALL
"""

SIGNAL_DOWNSAMPLE = f"""
    SELECT sensor, usid, {_period_sql(10**9)} AS second_no, count(*) AS samples, arg_min(m, ts) AS first_magnitude,
           arg_max(m, ts) AS last_magnitude, min(m) AS min_magnitude, max(m) AS max_magnitude
    FROM {DISTINCT_COMPLETE} GROUP BY ALL
"""

MOTION_FRAME_STATS = f"""
    SELECT sensor, usid, action, {_period_sql(2 * 10**9)} AS frame_no, count(*) AS samples,
           avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(m) AS avg_magnitude, avg({AREA}) AS sma,
           {", ".join(f"stddev_pop({axis}) AS std_{axis}" for axis in "xyz")},
           {", ".join(f"max({axis}) - min({axis}) AS range_{axis}" for axis in "xyz")}
    FROM {DISTINCT_COMPLETE} GROUP BY ALL HAVING count(*) >= 10
"""

DOMINANT_FREQUENCY = f"""
    WITH centred AS (
        SELECT sensor, usid, frame_no, (ts - frame_no::HUGEINT * 4000000000) / 1e9 AS t, m - avg(m) OVER frame AS d
        FROM (SELECT *, {_period_sql(4 * 10**9)} AS frame_no FROM {DISTINCT_COMPLETE})
        WINDOW frame AS (PARTITION BY sensor, usid, frame_no)
        QUALIFY count(*) OVER frame >= 20 AND max(m) OVER frame - min(m) OVER frame > 1e-6),
    powers AS (
        SELECT sensor, usid, frame_no, f, count(*) AS samples,
               (sum(d * cos(2 * pi() * f * t)) ^ 2 + sum(d * sin(2 * pi() * f * t)) ^ 2) / count(*) AS power
        FROM (SELECT *, unnest(range(1, 20)) / 4 AS f FROM centred) GROUP BY ALL)
    SELECT sensor, usid, frame_no, samples, min(f) FILTER (power >= peak * (1 - 1e-9)) AS frequency,
           max(power) AS peak_power, max(power) / sum(power) AS power_share
    FROM (SELECT *, max(power) OVER (PARTITION BY sensor, usid, frame_no) AS peak FROM powers) GROUP BY ALL
"""

SIMILAR_WEARERS_APPROX = f"""
    WITH profiles AS (
        SELECT sensor, action, usid, [avg(x), avg(y), avg(z), stddev_pop(x), stddev_pop(y), stddev_pop(z)] AS vector
        FROM {_COMPLETE} WHERE {ACCELEROMETER} GROUP BY ALL HAVING count(*) >= 20)
    SELECT sensor, action, usid,
           (row_number() OVER (PARTITION BY sensor, action, usid ORDER BY distance, neighbour_usid))::INTEGER AS place,
           neighbour_usid, distance
    FROM (SELECT sensor, action, a.usid, b.usid AS neighbour_usid, list_distance(a.vector, b.vector) AS distance
          FROM profiles a JOIN profiles b USING (sensor, action) WHERE a.usid <> b.usid)
    QUALIFY place <= 5
"""

ACTIVITY_INTENSITY = f"""
    SELECT sensor, usid,
           CASE WHEN enmo < 0.045 THEN 'sedentary' WHEN enmo < 0.1 THEN 'light' WHEN enmo < 0.43 THEN 'moderate'
                ELSE 'vigorous' END AS intensity,
           sum(covered) / 1e9 AS seconds, sum(covered * enmo) / sum(covered) AS mean_enmo
    FROM (SELECT sensor, usid, avg(greatest(m / 9.80665 - 1, 0)) AS enmo,
                 sum(if(ahead <= 5e8, ahead, behind)) AS covered
          FROM (SELECT *, lead(ts) OVER series - ts::HUGEINT AS ahead, ts::HUGEINT - lag(ts) OVER series AS behind
                FROM {DISTINCT_COMPLETE} WHERE {ACCELEROMETER} {_SERIES})
          WHERE least(ahead, behind) <= 5e8 GROUP BY sensor, usid, {_period_sql(2_000_000_000)})
    GROUP BY ALL
"""

ACCELEROMETER_CALIBRATION = f"""
    SELECT sensor, usid, count(*) AS still_frames, sum(samples * avg_magnitude) / sum(samples) AS resting_magnitude,
           resting_magnitude / 9.80665 - 1 AS gain_error
    FROM (SELECT *, greatest(range_x, range_y, range_z) AS widest FROM ({MOTION_FRAME_STATS}))
    WHERE {ACCELEROMETER} AND widest > 0 AND widest < 1 GROUP BY sensor, usid
"""

DEVICE_CLOCK_SYNC = f"""
    WITH kept AS (
        SELECT *, split_part(sensor, '_', 1) AS device, {_period_sql(1_000)} AS device_time,
               ts::HUGEINT - lag(ts) OVER (PARTITION BY usid, device ORDER BY ts) AS gap
        FROM {_DISTINCT} WHERE regexp_full_match(sensor, '(phone|watch)_(accel|gyro)')),
    recorded AS (
        SELECT *, max(if(gap <= 5000000000, NULL, ts)) OVER (PARTITION BY usid, device ORDER BY ts) AS recording_ts
        FROM kept)
    SELECT msg_id, sensor, usid, device, ts, recording_ts,
           quantile_disc(epoch_us(arrival_ts) - device_time, 0.5) OVER recording AS offset_us,
           make_timestamp(device_time + offset_us) AS synced_at
    FROM recorded WINDOW recording AS (PARTITION BY usid, device, recording_ts)
"""
