"""DuckDB SQL equivalents of the weather queries, over views named after the recorded tables."""

from __future__ import annotations

from stridewind.plans.core.sql import PROVINCE_MEASURES
from stridewind.plans.ingest.sql import WEATHER_CLEAN_CELLS, clean_cells_sql, strip_sql
from stridewind.schemas import WEATHER_FIELDS

_BY_DATE = "WINDOW by_date AS (PARTITION BY indicativo ORDER BY fecha)"

WEATHER_DAILY_MERGE = f"""
    SELECT day AS fecha, {", ".join(WEATHER_FIELDS)}, row_no
    FROM (SELECT *, TRY_CAST(regexp_extract({strip_sql("fecha")}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AS DATE) AS day
          FROM ({clean_cells_sql("weather_daily_cells", "row_no, fecha")}))
    WHERE day >= DATE '0001-01-01' AND indicativo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY indicativo, day ORDER BY row_no DESC) = 1
"""
_DAYS = f"WITH days AS MATERIALIZED ({WEATHER_DAILY_MERGE})"
_EXTREMES = dict.fromkeys(["tmin", "tmax", "presmin", "presmax"], "double")
_DAYS_WITH_EXTREMES = f"""
    WITH days AS MATERIALIZED (
        SELECT * FROM ({WEATHER_DAILY_MERGE})
        JOIN ({clean_cells_sql("weather_daily_cells", "row_no", _EXTREMES)}) USING (row_no))
"""

STATION_HISTORY = f"""
    {_DAYS},
    described AS (
        SELECT *, row_number() OVER by_date
                  - row_number() OVER (PARTITION BY indicativo, nombre, provincia, altitud ORDER BY fecha) AS stretch
        FROM days WHERE nombre IS NOT NULL AND provincia IS NOT NULL AND altitud IS NOT NULL {_BY_DATE})
    SELECT indicativo, min(fecha) AS valid_from,
           lead(min(fecha)) OVER (PARTITION BY indicativo ORDER BY min(fecha)) AS valid_to,
           nombre, provincia, altitud, count(*) AS day_count
    FROM described GROUP BY indicativo, nombre, provincia, altitud, stretch
"""

STATION_COMPLETENESS = f"""
    {_DAYS}
    SELECT indicativo, min(fecha) AS first_day, max(fecha) AS last_day, count(*) AS reported_days,
           max(fecha) - min(fecha) + 1 - count(*) AS missing_days, coalesce(max(gap), 0) AS longest_gap,
           first(fecha + 1 ORDER BY gap DESC, fecha) FILTER (gap > 0) AS gap_start,
           count(tmed) AS tmed_days, count(prec) AS prec_days, count(racha) AS racha_days
    FROM (SELECT *, lead(fecha) OVER by_date - fecha - 1 AS gap FROM days {_BY_DATE}) GROUP BY indicativo
"""

STATION_LINEAGE = f"""
    WITH RECURSIVE names AS MATERIALIZED (
        SELECT DISTINCT indicativo, nombre, provincia FROM ({WEATHER_CLEAN_CELLS}) WHERE indicativo IS NOT NULL),
    reached(indicativo, other) AS (
        SELECT indicativo, indicativo FROM names
        UNION
        SELECT r.indicativo, b.indicativo
        FROM reached r JOIN names a ON a.indicativo = r.other JOIN names b USING (nombre, provincia))
    SELECT indicativo, min(other) AS site_id, count(*) AS site_codes FROM reached GROUP BY indicativo
"""

TEMPERATURE_GAP_FILL = f"""
    {_DAYS},
    observed AS (
        SELECT *, lead(fecha) OVER by_date - fecha AS span, lead(tmed) OVER by_date AS next_tmed
        FROM days WHERE tmed IS NOT NULL {_BY_DATE})
    SELECT indicativo, fecha, tmed, false AS filled FROM observed
    UNION ALL
    SELECT indicativo, fecha + ahead::INTEGER, (tmed * (span - ahead) + next_tmed * ahead) / span, true
    FROM (SELECT *, unnest(range(1, span)) AS ahead FROM observed WHERE span <= 6)
"""

TEMPERATURE_BUDDY_CHECK = f"""
    {_DAYS}
    SELECT indicativo, fecha, provincia, tmed, count(*) OVER buddies AS stations,
           median(sea_level) OVER buddies AS province_median, sea_level - province_median AS deviation
    FROM (SELECT *, tmed + 0.0065::DOUBLE * altitud AS sea_level FROM days)
    WHERE provincia IS NOT NULL AND sea_level IS NOT NULL
    WINDOW buddies AS (PARTITION BY provincia, fecha)
    QUALIFY stations >= 3 AND round(abs(deviation), 6) > 6
"""

TEMPERATURE_ANOMALIES = f"""
    {_DAYS}
    SELECT a.indicativo, a.fecha, a.tmed, CASE WHEN count(*) >= 10 THEN avg(b.tmed) END AS tmed_normal,
           a.tmed - tmed_normal AS anomaly,
           CASE WHEN count(*) >= 10 THEN avg((b.tmed < a.tmed)::INTEGER) END AS colder_share
    FROM days a JOIN days b ON a.indicativo = b.indicativo AND month(a.fecha) = month(b.fecha)
    WHERE a.tmed IS NOT NULL AND b.tmed IS NOT NULL GROUP BY 1, 2, 3
"""

LAPSE_RATE_FIT = f"""
    {_DAYS}
    SELECT provincia, month(fecha)::INTEGER AS month_no, count(*) AS day_count,
           regr_intercept(tmed, altitud / 1000) AS sea_level_tmed, regr_slope(tmed, altitud / 1000) AS lapse_per_km,
           CASE WHEN min(tmed) < max(tmed) THEN regr_r2(tmed, altitud / 1000) END AS r_squared
    FROM days WHERE provincia IS NOT NULL AND tmed BETWEEN -50 AND 60 AND altitud BETWEEN -500 AND 9000
    GROUP BY 1, 2 HAVING count(*) >= 30 AND count(DISTINCT altitud) >= 2
"""

PROVINCE_DAILY_STATS = (
    f"{_DAYS} SELECT provincia, fecha, {PROVINCE_MEASURES} FROM days GROUP BY ALL"
)

STATION_MONTHLY_CLIMATE = f"""
    {_DAYS}
    SELECT indicativo, date_trunc('month', fecha)::DATE AS month_start, count(*) AS day_count, avg(tmed) AS tmed_mean,
           avg(hrmedia) AS hrmedia_mean, avg(velmedia) AS velmedia_mean, sum(prec) AS prec_total, sum(sol) AS sol_total,
           max(racha) AS racha_max, sum(greatest(18 - tmed, 0)) FILTER (tmed IS NOT NULL) AS heating_degree_days,
           count(*) FILTER (prec >= 1) AS rain_days
    FROM days GROUP BY ALL
"""

DRY_SPELLS = f"""
    {_DAYS},
    spells AS (
        SELECT indicativo, min(fecha) AS first_day, max(fecha) AS last_day, count(*) AS day_count
        FROM (SELECT *, fecha - (row_number() OVER by_date)::INTEGER AS spell FROM days WHERE prec < 1 {_BY_DATE})
        GROUP BY indicativo, spell HAVING count(*) >= 10)
    SELECT s.*, coalesce(d.prec >= 1, false) AS ended_by_rain
    FROM spells s LEFT JOIN days d ON d.indicativo = s.indicativo AND d.fecha = s.last_day + 1
"""

ROLLING_RAINFALL = f"""
    {_DAYS}
    SELECT a.indicativo, a.fecha,
           coalesce(sum(b.prec) FILTER (a.fecha - b.fecha < 7), 0) AS prec_7d,
           coalesce(sum(b.prec) FILTER (a.fecha - b.fecha < 30), 0) AS prec_30d,
           coalesce(sum(b.prec) FILTER (year(a.fecha) = year(b.fecha)), 0) AS prec_year,
           count(b.prec) FILTER (a.fecha - b.fecha < 30) AS measured_30d
    FROM days a JOIN days b ON a.indicativo = b.indicativo AND b.fecha <= a.fecha GROUP BY 1, 2
"""

PROVINCE_GUST_RECORDS = f"""
    {_DAYS}
    SELECT provincia, year(fecha)::INTEGER AS obs_year,
           (row_number() OVER (PARTITION BY provincia, obs_year
                               ORDER BY racha DESC, fecha, indicativo))::INTEGER AS place,
           indicativo, nombre, fecha, racha
    FROM days WHERE racha IS NOT NULL QUALIFY place <= 5
"""

WIND_ROSE = """
    SELECT indicativo,
           CASE WHEN dir = 99 THEN 'VAR' WHEN dir <= 2 OR dir >= 34 THEN 'N' WHEN dir <= 6 THEN 'NE'
                WHEN dir <= 11 THEN 'E' WHEN dir <= 15 THEN 'SE' WHEN dir <= 20 THEN 'S' WHEN dir <= 24 THEN 'SW'
                WHEN dir <= 29 THEN 'W' ELSE 'NW' END AS sector,
           count(*) AS readings, count(*) / sum(count(*)) OVER (PARTITION BY indicativo) AS share,
           avg(velmedia) AS velmedia_mean, max(racha) AS racha_max
    FROM (SELECT DISTINCT * FROM weather_readings)
    WHERE indicativo IS NOT NULL AND (dir BETWEEN 1 AND 36 OR dir = 99) GROUP BY 1, 2
"""

HEAT_WAVES = f"""
    {_DAYS_WITH_EXTREMES},
    hot AS (
        SELECT a.indicativo, a.fecha, a.tmax FROM days a JOIN days b USING (indicativo)
        WHERE a.tmax BETWEEN -60 AND 60 AND b.tmax BETWEEN -60 AND 60
        GROUP BY ALL HAVING 10 * count(*) FILTER (b.tmax < a.tmax) >= 9 * count(*))
    SELECT indicativo, min(fecha) AS first_day, max(fecha) AS last_day, count(*) AS day_count, max(tmax) AS peak_tmax
    FROM (SELECT *, fecha - (row_number() OVER by_date)::INTEGER AS spell FROM hot {_BY_DATE})
    GROUP BY indicativo, spell HAVING count(*) >= 3
"""

WEATHER_CONSISTENCY_FAULTS = f"""
    {_DAYS_WITH_EXTREMES}
    SELECT indicativo, fecha, row_no, rule FROM (
        SELECT *, 'minimum_above_maximum' AS rule FROM days WHERE tmin > tmax
        UNION ALL SELECT *, 'mean_outside_extremes' FROM days WHERE tmed NOT BETWEEN tmin AND tmax
        UNION ALL SELECT *, 'pressure_reversed' FROM days WHERE presmin > presmax
        UNION ALL SELECT *, 'wind_above_gust' FROM days WHERE velmedia > racha
        UNION ALL SELECT *, 'negative_rain' FROM days WHERE prec < 0
        UNION ALL SELECT *, 'humidity_out_of_range' FROM days WHERE hrmedia < 0 OR hrmedia > 100
        UNION ALL SELECT *, 'sunshine_out_of_range' FROM days WHERE sol < 0 OR sol > 24)
"""

PROVINCE_SPELLINGS = f"""
    SELECT *, first_value(provincia) OVER (
                  PARTITION BY lower(strip_accents(provincia)) ORDER BY row_count DESC, provincia) AS usual_spelling
    FROM (SELECT provincia, count(*) AS row_count FROM ({WEATHER_CLEAN_CELLS}) WHERE provincia IS NOT NULL GROUP BY 1)
"""

REFERENCE_STATIONS = f"""
    {_DAYS},
    usable AS (SELECT * FROM days WHERE provincia IS NOT NULL AND tmed BETWEEN -50 AND 60),
    changes AS (
        SELECT provincia, indicativo, a.fecha, a.tmed - b.tmed AS change
        FROM usable a JOIN usable b USING (provincia, indicativo) WHERE a.fecha = b.fecha + 1),
    pairs AS (
        SELECT provincia, a.indicativo, b.indicativo AS reference_code, count(*) AS shared_days,
               corr(a.change, b.change) AS correlation
        FROM changes a JOIN changes b USING (provincia, fecha) WHERE a.indicativo <> b.indicativo GROUP BY ALL
        HAVING count(*) >= 30 AND least(max(a.change) - min(a.change), max(b.change) - min(b.change)) > 1e-6)
    SELECT provincia, indicativo, (row_number() OVER best)::INTEGER AS place, reference_code, shared_days, correlation
    FROM pairs WINDOW best AS (PARTITION BY provincia, indicativo ORDER BY round(correlation, 9) DESC, reference_code)
    QUALIFY place <= 5
"""
