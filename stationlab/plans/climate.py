"""Queries and jobs that judge readings and describe the climate.

Each function takes a session and the folder holding the archive's tables.
The ``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import anomalies, history, indices, quality, rainfall, weather, zones
from stationlab.operators import observations as obs
from stationlab.operators.geo import located
from stationlab.plans import sql
from stationlab.session import work_dir
from stationlab.sinks.files import write_partitioned
from stationlab.sources import tables


def _write_by_year(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a table partitioned by the year of their date; returns it read back."""
    write_partitioned(rows.withColumn("year", F.year("obs_date")), path, ["year"])
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def reading_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table, every version of each reading with the time it was current; returns it."""
    return _write_by_year(history.reading_versions(tables.raw_daily(spark, root)), work_dir(spark, "reading-history"))


READING_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, obs_date, element, loaded_at
    ORDER BY value DESC NULLS LAST, measurement_flag DESC NULLS LAST, quality_flag DESC NULLS LAST,
             source_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
  FROM ({sql.DAILY_TYPED}) WHERE obs_date IS NOT NULL
), content AS (
  SELECT *, concat_ws('|', coalesce(CAST(value AS VARCHAR), '-'), coalesce(measurement_flag, '--'), coalesce(quality_flag, '--'),
                      coalesce(source_flag, '--'), coalesce(obs_time, '--')) AS content
  FROM ranked WHERE rn = 1
), changes AS (
  SELECT *, lag(content) OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at) AS before FROM content
)
SELECT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at) AS valid_to
FROM changes WHERE before IS DISTINCT FROM content
"""


def neighbour_temperature_check(spark: SparkSession, root: str) -> DataFrame:
    """Every maximum temperature beside the mean of the stations within 100 km on the same day."""
    return quality.neighbour_differences(tables.raw_daily(spark, root), located(tables.unique_stations(spark, root)))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH s AS (SELECT * FROM ({sql.UNIQUE_STATIONS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.station_id, b.station_id AS other FROM s a JOIN s b ON a.station_id <> b.station_id
  WHERE {sql.haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 100000
), r AS (SELECT * FROM ({sql.CLEAN_READINGS}) WHERE element = 'TMAX')
SELECT r.station_id, r.obs_date, r.value, count(*) AS neighbour_count, avg(n.value) AS neighbour_mean, r.value - avg(n.value) AS difference
FROM r JOIN pairs p ON r.station_id = p.station_id JOIN r n ON n.station_id = p.other AND n.obs_date = r.obs_date
GROUP BY r.station_id, r.obs_date, r.value
"""


def quality_check_run(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings that are still suspect: contradictions, stuck sensors, outliers, and snow in warm weather."""
    return quality.suspect_readings(tables.raw_daily(spark, root))


QUALITY_CHECK_RUN_SQL = f"""
WITH r AS (SELECT * FROM ({sql.CLEAN_READINGS}) WHERE element IN ('TMAX', 'TMIN', 'SNOW')),
t AS (SELECT * FROM r WHERE element <> 'SNOW'),
days AS (
  SELECT station_id, obs_date, max(value) FILTER (WHERE element = 'TMAX') AS tmax, max(value) FILTER (WHERE element = 'TMIN') AS tmin
  FROM r GROUP BY ALL
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, element ORDER BY obs_date)
          - row_number() OVER (PARTITION BY station_id, element, value ORDER BY obs_date) AS island FROM t
), runs AS (SELECT *, count(*) OVER (PARTITION BY station_id, element, value, island) AS run FROM islands),
months AS (
  SELECT station_id, element, month(obs_date) AS month, avg(value) AS mean, stddev_samp(value) AS spread
  FROM t GROUP BY ALL HAVING min(value) < max(value)
)
SELECT station_id, obs_date, element, 'I' AS check_code, value FROM t JOIN days USING (station_id, obs_date) WHERE tmax < tmin
UNION ALL SELECT station_id, obs_date, element, 'K', value FROM runs WHERE run >= 10
UNION ALL SELECT t.station_id, obs_date, t.element, 'O', value FROM t JOIN months m
  ON t.station_id = m.station_id AND t.element = m.element AND month(obs_date) = m.month WHERE abs(value - mean) > 4 * spread
UNION ALL SELECT station_id, obs_date, element, 'W', value FROM r JOIN days USING (station_id, obs_date)
  WHERE element = 'SNOW' AND value > 0 AND tmin >= 70
"""


def climate_indices(spark: SparkSession, root: str) -> DataFrame:
    """The usual yearly climate indices of every station."""
    return indices.yearly_indices(tables.raw_daily(spark, root))


def _days_sql(element: str, test: str) -> str:
    return f"CASE WHEN count(*) FILTER (WHERE element = '{element}') > 0 THEN count(*) FILTER (WHERE element = '{element}' AND {test}) END"


CLIMATE_INDICES_SQL = f"""
WITH r AS (SELECT *, CAST(year(obs_date) AS INTEGER) AS year FROM ({sql.CLEAN_READINGS}) WHERE element IN ('TMAX', 'TMIN', 'PRCP')),
islands AS (
  SELECT station_id, year, value >= 10 AS wet,
         obs_date - CAST(row_number() OVER (PARTITION BY station_id, year, value >= 10 ORDER BY obs_date) AS INTEGER) AS island
  FROM r WHERE element = 'PRCP'
), runs AS (SELECT station_id, year, wet, island, count(*) AS days FROM islands GROUP BY ALL),
spells AS (
  SELECT station_id, year, coalesce(max(days) FILTER (WHERE NOT wet), 0) AS dry, coalesce(max(days) FILTER (WHERE wet), 0) AS wet
  FROM runs GROUP BY ALL
)
SELECT station_id, year, count(*) FILTER (WHERE element = 'TMAX') AS tmax_days, count(*) FILTER (WHERE element = 'TMIN') AS tmin_days,
       count(*) FILTER (WHERE element = 'PRCP') AS prcp_days,
       {_days_sql('TMIN', 'value < 0')} AS frost_days, {_days_sql('TMAX', 'value < 0')} AS icing_days,
       {_days_sql('TMAX', 'value > 250')} AS summer_days, {_days_sql('TMIN', 'value > 200')} AS tropical_nights,
       {_days_sql('PRCP', 'value >= 100')} AS heavy_rain_days, max(value) FILTER (WHERE element = 'PRCP') / 10 AS wettest_day_mm,
       any_value(dry) AS longest_dry_spell, any_value(wet) AS longest_wet_spell
FROM r LEFT JOIN spells USING (station_id, year) GROUP BY station_id, year
"""

# Monthly anomalies of maximum temperature per station.
_ANOMALIES_SQL = f"""
SELECT station_id, year, month, mean - avg(mean) OVER (PARTITION BY station_id, month) AS anomaly FROM (
  SELECT station_id, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, avg(value / 10) AS mean
  FROM ({sql.CLEAN_READINGS}) WHERE element = 'TMAX' GROUP BY ALL
) QUALIFY count(*) OVER (PARTITION BY station_id, month) > 1
"""


def temperature_anomaly_series(spark: SparkSession, root: str) -> DataFrame:
    """The worldwide monthly temperature anomaly, each part of the globe weighted by its area."""
    return anomalies.worldwide_anomalies(tables.raw_daily(spark, root), tables.unique_stations(spark, root))


TEMPERATURE_ANOMALY_SERIES_SQL = f"""
WITH cells AS (
  SELECT year, month, least(floor((latitude + 90) / 5), 35) AS lat_cell, floor((longitude + 180) / 5) % 72 AS lon_cell,
         count(*) AS stations, avg(anomaly) AS anomaly
  FROM ({_ANOMALIES_SQL}) JOIN ({sql.UNIQUE_STATIONS}) USING (station_id)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT year, month, CAST(sum(stations) AS BIGINT) AS station_count, count(*) AS cell_count,
       sum(anomaly * cos(radians(lat_cell * 5 - 87.5))) / sum(cos(radians(lat_cell * 5 - 87.5))) AS anomaly_c
FROM cells GROUP BY year, month
"""


def station_temperature_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each station warms or cools, in °C per decade."""
    return anomalies.warming_trends(tables.raw_daily(spark, root))


STATION_TEMPERATURE_TRENDS_SQL = f"""
SELECT station_id, min(year) AS first_year, max(year) AS last_year, count(*) AS year_count, 10 * regr_slope(anomaly, year) AS trend_c_per_decade
FROM (SELECT station_id, year, avg(anomaly) AS anomaly FROM ({_ANOMALIES_SQL}) GROUP BY ALL) GROUP BY station_id HAVING count(*) > 1
"""


def station_break_detection(spark: SparkSession, root: str) -> DataFrame:
    """When each station's temperatures shifted most against its neighbours', and whether that is a break."""
    return anomalies.station_breaks(tables.raw_daily(spark, root), located(tables.unique_stations(spark, root)))


STATION_BREAK_DETECTION_SQL = f"""
WITH a AS (
  SELECT station_id, make_date(year, month, 1) AS date, anomaly, latitude, longitude
  FROM ({_ANOMALIES_SQL}) JOIN ({sql.UNIQUE_STATIONS}) USING (station_id) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), s AS (SELECT DISTINCT station_id, latitude, longitude FROM a),
pairs AS (
  SELECT a.station_id, b.station_id AS other, {sql.haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance
  FROM s a JOIN s b ON a.station_id <> b.station_id WHERE distance <= 500000
  QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY distance, b.station_id) <= 10
), x AS (
  SELECT a.station_id, a.date, a.anomaly - avg(n.anomaly) AS x
  FROM a JOIN pairs p ON a.station_id = p.station_id JOIN a n ON n.station_id = p.other AND n.date = a.date GROUP BY a.station_id, a.date, a.anomaly
), z AS (
  SELECT *, (x - avg(x) OVER s) / stddev_samp(x) OVER s AS z, count(*) OVER s AS n, row_number() OVER (PARTITION BY station_id ORDER BY date) AS k
  FROM x WINDOW s AS (PARTITION BY station_id) QUALIFY count(*) OVER s >= 10 AND max(x) OVER s - min(x) OVER s > 0.000001
), t AS (
  SELECT c.station_id, c.k, any_value(c.n) AS n,
         c.k * pow(avg(z.z) FILTER (WHERE z.k <= c.k), 2) + (any_value(c.n) - c.k) * pow(avg(z.z) FILTER (WHERE z.k > c.k), 2) AS t,
         min(z.date) FILTER (WHERE z.k > c.k) AS next, avg(z.x) FILTER (WHERE z.k > c.k) - avg(z.x) FILTER (WHERE z.k <= c.k) AS shift
  FROM z c JOIN z ON z.station_id = c.station_id WHERE c.k < c.n GROUP BY c.station_id, c.k
), best AS (SELECT *, max(t) OVER (PARTITION BY station_id) AS top FROM t)
SELECT station_id, n AS month_count, next AS break_month, t AS statistic, shift AS shift_c, t > 9 AS is_break
FROM best WHERE t >= top - 0.000001 QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY k) = 1
"""


def unusual_temperature_days(spark: SparkSession, root: str) -> DataFrame:
    """Days that are unusually warm and nights that are unusually cold for the station and the season, per year."""
    return indices.unusual_days(tables.raw_daily(spark, root))


UNUSUAL_TEMPERATURE_DAYS_SQL = f"""
WITH r AS (
  SELECT station_id, element, obs_date, CAST(year(obs_date) AS INTEGER) AS year, value,
         dayofyear(obs_date) - CASE WHEN dayofyear(make_date(year(obs_date), 12, 31)) = 366 AND dayofyear(obs_date) >= 60 THEN 1 ELSE 0 END AS day
  FROM ({sql.CLEAN_READINGS}) WHERE element IN ('TMAX', 'TMIN')
), judged AS (
  SELECT r.station_id, r.element, r.year, r.obs_date,
         10 * count(*) FILTER (WHERE CASE WHEN r.element = 'TMAX' THEN p.value < r.value ELSE p.value > r.value END) >= 9 * count(*) AS unusual
  FROM r JOIN r p ON p.station_id = r.station_id AND p.element = r.element
   AND least(abs(p.day - r.day), 365 - abs(p.day - r.day)) <= 2 GROUP BY ALL
)
SELECT station_id, year, count(*) FILTER (WHERE element = 'TMAX') AS tmax_days, {_days_sql('TMAX', 'unusual')} AS warm_days,
       count(*) FILTER (WHERE element = 'TMIN') AS tmin_days, {_days_sql('TMIN', 'unusual')} AS cold_nights
FROM judged GROUP BY station_id, year
"""


def daily_weather_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily weather table, one row per station and day with the elements in real units; returns it."""
    days = weather.daily_weather(tables.raw_daily(spark, root), tables.unique_stations(spark, root))
    return _write_by_year(days, work_dir(spark, "daily-weather"))


DAILY_WEATHER_TABLE_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, max(value) FILTER (WHERE element = 'PRCP') / 10 AS prcp_mm, max(value) FILTER (WHERE element = 'SNOW') AS snow_mm,
         max(value) FILTER (WHERE element = 'SNWD') AS snwd_mm, max(value) FILTER (WHERE element = 'TMAX') / 10 AS tmax_c,
         max(value) FILTER (WHERE element = 'TMIN') / 10 AS tmin_c
  FROM ({sql.CLEAN_READINGS}) WHERE element IN ('PRCP', 'SNOW', 'SNWD', 'TMAX', 'TMIN') GROUP BY ALL
)
SELECT station_id, obs_date, latitude, longitude, nullif(elevation, -999.9) AS elevation_m, prcp_mm, snow_mm, snwd_mm, tmax_c, tmin_c
FROM days LEFT JOIN ({sql.UNIQUE_STATIONS}) USING (station_id)
"""


def gridded_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily worldwide grid of maximum temperatures as a table; returns it."""
    grid = weather.gridded_temperature(tables.raw_daily(spark, root), tables.unique_stations(spark, root))
    return _write_by_year(grid, work_dir(spark, "daily-grid"))


GRIDDED_DAILY_TEMPERATURE_SQL = f"""
WITH cells AS (
  SELECT CAST(a.i * 2 - 89 AS DOUBLE) AS cell_latitude, CAST(b.i * 2 - 179 AS DOUBLE) AS cell_longitude FROM range(90) a(i), range(180) b(i)
), pairs AS (
  SELECT station_id, cell_latitude, cell_longitude, {sql.haversine('latitude', 'longitude', 'cell_latitude', 'cell_longitude')} AS distance
  FROM ({sql.UNIQUE_STATIONS}), cells
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND distance <= 400000
), taken AS (
  SELECT obs_date, cell_latitude, cell_longitude, distance, value / 10 AS value
  FROM ({sql.CLEAN_READINGS}) JOIN pairs USING (station_id) WHERE element = 'TMAX'
  QUALIFY row_number() OVER (PARTITION BY obs_date, cell_latitude, cell_longitude ORDER BY distance, station_id) <= 4
)
SELECT obs_date, cell_latitude, cell_longitude, count(*) AS station_count, min(distance) AS nearest_m,
       coalesce(avg(value) FILTER (WHERE distance = 0), sum(value / pow(distance, 2)) FILTER (WHERE distance > 0)
         / sum(1 / pow(distance, 2)) FILTER (WHERE distance > 0)) AS tmax_c
FROM taken GROUP BY ALL
"""


def climate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly normals of every station as a table and classify the stations into climate zones."""
    path = work_dir(spark, "monthly-normals")
    zones.monthly_normals(tables.raw_daily(spark, root)).write.parquet(path)
    return zones.climate_zones(spark.read.parquet(path))


CLIMATE_ZONES_SQL = f"""
WITH m AS (
  SELECT station_id, month, (avg(value) FILTER (WHERE element = 'TMAX') + avg(value) FILTER (WHERE element = 'TMIN')) / 20 AS t,
         avg(value) FILTER (WHERE element = 'PRCP') / 10 * CASE WHEN month = 2 THEN 28 WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END AS p
  FROM (SELECT *, month(obs_date) AS month FROM ({sql.CLEAN_READINGS})) GROUP BY station_id, month
), y AS (
  SELECT station_id, avg(t) AS mean_temp_c, sum(p) AS annual_prcp_mm, min(t) AS coldest, max(t) AS warmest,
         CASE WHEN avg(t) FILTER (WHERE month NOT BETWEEN 4 AND 9) > avg(t) FILTER (WHERE month BETWEEN 4 AND 9)
              THEN sum(p) FILTER (WHERE month NOT BETWEEN 4 AND 9) ELSE sum(p) FILTER (WHERE month BETWEEN 4 AND 9) END AS warm
  FROM m WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY station_id HAVING count(*) = 12
)
SELECT station_id, mean_temp_c, annual_prcp_mm,
       CASE WHEN warmest < 10 THEN 'E'
            WHEN annual_prcp_mm < 20 * mean_temp_c + CASE WHEN warm >= 0.7 * annual_prcp_mm THEN 280 WHEN warm <= 0.3 * annual_prcp_mm THEN 0 ELSE 140 END THEN 'B'
            WHEN coldest >= 18 THEN 'A' WHEN coldest > 0 THEN 'C' ELSE 'D' END AS zone
FROM y
"""


def drought_index_series(spark: SparkSession, root: str) -> DataFrame:
    """How dry or wet every station's last three months were, compared with the same season in other years."""
    return rainfall.drought_index(tables.raw_daily(spark, root))


def rain_return_levels(spark: SparkSession, root: str) -> DataFrame:
    """The daily rain that every station exceeds once in 10, 50 and 100 years."""
    return rainfall.return_levels(tables.raw_daily(spark, root))


RAIN_RETURN_LEVELS_SQL = f"""
WITH y AS (
  SELECT station_id, max(value) / 10 AS x FROM ({sql.CLEAN_READINGS}) WHERE element = 'PRCP' GROUP BY station_id, year(obs_date)
), i AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY x) AS i FROM y),
s AS (
  SELECT station_id, count(*) AS n, max(x) AS highest, avg(x) AS m, (2 * sum((i - 1) * x) / (count(*) * (count(*) - 1)) - avg(x)) / ln(2) AS s
  FROM i GROUP BY station_id HAVING count(*) >= 5
)
SELECT station_id, n AS year_count, highest AS highest_mm, m - 0.5772156649 * s - s * ln(-ln(1 - 1 / 10)) AS level_10_mm,
       m - 0.5772156649 * s - s * ln(-ln(1 - 1 / 50)) AS level_50_mm, m - 0.5772156649 * s - s * ln(-ln(1 - 1 / 100)) AS level_100_mm
FROM s
"""


def archive_storage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes and rows of each yearly file, also of files that are unlisted or empty."""
    return obs.storage_profile(tables.read_table(spark, root, tables.ARCHIVE_FILES), tables.raw_daily(spark, root))


ARCHIVE_STORAGE_PROFILE_SQL = """
WITH files AS (
  SELECT source_file, CAST(sum(byte_size) AS BIGINT) AS byte_size, count(*) FILTER (WHERE byte_size IS NULL) AS unknown_pieces
  FROM archive_files GROUP BY source_file
), rows AS (SELECT source_file, count(*) AS row_count FROM daily_obs GROUP BY source_file)
SELECT coalesce(f.source_file, r.source_file) AS source_file, f.source_file IS NOT NULL AS is_listed, byte_size,
       coalesce(unknown_pieces, 0) AS unknown_pieces, coalesce(row_count, 0) AS row_count
FROM files f FULL JOIN rows r ON f.source_file = r.source_file
"""
