"""SQL fragments stating how the archive tables parse, written for DuckDB.

Each query's expected-result SQL runs over the raw tables registered as views
under their own names (daily_obs, station_lines, inventory_lines,
country_lines, state_lines). These fragments restate the parsing rules
once, so every query's expected-result SQL parses the same way the library does.
"""

from __future__ import annotations


def _text(start: int, length: int) -> str:
    return f"nullif(trim(substr(line, {start}, {length})), '')"


def _number(start: int, length: int) -> str:
    field = f"trim(substr(line, {start}, {length}))"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({field} AS DOUBLE) END"


def _integer(start: int, length: int) -> str:
    field = f"trim(substr(line, {start}, {length}))"
    return f"TRY_CAST(CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN {field} END AS INTEGER)"


# Parsed stations.
STATIONS = f"""
SELECT {_text(1, 11)} AS station_id,
       {_number(13, 8)} AS latitude,
       {_number(22, 9)} AS longitude,
       {_number(32, 6)} AS elevation,
       {_text(39, 2)} AS state_code,
       {_text(42, 30)} AS station_name,
       {_text(73, 3)} AS gsn_flag,
       {_text(77, 3)} AS hcn_crn_flag,
       {_text(81, 5)} AS wmo_id
FROM station_lines
"""

# Parsed inventory rows, repeats kept.
INVENTORY = f"""
SELECT {_text(1, 11)} AS station_id,
       {_number(13, 8)} AS latitude,
       {_number(22, 9)} AS longitude,
       {_text(32, 4)} AS element,
       {_integer(37, 4)} AS first_year,
       {_integer(42, 4)} AS last_year
FROM inventory_lines
"""

# Parsed countries.
COUNTRIES = f"""
SELECT {_text(1, 2)} AS country_code, {_text(4, 47)} AS country_name FROM country_lines
"""

# Parsed states.
STATES = f"""
SELECT {_text(1, 2)} AS state_code, {_text(4, 47)} AS state_name FROM state_lines
"""

# A date only for eight digits forming a valid calendar date.
OBS_DATE = "CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END"

# A decimal value: optional sign, digits, optional fraction.
VALUE = "CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(value) AS DOUBLE) END"

# Typed daily readings with provenance and problem code.
DAILY_TYPED = f"""
SELECT nullif(trim(station_id), '') AS station_id,
       {OBS_DATE} AS obs_date,
       CAST(year({OBS_DATE}) AS INTEGER) AS year,
       nullif(trim(element), '') AS element,
       {VALUE} AS value,
       nullif(trim(measurement_flag), '') AS measurement_flag,
       nullif(trim(quality_flag), '') AS quality_flag,
       nullif(trim(source_flag), '') AS source_flag,
       nullif(trim(obs_time), '') AS obs_time,
       source_file,
       loaded_at,
       CASE WHEN {OBS_DATE} IS NULL THEN 'bad_date'
            WHEN nullif(trim(value), '') IS NOT NULL AND {VALUE} IS NULL THEN 'bad_value' END AS problem
FROM daily_obs
"""

# The latest version of each reading, if it passed all checks and has a value.
CLEAN_CURRENT = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, obs_date, element
    ORDER BY loaded_at DESC, value DESC NULLS LAST, measurement_flag DESC NULLS LAST, quality_flag DESC NULLS LAST,
             source_flag DESC NULLS LAST, obs_time DESC NULLS LAST) AS rn
  FROM ({DAILY_TYPED}) WHERE obs_date IS NOT NULL
) WHERE rn = 1 AND quality_flag IS NULL AND value IS NOT NULL
"""

# The same, of known stations.
CLEAN_READINGS = f"SELECT station_id, obs_date, element, value FROM ({CLEAN_CURRENT}) WHERE station_id IS NOT NULL"

# One parsed station per id: that of the smallest line.
UNIQUE_STATIONS = f"""
SELECT * FROM ({STATIONS.replace("FROM station_lines", "FROM (SELECT min(line) AS line FROM station_lines GROUP BY trim(substr(line, 1, 11)))")})
WHERE station_id IS NOT NULL
"""

# Distinct readings over the eight delivered fields.
DISTINCT_READINGS = """
SELECT DISTINCT station_id, obs_date, element, value, measurement_flag, quality_flag, source_flag, obs_time
FROM daily_obs
"""


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The capped haversine distance in metres as a SQL expression."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6371000.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"
