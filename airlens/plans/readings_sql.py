"""Plain SQL statements of what the reading jobs compute.

Each constant is one DuckDB query over the stored tables registered as
views under their own names (``snapshot_records``, ``countries``, ...).
They restate the job semantics independently of the Spark code, row by row,
and serve as test expectations.  Shared steps are common table expressions.
"""

from __future__ import annotations

NUMBER_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def number_sql(text: str) -> str:
    """SQL: finite decimal text as DOUBLE, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{NUMBER_RE}') "
        f"AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END)"
    )


def rounded_sql(text: str, digits: int) -> str:
    """SQL: decimal text rounded half-up to ``digits`` as DOUBLE."""
    return (
        f"(CASE WHEN {number_sql(text)} IS NOT NULL "
        f"THEN round(try_cast(trim({text}) AS DECIMAL(38,10)), {digits})::DOUBLE END)"
    )


def first_value_sql(array: str, value_type: str, skip_null: bool) -> str:
    cond = f"x.value_type = '{value_type}'" + (" AND x.value IS NOT NULL" if skip_null else "")
    return f"list_filter({array}, lambda x: {cond})[1].value"


TYPED_CTE = f"""
typed AS (
  SELECT
    id,
    file_name,
    CASE WHEN regexp_full_match(timestamp, '{TIME_RE}')
         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS ts,
    {rounded_sql("location.latitude", 4)} AS latitude,
    {rounded_sql("location.longitude", 4)} AS longitude,
    location.country AS country_code,
    sensor.id AS sensor_id,
    sensor.sensor_type.name AS sensor_type,
    {first_value_sql("sensordatavalues", "P1", True)} AS p1_text,
    {first_value_sql("sensordatavalues", "P2", True)} AS p2_text,
    coalesce(len(list_filter(sensordatavalues, lambda x: x.value_type IN ('P1', 'P2'))) > 0, false) AS has_pm
  FROM snapshot_records
)"""

VALID_CTE = f"""
valid AS (
  SELECT id, ts, CAST(ts AS DATE) AS date, hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute,
         latitude, longitude, country_code, sensor_id, sensor_type,
         {number_sql("p1_text")} AS pm10, {number_sql("p2_text")} AS pm25
  FROM typed
  WHERE has_pm AND latitude <> 0 AND longitude <> 0 AND (p1_text IS NOT NULL OR p2_text IS NOT NULL)
)"""

CLEAN_CTE = """
clean AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY sensor_id, date ORDER BY ts DESC NULLS LAST, id DESC) = 1
)"""

DIM_CTE = """
dim AS (
  SELECT alpha_2 AS country_code, nullif(name, '') AS country_name,
         nullif(region, '') AS region, nullif(sub_region, '') AS sub_region
  FROM countries
)"""

# Main-scale bands, stated literally.
SCORED_CTE = """
scored AS (
  SELECT c.*, d.country_name, d.region, d.sub_region,
    greatest(
      CASE WHEN pm10 >= 0 AND pm10 < 17 THEN 1 WHEN pm10 >= 17 AND pm10 < 34 THEN 2
           WHEN pm10 >= 34 AND pm10 < 51 THEN 3 WHEN pm10 >= 51 AND pm10 < 59 THEN 4
           WHEN pm10 >= 59 AND pm10 < 67 THEN 5 WHEN pm10 >= 67 AND pm10 < 76 THEN 6
           WHEN pm10 >= 76 AND pm10 < 84 THEN 7 WHEN pm10 >= 84 AND pm10 < 92 THEN 8
           WHEN pm10 >= 92 AND pm10 <= 100 THEN 9 WHEN pm10 > 100 THEN 10 END,
      CASE WHEN pm25 >= 0 AND pm25 <= 11 THEN 1 WHEN pm25 >= 12 AND pm25 <= 23 THEN 2
           WHEN pm25 >= 24 AND pm25 <= 35 THEN 3 WHEN pm25 >= 36 AND pm25 <= 41 THEN 4
           WHEN pm25 >= 42 AND pm25 <= 47 THEN 5 WHEN pm25 >= 48 AND pm25 <= 53 THEN 6
           WHEN pm25 >= 54 AND pm25 <= 58 THEN 7 WHEN pm25 >= 59 AND pm25 <= 64 THEN 8
           WHEN pm25 >= 65 AND pm25 <= 70 THEN 9 WHEN pm25 > 70 THEN 10 END
    )::INTEGER AS aqi
  FROM clean c LEFT JOIN dim d ON c.country_code = d.country_code
)"""

SCORED_WITH_CATEGORY = """
SELECT *, CASE WHEN aqi BETWEEN 1 AND 3 THEN 'Low' WHEN aqi BETWEEN 4 AND 6 THEN 'Medium'
               WHEN aqi BETWEEN 7 AND 9 THEN 'High' WHEN aqi = 10 THEN 'Very High' END AS aqi_category
FROM scored"""

READING_SELECT = (
    "id, ts, date, hour, minute, latitude, longitude, country_code, sensor_id, sensor_type, pm10, pm25"
)

CLEAN_READINGS_SQL = f"WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE} SELECT {READING_SELECT} FROM clean"

PIVOT_MEASUREMENTS_SQL = f"WITH {TYPED_CTE}, {VALID_CTE} SELECT DISTINCT {READING_SELECT} FROM valid"

SCORE_READINGS_SQL = (
    f"WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE}, {DIM_CTE}, {SCORED_CTE} "
    f"SELECT {READING_SELECT}, country_name, region, sub_region, aqi, aqi_category FROM ({SCORED_WITH_CATEGORY})"
)

DUPLICATE_REPORT_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, distinct_valid AS (SELECT DISTINCT {READING_SELECT} FROM valid)
SELECT sensor_id, date, count(*) AS n_readings FROM distinct_valid GROUP BY sensor_id, date HAVING count(*) > 1
"""

SENSOR_LOCATIONS_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE}
SELECT DISTINCT latitude, longitude, sensor_id FROM clean
"""

UNMATCHED_COUNTRIES_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE}
SELECT country_code, count(*) AS readings, count(DISTINCT sensor_id) AS sensors
FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM countries k WHERE k.alpha_2 = c.country_code)
GROUP BY country_code
"""

READ_COUNTRIES_SQL = f"WITH {DIM_CTE} SELECT country_code, country_name, region, sub_region FROM dim"

SNAPSHOT_MANIFEST_SQL = """
SELECT file_name,
  CASE WHEN regexp_full_match(file_name, 'data_24h_[0-9]{8}_[0-9]{4}\\.json')
       THEN try_strptime(substr(file_name, 10, 13), '%Y%m%d_%H%M') END AS snapshot_ts,
  count(*) AS n_rows
FROM snapshot_records GROUP BY file_name
"""

FLATTEN_FIELDS_SQL = """
SELECT id, sampling_rate, timestamp, location.id AS location_id, location.latitude AS latitude,
  location.longitude AS longitude, location.altitude AS altitude, location.country AS country_code,
  location.exact_location AS exact_location, location.indoor AS indoor, sensor.id AS sensor_id,
  sensor.pin AS pin, sensor.sensor_type.id AS sensor_type_id, sensor.sensor_type.name AS sensor_type,
  sensor.sensor_type.manufacturer AS manufacturer, file_name
FROM snapshot_records
"""

EXPLODE_MEASUREMENTS_SQL = """
SELECT id, file_name, sensor.id AS sensor_id, location.id AS location_id, location.country AS country_code,
  timestamp, (g.i - 1)::INTEGER AS pos, sensordatavalues[g.i].id AS value_id,
  sensordatavalues[g.i].value_type AS value_type, sensordatavalues[g.i].value AS value
FROM snapshot_records, LATERAL (SELECT unnest(range(1, len(sensordatavalues) + 1)) AS i) g
WHERE len(sensordatavalues) > 0
"""

MEASUREMENT_BY_TYPE_SQL = f"""
SELECT id, file_name,
  {number_sql(first_value_sql("sensordatavalues", "P1", False))} AS pm10,
  {number_sql(first_value_sql("sensordatavalues", "P2", False))} AS pm25
FROM snapshot_records
"""

# Snapshot scale: gap-free bands that include their upper limit, else 0.
UPPER_INCLUSIVE_CTE = f"""
mbt AS (
  SELECT id, file_name, location.country AS country_code,
    location.latitude AS lat_text, location.longitude AS lon_text,
    CASE WHEN regexp_full_match(file_name, 'data_24h_[0-9]{{8}}_[0-9]{{4}}\\.json')
         THEN try_strptime(substr(file_name, 10, 13), '%Y%m%d_%H%M') END AS snapshot_ts,
    {number_sql(first_value_sql("sensordatavalues", "P1", False))} AS pm10,
    {number_sql(first_value_sql("sensordatavalues", "P2", False))} AS pm25
  FROM snapshot_records
),
upper AS (
  SELECT *, greatest(
    CASE WHEN pm10 > 0 AND pm10 <= 16 THEN 1 WHEN pm10 > 16 AND pm10 <= 33 THEN 2
         WHEN pm10 > 33 AND pm10 <= 50 THEN 3 WHEN pm10 > 50 AND pm10 <= 58 THEN 4
         WHEN pm10 > 58 AND pm10 <= 66 THEN 5 WHEN pm10 > 66 AND pm10 <= 75 THEN 6
         WHEN pm10 > 75 AND pm10 <= 83 THEN 7 WHEN pm10 > 83 AND pm10 <= 91 THEN 8
         WHEN pm10 > 91 AND pm10 <= 100 THEN 9 WHEN pm10 > 100 THEN 10 ELSE 0 END,
    CASE WHEN pm25 > 0 AND pm25 <= 11 THEN 1 WHEN pm25 > 11 AND pm25 <= 23 THEN 2
         WHEN pm25 > 23 AND pm25 <= 35 THEN 3 WHEN pm25 > 35 AND pm25 <= 41 THEN 4
         WHEN pm25 > 41 AND pm25 <= 47 THEN 5 WHEN pm25 > 47 AND pm25 <= 53 THEN 6
         WHEN pm25 > 53 AND pm25 <= 58 THEN 7 WHEN pm25 > 58 AND pm25 <= 64 THEN 8
         WHEN pm25 > 64 AND pm25 <= 70 THEN 9 WHEN pm25 > 70 THEN 10 ELSE 0 END
  )::INTEGER AS aqi
  FROM mbt
)"""

AQI_UPPER_INCLUSIVE_SQL = f"""
WITH {UPPER_INCLUSIVE_CTE}
SELECT id, file_name, snapshot_ts, country_code, pm10, pm25, aqi FROM upper
"""

REJECT_REPORT_SQL = f"""
WITH {TYPED_CTE},
flagged AS (
  SELECT *, CAST(ts AS DATE) AS date, hour(ts)::INTEGER AS hour, minute(ts)::INTEGER AS minute,
    {number_sql("p1_text")} AS pm10, {number_sql("p2_text")} AS pm25,
    CASE WHEN NOT has_pm THEN 'no_pm'
         WHEN NOT coalesce(latitude <> 0 AND longitude <> 0, false) THEN 'bad_location'
         WHEN p1_text IS NULL AND p2_text IS NULL THEN 'no_pm_value' END AS first_reason
  FROM typed
),
valid AS (
  SELECT *, row_number() OVER (
      PARTITION BY id, ts, date, hour, minute, latitude, longitude, country_code, sensor_id, sensor_type, pm10, pm25
      ORDER BY file_name) AS copy_rank
  FROM flagged WHERE first_reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, date ORDER BY ts DESC NULLS LAST, id DESC) AS day_rank
  FROM valid WHERE copy_rank = 1
)
SELECT id, file_name, sensor_id, first_reason AS reason FROM flagged WHERE first_reason IS NOT NULL
UNION ALL
SELECT id, file_name, sensor_id, 'repeat' FROM valid WHERE copy_rank > 1
UNION ALL
SELECT id, file_name, sensor_id, 'superseded' FROM ranked WHERE day_rank > 1
"""

ARCHIVE_RAW_SQL = """
SELECT id, sampling_rate, timestamp, location, sensor, sensordatavalues, file_name FROM snapshot_records
"""
