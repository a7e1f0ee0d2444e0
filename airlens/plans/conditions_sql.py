"""What the jobs of :mod:`airlens.plans.conditions` compute, as DuckDB statements that compare all pairs."""

from __future__ import annotations

from airlens.plans.readings_sql import CLEAN_CTE, TYPED_CTE, VALID_CTE, first_value_sql, number_sql, rounded_sql

READING_HUMIDITY_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE},
reports AS (
  SELECT DISTINCT r.id, t.ts, {rounded_sql("r.location.latitude", 4)} AS latitude, {rounded_sql("r.location.longitude", 4)} AS longitude,
         {number_sql(first_value_sql("r.sensordatavalues", "humidity", False))} AS humidity
  FROM snapshot_records r JOIN (SELECT DISTINCT id, file_name, ts FROM typed) t ON r.id = t.id AND r.file_name = t.file_name
)
SELECT c.id, c.sensor_id, c.date, c.ts, c.pm10, c.pm25, h.humidity, h.ts AS humidity_ts
FROM clean c LEFT JOIN reports h
  ON h.latitude = c.latitude AND h.longitude = c.longitude AND h.humidity IS NOT NULL
 AND h.ts <= c.ts AND h.ts >= c.ts - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY c.sensor_id, c.date ORDER BY h.ts DESC NULLS LAST, h.id DESC, h.humidity DESC) = 1
"""

RUNNING_DAY_AQI_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE},
pivoted AS (SELECT DISTINCT * FROM valid WHERE sensor_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (SELECT *, row_number() OVER () AS row FROM pivoted),
means AS (
  SELECT a.row, any_value(a.id) AS id, any_value(a.sensor_id) AS sensor_id, any_value(a.ts) AS ts,
         avg(b.pm10) AS pm10_24h, avg(b.pm25) AS pm25_24h
  FROM numbered a JOIN numbered b ON a.sensor_id = b.sensor_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 24 HOURS
  GROUP BY a.row
)
SELECT id, sensor_id, ts, pm10_24h, pm25_24h,
  greatest(
    CASE WHEN pm10_24h > 100 THEN 10 WHEN pm10_24h > 91 THEN 9 WHEN pm10_24h > 83 THEN 8 WHEN pm10_24h > 75 THEN 7
         WHEN pm10_24h > 66 THEN 6 WHEN pm10_24h > 58 THEN 5 WHEN pm10_24h > 50 THEN 4 WHEN pm10_24h > 33 THEN 3
         WHEN pm10_24h > 16 THEN 2 WHEN pm10_24h > 0 THEN 1 ELSE 0 END,
    CASE WHEN pm25_24h > 70 THEN 10 WHEN pm25_24h > 64 THEN 9 WHEN pm25_24h > 58 THEN 8 WHEN pm25_24h > 53 THEN 7
         WHEN pm25_24h > 47 THEN 6 WHEN pm25_24h > 41 THEN 5 WHEN pm25_24h > 35 THEN 4 WHEN pm25_24h > 23 THEN 3
         WHEN pm25_24h > 11 THEN 2 WHEN pm25_24h > 0 THEN 1 ELSE 0 END)::INTEGER AS aqi
FROM means
"""

SENSOR_AGREEMENT_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE},
used AS (
  SELECT sensor_id, date, pm25, round(latitude::DECIMAL(38,4), 2) AS latitude, round(longitude::DECIMAL(38,4), 2) AS longitude
  FROM clean WHERE sensor_id IS NOT NULL AND date IS NOT NULL AND pm25 IS NOT NULL
),
differences AS (
  SELECT a.sensor_id, abs(any_value(a.pm25) - quantile_disc(b.pm25, 0.5)) AS difference
  FROM used a JOIN used b
    ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.date = b.date AND a.sensor_id <> b.sensor_id
  GROUP BY a.sensor_id, a.date
)
SELECT sensor_id, count(*) AS days_compared, quantile_disc(difference, 0.5) AS deviation FROM differences GROUP BY sensor_id
"""
