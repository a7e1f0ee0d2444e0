"""Plain SQL statements of what the streak jobs compute (DuckDB dialect).

Streaks are restated the classic way: a running count of run starts gives
each run an id, and a good row's streak is its position in its run.
"""

from __future__ import annotations

from airlens.plans.change_sql import SCORED_CTES, SCORED_PREFIX
from airlens.plans.readings_sql import UPPER_INCLUSIVE_CTE, rounded_sql

STREAKS_CTE = f"""
{SCORED_CTES},
g AS (
  SELECT *, CASE WHEN aqi BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS is_good FROM scored
),
p AS (
  SELECT *, lag(is_good) OVER (PARTITION BY sensor_id ORDER BY ts NULLS FIRST, id) AS prev_is_good FROM g
),
r AS (
  SELECT *, CASE WHEN is_good = 1 AND coalesce(prev_is_good, 0) = 0 THEN 1 ELSE 0 END AS streak_reset FROM p
),
c AS (
  SELECT *, sum(streak_reset) OVER (PARTITION BY sensor_id ORDER BY ts NULLS FIRST, id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_reset_cumulative
  FROM r
),
streaks AS (
  SELECT *, CASE WHEN is_good = 1 THEN sum(is_good) OVER (
      PARTITION BY sensor_id, streak_reset_cumulative ORDER BY ts NULLS FIRST, id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE 0 END AS streak
  FROM c
)"""

RUNNING_STREAK_SQL = f"""
WITH {STREAKS_CTE}
SELECT id, sensor_id, ts, date, latitude, longitude, country_name, aqi, is_good, prev_is_good,
  streak_reset, streak_reset_cumulative, streak FROM streaks
"""

STREAK_REPORT_SQL = f"""
WITH {STREAKS_CTE}
SELECT sensor_id, max(streak)::INTEGER AS max_streak FROM streaks GROUP BY sensor_id
"""

RECORD_STREAK_LOCATIONS_SQL = f"""
WITH {STREAKS_CTE}
SELECT sensor_id, date, latitude, longitude FROM streaks WHERE streak = (SELECT max(streak) FROM streaks)
"""

DATE_SPAN_SQL = f"""
{SCORED_PREFIX}
SELECT min(date) AS from_date, max(date) AS to_date, (max(date) - min(date))::INTEGER AS days FROM scored
"""

CALENDAR_STREAK_SQL = f"""
{SCORED_PREFIX},
d AS (SELECT sensor_id, date, aqi BETWEEN 1 AND 3 AS good FROM scored WHERE date IS NOT NULL),
isl AS (
  SELECT *, date - (row_number() OVER (PARTITION BY sensor_id, good ORDER BY date))::INTEGER AS island FROM d
),
runs AS (SELECT sensor_id, good, island, count(*) AS len FROM isl GROUP BY ALL)
SELECT sensor_id, coalesce(max(len) FILTER (WHERE good), 0)::INTEGER AS max_streak FROM runs GROUP BY sensor_id
"""

# Every day of each sensor's span, less the days with a reading.
SENSOR_GAPS_SQL = f"""
{SCORED_PREFIX},
d AS (SELECT DISTINCT sensor_id, date FROM scored WHERE sensor_id IS NOT NULL AND date IS NOT NULL),
span AS (
  SELECT sensor_id, unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
  FROM d GROUP BY sensor_id
),
missing AS (SELECT * FROM span ANTI JOIN d USING (sensor_id, date)),
isl AS (
  SELECT *, date - (row_number() OVER (PARTITION BY sensor_id ORDER BY date))::INTEGER AS island FROM missing
)
SELECT sensor_id, min(date) AS first_missing, max(date) AS last_missing, count(*)::INTEGER AS missing_days
FROM isl GROUP BY sensor_id, island
"""

STREAK_HISTOGRAM_SQL = f"""
WITH {STREAKS_CTE},
m AS (SELECT sensor_id, max(streak) AS v FROM streaks GROUP BY sensor_id),
st AS (SELECT min(v) AS lo, max(v) AS hi, max(v) + 1 AS n FROM m),
bins AS (SELECT unnest(range(0, n::BIGINT)) AS i, lo, hi, n FROM st),
idx AS (
  SELECT CASE WHEN st.hi > st.lo THEN least((m.v - st.lo) * st.n // (st.hi - st.lo), st.n - 1)
              ELSE least(floor((m.v - st.lo + 0.5) * st.n), st.n - 1) END AS i
  FROM m, st
),
cnt AS (SELECT i, count(*) AS frequency FROM idx GROUP BY i),
e AS (
  SELECT b.i,
    CASE WHEN hi > lo THEN lo::DOUBLE + b.i * ((hi - lo)::DOUBLE / n) ELSE lo - 0.5 + b.i * (1.0 / n) END AS bin_lo,
    CASE WHEN b.i = n - 1 THEN (CASE WHEN hi > lo THEN hi::DOUBLE ELSE hi + 0.5 END)
         WHEN hi > lo THEN lo::DOUBLE + (b.i + 1) * ((hi - lo)::DOUBLE / n)
         ELSE lo - 0.5 + (b.i + 1) * (1.0 / n) END AS bin_hi
  FROM bins b
)
SELECT e.i::INTEGER AS bin_index, bin_lo, bin_hi,
  trunc(bin_lo)::BIGINT::VARCHAR || ' - ' || trunc(bin_hi)::BIGINT::VARCHAR AS bin_label,
  coalesce(frequency, 0) AS frequency
FROM e LEFT JOIN cnt ON cnt.i = e.i
"""

LOCATION_STREAK_CTE = f"""
{UPPER_INCLUSIVE_CTE},
loc AS (
  SELECT id, snapshot_ts, aqi, {rounded_sql("lat_text", 2)} AS latitude, {rounded_sql("lon_text", 2)} AS longitude
  FROM upper
),
lg AS (
  SELECT *, CASE WHEN aqi BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS good,
    row_number() OVER (PARTITION BY latitude, longitude ORDER BY snapshot_ts NULLS FIRST, id) AS rn
  FROM loc WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
lisl AS (
  SELECT *, rn - row_number() OVER (PARTITION BY latitude, longitude, good ORDER BY rn) AS island FROM lg
),
lruns AS (SELECT latitude, longitude, good, island, count(*) AS len FROM lisl GROUP BY ALL),
lmax AS (
  SELECT latitude, longitude, coalesce(max(len) FILTER (WHERE good = 1), 0)::INTEGER AS max_streak
  FROM lruns GROUP BY latitude, longitude
),
lcount AS (SELECT latitude, longitude, count(*) AS n_rows FROM lg GROUP BY latitude, longitude)"""

LOCATION_STREAK_SQL = f"""
WITH {LOCATION_STREAK_CTE}
SELECT m.latitude, m.longitude, m.max_streak, c.n_rows
FROM lmax m JOIN lcount c ON m.latitude = c.latitude AND m.longitude = c.longitude
"""

LOCATION_STREAK_REPORT_SQL = f"""
WITH {LOCATION_STREAK_CTE},
st AS (SELECT max(max_streak) AS hi FROM lmax),
bins AS (SELECT unnest(range(0, 20)) AS i, hi FROM st),
idx AS (
  SELECT CASE WHEN st.hi > 0 THEN least(m.max_streak * 20 // st.hi, 19)
              ELSE least(floor((m.max_streak + 0.5) * 20), 19) END AS i
  FROM lmax m, st
),
cnt AS (SELECT i, count(*) AS frequency FROM idx GROUP BY i)
SELECT b.i::INTEGER AS bin_index,
  CASE WHEN hi > 0 THEN b.i * (hi::DOUBLE / 20) ELSE -0.5 + b.i * (1.0 / 20) END AS bin_lo,
  CASE WHEN b.i = 19 THEN (CASE WHEN hi > 0 THEN hi::DOUBLE ELSE 0.5 END)
       WHEN hi > 0 THEN (b.i + 1) * (hi::DOUBLE / 20) ELSE -0.5 + (b.i + 1) * (1.0 / 20) END AS bin_hi,
  coalesce(frequency, 0) AS frequency
FROM bins b LEFT JOIN cnt ON cnt.i = b.i
"""
