"""Plain SQL statements of what the change jobs compute (DuckDB dialect).

Means of integer AQI are rounded half-up exactly in integer hundredths:
``(200 * sum + n) // (2 * n)``.
"""

from __future__ import annotations

from airlens.plans.readings_sql import (
    CLEAN_CTE,
    DIM_CTE,
    SCORED_CTE,
    TYPED_CTE,
    UPPER_INCLUSIVE_CTE,
    VALID_CTE,
)

SCORED_CTES = f"{TYPED_CTE}, {VALID_CTE}, {CLEAN_CTE}, {DIM_CTE}, {SCORED_CTE}"
SCORED_PREFIX = f"WITH {SCORED_CTES}"


def rank_change_sql(key: str) -> str:
    """Day-over-day change ranking keyed by ``key`` over ``scored``."""
    return f"""
{SCORED_PREFIX},
days AS (SELECT max(date) AS cur, max(date) - 1 AS prev FROM scored),
per AS (
  SELECT s.{key} AS k, d.prev, d.cur,
    count(*) FILTER (WHERE s.date = d.prev) AS prev_rows,
    count(*) FILTER (WHERE s.date = d.cur) AS cur_rows,
    sum(aqi) FILTER (WHERE s.date = d.prev) AS prev_sum,
    count(aqi) FILTER (WHERE s.date = d.prev) AS prev_n,
    sum(aqi) FILTER (WHERE s.date = d.cur) AS cur_sum,
    count(aqi) FILTER (WHERE s.date = d.cur) AS cur_n
  FROM scored s, days d
  WHERE s.{key} IS NOT NULL AND s.date IN (d.prev, d.cur)
  GROUP BY s.{key}, d.prev, d.cur
),
h AS (
  SELECT *, (200 * prev_sum + prev_n) // nullif(2 * prev_n, 0) AS prev_h,
            (200 * cur_sum + cur_n) // nullif(2 * cur_n, 0) AS cur_h
  FROM per WHERE prev_rows > 0 AND cur_rows > 0
)
SELECT row_number() OVER (ORDER BY cur_h - prev_h DESC NULLS LAST, k)::INTEGER AS rank,
  k AS {key}, prev AS previous_day, cur AS current_day,
  prev_h / 100.0 AS previous_avg_aqi, cur_h / 100.0 AS current_avg_aqi,
  (cur_h - prev_h) / 100.0 AS improvement
FROM h
"""


COUNTRY_CHANGE_SQL = rank_change_sql("country_name")
SENSOR_CHANGE_SQL = rank_change_sql("sensor_id")
SUBREGION_CHANGE_SQL = rank_change_sql("sub_region")

DAILY_MEAN_AQI_SQL = f"""
{SCORED_PREFIX}
SELECT country_name, date,
  ((200 * sum(aqi) + count(aqi)) // nullif(2 * count(aqi), 0)) / 100.0 AS avg_aqi,
  count(*) AS n_readings, count(aqi) AS n_scored
FROM scored WHERE country_name IS NOT NULL AND date IS NOT NULL
GROUP BY country_name, date
"""

SNAPSHOT_MEANS_CTE = f"""
{UPPER_INCLUSIVE_CTE},
means AS (
  SELECT country_code, snapshot_ts, avg(aqi) AS avg_aqi, count(*) AS n_rows, sum(aqi) AS s
  FROM upper WHERE country_code IS NOT NULL GROUP BY country_code, snapshot_ts
),
steps AS (
  SELECT *,
    (s * lead(n_rows) OVER w - lead(s) OVER w * n_rows) AS num,
    n_rows * lead(n_rows) OVER w AS den
  FROM means WINDOW w AS (PARTITION BY country_code ORDER BY snapshot_ts)
),
stepped AS (
  SELECT country_code, snapshot_ts, avg_aqi, n_rows,
    (sign(num) * ((200 * abs(num) + den) // (2 * den))) / 100.0 AS step
  FROM steps
)"""

COUNTRY_SNAPSHOT_MEAN_SQL = f"""
WITH {SNAPSHOT_MEANS_CTE}
SELECT country_code, snapshot_ts, avg_aqi, n_rows FROM means
"""

SNAPSHOT_STEP_SQL = f"""
WITH {SNAPSHOT_MEANS_CTE}
SELECT country_code, snapshot_ts, avg_aqi, step FROM stepped
"""

MEAN_IMPROVEMENT_SQL = f"""
WITH {SNAPSHOT_MEANS_CTE}
SELECT country_code, avg(step) AS improvement, count(*) AS n_snapshots FROM stepped GROUP BY country_code
"""

COUNTRY_TREND_SQL = f"""
WITH {SNAPSHOT_MEANS_CTE},
imp AS (SELECT country_code, avg(step) AS improvement FROM stepped GROUP BY country_code),
top AS (SELECT * FROM imp ORDER BY improvement DESC NULLS LAST, country_code LIMIT 10)
SELECT k.name AS country_name, t.country_code, t.improvement
FROM top t LEFT JOIN countries k ON k.alpha_2 = t.country_code
"""

CROSS_CHECK_CHANGE_SQL = f"""
WITH {SNAPSHOT_MEANS_CTE},
times AS (SELECT DISTINCT snapshot_ts FROM means WHERE snapshot_ts IS NOT NULL ORDER BY snapshot_ts DESC LIMIT 2),
pair AS (SELECT max(snapshot_ts) AS last, CASE WHEN count(*) = 2 THEN min(snapshot_ts) END AS before FROM times),
checked AS (
  SELECT a.country_code, a.s * b.n_rows - b.s * a.n_rows AS num, a.n_rows * b.n_rows AS den
  FROM pair JOIN means a ON a.snapshot_ts = pair.last JOIN means b ON b.snapshot_ts = pair.before AND a.country_code = b.country_code
),
compared AS (
  SELECT main.country_name, k.alpha_2 AS country_code, main.improvement AS main_change,
         (sign(num) * ((200 * abs(num) + den) // (2 * den))) / 100.0 AS check_change
  FROM ({COUNTRY_CHANGE_SQL}) main JOIN countries k ON k.name = main.country_name LEFT JOIN checked c ON c.country_code = k.alpha_2
)
SELECT *, sign(main_change) = sign(check_change) AS agrees FROM compared
"""

# The state after each file is worked out from all records up to it.
DAILY_AQI_REVISIONS_SQL = f"""
WITH {TYPED_CTE}, {VALID_CTE.replace("SELECT id,", "SELECT file_name, id,")},
files AS (SELECT DISTINCT file_name AS after_file FROM snapshot_records),
clean AS (
  SELECT after_file, valid.* FROM files JOIN valid ON valid.file_name <= after_file
  QUALIFY row_number() OVER (PARTITION BY after_file, sensor_id, date ORDER BY ts DESC NULLS LAST, id DESC) = 1
),
{DIM_CTE}, {SCORED_CTE},
states AS (
  SELECT country_name, date, after_file AS file_name,
    ((200 * sum(aqi) + count(aqi)) // nullif(2 * count(aqi), 0)) / 100.0 AS avg_aqi, count(*) AS n_readings, count(aqi) AS n_scored
  FROM scored WHERE country_name IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
days AS (SELECT DISTINCT country_name, date FROM states),
grid AS (
  SELECT d.country_name, d.date, f.after_file AS file_name, s.avg_aqi,
         coalesce(s.n_readings, 0) AS n_readings, coalesce(s.n_scored, 0) AS n_scored
  FROM days d CROSS JOIN files f
  LEFT JOIN states s ON s.country_name = d.country_name AND s.date = d.date AND s.file_name = f.after_file
)
SELECT * FROM grid
WINDOW w AS (PARTITION BY country_name, date ORDER BY file_name)
QUALIFY avg_aqi IS DISTINCT FROM lag(avg_aqi) OVER w OR n_readings <> lag(n_readings, 1, 0) OVER w OR n_scored <> lag(n_scored, 1, 0) OVER w
"""
