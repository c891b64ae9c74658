"""Reference SQL (DuckDB dialect) for the weekly feature and trend jobs."""

from teuflow.plans.demand_sql import RECORDS_CTE

_P = "PARTITION BY container_type, direction"
_WEATHER = ["tmax", "tmin", "tmpc", "pcpn", "pdsi", "phdi", "zndx"]

CHAPTER_ONE_HOT_SQL = f"""WITH {RECORDS_CTE},
vocab AS (SELECT hs_chapter AS category, CAST(row_number() OVER (ORDER BY hs_chapter) AS INTEGER) AS position
          FROM (SELECT DISTINCT hs_chapter FROM weekly WHERE hs_chapter IS NOT NULL))
SELECT container_type, direction, week_start, category, position,
       CASE WHEN hs_chapter = category THEN 1 ELSE 0 END AS value
FROM weekly, vocab
"""

_LONG = """
long AS (SELECT container_type, direction, week_start, feature, CAST(value AS DOUBLE) AS value FROM (
  SELECT container_type, direction, week_start, CAST(containers AS DOUBLE) AS containers, weight_kg, distance_km,
         tmax, tmin, tmpc, pcpn FROM weekly)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (containers, weight_kg, distance_km, tmax, tmin, tmpc, pcpn))),
stats AS (SELECT container_type, direction, feature, quantile_cont(value, 0.25) AS q1,
                 quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
                 CASE WHEN quantile_cont(value, 0.75) - quantile_cont(value, 0.25) = 0 THEN 1.0
                      ELSE quantile_cont(value, 0.75) - quantile_cont(value, 0.25) END AS scale
          FROM long GROUP BY ALL)
"""

ROBUST_SCALE_STATS_SQL = f"WITH {RECORDS_CTE}, {_LONG} SELECT * FROM stats"

ROBUST_SCALED_WEEKLY_SQL = f"""WITH {RECORDS_CTE}, {_LONG}
SELECT container_type, direction, week_start, feature, value, (value - median) / scale AS scaled,
       ((value - median) / scale) * scale + median AS restored
FROM long JOIN stats USING (container_type, direction, feature)
"""

_HYBRID = f"""
hf AS (
  SELECT container_type, direction, week_start, containers, hs_chapter, distance_km,
         lag(containers, 1) OVER w AS l1, lag(containers, 2) OVER w AS l2,
         lag(containers, 3) OVER w AS l3, lag(containers, 4) OVER w AS l4,
         CAST(datediff('day', min(week_start) OVER p, week_start) / 7 + 1 AS BIGINT) AS t,
         COALESCE(ln(1 + weight_kg), avg(ln(1 + weight_kg)) OVER p) AS lw,
         {", ".join(f"COALESCE({c}, avg({c}) OVER p) AS f_{c}" for c in _WEATHER)}
  FROM weekly WINDOW w AS ({_P} ORDER BY week_start), p AS ({_P})),
feat AS (
  SELECT container_type, direction, week_start, t, CAST((t - 1) % 52 AS INTEGER) AS season,
         ln(1 + containers) AS y, lw AS log_weight, ln(1 + distance_km) AS log_distance,
         ln(1 + year(week_start)) AS log_year, ln(1 + l1) AS log_lag_1, ln(1 + l2) AS log_lag_2,
         ln(1 + l3) AS log_lag_3, ln(1 + l4) AS log_lag_4,
         {", ".join(f"f_{c} AS {c}" for c in _WEATHER)}, hs_chapter
  FROM hf WHERE l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL)
"""

HYBRID_FEATURE_TABLE_SQL = f"WITH {RECORDS_CTE}, {_HYBRID} SELECT * FROM feat"

_TREND = f"""
sp AS (SELECT *, row_number() OVER ({_P} ORDER BY week_start) AS pos, count(*) OVER ({_P}) AS n FROM feat),
tr AS (SELECT * FROM sp WHERE pos <= floor(0.8 * n)),
c AS (SELECT *, t - avg(t) OVER ({_P}, season) AS tc, y - avg(y) OVER ({_P}, season) AS yc FROM tr),
s AS (SELECT container_type, direction, count(*) AS train_rows, sum(tc * yc) AS sxy, sum(tc * tc) AS sxx,
             regr_slope(y, t) AS lb, regr_intercept(y, t) AS la
      FROM c GROUP BY ALL HAVING count(*) >= 2),
s2 AS (SELECT *, sxx > 1e-12 AS pooled, CASE WHEN sxx > 1e-12 THEN sxy / sxx ELSE lb END AS slope FROM s),
slots AS (SELECT container_type, direction, season,
                 CASE WHEN any_value(pooled) THEN avg(y) - any_value(slope) * avg(t) ELSE any_value(la) END AS a
          FROM tr JOIN s2 USING (container_type, direction) GROUP BY ALL),
ma AS (SELECT container_type, direction, avg(a) AS mean_a FROM slots GROUP BY ALL),
fit AS (SELECT s2.container_type, s2.direction, CAST(g.season AS INTEGER) AS season, s2.slope,
               COALESCE(slots.a, ma.mean_a) AS intercept, s2.train_rows
        FROM s2 CROSS JOIN range(0, 52) g(season)
        LEFT JOIN slots ON slots.container_type = s2.container_type AND slots.direction = s2.direction
                       AND slots.season = g.season
        JOIN ma ON ma.container_type = s2.container_type AND ma.direction = s2.direction)
"""

TREND_FIT_SQL = f"WITH {RECORDS_CTE}, {_HYBRID}, {_TREND} SELECT * FROM fit"

TREND_FORECAST_SQL = f"""WITH {RECORDS_CTE}, {_HYBRID}, {_TREND},
ext AS (SELECT container_type, direction, min(week_start) AS first_week, max(week_start) AS last_week
        FROM weekly GROUP BY ALL),
fut AS (SELECT ext.*, CAST(s.step AS INTEGER) AS step, CAST(last_week + INTERVAL (7 * s.step) DAY AS DATE) AS week_start
        FROM ext, range(1, 14) s(step)),
ft AS (SELECT *, CAST(datediff('day', first_week, week_start) / 7 + 1 AS BIGINT) AS t FROM fut)
SELECT ft.container_type, ft.direction, step, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       exp(intercept + slope * t) - 1 AS forecast,
       CAST(round_even(exp(intercept + slope * t) - 1, 0) AS BIGINT) AS forecast_rounded
FROM ft JOIN fit ON fit.container_type = ft.container_type AND fit.direction = ft.direction
               AND fit.season = CAST((ft.t - 1) % 52 AS INTEGER)
"""
