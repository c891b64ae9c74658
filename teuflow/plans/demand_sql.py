"""Reference SQL (DuckDB dialect) for the weekly demand jobs.

Each constant states what one job in ``teuflow.plans.demand`` returns, over
views named after the input tables.  Tests run them in DuckDB and compare
with the Spark results.  DuckDB's ``mode`` breaks ties differently and it
rounds when casting doubles to integers, so ties are ranked explicitly and
values are truncated first.
"""

from teuflow.functions.codes import BULK_LABEL, CONTAINER_PREFIX_LABELS, OTHER_LABEL, HIGH_CUBE_DRY


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _container_case(col: str) -> str:
    parts = [f"CASE WHEN {col} IS NULL THEN NULL"]
    for prefix, reefer, dry in CONTAINER_PREFIX_LABELS:
        parts.append(f" WHEN starts_with({col}, '{prefix}') THEN CASE WHEN contains({col}, 'R') "
                     f"THEN {_q(reefer)} ELSE {_q(dry)} END")
    parts.append(f" WHEN contains({col}, 'B') THEN {_q(BULK_LABEL)} ELSE {_q(OTHER_LABEL)} END")
    return "".join(parts)


CONTAINER_CASE = _container_case("container_code")
HS_TEXT = "printf('%02d', CAST(trunc(COALESCE(hs_code, 0)) AS BIGINT))"
_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_DOUBLES = ["weight_kg", "distance_km", "hs_code", "tmax", "tmin", "tmpc", "pcpn", "pdsi", "phdi", "zndx"]

# Records once each, NaN as null, ship date parsed (null when unreadable).
RECORDS_CTE = f"""
once AS (
  SELECT record_id, ship_date AS ship_date_raw, loaded_at, direction, container_code, containers,
         {", ".join(_NAN.format(c=c) for c in _DOUBLES)}
  FROM shipment_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) = 1
),
parsed AS (
  SELECT *, CAST(COALESCE(try_strptime(trim(ship_date_raw), '%Y-%m-%d'),
                          try_strptime(trim(ship_date_raw), '%m/%d/%Y')) AS DATE) AS ship_date
  FROM once
),
recs AS (SELECT * FROM parsed WHERE ship_date IS NOT NULL),
labelled AS (
  SELECT *, {CONTAINER_CASE} AS container_type,
         CAST(date_trunc('week', ship_date) AS DATE) AS week_start,
         {HS_TEXT} AS hs_code_text
  FROM recs
),
series_recs AS (SELECT * FROM labelled WHERE container_type IS NOT NULL AND direction IS NOT NULL),
code_counts AS (
  SELECT container_type, direction, week_start, hs_code_text, count(*) AS n
  FROM series_recs GROUP BY ALL
),
week_mode AS (
  SELECT container_type, direction, week_start, arg_min(hs_code_text, (-n, hs_code_text)) AS hs_code,
         max(n) AS mode_records, sum(n) AS week_records
  FROM code_counts GROUP BY ALL
),
weekly AS (
  SELECT a.container_type, a.direction, a.week_start, a.containers, a.weight_kg, a.distance_km,
         a.tmax, a.tmin, a.tmpc, a.pcpn, a.pdsi, a.phdi, a.zndx, m.hs_code, substr(m.hs_code, 1, 2) AS hs_chapter
  FROM (
    SELECT container_type, direction, week_start,
           CAST(COALESCE(sum(containers), 0) AS BIGINT) AS containers,
           avg(weight_kg) AS weight_kg, avg(COALESCE(distance_km, 0)) AS distance_km,
           avg(tmax) AS tmax, avg(tmin) AS tmin, avg(tmpc) AS tmpc, avg(pcpn) AS pcpn,
           avg(pdsi) AS pdsi, avg(phdi) AS phdi, avg(zndx) AS zndx
    FROM series_recs GROUP BY ALL) a
  JOIN week_mode m USING (container_type, direction, week_start)
)
"""

WEEKLY_DEMAND_SQL = f"WITH {RECORDS_CTE} SELECT * FROM weekly"

WEEKLY_DEMAND_LAGGED_SQL = f"""WITH {RECORDS_CTE},
one AS (SELECT * FROM weekly WHERE container_type = {_q(HIGH_CUBE_DRY)} AND direction = 0),
lagged AS (
  SELECT *, lag(containers, 1) OVER w AS lag_1, lag(containers, 2) OVER w AS lag_2,
         lag(containers, 3) OVER w AS lag_3, lag(containers, 4) OVER w AS lag_4
  FROM one WINDOW w AS (ORDER BY week_start))
SELECT week_start, containers, hs_code, hs_chapter, lag_1, lag_2, lag_3, lag_4 FROM lagged
WHERE lag_4 IS NOT NULL AND weight_kg IS NOT NULL AND distance_km IS NOT NULL AND tmax IS NOT NULL
  AND tmin IS NOT NULL AND tmpc IS NOT NULL AND pcpn IS NOT NULL AND pdsi IS NOT NULL
  AND phdi IS NOT NULL AND zndx IS NOT NULL
"""

WEEKLY_DOMINANT_CODE_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, hs_code AS hs_code_text,
       CAST(mode_records AS BIGINT) AS mode_records, CAST(week_records AS BIGINT) AS week_records
FROM week_mode
"""

INGEST_SHIPMENTS_SQL = f"""WITH {RECORDS_CTE}
SELECT record_id, ship_date, loaded_at, direction, container_code, containers, weight_kg, distance_km,
       hs_code, tmax, tmin, tmpc, pcpn, pdsi, phdi, zndx FROM recs
"""

INGEST_HS_CODES_SQL = """
SELECT line_no, trim(hscode) AS hscode, description, parent, level FROM hs_codes
WHERE regexp_full_match(trim(hscode), '[0-9]{2}|[0-9]{4}|[0-9]{6}')
"""

CONTAINER_TYPE_LABELS_SQL = f"""WITH {RECORDS_CTE}
SELECT container_code, {CONTAINER_CASE} AS container_type, count(*) AS records,
       CAST(COALESCE(sum(containers), 0) AS BIGINT) AS containers
FROM once GROUP BY container_code
"""

HS_CODE_CHAPTERS_SQL = f"""WITH {RECORDS_CTE}
SELECT hs_code, {HS_TEXT} AS hs_code_text, substr({HS_TEXT}, 1, 2) AS hs_chapter, count(*) AS records
FROM once GROUP BY hs_code
"""

SERIES_DOMINANT_CHAPTER_SQL = f"""WITH {RECORDS_CTE},
c AS (SELECT container_type, direction, hs_chapter, count(*) AS n FROM weekly GROUP BY ALL)
SELECT container_type, direction, arg_min(hs_chapter, (-n, hs_chapter)) AS hs_chapter,
       max(n) AS chapter_weeks, CAST(sum(n) AS BIGINT) AS weeks
FROM c GROUP BY ALL
"""

SERIES_EXTENT_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS weeks, CAST(datediff('day', min(week_start), max(week_start)) / 7 + 1 AS BIGINT) AS span_weeks,
       max(containers) AS max_containers
FROM weekly GROUP BY ALL
"""

SERIES_SUMMARY_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, count(containers) AS n, avg(containers) AS mean,
       stddev_samp(containers) AS std, min(containers) AS min,
       quantile_cont(containers, 0.25) AS q25, quantile_cont(containers, 0.5) AS q50,
       quantile_cont(containers, 0.75) AS q75, max(containers) AS max
FROM weekly GROUP BY ALL
"""

COVARIATE_MEANS_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, avg(ln(1 + weight_kg)) AS log_weight, avg(ln(1 + distance_km)) AS log_distance,
       avg(tmax) AS tmax, avg(tmin) AS tmin, avg(tmpc) AS tmpc, avg(pcpn) AS pcpn,
       avg(pdsi) AS pdsi, avg(phdi) AS phdi, avg(zndx) AS zndx
FROM weekly GROUP BY ALL
"""

TRAILING_FEATURE_MEANS_SQL = f"""WITH {RECORDS_CTE},
last AS (SELECT * FROM weekly QUALIFY row_number() OVER (PARTITION BY container_type, direction
                                                            ORDER BY week_start DESC) <= 10),
ch AS (SELECT container_type, direction, hs_chapter, count(*) AS n FROM last GROUP BY ALL),
top AS (SELECT container_type, direction, max(n) AS top_n FROM ch GROUP BY ALL)
SELECT l.container_type, l.direction, count(*) AS rows_used, avg(containers) AS containers,
       avg(weight_kg) AS weight_kg, avg(distance_km) AS distance_km, avg(tmax) AS tmax, avg(tmin) AS tmin,
       avg(tmpc) AS tmpc, avg(pcpn) AS pcpn, any_value(top.top_n) / count(*) AS chapter_share
FROM last l JOIN top USING (container_type, direction) GROUP BY ALL
"""

LOG_WEEKLY_MEASURES_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, ln(1 + containers) AS log_containers,
       ln(1 + weight_kg) AS log_weight, ln(1 + distance_km) AS log_distance,
       exp(ln(1 + containers)) - 1 AS restored
FROM weekly
"""

_FILL = ", ".join(f"COALESCE({c}, avg({c}) OVER (PARTITION BY container_type, direction)) AS {c}"
                  for c in ["weight_kg", "distance_km", "tmax", "tmin", "tmpc", "pcpn", "pdsi", "phdi", "zndx"])

WEEKLY_MEAN_FILL_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, containers, {_FILL}, hs_chapter FROM weekly
"""

_LAGS = ", ".join(f"lag(containers, {k}) OVER w AS lag_{k}" for k in range(1, 9))
_W = "WINDOW w AS (PARTITION BY container_type, direction ORDER BY week_start)"

WEEKLY_LAGS_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, containers, {_LAGS} FROM weekly {_W}
"""

_ROLL = ", ".join(
    f"avg(containers) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS mean_{n}, "
    f"COALESCE(stddev_samp(containers) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW), 0) AS std_{n}, "
    f"min(containers) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS min_{n}, "
    f"max(containers) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS max_{n}"
    for n in (3, 5, 8))

ROLLING_WEEKLY_STATS_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, {_ROLL} FROM weekly {_W}
"""


def _pct(k: int) -> str:
    base = f"lag(containers, {k}) OVER w"
    return (f"CASE WHEN {base} IS NULL THEN 0.0 WHEN {base} = 0 AND containers = 0 THEN 0.0 "
            f"WHEN {base} = 0 AND containers > 0 THEN 'Infinity'::DOUBLE "
            f"WHEN {base} = 0 THEN '-Infinity'::DOUBLE "
            f"ELSE containers::DOUBLE / {base} - 1 END AS pct_change_{k}")


GROWTH_FEATURES_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, {_pct(1)}, {_pct(4)},
       COALESCE(containers - lag(containers, 3) OVER w, 0) AS momentum_3
FROM weekly {_W}
"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction, week_start, row_number() OVER w AS position,
       CASE WHEN row_number() OVER w <= floor(0.8 * count(*) OVER (PARTITION BY container_type, direction))
            THEN 'train' ELSE 'test' END AS split
FROM weekly {_W}
"""

LATEST_WEEKS_SQL = f"""WITH {RECORDS_CTE}
SELECT container_type, direction,
       CAST(row_number() OVER (PARTITION BY container_type, direction ORDER BY week_start DESC) AS INTEGER) AS from_end,
       week_start, containers, hs_chapter
FROM weekly
QUALIFY from_end <= 10
"""

TREND_SEASONAL_TERMS_SQL = f"""WITH {RECORDS_CTE},
t AS (SELECT container_type, direction, week_start,
             CAST(datediff('day', min(week_start) OVER (PARTITION BY container_type, direction), week_start) / 7 + 1
                  AS BIGINT) AS t FROM weekly)
SELECT container_type, direction, week_start, t, CAST((t - 1) % 52 AS INTEGER) AS season FROM t
"""

FUTURE_CALENDAR_SQL = f"""WITH {RECORDS_CTE},
ext AS (SELECT container_type, direction, min(week_start) AS first_week, max(week_start) AS last_week
        FROM weekly GROUP BY ALL),
steps AS (SELECT ext.*, CAST(s.step AS INTEGER) AS step,
                 CAST(last_week + INTERVAL (7 * s.step) DAY AS DATE) AS week_start
          FROM ext, range(1, 14) s(step))
SELECT container_type, direction, step, week_start, CAST(week_start + INTERVAL 6 DAY AS DATE) AS week_end,
       year(week_start) AS year, month(week_start) AS month, quarter(week_start) AS quarter,
       weekofyear(week_start) AS iso_week,
       CAST(datediff('day', first_week, week_start) / 7 + 1 AS BIGINT) AS t,
       CAST((datediff('day', first_week, week_start) / 7) % 52 AS INTEGER) AS season
FROM steps
"""

SHIPMENT_CALENDAR_SQL = f"""WITH {RECORDS_CTE}
SELECT record_id, ship_date, CAST(date_trunc('week', ship_date) AS DATE) AS week_start,
       year(ship_date) AS year, month(ship_date) AS month, quarter(ship_date) AS quarter,
       weekofyear(ship_date) AS iso_week,
       CASE WHEN month(ship_date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
       CASE WHEN month(ship_date) IN (4, 7, 12) THEN 1 ELSE 0 END AS is_holiday,
       sin(2 * pi() * month(ship_date) / 12) AS month_sin, cos(2 * pi() * month(ship_date) / 12) AS month_cos,
       sin(2 * pi() * weekofyear(ship_date) / 52) AS week_sin, cos(2 * pi() * weekofyear(ship_date) / 52) AS week_cos
FROM recs
"""

FOURIER_TERMS_SQL = f"""WITH {RECORDS_CTE},
d AS (SELECT ship_date, count(*) AS records,
             (isodow(ship_date) - 1) / 7.0 AS wf,
             (dayofyear(ship_date) - 1) / datediff('day', make_date(year(ship_date), 1, 1),
                                                  make_date(year(ship_date) + 1, 1, 1))::DOUBLE AS yf
      FROM recs GROUP BY ship_date)
SELECT ship_date, sin(2 * pi() * wf) AS week_sin, cos(2 * pi() * wf) AS week_cos,
       sin(2 * pi() * yf) AS year_sin, cos(2 * pi() * yf) AS year_cos, records
FROM d
"""

SEQUENCE_WINDOWS_SQL = f"""WITH {RECORDS_CTE},
s AS (SELECT container_type, direction, week_start, containers AS target,
             row_number() OVER w AS pos, count(*) OVER (PARTITION BY container_type, direction) AS n,
             list(containers) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "window"
      FROM weekly WINDOW w AS (PARTITION BY container_type, direction ORDER BY week_start))
SELECT container_type, direction, week_start, pos - 10 AS sample, "window", target,
       CASE WHEN pos - 10 <= floor(0.8 * (n - 10)) THEN 'train' ELSE 'test' END AS split
FROM s WHERE pos > 10
"""

COMMODITY_LEVEL_TOTALS_SQL = f"""
WITH {RECORDS_CTE.strip().rstrip(",")},
digits AS (SELECT direction, containers, CAST(CAST(trunc(COALESCE(hs_code, 0)) AS BIGINT) AS VARCHAR) AS t
           FROM once WHERE direction IS NOT NULL),
texts AS (SELECT direction, containers, CASE WHEN length(t) % 2 = 1 THEN '0' || t ELSE t END AS t FROM digits),
levels AS (SELECT direction, containers, left(t, n) AS code, n AS level
           FROM texts, (VALUES (2), (4), (6)) AS v(n) WHERE length(t) >= n)
SELECT l.direction, l.code, l.level, count(*) AS records, CAST(COALESCE(sum(containers), 0) AS BIGINT) AS containers,
       any_value(h.description) AS description
FROM levels l LEFT JOIN (SELECT trim(hscode) AS code, description FROM hs_codes
                         QUALIFY row_number() OVER (PARTITION BY trim(hscode) ORDER BY line_no) = 1) h USING (code)
GROUP BY l.direction, l.code, l.level
"""

WEEKLY_DEMAND_VERSIONS_SQL = f"""
WITH {RECORDS_CTE.strip().rstrip(",")},
arrivals AS (SELECT DISTINCT container_type, direction, week_start,
                    CAST(date_trunc('week', loaded_at) AS DATE) AS arrival_week FROM series_recs)
SELECT a.container_type, a.direction, a.week_start, a.arrival_week,
       lead(a.arrival_week) OVER (PARTITION BY a.container_type, a.direction, a.week_start ORDER BY a.arrival_week) AS valid_until,
       count(*) AS records, CAST(COALESCE(sum(r.containers), 0) AS BIGINT) AS containers
FROM arrivals a JOIN series_recs r
  ON r.container_type = a.container_type AND r.direction = a.direction AND r.week_start = a.week_start
 AND r.loaded_at < a.arrival_week + INTERVAL 7 DAY
GROUP BY a.container_type, a.direction, a.week_start, a.arrival_week
"""

NAVIGATION_RISK_PERIODS_SQL = f"""
WITH {RECORDS_CTE.strip().rstrip(",")},
weeks AS (SELECT CAST(date_trunc('week', ship_date) AS DATE) AS w, avg(pdsi) AS i,
                 COALESCE(sum(containers) FILTER (direction = 0), 0) AS imports,
                 COALESCE(sum(containers) FILTER (direction = 1), 0) AS exports
          FROM recs GROUP BY 1),
risky AS (SELECT 'low water' AS risk, * FROM weeks WHERE i <= -2 UNION ALL SELECT 'high water', * FROM weeks WHERE i >= 2
          UNION ALL SELECT 'freeze', * FROM weeks WHERE month(w) IN (12, 1, 2)),
starts AS (SELECT *, CASE WHEN lag(w) OVER (PARTITION BY risk ORDER BY w) = w - 7 THEN 0 ELSE 1 END AS new FROM risky),
periods AS (SELECT *, sum(new) OVER (PARTITION BY risk ORDER BY w) AS period FROM starts)
SELECT risk, min(w) AS first_week, max(w) AS last_week, count(*) AS weeks, CAST(sum(imports) AS BIGINT) AS imports,
       CAST(sum(exports) AS BIGINT) AS exports
FROM periods GROUP BY risk, period
"""
