"""Reference SQL (DuckDB dialect) for the shipment-level jobs.

These state the global order with a plain ``ORDER BY`` window; the Spark jobs
compute the same positions without a single-task window.
"""

from teuflow.plans.demand_sql import CONTAINER_CASE, HS_TEXT, RECORDS_CTE

HS_CHAPTER_LOOKUP_SQL = """
SELECT substr(hscode, 1, 2) AS prefix, line_no, description FROM hs_codes
WHERE length(hscode) >= 2
QUALIFY row_number() OVER (PARTITION BY substr(hscode, 1, 2) ORDER BY line_no) = 1
"""

_TOP = f"""
tot AS (SELECT direction, {HS_TEXT} AS hs_code_text, CAST(COALESCE(sum(containers), 0) AS BIGINT) AS containers
        FROM once WHERE direction IS NOT NULL GROUP BY ALL),
top AS (SELECT direction, CAST(row_number() OVER (PARTITION BY direction ORDER BY containers DESC, hs_code_text)
                               AS INTEGER) AS rank, hs_code_text, containers FROM tot QUALIFY rank <= 10)
"""

TOP_COMMODITIES_SQL = f"WITH {RECORDS_CTE}, {_TOP} SELECT * FROM top"

TOP_COMMODITY_DESCRIPTIONS_SQL = f"""WITH {RECORDS_CTE}, {_TOP},
first AS (SELECT hscode, description FROM hs_codes
          QUALIFY row_number() OVER (PARTITION BY hscode ORDER BY line_no) = 1)
SELECT t.direction, t.rank, t.hs_code_text, f.description, f.hscode IS NOT NULL AS found
FROM top t LEFT JOIN first f ON f.hscode = t.hs_code_text
"""

_COLS = [("record_id", "bigint"), ("ship_date", "string"), ("loaded_at", "timestamp"), ("direction", "int"),
         ("container_code", "string"), ("containers", "bigint"), ("weight_kg", "double"),
         ("distance_km", "double"), ("hs_code", "double"), ("tmax", "double"), ("tmin", "double"),
         ("tmpc", "double"), ("pcpn", "double"), ("pdsi", "double"), ("phdi", "double"), ("zndx", "double")]


def _present(c, t):
    return f"{c} IS NOT NULL AND NOT isnan({c})" if t == "double" else f"{c} IS NOT NULL"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_present(c, t)}) AS non_null, "
    f"count(*) FILTER (WHERE {_present(c, t)}) < count(*) AS has_null FROM shipment_records"
    for c, t in _COLS)


def _distinct(c, t):
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if t == "double" else c
    return f"SELECT '{c}' AS column_name, count(DISTINCT {v}) AS distinct_values FROM shipment_records"


DISTINCT_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    [_distinct(c, t) for c, t in _COLS]
    + [f"SELECT 'container_type', count(DISTINCT {CONTAINER_CASE}) FROM shipment_records",
       "SELECT 'hs_code_text', count(DISTINCT printf('%02d', CAST(trunc(COALESCE("
       "CASE WHEN isnan(hs_code) THEN NULL ELSE hs_code END, 0)) AS BIGINT))) FROM shipment_records"])

_ORDERED = """
ordered AS (
  SELECT *, row_number() OVER (ORDER BY ship_date, record_id) AS position, count(*) OVER () AS total,
         lag(containers, 1) OVER o AS l1, lag(containers, 2) OVER o AS l2,
         lag(containers, 3) OVER o AS l3, lag(containers, 4) OVER o AS l4
  FROM recs WINDOW o AS (ORDER BY ship_date, record_id))
"""

SHIPMENT_LAGS_SQL = f"""WITH {RECORDS_CTE}, {_ORDERED}
SELECT record_id, ship_date, position, containers, COALESCE(l1, 0) AS lag_1, COALESCE(l2, 0) AS lag_2,
       COALESCE(l3, 0) AS lag_3, COALESCE(l4, 0) AS lag_4
FROM ordered
"""

SHIPMENT_SPLIT_SQL = f"""WITH {RECORDS_CTE}, {_ORDERED}
SELECT record_id, position, CASE WHEN position <= floor(0.8 * total) THEN 'train' ELSE 'validation' END AS split
FROM ordered
"""

_TRAINING = f"""
lookup AS (SELECT substr(hscode, 1, 2) AS prefix, description FROM hs_codes WHERE length(hscode) >= 2
           QUALIFY row_number() OVER (PARTITION BY substr(hscode, 1, 2) ORDER BY line_no) = 1),
training AS (
  SELECT record_id, ship_date, COALESCE({CONTAINER_CASE}, '') AS container_type, direction, containers,
         ln(1 + weight_kg) AS log_weight, ln(1 + COALESCE(distance_km, 0)) AS log_distance,
         ln(1 + year(ship_date)) AS log_year, month(ship_date) AS month, weekofyear(ship_date) AS week,
         CASE WHEN month(ship_date) IN (11, 12, 1, 2) THEN 1 ELSE 0 END AS is_winter,
         CASE WHEN month(ship_date) IN (4, 7, 12) THEN 1 ELSE 0 END AS is_holiday,
         COALESCE(ln(1 + l1), 0) AS lag_1, COALESCE(ln(1 + l2), 0) AS lag_2,
         COALESCE(ln(1 + l3), 0) AS lag_3, COALESCE(ln(1 + l4), 0) AS lag_4,
         substr({HS_TEXT}, 1, 2) AS hs_chapter, lookup.description AS hs_description,
         CASE WHEN position <= floor(0.8 * total) THEN 'train' ELSE 'validation' END AS split
  FROM ordered LEFT JOIN lookup ON lookup.prefix = substr({HS_TEXT}, 1, 2))
"""

SHIPMENT_TRAINING_TABLE_SQL = f"WITH {RECORDS_CTE}, {_ORDERED}, {_TRAINING} SELECT * FROM training"

_MELT = f"""{_TRAINING},
melted AS (SELECT * FROM training UNPIVOT INCLUDE NULLS
           (value FOR feature IN (log_weight, log_distance, log_year, lag_1, lag_2, lag_3, lag_4)))
"""

MELTED_SHIPMENT_FEATURES_SQL = f"""WITH {RECORDS_CTE}, {_ORDERED}, {_MELT}
SELECT record_id, feature, CAST(value AS DOUBLE) AS value, split FROM melted
"""

SHIPMENT_FEATURE_BOX_STATS_SQL = f"""WITH {RECORDS_CTE}, {_ORDERED}, {_MELT},
v AS (SELECT feature, value FROM melted WHERE value IS NOT NULL),
q AS (SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature)
SELECT q.feature, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v USING (feature) GROUP BY q.feature, q.n, q1, median, q3
"""

STANDARD_SCALED_SHIPMENTS_SQL = f"""WITH {RECORDS_CTE}, {_ORDERED}, {_MELT},
s AS (SELECT feature, avg(value) AS mean,
             CASE WHEN stddev_pop(value) = 0 THEN 1 ELSE stddev_pop(value) END AS sd
      FROM melted WHERE split = 'train' AND value IS NOT NULL GROUP BY feature)
SELECT record_id, feature, split, (value - mean) / sd AS z FROM melted LEFT JOIN s USING (feature)
"""
