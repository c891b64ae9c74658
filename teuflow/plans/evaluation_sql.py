"""Reference SQL (DuckDB dialect) for the backtest evaluation jobs."""

PRED_CTE = """
pred AS (SELECT * FROM member_predictions
         QUALIFY row_number() OVER (PARTITION BY run_id, model, week_start) = 1),
scored AS (SELECT * FROM pred WHERE prediction IS NOT NULL),
ens AS (SELECT run_id, week_start, min(container_type) AS container_type, min(direction) AS direction,
               min(split) AS split, min(actual) AS actual, count(*) AS members, avg(prediction) AS prediction
        FROM scored GROUP BY run_id, week_start),
wts AS (SELECT run_id, week_start, min(split) AS split, min(actual) AS actual,
               sum(CASE model WHEN 'mae' THEN 1.0 WHEN 'huber' THEN 1.0 WHEN 'quantile' THEN 1.2
                              WHEN 'asymmetric' THEN 1.3 WHEN 'variation' THEN 1.5 END) AS weight_sum,
               sum(prediction * CASE model WHEN 'mae' THEN 1.0 WHEN 'huber' THEN 1.0 WHEN 'quantile' THEN 1.2
                              WHEN 'asymmetric' THEN 1.3 WHEN 'variation' THEN 1.5 END) AS wp
        FROM scored GROUP BY run_id, week_start)
"""

HIST_CTE = """
hist AS (SELECT * FROM fit_history QUALIFY row_number() OVER (PARTITION BY run_id, model, epoch) = 1)
"""

ENSEMBLE_MEAN_SQL = f"WITH {PRED_CTE} SELECT * FROM ens"

ENSEMBLE_WEIGHTED_SQL = f"""WITH {PRED_CTE}
SELECT run_id, week_start, split, actual, weight_sum, wp / weight_sum AS prediction FROM wts
"""

MEMBER_LOSSES_SQL = f"""WITH {PRED_CTE},
e AS (SELECT *, actual - prediction AS e FROM scored)
SELECT run_id, model, split, count(*) AS n,
       avg(greatest(0.7 * e, -0.3 * e)) AS quantile_loss,
       avg(CASE WHEN abs(e) <= 0.5 THEN e * e / 2 ELSE 0.5 * abs(e) - 0.125 END) AS huber_loss,
       avg(0.8 * greatest(0, -e) + 1.5 * greatest(0, e)) AS asymmetric_loss,
       0.7 * avg(abs(e)) + 0.3 * power(greatest(0, stddev_pop(actual) - stddev_pop(prediction))
                                       / (stddev_pop(actual) + 1e-8), 2) AS variation_loss
FROM e GROUP BY ALL
"""

MEMBER_ERRORS_SQL = f"""WITH {PRED_CTE},
allp AS (SELECT run_id, model, split, actual, prediction FROM scored
         UNION ALL SELECT run_id, 'ensemble', split, actual, prediction FROM ens
         UNION ALL SELECT run_id, 'weighted', split, actual, wp / weight_sum FROM wts)
SELECT run_id, model, split, count(*) AS n, avg(abs(actual - prediction)) AS mae,
       avg((actual - prediction) * (actual - prediction)) AS mse,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse
FROM allp GROUP BY ALL
"""

VARIANCE_COMPARISON_SQL = f"""WITH {PRED_CTE},
acts AS (SELECT DISTINCT ON (run_id, split, week_start) run_id, split, actual FROM pred),
allv AS (SELECT run_id, split, model AS series, prediction AS value FROM scored
         UNION ALL SELECT run_id, split, 'ensemble', prediction FROM ens
         UNION ALL SELECT run_id, split, 'actual', actual FROM acts)
SELECT run_id, split, series, count(value) AS n, var_pop(value) AS variance FROM allv GROUP BY ALL
"""

MODEL_SCORECARD_SQL = f"""WITH {PRED_CTE},
allp AS (SELECT run_id, model, split, actual, prediction FROM scored
         UNION ALL SELECT run_id, 'ensemble', split, actual, prediction FROM ens)
SELECT run_id, model,
       avg(CASE WHEN split = 'train' THEN abs(actual - prediction) END) AS train_mae,
       avg(CASE WHEN split = 'test' THEN abs(actual - prediction) END) AS test_mae,
       stddev_pop(CASE WHEN split = 'train' THEN prediction END) AS train_std,
       stddev_pop(CASE WHEN split = 'test' THEN prediction END) AS test_std
FROM allp GROUP BY ALL
"""

SPLIT_MOMENTS_SQL = f"""WITH {PRED_CTE}
SELECT run_id, split, count(*) AS n, avg(actual) AS actual_mean, avg(prediction) AS prediction_mean,
       stddev_samp(actual) AS actual_std_samp, stddev_samp(prediction) AS prediction_std_samp,
       stddev_pop(actual) AS actual_std_pop, stddev_pop(prediction) AS prediction_std_pop
FROM ens GROUP BY ALL
"""

BACKTEST_TIMELINE_SQL = f"""WITH {PRED_CTE},
o AS (SELECT run_id, min(CASE WHEN split = 'test' THEN week_start END) AS origin FROM ens GROUP BY run_id)
SELECT run_id, week_start, 'actual' AS kind, actual AS value, origin FROM ens JOIN o USING (run_id)
UNION ALL
SELECT run_id, week_start, split AS kind, prediction AS value, origin FROM ens JOIN o USING (run_id)
"""

EARLY_STOPPING_SQL = f"""WITH {HIST_CTE},
m AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id, model ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min FROM hist),
i AS (SELECT *, val_loss IS NOT NULL AND (prev_min IS NULL OR val_loss < prev_min) AS improves FROM m),
l AS (SELECT *, COALESCE(max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id, model ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp FROM i),
s AS (SELECT run_id, model, count(DISTINCT epoch) AS logged_epochs,
             min(CASE WHEN epoch - last_imp >= 30 THEN epoch END) AS fired, max(epoch) AS last_epoch
      FROM l GROUP BY ALL),
b AS (SELECT l.run_id, l.model, max(l.epoch) AS best_epoch FROM l JOIN s USING (run_id, model)
      WHERE improves AND l.epoch <= COALESCE(s.fired, s.last_epoch) GROUP BY ALL)
SELECT s.run_id, s.model, s.logged_epochs, CAST(COALESCE(fired, last_epoch) AS INTEGER) AS stop_epoch,
       CAST(b.best_epoch AS INTEGER) AS best_epoch, h.val_loss AS best_val_loss, fired IS NOT NULL AS patience_met
FROM s LEFT JOIN b USING (run_id, model)
LEFT JOIN hist h ON h.run_id = s.run_id AND h.model = s.model AND h.epoch = b.best_epoch
"""

BEST_MODEL_SQL = f"""WITH {HIST_CTE},
last AS (SELECT * FROM hist QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY epoch DESC) = 1),
long AS (SELECT run_id, 'loss' AS metric, model, model_index, loss AS value FROM last
         UNION ALL SELECT run_id, 'val_loss', model, model_index, val_loss FROM last)
SELECT run_id, metric, model, model_index, value FROM long WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY value, model_index) = 1
"""
