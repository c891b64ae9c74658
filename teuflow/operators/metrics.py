"""Losses, error metrics and blends over long prediction tables.

A prediction table has one row per (group..., week, model) with ``actual``
and ``prediction``.  Every metric here is an ordinary grouped aggregate, so
it runs as a partial aggregate before the shuffle and never gathers a
group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of the window ensemble in their fixed order, and the weights of the
# forecast blend (favouring the quantile, asymmetric and variation members).
MEMBERS = ("mae", "huber", "quantile", "asymmetric", "variation")
BLEND_WEIGHTS = {"mae": 1.0, "huber": 1.0, "quantile": 1.2, "asymmetric": 1.3, "variation": 1.5}


def _err(actual: str = "actual", prediction: str = "prediction") -> Column:
    return F.col(actual) - F.col(prediction)


def quantile_loss(q: float = 0.5, actual: str = "actual", prediction: str = "prediction") -> Column:
    """Mean pinball loss: mean of max(q*e, (q-1)*e)."""
    e = _err(actual, prediction)
    return F.avg(F.greatest(F.lit(q) * e, F.lit(q - 1.0) * e))


def huber_loss(delta: float = 1.0, actual: str = "actual", prediction: str = "prediction") -> Column:
    """Mean of e^2/2 when |e| <= delta, else delta*|e| - delta^2/2."""
    e = _err(actual, prediction)
    return F.avg(F.when(F.abs(e) <= delta, e * e / 2.0)
                 .otherwise(F.lit(delta) * F.abs(e) - F.lit(delta * delta / 2.0)))


def asymmetric_loss(over: float = 1.0, under: float = 1.5, actual: str = "actual",
                    prediction: str = "prediction") -> Column:
    """Mean of over*max(0, -e) + under*max(0, e): under-forecasts cost more."""
    e = _err(actual, prediction)
    return F.avg(F.lit(over) * F.greatest(F.lit(0.0), -e) + F.lit(under) * F.greatest(F.lit(0.0), e))


def variation_loss(base: float = 0.7, penalty: float = 0.3, actual: str = "actual",
                   prediction: str = "prediction") -> Column:
    """base*MAE + penalty*(max(0, sd_y - sd_p) / (sd_y + 1e-8))^2 with population
    deviations: penalises predictions flatter than the actuals."""
    e = _err(actual, prediction)
    sy = F.stddev_pop(actual)
    sp = F.stddev_pop(prediction)
    gap = F.greatest(F.lit(0.0), sy - sp) / (sy + F.lit(1e-8))
    return F.lit(base) * F.avg(F.abs(e)) + F.lit(penalty) * gap * gap


def mae(actual: str = "actual", prediction: str = "prediction") -> Column:
    return F.avg(F.abs(_err(actual, prediction)))


def mse(actual: str = "actual", prediction: str = "prediction") -> Column:
    e = _err(actual, prediction)
    return F.avg(e * e)


def error_summary(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, MAE, MSE and RMSE per group."""
    return (pred.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), mae().alias("mae"), mse().alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


def loss_summary(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The four training losses of the ensemble, as used for its members."""
    return pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        quantile_loss(0.7).alias("quantile_loss"),
        huber_loss(0.5).alias("huber_loss"),
        asymmetric_loss(0.8, 1.5).alias("asymmetric_loss"),
        variation_loss(0.7, 0.3).alias("variation_loss"),
    )


def ensemble_mean(pred: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Plain mean of the non-null member predictions per group."""
    rows = pred.filter(F.col("prediction").isNotNull())
    return rows.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in carry],
        F.count(F.lit(1)).alias("members"),
        F.avg("prediction").alias("prediction"))


def ensemble_weighted(pred: DataFrame, keys: Sequence[str], weights: Mapping[str, float] = BLEND_WEIGHTS,
                      carry: Sequence[str] = (), model_col: str = "model") -> DataFrame:
    """Sum(w*p)/sum(w) over members with a prediction; weights are a literal map."""
    wmap = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = (pred.filter(F.col("prediction").isNotNull())
            .withColumn("_w", F.element_at(wmap, F.col(model_col))))
    return (rows.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in carry],
        F.sum("_w").alias("weight_sum"),
        F.sum(F.col("_w") * F.col("prediction")).alias("_wp"))
        .withColumn("prediction", F.col("_wp") / F.col("weight_sum")).drop("_wp"))
