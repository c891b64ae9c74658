"""Exact and approximate quantiles over large groups.

``percentile`` keeps every distinct value of a group in one task, which is
fine for weekly series (bounded by the calendar) but not for a feature column
of every shipment.  :func:`exact_quantiles` finds exact order statistics in
three passes:

1. the values of each group are counted, which gives the wanted ranks;
2. a sketch of a large group names a narrow bracket around each quantile;
3. the distinct values inside a bracket are counted one by one and those below
   it together, so that their order tells which value has a rank.

A small group is one bracket for all its quantiles and needs no sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from teuflow.session import cut_lineage


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """One row per group and p: exact n and a value whose rank is within
    about n/accuracy of p*n (``percentile_approx``)."""
    agg = df.filter(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return (agg.select(group, "n", F.posexplode("_q").alias("_i", "value"))
            .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1))
            .select(group, "p", "n", "value"))


def _brackets(rows: DataFrame, counts: dict, probs: Sequence[float], bracket_rows: int, width: float,
              accuracy: int) -> dict[tuple, tuple]:
    """For each group and p, the values ``(low, high)`` between which the
    quantile lies; null where the whole group is small enough."""
    sketch = {}
    if max(counts.values()) > bracket_rows:
        edges = [edge for p in probs for edge in (max(0.0, p - width), min(1.0, p + width))]
        sketch = {r.g: r.q for r in rows.groupBy("g").agg(F.percentile_approx("v", edges, accuracy).alias("q")).collect()}
    return {(g, p): (sketch[g][2 * i], sketch[g][2 * i + 1]) if n > bracket_rows else (None, None)
            for g, n in counts.items() for i, p in enumerate(probs)}


def _values_at(rows: DataFrame, ranks: dict[tuple, set[int]]) -> dict[tuple, float]:
    """The values at the ``ranks`` of each bracket ``(group, low, high)``, by
    group and rank; a rank outside its bracket is left out."""
    spark, kind = rows.sparkSession, rows.schema["g"].dataType.simpleString()
    brackets = list(ranks)
    table = spark.createDataFrame([(k, *b) for k, b in enumerate(brackets)], f"k int, bg {kind}, low double, high double")
    targets = spark.createDataFrame([(k, r) for k, b in enumerate(brackets) for r in ranks[b]], "k int, rank long")
    upto_high = F.col("high").isNull() | (F.col("v") <= F.col("high"))
    inside = F.col("low").isNull() | (F.col("v") >= F.col("low"))
    ordered = (rows.join(F.broadcast(table), F.col("g").eqNullSafe(F.col("bg")) & upto_high)
               .groupBy("k", F.when(inside, F.col("v")).alias("v")).agg(F.count("*").alias("times"))
               .withColumn("upto", F.sum("times").over(Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first()))))
    at_rank = ordered.join(F.broadcast(targets), "k").where("v is not null and rank < upto and rank >= upto - times")
    return {(brackets[r.k][0], r["rank"]): r.v for r in at_rank.collect()}


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], bracket_rows: int = 1_000_000,
                    accuracy: int = 10_000, materialize: bool = True) -> DataFrame:
    """Exact quantiles interpolated at zero-based position (n-1)p per group.

    Returns one row per group and p: ``group, p, n, value``.  Null values are
    left out.  There are several passes over ``df``; unless the caller
    passes a frame that is already a written table (``materialize=False``),
    the two needed columns are written once first.  About ``bracket_rows``
    distinct values of a bracket are put in order at most, whatever the size
    of the group: the sketch gets finer as groups grow.
    """
    spark = df.sparkSession
    rows = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
            .filter(F.col("v").isNotNull()))
    if materialize:
        rows = cut_lineage(rows)
    counts = {r.g: r.n for r in rows.groupBy("g").agg(F.count("*").alias("n")).collect()}
    wanted = {(g, p): {math.floor((n - 1) * p), math.ceil((n - 1) * p)} for g, n in counts.items() for p in probs}
    # Bounds are up to three sketch errors from the quantile, on either side.
    accuracy = max(accuracy, math.ceil(6 * max(counts.values(), default=0) / bracket_rows))
    width, found = 2 / accuracy, {}
    while missing := {(g, p): at for (g, p), at in wanted.items() if any((g, r) not in found for r in at)}:
        bounds = _brackets(rows, counts, probs, bracket_rows, width, accuracy)
        ranks: dict[tuple, set[int]] = {}
        for (g, p), at in missing.items():
            ranks.setdefault((g, *bounds[g, p]), set()).update(at)
        found |= _values_at(rows, ranks)
        width *= 8  # for ranks that were further off than the sketch promised
    out = []
    for g, n in counts.items():
        for p in probs:
            at = (n - 1) * p
            low, high = found[(g, math.floor(at))], found[(g, math.ceil(at))]
            out.append((g, float(p), n, low + (high - low) * (at - math.floor(at))))
    return spark.createDataFrame(out, f"{group} {rows.schema['g'].dataType.simpleString()}, p double, n long, value double")
