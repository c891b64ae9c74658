"""Dropping design columns that are exact linear combinations of others.

The Gram matrix X'X of a design holds everything a rank test needs, and it
is a plain sum over rows: one grouped aggregate gives it per group, however
many rows feed it.  The small matrices then go through a greedy test on the
driver: a column is kept when its residual after projection on the columns
kept before it is not (numerically) zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrices(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> dict:
    """X'X per group as numpy arrays, keyed by the group's key tuple.

    Each row contributes its upper-triangle outer product as one vector, and
    MLlib's ``Summarizer`` sums the vectors per group: one vector aggregate
    instead of one scalar aggregate per pair of columns.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    products = ", ".join(f"CAST(`{cols[i]}` AS DOUBLE) * CAST(`{cols[j]}` AS DOUBLE)" for i, j in pairs)
    prod = array_to_vector(F.expr(f"transform(array({products}), v -> coalesce(v, 0D))"))
    rows = df.select(*keys, prod.alias("_p"))
    grouped = (rows.groupBy(*keys) if keys else rows.groupBy()).agg(Summarizer.sum(F.col("_p")).alias("_s"))
    out = {}
    for row in grouped.collect():
        sums = row["_s"].toArray()
        g = np.zeros((len(cols), len(cols)))
        for (i, j), v in zip(pairs, sums):
            g[i, j] = g[j, i] = v
        out[tuple(row[k] for k in keys)] = g
    return out


def independent_columns(gram: np.ndarray, tol: float = 1e-9) -> list[bool]:
    """Greedy rank test in column order on a Gram matrix."""
    kept: list[int] = []
    flags = []
    scale = max(float(np.max(np.diag(gram))), 1.0)
    for j in range(gram.shape[0]):
        gjj = gram[j, j]
        if kept:
            gkk = gram[np.ix_(kept, kept)]
            gkj = gram[kept, j]
            coef = np.linalg.lstsq(gkk, gkj, rcond=None)[0]
            resid = gjj - gkj @ coef
        else:
            resid = gjj
        keep = resid > tol * scale
        flags.append(bool(keep))
        if keep:
            kept.append(j)
    return flags


def drop_collinear(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (), tol: float = 1e-9) -> DataFrame:
    """One row per group and column: whether the column is kept."""
    spark = df.sparkSession
    rows = []
    for key, g in gram_matrices(df, cols, keys).items():
        for name, keep in zip(cols, independent_columns(g, tol)):
            rows.append((*key, name, keep))
    key_types = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = (key_types + ", " if key_types else "") + "column_name string, kept boolean"
    return spark.createDataFrame(rows, schema)
