"""Whiten embeddings: principal components of equal spread.

Embeddings often vary much along a few directions that say little.  Whitened
coordinates are centred, uncorrelated and of variance one, so that distances
between them weigh every direction alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import packed, read_table, unpacked
from teuflow.session import cut_lineage

BLOCK_ROWS = 4096
# Variances below this share of the largest one are rounding, not spread.
RANK_TOLERANCE = 1e-10


def on_grid(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000, limit: float = 1e12) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * c) + shift`` for every component.

    Vectors that are null or empty, or hold null or non-finite components, are
    left out.  Products beyond ``limit`` count as ``limit``.
    """
    sound = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    near = f"least(greatest({scale} * double(c), double({-limit})), double({limit}))"
    return vectors.where(sound).selectExpr("vec_id", f"transform(embedding, c -> bigint(floor({near})) + {shift}L) as x")


def summed(blocks: DataFrame, product, columns: int) -> np.ndarray:
    """The sum over all blocks of ``product(rows)``, a matrix with a bounded
    number of cells.  Each task adds up its own blocks first."""

    def cells(batches):
        total = None
        for batch in batches:
            for x in batch.column("x").to_pylist():
                part = product(x)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    kind = "bigint" if columns == 0 else "double"
    found = (blocks.select("x").mapInArrow(cells, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
             .orderBy("cell").toArrow().column("value").to_numpy())
    return found.reshape(-1, columns) if columns else found


def independent(columns: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of the columns, without directions shorter than ``least``."""
    left, size, _ = np.linalg.svd(columns, full_matrices=False)
    return left[:, size > least]


def bidiagonalise(gram, dims: int, width: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors and squared singular values of a matrix X of
    which only the product ``gram(V) = X'(XV)`` is known.

    Golub-Kahan-Lanczos steps with ``width`` vectors each: ``XV`` is made
    orthogonal to all earlier left vectors U, then ``X'U`` to all earlier right
    vectors V.  Left vectors have a row for every row of X, so they are never
    stored: each is X times a short vector, ``U = XP``, and what
    reorthogonalisation takes away from ``XV`` is taken away from the short
    vectors and from ``X'U`` alike.  The small matrix ``U'XV`` is bidiagonal
    in blocks; its singular value decomposition gives that of X.
    """
    rng = np.random.default_rng(seed)
    new = np.linalg.qr(rng.standard_normal((dims, min(width, dims))))[0]
    right, short, back = np.zeros((dims, 0)), np.zeros((dims, 0)), np.zeros((dims, 0))
    largest = 0.0
    while new.shape[1]:
        product, source = gram(new), new
        largest = max(largest, np.abs(np.einsum("ij,ij->j", new, product)).max())
        right = np.hstack((right, new))
        for _ in range(2):
            overlap = back.T @ source
            source, product = source - short @ overlap, product - back @ overlap
        square = source.T @ product
        size, turn = np.linalg.eigh((square + square.T) / 2)
        turn = turn[:, size > RANK_TOLERANCE * largest] / np.sqrt(size[size > RANK_TOLERANCE * largest])
        short, ahead = np.hstack((short, source @ turn)), product @ turn
        back = np.hstack((back, ahead))
        for _ in range(2):
            ahead = ahead - right @ (right.T @ ahead)
        new = independent(ahead, np.sqrt(RANK_TOLERANCE * largest))[:, :dims - right.shape[1]]
        new = np.linalg.qr(new - right @ (right.T @ new))[0]
        if not new.shape[1] and right.shape[1] < dims:
            # The start had no part in the directions that are left: look there.
            rest = rng.standard_normal((dims, min(width, dims - right.shape[1])))
            for _ in range(2):
                rest = np.linalg.qr(rest - right @ (right.T @ rest))[0]
            new = rest
    _, size, turn = np.linalg.svd(back.T @ right)
    return right @ turn.T[:, :len(size)], size ** 2


def whiten_vectors(vectors: DataFrame, components: int = 32, width: int = 8, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors (vec_id, x)`` and principal component.

    ``x`` is an array of whole numbers without nulls, so that sums are exact in
    whatever order tasks finish.  Returns ``vec_id``; ``component``, from 1 by
    falling variance; ``n``, the number of vectors; ``deviation``, the sum over
    dimensions of ``(n x - sum of x)^2``, null where it exceeds a bigint;
    ``whitened``, the centred vector's coordinate along the component over the
    component's standard deviation; ``explained``, the component's share of
    the total variance; ``identity_error``, the largest entry by which the
    covariance of ``whitened`` over all vectors misses the identity.

    Directions without variance have no component, so equal vectors, a single
    one and an empty table give no rows.  Vectors whose length isn't the most
    common one (the larger on a tie) have no place in the covariance and are
    left out.  Repeated rows and null ids count row by row; other columns are
    ignored.

    Every pass over the vectors multiplies ``width`` directions, and needs
    nothing of the driver but matrices with a row per dimension.
    """
    spark = vectors.sparkSession
    result = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
              "identity_error double")
    lengths = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if lengths is None or lengths.dims < 1:
        return spark.createDataFrame([], result)
    dims, n = lengths["dims"], lengths["count"]

    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = part.column("x").flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pydict({"vec_id": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                                                  "x": pa.array([packed(x.astype(np.int64))], pa.binary())})

    blocks = cut_lineage(vectors.where(F.size("x") == dims).select(F.col("vec_id").cast("bigint"), "x")
                         .mapInArrow(pack, "vec_id array<bigint>, x binary"))
    sums = summed(blocks, lambda x: unpacked(x, np.int64).reshape(-1, dims).sum(0), 0)
    mean, rest = np.divmod(sums, n)

    def centred(x: bytes) -> np.ndarray:
        return (unpacked(x, np.int64).reshape(-1, dims) - mean) - rest / n

    def gram(directions: np.ndarray) -> np.ndarray:
        def product(x):
            rows = centred(x)
            return rows.T @ (rows @ directions)

        return summed(blocks, product, directions.shape[1])

    axes, squares = bidiagonalise(gram, dims, width, seed)
    total, kept = squares.sum(), np.flatnonzero(squares > RANK_TOLERANCE * squares.max(initial=0))[:components]
    if not len(kept):
        return spark.createDataFrame([], result)
    scaled = axes[:, kept] / np.sqrt(squares[kept] / n)

    def spread(x):
        rows = centred(x) @ scaled
        return rows.T @ rows / n

    error = float(np.abs(summed(blocks, spread, len(kept)) - np.eye(len(kept))).max())
    explained = squares[kept] / total

    def project(batches):
        for batch in batches:
            for ids, x in zip(batch.column("vec_id").to_pylist(), batch.column("x").to_pylist()):
                rows, far = centred(x), (unpacked(x, np.int64).reshape(-1, dims) - mean) * n - rest
                fits = ((rows * n) ** 2).sum(1) < 2.0 ** 63 - 2.0 ** 40
                count, of = len(ids), np.repeat(np.arange(len(ids)), len(kept))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": pa.array(ids, pa.int64()).take(pa.array(of)),
                    "component": np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), count),
                    "n": np.full(len(of), n, np.int64),
                    "deviation": pa.array((far ** 2).sum(1)[of], mask=~fits[of]),
                    "whitened": (rows @ scaled).ravel(), "explained": np.tile(explained, count),
                    "identity_error": np.full(len(of), error)})

    return blocks.mapInArrow(project, result)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of all embeddings, on a grid of 1/64."""
    return whiten_vectors(on_grid(read_table(spark, data_dir, "embeddings")))
