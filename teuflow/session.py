"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scopes: list[list[str]] = []


def build_session(master: str | None = None, app_name: str = "teuflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution stays on so that shuffle partition counts and skewed
    joins are re-planned at run time.  The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``; it is
    an error to have neither, since lineage cutting must go to shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set ``fallback`` as the checkpoint folder only where none is configured."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def cut_lineage(df: DataFrame, group: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read
    it back, dropping its lineage.

    Used by iterative jobs (recursive forecasts, gradient training, multi-pass
    quantile searches) whose plans would otherwise grow or be recomputed at
    every step.  One write job materialises the frame (a reliable checkpoint
    needs several), and the table on shared storage survives the loss of
    executors.  The shuffle files of the job are removed once it is written.

    With ``group``, the table is bucketed by that column, so that grouping its
    rows by it later needs no shuffle.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    if _scopes:
        _scopes[-1].append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    writer = df.write.option("compression", "zstd")
    try:
        if not group:
            writer.parquet(path)
            return spark.read.parquet(path)
        name = f"stage_{uuid.uuid4().hex}"
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer.bucketBy(buckets, group).sortBy(group).saveAsTable(name, format="parquet", path=path)
        table = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # only its name; the files have a path of their own
        return table
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables that ``cut_lineage`` writes inside the block when it ends.

    The block gets a function that writes a frame like ``cut_lineage`` but
    leaves it in place; frames used after the block must come from there.
    """
    made: list[str] = []
    _scopes.append(made)

    def keep(df: DataFrame, group: str | None = None) -> DataFrame:
        table = cut_lineage(df, group)
        path = made.pop()
        if len(_scopes) > 1:
            _scopes[-2].append(path)
        return table

    try:
        yield keep
    finally:
        _scopes.pop()
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
