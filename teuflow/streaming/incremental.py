"""Incremental weekly demand: keep the weekly table current as records arrive.

Records arrive in the micro-batches of a stream.  Each is applied by
:class:`WeeklyDemandUpdater`, which keeps four tables under one state folder:

``ids/batch_id=N``
    record ids first seen in batch N.  A redelivered record is dropped by
    checking the batch's ids against this log, so it is applied at most once.
``repeats/batch_id=N``
    the few ids of batch N that come more than once or were applied before.
``parts/batch_id=N``
    partial sums of batch N's new records per (series, week, code text):
    record counts, container sums and the sums and counts behind every mean.
    Partial sums merge exactly, so a late record simply adds to its week.
``weekly/batch_id=N``
    the weekly demand rows that batch N changed; of several versions of a
    week, the latest holds.

Every write of batch N overwrites batch N's own partition, and a marker in
``commits/`` is written last, so re-running a batch after a failure gives the
same state and a restart resumes after the last committed batch.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teuflow.operators.weekly import SERIES, WEEK_KEY, WEEKLY_COLUMNS, series_records
from teuflow.session import scratch_path
from teuflow.sources.shipments import SHIPMENT_SCHEMA, WEATHER_COLUMNS, clean_records, dedupe_records
from teuflow.sources.tables import SHIPMENT_RECORDS, table_path

MEANS = ("weight_kg",) + WEATHER_COLUMNS
WEEKLY_SCHEMA = T.StructType([
    T.StructField("container_type", T.StringType()), T.StructField("direction", T.IntegerType()),
    T.StructField("week_start", T.DateType()), T.StructField("containers", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("weight_kg", "distance_km") + WEATHER_COLUMNS],
    T.StructField("hs_code", T.StringType()), T.StructField("hs_chapter", T.StringType()),
])
VERSIONS_SCHEMA = T.StructType([*WEEKLY_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
PARTS_SCHEMA = T.StructType([
    *WEEKLY_SCHEMA.fields[:3], T.StructField("hs_code_text", T.StringType()), T.StructField("records", T.LongType()),
    T.StructField("containers_sum", T.LongType()), T.StructField("distance_sum", T.DoubleType()),
    *[T.StructField(f"{c}_sum", T.DoubleType()) for c in MEANS], *[T.StructField(f"{c}_n", T.LongType()) for c in MEANS],
    T.StructField("batch_id", T.LongType()),
])
IDS_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("batch_id", T.LongType())])
REPEATS_SCHEMA = T.StructType([IDS_SCHEMA["record_id"], T.StructField("applied", T.BooleanType()), IDS_SCHEMA["batch_id"]])


class WeeklyDemandUpdater:
    """Applies batches of raw shipment records to the weekly demand state."""

    def __init__(self, spark: SparkSession, state_path: str):
        self.spark = spark
        self.root = state_path.rstrip("/")
        self.ids = f"{self.root}/ids"
        self.repeats = f"{self.root}/repeats"
        self.parts = f"{self.root}/parts"
        self.weekly_path = f"{self.root}/weekly"
        self.commits = f"{self.root}/commits"

    # -- progress -----------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.commits)
        return path.getFileSystem(conf), jvm

    def committed(self) -> set[int]:
        """Batch ids whose effects are fully written."""
        fs, jvm = self._fs()
        path = jvm.org.apache.hadoop.fs.Path(self.commits)
        if not fs.exists(path):
            return set()
        return {int(st.getPath().getName()) for st in fs.listStatus(path) if st.getPath().getName().isdigit()}

    def _commit(self, batch_id: int) -> None:
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.commits}/{batch_id}"), True)
        out.close()

    def _exists(self, path: str) -> bool:
        fs, jvm = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    # -- applying a batch -----------------------------------------------------
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw records; safe to call again for the same id."""
        if batch_id in self.committed():
            return
        records = batch.select(*[F.col(f.name).cast(f.dataType) for f in SHIPMENT_SCHEMA.fields if f.name != "loaded_at"])
        self._log_ids(records.select("record_id"), batch_id)
        delta = self._partial_sums(self._unseen(records, batch_id))
        self._write(delta, self.parts, batch_id)
        self._upsert(batch_id)
        self._commit(batch_id)

    @staticmethod
    def _write(rows: DataFrame, path: str, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    def _log_ids(self, ids: DataFrame, batch_id: int) -> None:
        """Log the ids that are new with this batch, and those that it repeats.

        ``applied`` tells whether an earlier batch has the record; otherwise
        the batch itself holds it more than once.  The log is written last:
        Spark drops kept rows that were read from a folder once it is written
        to, and would compare the batch with the whole log again."""
        found = ids.groupBy("record_id").agg(F.count("*").alias("times"))
        applied = F.lit(False)
        if self._exists(self.ids):
            log = self.spark.read.schema(IDS_SCHEMA).parquet(self.ids).filter(F.col("batch_id") != batch_id)
            found = found.join(log.select("record_id", F.lit(True).alias("logged")), "record_id", "left")
            applied = F.col("logged").isNotNull()
        found = found.select("record_id", "times", applied.alias("applied")).persist()
        try:
            self._write(found.filter("applied or times > 1").select("record_id", "applied"), self.repeats, batch_id)
            self._write(found.filter("not applied").select("record_id"), self.ids, batch_id)
        finally:
            found.unpersist()

    def _unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch has applied, once each.

        Few ids are repeated, so only their records are compared with each
        other and all others stay where they are read.  The repeated ids come
        from a table, whose size tells Spark whether to broadcast them.
        """
        repeats = self.spark.read.schema(REPEATS_SCHEMA).parquet(self.repeats).filter(F.col("batch_id") == batch_id)
        same = records["record_id"].eqNullSafe(repeats["record_id"])
        copies = records.join(repeats.filter("not applied"), same, "left_semi")
        return records.join(repeats, same, "left_anti").unionByName(dedupe_records(copies))

    @staticmethod
    def _partial_sums(new: DataFrame) -> DataFrame:
        rows = series_records(clean_records(new).filter(F.col("ship_date").isNotNull()))
        return rows.groupBy(*SERIES, "week_start", "hs_code_text").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("containers").alias("containers_sum"),
            F.sum(F.coalesce("distance_km", F.lit(0.0))).alias("distance_sum"),
            *[F.sum(c).alias(f"{c}_sum") for c in MEANS],
            *[F.count(c).alias(f"{c}_n") for c in MEANS])

    def _upsert(self, batch_id: int) -> None:
        """Write new versions of the weeks that the batch changed, from all their partial sums."""
        if not self._exists(self.parts):
            return
        parts = self.spark.read.schema(PARTS_SCHEMA).parquet(self.parts).filter(F.col("batch_id") <= batch_id)
        changed = parts.filter(F.col("batch_id") == batch_id).select(*WEEK_KEY).distinct()
        parts = parts.join(changed, list(WEEK_KEY), "left_semi")
        per_code = parts.groupBy(*SERIES, "week_start", "hs_code_text").agg(
            *[F.sum(c).alias(c) for c in ["records", "containers_sum", "distance_sum",
                                          *[f"{m}_sum" for m in MEANS], *[f"{m}_n" for m in MEANS]]])
        weekly = per_code.groupBy(*SERIES, "week_start").agg(
            F.coalesce(F.sum("containers_sum"), F.lit(0)).cast("long").alias("containers"),
            (F.sum("distance_sum") / F.sum("records")).alias("distance_km"),
            *[(F.sum(f"{m}_sum") / F.sum(f"{m}_n")).alias(m) for m in MEANS],
            F.min_by("hs_code_text", F.struct((-F.col("records")).alias("n"), F.col("hs_code_text"))).alias("hs_code"))
        weekly = weekly.withColumn("hs_chapter", F.substring("hs_code", 1, 2)).select(*WEEKLY_COLUMNS)
        self._write(weekly, self.weekly_path, batch_id)

    def weekly(self) -> DataFrame:
        """The current weekly table."""
        if not self._exists(self.weekly_path):
            return self.spark.createDataFrame([], WEEKLY_SCHEMA)
        versions = self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.weekly_path)
        latest = F.max_by(F.struct(*[c for c in WEEKLY_COLUMNS if c not in WEEK_KEY]), "batch_id").alias("latest")
        return versions.groupBy(*WEEK_KEY).agg(latest).select(*WEEK_KEY, "latest.*").select(*WEEKLY_COLUMNS)


def start_stream(spark: SparkSession, source_path: str, state_path: str, checkpoint_location: str,
                 max_files_per_trigger: int = 1, available_now: bool = True):
    """Run the updater on a Structured Streaming file source of raw records.

    The stream's own checkpoint records which files each micro-batch read, and
    the updater's per-batch idempotence makes a replayed micro-batch harmless,
    so a stop and restart ends in the same weekly table.
    """
    updater = WeeklyDemandUpdater(spark, state_path)
    stream = (spark.readStream.schema(spark.read.parquet(source_path).schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: updater.apply(df, batch_id))
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), updater


def batch_size(files: int, most_batches: int = 8, least: int = 8) -> int:
    """Files per batch so that ``files`` take ``most_batches`` at most.

    Every batch is checked against all ids before it.  With batches of a fixed
    size, that work would grow with the square of a long history."""
    return max(least, math.ceil(files / most_batches))


def weekly_demand_incremental(spark: SparkSession, data_dir: str, state_path: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Read the shipment records as a stream, keep the weekly demand table
    current with every batch, and return it when all records are in.

    With the ``state_path`` of an earlier run, only files that have arrived
    since are read.  Batches grow with the number of files unless
    ``files_per_batch`` is given."""
    path = (state_path or scratch_path(spark, "weekly-demand-state")).rstrip("/")
    # The pattern also matches a table that is a single file.
    source = f"{table_path(data_dir, SHIPMENT_RECORDS)}*"
    query, updater = start_stream(spark, source, f"{path}/tables", f"{path}/progress",
                                  files_per_batch or batch_size(len(spark.read.parquet(source).inputFiles())))
    query.awaitTermination()
    return updater.weekly()
