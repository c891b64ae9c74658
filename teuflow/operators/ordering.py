"""Positions and lags over all rows of a large table, with one shuffle.

A window without ``partitionBy`` would run in one task.  Instead the rows are
dealt out in ordered ranges, so that each task holds one stretch of the global
order and numbers it by itself.  Only the first rows of a stretch need values
from earlier ones, and those are few: each stretch hands on its last values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from teuflow.session import cut_lineage


def with_global_order(df: DataFrame, value: str, lags: int = 4,
                      order: Sequence[str] = ("ship_date", "record_id")) -> DataFrame:
    """Add ``position`` (1..n in ``order``), ``total_rows`` (n) and ``lag_k``,
    the ``value`` k rows earlier (null where there is none).

    ``order`` must tell all rows apart.  Ranges are cut on all its columns, so
    a day that holds a third of all rows is split by the next column.  The
    ordered rows are written once, since range bounds come from a sample and
    could differ if they were computed again.  The driver sees one row for each
    shuffle partition: its size and its last values.
    """
    names = [f"lag_{k}" for k in range(1, lags + 1)]
    kind = df.schema[value].dataType
    schema = T.StructType([*df.schema.fields, T.StructField("_stretch", T.IntegerType()), T.StructField("_row", T.LongType()),
                           *[T.StructField(name, kind) for name in names]])

    def carry(batches):
        stretch, row, before = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            values, size = batch.column(value), batch.num_rows
            seen = pa.concat_arrays([pa.nulls(lags, values.type) if before is None else before, values])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(size, stretch, np.int32)), pa.array(np.arange(row, row + size)),
                 *[seen.slice(lags - k, size) for k in range(1, lags + 1)]], names=schema.names)
            row, before = row + size, seen.slice(size)

    rows = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(carry, schema))
    ends = rows.groupBy("_stretch").agg(
        F.count("*").alias("size"), F.max_by(F.array(value, *names[:-1]), "_row").alias("last")).orderBy("_stretch").collect()
    starts, total, before = [], 0, [None] * lags
    for end in ends:
        starts.append((end._stretch, total, before))
        total, before = total + end["size"], (end.last[:end["size"]] + before)[:lags]
    known = df.sparkSession.createDataFrame(starts, f"_stretch int, _start bigint, _before array<{kind.simpleString()}>")
    return (rows.join(F.broadcast(known), "_stretch")
            .withColumns({name: F.when(F.col("_row") >= k, F.col(name)).otherwise(F.get("_before", F.lit(k - 1) - F.col("_row")))
                          for k, name in enumerate(names, 1)})
            .withColumns({"position": F.col("_start") + F.col("_row") + 1, "total_rows": F.lit(total).cast("bigint")})
            .drop("_stretch", "_row", "_start", "_before"))
