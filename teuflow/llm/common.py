"""Helpers shared by the text operators: tables, task-side batches, links."""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.session import cut_lineage

BLOCK_DOCS = 4096
BLOCK_BYTES = 16 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_count(spark: SparkSession) -> int:
    """Shards to spread keys over: a few for each shuffle partition, so that
    partitions stay even although each holds whole shards."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker.

    Globals of code that travels with a task are made anew for every task;
    loaded tokenizers and word caches are worth keeping between tasks.
    """
    return vars(sys.modules.setdefault("_teuflow_worker_store", types.ModuleType("_teuflow_worker_store")))


def blocks_of(batches: Iterator[pa.RecordBatch], text: str = "text",
              block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into blocks of bounded rows and characters; one very
    long text is a block of its own.  Memory that Arrow used for a block goes
    back to the system before the next, as workers outlive their tasks."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = size[start - 1] if start else 0
            end = int(np.searchsorted(size, base + block_bytes, side="right"))
            end = min(max(end, start + 1), start + BLOCK_DOCS, batch.num_rows)
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
            start = end


def filled_words(parts: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each row of ``parts`` has, and all words in order.
    Empty ones, which splitting leaves between separators, don't count."""
    words = parts.flatten()
    filled = pc.not_equal(words, "")
    before = np.append(0, np.cumsum(filled.to_numpy(zero_copy_only=False)))
    ends = np.cumsum(parts.value_lengths().to_numpy())
    return np.diff(before[ends], prepend=0), words.filter(filled).dictionary_encode()


def packed(array: np.ndarray) -> bytes:
    """An array as compressed bytes, for columns that only tasks read."""
    raw = np.ascontiguousarray(array).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], decompressed_size=size, codec="zstd", asbytes=True), dtype=dtype)


def split_sorted(key: np.ndarray) -> np.ndarray:
    """Start positions of the runs of equal values in a sorted array."""
    if not len(key):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component
    is its smallest node.

    Alternating star contraction: each round points the larger neighbours of
    every node at the smallest one, then does the same among smaller
    neighbours, until each node points straight at its root.  Rounds grow with
    the logarithm of the longest path.  A hub's minimum is combined before the
    shuffle, and each round is written to the shared checkpoint folder.
    Self-links and null ends are ignored.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(small.unionAll(root.select("u", F.col("m").alias("v"))).distinct())
        # Done when every node has one parent and no parent has a parent.
        many = edges.groupBy("u").count().where("count > 1").select("u")
        chained = edges.select(F.col("v").alias("u")).distinct().join(edges.select("u"), "u", "left_semi")
        if many.unionAll(chained).isEmpty():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
