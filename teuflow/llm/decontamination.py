"""Benchmark decontamination: find item passages inside documents.

An item is a set of word windows, and a document is contaminated where it
contains one exactly.  A window can only occur where its rarest word does, so
that word alone, the necessary prefix in order of rarity, is joined with the
documents; the window is then compared in place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import read_table

# Bytes that belong to no word become spaces, A-Z become a-z; bytes of 0x80 and up are parts of letters.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
                   for b in range(256))
SPANS = "array<struct<first:bigint,last:bigint>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters outside ASCII, lower-cased in A-Z."""
    return (text or "").encode().translate(WORD_BYTES).split()


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[dict]:
    """The windows of all items with the ids of the items that have them, in
    blocks of bounded size; the driver holds one block at a time."""
    block: dict[tuple, set] = {}
    size = 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = words_of(row.text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            block.setdefault(tuple(words[k:k + window]), set()).add(row.item_id)
            size += window
            if size >= block_words:
                yield block
                block, size = {}, 0
    if block:
        yield block


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches):
        bag: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                bag.update(filter(wanted.value.__contains__, words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array(bag.keys(), pa.binary()), "n": pa.array(bag.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}


def index_by_rarest(block: dict, often: dict[bytes, int]) -> dict:
    """``{rarest word: {(offset, length): {window: item ids}}}``."""
    index: dict = {}
    for words, ids in block.items():
        at = min(range(len(words)), key=lambda k: (often.get(words[k], 0), words[k]))
        index.setdefault(words[at], {}).setdefault((at, len(words)), {})[words] = ids
    return index


def find_passages(docs: DataFrame, items: DataFrame, window: int = 13, block_words: int = 8_000_000) -> DataFrame:
    """``(doc_id, n_words, hits, items)`` for every row of ``docs (doc_id, text)``.

    ``items (item_id, text)`` are the benchmark's.  A window is ``window``
    consecutive words of an item, or the whole item if it has fewer.  ``hits``
    lists the runs of document words inside any occurrence of a window, as
    first and last word numbers from 0; ``items`` lists the ids of items with
    such a window, sorted, without null ids.  Null or empty texts have no
    words and match nothing, on either side.  Repeated document rows are
    judged one by one; repeated items count once.  Other columns are ignored.

    Items are a query set: they reach every task as an index, in blocks of at
    most ``block_words`` words whatever their number.  Documents are never shuffled.
    """
    context = docs.sparkSession.sparkContext
    state = docs.select("doc_id", "text", F.lit(None).cast("bigint").alias("n_words"),
                        F.array().cast(SPANS).alias("hits"), F.array().cast("array<bigint>").alias("items"))
    kind = "doc_id bigint, text string, n_words bigint, hits " + SPANS + ", items array<bigint>"

    def marker(index):
        def mark(batches):
            anchors = index.value
            for batch in batches:
                texts, sizes, hits, found = batch.column("text").to_pylist(), [], [], []
                for text, old, ids in zip(texts, batch.column("hits").to_pylist(), batch.column("items").to_pylist()):
                    words = words_of(text)
                    sizes.append(len(words))
                    spans = [(x["first"], x["last"]) for x in old]
                    new = set()
                    if not anchors.keys().isdisjoint(words):
                        for i, w in enumerate(words):
                            for (at, length), windows in anchors.get(w, {}).items():
                                if i >= at and i - at + length <= len(words):
                                    items_of = windows.get(tuple(words[i - at:i - at + length]))
                                    if items_of is not None:
                                        spans.append((i - at, i - at + length - 1))
                                        new |= items_of
                    hits.append(_merged(spans))
                    found.append(sorted(({*ids} | new) - {None}))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(sizes, pa.int64()),
                     pa.array(hits, batch.schema.field("hits").type), pa.array(found, pa.list_(pa.int64()))],
                    names=["doc_id", "text", "n_words", "hits", "items"])
        return mark

    blocks = 0
    for block in item_blocks(items, window, block_words):
        often = word_frequencies(docs, {w for words in block for w in words})
        state = state.mapInArrow(marker(context.broadcast(index_by_rarest(block, often))), kind)
        blocks += 1
    if not blocks:
        state = state.mapInArrow(marker(context.broadcast({})), kind)
    return state.drop("text")


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def judge_contamination(passages: DataFrame, share: int = 20) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in ``share`` was hit."""
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    return passages.withColumn("n_hit", n_hit).withColumn(
        "contaminated", F.expr(f"n_hit > 0 and {share} * n_hit >= n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = judge_contamination(find_passages(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark")))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
