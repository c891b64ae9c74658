"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence fill whole ones; what is left of them is a
cutting-stock problem.  Column generation solves it: a linear program chooses
how often to use each pattern of piece lengths, and a knapsack over the
program's prices finds the next useful pattern.  Only the histogram of lengths
reaches the driver; pieces are matched to patterns by their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.llm.common import blocks_of, filled_words, packed, read_table, shard_count, split_sorted, tokenizer_file, \
    unpacked
from teuflow.llm.token_counts import load_tokenizer, read_tokenizer
from teuflow.session import cut_lineage


def size_classes(capacity: int, steps: int = 64) -> np.ndarray:
    """Upper ends of the length classes: every length up to ``2 * steps``,
    then ``steps`` classes for each doubling, so that rounding up to a class
    wastes less than one part in ``steps``."""
    ends, step, at = list(range(1, min(2 * steps, capacity) + 1)), 2, 2 * steps
    while at < capacity:
        top = min(2 * at, capacity)
        ends += range(at + step, top + 1, step)
        at, step = top, 2 * step
    return np.unique([*ends, capacity])


def best_pattern(sizes: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of pieces that fits: knapsack by dynamic
    programming.  Copies of a piece are taken in powers of two."""
    value = np.zeros(capacity + 1)
    taken = []
    for i in np.flatnonzero(prices > 1e-12):
        left, copies = int(min(limits[i], capacity // sizes[i])), 1
        while left > 0:
            n = min(copies, left)
            w = int(n * sizes[i])
            new = value[:-w] + n * prices[i]
            better = new > value[w:] + 1e-12
            if better.any():
                value[w:][better] = new[better]
                taken.append((i, n, w, better))
            left, copies = left - n, 2 * copies
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    for i, n, w, better in reversed(taken):
        if room >= w and better[room - w]:
            pattern[i] += n
            room -= w
    return float(value[capacity]), pattern


def exhaust(sizes: np.ndarray, demand: np.ndarray, capacity: int, whole: bool) -> list[tuple[float, np.ndarray, int]]:
    """``(times, pattern, class)``: full patterns one after another, each used
    until it exhausts a class.  Long pieces are preferred while short ones are
    left to go with them.  ``whole`` keeps the times integer."""
    left, out = demand.astype(float), []
    prices = (sizes / capacity) ** 1.05
    while (left > 1e-9).any():
        sequences = max(1.0, float(sizes @ left) / capacity)
        limits = np.ceil(left / sequences - 1e-9).astype(np.int64)
        _, pattern = best_pattern(sizes, np.where(left > 1e-9, prices, 0), limits, capacity)
        used = np.flatnonzero(pattern)
        ratio = left[used] / pattern[used]
        times = max(1.0, np.floor(ratio.min())) if whole else ratio.min()
        out.append((times, pattern, int(used[ratio.argmin()])))
        left[used] -= times * pattern[used]
        if not whole:
            left[out[-1][2]] = 0
    return out


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.003,
                     rounds: int = 300) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` that together hold exactly ``demand`` pieces of each size.

    Solves the linear program by the revised simplex method with generated
    columns.  It starts from patterns that exhaust one class each, and stops
    within ``gap`` of the lower bound (all tokens over the capacity) or after
    ``rounds`` columns, which only costs padding.  The solution is rounded
    down, and the few pieces left over get patterns of their own.
    """
    m = len(sizes)
    columns = np.diag(np.ones(m))
    use = np.zeros(m)
    for times, pattern, k in exhaust(sizes, demand, capacity, whole=False):
        columns[:, k], use[k] = pattern, times
    inverse = np.linalg.inv(columns) if m else columns
    least = float(sizes @ demand) / capacity
    for _ in range(rounds):
        if use.sum() <= (1 + gap) * least:
            break
        prices = inverse.sum(0)
        value, pattern = best_pattern(sizes, prices, np.ceil(demand / max(least, 1)).astype(np.int64), capacity)
        if value <= 1 + 1e-7:
            break
        entering = inverse @ pattern
        ratio = np.where(entering > 1e-7, use / np.where(entering > 1e-7, entering, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        use = np.maximum(use - step * entering, 0)
        use[out] = step
        inverse[out] /= entering[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(entering[others], inverse[out])
        columns[:, out] = pattern
    times = np.floor(use + 1e-9).astype(np.int64)
    patterns = [(int(t), columns[:, k].astype(np.int64)) for k, t in enumerate(times) if t]
    left = demand - sum((t * p for t, p in patterns), np.zeros(m, np.int64))
    return patterns + [(int(t), p) for t, p, _ in exhaust(sizes, left, capacity, whole=True)]


def ragged(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start``, one after another."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, and the words of all texts in order."""
    texts = pc.fill_null(texts, "")
    for gap in "\n\t\r":
        texts = pc.replace_substring(texts, gap, " ")
    return filled_words(pc.split_pattern(texts, " "))


def _spell_block(block: str, batch: pa.RecordBatch, shards: int) -> Iterator[dict]:
    """One row with the block's documents as word numbers, and one row per
    shard with the block's distinct words."""
    sizes, codes = split_words(batch.column("text"))
    none = {"words": None, "slots": None, "doc_id": None, "sizes": None, "codes": None}
    yield none | {"block": block, "shard": -1, "doc_id": batch.column("doc_id").to_pylist(),
                  "sizes": packed(sizes.astype(np.int32)), "codes": packed(codes.indices.to_numpy())}
    words = codes.dictionary.cast(pa.binary()).to_pylist()
    shard = np.fromiter((zlib.crc32(w) % shards for w in words), np.int32, len(words))
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, split_sorted(shard[order])[1:]) if len(order) else ():
        yield none | {"block": block, "shard": int(shard[part[0]]), "slots": packed(part.astype(np.int32)),
                      "words": packed(np.frombuffer(b" ".join([words[i] for i in part]), np.uint8))}


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: documents as token
    ids with ``end_id`` last, cut after every ``capacity`` tokens.

    Every distinct word is encoded once for the whole cluster: a block of
    documents sends each of its words to the shard that owns it, and gets the
    word's ids back.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    shards = shard_count(spark)
    schema = pa.schema([("block", pa.string()), ("shard", pa.int32()), ("words", pa.binary()), ("slots", pa.binary()),
                        ("doc_id", pa.list_(pa.int64())), ("sizes", pa.binary()), ("codes", pa.binary())])

    def spell(batches):
        task = TaskContext.get().partitionId()
        for k, batch in enumerate(blocks_of(batches)):
            for row in _spell_block(f"{task}-{k}", batch, shards):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    def encode(table: pa.Table) -> pa.Table:
        tok = load_tokenizer(definition.value)
        lists = pc.split_pattern(pa.array([unpacked(x, np.uint8).tobytes() for x in table.column("words").to_pylist()],
                                          pa.large_string()), " ")
        words = lists.flatten().dictionary_encode()
        found = []
        for at in range(0, len(words.dictionary), 4096):
            found += [np.array(e.ids, np.uint32) for e in tok.encode_batch_fast(
                words.dictionary[at:at + 4096].to_pylist(), add_special_tokens=False)]
        size = np.array([len(x) for x in found], np.int64)
        ids, start, at = np.concatenate(found), np.cumsum(size) - size, words.indices.to_numpy()
        parts = np.split(at, np.cumsum(lists.value_lengths().to_numpy())[:-1])
        return pa.table({"block": table.column("block"), "slots": table.column("slots"),
                         "lengths": [packed(size[x].astype(np.int32)) for x in parts],
                         "ids": [packed(ragged(ids, start[x], size[x])) for x in parts]})

    def cut(docs_of: pa.Table, answers: pa.Table) -> pa.Table:
        slot, length, ids = (np.concatenate([np.zeros(0, kind), *(unpacked(x, kind) for x in answers.column(name).to_pylist())])
                             for name, kind in (("slots", np.int32), ("lengths", np.int32), ("ids", np.uint32)))
        start, size = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
        start[slot], size[slot] = np.cumsum(length, dtype=np.int64) - length, length
        row = docs_of.to_pylist()[0]
        codes, rows, at = unpacked(row["codes"], np.int32), [], 0
        for doc, words in zip(row["doc_id"], unpacked(row["sizes"], np.int32).tolist()):
            mine = codes[at:at + words]
            at += words
            whole = np.append(ragged(ids, start[mine], size[mine]), np.uint32(end_id)).astype("<u4")
            for first in range(0, len(whole), capacity):
                piece = whole[first:first + capacity]
                rows.append((doc, first, len(piece), zlib.crc32(piece.tobytes()), len(whole)))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)],
                        names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    blocks = cut_lineage(docs.select("doc_id", "text").mapInArrow(
        spell, "block string, shard int, words binary, slots binary, doc_id array<bigint>, sizes binary, codes binary"))
    answers = (blocks.where("shard >= 0").select("block", "shard", "words", "slots").groupBy("shard")
               .applyInArrow(encode, "block string, slots binary, lengths binary, ids binary"))
    return (blocks.where("shard = -1").select("block", "doc_id", "sizes", "codes").groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity``
    tokens; the pieces of a sequence follow one another without gaps.

    Pieces are ranked within their length class in shards of bounded size, so
    a length that very many documents share is no hot key.
    """
    ends = size_classes(capacity)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def classify(batches):
        for batch in batches:
            kind = np.searchsorted(ends, batch.column("length").to_numpy()).astype(np.int32)
            yield batch.append_column("kind", pa.array(kind))

    spread = cut_lineage(pieces.mapInArrow(classify, fields + ", kind int").withColumn("shard", F.spark_partition_id()))
    held = spread.groupBy("kind", "shard").agg(F.count("*").alias("held"))
    demand = np.zeros(len(ends), np.int64)
    for row in held.groupBy("kind").agg(F.sum("held").alias("n")).collect():
        demand[row.kind] = row.n
    some = np.flatnonzero(demand)
    patterns = cutting_patterns(ends[some], demand[some], capacity)
    first_sequence = np.cumsum([0] + [times for times, _ in patterns])
    # For each class, the patterns that use it: pieces per sequence, sequences, and the rank that each begins at.
    slots = {}
    for k, kind in enumerate(some):
        used = [(int(p[k]), times, int(first)) for (times, p), first in zip(patterns, first_sequence) if p[k]]
        each, times, first = (np.array(x, np.int64) for x in zip(*used))
        slots[int(kind)] = (np.cumsum(each * times) - each * times, each, first)

    def assign(batches):
        for batch in batches:
            kind, rank = batch.column("kind").to_numpy(), batch.column("rank").to_numpy()
            sequence = np.zeros(len(kind), np.int64)
            for one in np.unique(kind):
                begin, each, first = slots[int(one)]
                mine = kind == one
                at = np.searchsorted(begin, rank[mine], side="right") - 1
                sequence[mine] = first[at] + (rank[mine] - begin[at]) // each[at]
            yield batch.drop_columns(["kind", "rank"]).append_column("sequence_id", pa.array(sequence))

    before = held.withColumn("before", F.sum("held").over(Window.partitionBy("kind").orderBy("shard")) - F.col("held"))
    order = Window.partitionBy("kind", "shard").orderBy("doc_id", "start")
    ranked = (spread.withColumn("place", F.row_number().over(order)).join(before.drop("held"), ["kind", "shard"])
              .withColumn("rank", (F.col("before") + F.col("place") - 1).cast("bigint")))
    placed = ranked.select(*pieces.columns, "kind", "rank").mapInArrow(assign, fields + ", sequence_id bigint")
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
    return placed.withColumn("offset", F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0))
                             - F.col("length"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens from ``docs (doc_id, text)``.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens`` (with the end token), ``sequence_id`` and
    ``offset`` there.  Every token is in exactly one piece.  A null text is
    empty and gives its end token only.  Repeated rows and null ids are packed
    row by row; other columns are ignored; an empty table gives no pieces.
    """
    return pack(cut_pieces(docs, tokenizer_path, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
