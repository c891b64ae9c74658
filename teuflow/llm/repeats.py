"""Remove passages that documents repeat, found by suffix arrays.

Every string of 50 bytes has an anchor: the least hash among its 20-byte
parts.  Equal strings have equal anchors, so they can meet by anchor although
no task sees the whole text.  Neighbouring strings mostly share an anchor and
travel as one passage.  A passage is only sent where its anchor occurs in more
than one document; there a suffix array brings equal strings together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import blocks_of, packed, read_table, shard_count, split_sorted, unpacked
from teuflow.session import cut_lineage

PART = 20
SEPARATOR = 0xFF  # not a byte of UTF-8
LAST = np.iinfo(np.int64).max


def words_at(text: np.ndarray, depth: int) -> list[np.ndarray]:
    """The first ``depth`` bytes of every suffix as big-endian numbers of 8
    bytes; zeros follow the end."""
    long = np.concatenate((text, np.zeros(depth + 8, np.uint8))).astype(np.uint64)
    pairs = (long[:-1] << np.uint64(8)) | long[1:]
    fours = (pairs[:-2] << np.uint64(16)) | pairs[2:]
    eights = (fours[:-4] << np.uint64(32)) | fours[4:]
    return [eights[k:k + len(text)] for k in range(0, depth, 8)]


def suffix_array(text: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Suffixes in order of their first bytes, by two-stage sorting.

    Stage one sorts the suffixes that are smaller than their successors.
    Stage two scans the buckets of first bytes upwards: any other suffix of a
    bucket follows from its successor, whose place is known by then.  Order is
    exact as deep as ``words`` reach.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    runs = split_sorted(text)
    after = np.append(text[runs[1:]].astype(np.int16), -1)
    rising = np.repeat(after > text[runs], np.diff(np.append(runs, n)))
    direct = np.flatnonzero(rising)
    direct = direct[np.lexsort([w[direct] for w in reversed(words)])]
    ends = np.searchsorted(text[direct], np.arange(257))
    falling = np.flatnonzero(~rising)
    first = text[falling].astype(np.int16)
    follower = np.append(text[1:].astype(np.int16), -1)[falling]
    heads = falling[follower < first]
    by_byte = np.argsort(text[heads], kind="stable")
    heads = heads[by_byte]
    cuts = np.searchsorted(text[heads], np.arange(257))
    rank, order, at = np.zeros(n + 1, np.int64), np.empty(n, np.int64), 0
    rank[n] = -1
    for byte in range(256):
        wave = heads[cuts[byte]:cuts[byte + 1]]
        wave = wave[np.argsort(rank[wave + 1], kind="stable")]
        parts = []
        while len(wave):
            parts.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        for part in (*parts, direct[ends[byte]:ends[byte + 1]]):
            order[at:at + len(part)] = part
            rank[part] = np.arange(at, at + len(part))
            at += len(part)
    return order


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The indices of several slices, one slice after another."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest owner of the ``length`` bytes at each place of each string.

    Neighbouring places with one owner are a run.  Returns the owner and the
    first place of every run, string after string, and each string's number of runs.
    """
    text = np.frombuffer(bytes([SEPARATOR]).join(strings), np.uint8)
    words = words_at(text, length + 6)
    sizes = np.array([len(s) for s in strings])
    starts = np.cumsum(sizes + 1) - sizes - 1
    of = np.repeat(np.arange(len(strings)), sizes + 1)[:len(text)]
    whole = np.arange(len(text)) - starts[of] <= sizes[of] - length
    order = suffix_array(text, words)
    order = order[whole[order]]
    # Common prefixes of neighbours: equal in every word, the last cut to the length.
    same = np.ones(max(len(order) - 1, 0), bool)
    for k, word in enumerate(words):
        rest = length - 8 * k
        seen = word[order] >> np.uint64(8 * max(0, 8 - rest))
        same &= seen[1:] == seen[:-1]
    begin = np.flatnonzero(np.concatenate(([True], ~same)))
    least = np.minimum.reduceat(owners[of[order]], begin)
    out = np.zeros(len(text), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(begin, len(order))))
    at = np.flatnonzero(whole)
    first = at[np.concatenate(([True], (out[at[1:]] != out[at[:-1]]) | (np.diff(at) > 1)))]
    return out[first], first - starts[of[first]], np.bincount(of[first], minlength=len(strings))


def anchors(text: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each string of ``length`` bytes in a text."""
    if len(text) < length:
        return np.zeros(0, np.uint64)
    table = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
    one = table[text]

    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x = a * np.uint64(0x9E3779B97F4A7C15) + b
        return x ^ (x >> np.uint64(32))

    two = pair(one[:-1], one[1:])
    four = pair(two[:-2], two[2:])
    eight = pair(four[:-4], four[4:])
    sixteen = pair(eight[:-8], eight[8:])
    part = pair(sixteen[:-4], four[16:]) * np.uint64(0xD6E8FEB86659FD93)
    width, span = length - PART + 1, 1
    while 2 * span <= width:
        part = np.minimum(part[:-span], part[span:])
        span *= 2
    return np.minimum(part[:len(part) - (width - span)], part[width - span:]) if width > span else part


def runs_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: anchors, first places, ends."""
    found = anchors(np.frombuffer(text, np.uint8), length)
    start = split_sorted(found)
    return found[start], start, np.append(start[1:], len(found))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``(doc_id, n_bytes, kept, spans)`` for every row of ``docs (doc_id, text)``.

    Texts are UTF-8 bytes (null: empty).  Removed is each byte inside a string
    of ``length`` bytes that also starts in a document with a smaller id;
    strings are judged on the input.  ``kept`` holds the remaining bytes and
    ``spans`` the removed runs as start and end.  A null id counts as larger
    than all others.  Rows with equal ids are one document and don't remove
    each other.  Other columns are ignored.

    Documents travel in blocks of bounded size, and a block asks for each
    distinct passage once, so a passage that a third of all documents share
    costs one request for each block.
    """
    spark = docs.sparkSession
    shards = shard_count(spark)

    def number(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for k, batch in enumerate(blocks_of(batches)):
            texts = [packed(np.frombuffer((t or "").encode(), np.uint8)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"block": [f"{task}-{k}"] * len(texts), "row": np.arange(len(texts)),
                                              "doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary())})

    blocks = cut_lineage(docs.select("doc_id", "text").mapInArrow(number, "block string, row bigint, doc_id bigint, text binary"))

    def short(anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard of each anchor and its 31 highest bits, which tell anchors
        of a shard apart well enough to ask who else has one: anchors that
        are taken for others only cause a passage to be sent in vain."""
        return (anchor % np.uint64(shards)).astype(np.int64), (anchor >> np.uint64(33)).astype(np.int64)

    def list_anchors(batches):
        for batch in batches:
            by_block: dict = {}
            for block, text in zip(batch.column("block").to_pylist(), batch.column("text").to_pylist()):
                text = unpacked(text, np.uint8).tobytes()
                by_block.setdefault(block, []).append(np.unique(runs_of(text, length)[0]))
            for block, found in by_block.items():
                anchor, times = np.unique(np.concatenate(found), return_counts=True)
                if not len(anchor):
                    continue
                shard, part = short(anchor)
                # The lowest bit tells whether more than one text of the block has the anchor.
                part = (2 * part + (times > 1)).astype(np.uint32)
                order = np.argsort(shard, kind="stable")
                starts = split_sorted(shard[order])
                parts = np.split(order, starts[1:])
                yield pa.RecordBatch.from_pydict({
                    "asked_by": [block] * len(parts), "shard": shard[order[starts]].astype(np.int32),
                    "anchors": pa.array([part[p].tobytes() for p in parts], pa.binary())})

    def shared(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, np.uint32) for x in table.column("anchors").to_pylist()]
        found = np.concatenate(lists)
        _, at, times = np.unique(found >> 1, return_inverse=True, return_counts=True)
        often = times > 1
        often[at[found & 1 == 1]] = True
        return pa.table({"asked_by": table.column("asked_by"), "shard": table.column("shard"), "anchors": pa.array(
            [x[keep].tobytes() for x, keep in zip(lists, np.split(often[at], np.cumsum([len(x) for x in lists])[:-1]))],
            pa.binary())})

    def ask(texts: pa.Table, replies: pa.Table) -> pa.Table:
        """The runs of shared anchors of the block's documents, and its
        distinct passages with their first owner, by shard."""
        wanted = np.sort(np.concatenate([np.array([LAST]), *(
            (n << 31) + (np.frombuffer(x, np.uint32) >> 1).astype(np.int64) for n, x in zip(
                replies.column("shard").to_pylist(), replies.column("anchors").to_pylist()))]))
        number_of: dict[bytes, int] = {}
        owner, shard, rows = [], [], []
        block = texts.column("block")[0].as_py() if len(texts) else None
        for row, doc, stored in zip(*(texts.column(c).to_pylist() for c in ("row", "doc_id", "text"))):
            text = unpacked(stored, np.uint8).tobytes()
            anchor, start, end = runs_of(text, length)
            at, part = short(anchor)
            key = (at << 31) + part
            hit = np.flatnonzero(wanted[np.searchsorted(wanted, key)] == key)
            numbers = []
            rank = LAST if doc is None else doc
            for i in hit:
                passage = text[start[i]:end[i] + length - 1]
                k = number_of.setdefault(passage, len(number_of))
                if k == len(owner):
                    owner.append(rank)
                    shard.append(int(at[i]))
                elif rank < owner[k]:
                    owner[k] = rank
                numbers.append(k)
            if numbers:
                rows.append({"block": block, "shard": -1, "row": row, "text": None,
                             "starts": packed(start[hit].astype(np.int64)), "numbers": packed(np.array(numbers, np.int64))})
        passages, owner, shard = list(number_of), np.array(owner, np.int64), np.array(shard, np.int64)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, split_sorted(shard[order])[1:]) if len(order) else ():
            rows.append({"block": block, "shard": int(shard[part[0]]), "row": None,
                         "text": packed(np.frombuffer(bytes([SEPARATOR]).join(passages[i] for i in part), np.uint8)),
                         "starts": packed(owner[part]), "numbers": packed(part.astype(np.int64))})
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("block", pa.string()), ("shard", pa.int32()), ("row", pa.int64()), ("text", pa.binary()),
            ("starts", pa.binary()), ("numbers", pa.binary())]))

    def find(table: pa.Table) -> pa.Table:
        """The first owner at each place of every passage sent to a shard."""
        lists = [unpacked(x, np.uint8).tobytes().split(bytes([SEPARATOR])) for x in table.column("text").to_pylist()]
        number_of: dict[bytes, int] = {}
        at = [np.array([number_of.setdefault(s, len(number_of)) for s in strings]) for strings in lists]
        least = np.full(len(number_of), LAST)
        for rows, owners in zip(at, table.column("starts").to_pylist()):
            np.minimum.at(least, rows, unpacked(owners, np.int64))
        owner, place, runs = first_owners(list(number_of), least, length)
        begin, size = np.cumsum(runs) - runs, np.array([len(s) - length + 1 for s in number_of])
        answers = []
        for rows in at:
            i = ranges(begin[rows], runs[rows])
            answers.append([packed(owner[i]), packed(place[i].astype(np.int32)),
                            packed(np.column_stack((runs[rows], size[rows])).astype(np.int32))])
        return pa.table({"asked_by": table.column("block"), "numbers": table.column("numbers"), **{
            name: pa.array([x[k] for x in answers], pa.binary()) for k, name in enumerate(("owners", "places", "sizes"))}})

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The block's texts without the strings that belong to smaller ids."""
        def joined(name: str, dtype) -> np.ndarray:
            parts = [unpacked(x, dtype) for x in answers.column(name).to_pylist()] if len(answers) else []
            return np.concatenate([np.zeros(0, np.int64), *parts])

        numbers, owner, place = joined("numbers", np.int64), joined("owners", np.int64), joined("places", np.int32)
        runs, size = joined("sizes", np.int32).reshape(-1, 2).T
        begin = np.cumsum(runs) - runs
        end = np.append(place[1:], 0)[:len(place)]
        end[begin + runs - 1] = size
        row_of = np.zeros(len(numbers), np.int64)
        row_of[numbers] = np.arange(len(numbers))
        texts, rows = texts.to_pylist(), []
        asked = {row["row"]: row for row in texts if row["text"] is None}
        for row in texts:
            if row["text"] is None:
                continue
            text, doc = unpacked(row["text"], np.uint8), LAST if row["doc_id"] is None else row["doc_id"]
            change = np.zeros(len(text) + 1, np.int64)
            if row["row"] in asked:
                found = asked[row["row"]]
                k = row_of[unpacked(found["numbers"], np.int64)]
                i, start = ranges(begin[k], runs[k]), np.repeat(unpacked(found["starts"], np.int64), runs[k])
                hit = owner[i] < doc
                i, start = i[hit], start[hit]
                change += np.bincount(start + place[i], minlength=len(change))
                change -= np.bincount(start + end[i] + length - 1, minlength=len(change))
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
            rows.append({"doc_id": row["doc_id"], "n_bytes": len(text), "kept": text[~gone].tobytes(),
                         "spans": edges.reshape(-1, 2).tolist()})
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
            ("spans", pa.list_(pa.list_(pa.int64())))]))

    replies = (blocks.select("block", "text").mapInArrow(list_anchors, "asked_by string, shard int, anchors binary")
               .groupBy("shard").applyInArrow(shared, "asked_by string, shard int, anchors binary"))
    asked = cut_lineage(blocks.groupBy("block").cogroup(replies.groupBy("asked_by")).applyInArrow(
        ask, "block string, shard int, row bigint, text binary, starts binary, numbers binary"))
    answers = asked.where("shard >= 0").select("block", "shard", "text", "starts", "numbers").groupBy("shard").applyInArrow(
        find, "asked_by string, numbers binary, owners binary, places binary, sizes binary")
    runs = asked.where("shard = -1").select("block", "row", "text", "starts", "numbers")
    texts = blocks.unionByName(runs, allowMissingColumns=True)
    return texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, kept binary, spans array<array<bigint>>")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier documents."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
