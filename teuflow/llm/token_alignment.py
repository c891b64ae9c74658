"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the text can be cut into groups that hold the same bytes on
both sides; a group is the smallest piece of text that can be carried over
from one vocabulary to the other.  Tokens whose bytes overlap are linked, and
how often two ids are linked in the whole corpus tells which id of one
vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from teuflow.llm.common import blocks_of, packed, read_table, shard_count, split_sorted, tokenizer_file, unpacked, \
    worker_store
from teuflow.llm.token_counts import steps
from teuflow.session import cut_lineage

# How byte-level vocabularies of this kind cut a text before merging bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_TEXT = 3 << 20
LANE_TOKENS = 1024
ID_BITS = 24

ALIGNED = ("block string, shard int, doc_id array<bigint>, counts binary, groups array<string>, "
           "sizes binary, codes binary, times binary")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class ByteVocabulary:
    """A byte-level vocabulary: ids of a text, and the bytes of each id."""

    def __init__(self, definition: str):
        import tiktoken

        parts = json.loads(definition)
        if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"]:
            raise ValueError("the first tokenizer must be a byte-level one without a normalizer")
        special = {t["id"] for t in parts["added_tokens"]}
        # Printable bytes stand for themselves, the others for letters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in parts["model"]["vocab"].items() if i not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        # Ids follow the order of merges, so they serve as ranks.
        self.coder = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + t) for t in texts]


class PieceVocabulary:
    """A sentencepiece vocabulary, which puts a space before each text itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.coder = SentencePieceProcessor(model_proto=model)
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode()
                       for i in range(self.coder.get_piece_size()) for piece in [self.coder.id_to_piece(i)]]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def vocabulary(kind, source):
    """A vocabulary kept by the Python worker, with token lengths and texts of
    its ids followed by each separator."""
    store = worker_store()
    key = (kind.__name__, zlib.crc32(source.encode() if isinstance(source, str) else source), len(source))
    if key not in store:
        found = kind(source)
        found.lengths = np.array([len(t) for t in found.tokens], np.int64)
        last = "|" if kind is ByteVocabulary else ";"
        found.written = np.array([f"{i}{end}" for end in (",", last) for i in range(len(found.tokens))], object)
        store[key] = found
    return store[key]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_at: np.ndarray, b_at: np.ndarray,
                      a_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge the token ends of many texts at once.

    ``a_ends`` and ``b_ends`` are the byte offsets at which tokens end, over
    all texts in a row.  Text k starts at tokens ``a_at[k]`` and ``b_at[k]``
    and is finished at ``a_stop[k]``; both sides end at the same byte there.
    Every step looks at one pair of overlapping tokens in each unfinished
    text, moves on past the one that ends first, or past both where they end
    together, and drops finished texts.  Returns the linked tokens of both
    sides and the tokens of both sides after which a group ends.
    """
    a, b, stop = a_at.copy(), b_at.copy(), a_stop
    links_a, links_b, cuts_a, cuts_b = [a[:0]], [b[:0]], [a[:0]], [b[:0]]
    going = a < stop
    while True:
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
        if not len(a):
            break
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = a_ends[a], b_ends[b]
        both = end_a == end_b
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
    return tuple(np.concatenate(x) for x in (links_a, links_b, cuts_a, cuts_b))


def lanes(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray,
          lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts start and stop, with long ones split so that they don't
    keep the others waiting: after ``lane_tokens`` tokens a text goes on as a
    further one from the next byte at which both sides end."""
    starts_a, starts_b = [a_first[:-1]], [b_first[:-1]]
    for k in np.flatnonzero(np.diff(a_first) > 2 * lane_tokens):
        at, stop, side = a_first[k], a_first[k + 1], b_ends[b_first[k]:b_first[k + 1]]
        while stop - at > 2 * lane_tokens:
            near = a_ends[at + lane_tokens:min(at + 2 * lane_tokens, stop) - 1]
            place = np.searchsorted(side, near)
            shared = np.flatnonzero(side[place] == near)
            at += lane_tokens + (shared[0] + 1 if len(shared) else len(near))
            if len(shared):
                starts_a.append(np.array([at]))
                starts_b.append(np.array([b_first[k] + place[shared[0]] + 1]))
    a_at, b_at = np.concatenate(starts_a), np.concatenate(starts_b)
    order = np.argsort(a_at, kind="stable")
    a_at, b_at = a_at[order], b_at[order]
    return a_at, b_at, np.append(a_at[1:], a_first[-1])


def encode_pair(texts: list[str | None], a, b) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all texts in a row on both sides, and where each text's ids
    start.  Texts whose bytes a side changes have no ids."""
    ids_a, ids_b = a.encode([t or "" for t in texts]), b.encode([t or "" for t in texts])
    for k, text in enumerate(texts):
        if not text:
            ids_a[k] = ids_b[k] = []
            continue
        data = b" " + text.encode()
        if any(b"".join([side.tokens[i] for i in ids]) != data for side, ids in ((a, ids_a[k]), (b, ids_b[k]))):
            ids_a[k] = ids_b[k] = []
    out = []
    for ids in (ids_a, ids_b):
        first = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int64)
        out += [np.fromiter((i for x in ids for i in x), np.int64, first[-1]), first]
    return tuple(out)


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, first: np.ndarray,
                 a, b) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for every text."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.concatenate(([0], np.flatnonzero(cut_b) + 1))
    parts = np.empty(len(ids_a) + len(ids_b), object)
    parts[np.arange(len(ids_a)) + ends_b[group_a]] = a.written[ids_a + cut_a * len(a.tokens)]
    parts[np.arange(len(ids_b)) + (ends_a[group_b] if len(ends_a) else 0)] = b.written[ids_b + cut_b * len(b.tokens)]
    return ["".join(parts[s:e].tolist())[:-1] for s, e in zip(first[:-1], first[1:])]


def _align_block(block: str, batch: pa.RecordBatch, a, b, shards: int, digest: bool) -> Iterator[dict]:
    """One row with the block's alignments and each document's linked id
    pairs, and one row per shard with the block's distinct pairs."""
    ids_a, first_a, ids_b, first_b = encode_pair(batch.column("text").to_pylist(), a, b)
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    link_a, link_b, last_a, last_b = merge_in_lockstep(ends_a, ends_b, *lanes(ends_a, ends_b, first_a, first_b))
    cut_a, cut_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    cut_a[last_a] = cut_b[last_b] = 1
    groups = write_groups(ids_a, ids_b, cut_a, cut_b, first_a + first_b, a, b)
    if digest:
        groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]

    # Pairs as numbers, the second side's id first: a shard then owns all pairs of an id.
    doc = np.repeat(np.arange(batch.num_rows), np.diff(first_a))[link_a]
    code, slot = np.unique((ids_b[link_b] << ID_BITS) + ids_a[link_a], return_inverse=True)
    of_doc, times = np.unique(doc * len(code) + slot, return_counts=True)
    total = np.bincount(slot, minlength=len(code))
    sizes = np.bincount(of_doc // max(1, len(code)), minlength=batch.num_rows)
    cuts = np.concatenate(([0], np.cumsum(cut_a)))
    counts = np.stack([np.diff(first_a), np.diff(first_b), np.diff(cuts[first_a]),
                       np.bincount(doc, minlength=batch.num_rows)])
    none = {"doc_id": None, "counts": None, "groups": None, "sizes": None}
    yield {"block": block, "shard": -1, "doc_id": batch.column("doc_id").to_pylist(), "groups": groups,
           "counts": packed(counts.astype(np.int64)), "sizes": packed(sizes.astype(np.int32)),
           "codes": packed(steps((of_doc % max(1, len(code))).astype(np.int32))), "times": packed(times.astype(np.int32))}
    shard = (code >> ID_BITS) * 2654435761 % (1 << 32) % shards
    order = np.argsort(shard, kind="stable")
    for part in np.split(order, split_sorted(shard[order])[1:]) if len(order) else ():
        yield none | {"block": block, "shard": int(shard[part[0]]), "codes": packed(steps(code[part])),
                      "times": packed(np.stack([part, total[part]]).astype(np.int64))}


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """Token alignment of every row of ``docs (doc_id, text)``.

    ``byte_path`` is the definition of a byte-level tokenizer (side A) and
    ``piece_path`` a sentencepiece model (side B).  Both encode a space and the
    text; strings of special tokens are plain text.

    Returns ``doc_id``; ``n_a`` and ``n_b``, the tokens of each side;
    ``n_groups``; ``n_links``, the pairs of tokens whose bytes overlap;
    ``n_best``, the links between an id of B and the id of A with which it is
    linked most often in all of ``docs``, ties included; ``count_sum``, how
    often the ids of each link are linked in all of ``docs``, summed over the
    links; and ``groups``, the ids of each group as ``a1,a2|b1;a3|b2,b3`` in
    decimal, or with ``digest`` its SHA-256 in hex.

    A null or empty text, and one whose bytes a tokenizer changes, has no
    tokens: its numbers are 0 and ``groups`` is empty.  Repeated rows and null
    ids are kept and counted row by row; other columns are ignored; an empty
    table gives an empty result.

    Documents are aligned in blocks, all texts of a block in lockstep.  A
    block sends each distinct pair of ids once, with its count, to the shard
    that owns the id of B, and the shard answers with the corpus-wide count.
    """
    spark = docs.sparkSession
    with open(byte_path, encoding="utf-8") as file:
        side_a = spark.sparkContext.broadcast(file.read())
    with open(piece_path, "rb") as file:
        side_b = spark.sparkContext.broadcast(file.read())
    shards = shard_count(spark)
    schema = pa.schema([("block", pa.string()), ("shard", pa.int32()), ("doc_id", pa.list_(pa.int64())),
                        ("counts", pa.binary()), ("groups", pa.list_(pa.string())), ("sizes", pa.binary()),
                        ("codes", pa.binary()), ("times", pa.binary())])

    def align(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        a, b = vocabulary(ByteVocabulary, side_a.value), vocabulary(PieceVocabulary, side_b.value)
        for k, batch in enumerate(blocks_of(batches, block_bytes=BLOCK_TEXT)):
            for row in _align_block(f"{task}-{k}", batch, a, b, shards, digest):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    def count_pairs(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(unpacked(x, np.int64)) for x in table.column("codes").to_pylist()]
        slots, times = zip(*(unpacked(x, np.int64).reshape(2, -1) for x in table.column("times").to_pylist()))
        code, at = np.unique(np.concatenate(lists), return_inverse=True)
        total = np.zeros(len(code), np.int64)
        np.add.at(total, at, np.concatenate(times))
        starts = split_sorted(code >> ID_BITS)
        most = np.repeat(np.maximum.reduceat(total, starts), np.diff(np.append(starts, len(code))))
        answer = (2 * total + (total == most))[at]
        ends = np.cumsum([len(x) for x in lists])
        return pa.table({"block": table.column("block"), "slots": [packed(steps(x)) for x in slots],
                         "answers": [packed(x) for x in np.split(answer, ends[:-1])]})

    def add_up(docs_of: pa.Table, answers: pa.Table) -> pa.Table:
        row = docs_of.to_pylist()[0]
        slots = [np.cumsum(unpacked(x, np.int64)) for x in answers.column("slots").to_pylist()]
        known = np.zeros(sum(map(len, slots)), np.int64)
        for at, x in zip(slots, answers.column("answers").to_pylist()):
            known[at] = unpacked(x, np.int64)
        found, times = known[np.cumsum(unpacked(row["codes"], np.int32))], unpacked(row["times"], np.int32)
        ends = np.cumsum(unpacked(row["sizes"], np.int32))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x)))[np.concatenate(([0], ends))])
                for x in ((found & 1) * times, (found >> 1) * times)]
        counts = unpacked(row["counts"], np.int64).reshape(len(COUNTS), -1)
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), **dict(zip(COUNTS, counts)),
                         "n_best": sums[0], "count_sum": sums[1], "groups": pa.array(row["groups"], pa.string())})

    blocks = cut_lineage(docs.select("doc_id", "text").mapInArrow(align, ALIGNED))
    answers = (blocks.where("shard >= 0").select("block", "shard", "codes", "times").groupBy("shard")
               .applyInArrow(count_pairs, "block string, slots binary, answers binary"))
    return (blocks.where("shard = -1").drop("shard").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                  "n_best bigint, count_sum bigint, groups string"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two vocabularies' tokens of all documents align, to carry scores or
    labels of tokens from one to the other."""
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                               tokenizer_file("piece_bpe_32k.model"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
