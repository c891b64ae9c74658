"""Token counts per document without producing token ids.

Texts are cut at white space into pre-tokens.  Every distinct pre-token is
encoded once, and a document's count is the sum of its pre-tokens' piece
counts weighted by how often they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from teuflow.llm.common import blocks_of, packed, read_table, shard_count, split_sorted, tokenizer_file, unpacked, \
    worker_store
from teuflow.session import cut_lineage

BAGS = ("block string, shard int, words binary, slots binary, "
        "doc_id array<bigint>, n_bytes array<bigint>, sizes binary, codes binary, times binary")
SPACES = str.maketrans({"\n": " ", "\t": " ", "\r": " "})


def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, kept by the Python worker."""
    from tokenizers import Tokenizer

    store = worker_store()
    key = ("tokenizer", zlib.crc32(definition.encode()), len(definition))
    if key not in store:
        store[key] = Tokenizer.from_str(definition)
    return store[key]


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON definition; it must treat white space only as a
    separator, so that the parts between can be encoded one by one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tok = load_tokenizer(definition)
    parts = ["It's", "a", "tést,", "no.", "42"]
    whole = tok.encode(" \n".join(parts), add_special_tokens=False).ids
    if whole != [i for p in parts for i in tok.encode(p, add_special_tokens=False).ids]:
        raise ValueError(f"{path}: its tokens depend on white space; pre-tokens can't be counted apart")
    return definition


def steps(codes: np.ndarray) -> np.ndarray:
    """Differences between neighbours; mostly small, so they compress well."""
    return np.diff(codes, prepend=codes.dtype.type(0))


def _bag_block(block: str, batch: pa.RecordBatch, shards: int) -> Iterator[dict]:
    """One row with the block's per-document pre-token frequencies, and one
    row per shard with the block's distinct pre-tokens."""
    slot: dict[str, int] = {}
    codes, times, sizes, n_bytes = [], [], [], []
    for text in batch.column("text").to_pylist():
        text = text or ""
        bag = Counter(text.translate(SPACES).split(" ") if text else ())
        bag.pop("", None)
        code = np.fromiter((slot.setdefault(w, len(slot)) for w in bag), np.int32, len(bag))
        order = np.argsort(code)
        codes.append(code[order])
        times.append(np.fromiter(bag.values(), np.int32, len(bag))[order])
        sizes.append(len(bag))
        n_bytes.append(len(text.encode()))
    none = {"words": None, "slots": None, "doc_id": None, "n_bytes": None, "sizes": None, "codes": None, "times": None}
    yield none | {"block": block, "shard": -1, "doc_id": batch.column("doc_id").to_pylist(), "n_bytes": n_bytes,
                  "sizes": packed(np.array(sizes, np.int32)), "codes": packed(steps(np.concatenate(codes))),
                  "times": packed(np.concatenate(times))}
    words = list(slot)
    shard = np.fromiter((zlib.crc32(w.encode()) % shards for w in words), np.int32, len(words))
    order = np.argsort(shard, kind="stable")
    starts = split_sorted(shard[order])
    for part in np.split(order, starts[1:]) if len(order) else ():
        yield none | {"block": block, "shard": int(shard[part[0]]), "slots": packed(steps(part.astype(np.int32))),
                      "words": packed(np.frombuffer(" ".join([words[i] for i in part]).encode(), np.uint8))}


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs (doc_id, text)``.

    ``n_bytes`` is the UTF-8 length and ``n_tokens`` the length of the
    tokenizer's ids without added special tokens; special strings inside texts
    count as the tokenizer treats them by default.  A null text counts as
    empty.  Repeated rows and null ids are kept row by row; other columns of
    ``docs`` are ignored; an empty table gives an empty result.

    Documents are handled in blocks.  A block sends each distinct pre-token
    once to the shard that owns it, whatever its frequency, so a frequent word
    is no hot key; a shard encodes each distinct pre-token once and answers
    all blocks.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    shards = shard_count(spark)
    schema = pa.schema([("block", pa.string()), ("shard", pa.int32()), ("words", pa.binary()),
                        ("slots", pa.binary()), ("doc_id", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())),
                        ("sizes", pa.binary()), ("codes", pa.binary()), ("times", pa.binary())])

    def bag(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for k, batch in enumerate(blocks_of(batches)):
            for row in _bag_block(f"{task}-{k}", batch, shards):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    def count_pieces(table: pa.Table) -> pa.Table:
        tok = load_tokenizer(definition.value)
        lists = [unpacked(x, np.uint8).tobytes().decode().split(" ") for x in table.column("words").to_pylist()]
        words = pa.array([w for part in lists for w in part], pa.string()).dictionary_encode()
        pieces = np.zeros(len(words.dictionary), np.int32)
        for at in range(0, len(pieces), 4096):
            encoded = tok.encode_batch_fast(words.dictionary[at:at + 4096].to_pylist(), add_special_tokens=False)
            pieces[at:at + 4096] = [len(e) for e in encoded]
        counts = pieces[words.indices.to_numpy()]
        ends = np.cumsum([len(part) for part in lists])
        return pa.table({"block": table.column("block"), "slots": table.column("slots"),
                         "pieces": [packed(x) for x in np.split(counts, ends[:-1])]})

    def add_up(docs_of: pa.Table, answers: pa.Table) -> pa.Table:
        slots = [np.cumsum(unpacked(x, np.int32)) for x in answers.column("slots").to_pylist()]
        pieces = np.zeros(sum(map(len, slots)), np.int64)
        for at, n in zip(slots, answers.column("pieces").to_pylist()):
            pieces[at] = unpacked(n, np.int32)
        row = docs_of.to_pylist()[0]
        sizes = unpacked(row["sizes"], np.int32)
        tokens = np.concatenate(([0], np.cumsum(pieces[np.cumsum(unpacked(row["codes"], np.int32))]
                                                * unpacked(row["times"], np.int32))))
        ends = np.cumsum(sizes)
        return pa.table({"doc_id": pa.array(row["doc_id"], pa.int64()), "n_bytes": pa.array(row["n_bytes"], pa.int64()),
                         "n_tokens": tokens[ends] - tokens[ends - sizes]})

    bags = cut_lineage(docs.select("doc_id", "text").mapInArrow(bag, BAGS))
    answers = (bags.where("shard >= 0").select("block", "shard", "words", "slots").groupBy("shard")
               .applyInArrow(count_pieces, "block string, slots binary, pieces binary"))
    return (bags.where("shard = -1").select("block", "doc_id", "n_bytes", "sizes", "codes", "times").groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, "doc_id bigint, n_bytes bigint, n_tokens bigint"))


def token_counts(spark: SparkSession, data_dir: str, context: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether each exceeds ``context``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", counts.n_tokens > context)
