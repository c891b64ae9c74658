"""Jaccard join of documents over word shingles, and its connected groups.

Documents and shingles form a sparse 0/1 matrix whose product with its own
transpose holds every overlap.  Only the columns that can decide a link are
multiplied: each document's rarest shingles.  Pairs whose counts there cannot
reach the size-derived bound are discarded, the others are verified on whole
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teuflow.llm.common import blocks_of, connected_components, packed, read_table, shard_count, split_sorted, \
    unpacked
from teuflow.session import cut_lineage, temporary_tables

SKETCH_BITS = 20
COLUMN_ROWS = 256
SPACES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so it adds no collisions)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None, known: dict[bytes, int]) -> np.ndarray:
    """64-bit hashes of the words of a text, lower-cased in A-Z and separated
    by ASCII white space.  ``known`` collects them."""
    import xxhash

    words = (text or "").encode().translate(SPACES).split(b" ")
    for w in words:
        if w not in known:
            known[w] = xxhash.xxh3_64_intdigest(w)
    return np.fromiter((known[w] for w in words if w), np.uint64)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; a shorter text
    is one run, an empty one has none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + 1 + k])
    return np.unique(total)


def sets_of(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of each text; the set's own hash is its class."""
    known: dict[bytes, int] = {}
    for i, text in enumerate(batch.column("text").to_pylist()):
        yield i, shingle_set(word_hashes(text, known), width)


def class_of(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(mix(mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64))


def needed(n, similarity: float):
    """Least overlap of a set of ``n`` with any set that is similar enough."""
    return np.ceil(n * similarity - 1e-9)


def survey(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """The documents' classes ``(doc_id, class, n)``, and how often shingles
    occur over all documents, summed in a fixed number of slots by the
    shingle's leading bits.

    Collisions only blur the order of rare shingles; a frequent passage stands
    out.  The size of the sums doesn't depend on the data.
    """
    def count(batches):
        seen = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            sets = [shingles for _, shingles in sets_of(batch, width)]
            if not sets:
                continue
            slots = np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)
            seen += np.bincount(slots.astype(np.int64), minlength=len(seen)).astype(np.uint32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "class": pa.array([class_of(x) if len(x) else None for x in sets], pa.int64()),
                "n": pa.array([len(x) for x in sets], pa.int64()), "part": pa.nulls(len(sets), pa.int32()),
                "seen": pa.nulls(len(sets), pa.binary())})
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.nulls(16, pa.int64()), "class": pa.nulls(16, pa.int64()), "n": pa.nulls(16, pa.int64()),
            "part": np.arange(16, dtype=np.int32), "seen": [packed(x) for x in np.split(seen, 16)]})

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros((1 << SKETCH_BITS) // 16, np.int64)
        for x in parts.column("seen"):
            total += unpacked(x.as_py(), np.uint32)
        return pa.table({"part": parts.column("part")[:1], "seen": [total.tobytes()]})

    both = cut_lineage(docs.mapInArrow(count, "doc_id bigint, class bigint, n bigint, part int, seen binary"))
    parts = (both.where("part is not null").select("part", "seen").groupBy("part")
             .applyInArrow(add, "part int, seen binary").orderBy("part").collect())
    often = np.concatenate([np.frombuffer(row.seen, np.int64) for row in parts]) if parts else np.zeros(
        1 << SKETCH_BITS, np.int64)
    return both.where("part is null").select("doc_id", "class", "n"), often


def shared_columns(docs: DataFrame, often: np.ndarray, width: int, similarity: float) -> DataFrame:
    """The entries ``(shingle, class)`` of deciding columns that more than one class has."""
    spark = docs.sparkSession
    seen = spark.sparkContext.broadcast(often)
    shards = shard_count(spark)

    def entries(batches):
        for batch in blocks_of(batches):
            columns, owners, met = [], [], set()
            for _, shingles in sets_of(batch, width):
                n, own = len(shingles), class_of(shingles)
                if not n or own in met:
                    continue
                met.add(own)
                times = seen.value[(shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                columns.append(shingles[np.lexsort((shingles, times))[:n - int(needed(n, similarity)) + 1]])
                owners.append(np.full(len(columns[-1]), own, np.int64))
            if not columns:
                continue
            columns, owners = np.concatenate(columns), np.concatenate(owners)
            shard = (columns % np.uint64(shards)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            starts = split_sorted(shard[order])
            yield pa.RecordBatch.from_pydict({"shard": shard[order[starts]], "columns": pa.array(
                [columns[g].tobytes() + owners[g].tobytes() for g in np.split(order, starts[1:])], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        rows = [(x, len(x) // 16) for x in table.column("columns").to_pylist()]
        column = np.concatenate([np.frombuffer(x, np.int64, n) for x, n in rows])
        owner = np.concatenate([np.frombuffer(x, np.int64, n, 8 * n) for x, n in rows])
        order = np.lexsort((owner, column))
        column, owner = column[order], owner[order]
        new = np.concatenate(([True], (column[1:] != column[:-1]) | (owner[1:] != owner[:-1])))
        column, owner = column[new], owner[new]
        starts = split_sorted(column)
        runs = np.diff(np.append(starts, len(column)))
        keep = np.repeat(runs > 1, runs)
        return pa.table({"shingle": column[keep], "class": owner[keep]})

    return cut_lineage(docs.select("text").mapInArrow(entries, "shard int, columns binary").groupBy("shard")
                       .applyInArrow(meet, "shingle bigint, class bigint"))


def head_pairs(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """Each class ``a`` with the class ``b`` that heads most of its columns,
    and their ``count``.

    A column's head is its class with the most shared columns.  Among near
    copies that is the one nearest to all others, as changes make columns
    that no other class has."""
    head = F.max_by("class", F.struct("shared", "class")).over(Window.partitionBy("shingle"))
    return (entries.join(classes.select("class", "shared"), "class").withColumn("head", head)
            .where("class != head").groupBy("class", "head").count()
            .groupBy(F.col("class").alias("a")).agg(F.max_by("head", F.struct("count", "head")).alias("b"),
                                                    F.max("count").alias("count")))


def pairs_across(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs of classes ``(a, b)`` from different ``groups (node, component)``
    that share columns, and their ``count``.

    The classes of a long column are dealt out over several tasks, each of
    which compares its share with the whole column."""
    column = Window.partitionBy("shingle")
    grouped = entries.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "shingle", "class", F.coalesce("component", "class").alias("group"))
    apart = cut_lineage(grouped.withColumns({
        "x": F.min("group").over(column), "y": F.max("group").over(column),
        "shares": F.ceil(F.count("*").over(column) / COLUMN_ROWS)}).where("x < y").drop("x", "y"))
    a = apart.select("shingle", F.col("class").alias("a"), F.col("group").alias("group_a"), F.expr("pmod(class, shares)").alias("share"))
    b = apart.select("shingle", F.col("class").alias("b"), F.col("group").alias("group_b"), F.expr("explode(sequence(0, shares - 1))").alias("share"))
    return a.join(b, ["shingle", "share"]).where("group_a < group_b").groupBy("a", "b").count()


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of classes ``(a, b)`` whose whole shingle sets are similar enough."""
    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(common >= needed(len(both) - common, similarity))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b").join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint"))


def link_shingle_sets(docs: DataFrame, width: int = 5, similarity: float = 0.75) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs (doc_id, text)``.

    Two documents link when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``similarity``; ``component_id`` is the
    smallest id reachable by links.  Texts without words (or null) have no
    shingles and stand alone.  Rows with a null id are kept, and link only
    where another row with an id has the same set; repeated rows link like any
    others; other columns are ignored.

    Equal sets are one class throughout, so exact copies add no pairs.  First
    every class is compared with the class that most often heads its columns,
    which joins a large group of near copies at its head.  Then all classes
    that share columns but are still in different groups are compared.
    """
    docs = docs.select("doc_id", "text")
    with temporary_tables(docs.sparkSession) as keep:
        documents, often = survey(docs, width)
        entries = shared_columns(docs, often, width, similarity)

        def write_sets(batches):
            for batch in batches:
                sets = [shingles for _, shingles in sets_of(batch, width)]
                yield pa.RecordBatch.from_pydict({"class": pa.array([class_of(x) for x in sets], pa.int64()),
                                                  "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})

        classes = cut_lineage(documents.where("doc_id is not null").groupBy("class", "n").agg(F.min("doc_id").alias("doc_id"))
                              .join(entries.groupBy("class").agg(F.count("*").alias("shared")), "class"))

        def verified(pairs: DataFrame) -> DataFrame:
            """Pairs that are similar, among ``(a, b, count)`` whose counts can reach the bound."""
            sized = (pairs.join(classes.select(F.col("class").alias("a"), F.col("n").alias("n_a")), "a")
                     .join(classes.select(F.col("class").alias("b"), F.col("n").alias("n_b")), "b"))
            rest = F.greatest(*[F.ceil(F.col(n) * similarity - 1e-9) - 1 for n in ("n_a", "n_b")])
            least = (F.col("n_a") + F.col("n_b")) * (similarity / (1 + similarity))
            able = cut_lineage(sized.where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
                               .where(F.col("count") + rest >= least - 1e-9).select("a", "b"))
            members = able.select(F.col("a").alias("class")).unionAll(able.select("b")).distinct()
            chosen = cut_lineage(classes.join(members, "class", "left_semi").select("doc_id"))
            sets = cut_lineage(docs.join(chosen, "doc_id", "left_semi").select("text").mapInArrow(
                write_sets, "class bigint, shingles binary").dropDuplicates(["class"]))
            return cut_lineage(similar_pairs(able, sets, similarity))

        links = verified(head_pairs(entries, classes))
        links = links.unionAll(verified(pairs_across(entries, connected_components(links))))
        groups = connected_components(links)

        placed = keep(documents.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
            "doc_id", "n", F.coalesce("component", "class").alias("group")))
    smallest = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_shingle_sets(read_table(spark, data_dir, "documents"))
