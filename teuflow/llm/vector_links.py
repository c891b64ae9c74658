"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again along random directions, at the
median.  Vectors near a split go to both sides, so close neighbours rarely
part, and many trees make it all but certain that they share a leaf somewhere.
Vectors are compared only within leaves.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import connected_components, read_table, split_sorted
from teuflow.session import cut_lineage


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def grow_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> tuple[np.ndarray, list[np.ndarray]]:
    """A direction for each level and a median for each node.  Nodes that the
    sample hardly reaches take the level's median."""
    directions = rng.standard_normal((depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    node, medians = np.zeros(len(sample), np.int64), []
    for level, direction in enumerate(directions):
        along = sample @ direction
        cut = np.full(1 << level, np.median(along))
        order = np.argsort(node, kind="stable")
        for part in np.split(order, split_sorted(node[order])[1:]):
            if len(part) >= 8:
                cut[node[part[0]]] = np.median(along[part])
        medians.append(cut)
        node = 2 * node + (along > cut[node])
    return directions, medians


def leaves_of(rows: np.ndarray, tree, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaves; a row within ``spill`` of a split takes both sides."""
    directions, medians = tree
    row, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for direction, cut in zip(directions, medians):
        past = (rows @ direction)[row] - cut[node]
        low, high = past <= spill, past > -spill
        row, node = np.concatenate((row[low], row[high])), np.concatenate((2 * node[low], 2 * node[high] + 1))
    return row, node


def link_vectors(vectors: DataFrame, cosine: float = 0.95, trees: int = 8, leaf_rows: int = 1024, spill: float = 0.02,
                 sample_rows: int = 16384, seed: int = 7) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row of ``vectors (vec_id, embedding)``.

    Two vectors link when their cosine is at least ``cosine``.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths.  Repeated rows count as
    one vector and each get its result; null ids are kept.  Other columns are ignored.

    The splits are fitted on a hashed sample of about ``sample_rows`` vectors,
    and all vectors pass through them.  Equal vectors are one node with a
    weight.  A leaf with more than twice ``leaf_rows`` nodes is compared in
    blocks, each by its own task, so a large group of near copies is shared
    out.  A pair that meets in several leaves is counted in the first.
    """
    spark = vectors.sparkSession
    sound = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < "
                   "double('infinity')) and exists(embedding, x -> x != 0)")
    rows = cut_lineage(vectors.select("vec_id", F.when(sound, F.col("embedding").cast("array<double>")).alias("embedding"))
                       .withColumn("node", F.xxhash64("embedding")))
    nodes = cut_lineage(rows.where("embedding is not null").dropDuplicates(["vec_id", "node"])
                        .groupBy("node").agg(F.count("*").alias("weight"), F.first("embedding").alias("embedding")))

    forests, edges_of = {}, []
    for size, many in sorted((r.size, r["count"]) for r in
                             nodes.groupBy(F.size("embedding").alias("size")).count().collect()):
        one = nodes.where(F.size("embedding") == size)
        take = min(1.0, sample_rows / many)
        sample = one.where(F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 30)) < int(take * (1 << 30)))
        points = unit_rows(sample.select("embedding").toArrow().column(0).combine_chunks())
        depth = max(0, math.ceil(math.log2(many / leaf_rows)))
        rng = np.random.default_rng(seed)
        forests[size] = [grow_tree(points, depth, rng) for _ in range(trees)] if len(points) else [
            (np.zeros((0, size)), [])]
    forest = spark.sparkContext.broadcast(forests)

    def place(batches):
        for batch in batches:
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = unit_rows(part.column("embedding"))
                found = [(row, node + (t << 48)) for t, tree in enumerate(forest.value[int(size)])
                         for row, node in [leaves_of(unit, tree, spill)]]
                row = np.concatenate([x for x, _ in found])
                leaf = np.concatenate([x for _, x in found])
                order = np.lexsort((leaf, row))
                lists = np.split(leaf[order], split_sorted(row[order])[1:])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("weight"), pa.array([x.tobytes() for x in unit], pa.binary()),
                     pa.array(sizes[sizes == size].astype(np.int32)), pa.array(lists, pa.list_(pa.int64()))],
                    names=["node", "weight", "unit", "size", "leaves"])

    placed = cut_lineage(nodes.mapInArrow(place, "node bigint, weight bigint, unit binary, size int, leaves array<bigint>"))
    members = placed.select("*", F.explode("leaves").alias("leaf"))
    blocks = placed.select("size", F.explode("leaves").alias("leaf")).groupBy("size", "leaf").agg(
        F.ceil(F.count("*") / (2 * leaf_rows)).cast("int").alias("blocks"))
    dealt = (members.join(blocks, ["size", "leaf"])
             .withColumn("own", F.pmod(F.xxhash64("node", "leaf"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        leaf, low, high = (table.column(c)[0].as_py() for c in ("leaf", "low", "high"))
        own = table.column("own").to_numpy()
        node, weight = table.column("node").to_numpy(), table.column("weight").to_numpy()
        unit = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(len(node), -1)
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        near = unit[a] @ unit[b].T >= cosine
        near &= node[a][:, None] != node[b][None, :]
        a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
        leaves = table.column("leaves").to_pylist()
        earlier = sorted({x for i in {*a, *b} for x in leaves[i] if x < leaf})
        fresh = near
        if earlier:
            at = {x: k for k, x in enumerate(earlier)}
            inside = np.zeros((len(node), len(earlier)), np.float32)
            for i in {*a, *b}:
                inside[i, [at[x] for x in leaves[i] if x < leaf]] = 1
            fresh = near & (inside[a] @ inside[b].T == 0)
        links = np.zeros(len(node), np.int64)
        links[a] += fresh @ weight[b]
        if low != high:
            links[b] += weight[a] @ fresh
        label, before = node.copy(), None
        while len(a) and (before is None or (label != before).any()):
            before = label.copy()
            far = np.iinfo(np.int64).max
            label[a] = np.minimum(label[a], np.where(near, label[b][None, :], far).min(1))
            label[b] = np.minimum(label[b], np.where(near, label[a][:, None], far).min(0))
        some = np.union1d(a, b).astype(np.int64)
        return pa.table({"node": node[some], "links": links[some], "label": label[some]})

    met = cut_lineage(dealt.select("size", "leaf", "low", "high", "own", "node", "weight", "unit", "leaves")
                      .groupBy("size", "leaf", "low", "high")
                      .applyInArrow(compare, "node bigint, links bigint, label bigint"))
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("label").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.select("node", "weight").join(links, "node", "left")
             .join(groups, "node", "left").select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1)
                                                  .alias("n_links"), F.coalesce("component", "node").alias("group")))
    linked = cut_lineage(rows.where("embedding is not null").select("vec_id", "node").join(known, "node"))
    smallest = linked.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                                   F.col("vec_id").alias("component_id"))
    return linked.join(smallest, "group").select("vec_id", "n_links", "component_id").unionAll(alone)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings; one vector of each group is kept."""
    linked = link_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.expr("vec_id <=> component_id"))
