"""Fuzzy line deduplication with DataFrame expressions only.

Lines are lower-cased and trimmed.  Each line has a SimHash over its runs of
neighbouring words, or of characters where words are few or long.  The SimHash
has eight blocks of 64 bits, and each run votes in one block only.  A changed
letter takes away and adds at most three runs each, so two blocks or more get
the same votes as before: lines meet where a block is equal and are verified by
edit similarity.  Very short lines have few blocks with enough votes to count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import connected_components, read_table
from teuflow.session import cut_lineage, temporary_tables

BLOCKS = 8
FEW_WORDS, MANY_WORDS = 14, 18  # lines between the two are told by words and by characters


def numbered_lines(docs: DataFrame) -> DataFrame:
    """``(row_key, doc_id, line_no, norm, line)`` for all lines that aren't blank."""
    lines = docs.select(row_key(), "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")).select(
        "row_key", "doc_id", "line_no", F.lower(F.trim("raw")).alias("norm"))
    return lines.where(F.col("norm").rlike(r"[^\s\p{Z}]")).withColumn("line", F.xxhash64("norm"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row_key")


def majority(votes: Column, digits: int) -> Column:
    """For each of 64 bits, whether more than half of the integers ``votes`` have it.

    Counts are binary numbers of ``digits`` digits, each digit an integer that
    holds it for all 64 bits at once.  They start so high that the top digit is
    set once more than half have voted.
    """
    names = [f"d{k}" for k in range(digits)]
    start = F.lit(1 << (digits - 1)) - F.floor(F.size(votes) / 2) - 1
    zero = F.struct(*[(-F.shiftright(start, k).bitwiseAND(F.lit(1))).cast("bigint").alias(name) for k, name in enumerate(names)])

    def add(counts: Column, vote: Column) -> Column:
        carry, sums = vote, []
        for name in names:
            sums.append(counts[name].bitwiseXOR(carry).alias(name))
            carry = counts[name].bitwiseAND(carry)
        return F.struct(*sums)

    return F.aggregate(votes, zero, add, lambda counts: counts[names[-1]])


def simhash(runs: Column) -> Column:
    """The blocks of the SimHash of the hashes ``runs``.  A block with fewer than
    two votes says too little and is left out."""
    votes = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda k: F.filter(
        runs, lambda run: run.bitwiseAND(F.lit(BLOCKS - 1)) == k))
    return F.transform(F.filter(votes, lambda block: F.size(block) > 1), lambda block: F.when(
        F.size(block) < 16, majority(block, 4)).when(F.size(block) < 256, majority(block, 8)).otherwise(majority(block, 20)))


def line_blocks(texts: DataFrame) -> DataFrame:
    """``(line, blocks)``: the SimHash blocks at which a line meets others."""
    def runs(parts: str, size: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(parts) - size, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(parts), i + k) for k in range(size)])))

    count, size = F.size("words"), F.length("norm")
    by_char, by_word = (count <= MANY_WORDS) | (size > 12 * count), (count >= FEW_WORDS) & (size <= 16 * count)
    parts = texts.select("line", "norm", F.split("norm", " ").alias("words")).select(
        "line", F.when(by_word, F.col("words")).alias("words"), F.when(by_char, F.split("norm", "")).alias("chars"))
    hashed = parts.select("line", F.array_compact(F.array(
        F.when(F.col("words").isNotNull(), runs("words", 2)), F.when(F.col("chars").isNotNull(), runs("chars", 3)))).alias("runs"))
    return hashed.select("line", F.flatten(F.transform("runs", simhash)).alias("blocks"))


def similar_lines(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines whose edit similarity is high enough."""
    with temporary_tables(texts.sparkSession) as keep:
        pairs = cut_lineage(pairs.select("a", "b"))
        members = cut_lineage(pairs.select(F.col("a").alias("line")).unionAll(pairs.select("b")).distinct())
        texts = cut_lineage(texts.join(members, "line", "left_semi"))
        both = (pairs.join(texts.select(F.col("line").alias("a"), F.col("norm").alias("left")), "a")
                .join(texts.select(F.col("line").alias("b"), F.col("norm").alias("right")), "b"))
        most = F.greatest(F.length("left"), F.length("right"))
        allowed = F.floor(most * (1 - similarity) + 1e-9).cast("int")
        return keep(both.where(F.abs(F.length("left") - F.length("right")) <= allowed).where(
            F.expr("levenshtein(left, right, cast(floor(greatest(length(left), length(right)) * "
                   f"{1 - similarity:.9f} + 1e-9) as int))") >= 0).select("a", "b"))


def line_groups(texts: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` of lines that have similar lines.

    Each line is compared with one head of each of its blocks, which joins a
    large group of variants at its head.  Where that leaves several groups at a
    block, its lines are compared with a head from another group, and with a
    head of each pair of such blocks that they share.  So comparisons grow with
    the number of lines, however many of them share a phrase.
    """
    # In shorter lines not even one character may differ.
    lines = cut_lineage(line_blocks(texts.where((F.length("norm") + 1) * (1 - similarity) + 1e-9 >= 1)))
    places = lines.select("line", F.explode("blocks").alias("block"))
    heads = places.groupBy("block").agg(F.min("line").alias("head"), F.max("line").alias("last")).where("head < last")
    met = cut_lineage(places.join(heads.select("block", "head"), "block"))
    links = similar_lines(met.where("line != head").select(F.col("line").alias("a"), F.col("head").alias("b")).distinct(),
                          texts, similarity)
    groups = connected_components(links).withColumnRenamed("node", "line")
    grouped = cut_lineage(met.select("block", "line").join(groups, "line", "left").select(
        "block", "line", F.coalesce("component", "line").alias("group")))
    mixed = grouped.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    open_lines = (grouped.join(mixed.select("block"), "block", "left_semi").groupBy("line", "group")
                  .agg(F.sort_array(F.collect_set("block")).alias("blocks")))
    pairs = F.flatten(F.transform("blocks", lambda x: F.transform(
        F.filter("blocks", lambda y: y > x), lambda y: F.xxhash64(x, y))))
    keyed = cut_lineage(open_lines.select("line", "group", F.explode(F.concat("blocks", pairs)).alias("key")))
    # A group's number is its smallest line, so it serves as the head.
    others = keyed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("head")).where("low < head")
    rest = (keyed.join(others.select("key", "head"), "key").where("group != head")
            .select(F.col("line").alias("a"), F.col("head").alias("b")).distinct())
    return connected_components(links.unionAll(similar_lines(rest, texts, similarity)))


def dedup_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``removed_lines``,
    the numbers from 0 of the lines that went.

    Lines whose edit similarity is at least ``similarity`` are linked, and each
    connected group keeps the occurrence with the smallest ``doc_id`` (null
    first) and line number.  Blank lines are never removed.  Null and empty texts stay as they are.  Rows that repeat both id
    and text are one document and get the same result.  Other columns are kept
    as they are; a column named ``removed_lines`` is replaced.
    """
    lines = numbered_lines(docs)
    with temporary_tables(docs.sparkSession) as keep:
        texts = cut_lineage(lines.groupBy("norm").agg(F.count("*").alias("times")).withColumn("line", F.xxhash64("norm")))
        groups = line_groups(texts, similarity)
        repeated = (texts.select("line", "times").join(groups.withColumnRenamed("node", "line"), "line", "left")
                    .where("times > 1 or component is not null").select("line", F.coalesce("component", "line").alias("group")))
        places = keep(lines.select("row_key", "doc_id", "line_no", "line").join(repeated, "line")
                      .select("group", "row_key", F.struct("doc_id", "row_key", "line_no").alias("place")))
    first = places.groupBy("group").agg(F.min("place").alias("kept"))
    drop = (places.join(first, "group").where("not (place <=> kept)").groupBy(F.col("row_key").alias("dropped_from"))
            .agg(F.array_sort(F.collect_set("place.line_no")).alias("dropped")))
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(kept)
    # The columns of ``docs`` travel in one, so that none can clash with those added here.
    joined = docs.drop("removed_lines").select(F.struct("*").alias("doc"), row_key().alias("key")).join(
        drop, F.col("key") == F.col("dropped_from"), "left")
    return joined.select(F.col("doc").withField("text", text).alias("doc"), F.coalesce(
        "dropped", F.array().cast("array<int>")).alias("removed_lines")).select("doc.*", "removed_lines")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that earlier documents have."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")
