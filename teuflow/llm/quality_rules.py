"""Quality rules: simple counts, and how far a text is from its language.

Running text of a language has a typical mix of letters, capitals, marks and
spaces, and typical shares of its most common words.  Lists, tables, shouted or
decorated text and text in another language have other mixes.  Both histograms
of a document are compared with those of trusted text by Jensen-Shannon
distance.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import read_table
from teuflow.session import cut_lineage

GAPS = r"[ \t\n\x0B\f\r]"
SYMBOLS = "[#*$%&|<>]"
CLASSES = {"capitals": r"\p{Lu}", "letters": r"[\p{L}\p{M}]", "digits": r"\p{N}", "symbols": SYMBOLS, "marks": r"\p{P}"}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however often later
    expressions use them."""
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def without(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, F.lit(pattern + "+"), F.lit(""))


def with_character_mix(df: DataFrame) -> DataFrame:
    """Add ``word_chars``, ``n_symbols`` and ``mix``, the shares of small
    letters, white space and each class of ``CLASSES``, the last being other characters."""
    df = once(df, solid=without("text", GAPS))
    rest, counts = "solid", [F.length("text") - F.length("solid")]
    for name, pattern in {"small": r"\p{Ll}", **CLASSES}.items():
        df = once(df, **{f"without_{name}": without(rest, pattern)})
        counts.append(F.length(rest) - F.length(f"without_{name}"))
        rest = f"without_{name}"
    size = F.greatest(F.length("text"), F.lit(1)).cast("double")
    return (df.withColumn("mix", F.array(*[c / size for c in (*counts, F.length(rest))]))
            .withColumn("word_chars", F.length("solid").cast("bigint"))
            .withColumn("n_symbols", (F.length("without_digits") - F.length("without_symbols")).cast("bigint"))
            .drop("solid", *[f"without_{name}" for name in ("small", *CLASSES)]))


def repeated_lines() -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("bigint")


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words that lie in a window of three words
    which the text has twice or more.

    Windows are sorted by a 64-bit hash, so that equal ones are neighbours;
    their positions, in order, tell how many words they cover.
    """
    def window(word: Column, k: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)).alias("hash"), k.alias("at"))

    def shared(x: Column, k: Column) -> Column:
        return F.coalesce(x.hash == F.get("windows", k - 1).hash, F.lit(False)) | F.coalesce(
            x.hash == F.get("windows", k + 1).hash, F.lit(False))

    df = once(df, windows=F.sort_array(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window)))
    df = once(df, places=F.sort_array(F.transform(F.filter("windows", shared), lambda x: x["at"])))
    covered = F.transform("places", lambda x, k: F.least(F.coalesce(F.get("places", k + 1) - x, F.lit(3)), F.lit(3)))
    return df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, x: total + x)) \
        .drop("windows", "places")


def with_words(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``text`` (null: empty) and its ``words``."""
    texts = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return once(texts, words=F.array_remove(F.split("text", GAPS + "+"), ""))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def language_references(trusted: DataFrame, min_share: float = 0.005) -> DataFrame:
    """``lang``, ``mean_mix``, ``common`` and ``shares`` for every language of
    ``trusted (doc_id, lang, text)``.

    ``mean_mix`` is the mean character mix of its texts, so that no long text
    outweighs the others.  ``common`` holds the words that make up at least
    ``min_share`` of its words, at most ``1 / min_share`` of them, in small
    letters, and ``shares`` their shares and that of all other words.
    """
    texts = with_words(trusted.where("lang is not null and length(text) > 0"))
    mixes = with_character_mix(texts).groupBy("lang").agg(
        F.array(*[F.avg(F.get("mix", F.lit(k))) for k in range(len(CLASSES) + 3)]).alias("mean_mix"))
    words = (texts.select("lang", F.explode("words").alias("word")).groupBy("lang", F.lower("word").alias("word"))
             .agg(F.count("*").alias("times")))
    totals = cut_lineage(texts.groupBy("lang").agg(F.sum(F.size("words")).alias("total")))
    common = (words.join(totals, "lang").withColumn("share", F.col("times") / F.col("total")).where(F.col("share") >= min_share)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", "share"))).alias("top")))
    return mixes.join(common, "lang", "left").select(
        "lang", "mean_mix", F.coalesce("top.word", F.array().cast("array<string>")).alias("common"),
        F.concat(F.coalesce("top.share", F.array().cast("array<double>")),
                 F.array(1 - F.coalesce(F.aggregate("top.share", F.lit(0.0), lambda total, x: total + x), F.lit(0.0))))
        .alias("shares"))


def judge_quality(docs: DataFrame, trusted: DataFrame, max_mix: float = 0.2, max_words: float = 0.3,
                  min_chars: int = 200, min_words: int = 100) -> DataFrame:
    """Counts and a verdict for every row of ``docs (doc_id, lang, text)``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``mix_distance``,
    ``word_distance`` and ``kept``.

    A text fails the base rules with fewer than 50 words, or if more than half
    of its words lie in repeated windows of three words.  Others are kept
    unless their character mix is further than ``max_mix`` from that of their
    language in ``trusted``, or their common words further than ``max_words``.
    Short texts have chance histograms: below ``min_chars`` characters or
    ``min_words`` words the distance is null and decides nothing.  Texts
    whose language is null or has no trusted text are compared with the mean
    character mix of all languages; without trusted text, the base rules alone
    decide.  A null text counts as empty.  Repeated rows and null ids are
    judged row by row; other columns are ignored; an empty table gives an
    empty result.
    """
    references = cut_lineage(language_references(trusted))
    mean = references.select(F.posexplode("mean_mix")).groupBy("pos").agg(F.avg("col").alias("share")).orderBy("pos").collect()
    any_mix = F.array(*[F.lit(r.share) for r in mean]) if mean else F.lit(None).cast("array<double>")

    rows = with_repeated_words(with_words(docs).withColumn("n_dup_lines", repeated_lines()))
    rows = with_character_mix(rows).withColumn("n_words", F.size("words").cast("bigint")).drop("text")
    rows = rows.join(references, "lang", "left")
    rows = once(rows, known=F.filter(F.transform("words", F.lower), lambda w: F.array_contains("common", w)))
    found = F.transform("common", lambda c: (F.size("known") - F.size(F.array_remove("known", c))) / F.col("n_words"))
    shares = F.concat(found, F.array(1 - F.size("known") / F.col("n_words")))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    rows = rows.select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        F.when(F.col("word_chars") >= min_chars, distance(F.col("mix"), F.coalesce("mean_mix", any_mix))).alias("mix_distance"),
        F.when((F.col("n_words") >= min_words) & (F.size("common") > 0), distance(shares, F.col("shares"))).alias("word_distance"))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.coalesce("mix_distance", F.lit(0.0)) <= max_mix)
                           & (F.coalesce("word_distance", F.lit(0.0)) <= max_words))


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``labels`` call good.  Their texts are written once,
    as several passes read them."""
    good = labels.where("quality = 1").select("doc_id")
    return cut_lineage(docs.select("doc_id", "lang", "text").join(good, "doc_id", "left_semi"))


def ruled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, against those labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    return judge_quality(docs, trusted_documents(docs, read_table(spark, data_dir, "labels")))
