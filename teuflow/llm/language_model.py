"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney bigram or trigram model over
words.  The vocabulary comes from trusted text too, so that junk does not enter it
by being frequent.  Words outside it share a symbol for each shape, whose chance
is multiplied by the word's share of its shape.  The chance of a word that repeats one
of the two before it is multiplied by the share of such repeats.  It is trained on part of the trusted documents; the rest set a limit
for each language, so that documents are judged by text the model has not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import blocks_of, filled_words, packed, read_table, shard_count, split_sorted, unpacked
from teuflow.session import cut_lineage, temporary_tables

BITS = 20
BOUNDARY = 0
SHAPES = {shape: k + 1 for k, shape in enumerate(
    f"{case}{marks}{digits}" for case in ("", "a", "A", "Aa") for marks in ("", ".", "#") for digits in ("", "0"))}
FIRST_WORD = 1 + len(SHAPES)
STOPS = ".,;:!?\"'()"
RARE = 4 << 60  # marks keys of single words outside the vocabulary, above those of all n-grams
REPEATS, WORDS = RARE, RARE + 1  # keys of two totals; no word has shape 0
PIECE_WORDS = 1 << 18
SPREAD = 1_000_003  # a prime, so that n-grams which end alike go to different shards


def shape_of(word: str) -> str:
    """The class of a word outside the vocabulary: its case, whether it ends
    or starts with a stop or holds other marks, and whether it has digits."""
    core = word.strip(STOPS)
    letters = re.sub(r"[\W\d_]+", "", core)
    case = "" if not letters else "a" if letters.islower() else "A" if letters.isupper() and len(letters) > 1 else "Aa"
    plain = re.fullmatch(r"[\w'’-]*", core)
    marks = "#" if not plain or len(word) - len(core) > 2 else "." if core != word else ""
    return case + marks + ("0" if re.search(r"\d", core) else "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, and the words of all texts in order."""
    return filled_words(pc.utf8_split_whitespace(pc.fill_null(texts, "")))


def symbols(words: list[str], known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each word, its own for vocabulary words and that of its
    shape for others, and a hash of each word."""
    return (np.fromiter((known.get(w) or SHAPES[shape_of(w)] for w in words), np.int32, len(words)),
            np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint32, len(words)))


def rare_keys(codes: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """Keys of the words outside the vocabulary, made of shape and hash."""
    return RARE + (codes[codes < FIRST_WORD].astype(np.int64) << 32) + rare.astype(np.int64)


def grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each symbol, as one integer with the latest
    symbol lowest; places before the text hold the boundary symbol."""
    key = codes.copy()
    for k in range(1, order):
        before = np.zeros_like(codes)
        before[k:] = codes[:-k] if k < len(codes) else codes[:0]
        key |= before << (BITS * k)
    return key


def repeated(codes: np.ndarray, rare: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each word of texts with ``sizes`` words repeats one of the two before it."""
    word = codes.astype(np.int64)
    word[codes < FIRST_WORD] = rare_keys(codes, rare)
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    same = np.zeros(len(word), bool)
    for back in (1, 2):
        same[back:] |= (word[back:] == word[:-back]) & (place[back:] >= back)
    return same


def packed_numbers(array: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones,
    which takes less room as the high ones are much alike."""
    return packed(np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T)


def unpacked_numbers(data: bytes, dtype) -> np.ndarray:
    return np.ascontiguousarray(unpacked(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed steps from each to the next."""
    return packed_numbers(np.diff(keys, prepend=0))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked_numbers(data, np.int64))


def pieces_of(part: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols, hashes of words outside the vocabulary, and words of each text,
    for a few texts at a time: a task never holds numbers for all words of a block."""
    codes, rare = part.column("codes").to_pylist(), part.column("rare").to_pylist()
    start = 0
    while start < len(codes):
        texts, n_words = [], 0
        while start + len(texts) < len(codes) and n_words < PIECE_WORDS:
            texts.append(unpacked_numbers(codes[start + len(texts)], np.int32).astype(np.int64))
            n_words += len(texts[-1])
        end = start + len(texts)
        yield (np.concatenate(texts), np.concatenate([unpacked_numbers(x, np.uint32) for x in rare[start:end]]),
               np.array([len(x) for x in texts], np.int64))
        start = end


def packed_words(words: pa.Array) -> bytes:
    """Words, which never hold a space, as compressed bytes."""
    return packed(np.frombuffer(" ".join(words.to_pylist()).encode(), np.uint8))


def unpacked_words(part: pa.Table) -> list[str]:
    """The distinct words of a block; one of its rows has them."""
    return unpacked(pc.drop_null(part.column("words"))[0].as_py(), np.uint8).tobytes().decode().split(" ")


def split_blocks(docs: DataFrame) -> DataFrame:
    """``(block, doc_id, lang, places, words)``, stored by block: the distinct
    words of a block, in one of its rows, and for each text the places of its words among them."""
    def split(batches: Iterator[pa.RecordBatch]):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        for k, batch in enumerate(blocks_of(batches)):
            sizes, words = split_words(batch.column("text"))
            places = np.split(words.indices.to_numpy(), np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{task}-{k}"] * len(places), pa.string()), batch.column("doc_id"), batch.column("lang"),
                 pa.array([packed_numbers(x) for x in places], pa.binary()),
                 pa.array([packed_words(words.dictionary)] + [None] * (len(places) - 1), pa.binary())],
                names=["block", "doc_id", "lang", "places", "words"])

    return cut_lineage(docs.select("doc_id", "lang", "text").mapInArrow(
        split, "block string, doc_id bigint, lang string, places binary, words binary"), group="block")


def of_chosen(part: pa.Table, chosen: pa.Table) -> pa.Table:
    """The rows of a block whose documents are chosen."""
    return part.filter(pc.is_in(part.column("doc_id"), value_set=chosen.column("chosen").combine_chunks()))


def vocabulary(blocks: DataFrame, chosen: DataFrame, min_share: float) -> dict[str, int]:
    """Words that make up at least ``min_share`` of all words of the documents
    ``chosen (chosen_in, chosen)``; there can be at most ``1 / min_share`` of them."""
    def count(part: pa.Table, chosen: pa.Table) -> pa.Table:
        times = np.zeros(0, np.int64)
        if part.num_rows and chosen.num_rows:
            words = unpacked_words(part)
            times = np.zeros(len(words), np.int64)
            for places in of_chosen(part, chosen).column("places").to_pylist():
                np.add.at(times, unpacked_numbers(places, np.int32), 1)
        seen = np.flatnonzero(times)
        return pa.table({"word": pa.array([words[k] for k in seen], pa.string()), "n": times[seen]})

    with temporary_tables(blocks.sparkSession):
        counts = cut_lineage(blocks.select("block", "doc_id", "places", "words").groupBy("block").cogroup(
            chosen.groupBy("chosen_in")).applyInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
        total = counts.agg(F.sum("n")).first()[0] or 0
        kept = counts.where(F.col("n") >= min_share * total).orderBy("word").collect()
    return {row.word: FIRST_WORD + k for k, row in enumerate(kept)}


def encoded_texts(blocks: DataFrame, known: dict[str, int]) -> DataFrame:
    """``(block, doc_id, lang, codes, rare)``: the symbols of each text, and the
    hashes of its words outside the vocabulary ``known``."""
    vocabulary_words = blocks.sparkSession.sparkContext.broadcast(known)

    def encode(part: pa.Table) -> pa.Table:
        code, hashed = symbols(unpacked_words(part), vocabulary_words.value)
        codes, rare = [], []
        for places in part.column("places").to_pylist():
            places = unpacked_numbers(places, np.int32)
            codes.append(packed_numbers(code[places]))
            rare.append(packed_numbers(hashed[places[code[places] < FIRST_WORD]]))
        return part.select(["block", "doc_id", "lang"]).append_column("codes", pa.array(codes, pa.binary())).append_column(
            "rare", pa.array(rare, pa.binary()))

    return blocks.groupBy("block").applyInArrow(encode, "block string, doc_id bigint, lang string, codes binary, rare binary")


def kneser_ney(counts: DataFrame, order: int, size: int) -> DataFrame:
    """The model ``(gram, hit, back)`` from counts ``(gram, n)`` of the highest order.

    ``hit`` is the discounted share of the n-gram among those with its
    context, ``back`` the weight that this n-gram, as a context, leaves to the
    next lower order.  Keys carry their order in the top bits.  Lower orders
    count distinct left neighbours instead of occurrences.  ``size`` is the
    number of symbols, over which the unigrams are smoothed.
    """
    level, parts = counts, []
    for k in range(order, 0, -1):
        low = (1 << (BITS * k)) - 1
        level = cut_lineage(level)
        seen = {r.n: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        cut = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) if a and b else 0.5 * i
               for i, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]
        lost = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        context = F.shiftright("gram", BITS)
        totals = level.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(lost).alias("lost"))
        parts.append(level.withColumn("context", context).join(totals, "context").select(
            (F.col("gram") + F.lit(k << 60)).alias("gram"), ((F.col("n") - lost) / F.col("total")).alias("hit"),
            F.lit(None).cast("double").alias("back")))
        parts.append(totals.select((F.col("context") + F.lit((k - 1) << 60)).alias("gram"),
                                   F.lit(None).cast("double").alias("hit"), (F.col("lost") / F.col("total")).alias("back")))
        level = level.groupBy(F.col("gram").bitwiseAND(F.lit(low >> BITS)).alias("gram")).agg(
            F.count("*").alias("n"))
    model = parts[0]
    for part in parts[1:]:
        model = model.unionAll(part)
    return cut_lineage(model.groupBy("gram").agg(F.coalesce(F.max("hit"), F.lit(0.0)).alias("hit"),
                                                 F.coalesce(F.max("back"), F.lit(1.0)).alias("back")))


def word_shares(counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Shares ``(gram, hit, back)`` of words within their shape, from counts
    ``(gram, n)``, and for each shape the share of a word that was never seen."""
    shape = F.shiftright(F.col("gram") - F.lit(RARE), 32).alias("shape")
    totals = counts.groupBy(shape).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    rows = totals.collect()
    # Smoothed over the kinds of all shapes, or else any word of a rare shape would be likely.
    kinds = 1 + sum(row.kinds for row in rows)
    unseen = np.full(FIRST_WORD, 1 / kinds)
    for row in rows:
        unseen[row["shape"]] = row.kinds / (row.total + row.kinds) / kinds
    return counts.select("gram", "n", shape).join(F.broadcast(totals), "shape").select(
        "gram", ((F.col("n") + F.col("kinds") / kinds) / (F.col("total") + F.col("kinds"))).alias("hit"),
        F.lit(1.0).alias("back")), unseen


def perplexities(docs: DataFrame, trusted: DataFrame, order: int = 2, min_share: float = 1e-4) -> DataFrame:
    """``(doc_id, lang, n_words, perplexity)`` for every row of ``docs``.

    ``trusted (doc_id)`` names the documents that train the model.  Texts are
    split into words once and turned into small symbols, in tables stored by block
    that are never shuffled: only ids are joined with ``trusted``.  Documents are scored in blocks: a block asks once for each of its
    distinct n-grams, in one packed list for each shard of the model, which stays
    spread over the cluster.  A text without words has no perplexity (null).
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark = docs.sparkSession
    shards = shard_count(spark)
    with temporary_tables(spark) as keep:
        blocks = split_blocks(docs)
        chosen = keep(blocks.select("block", "doc_id").join(trusted, "doc_id", "left_semi").select(
            F.col("block").alias("chosen_in"), F.col("doc_id").alias("chosen")))
        known = vocabulary(blocks, chosen, min_share)
        texts = keep(encoded_texts(blocks, known), group="block")

    def parts_of(batches):
        """The rows of each block; one that spans two batches comes in two parts."""
        for batch in batches:
            names = batch.column("block").to_pylist()
            starts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(names)]):
                yield names[start], batch.slice(start, end - start)

    def count(docs_of: pa.Table, chosen: pa.Table) -> pa.Table:
        """How often the chosen documents of a block have each n-gram and each word outside the vocabulary."""
        docs_of = of_chosen(docs_of, chosen)
        found, times = [np.array([REPEATS, WORDS])], [np.array([0, 0])]
        for codes, rare, sizes in pieces_of(docs_of):
            gram, n = np.unique(np.concatenate([grams_of(codes, sizes), rare_keys(codes, rare)]), return_counts=True)
            found.append(gram)
            times.append(n)
            times[0] += [repeated(codes, rare, sizes).sum(), sizes.sum()]
        return pa.table({"gram": np.concatenate(found), "n": np.concatenate(times)})

    def grams_of(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.concatenate([grams(codes[e - n:e], order) for e, n in zip(np.cumsum(sizes), sizes)] or [codes])

    counts = cut_lineage(texts.select("block", "doc_id", "codes", "rare").groupBy("block").cogroup(chosen.groupBy("chosen_in"))
                         .applyInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))
    size = FIRST_WORD + len(known)
    totals = {row.gram: row.n for row in counts.where(F.col("gram").isin(REPEATS, WORDS)).collect()}
    repeat_share = (totals.get(REPEATS, 0) + 1) / (totals.get(WORDS, 0) + 2)
    shares, unseen = word_shares(counts.where(F.col("gram") > WORDS))
    model = kneser_ney(counts.where(F.col("gram") < RARE), order, size).unionAll(shares)

    def keys_of(codes: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Keys of every order at each symbol of the block, highest first."""
        whole = grams_of(codes, sizes)
        return [(whole & ((1 << (BITS * k)) - 1)) + (k << 60) for k in range(order, 0, -1)]

    def contexts(keys: list[np.ndarray]) -> list[np.ndarray]:
        return [((x & ((1 << 60) - 1)) >> BITS) + ((order - k - 1) << 60) for k, x in enumerate(keys)]

    def ask(batches):
        """Each block's distinct n-grams, by shard of the model."""
        for name, part in parts_of(batches):
            wanted = []
            for codes, rare, sizes in pieces_of(part):
                keys = keys_of(codes, sizes)
                wanted.append(np.unique(np.concatenate([*keys, *contexts(keys), rare_keys(codes, rare)])))
            wanted = np.unique(np.concatenate(wanted))
            if len(wanted):
                shard = wanted % SPREAD % shards
                order = np.argsort(shard, kind="stable")
                starts = split_sorted(shard[order])
                parts = [packed_keys(part) for part in np.split(wanted[order], starts[1:])]
                yield pa.RecordBatch.from_pydict({"asked_by": [name] * len(parts), "grams": pa.array(parts, pa.binary()),
                                                  "shard": shard[order[starts]]})

    def answer(asked: pa.Table, entries: pa.Table) -> pa.Table:
        """The entries of one shard of the model that each block asks for."""
        gram = entries.column("gram").to_numpy()
        by = np.argsort(gram)
        gram = np.append(gram[by], np.iinfo(np.int64).max)
        hit, back = (entries.column(name).to_numpy()[by].astype(np.float32) for name in ("hit", "back"))
        found = []
        for wanted in asked.column("grams").to_pylist():
            wanted = unpacked_keys(wanted)
            at = np.searchsorted(gram, wanted)
            at = at[gram[at] == wanted]
            found.append((packed_keys(gram[at]), packed_numbers(hit[at]), packed_numbers(back[at])))
        return pa.table({"asked_by": asked.column("asked_by"), **{
            name: pa.array([row[k] for row in found], pa.binary()) for k, name in enumerate(("gram", "hit", "back"))}})

    def score(docs_of: pa.Table, found: pa.Table) -> pa.Table:
        gram = np.concatenate([*map(unpacked_keys, found.column("gram").to_pylist()), np.zeros(0, np.int64)])
        by = np.argsort(gram)
        gram = np.append(gram[by], np.iinfo(np.int64).max)
        hit, back = (np.append(np.concatenate([np.zeros(0, np.float32), *(
            unpacked_numbers(x, np.float32) for x in found.column(name).to_pylist())])[by], np.float32(1)) for name in ("hit", "back"))

        def look(keys: np.ndarray, values: np.ndarray, missing: float | np.ndarray) -> np.ndarray:
            at = np.searchsorted(gram, keys)
            return np.where(gram[at] == keys, values[at].astype(np.float64), missing)

        n_words, means = [np.zeros(0, np.int64)], [np.zeros(0)]
        for codes, rare, sizes in pieces_of(docs_of):
            chance = np.full(len(codes), 1.0 / size)
            keys = keys_of(codes, sizes)
            for key, context in reversed(list(zip(keys, contexts(keys)))):
                chance = look(key, hit, 0.0) + look(context, back, 1.0) * chance
            other = codes < FIRST_WORD
            chance[other] *= look(rare_keys(codes, rare), hit, unseen[codes[other]])
            again = repeated(codes, rare, sizes)
            chance[again] *= repeat_share
            # A repeat after a repeat is charged twice, or else a run of a very frequent word would be likely.
            chance[again & np.append(False, again[:-1])[:len(again)]] *= repeat_share
            total = np.concatenate(([0.0], np.cumsum(-np.log(chance))))
            ends = np.cumsum(sizes)
            with np.errstate(invalid="ignore"):
                means.append((total[ends] - total[ends - sizes]) / sizes)
            n_words.append(sizes)
        sizes = np.concatenate(n_words)
        return pa.table({"doc_id": docs_of.column("doc_id"), "lang": docs_of.column("lang"),
                         "n_words": pa.array(sizes, pa.int64()),
                         "perplexity": pa.array(np.exp(np.concatenate(means)), pa.float64(), mask=sizes == 0)})

    asked = texts.select("block", "codes", "rare").mapInArrow(ask, "asked_by string, grams binary, shard bigint")
    found = (asked.groupBy("shard").cogroup(model.withColumn("shard", F.col("gram") % SPREAD % shards).groupBy("shard"))
             .applyInArrow(answer, "asked_by string, gram binary, hit binary, back binary"))
    return (texts.groupBy("block").cogroup(found.groupBy("asked_by"))
            .applyInArrow(score, "doc_id bigint, lang string, n_words bigint, perplexity double"))


def classify_quality(docs: DataFrame, labels: DataFrame, order: int = 2, min_share: float = 1e-4,
                     quantile: float = 0.95, slack: float = 1.4, prior_words: int = 10) -> DataFrame:
    """``(doc_id, lang, n_words, perplexity, score, limit, accepted)`` for every row of ``docs``.

    ``labels (doc_id, quality, toxic)`` names the trusted documents: good and
    not toxic.  Four fifths of them train the model.  The others give each
    language its typical perplexity (the median) and its limit: the
    ``quantile`` times ``slack``.  A document's ``score`` is its perplexity
    after ``prior_words`` more words of typical text, so that a few unusual
    words don't condemn a short text; it is accepted up to the limit.

    A language without held-out documents (or a null one) is judged by all
    languages together.  Documents without words are rejected; where there are
    no trusted documents at all, every document with words is accepted.
    Repeated rows are judged one by one; other columns are ignored.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    with temporary_tables(docs.sparkSession) as keep:
        scores = keep(perplexities(docs, good.where(~held_out), order, min_share))
    judged = scores.join(good.where(held_out), "doc_id", "left_semi").where("perplexity is not null")
    stats = [F.percentile_approx("perplexity", 0.5, 10000).alias("typical"),
             (F.percentile_approx("perplexity", quantile, 10000) * slack).alias("limit")]
    overall = judged.agg(*stats).first()
    known = scores.join(judged.where("lang is not null").groupBy("lang").agg(*stats), "lang", "left")
    for name in ("typical", "limit"):
        known = known.withColumn(name, F.coalesce(name, F.lit(overall[name]).cast("double")))
    score = F.exp((F.col("n_words") * F.log("perplexity") + prior_words * F.log("typical"))
                  / (F.col("n_words") + prior_words))
    return known.withColumn("score", score).select("doc_id", "lang", "n_words", "perplexity", "score", "limit", (
        (F.col("n_words") > 0) & F.coalesce(F.col("score") <= F.col("limit"), F.lit(True))).alias("accepted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict for all documents, by the labelled good ones."""
    return classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
