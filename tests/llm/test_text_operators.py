"""Text operators against brute force on small made-up rows, odd rows included."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from teuflow import session
from teuflow.llm import language_model, lines, packing, repeats, shingles
from teuflow.llm.chat_format import chat_digest, format_chats
from teuflow.llm.common import connected_components, tokenizer_file
from teuflow.llm.decontamination import find_passages, judge_contamination
from teuflow.llm.language_model import classify_quality
from teuflow.llm.lines import dedup_lines, similar_lines, simhash
from teuflow.llm.packing import pack_documents
from teuflow.llm.personal_data import find_personal_data
from teuflow.llm.repeats import remove_repeats
from teuflow.llm.shingles import link_shingle_sets
from teuflow.llm.token_counts import count_tokens
from teuflow.llm.vector_links import link_vectors
from teuflow.session import cut_lineage

WORDS = [f"w{k}" for k in range(400)]
DOCS = "doc_id bigint, text string, component_id string"


def prose(seed: int, n: int) -> list[str]:
    return [WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), n)]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    return [(1, " ".join(base)), (2, " ".join(near)), (2, " ".join(near)), (3, None), (4, ""), (5, "One"),
            (6, " ".join(prose(2, 3000))), (7, " ".join(prose(3, 90)) + "\n" + " ".join(base[:30])),
            (None, " ".join(prose(4, 50))), (8, " ".join(base)), (9, "  \n\t ")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With a further column whose name an operator uses itself."""
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_token_counts_equal_the_tokenizer(docs, no_docs, rows):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(tokenizer_file())
    expected = sorted((str(i), len((t or "").encode()), len(tok.encode(t or "", add_special_tokens=False))) for i, t in rows)
    found = count_tokens(docs, tokenizer_file()).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert count_tokens(no_docs, tokenizer_file()).isEmpty()


def test_packing_holds_every_token_once(docs, no_docs, rows):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(tokenizer_file())
    found = pack_documents(docs, tokenizer_file(), capacity=512).toPandas()
    assert found.length.sum() == sum(len(tok.encode(t or "", add_special_tokens=False)) + 1 for _, t in rows)
    long = found[found.doc_id == 6].sort_values("start")
    ids = np.array([*tok.encode(rows[6][1], add_special_tokens=False).ids, 2], "<u4")
    assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(long.start, long.length)] == long.ids_crc32.tolist()
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part.length.sum() <= 512 and (part.length.cumsum() - part.length == part.offset).all()
    assert pack_documents(no_docs, tokenizer_file()).isEmpty()


def test_cutting_patterns_hold_the_demand_with_little_waste():
    lengths = np.minimum(1024, np.random.default_rng(0).lognormal(5, 1, 20000).astype(int) + 1)
    ends = packing.size_classes(1024)
    demand = np.bincount(np.searchsorted(ends, lengths), minlength=len(ends))
    some = np.flatnonzero(demand)
    patterns = packing.cutting_patterns(ends[some], demand[some], 1024)
    assert (sum(t * p for t, p in patterns) == demand[some]).all()
    assert all(ends[some] @ p <= 1024 for _, p in patterns)
    assert sum(t for t, _ in patterns) * 1024 <= 1.03 * lengths.sum()


def test_chat_round_trip_with_marks_inside_texts(spark):
    # Made-up turns that contain the template's own marks.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok<"), (1, 1, "assistant", "||a <||| b<"), (1, 2, "user", None),
             (1, 3, "assistant", "|x"), (2, 0, "assistant", "first"), (None, None, None, None)]
    found = {r.conv_id: r for r in chat_digest(spark.createDataFrame(
        turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    text = "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert found[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"||a <||| b<|x").hexdigest()
    assert (found[1].valid_order, found[2].valid_order, found[1].n_turns) == (True, False, 4)
    assert format_chats(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).isEmpty()


def test_near_duplicates_by_shingles(docs, no_docs):
    found = {(r.doc_id, r.component_id) for r in link_shingle_sets(docs).collect()}
    assert found == {(1, 1), (2, 1), (8, 1), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (9, 9), (None, None)}
    assert link_shingle_sets(no_docs).isEmpty()


def test_near_copies_are_compared_with_the_most_central_one(spark, monkeypatch):
    # Made-up copies of one text with up to seven changed words each, dealt out in small shares.
    texts = []
    for k in range(96):
        words = prose(5, 150)
        for i in np.random.default_rng(k).choice(150, k % 8, replace=False):
            words[i] = f"new{k}"
        texts.append(" ".join(words))
    sets = [{tuple(x.split()[i:i + 5]) for i in range(146)} for x in texts]
    expected = list(range(96))
    for a, b in itertools.combinations(range(96), 2):
        if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
            x, y = sorted((expected[a], expected[b]))
            expected = [x if c == y else c for c in expected]
    compared, find = [], shingles.similar_pairs
    monkeypatch.setattr(shingles, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or find(pairs, *rest))
    monkeypatch.setattr(shingles, "COLUMN_ROWS", 8, raising=False)
    found = {r.doc_id: r.component_id for r in link_shingle_sets(spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")).collect()}
    assert found == dict(enumerate(expected)) and 1 < len(set(expected)) < 96
    assert sum(compared) < 4 * len(texts), compared


def test_benchmark_passages(spark, docs, no_docs):
    base = prose(1, 120)
    items = spark.createDataFrame([(1, " ".join(base[5:25])), (2, "ONE"), (3, None), (4, " ".join(prose(9, 20)))],
                                  "item_id bigint, text string")
    found = {r.doc_id: r for r in judge_contamination(find_passages(docs, items)).collect()}
    assert (found[1].n_hit, found[1]["items"], found[1].contaminated) == (20, [1], True)
    assert (found[5].n_hit, found[5]["items"], found[6].n_hit, found[3].n_words) == (1, [2], 0, 0)
    assert judge_contamination(find_passages(docs, items, block_words=26)).where("contaminated").count() == \
        sum(r.contaminated for r in judge_contamination(find_passages(docs, items)).collect())
    assert find_passages(no_docs, items).isEmpty() and find_passages(docs, items.limit(0)).where("size(items) > 0").isEmpty()


def test_suffix_array_orders_all_suffixes():
    for seed in range(20):
        text = np.random.default_rng(seed).integers(97, 99 + seed % 3, 200).astype(np.uint8)
        order = repeats.suffix_array(text, repeats.words_at(text, 208))
        assert order.tolist() == sorted(range(200), key=lambda i: text.tobytes()[i:])


def test_repeats_are_removed_from_later_documents(docs, no_docs, rows):
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    seen: set = set()
    for i in (1, 2, 3, 4, 5, 6, 7, 8, 9):
        text = next((t or "").encode() for k, t in rows if k == i)
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = {p for k, s in enumerate(strings) if s in seen for p in range(k, k + 50)}
        assert bytes(found[i].kept) == bytes(c for k, c in enumerate(text) if k not in gone)
        seen |= set(strings)
    assert remove_repeats(no_docs).isEmpty()


def test_simhash_blocks_equal_a_majority_of_votes(spark):
    rng = np.random.default_rng(5)
    runs = [sorted({int(x) for x in rng.integers(-2 ** 63, 2 ** 63, n)}) for n in (0, 1, 5, 60, 700, 5000)]
    found = spark.createDataFrame([(k, r) for k, r in enumerate(runs)], "id int, runs array<bigint>").select("id", simhash(F.col("runs")))
    for k, blocks in found.collect():
        votes = [[x for x in runs[k] if x & 7 == block] for block in range(8)]
        assert [[b >> bit & 1 for bit in range(64)] for b in blocks] == [
            [int(2 * sum(x >> bit & 1 for x in block) > len(block)) for bit in range(64)] for block in votes if len(block) > 1]


def test_comparisons_grow_with_the_lines_that_share_a_phrase(spark, monkeypatch):
    compared = []

    def counted(pairs, texts, similarity):
        compared.append(pairs.count())
        return similar_lines(pairs, texts, similarity)

    monkeypatch.setattr(lines, "similar_lines", counted)
    opening = " ".join(prose(7, 30))
    docs = spark.createDataFrame([(k, f"{opening} {' '.join(prose(1000 + k, 15))}") for k in range(1000)], "doc_id bigint, text string")
    assert dedup_lines(docs).where("size(removed_lines) > 0").isEmpty()
    assert sum(compared) <= 36 * 1000


def test_lines_are_kept_once(spark, no_docs):
    line = " ".join(prose(5, 60))
    docs = spark.createDataFrame([(1, f"{line}\nshort line"), (2, f"own words of this very text\n{line.upper()} \nshort line"),
                                  (3, line.replace("w", "v", 1)), (4, None), (5, "")], "doc_id bigint, text string")
    docs = docs.selectExpr("*", "1 as dropped", "2 as key", "3 as doc")
    found = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(docs).collect()}
    assert found[1][1] == [] and found[2] == ("own words of this very text", [1, 2])
    assert found[4] == (None, []) and found[5] == ("", [])
    assert dedup_lines(no_docs).isEmpty()


def test_many_lines_with_one_changed_word_are_found(spark):
    pairs = [(" ".join(words), " ".join([*words[:9], "changed", *words[10:]])) for words in (prose(k, 40) for k in range(300))]
    docs = spark.createDataFrame([(k, line) for k, line in enumerate(x for pair in pairs for x in pair)], "doc_id bigint, text string")
    gone = {r.doc_id for r in dedup_lines(docs).where("size(removed_lines) > 0").collect()}
    assert all(k % 2 for k in gone) and len(gone) > 0.9 * len(pairs)


@pytest.mark.parametrize("n_words", [5, 10, 20, 40])
def test_lines_with_one_changed_letter_are_found(spark, n_words):
    lines = [" ".join(f"{w}{w[::-1]}" for w in prose(k, n_words)) for k in range(200)]
    changed = [f"{line[:at]}#{line[at + 1:]}" for k, line in enumerate(lines) for at in [k * 7 % len(line)]]
    docs = spark.createDataFrame(list(enumerate([*lines, *changed])), "doc_id bigint, text string")
    gone = {r.doc_id for r in dedup_lines(docs).where("size(removed_lines) > 0").collect()}
    assert gone <= set(range(200, 400)) and len(gone) >= 180


def test_short_lines_and_lines_without_spaces_are_kept_once(spark):
    signs = "".join(chr(0x4E00 + k) for k in np.random.default_rng(0).integers(0, 3000, 60))
    tabs = "\t".join(prose(8, 30))
    text = f"menu\n\n \t\n{signs}\n{tabs}"
    again = f"Menu\n\n \t\n{signs[:20]}x{signs[21:]}\n{tabs[:50]}x{tabs[51:]}\nmend"
    docs = spark.createDataFrame([(1, text), (2, again)], "doc_id bigint, text string")
    assert {r.doc_id: r.removed_lines for r in dedup_lines(docs).collect()} == {1: [], 2: [0, 3, 4]}


def test_vectors_link_within_the_forest(spark):
    rng = np.random.default_rng(0)
    x = rng.standard_normal((600, 16))
    x[300:] = x[:300] + 0.05 * rng.standard_normal((300, 16))
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0] * 3), (0, x[0].tolist())]
    found = link_vectors(spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id bigint, embedding array<double>"),
                         leaf_rows=64).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    known = found.drop_duplicates().set_index("vec_id").n_links
    assert len(found) == 605 and (known.loc[range(600)] == links).mean() > 0.99
    assert (known.loc[[900, 901, 902, 903]] == 0).all()


def test_personal_data_spans(spark, no_docs):
    # Made-up addresses and numbers.
    text = "mail a.b@example.com or +44 20 7946 0958, host 10.0.0.300 and 10.0.0.30; card 4111 1111 1111 1111"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "9" * 5000)], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.base] for r in find_personal_data(docs).collect()}
    assert found == {1: [("email", "a.b@example.com"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
                         ("phone", "+44 20 7946 0958")], 2: [], 3: []}
    assert find_personal_data(no_docs).isEmpty()


def test_quality_on_held_out_labels(spark, data_root, no_docs):
    tables = [spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels")]
    found = classify_quality(*tables).join(tables[1], "doc_id").toPandas()
    shares = found.groupby("quality").accepted.mean()
    assert shares[1] > 0.97 and shares[0] < 0.3
    assert classify_quality(no_docs.withColumn("lang", no_docs.text), tables[1]).isEmpty()


def accepted_share(spark, data_root, texts) -> float:
    """The share of further English ``texts`` that pass beside the given documents."""
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    added = spark.createDataFrame([(-1 - k, "en", text) for k, text in enumerate(texts)], "doc_id bigint, lang string, text string")
    found = classify_quality(docs.select("doc_id", "lang", "text").unionAll(added), labels).where("doc_id < 0").toPandas()
    assert len(found) == len(texts)
    return found.accepted.mean()


def test_quality_rejects_random_letters(spark, data_root):
    # Made-up gibberish.
    rng = np.random.default_rng(0)
    texts = [" ".join("".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(80)) for _ in range(50)]
    assert accepted_share(spark, data_root, texts) == 0


def test_quality_rejects_one_word_repeated(spark, data_root):
    # Made-up junk from the most frequent words and from a rarer one.
    assert accepted_share(spark, data_root, [" ".join([w] * 200) for w in ("the", "The", "and", "of", "is", "thly")]) == 0


def test_quality_rejects_frequent_junk(spark, data_root):
    # Made-up gibberish on a hundred pages, two of its words in turn, and two frequent words in turn.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 6)) for _ in range(80)]
    pages = [" ".join(rng.permutation(words)) for _ in range(100)]
    assert accepted_share(spark, data_root, [*pages, " ".join(words[:2] * 200), "the of " * 200]) == 0


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(path).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_quality_without_trusted_text_accepts_documents_with_words(spark):
    docs = spark.createDataFrame([(1, "en", "a b c"), (2, None, None), (None, "en", "")], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {(r.doc_id, r.n_words, r.accepted) for r in classify_quality(docs, labels).collect()} == {
        (1, 3, True), (2, 0, False), (None, 0, False)}
    assert classify_quality(docs.limit(0), labels).isEmpty()


def test_quality_joins_no_texts_with_labels(spark, monkeypatch):
    plans = []

    def noted(df, group=None):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df, group)

    for module in (language_model, session):
        monkeypatch.setattr(module, "cut_lineage", noted)
    docs = spark.createDataFrame([(k, "en", " ".join(prose(k, 80))) for k in range(20)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(15)], "doc_id long, quality int, toxic int")
    assert classify_quality(docs, labels).count() == 20
    reading = [plan for plan in plans if re.search(r"\btext#", plan)]
    assert reading and not any("Join" in plan or "Exchange" in plan for plan in reading)


def test_vocabulary_holds_the_frequent_words_of_chosen_texts(spark):
    texts = [(1, "the cat the dog"), (2, "junk junk junk junk"), (1, "the  end\n"), (3, None), (None, "junk"), (4, "")]
    docs = spark.createDataFrame([(i, "en", text) for i, text in texts], "doc_id long, lang string, text string")
    blocks = language_model.split_blocks(docs)
    for ids, words in (([1, 3, 4], ["the"]), ([3, 4], []), ([], [])):
        chosen = blocks.where(F.col("doc_id").isin(ids)).select(F.col("block").alias("chosen_in"), F.col("doc_id").alias("chosen"))
        assert language_model.vocabulary(blocks, chosen, 0.4) == {w: language_model.FIRST_WORD + k for k, w in enumerate(words)}


def test_words_of_a_block_keep_their_order_and_text():
    texts = [None, "", " \n", "b a\t\r\nb  c", "é\x0bz a"]
    sizes, words = packing.split_words(pa.array(texts))
    assert sizes.tolist() == [0, 0, 0, 4, 2]
    assert words.to_pylist() == ["b", "a", "b", "c", "é\x0bz", "a"]
    sizes, words = packing.split_words(pa.array(texts).slice(4))
    assert (sizes.tolist(), words.to_pylist()) == ([2], ["é\x0bz", "a"])


def test_each_distinct_word_of_a_block_gets_one_symbol():
    texts = [None, " the Cat, ", "the the\x0bx1\xa0the\n"]
    sizes, words = language_model.split_words(pa.array(texts))
    assert sizes.tolist() == [len((t or "").split()) for t in texts]
    assert words.to_pylist() == [w for t in texts for w in (t or "").split()]
    codes, hashes = language_model.symbols(words.dictionary.to_pylist(), {"the": language_model.FIRST_WORD})
    assert codes.tolist() == [language_model.FIRST_WORD, language_model.SHAPES["Aa."], language_model.SHAPES["a0"]]
    assert hashes.tolist() == [zlib.crc32(w) for w in (b"the", b"Cat,", b"x1")]


def test_words_of_a_block_are_taken_a_few_texts_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "PIECE_WORDS", 4)
    texts = [np.arange(n, dtype=np.int32) + 300 * n for n in (3, 0, 2, 9, 1, 0)]
    block = pa.table({"codes": [language_model.packed_numbers(x) for x in texts],
                      "rare": [language_model.packed_numbers(x[:1].astype(np.uint32)) for x in texts]})
    pieces = list(language_model.pieces_of(block))
    assert [sizes.tolist() for _, _, sizes in pieces] == [[3, 0, 2], [9], [1, 0]]
    assert np.concatenate([codes for codes, _, _ in pieces]).tolist() == np.concatenate(texts).tolist()
    assert np.concatenate([rare for _, rare, _ in pieces]).tolist() == [900, 600, 2700, 300]
