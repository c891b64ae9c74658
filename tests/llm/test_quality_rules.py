"""Quality counts against a plain version, and verdicts on made-up kinds of text."""

import re
from collections import Counter

import numpy as np
import pytest

from teuflow.llm.quality_rules import COUNTS, judge_quality, trusted_documents

DOCS = "doc_id bigint, lang string, text string, words string, common int"
SMALL = ["the", "of", "and", "to", "in", "a", "is"]
RARE = ["harbour", "vessel", "crane", "river", "cargo", "weather", "barge", "quay", "lock", "tide", "pilot", "anchor"]


def prose(seed: int, n: int) -> str:
    """Made-up running text: every other word or so is a common one."""
    rng = np.random.default_rng(seed)
    words = [str(rng.choice(SMALL if rng.random() < 0.5 else RARE)) + str(rng.choice(["", "", "s"])) for _ in range(n)]
    return ". ".join(" ".join(words[k:k + 9]).capitalize() for k in range(0, n, 9)) + "."


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(hit))


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: prose, odd rows, and kinds of text that no reader wants."""
    good = [(k, "en", prose(k, 150 + 40 * k)) for k in range(20)]
    odd = [(100, "en", None), (101, None, ""), (102, "xx", " \n\t "), (None, "en", prose(50, 200)), (3, "en", prose(3, 270)),
           (103, None, prose(51, 300)), (104, "xx", "日本語 のテキスト\n" * 3 + "𝒳 a b c a b c a b c\x0b\x85"),
           (105, "en", "a b c " * 5000), (106, "en", "one two\n\none two\n \none two"), (107, "en", prose(52, 60))]
    junk = [(200, "en", prose(60, 300).upper().replace(" ", "!! ")), (201, "en", " | ".join(prose(61, 300).split())),
            (202, "en", " ".join(w + "***" for w in prose(62, 300).split())),
            (203, "en", " ".join("".join(chr(97 + c) for c in np.random.default_rng(k).integers(0, 26, 6)) for k in range(300)))]
    rows = [(*r, "x", 1) for r in good + odd + junk]
    docs = spark.createDataFrame(rows, DOCS)
    return rows, judge_quality(docs, docs.where("doc_id < 20")).collect()


def test_counts_equal_a_plain_version(judged):
    rows, found = judged
    assert sorted((str(r.doc_id), *(r[c] for c in COUNTS)) for r in found) == sorted(
        (str(i), *plain_counts(text)) for i, _, text, *_ in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_prose_is_kept_and_each_kind_of_junk_is_not(judged):
    kept = {r.doc_id: r.kept for r in judged[1]}
    assert all(kept[i] for i in [*range(20), None, 103, 107])
    assert not any(kept[i] for i in range(200, 204))
    far = {r.doc_id: (r.base_failed, r.mix_distance, r.word_distance) for r in judged[1]}
    assert far[203][:2] < (False, 0.2) and far[203][2] > 0.3
    assert far[107][2] is None and far[103][2] is None


def test_without_trusted_text_or_documents(spark, judged):
    docs = spark.createDataFrame(judged[0], DOCS)
    alone = judge_quality(docs, docs.limit(0)).collect()
    assert len(alone) == len(judged[0]) and all(r.kept == (not r.base_failed) for r in alone)
    assert judge_quality(docs.limit(0), docs.limit(0)).isEmpty()


def test_every_document_labelled_as_good_is_trusted(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "'en' as lang", "'made-up text' as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 6 > 0 as int) as quality")
    found = trusted_documents(docs, labels.unionAll(labels.limit(5)))
    assert found.count() == 25_000 and found.where("doc_id % 6 = 0").isEmpty()
