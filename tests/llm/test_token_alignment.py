"""Token alignment against a merge of one text at a time."""

from collections import Counter

import numpy as np

from teuflow.llm.common import tokenizer_file
from teuflow.llm.token_alignment import align_tokenizers, lanes, merge_in_lockstep


def plain_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer, pre_tokenizers

    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    # The letters that stand for the bytes of any text, in the order of the bytes.
    letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    pairs, out = Counter(), []
    for doc_id, text in rows:
        ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        written = letters.pre_tokenize_str(" " + text)[0][0] if text else ""
        ends_a = np.cumsum([len(first.id_to_token(i)) for i in ids_a]).tolist()
        ends_b = np.cumsum([1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
                            for i in ids_b]).tolist()
        assert not text or ends_a[-1] == ends_b[-1] == len(written)
        links = [(a, b) for a, sa, ea in zip(ids_a, [0, *ends_a], ends_a) for b, sb, eb in zip(ids_b, [0, *ends_b], ends_b)
                 if max(sa, sb) < min(ea, eb)]
        groups, at_a, at_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[at_a:to_a])) + "|" + ",".join(map(str, ids_b[at_b:to_b])))
            at_a, at_b = to_a, to_b
        pairs.update(links)
        out.append((doc_id, len(ids_a), len(ids_b), len(groups), links, ";".join(groups)))
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    return [(str(i), a, b, g, len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), text)
            for i, a, b, g, links, text in out]


def test_alignment_equals_a_plain_merge(spark):
    # Made-up texts, with runs of spaces, rare letters and a special token's string.
    rows = [(1, "The quay at Köln, 12.5 km upstream."), (1, "The quay at Köln, 12.5 km upstream."), (2, None), (3, ""), (4, " "),
            (None, "  two  spaces \n\n and\ttabs <|endoftext|></s> "), (5, "日本語のテキスト 🚢🚢 a\x00b ﬁne"), (6, "a" * 300),
            (7, " ".join(f"container{k} shipments" for k in range(60)))]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id bigint, text string, block string, n_a int")
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    found = align_tokenizers(docs, *paths).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(plain_alignment(rows))
    assert align_tokenizers(docs.limit(0), *paths).isEmpty()


def test_lockstep_merge_of_long_texts_in_lanes():
    rng = np.random.default_rng(3)
    sizes = [5000, 1, 700, 0, 9000]
    first_a, first_b, ends_a, ends_b = [0], [0], [], []
    base = 0
    for size in sizes:
        a, b = (np.flatnonzero(rng.random(size) < 0.4) + 1 for _ in range(2))
        for side, first, ends in ((a, first_a, ends_a), (b, first_b, ends_b)):
            cut = np.union1d(side, [size]) if size else side
            ends.append(cut + base)
            first.append(first[-1] + len(cut))
        base += size
    ends_a, ends_b = np.concatenate(ends_a), np.concatenate(ends_b)
    starts = lanes(ends_a, ends_b, np.array(first_a), np.array(first_b), lane_tokens=100)
    assert np.diff(np.append(starts[0], len(ends_a))).max() <= 200
    link_a, link_b, cut_a, cut_b = merge_in_lockstep(ends_a, ends_b, *starts)
    shared = np.intersect1d(ends_a, ends_b)
    assert np.array_equal(np.sort(ends_a[cut_a]), shared) and np.array_equal(np.sort(ends_b[cut_b]), shared)
    assert len(link_a) == len(ends_a) + len(ends_b) - len(shared)
    begin_a, begin_b = np.append(0, ends_a)[link_a], np.append(0, ends_b)[link_b]
    assert (np.maximum(begin_a, begin_b) < np.minimum(ends_a[link_a], ends_b[link_b])).all()
