"""Personal data in texts: fixed patterns, widened by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A
conditional random field then labels every token with a digit or an at sign.
Neighbouring tokens share potentials, and so do distant tokens that repeat or
resemble each other, so that a number known from one place is recognised where
it is written differently.  Its factors are estimated from the patterns' own
labels over all documents.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teuflow.llm.common import blocks_of, read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
CLUE = re.compile(r"[0-9@]")
EDGES = "().,;:!?\"'<>[]{}|"
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns, by kind and start; leftmost, not overlapping within a kind."""
    found: list[Span] = []
    floor, at = 0, text.find("@")
    while at >= 0:
        local = text[floor:at]
        size = len(local) - len(local.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if size else None
        if domain:
            found.append(("email", at - size, domain.end()))
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)
    if not re.search("[0-9]", text):
        return found
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def shape_of(token: str, before: str) -> str:
    """A token's form in a few coarse marks; there are at most some hundred forms."""
    digits = len(re.sub("[^0-9]", "", token))
    size = sum(digits >= n for n in (1, 3, 5, 7, 9, 13, 20))
    return (f"{size}{'@' if '@' in token else ''}{'+' if token.startswith('+') else ''}{min(token.count('.'), 4)}"
            f"{'a' if re.search('[A-Za-z]', token) else ''}{'-' if '-' in token else ''}{'p' if before[:1] == '+' else ''}")


def likeness(token: str) -> str:
    """Tokens with the same value are linked: the last seven digits of long
    numbers, the whole text in small letters otherwise."""
    digits = re.sub("[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 and "@" not in token else token.lower()


def graph_of(texts: list[str]) -> tuple[list, np.ndarray, np.ndarray, list[list[Span]]]:
    """Nodes ``(text, start, end, shape, label)``, links between neighbouring
    tokens, links between alike tokens of a text, and the pattern matches."""
    nodes, chain, skip, spans = [], [], [], []
    for number, text in enumerate(texts):
        spans.append(pattern_spans(text) if CLUE.search(text) else [])
        if not CLUE.search(text):
            continue
        taken = sorted((s, e, LABELS.index(k)) for k, s, e in spans[-1])
        seen: dict[str, int] = {}
        before, last, k = "", -2, 0
        for i, m in enumerate(TOKEN.finditer(text)):
            if CLUE.search(m[0]):
                core = m[0].strip(EDGES)
                start = m.start() + m[0].find(core)
                end = start + len(core)
                while k < len(taken) and taken[k][1] <= start:
                    k += 1
                label = taken[k][2] if k < len(taken) and taken[k][0] < end else 0
                if last == i - 1:
                    chain.append((len(nodes) - 1, len(nodes)))
                alike = likeness(core)
                if alike in seen:
                    skip.append((seen[alike], len(nodes)))
                seen[alike] = len(nodes)
                nodes.append((number, start, end, shape_of(core, before), label))
                last = i
            before = m[0]
    pairs = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip)]
    return nodes, pairs[0], pairs[1], spans


def fit_factors(docs: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Log factors of shapes, neighbours and alike tokens, from counts over all documents."""
    def count(batches):
        bag: Counter = Counter()
        for batch in blocks_of(batches):
            nodes, chain, skip, _ = graph_of([t or "" for t in batch.column("text").to_pylist()])
            bag.update((n[3], n[4], 0) for n in nodes)
            for name, pairs in (("chain", chain), ("skip", skip)):
                bag.update((name, nodes[a][4], nodes[b][4]) for a, b in pairs)
        yield pa.RecordBatch.from_pylist([{"what": w, "a": a, "b": b, "n": n} for (w, a, b), n in bag.items()],
                                         schema=pa.schema([("what", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
                                                           ("n", pa.int64())]))

    counts = docs.select("text").mapInArrow(count, "what string, a int, b int, n bigint").groupBy("what", "a", "b").agg(
        F.sum("n").alias("n")).collect()
    size = len(LABELS)
    shapes: dict[str, np.ndarray] = {}
    pairs = {"chain": np.full((size, size), 0.1), "skip": np.full((size, size), 0.1)}
    for row in counts:
        if row.what in pairs:
            pairs[row.what][row.a, row.b] += row.n
        else:
            shapes.setdefault(row.what, np.full(size, 0.1))[row.a] += row.n
    # A form alone never rules a label out by more than 3 nats, so that links can still decide.
    unary = {s: np.maximum(np.log(c / c.max()), -3.0) for s, c in shapes.items()}

    def affinity(c: np.ndarray) -> np.ndarray:
        c = c + c.T
        return np.clip(np.log(c * c.sum() / np.outer(c.sum(0), c.sum(0))), -6.0, 6.0)

    return unary, affinity(pairs["chain"]), affinity(pairs["skip"])


def beliefs(unary: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]], rounds: int = 30) -> np.ndarray:
    """Label probabilities by loopy message passing; ``links`` are (pairs, log factors)."""
    pairs = np.concatenate([p for p, _ in links])
    factor = np.concatenate([np.repeat(w[None], len(p), 0) for p, w in links])
    source, target = np.concatenate((pairs, pairs[:, ::-1])).T if len(pairs) else np.zeros((2, 0), np.int64)
    factor = np.concatenate((factor, factor.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(pairs))
    message = np.zeros((len(source), unary.shape[1]))
    total = unary.copy()
    for _ in range(rounds if len(pairs) else 0):
        inner = (total[source] - message[back])[:, :, None] + factor
        top = inner.max(1)
        new = top + np.log(np.exp(inner - top[:, None]).sum(1))
        new = 0.5 * (message + new - new.max(1, keepdims=True))
        moved = np.abs(new - message).max()
        message, total = new, unary.copy()
        np.add.at(total, target, message)
        if moved < 1e-3:
            break
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def plausible(kind: str, text: str) -> bool:
    """What a token must have at least to be reported without a pattern match."""
    digits = len(re.sub("[^0-9]", "", text))
    return {"email": "@" in text.strip("@"), "ip": text.count(".") == 3 and digits >= 4, "card": 13 <= digits <= 19,
            "phone": 7 <= digits <= 15 and not re.search("[A-Za-z]", text)}[kind]


def find_personal_data(docs: DataFrame, sure: float = 0.8) -> DataFrame:
    """``(doc_id, base, added)`` for every row of ``docs (doc_id, text)``.

    Both are arrays of ``struct<kind, start, end>`` in code points, end
    exclusive, ordered by kind (email, ip, card, phone) and start.  ``base``
    has the pattern matches; ``added`` has tokens that the random field labels
    with probability ``sure`` or more and that touch no match.  Null and empty
    texts have none.  Repeated rows are read one by one, null ids are kept,
    and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_factors(docs))
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def as_rows(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))]

    def find(batches):
        shapes, near, alike = model.value
        for batch in blocks_of(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            nodes, chain, skip, spans = graph_of(texts)
            added: list[list[Span]] = [[] for _ in texts]
            if nodes:
                unary = np.array([shapes.get(n[3], np.zeros(len(LABELS))) for n in nodes])
                # What a pattern has matched is known.
                known = np.array([n[4] for n in nodes])
                unary[known > 0] = -20.0
                unary[known > 0, known[known > 0]] = 0.0
                chance = beliefs(unary, [(chain, near), (skip, alike)])
                for i in np.flatnonzero((known == 0) & (chance[:, 1:].max(1) >= sure)):
                    number, start, end, _, _ = nodes[i]
                    kind = LABELS[int(chance[i].argmax())]
                    if plausible(kind, texts[number][start:end]):
                        added[number].append((kind, start, end))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([as_rows(x) for x in spans], spans_type),
                 pa.array([as_rows(x) for x in added], spans_type)], names=["doc_id", "base", "added"])

    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id bigint, base {kind}, added {kind}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(spans, kind: str):
        return F.filter(spans, lambda s: s["kind"] == kind)

    both = F.concat(*[F.array_sort(of_kind(F.concat("base", "added"), k)) for k in KINDS])
    return found.select(
        "doc_id", *[F.size(of_kind("base", k)).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(both).alias("spans"),
        F.size("added").cast("bigint").alias("n_added"))
