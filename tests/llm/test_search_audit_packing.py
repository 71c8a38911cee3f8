"""Ranked search, filter interactions and packing against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from jsonloom.llm import filter_audit, lexical_search, packing

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


# --------------------------------------------------------------------- search ---

def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(docs, items, top):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_all = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        found = []
        for doc, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 25 + 75 * c.total() * n_docs // n_all
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                found.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if no_id else doc, -score)
                 for rank, (score, no_id, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def items(texts):
    rows = [(i, " ".join((t or "").split()[:12])) for i, t in texts[:40]]
    return rows + [(3, rows[3][1]), (None, "w1 W2 w1"), (90, None), (91, ""), (92, "absent, é É"), (93, texts[83][1])]


@pytest.mark.parametrize("block", [7, 1000])
def test_best_documents_equal_scoring_all(spark, texts, docs, items, block):
    rows = texts + [(None, texts[5][1]), (5, texts[5][1])]
    more = spark.createDataFrame(rows[-2:], "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(docs.unionByName(more, allowMissingColumns=True), wanted, 5, block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(rows, items, 5)


def test_trie_skips_branches_without_losing_documents():
    """Many documents over few terms: deep shared paths, equal documents, tied scores."""
    rng = random.Random(3)
    paths = [np.array(sorted(rng.sample(range(12), rng.randint(1, 6)))) for _ in range(3000)]
    counts = [np.array([rng.choice([1, 1, 2, 9]) for _ in p]) for p in paths]
    factors = [rng.randint(25, 400) for _ in paths]
    trie = lexical_search.build_trie(list(range(3000)), factors, paths, counts, 12, leaf=8)
    leaves = sorted(s for s, c in zip(trie.span, trie.children) if not c)
    assert leaves[0][0] == 0 and leaves[-1][1] == 3000 and all(a[1] == b[0] for a, b in zip(leaves, leaves[1:]))
    for _ in range(20):
        wanted = np.array(sorted(rng.sample(range(12), 4)))
        weights = np.array([rng.randint(0, 900) for _ in wanted])
        best: list = []
        lexical_search.search(trie, wanted, weights, best, 10)
        scores = []
        for i, (p, c) in enumerate(zip(paths, counts)):
            own = dict(zip(p.tolist(), c.tolist()))
            score = sum(w * (10 ** 9 * own[t] // (1000 * own[t] + 8 * factors[i]))
                        for t, w in zip(wanted.tolist(), weights.tolist()) if t in own)
            if score:
                scores.append((-score, False, i))
        assert best == sorted(scores)[:10]


def test_search_of_empty_tables(spark, empty, docs):
    no_items = spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, no_items).count() == 0
    assert lexical_search.rank_documents(empty, items).count() == 0


# -------------------------------------------------------------- filter orders ---

def audited(docs, labels):
    """Every order applied to every document."""
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    rank = lambda i: math.inf if i is None else i
    first: dict[str, float] = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", math.inf), rank(i))
    parts: dict[str, list] = {}
    for i, text, lang in docs:
        t = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), "D": bool(re.search("[#$%&*|]", t)),
                 "E": rank(i) > first[t]}
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, i in good, i in toxic))
    rows = {}
    for part, members in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                left = [m for m in left if f not in m[0]]
                total[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in m[0] for m in members) - len(gone),
                    sum(m[0] == {f} for m in members), sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_filter_orders_equal_applying_each(spark, texts):
    rng = random.Random(5)
    say = lambda n, k: " ".join(f"w{rng.randrange(k)}" for _ in range(n))
    rows = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in texts]
    rows += [(100 + i, say(rng.choice([150, 250]), rng.choice([60, 5000])) + rng.choice(["", " #", " " + "SHOUT " * 9]), "en")
             for i in range(60)]
    rows += [(200, rows[90][1], "de"), (7, rows[90][1], "en"), (None, rows[90][1], "en"), (None, "only without an id", "fr"),
             (None, "only without an id", "fr"), (100, rows[86][1], "en")]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 160)] + [(4, 1, None), (4, None, 0), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"mask": filter_audit.F.lit(1), "part": filter_audit.F.lit("x")})
    got = filter_audit.filter_orders(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == audited(rows, labels)


def test_filter_orders_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.filter_orders(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


# -------------------------------------------------------------------- packing ---

def fewest_bins(lengths, size):
    best, bins = len(lengths), []

    def place(i):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for j in range(len(bins)):
            if bins[j] >= lengths[i] and bins[j] not in bins[:j]:
                bins[j] -= lengths[i]
                place(i + 1)
                bins[j] += lengths[i]
        bins.append(size - lengths[i])
        place(i + 1)
        bins.pop()

    lengths = sorted(lengths, reverse=True)
    place(0)
    return best


def test_plans_hold_every_piece_in_the_fewest_bins():
    rng = random.Random(1)
    better = 0
    for i in range(250):
        size = rng.choice([10, 20, 50, 100])
        low, high, n = (size // 5, size // 2, 10) if i % 3 == 0 else (1, size, rng.randint(1, 9))
        lengths = [rng.randint(low, high) for _ in range(n)]
        counts = Counter(lengths)
        plan = packing.plan_bins(counts, size)
        held = Counter()
        for filling, times in plan:
            assert sum(length * k for length, k in filling) <= size
            held.update({length: k * times for length, k in filling})
        assert held == counts
        n_bins, first = (sum(t for _, t in p) for p in (plan, packing.best_fit(counts, size)))
        assert packing.fewest(counts, size) <= n_bins == fewest_bins(lengths, size) <= first
        better += n_bins < first
    assert better  # the search found packings that best fit missed


def test_many_pieces_are_packed_as_well_as_few():
    counts = {8: 25, 3: 28, 6: 38, 7: 36}
    plan = packing.plan_bins(counts, 20)
    held = Counter()
    for filling, times in plan:
        assert sum(length * k for length, k in filling) <= 20
        held.update({length: k * times for length, k in filling})
    assert held == counts
    assert sum(times for _, times in plan) == packing.fewest(counts, 20) == 39


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_packed_pieces_give_every_document_back(spark, texts, docs, tokenizer):
    odd = [(None, "a b"), (None, "a b"), (5, texts[5][1]), (95, "İ ΑΣ.\x1cx\x85 \xa0don't 's <|endoftext|> x́, 日本 12"), (96, "x" * 9000)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True)
    pieces = packing.token_pieces(docs, tokenizer, size=512)
    packed = packing.pack(pieces.withColumns({"offset": packing.F.lit("old"), "at": packing.F.lit("kept")}), size=512)
    rows = packed.collect()
    assert {r["at"] for r in rows} == {"kept"}

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in [*texts, *odd]:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part] += 1
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
    assert Counter(tuple(bytes(r[n]) if n == "ids" else r[n] for n in names) for r in rows) == expected

    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], bytes(r["ids"])))
    for parts in sequences.values():
        at = 0
        for offset, ids in sorted(parts):
            assert offset == at
            at += len(ids) // 4
        assert at <= 512
    assert len(sequences) <= 1 - (-sum(r["length"] for r in rows) // 512)  # at most one more than a gapless packing
    assert {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()} == {
        s: b"".join(ids for _, ids in sorted(parts)) for s, parts in sequences.items()}


def test_packing_nothing(empty, tokenizer):
    assert packing.pack(packing.token_pieces(empty, tokenizer)).count() == 0
