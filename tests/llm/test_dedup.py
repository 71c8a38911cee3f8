"""Near-duplicate, line and passage removal against brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from jsonloom.llm import embedding_dedup, line_dedup, simhash, substring_dedup
from jsonloom.llm.graphs import components


def grouped(ids, linked):
    """Smallest id reachable from each id, by repeated search."""
    out, todo = {}, sorted(ids)
    for i in todo:
        if i not in out:
            stack, out[i] = [i], i
            while stack:
                x = stack.pop()
                for y in todo:
                    if y not in out and linked(x, y):
                        out[y] = i
                        stack.append(y)
    return out


def plain_print(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = {i: plain_print(t) for i, t in texts}
    want = grouped(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 3


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_bit_planes_find_all_links(spark, radius):
    rng = random.Random(radius)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    bits = list({s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for s in seeds for _ in range(8)})
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    prints = spark.createDataFrame(rows, "rep long, bits long")
    want = grouped(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= radius)
    for block in (4096, 3):  # small blocks cut every bucket
        found = components(simhash.fingerprint_links(prints, radius, block))
        got = {r.node: r.component for r in found.collect()}
        assert {i: got.get(i, i) for i in want} == want


def test_components_of_long_chains(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = [(a, b) for a, b in zip(order[:150], order[1:150])] + [(order[160], order[170]), (5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    chain = {x: min(order[:150]) for x in order[:150]}
    pair = {order[160]: min(order[160], order[170]), order[170]: min(order[160], order[170])}
    assert got == {k: v for k, v in (chain | pair).items() if k != v}


def plain_lines(texts, min_docs=3):
    white = " \t\n\r\x0b\f"
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    where = defaultdict(set)
    lines = {i: (t or "").split("\n") for i, t in texts}
    keys = {i: [x.strip(white).translate(lower) for x in ls] for i, ls in lines.items()}
    for i, ks in keys.items():
        for k in ks:
            where[k].add(i)
    gone = lambda i, k: len(k) >= 20 and len(where[k]) >= min_docs and i != max(where[k])
    return {i: "\n".join(x for x, k in zip(ls, keys[i]) if not gone(i, k)) for i, ls in lines.items()}


@pytest.mark.parametrize("parts", ["1", "7", "40"])  # many ranges cut one line's documents apart
def test_shared_lines_equal_brute_force(spark, docs, texts, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        out = line_dedup.drop_shared_lines(docs)
        assert out.columns == [*docs.columns, "n_dropped"]
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want, lines = plain_lines(texts), {i: (t or "").count("\n") for i, t in texts}
    assert {r.doc_id: r.text or "" for r in rows} == want
    assert sum(r.n_dropped for r in rows) > 10
    assert all(r.n_dropped == lines[r.doc_id] - want[r.doc_id].count("\n") for r in rows if want[r.doc_id])


def test_line_stream_in_tiny_batches(spark):
    rng = random.Random(3)
    texts = [(i, "\n".join(f"shared line number {rng.randint(0, 25):08d}" for _ in range(rng.randint(1, 6))))
             for i in range(80)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for n in ("1", "2", "5"):
            spark.conf.set(size, n)
            out = line_dedup.drop_shared_lines(spark.createDataFrame(texts, "doc_id long, text string"))
            assert {r.doc_id: r.text for r in out.collect()} == plain_lines(texts)
    finally:
        spark.conf.set(size, before)


def plain_spans(texts, span):
    words = {i: (t or "").encode().split() for i, t in texts}
    starts = Counter(tuple(w[k:k + span]) for w in words.values() for k in range(len(w) - span + 1))
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - span + 1) if starts[tuple(w[k:k + span])] > 1 for j in range(span)}
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


@pytest.mark.parametrize("span", [35, 10, 4])
def test_repeated_spans_equal_brute_force(docs, texts, span):
    out = substring_dedup.drop_repeated_spans(docs, span)
    assert out.columns == [*docs.columns, "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in out.collect()} == plain_spans(texts, span)


def test_whole_tables_equal_brute_force(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    if len({i for i, _ in texts}) < len(texts):
        texts = list(dict(texts).items())
        docs = spark.createDataFrame(texts, "doc_id long, text string")
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    lines = line_dedup.drop_shared_lines(docs).collect()
    assert {r.doc_id: digest(r.text) for r in lines} == {i: digest(t) for i, t in plain_lines(texts).items()}
    spans = substring_dedup.drop_repeated_spans(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in spans} == plain_spans(texts, 35)


def test_vectors_equal_exact_cosines(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(b + rng.normal(0, s, 16)).tolist() for b in base for s in (0.02, 0.1, 0.3)]
    vectors = [(i, v, i // 3 % 2) for i, v in enumerate(rows)] + [
        (200, rows[0], 0), (201, rows[0], 1), (202, rows[0], None), (203, [0.0] * 16, 0), (204, None, 0),
        (205, [float("nan")] + [1.0] * 15, 0), (206, [None] + [1.0] * 15, 0), (207, [], 0),
        (208, [1e-200 * x for x in rows[0]], 0), (209, rows[0][:5], 0), (210, [float("inf")] * 16, 0)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.abs(v).max() for i, v, k in vectors
            if v and k is not None and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: k for i, _, k in vectors}
    linked = lambda a, b: (a != b and a in unit and b in unit and label[a] == label[b]
                           and len(unit[a]) == len(unit[b]) and float(unit[a] @ unit[b]) >= 0.93)
    links = {i: sum(linked(i, j) for j in label) for i in label}
    want = grouped(label, linked)
    got = {r.vec_id: r for r in embedding_dedup.near_vectors(df).collect()}
    assert got.keys() == label.keys()
    assert all(got[i].n_links <= links[i] for i in label)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(links.values()) > 0
    assert sum(got[i].component_id == want[i] for i in label) >= 0.97 * len(label)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())


def test_crowded_buckets_count_each_pair_once(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (np.ones(8) + rng.normal(0, 0.01, 8)).tolist(), 1) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)
    assert {(r.n_links, r.component_id) for r in embedding_dedup.near_vectors(df).collect()} == {(59, 0)}


def test_empty_and_repeated_tables(spark, docs, empty):
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.drop_shared_lines(empty).count() == 0
    assert substring_dedup.drop_repeated_spans(empty).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).count() == 0
    odd = docs.union(docs).union(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))
    n = odd.count()
    assert simhash.near_duplicates(odd).count() == n
    assert line_dedup.drop_shared_lines(odd).count() == n
    gone = substring_dedup.drop_repeated_spans(odd).where("n_words >= 35 AND n_removed < n_words")
    assert gone.count() == 0
