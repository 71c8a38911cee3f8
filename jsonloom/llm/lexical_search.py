"""Ranked search: the documents that match each of a set of texts best, with exact integer scores.

Documents keep only the terms that some searched text holds, most frequent first, and share the paths of a
trie.  Each node knows the largest count of every term and the smallest length factor below it, which
bounds the score of all its documents.  A text is searched depth first, best branch first, and a branch is left out once
its bound is below the worst of the best documents found.  Every task searches tries over its own
documents; only its best documents per text are shuffled.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.llm.tables import text_bytes
from jsonloom.operators.ids import dense_ids
from jsonloom.session import materialize

# ASCII letters in lower case and digits; every other ASCII character ends a term.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c > 127 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Terms of UTF-8 ``text``: runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the ``terms`` of the vocabulary with their ``counts``."""
    names = ["doc_id", "n", "terms", "counts"]

    def run(batches):
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                ns, terms, counts = [], [], []
                for text in part["text"]:
                    found = terms_of(text.as_py() or b"")
                    known = [(vocabulary[t], c) for t, c in Counter(found).items() if t in vocabulary]
                    ns.append(len(found))
                    terms.append([t for t, _ in known])
                    counts.append([c for _, c in known])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ns, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int32()))], names)

    return text_bytes(docs).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Trie:
    """Documents in the order of their term paths, and the nodes over them.

    ``children[v]`` lists the nodes below node ``v``; a leaf has none and holds the documents ``span[v]``.
    ``most[v]`` is the largest count of each term below ``v`` and ``least[v]`` the smallest length factor.
    """

    ids: list
    starts: np.ndarray
    terms: np.ndarray
    gains: np.ndarray
    span: list[tuple[int, int]]
    children: list[list[int]]
    most: np.ndarray
    least: np.ndarray


def gain(counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a term's count adds to a score, before its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * factor)


def build_trie(ids: list, factors: list[int], paths: list[np.ndarray], counts: list[np.ndarray],
               n_terms: int, leaf: int = 64) -> Trie:
    """Trie over documents with ascending term numbers ``paths``; small branches beside each other share a leaf."""
    order = sorted(range(len(ids)), key=[p.astype(">u4").tobytes() for p in paths].__getitem__)
    paths, counts = [paths[i] for i in order], [counts[i].astype(np.int64) for i in order]
    lengths = np.array([len(p) for p in paths])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    terms, tf = np.concatenate(paths), np.concatenate(counts)
    factor = np.array([factors[i] for i in order], dtype=np.int64)
    span: list[tuple[int, int]] = []
    children: list[list[int]] = []

    def node(lo: int, hi: int) -> int:
        span.append((lo, hi))
        children.append([])
        return len(span) - 1

    todo = [(node(0, len(ids)), 0)]
    while todo:
        v, depth = todo.pop()
        lo, hi = span[v]
        if hi - lo <= leaf:
            continue
        first, last = paths[lo][depth:], paths[hi - 1][depth:]
        shared = min(len(first), len(last))
        differ = np.flatnonzero(first[:shared] != last[:shared])
        depth += int(differ[0]) if len(differ) else shared  # a path without branches
        if depth >= lengths[hi - 1]:  # equal documents: nothing left to branch on
            children[v] = [node(at, min(at + leaf, hi)) for at in range(lo, hi, leaf)]
            continue
        at = starts[lo:hi] + depth
        step = np.where(lengths[lo:hi] > depth, terms[np.minimum(at, len(terms) - 1)], -1)
        edges = [lo, *(np.flatnonzero(np.diff(step)) + 1 + lo).tolist(), hi]
        small = lo
        for a, b in zip(edges, edges[1:]):
            if b - a > leaf:
                if small < a:
                    children[v].append(node(small, a))
                children[v].append(node(a, b))
                todo.append((children[v][-1], depth + 1 if step[a - lo] >= 0 else depth))
                small = b
            elif b - small > leaf:
                children[v].append(node(small, a))
                small = a
        if small < hi:
            children[v].append(node(small, hi))
    most, least = np.zeros((len(span), n_terms), np.int32), np.zeros(len(span), np.int64)
    for v in reversed(range(len(span))):  # children come after their parents
        if children[v]:
            most[v], least[v] = most[children[v]].max(0), least[children[v]].min()
        else:
            lo, hi = span[v]
            np.maximum.at(most[v], terms[starts[lo]:starts[hi]], tf[starts[lo]:starts[hi]])
            least[v] = factor[lo:hi].min()
    return Trie([ids[i] for i in order], starts, terms, gain(tf, np.repeat(factor, lengths)), span, children, most, least)


def search(trie: Trie, terms: np.ndarray, weights: np.ndarray, best: list[tuple], top: int) -> None:
    """Add the trie's best documents for one text to ``best``: at most ``top`` of (-score, id missing, id)."""
    bound = gain(trie.most[:, terms].astype(np.int64), trie.least[:, None]) @ weights
    weight = np.zeros(trie.most.shape[1], np.int64)
    weight[terms] = weights
    stack = [0]
    while stack:
        v = stack.pop()
        worst = -best[-1][0] if len(best) == top else 1
        if bound[v] < worst:
            continue
        if trie.children[v]:
            stack.extend(sorted(trie.children[v], key=bound.__getitem__))
            continue
        lo, hi = trie.span[v]
        a, b = trie.starts[lo], trie.starts[hi]
        scores = np.add.reduceat(weight[trie.terms[a:b]] * trie.gains[a:b], trie.starts[lo:hi] - a)
        for i in np.flatnonzero(scores >= worst).tolist():
            doc = trie.ids[lo + i]
            insort(best, (-int(scores[i]), doc is None, doc or 0))
            del best[top:]


def best_documents(docs: DataFrame, texts: list[bytes], top: int, trie_terms: int = 1_500_000) -> DataFrame:
    """The ``top`` documents for each of ``texts``, by its place in the list: ``nth, doc_id, score``, unranked over tasks."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for text in texts for t in terms_of(text)))}
    vectors = materialize(term_vectors(docs, vocabulary))
    n_docs, n_all = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per searched term
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in found:
        frequency[r["term"]] = r["count"]
    order = np.argsort(-frequency, kind="stable")  # new number -> old
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    weight = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency[order]], np.int64)
    wanted = []
    for text in texts:
        repeats = Counter(int(number[vocabulary[t]]) for t in terms_of(text))
        terms = np.array(sorted(repeats), np.int64)
        wanted.append((terms, weight[terms] * np.array([repeats[t] for t in terms.tolist()], np.int64)))

    def tries(batches) -> Iterator[Trie]:
        ids, factors, paths, counts, held = [], [], [], [], 0
        for b in batches:
            ends = b["terms"].offsets.to_numpy()
            terms, tf = number[b["terms"].values.to_numpy()], b["counts"].values.to_numpy()
            for i, (doc_id, n) in enumerate(zip(b["doc_id"].to_pylist(), b["n"].to_pylist())):
                own = slice(ends[i], ends[i + 1])
                by_number = np.argsort(terms[own])
                ids.append(doc_id)
                factors.append(25 + 75 * n * n_docs // n_all)
                paths.append(terms[own][by_number])
                counts.append(tf[own][by_number])
                held += len(by_number)
                if held >= trie_terms:
                    yield build_trie(ids, factors, paths, counts, len(number))
                    ids, factors, paths, counts, held = [], [], [], [], 0
        if ids:
            yield build_trie(ids, factors, paths, counts, len(number))

    def run(batches):
        best: list[list[tuple]] = [[] for _ in wanted]
        for trie in tries(batches):
            for (terms, weights), found in zip(wanted, best):
                if len(terms):
                    search(trie, terms, weights, found, top)
        rows = [(nth, None if missing else doc, -score) for nth, found in enumerate(best) for score, missing, doc in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.int64(), pa.int64()))],
            ["nth", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(run, "nth int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, block: int = 1000) -> DataFrame:
    """The ``top`` highest-scoring documents for every row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns don't matter.  A null
    text has no terms.  Equal scores go by ascending ``doc_id``, null last; documents without a term of the item aren't
    returned.  Repeated documents and items each count.  Items are searched ``block`` at a time, each block
    reading the documents once.  An empty table gives no rows.
    """
    numbered = materialize(dense_ids(items.select("item_id", F.col("text").cast("string").cast("binary").alias("text")), "at"))
    found = []
    for low in range(0, numbered.count(), block):
        part = numbered.where(F.col("at").between(low + 1, low + block)).collect()
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(part)],
                                                f"nth int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("nth").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best_documents(docs, [bytes(r["text"] or b"") for r in part], top).withColumn("rank", F.row_number().over(order))
        found.append(best.where(F.col("rank") <= top).join(F.broadcast(ids), "nth").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                                     F.lit(0).cast("long").alias("score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
