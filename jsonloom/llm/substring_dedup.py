"""Removal of long passages that occur more than once, by a sampled de Bruijn graph.

Of every window of ``span`` words, the short k-mer with the smallest hash is its
node.  Neighbouring windows mostly share a node; the words that such a stretch covers
are an edge of the graph, so a text becomes a path of few edges instead of one
k-mer per word.  Edges are brought together by node and contents:

* an edge seen once under a node seen once belongs to unique text and ends here;
* an edge seen again repeats as a whole: with its neighbours it compacts into one
  long repeated path, and none of its windows has to be looked at;
* where a node has different edges, the graph branches.  There a passage begins or ends,
  and the source coordinates lead back to the texts, whose windows are compared one by one.

Equal windows have equal nodes, so no repeat is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.tables import batch
from jsonloom.session import materialize

NODE = 8  # words of a node
_EDGES = pa.schema([("node", pa.int64()), ("edge", pa.int64()), ("doc", pa.int64()),
                    ("version", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())])
_MARKS = pa.schema([*list(_EDGES)[2:], ("check", pa.bool_())])
_WINDOWS = pa.schema([("h", pa.int64()), ("g", pa.int64()), ("doc", pa.int64()),
                      ("version", pa.int64()), ("start", pa.int32())])
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that powers have inverses


class WordHashes(dict):
    """Hashes of words, remembered for the words that come again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class Rolling:
    """Hashes of any stretch of one text's words, from running sums of word hash times power."""

    def __init__(self, codes: np.ndarray, base: int):
        factor = np.full(len(codes) + 1, base, np.uint64)
        factor[0] = 1
        back = np.full(len(codes) + 1, pow(base, -1, 1 << 64), np.uint64)
        back[0] = 1
        self.undo = np.cumprod(back)
        self.sums = np.r_[np.uint64(0), np.cumsum(codes * np.cumprod(factor)[:-1])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.undo[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _codes(words: list[bytes], seen: WordHashes) -> np.ndarray:
    return np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))


def edges(codes: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """Node hash, edge hash, first window and number of windows of each edge of a text."""
    n, k = len(codes), min(NODE, span)
    rolling = Rolling(codes, _BASES[0])
    at = np.arange(n - k + 1)
    nodes = rolling.of(at, at + k)
    least = at[:n - span + 1] + sliding_window_view(nodes, span - k + 1).argmin(axis=1)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    count = np.diff(np.r_[start, len(least)])
    return nodes[least[start]], rolling.of(start, start + count + span - 1) + count.astype(np.uint64), start, count


def _row_key(docs: DataFrame) -> dict[str, Column]:
    """Names a row by its id and text, so that repeated and missing ids do no harm."""
    return {"doc": F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)),
            "version": F.xxhash64(docs["doc_id"], docs["text"])}


def text_edges(docs: DataFrame, span: int = 35) -> DataFrame:
    """The edges of all texts, with their source coordinates."""

    def run(batches):
        seen = WordHashes()
        for b in batches:
            parts = []
            for doc, version, text in zip(*(b[c].to_pylist() for c in ("doc", "version", "text"))):
                words = text.split()
                if len(words) >= span:
                    node, edge, start, count = edges(_codes(words, seen), span)
                    parts.append((node, edge, np.full(len(start), doc), np.full(len(start), version),
                                  start.astype(np.int32), count.astype(np.int32)))
            if parts:
                node, edge, *rest = (np.concatenate(c) for c in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (node.view(np.int64), edge.view(np.int64), *rest)], schema=_EDGES)

    texts = docs.where("text IS NOT NULL").select(
        *[c.alias(n) for n, c in _row_key(docs).items()], F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "node long, edge long, doc long, version long, start int, windows int")


def _sort_out(batches):
    """Mark repeated edges, and those under a branching node as to be checked.

    Works on any stretch of the sorted edges.  A node at the end of a stretch may go on
    in the next one, so it counts as branching, which is always safe.
    """
    for b in batches:
        if not b.num_rows:
            continue
        node, edge = b["node"].to_numpy(), b["edge"].to_numpy()
        new_node = np.r_[True, node[1:] != node[:-1]]
        new_edge = new_node | np.r_[True, edge[1:] != edge[:-1]]
        of_node, of_edge = np.cumsum(new_node) - 1, np.cumsum(new_edge) - 1
        branches = np.bincount(of_node[new_edge]) > 1
        branches[[0, -1]] = True
        again = (np.bincount(of_edge) > 1)[of_edge]
        check = new_edge & branches[of_node]
        # A repeated edge is marked as such; one copy of it also stands in the comparison.
        for rows, flag in ((again, False), (check, True)):
            part = b.filter(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [part[c] for c in _EDGES.names[2:]] + [pa.array(np.full(part.num_rows, flag))], schema=_MARKS)


def repeated_spans(docs: DataFrame, span: int = 35) -> DataFrame:
    """``doc``, ``version`` and ``spans`` (first word and end) of what repeats in each text."""
    found = text_edges(docs, span)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["node", "edge", "doc", "start"]  # cut between documents: common passages spread
    marks = materialize(materialize(found).repartitionByRange(parts, *order)
                        .sortWithinPartitions(*order).mapInArrow(
        _sort_out, "doc long, version long, start int, windows int, check boolean"))
    checks = marks.where("check").groupBy("doc", "version").agg(
        F.collect_set(F.struct("start", "windows")).alias("runs"))
    texts = docs.where("text IS NOT NULL").select(
        *[c.alias(n) for n, c in _row_key(docs).items()], F.col("text").cast("binary").alias("text"))

    def windows(batches):
        seen = WordHashes()
        for b in batches:
            for doc, version, text, runs in zip(*(b[c].to_pylist() for c in ("doc", "version", "text", "runs"))):
                codes = _codes(text.split(), seen)
                at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs])
                h, g = (Rolling(codes, base).of(at, at + span).view(np.int64) for base in _BASES)
                yield batch(_WINDOWS, h=h, g=g, doc=np.full(len(at), doc),
                            version=np.full(len(at), version), start=at.astype(np.int32))

    compared = materialize(texts.join(checks, ["doc", "version"]).mapInArrow(
        windows, "h long, g long, doc long, version long, start int"))
    twice = materialize(compared.groupBy("h", "g").agg(F.count("*").alias("n")).where("n > 1").select("h", "g"))
    single = compared.join(twice, ["h", "g"]).select("doc", "version", "start", F.lit(1).alias("windows"))
    return (marks.where("NOT check").select("doc", "version", "start", "windows").union(single)
            .groupBy("doc", "version").agg(F.collect_set(F.struct(
                "start", (F.col("start") + F.col("windows") + span - 1).alias("end"))).alias("spans")))


def drop_repeated_spans(docs: DataFrame, span: int = 35) -> DataFrame:
    """``docs`` without the words of any ``span``-word window that also starts elsewhere.

    Every copy goes, the first included; a window may repeat within its own document.
    All columns stay; ``text`` holds the kept words joined by single spaces (null: empty), and
    ``n_words`` and ``n_removed`` are added (they replace columns of those names).
    Texts shorter than a window lose nothing.  Two equal rows are copies of each other.
    """
    spans = materialize(repeated_spans(docs, span)).withColumnsRenamed({"doc": "_doc", "version": "_version", "spans": "_spans"})
    key = _row_key(docs)
    joined = docs.join(spans, (key["doc"] == spans["_doc"]) & (key["version"] == spans["_version"]), "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text, spans):
        import pandas as pd

        rows = []
        for t, found in zip(text, spans):
            words = t.split() if t is not None else []
            gone = 0
            n = len(words)
            if found is not None:
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, [s["start"] for s in found], 1)
                np.add.at(edge, [s["end"] for s in found], -1)
                stays = edge.cumsum()[:n] == 0
                gone = n - int(stays.sum())
                words = [w for w, s in zip(words, stays.tolist()) if s]
            rows.append((b" ".join(words).decode(), n, gone))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return (joined.withColumn("_cut", cut(F.col("text").cast("binary"), "_spans"))
            .withColumns({c: F.col(f"_cut.{c}") for c in ("text", "n_words", "n_removed")})
            .drop("_doc", "_version", "_spans", "_cut"))
