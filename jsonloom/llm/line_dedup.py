"""Removal of lines that many documents share, keeping one document's copy.

Line hashes are range-partitioned and sorted by hash, then by document from
the largest id down.  Each task streams its range once: the first document of a
hash keeps its lines, the others lose theirs if there are enough documents.
Because the ranges are cut between documents, a very common line spreads
over many tasks; only hashes at a cut need the totals of their neighbours.  The result is a small bitmap per document; no text is
sorted.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from jsonloom.llm.tables import WHITE_SPACE, batch
from jsonloom.session import materialize

_LINES = pa.schema([("h", pa.int64()), ("g", pa.int64()), ("doc_id", pa.int64()),
                    ("version", pa.int64()), ("line", pa.int32())])
_FOUND = pa.schema([*_LINES, ("kind", pa.int8())])
DROPPED, OPEN, TOTAL = 0, 1, 2
_STRIP = WHITE_SPACE.encode()


def line_hashes(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """A row per line of at least ``min_chars`` characters once stripped.

    ``h`` and ``g`` are the halves of the 128-bit hash of the stripped line
    with A-Z lower-cased; ``version`` tells apart different texts of one id.
    """

    def run(batches):
        for b in batches:
            hashes, docs_, versions, lines = [], [], [], []
            for doc, version, text in zip(*(b[c].to_pylist() for c in ("doc_id", "version", "text"))):
                n = 0
                for at, line in enumerate(text.split(b"\n")):
                    key = line.strip(_STRIP).lower()
                    if len(key) >= min_chars and len(key.decode("utf-8", "replace")) >= min_chars:
                        hashes.append(xxhash.xxh3_128_digest(key))
                        lines.append(at)
                        n += 1
                docs_ += [doc] * n
                versions += [version] * n
            both = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield batch(_LINES, h=np.ascontiguousarray(both[:, 0]), g=np.ascontiguousarray(both[:, 1]),
                        doc_id=docs_, version=versions, line=lines)

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"),
        F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "h long, g long, doc_id long, version long, line int")


def _stream(min_docs: int):
    """Decide the lines of a sorted range, a stretch of rows at a time.

    A hash that lies inside a stretch is settled at once: its first document keeps
    its lines.  The hashes at a stretch's ends may go on in its neighbours, so their rows are
    passed on as open, with the documents counted here and the largest id.
    """

    def run(batches):
        last = None
        for b in batches:
            if not b.num_rows:
                continue
            h, g, doc = (b[c].to_numpy() for c in ("h", "g", "doc_id"))
            new = np.r_[True, (h[1:] != h[:-1]) | (g[1:] != g[:-1])]
            other = new | np.r_[True, doc[1:] != doc[:-1]]
            other[0] = last != (h[0], g[0], doc[0])  # else this document was counted before the cut
            last = (h[-1], g[-1], doc[-1])
            starts = np.flatnonzero(new)
            of, docs = np.cumsum(new) - 1, np.add.reduceat(other.astype(np.int64), starts)
            is_open = (of == 0) | (of == of[-1])
            gone = ~is_open & (docs[of] >= min_docs) & (doc != doc[starts][of])
            for rows, kind in ((gone, DROPPED), (is_open, OPEN)):
                part = b.filter(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(part.num_rows, kind, np.int8))], schema=_FOUND)
            ends = sorted({0, len(starts) - 1})
            at = starts[ends]
            yield batch(_FOUND, h=h[at], g=g[at], doc_id=doc[at], version=np.zeros(len(at), np.int64),
                        line=docs[ends].astype(np.int32), kind=np.full(len(at), TOTAL, np.int8))

    return run


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``version`` and ``line`` number of every line to remove."""
    lines = materialize(line_hashes(docs, min_chars))
    order = ["h", "g", F.desc("doc_id")]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .mapInArrow(_stream(min_docs), "h long, g long, doc_id long, "
                                    "version long, line int, kind byte"))
    shared = materialize(found.where(F.col("kind") == TOTAL).groupBy("h", "g").agg(
        F.sum("line").alias("docs"), F.max("doc_id").alias("top")).where(F.col("docs") >= min_docs))
    late = found.where(F.col("kind") == OPEN).join(shared, ["h", "g"]).where(
        F.col("doc_id") < F.col("top"))
    columns = ["doc_id", "version", "line"]
    return found.where(F.col("kind") == DROPPED).select(columns).union(late.select(columns))


@F.pandas_udf(BinaryType())
def _pack(lines: pd.Series) -> pd.Series:
    def keep(dropped):
        bits = np.ones((int(dropped.max()) // 8 + 1) * 8, np.uint8)
        bits[dropped] = 0
        return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)

    return lines.map(keep)


@F.pandas_udf(StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def lines(t, k):
        if t is None or k is None:
            return t
        bits = np.unpackbits(np.frombuffer(zlib.decompress(k), np.uint8), bitorder="little")
        gone = set(np.flatnonzero(bits == 0).tolist())
        split = t.split("\n")
        return "\n".join(x for i, x in enumerate(split) if i not in gone)

    return pd.Series([lines(t, k) for t, k in zip(text, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Per document that loses lines: ``n_dropped`` and the bitmap ``keep``.

    Bit i of the decompressed bitmap is 1 if line i stays; lines past its end
    stay too.  ``version`` is the hash of the text that the bitmap belongs to.
    """
    return (dropped_lines(docs, min_chars, min_docs).groupBy("doc_id", "version")
            .agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "version", F.size("lines").cast("long").alias("n_dropped"),
                    _pack("lines").alias("keep")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines count as equal when they match once stripped and with A-Z lower-cased.
    The document with the largest id keeps all its copies.  All columns stay,
    ``text`` holds the kept lines, and ``n_dropped`` is added (it replaces a
    column of that name).  Documents with a null id or text neither count nor
    change.  Rows that repeat an id count as one document.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version"),
        F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    joined = docs.join(bitmaps, (docs.doc_id == bitmaps._doc)
                       & (F.xxhash64(docs.text) == bitmaps._version), "left")
    kept = joined.withColumn("text", _kept("text", "_keep")).withColumn(
        "n_dropped", F.coalesce("_dropped", F.lit(0)).cast("long"))
    return kept.drop("_doc", "_version", "_dropped", "_keep")
