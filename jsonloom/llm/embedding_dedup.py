"""Near-duplicate vectors by p-stable hashing and exact cosines.

Normalised vectors are projected on random normal directions; each projection is
shifted, divided into cells of equal width, and a table's bucket is the tuple of its
cells.  Vectors of cosine c lie sqrt(2 - 2c) apart, which fixes how often
they share a cell.  The number of projections follows the number of vectors, so
that buckets keep their size, and the number of tables follows from the
wanted recall.  Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.graphs import Groups, components
from jsonloom.llm.tables import batch, stored_side
from jsonloom.session import materialize

WIDTH = 1.5
BLOCK = 1024  # rows of one bucket that a group compares; larger buckets are dealt in blocks
_FOUND = pa.schema([("rep", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def same_cell(distance: float, width: float = WIDTH) -> float:
    """The chance that two points ``distance`` apart share one projection's cell."""
    t = width / distance
    return erf(t / sqrt(2)) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


def plan_tables(vectors: int, cosine: float, recall: float, bucket: int = 64) -> tuple[int, int]:
    """Projections per table and tables for ``vectors``, from the theory of the method."""
    near, far = same_cell(sqrt(2 - 2 * cosine)), same_cell(sqrt(2))
    projections = max(2, ceil(log(max(vectors / bucket, 1)) / -log(far)))
    return projections, ceil(log(1 - recall) / log(1 - near ** projections))


def bucket_numbers(unit: np.ndarray, projections: int, tables: int, seed: int) -> np.ndarray:
    """A 64-bit bucket number per row and table."""
    random = np.random.default_rng(seed)
    lines = random.standard_normal((unit.shape[1], tables * projections))
    shifts = random.uniform(0, WIDTH, tables * projections)
    cells = np.floor((unit @ lines + shifts) / WIDTH).astype(np.int64).reshape(-1, tables, projections)
    mix = random.integers(1, 1 << 62, (tables, projections)) * 2 + 1
    return (cells * mix).sum(axis=2) + np.arange(tables)


def _unit(vectors: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.98,
                 seed: int = 42) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``cosine`` or more.

    Takes ``vec_id``, ``embedding`` and ``label``; returns per row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable over links, itself included) and ``kept``, whether the row is
    the one that stays.  No link is below ``cosine``; a pair exactly at it is found with
    a probability of ``recall``, closer ones more surely, equal vectors always.  Vectors that are
    null, empty or zero, that hold null or non-finite components, or that have
    no label link with nothing.  Vectors of other lengths never link.
    """
    valid = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
             & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v)
                        & (F.abs(v) < float("inf")))
             & F.exists("embedding", lambda v: v != 0))
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("string").alias("label")).withColumn("valid", F.coalesce(valid, F.lit(False)))
    named = rows.withColumns({"h": F.xxhash64("label", "embedding"),
                              "g": F.xxhash64("embedding", F.lit(seed), "label")})
    classes = materialize(named.where("valid").groupBy("h", "g").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"), F.first("label").alias("label")))
    projections, tables = plan_tables(classes.count(), cosine, recall)

    def key(batches):
        for b in batches:
            size = np.diff(b["embedding"].offsets.to_numpy())
            for n in np.unique(size):
                part = b.filter(pa.array(size == n))
                keys = bucket_numbers(_unit(part["embedding"], part.num_rows), projections, tables, seed)
                yield pa.RecordBatch.from_arrays(
                    [part["rep"], part["copies"], part["embedding"], part["label"],
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables), pa.int32()),
                                              pa.array(keys.ravel()))],
                    ["rep", "copies", "embedding", "label", "keys"])

    hashed = materialize(classes.select("rep", "copies", "embedding", "label").mapInArrow(
        key, "rep long, copies long, embedding array<double>, label string, keys array<long>"))
    bucket = F.xxhash64("label", F.size("embedding"), "table", "number")
    placed = hashed.select("*", F.posexplode("keys").alias("table", "number")).withColumn("key", bucket)
    crowded = stored_side(placed.groupBy("key").agg(F.count("*").alias("rows"))
                          .where(F.col("rows") > BLOCK)
                          .select("key", F.ceil(F.col("rows") / BLOCK).cast("int").alias("parts")))
    own = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("rep"), "parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (placed.join(crowded, "key", "left").withColumn("own", own)
             .withColumn("other", F.explode(meets))
             .select("rep", "copies", F.col("embedding").cast("array<float>").alias("embedding")
                     if dict(vectors.dtypes)["embedding"] == "array<float>" else "embedding",
                     "keys", "table", "own",
                     F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
                     (F.col("own") == F.col("other")).alias("alone")))

    def compare(rows: pa.Table):
        rep, copies, table, own, group = (rows[c].to_numpy() for c in ("rep", "copies", "table", "own", "key"))
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(rep), -1)
        mixed = ~rows["alone"].to_numpy()
        groups, links = Groups(len(rep)), np.zeros(len(rep), np.int64)
        bounds = np.r_[0, np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)]
        unit = _unit(rows["embedding"], len(rep))
        for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for k in range(s, e if e - s > 1 else s, 256):
                i, j = np.nonzero(unit[k:min(k + 256, e)] @ unit[s:e].T >= cosine)
                i, j = i + k, j + s
                apart = (i != j) & ~((own[i] == own[j]) & mixed[i])
                i, j = i[apart], j[apart]
                if len(i):
                    groups.merge(i, j)
                    # A pair counts in the first table where it meets.
                    first = np.ones(len(i), bool)
                    for t in range(int(table[s])):
                        first &= keys[i, t] != keys[j, t]
                    np.add.at(links, i[first], copies[j[first]])
        a, b = groups.links(rep)
        some = links > 0
        return batch(_FOUND, rep=np.r_[rep[some], a], links=np.r_[links[some], np.zeros(len(a), np.int64)],
                     root=np.r_[rep[some], b])

    def by_length(rows: pa.Table):
        length = np.diff(rows["embedding"].combine_chunks().offsets.to_numpy())
        for n in np.unique(length):  # a bucket holds vectors of one length
            yield compare(rows.filter(pa.array(length == n)).combine_chunks())

    def run(batches):
        held: list[pa.RecordBatch] = []
        size = 0
        for b in batches:  # cut between buckets, so that memory stays bounded
            held.append(b)
            size += b.num_rows
            if size >= 8 * BLOCK:
                rows = pa.Table.from_batches(held)
                group = rows["key"].to_numpy()
                cut = int(np.searchsorted(group, group[-1]))
                if cut:
                    yield from by_length(rows.slice(0, cut).combine_chunks())
                held, size = rows.slice(cut).to_batches(), len(group) - cut
        if size:
            yield from by_length(pa.Table.from_batches(held))

    found = materialize(dealt.repartition("key").sortWithinPartitions("key").mapInArrow(
        run, "rep long, links long, root long"))
    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    results = materialize(classes.select("h", "g", "rep", "copies").join(linked, "rep", "left")
                          .join(joined, F.col("rep") == joined.node, "left")
                          .select("h", "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                  F.coalesce("component", "rep").alias("component_id")))
    plain = named.select("vec_id", F.when(F.col("valid"), F.col("h")).alias("h"),
                         F.when(F.col("valid"), F.col("g")).alias("g"))
    return plain.join(results, ["h", "g"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
