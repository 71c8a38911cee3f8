"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Fingerprints within ``radius`` bits of each other agree on at least two of
``radius + 2`` bit ranges, so each pair of ranges is a table of buckets in which
every link is found.  Inside a task, the bucket-sorted fingerprints are stored
as bit planes: lane i of plane b is bit b of row i.  XOR with the planes
shifted by d lanes compares every row with its d-th successor at once; a
carry-save counter sums the differing bits of 64 rows per machine word, and
words whose rows have all passed the radius are abandoned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.graphs import Groups, components
from jsonloom.llm.tables import batch, stored_side, text_bytes
from jsonloom.session import materialize

BLOCK = 4096  # rows of one bucket that a group compares; larger buckets are dealt in blocks
WORDS = 1 << 14  # machine words that one step of the comparison touches
_PRINTS = pa.schema([("doc_id", pa.int64()), ("bits", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of one text: a bit is 1 if set in over half the shingle hashes."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(ends)
    for k in range(0, n, 65536):
        hashes = np.array([digest(joined[s:e], 42) for s, e in
                           zip(starts[k:k + 65536], ends[k:k + 65536])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""

    def run(batches):
        for b in batches:
            bits = np.array([fingerprint(t, shingle) for t in b["text"].to_pylist()], np.uint64)
            yield batch(_PRINTS, doc_id=b["doc_id"], bits=bits.view(np.int64))

    return text_bytes(docs).mapInArrow(run, "doc_id long, bits long")


def bucket_keys(bits, radius: int):
    """One long per table: the table's number above the bits of two ranges."""
    edges = [64 * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    both = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    return F.array(*[F.xxhash64(F.lit(t), bits.bitwiseAND(F.lit(m).cast("long")))
                     for t, m in enumerate(signed)])


def link_rows(bits: np.ndarray, key: np.ndarray, radius: int) -> Groups:
    """Group the rows of equal key whose bits differ in ``radius`` places at most.

    ``key`` is sorted, so the rows of a bucket are neighbours.
    """
    n = len(bits)
    groups = Groups(n)
    if n < 2:
        return groups
    last = np.flatnonzero(np.r_[key[1:] != key[:-1], True])
    left = np.zeros(-(-n // 64) * 64, np.int64)  # rows from here to the bucket's end
    left[:n] = np.repeat(last + 1, np.diff(np.r_[-1, last])) - np.arange(n)
    left = left.reshape(-1, 64)
    longest = left.max(axis=1)
    order = np.argsort(-longest, kind="stable")
    ranked = -longest[order]
    room = int(-ranked[0]) // 64 + 2
    planes = np.zeros((64, len(left) + room), np.uint64)
    spread = np.zeros((len(left) * 64, 8), np.uint8)
    spread[:n] = bits.astype("<u8").view(np.uint8).reshape(-1, 8)
    for b in range(64):
        lane = (spread[:, b // 8] >> (b % 8)) & 1
        planes[b, :len(left)] = np.packbits(lane, bitorder="little").view("<u8")
    counters = radius.bit_length()
    start = (1 << counters) - 1 - radius  # so that a count past the radius overflows
    full, none = np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0)
    d = 1
    while (active := int(np.searchsorted(ranked, -d, side="left"))) > 0:
        steps = np.arange(d, d + max(1, min(WORDS // active, int(-ranked[0]) - d)))
        d = int(steps[-1]) + 1
        at, by = np.tile(order[:active], len(steps)), np.repeat(steps, active)
        mask = np.packbits(left[at] > by[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        at, by, over = at[mask != 0], by[mask != 0], ~mask[mask != 0]
        count = [np.full(len(at), full if start >> c & 1 else none) for c in range(counters)]
        for b in range(64):
            if b % 8 == 0 and b:
                alive = over != full
                if not alive.all():
                    at, by, over = at[alive], by[alive], over[alive]
                    count = [c[alive] for c in count]
                if not len(at):
                    break
            if b % 8 == 0:
                to, r = at + by // 64, (by % 64).astype(np.uint64)
                back = np.uint64(63) - r
            row = planes[b]
            carry = row[at] ^ ((row[to] >> r) | ((row[to + 1] << back) << np.uint64(1)))
            for c in count:
                held = c & carry
                c ^= carry
                carry = held
            over |= carry
        if len(at) and (near := over != full).any():
            lanes = np.unpackbits((~over[near]).view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little")
            word, lane = np.nonzero(lanes)
            i = at[near][word] * 64 + lane
            groups.merge(i, i + by[near][word])
    return groups


def fingerprint_links(prints: DataFrame, radius: int = 3, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``bits`` and an id ``rep`` for each.  A bucket of
    more than ``block`` rows is cut into blocks, and every two of its blocks
    meet in a group of their own.  Each task returns one link per row and group
    at most, enough to connect what it found.
    """
    keyed = prints.select("rep", "bits", F.explode(bucket_keys(F.col("bits"), radius)).alias("key"))
    crowded = stored_side(keyed.groupBy("key").agg(F.count("*").alias("rows"))
                          .where(F.col("rows") > block)
                          .select("key", F.ceil(F.col("rows") / block).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda k: F.least(k, own) * F.col("parts") + F.greatest(k, own)))
    dealt = (keyed.join(crowded, "key", "left").select("rep", "bits", "key", F.explode(meets).alias("pair"))
             .select("rep", "bits", F.xxhash64("key", "pair").alias("key")))

    def run(batches):
        held: list[pa.RecordBatch] = []
        size = 0

        def linked(rows: pa.Table):
            rep, bits, key = (rows[c].to_numpy() for c in ("rep", "bits", "key"))
            a, b = link_rows(bits.view(np.uint64), key, radius).links(rep)
            return batch(_LINKS, a=a, b=b)

        for b in batches:  # cut between buckets, so that memory stays bounded
            held.append(b)
            size += b.num_rows
            if size >= 16 * block:
                rows = pa.Table.from_batches(held)
                key = rows["key"].to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield linked(rows.slice(0, cut))
                held, size = rows.slice(cut).to_batches(), len(key) - cut
        if size:
            yield linked(pa.Table.from_batches(held))

    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``radius`` bits or fewer.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over links, the document
    itself included.  Null, empty and blank texts have fingerprint zero and
    link like any other.  Rows that repeat an id repeat its result; a null id
    never names a component.  An empty table gives an empty result.  Columns
    other than ``doc_id`` and ``text`` are not looked at.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("rep")))
    named = distinct.where("rep IS NOT NULL")
    joined = components(fingerprint_links(named, radius))
    of = materialize(distinct.join(joined, distinct.rep == joined.node, "left").select(
        "bits", F.coalesce("component", "rep").alias("component_id")))
    return prints.join(of, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
