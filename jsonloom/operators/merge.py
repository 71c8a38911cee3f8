"""De-duplication, upserts and column back-fills as DataFrame jobs.

Plain Parquet tables have no MERGE or UPDATE.  Each operation here writes a
new table version from the old one and the change set; the old version is
never overwritten while the plan still reads it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str, max_broadcast_rows: int | None = None) -> DataFrame:
    """Keep one row of each group of identical rows that share ``key``.

    Only the key column is shuffled to find repeated keys; rows whose key is
    unique pass through without moving.  The repeated keys are broadcast when
    their counted number is within the broadcast limit, else joined by
    shuffle; only the repeated rows themselves are de-duplicated by shuffle.
    """
    from jsonloom.session import materialize
    from jsonloom.sources.tables import broadcast_if_small
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
                .filter(F.col("_copies") > 1).select(key))
    repeated = broadcast_if_small(materialize(repeated), max_broadcast_rows)
    single = df.join(repeated, key, "left_anti")
    copies = df.join(repeated, key, "left_semi").dropDuplicates([key])
    return single.unionByName(copies)


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *,
                 highest: bool, count_as: str | None = None) -> DataFrame:
    """Keep one row per key: the lowest (or highest) by ``order``.

    Uses ``min``/``max`` over a struct that leads with the order columns, so
    Spark combines rows map-side before the shuffle and a hot key costs no
    more than any other.  Ties on ``order`` go to the full row value.
    """
    others = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in others])
    agg = F.max(ordered) if highest else F.min(ordered)
    aggs = [agg.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    out = [*keys, *[F.col(f"_best.{c}").alias(c) for c in others]]
    if count_as:
        out.append(count_as)
    return picked.select(*out)


def upsert_latest(spark: SparkSession, stored: DataFrame | None, changes: DataFrame,
                  keys: Sequence[str], order: Sequence[str], target: str) -> DataFrame:
    """Merge ``changes`` into ``stored`` keeping the greatest ``order`` per key.

    The merged table is written to the new location ``target`` and returned.
    Merging in any number of batches gives the same table as one merge.
    """
    both = changes if stored is None else stored.unionByName(changes)
    merged = pick_per_key(both, keys, [F.col(c) for c in order], highest=True)
    merged.write.parquet(target)
    return spark.read.parquet(target)


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str],
                updates: dict[str, Column]) -> DataFrame:
    """``UPDATE target SET col = expr FROM source WHERE keys match``.

    Matched rows take the new values, even NULL ones; unmatched rows keep
    their old values, or NULL for columns the target lacks.  ``source`` must
    hold at most one row per key.
    """
    src = source.select(*on, *[e.alias(f"_new_{c}") for c, e in updates.items()],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(on), "left")
    cols = []
    for c in target.columns:
        cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                    if c in updates else F.col(c))
    cols += [F.col(f"_new_{c}").alias(c) for c in updates if c not in target.columns]
    return joined.select(*cols)


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``ALTER TABLE ADD COLUMN``: typed NULL columns."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items()})
