"""Surrogate keys and ranks without a single-partition window.

A global ``row_number`` moves every row into one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on partitioning.
Both helpers here materialise the rows with their partition tag, count rows
per partition (a table as small as the number of partitions), and add each
partition's offset.  Only that tiny table is ever broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.session import materialize

_P, _M, _W, _BEFORE, _OFF = "_part", "_mono", "_weight", "_before", "_offset"


def _offsets(totals: DataFrame, total_col: str) -> DataFrame:
    """Exclusive running total per partition tag over a table of partition totals."""
    w = Window.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        _P, F.coalesce(F.sum(total_col).over(w), F.lit(0)).alias(_OFF)))


def dense_ids(df: DataFrame, id_col: str = "id", start: int | Column = 0) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1 .. start + n`` without gaps.

    The order is arbitrary but fixed once assigned.  Ids derive from each
    row's partition and position, so these must not change when a task is
    recomputed or when executors join: the rows are always written once
    (``materialize``), with their partition and position, before they are counted.
    """
    tagged = materialize(df.withColumn(_P, F.spark_partition_id())
                         .withColumn(_M, F.monotonically_increasing_id()))
    totals = tagged.groupBy(_P).agg(F.count(F.lit(1)).alias("_n"))
    local = F.col(_M) - F.shiftleft(F.col(_P).cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(_offsets(totals, "_n"), _P)
            .withColumn(id_col, (start_col + F.col(_OFF) + local + 1).cast("long"))
            .drop(_P, _M, _OFF))


def prefix_sum(df: DataFrame, order: Sequence[Column], weight: Column | None = None,
               out_col: str = "before", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the total ``weight`` of all rows before each row in ``order``.

    ``order`` must be a total order.  Rows are range-partitioned by it (Spark
    samples the boundaries, so hot values spread over tasks), written once,
    summed within each range, and offset by the totals of earlier ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w_col = weight if weight is not None else F.lit(1)
    ranged = (df.withColumn(_W, w_col.cast("long"))
                .repartitionByRange(n, *order)
                .withColumn(_P, F.spark_partition_id()))
    ranged = materialize(ranged)
    totals = ranged.groupBy(_P).agg(F.sum(_W).alias("_n"))
    within = Window.partitionBy(_P).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn(_BEFORE, F.coalesce(F.sum(_W).over(within), F.lit(0)))
            .join(_offsets(totals, "_n"), _P)
            .withColumn(out_col, (F.col(_BEFORE) + F.col(_OFF)).cast("long"))
            .drop(_P, _W, _BEFORE, _OFF))


def number_in_order(df: DataFrame, order: Sequence[Column], id_col: str = "row_id",
                    start: int = 0) -> DataFrame:
    """Number rows ``start + 1 ..`` following the total order ``order``."""
    return (prefix_sum(df, order, out_col="_b")
            .withColumn(id_col, (F.col("_b") + F.lit(start) + 1).cast("long")).drop("_b"))


def rank_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            rank_col: str = "rank") -> DataFrame:
    """SQL ``rank()`` over the whole table, computed without one big partition.

    Rows are first counted per distinct key (partial aggregation absorbs hot
    keys); the rank of a key is one plus the rows of all earlier keys.
    ``order`` are sort expressions over the ``keys`` columns.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = prefix_sum(counted, order, weight=F.col("_cnt"), out_col="_b").select(
        *[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
        (F.col("_b") + 1).cast("int").alias(rank_col))
    cond = [F.col(k).eqNullSafe(F.col(f"_rk{i}")) for i, k in enumerate(keys)]
    return df.join(ranked, cond, "inner").drop(*[f"_rk{i}" for i in range(len(keys))])
