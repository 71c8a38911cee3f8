"""Changes in time order, for keys with any number of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.session import materialize

_P, _PREV, _NEW = "_part", "_previous", "_changed"


def revisions(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """The rows whose ``value`` differs from that of the row before, per ``key`` in ``order``.

    Adds ``revision`` (from 1) and ``previous``, the ``order`` columns of the row before (NULL for the first).
    ``key`` and ``order`` must identify a row.

    A window over each key would put all versions of a busy key into one task.  Rows are range-partitioned by
    key and order instead, so such a key spans partitions; each partition then needs only the last row of
    the one before it, and the number of changes its first key had earlier: two tables of one row a partition.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(df.repartitionByRange(n, key, *order).withColumn(_P, F.spark_partition_id()))
    version = F.struct(*[F.col(c) for c in order], F.col(value).alias("_value"))
    by_part = Window.orderBy(_P)
    ends = rows.groupBy(_P).agg(F.max(F.struct(F.col(key).alias("_key"), version.alias("_version"))).alias("_end"))
    ends = ends.select(_P, F.lag("_end").over(by_part).alias("_end"))
    within = Window.partitionBy(_P, key).orderBy(*order)
    previous = F.coalesce(F.lag(version).over(within), F.when(F.col("_end._key") == F.col(key), F.col("_end._version")))
    changed = rows.join(F.broadcast(ends), _P).withColumn(_PREV, previous).where(
        F.col(_PREV).isNull() | (F.col(f"{_PREV}._value") != F.col(value)))
    changed = materialize(changed.drop("_end"))

    # Changes of a partition's last key in it and in earlier partitions: where the next one goes on counting.
    counts = changed.groupBy(_P, key).agg(F.count("*").alias("_n"))
    last = rows.groupBy(_P).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    last = last.join(counts, (last[_P] == counts[_P]) & (F.col("_last") == F.col(key)), "left").select(
        last[_P], "_first", "_last", F.coalesce("_n", F.lit(0)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("_last").orderBy(_P))
    carried = last.withColumn("_sum", so_far).select(
        _P, F.lag(F.struct("_last", "_sum")).over(by_part).alias("_before")).where("_before IS NOT NULL")
    number = F.row_number().over(within) + F.when(F.col("_before._last") == F.col(key), F.col("_before._sum")).otherwise(0)
    return (changed.join(F.broadcast(carried), _P, "left").withColumn("revision", number.cast("int"))
            .withColumn("previous", F.when(F.col(_PREV).isNotNull(), F.struct(*[F.col(f"{_PREV}.{c}").alias(c) for c in order])))
            .drop(_P, _PREV, "_before"))
