"""Helpers for reading landed and materialised tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in rows, that a join may broadcast.  Larger sides are joined
# by shuffle, where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS_CONF = "jsonloom.broadcast.maxRows"
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (by default the broadcast limit).

    Meant for materialised tables, whose count Parquet answers from footers.
    """
    spark = df.sparkSession
    limit = max_rows or int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(BROADCAST_MAX_ROWS)))
    return df.count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its counted size is at most ``max_rows``."""
    return F.broadcast(df) if small_enough(df, max_rows) else df
