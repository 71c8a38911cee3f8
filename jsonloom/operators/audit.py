"""Integrity audits: key, reference and column rules as counting jobs.

Parquet tables do not enforce keys, so each rule is a query that counts the
rows breaking it.  Every rule appears in the result, with 0 when it holds.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_rule(rule: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("n_violations")).select(
        F.lit(rule).alias("rule"), "n_violations")


def count_where(rule: str, df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias("n_violations")).select(
        F.lit(rule).alias("rule"), "n_violations")


def repeated_keys(rule: str, df: DataFrame, keys: Sequence[str], skip_null: bool = True) -> DataFrame:
    """Rows whose key occurs more than once, every such row counted."""
    rows = df
    if skip_null:
        rows = rows.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                      .cast("long").alias("n_violations")).select(F.lit(rule).alias("rule"), "n_violations")


def orphans(rule: str, child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent."""
    refs = child.filter(F.col(fk).isNotNull()).select(F.col(fk).alias("_fk"))
    keys = parent.select(F.col(pk).alias("_fk")).distinct()
    return count_rule(rule, refs.join(keys, "_fk", "left_anti"))


def report(spark: SparkSession, parts: Sequence[DataFrame]) -> DataFrame:
    """Union the one-row results of the rules."""
    return reduce(lambda a, b: a.unionByName(b), parts)
