"""Surrogate keys and ranks: gap-free, order-faithful and independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jsonloom.operators.ids import dense_ids, number_in_order, prefix_sum, rank_by


def _frame(spark, parts):
    rng = random.Random(7)
    data = [(i, rng.choice([None, 1, 2, 3]), rng.choice(["a", "b", None])) for i in range(300)]
    return spark.createDataFrame(data, "k long, g int, s string").repartition(parts)


def test_dense_ids_are_gap_free(spark):
    ids = sorted(r.id for r in dense_ids(_frame(spark, 5), start=10).collect())
    assert ids == list(range(11, 311))


def test_numbering_follows_order_under_any_partitioning(spark):
    for parts in (1, 3, 8):
        got = {r.k: r.row_id for r in number_in_order(_frame(spark, parts),
                                                        [F.col("k").desc()]).collect()}
        assert got == {k: 300 - k for k in range(300)}


def test_weighted_prefix_sum(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(50)], "k long, w long").repartition(6)
    got = {r.k: r.before for r in prefix_sum(df, [F.col("k")], weight=F.col("w")).collect()}
    assert got == {k: sum(j % 4 for j in range(k)) for k in range(50)}


def test_rank_matches_sql_rank(spark):
    df = _frame(spark, 4)
    order = [F.col("g").desc_nulls_first(), F.col("s").asc_nulls_last()]
    got = sorted((r.k, r.rank) for r in rank_by(df, ["g", "s"], order).collect())
    rows = df.collect()

    def key(r):
        return (0 if r.g is None else 1, -(r.g or 0), r.s is None, r.s or "")
    want = sorted((r.k, 1 + sum(1 for o in rows if key(o) < key(r))) for r in rows)
    assert got == want


def test_table_steps(spark, tmp_path):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    from jsonloom.operators.tables import clone_schema, insert_select, retype_columns
    target = StructType([StructField("a", IntegerType()), StructField("b", StringType()),
                         StructField("c", StringType())])
    rows = spark.createDataFrame([("7", "x")], "a string, b string")
    insert_select(target, rows, str(tmp_path / "t"), defaults={"c": F.lit("d")})
    back = spark.read.parquet(str(tmp_path / "t"))
    assert [tuple(r) for r in back.collect()] == [(7, "x", "d")]
    assert clone_schema(back).count() == 0 and clone_schema(back).schema == back.schema
    assert retype_columns(back, {"a": "string"}).schema["a"].dataType == StringType()
