"""Table-level steps of a wrangling job: insert by column name, empty copies,
retyping, and named tables in the catalog."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def insert_select(target_schema: StructType, rows: DataFrame, path: str,
                  defaults: Mapping[str, Column] | None = None) -> None:
    """``INSERT INTO t (cols) SELECT ...``: append ``rows`` to the table at ``path``.

    Columns are matched by name; target columns the rows lack take their
    default or NULL, and every value is cast to the target type (ANSI casts,
    so a value that does not fit fails the insert).
    """
    defaults = defaults or {}
    cols = []
    for f in target_schema.fields:
        if f.name in rows.columns:
            value = F.col(f.name)
        else:
            value = defaults.get(f.name, F.lit(None))
        cols.append(value.cast(f.dataType).alias(f.name))
    rows.select(*cols).write.mode("append").parquet(path)


def clone_schema(df: DataFrame) -> DataFrame:
    """``CREATE TABLE n (LIKE t)``: an empty table with the columns of ``df``."""
    return df.limit(0)


def retype_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``ALTER COLUMN c SET DATA TYPE``: cast the named columns, keep the rest."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def save_table(spark: SparkSession, df: DataFrame, database: str, name: str,
               location: str) -> DataFrame:
    """Store ``df`` as table ``database.name`` at ``location`` and read it back.

    The database is created when missing; an existing table of that name is
    an error, so a run never replaces a table another job reads.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    df.write.option("path", location).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")
