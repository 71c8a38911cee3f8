"""Row generators over JSON lists and objects.

An empty or NULL input produces no rows, so its parent row disappears, as
with the set-returning JSON functions of SQL databases.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.functions.json import as_array, as_object


def elements(df: DataFrame, v: Column | str, keep: Sequence[str | Column] = (),
             pos: str = "pos", value: str = "value") -> DataFrame:
    """One row per list element with its zero-based position (``json_array_elements``)."""
    col = F.col(v) if isinstance(v, str) else v
    return df.select(*keep, F.posexplode(as_array(col)).alias(pos, value)).withColumn(
        pos, F.col(pos).cast("int"))


def members(df: DataFrame, v: Column | str, keep: Sequence[str | Column] = (),
            key: str = "key", value: str = "value") -> DataFrame:
    """One row per top-level object member (``json_each``); keys sorted by bytes."""
    col = F.col(v) if isinstance(v, str) else v
    return df.select(*keep, F.explode(as_object(col)).alias(key, value))


def zip_unnest(df: DataFrame, arrays: dict[str, Column], keep: Sequence[str | Column] = (),
               pos: str = "n") -> DataFrame:
    """Advance several lists together, one row per position (not a cross product).

    Shorter lists are padded with NULL.  ``pos`` numbers the rows from 1.
    """
    names = list(arrays)
    zipped = F.arrays_zip(*[arrays[n].alias(n) for n in names])
    exploded = df.select(*keep, F.posexplode(zipped).alias("_i", "_z"))
    return exploded.select(*[c for c in exploded.columns if c not in ("_i", "_z")],
                           (F.col("_i") + 1).cast("int").alias(pos),
                           *[F.col(f"_z.{n}").alias(n) for n in names])
