"""Stored tables that grow by loads.

A load writes each table's new rows as a segment, a folder of Parquet files, and then one commit record that
names all segments of all tables.  Readers follow the latest record, so they see a load whole or not at all, and
what a stopped load left behind is never read.  One load runs at a time.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.operators.ids import number_in_order
from jsonloom.operators.merge import pick_per_key
from jsonloom.session import configure, path_exists

LOAD = "load_no"  # the load that wrote a row


@dataclass
class Load:
    """A load in progress: the stored state it builds on, and the segments it adds."""

    number: int
    batches: list[str]
    segments: dict[str, list[str]] = field(default_factory=dict)


class StoredTables:
    """The tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = configure(spark), folder
        self.records = os.path.join(folder, "commits")

    def state(self) -> Load:
        """The latest committed state; empty before the first load."""
        if not path_exists(self.spark, self.records):
            return Load(0, [])
        row = self.spark.read.parquet(self.records).orderBy(F.desc("number"), "attempt").first()
        return Load(row["number"], list(row["batches"]), {t: list(s) for t, s in row["segments"].items()})

    def begin(self, batches: list[str]) -> Load:
        now = self.state()
        return Load(now.number + 1, now.batches + batches, now.segments)

    def begin_days(self, days: list[str]) -> tuple[Load, list[str]]:
        """A load of those ``days`` (dates as text) that are not loaded yet, and their list; they must follow all loaded ones."""
        load = self.begin([])
        days = [d for d in sorted(days) if d not in load.batches]
        if days and load.batches and days[0] < max(load.batches):
            raise ValueError(f"{days[0]} comes before a day already loaded")
        load.batches += days
        return load, days

    def add(self, load: Load, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the load's segment of ``table`` and return them as stored."""
        path = os.path.join(self.folder, table, f"{load.number:06d}-{uuid.uuid4().hex[:12]}")
        rows.withColumn(LOAD, F.lit(load.number)).write.parquet(path)
        load.segments[table] = [*load.segments.get(table, []), path]
        return self.spark.read.parquet(path)

    def unseen(self, load: Load, table: str, seen: DataFrame, keys: list[str], id_col: str) -> DataFrame:
        """The ``keys`` in ``seen`` that ``table`` lacks, numbered on from its highest ``id_col``.

        ``seen`` has a ``first_day``.  Numbers follow the first day, then the keys, so days loaded later never renumber.
        """
        new = seen.groupBy(*keys).agg(F.min("first_day").alias("first_day"))
        stored, top = self.rows(table, load), 0
        if stored is not None:
            known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys])
            new = new.join(known, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti")
            top = stored.agg(F.max(id_col)).first()[0] or 0
        return number_in_order(new, [F.col("first_day"), *[F.col(k) for k in keys]], id_col, start=top)

    def upsert(self, load: Load, table: str, rows: DataFrame, keys: list[str], version: tuple[str, ...]) -> DataFrame:
        """Store the row with the greatest ``version`` of each key if it is newer than the stored one; returns those rows."""
        latest = pick_per_key(rows, keys, [F.col(c) for c in version], highest=True)
        stored = self.newest(table, keys, load)
        if stored is not None:
            known = stored.select(*keys, F.struct(*version).alias("_stored"))
            latest = latest.join(known, keys, "left").where(
                F.col("_stored").isNull() | (F.struct(*version) > F.col("_stored"))).drop("_stored")
        return self.add(load, table, latest)

    def commit(self, load: Load) -> None:
        self.spark.createDataFrame(
            [(load.number, uuid.uuid4().hex, load.batches, load.segments)],
            "number int, attempt string, batches array<string>, segments map<string,array<string>>"
        ).coalesce(1).write.mode("append").parquet(self.records)

    def rows(self, table: str, state: Load | None = None) -> DataFrame | None:
        """All rows ever added to ``table``, with the number of their load; None before the first."""
        paths = (state or self.state()).segments.get(table)
        return self.spark.read.parquet(*paths) if paths else None

    def newest(self, table: str, keys: list[str], state: Load | None = None) -> DataFrame | None:
        """The row that the latest load with it wrote for each key: an upserted table as it stands."""
        rows = self.rows(table, state)
        return None if rows is None else pick_per_key(rows, keys, [F.col(LOAD)], highest=True)

    def compact(self, table: str, keys: list[str]) -> None:
        """Replace the segments of an upserted table by one that holds its newest rows."""
        load = self.begin([])
        path = os.path.join(self.folder, table, f"{load.number:06d}-{uuid.uuid4().hex[:12]}")
        self.newest(table, keys, load).write.parquet(path)
        load.segments[table] = [path]
        self.commit(load)
