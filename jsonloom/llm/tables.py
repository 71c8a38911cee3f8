"""Reading corpus tables and joining small side tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from jsonloom.session import materialize, read_table
from jsonloom.sources.tables import broadcast_if_small

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.  ``bytes.split()`` splits UTF-8 text at exactly these.
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """The corpus table ``name`` stored under ``data_dir``."""
    return read_table(spark, data_dir, name)


def text_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids and UTF-8 bytes of the texts, the only columns that text jobs move."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").cast("binary").alias("text"))


def batch(schema: str | pa.Schema, **columns) -> pa.RecordBatch:
    """An Arrow batch with the given columns in order."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, schema.field(n).type)
         for n, c in columns.items()], schema=schema)


def add_columns(df: DataFrame, source: str, columns: list[tuple[str, DataType, pa.DataType]],
                make: Callable[[], Callable[[list], list[list]]], rows: int = 256) -> DataFrame:
    """Add columns computed from the column ``source``; they replace columns of their names.

    ``make`` runs once per task and returns a function from some values to a list per new
    column.  It gets ``rows`` rows at a time, so that only their results are in memory.
    """
    kept = df.drop(*[name for name, *_ in columns if name != source])

    def run(batches):
        compute = make()
        for b in batches:
            for at in range(0, b.num_rows, rows):
                part = b.slice(at, rows)
                made = compute(part[source].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *[pa.array(m, kind) for m, (*_, kind) in zip(made, columns)]],
                    [*b.schema.names, *[name for name, *_ in columns]])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *[StructField(n, t) for n, t, _ in columns]]))


def computed(source: Column | str, kind: str, make: Callable[[], Callable[[list], pa.Array]], rows: int = 256) -> Column:
    """A column of type ``kind`` computed from ``source``, the only column that leaves the JVM.

    ``make`` runs once per task and returns a function from some values to as many results.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for values in batches:
            for at in range(0, len(values), rows):
                yield compute(values.slice(at, rows).to_pylist())

    # Spark would compute a deterministic column again for every filter on it.
    return F.arrow_udf(run, kind).asNondeterministic()(source)


def stored_side(df: DataFrame) -> DataFrame:
    """Write ``df`` once; mark it for broadcast only if its counted size is small."""
    return broadcast_if_small(materialize(df), 100_000)
