"""CSV export of analysis tables for use outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

# RFC 4180 style: quote a field only when it holds a comma, quote or line
# break, double inner quotes, write NULL as an empty unquoted field, and keep
# outer white space of values.
_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, target: str) -> None:
    """Write ``df`` to the new folder ``target``; VARIANT columns become JSON text."""
    cols = [F.to_json(f.name).alias(f.name) if isinstance(f.dataType, VariantType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.options(**_OPTIONS).mode("errorifexists").csv(target)


def read_csv(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Read a folder written by ``write_csv`` with the given schema.

    An empty unquoted field is NULL and a quoted empty field ``""`` is the
    empty string: the reader's NULL marker is set to a character that
    cannot occur in the files, so only truly empty fields become NULL.
    """
    return (spark.read.options(**_OPTIONS).option("multiLine", "true")
            .option("nullValue", "\u0000").schema(schema).csv(source))
