"""Typed records from JSON objects (``json_populate_record`` and friends).

A record type is a list of ``Field``: output name, source key path and a
converter from ``jsonloom.functions.convert``.  Missing keys give NULL and
extra keys are ignored.  Values that do not convert are either quarantined
(with the names of the failing fields) or stop a strict load.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import path

FAILED = "failed_fields"


@dataclass(frozen=True)
class Field:
    name: str
    steps: tuple[str, ...]
    to: convert.Converter = convert.text

    @classmethod
    def of(cls, name: str, source: str | None = None, to=convert.text) -> "Field":
        return cls(name, tuple((source or name).split(".")), to)


def _staged(df: DataFrame, doc: str, fields: Sequence[Field], keep: Sequence) -> DataFrame:
    """Member, type name and value of every field, each computed once.

    Three projections: extract the members, take their type names, convert.
    Spark does not merge a projection into the next when that would repeat a
    costly expression, so each step runs once per row.
    """
    members = df.select(*keep, *[path(F.col(doc), f.steps).alias(f"_m{i}")
                                 for i, f in enumerate(fields)])
    carry = [c for c in members.columns if not c.startswith("_m")]
    typed = members.select(*carry, *[F.col(f"_m{i}") for i in range(len(fields))],
                           *[F.schema_of_variant(f"_m{i}").alias(f"_s{i}")
                             for i in range(len(fields))])
    return typed.select(*carry, *[F.col(f"_s{i}") for i in range(len(fields))],
                        *[f.to(F.col(f"_m{i}"), F.col(f"_s{i}")).alias(f.name)
                          for i, f in enumerate(fields)])


def populate(df: DataFrame, doc: str, fields: Sequence[Field], keep: Sequence = ()) -> DataFrame:
    """Convert ``doc`` into the typed ``fields`` plus a ``failed_fields`` list."""
    staged = _staged(df, doc, fields, keep)
    failed = F.filter(F.array(*[
        F.when(convert.present(F.col(f"_s{i}")) & F.col(f.name).isNull(), F.lit(f.name))
        for i, f in enumerate(fields)]), lambda x: x.isNotNull())
    out = [c for c in staged.columns if not c.startswith("_s")]
    return staged.select(*out, failed.alias(FAILED))


def split_failed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that converted completely, and the rows with a failing field."""
    good = typed.filter(F.size(FAILED) == 0).drop(FAILED)
    bad = typed.filter(F.size(FAILED) > 0)
    return good, bad


def populate_strict(df: DataFrame, doc: str, fields: Sequence[Field],
                    keep: Sequence = (), label: Sequence[str] = ()) -> DataFrame:
    """Convert like ``populate``, but fail the query on the first bad value.

    The error names the field and the ``label`` columns of the row.  Spark is
    lazy, so the load only fails once its rows are computed, for example
    when the table is written.
    """
    staged = _staged(df, doc, fields, keep)
    where = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in label])
    values = [F.when(convert.present(F.col(f"_s{i}")) & F.col(f.name).isNull(),
                     F.raise_error(F.concat(F.lit(f"value of {f.name} does not convert at "), where)))
              .otherwise(F.col(f.name)).alias(f.name) for i, f in enumerate(fields)]
    out = [c for c in staged.columns if not c.startswith("_s") and c not in {f.name for f in fields}]
    return staged.select(*out, *values)
