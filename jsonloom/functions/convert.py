"""Strict conversions of JSON members to SQL types.

A converter maps a member (a VARIANT) and its type name (the text of
``schema_of_variant`` of the member, computed once) to the converted value,
or NULL when the member does not convert.  A member fails when it is present
and not JSON null but converts to NULL; jobs use that to quarantine rows or
to stop a strict load, so a bad value never turns into a silent NULL.

``convert(v, to)`` gives ``(value, failed)`` for one-off use;
``jsonloom.operators.records`` stages the same steps for whole records so
that each member is extracted and inspected only once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jsonloom.functions.numbers import spelled

Converter = Callable[[Column, Column], Column]
Converted = tuple[Column, Column]

_INT_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text that a SQL cast reads as a number: optional sign, digits with an
# optional fraction, optional exponent, nothing else.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Type names of numbers written without decimal point or exponent: a VARIANT
# keeps those as integers, while 98000.0 becomes a decimal and 1e2 a double.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def is_string(s: Column) -> Column:
    return s == "STRING"


def is_number(s: Column) -> Column:
    return s.isin(*_INTEGER_TYPES) | s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT")


def is_integer(s: Column) -> Column:
    return s.isin(*_INTEGER_TYPES)


def present(s: Column) -> Column:
    """The member exists and is not JSON null."""
    return s.isNotNull() & (s != "VOID")


def _as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def text(v: Column, s: Column) -> Column:
    """Unquoted text; other kinds keep their JSON spelling.  Never fails."""
    return F.when(present(s), _as_string(v))


def json(v: Column, s: Column) -> Column:
    """JSON text of the member.  Never fails."""
    return F.when(present(s), F.to_json(v))


def text_as_written(v: Column, s: Column) -> Column:
    """``text`` of a member whose document was parsed with marked numbers: ``12.0`` stays ``12.0``."""
    return spelled(text(v, s))


def json_as_written(v: Column, s: Column) -> Column:
    """``json`` of a member whose document was parsed with marked numbers."""
    return spelled(json(v, s))


def int_exact(v: Column, s: Column) -> Column:
    """32-bit integer from a number written as an integer or from integer text.

    ``98000.0``, ``1e2``, ``"7.5"``, booleans, lists and objects fail, as do
    values outside the 32-bit range.
    """
    return (F.when(is_integer(s), F.try_variant_get(v, "$", "int"))
            .when(is_string(s) & _as_string(v).rlike(_INT_TEXT), _as_string(v).try_cast("int")))


def long_exact(v: Column, s: Column) -> Column:
    """64-bit integer from a number written as an integer or from integer text."""
    return (F.when(is_integer(s), F.try_variant_get(v, "$", "bigint"))
            .when(is_string(s) & _as_string(v).rlike(_INT_TEXT), _as_string(v).try_cast("bigint")))


def repair_integer_text(t: Column) -> Column:
    """Integer from staged text: numeric text is truncated toward zero.

    ``98000.75`` gives 98000 and ``-1.9`` gives -1; the text passes through a
    decimal, never a double, so large values keep every digit.  Other text and
    values outside the 32-bit range give NULL.
    """
    t = F.trim(t)
    whole = F.regexp_replace(t, r"^([+-]?[0-9]+)\.[0-9]*$", "$1")  # a cast would round long fractions
    return F.when(t.rlike(_NUMBER_TEXT), whole.try_cast("decimal(38,10)").try_cast("int"))


def int_truncated(v: Column, s: Column) -> Column:
    """32-bit integer from any number or numeric text, truncated toward zero.

    The member is staged as text (numbers in their JSON spelling, text
    unquoted), then repaired with ``repair_integer_text``.  Booleans, lists,
    objects, other text and values outside the 32-bit range fail.
    """
    return F.when(is_number(s) | is_string(s), repair_integer_text(_as_string(v)))


def int_written(v: Column, s: Column) -> Column:
    """32-bit integer only from a number written as an integer (``71.0`` fails)."""
    return F.when(is_integer(s), F.try_variant_get(v, "$", "int"))


def long_written(v: Column, s: Column) -> Column:
    """64-bit integer only from a number written as an integer."""
    return F.when(is_integer(s), F.try_variant_get(v, "$", "bigint"))


def long_whole(v: Column, s: Column) -> Column:
    """64-bit integer from a number with a whole value, however written (``5e2``, ``500.0``)."""
    real = F.try_variant_get(v, "$", "double")
    return (F.when(is_integer(s), F.try_variant_get(v, "$", "bigint"))
            .when(s.startswith("DECIMAL") & _as_string(v).rlike(_INT_TEXT), _as_string(v).try_cast("bigint"))
            .when((s == "DOUBLE") & (real == F.floor(real)), real.try_cast("decimal(38,0)").try_cast("bigint")))


def double(v: Column, s: Column) -> Column:
    """Double from a number, or from numeric text."""
    return (F.when(is_number(s), F.try_variant_get(v, "$", "double"))
            .when(is_string(s) & F.trim(_as_string(v)).rlike(_NUMBER_TEXT),
                  F.try_variant_get(v, "$", "double")))


def date(v: Column, s: Column) -> Column:
    """Date from ``yyyy-MM-dd`` text naming a real calendar day."""
    return F.when(is_string(s) & _as_string(v).rlike(_DATE_TEXT),
                  F.try_to_date(_as_string(v), "yyyy-MM-dd"))


def _instant(seconds: Column) -> Column:
    """Instant of Unix seconds; NULL outside the years 1 to 9999."""
    return F.when(seconds.between(-62135596800, 253402300799), F.timestamp_seconds(seconds))


def epoch_timestamp(v: Column, s: Column) -> Column:
    """Instant from whole Unix seconds written as an integer."""
    return _instant(long_written(v, s))


def epoch_timestamp_text(v: Column, s: Column) -> Column:
    """Instant from whole Unix seconds, written as an integer or as integer text."""
    return _instant(long_exact(v, s))


def convert(v: Column, to: Converter) -> Converted:
    """``(value, failed)`` of converting member ``v`` with ``to``."""
    s = F.schema_of_variant(v)
    value = to(v, s)
    return value, present(s) & value.isNull()
