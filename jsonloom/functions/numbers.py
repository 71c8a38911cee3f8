"""Numbers in JSON text: keeping their spelling, and comparing documents by value.

Parsing a document normalises its numbers, but not to one form: ``12.0`` reads back as ``12`` and ``5e2`` as
``500.0``.  Both jobs here first mark every number of the text, so that parsing takes it for a string:

* ``mark_numbers`` before parsing and ``spelled`` after it bring each number back as it was written;
* ``canonical_json`` rewrites each number as digits and a power of ten, which is equal for equal numbers.

The mark is U+FDD0, a code point that Unicode keeps for internal use, so text for interchange never holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "﷐"

# What lies between two numbers, strings as a whole, then the number.  Possessive, so that a long text needs no stack.
_UP_TO_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def mark_numbers(text: Column) -> Column:
    """Valid JSON ``text`` with every number as a string that starts with the mark."""
    return F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{MARK}$2"')


def spelled(text: Column) -> Column:
    """JSON or unquoted text taken from a marked document, numbers as they were written."""
    return F.when(F.contains(text, F.lit(MARK)), F.regexp_replace(
        F.regexp_replace(text, f'"{MARK}([^"]*)"', "$1"), MARK, "")).otherwise(text)


def canonical_number(number: Column) -> Column:
    """One form for equal numbers: digits without outer zeros and a power of ten (``500.0`` and ``5e2`` give ``5e2``)."""
    part = lambda group: F.regexp_extract(number, r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", group)
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    core = F.regexp_replace(digits, "0+$", "")
    power = (F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("decimal(30,0)"))
             - F.length(part(3)) + F.length(digits) - F.length(core)).cast("string")
    return F.when(core == "", "0").otherwise(F.coalesce(F.concat(part(1), core, F.lit("e"), power), number))


def canonical_json(text: Column) -> Column:
    """Text that is equal for equal JSON values, from the JSON text of a parsed value (keys sorted, none repeated).

    ``500``, ``500.0`` and ``5e2`` are one value, 500.00000000001 is another.  Numbers compare digit by digit, whatever
    their length.  The result is for comparing and grouping, and is valid JSON.
    """
    pieces = F.split(mark_numbers(text), f'"{MARK}')
    return F.concat(F.element_at(pieces, 1), F.array_join(F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.concat(canonical_number(F.substring_index(p, '"', 1)), F.substring(p, F.instr(p, '"') + 1, 2 ** 31 - 1))), ""))
