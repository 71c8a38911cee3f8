"""String, number and time expressions used while cleaning fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A location ending in a comma, one space and a two-letter upper-case state.
_CITY_STATE = r"(?s)^(.*), ([A-Z]{2})\z"


def split_city_state(loc: Column) -> tuple[Column, Column]:
    """Split ``'City, ST'`` into city and state.

    The state is the final two upper-case ASCII letters after ``', '``; the city
    is everything before that suffix (``'A, B, CA'`` gives ``'A, B'``, ``'CA'``).
    Without such a suffix the city is the whole text and the state NULL.
    Nothing is trimmed.
    """
    has_state = loc.rlike(_CITY_STATE)
    city = F.when(has_state, F.regexp_extract(loc, _CITY_STATE, 1)).otherwise(loc)
    state = F.when(has_state, F.regexp_extract(loc, _CITY_STATE, 2))
    return city, state


def regexp_replace_first(s: Column, pattern: str, replacement: str) -> Column:
    """Replace only the first match of ``pattern``.

    Spark replaces every match, so the pattern is anchored behind a lazy
    prefix that is kept; group numbers in ``replacement`` refer to ``pattern``.
    """
    shifted = replacement
    for n in range(9, 0, -1):
        shifted = shifted.replace(f"${n}", f"${n + 1}")
    return F.regexp_replace(s, f"(?s)^(.*?)(?:{pattern})", f"$1{shifted}")


def round_half_even(x: Column, scale: int = 0) -> Column:
    """Round ties to the even neighbour (2.5 gives 2, -33.5 gives -34)."""
    return F.bround(x, scale)
