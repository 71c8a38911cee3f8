"""Column expressions over JSON held as text or as VARIANT.

Everything here builds native Spark expressions: no Python runs per row.  The
rules follow the binary JSON type of the wrangling workflow this library
serves: a missing key, an out-of-range index or the wrong container gives SQL
NULL rather than an error; JSON null stays distinct from SQL NULL; repeated
keys keep their last value.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from typing import Any, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind names of JSON values, as reported by ``kind``.
KINDS = ("object", "array", "string", "number", "boolean", "null")

# A \u0000 escape, or a UTF-16 surrogate escape without its partner, in text whose
# escaped backslashes are blanked out, so that each backslash left starts an
# escape.  Such text parses but holds no valid Unicode string.
_BAD_ESCAPE = (
    r"\\u(?:0000|[dD][89abAB][0-9a-fA-F]{2}(?!\\u[dD][c-fC-F][0-9a-fA-F]{2}))"
    r"|(?<!\\u[dD][89abAB][0-9a-fA-F]{2})\\u[dD][c-fC-F][0-9a-fA-F]{2}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_valid(text: Column | str) -> Column:
    """VARIANT of ``text`` when it holds exactly one RFC 8259 JSON value, else NULL.

    Outer white space is allowed.  ``try_parse_json`` alone stops after the
    first value and ignores what follows, so the text is parsed inside two
    wrappers: as the only element of a list and as the value of an object
    member.  A text that ends early inside one wrapper (an unmatched ``]`` or
    ``}``) breaks the other one, so only a single complete value passes both.
    Escapes of U+0000 and unpaired surrogates are rejected, as is invalid UTF-8.
    """
    t = _col(text)
    as_list = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    first = F.try_variant_get(as_list, "$[0]", "variant")
    single = first.isNotNull() & F.try_variant_get(as_list, "$[1]", "variant").isNull()
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    escapes_ok = (F.instr(t, "\\u") == 0) | ~F.regexp_replace(t, r"\\\\", "  ").rlike(_BAD_ESCAPE)
    ok = t.isNotNull() & F.is_valid_utf8(t) & escapes_ok & single & as_member.isNotNull()
    return F.when(ok, first)


# The same validity rule in DuckDB SQL, for reference queries in tests: the
# text column ``t`` (outer white space already trimmed with ``TRIM_SQL``)
# holds exactly one JSON value with no U+0000 or unpaired surrogate escape.
VALID_JSON_SQL = r"""(t <> '' AND json_valid(t)
  AND NOT regexp_matches(
    regexp_replace(regexp_replace(t, '\\\\', '', 'g'),
                   '\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}', '', 'g'),
    '\\u(0000|[dD][89a-fA-F][0-9a-fA-F]{2})'))"""
TRIM_SQL = "trim({}, ' ' || chr(9) || chr(10) || chr(13))"


# Kind by the first two letters of the value's type name; every other type
# name (BIGINT, INT, DECIMAL(p,s), DOUBLE, ...) is a number.
_KIND_BY_PREFIX = {"OB": "object", "AR": "array", "ST": "string", "BO": "boolean", "VO": "null"}


def kind_of_type(type_name: Column) -> Column:
    """JSON kind from a value's type name (``schema_of_variant``)."""
    lookup = F.create_map(*[F.lit(x) for pair in _KIND_BY_PREFIX.items() for x in pair])
    prefix = F.substring(type_name, 1, 2)
    return F.when(type_name.isNotNull(), F.coalesce(F.element_at(lookup, prefix), F.lit("number")))


def kind(v: Column | str) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null.

    SQL NULL stays NULL, while a JSON null gives the text ``null``.  The type
    name is computed once and looked up, not compared branch by branch.
    """
    return kind_of_type(F.schema_of_variant(_col(v)))


def is_integer_number(v: Column | str) -> Column:
    """True for a JSON number written without decimal point or exponent.

    A VARIANT keeps integers as integer types, while ``98000.0`` becomes a
    decimal and ``1e2`` a double, so the stored type still tells the spelling.
    """
    s = F.schema_of_variant(_col(v))
    return s.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def _key_step(key: str) -> str:
    if '"' in key:
        if "'" in key:
            raise ValueError(f"key {key!r} holds both quote characters")
        return f"['{key}']"
    return f'["{key}"]'


def field(v: Column | str, key: str) -> Column:
    """Object member ``key`` as VARIANT (``j -> 'key'``); NULL when absent."""
    return F.try_variant_get(_col(v), "$" + _key_step(key), "variant")


def element(v: Column | str, index: int) -> Column:
    """List element ``index``, zero-based, as VARIANT (``j -> 2``).

    A negative or out-of-range index gives NULL.
    """
    if index < 0:
        return F.lit(None).cast("variant")
    return F.try_variant_get(_col(v), f"$[{int(index)}]", "variant")


def path(v: Column | str, steps: Sequence[str | int]) -> Column:
    """Walk ``steps`` of keys and positions (``j #> '{a,2,b}'``) as VARIANT.

    A step written as a whole number is a position in a list and a key in an
    object, so both readings are tried.
    """
    cur = _col(v)
    for step in steps:
        if isinstance(step, int) or (isinstance(step, str) and step.lstrip("-").isdigit()):
            n = int(step)
            cur = F.coalesce(element(cur, n), field(cur, str(step)))
        else:
            cur = field(cur, step)
    return cur


def extract_path(v: Column | str, *steps: str | int) -> Column:
    """Variadic form of ``path``: ``extract_path(j, 'a', 'b')``."""
    return path(v, steps)


def as_text(v: Column | str) -> Column:
    """Value as unquoted text (``->>``): strings without quotes, other scalars in
    their JSON spelling, lists and objects as JSON text, JSON null as SQL NULL."""
    v = _col(v)
    return F.when(kind(v) == "null", F.lit(None).cast("string")).otherwise(
        F.try_variant_get(v, "$", "string"))


def json_text(v: Column | str) -> Column:
    """Value as JSON text; JSON null gives ``null``, SQL NULL stays NULL."""
    return F.to_json(_col(v))


def field_text(v: Column | str, key: str) -> Column:
    return as_text(field(v, key))


def path_text(v: Column | str, steps: Sequence[str | int]) -> Column:
    return as_text(path(v, steps))


def as_array(v: Column | str) -> Column:
    """List elements as ``array<variant>``; NULL for anything but a list."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def as_object(v: Column | str) -> Column:
    """Object members as ``map<string,variant>``; NULL for anything but an object."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def array_length(v: Column | str) -> Column:
    """Number of list elements; NULL when the value is not a list."""
    return F.size(as_array(v)).cast("int")


def object_keys(v: Column | str) -> Column:
    """Top-level keys of an object, sorted by bytes; NULL for non-objects."""
    return F.map_keys(as_object(v))


def text_object_keys(text: Column | str) -> Column:
    """Distinct top-level keys of an object held as text, in document order."""
    return F.array_distinct(F.json_object_keys(_col(text)))


def binary_key_order(keys: Column) -> Column:
    """Sort keys by UTF-8 length, then by bytes: the binary JSON key order."""
    return F.array_sort(keys, lambda a, b: (
        F.when(F.octet_length(a) < F.octet_length(b), -1)
        .when(F.octet_length(a) > F.octet_length(b), 1)
        .when(a < b, -1).when(a > b, 1).otherwise(0)))


def _string_is(v: Column, s: str) -> Column:
    return (kind(v) == "string") & (F.try_variant_get(v, "$", "string") == F.lit(s))


def has_key(v: Column | str, key: str) -> Column:
    """``j ? key``: an object with member ``key`` (even if null), a list with the
    string element ``key``, or the string ``key`` itself.  NULL in, NULL out."""
    v = _col(v)
    k = kind(v)
    return (F.when(v.isNull(), F.lit(None).cast("boolean"))
            .when(k == "object", field(v, key).isNotNull())
            .when(k == "array", F.exists(as_array(v), lambda e: _string_is(e, key)))
            .when(k == "string", F.try_variant_get(v, "$", "string") == F.lit(key))
            .otherwise(F.lit(False)))


def has_any_key(v: Column | str, keys: Sequence[str]) -> Column:
    """``j ?| keys``: some listed key passes ``has_key``."""
    return reduce(lambda a, b: a | b, [has_key(v, k) for k in keys])


def has_all_keys(v: Column | str, keys: Sequence[str]) -> Column:
    """``j ?& keys``: every listed key passes ``has_key``."""
    return reduce(lambda a, b: a & b, [has_key(v, k) for k in keys])


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _scalar_matches(v: Column, p: Any) -> Column:
    if p is None:
        return kind(v) == "null"
    if isinstance(p, bool):
        return (kind(v) == "boolean") & (F.try_variant_get(v, "$", "boolean") == F.lit(p))
    if isinstance(p, (int, float, Decimal)):
        # Numbers written without exponent are kept to the last digit and print in one plain form;
        # those with an exponent are doubles.
        plain = format(Decimal(str(p)), "f")
        plain = plain.rstrip("0").rstrip(".") if "." in plain else plain
        same = F.when(F.schema_of_variant(v).isin("DOUBLE", "FLOAT"),
                      F.try_variant_get(v, "$", "double") == F.lit(float(p))).otherwise(
            F.try_variant_get(v, "$", "string") == F.lit("0" if p == 0 else plain))
        return (kind(v) == "number") & same
    if isinstance(p, str):
        return _string_is(v, p)
    raise TypeError(f"unsupported JSON pattern value {p!r}")


def _element_contains(sub: Any):
    return lambda e: _contains(e, sub)


def _contains(v: Column, p: Any) -> Column:
    if isinstance(p, dict):
        conds = [kind(v) == "object"]
        conds += [F.coalesce(_contains(field(v, k), sub), F.lit(False)) for k, sub in p.items()]
        return _all(conds)
    if isinstance(p, list):
        conds = [kind(v) == "array"]
        conds += [F.exists(as_array(v), _element_contains(sub)) for sub in p]
        return _all(conds)
    return _scalar_matches(v, p)


def contains(v: Column | str, pattern: Any) -> Column:
    """``j @> pattern`` for a literal pattern given as Python JSON data.

    An object contains a pattern object when each pattern key exists and its
    value contains the pattern's value; a list contains a pattern list when
    each pattern element is contained in some element (order and repeats
    ignored); scalars match by kind and value, numbers numerically.  ``{}`` and
    ``[]`` match any object or list, and a top-level list also contains a bare
    scalar equal to one of its elements.  The pattern is unrolled into one
    expression before planning.  NULL in, NULL out.
    """
    v = _col(v)
    body = _contains(v, pattern)
    if not isinstance(pattern, (dict, list)):
        body = body | ((kind(v) == "array")
                       & F.exists(as_array(v), lambda e: _scalar_matches(e, pattern)))
    return F.when(v.isNotNull(), F.coalesce(body, F.lit(False)))


def contained_in(pattern: Any, v: Column | str) -> Column:
    """``pattern <@ j``: the mirror of ``contains``."""
    return contains(v, pattern)
