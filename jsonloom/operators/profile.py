"""Exploring documents: keys, kinds, type suggestions, failing values, paths.

These are the steps a wrangler runs before declaring a typed table: list the
keys in use, see which kinds their values take, let the data suggest types,
find the records that would break a load, and walk nested documents level
by level.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import (
    as_array, as_object, field, is_integer_number, json_text, kind, kind_of_type,
)
from jsonloom.functions.numbers import mark_numbers, spelled
from jsonloom.operators.unnest import members
from jsonloom.session import materialize
from jsonloom.sources.tables import broadcast_if_small


def key_report(df: DataFrame, doc: str, count_as: str, with_kinds: bool = False) -> DataFrame:
    """One row per distinct top-level key: how many documents have it, and
    optionally the sorted distinct kinds of its values."""
    m = members(df, doc, key="key", value="_v")
    aggs = [F.count(F.lit(1)).cast("long").alias(count_as)]
    if with_kinds:
        aggs.append(F.array_sort(F.collect_set(kind("_v"))).alias("kinds"))
    return m.groupBy("key").agg(*aggs)


def suggest_types(df: DataFrame, doc: str) -> DataFrame:
    """Suggest a SQL type per top-level key from the non-null values seen.

    int for integers (as written) within 32 bits, bigint for larger ones,
    double when some number has a fraction or exponent, boolean, date for
    real ``yyyy-MM-dd`` dates, string for other text or mixed kinds, json when
    a list or object occurs, NULL when every value is JSON null.
    """
    m = members(df, doc, key="key", value="_v").withColumn("_k", kind("_v"))
    present = F.col("_k") != "null"

    def every(cond: Column) -> Column:
        return F.coalesce(F.bool_and(F.when(present, cond)), F.lit(True))

    is_int = (F.col("_k") == "number") & is_integer_number("_v")
    agg = m.groupBy("key").agg(
        F.count_if(present).alias("_n"),
        F.coalesce(F.bool_or(F.when(present, F.col("_k").isin("object", "array"))),
                   F.lit(False)).alias("_nested"),
        every(F.col("_k") == "number").alias("_num"),
        every(is_int).alias("_int"),
        every(F.try_variant_get("_v", "$", "int").isNotNull()).alias("_int32"),
        every(F.col("_k") == "boolean").alias("_bool"),
        every(F.col("_k") == "string").alias("_str"),
        every(convert.convert(F.col("_v"), convert.date)[0].isNotNull()).alias("_date"),
    )
    suggested = (F.when(F.col("_n") == 0, F.lit(None).cast("string"))
                 .when(F.col("_nested"), "json")
                 .when(F.col("_num") & F.col("_int") & F.col("_int32"), "int")
                 .when(F.col("_num") & F.col("_int"), "bigint")
                 .when(F.col("_num"), "double")
                 .when(F.col("_bool"), "boolean")
                 .when(F.col("_str") & F.col("_date"), "date")
                 .otherwise("string"))
    return agg.select("key", suggested.alias("suggested"))


def unconvertible(objects: DataFrame, pages: DataFrame, doc: str,
                  checks: dict[str, convert.Converter]) -> DataFrame:
    """Members that fail their typed conversion, with the raw text from the page.

    ``objects`` has ``fetch_id, pos, posting_id`` and the parsed ``doc``;
    ``pages`` has ``fetch_id`` and the page text ``response`` (copies of a
    page may repeat; only pages holding a failure are read).  A VARIANT
    normalises number spelling (``98000.0`` reads back as ``98000``), so those
    pages are parsed again with marked numbers.
    """
    parts = []
    for name, check in checks.items():
        v = field(F.col(doc), name)
        _, failed = convert.convert(v, check)
        parts.append(objects.filter(failed).select(
            "fetch_id", "pos", "posting_id", F.lit(name).alias("field")))
    fails = reduce(lambda a, b: a.unionByName(b), parts)
    per_page = fails.groupBy("fetch_id").agg(
        F.collect_list(F.struct("pos", "posting_id", "field")).alias("_items"))
    texts = (pages.join(per_page.select("fetch_id"), "fetch_id", "left_semi")
             .dropDuplicates(["fetch_id"])
             .select("fetch_id", F.parse_json(mark_numbers(F.col("response"))).alias("_page")))
    hit = per_page.join(texts, "fetch_id").select(
        "fetch_id", as_array("_page").alias("_raw"), F.explode("_items").alias("_it"))
    posting = as_object(F.element_at("_raw", F.col("_it.pos") + 1))
    raw = spelled(json_text(F.element_at(posting, F.col("_it.field"))))
    return hit.select("fetch_id", F.col("_it.pos").alias("pos"),
                      F.col("_it.posting_id").alias("posting_id"),
                      F.col("_it.field").alias("field"), raw.alias("raw"))


def walk(df: DataFrame, ids: Sequence[str], doc: str, *, list_step: str | None = None,
         leaves_only: bool = True, keep_value: bool = False,
         depth: int | None = None) -> DataFrame:
    """Descend into objects (by key) and lists (by position) level by level.

    Returns ``ids, path, keys, key, kind, value`` rows: every leaf (a scalar,
    an empty object or an empty list) when ``leaves_only``, else every node
    including the top (empty path).  ``path`` holds every step, list steps
    as the decimal position or ``list_step`` (such as ``'[]'``) when given;
    ``keys`` holds only the object keys; ``key`` is the member key of the node
    (NULL for list elements and the top).  ``value`` is the node as JSON text,
    and with ``keep_value`` the VARIANT ``v`` is kept too.  Depth is
    unbounded: each level is written once and the loop stops when no
    container is left.  When the greatest ``depth`` is known in advance (a
    literal pattern), the levels are unrolled into one plan instead.
    """
    ids = list(ids)
    empty = F.array().cast("array<string>")
    cur = df.select(*ids, empty.alias("path"), empty.alias("keys"),
                    F.lit(None).cast("string").alias("key"), F.col(doc).alias("v"))
    cur = cur.filter(F.col("v").isNotNull())
    carried = [*ids, "path", "keys", "key"]
    found = []
    level = 0
    while True:
        # The type name tells an empty object; a list is empty when it has
        # no first element.  Neither check copies the value.
        k = cur.withColumn("_t", F.schema_of_variant("v")).withColumn(
            "kind", kind_of_type(F.col("_t")))
        has_members = (F.col("kind") == "object") & (F.col("_t") != "OBJECT<>")
        has_elements = (F.col("kind") == "array") & \
            F.try_variant_get("v", "$[0]", "variant").isNotNull()
        obj = k.filter(has_members)
        arr = k.filter(has_elements)
        node = k.filter(~(has_members | has_elements)) if leaves_only else k
        out = [*carried, "kind", json_text("v").alias("value")]
        found.append(node.select(*out, *(["v"] if keep_value else [])))
        from_obj = obj.select(*ids, "path", "keys", F.explode(as_object("v")).alias("_s", "_c"))
        from_arr = arr.select(*ids, "path", "keys", F.posexplode(as_array("v")).alias("_i", "_c"))
        step_arr = F.lit(list_step) if list_step is not None else F.col("_i").cast("string")
        nxt = (from_obj.select(*ids, F.concat("path", F.array("_s")).alias("path"),
                               F.concat("keys", F.array("_s")).alias("keys"),
                               F.col("_s").alias("key"), F.col("_c").alias("v"))
               .unionByName(from_arr.select(*ids, F.concat("path", F.array(step_arr)).alias("path"),
                                            "keys", F.lit(None).cast("string").alias("key"),
                                            F.col("_c").alias("v"))))
        level += 1
        if depth is not None:
            if level > depth:
                break
        else:
            nxt = materialize(nxt)
            if nxt.isEmpty():
                break
        cur = nxt
    return reduce(lambda a, b: a.unionByName(b), found)


# Stands for a scalar while its text is cut down to its kind; like the mark of numbers, never part of a text.
_SCALAR = "\ufdd1"


def json_shape(text: Column) -> Column:
    """JSON ``text`` (as ``json_text`` prints it) with ``""`` for every string, 0 for every number and true for booleans.

    Scalars of one kind that follow each other in a list become one.  The kinds at every path, ``'[]'`` for any list
    element, stay the same, so documents of one shape have one profile.
    """
    # A key keeps its text and takes a mark after its colon; a scalar becomes the mark and, for a number or
    # boolean, one more character that tells its kind.
    key = r'("(?:[^"\\]++|\\.)*+":)'
    scalar = r'"(?:[^"\\]++|\\.)*+"|-?([0-9])[0-9.eE+\-]*+|(?:tru|fals)(e)'
    marked = F.regexp_replace(text, f"{key}|{scalar}", f"$1{_SCALAR}$2$3")
    marked = F.regexp_replace(marked, f"{_SCALAR}[0-9]", f"{_SCALAR}0")
    once = F.regexp_replace(marked, f"({_SCALAR}[0e]?+)(?:,\\1(?![0e{_SCALAR}]))++", "$1")
    for found, instead in ((f":{_SCALAR}", ":"), (f"{_SCALAR}0", "0"), (f"{_SCALAR}e", "true"), (_SCALAR, '""')):
        once = F.replace(once, F.lit(found), F.lit(instead))
    return once


def path_profile(df: DataFrame, ids: Sequence[str], doc: str,
                 group: Sequence[str] = ("feed",)) -> DataFrame:
    """Per ``group``, path (``'[]'`` for any list element) and kind: the number
    of documents (distinct ``ids``) in which the path holds that kind.

    Documents are counted by shape, and each shape is walked once.  Rows that
    share their ids count as one document, so they are walked themselves, as
    are documents with a number too large for a double, which prints as text.
    """
    text = json_text(doc)
    # Ids are compared by hash: two documents that only share the hash are walked too.
    shaped = materialize(df.filter(F.col(doc).isNotNull()).select(
        *ids, F.xxhash64(*ids).alias("_id"), json_shape(text).alias("_shape"),
        F.when(F.contains(text, F.lit('Infinity"')), F.col(doc)).alias("_doc")))
    repeated = broadcast_if_small(materialize(
        shaped.groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_id")))
    alone = shaped.join(repeated, "_id", "left_anti").filter(F.col("_doc").isNull())
    shapes = materialize(alone.groupBy(*group, "_shape").agg(F.count(F.lit(1)).alias("_n")).select(
        *group, "_n", F.monotonically_increasing_id().alias("_id"), F.parse_json("_shape").alias("_doc")))
    others = shaped.join(repeated, "_id", "left_semi").unionByName(
        shaped.join(repeated, "_id", "left_anti").filter(F.col("_doc").isNotNull()))
    others = others.select(*ids, F.lit(1).cast("long").alias("_n"), F.coalesce("_doc", F.parse_json("_shape")).alias("_doc"))
    parts = []
    for docs, keys in ((shapes, [*group, "_id", "_n"]), (others, [*ids, "_n"])):
        nodes = walk(docs, keys, "_doc", list_step="[]", leaves_only=False)
        parts.append(nodes.select(*keys, "path", "kind").distinct().select(*group, "path", "kind", "_n"))
    return parts[0].unionByName(parts[1]).groupBy(*group, "path", "kind").agg(F.sum("_n").alias("n_docs"))
