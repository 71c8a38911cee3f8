"""How text filters overlap: what each removes at every place of every order they can run in.

A document fails any of five filters, so its failures are a mask of five bits.  Counting the documents
per part and mask leaves at most 32 cells a part, and all 120 orders follow from those cells.  A
recursive query extends each prefix of filters by the letters that it lacks, carries the bits applied so far,
and reads the metrics of the new step from the part's cells; orders with a common prefix share its steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jsonloom.session import materialize

FILTERS = "ABCDE"
SPACE = r"[\x20\x09-\x0D]+"

STEPS_SQL = """
WITH RECURSIVE letters AS (
  SELECT substr('ABCDE', i + 1, 1) AS letter, shiftleft(1, i) AS bit FROM (SELECT explode(sequence(0, 4)) AS i)
), steps (part, prefix, step, applied, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.prefix, l.letter), s.step + 1, s.applied | l.bit,
         aggregate(c.grid, 0L, (t, x) -> t + if((x.mask & (s.applied | l.bit)) = 0, x.n, 0L)),
         aggregate(c.grid, 0L, (t, x) -> t + if((x.mask & l.bit) <> 0 AND (x.mask & s.applied) = 0, x.n, 0L)),
         aggregate(c.grid, 0L, (t, x) -> t + if((x.mask & l.bit) <> 0 AND (x.mask & s.applied) <> 0, x.n, 0L)),
         aggregate(c.grid, 0L, (t, x) -> t + if(x.mask = l.bit, x.n, 0L)),
         aggregate(c.grid, 0L, (t, x) -> t + if((x.mask & l.bit) <> 0 AND (x.mask & s.applied) = 0, x.good, 0L)),
         aggregate(c.grid, 0L, (t, x) -> t + if((x.mask & l.bit) <> 0 AND (x.mask & s.applied) = 0, x.toxic, 0L))
  FROM steps s
  JOIN letters l ON (s.applied & l.bit) = 0
  JOIN {cells} c ON c.part = s.part
)
SELECT * FROM steps LIMIT ALL
"""

ORDERS_SQL = """
SELECT o.part, o.prefix AS filter_order, s.step, s.kept, s.removed, s.redundant, s.unique_fails,
       s.good_lost, s.toxic_lost,
       sum(s.removed) OVER (PARTITION BY o.part, right(s.prefix, 1)) AS shapley
FROM {steps} o JOIN {steps} s ON s.part = o.part AND s.step > 0 AND s.prefix = left(o.prefix, s.step)
WHERE o.step = 5
"""


def own_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself.

    1: under 200 words.  2: under half of its words are distinct.  4: over 3 % of its characters are
    A-Z.  8: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [n < 200, 100 * distinct < 50 * n, 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails[1:], 1)), F.when(fails[0], 1).otherwise(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and failure mask: ``part, mask, n, good, toxic``.

    The fifth filter (bit 16) fails a text that a row with a smaller ``doc_id`` has too.  Only the rows that hold
    the smallest id of their text pass it, so copies are counted by subtraction and a text
    with very many copies is never gathered.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), own_failures(text).alias("mask"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = materialize(rows.join(marks, "doc_id", "left").withColumns(
        {"good": F.coalesce("good", F.lit(0)), "toxic": F.coalesce("toxic", F.lit(0))}))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"))

    def counted(of: DataFrame, sign: int, bit: int) -> DataFrame:
        return of.groupBy("part", (F.col("mask") + bit).alias("mask")).agg(*[
            (sign * F.sum(c)).cast("long").alias(a) for c, a in ((F.lit(1), "n"), ("good", "good"), ("toxic", "toxic"))])

    unique = rows.join(first.withColumnRenamed("digest", "text_of"),
                       (F.col("digest") == F.col("text_of")) & F.col("doc_id").eqNullSafe(F.col("first")))
    unique = materialize(counted(unique, 1, 0))
    later = counted(rows, 1, 16).unionByName(unique.select(
        "part", (F.col("mask") + 16).alias("mask"), *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
    return unique.unionByName(later).groupBy("part", "mask").agg(
        *[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def filter_orders(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Metrics of every step of every order of the five filters, per language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and ``toxic``; other
    columns don't matter.  A null text is empty and a null language is the part ``''``.  A null id
    comes after all others: such a row is a copy if a row with an id has its text.  Rows repeated with
    one id are no copies of each other.  A document labelled more than once is good (toxic) if any label says so.
    No documents give no rows.

    Returns 600 rows a part: ``part, filter_order, step`` and the counts ``kept, removed, redundant,
    unique_fails, good_lost, toxic_lost, shapley`` of the step's filter.
    """
    spark = docs.sparkSession
    cells = materialize(mask_cells(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("grid")))  # at most 32 a part
    steps = materialize(spark.sql(STEPS_SQL, cells=cells))
    return spark.sql(ORDERS_SQL, steps=steps)
