"""Raw text files: one row per line, with file and line-number provenance."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonloom.session import configure, materialize, shared_root


def _decoded(path: str) -> Column:
    """A file path as it is named on disk, from its percent-encoded form."""
    return F.url_decode(F.regexp_replace(path, r"\+", "%2B"))


def load_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: source_file (relative to the
    root), line_no (from 1) and line (exactly, without its line feed).

    Lines split only at line feeds, so a document holding a list stays one
    row and nothing is trimmed.  Files are read in splits by many tasks: a
    line's number is the count of lines in earlier splits of its file plus
    its position within the split.  Rows of one split are contiguous within
    a partition, so the position comes from the row's place in the partition,
    fixed by a checkpoint before the counts are taken.
    """
    configure(spark)
    shared_root(spark)
    base = root.rstrip("/")
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(base)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    raw = materialize(raw)
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    relative = F.regexp_replace(_decoded("_file"), "^.*?" + re.escape(base.lstrip("/")) + "/", "")
    line_no = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return raw.join(splits, ["_file", "_block"]).select(
        relative.alias("source_file"), line_no.cast("int").alias("line_no"), "line")
