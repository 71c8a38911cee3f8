"""From raw documents to token ids: rules, shared lines, near copies, source mix, encoding.

Each stage reads what the one before kept.  All but the last return the columns of ``documents``.
Ids may be null or repeated: what a stage decides stays with the row it was decided for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.llm import line_dedup, mixing, quality_rules, queries, simhash
from jsonloom.llm.tables import corpus, stored_side
from jsonloom.session import configure, materialize


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row's columns once more, in the struct ``_whole``."""
    return docs.withColumn("_whole", F.struct(*docs.columns))


def quality_rules_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.apply_rules(whole_rows(docs), corpus(spark, sf_dir, "labels"), carried=["_whole"])
    return judged.where("kept").select("_whole.*")


def line_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that at least three share."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: one with the smallest id, null last."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    groups = groups.join(rows.select("_row", "doc_id"), "_row").withColumn("order", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    first = groups.groupBy("component_id").agg(F.min("order").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = groups.join(first, "component_id").where("order > first").select("_row")
    return rows.join(stored_side(copies), "_row", "left_anti").select(docs.columns)  # only copies move, not texts


def source_mix_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, a repeated one in as many rows."""
    taken = mixing.mix_sources(whole_rows(docs), carried=["_whole"]).where("taken > 0")
    times = F.array_repeat(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return taken.select("_whole", F.explode(times)).select("_whole.*")


def encoding_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them."""
    return queries.encoded(docs, queries.tokenizer_model()).select(
        "doc_id", "lang", "source", "n_tokens", "ids", "round_trip")


STAGES = [
    ("quality rules", quality_rules_stage),
    ("line dedup", line_dedup_stage),
    ("SimHash near-dedup", near_dedup_stage),
    ("source mix", source_mix_stage),
    ("SentencePiece encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored and read again."""
    docs = corpus(configure(spark), sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
