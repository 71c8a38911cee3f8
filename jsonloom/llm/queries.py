"""The jobs of this package over stored corpus tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.llm import (embedding_dedup, filter_audit, html_extract, lexical_search, line_dedup, mixing, packing,
                          quality_classifier, quality_rules, sentencepiece_codec, simhash, substring_dedup)
from jsonloom.llm.tables import corpus


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(corpus(spark, data_dir))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped as shared, and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(corpus(spark, data_dir).select(
        "doc_id", "text", F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)).alias("breaks")))
    return kept.select("doc_id", (F.col("breaks") + 1).cast("long").alias("n_lines"), "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_vectors(corpus(spark, data_dir, "embeddings"))


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(corpus(spark, data_dir), corpus(spark, data_dir, "labels"))


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality_classifier.score_quality(corpus(spark, data_dir), corpus(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of every document."""
    return mixing.mix_sources(corpus(spark, data_dir))


def repeated_passages_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeated, and a digest of what stays."""
    kept = substring_dedup.drop_repeated_spans(corpus(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_model(path: str | None = None) -> bytes:
    """Content of a SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_ids(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encoded(corpus(spark, data_dir).select("doc_id", "text"), tokenizer_model(model)).select(
        "doc_id", "n_tokens", "ids", "round_trip")


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, ``n_tokens`` and ``round_trip``: the ids decode to the text."""
    return sentencepiece_codec.encode(docs, model, check="round_trip").withColumn("n_tokens", F.size("ids"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(corpus(spark, data_dir), corpus(spark, data_dir, "benchmark"))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove at every step of every order, per language."""
    return filter_audit.filter_orders(corpus(spark, data_dir), corpus(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096; ``tokenizer`` is a JSON file."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return packing.pack(packing.token_pieces(corpus(spark, data_dir), f.read(), with_ids=False))
