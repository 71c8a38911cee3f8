"""Stages of the corpus pipeline on documents whose ids are null or repeated."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str, str, str, int]]:
    """Made-up documents: two with a null id, three different ones and three copies under one id each."""
    rng = random.Random(3)
    say = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(80))
    copied = say()
    texts = [(None, say()), (None, say()), *[(1, say()) for _ in range(3)], *[(2, copied)] * 3, (3, copied), (None, copied)]
    return [(i, t, "en", "web", len(t)) for i, t in texts]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_quality_stage_keeps_every_clean_row(spark, documents, rows, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.quality_rules_stage(spark, documents, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter(rows)


def test_line_stage_keeps_every_row(spark, documents, rows):
    kept = corpus_pipeline.line_dedup_stage(spark, documents, "")
    assert Counter(r.doc_id for r in kept.collect()) == Counter(r[0] for r in rows)


def test_near_dedup_stage_keeps_one_row_of_each_group(spark, documents, rows):
    kept = corpus_pipeline.near_dedup_stage(spark, documents, "")
    assert Counter(map(tuple, kept.collect())) == Counter(set(rows[:6]))


def test_mix_stage_repeats_each_row_by_itself(spark, documents, rows):
    mixed = Counter(map(tuple, corpus_pipeline.source_mix_stage(spark, documents, "").collect()))
    assert mixed.keys() <= set(rows)
    assert all(n in (k, 2 * k) for row, k in Counter(rows).items() for n in [mixed[row]])


def test_encoding_stage_keeps_every_row(spark, documents, rows):
    encoded = corpus_pipeline.encoding_stage(spark, documents, "").collect()
    assert Counter(r.doc_id for r in encoded) == Counter(r[0] for r in rows)
    assert all(r.round_trip for r in encoded)
