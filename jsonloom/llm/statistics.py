"""Counts over whole texts that quality models work on."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.llm.tables import WHITE_SPACE, computed

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_text_lines", "n_digits", "n_stops", "n_commas", "n_capitals", "n_letters")
SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[str], window: int = 3) -> tuple[int, int]:
    """Words in a ``window`` found twice or more, and the number of distinct words."""
    ids: dict[str, int] = defaultdict()
    ids.default_factory = ids.__len__
    code = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    n = len(words) - window + 1
    if n < 2:
        return 0, len(ids)
    grams = code[:n]
    for k in range(1, window):
        if k > 1:  # number the shorter grams again, so that the product stays in range
            grams = np.unique(grams, return_inverse=True)[1]
        grams = grams * len(ids) + code[k:n + k]
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    inside = np.zeros(len(words), bool)
    starts = np.r_[order[1:][same], order[:-1][same]]
    for k in range(window):
        inside[starts + k] = True
    return int(inside.sum()), len(ids)


def counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of one text; all zero for null."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if not x.isspace() and x]
    repeated, distinct = repeated_words(words)
    ascii_counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    of = lambda characters: int(ascii_counts[[ord(c) for c in characters]].sum())
    capitals = int(ascii_counts[65:91].sum())
    return (len(words), len(text) - of(WHITE_SPACE), of(SYMBOLS), len(lines) - len(set(lines)),
            repeated, distinct, len(lines), int(ascii_counts[48:58].sum()), of(".!?"), of(",;:"),
            capitals, capitals + int(ascii_counts[97:123].sum()))


def document_statistics(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and the ``COUNTS`` of every row, over its whole text, and the columns ``carried``."""
    def make():
        def run(texts: list[str | None]) -> pa.Array:
            rows = np.array([counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], list(COUNTS))
        return run

    found = computed(F.col("text").cast("string"), "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">", make)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("_counts"), *carried).select(
        "doc_id", "_counts.*", *carried)


FEATURES = ("log_words", "word_length", "symbol_share", "repeated_line_share", "repeated_word_share",
            "distinct_word_share", "line_length", "digit_share", "stop_rate", "comma_rate",
            "capital_share", "letter_share")


def features(rows: dict[str, np.ndarray]) -> np.ndarray:
    """The ``FEATURES`` of documents from their counts, one row each; finite for empty texts."""
    c = {k: np.asarray(v, float) for k, v in rows.items() if k in COUNTS}
    share = lambda a, b: np.sqrt(c[a] / np.maximum(c[b], 1))  # the root evens out their spread
    return np.stack([
        np.log1p(c["n_words"]), share("word_chars", "n_words"), share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_text_lines"), share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words"), np.log1p(share("n_words", "n_text_lines")),
        share("n_digits", "word_chars"), share("n_stops", "n_words"), share("n_commas", "n_words"),
        share("n_capitals", "n_words"), share("n_letters", "word_chars")], axis=1)


def labelled_sample(stats: DataFrame, labels: DataFrame, most: int, seed: int = 42) -> dict[str, np.ndarray]:
    """Counts and ``quality`` of at most ``most`` labelled documents, drawn by a seeded order.

    Ids or labels that are null are left out; of a repeated id, one label counts.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("quality"))
    drawn = marks.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(most)
    rows = stats.select("doc_id", *COUNTS).join(drawn, "doc_id").orderBy("doc_id", *COUNTS).limit(most).toPandas()
    return {k: rows[k].to_numpy() for k in (*COUNTS, "quality")}
