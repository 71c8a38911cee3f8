"""Small tables for the corpus operators, odd rows included.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, bits string, node long"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: copies, near copies, shared lines and passages, nulls, blanks, one long text."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, passage = "A line that many documents SHARE here", say(60)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        parts = [say(rng.randint(1, 80)) for _ in range(rng.randint(1, 5))]
        if i % 4 == 0:
            parts.insert(1, "  " + shared.swapcase() + "\t")
        if i % 7 == 0:
            parts.append(say(9) + " " + passage + " " + say(9))
        rows.append((i, "\n".join(parts)))
    base = say(300)
    for i in range(60, 75):  # near copies: one word changed
        near = base.split()
        near[rng.randrange(300)] = "changed"
        rows.append((i, " ".join(near)))
    rows += [(i, rows[3][1]) for i in (75, 76, 77)]
    rows += [(78, None), (79, ""), (80, " \n\t\n "), (81, "one"), (82, "éÉ  x y \U0001f600"),
             (83, say(30_000)), (84, passage[: len(passage) // 2] * 3), (85, "a a a a a a\n" * 30)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with further columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 1, "clash", 5) for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
