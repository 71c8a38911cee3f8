"""Mixing sources to target weights as a min-cost flow of words.

Documents are summed by membership pattern (the set of sources that a document
counts for), so the flow network has a node per pattern and per source,
however many documents there are.  Words flow from patterns to the quotas of
their sources; networks without a common source are solved apart, in parallel.  Every further pass over the same documents costs more than the
one before, so repetition is spread before it is deepened.  Within a pattern, a
seeded order decides which documents get the last, partial pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.llm.graphs import components
from jsonloom.llm.tables import computed, stored_side
from jsonloom.operators.ids import number_in_order
from jsonloom.session import materialize

SLOTS = 1024  # steps of the seeded order; each is cut into as many again


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Number each ``source`` by code point, null last, and add its ``target`` in words.

    ``share`` of all words is dealt by weight.  No target passes ``most`` times its ``source_size``; what is over is
    dealt again among the others, by weight, until none is above.  Only sums reach the driver.
    """
    numbered = number_in_order(sizes, [F.col("source").isNull(), F.col("source")], "source_no")
    turn = ((F.col("source_no") - 1) % len(weights) + 1).cast("int")
    sources = materialize(numbered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    unit, n_full = 0.0, None
    while True:
        full = F.col("weight") * unit > F.col("source_size") * most
        now = sources.agg(F.count_if(full).alias("n"), F.sum("source_size").alias("size"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
                          F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)).alias("full")).first()
        if now.n == n_full or not now.open:
            return sources.withColumn("target", F.least(F.col("weight") * unit, F.col("source_size") * most)).drop("weight")
        unit, n_full = (share * now["size"] - most * now.full) / now.open, now.n


def route(supply: Sequence[float], members: Sequence[Sequence[int]], quota: Sequence[float],
          passes: int = 2) -> np.ndarray:
    """Words that pattern p sends to source s, at the least cost of repetition.

    The k-th pass over a pattern's documents costs k squared a word.
    Augments along cheapest paths (Bellman-Ford over the small network).
    """
    n, m = len(supply), len(quota)
    sent, wanted = np.zeros((n, m)), np.array(quota, float)
    least = 1e-9 * max(1.0, sum(quota))
    used = np.zeros(n)
    while True:
        # cost[p]: cheapest word that pattern p can free, by itself or by another's help
        cost, via = np.full(n, np.inf), [None] * n
        for p in range(n):
            k = int((used[p] + least) // supply[p]) + 1 if supply[p] else passes + 1
            if k <= passes:
                cost[p] = k * k
        changed = True
        while changed:
            changed = False
            for p in range(n):  # p gives up words of source s that pattern q can send instead
                for s in np.flatnonzero(sent[p] > least):
                    for q in range(n):
                        if q != p and s in members[q] and cost[q] < cost[p]:
                            cost[p], via[p], changed = cost[q], (int(s), q), True
        open_ = [(cost[p], p, s) for p in range(n) for s in members[p]
                 if wanted[s] > least and cost[p] < np.inf]
        if not open_:
            return sent
        _, p, s = min(open_)
        path, amount = [(p, s)], wanted[s]
        while via[p] is not None:
            s2, q = via[p]
            amount = min(amount, sent[p, s2])
            path.append((q, s2))
            p = q
        k = int((used[p] + least) // supply[p]) + 1
        amount = min(amount, k * supply[p] - used[p])
        for (a, b), after in zip(path, [*path[1:], None]):
            sent[a, b] += amount
            if after:
                sent[a, after[1]] -= amount
        used[p] += amount
        wanted[path[0][1]] -= amount


def solve_network(members: pd.DataFrame, most: int) -> list[tuple]:
    """Pattern, supply, words wanted, and summed size and target of its sources, for each pattern of one network.

    ``members`` has a row per pattern and source.
    """
    quota = dict(zip(members.source_no, members.target))
    at = {source: i for i, source in enumerate(sorted(quota))}
    patterns: dict[str, list] = {}
    for pattern, supply, source, size, target in sorted(zip(
            members.pattern, members.supply, members.source_no, members.source_size, members.target)):
        of = patterns.setdefault(pattern, [supply, [], 0, 0.0])
        of[1].append(at[source])
        of[2] += size
        of[3] += target
    sent = route([of[0] for of in patterns.values()], [of[1] for of in patterns.values()], [quota[s] for s in at], most).sum(axis=1)
    return [(pattern, float(supply), float(min(words, most * supply)), int(size), float(target))
            for (pattern, (supply, _, size, target)), words in zip(patterns.items(), sent)]


def take_documents(sized: DataFrame, wanted: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``taken``: the words that each document of a pattern contributes.

    ``sized`` has ``doc_id``, ``pattern`` and ``size``; ``wanted`` has the
    words to take per ``pattern`` and its ``supply``.  Whole passes take every document;
    the rest goes to the first documents in a seeded order, found by summing
    the sizes in a fixed number of slots and then those within the slot where
    the quota ends.  Sums, never documents, are brought together.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    slots = sized.select("*", F.pmod(order, F.lit(SLOTS)).alias("slot"),
                         F.pmod(F.shiftright(order, 20), F.lit(SLOTS)).alias("step"))
    whole = F.when(F.col("supply") > 0, F.floor(F.col("wanted") / F.col("supply"))).otherwise(0)
    goal = wanted.select("pattern", whole.alias("whole"),
                         (F.col("wanted") - whole * F.col("supply")).alias("rest"))

    def cut(rows: DataFrame, by: str, goal: DataFrame, rest: str) -> DataFrame:
        """The step of the order in which the quota ends, and what is left to fill there."""
        sums = rows.groupBy("pattern", by).agg(F.sum("size").alias("n"))
        before = F.sum("n").over(Window.partitionBy("pattern").orderBy(by)) - F.col("n")
        return (sums.select("pattern", by, "n", before.alias("before")).join(goal, "pattern")
                .where((F.col("before") <= F.col(rest)) & (F.col("before") + F.col("n") > F.col(rest)))
                .select("pattern", F.col(by).alias(f"last_{by}"),
                        (F.col(rest) - F.col("before")).alias(f"left_{by}"),
                        (2 * (F.col(rest) - F.col("before")) >= F.col("n")).alias(f"most_of_{by}")))

    first = stored_side(goal.join(cut(slots, "slot", goal, "rest"), "pattern", "left"))
    inside = slots.join(first, "pattern").where("slot = last_slot")
    second = stored_side(first.join(cut(inside, "step", first.select("pattern", "left_slot"),
                                        "left_slot"), "pattern", "left"))
    again = (F.col("slot") < F.col("last_slot")) | (
        (F.col("slot") == F.col("last_slot")) & (
            (F.col("step") < F.col("last_step"))
            | (F.col("step") == F.col("last_step")) & F.col("most_of_step")))
    return slots.join(second, "pattern").select(
        *sized.columns, (F.col("size") * (F.col("whole") + F.coalesce(again, F.lit(False)).cast("int")))
        .cast("long").alias("taken"))


def plan_patterns(patterns: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words ``wanted`` of each pattern, with the summed size and target of its sources.

    ``patterns`` has ``pattern``, its ``sources`` and their words, ``supply``.  Sources that no document links
    share no words, so the flow network falls apart into components, each solved in a task of its own.
    """
    members = patterns.select("pattern", "supply", F.explode("sources").alias("source"))
    sources = source_targets(members.groupBy("source").agg(F.sum("supply").alias("source_size")), weights, share, most)
    named = stored_side(sources.withColumnRenamed("source", "_source"))
    members = materialize(members.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source"))
    first = members.groupBy("pattern").agg(F.min("source_no").alias("a"), F.collect_list("source_no").alias("all"))
    whole = components(first.select("a", F.explode("all").alias("b")))
    members = members.join(stored_side(whole), F.col("source_no") == F.col("node"), "left").withColumn(
        "network", F.coalesce("component", "source_no"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        solved = [solve_network(network, most) for _, network in rows.groupby("network")]
        return pd.DataFrame([row for network in solved for row in network], columns=["pattern", "supply", "wanted", "source_size", "target"])

    # A call costs more than a small network, so each gets some thousand rows of whole networks.
    calls = 1 + members.count() // 5000
    return members.groupBy(F.pmod(F.xxhash64("network"), F.lit(calls))).applyInPandas(
        solve, "pattern string, supply double, wanted double, source_size long, target double")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: int = 2, seed: int = 42, carried: Sequence[str] = ()) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``source`` is a text, or an array of texts where sources overlap.  Sources in
    code-point order, null last, weigh ``weights``, repeating.  Returns
    ``doc_id``, ``size``, ``source_size`` and ``target`` (summed over its sources) and
    ``taken``: a document is taken whole, 0 to ``most`` times.  Null ids and repeated rows
    are documents like any other; empty texts have size 0 and give nothing.
    The columns ``carried`` of ``docs`` stay on their rows.
    There may be any number of sources; those that overlap, directly or through others, are balanced in one task.
    """
    if dict(docs.dtypes)["source"].startswith("array"):
        pattern = F.array_sort(F.array_distinct(F.coalesce("source", F.array(F.lit(None).cast("string")))))
    else:
        pattern = F.array(F.col("source").cast("string"))
    size = computed(F.col("text").cast("binary"), "long", lambda: lambda texts: pa.array(
        [len(t.split()) if t else 0 for t in texts], pa.int64()))
    sized = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.to_json(pattern).alias("pattern"),
                                    pattern.alias("sources"), size.alias("size"), *carried))
    patterns = materialize(sized.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("supply")))
    plan = stored_side(plan_patterns(patterns, weights, share, most))
    taken = take_documents(sized.drop("sources"), plan, seed)
    return taken.join(plan.select("pattern", "source_size", "target"), "pattern").select(
        "doc_id", "size", "source_size", "target", "taken", *carried)
