"""Connected components of link tables, and groups within one task's rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsonloom.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has long columns ``a`` and ``b``; nulls and self-links are
    ignored, direction and repeats do not matter.  Returns ``node`` and
    ``component`` for every node that is not the smallest of its component.

    Each round points every node at its smallest neighbour, hands its other
    neighbours on to that one, and skips one level up.  Parents only ever get
    smaller, so the rounds end when nothing changes, after a number of rounds
    that grows with the logarithm of the longest chain.  Every round reads
    stored tables, so a lost executor costs one round at most.
    """
    pairs = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.col("up").cast("decimal(38,0)")),
                        F.sum(F.col("node").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return pairs.select("node", F.col("up").alias("component"))
        state = now
        lowest = materialize(pairs.groupBy("node").agg(F.min("up").alias("least")))
        hooked = (pairs.join(lowest, "node")
                  .select(F.explode(F.array(F.struct("node", F.col("least").alias("up")),
                                            F.struct(F.col("up").alias("node"),
                                                     F.col("least").alias("up")))).alias("p"))
                  .select("p.*").where("node <> up").distinct())
        above = lowest.select(F.col("node").alias("up"), F.col("least").alias("higher"))
        pairs = materialize(hooked.join(above, "up", "left")
                            .select("node", F.coalesce("higher", "up").alias("up")).distinct())


class Groups:
    """Groups of row numbers that merge as links between rows turn up."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        """Join the groups of rows ``i[k]`` and ``j[k]`` for every k."""
        a, b = self.of[i], self.of[j]
        apart = a != b
        if not apart.any():
            return
        pairs = np.unique(np.stack([np.minimum(a, b)[apart], np.maximum(a, b)[apart]]), axis=1)
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while (y := root.get(x, x)) != x:
                root[x] = root.get(y, y)
                x = y
            return x

        for x, y in pairs.T.tolist():
            x, y = top(x), top(y)
            root[max(x, y)] = min(x, y)
        moved = np.array(sorted(root))
        target = np.array([top(x) for x in moved.tolist()])
        at = np.minimum(np.searchsorted(moved, self.of), len(moved) - 1)
        self.of = np.where(moved[at] == self.of, target[at], self.of)

    def links(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's id with the smallest id of its group, where they differ."""
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, self.of, ids)
        least = least[self.of]
        moved = least != ids
        return ids[moved], least[moved]
