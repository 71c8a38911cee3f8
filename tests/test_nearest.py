"""Nearest points against a comparison with every point, at poles, the date line and in crowds."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from jsonloom.operators.nearest import nearest
from jsonloom.plans.city_weather import answer_requests


def _metres(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, h)))


def _places(n, seed):
    draw = random.Random(seed)
    anywhere = [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(n)]
    crowd = [(48 + draw.uniform(0, 0.2), 11 + draw.uniform(0, 0.2)) for _ in range(n)]
    return [*anywhere, *crowd, (90.0, 0.0), (-90.0, 12.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (48.1, 11.1)]


@pytest.mark.parametrize("n_points", [0, 3, 400])
def test_nearest_equals_comparing_all(spark, n_points):
    points = [(i, *p) for i, p in enumerate(_places(n_points, 1) if n_points else [])]
    queries = [(*p, k) for p, k in zip(_places(20, 2), [1, 2, 5, 30, 1000] * 20)]
    got = {}
    for r in nearest(spark.createDataFrame(queries, "q_lat double, q_lon double, n int"),
                     spark.createDataFrame(points, "id long, lat double, lon double"), "id", "n").collect():
        got.setdefault((r.q_lat, r.q_lon), []).append((r["rank"], r.distance_m, r.id))
    for lat, lon, k in queries:
        want = sorted((_metres((lat, lon), p), i) for i, *p in points)
        found = sorted(got.get((lat, lon), []))
        assert [r for r, *_ in found] == list(range(1, min(k, len(want)) + 1))
        assert [m for _, m, _ in found] == sorted(m for _, m, _ in found)
        assert all(abs(m - d) <= 1 for (_, m, _), (d, _) in zip(found, want))
        assert len({i for *_, i in found}) == len(found)


def test_requests_for_the_same_centre_and_invalid_places(spark):
    history = spark.sql("""
        SELECT id AS city_api_id, timestamp'2026-01-01' + make_interval(0, 0, 0, 0, n) AS obs_ts, concat('c', id) AS city_name,
               IF(id = 3 AND n = 1, NULL, IF(id = 4, 91D, id * 1D)) AS lat, n * 1D AS lon, 1D AS temp, 2D AS pressure, 3D AS humidity
        FROM VALUES (1), (2), (3), (4), (5) AS c(id) CROSS JOIN (VALUES (0), (1) AS t(n))""")
    requests = spark.createDataFrame([(1, 0.0, 180.0, 1), (2, 0.0, 180.0, 9), (3, 95.0, 0.0, 2), (4, 5.0, 1.0, 0), (5, 5.0, 1.0, 1)],
                                     "fetch_id long, req_lat double, req_lon double, req_cnt int")
    rows = sorted((r.fetch_id, r["rank"], r.city_api_id) for r in answer_requests(requests, history).collect())
    assert rows == [(1, 1, 5), (2, 1, 5), (2, 2, 2), (2, 3, 1), (5, 1, 5)]


def test_few_queries_are_ranked_by_several_tasks(spark):
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(_places(300, 3))], "id long, lat double, lon double")
    queries = spark.createDataFrame([(*p, 50) for p in _places(20, 4)], "q_lat double, q_lon double, n int")
    found = nearest(queries, points, "id", "n").withColumn("task", F.spark_partition_id())
    per_task = [r["count"] for r in found.groupBy("task").count().collect()]
    assert max(per_task) <= sum(per_task) / 2
