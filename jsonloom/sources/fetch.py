"""Fetching API responses into a landing table, with resume after a stop.

A fetcher turns a DataFrame of requests into the same rows plus ``status``
('ok' or 'failed') and ``response`` (the body text, NULL when failed).
Requests are fetched in parallel by Spark tasks, and every response is
appended to the landing table, stamped with capture time and user, before
anything parses it.  Tasks retry and plans recompute, so responses are only
ever used after they have been landed.

``HttpFetcher`` calls a URL per request from inside tasks (Arrow batches
through ``mapInPandas``); any DataFrame-to-DataFrame function with the same
contract can stand in for it, for example one that replays recorded
responses.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jsonloom.functions.json import array_length, parse_valid
from jsonloom.operators.merge import pick_per_key
from jsonloom.session import configure, materialize

Fetcher = Callable[[DataFrame], DataFrame]


class HttpFetcher:
    """GET ``url_template.format(**request)`` for every request row.

    Concurrency is bounded by the number of partitions of the requests;
    each call has a timeout, and any error or non-200 answer is a failure.
    Recorded responses can be replayed through ``file://`` URLs.
    """

    def __init__(self, url_template: str, timeout: float = 30.0):
        self.url_template = url_template
        self.timeout = timeout

    def __call__(self, requests: DataFrame) -> DataFrame:
        template, timeout = self.url_template, self.timeout
        schema = StructType(requests.schema.fields + [StructField("status", StringType()),
                                                      StructField("response", StringType())])

        def fetch_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                statuses, bodies = [], []
                for row in pdf.to_dict("records"):
                    try:
                        with urllib.request.urlopen(template.format(**row), timeout=timeout) as r:
                            body = r.read().decode("utf-8")
                            # Non-HTTP URLs (file://) carry no status code.
                            ok = getattr(r, "status", None) in (200, None)
                    except (urllib.error.URLError, TimeoutError, ValueError):
                        body, ok = None, False
                    statuses.append("ok" if ok else "failed")
                    bodies.append(body if ok else None)
                yield pdf.assign(status=statuses, response=bodies)

        return requests.mapInPandas(fetch_all, schema)


def _stamp(df: DataFrame, captured_by: str) -> DataFrame:
    return df.withColumns({"captured_at": F.current_timestamp(),
                           "captured_by": F.lit(captured_by)})


def _landed(spark: SparkSession, landing: str) -> DataFrame | None:
    try:
        return spark.read.parquet(landing)
    except Exception:  # no landing table yet: nothing fetched so far
        return None


def _summarise(landed: DataFrame, progress: str) -> None:
    """Append the progress rows of ``landed`` pages: where each search stands."""
    (landed.select("search_query", "page_from", "status",
                   F.coalesce(array_length(parse_valid("response")) == 0, F.lit(False))
                   .alias("empty"), "round")
     .write.mode("append").partitionBy("round").parquet(progress))


def _sync_progress(spark: SparkSession, landing: str, progress: str) -> int:
    """Summarise rounds landed but not summarised (a stop between the two
    writes); return the number of the next round."""
    landed = _landed(spark, landing)
    if landed is None:
        return 0
    done = _landed(spark, progress)
    rounds = {r["round"] for r in landed.select("round").distinct().collect()}
    summarised = set() if done is None else {r["round"] for r in done.select("round").distinct().collect()}
    for n in sorted(rounds - summarised):
        _summarise(landed.filter(F.col("round") == n), progress)
    return max(rounds) + 1


def ingest_paged(spark: SparkSession, queries: DataFrame, fetcher: Fetcher, landing: str, *,
                 page_size: int = 100, captured_by: str = "ingest",
                 max_rounds: int | None = None, progress: str | None = None) -> DataFrame:
    """Fetch every search of ``queries`` (column ``search_query``) page by page.

    Each round requests the next page of every search still running, in
    parallel, and lands the answers in its own partition of ``landing``.  A
    search stops at its first failed request or at an empty page.  A small
    progress table (one row per landed page, next to the landing table by
    default) records where each search stands; every response is parsed
    once, in its round.  A run stopped after any round (``max_rounds``)
    resumes where it stopped without fetching a landed page again.  Returns
    the landed successful pages.
    """
    configure(spark)
    progress = progress or landing.rstrip("/") + "_progress"
    next_round = _sync_progress(spark, landing, progress)
    searches = queries.select("search_query").distinct()
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        state = _landed(spark, progress)
        if state is None:
            todo = searches.withColumn("page_from", F.lit(0))
        else:
            last = pick_per_key(state.select("search_query", "page_from", "status", "empty"),
                                ["search_query"], [F.col("page_from")], highest=True)
            ended = last.filter((F.col("status") != "ok") | F.col("empty")).select("search_query")
            resume = last.join(ended, "search_query", "left_anti").select(
                "search_query", (F.col("page_from") + page_size).alias("page_from"))
            fresh = searches.join(last.select("search_query"), "search_query", "left_anti") \
                .withColumn("page_from", F.lit(0))
            todo = resume.unionByName(fresh)
        todo = materialize(todo.withColumn("page_from", F.col("page_from").cast("int"))
                           .withColumn("page_size", F.lit(page_size)))
        if todo.isEmpty():
            break
        answers = fetcher(todo)
        (_stamp(answers.select("search_query", "page_from", "page_size", "status", "response"),
                captured_by).withColumn("round", F.lit(next_round))
         .write.mode("append").partitionBy("round").parquet(landing))
        _summarise(spark.read.parquet(landing).filter(F.col("round") == next_round), progress)
        next_round += 1
        rounds += 1
    landed = _landed(spark, landing)
    if landed is None:
        return spark.createDataFrame([], "search_query string, page_from int, response string, "
                                         "captured_by string, captured_at timestamp")
    return landed.filter(F.col("status") == "ok").select(
        "search_query", "page_from", "response", "captured_by", "captured_at")


def ingest_requests(spark: SparkSession, requests: DataFrame, key: str, fetcher: Fetcher,
                    landing: str, *, captured_by: str = "ingest", buckets: int = 1,
                    max_buckets: int | None = None) -> DataFrame:
    """Fetch one response per request row, keyed by ``key``, into ``landing``.

    A request already landed with status 'ok' is never fetched again; a
    failed one is retried on the next run.  Requests are fetched in
    ``buckets`` hash buckets of the key, each landed before the next starts,
    so a stop between buckets (``max_buckets``) loses nothing.  Returns one
    row per request: its successful attempt, else its latest failed one.
    """
    configure(spark)
    cols = requests.columns
    for b in range(buckets):
        if max_buckets is not None and b >= max_buckets:
            break
        todo = requests.filter(F.pmod(F.xxhash64(key), F.lit(buckets)) == b)
        landed = _landed(spark, landing)
        if landed is not None:
            todo = todo.join(landed.filter(F.col("status") == "ok").select(key), key, "left_anti")
        answers = fetcher(todo)
        _stamp(answers.select(*cols, "status", "response"), captured_by) \
            .write.mode("append").parquet(landing)
    landed = _landed(spark, landing)
    best = pick_per_key(landed, [key], [(F.col("status") == "ok"), F.col("captured_at")],
                        highest=True)
    return best.select(*cols, "status", "response", "captured_by", "captured_at")
