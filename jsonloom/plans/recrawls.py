"""Saved job searches that are crawled again and again: stored tables, and the history of postings.

``JobTables`` keeps three stored tables, extended by the crawls of one or more days at a time:

* ``jobs``       the current version of every posting, by id;
* ``locations``  every location text seen, under an id that never changes;
* ``bridge``     the locations of each job's current version.

Bad pages and postings that don't convert go to ``bad_pages`` and ``bad_jobs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonloom.functions.json import as_array, as_object, field_text, json_text, kind
from jsonloom.functions.numbers import canonical_json
from jsonloom.functions.text import split_city_state
from jsonloom.operators.history import revisions
from jsonloom.operators.ids import number_in_order, prefix_sum
from jsonloom.operators.store import LOAD, StoredTables
from jsonloom.operators.unnest import elements
from jsonloom.plans.jobs import JobsRun, validate_pages
from jsonloom.session import Run, read_table, staging

VERSION = ("captured_at", "fetch_id", "pos")
JOB_COLUMNS = ("position_title", "minimum", "maximum", "start_date", "end_date", "rate_interval_code", "url")


def location_list(locations: Column) -> Column:
    """Distinct string elements of a list of locations; empty when there is none."""
    strings = F.filter(as_array(locations), lambda e: kind(e) == "string")
    texts = F.array_distinct(F.transform(strings, lambda e: F.try_variant_get(e, "$", "string")))
    return F.coalesce(F.when(kind(locations) == "array", texts), F.array().cast("array<string>"))


class JobTables:
    """The stored jobs, locations and bridge tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = StoredTables(spark, folder)

    def load(self, pages: DataFrame, days: list[str]) -> bool:
        """Add the crawls of ``days`` (UTC dates of ``captured_at``, as text); False if all were loaded before.

        Days load in order: alone or several at once, the tables come out the same.  A posting replaces
        the stored version only if it was captured later.
        """
        load, days = self.store.begin_days(days)
        if not days:
            return False
        with staging(self.spark, "jobs") as run:
            job = JobsRun(self.spark, pages.where(F.to_date("captured_at").cast("string").isin(days)), run)
            typed = run.write(job.jobs.where("id IS NOT NULL").select(
                "id", *VERSION, *JOB_COLUMNS, location_list(F.col("locations")).alias("locations")), "typed")
            self.store.add(load, "bad_pages", job.validated.where("reason IS NOT NULL").select(
                "fetch_id", "captured_at", "reason", "response"))
            self.store.add(load, "bad_jobs", job.quarantined_jobs.select("fetch_id", "pos", "captured_at", "id", "failed_fields"))
            changed = self.store.upsert(load, "jobs", typed, ["id"], VERSION)
            self._link(typed, changed, load)
            self.store.commit(load)
        return True

    def _link(self, typed: DataFrame, changed: DataFrame, load) -> None:
        """Number the locations that are new, and link the changed jobs to theirs."""
        seen = typed.select(F.to_date("captured_at").alias("first_day"), F.explode("locations").alias("loc"))
        city, state = split_city_state(F.col("loc"))
        new = self.store.unseen(load, "locations", seen, ["loc"], "location_id")
        self.store.add(load, "locations", new.select("location_id", "loc", city.alias("city"), state.alias("state"), "first_day"))
        links = changed.select("id", F.explode("locations").alias("loc")).join(
            self.store.rows("locations", load).select("loc", "location_id"), "loc")
        self.store.add(load, "bridge", links.select("id", "location_id"))

    def current(self) -> DataFrame:
        """Every job's current version, one row per location or one without.

        A bridge row counts if the load that wrote it also wrote the job's current version.
        """
        state = self.store.state()
        jobs = self.store.newest("jobs", ["id"], state)
        links = self.store.rows("bridge", state)
        places = self.store.rows("locations", state).select("location_id", "city", "state")
        return (jobs.join(links, ["id", LOAD], "left").join(places, "location_id", "left")
                .select("id", "position_title", "minimum", "maximum", "start_date", "end_date",
                        "location_id", "city", "state", "url"))


# ---------------------------------------------------------------- queries ---

def refresh_jobs_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all crawls into new stored tables, the last days one by one, and serve the current jobs."""
    pages = read_table(spark, data_dir, "job_recrawls")
    days = sorted(r[0] for r in pages.select(F.to_date("captured_at").cast("string")).distinct().collect())
    tables = JobTables(spark, Run(spark, "job_tables").folder)
    for batch in (days[:-2], days[-2:-1], days[-1:]):
        if batch:
            tables.load(pages, batch)
    return tables.current()


def posting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch at which a posting's content changed, with the keys that changed."""
    run = Run(spark, "posting_revisions")
    pages = validate_pages(read_table(spark, data_dir, "job_recrawls"), dedupe=False).where("reason IS NULL")
    found = elements(pages, "doc", keep=["fetch_id", "search_query", "captured_at"], value="posting").where(
        kind("posting") == "object")
    found = found.select(field_text("posting", "id").alias("posting_id"), "captured_at", "fetch_id", "pos", "search_query",
                         json_text("posting").alias("posting")).where("posting_id IS NOT NULL")
    found = run.write(found.withColumn("digest", F.sha2(canonical_json(F.col("posting")), 256)), "postings")
    changed = revisions(found.select("posting_id", *VERSION, "digest"), "posting_id", VERSION, "digest")

    # Contents are joined only to the revisions, by the posting's place, which no two share.
    place = ["fetch_id", "pos"]
    members = F.transform_values(as_object(F.parse_json("posting")), lambda _, v: canonical_json(json_text(v)))
    before = found.select(*[F.col(c).alias(f"_{c}") for c in place], members.alias("_old"))
    after = changed.drop("digest").join(found.select(*place, "search_query", "posting", members.alias("_new")), place)
    both = after.join(before, (F.col("previous.fetch_id") == F.col("_fetch_id")) & (F.col("previous.pos") == F.col("_pos")), "left")
    keys = F.array_sort(F.array_union(F.map_keys("_old"), F.map_keys("_new")))
    differ = F.filter(keys, lambda k: ~F.element_at("_old", k).eqNullSafe(F.element_at("_new", k)))
    return both.select("posting_id", "revision", "fetch_id", "pos", "search_query", "captured_at", "posting",
                       F.when(F.col("revision") > 1, differ).alias("changed_keys"))


def complete_crawls(pages: DataFrame, step: int = 100) -> tuple[DataFrame, DataFrame]:
    """Crawls that reached the end of their search, and the pages of each.

    A crawl starts at a search's first page and holds the pages up to the next one.  It is complete when it has every
    page from 0 in steps of ``step`` and the last is empty.  Complete crawls are numbered over all searches
    (``crawl``), one after the other within each.  ``pages`` are good pages.
    """
    opens = (F.col("page_from") == 0).cast("int")
    seen = prefix_sum(pages.select("search_query", "captured_at", "fetch_id", "page_from", "n_postings"),
                      [F.col(c) for c in ("search_query", "captured_at", "fetch_id")], weight=opens, out_col="before")
    seen = seen.withColumn("start", F.col("before") + opens)
    place = F.struct("captured_at", "fetch_id")
    found = seen.groupBy("search_query", "start").agg(
        F.min(F.when(opens == 1, place)).alias("first"), F.count_distinct("page_from").alias("n"),
        F.max(F.struct("page_from", (F.col("n_postings") == 0).alias("empty"))).alias("end"),
        F.bool_and(F.col("page_from") % step == 0).alias("even"))
    whole = found.where((F.col("end.page_from") == (F.col("n") - 1) * step) & F.col("end.empty") & F.col("even")
                        & F.col("first").isNotNull()).select("search_query", "start", F.col("first.captured_at").alias("opened_at"),
                                                             F.col("first.fetch_id").alias("first_crawl"))
    whole = number_in_order(whole, [F.col(c) for c in ("search_query", "opened_at", "first_crawl")], "crawl")
    whole = Run(pages.sparkSession, "crawls").write(whole, "crawls")
    return whole.drop("start"), seen.join(whole.select("search_query", "start", "crawl"), ["search_query", "start"]).select("fetch_id", "crawl")


def posting_listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each search listed each posting, by its complete crawls."""
    run = Run(spark, "listing_periods")
    pages = validate_pages(read_table(spark, data_dir, "job_recrawls"), dedupe=False).where("reason IS NULL")
    pages = run.write(pages.drop("response"), "pages")
    crawls, members = complete_crawls(pages)
    listed = elements(pages, "doc", keep=["fetch_id", "search_query"], value="posting").where(kind("posting") == "object").select(
        "fetch_id", "search_query", field_text("posting", "id").alias("posting_id")).where("posting_id IS NOT NULL")
    listed = listed.join(members, "fetch_id").select("posting_id", "search_query", "crawl").distinct()
    # Crawls in a row have numbers in a row, so number less rank is one value per unbroken run.
    rank = F.row_number().over(Window.partitionBy("posting_id", "search_query").orderBy("crawl"))
    runs = listed.withColumn("run", F.col("crawl") - rank).groupBy("posting_id", "search_query", "run").agg(
        F.min("crawl").alias("from"), F.max("crawl").alias("to"), F.count("*").alias("n_crawls"))
    at = lambda name, *columns: crawls.select(F.col("crawl").alias(name), *columns)
    after = crawls.select((F.col("crawl") - 1).alias("to"), "search_query", F.col("opened_at").alias("gone_at"))
    return (runs.join(at("from", "first_crawl", F.col("opened_at").alias("listed_from")), "from")
            .join(at("to", F.col("opened_at").alias("last_listed")), "to")
            .join(after, ["to", "search_query"], "left")
            .select("posting_id", "search_query", "first_crawl", "listed_from", "last_listed", "gone_at", "n_crawls"))
