"""The jobs job: a paged job-search feed, from landed pages to the analysis view.

Stages, each a table written to the run folder:

1. ``pages``      landed pages, one per fetch (re-appended copies removed),
                  validated: good pages keep the parsed document, the rest go
                  to ``pages_quarantine`` with a reason.
2. ``postings``   one row per element of a good page.
3. ``jobs``       typed postings.  Salary fields are staged as text, repaired
                  (fractions truncated) and cast; postings that still fail go to
                  ``jobs_quarantine`` naming the fields.
4. ``locations``  the location dimension: distinct texts split into city and
                  state, with a surrogate id.
5. ``bridge``     one row per job and listed location, linked to the dimension.
6. the ``jobs_analysis`` view: jobs left-joined through the bridge to cities.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from jsonloom.functions import convert
from jsonloom.functions.json import (
    TRIM_SQL, VALID_JSON_SQL,
    as_array, field, field_text, json_text, kind, parse_valid,
)
from jsonloom.functions.numbers import canonical_json
from jsonloom.functions.text import split_city_state
from jsonloom.operators.ids import dense_ids, prefix_sum, rank_by
from jsonloom.operators.merge import drop_copies
from jsonloom.operators.tables import insert_select
from jsonloom.operators.records import Field, populate, populate_strict
from jsonloom.operators.unnest import elements
from jsonloom.session import Run, read_table
from jsonloom.sources.tables import broadcast_if_small, small_enough

# The typed jobs table, by key name of the posting object.
JOB_FIELDS = (
    Field.of("id"),
    Field.of("url"),
    Field.of("position_title"),
    Field.of("minimum", to=convert.int_truncated),
    Field.of("maximum", to=convert.int_truncated),
    Field.of("rate_interval_code"),
    Field.of("start_date", to=convert.date),
    Field.of("end_date", to=convert.date),
)

# The strict load takes no salary that would have to be cut.
STRICT_FIELDS = tuple(Field.of(f.name, to=convert.int_exact) if f.name in ("minimum", "maximum") else f
                      for f in JOB_FIELDS)

ANALYSIS_COLUMNS = ("id", "position_title", "minimum", "maximum", "start_date", "end_date",
                    "city", "state", "url")

PAGE_REASONS = ("no_response", "http_error", "not_json", "not_array")

# The stored table of numbered postings, appended to by later loads.
NUMBERED_POSTINGS = StructType([StructField("fetch_id", LongType()),
                                StructField("pos", IntegerType()),
                                StructField("row_id", LongType())])


def validate_pages(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per fetch: the parsed page when it is good, else the first reason.

    Reasons in order: ``no_response`` (NULL body), ``http_error`` (status not
    200), ``not_json`` (not exactly one JSON value), ``not_array``.  Rows that
    share a fetch_id are copies; with ``dedupe`` one of them is kept.
    """
    doc = parse_valid(F.col("response"))
    if dedupe:
        pages = drop_copies(pages, "fetch_id")
    checked = pages.select(
        "fetch_id", "search_query", "page_from", "page_size", "http_status", "response",
        "captured_at", "captured_by", doc.alias("doc"))
    reason = (F.when(F.col("response").isNull(), "no_response")
              .when(F.col("http_status") != 200, "http_error")
              .when(F.col("doc").isNull(), "not_json")
              .when(kind("doc") != "array", "not_array"))
    return checked.withColumn("reason", reason).withColumn(
        "n_postings", F.when(F.col("reason").isNull(), F.size(as_array("doc")).cast("int")))


def location_texts(jobs: DataFrame) -> DataFrame:
    """String elements of every ``locations`` list, one row per element."""
    el = elements(jobs.filter(kind("locations") == "array"), "locations",
                  keep=["fetch_id", F.col("pos").alias("job_pos"), "id"], pos="loc_pos",
                  value="loc_v")
    return el.filter(kind("loc_v") == "string").withColumn(
        "loc", F.variant_get("loc_v", "$", "string"))


class JobsRun:
    """One run of the jobs job over a landing table of pages."""

    def __init__(self, spark: SparkSession, pages: DataFrame, run: Run | None = None):
        self.spark = spark
        self.landed = pages
        self.run = run or Run(spark, "jobs")

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "JobsRun":
        return cls(spark, read_table(spark, data_dir, "job_pages"))

    @cached_property
    def validated(self) -> DataFrame:
        """All pages with their check; good ones also under ``good_pages``."""
        checked = validate_pages(self.landed).withColumn("bad", F.col("reason").isNotNull())
        good, bad = self.run.write_split(
            checked.withColumn("doc", F.when(~F.col("bad"), F.col("doc")))
            .withColumn("response", F.when(F.col("bad"), F.col("response"))), "pages", "bad")
        self._good = good
        return good.unionByName(bad)

    @cached_property
    def good_pages(self) -> DataFrame:
        self.validated
        return self._good.drop("response")

    @cached_property
    def postings(self) -> DataFrame:
        el = elements(self.good_pages, "doc",
                      keep=["fetch_id", "captured_at", "captured_by"], value="posting")
        out = el.select("fetch_id", "pos",
                        F.when(kind("posting") == "object", field_text("posting", "id"))
                        .alias("posting_id"),
                        "posting", "captured_at", "captured_by")
        return self.run.write(out, "postings")

    @cached_property
    def objects(self) -> DataFrame:
        return self.postings.filter(kind("posting") == "object")

    def _typed(self) -> DataFrame:
        return populate(self.objects, "posting", JOB_FIELDS,
                        keep=["fetch_id", "pos", "captured_at", "captured_by",
                              field("posting", "locations").alias("locations_v")])

    @cached_property
    def jobs(self) -> DataFrame:
        """Typed jobs; ``locations`` stays a VARIANT (NULL for JSON null).

        Postings with a failing field land in the ``quarantined=true`` part
        of the same table, with the names of the failing fields.
        """
        cols = ["fetch_id", "pos", *[f.name for f in JOB_FIELDS],
                F.when(kind("locations_v") != "null", F.col("locations_v")).alias("locations"),
                "captured_at", "captured_by", "failed_fields",
                (F.size("failed_fields") > 0).alias("quarantined")]
        good, self._failed = self.run.write_split(self._typed().select(*cols), "jobs", "quarantined")
        return good.drop("failed_fields")

    @cached_property
    def quarantined_jobs(self) -> DataFrame:
        """Postings with a value that doesn't convert, and the names of the failing fields."""
        self.jobs
        return self._failed

    def jobs_strict(self) -> DataFrame:
        """Typed jobs that fail the whole load on the first value that doesn't convert."""
        typed = populate_strict(self.objects, "posting", STRICT_FIELDS,
                                keep=["fetch_id", "pos", "captured_at", "captured_by"],
                                label=["fetch_id", "pos"])
        return self.run.write(typed, "jobs_strict")

    @cached_property
    def locations(self) -> DataFrame:
        texts = location_texts(self.jobs).select("loc").distinct()
        city, state = split_city_state(F.col("loc"))
        dim = dense_ids(texts.select("loc", city.alias("city"), state.alias("state")))
        return self.run.write(dim.select("id", "loc", "city", "state"), "locations")

    @cached_property
    def bridge(self) -> DataFrame:
        dim = (self.locations.filter(F.col("state").isNotNull())
               .select(F.concat_ws(", ", "city", "state").alias("_key"),
                       F.col("id").alias("location_id")))
        links = location_texts(self.jobs).join(F.broadcast(dim) if small_enough(dim) else dim,
                                               F.col("loc") == F.col("_key"), "left")
        rows = dense_ids(links.select(F.col("id").alias("job_id"), "loc", "location_id"))
        return self.run.write(rows.select("id", "job_id", "loc", "location_id"), "bridge")

    @cached_property
    def analysis(self) -> DataFrame:
        """The analysis view: one row per job and bridge row of its id."""
        dim = broadcast_if_small(self.locations.select(
            F.col("id").alias("location_id"), "city", "state"))
        x = self.bridge.select("job_id", "location_id").join(dim, "location_id", "left")
        j = self.jobs.select("id", "position_title", "minimum", "maximum", "start_date",
                             "end_date", "url")
        view = j.join(x, j["id"] == x["job_id"], "left").select(*ANALYSIS_COLUMNS)
        view.createOrReplaceTempView("jobs_analysis")
        return self.spark.table("jobs_analysis")


# ---------------------------------------------------------------- queries ---

# The same page checks in DuckDB SQL over the landing table, as a reference for tests.
PAGE_CHECKS_SQL = f"""
WITH pages AS (
  SELECT DISTINCT fetch_id, response, http_status, {TRIM_SQL.format('response')} AS t
  FROM job_pages
), checked AS (
  SELECT fetch_id, response, http_status, t, coalesce({VALID_JSON_SQL}, false) AS ok FROM pages
), kinds AS (
  SELECT *, CASE WHEN ok THEN json_type(t) END AS kind FROM checked
)
SELECT fetch_id,
       CASE WHEN response IS NULL THEN 'no_response'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT ok THEN 'not_json'
            WHEN kind <> 'ARRAY' THEN 'not_array' END AS reason,
       CASE WHEN response IS NOT NULL AND http_status = 200 AND kind = 'ARRAY'
            THEN CAST(json_array_length(t) AS INTEGER) END AS n_postings
FROM kinds
"""


def validate_job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed page: reason for bad ones, posting count for good ones."""
    return JobsRun.from_dir(spark, data_dir).validated.select("fetch_id", "reason", "n_postings")


def job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting of every good page, with the page's capture stamps."""
    p = JobsRun.from_dir(spark, data_dir).postings
    return p.select("fetch_id", "pos", "posting_id", json_text("posting").alias("posting"),
                    "captured_at", "captured_by")


def number_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate ids 1..n for postings in load order (captured_at, fetch_id, pos).

    Only pages are ordered: a posting's id is the count of postings on
    earlier pages plus its position, so the sort never touches postings.
    """
    r = JobsRun.from_dir(spark, data_dir)
    return number_postings(r.run, r.good_pages, start=0).select("fetch_id", "pos", "row_id")


def number_postings(run: Run, good_pages: DataFrame, start: int = 0,
                    table: str = "postings_numbered") -> DataFrame:
    """Store postings numbered from ``start + 1`` in load order and return them."""
    offsets = prefix_sum(good_pages.select("fetch_id", "captured_at", "n_postings"),
                         [F.col("captured_at"), F.col("fetch_id")],
                         weight=F.col("n_postings"), out_col="before")
    el = elements(good_pages, "doc", keep=["fetch_id"], value="posting")
    numbered = el.join(broadcast_if_small(offsets.select("fetch_id", "before")), "fetch_id").select(
        "fetch_id", "pos", (F.col("before") + F.col("pos") + 1 + F.lit(start)).alias("row_id"))
    insert_select(NUMBERED_POSTINGS, numbered, run.path(table))
    return run.read(table)


def job_posting_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings unpivoted into (entity, attr, val) rows."""
    from jsonloom.operators.unnest import members
    o = JobsRun.from_dir(spark, data_dir).objects
    m = members(o, "posting", keep=["fetch_id", "pos", "posting_id"], key="attr", value="v")
    return m.select("fetch_id", "pos", F.col("posting_id").alias("entity"), "attr",
                    json_text("v").alias("val"))


def discover_posting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level posting key with its posting count and value kinds."""
    from jsonloom.operators.profile import key_report
    return key_report(JobsRun.from_dir(spark, data_dir).objects, "posting",
                      count_as="n_postings", with_kinds=True)


def suggest_posting_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """A column type suggestion for each top-level posting key."""
    from jsonloom.operators.profile import suggest_types
    return suggest_types(JobsRun.from_dir(spark, data_dir).objects, "posting")


def find_unconvertible_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose salary or date members break the typed load, with the raw text."""
    from jsonloom.operators.profile import unconvertible
    r = JobsRun.from_dir(spark, data_dir)
    checks = {"minimum": convert.int_exact, "maximum": convert.int_exact,
              "start_date": convert.date, "end_date": convert.date}
    pages = r.landed.select("fetch_id", "response")
    return unconvertible(r.objects, pages, "posting", checks)


def jobs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed jobs table; postings that still fail are quarantined."""
    j = JobsRun.from_dir(spark, data_dir).jobs
    return j.select("fetch_id", "pos", "id", "url", "position_title", "minimum", "maximum",
                    "rate_interval_code", "start_date", "end_date",
                    json_text("locations").alias("locations"), "captured_at", "captured_by")


def strict_jobs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load; report whether it went through, or the error that stopped it."""
    r = JobsRun.from_dir(spark, data_dir)
    try:
        n = r.jobs_strict().count()
        return spark.createDataFrame([(True, n, None)], "loaded boolean, n_rows long, error string")
    except Exception as exc:
        if "USER_RAISED_EXCEPTION" not in str(exc):
            raise  # not a value that doesn't convert, but a fault of the run
        return spark.createDataFrame([(False, None, str(exc))], "loaded boolean, n_rows long, error string")


def count_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct location elements, compared as JSON values."""
    el = elements(JobsRun.from_dir(spark, data_dir).jobs.filter(kind("locations") == "array"),
                  "locations", value="e")
    return el.agg(F.count_distinct(canonical_json(json_text("e"))).cast("long").alias("n_locations"))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct location elements.

    A 1% standard error keeps the estimate within 5% of the exact count with
    overwhelming probability; the sketches merge across partitions, so the
    result does not depend on how the input is split.
    """
    el = elements(JobsRun.from_dir(spark, data_dir).jobs.filter(kind("locations") == "array"),
                  "locations", value="e")
    return el.agg(F.approx_count_distinct(canonical_json(json_text("e")), rsd=0.01).cast("double")
                  .alias("n_locations_est"))


def job_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension."""
    return JobsRun.from_dir(spark, data_dir).locations


def job_location_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs-to-locations bridge."""
    return JobsRun.from_dir(spark, data_dir).bridge


def jobs_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole jobs job, ending in the analysis view."""
    return JobsRun.from_dir(spark, data_dir).analysis


def jobs_by_closing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows ranked by closing date, start date (both latest first), then id."""
    view = JobsRun.from_dir(spark, data_dir).analysis
    order = [F.col("end_date").desc_nulls_first(), F.col("start_date").desc_nulls_first(),
             F.col("id").asc_nulls_last()]
    return rank_by(view, ["end_date", "start_date", "id"], order).select(*ANALYSIS_COLUMNS, "rank")


def jobs_in_location(spark: SparkSession, data_dir: str, loc: str = "Fort Calder, MD") -> DataFrame:
    """Jobs whose locations list holds the string ``loc``."""
    j = JobsRun.from_dir(spark, data_dir).jobs
    hit = F.exists(as_array("locations"), lambda e: (kind(e) == "string")
                   & (F.try_variant_get(e, "$", "string") == F.lit(loc)))
    return j.filter(F.coalesce(hit, F.lit(False))).select("fetch_id", "pos", "id")


def upsert_jobs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed jobs into a stored table keyed by id, keeping the latest capture.

    The pages of the last day are merged into the table that all earlier ones left.
    """
    from jsonloom.operators.store import LOAD, StoredTables
    r = JobsRun.from_dir(spark, data_dir)
    changes = r.jobs.filter(F.col("id").isNotNull()).select(
        "id", "url", "position_title", "minimum", "maximum", "rate_interval_code", "start_date",
        "end_date", json_text("locations").alias("locations"), "captured_at", "captured_by",
        F.col("fetch_id").alias("last_fetch_id"), F.col("pos").alias("_pos"))
    last_day = F.to_date("captured_at") == F.lit(changes.agg(F.to_date(F.max("captured_at"))).first()[0])
    store = StoredTables(spark, r.run.path("stored"))
    for batch in (changes.where(~last_day), changes.where(last_day)):
        load = store.begin([])
        store.upsert(load, "jobs", batch, ["id"], ("captured_at", "last_fetch_id", "_pos"))
        store.commit(load)
    return store.newest("jobs", ["id"]).drop("_pos", LOAD)


def job_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, width and reference rules over the jobs, locations and bridge tables."""
    from jsonloom.operators import audit
    r = JobsRun.from_dir(spark, data_dir)
    jobs, locs, bridge = r.jobs, r.locations, r.bridge
    return audit.report(spark, [
        audit.count_where("job_id_not_null", jobs, F.col("id").isNull()),
        audit.repeated_keys("job_id_unique", jobs, ["id"]),
        audit.count_where("state_width", locs,
                          F.col("state").isNotNull() & (F.length("state") != 2)),
        audit.repeated_keys("location_unique", locs, ["city", "state"], skip_null=False),
        audit.orphans("bridge_orphans", bridge, "location_id", locs, "id"),
        audit.count_where("bridge_unmatched", bridge, F.col("location_id").isNull()),
    ])


# The kept landing rows in DuckDB SQL, as a reference for tests.
PURGED_PAGES_SQL = f"""
WITH pages AS (
  SELECT DISTINCT *, {TRIM_SQL.format('response')} AS t FROM job_pages
  WHERE response IS NOT NULL AND http_status = 200
)
SELECT fetch_id, search_query, page_from, page_size, response, http_status, captured_at,
       captured_by
FROM pages
WHERE {VALID_JSON_SQL}
"""


def purge_invalid_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean copy of the landing table: unusable responses and repeats deleted."""
    r = JobsRun.from_dir(spark, data_dir)
    pages = r.landed
    usable = (F.col("response").isNotNull() & (F.col("http_status") == 200)
              & parse_valid(F.col("response")).isNotNull())
    kept = drop_copies(pages.filter(usable), "fetch_id")
    return r.run.write(kept.select(*pages.columns), "job_pages_clean")


def export_jobs_analysis_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis view as CSV files with a header and read them back."""
    from jsonloom.sources.csv import read_csv, write_csv
    r = JobsRun.from_dir(spark, data_dir)
    target = r.run.path("jobs_analysis_csv")
    write_csv(r.analysis, target)
    schema = ("id string, position_title string, minimum int, maximum int, start_date date, "
              "end_date date, city string, state string, url string")
    return read_csv(spark, target, schema)


def jobs_with_numbering_append(spark: SparkSession, data_dir: str, split_at) -> DataFrame:
    """Number postings in two appends, split at capture time ``split_at``."""
    r = JobsRun.from_dir(spark, data_dir)
    early = r.good_pages.filter(F.col("captured_at") < F.lit(split_at))
    late = r.good_pages.filter(F.col("captured_at") >= F.lit(split_at))
    first = number_postings(r.run, early)
    top = first.agg(F.max("row_id")).first()[0] or 0
    number_postings(r.run, late, start=top)
    return r.run.read("postings_numbered")
