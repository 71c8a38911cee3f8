"""Structured Streaming jobs over the landing tables.

Each job reads a landing table as a file stream, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point without
losing or repeating rows:

* stateless steps plus a streaming de-duplication write through Spark's
  file sink, which commits each micro-batch exactly once;
* steps that must see the stored table (numbering that continues from the
  stored maximum, upserts, keeping a message's earliest copy when copies
  arrive out of order) run in ``foreachBatch`` and append rows tagged
  with the batch id and a fresh attempt id.  Readers keep one attempt per
  batch, so a batch re-run after a failure never counts twice, and nothing
  is ever deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import field, kind, parse_valid
from jsonloom.operators.ids import prefix_sum
from jsonloom.session import configure, shared_root


def read_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet landing table at ``source`` (its schema read once)."""
    configure(spark)
    shared_root(spark)
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(source):
        # A table stored as one file: stream its folder, filtered to that file.
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def to_files(df: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append a stream to Parquet files at ``target`` through the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def committed(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows appended by ``foreachBatch`` jobs: one attempt per batch id."""
    try:
        rows = spark.read.parquet(target)
    except Exception:  # nothing committed yet: the folder does not exist
        return None
    first = rows.groupBy("_batch").agg(F.min("_attempt").alias("_attempt"))
    return rows.join(F.broadcast(first), ["_batch", "_attempt"], "left_semi")


# -------------------------------------------------------------- job pages ---

def stream_job_postings(spark: SparkSession, source: str, folder: str,
                        max_files: int | None = None) -> DataFrame:
    """Unnest good pages of the job landing table into postings, as a stream.

    A fetch_id seen before is dropped (streaming de-duplication keeps the
    seen ids in the state store); bad pages go to ``quarantine``.
    """
    from jsonloom.plans.jobs import validate_pages
    from jsonloom.operators.unnest import elements
    from jsonloom.functions.json import field_text, json_text

    def checked() -> DataFrame:
        pages = read_stream(spark, source, max_files).dropDuplicates(["fetch_id"])
        return validate_pages(pages, dedupe=False)

    good = checked().filter(F.col("reason").isNull())
    postings = elements(good, "doc", keep=["fetch_id", "captured_at", "captured_by"],
                        value="posting").select(
        "fetch_id", "pos",
        F.when(kind("posting") == "object", field_text("posting", "id")).alias("posting_id"),
        json_text("posting").alias("posting"), "captured_at", "captured_by")
    bad = checked().filter(F.col("reason").isNotNull()).drop("doc")
    q1 = to_files(postings, os.path.join(folder, "postings"), os.path.join(folder, "_cp_postings"))
    q2 = to_files(bad, os.path.join(folder, "quarantine"), os.path.join(folder, "_cp_quarantine"))
    run_to_end(q1)
    run_to_end(q2)
    return spark.read.parquet(os.path.join(folder, "postings"))


# ------------------------------------------------------------ observations ---

LANDING_COLUMNS = ("msg_id", "city_api_id", "city_name", "country", "lat", "lon", "temp",
                   "pressure", "humidity", "obs_ts", "published_at")


def type_observation(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed observation columns of parsed payloads; bad members give NULL.

    Columns named in ``keep`` are carried along after the typed ones.
    """
    doc = F.col("doc")

    def num(*steps):
        v = field(doc, steps[0])
        for s in steps[1:]:
            v = field(v, s)
        return convert.convert(v, convert.double)[0]

    return messages.select(
        "msg_id",
        convert.convert(field(doc, "id"), convert.long_exact)[0].alias("city_api_id"),
        convert.convert(field(doc, "name"), convert.text)[0].alias("city_name"),
        convert.convert(field(field(doc, "sys"), "country"), convert.text)[0].alias("country"),
        num("coord", "lat").alias("lat"), num("coord", "lon").alias("lon"),
        num("main", "temp").alias("temp"), num("main", "pressure").alias("pressure"),
        num("main", "humidity").alias("humidity"),
        convert.convert(field(doc, "dt"), convert.epoch_timestamp_text)[0].alias("obs_ts"),
        "published_at", *keep)


# The message copy that counts: the earliest received, then the lowest feed
# partition and offset.
COPY_ORDER = ("received_at", "feed_partition", "feed_offset")


def landed_copies(spark: SparkSession, folder: str) -> DataFrame | None:
    """The copy that counts for every message landed so far in ``folder``.

    The copy log holds, per micro-batch, the copies that beat every copy
    stored before; the latest batch's row of a message is its earliest copy.
    """
    from jsonloom.operators.merge import pick_per_key
    log = committed(spark, os.path.join(folder, "copies"))
    if log is None:
        return None
    return pick_per_key(log.drop("_attempt"), ["msg_id"], [F.col("_batch")],
                        highest=True).drop("_batch")


def stream_observation_landing(spark: SparkSession, source: str, folder: str,
                               max_files: int | None = None) -> DataFrame:
    """Consume observation messages into a typed table, as a stream.

    A message's copy is its earliest-received row (ties to the lower feed
    partition, then offset), whichever order the copies arrive in: each
    micro-batch keeps its earliest copy per msg_id, compares it with the
    copy stored for that id, and appends only the copies that win, typed,
    to the ``copies`` log with the batch and a fresh attempt id.  Only the
    batch's keys are joined against the log.  The typed table is the
    winners whose payload is a JSON object; NULL, invalid and non-object
    payloads are the quarantine (``landed_quarantine``).
    """
    from jsonloom.operators.merge import pick_per_key
    from jsonloom.sources.tables import broadcast_if_small
    order = [F.col(c) for c in COPY_ORDER]
    target = os.path.join(folder, "copies")

    def batch(df: DataFrame, batch_id: int) -> None:
        best = pick_per_key(df, ["msg_id"], order, highest=False)
        log = committed(spark, target)
        if log is not None:
            log = log.filter(F.col("_batch") < batch_id)
            keys = broadcast_if_small(best.select("msg_id"))
            prior = pick_per_key(log.join(keys, "msg_id", "left_semi")
                                 .select("msg_id", "_batch", *COPY_ORDER),
                                 ["msg_id"], [F.col("_batch")], highest=True)
            prior = prior.select("msg_id", F.struct(*COPY_ORDER).alias("_stored"))
            best = (best.join(prior, "msg_id", "left")
                    .filter(F.col("_stored").isNull()
                            | (F.struct(*COPY_ORDER) < F.col("_stored")))
                    .drop("_stored"))
        parsed = best.withColumn("doc", parse_valid("payload")).withColumn(
            "_ok", F.coalesce(kind("doc") == "object", F.lit(False)))
        (type_observation(parsed, keep=(*COPY_ORDER, "payload", "_ok"))
         .withColumns({"_batch": F.lit(batch_id).cast("long"),
                       "_attempt": F.lit(uuid.uuid4().hex)})
         .write.mode("append").parquet(target))

    q = (read_stream(spark, source, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", os.path.join(folder, "_cp_copies"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    copies = landed_copies(spark, folder)
    if copies is None:
        return type_observation(spark.read.parquet(source).limit(0)
                                .withColumn("doc", parse_valid("payload"))).select(*LANDING_COLUMNS)
    return copies.filter("_ok").select(*LANDING_COLUMNS)


def landed_quarantine(spark: SparkSession, folder: str) -> DataFrame | None:
    """Messages whose counted copy has a NULL, invalid or non-object payload."""
    copies = landed_copies(spark, folder)
    return None if copies is None else copies.filter(~F.col("_ok")).select(
        "msg_id", "city_api_id", "payload", "published_at", *COPY_ORDER)


def latest_per_city(spark: SparkSession, landing: DataFrame, target: str,
                    stored: DataFrame | None = None) -> DataFrame:
    """Upsert landing rows into the current-conditions table at ``target``.

    The row per city with the greatest obs_ts (NULL lowest) wins, ties to
    the greater msg_id, so a late message with an older time never replaces
    a newer one and any batching gives the same table.
    """
    from jsonloom.operators.merge import upsert_latest
    changes = landing.filter(F.col("city_api_id").isNotNull()).select(*LANDING_COLUMNS)
    merged = upsert_latest(spark, stored, changes, ["city_api_id"], ["obs_ts", "msg_id"], target)
    return merged.select(*LANDING_COLUMNS)


def _version(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version (below batch ``before``) of a versioned table."""
    try:
        rows = spark.read.parquet(target)
    except Exception:  # no version written yet
        return None
    if before is not None:
        rows = rows.filter(F.col("_batch") < before)
    latest = rows.agg(F.max("_batch")).first()[0]
    if latest is None:
        return None
    rows = rows.filter(F.col("_batch") == latest)
    attempt = rows.agg(F.min("_attempt")).first()[0]
    return rows.filter(F.col("_attempt") == attempt).drop("_batch", "_attempt")


def maintain_latest_per_city(spark: SparkSession, landing: str, target: str,
                             checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Keep the current-conditions table at ``target`` up to date from a stream.

    ``landing`` holds the rows of ``stream_observation_landing`` stored as
    Parquet files, read as a stream.  Each micro-batch is
    upserted into the stored table by city: the new version keeps, per
    city, the row with the greatest obs_ts (NULL lowest), ties to the
    greater msg_id.  The table holds one row per city, so each batch writes
    a whole new version, tagged with the batch and a fresh attempt id; a
    batch re-run after a failure starts again from the version before it.
    """
    from jsonloom.operators.merge import pick_per_key

    def batch(df: DataFrame, batch_id: int) -> None:
        prior = _version(spark, target, before=batch_id)
        changes = df.filter(F.col("city_api_id").isNotNull()).select(*LANDING_COLUMNS)
        both = changes if prior is None else prior.unionByName(changes)
        merged = pick_per_key(both, ["city_api_id"], [F.col("obs_ts"), F.col("msg_id")],
                              highest=True)
        (merged.select(*LANDING_COLUMNS, F.lit(batch_id).cast("long").alias("_batch"),
                       F.lit(uuid.uuid4().hex).alias("_attempt"))
         .write.mode("append").parquet(target))

    q = (read_stream(spark, landing, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    current = _version(spark, target)
    if current is None:
        return spark.createDataFrame([], spark.read.parquet(landing).select(*LANDING_COLUMNS).schema)
    return current.select(*LANDING_COLUMNS)


# ------------------------------------------------------- weather envelopes ---

def stream_weather_observations(spark: SparkSession, source: str, folder: str,
                                max_files: int | None = None) -> DataFrame:
    """Unwrap envelopes into numbered observations, as a stream.

    Each micro-batch numbers its observations in load order after the
    largest id stored by earlier batches; bad envelopes go to quarantine.
    Envelopes are expected to arrive in captured_at order.
    """
    from jsonloom.plans.weather import validate_envelopes
    from jsonloom.functions.json import json_text
    from jsonloom.operators.unnest import elements

    out_path = os.path.join(folder, "observations")
    bad_path = os.path.join(folder, "quarantine")

    def batch(df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        tag = [F.lit(batch_id).cast("long").alias("_batch"), F.lit(attempt).alias("_attempt")]
        checked = validate_envelopes(df)
        prior = committed(spark, out_path)
        start = 0
        if prior is not None:
            start = prior.filter(F.col("_batch") < batch_id).agg(F.max("id")).first()[0] or 0
        good = checked.filter(F.col("reason").isNull())
        offsets = prefix_sum(good.select("fetch_id", "captured_at", "n_observations"),
                             [F.col("captured_at"), F.col("fetch_id")],
                             weight=F.col("n_observations"), out_col="before")
        el = elements(good, field("doc", "list"), keep=["fetch_id", "captured_at", "captured_by"],
                      value="city_data")
        rows = el.join(offsets.select("fetch_id", "before"), "fetch_id").select(
            (F.lit(start) + F.col("before") + F.col("pos") + 1).cast("long").alias("id"),
            "fetch_id", "pos", json_text("city_data").alias("city_data"),
            "captured_at", "captured_by", *tag)
        rows.write.mode("append").parquet(out_path)
        checked.filter(F.col("reason").isNotNull()).drop("doc").select("*", *tag) \
            .write.mode("append").parquet(bad_path)

    q = (read_stream(spark, source, max_files).writeStream.foreachBatch(batch)
         .option("checkpointLocation", os.path.join(folder, "_cp"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    done = committed(spark, out_path)
    return done.drop("_batch", "_attempt")
