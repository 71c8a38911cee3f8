"""Open jobs and their pay by day and state, as known on each day, from repeated crawls of job searches.

A job is one interval of days for each of its versions.  Intervals are summed as changes on their first and last
days, so the work grows with the versions of jobs, not with the days that jobs stay open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jsonloom.functions.text import split_city_state
from jsonloom.operators.merge import pick_per_key
from jsonloom.plans.jobs import JobsRun
from jsonloom.plans.recrawls import VERSION, location_list
from jsonloom.session import Run, read_table

GROUP = ("state", "rate_interval_code")


def states(locations: Column) -> Column:
    """Distinct states of a list of location texts; a list of one NULL when no location names a state."""
    found = F.array_distinct(F.array_compact(F.transform(locations, lambda loc: split_city_state(loc)[1])))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))


def open_intervals(postings: DataFrame, last_day: dt.date | None) -> DataFrame:
    """The days ``opens`` to ``closes`` on which each version of a job is the latest known and the job is open.

    ``postings`` are typed postings with an id.  A day's last posting of a job counts for that day; it holds until the
    day before the next version, or until ``last_day``.
    """
    daily = pick_per_key(postings.withColumn("day", F.to_date("captured_at")), ["id", "day"],
                         [F.col(c) for c in VERSION], highest=True)
    replaced = F.lead("day").over(Window.partitionBy("id").orderBy("day"))  # a job has at most one row a day
    until = F.coalesce(F.date_sub(replaced, 1), F.lit(last_day).cast("date"))
    return (daily.withColumn("until", until)
            .withColumn("opens", F.greatest("day", "start_date")).withColumn("closes", F.least("until", "end_date"))
            .where("opens <= closes"))


def daily_series(intervals: DataFrame) -> DataFrame:
    """Number and mean pay of the open jobs of each day, state and rate."""
    edges = F.array(F.struct(F.col("opens").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.date_add("closes", 1).alias("day"), F.lit(-1).alias("sign")))
    changes = (intervals.select("*", F.explode(states(F.col("locations"))).alias("state"))
               .select(*GROUP, "minimum", "maximum", F.inline(edges)))
    sums = {"n_jobs": F.col("sign")}
    for pay in ("minimum", "maximum"):
        sums[f"{pay}_sum"] = F.col("sign") * F.col(pay).cast("long")
        sums[f"{pay}_n"] = F.when(F.col(pay).isNotNull(), F.col("sign"))
    changes = changes.groupBy(*GROUP, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()])
    by_day = Window.partitionBy(*GROUP).orderBy("day")  # at most one row a day
    totals = changes.select(*GROUP, "day", F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
                            *[F.sum(n).over(by_day).alias(n) for n in sums]).where("n_jobs > 0")
    mean = lambda pay: F.when(F.col(f"{pay}_n") > 0, F.col(f"{pay}_sum") / F.nullif(F.col(f"{pay}_n"), F.lit(0))).alias(f"{pay}_mean")
    return totals.select(F.explode(F.sequence("day", "until")).alias("day"), *GROUP, "n_jobs", mean("minimum"), mean("maximum"))


# ---------------------------------------------------------------- queries ---

def open_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs and mean pay of every day, state and rate; bad pages and postings stay in the run's quarantine."""
    run = Run(spark, "open_jobs")
    typed = JobsRun(spark, read_table(spark, data_dir, "job_recrawls"), run).jobs.where("id IS NOT NULL").select(
        "id", *VERSION, "minimum", "maximum", "start_date", "end_date", "rate_interval_code",
        location_list(F.col("locations")).alias("locations"))
    last_day = typed.agg(F.to_date(F.max("captured_at"))).first()[0]
    return daily_series(open_intervals(typed, last_day))
