"""Search tables over observation messages that are kept and extended day by day.

Each load adds the postings of its new messages as a segment of their own, sorted by token; nothing stored is
rebuilt.  Many lookups are answered in one pass: the postings give the documents that hold all tokens of a lookup, and
these are read once to check the real condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import as_array, field, kind, parse_valid
from jsonloom.operators.profile import walk
from jsonloom.operators.search import leaf_token, path_hash_tokens
from jsonloom.operators.store import StoredTables
from jsonloom.operators.unnest import elements
from jsonloom.plans.observations import dedupe_messages
from jsonloom.plans.weather import WeatherRun
from jsonloom.session import Run, read_table, staging
from jsonloom.sources.tables import broadcast_if_small


def whole(v):
    return convert.convert(v, convert.long_whole)[0]


def string(v):
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


class MessageSearch:
    """Documents and postings of messages, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = StoredTables(spark, folder)

    def load(self, messages: DataFrame, days: list[str]) -> bool:
        """Add the messages received on ``days`` (UTC dates, as text); False if all were loaded before.

        Days load in order.  A message that was delivered on an earlier day is known and adds nothing.
        """
        load = self.store.begin([])
        days = [d for d in sorted(days) if d not in load.batches]
        if not days:
            return False
        if load.batches and days[0] < max(load.batches):
            raise ValueError(f"{days[0]} comes before a day already loaded")
        load.batches += days
        with staging(self.spark, "messages"):
            new = dedupe_messages(messages.where(F.to_date("received_at").cast("string").isin(days)))
            known = self.store.rows("messages", load)
            if known is not None:
                new = new.join(known.select("msg_id"), "msg_id", "left_anti")
            docs = self.store.add(load, "messages", new.select(
                "msg_id", F.to_date("received_at").alias("day"), parse_valid("payload").alias("doc")))
            tokens = path_hash_tokens(walk(docs, ["msg_id"], "doc", keep_value=True), ["msg_id"])
            self.store.add(load, "postings", tokens.sortWithinPartitions("token"))
            self.store.commit(load)
        return True

    def conditions_in_countries(self, lookups: DataFrame) -> DataFrame:
        """Messages for every lookup (``country, condition_id, icon_id``): an observation from the country with the condition.

        A document's tokens that some lookup has are few.  They meet the lookups on the condition's icon, and
        the join keeps a lookup only if the document holds all its tokens.
        """
        text = lambda keys, c: leaf_token(F.array(*map(F.lit, keys)), F.lit("string"), F.col(c))
        wanted = broadcast_if_small(Run(self.spark, "lookups").write(lookups.select(
            "*", text(["sys", "country"], "country").alias("t_country"), text(["weather", "icon"], "icon_id").alias("t_icon"),
            leaf_token(F.array(F.lit("weather"), F.lit("id")), F.lit("number"),
                       F.col("condition_id").cast("double").cast("string")).alias("t_id")), "lookups"))
        used = wanted.select(F.explode(F.array("t_country", "t_icon", "t_id")).alias("token")).distinct()
        held = self.store.rows("postings").join(used, "token").groupBy("msg_id").agg(F.collect_set("token").alias("tokens"))
        found = held.select("msg_id", "tokens", F.explode("tokens").alias("t_icon")).join(wanted, "t_icon").where(
            F.array_contains("tokens", F.col("t_country")) & F.array_contains("tokens", F.col("t_id")))
        found = found.groupBy("msg_id").agg(F.collect_set(F.struct("country", "condition_id", "icon_id")).alias("lookups"))
        both = self.store.rows("messages").join(found, "msg_id").select("msg_id", "day", "doc", F.inline("lookups"))
        match = F.exists(as_array(field("doc", "weather")), lambda w: (whole(field(w, "id")) == F.col("condition_id"))
                         & (string(field(w, "icon")) == F.col("icon_id")))
        return both.where((string(field(field("doc", "sys"), "country")) == F.col("country")) & match).select(
            "country", "condition_id", "icon_id", "msg_id", "day")


def area_lookups(weather: WeatherRun) -> DataFrame:
    """Every country with each of its conditions (id and icon) in the area feed."""
    listed = elements(weather.observation_docs.withColumn("country", string(field(field("city_data", "sys"), "country"))),
                      field("city_data", "weather"), keep=["country"], value="cond")
    return listed.select("country", whole(field("cond", "id")).alias("condition_id"), string(field("cond", "icon")).alias("icon_id")) \
        .na.drop().distinct()


# ---------------------------------------------------------------- queries ---

def extend_search_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all messages, the last days one by one, and find those for every country and condition of the area feed."""
    messages = read_table(spark, data_dir, "observation_messages")
    days = sorted(r[0] for r in messages.select(F.to_date("received_at").cast("string")).distinct().collect())
    search = MessageSearch(spark, Run(spark, "message_search").folder)
    for batch in (days[:-2], days[-2:-1], days[-1:]):
        if batch:
            search.load(messages, batch)
    return search.conditions_in_countries(area_lookups(WeatherRun.from_dir(spark, data_dir)))
