"""The people job: landed lines of people files to the typed people table.

Stages, each a table written to the run folder:

1. ``lines``          every raw line validated: valid lines keep the parsed
                      document, invalid ones go unchanged to ``lines_quarantine``.
2. ``persons``        one row per person object: each object element of a
                      top-level list, or the line's value itself if an object.
3. ``people``         typed persons: seven text columns and the position kept
                      as JSON; persons with a gender longer than one character
                      go to ``people_quarantine``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsonloom.functions import convert
from jsonloom.functions.json import (
    TRIM_SQL, VALID_JSON_SQL,
    as_array, as_text, binary_key_order, contains, element, extract_path, field, has_all_keys,
    has_any_key, has_key, json_text, kind, parse_valid, path, text_object_keys,
)
from jsonloom.functions.numbers import mark_numbers, spelled
from jsonloom.operators import audit
from jsonloom.operators.merge import pick_per_key
from jsonloom.operators.records import Field, populate
from jsonloom.operators.unnest import elements, members, zip_unnest
from jsonloom.session import Run, read_table

PERSON_FIELDS = (
    *(Field.of(name, to=convert.text_as_written)
      for name in ("id", "last_name", "first_name", "email", "phone", "gender", "company")),
    Field.of("position", to=convert.json_as_written),
)


class PeopleRun:
    """One run of the people job over a table of raw lines."""

    def __init__(self, spark: SparkSession, lines: DataFrame, run: Run | None = None):
        self.spark = spark
        self.raw = lines
        self.run = run or Run(spark, "people")

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "PeopleRun":
        return cls(spark, read_table(spark, data_dir, "person_lines"))

    @cached_property
    def lines(self) -> DataFrame:
        """Every line checked; invalid lines are kept unchanged in the quarantine part."""
        checked = self.raw.select("line_id", "source_file", "line_no", "text_json",
                                  parse_valid("text_json").alias("doc"))
        good, bad = self.run.write_split(checked.withColumn("invalid", F.col("doc").isNull()),
                                         "lines", "invalid")
        self._valid = good
        return good.unionByName(bad)

    @cached_property
    def valid(self) -> DataFrame:
        self.lines
        return self._valid

    @cached_property
    def persons(self) -> DataFrame:
        # Each list element is paired with its raw text, which keeps the document order
        # of its keys (the parsed form sorts them) and, marked, the spelling of its numbers.
        marked = mark_numbers(F.col("text_json"))
        zipped = F.arrays_zip(as_array("doc").alias("person"),
                              F.from_json(marked, "array<string>").alias("person_text"))
        listed = (self.valid.filter(kind("doc") == "array")
                  .select("line_id", F.posexplode(zipped).alias("pos", "z"))
                  .select("line_id", F.col("pos").cast("int").alias("pos"),
                          F.col("z.person").alias("person"), F.col("z.person_text").alias("person_text")))
        single = self.valid.filter(kind("doc") == "object").select(
            "line_id", F.lit(0).alias("pos"), F.col("doc").alias("person"),
            marked.alias("person_text"))
        both = listed.filter(kind("person") == "object").unionByName(single).withColumn(
            "as_written", F.parse_json("person_text"))
        out = both.select("line_id", "pos", spelled(as_text(field("as_written", "id"))).alias("person_id"),
                          "person", "person_text", "as_written")
        return self.run.write(out, "persons")

    @cached_property
    def typed_all(self) -> DataFrame:
        """All person objects typed, before the gender check."""
        typed = populate(self.persons, "as_written", PERSON_FIELDS,
                         keep=["line_id", "pos", field("person", "position").alias("position_v"),
                               path("as_written", ["position", "skills"]).alias("skills_as_written"),
                               kind(field("person", "gender")).alias("gender_kind")])
        return typed.drop("failed_fields").withColumn(
            "position_v", F.when(kind("position_v") != "null", F.col("position_v")))

    @cached_property
    def people(self) -> DataFrame:
        too_wide = F.coalesce((F.col("gender_kind") == "string") & (F.char_length("gender") > 1), F.lit(False))
        good, _ = self.run.write_split(self.typed_all.withColumn("quarantined", too_wide),
                                       "people", "quarantined")
        return good.drop("gender_kind")


def person_table(people: DataFrame) -> DataFrame:
    """One row per id, whole from the person's last row (by line, then position), with the position's members typed.

    ``n_rows`` counts the rows merged.  Skills are the distinct strings of the list, ordered by bytes.
    """
    position = F.col("position_v")
    skills = field(position, "skills")
    strings = F.transform(F.filter(as_array(skills), lambda s: kind(s) == "string"),
                          lambda s: F.try_variant_get(s, "$", "string"))
    title = field(position, "title")
    rows = people.where("id IS NOT NULL").select(
        "id", "line_id", "pos", "last_name", "first_name", "email", "phone", "gender", "company",
        F.when(kind(title) == "string", F.try_variant_get(title, "$", "string")).alias("title"),
        *[convert.convert(field(position, c), convert.long_whole)[0].alias(c) for c in ("salary", "bonus")],
        F.when(kind(skills) == "array", F.array_sort(F.array_distinct(strings))).alias("skills"))
    last = pick_per_key(rows, ["id"], [F.col("line_id"), F.col("pos")], highest=True, count_as="n_rows")
    return last.drop("line_id", "pos")


PEOPLE_COLUMNS = ("line_id", "pos", "id", "last_name", "first_name", "email", "phone", "gender",
                  "company", "position")


# ---------------------------------------------------------------- queries ---

def load_person_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every people file under ``root``, with file and line number."""
    from jsonloom.sources.files import load_lines
    run = Run(spark, "people_files")
    lines = load_lines(spark, root)
    return run.write(lines.withColumnRenamed("line", "text_json"), "raw_lines")


def parse_person_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line checked as JSON: validity, kind and the parsed document."""
    lines = PeopleRun.from_dir(spark, data_dir).lines
    return lines.select("line_id", F.col("doc").isNotNull().alias("valid"),
                        kind("doc").alias("kind"), json_text("doc").alias("doc"))


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person object with line provenance and element position."""
    p = PeopleRun.from_dir(spark, data_dir).persons
    return p.select("line_id", "pos", "person_id", json_text("person").alias("person"))


# The same counts in DuckDB SQL over the line table, as a reference for tests.
PERSON_ARRAY_LENGTHS_SQL = f"""
WITH lines AS (
  SELECT line_id, {TRIM_SQL.format('text_json')} AS t FROM person_lines
), checked AS (
  SELECT line_id, t, {VALID_JSON_SQL} AS ok FROM lines
)
SELECT line_id, CAST(json_array_length(t) AS INTEGER) AS n_elements
FROM (SELECT line_id, t FROM checked WHERE ok AND json_type(t) = 'ARRAY')
"""


def person_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of top-level elements of every line holding a JSON list."""
    v = PeopleRun.from_dir(spark, data_dir).valid
    return v.filter(kind("doc") == "array").select(
        "line_id", F.size(as_array("doc")).cast("int").alias("n_elements"))


def third_person_fields(spark: SparkSession, data_dir: str, index: int = 2) -> DataFrame:
    """Element ``index`` of every list line, with its id as JSON and email as text.

    Element, field and path navigation give the same values; the path form
    is used here, the chained form is kept as a cross-check in the tests.
    """
    v = PeopleRun.from_dir(spark, data_dir).valid.filter(kind("doc") == "array")
    el = element("doc", index)
    as_obj = kind(el) == "object"
    return v.select(
        "line_id", json_text(el).alias("element"),
        F.when(as_obj, json_text(path("doc", [index, "id"]))).alias("id_json"),
        F.when(as_obj, as_text(extract_path("doc", index, "email"))).alias("email_text"))


def discover_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level key of person objects with the number of objects using it."""
    from jsonloom.operators.profile import key_report
    return key_report(PeopleRun.from_dir(spark, data_dir).persons, "person", count_as="n_objects")


def person_key_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each object's keys in document order next to the binary JSON key order."""
    p = PeopleRun.from_dir(spark, data_dir).persons
    keys = text_object_keys("person_text")
    with_keys = p.select("line_id", "pos", keys.alias("a"))
    return zip_unnest(with_keys, {"text_key": F.col("a"), "binary_key": binary_key_order(F.col("a"))},
                      keep=["line_id", "pos"])


def people_eav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person objects unpivoted into (entity, attr, val) rows keyed by person id."""
    p = PeopleRun.from_dir(spark, data_dir).persons
    m = members(p, "person", keep=["line_id", "pos", "person_id"], key="attr", value="v")
    return m.select("line_id", "pos", F.col("person_id").alias("entity"), "attr",
                    json_text("v").alias("val"))


def people_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed people table."""
    return PeopleRun.from_dir(spark, data_dir).people.select(*PEOPLE_COLUMNS)


def position_key_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key tests on each person's position: bonus; bonus or salary; both."""
    p = PeopleRun.from_dir(spark, data_dir).people
    pos = F.col("position_v")
    return p.select("line_id", "pos", has_key(pos, "bonus").alias("has_bonus"),
                    has_any_key(pos, ["bonus", "salary"]).alias("has_any"),
                    has_all_keys(pos, ["bonus", "salary"]).alias("has_all"))


def bonus_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of each position's bonus member; JSON null and a missing key stay apart."""
    p = PeopleRun.from_dir(spark, data_dir).people
    return p.select("line_id", "pos", kind(field("position_v", "bonus")).alias("bonus_kind"))


def people_containing_pattern(spark: SparkSession, data_dir: str,
                              pattern: dict | None = None) -> DataFrame:
    """Person objects containing a JSON pattern (by default a gender and company)."""
    pattern = pattern if pattern is not None else {"gender": "F", "company": "Oakspire"}
    p = PeopleRun.from_dir(spark, data_dir).persons
    return p.filter(contains("person", pattern)).select("line_id", "pos", "person_id")


def person_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each position's skills list, as text."""
    p = PeopleRun.from_dir(spark, data_dir).people
    el = elements(p, "skills_as_written", keep=["line_id", "pos"], pos="n", value="s")
    return el.select("line_id", "pos", "n", spelled(as_text("s")).alias("skill"))


def people_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over all typed persons: ids present and unique, gender width, emails, positions."""
    t = PeopleRun.from_dir(spark, data_dir).typed_all
    return audit.report(spark, [
        audit.count_where("id_not_null", t, F.col("id").isNull()),
        audit.repeated_keys("id_unique", t, ["id"]),
        audit.count_where("gender_width", t, F.char_length("gender") > 1),
        audit.count_where("email_not_null", t, F.col("email").isNull()),
        audit.count_where("position_not_null", t, F.col("position").isNull()),
    ])


def people_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons merged by id, stored with a table of their skills that is taken from the stored persons."""
    r = PeopleRun.from_dir(spark, data_dir)
    persons = r.run.write(person_table(r.people), "persons_merged")
    r.run.write(persons.select(F.col("id").alias("person_id"), F.explode("skills").alias("skill")), "person_skills")
    return persons
