"""Session settings and the run folder that materialised tables live in."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job depends on: instants in UTC, ANSI casts (bad text is an
# error, not a silent NULL), JSON objects whose repeated keys keep the last
# value instead of failing the parse, and VARIANT columns written unshredded.
# A shredded column stores every number of a path in one inferred type, so an
# integer beside a decimal reads back as a decimal and the spelling checks
# (is 71 written as an integer?) would change after a table round trip.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.writeShredding.enabled": "false",
    # Rows are sent to Python tasks by 8 MB, not 64: long texts take less memory on both sides.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
}


# Folder that takes tables written by ``materialize`` while a run stages its work.
_STAGING: ContextVar[str | None] = ContextVar("staging", default=None)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to ``spark``."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for materialised tables and checkpoints.

    Taken from ``spark.checkpoint.dir``, the shared folder a cluster names.  It
    is only invented when the session runs in local mode and nothing is set,
    as in tests on one machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="jsonloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; storage errors are raised, not taken for a missing path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator["Run"]:
    """A run whose tables, and those ``materialize`` writes meanwhile, are deleted at the end.

    What is to last must be written elsewhere before: plans that read the staged tables fail afterwards.
    """
    run = Run(spark, f"staging-{name}")
    before = _STAGING.set(run.folder)
    try:
        yield run
    finally:
        _STAGING.reset(before)
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run.folder)
        hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)


class Run:
    """A folder of tables written by one run of a job.

    Each run takes a fresh folder, so a job never overwrites a table that its
    own plan, or another run, is still reading.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        configure(spark)
        self.spark = spark
        self.folder = folder or os.path.join(
            shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")

    def path(self, table: str) -> str:
        return os.path.join(self.folder, table)

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> DataFrame:
        """Write ``df`` as Parquet table ``table`` of this run and read it back."""
        target = self.path(table)
        df.write.mode(mode).parquet(target)
        return self.spark.read.parquet(target)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write_split(self, df: DataFrame, table: str, flag: str) -> tuple[DataFrame, DataFrame]:
        """Write ``df`` once, partitioned by the boolean ``flag`` column.

        Returns the rows where ``flag`` is false and where it is true, each
        read back with partition pruning: one pass computes both the table
        and its quarantine.  The two parts are the folders ``<flag>=false``
        and ``<flag>=true`` of the table, each readable as a table of its own.
        """
        target = self.path(table)
        df.write.partitionBy(flag).parquet(target)
        stored = self.spark.read.schema(df.schema).parquet(target)  # an empty table has no files
        kept = [c for c in stored.columns if c != flag]
        # Partition values come back as text ("true"/"false").
        is_set = F.col(flag).cast("boolean")
        return stored.filter(~is_set).select(*kept), stored.filter(is_set).select(*kept)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, which would compute the plan
    twice (once to count, once to save); values that depend on partitioning
    (partition tags, row positions) are fixed by the write.
    """
    spark = df.sparkSession
    target = os.path.join(_STAGING.get() or shared_root(spark), "materialized", uuid.uuid4().hex)
    df.write.parquet(target)
    return spark.read.parquet(target)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    configure(spark)
    return spread(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core of the cluster.

    A landing table of a few files (one row group each) scans as a few
    tasks, and parsing whole responses is the costly step, so such a small
    table is redistributed round-robin.  Tables large enough to split into
    many partitions are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
