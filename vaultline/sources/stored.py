"""Stored tables that can be rebuilt while others read them.

Every rebuild writes a new folder below the table's path and marks it when it is
complete; the newest complete one is the table.  A reader keeps the files it began
with, a write that fails leaves the table as it was, and two rebuilds at a time do
not touch each other's files.

Folders of earlier rebuilds are never removed here, as somebody may still read
them.  ``superseded`` lists them for whatever clears old files in the warehouse.
A table that is only ever appended to or updated in place has its files directly at
its path; all functions accept both.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_COMPLETE"


def located(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as an object of it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_exists(spark: SparkSession, path: str) -> bool:
    fs, found = located(spark, path)
    return fs.exists(found)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, found = located(spark, path)
    fs.create(found).close()


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder in order; none if there is no such folder."""
    fs, found = located(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(found)) if fs.exists(found) else []


def _rebuilds(spark: SparkSession, path: str) -> list[str]:
    """The complete rebuilds of a table, oldest first."""
    names = [n for n in folders(spark, path) if n.startswith("build-")]
    return [f"{path}/{n}" for n in names if file_exists(spark, f"{path}/{n}/{COMPLETE}")]


def current(spark: SparkSession, path: str) -> str:
    """Where the files of the table at ``path`` are now."""
    path = path.rstrip("/")
    return (_rebuilds(spark, path) or [path])[-1]


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete rebuilds that a newer one has replaced."""
    return _rebuilds(spark, path.rstrip("/"))[:-1]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster_by: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, once all of it is written.

    With ``partition_by`` and ``cluster_by``, rows are range-partitioned on
    (partition columns, cluster column) first: each task then writes a
    contiguous slice of few partitions, and a large partition is spread over
    several tasks instead of one.
    """
    if partition_by and cluster_by:
        df = df.repartitionByRange(*partition_by, cluster_by)
    # Names are in order of time; the random part keeps apart what is written at the same moment.
    target = f"{path.rstrip('/')}/build-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    mark(df.sparkSession, f"{target}/{COMPLETE}")


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a table is stored at ``path``.

    A missing path and a folder without any data file are no table; every
    other error is raised, not taken for "no table".
    """
    try:
        spark.read.format(fmt).load(current(spark, path))
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table; schemas of appended batches are merged (new columns are NULL for old rows)."""
    return spark.read.option("mergeSchema", True).parquet(current(spark, path))


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a stored table; a partitioned table without rows has no files and counts as 0."""
    return read_table(spark, path).count() if table_exists(spark, path) else 0


def append_batch(batch: DataFrame, path: str) -> None:
    """Append a batch to a stored table; a batch may bring new columns."""
    batch.write.mode("append").parquet(current(batch.sparkSession, path))


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Point ``name`` in Spark's catalogue at the newest rebuild of a stored table, in one step.

    Queries that began before keep reading the files they began with.
    """
    quoted = [part.replace("`", "``") for part in (*name.split("."), current(spark, path))]
    spark.sql(f"CREATE OR REPLACE VIEW `{'`.`'.join(quoted[:-1])}` AS SELECT * FROM parquet.`{quoted[-1]}`")
