"""Session settings and the storage locations jobs write to."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "vaultline.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vaultline") -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


# Rows and compressed bytes that one task of a wide aggregation gets; as hash tables they take some 30 times the bytes.
TASK_ROWS, TASK_BYTES = 250_000, "16m"


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within the block, deal shuffles to as many tasks as ``rows`` need, so a task's memory does not grow with them."""
    sized = {"spark.sql.shuffle.partitions": str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))),
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    before = {name: spark.conf.get(name, None) for name in sized}
    try:
        for name, value in sized.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def warehouse_root(spark: SparkSession, override: str | None = None) -> str:
    """Root folder for the warehouse tables the build jobs write.

    An explicit argument wins, then the ``vaultline.warehouse.dir`` setting,
    then a ``vaultline`` folder under Spark's own warehouse directory.
    """
    if override:
        return override
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "vaultline")


def dataset_root(spark: SparkSession, data_dir: str, override: str | None = None) -> str:
    """Folder for the tables built from one input folder.

    Tables built from different inputs never share files: the folder is
    named after the input folder plus a short hash of its full path.  An
    explicit ``override`` is used as given.
    """
    if override:
        return override
    norm = os.path.normpath(data_dir)
    tag = f"{os.path.basename(norm)}-{hashlib.md5(norm.encode()).hexdigest()[:8]}"
    return os.path.join(warehouse_root(spark), "datasets", tag)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, one is set under the warehouse root and
    registered with the context, so ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


FACT_CONF_PREFIX = "vaultline.transaction_fact."


def _input_tag(data_dir: str) -> str:
    return hashlib.md5(os.path.normpath(data_dir).encode()).hexdigest()[:12]


def register_transaction_fact(spark: SparkSession, data_dir: str, fact_path: str | None) -> None:
    """Let jobs over ``data_dir`` read the stored, de-duplicated transaction fact at ``fact_path``.

    The fact holds one row per transaction id with an account (the cleaning
    rule), partitioned by month, so jobs read it without a de-duplication
    shuffle and their date filters skip files through Parquet statistics.
    ``None`` removes the registration.
    """
    key = FACT_CONF_PREFIX + _input_tag(data_dir)
    if fact_path is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, fact_path)


def registered_transaction_fact(spark: SparkSession, data_dir: str) -> str | None:
    return spark.conf.get(FACT_CONF_PREFIX + _input_tag(data_dir), None) or None
