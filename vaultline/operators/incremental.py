"""Incremental loads on plain Parquet: keyed upserts, a once-a-day snapshot
and a monthly summary that refreshes only its newest months.

Parquet has no MERGE, so an upsert rewrites only the partitions whose rows a batch
replaces, and small ones that it touches: these, with the batch's rows, are staged in a new
folder beside the table, then swapped in with dynamic partition overwrite.  New partitions, and large ones that only gain
rows, get them as new files, which are staged too and then moved, so a load does not cost more as the table grows.  A stop
before the staged copy is complete leaves the table as it was; after a stop
during the swap, the next upsert repeats the swap from the staged copy.
Replaying a batch gives the same table, so a job that stops after any batch
can simply run again.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.session import dataset_root, shuffles_sized_for
from vaultline.sources.raw import RawTables
from vaultline.sources.stored import file_exists, folders, located, mark, read_table, table_exists


EMPTIED, ADDED = "_EMPTIED", "_ADDED"
# A partition whose files are smaller on average is rewritten when it gains rows, so that small files do not pile up.
SMALL_FILE_BYTES = 512 << 10
# Stored keys are looked up in so many ranges at most, as each is a condition of the scan.
MOST_KEY_RANGES = 50


def _swap_in(spark: SparkSession, staged: str, path: str, partition_col: str) -> None:
    """Replace the partitions of the table at ``path`` that the staged copy holds and those it lists as emptied; add its new files.

    Repeating it after a stop is safe: a file that was moved is no longer in the staged copy.
    """
    if table_exists(spark, staged):
        # Where all rows are without a partition value, its type cannot be told from the folders.
        rows = spark.read.parquet(staged).withColumn(partition_col, F.col(partition_col).cast("string"))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path)
    emptied = folders(spark, f"{staged}/{EMPTIED}")
    if emptied:
        # A dynamic overwrite leaves partitions alone that get no rows.
        nothing = spark.createDataFrame([], spark.read.parquet(path).drop(partition_col).schema)
        for folder in emptied:
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")
    for folder in (f for f in folders(spark, f"{staged}/{ADDED}") if not f.startswith("_")):
        fs, target = located(spark, f"{path}/{folder}")
        fs.mkdirs(target)
        for name in folders(spark, f"{staged}/{ADDED}/{folder}"):
            if not fs.rename(located(spark, f"{staged}/{ADDED}/{folder}/{name}")[1], located(spark, f"{path}/{folder}/{name}")[1]):
                raise OSError(f"could not move {name} from {staged} to {path}/{folder}")


def _finish_stopped_swap(spark: SparkSession, staging: str, path: str, partition_col: str) -> None:
    """Repeat the swap of a complete staged copy that an earlier run left behind, and mark the copy as used."""
    for copy in (f"{staging}/{name}" for name in folders(spark, staging)):
        if file_exists(spark, f"{copy}/_STAGED") and not file_exists(spark, f"{copy}/_USED"):
            _swap_in(spark, copy, path, partition_col)
            mark(spark, f"{copy}/_USED")


def _key_ranges(spans: list[tuple], most: int = MOST_KEY_RANGES) -> list[tuple]:
    """At most ``most`` ranges that hold all keys of ``spans`` (lowest and highest key of each): neighbours share one."""
    spans = sorted(s for s in spans if s[0] is not None)
    size = max(1, -(-len(spans) // most))
    shared = [spans[i:i + size] for i in range(0, len(spans), size)]
    return [(some[0][0], max(high for _, high in some)) for some in shared]


def _homes(stored: DataFrame, batch: DataFrame, keys: list[str], partition_col: str, spans: list[tuple]) -> list:
    """The partitions in which keys of the batch are stored; ``spans`` are its lowest and highest first key by partition.

    Only keys are read, and of these only files that meet such a span: tables are written in ranges of
    (partition, key), so a batch of new ids reads next to nothing, also if it holds old and new months.
    """
    ranges = [F.col(keys[0]).between(F.lit(low), F.lit(high)) for low, high in _key_ranges(spans)]
    near = stored.where(reduce(or_, ranges, F.lit(False))).select(*keys, partition_col)
    return [r[0] for r in near.join(batch.select(*keys), keys, "left_semi").select(partition_col).distinct().collect()]


def _takes_new_files(spark: SparkSession, path: str) -> bool:
    """Whether rows can join the partition at ``path`` as new files: it is not stored yet, or its files are large."""
    if not file_exists(spark, path):
        return True
    fs, folder = located(spark, path)
    held = fs.getContentSummary(folder)
    return held.getLength() >= SMALL_FILE_BYTES * max(1, held.getFileCount())


def _within(col: str, values: list) -> Column:
    same = F.col(col).isin([v for v in values if v is not None])
    return same | F.col(col).isNull() if None in values else same


def upsert_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str | list[str], partition_col: str,
                  keys_move: bool = False) -> None:
    """Merge ``batch`` into the table at ``path``: a new key is inserted, a known key replaced.

    Only partitions that receive or lose rows change; new ones, and large ones that only receive rows, get
    new files and are not rewritten.  Set ``keys_move`` if a key can come back with another
    partition, such as a transaction whose date is corrected: it is then looked for in all partitions.  Without it, a key's partition must follow from the key.
    Rows are written in ranges of (partition column, key): a large partition is
    spread over several tasks, and small ones share a task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    staging = path.rstrip("/") + "__staging"
    _finish_stopped_swap(spark, staging, path, partition_col)
    batch = batch.dropDuplicates(keys).persist()
    try:
        # The partition values a batch touches are few (a handful of months or days).
        spans = {r[0]: (r[1], r[2]) for r in batch.groupBy(partition_col).agg(F.min(keys[0]), F.max(keys[0])).collect()}
        touched = list(spans)
        if not touched:
            # Streams run empty batches (for example when only the watermark moves): nothing to merge.
            return
        if not table_exists(spark, path):
            batch.repartitionByRange(partition_col, *keys).write.mode("overwrite").partitionBy(partition_col).parquet(path)
            return
        stored = spark.read.parquet(path)
        named = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        folder = lambda value: named(partition_col, None if value is None else str(value))
        homes = _homes(stored if keys_move else stored.where(_within(partition_col, touched)), batch, keys, partition_col,
                       list(spans.values()))
        left = [v for v in homes if v not in touched] if keys_move else []
        # Files of other columns or types are not mixed within a partition.
        alike = {f.name: f.dataType for f in stored.schema} == {f.name: f.dataType for f in batch.schema}
        added = [v for v in touched if alike and v not in homes and _takes_new_files(spark, f"{path}/{folder(v)}")]
        changed = [v for v in touched if v not in added]
        staged = f"{staging}/{uuid.uuid4().hex}"
        if added:
            (batch.where(_within(partition_col, added)).repartitionByRange(partition_col, *keys)
             .write.partitionBy(partition_col).parquet(f"{staged}/{ADDED}"))
        if changed or left:
            existing = stored.where(_within(partition_col, changed + left))
            merged = existing.join(batch.select(*keys), keys, "left_anti").unionByName(
                batch.where(_within(partition_col, changed)), allowMissingColumns=True)
            merged.repartitionByRange(partition_col, *keys).write.partitionBy(partition_col).parquet(staged, mode="append")
        if left:
            kept = set()
            if table_exists(spark, staged):
                kept = {r[0] for r in spark.read.parquet(staged).where(_within(partition_col, left)).select(partition_col).distinct().collect()}
            for value in left:
                if value not in kept:
                    mark(spark, f"{staged}/{EMPTIED}/{folder(value)}")
        mark(spark, f"{staged}/_STAGED")
        _swap_in(spark, staged, path, partition_col)
        # The marker goes first, so a copy that is only partly removed is never swapped in again.
        for used in (f"{staged}/_STAGED", staged):
            fs, where = located(spark, used)
            fs.delete(where, True)
    finally:
        batch.unpersist()


FACT_COLUMNS = ["transaction_id", "account_id", "customer_id", "merchant_id", "transaction_date", "amount",
                "transaction_type", "channel", "merchant_category", "decline_reason", "fraud_score", "is_fraud",
                "is_international"]


def transaction_fact_rows(raw_batch: DataFrame) -> DataFrame:
    """Cleaned fact rows of a raw batch: rows with an account, keyed by transaction id, month partition."""
    return (raw_batch.where(F.col("account_id").isNotNull() & F.col("transaction_id").isNotNull())
            .select(*FACT_COLUMNS, F.date_format("transaction_date", "yyyy-MM").alias("year_month")))


def merge_transaction_batch(spark: SparkSession, raw_batch: DataFrame, fact_path: str) -> None:
    """Upsert one raw batch into the transaction fact; late rows land in their own month, also if a date was corrected."""
    upsert_by_key(spark, transaction_fact_rows(raw_batch), fact_path, "transaction_id", "year_month", keys_move=True)


def load_transaction_batches(spark: SparkSession, batch_paths: list[str], fact_path: str, log_path: str) -> DataFrame:
    """Load raw batch folders in order into the fact, recording each finished batch.

    The log lists loaded batches, so a restarted job skips them; a batch that
    was merged but not logged is merged again, which changes nothing.
    """
    from vaultline.sources.raw import schema_of

    done = set()
    if table_exists(spark, log_path):
        done = {r[0] for r in spark.read.parquet(log_path).select("batch").collect()}
    for p in batch_paths:
        if p in done:
            continue
        merge_transaction_batch(spark, spark.read.schema(schema_of("bank_transactions")).parquet(p), fact_path)
        spark.createDataFrame([(p,)], "batch string").write.mode("append").parquet(log_path)
    return spark.read.parquet(fact_path)


def account_snapshot(src: RawTables, as_of) -> DataFrame:
    """Every account's balances and status with that day's transaction activity (0 when none)."""
    day = C.as_of_date(as_of)
    t = common.transactions(src, ["account_id", "amount"], F.to_date("transaction_date") == day)
    per = t.groupBy("account_id").agg(
        F.count("*").alias("txn_count"), F.sum("amount").cast("decimal(18,2)").alias("net_amount"),
        C.count_when(F.col("amount") < 0).alias("debit_count"),
        C.count_when(F.col("amount") >= 0).alias("credit_count"))
    status = F.col("account_status")
    counters = {"active_count": status == "Active", "closed_count": F.col("close_date").isNotNull(), "dormant_count": status == "Dormant",
                "past_due_count": common.past_due(as_of), "near_limit_count": common.utilization_pct() > 90}
    a = common.accounts(src).select("account_id", "current_balance", "available_balance", "account_status",
                                    *[C.flag(x).cast("int").alias(name) for name, x in counters.items()])
    j = a.join(per, "account_id", "left")
    return j.select("account_id", day.alias("snapshot_date"), "current_balance", "available_balance",
                    "account_status", F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                    F.coalesce("net_amount", F.lit(0).cast("decimal(18,2)")).alias("net_amount"),
                    F.coalesce("debit_count", F.lit(0)).cast("bigint").alias("debit_count"),
                    F.coalesce("credit_count", F.lit(0)).cast("bigint").alias("credit_count"), *counters)


def append_snapshot(spark: SparkSession, snapshot: DataFrame, path: str, snapshot_date) -> bool:
    """Append a day's snapshot as one date partition unless that day (or a later one) is stored."""
    if table_exists(spark, path):
        latest = spark.read.parquet(path).agg(F.max("snapshot_date")).first()[0]
        if latest is not None and latest >= snapshot_date:
            return False
    snapshot.write.mode("append").partitionBy("snapshot_date").parquet(path)
    return True


def daily_account_snapshot(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Append today's account snapshot at most once per day; return the stored snapshot of that day."""
    from vaultline.settings import as_datetime

    path = dataset_root(spark, data_dir, warehouse_dir) + "/gold/fact_account_daily_snapshot"
    day = as_datetime(as_of).date()
    append_snapshot(spark, account_snapshot(RawTables(spark, data_dir), as_of), path, day)
    stored = spark.read.parquet(path).where(F.col("snapshot_date") == F.lit(day))
    return stored.select("account_id", "snapshot_date", "current_balance", "available_balance", "account_status",
                         "txn_count", "net_amount", "debit_count", "credit_count")


def account_status_history(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """The whole portfolio on each stored snapshot day: accounts by status, balance and that day's transactions.

    Today's snapshot is appended first if it is due.  Status counters are NULL for
    days stored before snapshots had them.
    """
    daily_account_snapshot(spark, data_dir, as_of, warehouse_dir)
    stored = read_table(spark, dataset_root(spark, data_dir, warehouse_dir) + "/gold/fact_account_daily_snapshot")
    return stored.groupBy("snapshot_date").agg(
        F.count("*").alias("account_count"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("active_count", "closed_count", "dormant_count", "past_due_count", "near_limit_count")],
        F.sum("current_balance").cast("decimal(38,2)").alias("total_balance"), F.sum("txn_count").cast("bigint").alias("txn_count"),
        F.sum("net_amount").cast("decimal(38,2)").alias("net_amount"))


def customer_month_rows(txns: DataFrame) -> DataFrame:
    """Per customer and calendar month: activity, fraud and merchant diversity."""
    a = F.abs("amount")
    g = txns.groupBy("customer_id", F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("txn_count"), F.sum(a).cast("decimal(18,2)").alias("total_volume"),
        C.dmean(a).alias("avg_amount"), C.count_when(F.col("is_fraud")).alias("fraud_count"),
        F.coalesce(F.sum(F.when(F.col("is_fraud"), a)), F.lit(0)).cast("decimal(18,2)").alias("fraud_amount"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
        F.count_distinct("merchant_category").alias("distinct_categories"),
        C.count_when(F.col("is_international")).alias("international_count"))
    return g.select("customer_id", "year_month", "txn_count", "total_volume", "avg_amount", "fraud_count",
                    "fraud_amount", C.pct("fraud_count", "txn_count").alias("fraud_rate"), "distinct_merchants",
                    "distinct_categories", "international_count")


SUMMARY_COLUMNS = ["customer_id", "year_month", "txn_count", "total_volume", "avg_amount", "fraud_count", "fraud_amount",
                   "fraud_rate", "distinct_merchants", "distinct_categories", "international_count"]


def complete_to(as_of) -> Column:
    """How far a month is complete when it is computed at ``as_of``: to its end, or to ``as_of`` within it."""
    month_end = F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1).cast("timestamp_ntz")
    return F.least(month_end, C.as_of_ts(as_of))


def monthly_customer_summary(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Maintain the per-customer monthly summary, recomputing only months that are not final.

    Each month is stored with the moment up to which its transactions are in it.  Months
    are computed anew from the first one that is complete to another moment than ``as_of`` asks
    for, and from the last stored one at the latest; so runs for earlier and later moments may alternate.
    """
    path = dataset_root(spark, data_dir, warehouse_dir) + "/gold/fact_customer_monthly_summary"
    wanted = F.col("year_month") <= F.date_format(C.as_of_ts(as_of), "yyyy-MM")
    first = None
    if table_exists(spark, path):
        stored = spark.read.parquet(path).where(wanted)
        first = stored.agg(F.coalesce(F.min(F.when(~F.col("complete_to").eqNullSafe(complete_to(as_of)), F.col("year_month"))),
                                      F.max("year_month"))).first()[0]
    cond = F.col("transaction_date") <= C.as_of_ts(as_of)
    if first is not None:
        # Months are compared on the transaction date, so the filter reaches the scan.
        cond = cond & (F.col("transaction_date") >= F.expr(f"TIMESTAMP_NTZ '{first}-01 00:00:00'"))
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["customer_id", "transaction_date", "amount", "is_fraud", "merchant_id", "merchant_category",
                                  "is_international"], cond)
    # Dealt by month, with large months split, so that the many tasks do not each write a file per month.
    rows = customer_month_rows(t).withColumn("complete_to", complete_to(as_of)).hint("rebalance", F.col("year_month"))
    with shuffles_sized_for(spark, src.bank_transactions.count()):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month")
         .parquet(path))
    # A month without transactions up to as_of got no rows; what a later run stored for it is left out here.
    return spark.read.parquet(path).where(wanted & (F.col("complete_to") == complete_to(as_of))).select(*SUMMARY_COLUMNS)
