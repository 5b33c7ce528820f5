"""Structured Streaming versions of the live monitors and of the transaction load.

Each job reads a raw table as a file stream (new files are new data), keeps
its progress in a checkpoint folder, and writes results to a table:

* stateless alert streams (fraud, accounts) append to a Parquet sink, which
  together with the checkpoint gives exactly-once output across restarts;
* windowed counts run as streaming aggregations in update mode and are
  upserted by key into a table per micro-batch, so late rows revise their
  window however late they arrive;
* comparisons across windows (previous hour, empty windows) are read from
  the stored windows as a batch step.

Transaction copies are dropped before anything is counted.  Each micro-batch is
compared with the ids stored by earlier ones and adds its new transactions to a
table, which the counting stream then reads.  So each id counts once, however
late a copy comes, and no stream keeps ids in its state.  With a ``watermark``
copies are dropped in the state of a single stream instead, which starts sooner
but loses rows that come later than that.  Run ``build_session`` (or set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider) for
large state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.operators.incremental import merge_transaction_batch, upsert_by_key
from vaultline.plans.monitoring import account_alert_rows, fraud_alert_rows, health_status
from vaultline.session import dataset_root
from vaultline.sources.raw import RawTables, schema_of
from vaultline.sources.stored import folders, located, table_exists


def stream_source(data_dir: str, name: str) -> str:
    """Path a file stream reads for a raw table: its file or folder, as a glob so either works."""
    return os.path.join(data_dir, f"{name}.parque[t]")


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_source(data_dir, name))


def job_root(spark: SparkSession, data_dir: str, job: str, root: str | None = None) -> str:
    return os.path.join(root or dataset_root(spark, data_dir), "streams", job)


def _batch_folder(epoch_id: int) -> str:
    return f"batch-{epoch_id:012d}"


def _store_new_transactions(table: str):
    """A batch writer that adds those transactions to ``table`` whose id no earlier batch stored.

    A batch is written aside and then renamed to its number, so readers see it
    whole or not at all.  A batch that is repeated after a stop is left as it is
    if it was stored, and otherwise written again.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, name = batch.sparkSession, _batch_folder(epoch_id)
        stored = [f for f in folders(spark, table) if f.startswith("batch-")]
        if name in stored:
            return
        new = batch.dropDuplicates(["transaction_id"])
        if stored:
            # The stored ids are filtered by the batch's, which Spark broadcasts if they are few: only the copies move.
            ids = batch.select(F.col("transaction_id").alias("id"))
            known = spark.read.schema("transaction_id bigint").parquet(*[f"{table}/{f}" for f in stored])
            copies = known.join(ids, known["transaction_id"].eqNullSafe(ids["id"]), "left_semi").withColumnRenamed(
                "transaction_id", "known_id")
            new = new.join(copies, new["transaction_id"].eqNullSafe(copies["known_id"]), "left_anti")
        aside = f"{table}/_writing-{uuid.uuid4().hex}"
        new.write.parquet(aside)
        fs, source = located(spark, aside)
        if not fs.rename(source, located(spark, f"{table}/{name}")[1]):
            raise OSError(f"could not move {aside} to {name}")

    return write


def transaction_stream(spark: SparkSession, data_dir: str, cols: list[str], base: str, watermark: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct transactions with an account, as a stream; without a ``watermark`` they are first stored under ``base``."""
    s = read_stream(spark, data_dir, "bank_transactions", max_files_per_trigger).where(
        F.col("account_id").isNotNull())
    s = s.select(*dict.fromkeys(["transaction_id", "transaction_date", *cols]))
    if watermark:
        s = s.withColumn("__ts", F.col("transaction_date").cast("timestamp")).withWatermark("__ts", watermark)
        return s.dropDuplicatesWithinWatermark(["transaction_id"]).drop("__ts")
    table = os.path.join(base, "transactions")
    _run(s.writeStream.foreachBatch(_store_new_transactions(table)), os.path.join(base, "transactions_progress"))
    return spark.readStream.schema(s.schema).parquet(os.path.join(table, "batch-*"))


def _progress(base: str, watermark: str | None) -> str:
    """The checkpoint folder of a job's counts or alerts; both ways of dropping copies have their own."""
    return os.path.join(base, "checkpoint" if watermark else "progress")


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _upserter(path: str, keys: list[str], partition_col: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        upsert_by_key(batch.sparkSession, batch, path, keys, partition_col)
    return write


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def stream_transaction_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the transaction fact current from the transaction stream, one row per id, restart-safe."""
    base = job_root(spark, data_dir, "transaction_ingest", root)
    fact = os.path.join(base, "fact_transactions")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_transaction_batch(batch.sparkSession, batch, fact)

    src = read_stream(spark, data_dir, "bank_transactions")
    _run(src.writeStream.foreachBatch(merge), os.path.join(base, "checkpoint"))
    out = _stored(spark, fact, "transaction_id bigint, transaction_date timestamp_ntz, amount decimal(18,2), "
                               "channel string, is_fraud boolean")
    return out.select("transaction_id", "transaction_date", "amount", "channel", "is_fraud")


def stream_transaction_monitor(spark: SparkSession, data_dir: str, root: str | None = None,
                               watermark: str | None = None) -> DataFrame:
    """Sliding 15-minute windows every 5 minutes: count, volume, fraud, declines and channel mix."""
    base = job_root(spark, data_dir, "transaction_monitor", root)
    table = os.path.join(base, "windows")
    s = transaction_stream(spark, data_dir, ["amount", "is_fraud", "decline_reason", "channel"], base, watermark)
    ch = F.col("channel")
    agg = s.groupBy(F.window("transaction_date", "15 minutes", "5 minutes").alias("w")).agg(
        F.count("*").alias("txn_count"), F.sum(F.abs("amount")).cast("decimal(38,2)").alias("volume"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
        C.count_when(F.col("decline_reason").isNotNull()).alias("declined_count"),
        C.count_when(ch == "Mobile").alias("mobile_count"), C.count_when(ch == "Online").alias("online_count"),
        C.count_when(ch == "ATM").alias("atm_count"), C.count_when(ch == "Branch").alias("branch_count"),
        C.count_when(ch == "POS").alias("pos_count"))
    rows = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*").drop("w")
    rows = rows.withColumn("window_month", F.date_format("window_start", "yyyy-MM"))
    _run(rows.writeStream.outputMode("update").foreachBatch(_upserter(table, ["window_start"], "window_month")),
         _progress(base, watermark))
    cols = ["window_start", "window_end", "txn_count", "volume", "fraud_count", "declined_count", "mobile_count",
            "online_count", "atm_count", "branch_count", "pos_count"]
    schema = ("window_start timestamp_ntz, window_end timestamp_ntz, txn_count bigint, volume decimal(38,2), "
              "fraud_count bigint, declined_count bigint, mobile_count bigint, online_count bigint, "
              "atm_count bigint, branch_count bigint, pos_count bigint")
    return _stored(spark, table, schema).select(*cols)


def stream_monitor_day_change(spark: SparkSession, data_dir: str, root: str | None = None,
                              watermark: str | None = None) -> DataFrame:
    """Each monitored 15-minute window with its fraud and decline rates, against the same window a day before.

    Both are read from the stored windows.  ``change_pct`` is NULL where the day
    before had no transaction.
    """
    w = stream_transaction_monitor(spark, data_dir, root, watermark)
    before = w.select((F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_start"),
                      F.col("txn_count").alias("day_before_count"), F.col("volume").alias("day_before_volume"))
    j = w.join(before, "window_start", "left").fillna(0, ["day_before_count", "day_before_volume"])
    return j.select("window_start", "txn_count", "volume", C.pct("fraud_count", "txn_count").alias("fraud_rate_pct"),
                    C.pct("declined_count", "txn_count").alias("declined_rate_pct"), "day_before_count", "day_before_volume",
                    C.pct(F.col("txn_count") - F.col("day_before_count"), "day_before_count").alias("change_pct"))


def stream_fraud_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                        watermark: str | None = None) -> DataFrame:
    """A prioritised alert for every risky transaction as it arrives, each transaction once."""
    base = job_root(spark, data_dir, "fraud_alerts", root)
    # The sink numbers its batches like the checkpoint, so each of the two has a sink of its own.
    sink = os.path.join(base, "alerts" if watermark else "distinct_alerts")
    src = RawTables(spark, data_dir)
    s = transaction_stream(spark, data_dir, ["customer_id", "amount", "fraud_score", "is_fraud"], base, watermark)
    rows = fraud_alert_rows(s, src.customers, src.fraud_alerts).select(
        "transaction_id", "transaction_date", "customer_id", "fraud_score", "alert_priority", "recommended_action",
        "investigation_status")
    _run(rows.writeStream.format("parquet").option("path", sink).outputMode("append"),
         _progress(base, watermark))
    schema = ("transaction_id bigint, transaction_date timestamp_ntz, customer_id bigint, fraud_score double, "
              "alert_priority string, recommended_action string, investigation_status string")
    return _stored(spark, sink, schema)


def stream_customer_activity(spark: SparkSession, data_dir: str, root: str | None = None,
                             watermark: str | None = None) -> DataFrame:
    """Hourly activity per customer with unusual-frequency and unusual-volume flags."""
    base = job_root(spark, data_dir, "customer_activity", root)
    table = os.path.join(base, "hours")
    s = transaction_stream(spark, data_dir, ["customer_id", "amount", "channel", "is_fraud"], base, watermark)
    agg = s.groupBy("customer_id", F.window("transaction_date", "1 hour").alias("w")).agg(
        F.count("*").alias("txn_count"), F.sum(F.abs("amount")).cast("decimal(38,2)").alias("volume"),
        F.collect_set("channel").alias("channels"), C.count_when(F.col("is_fraud")).alias("fraud_count"))
    rows = agg.select("customer_id", F.col("w.start").alias("hour_start"), "txn_count", "volume",
                      F.array_join(F.array_sort("channels"), ", ").alias("channels_used"), "fraud_count",
                      F.date_format(F.col("w.start"), "yyyy-MM").alias("hour_month"))
    _run(rows.writeStream.outputMode("update").foreachBatch(
        _upserter(table, ["customer_id", "hour_start"], "hour_month")), _progress(base, watermark))
    schema = ("customer_id bigint, hour_start timestamp_ntz, txn_count bigint, volume decimal(38,2), "
              "channels_used string, fraud_count bigint")
    t = _stored(spark, table, schema)
    return t.select("customer_id", "hour_start", "txn_count", "volume", "channels_used", "fraud_count",
                    (F.col("txn_count") > 10).alias("unusual_frequency"),
                    (F.col("volume") > 10000).alias("unusual_volume"))


def stream_system_health(spark: SparkSession, data_dir: str, root: str | None = None,
                         watermark: str | None = None) -> DataFrame:
    """Health per 15-minute window sliding every 5 minutes, empty windows included.

    The stream keeps, per 5-minute bucket, how often each processing time
    occurred (with success and high-risk counts).  Windows are then three
    consecutive buckets on a spine of every 5-minute step between the first
    and last window holding data, so a window with no traffic still appears.
    """
    base = job_root(spark, data_dir, "system_health", root)
    table = os.path.join(base, "buckets")
    s = transaction_stream(spark, data_dir, ["processing_time_ms", "decline_reason", "fraud_score"], base, watermark)
    agg = s.groupBy(F.window("transaction_date", "5 minutes").alias("w"),
                    F.col("processing_time_ms").alias("v")).agg(
        F.count("*").alias("n"), C.count_when(F.col("decline_reason").isNull()).alias("ok"),
        C.count_when(F.col("fraud_score") >= 0.7).alias("hr"))
    rows = agg.select(F.col("w.start").alias("bucket"), "v", "n", "ok", "hr",
                      F.date_format(F.col("w.start"), "yyyy-MM").alias("bucket_month"))
    _run(rows.writeStream.outputMode("update").foreachBatch(_upserter(table, ["bucket", "v"], "bucket_month")),
         _progress(base, watermark))
    h = _stored(spark, table, "bucket timestamp_ntz, v int, n bigint, ok bigint, hr bigint, bucket_month string")
    return health_windows(h)


def health_windows(h: DataFrame) -> DataFrame:
    """Windows [s, s + 15 min) every 5 minutes from (bucket, processing time) counts."""
    step = F.expr("INTERVAL 5 MINUTES")
    bounds = h.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    # The spine has one row per 5 minutes of the covered time span, not per transaction.
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.col("lo") - F.expr("INTERVAL 10 MINUTES"), F.col("hi"), step)).alias("window_start"))
    # Each bucket belongs to the three windows that start 0, 5 and 10 minutes before it.
    hw = h.select(F.explode(F.array(F.col("bucket"), F.col("bucket") - step,
                                    F.col("bucket") - F.expr("INTERVAL 10 MINUTES"))).alias("window_start"),
                  "bucket", F.col("v").cast("double").alias("v"), "n", "ok", "hr")
    g = hw.groupBy("window_start").agg(
        F.sum("n").alias("txn_count"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("avg_processing_ms"),
        (F.sum("ok") / F.sum("n") * 100.0).alias("success_rate_pct"), F.sum("hr").alias("high_risk_count"),
        F.sum(F.when(F.col("bucket") == F.col("window_start") + F.expr("INTERVAL 10 MINUTES"), F.col("n"))
              .otherwise(0)).alias("last_5min"))
    hist = hw.groupBy("window_start", "v").agg(F.sum("n").alias("c"))
    p95 = stats.exact_quantiles(hist, ["window_start"], None, {"p95_processing_ms": 0.95}, hist=hist)
    w = spine.join(g, "window_start", "left").join(p95, "window_start", "left")
    n = F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint")
    st = health_status(F.col("success_rate_pct"), F.col("avg_processing_ms"),
                       F.coalesce(F.col("last_5min"), F.lit(0)), F.coalesce(F.col("high_risk_count"), F.lit(0)))
    return w.select("window_start", n.alias("txn_count"), "avg_processing_ms", "p95_processing_ms",
                    "success_rate_pct", F.coalesce(F.col("high_risk_count"), F.lit(0)).cast("bigint")
                    .alias("high_risk_count"), st.alias("status"))


def stream_trending_merchants(spark: SparkSession, data_dir: str, root: str | None = None,
                              watermark: str | None = None) -> DataFrame:
    """Hourly counts per merchant against the same merchant's previous hour."""
    base = job_root(spark, data_dir, "trending_merchants", root)
    table = os.path.join(base, "hours")
    s = transaction_stream(spark, data_dir, ["merchant_id", "amount"], base, watermark)
    agg = s.groupBy("merchant_id", F.window("transaction_date", "1 hour").alias("w")).agg(
        F.count("*").alias("txn_count"), F.sum(F.abs("amount")).cast("decimal(38,2)").alias("volume"))
    rows = agg.select("merchant_id", F.col("w.start").alias("hour_start"), "txn_count", "volume",
                      F.date_format(F.col("w.start"), "yyyy-MM").alias("hour_month"))
    _run(rows.writeStream.outputMode("update").foreachBatch(
        _upserter(table, ["merchant_id", "hour_start"], "hour_month")), _progress(base, watermark))
    t = _stored(spark, table, "merchant_id bigint, hour_start timestamp_ntz, txn_count bigint, volume decimal(38,2)")
    prev = t.select("merchant_id", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
                    F.col("txn_count").alias("prev_hour_count"))
    j = t.join(prev, ["merchant_id", "hour_start"], "left").fillna(0, ["prev_hour_count"])
    return j.select("merchant_id", "hour_start", "txn_count", "volume", "prev_hour_count",
                    C.pct(F.col("txn_count") - F.col("prev_hour_count"), "prev_hour_count").alias("growth_pct"))


def stream_account_alerts(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Account alerts raised as account updates arrive; each alert written once."""
    base = job_root(spark, data_dir, "account_alerts", root)
    sink = os.path.join(base, "alerts")
    src = RawTables(spark, data_dir)
    rows = account_alert_rows(read_stream(spark, data_dir, "accounts"), src.customers, src.products, as_of)
    _run(rows.writeStream.format("parquet").option("path", sink).outputMode("append"),
         os.path.join(base, "checkpoint"))
    schema = ("account_id bigint, customer_id bigint, customer_segment string, product_name string, "
              "current_balance decimal(18,2), utilization_pct double, alert_type string, alert_priority int, "
              "recommended_action string, days_until_due int")
    return _stored(spark, sink, schema)
