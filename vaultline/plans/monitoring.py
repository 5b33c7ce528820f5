"""Monitoring snapshots: live views of the last minutes and hours at ``as_of``.

Every snapshot first restricts transactions to the time slice it reports on,
so the filter reaches the Parquet scan and only that slice is deduplicated
and aggregated.  The alert rules (fraud priority, account alerts) are shared
with the streaming jobs in ``vaultline.streaming``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.settings import as_datetime
from vaultline.sources.raw import RawTables


def _hour_start(as_of) -> dt.datetime:
    return as_datetime(as_of).replace(minute=0, second=0, microsecond=0)


def _ts(t: dt.datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}'")


def realtime_transaction_monitoring(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: current hour, last 15 and 5 minutes, same hour yesterday, and a status."""
    now = as_datetime(as_of)
    h = _hour_start(as_of)
    lo = min(h - dt.timedelta(days=1), now - dt.timedelta(minutes=15))
    t = common.transactions(RawTables(spark, data_dir),
                            ["transaction_date", "amount", "is_fraud", "decline_reason", "channel"],
                            F.col("transaction_date") >= _ts(lo))
    d = F.col("transaction_date")
    cur = d >= _ts(h)
    m15 = d >= _ts(now - dt.timedelta(minutes=15))
    g = t.agg(
        C.count_when(cur).alias("txns_current_hour"),
        C.money_sum(F.when(cur, F.abs("amount"))).alias("volume_current_hour"),
        C.count_when(m15).alias("txns_15min"),
        C.count_when(d >= _ts(now - dt.timedelta(minutes=5))).alias("txns_5min"),
        C.count_when(m15 & F.col("is_fraud")).alias("fraud_15min"),
        C.count_when(m15 & F.col("decline_reason").isNotNull()).alias("declined_15min"),
        C.count_when(m15 & (F.col("channel") == "Mobile")).alias("mobile_15min"),
        C.count_when(m15 & (F.col("channel") == "Online")).alias("online_15min"),
        C.count_when((d >= _ts(h - dt.timedelta(days=1))) & (d < _ts(h - dt.timedelta(hours=23))))
        .alias("txns_same_hour_yesterday"),
    )
    cur_n, yday = F.col("txns_current_hour"), F.col("txns_same_hour_yesterday")
    status = (F.when(cur_n < 0.5 * yday, "ALERT: Low Volume").when(F.col("fraud_15min") > 10, "ALERT: High Fraud")
              .when(C.pct("declined_15min", "txns_15min") > 5, "ALERT: High Declines")
              .when(cur_n > 1.5 * yday, "INFO: High Volume").otherwise("NORMAL"))
    return g.select("*", status.alias("status"))


def fraud_priority(score: Column, amount_abs: Column) -> Column:
    return (F.when((score >= 0.9) & (amount_abs > 5000), "CRITICAL").when(score >= 0.8, "HIGH")
            .when(score >= 0.5, "MEDIUM").otherwise("LOW"))


def fraud_action(score: Column) -> Column:
    return (F.when(score >= 0.9, "Block & Contact Customer Immediately").when(score >= 0.7, "Hold for Review")
            .when(score >= 0.5, "Monitor").otherwise("Auto-Approve"))


def fraud_alert_rows(txns: DataFrame, customers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Risky transactions of known customers with priority, action and investigation status.

    ``txns`` holds distinct transactions; one row is produced per matching
    alert, or one 'New Alert' row when the transaction has none.
    """
    risky = txns.where((F.col("fraud_score") >= 0.5) | F.coalesce(F.col("is_fraud"), F.lit(False)))
    cust = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_segment")
    al = alerts.where(F.col("transaction_id").isNotNull()).select("transaction_id", "investigation_status")
    j = risky.join(cust, "customer_id").join(al, "transaction_id", "left")
    a = F.abs("amount")
    return j.select(
        "transaction_id", "transaction_date", "customer_id", "customer_segment", a.alias("amount_abs"),
        "fraud_score", F.coalesce(F.col("is_fraud"), F.lit(False)).alias("confirmed_fraud"),
        fraud_priority(F.col("fraud_score"), a).alias("alert_priority"),
        fraud_action(F.col("fraud_score")).alias("recommended_action"),
        F.coalesce(F.col("investigation_status"), F.lit("New Alert")).alias("investigation_status"))


def realtime_fraud_alerts(spark: SparkSession, data_dir: str, as_of=None, top: int = 100) -> DataFrame:
    """Risky transactions of the last hour, top ``top`` by fraud score."""
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["transaction_date", "customer_id", "amount", "fraud_score", "is_fraud"],
                            F.col("transaction_date") >= C.instant_before(as_of, hours=1))
    r = fraud_alert_rows(t, src.customers, src.fraud_alerts)
    return r.orderBy(F.desc("fraud_score"), F.desc("transaction_date"), "transaction_id",
                     "investigation_status").limit(top)


_STATUS_ORDER = ["ALERT: Fraud Detected", "ALERT: Unusual Activity", "INFO: High Value Activity", "NORMAL"]


def realtime_customer_activity(spark: SparkSession, data_dir: str, as_of=None, top: int = 200) -> DataFrame:
    """Per customer active in the last hour: activity, channels, categories, risk and status."""
    t = common.transactions(RawTables(spark, data_dir),
                            ["customer_id", "amount", "channel", "merchant_category", "is_fraud"],
                            F.col("transaction_date") >= C.instant_before(as_of, hours=1))
    a = F.abs("amount")
    g = t.groupBy("customer_id").agg(
        F.count("*").alias("txn_count"), C.money_sum(a).alias("volume"),
        F.array_join(F.array_sort(F.collect_set("channel")), ", ").alias("channels_used"),
        F.array_join(F.array_sort(F.collect_set("merchant_category")), ", ").alias("categories_used"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"), C.count_when(a > 10000).alias("high_value_count"))
    n = F.col("txn_count")
    level = F.when(n >= 10, "Very High").when(n >= 5, "High").when(n >= 2, "Moderate").otherwise("Low")
    status = (F.when(F.col("fraud_count") > 0, _STATUS_ORDER[0])
              .when((n > 10) | (F.col("volume") > 10000), _STATUS_ORDER[1])
              .when(F.col("high_value_count") > 0, _STATUS_ORDER[2]).otherwise(_STATUS_ORDER[3]))
    g = g.select("*", level.alias("activity_level"), status.alias("status"))
    order = F.array_position(F.array(*[F.lit(s) for s in _STATUS_ORDER]), F.col("status"))
    return g.orderBy(order, F.desc("volume"), "customer_id").limit(top)


def health_status(success: Column, avg_ms: Column, recent: Column, high_risk: Column) -> Column:
    """First matching health rule; NULL comparisons count as false."""
    return (F.when(success < 95, "DEGRADED: Low Success Rate").when(avg_ms > 1000, "DEGRADED: Slow Processing")
            .when(recent == 0, "CRITICAL: No Transactions").when(high_risk > 20, "WARNING: High Fraud Activity")
            .otherwise("HEALTHY"))


def realtime_system_health(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row of processing health over the last 15 minutes."""
    now = as_datetime(as_of)
    t = common.transactions(RawTables(spark, data_dir),
                            ["transaction_date", "processing_time_ms", "decline_reason", "fraud_score", "channel"],
                            F.col("transaction_date") >= _ts(now - dt.timedelta(minutes=15)))
    m5 = F.col("transaction_date") >= _ts(now - dt.timedelta(minutes=5))

    def up(channel: str) -> Column:
        return F.when(C.count_when(m5 & (F.col("channel") == channel)) > 0, "UP").otherwise("DOWN")

    g = t.agg(
        C.count_when(m5).alias("txns_5min"), F.count("*").alias("txns_15min"),
        F.avg("processing_time_ms").cast("double").alias("avg_processing_ms"),
        F.percentile(F.col("processing_time_ms").cast("double"), 0.95).alias("p95_processing_ms"),
        C.pct(C.count_when(F.col("decline_reason").isNull()), F.count("*")).alias("success_rate_pct"),
        C.count_when(F.col("fraud_score") >= 0.7).alias("high_risk_15min"),
        up("Mobile").alias("mobile_status"), up("Online").alias("online_status"), up("ATM").alias("atm_status"),
        up("Branch").alias("branch_status"))
    st = health_status(F.col("success_rate_pct"), F.col("avg_processing_ms"), F.col("txns_5min"),
                       F.col("high_risk_15min"))
    return g.select("*", st.alias("system_status"))


def trend_label(cur: Column, prev: Column) -> Column:
    return (F.when(cur >= 2 * prev, "🔥 Hot").when(cur >= 1.5 * prev, "📈 Trending Up")
            .when(cur <= 0.5 * prev, "📉 Trending Down").otherwise("➡️ Stable"))


def realtime_trending_merchants(spark: SparkSession, data_dir: str, as_of=None, top: int = 50) -> DataFrame:
    """Merchants trending this clock hour against the previous one, top ``top`` by current count."""
    src = RawTables(spark, data_dir)
    now, h = as_datetime(as_of), _hour_start(as_of)
    t = common.transactions(src, ["merchant_id", "customer_id", "transaction_date", "amount"],
                            F.col("transaction_date") >= _ts(h - dt.timedelta(hours=1)))
    d = F.col("transaction_date")
    cur = d >= _ts(h)
    # Per (merchant, customer) first: a busy merchant collapses to its distinct customers before the join.
    mc = t.groupBy("merchant_id", "customer_id").agg(
        C.count_when(cur).alias("cur"), C.count_when(~cur).alias("prev"),
        C.count_when(d >= _ts(now - dt.timedelta(minutes=15))).alias("m15"),
        F.sum(F.when(cur, F.abs("amount"))).alias("vol"))
    m = src.merchants.where(F.col("merchant_id").isNotNull() & F.col("merchant_name").isNotNull()).select(
        "merchant_id", F.trim("merchant_name").alias("merchant_name"), "category",
        F.when(F.col("is_online"), "Online Merchant").otherwise("Physical Merchant").alias("merchant_type"))
    keys = ["merchant_name", "category", "merchant_type"]
    g = mc.join(m, "merchant_id").groupBy(*keys).agg(
        F.sum("cur").alias("txns_current_hour"), F.sum("prev").alias("txns_previous_hour"),
        C.money_sum("vol").alias("volume_current_hour"),
        F.count_distinct(F.when(F.col("cur") > 0, F.col("customer_id"))).alias("unique_customers"),
        F.sum("m15").alias("txns_15min")).where(F.col("txns_current_hour") > 0)
    cur_n, prev_n = F.col("txns_current_hour"), F.col("txns_previous_hour")
    g = g.select(*keys, cur_n.cast("bigint").alias("txns_current_hour"),
                 prev_n.cast("bigint").alias("txns_previous_hour"), "volume_current_hour", "unique_customers",
                 F.col("txns_15min").cast("bigint").alias("txns_15min"),
                 (cur_n - prev_n).cast("bigint").alias("change"), C.pct(cur_n - prev_n, prev_n).alias("growth_pct"),
                 (F.col("txns_15min") / 15.0).alias("velocity_per_minute"), trend_label(cur_n, prev_n).alias("trend"))
    ranked = g.orderBy(F.desc("txns_current_hour"), *keys).limit(top)
    # At most ``top`` rows remain, so numbering them in one ordered window is cheap.
    w = Window.orderBy(F.desc("txns_current_hour"), *keys)
    return ranked.withColumn("activity_rank", F.row_number().over(w).cast("int"))


def account_alert_rows(accounts: DataFrame, customers: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """Active accounts of known customers and products that raise an alert, with type, priority and action."""
    today = C.as_of_date(as_of)
    a = accounts.where(F.col("account_id").isNotNull() & C.is_active_status())
    cust = customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).select(
        "customer_id", "customer_segment")
    prod = products.select("product_id", "product_name")
    j = a.join(cust, "customer_id").join(prod, "product_id")
    due = F.col("payment_due_date")
    past_due = F.coalesce((due < today) & (F.col("minimum_payment") > 0), F.lit(False))
    late30 = past_due & (due < F.date_sub(today, 30))
    late7 = past_due & (due < F.date_sub(today, 7))
    util = common.utilization_pct()
    j = j.select("*", util.alias("utilization_pct"), past_due.alias("__pd"), late30.alias("__l30"),
                 late7.alias("__l7"))
    u = F.coalesce(F.col("utilization_pct"), F.lit(0.0))
    low_avail = F.coalesce((F.col("available_balance") < 100) & (F.col("current_balance") > 0), F.lit(False))
    j = j.where(F.col("__pd") | (u > 80) | low_avail)
    kind = (F.when(F.col("__l30"), "CRITICAL: 30+ Days Past Due").when(F.col("__l7"), "HIGH: 7+ Days Past Due")
            .when(F.col("__pd"), "MEDIUM: Payment Past Due").when(u > 90, "HIGH: Near Credit Limit")
            .when(u > 80, "MEDIUM: High Credit Utilization").otherwise("LOW: Low Available Balance"))
    prio = (F.when(F.col("__l30"), 1).when(u > 90, 2).when(F.col("__l7"), 2).otherwise(3))
    action = (F.when(F.col("__l30"), "Urgent Collections Contact").when(F.col("__l7"), "Payment Reminder")
              .when(F.col("__pd"), "Payment Reminder").when(u > 90, "Credit Limit Review")
              .when(u > 80, "Balance Transfer Offer").otherwise("Monitor"))
    return j.select("account_id", "customer_id", "customer_segment", "product_name", "current_balance",
                    "utilization_pct", kind.alias("alert_type"), prio.cast("int").alias("alert_priority"),
                    action.alias("recommended_action"), F.datediff(due, today).cast("int").alias("days_until_due"))


def realtime_account_alerts(spark: SparkSession, data_dir: str, as_of=None, top: int = 100) -> DataFrame:
    """Active accounts past due, near their limit, highly utilised or low on funds; top ``top``."""
    src = RawTables(spark, data_dir)
    r = account_alert_rows(src.accounts, src.customers, src.products, as_of)
    return r.orderBy("alert_priority", F.desc("current_balance"), "account_id").limit(top)
