"""How accounts, loans and customers behave over time: survival, delinquency moves, balances and risk features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def account_survival(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The chance that an account is still open after so many months, per product category (Kaplan-Meier).

    Open accounts count as at risk for as long as they have been open.
    """
    src, today = RawTables(spark, data_dir), C.as_of_date(as_of)
    closed = F.coalesce(F.col("close_date") <= today, F.lit(False))
    category = src.products.select("product_id", F.upper(F.trim("category")).alias("product_category"))
    lives = common.accounts(src).where((F.col("open_date") <= today) & ~F.coalesce(F.col("close_date") < F.col("open_date"), F.lit(False)))
    lives = lives.select("product_id", C.whole_months("open_date", F.when(closed, F.col("close_date")).otherwise(today)).cast("int").alias("month"),
                         closed.alias("ended"))
    # One row per category and lifetime in months: the windows run over some hundred rows.
    months = lives.join(category, "product_id").groupBy("product_category", "month").agg(
        F.count("*").alias("accounts"), C.count_when(F.col("ended")).alias("closed"))
    longer = Window.partitionBy("product_category").orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    earlier = Window.partitionBy("product_category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = months.withColumn("at_risk", F.sum("accounts").over(longer)).where("closed > 0")
    return at_risk.withColumn("hazard", F.col("closed") / F.col("at_risk")).select(
        "product_category", "month", "at_risk", "closed", "hazard", F.product(1 - F.col("hazard")).over(earlier).alias("survival"))


def delinquency_bucket() -> Column:
    """How late a due payment was made; a payment that was never made is missed."""
    late = F.coalesce(F.col("days_late"), F.datediff("actual_date", "scheduled_date"))
    return (F.when(F.col("actual_date").isNull(), "Missed").when(late <= 0, "Current").when(late <= 30, "1-30 Days")
            .when(late <= 60, "31-60 Days").when(late <= 90, "61-90 Days").otherwise("90+ Days"))


def loan_roll_rates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How loans move between delinquency buckets from one due payment to the next."""
    due = RawTables(spark, data_dir).loan_payments.where(F.col("scheduled_date") < C.as_of_date(as_of)).select(
        "account_id", "scheduled_date", "payment_id", "outstanding_balance", delinquency_bucket().alias("from_bucket"))
    following = Window.partitionBy("account_id").orderBy("scheduled_date", "payment_id")
    moves = due.withColumn("to_bucket", F.lead("from_bucket").over(following)).where("to_bucket IS NOT NULL").groupBy(
        "from_bucket", "to_bucket").agg(F.count("*").alias("transitions"), C.money_sum("outstanding_balance").alias("outstanding"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_bucket"))
    return moves.select("from_bucket", "to_bucket", "transitions", C.pct("transitions", leaving).alias("roll_rate_pct"), "outstanding")


def monthly_average_balance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average, lowest and closing balance of each account and month, traced back from today's balance.

    There is no row per day: a transaction changes the balance of all days before it, so the
    average follows from each day's total and its distance from the month's first day,
    and the lowest balance stands at the end of a day with transactions or just before one.
    """
    src, today = RawTables(spark, data_dir), C.as_of_date(as_of)
    first = F.to_date(F.lit(src.bank_transactions.agg(F.min("transaction_date")).first()[0]))
    paid = common.transactions(src, ["account_id", "transaction_date", "amount"],
                               (F.col("transaction_date") <= C.as_of_ts(as_of)) & F.col("decline_reason").isNull())
    days = paid.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(F.sum("amount").cast("decimal(38,2)").alias("moved"))
    accounts = common.accounts(src).where(F.col("open_date") <= today).select("account_id", "open_date", "current_balance")
    later = Window.partitionBy("account_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    traced = days.withColumn("after", F.coalesce(F.sum("moved").over(later), F.lit(0))).join(accounts, "account_id")
    month = F.trunc("day", "month")
    start = F.greatest(month, "open_date")
    # Days of the month that lie before the transactions' day; none if the account was opened after it.
    before = F.greatest(F.datediff("day", start), F.lit(0))
    end_of_day = F.col("current_balance") - F.col("after")
    per_month = traced.where(F.last_day("day") >= F.col("open_date")).groupBy("account_id", month.alias("month")).agg(
        F.sum("moved").alias("moved"), F.sum(F.col("moved").cast("double") * before).alias("moved_days"),
        F.min(F.least(F.when(F.col("day") >= F.col("open_date"), end_of_day), F.when(before > 0, end_of_day - F.col("moved")))).alias("lowest"))
    months = accounts.select("*", F.explode(F.sequence(F.trunc(F.greatest(first, "open_date"), "month"), F.trunc(today, "month"),
                                                       F.expr("INTERVAL 1 MONTH"))).alias("month"))
    following = Window.partitionBy("account_id").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    closing = (F.col("current_balance") - F.coalesce(F.sum("moved").over(following), F.lit(0))).cast("decimal(38,2)")
    length = F.datediff(F.least(F.last_day("month"), today), F.greatest("month", "open_date")) + 1
    m = months.join(per_month, ["account_id", "month"], "left").withColumns({"closing_balance": closing, "days": length})
    return m.select("account_id", F.date_format("month", "yyyy-MM").alias("year_month"), "days",
                    (F.col("closing_balance").cast("double") - F.coalesce("moved_days", F.lit(0.0)) / F.col("days")).alias("average_balance"),
                    F.least("closing_balance", "lowest").cast("decimal(38,2)").alias("lowest_balance"), "closing_balance")


def transaction_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a customer's earlier transactions say about each one: velocity, amount against habit, new merchant or device.

    Sums over the last hours are differences of two running totals, so a customer with very many
    transactions costs no more per transaction than others.
    """
    t = common.transactions(RawTables(spark, data_dir), ["customer_id", "transaction_date", "amount", "merchant_id", "device_id"])
    at, size = F.unix_micros(F.col("transaction_date").cast("timestamp")), F.abs("amount")
    t = t.withColumns({"at": at, "size": size})
    hours = lambda n: n * 3_600_000_000
    past = lambda *by, gap=1: Window.partitionBy(*by).orderBy("at").rangeBetween(Window.unboundedPreceding, -gap)

    def recent(value: Column, n: int) -> Column:
        total = lambda gap: F.coalesce(F.sum(value).over(past("customer_id", gap=gap)), F.lit(0))
        return total(1) - total(hours(n) + 1)

    count_90d, volume_90d = recent(F.lit(1), 90 * 24), recent(F.col("size"), 90 * 24)
    mean_90d = C.safe_divide(volume_90d, count_90d)
    return t.select(
        "transaction_id", "customer_id", recent(F.lit(1), 24).cast("bigint").alias("txn_count_24h"),
        recent(F.col("size"), 24).cast("decimal(38,2)").alias("volume_24h"),
        F.floor((F.col("at") - F.max("at").over(past("customer_id"))) / 1_000_000).cast("bigint").alias("seconds_since_previous"),
        C.safe_divide("size", mean_90d).alias("amount_ratio_90d"),
        F.max("at").over(past("customer_id", "merchant_id")).isNull().alias("new_merchant"),
        F.when(F.col("device_id").isNotNull(), F.max("at").over(past("customer_id", "device_id")).isNull()).alias("new_device"))
