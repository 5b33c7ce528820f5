"""Spending over time: by merchant category, by the segment of the day, and as customer value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def monthly_category_growth(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly spend per merchant category, with its three-month average and growth over a year.

    Every category has a row for each month from the bank's first transaction
    to ``as_of``; months without transactions count as 0.
    """
    t = common.transactions(RawTables(spark, data_dir), ["merchant_category", "transaction_date", "amount"],
                            F.col("transaction_date") <= C.as_of_ts(as_of))
    month = F.trunc(F.to_date("transaction_date"), "month")
    spent = t.groupBy(F.trim("merchant_category").alias("merchant_category"), month.alias("month")).agg(
        F.sum(F.abs("amount")).alias("volume"))
    # From here on a table holds at most one row per category and month.
    first = spent.withColumn("first", F.min("month").over(Window.partitionBy())).groupBy("merchant_category").agg(
        F.min("first").alias("first"))
    months = first.select("merchant_category", F.explode(F.sequence(
        "first", F.trunc(C.as_of_date(as_of), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = stats.null_safe_join(months, spent, ["merchant_category", "month"], "left").withColumn(
        "total_volume", F.coalesce("volume", F.lit(0)).cast("decimal(38,2)"))
    w = Window.partitionBy("merchant_category").orderBy("month")
    year_before = F.lag("total_volume", 12).over(w)
    return m.select("merchant_category", F.date_format("month", "yyyy-MM").alias("year_month"), "total_volume",
                    F.avg(F.col("total_volume").cast("double")).over(w.rowsBetween(-2, 0)).alias("moving_avg_3m"),
                    C.pct(F.col("total_volume") - year_before, year_before).alias("yoy_growth_pct"))


def segment_spend_at_time(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spend by the segment a customer was in on the day of the transaction, against the present one.

    A customer's few segment versions travel as one row, so each transaction
    meets exactly one row and counts once.
    """
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["customer_id", "transaction_date", "amount"], F.col("transaction_date") <= C.as_of_ts(as_of))
    per_day = t.groupBy("customer_id", F.to_date("transaction_date").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.abs("amount")).alias("volume"))
    versions = src.customer_segments_history.where(F.col("customer_id").isNotNull() & F.col("effective_date").isNotNull()).groupBy(
        "customer_id").agg(F.collect_set(F.struct("effective_date", "segment_history_id", F.trim("customer_segment").alias(
            "segment"))).alias("versions"))
    now = src.customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(F.trim("customer_segment")).alias("now"))
    j = per_day.join(versions, "customer_id", "left").join(now, "customer_id", "left")
    then = F.array_max(F.filter("versions", lambda v: v["effective_date"] <= F.col("day")))["segment"]
    return j.groupBy(F.coalesce(then, F.lit("Unknown")).alias("segment_then"),
                     F.coalesce("now", F.lit("Unknown")).alias("segment_now")).agg(
        F.sum("n").alias("transaction_count"), F.count_distinct("customer_id").alias("customer_count"),
        C.money_sum("volume").alias("total_volume"))


def customer_value_ranking(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Lifetime value per customer from a year of purchases and the tenure, ranked within the segment.

    The value is mean purchase x purchases a month x 12 x years of tenure,
    which comes to the year's purchases x months of tenure / 12.
    """
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["customer_id", "amount"], (F.trim("transaction_type") == "Purchase")
                            & (F.col("transaction_date") >= C.months_before(as_of, 12))
                            & (F.col("transaction_date") <= C.as_of_ts(as_of)))
    spent = t.groupBy("customer_id").agg(F.sum(F.abs("amount")).alias("spent"))
    months = C.whole_months("signup_date", C.as_of_date(as_of)).cast("decimal(6,0)")
    value = F.round(F.coalesce(F.col("spent") * months / F.lit(12).cast("decimal(2,0)"), F.lit(0)), 2).cast("decimal(38,2)")
    c = common.customers(src).join(spent, "customer_id", "left").select(
        "customer_id", F.trim("customer_segment").alias("customer_segment"), value.alias("lifetime_value"), "churn_risk_score")
    ranked = stats.group_ranks(c, ["customer_segment"], [F.col("lifetime_value")], tie_break=F.col("customer_id"))
    # Customers with equal values share the lowest of their ranks.
    lowest = ranked.groupBy("customer_segment", "lifetime_value").agg(F.min("__rank").alias("lowest"))
    r = stats.null_safe_join(ranked, lowest, ["customer_segment", "lifetime_value"])
    return r.select("customer_id", "customer_segment", "lifetime_value",
                    F.coalesce(C.safe_divide("lowest", F.col("__n") - 1), F.lit(0.0)).alias("value_percentile"),
                    C.risk_score_band("churn_risk_score").alias("risk_band"),
                    C.format_currency("lifetime_value").alias("value_text"))
