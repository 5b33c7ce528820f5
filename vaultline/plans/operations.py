"""Operational views built from the reshaping operators: decision turnaround in business days, age
consistency, amount histograms, the loan payment funnel, a product-by-status balance matrix and a
long-form segment profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.operators import reports
from vaultline.plans import common
from vaultline.plans.descriptive import customer_by_segment
from vaultline.session import checkpoint_root
from vaultline.sources.raw import RawTables


def credit_decision_business_days(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Business days (weekdays, both ends included) from application to decision, by decision and channel."""
    apps = RawTables(spark, data_dir).credit_applications.where(
        F.col("application_id").isNotNull() & F.col("decision_date").isNotNull())
    bounds = apps.agg(F.min(F.to_date("application_date")).alias("lo"), F.max(F.to_date("decision_date")).alias("hi")
                      ).first()
    if bounds["lo"] is None:
        cal = spark.createDataFrame([], "date date, bd_index bigint")
    else:
        cal = stats.business_day_index(spark, bounds["lo"], bounds["hi"])
    d = stats.business_days_between(apps, "application_date", "decision_date", cal)
    return reports.distribution_summary(d, ["decision", "application_channel"], "business_days")


def customer_age_consistency(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per segment: stored age against the age recomputed from the birth date at as_of."""
    c = common.customers(RawTables(spark, data_dir)).withColumn(
        "recomputed", C.age_from_birth_date("date_of_birth", as_of))
    return c.groupBy("customer_segment").agg(
        F.count("*").alias("customers"), C.count_when(F.col("recomputed").isNull()).alias("unreadable_birth_dates"),
        C.count_when(F.col("recomputed") != F.col("age")).alias("age_mismatches"),
        F.avg("recomputed").alias("avg_recomputed_age"), F.avg("age").cast("double").alias("avg_stored_age"))


def transaction_amount_histogram(spark: SparkSession, data_dir: str, as_of=None, hi: float = 2000.0,
                                 bins: int = 20) -> DataFrame:
    """Counts of distinct transactions per channel in equal-width |amount| bins (larger amounts in one open bin)."""
    t = common.transactions(RawTables(spark, data_dir), ["channel", "amount"]).withColumn("x", F.abs("amount"))
    return reports.histogram(t, "x", 0.0, hi, bins, ["channel"])


LOAN_FUNNEL = ["Due", "Paid", "Paid in Full", "Paid on Time"]


def loan_payment_funnel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Payments due before as_of, those paid, paid in full, and in full and on time: counts, amounts and the loss at each step."""
    p = RawTables(spark, data_dir).loan_payments.where(
        F.col("payment_id").isNotNull() & (F.col("scheduled_date") < C.as_of_date(as_of)))
    paid = F.col("actual_date").isNotNull()
    full = paid & (F.col("actual_amount") >= F.col("scheduled_amount"))
    on_time = full & ~F.coalesce(F.col("is_late"), F.lit(False))
    stages = F.filter(F.array(F.lit("Due"), F.when(paid, "Paid"), F.when(full, "Paid in Full"),
                              F.when(on_time, "Paid on Time")), lambda s: s.isNotNull())
    rows = p.select(F.explode(stages).alias("stage"), F.lit(1).alias("payments"),
                    F.col("scheduled_amount").cast("double").alias("scheduled_amount"))
    return reports.stage_totals(rows, "stage", LOAN_FUNNEL, ["payments", "scheduled_amount"], nested=True)


def product_status_balance_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean current balance by product category (rows) and account status (columns)."""
    src = RawTables(spark, data_dir)
    a = common.accounts(src).join(src.products.select("product_id", F.upper(F.trim("category")).alias("category")),
                                  "product_id").withColumn("status", F.trim("account_status"))
    return reports.pivot_matrix(a.withColumn("balance", F.col("current_balance").cast("double")), "category",
                                "status", "balance", ["Active", "Dormant", "Closed"], "avg")


def segment_profile_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The per-segment customer profile in long form: (segment, metric, value)."""
    checkpoint_root(spark)
    seg = customer_by_segment(spark, data_dir, as_of)
    return reports.metric_matrix(seg, ["customer_segment"], [c for c in seg.columns if c != "customer_segment"])
