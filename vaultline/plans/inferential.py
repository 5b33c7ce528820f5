"""Inferential analytics: group comparisons, normal-approximation intervals,
confusion matrices and distribution shape.

All intervals use the normal approximation with z = 1.96.  Exact quartiles
come from ``functions.stats.exact_quantiles``; approximate ones from
``percentile_approx``, which merges fixed-size sketches map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.plans import common
from vaultline.sources.raw import RawTables

Z = 1.96


def customer_segment_statistical_comparison(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active customers per segment: means, deviations, value quartiles and a 95% interval."""
    src = RawTables(spark, data_dir)
    cust = common.customers(src).where(F.col("is_active")).select(
        "customer_id", "customer_segment", F.col("customer_lifetime_value").cast("double").alias("clv"),
        F.col("annual_income").cast("double").alias("income"), C.clamp_score("credit_score").alias("score"),
        "churn_risk_score")
    t = common.transactions(src, ["customer_id"], F.col("transaction_date") >= C.days_before(as_of, 90))
    per_t = t.groupBy("customer_id").agg(F.count("*").alias("txns"))
    per_a = common.accounts(src).where(C.is_active_status()).groupBy("customer_id").agg(
        F.sum("current_balance").cast("double").alias("balance"))
    c = (cust.join(per_t, "customer_id", "left").join(per_a, "customer_id", "left")
         .fillna(0, ["txns", "balance"]))
    g = c.groupBy("customer_segment").agg(
        F.count("*").alias("sample_size"),
        F.avg("clv").alias("mean_clv"), F.stddev_samp("clv").alias("stddev_clv"),
        F.avg("income").alias("mean_income"), F.stddev_samp("income").alias("stddev_income"),
        F.avg("score").alias("mean_credit_score"), F.stddev_samp("score").alias("stddev_credit_score"),
        F.avg("txns").alias("mean_transactions"), F.stddev_samp("txns").alias("stddev_transactions"),
        F.avg("balance").alias("mean_balance"), F.stddev_samp("balance").alias("stddev_balance"),
        (F.avg("churn_risk_score") * 100).alias("mean_churn_risk_pct"),
        (F.stddev_samp("churn_risk_score") * 100).alias("stddev_churn_risk_pct"),
    )
    q_clv = stats.exact_quantiles(c, ["customer_segment"], "clv",
                                  {"q1_clv": 0.25, "median_clv": 0.5, "q3_clv": 0.75})
    q_inc = stats.exact_quantiles(c, ["customer_segment"], "income", {"median_income": 0.5})
    j = stats.null_safe_join(stats.null_safe_join(g, q_clv, ["customer_segment"], "left"),
                             q_inc, ["customer_segment"], "left")
    half = Z * F.col("stddev_clv") / F.sqrt(F.col("sample_size"))
    return j.select(
        "customer_segment", "sample_size", "mean_clv", "stddev_clv", "q1_clv", "median_clv", "q3_clv",
        (F.col("mean_clv") - half).alias("clv_ci_lower"), (F.col("mean_clv") + half).alias("clv_ci_upper"),
        "mean_income", "stddev_income", "median_income", "mean_credit_score", "stddev_credit_score",
        "mean_transactions", "stddev_transactions", "mean_balance", "stddev_balance",
        "mean_churn_risk_pct", "stddev_churn_risk_pct")


def ab_test_channel_performance(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Per channel over 90 days: mean amount with interval, fraud rate with margin, declines, latency."""
    t = common.transactions(
        RawTables(spark, data_dir),
        ["channel", "amount", "is_fraud", "decline_reason", "processing_time_ms", "customer_id"],
        F.col("transaction_date") >= C.instant_before(as_of, days=days))
    x = F.abs("amount").cast("double")
    g = t.groupBy("channel").agg(
        F.count("*").alias("n"), F.avg(x).alias("avg_amount"), F.stddev_samp(x).alias("std_amount"),
        C.count_when(F.col("is_fraud")).alias("frauds"),
        C.count_when(F.col("decline_reason").isNotNull()).alias("declines"),
        F.avg("processing_time_ms").cast("double").alias("avg_processing_ms"),
        F.count_distinct("customer_id").alias("customers"))
    half = Z * F.col("std_amount") / F.sqrt("n")
    p = F.col("frauds") / F.col("n")
    return g.select(
        "channel", "n", "avg_amount", "std_amount",
        (F.col("avg_amount") - half).alias("ci_lower"), (F.col("avg_amount") + half).alias("ci_upper"),
        (p * 100).alias("fraud_rate"), (Z * F.sqrt(p * (1 - p) / F.col("n")) * 100).alias("fraud_rate_margin"),
        C.pct("declines", "n").alias("decline_rate"), "avg_processing_ms",
        C.safe_divide("n", "customers").alias("txns_per_customer"))


def credit_approval_hypothesis_test(spark: SparkSession, data_dir: str, as_of=None, min_group: int = 50) -> DataFrame:
    """Last year's approval rate with a 95% interval and odds by customer bands (groups >= 50)."""
    src = RawTables(spark, data_dir)
    apps = src.credit_applications.where(
        F.col("application_id").isNotNull() & (F.col("application_date") >= C.days_before(as_of, 365)))
    cust = common.customers(src).select(
        "customer_id", "employment_status",
        C.credit_score_band(C.clamp_score("credit_score")).alias("credit_score_band"),
        C.income_bracket("annual_income").alias("income_bracket"))
    g = apps.join(cust, "customer_id").groupBy(
        "credit_score_band", "income_bracket", "employment_status", C.dti_band().alias("dti_band")).agg(
        F.count("*").alias("n"), C.count_when(F.col("decision") == "Approved").alias("approved"),
    ).where(F.col("n") >= min_group)
    p = F.col("approved") / F.col("n")
    rate = C.round_half_up(p * 100, 2)
    se = C.round_half_up(F.sqrt(p * (1 - p) / F.col("n")) * 100, 2)
    g = g.select("*", rate.alias("approval_rate_pct"), se.alias("se_pct"))
    return g.select(
        "credit_score_band", "income_bracket", "employment_status", "dti_band", "n", "approved",
        "approval_rate_pct", "se_pct",
        C.round_half_up(F.greatest(F.lit(0.0), F.col("approval_rate_pct") - Z * F.col("se_pct")), 2).alias("ci_lower"),
        C.round_half_up(F.least(F.lit(100.0), F.col("approval_rate_pct") + Z * F.col("se_pct")), 2).alias("ci_upper"),
        C.round_half_up(C.safe_divide("approval_rate_pct", 100 - F.col("approval_rate_pct")), 3).alias("approval_odds"),
    )


_THRESHOLDS = [("High", 0.8), ("Medium", 0.5), ("Low", 0.0)]


def fraud_detection_accuracy(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Confusion counts and rates of the fraud score at thresholds 0.8, 0.5 and 0 (one scan)."""
    t = common.transactions(RawTables(spark, data_dir), ["fraud_score", "is_fraud"],
                            F.col("transaction_date") >= C.instant_before(as_of, days=days))
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    aggs = []
    for band, th in _THRESHOLDS:
        pred = F.coalesce(F.col("fraud_score") >= th, F.lit(False))
        aggs += [C.count_when(pred & fraud).alias(f"tp_{band}"), C.count_when(pred & ~fraud).alias(f"fp_{band}"),
                 C.count_when(~pred & fraud).alias(f"fn_{band}"), C.count_when(~pred & ~fraud).alias(f"tn_{band}")]
    one = t.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(band).alias("score_band"), F.lit(th).alias("threshold"),
                 F.col(f"tp_{band}").alias("tp"), F.col(f"fp_{band}").alias("fp"),
                 F.col(f"fn_{band}").alias("fn"), F.col(f"tn_{band}").alias("tn"))
        for band, th in _THRESHOLDS])
    r = one.select(F.inline(rows))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = C.pct(tp, tp + fp)
    recall = C.pct(tp, tp + fn)
    r = r.select("*", precision.alias("precision_pct"), recall.alias("recall_pct"),
                 C.pct(tn, tn + fp).alias("specificity_pct"),
                 C.pct(tp + tn, tp + fp + fn + tn).alias("accuracy_pct"), C.pct(fp, fp + tn).alias("fpr_pct"))
    f1 = C.safe_divide(2 * F.col("precision_pct") * F.col("recall_pct"), F.col("precision_pct") + F.col("recall_pct"))
    return r.select("score_band", "threshold", "tp", "fp", "fn", "tn", "precision_pct", "recall_pct",
                    "specificity_pct", f1.alias("f1_pct"), "accuracy_pct", "fpr_pct")


def _clv_bin(c):
    return (F.when(c < 1000, "0-1K").when(c < 5000, "1K-5K").when(c < 10000, "5K-10K")
            .when(c < 25000, "10K-25K").when(c < 50000, "25K-50K").otherwise("50K+"))


def customer_lifetime_value_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active customers by segment and value bin: share of segment, quartiles, spread, skew."""
    c = common.customers(RawTables(spark, data_dir)).where(F.col("is_active")).select(
        "customer_segment", _clv_bin(F.col("customer_lifetime_value")).alias("clv_bin"),
        "customer_lifetime_value", F.col("customer_lifetime_value").cast("double").alias("clv"))
    keys = ["customer_segment", "clv_bin"]
    g = c.groupBy(*keys).agg(
        F.count("*").alias("customer_count"), F.avg("clv").alias("mean"),
        F.min("customer_lifetime_value").alias("min_clv"), F.max("customer_lifetime_value").alias("max_clv"),
        F.stddev_samp("clv").alias("std_clv"))
    q = stats.exact_quantiles(c, keys, "clv", {"p25": 0.25, "median": 0.5, "p75": 0.75})
    j = stats.null_safe_join(g, q, keys, "left")
    seg_total = F.sum("customer_count").over(Window.partitionBy("customer_segment"))
    return j.select(
        *keys, "customer_count", (F.col("customer_count") / seg_total * 100.0).alias("pct_of_segment"),
        "mean", "p25", "median", "p75", "min_clv", "max_clv", "std_clv",
        C.safe_divide(F.col("mean") - F.col("median"), "std_clv").alias("skew"))


def transaction_amount_normality_test(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Distribution of recent amounts per category and channel: quartiles, spread, skew, outliers."""
    t = common.transactions(RawTables(spark, data_dir), ["merchant_category", "channel", "amount"],
                            F.col("transaction_date") >= C.instant_before(as_of, days=days))
    keys = ["merchant_category", "channel"]
    h = stats.value_histogram(t, keys, F.abs("amount"))
    # Moments from the rows, quartiles from a distributed sort, outliers from the (smaller) value histogram.
    x = F.abs("amount").cast("double")
    g = t.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"))
    q = stats.exact_quantiles(t, keys, F.abs("amount"), {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lower_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))
    out = stats.null_safe_join(h, q.select(*keys, "lower_fence", "upper_fence"), keys).groupBy(*keys).agg(
        F.sum(F.when((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence")), F.col("c"))
              .otherwise(0)).alias("outlier_count"))
    j = stats.null_safe_join(stats.null_safe_join(g, q, keys, "left"), out, keys, "left")
    return j.select(
        *keys, "n", "mean", "std", "q1", "median", "q3", "iqr",
        (C.safe_divide("std", "mean") * 100).alias("cv"),
        C.safe_divide(F.col("mean") - F.col("median"), "std").alias("skew"),
        "lower_fence", "upper_fence", F.coalesce("outlier_count", F.lit(0)).cast("bigint").alias("outlier_count"))


def transaction_amount_quantiles_approx(spark: SparkSession, data_dir: str, as_of=None,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate amount percentiles per category and channel over all history.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so a hot category costs no more memory than a cold one;
    with the default accuracy the rank error is at most n / 10000.
    """
    t = common.transactions(RawTables(spark, data_dir), ["merchant_category", "channel", "amount"])
    x = F.abs("amount").cast("double")
    g = t.groupBy("merchant_category", "channel").agg(
        F.count("*").alias("n"),
        F.percentile_approx(x, [0.25, 0.5, 0.75, 0.95, 0.99], accuracy).alias("q"))
    return g.select("merchant_category", "channel", "n", *[F.col("q")[i].alias(n) for i, n in
                                                           enumerate(["p25", "p50", "p75", "p95", "p99"])])


def churn_rate_confidence_intervals(spark: SparkSession, data_dir: str, as_of=None, min_group: int = 30) -> DataFrame:
    """Inactive share by segment, age group and tenure band with a clamped 95% interval."""
    c = common.customers(RawTables(spark, data_dir))
    tenure = C.whole_months("signup_date", C.as_of_date(as_of))
    band = (F.when(tenure < 6, "0-6m").when(tenure < 12, "6-12m").when(tenure < 24, "12-24m").otherwise("24m+"))
    g = c.groupBy("customer_segment", C.age_group("age").alias("age_group"), band.alias("tenure_band")).agg(
        F.count("*").alias("n"), C.count_when(~F.col("is_active")).alias("churned")).where(F.col("n") >= min_group)
    p = F.col("churned") / F.col("n")
    g = g.select("*", (p * 100).alias("churn_rate"), (F.sqrt(p * (1 - p) / F.col("n")) * 100).alias("std_error"))
    return g.select("*", F.greatest(F.lit(0.0), F.col("churn_rate") - Z * F.col("std_error")).alias("ci_lower"),
                    F.least(F.lit(100.0), F.col("churn_rate") + Z * F.col("std_error")).alias("ci_upper"))
