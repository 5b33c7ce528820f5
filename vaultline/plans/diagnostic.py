"""Diagnostic analytics: why customers churn, where fraud and declines
cluster, what drives loan defaults, closures, revenue and campaign results.

Per-customer and per-loan measures are aggregated on their own before they
meet the (much smaller) customer, account and product tables, so every join
is one row per key on the aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def _whole():
    """A window over the whole (already aggregated, small) result."""
    return Window.partitionBy()


def churn_analysis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Profile of at-risk customers (churn score >= 0.6 or inactive) per segment."""
    src = RawTables(spark, data_dir)
    at_risk = common.customers(src).where((F.col("churn_risk_score") >= 0.6) | ~F.col("is_active"))
    acc = common.accounts(src).groupBy("customer_id").agg(
        F.count("*").alias("accounts"), C.count_when(F.col("close_date").isNotNull()).alias("closed_accounts"))
    txn = common.customer_txn_activity(src, as_of, 90)
    svc = common.customer_service_profile(src, as_of, 180)
    c = (
        at_risk.select("customer_id", F.trim("customer_segment").alias("customer_segment"), "churn_risk_score",
                       "customer_lifetime_value",
                       F.datediff(C.as_of_date(as_of), F.col("last_login_date")).alias("days_inactive"))
        .join(acc, "customer_id", "left").join(txn, "customer_id", "left").join(svc, "customer_id", "left")
        .fillna(0, ["accounts", "closed_accounts", "txn_count", "txn_mean", "contacts", "negative_contacts",
                    "unresolved_contacts"])
    )
    return c.groupBy("customer_segment").agg(
        F.count("*").alias("at_risk_customers"),
        (F.avg("churn_risk_score") * 100.0).alias("avg_churn_risk_pct"),
        F.avg("days_inactive").cast("double").alias("avg_days_inactive"),
        F.avg("accounts").cast("double").alias("avg_accounts"),
        F.avg("closed_accounts").cast("double").alias("avg_closed_accounts"),
        F.avg("txn_count").cast("double").alias("avg_recent_transactions"),
        F.avg("txn_mean").cast("double").alias("avg_transaction_size"),
        F.avg("contacts").cast("double").alias("avg_support_contacts"),
        F.avg("negative_contacts").cast("double").alias("avg_negative_interactions"),
        F.avg("unresolved_contacts").cast("double").alias("avg_unresolved_issues"),
        C.dmean("customer_lifetime_value").alias("avg_clv"),
        C.money_sum("customer_lifetime_value").alias("total_clv_at_risk"),
    )


def fraud_pattern_analysis(spark: SparkSession, data_dir: str, as_of=None, min_group: int = 100,
                           top: int = 100) -> DataFrame:
    """Fraud rate and profile by category, channel, international, weekday and hour."""
    t = common.transactions(
        RawTables(spark, data_dir),
        ["transaction_date", "merchant_category", "channel", "is_international", "is_fraud", "amount",
         "fraud_score", "distance_from_home_km", "velocity_24h", "customer_id"],
        F.col("transaction_date").between(C.years_before(as_of, 10), C.as_of_ts(as_of)),
    )
    keys = ["merchant_category", "channel", "is_international", "day_of_week", "hour"]
    g = t.groupBy(
        "merchant_category", "channel", "is_international",
        C.weekday_sunday0("transaction_date").alias("day_of_week"),
        F.hour("transaction_date").alias("hour"),
    ).agg(
        F.count("*").alias("txn_count"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
        C.dmean(F.when(F.col("is_fraud"), F.abs("amount"))).alias("avg_fraud_amount"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.avg("distance_from_home_km").alias("avg_distance_km"),
        F.avg("velocity_24h").cast("double").alias("avg_velocity"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).where(F.col("txn_count") >= min_group)
    g = g.withColumn("fraud_rate", C.pct("fraud_count", "txn_count"))
    return g.orderBy(F.desc("fraud_rate"), *[F.asc_nulls_last(k) for k in keys]).limit(top).select(
        *keys, "txn_count", "fraud_count", "fraud_rate", "avg_fraud_amount", "avg_fraud_score",
        "avg_distance_km", "avg_velocity", "unique_customers")


def _loan_frame(src: RawTables, as_of) -> DataFrame:
    """One row per loan whose account, customer (with e-mail) and product exist."""
    loans = common.loans(src, as_of).drop("customer_id")
    acc = common.accounts(src).select("account_id", "customer_id", "product_id", "current_balance",
                                      "credit_limit", "minimum_payment", "payment_due_date", "interest_rate")
    cust = common.customers(src).select("customer_id", "customer_segment", "credit_score", "annual_income",
                                        "employment_status", "churn_risk_score")
    prod = src.products.select("product_id", "product_name")
    return loans.join(acc, "account_id").join(cust, "customer_id").join(prod, "product_id")


def loan_default_drivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Loans classed High, Medium or Low risk from misses and lateness, profiled by customer."""
    src = RawTables(spark, data_dir)
    l = _loan_frame(src, as_of).select(
        "customer_segment", "employment_status",
        C.credit_score_band(C.clamp_score("credit_score")).alias("credit_score_band"),
        C.income_bracket("annual_income").alias("income_bracket"),
        F.when(F.col("missed") > 0, "High Risk").when(F.col("late") > 3, "Medium Risk")
        .otherwise("Low Risk").alias("risk_level"),
        C.round_half_up(C.pct("late", "payments"), 2).alias("late_rate"),
        C.round_half_up("mean_days_late", 1).alias("days"),
        F.col("fees").cast("double").alias("fees"),
        C.round_half_up("mean_outstanding", 2).alias("outstanding"),
        "late", "missed",
    )
    return l.groupBy("customer_segment", "credit_score_band", "income_bracket", "employment_status",
                     "risk_level").agg(
        F.count("*").alias("loan_count"),
        F.avg("late_rate").alias("avg_late_payment_rate"),
        F.avg("days").alias("avg_days_late"),
        F.avg("fees").alias("avg_late_fees"),
        F.avg("outstanding").alias("avg_outstanding"),
        C.count_when(F.col("late") > 0).alias("loans_with_late"),
        C.count_when(F.col("missed") > 0).alias("loans_with_missed"),
    )


def transaction_decline_analysis(spark: SparkSession, data_dir: str, as_of=None, days: int = 90) -> DataFrame:
    """Recent declines by reason, channel, category and international flag."""
    t = common.transactions(
        RawTables(spark, data_dir),
        ["decline_reason", "channel", "merchant_category", "is_international", "amount", "customer_id",
         "merchant_id", "transaction_date", "fraud_score", "merchant_risk_score"],
        F.col("decline_reason").isNotNull() & (F.col("transaction_date") >= C.days_before(as_of, days)),
    )
    g = t.groupBy("decline_reason", "channel", "merchant_category", "is_international").agg(
        F.count("*").alias("decline_count"),
        C.money_sum(F.abs("amount")).alias("total_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.avg(F.hour("transaction_date")).alias("avg_hour"),
        F.avg("fraud_score").alias("avg_fraud_score"),
        F.avg("merchant_risk_score").alias("avg_merchant_risk"),
    )
    return g.select("decline_reason", "channel", "merchant_category", "is_international", "decline_count",
                    (F.col("decline_count") / F.sum("decline_count").over(_whole()) * 100.0).alias("pct_of_declines"),
                    "total_amount", "unique_customers", "unique_merchants", "avg_hour", "avg_fraud_score",
                    "avg_merchant_risk")


def customer_satisfaction_drivers(spark: SparkSession, data_dir: str, as_of=None, days: int = 180) -> DataFrame:
    """Service contacts by type, reason, duration band and severity."""
    i = common.interactions(RawTables(spark, data_dir),
                            F.col("interaction_date") >= C.instant_before(as_of, days=days))
    d = F.col("duration_minutes")
    g = i.groupBy(
        "interaction_type", "reason",
        F.when(d < 5, "Quick").when(d < 15, "Standard").when(d < 30, "Extended").otherwise("Complex")
        .alias("duration_band"),
        F.when(F.col("escalated"), "High").when(~F.col("resolved"), "Medium").otherwise("Low").alias("severity"),
    ).agg(
        F.count("*").alias("interaction_count"),
        F.avg("satisfaction_rating").cast("double").alias("avg_satisfaction"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        C.pct(C.count_when(F.col("resolved")), F.count("*")).alias("resolution_rate"),
        C.pct(C.count_when(F.col("escalated")), F.count("*")).alias("escalation_rate"),
        C.pct(C.count_when(F.col("sentiment_score") < -0.2), F.count("*")).alias("negative_rate"),
    )
    return g


def credit_application_rejection_analysis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Last year's applications by decision, grade, debt band, customer bands and product."""
    src = RawTables(spark, data_dir)
    apps = src.credit_applications.where(
        F.col("application_id").isNotNull() & (F.col("application_date") >= C.days_before(as_of, 365)))
    cust = common.customers(src).select(
        "customer_id", "employment_status",
        C.credit_score_band(C.clamp_score("credit_score")).alias("credit_score_band"),
        C.income_bracket("annual_income").alias("income_bracket"))
    prod = src.products.select("product_id", "product_name")
    a = apps.join(cust, "customer_id").join(prod, "product_id")
    approved = F.col("decision") == "Approved"
    g = a.groupBy("decision", "risk_grade", C.dti_band().alias("dti_band"), "credit_score_band", "income_bracket",
                  "employment_status", "product_name").agg(
        F.count("*").alias("application_count"),
        C.dmean("requested_amount").alias("avg_requested_amount"),
        F.avg("credit_score_at_application").cast("double").alias("avg_credit_score"),
        F.avg(F.col("debt_to_income_ratio") * 100.0).alias("avg_dti_pct"),
        C.dmean("annual_income").alias("avg_annual_income"),
        F.avg(F.col("approval_probability_score") * 100.0).alias("avg_approval_probability_pct"),
        C.count_when(approved).alias("approved_count"),
        C.dmean(F.when(approved, F.col("approved_amount"))).alias("avg_approved_amount"),
    )
    return g.select(
        "decision", "risk_grade", "dti_band", "credit_score_band", "income_bracket", "employment_status",
        "product_name", "application_count",
        (F.col("application_count") / F.sum("application_count").over(_whole()) * 100.0).alias("pct_of_applications"),
        "avg_requested_amount", "avg_credit_score", "avg_dti_pct", "avg_annual_income",
        "avg_approval_probability_pct", "approved_count",
        C.pct("approved_count", "application_count").alias("approval_rate_pct"), "avg_approved_amount",
    )


def account_closure_analysis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Accounts closed in the last 180 days by product category, segment and churn band.

    Activity is measured over the 90 days before as_of, not before closure.
    """
    src = RawTables(spark, data_dir)
    closed = common.accounts(src).where(F.col("close_date") >= C.date_minus(as_of, 180))
    cust = common.customers(src).select("customer_id", "customer_segment", "signup_date", "churn_risk_score")
    prod = src.products.select("product_id", F.upper(F.trim("category")).alias("product_category"), "monthly_fee")
    since = C.days_before(as_of, 90)
    txn = common.transactions(src, ["account_id"], F.col("transaction_date") >= since).groupBy("account_id").agg(
        F.count("*").alias("txns"))
    svc = common.interactions(src, F.col("interaction_date") >= since).groupBy("customer_id").agg(
        F.count("*").alias("contacts"), C.count_when(F.col("sentiment_score") < -0.2).alias("negative"))
    a = (closed.join(cust, "customer_id").join(prod, "product_id")
         .join(txn, "account_id", "left").join(svc, "customer_id", "left")
         .fillna(0, ["txns", "contacts", "negative"]))
    return a.groupBy("product_category", "customer_segment",
                     C.churn_band("churn_risk_score").alias("churn_band")).agg(
        F.count("*").alias("closed_accounts"),
        F.avg(C.whole_months("open_date", "close_date")).cast("double").alias("avg_account_age_months"),
        F.avg(C.whole_months("signup_date", C.as_of_date(as_of))).cast("double").alias("avg_customer_tenure_months"),
        F.avg("txns").cast("double").alias("avg_transactions_90d"),
        F.avg("contacts").cast("double").alias("avg_service_contacts"),
        F.avg("negative").cast("double").alias("avg_negative_interactions"),
        C.dmean("monthly_fee").alias("avg_monthly_fee"),
        C.count_when(F.col("current_balance") == 0).alias("zero_balance_closures"),
        C.count_when(F.col("current_balance") < 0).alias("negative_balance_closures"),
    )


def revenue_variance_analysis(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Estimated monthly revenue by product category and segment, with month-on-month change.

    Revenue of an account in a month = 2% of its transaction volume + its
    product's monthly fee + balance x product rate / 12, counted once per
    account and month in which it transacted (fees and interest are not
    repeated per transaction).
    """
    src = RawTables(spark, data_dir)
    start = F.add_months(F.trunc(C.as_of_date(as_of), "month"), 1 - months).cast("timestamp_ntz")
    t = common.transactions(src, ["account_id", "transaction_date", "amount"],
                            (F.col("transaction_date") >= start) & (F.col("transaction_date") <= C.as_of_ts(as_of)))
    per_acct = t.groupBy("account_id", F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("txns"), F.sum(F.abs("amount")).alias("volume"))
    acc = common.accounts(src).select("account_id", "customer_id", "product_id", "current_balance")
    cust = common.customers(src).select("customer_id", "customer_segment")
    prod = src.products.select("product_id", F.upper(F.trim("category")).alias("product_category"),
                               "monthly_fee", F.col("interest_rate").alias("product_rate"))
    j = per_acct.join(acc, "account_id").join(cust, "customer_id").join(prod, "product_id")
    rev = (F.col("volume").cast("double") * 0.02 + F.col("monthly_fee").cast("double")
           + F.col("current_balance").cast("double") * F.col("product_rate") / 12.0)
    g = j.groupBy("year_month", "product_category", "customer_segment").agg(
        F.sum("txns").alias("transaction_count"),
        F.countDistinct("customer_id").alias("active_customers"),
        C.money_sum("volume").alias("transaction_volume"),
        F.sum(rev).alias("estimated_revenue"),
    )
    w = Window.partitionBy("product_category", "customer_segment").orderBy("year_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), -1), "yyyy-MM")
    # A month without revenue has no row; the month after it has nothing to be compared with.
    prev = F.when(F.lag("year_month").over(w) == month_before, F.lag("estimated_revenue").over(w))
    return g.select(
        "*", prev.alias("previous_revenue"),
        (F.col("estimated_revenue") - prev).alias("revenue_change"),
        C.pct(F.col("estimated_revenue") - prev, prev).alias("revenue_change_pct"),
    )


def marketing_campaign_performance_drivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Campaign results by type, target segment, channel group, ROI band and status."""
    m = RawTables(spark, data_dir).marketing_campaigns.where(F.col("campaign_id").isNotNull())
    d = C.as_of_midnight(as_of)
    status = (F.when(d < F.col("start_date"), "Scheduled")
              .when((F.col("start_date") <= d) & (d <= F.col("end_date")), "Active").otherwise("Completed"))
    ctr = F.coalesce(C.pct("clicks", "impressions"), F.lit(0.0))
    conv = F.coalesce(C.pct("conversions", "clicks"), F.lit(0.0))
    return m.groupBy("campaign_type", "target_segment", C.channel_group().alias("channel_group"),
                     C.roi_band().alias("roi_band"), status.alias("status")).agg(
        F.count("*").alias("campaign_count"),
        F.avg(ctr).alias("avg_ctr"),
        F.avg(conv).alias("avg_conversion_rate"),
        F.avg("roi").alias("avg_roi"),
        C.dmean("cost_per_acquisition").alias("avg_cpa"),
        C.money_sum("budget").alias("total_budget"),
        F.sum("conversions").cast("bigint").alias("total_conversions"),
        C.pct(C.count_when(F.col("roi") > 1), F.count("*")).alias("profitable_pct"),
    )
