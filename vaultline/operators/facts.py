"""Fact tables built from silver tables.

Foreign keys are hashed from natural ids (the same hash as the dimension
keys), never looked up, so no fact needs a join and facts keep rows whose
parent is missing.  Only the transaction fact shuffles: copies of a
transaction are dropped there, and rows are dealt by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.operators.silver import campaign_status


# What the transaction fact takes over from the silver table.
TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "merchant_id", "transaction_date", "amount", "transaction_type", "channel",
    "merchant_category", "currency", "location_city", "location_state", "location_country", "decline_reason", "fraud_score",
    "distance_from_home_km", "velocity_24h", "processing_time_ms", "merchant_risk_score", "is_fraud", "is_international",
    "is_recurring", "weekend_flag", "is_late_night", "updated_at"]


def fact_transactions(silver_txns: DataFrame, as_of) -> DataFrame:
    """One row per distinct transaction id, with keys, measures and flags.

    Copies of a transaction are identical rows, so the fact's columns are made
    distinct (a hash aggregate).  Rows come in ranges of (month, transaction id) and in order of
    month, as the fact is stored: a large month is spread over several tasks, and small ones share a task.
    Hashed keys and flags would double the size of a row, so they are added after the last shuffle and sort.
    """
    a = F.abs("amount")
    rows = silver_txns.select(*TRANSACTION_COLUMNS).distinct().withColumn("year_month", F.date_format("transaction_date", "yyyy-MM"))
    return rows.repartitionByRange("year_month", "transaction_id").sortWithinPartitions("year_month").select(
        C.surrogate_key("transaction_id").alias("transaction_key"), "transaction_id",
        C.surrogate_key("customer_id").alias("customer_key"), C.surrogate_key("account_id").alias("account_key"),
        C.surrogate_key("merchant_id").alias("merchant_key"),
        C.surrogate_key(F.to_date("transaction_date")).alias("date_key"), *TRANSACTION_COLUMNS[1:5],
        "year_month", "amount", a.alias("amount_abs"), *TRANSACTION_COLUMNS[6:-1],
        C.flag(a > 10000).alias("is_high_value"), C.flag(F.col("decline_reason").isNotNull()).alias("is_declined"),
        C.flag(F.col("fraud_score") >= 0.7).alias("is_high_risk"),
        F.when(F.col("is_fraud"), a).otherwise(F.lit(0).cast("decimal(18,2)")).alias("fraud_amount"),
        "updated_at",
    )


def fact_loan_payments(silver: DataFrame, as_of) -> DataFrame:
    today = C.as_of_date(as_of)
    return silver.select(
        C.surrogate_key("payment_id").alias("payment_key"), "payment_id",
        C.surrogate_key("account_id").alias("account_key"), C.surrogate_key("customer_id").alias("customer_key"),
        "account_id", "customer_id", "scheduled_date", "actual_date", "scheduled_amount", "actual_amount",
        "late_fee", "outstanding_balance", "days_late", "payment_method", "payment_status",
        C.flag(F.col("is_late")).alias("is_late"),
        C.flag(F.col("actual_date").isNull() & (F.col("scheduled_date") < today)).alias("is_missed"),
        C.flag(F.col("actual_amount") >= F.col("scheduled_amount")).alias("is_paid_in_full"),
        "updated_at",
    )


def fact_fraud_alerts(silver: DataFrame, as_of) -> DataFrame:
    return silver.select(
        C.surrogate_key("alert_id").alias("alert_key"), "alert_id",
        C.surrogate_key("transaction_id").alias("transaction_key"),
        C.surrogate_key("customer_id").alias("customer_key"), "transaction_id", "customer_id", "account_id",
        "alert_date", "resolution_date", "alert_type", "alert_severity", "investigation_status",
        "amount_recovered", "days_to_resolution", "is_resolved", "is_confirmed_fraud", "is_false_positive",
        "updated_at",
    )


def fact_credit_applications(silver: DataFrame, as_of) -> DataFrame:
    return silver.select(
        C.surrogate_key("application_id").alias("application_key"), "application_id",
        C.surrogate_key("customer_id").alias("customer_key"), C.surrogate_key("product_id").alias("product_key"),
        "customer_id", "product_id", "application_date", "decision_date", "decision", "risk_grade",
        "requested_amount", "approved_amount", "annual_income", "credit_score_at_application",
        "debt_to_income_ratio", "dti_category", "approval_probability_score", "days_to_decision",
        C.flag(F.col("decision") == "Approved").alias("is_approved"),
        C.flag(F.col("decision").isin("Declined", "Denied")).alias("is_denied"),
        "updated_at",
    )


def fact_customer_interactions(silver: DataFrame, as_of) -> DataFrame:
    return silver.select(
        C.surrogate_key("interaction_id").alias("interaction_key"), "interaction_id",
        C.surrogate_key("customer_id").alias("customer_key"), C.surrogate_key("agent_id").alias("agent_key"),
        "customer_id", "agent_id", "interaction_date", "interaction_type", "reason", "duration_minutes",
        "satisfaction_rating", "sentiment_score", "duration_category", "severity",
        C.flag(F.col("resolved")).alias("is_resolved"), C.flag(F.col("escalated")).alias("is_escalated"),
        C.flag(F.col("sentiment_score") >= 0.5).alias("is_positive"),
        C.flag(F.col("sentiment_score") < -0.2).alias("is_negative"),
        "updated_at",
    )


def fact_customer_segment_history(silver: DataFrame, as_of) -> DataFrame:
    """Segment history versions with change flags; tiers compare as Bronze < Silver < Gold < Platinum."""
    today = C.as_of_date(as_of)

    def changed(cur: str, prev: str):
        return C.flag(F.col(prev).isNotNull() & (F.col(cur) != F.col(prev)))

    move = (F.when(F.col("previous_tier").isNull(), "New")
            .when(C.tier_rank(F.col("loyalty_tier")) > C.tier_rank(F.col("previous_tier")), "Upgrade")
            .when(C.tier_rank(F.col("loyalty_tier")) < C.tier_rank(F.col("previous_tier")), "Downgrade")
            .otherwise("No Change"))
    end = F.when(F.col("is_current") & F.col("end_date").isNull(), today).otherwise(F.col("end_date"))
    return silver.select(
        C.surrogate_key("segment_history_id").alias("segment_history_key"), "segment_history_id",
        C.surrogate_key("customer_id").alias("customer_key"), "customer_id", "effective_date", "end_date",
        "customer_segment", "previous_segment", "loyalty_tier", "previous_tier", "risk_segment", "previous_risk",
        "change_type", "change_reason", "churn_risk", "total_balance", "customer_lifetime_value",
        changed("customer_segment", "previous_segment").alias("segment_changed"),
        changed("loyalty_tier", "previous_tier").alias("tier_changed"),
        changed("risk_segment", "previous_risk").alias("risk_changed"),
        move.alias("tier_movement"),
        C.flag(F.col("churn_risk").isin("High", "Medium")).alias("is_churn_risk"),
        F.datediff(end, F.col("effective_date")).alias("days_in_segment"),
        "is_current", "updated_at",
    )


def fact_marketing_campaigns(silver: DataFrame, as_of) -> DataFrame:
    conv, budget = F.col("conversions"), F.col("budget").cast("double")
    revenue = conv * F.col("cost_per_acquisition").cast("double") * F.col("roi")
    return silver.select(
        C.surrogate_key("campaign_id").alias("campaign_key"), "campaign_id", "campaign_name", "campaign_type",
        "target_segment", "start_date", "end_date", "budget", "impressions", "clicks", "conversions",
        "cost_per_acquisition", "roi", "click_through_rate", "conversion_rate",
        C.safe_divide(conv * 1000, budget).alias("conversions_per_1k_budget"),
        C.safe_divide(budget * 1000, F.col("impressions")).alias("cost_per_1k_impressions"),
        revenue.alias("estimated_revenue"),
        C.flag(F.col("roi") > 1).alias("is_profitable"), C.flag(F.col("roi") >= 2).alias("is_high_roi"),
        C.flag(F.col("click_through_rate") >= 2).alias("is_high_ctr"),
        C.flag(F.col("conversion_rate") >= 5).alias("is_high_conversion"),
        campaign_status(as_of).alias("campaign_status"), "updated_at",
    )
