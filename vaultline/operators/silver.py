"""Cleaning rules: bronze (raw) tables to silver tables.

Each rule drops rows missing a required key, trims every text column,
normalises case where the business compares text, derives bands and flags,
and stamps ``updated_at`` with ``as_of``.  No rule removes duplicates.  All
rules are narrow (row-at-a-time) expressions: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vaultline.functions import columns as C
from vaultline.settings import THRESHOLDS

# Columns that must be present for a raw row to reach the silver table.
REQUIRED = {
    "products": ["product_id", "product_name"],
    "merchants": ["merchant_id", "merchant_name"],
    "customers": ["customer_id", "email"],
    "accounts": ["account_id"],
    "bank_transactions": ["transaction_id", "account_id"],
    "fraud_alerts": ["alert_id"],
    "loan_payments": ["payment_id"],
    "customer_interactions": ["interaction_id"],
    "credit_applications": ["application_id"],
    "marketing_campaigns": ["campaign_id"],
    "branch_locations": ["branch_id"],
    "customer_segments_history": ["segment_history_id", "customer_id"],
    "economic_indicators": ["series_id", "indicator_date"],
    "account_events": ["event_id", "account_id", "customer_id"],
    "regulatory_reports": ["report_id"],
    "risk_assessments": ["assessment_id", "customer_id"],
}


def required_present(name: str):
    cond = None
    for col in REQUIRED[name]:
        c = F.col(col).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column in one projection."""
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
                       for f in df.schema.fields])


def _upper(df: DataFrame, *cols: str) -> DataFrame:
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def _stamp(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("updated_at", C.as_of_ts(as_of))


def clean_customers(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("customers")))
    d = _upper(d, "first_name", "last_name", "city", "state", "country")
    score = C.clamp_score("credit_score")
    d = d.withColumns({
        "email": F.lower("email"),
        "phone": C.digits_only("phone"),
        "credit_score": score,
    })
    d = d.withColumns({
        "credit_score_band": C.credit_score_band("credit_score"),
        "income_bracket": C.income_bracket("annual_income"),
        "churn_risk_category": C.churn_band("churn_risk_score"),
        "is_high_churn_risk": C.flag(F.col("churn_risk_score") >= THRESHOLDS.churn_risk_threshold),
        "tenure_months": C.whole_months("signup_date", C.as_of_date(as_of)),
        "age_group": C.age_group("age"),
    })
    return _stamp(d, as_of)


def clean_accounts(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("accounts")))
    d = d.withColumn("currency", F.upper("currency"))
    today = C.as_of_date(as_of)
    util = F.when(F.col("credit_limit") > 0,
                  F.abs("current_balance").cast("double") / F.col("credit_limit").cast("double") * 100)
    d = d.withColumns({
        "account_age_months": C.whole_months("open_date", F.coalesce(F.col("close_date"), today)),
        "is_active": C.flag(F.col("account_status") == "Active"),
        "is_dormant": C.flag(F.col("account_status") == "Dormant"),
        "is_closed": F.col("close_date").isNotNull(),
        "credit_utilization_pct": util,
        "balance_category": C.balance_band("current_balance"),
        "is_past_due": C.flag((F.col("payment_due_date") < today) & (F.col("minimum_payment") > 0)),
        "is_near_limit": C.flag(util > 90),
    })
    return _stamp(d, as_of)


def clean_transactions(raw: DataFrame, as_of) -> DataFrame:
    """Transactions with an account; date parts use Sunday = 0 and a fixed late-night rule (22:00-06:59)."""
    d = trim_text(raw.where(required_present("bank_transactions")))
    ts = F.col("transaction_date")
    hour = F.hour(ts)
    a = F.abs("amount")
    d = d.withColumns({
        "txn_date": F.to_date(ts),
        "txn_year": F.year(ts),
        "txn_month": F.month(ts),
        "txn_day_of_week": C.weekday_sunday0(ts),
        "txn_hour": hour,
        "weekend_flag": F.col("is_weekend"),
        "is_weekend_txn": C.is_weekend_day(ts),
        "is_late_night": (hour >= 22) | (hour <= 6),
        "amount_abs": a,
        "transaction_direction": F.when(F.col("amount") < 0, "Debit").otherwise("Credit"),
        "fraud_risk_category": F.when(F.col("fraud_score") >= THRESHOLDS.fraud_threshold, "High Risk")
        .when(F.col("fraud_score") >= 0.4, "Medium Risk").otherwise("Low Risk"),
        "is_high_value": C.flag(a > THRESHOLDS.high_risk_amount),
        "transaction_status": F.when(F.col("decline_reason").isNotNull(), "Declined")
        .when(F.col("is_fraud"), "Fraud").otherwise("Approved"),
    })
    return _stamp(d, as_of)


PRODUCT_LINES = {"Banking": ["DEPOSIT"], "Lending": ["CREDIT", "LOAN"], "Wealth Management": ["INVESTMENT"]}


def with_product_attributes(products: DataFrame) -> DataFrame:
    """Add product line, complexity, target segment, risk level and revenue model; the category is in upper case."""
    category, fee, rate = F.col("category"), F.col("monthly_fee"), F.col("interest_rate")
    tier = F.col("product_tier")
    return products.withColumns({
        "product_line": C.lookup(category, PRODUCT_LINES),
        "complexity_score": F.when((category == "DEPOSIT") & (fee == 0), 10).when(category == "DEPOSIT", 20)
        .when((category == "CREDIT") & F.col("is_premium"), 60).when(category == "CREDIT", 40)
        .when(category == "LOAN", 70).when(category == "INVESTMENT", 90).otherwise(50),
        "target_segment": F.when(tier == "Basic", "Mass Market").when(tier == "Standard", "Mass Market,Affluent")
        .when(tier == "Premium", "Affluent,Premium").when(tier == "Business", "Business").otherwise("All Segments"),
        "risk_level": F.when(category == "DEPOSIT", "Low Risk").when((category == "CREDIT") & (rate > 0.15), "High Risk")
        .when(category.isin("CREDIT", "LOAN"), "Medium Risk").when(category == "INVESTMENT", "Variable Risk").otherwise("Unknown"),
        "revenue_model": F.when(fee > 0, "Fee-Based Revenue").when(rate > 0.10, "Interest-Based Revenue")
        .when(category == "DEPOSIT", "Deposits for Lending").otherwise("Relationship Product"),
    })


# The catalogue groups two more categories than the spending reports do.
CATALOGUE_GROUPS = {"Professional Services": ["EDUCATION"], "Utilities & Services": ["INSURANCE"]}

# Merchant category codes by kind of business, first and last code included.
MCC_RANGES = {
    "Agricultural Services": (1000, 1499),
    "Contracted Services": (1500, 2999),
    "Transportation": (4000, 4799),
    "Utilities": (4800, 4999),
    "Retail Outlets": (5000, 5599),
    "Clothing Stores": (5600, 5699),
    "Miscellaneous Stores": (5700, 7299),
    "Business Services": (7300, 7999),
    "Professional Services": (8000, 8999),
}


def with_merchant_attributes(merchants: DataFrame, as_of) -> DataFrame:
    """Add category group, transaction-value band, business maturity and kind of business; the category is in upper case."""
    category, value = F.col("category"), F.col("avg_transaction_amount")
    years = C.whole_years("established_date", C.as_of_date(as_of))
    kinds = F.coalesce(*[F.when(F.col("mcc_code").between(*ends), kind) for kind, ends in MCC_RANGES.items()], F.lit("Other"))
    return merchants.withColumns({
        "category_group": F.coalesce(C.lookup(category, CATALOGUE_GROUPS, None), C.lookup(category, C.MERCHANT_CATEGORY_GROUPS)),
        "transaction_value_segment": F.when(value < 50, "Low Value").when(value < 200, "Medium Value")
        .when(value < 500, "High Value").otherwise("Very High Value"),
        "business_maturity": F.when(years < 2, "New").when(years < 5, "Growing").when(years < 10, "Established").otherwise("Mature"),
        "mcc_category": kinds,
    })


def clean_products(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("products")))
    d = d.withColumn("category", F.upper("category"))
    fee, rate = F.col("monthly_fee"), F.col("interest_rate")
    d = d.withColumns({
        "interest_rate_pct": rate * 100,
        "fee_category": F.when(fee == 0, "No Fee").when(fee < 10, "Low Fee").when(fee < 50, "Medium Fee")
        .otherwise("High Fee"),
        "rate_category": F.when(rate == 0, "No Interest").when(rate <= 0.05, "Low Rate")
        .when(rate <= 0.10, "Medium Rate").otherwise("High Rate"),
    })
    return _stamp(with_product_attributes(d), as_of)


def clean_merchants(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("merchants")))
    d = with_merchant_attributes(_upper(d, "merchant_name", "category", "city", "state", "country"), as_of)
    risk = F.col("risk_rating")
    d = d.withColumns({
        "region": C.lookup(F.col("state"), C.US_REGIONS),
        "risk_score": F.when(risk == "High", 3).when(risk == "Medium", 2).when(risk == "Low", 1).otherwise(0),
        "merchant_type": F.when(F.col("is_online"), "Online").otherwise("Physical"),
        "years_in_business": C.whole_years("established_date", C.as_of_date(as_of)),
    })
    return _stamp(d, as_of)


def clean_credit_applications(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("credit_applications")))
    d = d.withColumns({
        "dti_category": C.dti_band(),
        "days_to_decision": C.elapsed_days("application_date", "decision_date"),
        "is_approved": C.flag(F.col("decision") == "Approved"),
        "amount_difference": F.col("approved_amount") - F.col("requested_amount"),
    })
    return _stamp(d, as_of)


def clean_fraud_alerts(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("fraud_alerts")))
    st = F.col("investigation_status")
    d = d.withColumns({
        "days_to_resolution": C.elapsed_days("alert_date", "resolution_date"),
        "is_resolved": C.flag(st.isin("Resolved - Fraud", "Resolved - Legitimate", "False Positive")),
        "is_confirmed_fraud": C.flag(st == "Resolved - Fraud"),
        "is_false_positive": C.flag(st == "False Positive"),
        "recovered_amount": F.greatest(F.col("amount_recovered"), F.lit(0).cast("decimal(18,2)")),
    })
    return _stamp(d, as_of)


def clean_interactions(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("customer_interactions")))
    m, s = F.col("duration_minutes"), F.col("sentiment_score")
    d = d.withColumns({
        "interaction_year": F.year("interaction_date"),
        "interaction_month": F.month("interaction_date"),
        "duration_category": F.when(m < 5, "Quick").when(m < 15, "Standard").when(m < 30, "Extended")
        .otherwise("Complex"),
        "sentiment_category": F.when(s >= 0.5, "Positive").when(s >= -0.2, "Neutral").otherwise("Negative"),
        "severity": F.when(F.col("escalated"), "High").when(~F.col("resolved"), "Medium").otherwise("Low"),
    })
    return _stamp(d, as_of)


def clean_loan_payments(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("loan_payments")))
    today = C.as_of_date(as_of)
    dl = F.coalesce(F.col("days_late"), F.lit(0))
    d = d.withColumns({
        "payment_status": F.when(F.col("actual_date").isNull() & (F.col("scheduled_date") < today), "Missed")
        .when(F.col("is_late"), "Late").when(F.col("actual_date").isNotNull(), "Paid").otherwise("Scheduled"),
        "payment_completeness": F.when(F.col("actual_amount") >= F.col("scheduled_amount"), "Full")
        .when(F.col("actual_amount") > 0, "Partial").otherwise("None"),
        "payment_difference": F.col("actual_amount") - F.col("scheduled_amount"),
        "delinquency_bucket": F.when(dl == 0, "Current").when(dl <= 30, "1-30 Days").when(dl <= 60, "31-60 Days")
        .when(dl <= 90, "61-90 Days").otherwise("90+ Days"),
    })
    return _stamp(d, as_of)


def campaign_status(as_of):
    d = C.as_of_midnight(as_of)
    return (F.when(d < F.col("start_date"), "Scheduled")
            .when((F.col("start_date") <= d) & (d <= F.col("end_date")), "Active").otherwise("Completed"))


def clean_campaigns(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("marketing_campaigns")))
    d = d.withColumns({
        "duration_days": C.elapsed_days("start_date", "end_date"),
        "click_through_rate": F.coalesce(C.pct("clicks", "impressions"), F.lit(0.0)),
        "conversion_rate": F.coalesce(C.pct("conversions", "clicks"), F.lit(0.0)),
        "roi_category": C.roi_band(),
        "campaign_status": campaign_status(as_of),
    })
    return _stamp(d, as_of)


def clean_branches(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("branch_locations")))
    return _stamp(_upper(d, "city", "state", "country"), as_of)


def clean_segment_history(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("customer_segments_history")))
    d = d.withColumn("digital_engagement_score", F.round("digital_engagement_score", 3))
    return _stamp(d, as_of)


def clean_economic_indicators(raw: DataFrame, as_of) -> DataFrame:
    """Observations as delivered, revisions and missing values included, with the series named alike."""
    d = raw.where(required_present("economic_indicators"))
    day = F.col("indicator_date")
    return _stamp(trim_text(d).withColumns({"series_id": F.lower("series_id"), "year": F.year(day), "quarter": F.quarter(day),
                                            "month": F.month(day)}), as_of)


def clean_account_events(raw: DataFrame, as_of) -> DataFrame:
    return _stamp(trim_text(raw.where(required_present("account_events"))), as_of)


def clean_regulatory_reports(raw: DataFrame, as_of) -> DataFrame:
    return _stamp(_upper(trim_text(raw.where(required_present("regulatory_reports"))), "report_type_code"), as_of)


def clean_risk_assessments(raw: DataFrame, as_of) -> DataFrame:
    d = trim_text(raw.where(required_present("risk_assessments")))
    return _stamp(d.withColumn("risk_score", F.round("risk_score", 3)), as_of)


CLEANERS = {
    "products": clean_products,
    "merchants": clean_merchants,
    "customers": clean_customers,
    "accounts": clean_accounts,
    "bank_transactions": clean_transactions,
    "fraud_alerts": clean_fraud_alerts,
    "loan_payments": clean_loan_payments,
    "customer_interactions": clean_interactions,
    "credit_applications": clean_credit_applications,
    "marketing_campaigns": clean_campaigns,
    "branch_locations": clean_branches,
    "customer_segments_history": clean_segment_history,
    "economic_indicators": clean_economic_indicators,
    "account_events": clean_account_events,
    "regulatory_reports": clean_regulatory_reports,
    "risk_assessments": clean_risk_assessments,
}
