"""The raw (bronze) banking extracts: declared schemas and readers.

Raw files are read with an explicit schema, never inferred, so a type change
in a delivery is caught by ``schema_matches`` instead of silently flowing into
every job.  Timestamps carry no zone and load as ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vaultline.sources.stored import current

RAW_SCHEMAS: dict[str, str] = {
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, product_tier STRING, interest_rate DOUBLE, "
        "min_balance DECIMAL(18,2), monthly_fee DECIMAL(18,2), overdraft_limit DECIMAL(18,2), is_premium BOOLEAN"
    ),
    "merchants": (
        "merchant_id BIGINT, merchant_name STRING, category STRING, city STRING, state STRING, country STRING, "
        "risk_rating STRING, mcc_code INT, latitude DOUBLE, longitude DOUBLE, avg_transaction_amount DECIMAL(18,2), "
        "is_online BOOLEAN, established_date DATE"
    ),
    "customers": (
        "customer_id BIGINT, first_name STRING, last_name STRING, email STRING, phone STRING, ssn STRING, "
        "address STRING, city STRING, state STRING, zip_code STRING, country STRING, employment_status STRING, "
        "employer STRING, job_title STRING, education_level STRING, marital_status STRING, home_ownership STRING, "
        "customer_segment STRING, life_stage STRING, risk_segment STRING, preferred_channel STRING, "
        "loyalty_tier STRING, acquisition_channel STRING, date_of_birth STRING, age INT, credit_score INT, "
        "number_of_dependents INT, annual_income DECIMAL(18,2), customer_lifetime_value DECIMAL(18,2), "
        "churn_risk_score DOUBLE, is_active BOOLEAN, marketing_opt_in BOOLEAN, signup_date DATE, last_login_date DATE"
    ),
    "accounts": (
        "account_id BIGINT, customer_id BIGINT, product_id BIGINT, account_number STRING, account_status STRING, "
        "currency STRING, current_balance DECIMAL(18,2), available_balance DECIMAL(18,2), "
        "credit_limit DECIMAL(18,2), minimum_payment DECIMAL(18,2), interest_rate DOUBLE, autopay_enabled BOOLEAN, "
        "overdraft_protection BOOLEAN, primary_account BOOLEAN, open_date DATE, close_date DATE, "
        "payment_due_date DATE, last_statement_date DATE"
    ),
    "bank_transactions": (
        "transaction_id BIGINT, account_id BIGINT, customer_id BIGINT, merchant_id BIGINT, "
        "transaction_date TIMESTAMP_NTZ, amount DECIMAL(18,2), transaction_type STRING, currency STRING, "
        "channel STRING, merchant_category STRING, description STRING, location_city STRING, "
        "location_state STRING, location_country STRING, device_id STRING, ip_address STRING, "
        "authorization_code STRING, decline_reason STRING, mcc_code INT, card_last_four INT, hour_of_day INT, "
        "day_of_week INT, velocity_24h INT, processing_time_ms INT, fraud_score DOUBLE, latitude DOUBLE, "
        "longitude DOUBLE, distance_from_home_km DOUBLE, merchant_risk_score DOUBLE, amount_deviation_score DOUBLE, "
        "is_fraud BOOLEAN, is_international BOOLEAN, is_recurring BOOLEAN, is_weekend BOOLEAN"
    ),
    "fraud_alerts": (
        "alert_id BIGINT, transaction_id BIGINT, customer_id BIGINT, account_id BIGINT, alert_date TIMESTAMP_NTZ, "
        "resolution_date TIMESTAMP_NTZ, amount_recovered DECIMAL(18,2), alert_type STRING, alert_severity STRING, "
        "investigation_status STRING, assigned_to STRING, notes STRING"
    ),
    "loan_payments": (
        "payment_id BIGINT, account_id BIGINT, customer_id BIGINT, scheduled_date DATE, actual_date DATE, "
        "scheduled_amount DECIMAL(18,2), actual_amount DECIMAL(18,2), late_fee DECIMAL(18,2), "
        "outstanding_balance DECIMAL(18,2), is_late BOOLEAN, days_late INT, payment_method STRING"
    ),
    "customer_interactions": (
        "interaction_id BIGINT, customer_id BIGINT, interaction_date TIMESTAMP_NTZ, interaction_type STRING, "
        "reason STRING, agent_id STRING, notes STRING, duration_minutes INT, satisfaction_rating INT, "
        "sentiment_score DOUBLE, resolved BOOLEAN, escalated BOOLEAN"
    ),
    "credit_applications": (
        "application_id BIGINT, customer_id BIGINT, product_id BIGINT, application_date TIMESTAMP_NTZ, "
        "decision_date TIMESTAMP_NTZ, requested_amount DECIMAL(18,2), annual_income DECIMAL(18,2), "
        "approved_amount DECIMAL(18,2), requested_term_months INT, credit_score_at_application INT, "
        "employment_length_years INT, debt_to_income_ratio DOUBLE, approved_rate DOUBLE, "
        "approval_probability_score DOUBLE, decision STRING, application_channel STRING, risk_grade STRING"
    ),
    "marketing_campaigns": (
        "campaign_id BIGINT, campaign_name STRING, campaign_type STRING, target_segment STRING, "
        "start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, budget DECIMAL(18,2), impressions BIGINT, clicks BIGINT, "
        "conversions BIGINT, cost_per_acquisition DECIMAL(18,2), roi DOUBLE, product_promoted BIGINT"
    ),
    "branch_locations": (
        "branch_id BIGINT, branch_name STRING, branch_code STRING, branch_type STRING, address STRING, city STRING, "
        "state STRING, zip_code STRING, country STRING, phone STRING, operating_hours STRING, manager_name STRING, "
        "region STRING, latitude DOUBLE, longitude DOUBLE, open_date DATE, square_footage INT, num_employees INT, "
        "avg_daily_customers INT, is_active BOOLEAN, has_safe_deposit BOOLEAN, has_notary BOOLEAN, "
        "has_coin_counter BOOLEAN, wheelchair_accessible BOOLEAN"
    ),
    "customer_segments_history": (
        "segment_history_id BIGINT, customer_id BIGINT, effective_date DATE, end_date DATE, "
        "customer_segment STRING, previous_segment STRING, loyalty_tier STRING, previous_tier STRING, "
        "risk_segment STRING, previous_risk STRING, change_type STRING, change_reason STRING, triggered_by STRING, "
        "churn_risk STRING, notes STRING, updated_by STRING, total_accounts INT, avg_monthly_transactions INT, "
        "products_held INT, tenure_days INT, credit_score INT, last_interaction_days INT, "
        "branch_visits_last_90d INT, online_logins_last_90d INT, total_balance DECIMAL(18,2), "
        "customer_lifetime_value DECIMAL(18,2), annual_income DECIMAL(18,2), digital_engagement_score DOUBLE, "
        "is_current BOOLEAN, eligible_for_premium BOOLEAN, cross_sell_opportunity BOOLEAN"
    ),
}

# Extracts of the compliance office.
COMPLIANCE_SCHEMAS: dict[str, str] = {
    "regulatory_reports": (
        "report_id BIGINT, report_type_code STRING, report_type_name STRING, report_frequency STRING, regulator STRING, "
        "report_period_start DATE, report_period_end DATE, filing_date DATE, due_date DATE, actual_filing_date DATE, "
        "filing_status STRING, filing_method STRING, customer_id BIGINT, account_id BIGINT, transaction_id BIGINT, "
        "amount_reported DECIMAL(18,2), risk_level STRING, requires_follow_up BOOLEAN, assigned_to STRING, "
        "findings STRING, is_amended BOOLEAN, original_report_id BIGINT, penalty_amount DECIMAL(18,2)"
    ),
    "risk_assessments": (
        "assessment_id BIGINT, customer_id BIGINT, assessment_date DATE, assessment_type STRING, next_review_date DATE, "
        "risk_rating STRING, risk_score DOUBLE, credit_risk STRING, fraud_risk STRING, aml_risk STRING, "
        "kyc_status STRING, kyc_last_updated DATE, pep_flag BOOLEAN, sanctions_flag BOOLEAN, "
        "adverse_media_flag BOOLEAN, transaction_volume_last_90d DECIMAL(18,2), employment_verified BOOLEAN, "
        "income_verified BOOLEAN, address_verified BOOLEAN, regulatory_concerns STRING, assessor_id STRING"
    ),
}

# Account events and economic series.
EVENT_SCHEMAS: dict[str, str] = {
    "account_events": (
        "event_id BIGINT, account_id BIGINT, customer_id BIGINT, product_id BIGINT, event_date TIMESTAMP_NTZ, "
        "event_type STRING, old_value STRING, new_value STRING, triggered_by STRING, channel STRING, processed_by STRING, "
        "is_reversible BOOLEAN, requires_approval BOOLEAN, approval_status STRING"
    ),
    "economic_indicators": (
        "observation_id BIGINT, series_id STRING, indicator_date DATE, value DOUBLE, frequency STRING"
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)
# All extracts, as the nightly build loads them.
ALL_TABLES: tuple[str, ...] = (*RAW_SCHEMAS, *COMPLIANCE_SCHEMAS, *EVENT_SCHEMAS)

# Primary key of each raw table.
PRIMARY_KEYS: dict[str, str] = {
    "products": "product_id",
    "merchants": "merchant_id",
    "customers": "customer_id",
    "accounts": "account_id",
    "bank_transactions": "transaction_id",
    "fraud_alerts": "alert_id",
    "loan_payments": "payment_id",
    "customer_interactions": "interaction_id",
    "credit_applications": "application_id",
    "marketing_campaigns": "campaign_id",
    "branch_locations": "branch_id",
    "customer_segments_history": "segment_history_id",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL((RAW_SCHEMAS | COMPLIANCE_SCHEMAS | EVENT_SCHEMAS)[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table: a ``<name>.parquet`` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


# How CSV extracts are written and read: a header line, quotes doubled inside quoted fields (so separators,
# quotes and line breaks survive), NULL as an empty field, surrounding spaces kept, ISO dates and timestamps.
CSV_OPTIONS = {"header": "true", "nullValue": "", "emptyValue": '""', "quote": '"', "escape": '"',
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "dateFormat": "yyyy-MM-dd"}


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema: ``<name>.parquet``, or a ``<name>`` folder of CSV files."""
    reader = spark.read.schema(schema_of(name))
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(os.path.join(data_dir, name))
    return reader.format(fmt).load(os.path.join(data_dir, name))


def read_delivery(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw table with its declared columns, and after them any columns that the delivery adds.

    Added CSV columns are text; declared columns that a delivery lacks are NULL.
    """
    declared = schema_of(name)
    if fmt == "csv":
        path = os.path.join(data_dir, name)
        header = spark.read.options(**CSV_OPTIONS).csv(path).columns
        known = {f.name: f for f in declared}
        found = StructType([known.get(c, StructField(c, StringType())) for c in header])
        df = spark.read.schema(found).options(**CSV_OPTIONS).csv(path)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in declared if f.name not in header}
        return df.withColumns(missing).select(*declared.fieldNames(), *[c for c in header if c not in known])
    found = spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name)).schema
    added = [f for f in found if f.name not in declared.fieldNames()]
    return spark.read.schema(StructType([*declared, *added])).parquet(table_path(data_dir, name))


def schema_matches(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> bool:
    """True when the delivered columns (and, for Parquet, their types) equal the declared ones."""
    declared = schema_of(name)
    if fmt == "csv":
        header = spark.read.options(**CSV_OPTIONS).csv(os.path.join(data_dir, name)).columns
        return header == declared.fieldNames()
    found = spark.read.parquet(table_path(data_dir, name)).schema
    return [(f.name, f.dataType) for f in found] == [(f.name, f.dataType) for f in declared]


class RawTables:
    """Lazy, per-session access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, self.fmt)

    @cached_property
    def transaction_fact(self) -> DataFrame | None:
        """The de-duplicated transaction fact registered for this folder in the session, if any."""
        from vaultline.session import registered_transaction_fact

        path = registered_transaction_fact(self.spark, self.data_dir)
        return self.spark.read.parquet(current(self.spark, path)) if path else None

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def bank_transactions(self) -> DataFrame:
        return self.table("bank_transactions")

    @cached_property
    def fraud_alerts(self) -> DataFrame:
        return self.table("fraud_alerts")

    @cached_property
    def loan_payments(self) -> DataFrame:
        return self.table("loan_payments")

    @cached_property
    def customer_interactions(self) -> DataFrame:
        return self.table("customer_interactions")

    @cached_property
    def credit_applications(self) -> DataFrame:
        return self.table("credit_applications")

    @cached_property
    def marketing_campaigns(self) -> DataFrame:
        return self.table("marketing_campaigns")

    @cached_property
    def branch_locations(self) -> DataFrame:
        return self.table("branch_locations")

    @cached_property
    def customer_segments_history(self) -> DataFrame:
        return self.table("customer_segments_history")
