"""Reports for the compliance office: filings with regulators, customers due for a review, account events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.operators import compliance, events
from vaultline.operators.silver import CLEANERS
from vaultline.session import dataset_root
from vaultline.sources.raw import RawTables


def regulatory_filing_performance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Filings, lateness, processing time, open overdue reports and penalties per report type and regulator.

    A report counts as late by its dates, whatever its status says.  An
    amended report and its original each count.
    """
    actual, due = F.col("actual_filing_date"), F.col("due_date")
    filed = actual.isNotNull()
    g = RawTables(spark, data_dir).table("regulatory_reports").groupBy(
        F.upper(F.trim("report_type_code")).alias("report_type_code"), F.trim("regulator").alias("regulator")).agg(
        F.count("*").alias("report_count"), C.count_when(filed).alias("filed_count"),
        C.count_when(actual > due).alias("late_count"), F.avg(F.datediff(actual, due)).alias("avg_days_from_due"),
        F.avg(F.datediff(actual, "filing_date")).alias("avg_processing_days"),
        C.count_when(~filed & (due < C.as_of_date(as_of))).alias("overdue_count"),
        C.count_when(F.col("penalty_amount") > 0).alias("penalty_count"),
        F.coalesce(F.sum("penalty_amount"), F.lit(0)).cast("decimal(38,2)").alias("total_penalty"))
    return g.select("report_type_code", "regulator", "report_count", "filed_count", "late_count",
                    C.pct("late_count", "filed_count").alias("late_pct"), "avg_days_from_due", "avg_processing_days",
                    "overdue_count", "penalty_count", "total_penalty")


def kyc_review_worklist(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers whose latest risk assessment is due for review or lacks a verified identity status."""
    today = C.as_of_date(as_of)
    a = RawTables(spark, data_dir).table("risk_assessments").where(
        F.col("customer_id").isNotNull() & (F.col("assessment_date") <= today))
    ratings = ["risk_rating", "credit_risk", "fraud_risk", "aml_risk"]
    kept = ["assessment_id", "next_review_date", "kyc_status", "kyc_last_updated", *ratings, "pep_flag", "sanctions_flag"]
    latest = a.groupBy("customer_id").agg(
        F.max_by(F.struct(*kept), F.struct("assessment_date", "assessment_id")).alias("a")).select("customer_id", "a.*")
    verified = F.coalesce(F.lower(F.trim("kyc_status")).isin("verified", "compliant"), F.lit(False))
    overdue = F.coalesce(F.col("next_review_date") < today, F.lit(False))
    marks = [F.trim(c).isin("High", "Critical") for c in ratings] + [F.col("pep_flag"), F.col("sanctions_flag")]
    return latest.where(overdue | ~verified).select(
        "customer_id", "assessment_id", F.datediff(today, "next_review_date").alias("days_overdue"),
        F.trim("kyc_status").alias("kyc_status"), F.datediff(today, "kyc_last_updated").alias("kyc_age_days"),
        F.greatest(*[F.coalesce(m, F.lit(False)) for m in marks]).alias("high_risk"))


def categorize_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered account events that name an account and a customer, each with its category."""
    return events.categorize_account_events(RawTables(spark, data_dir).table("account_events"))


def build_compliance_facts(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Write the facts of all delivered regulatory reports and risk assessments; one row per fact."""
    src = RawTables(spark, data_dir)
    reports, assessments = (CLEANERS[name](src.table(name), as_of).drop("updated_at") for name in ("regulatory_reports", "risk_assessments"))
    return compliance.build_compliance_facts(spark, reports, assessments, dataset_root(spark, data_dir, warehouse_dir), as_of)
