"""Compliance facts: regulatory report filings and customer risk assessments.

Both facts are narrow projections (no shuffle) with timeliness measures,
0/1 flags and ordinal risk scores.  Labels are read in both spellings found
in practice ('Late' / 'Late Filed', 'Compliant' / 'Verified'), and a
'Critical' rating counts as the highest risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.sources.stored import read_table, write_table


def risk_level_score(col: Column) -> Column:
    """High (or Critical) 3, Medium 2, Low 1, anything else 0."""
    return F.when(col.isin("High", "Critical"), 3).when(col == "Medium", 2).when(col == "Low", 1).otherwise(0)


def _bit(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def fact_regulatory_reports(reports: DataFrame, as_of) -> DataFrame:
    """Filing timeliness, status, penalty and lateness flags and a risk score per report."""
    due, filed, actual = F.to_date("due_date"), F.to_date("filing_date"), F.to_date("actual_filing_date")
    st = F.col("filing_status")
    r = reports.where(F.col("report_id").isNotNull())
    return r.select(
        C.surrogate_key("report_id").alias("report_key"), "*",
        F.datediff(actual, due).alias("days_from_due_date"), F.datediff(actual, filed).alias("processing_days"),
        _bit(st == "Filed").alias("filed_flag"), _bit(st == "Pending").alias("pending_flag"),
        _bit(st.isin("Late", "Late Filed")).alias("late_flag"),
        _bit(F.coalesce(F.col("requires_follow_up"), F.lit(False))).alias("requires_follow_up_flag"),
        _bit(F.coalesce(F.col("is_amended"), F.lit(False))).alias("amended_flag"),
        _bit(F.col("penalty_amount") > 0).alias("penalty_assessed_flag"),
        _bit(actual > due).alias("filed_late_flag"),
        risk_level_score(F.col("risk_level")).alias("risk_score_level"),
        C.as_of_ts(as_of).alias("updated_at"))


def _high(col: str) -> Column:
    return F.col(col).isin("High", "Critical")


def fact_risk_assessments(assessments: DataFrame, as_of) -> DataFrame:
    """Credit, fraud and AML scores, review and KYC ages, verification flags and a high-risk marker."""
    today = C.as_of_date(as_of)
    a = assessments.where(F.col("assessment_id").isNotNull() & F.col("customer_id").isNotNull())
    return a.select(
        C.surrogate_key("assessment_id").alias("assessment_key"), C.surrogate_key("customer_id").alias("customer_key"),
        "*",
        risk_level_score(F.col("credit_risk")).alias("credit_risk_score"),
        risk_level_score(F.col("fraud_risk")).alias("fraud_risk_score"),
        risk_level_score(F.col("aml_risk")).alias("aml_risk_score"),
        F.datediff(F.col("next_review_date"), today).alias("days_until_review"),
        F.datediff(today, F.col("kyc_last_updated")).alias("kyc_age_days"),
        _bit(F.col("pep_flag")).alias("pep"), _bit(F.col("sanctions_flag")).alias("sanctions"),
        _bit(F.col("adverse_media_flag")).alias("adverse_media"),
        *[_bit(F.col(f"{c}_verified")).alias(f"{c}_verified_flag") for c in ("employment", "income", "address")],
        _bit(F.col("kyc_status").isin("Compliant", "Verified")).alias("kyc_compliant_flag"),
        _bit(_high("risk_rating") | _high("credit_risk") | _high("fraud_risk") | _high("aml_risk")
             | F.coalesce(F.col("pep_flag"), F.lit(False)) | F.coalesce(F.col("sanctions_flag"), F.lit(False)))
        .alias("high_risk_customer_flag"),
        C.as_of_ts(as_of).alias("updated_at"))


def build_compliance_facts(spark: SparkSession, reports: DataFrame, assessments: DataFrame, root: str,
                           as_of=None) -> DataFrame:
    """Write both compliance facts under ``root``; one row per fact: rows and flagged rows."""
    import os

    out = []
    for name, df, flag in (("fact_regulatory_reports", fact_regulatory_reports(reports, as_of), "filed_late_flag"),
                           ("fact_risk_assessments", fact_risk_assessments(assessments, as_of),
                            "high_risk_customer_flag")):
        path = os.path.join(root, "gold", name)
        write_table(df, path)
        stored = read_table(spark, path)
        out.append(stored.agg(F.count("*").alias("row_count"), F.sum(flag).cast("bigint").alias("flagged_rows"))
                   .select(F.lit(name).alias("fact_name"), "row_count", "flagged_rows"))
    return out[0].unionByName(out[1])
