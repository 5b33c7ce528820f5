"""Compliance fact rules on hand-built rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

from vaultline.operators.compliance import fact_regulatory_reports, fact_risk_assessments
from vaultline.plans import supervision
from vaultline.sources.raw import RawTables


def test_report_lateness_and_label_spellings(spark):
    d = dt.date
    rows = [(1, d(2025, 1, 1), d(2025, 1, 31), d(2025, 2, 5), "Late Filed", 100.0, "Critical"),
            (2, d(2025, 1, 1), d(2025, 1, 31), d(2025, 1, 20), "Filed", 0.0, "Low"),
            (3, d(2025, 1, 1), d(2025, 1, 31), None, "Pending", None, None)]
    df = spark.createDataFrame(rows, "report_id bigint, filing_date date, due_date date, actual_filing_date date, "
                                     "filing_status string, penalty_amount double, risk_level string")
    df = df.selectExpr("*", "false AS requires_follow_up", "false AS is_amended")
    got = {r["report_id"]: r for r in fact_regulatory_reports(df, None).collect()}
    assert got[1]["days_from_due_date"] == 5 and got[1]["filed_late_flag"] == 1 and got[1]["late_flag"] == 1
    assert got[1]["risk_score_level"] == 3 and got[1]["penalty_assessed_flag"] == 1
    assert got[2]["filed_late_flag"] == 0 and got[2]["filed_flag"] == 1 and got[2]["processing_days"] == 19
    assert got[3]["days_from_due_date"] is None and got[3]["pending_flag"] == 1 and got[3]["risk_score_level"] == 0


def test_high_risk_marker(spark):
    rows = [(1, 10, "Low", "Low", "Low", "Low", False, False, "Verified"),
            (2, 11, "Low", "Critical", "Low", "Low", False, False, "Compliant"),
            (3, 12, "Low", "Low", "Low", "Low", True, False, "Pending")]
    df = spark.createDataFrame(rows, "assessment_id bigint, customer_id bigint, credit_risk string, fraud_risk string, "
                                     "aml_risk string, risk_rating string, pep_flag boolean, sanctions_flag boolean, "
                                     "kyc_status string")
    df = df.selectExpr("*", "DATE'2025-01-01' AS kyc_last_updated", "DATE'2025-12-31' AS next_review_date", "true AS adverse_media_flag",
                       "true AS employment_verified", "false AS income_verified", "CAST(NULL AS boolean) AS address_verified")
    got = {r["assessment_id"]: r for r in fact_risk_assessments(df, None).collect()}
    assert [got[i]["high_risk_customer_flag"] for i in (1, 2, 3)] == [0, 1, 1]
    assert [got[i]["kyc_compliant_flag"] for i in (1, 2, 3)] == [1, 1, 0]
    assert [got[1][c] for c in ("adverse_media", "employment_verified_flag", "income_verified_flag", "address_verified_flag")] == [1, 1, 0, 0]
    assert got[1]["kyc_age_days"] == 180 and got[1]["days_until_review"] == 184


def test_every_delivered_row_reaches_the_facts(spark, sf001):
    src = RawTables(spark, sf001)
    rows = {r["fact_name"]: r["row_count"] for r in supervision.build_compliance_facts(spark, sf001).collect()}
    assert rows == {"fact_regulatory_reports": src.table("regulatory_reports").count(),
                    "fact_risk_assessments": src.table("risk_assessments").where("customer_id IS NOT NULL").count()}


def test_every_delivered_event_gets_a_category(spark, sf001):
    given = RawTables(spark, sf001).table("account_events").where("account_id IS NOT NULL AND customer_id IS NOT NULL")
    got = supervision.categorize_account_events(spark, sf001)
    assert sorted(r[0] for r in got.select("event_id").collect()) == sorted(r[0] for r in given.select("event_id").collect())
    assert got.select("event_type").distinct().count() == 31
    assert got.where("event_category IS NULL").count() == 0
