"""Cleaning rules, dimensions, facts and small report helpers on rows that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vaultline.functions import columns as C
from vaultline.operators import dimensions, facts, reports
from vaultline.operators.silver import CLEANERS
from vaultline.sources.raw import schema_of

D, T = dt.date, dt.datetime
AS_OF = T(2025, 6, 30, 23, 59, 59)


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def _raw(spark, table, *rows):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(decimal.Decimal(r[f.name]) if f.name in r and isinstance(f.dataType, DecimalType) else r.get(f.name)
                                        for f in schema) for r in rows], schema)


def _silver(spark, table, *rows):
    return CLEANERS[table](_raw(spark, table, *rows), None)


def _holds(row, **wanted):
    got = {k: float(row[k]) if isinstance(row[k], decimal.Decimal) else row[k] for k in wanted}
    assert got == wanted


CUSTOMER = {"customer_id": 1, "first_name": " ann", "last_name": "Lee ", "email": " Ann@Example.COM", "phone": "(555) 010-2345", "ssn": "900-00-0000",
            "city": " oslo ", "country": "usa", "age": 34, "credit_score": 901, "annual_income": "75000", "churn_risk_score": 0.6, "signup_date": D(2024, 7, 1)}


def test_customers(spark):
    silver = _silver(spark, "customers", CUSTOMER, {"customer_id": 2}, {"email": "x"})
    (row,) = silver.collect()
    _holds(row, first_name="ANN", last_name="LEE", email="ann@example.com", phone="5550102345", city="OSLO", country="USA", credit_score=850,
           credit_score_band="Excellent", income_bracket="High", churn_risk_category="High Risk", is_high_churn_risk=True, tenure_months=11,
           age_group="25-34", updated_at=AS_OF)
    dim = dimensions.dim_customer(silver, None)
    assert "ssn" not in dim.columns
    _holds(dim.first(), customer_key=_md5("1"), full_name="ANN LEE", age_group="25-34", is_current=True, valid_to=None, valid_from=AS_OF)


def test_accounts(spark):
    card = {"account_id": 7, "customer_id": 1, "currency": "usd ", "account_status": "Active", "current_balance": "-950", "credit_limit": "1000",
            "minimum_payment": "5", "payment_due_date": D(2025, 6, 29), "open_date": D(2025, 1, 31)}
    shut = {"account_id": 8, "account_status": "Dormant", "current_balance": "0", "open_date": D(2024, 1, 1), "close_date": D(2024, 3, 1), "credit_limit": "0"}
    silver = _silver(spark, "accounts", card, shut, {"customer_id": 1})
    a, b = silver.orderBy("account_id").collect()
    _holds(a, currency="USD", account_age_months=4, is_active=True, is_dormant=False, is_closed=False, credit_utilization_pct=95.0,
           balance_category="Negative", is_past_due=True, is_near_limit=True)
    _holds(b, account_age_months=2, is_active=False, is_dormant=True, is_closed=True, credit_utilization_pct=None, balance_category="Zero",
           is_past_due=False, is_near_limit=False)
    _holds(dimensions.dim_account(silver, None).where("account_id = 7").first(), account_key=_md5("7"), is_current=True)


def test_transactions(spark):
    spent = {"transaction_id": 1, "account_id": 7, "customer_id": 1, "transaction_date": T(2025, 6, 28, 22, 5), "amount": "-10000.01", "fraud_score": 0.4,
             "channel": " ATM ", "decline_reason": "Invalid Card", "is_fraud": True}
    got = {"transaction_id": 2, "account_id": 7, "transaction_date": T(2025, 6, 27, 7), "amount": "10000", "fraud_score": 0.7, "is_fraud": False}
    silver = _silver(spark, "bank_transactions", spent, spent, got, {"transaction_id": 3})
    assert silver.count() == 3
    a, b = silver.distinct().orderBy("transaction_id").collect()
    _holds(a, channel="ATM", txn_date=D(2025, 6, 28), txn_day_of_week=6, txn_hour=22, is_weekend_txn=True, is_late_night=True, amount_abs=10000.01,
           transaction_direction="Debit", fraud_risk_category="Medium Risk", is_high_value=True, transaction_status="Declined")
    _holds(b, txn_day_of_week=5, is_weekend_txn=False, is_late_night=False, transaction_direction="Credit", fraud_risk_category="High Risk",
           is_high_value=False, transaction_status="Approved")
    fact = facts.fact_transactions(silver, None).orderBy("transaction_id").collect()
    assert len(fact) == 2
    _holds(fact[0], transaction_key=_md5("1"), account_key=_md5("7"), merchant_key=_md5(""), date_key=_md5("2025-06-28"), year_month="2025-06",
           is_declined=True, is_high_risk=False, fraud_amount=10000.01)
    _holds(fact[1], is_declined=False, is_high_risk=True, fraud_amount=0.0)


def test_products_and_merchants(spark):
    card = {"product_id": 3, "product_name": " Gold Card ", "category": "Credit ", "product_tier": "Premium", "interest_rate": 0.19, "monthly_fee": "9.99", "is_premium": True}
    save = {"product_id": 1, "product_name": "Saver", "category": "DEPOSIT", "product_tier": "Basic", "interest_rate": 0.0, "monthly_fee": "0"}
    silver = _silver(spark, "products", card, save, {"product_id": 2})
    a, b = silver.orderBy("product_id").collect()
    _holds(a, category="DEPOSIT", fee_category="No Fee", rate_category="No Interest", product_line="Banking", complexity_score=10,
           target_segment="Mass Market", risk_level="Low Risk", revenue_model="Deposits for Lending")
    _holds(b, product_name="Gold Card", category="CREDIT", interest_rate_pct=19.0, fee_category="Low Fee", rate_category="High Rate",
           product_line="Lending", complexity_score=60, target_segment="Affluent,Premium", risk_level="High Risk", revenue_model="Fee-Based Revenue")
    assert dimensions.dim_product(silver, None).where("product_id = 3").first()["product_key"] == _md5("3")
    shop = {"merchant_id": 5, "merchant_name": "corner shop", "category": "Grocery", "state": "tx", "risk_rating": "Medium", "is_online": False,
            "established_date": D(2020, 7, 1)}
    silver = _silver(spark, "merchants", shop, {"merchant_id": 6})
    _holds(silver.first(), merchant_name="CORNER SHOP", category="GROCERY", category_group="Essential Services", region="South Central", risk_score=2,
           merchant_type="Physical", years_in_business=4)
    assert [r["merchant_key"] for r in dimensions.dim_merchant(silver, None).collect()] == [_md5("5")]


def test_service_contacts_and_applications(spark):
    call = {"interaction_id": 1, "customer_id": 1, "agent_id": "A1", "interaction_date": T(2025, 6, 1), "duration_minutes": 15, "sentiment_score": -0.2,
            "resolved": False, "escalated": False}
    silver = _silver(spark, "customer_interactions", call, call | {"interaction_id": 2, "sentiment_score": -0.21, "escalated": True, "duration_minutes": 4}, {})
    a, b = facts.fact_customer_interactions(silver, None).orderBy("interaction_id").collect()
    _holds(a, agent_key=_md5("A1"), duration_category="Extended", severity="Medium", is_resolved=False, is_escalated=False, is_positive=False, is_negative=False)
    _holds(b, duration_category="Quick", severity="High", is_escalated=True, is_negative=True)
    _holds(silver.orderBy("interaction_id").first(), sentiment_category="Neutral", interaction_year=2025, interaction_month=6)
    asked = {"application_id": 1, "customer_id": 1, "product_id": 3, "application_date": T(2025, 6, 1, 12), "decision_date": T(2025, 6, 3, 11), "decision": "Approved",
             "requested_amount": "1000", "approved_amount": "900", "debt_to_income_ratio": 0.36}
    silver = _silver(spark, "credit_applications", asked, {"application_id": 2, "decision": "Declined"})
    a, b = facts.fact_credit_applications(silver, None).orderBy("application_id").collect()
    _holds(a, product_key=_md5("3"), days_to_decision=1, dti_category="Fair", is_approved=True, is_denied=False)
    _holds(b, days_to_decision=None, is_approved=False, is_denied=True)
    assert silver.orderBy("application_id").first()["amount_difference"] == -100


def test_alerts_and_loan_payments(spark):
    alert = {"alert_id": 1, "transaction_id": 9, "alert_date": T(2025, 6, 1), "resolution_date": T(2025, 6, 4), "investigation_status": "Resolved - Fraud", "amount_recovered": "-5"}
    silver = _silver(spark, "fraud_alerts", alert, {"alert_id": 2, "investigation_status": "Open"})
    assert silver.orderBy("alert_id").first()["recovered_amount"] == 0
    a, b = facts.fact_fraud_alerts(silver, None).orderBy("alert_id").collect()
    _holds(a, transaction_key=_md5("9"), days_to_resolution=3, is_resolved=True, is_confirmed_fraud=True, is_false_positive=False)
    _holds(b, days_to_resolution=None, is_resolved=False)
    due = {"account_id": 7, "scheduled_date": D(2025, 6, 29), "scheduled_amount": "100"}
    silver = _silver(spark, "loan_payments", {"payment_id": 1} | due, {"payment_id": 2, "actual_date": D(2025, 6, 30), "actual_amount": "50", "is_late": True, "days_late": 31} | due,
                     {"payment_id": 3, "scheduled_amount": "100", "scheduled_date": D(2025, 6, 30), "actual_amount": "0"})
    assert [(r["payment_status"], r["payment_completeness"], r["delinquency_bucket"]) for r in silver.orderBy("payment_id").collect()] == [
        ("Missed", "None", "Current"), ("Late", "Partial", "31-60 Days"), ("Scheduled", "None", "Current")]
    got = [(r["is_late"], r["is_missed"], r["is_paid_in_full"]) for r in facts.fact_loan_payments(silver, None).orderBy("payment_id").collect()]
    assert got == [(False, True, False), (True, False, False), (False, False, False)]


def test_campaigns_branches_and_segments(spark):
    ad = {"campaign_id": 4, "campaign_type": "TV", "start_date": T(2025, 5, 1), "end_date": T(2025, 5, 31), "budget": "2000", "cost_per_acquisition": "10",
          "impressions": 1000, "clicks": 20, "conversions": 1, "roi": 2.0}
    silver = _silver(spark, "marketing_campaigns", ad, {"campaign_id": 5, "start_date": T(2025, 7, 1), "end_date": T(2025, 7, 2), "impressions": 0, "clicks": 0, "conversions": 0})
    a, b = silver.orderBy("campaign_id").collect()
    _holds(a, duration_days=30, click_through_rate=2.0, conversion_rate=5.0, roi_category="Excellent", campaign_status="Completed")
    _holds(b, click_through_rate=0.0, campaign_status="Scheduled")
    _holds(dimensions.dim_campaign(silver, None).orderBy("campaign_id").first(), campaign_key=_md5("4"), duration_category="Long", channel_group="Traditional Media")
    _holds(facts.fact_marketing_campaigns(silver, None).orderBy("campaign_id").first(), conversions_per_1k_budget=0.5, cost_per_1k_impressions=2000.0,
           estimated_revenue=20.0, is_profitable=True, is_high_roi=True, is_high_ctr=True, is_high_conversion=True)
    branch = dimensions.dim_location(_silver(spark, "branch_locations", {"branch_id": 1, "city": " rome"}), None).first()
    _holds(branch, location_key=_md5("BRANCH|1"), location_type="Branch", city="ROME")
    moved = {"segment_history_id": 1, "customer_id": 1, "effective_date": D(2025, 6, 1), "loyalty_tier": "Silver", "previous_tier": "Gold", "customer_segment": "Affluent",
             "previous_segment": "Affluent", "churn_risk": "Medium", "is_current": True, "digital_engagement_score": 0.12349}
    silver = _silver(spark, "customer_segments_history", moved, {"segment_history_id": 2})
    assert silver.first()["digital_engagement_score"] == 0.123
    _holds(facts.fact_customer_segment_history(silver, None).first(), tier_movement="Downgrade", tier_changed=True, segment_changed=False, risk_changed=False,
           is_churn_risk=True, days_in_segment=29)


def test_supporting_extracts(spark):
    _holds(_silver(spark, "economic_indicators", {"series_id": " VIX_index", "indicator_date": D(2025, 4, 1)}, {"series_id": "x"}).first(),
           series_id="vix_index", year=2025, quarter=2, month=4)
    _holds(_silver(spark, "account_events", {"event_id": 1, "account_id": 1, "customer_id": 1, "event_type": " Fee "}, {"event_id": 2}).first(), event_type="Fee")
    _holds(_silver(spark, "regulatory_reports", {"report_id": 1, "report_type_code": " sar"}, {}).first(), report_type_code="SAR")
    _holds(_silver(spark, "risk_assessments", {"assessment_id": 1, "customer_id": 1, "risk_score": 0.12351}, {"assessment_id": 2}).first(), risk_score=0.124)


def test_calendar(spark):
    days = dimensions.dim_date(spark)
    assert days.count() == 7669
    _holds(days.where("date_day = DATE '2024-02-29'").first(), date_key=_md5("2024-02-29"), day_of_week=4, day_name="Thursday", day_of_year=60, quarter=1,
           year_quarter="2024-1", is_weekend=False, last_day_of_month=D(2024, 2, 29), first_day_of_quarter=D(2024, 1, 1))


def test_report_helpers(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("a", 3, 6.0), ("b", 1, 4.0)], "g string, t int, x double")
    got = df.select("g", "t", C.moving_average("x", ["g"], ["t"], 2).alias("m"), C.percentile_rank("x", ["g"]).alias("p")).orderBy("g", "t").collect()
    assert [(r["m"], r["p"]) for r in got] == [(1.0, 0.0), (1.5, 0.5), (4.0, 1.0), (4.0, 0.0)]
    one = spark.range(1).select(C.yoy_growth(F.lit(110), F.lit(96)).alias("up"), C.yoy_growth(F.lit(1), F.lit(0)).alias("none"),
                                C.lifetime_value(F.lit(10), F.lit(2), F.lit(3)).alias("value")).first()
    assert (one["up"], one["none"], one["value"]) == (14.58, None, 720)
    assert sorted(map(tuple, reports.pivot_matrix(df, "g", "t", "x", [1, 3], "sum").collect())) == [("a", 1.0, 6.0), ("b", 4.0, None)]
    assert sorted(map(tuple, reports.metric_matrix(df.where("g = 'b'"), ["g"], ["t", "x"]).collect())) == [("b", "t", 1.0), ("b", "x", 4.0)]
    a = reports.distribution_summary(df, ["g"], "x").where("g = 'a'").first()
    assert tuple(a)[1:3] == (3, 3.0) and tuple(a)[4:] == (1.0, 1.5, 2.0, 4.0, 6.0) and a["std"] == pytest.approx(7**0.5)
    assert sorted(map(tuple, reports.group_profile(df, ["g"], ["x"], ["t"]).collect())) == [("a", 3, 3.0, 6), ("b", 1, 4.0, 1)]
