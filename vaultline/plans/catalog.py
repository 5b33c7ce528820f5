"""The analytics tables a nightly build materialises, by table name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vaultline.operators import economics, history, reports
from vaultline.plans import (
    catalogue,
    causal,
    descriptive,
    diagnostic,
    exploratory,
    inferential,
    monitoring,
    operations,
    portfolio,
    predictive,
    prescriptive,
    spending,
    supervision,
)

ANALYTICS_MODULES = (descriptive, diagnostic, exploratory, inferential, predictive, prescriptive, causal, monitoring,
                     operations, spending, supervision, catalogue, portfolio)

# Report-shaping jobs that are materialised beside the analytics.
REPORT_JOBS = {
    "economic_spending_correlation": economics.economic_spending_correlation,
    "segment_history_intervals": history.segment_history_intervals,
    "segment_change_reasons": history.segment_change_reasons,
    "loan_measure_correlations": reports.loan_measure_correlations,
    "product_affinity_matrix": reports.product_affinity_matrix,
    "closed_account_flows": reports.closed_account_flows,
    "merchant_spend_hierarchy": reports.merchant_spend_hierarchy,
    "top_category_monthly_series": reports.top_category_monthly_series,
    "churn_login_trend": reports.churn_login_trend,
    "forecast_error_summary": reports.forecast_error_summary,
    "loan_risk_quadrants": reports.loan_risk_quadrants,
    "category_daily_pivot": reports.category_daily_pivot,
    "agent_performance": reports.agent_performance,
    "rfm_segments": reports.rfm_segments,
}


# Jobs that read an extract which not every bank delivers; the nightly build leaves them out without it.
OPTIONAL_EXTRACTS = {
    "regulatory_filing_performance": "regulatory_reports",
    "kyc_review_worklist": "risk_assessments",
    "categorize_account_events": "account_events",
    "economic_spending_correlation": "economic_indicators",
}


def run_job(job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Call a job; those that do not depend on the moment take no ``as_of``."""
    options = {"as_of": as_of} if "as_of" in inspect.signature(job).parameters else {}
    return job(spark, data_dir, **options)


def analytics_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every analytics job of the plan modules (public functions taking ``spark, data_dir``); those named build_ write tables of their own."""
    jobs = {}
    for mod in ANALYTICS_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith(("_", "build_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    jobs.update(REPORT_JOBS)
    return jobs
