"""Economic indicators, event facts, rule checks and catalogue classes on rows that are made up for the tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io

import pytest
from pyspark.sql import functions as F

from vaultline.operators import  quality, silver

D = dt.date


@pytest.mark.parametrize("few", [0, quality.FEW_KEYS])
def test_orphans_of_a_large_parent(spark, monkeypatch, few):
    monkeypatch.setattr(quality, "FEW_KEYS", few)
    child = spark.createDataFrame([(1,), (1,), (2,), (5,), (5,), (None,)], "parent_id long")
    parent = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id long")
    got = quality.orphans_of_large_parent(child, "parent_id", parent, "id")
    assert sorted(map(tuple, got.collect())) == [(2, 1), (5, 2)]


def test_few_keys_spare_the_parent_a_shuffle(spark, sf001):
    from vaultline.sources.raw import RawTables

    src = RawTables(spark, sf001)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        quality.orphans_of_large_parent(src.table("regulatory_reports"), "transaction_id", src.bank_transactions, "transaction_id").explain()
    # Going down from an exchange to the scan of the transactions, the keys have filtered the rows already.
    above = plan.getvalue().split("bank_transactions.parquet")[0].rsplit("Exchange hashpartitioning", 1)[1]
    assert "BroadcastHashJoin" in above and "LeftSemi" in above


def test_recency_looks_at_rows_up_to_the_moment_only(spark):
    at = dt.datetime
    rows = lambda *t: spark.createDataFrame([(x,) for x in t], "at timestamp_ntz")
    late = lambda df: quality.check_recency(df, "at", 24, "2025-06-30 12:00:00").count()
    assert late(rows(at(2025, 6, 29, 12), None)) == 0
    assert late(rows(at(2025, 6, 29, 11, 59, 59), at(2025, 7, 1))) == 1
    assert late(rows(None)) == 1


def test_expression_check_passes_unknown_values(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 1.5), (3, None), (4, -0.1)], "id long, score double")
    bad = quality.check_expression(df, F.col("score").between(0, 1), F.col("id") < 4)
    assert [r["id"] for r in bad.collect()] == [2]


def test_merchant_classes_at_their_edges(spark):
    rows = [(1, "EDUCATION", "49.99", D(2023, 7, 1), 1000), (2, "INSURANCE", "50.00", D(2023, 6, 30), 1499), (3, "GROCERY", "499.99", D(2015, 6, 30), 3000),
            (4, None, None, None, None), (5, "RETAIL", "500.00", D(2020, 7, 1), 8999)]
    df = spark.createDataFrame([(i, c, v and decimal.Decimal(v), d, m) for i, c, v, d, m in rows],
                               "merchant_id long, category string, avg_transaction_amount decimal(18,2), established_date date, mcc_code int")
    got = silver.with_merchant_attributes(df, None).orderBy("merchant_id").collect()
    assert [tuple(r)[5:] for r in got] == [
        ("Professional Services", "Low Value", "New", "Agricultural Services"), ("Utilities & Services", "Medium Value", "Growing", "Agricultural Services"),
        ("Essential Services", "High Value", "Mature", "Other"), ("Other", "Very High Value", "Mature", "Other"),
        ("Retail", "Very High Value", "Growing", "Professional Services")]
