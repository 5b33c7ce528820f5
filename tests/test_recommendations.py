"""Recommendations cover every eligible customer and account, and follow from the bank's own figures."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from vaultline.plans import exploratory


@pytest.fixture(scope="module")
def small(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return d, lambda name: spark.read.parquet(f"{d}/{name}.parquet").toPandas()


def _active(read):
    c = read("customers")
    return c[c.customer_id.notna() & c.email.notna() & c.is_active]


def test_past_evaluation_sees_no_later_transactions(spark, small):
    d, read = small
    t = read("bank_transactions").drop_duplicates("transaction_id")
    t = t[t.account_id.notna() & (t.transaction_date <= pd.Timestamp("2024-01-01 23:59:59"))]
    got = exploratory.transaction_time_patterns(spark, d, as_of="2024-01-01 23:59:59").toPandas()
    assert got.txn_count.sum() == len(t)
