"""Column rules and distributed statistics on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats


def test_score_clamp_and_band_edges(spark):
    rows = [(None,), (250,), (300,), (579,), (580,), (669,), (670,), (739,), (740,), (799,), (800,), (900,)]
    df = spark.createDataFrame(rows, "credit_score int")
    got = [tuple(r) for r in df.select(C.clamp_score("credit_score").alias("s"),
                                       C.credit_score_band(C.clamp_score("credit_score")).alias("b")).collect()]
    assert got == [(None, "Poor"), (300, "Poor"), (300, "Poor"), (579, "Poor"), (580, "Fair"), (669, "Fair"),
                   (670, "Good"), (739, "Good"), (740, "Very Good"), (799, "Very Good"), (800, "Excellent"),
                   (850, "Excellent")]


def test_age_groups_put_minors_and_null_last(spark):
    df = spark.createDataFrame([(17,), (18,), (24,), (25,), (64,), (65,), (None,)], "age int")
    got = [r[0] for r in df.select(C.age_group("age")).collect()]
    assert got == ["65+", "18-24", "18-24", "25-34", "55-64", "65+", "65+"]


def test_whole_months_and_elapsed_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 29)), (dt.date(2024, 1, 15), dt.date(2025, 6, 30))],
                               "a date, b date")
    assert [r[0] for r in df.select(C.whole_months("a", "b")).collect()] == [0, 17]
    t = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 0), dt.datetime(2025, 1, 2, 1, 0))],
                              "a timestamp_ntz, b timestamp_ntz")
    assert t.select(C.elapsed_days("a", "b")).first()[0] == 0


def test_weekday_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 29, 12),), (dt.datetime(2025, 6, 30, 12),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(C.weekday_sunday0("t")).collect()] == [0, 1]


def test_safe_divide_and_round_half_up(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (1.005, 1.0), (-2.5, 1.0)], "a double, b double")
    got = df.select(C.safe_divide("a", "b").alias("q"), C.round_half_up("a", 2).alias("r2"),
                    C.round_half_up("a", 0).alias("r0")).collect()
    assert got[0]["q"] is None and got[1]["q"] is None
    assert got[2]["r2"] == 1.01
    assert got[3]["r0"] == -3.0


def test_surrogate_key_is_md5_of_text(spark):
    import hashlib

    df = spark.createDataFrame([(42,), (None,)], "id bigint")
    got = [r[0] for r in df.select(C.surrogate_key("id")).collect()]
    assert got == [hashlib.md5(b"42").hexdigest(), hashlib.md5(b"").hexdigest()]


def test_salted_pii_hash_ignores_case_and_padding(spark):
    import hashlib

    # Made-up contact data for the test.
    df = spark.createDataFrame([(" Jo@Example.TEST ", "555-010-9999", "900-12-3456"), (None, None, None)],
                               "email string, phone string, ssn string")
    r = df.select(C.anonymize_pii("email", "email", "s"), C.anonymize_pii("phone", "phone", "s"),
                  C.anonymize_pii("ssn", "ssn", "s")).collect()
    assert r[0][0] == hashlib.md5(b"sjo@example.test").hexdigest()
    assert r[0][1] == hashlib.md5(b"s5550109999").hexdigest()
    assert r[0][2] == hashlib.md5(b"s900123456").hexdigest()
    assert list(r[1]) == [None, None, None]


def _percentile_cont(values, p):
    return float(np.percentile(np.array(values, dtype=float), p * 100, method="linear"))


def test_exact_quantiles_match_numpy_with_null_groups_and_values(spark):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None]:
        n = rng.randint(1, 40)
        rows += [(g, float(rng.choice([1, 2, 2, 3, 10, 1000])) if rng.random() > 0.1 else None) for _ in range(n)]
    rows += [("single", 5.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in stats.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "med": 0.5, "p95": 0.95}).collect()}
    for g in {r[0] for r in rows}:
        vals = [x for k, x in rows if k == g and x is not None]
        if not vals:
            continue
        for name, p in (("q1", 0.25), ("med", 0.5), ("p95", 0.95)):
            assert got[g][name] == pytest.approx(_percentile_cont(vals, p))


@pytest.mark.parametrize("n,parts", [(1, 1), (7, 3), (23, 5), (100, 8)])
def test_global_ntile_matches_ntile_definition(spark, n, parts):
    rng = random.Random(n)
    rows = [(i, rng.randint(0, 5)) for i in range(n)]
    df = spark.createDataFrame(rows, "id bigint, v int").repartition(parts)
    got = {r["id"]: r["t"] for r in stats.global_ntile(df, [F.desc("v"), F.asc("id")], 5, "t").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    base, extra = divmod(n, 5)
    expect, pos = {}, 0
    for tile in range(1, 6):
        size = base + (1 if tile <= extra else 0)
        for r in ordered[pos:pos + size]:
            expect[r[0]] = tile
        pos += size
    assert got == expect


def test_global_quantiles_median_even_and_odd(spark):
    df = spark.createDataFrame([(float(x),) for x in [5, 1, 3, 2, 4, 100]], "x double").repartition(3)
    assert stats.global_quantiles(df, "x", {"m": 0.5}).first()["m"] == pytest.approx(3.5)
    df2 = spark.createDataFrame([(5.0,), (1.0,), (3.0,), (None,)], "x double")
    assert stats.global_quantiles(df2, "x", {"m": 0.5}).first()["m"] == pytest.approx(3.0)


def test_business_days_between_matches_a_day_by_day_count(spark):
    cal = stats.business_day_index(spark, dt.date(2025, 6, 1), dt.date(2025, 7, 31),
                                   spark.createDataFrame([(dt.date(2025, 7, 4),)], "d date"))
    pairs = [(dt.date(2025, 6, 2), dt.date(2025, 6, 6)), (dt.date(2025, 6, 7), dt.date(2025, 6, 8)),
             (dt.date(2025, 7, 1), dt.date(2025, 7, 7)), (dt.date(2025, 6, 1), dt.date(2025, 6, 1)),
             (dt.date(2025, 6, 10), dt.date(2025, 6, 3))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = {(r["a"], r["b"]): r["business_days"] for r in stats.business_days_between(df, "a", "b", cal).collect()}

    def brute(a, b):
        if b < a:
            return None
        days = [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
        return sum(1 for d in days if d.weekday() < 5 and d != dt.date(2025, 7, 4))

    assert got == {p: brute(*p) for p in pairs}


def test_age_from_birth_date(spark):
    df = spark.createDataFrame([("06/30/2000",), ("07/01/2000",), ("not a date",), (None,)], "dob string")
    got = [r[0] for r in df.select(C.age_from_birth_date("dob", None)).collect()]
    assert got == [25, 24, None, None]


def test_histogram_matches_numpy(spark):
    from vaultline.operators.reports import histogram

    vals = [0.0, 5.0, 99.9, 100.0, 150.0, 250.0, 1000.0, -1.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r["bin"]: r["count"] for r in histogram(df, "x", 0.0, 200.0, 2).collect()}
    assert got == {0: 1, 1: 3, 2: 2, 3: 2}


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark, sf001):
    import bisect
    import math

    from vaultline.plans import common
    from vaultline.plans.inferential import transaction_amount_quantiles_approx
    from vaultline.sources.raw import RawTables

    t = common.transactions(RawTables(spark, sf001), ["merchant_category", "channel", "amount"])
    values: dict = {}
    for r in t.select("merchant_category", "channel", F.abs("amount").cast("double").alias("x")).collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    rows = transaction_amount_quantiles_approx(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = sorted(values[(r["merchant_category"], r["channel"])])
        n = len(xs)
        assert r["n"] == n
        for col, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)):
            want = max(1, math.ceil(q * n))
            lo, hi = bisect.bisect_left(xs, r[col]) + 1, bisect.bisect_right(xs, r[col])
            assert lo <= hi, (col, r[col])
            assert min(abs(k - want) for k in (lo, hi, min(max(want, lo), hi))) <= 0.01 * n + 1e-9, (col, n)


def test_group_ranks_number_each_group_even_a_hot_one(spark):
    rows = [("hot", i % 7) for i in range(60)] + [("cold", i) for i in range(5)] + [(None, 1), (None, 0)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v int, id bigint")
    found = {r["id"]: (r["__rank"], r["__n"])
             for r in stats.group_ranks(df.repartition(4), ["g"], [F.col("v"), F.col("id")]).collect()}
    for group in ("hot", "cold", None):
        ids = sorted((v, i) for i, (g, v) in enumerate(rows) if g == group)
        assert [found[i] for _, i in ids] == [(k, len(ids)) for k in range(len(ids))]
