"""Incremental loads, snapshots, quality rules with planted violations, streams against batch, plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vaultline.operators import incremental, quality
from vaultline.sources.raw import RAW_TABLES, read_raw, schema_of
from vaultline.sources.stored import read_table
from vaultline.streaming import jobs as streams


def _txn(spark, rows):
    """Raw transaction rows (made up for the test) with only the columns the load reads filled in."""
    base = {f.name: None for f in schema_of("bank_transactions").fields}
    full = []
    for tid, acct, ts, amt in rows:
        r = dict(base)
        r.update(transaction_id=tid, account_id=acct, customer_id=1, merchant_id=1, transaction_date=ts,
                 amount=amt, channel="Online", is_fraud=False, is_international=False)
        full.append(r)
    return spark.createDataFrame(full, schema_of("bank_transactions"))


def test_keyed_upsert_is_idempotent_and_grouping_free(spark, tmp_path):
    import decimal

    d = decimal.Decimal
    b1 = [(1, 10, dt.datetime(2025, 1, 5), d("-5.00")), (2, 10, dt.datetime(2025, 2, 1), d("7.00")),
          (2, 10, dt.datetime(2025, 2, 1), d("7.00"))]
    b2 = [(3, 11, dt.datetime(2024, 12, 31), d("1.00")),   # late row for an older month
          (4, None, dt.datetime(2025, 2, 2), d("2.00")),   # no account: not loaded
          (1, 10, dt.datetime(2025, 1, 5), d("-5.00"))]    # copy of a loaded row
    one_by_one = str(tmp_path / "a")
    for b in (b1, b2, b2, b1):
        incremental.merge_transaction_batch(spark, _txn(spark, b), one_by_one)
    together = str(tmp_path / "b")
    incremental.merge_transaction_batch(spark, _txn(spark, b1 + b2), together)
    rows_a = sorted(tuple(r) for r in spark.read.parquet(one_by_one).select("transaction_id", "amount").collect())
    rows_b = sorted(tuple(r) for r in spark.read.parquet(together).select("transaction_id", "amount").collect())
    assert rows_a == rows_b == [(1, d("-5.00")), (2, d("7.00")), (3, d("1.00"))]


def test_monthly_summary_incremental_equals_full(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inc, full = str(tmp_path / "inc"), str(tmp_path / "full")
    incremental.monthly_customer_summary(spark, src, as_of="2025-03-15 12:00:00", warehouse_dir=inc)
    a = incremental.monthly_customer_summary(spark, src, warehouse_dir=inc)
    b = incremental.monthly_customer_summary(spark, src, warehouse_dir=full)
    cols = a.columns
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_daily_snapshot_is_appended_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    wh = str(tmp_path / "wh")
    first = incremental.daily_account_snapshot(spark, src, warehouse_dir=wh).count()
    second = incremental.daily_account_snapshot(spark, src, warehouse_dir=wh).count()
    stored = spark.read.parquet(os.path.join(wh, "gold", "fact_account_daily_snapshot")).count()
    assert first == second == stored > 0


@pytest.fixture(scope="module")
def planted(spark, data_root, tmp_path_factory):
    """A copy of the smallest tables with violations planted in customers, accounts and transactions."""
    out = str(tmp_path_factory.mktemp("planted"))
    src = os.path.join(data_root, "sf0.001")
    for name in RAW_TABLES:
        df = read_raw(spark, src, name)
        if name == "customers":
            first = df.limit(1)
            df = df.unionByName(first).unionByName(first.withColumn("customer_id", F.lit(None).cast("bigint")))
            df = df.unionByName(first.withColumn("customer_id", F.lit(999999999).cast("bigint"))
                                .withColumn("credit_score", F.lit(900)))
        if name == "accounts":
            df = df.unionByName(df.limit(1).withColumn("account_id", F.lit(888888888).cast("bigint"))
                                .withColumn("customer_id", F.lit(777777777).cast("bigint"))
                                .withColumn("account_status", F.lit("active")))
        if name == "bank_transactions":
            df = df.unionByName(df.limit(2).withColumn("transaction_id", F.col("transaction_id") + 10**9)
                                .withColumn("account_id", F.lit(666666666).cast("bigint"))
                                .withColumn("channel", F.lit("Fax")))
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_quality_rules_find_planted_violations(spark, planted, tmp_path):
    base = {(r[0], r[1], r[2]): r[3] for r in
            quality.run_quality_tests(spark, planted, warehouse_dir=str(tmp_path / "q")).collect()}
    assert base[("customers", "customer_id", "not_null")] == 1
    assert base[("customers", "customer_id", "unique")] == 1
    assert base[("customers", "credit_score", "range")] >= 1
    assert base[("accounts", "customer_id", "relationships")] >= 1
    assert base[("accounts", "account_status", "accepted_values")] >= 1
    assert base[("bank_transactions", "account_id", "relationships")] >= 2
    assert base[("bank_transactions", "channel", "accepted_values")] >= 2
    kept = read_table(spark, str(tmp_path / "q" / "quality" / "bank_transactions__channel__accepted_values"))
    assert kept.where(F.col("channel") == "Fax").count() == 2


def test_violating_rows_are_found_without_shuffling_the_table(spark, planted, capsys):
    from vaultline.sources.raw import RawTables

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the keys were too large for an automatic choice
    try:
        rules = quality.RuleSet(RawTables(spark, planted), quality.QUALITY_RULES)
        for rule, kept in ((("customers", "customer_id", "unique", None), 2),
                           (("bank_transactions", "account_id", "relationships", ("accounts", "account_id")), 2)):
            rows = rules.violations(*rule)
            capsys.readouterr()
            rows.explain()
            assert "BroadcastHashJoin" in capsys.readouterr().out
            assert rows.count() >= kept
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_inputs_get_more_tasks_and_settings_return(spark):
    from vaultline.session import TASK_ROWS, shuffles_sized_for

    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(n) for n in names]
    for rows, tasks in ((0, before[0]), (100 * TASK_ROWS + 1, "101")):
        with pytest.raises(KeyError), shuffles_sized_for(spark, rows):
            assert spark.conf.get(names[0]) == tasks
            raise KeyError
        assert [spark.conf.get(n) for n in names] == before


def _batch_windows(spark, data_dir):
    from vaultline.plans import common
    from vaultline.sources.raw import RawTables

    t = common.transactions(RawTables(spark, data_dir), ["transaction_date", "amount", "is_fraud"])
    w = t.groupBy(F.window("transaction_date", "15 minutes", "5 minutes").alias("w")).agg(
        F.count("*").alias("n"), F.sum(F.abs("amount")).alias("v"))
    return {r["s"]: (r["n"], float(r["v"])) for r in w.select(F.col("w.start").alias("s"), "n", "v").collect()}


def test_stream_monitor_equals_batch_and_survives_restart(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    root = str(tmp_path / "s")
    first = streams.stream_transaction_monitor(spark, src, root=root)
    got = {r["window_start"]: (r["txn_count"], float(r["volume"])) for r in first.collect()}
    assert got == _batch_windows(spark, src)
    again = streams.stream_transaction_monitor(spark, src, root=root)
    assert again.count() == len(got)


def test_stream_ingest_keeps_one_row_per_id(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    out = streams.stream_transaction_ingest(spark, src, root=str(tmp_path / "i"))
    raw = read_raw(spark, src, "bank_transactions").where(F.col("account_id").isNotNull())
    assert out.count() == out.select("transaction_id").distinct().count() == raw.select("transaction_id").distinct().count()


def test_analytics_plans_have_no_python_or_cartesian_steps(spark, sf001):
    import contextlib
    import io

    from vaultline.plans.catalog import analytics_jobs

    for name, job in analytics_jobs().items():
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, sf001).explain()
        plan = buf.getvalue()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, f"{name} plans {bad}"


def test_streams_read_folder_tables_and_match_batch(spark, planted, tmp_path):
    from vaultline.plans import common
    from vaultline.sources.raw import RawTables

    root = str(tmp_path / "f")
    t = common.transactions(RawTables(spark, planted), ["customer_id", "merchant_id", "transaction_date", "amount"])
    hourly = t.groupBy("customer_id", F.date_trunc("hour", "transaction_date").alias("h")).agg(F.count("*").alias("n"))
    want = {(r["customer_id"], r["h"]): r["n"] for r in hourly.collect()}
    got = {(r["customer_id"], r["hour_start"]): r["txn_count"]
           for r in streams.stream_customer_activity(spark, planted, root=root).collect()}
    assert got == want
    merchants = t.groupBy("merchant_id", F.date_trunc("hour", "transaction_date").alias("h")).agg(F.count("*").alias("n"))
    counts = {(r["merchant_id"], r["h"]): r["n"] for r in merchants.collect()}
    for r in streams.stream_trending_merchants(spark, planted, root=root).collect():
        assert r["txn_count"] == counts[(r["merchant_id"], r["hour_start"])]
        prev = counts.get((r["merchant_id"], r["hour_start"] - dt.timedelta(hours=1)), 0)
        assert r["prev_hour_count"] == prev


def test_stream_fraud_alerts_equal_batch_rule(spark, data_root, tmp_path):
    from vaultline.plans import common
    from vaultline.plans.monitoring import fraud_alert_rows
    from vaultline.sources.raw import RawTables

    src = os.path.join(data_root, "sf0.001")
    tables = RawTables(spark, src)
    t = common.transactions(tables, ["transaction_date", "customer_id", "amount", "fraud_score", "is_fraud"])
    want = sorted((r["transaction_id"], r["investigation_status"]) for r in
                  fraud_alert_rows(t, tables.customers, tables.fraud_alerts).collect())
    root = str(tmp_path / "fa")
    got = sorted((r["transaction_id"], r["investigation_status"]) for r in
                 streams.stream_fraud_alerts(spark, src, root=root).collect())
    assert got == want and got
    again = streams.stream_fraud_alerts(spark, src, root=root).count()
    assert again == len(got)


def test_jobs_on_a_registered_fact_equal_jobs_on_raw_rows(spark, sf001, tmp_path):
    from tests.compare import assert_same_rows
    from vaultline.plans import descriptive, diagnostic, monitoring, warehouse
    from vaultline.operators import reports
    from vaultline.session import register_transaction_fact

    wh = str(tmp_path / "wh")
    warehouse.build_fact_tables(spark, sf001, warehouse_dir=wh)
    jobs = [(descriptive.transaction_summary, []), (descriptive.transaction_by_channel, ["channel"]),
            (diagnostic.churn_analysis, ["customer_segment"]), (reports.rfm_segments, ["customer_id"]),
            (monitoring.realtime_transaction_monitoring, []), (diagnostic.revenue_variance_analysis,
                                                              ["year_month", "product_category", "customer_segment"])]
    raw = [[r.asDict() for r in job(spark, sf001).collect()] for job, _ in jobs]
    register_transaction_fact(spark, sf001, os.path.join(wh, "gold", "fact_transactions"))
    try:
        for (job, keys), want in zip(jobs, raw):
            assert_same_rows([r.asDict() for r in job(spark, sf001).collect()], want, keys)
    finally:
        register_transaction_fact(spark, sf001, None)


def test_columns_that_the_fact_leaves_out_come_from_the_delivered_rows(spark, tmp_path):
    from vaultline.plans import portfolio, warehouse
    from vaultline.session import register_transaction_fact

    src, wh = str(tmp_path / "src"), str(tmp_path / "wh")
    rows = _txn(spark, [(i, 7, dt.datetime(2025, 6, i), None) for i in (1, 2, 2, 3)])
    rows = rows.withColumn("device_id", F.when(F.col("transaction_id") < 3, "a").otherwise("b"))
    rows.write.parquet(os.path.join(src, "bank_transactions.parquet"))
    silver = warehouse.CLEANERS["bank_transactions"](rows, None)
    warehouse.write_table(warehouse.FT.fact_transactions(silver, None), wh)
    register_transaction_fact(spark, src, wh)
    try:
        got = portfolio.transaction_risk_features(spark, src).orderBy("transaction_id").collect()
    finally:
        register_transaction_fact(spark, src, None)
    assert [(r["transaction_id"], r["new_device"]) for r in got] == [(1, True), (2, False), (3, True)]


def test_streams_with_a_watermark_handle_empty_batches(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    for job in (streams.stream_transaction_monitor, streams.stream_customer_activity, streams.stream_system_health,
                streams.stream_trending_merchants, streams.stream_fraud_alerts):
        assert job(spark, src, root=str(tmp_path / job.__name__), watermark="2 hours").count() > 0
    empty = _txn(spark, [])
    incremental.merge_transaction_batch(spark, empty, str(tmp_path / "empty"))


def test_late_copies_count_once_without_ids_in_state(spark, data_root, tmp_path):
    """Transactions delivered in four files, each with copies from all before it; the job runs after every delivery."""
    raw = read_raw(spark, os.path.join(data_root, "sf0.001"), "bank_transactions").where("account_id is not null").dropDuplicates(
        ["transaction_id"]).where("transaction_id % 10 = 0")
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    part = F.pmod(F.floor(F.col("transaction_id") / 10), F.lit(4))
    for k in range(4):
        again = (part < k) & (F.pmod(F.floor(F.col("transaction_id") / 40), F.lit(3)) == 0)
        raw.where((part == k) | again).coalesce(1).write.mode("append").parquet(f"{src}/bank_transactions.parquet")
        got = {r["window_start"]: (r["txn_count"], float(r["volume"]))
               for r in streams.stream_transaction_monitor(spark, src, root=root).collect()}
        assert got == _batch_windows(spark, src)
    base = f"{root}/streams/transaction_monitor"
    stored = spark.read.parquet(f"{base}/transactions/batch-*")
    assert stored.count() == stored.distinct().count() == raw.count()
    assert not os.path.exists(f"{base}/transactions_progress/state")


def test_a_repeated_batch_is_stored_once(spark, tmp_path):
    table = str(tmp_path / "t")
    store = streams._store_new_transactions(table)
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "transaction_id long")
    for epoch, ids in ((0, (1, 2, 2, None)), (1, (2, 3, None)), (1, (2, 3, None)), (2, (3, 1)), (3, (4,))):
        store(rows(*ids), epoch)
    assert sorted(r[0] or 0 for r in spark.read.parquet(f"{table}/batch-*").collect()) == [0, 1, 2, 3, 4]


def test_bronze_batches_may_bring_new_columns(spark, data_root, tmp_path):
    from vaultline.plans.warehouse import append_batch, load_raw_layer, read_table

    src = os.path.join(data_root, "sf0.001")
    wh = str(tmp_path / "wh")
    status = {r["table_name"]: r for r in load_raw_layer(spark, src, wh).collect()}
    assert all(r["schema_ok"] and r["rows_read"] == r["rows_written"] for r in status.values())
    path = os.path.join(wh, "bronze", "products")
    later = read_raw(spark, src, "products").limit(2).withColumn("loyalty_points_rate", F.lit(0.5))
    append_batch(later, path)
    t = read_table(spark, path)
    assert "loyalty_points_rate" in t.columns
    assert t.where(F.col("loyalty_points_rate").isNull()).count() == status["products"]["rows_written"]
    assert t.count() == status["products"]["rows_written"] + 2


def test_csv_export_round_trips_exactly(spark, data_root, tmp_path):
    from vaultline.plans.warehouse import export_tables_csv, read_csv_export

    src = os.path.join(data_root, "odd")
    out = str(tmp_path / "csv")
    counts = {r["table_name"]: r["rows_written"] for r in export_tables_csv(
        spark, src, out, ("customers", "bank_transactions", "customer_interactions")).collect()}
    for name, n in counts.items():
        raw = read_raw(spark, src, name)
        back = read_csv_export(spark, os.path.join(out, name), name)
        assert n == raw.count()
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0, name


def test_stream_system_health_equals_brute_force(spark, data_root, tmp_path):
    import numpy as np
    import pandas as pd

    src = os.path.join(data_root, "sf0.001")
    t = pd.read_parquet(os.path.join(src, "bank_transactions.parquet"))
    t = t[t.account_id.notna()].drop_duplicates("transaction_id").sort_values("transaction_date")
    ts = t.transaction_date.values.astype("datetime64[us]")
    five = np.timedelta64(5, "m")
    first = t.transaction_date.min().floor("5min") - pd.Timedelta(minutes=10)
    last = t.transaction_date.max().floor("5min")
    got = {r["window_start"]: r for r in streams.stream_system_health(spark, src, root=str(tmp_path / "h")).collect()}
    starts = pd.date_range(first, last, freq="5min")
    assert len(got) == len(starts)
    for s in starts[:: max(1, len(starts) // 3000)]:
        s64 = np.datetime64(s, "us")
        lo, hi = np.searchsorted(ts, s64), np.searchsorted(ts, s64 + 3 * five)
        w = t.iloc[lo:hi]
        r = got[s.to_pydatetime()]
        assert r["txn_count"] == len(w)
        if len(w) == 0:
            assert r["avg_processing_ms"] is None and r["status"] == "CRITICAL: No Transactions"
            continue
        assert r["avg_processing_ms"] == pytest.approx(w.processing_time_ms.mean())
        assert r["p95_processing_ms"] == pytest.approx(np.percentile(w.processing_time_ms, 95))
        ok = w.decline_reason.isna().mean() * 100
        recent = np.searchsorted(ts, s64 + 3 * five) - np.searchsorted(ts, s64 + 2 * five)
        hr = int((w.fraud_score >= 0.7).sum())
        want = ("DEGRADED: Low Success Rate" if ok < 95 else "DEGRADED: Slow Processing"
                if w.processing_time_ms.mean() > 1000 else "CRITICAL: No Transactions" if recent == 0
                else "WARNING: High Fraud Activity" if hr > 20 else "HEALTHY")
        assert r["status"] == want


def test_stream_account_alerts_equal_batch_rule(spark, data_root, tmp_path):
    from vaultline.plans.monitoring import account_alert_rows
    from vaultline.sources.raw import RawTables

    src = os.path.join(data_root, "odd")
    t = RawTables(spark, src)
    want = sorted(tuple(r) for r in account_alert_rows(t.accounts, t.customers, t.products, None).select(
        "account_id", "alert_type", "alert_priority").collect())
    root = str(tmp_path / "aa")
    got = sorted(tuple(r) for r in streams.stream_account_alerts(spark, src, root=root).select(
        "account_id", "alert_type", "alert_priority").collect())
    assert got == want and got
    assert streams.stream_account_alerts(spark, src, root=root).count() == len(got)


def test_csv_extracts_load_into_bronze(spark, data_root, tmp_path):
    from vaultline.plans.warehouse import export_tables_csv, load_raw_layer, read_table

    src = os.path.join(data_root, "odd")
    out = str(tmp_path / "csv")
    tables = ("customers", "bank_transactions")
    export_tables_csv(spark, src, out, tables)
    status = {r["table_name"]: r for r in load_raw_layer(spark, out, str(tmp_path / "wh"), "csv", tables).collect()}
    for name in tables:
        assert status[name]["schema_ok"]
        bronze = read_table(spark, str(tmp_path / "wh" / "bronze" / name))
        raw = read_raw(spark, src, name)
        assert bronze.exceptAll(raw).count() == 0 and raw.exceptAll(bronze).count() == 0
