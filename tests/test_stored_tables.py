"""Stored tables stay whole when a run stops, gain new columns and lose old findings; all rows are made up."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from vaultline.operators import incremental, quality
from vaultline.plans import catalog, warehouse
from vaultline.sources import stored
from vaultline.sources.raw import RAW_TABLES, read_raw, schema_of


def _rows(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("id", "value").collect())


def test_upsert_recovers_from_a_stop_during_the_swap(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "id long, value string, month string"
    incremental.upsert_by_key(spark, spark.createDataFrame([(1, "a", "m1"), (2, "b", "m2"), (3, "c", None)], schema), path, "id", "month")
    swap = incremental._swap_in

    def stopped(spark, staged, path, partition_col):
        shutil.rmtree(os.path.join(path, "month=m1"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "_swap_in", stopped)
    with pytest.raises(RuntimeError):
        incremental.upsert_by_key(spark, spark.createDataFrame([(4, "d", "m1")], schema), path, "id", "month")
    assert (1, "a") not in _rows(spark, path)
    monkeypatch.setattr(incremental, "_swap_in", swap)
    incremental.upsert_by_key(spark, spark.createDataFrame([(2, "B", "m2"), (5, "e", None)], schema), path, "id", "month")
    assert _rows(spark, path) == [(1, "a"), (2, "B"), (3, "c"), (4, "d"), (5, "e")]
    # The copy that was swapped in late is not used a second time.
    incremental.upsert_by_key(spark, spark.createDataFrame([(4, "D", "m1")], schema), path, "id", "month")
    incremental.upsert_by_key(spark, spark.createDataFrame([], schema), path, "id", "month")
    assert _rows(spark, path) == [(1, "a"), (2, "B"), (3, "c"), (4, "D"), (5, "e")]


def test_new_keys_leave_the_files_of_large_partitions_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "SMALL_FILE_BYTES", 1, raising=False)
    path, schema = str(tmp_path / "t"), "id long, value string, month string"
    files = lambda: {f for f in os.listdir(os.path.join(path, "month=m%3A1")) if f.endswith(".parquet")}
    merge = lambda *rows: incremental.upsert_by_key(spark, spark.createDataFrame(rows, schema), path, "id", "month", keys_move=True)
    merge((1, "a", "m:1"), (2, "b", "m2"), (3, "c", None))
    first = files()
    merge((4, "d", "m:1"), (2, "B", "m2"), (5, "e", None), (6, "f", "m3"))
    assert first < files()
    # A stop during the swap, after one file was moved: the next run moves the rest.
    located, moved = incremental.located, []

    def stopping(spark, where):
        if where.startswith(path + "/month=") and where.endswith(".parquet"):
            moved.append(where)
            if len(moved) == 2:
                raise RuntimeError("stopped")
        return located(spark, where)

    monkeypatch.setattr(incremental, "located", stopping)
    with pytest.raises(RuntimeError):
        merge((7, "g", "m:1"), (8, "h", "m2"))
    monkeypatch.setattr(incremental, "located", located)
    merge((3, "C", "m:1"))
    assert _rows(spark, path) == [(1, "a"), (2, "B"), (3, "C"), (4, "d"), (5, "e"), (6, "f"), (7, "g"), (8, "h")]


def test_rows_of_a_new_partition_are_written_once(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "id long, value string, month string"
    merge = lambda *rows: incremental.upsert_by_key(spark, spark.createDataFrame(rows, schema), path, "id", "month", keys_move=True)
    merge((1, "a", "m1"), (2, "b", None))
    staged, swap = [], incremental._swap_in

    def seen(spark, copy, *rest):
        staged.append((stored.table_exists(spark, copy), stored.folders(spark, f"{copy}/{incremental.ADDED}")))
        swap(spark, copy, *rest)

    monkeypatch.setattr(incremental, "_swap_in", seen)
    merge((3, "c", "m2"), (3, "c", "m2"), (4, None, "m:3"))
    # Nothing is staged to be read and written again: the new files are moved to where they belong.
    assert staged == [(False, ["_SUCCESS", "month=m%3A3", "month=m2"])]
    assert _rows(spark, path) == [(1, "a"), (2, "b"), (3, "c"), (4, None)]
    # A small partition that is stored already is rewritten, so that small files do not pile up.
    merge((5, "e", "m2"), (6, "f", "m4"))
    assert staged[1] == (True, ["_SUCCESS", "month=m4"])
    assert _rows(spark, path)[2:] == [(3, "c"), (4, None), (5, "e"), (6, "f")]


def test_stored_keys_are_looked_up_near_those_of_the_batch_only(spark, tmp_path, monkeypatch):
    assert incremental._key_ranges([(90, 99), (None, None), (1, 9), (8, 20)]) == [(1, 9), (8, 20), (90, 99)]
    assert incremental._key_ranges([(90, 99), (1, 30), (8, 20)], most=2) == [(1, 30), (90, 99)]
    assert incremental._key_ranges([(None, None)]) == []
    path, schema = str(tmp_path / "t"), "id long, value string, month string"
    merge = lambda rows: incremental.upsert_by_key(spark, spark.createDataFrame(rows, schema), path, "id", "month", keys_move=True)
    merge([(i, "a", f"m{i // 100}") for i in range(1000)])
    conditions, within = [], incremental._key_ranges
    monkeypatch.setattr(incremental, "_key_ranges", lambda spans: conditions.append(within(spans)) or within(spans))
    # An old and a new month, a key from a month that the batch does not hold otherwise, and rows without a key or month.
    merge([(5, "b", "m0"), (7, "b", "m0"), (1200, "b", "m12"), (450, "b", "m11"), (460, "b", None), (None, "b", "m13")])
    assert conditions == [[(5, 7), (450, 450), (460, 460), (1200, 1200)]]
    table = spark.read.parquet(path)
    assert table.count() == 1002 and table.where("value = 'b'").count() == 6
    assert table.where("id IS NOT NULL").groupBy("id").count().where("count > 1").count() == 0
    # Rows without a key match no stored row.
    merge([(None, "c", "m13")])
    assert spark.read.parquet(path).where("id IS NULL").count() == 2


def test_a_read_error_is_not_taken_for_an_empty_table(spark, tmp_path):
    path = tmp_path / "t"
    path.mkdir()
    (path / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception):
        incremental.upsert_by_key(spark, spark.createDataFrame([(1, "m")], "id long, month string"), str(path), "id", "month")
    assert (path / "part-0.parquet").exists()


def _tables(spark, folder, **rows):
    """All raw tables, empty but for the given rows (dicts of the columns that matter)."""
    for name in RAW_TABLES:
        schema = schema_of(name)
        full = [tuple(decimal.Decimal(r[f.name]) if f.name in r and isinstance(f.dataType, DecimalType) else r.get(f.name)
                      for f in schema) for r in rows.get(name, [])]
        spark.createDataFrame(full, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_transactions_are_dealt_by_month_before_keys_are_hashed(spark, tmp_path):
    data, root = str(tmp_path / "d"), str(tmp_path / "w")
    row = {"transaction_id": 1, "account_id": 7, "transaction_date": dt.datetime(2025, 6, 28, 22, 5), "channel": "ATM"}
    _tables(spark, data, bank_transactions=[row, row, row | {"channel": None}, row | {"transaction_id": 2, "transaction_date": None},
                                            row | {"transaction_id": 3, "transaction_date": dt.datetime(2025, 5, 1)}, {"transaction_id": 4}])
    plan = warehouse.fact_frames(spark, data)["fact_transactions"]._jdf.queryExecution().executedPlan().toString()
    hashed, shuffled = plan.split("Exchange rangepartitioning(year_month")
    assert "md5(" in hashed and "md5(" not in shuffled
    counts = {r["fact_name"]: r["row_count"] for r in warehouse.build_fact_tables(spark, data, warehouse_dir=root).collect()}
    assert counts.pop("fact_transactions") == 4 and set(counts.values()) == {0}
    # Copies are stored once; rows that share an id only, or have no date, are kept.
    fact = stored.read_table(spark, f"{root}/gold/fact_transactions")
    assert sorted((r["transaction_id"], str(r["year_month"]), str(r["channel"])) for r in fact.collect()) == [
        (1, "2025-06", "ATM"), (1, "2025-06", "None"), (2, "None", "ATM"), (3, "2025-05", "ATM")]
    assert fact.where("transaction_key = md5(string(transaction_id))").count() == 4


def test_new_columns_and_appended_batches_reach_silver(spark, tmp_path):
    data, root = str(tmp_path / "d"), str(tmp_path / "w")
    _tables(spark, data, products=[{"product_id": 1, "product_name": "Basic"}])
    products = read_raw(spark, data, "products").withColumn("colour", F.lit("blue")).collect()
    spark.createDataFrame(products, schema_of("products").add("colour", "string")).write.mode("overwrite").parquet(f"{data}/products.parquet")
    status = {r["table_name"]: r for r in warehouse.load_raw_layer(spark, data, root).collect()}
    assert not status["products"]["schema_ok"] and status["merchants"]["schema_ok"]
    bronze = f"{root}/bronze/products"
    assert [r["colour"] for r in warehouse.read_table(spark, bronze).collect()] == ["blue"]
    warehouse.append_batch(spark.createDataFrame([(2, "Gold")], "product_id long, product_name string"), bronze)
    silver = {r["table_name"]: r["rows_out"] for r in warehouse.build_silver_layer(spark, data, warehouse_dir=root).collect()}
    assert silver["products"] == 2 and warehouse.read_table(spark, f"{root}/silver/products").count() == 2


def test_violating_rows_are_kept_and_cleared(spark, tmp_path):
    data, root = str(tmp_path / "d"), str(tmp_path / "w")
    twice = {"customer_id": 1, "email": "a@example.com", "city": "Here"}
    _tables(spark, data, customers=[twice, twice | {"city": "There"}], accounts=[{"account_id": 5, "customer_id": 9, "currency": "EUR"}])
    quality.run_quality_tests(spark, data, root)
    kept, orphans = f"{root}/quality/customers__customer_id__unique", f"{root}/quality/accounts__customer_id__relationships"
    assert sorted(r["city"] for r in warehouse.read_table(spark, kept).collect()) == ["Here", "There"]
    assert [r["currency"] for r in warehouse.read_table(spark, orphans).collect()] == ["EUR"]
    _tables(spark, data, customers=[twice])
    quality.run_quality_tests(spark, data, root)
    assert warehouse.read_table(spark, kept).count() == warehouse.read_table(spark, orphans).count() == 0


def test_export_of_an_emptied_table_holds_no_old_rows(spark, tmp_path):
    data, out = str(tmp_path / "d"), str(tmp_path / "out")
    _tables(spark, data, customers=[{"customer_id": 1, "email": "a@example.com"}])
    warehouse.export_tables_csv(spark, data, out, ("customers", "accounts"))
    assert not os.path.exists(f"{out}/accounts")
    _tables(spark, data)
    warehouse.export_tables_csv(spark, data, out, ("customers",))
    assert warehouse.read_csv_export(spark, f"{out}/customers", "customers").count() == 0


def test_a_reader_outlives_a_rebuild_and_a_failed_write_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    numbers = lambda n: spark.range(n).withColumn("part", F.col("id") % 2)
    stored.write_table(numbers(10), path, ["part"], "id")
    begun = stored.read_table(spark, path)
    stored.write_table(numbers(4), path, ["part"], "id")
    assert begun.count() == begun.agg(F.max("id")).first()[0] + 1 == 10
    with pytest.raises(Exception):
        stored.write_table(numbers(7).withColumn("id", F.when(F.col("id") < 6, F.col("id")).otherwise(F.raise_error(F.lit("stopped")))), path)
    assert sorted(r["id"] for r in stored.read_table(spark, path).collect()) == [0, 1, 2, 3]
    # Appended rows join the newest rebuild, and the next one replaces them.
    stored.append_batch(spark.createDataFrame([(9, "x")], "id long, note string"), str(tmp_path / "flat"))
    stored.append_batch(spark.createDataFrame([(8,)], "id long"), str(tmp_path / "flat"))
    assert stored.stored_rows(spark, str(tmp_path / "flat")) == 2 and not stored.superseded(spark, str(tmp_path / "flat"))
    assert len(stored.superseded(spark, path)) == 1


def test_the_catalogue_follows_rebuilds(spark, tmp_path):
    path = str(tmp_path / "it's")
    for n, partition_by in ((3, None), (5, ["part"])):
        stored.write_table(spark.range(n).withColumn("part", F.lit("a")), path if n == 3 else path + "2", partition_by)
    stored.publish_table(spark, "published_numbers", path)
    stored.publish_table(spark, "published_parts", path + "2")
    begun = spark.table("published_numbers")
    stored.write_table(spark.range(7).withColumn("part", F.lit("a")), path)
    stored.write_table(spark.range(8).withColumn("part", F.lit("b")), path + "2", ["part"])
    stored.publish_table(spark, "published_numbers", path)
    stored.publish_table(spark, "published_parts", path + "2")
    assert begun.count() == 3 and spark.sql("SELECT * FROM published_numbers").count() == 7
    assert spark.sql("SELECT * FROM published_parts WHERE part = 'b'").count() == spark.table("published_parts").count() == 8
    for name in ("published_numbers", "published_parts"):
        spark.sql(f"DROP VIEW {name}")


def test_a_key_that_moves_is_stored_once(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "t"), "id long, value string, month string"
    merge = lambda *rows: incremental.upsert_by_key(spark, spark.createDataFrame(rows, schema), path, "id", "month", keys_move=True)
    merge((1, "a", "2025-01"), (2, "b", "2025-02"), (3, "c", "2025:03"), (4, "d", None), (5, "e", "2025-02"))
    merge((2, "B", "2025-01"), (6, "f", "2025-04"))
    assert _rows(spark, path) == [(1, "a"), (2, "B"), (3, "c"), (4, "d"), (5, "e"), (6, "f")]
    # These were alone in their months, which are empty from now on; a stop during the swap loses nothing.
    swap = incremental._swap_in
    monkeypatch.setattr(incremental, "_swap_in", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        merge((3, "C", "2025-01"), (4, "D", "2025-05"))
    monkeypatch.setattr(incremental, "_swap_in", swap)
    merge((7, "g", "2025:03"))
    assert _rows(spark, path) == [(1, "a"), (2, "B"), (3, "C"), (4, "D"), (5, "e"), (6, "f"), (7, "g")]
    merge((7, "G", "2025-04"))
    assert _rows(spark, path)[-1] == (7, "G") and spark.read.parquet(path).where("month = '2025:03'").count() == 0


def test_monthly_summary_for_earlier_and_later_moments(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    rows = lambda as_of, root: sorted(map(tuple, incremental.monthly_customer_summary(spark, src, as_of, str(tmp_path / root)).collect()))
    moments = ["2025-06-30 23:59:59", "2025-05-15 12:00:00", "2025-05-01 00:00:00", "2025-06-30 23:59:59", "2025-04-30 23:59:59"]
    for k, moment in enumerate(moments):
        assert rows(moment, "kept") == rows(moment, f"new-{k}"), moment


def test_the_nightly_build_writes_and_publishes_every_table(spark, data_root, tmp_path, monkeypatch):
    # Three of the analytics stand for all, which other tests run one by one.
    some = {n: j for n, j in catalog.analytics_jobs().items() if n in ("customer_value_ranking", "product_attributes", "kyc_review_worklist")}
    monkeypatch.setattr(catalog, "analytics_jobs", lambda: some)
    src, root = os.path.join(data_root, "odd"), str(tmp_path / "w")
    built = {(r["layer"], r["table_name"]): r["row_count"] for r in warehouse.build_warehouse(spark, src, warehouse_dir=root).collect()}
    for layer, name in built:
        if layer != "bronze":
            assert stored.stored_rows(spark, f"{root}/{layer}/{name}") == built[layer, name], name
    assert built["gold", "dim_economic_indicators"] == 1096 and built["gold", "analytics_customer_value_ranking"] > 0
    assert {"fact_account_daily_snapshot", "fact_customer_monthly_summary", "fact_account_events", "fact_risk_assessments",
            "compliance_test_results"} <= {name for _, name in built}
    published = warehouse.publish_tables(spark, src, root)
    try:
        assert spark.table("gold.fact_account_events").count() == built["gold", "fact_account_events"] > 0
        assert sorted(published) == sorted(f"{layer}.{name}" for layer, name in built if layer != "bronze")
    finally:
        for layer in ("silver", "gold"):
            spark.sql(f"DROP DATABASE {layer} CASCADE")


def test_funnel_stages_show_what_each_step_loses(spark, tmp_path):
    from vaultline.plans import operations

    paid = {"scheduled_date": dt.date(2025, 1, 1), "actual_date": dt.date(2025, 1, 1), "scheduled_amount": 100}
    _tables(spark, str(tmp_path), loan_payments=[
        {"payment_id": 1, "scheduled_date": dt.date(2025, 1, 1), "scheduled_amount": 100}, {"payment_id": 2, "actual_amount": 50} | paid,
        {"payment_id": 3, "actual_amount": 100, "is_late": True} | paid, {"payment_id": 4, "actual_amount": 100, "is_late": False} | paid])
    got = operations.loan_payment_funnel(spark, str(tmp_path)).collect()
    assert [(r["payments"], r["payments_lost"], r["scheduled_amount_lost"]) for r in got] == [(4, None, None), (3, 1, 100), (2, 1, 100), (1, 1, 100)]


def test_an_export_looks_at_one_part_to_see_that_a_table_has_rows(spark, tmp_path):
    data, out = str(tmp_path / "d"), str(tmp_path / "csv")
    _tables(spark, data, merchants=[{"merchant_id": 1}])
    spark.range(400).select(F.col("id").alias("product_id")).repartition(8).write.mode("overwrite").parquet(f"{data}/products.parquet")
    # Also a table whose first parts have no rows is exported.
    spark.range(0, 100, 1, 8).where("id > 90").select(F.col("id").alias("branch_id")).write.mode("overwrite").parquet(f"{data}/branch_locations.parquet")
    context = spark.sparkContext
    context.setJobGroup("export", "export of made-up tables")
    try:
        got = warehouse.export_tables_csv(spark, data, out, ("products", "merchants", "branch_locations", "accounts"))
        known = context.statusTracker()
        first = known.getJobInfo(min(known.getJobIdsForGroup("export")))
        tasks = [known.getStageInfo(s).numTasks for s in first.stageIds]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert tasks == [1]
    assert [tuple(r) for r in got.collect()] == [("products", 400), ("merchants", 1), ("branch_locations", 9), ("accounts", 0)]
    assert sorted(os.listdir(out)) == ["branch_locations", "merchants", "products"]
