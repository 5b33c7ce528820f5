"""Warehouse build jobs: bronze load, silver cleaning, dimensions, facts,
CSV export and the full nightly build.

Tables are written as Parquet under the input's folder in the warehouse (``session.dataset_root``):
``<root>/bronze/<table>``, ``<root>/silver/<table>``, ``<root>/gold/<table>``.
Each load replaces the table it owns without touching the files that others may be
reading; the transaction fact is partitioned by month so that month filters prune files.  Jobs return one small status row
per table they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import dimensions as D
from vaultline.operators import facts as FT
from vaultline.operators.silver import CLEANERS, required_present
from vaultline.session import dataset_root, register_transaction_fact, registered_transaction_fact
from vaultline.sources.raw import (
    ALL_TABLES,
    CSV_OPTIONS,
    RAW_TABLES,
    read_delivery,
    read_raw,
    schema_matches,
    schema_of,
    table_path,
)
from vaultline.sources.stored import (
    append_batch,
    folders,
    publish_table,
    read_table,
    stored_rows,
    table_exists,
    write_table,
)

LAYERS = ("bronze", "silver", "gold")


def layer_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def _status(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_raw_layer(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, fmt: str = "parquet",
                   tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Read each raw extract (Parquet, or folders of CSV files) with its declared schema and store it unchanged
    as a bronze table; columns that a delivery adds are kept."""
    root = dataset_root(spark, data_dir, warehouse_dir)
    rows = []
    for name in tables:
        ok = schema_matches(spark, data_dir, name, fmt)
        raw = read_delivery(spark, data_dir, name, fmt)
        path = layer_path(root, "bronze", name)
        write_table(raw, path)
        rows.append((name, raw.count(), read_table(spark, path).count(), ok))
    return _status(spark, rows, "table_name string, rows_read bigint, rows_written bigint, schema_ok boolean")


SILVER_PARTITIONS = {"bank_transactions": (["txn_year", "txn_month"], "transaction_id")}


def build_silver_layer(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None,
                       tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Clean every bronze table into its silver table; report rows in and out per table.

    Batches appended to bronze are included.  A table that was never loaded is cleaned from its raw extract.
    Silver transactions are partitioned by year and month of the transaction date.
    """
    root = dataset_root(spark, data_dir, warehouse_dir)
    rows = []
    for name in tables:
        bronze = layer_path(root, "bronze", name)
        raw = read_table(spark, bronze) if table_exists(spark, bronze) else read_raw(spark, data_dir, name)
        counts = raw.agg(F.count("*").alias("n"), F.count(F.when(required_present(name), 1)).alias("kept")).first()
        path = layer_path(root, "silver", name)
        parts, cluster = SILVER_PARTITIONS.get(name, (None, None))
        write_table(CLEANERS[name](raw, as_of), path, parts, cluster)
        rows.append((name, int(counts["n"]), stored_rows(spark, path)))
    return _status(spark, rows, "table_name string, rows_in bigint, rows_out bigint")


def _silver(spark: SparkSession, root: str, data_dir: str, name: str, as_of) -> DataFrame:
    """A stored silver table, or the cleaning rule applied on the fly when none is stored."""
    path = layer_path(root, "silver", name)
    if table_exists(spark, path):
        return read_table(spark, path)
    return CLEANERS[name](read_raw(spark, data_dir, name), as_of)


def dimension_frames(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> dict[str, DataFrame]:
    root = root or dataset_root(spark, data_dir)

    def s(n: str) -> DataFrame:
        return _silver(spark, root, data_dir, n, as_of)

    return {
        "dim_customer": D.dim_customer(s("customers"), as_of),
        "dim_account": D.dim_account(s("accounts"), as_of),
        "dim_product": D.dim_product(s("products"), as_of),
        "dim_merchant": D.dim_merchant(s("merchants"), as_of),
        "dim_date": D.dim_date(spark),
        "dim_location": D.dim_location(s("branch_locations"), as_of),
        "dim_campaign": D.dim_campaign(s("marketing_campaigns"), as_of),
        "dim_agent": D.dim_agent(s("customer_interactions"), as_of),
    }


def build_dimensions(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Write the eight dimensions; report rows per dimension."""
    root = dataset_root(spark, data_dir, warehouse_dir)
    rows = []
    for name, df in dimension_frames(spark, data_dir, as_of, root).items():
        path = layer_path(root, "gold", name)
        write_table(df, path)
        rows.append((name, read_table(spark, path).count()))
    return _status(spark, rows, "dimension_name string, row_count bigint")


def fact_frames(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> dict[str, DataFrame]:
    root = root or dataset_root(spark, data_dir)

    def s(n: str) -> DataFrame:
        return _silver(spark, root, data_dir, n, as_of)

    return {
        "fact_transactions": FT.fact_transactions(s("bank_transactions"), as_of),
        "fact_loan_payments": FT.fact_loan_payments(s("loan_payments"), as_of),
        "fact_fraud_alerts": FT.fact_fraud_alerts(s("fraud_alerts"), as_of),
        "fact_credit_applications": FT.fact_credit_applications(s("credit_applications"), as_of),
        "fact_customer_interactions": FT.fact_customer_interactions(s("customer_interactions"), as_of),
        "fact_customer_segment_history": FT.fact_customer_segment_history(s("customer_segments_history"), as_of),
        "fact_marketing_campaigns": FT.fact_marketing_campaigns(s("marketing_campaigns"), as_of),
    }


FACT_PARTITIONS = {"fact_transactions": ["year_month"]}


def build_fact_tables(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Full rebuild of the seven facts; the transaction fact is partitioned by month."""
    root = dataset_root(spark, data_dir, warehouse_dir)
    rows = []
    for name, df in fact_frames(spark, data_dir, as_of, root).items():
        path = layer_path(root, "gold", name)
        write_table(df, path, FACT_PARTITIONS.get(name))
        rows.append((name, stored_rows(spark, path)))
    return _status(spark, rows, "fact_name string, row_count bigint")


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an exported table back with its declared schema and the export's CSV options."""
    return spark.read.schema(schema_of(name)).options(**CSV_OPTIONS).csv(path)


def export_tables_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      tables: tuple[str, ...] = ("customers", "accounts", "bank_transactions")) -> DataFrame:
    """Write each listed raw table to a folder of header-bearing CSV files, replacing earlier exports.

    Fields are quoted the usual way (a quote inside a field is doubled, so
    text with separators, quotes or line breaks survives); NULL is an empty
    field, an empty string is written as ``""``, surrounding spaces are kept,
    timestamps and dates in ISO form.  An empty table writes no folder; if an earlier export is there, header-only
    files replace it.  The count is read back with the table's schema.
    """
    root = out_dir or os.path.join(dataset_root(spark, data_dir), "exports")
    rows = []
    for name in tables:
        df = read_raw(spark, data_dir, name)
        path = os.path.join(root, name)
        # One row tells that a table is not empty; isEmpty() would start a task for each part of the scan.
        if not df.select(df.columns[0]).take(1) and not table_exists(spark, path, "text"):
            rows.append((name, 0))
            continue
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        rows.append((name, read_csv_export(spark, path, name).count()))
    return _status(spark, rows, "table_name string, rows_written bigint")


def build_warehouse(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Full nightly build in dependency order: bronze, silver, dimensions, facts, every analytics
    table, then the data tests.  Returns one row per table written: layer, table and rows.

    Compliance, event and economic extracts are optional; without one, the tables built from it are left out.
    """
    from vaultline.operators import economics, events, incremental, quality
    from vaultline.plans import supervision
    from vaultline.plans.catalog import OPTIONAL_EXTRACTS, analytics_jobs, run_job

    root = dataset_root(spark, data_dir, warehouse_dir)
    delivered = tuple(t for t in ALL_TABLES if t in RAW_TABLES or table_exists(spark, table_path(data_dir, t)))
    rows: list[tuple] = []
    for r in load_raw_layer(spark, data_dir, root, tables=delivered).collect():
        rows.append(("bronze", r["table_name"], r["rows_written"]))
    for r in build_silver_layer(spark, data_dir, as_of, root, delivered).collect():
        rows.append(("silver", r["table_name"], r["rows_out"]))
    for r in build_dimensions(spark, data_dir, as_of, root).collect():
        rows.append(("gold", r["dimension_name"], r["row_count"]))
    for r in build_fact_tables(spark, data_dir, as_of, root).collect():
        rows.append(("gold", r["fact_name"], r["row_count"]))
    # The other jobs read the fact just written: one row per transaction, no de-duplication shuffle per job.
    previous = registered_transaction_fact(spark, data_dir)
    register_transaction_fact(spark, data_dir, layer_path(root, "gold", "fact_transactions"))
    try:
        for name, build, needed in (("fact_account_daily_snapshot", incremental.daily_account_snapshot, "accounts"),
                                    ("fact_customer_monthly_summary", incremental.monthly_customer_summary, "bank_transactions"),
                                    ("fact_account_events", events.build_account_event_facts, "account_events"),
                                    ("dim_economic_indicators", economics.build_economic_dimension, "economic_indicators")):
            if needed in delivered:
                rows.append(("gold", name, build(spark, data_dir, as_of=as_of, warehouse_dir=root).count()))
        if {"regulatory_reports", "risk_assessments"} <= set(delivered):
            for r in supervision.build_compliance_facts(spark, data_dir, as_of, root).collect():
                rows.append(("gold", r["fact_name"], r["row_count"]))
        for name, job in analytics_jobs().items():
            if OPTIONAL_EXTRACTS.get(name, "accounts") in delivered:
                path = layer_path(root, "gold", f"analytics_{name}")
                write_table(run_job(job, spark, data_dir, as_of), path)
                rows.append(("gold", f"analytics_{name}", read_table(spark, path).count()))
    finally:
        register_transaction_fact(spark, data_dir, previous)
    results = {"data_test_results": quality.run_quality_tests(spark, data_dir, root)}
    if delivered == ALL_TABLES:
        results["compliance_test_results"] = quality.run_compliance_tests(spark, data_dir, as_of, root)
    for name, tests in results.items():
        write_table(tests, layer_path(root, "gold", name))
        rows.append(("gold", name, tests.count()))
    return _status(spark, rows, "layer string, table_name string, row_count bigint")


def publish_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> list[str]:
    """Make all stored silver and gold tables known to Spark's catalogue as ``silver.<table>`` and ``gold.<table>``.

    Run it again after a build: each name then moves to the new table in one step.
    """
    root = dataset_root(spark, data_dir, warehouse_dir)
    published = []
    for layer in ("silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        for table in folders(spark, os.path.join(root, layer)):
            if table_exists(spark, layer_path(root, layer, table)):
                publish_table(spark, f"{layer}.{table}", layer_path(root, layer, table))
                published.append(f"{layer}.{table}")
    return published


def publish_views(spark: SparkSession, data_dir: str, names: list[str] | None = None, as_of=None) -> list[str]:
    """Register analytics results as temporary views for ad-hoc ``spark.sql`` (evaluated when read)."""
    from vaultline.plans.catalog import analytics_jobs, run_job

    jobs = analytics_jobs()
    chosen = names or list(jobs)
    for n in chosen:
        run_job(jobs[n], spark, data_dir, as_of).createOrReplaceTempView(n)
    return chosen
