"""Inputs shared by the analytics: the valid rows of each source and the
per-customer and per-account aggregates several analyses join.

Each source is aggregated to one row per customer (or account) on its own
before any join, so a customer's many transactions never multiply their
accounts' balances.  Transactions are delivered with some identical copies;
``transactions`` drops them with one shuffle after the filters and the
column selection, so the shuffle carries only what the job
reads and the filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.sources.raw import RawTables


def transactions(src: RawTables, cols: list[str], where: Column | None = None) -> DataFrame:
    """Distinct transactions with an account, reduced to ``cols``.

    When the session has a transaction fact registered for the folder
    (``session.register_transaction_fact``), it is read directly: it already
    holds one row per id, so no de-duplication shuffle is needed.  Columns that
    the fact leaves out, such as the device, come from the delivered rows.
    """
    keep = list(dict.fromkeys(["transaction_id", *cols]))
    fact = src.transaction_fact
    if fact is not None and set(keep) <= set(fact.columns):
        f = fact.where(where) if where is not None else fact
        return f.select(*keep)
    t = src.bank_transactions.where(F.col("account_id").isNotNull())
    if where is not None:
        t = t.where(where)
    # Copies of a transaction are identical rows, so a distinct over the kept
    # columns (which include the id) is the same as a distinct over the id,
    # and it stays a hash aggregate even with string columns.
    return t.select(*keep).distinct()


def customers(src: RawTables) -> DataFrame:
    """Customers with an id and an e-mail (the cleaning rule for customers)."""
    return src.customers.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())


def interactions(src: RawTables, where: Column | None = None) -> DataFrame:
    """Interactions with an id; exact repeats count as stored."""
    i = src.customer_interactions.where(F.col("interaction_id").isNotNull())
    return i.where(where) if where is not None else i


def accounts(src: RawTables) -> DataFrame:
    return src.accounts.where(F.col("account_id").isNotNull())


def past_due(as_of) -> Column:
    """Payment due before the as_of date with a minimum payment owed."""
    return C.flag((F.col("payment_due_date") < C.as_of_date(as_of)) & (F.col("minimum_payment") > 0))


def utilization_pct() -> Column:
    """|balance| / limit * 100 where a positive limit exists, else NULL."""
    return F.when(
        F.col("credit_limit") > 0,
        F.abs(F.col("current_balance")).cast("double") / F.col("credit_limit").cast("double") * 100.0,
    )


def customer_txn_activity(src: RawTables, as_of, days: int = 90) -> DataFrame:
    """Per customer over the last ``days`` (on the date): count, volume, categories."""
    t = transactions(
        src,
        ["customer_id", "amount", "merchant_category", "channel"],
        F.col("transaction_date") >= C.days_before(as_of, days),
    )
    return t.groupBy("customer_id").agg(
        F.count("*").alias("txn_count"),
        F.sum(F.abs("amount")).alias("txn_volume"),
        C.dmean(F.abs("amount")).alias("txn_mean"),
        F.count_distinct("merchant_category").alias("txn_categories"),
        F.count_distinct("channel").alias("txn_channels"),
    )


def customer_account_profile(src: RawTables, as_of) -> DataFrame:
    """Per customer: accounts, active accounts, their balance and past-due count."""
    a = accounts(src)
    active = C.is_active_status()
    return a.groupBy("customer_id").agg(
        F.count("*").alias("accounts"),
        C.count_when(active).alias("active_accounts"),
        F.sum(F.when(active, F.col("current_balance"))).alias("active_balance"),
        C.count_when(F.col("close_date").isNotNull()).alias("closed_accounts"),
        C.count_when(past_due(as_of)).alias("past_due_accounts"),
    )


def customer_service_profile(src: RawTables, as_of, days: int = 180) -> DataFrame:
    """Per customer over the last ``days``: contacts, negative and unresolved ones."""
    i = interactions(src, F.col("interaction_date") >= C.days_before(as_of, days))
    return i.groupBy("customer_id").agg(
        F.count("*").alias("contacts"),
        C.count_when(F.col("sentiment_score") < -0.2).alias("negative_contacts"),
        C.count_when(~F.col("resolved")).alias("unresolved_contacts"),
        F.avg("satisfaction_rating").alias("avg_satisfaction"),
    )


def loans(src: RawTables, as_of) -> DataFrame:
    """Per loan account: payment history scheduled before the as_of date."""
    p = src.loan_payments.where(
        F.col("payment_id").isNotNull() & (F.col("scheduled_date") < C.as_of_date(as_of))
    )
    return p.groupBy("account_id").agg(
        F.count("*").alias("payments"),
        C.count_when(F.col("is_late")).alias("late"),
        C.count_when(F.col("actual_date").isNull()).alias("missed"),
        F.avg("days_late").alias("mean_days_late"),
        F.max("days_late").alias("max_days_late"),
        F.sum("late_fee").alias("fees"),
        C.dmean("outstanding_balance").alias("mean_outstanding"),
        F.max_by("outstanding_balance", "scheduled_date").alias("latest_outstanding"),
        F.max_by("customer_id", "scheduled_date").alias("customer_id"),
    )
