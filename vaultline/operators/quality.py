"""Data-quality checks on tables.

Each check returns its violating rows (none means it passes); the report
jobs count them per rule and keep the violating rows for inspection.  Key
and relationship checks aggregate per key before they shuffle or join, so a
key that holds a third of all rows becomes a single row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.operators.silver import required_present
from vaultline.session import dataset_root
from vaultline.sources.raw import RawTables
from vaultline.sources.stored import read_table, table_exists, write_table


# Distinct keys that are few enough to be sent to every task: some 50 MB as a hash table.
FEW_KEYS = 1_000_000


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Distinct keys for a join; few ones, counted first, go to every task, so the other side is not shuffled."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def rows_with_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Whole rows of ``df`` that hold one of the distinct ``keys``."""
    return df.join(sent_if_few(keys), keys.columns, "left_semi")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def duplicated_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Non-NULL key values that occur more than once, with their row count."""
    nn = None
    for c in cols:
        cond = F.col(c).isNotNull()
        nn = cond if nn is None else nn & cond
    return df.where(nn).groupBy(*cols).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def check_unique(df: DataFrame, *cols: str) -> DataFrame:
    """Rows whose non-NULL key occurs more than once."""
    return rows_with_keys(df, duplicated_keys(df, *cols).select(*cols))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Non-NULL values outside the accepted list (exact, case-sensitive)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def orphan_keys(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child keys with no parent, with the number of child rows holding each."""
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
    return keys.join(parent.select(F.col(key).alias(col)).where(F.col(col).isNotNull()), col, "left_anti")


def orphans_of_large_parent(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """``orphan_keys`` for a parent that is much larger than the child.

    The child's keys, counted first, filter the scan of the parent, so the parent is not shuffled as long as they are few.
    """
    keys = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("rows"))
    found = rows_with_keys(parent.select(key), keys.select(F.col(col).alias(key))).distinct()
    return keys.join(found.withColumnRenamed(key, col), col, "left_anti")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    return rows_with_keys(child, orphan_keys(child, col, parent, key).select(col))


def check_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Non-NULL values outside the inclusive range."""
    return df.where(F.col(col).isNotNull() & ((F.col(col) < lo) | (F.col(col) > hi)))


def check_expression(df: DataFrame, predicate: Column, where: Column | None = None) -> DataFrame:
    """Rows (within an optional filter) where the predicate is false; an unknown one (NULL) is no violation."""
    d = df.where(where) if where is not None else df
    return d.where(~predicate)


def check_recency(df: DataFrame, col: str, max_age_hours: float, as_of) -> DataFrame:
    """One row when the newest value up to ``as_of`` is older than ``max_age_hours`` (or missing); else none."""
    newest = df.where(F.col(col) <= C.as_of_ts(as_of)).agg(F.max(col).alias("newest"))
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), C.as_of_ts(as_of)) / 3.6e9
    return newest.where(F.col("newest").isNull() | (age > max_age_hours))


# Rules applied by run_quality_tests: (table, column, test, argument).
QUALITY_RULES = [
    ("customers", "customer_id", "not_null", None), ("customers", "customer_id", "unique", None),
    ("accounts", "account_id", "not_null", None), ("accounts", "account_id", "unique", None),
    ("merchants", "merchant_id", "not_null", None), ("merchants", "merchant_id", "unique", None),
    ("fraud_alerts", "alert_id", "not_null", None), ("fraud_alerts", "alert_id", "unique", None),
    ("customer_interactions", "interaction_id", "not_null", None),
    ("customer_interactions", "interaction_id", "unique", None),
    ("loan_payments", "payment_id", "not_null", None), ("loan_payments", "payment_id", "unique", None),
    ("bank_transactions", "transaction_id", "not_null", None), ("bank_transactions", "transaction_id", "unique", None),
    ("bank_transactions", "account_id", "relationships", ("accounts", "account_id")),
    ("bank_transactions", "merchant_id", "relationships", ("merchants", "merchant_id")),
    ("accounts", "customer_id", "relationships", ("customers", "customer_id")),
    ("fraud_alerts", "transaction_id", "relationships", ("bank_transactions", "transaction_id")),
    ("bank_transactions", "channel", "accepted_values", ["Online", "Mobile", "ATM", "Branch", "POS"]),
    ("accounts", "account_status", "accepted_values", ["Active", "Dormant", "Closed"]),
    ("customers", "credit_score", "range", (300, 850)),
]


# Rules applied by run_compliance_tests, in the same form.  An expression states what a value must fulfil.
COMPLIANCE_RULES = [
    ("account_events", "account_id", "relationships", ("accounts", "account_id")),
    ("account_events", "customer_id", "relationships", ("customers", "customer_id")),
    ("account_events", "product_id", "relationships", ("products", "product_id")),
    ("risk_assessments", "customer_id", "relationships", ("customers", "customer_id")),
    ("risk_assessments", "risk_score", "expression", "risk_score BETWEEN 0 AND 1"),
    ("risk_assessments", "transaction_volume_last_90d", "expression", "transaction_volume_last_90d >= 0"),
    ("regulatory_reports", "customer_id", "relationships", ("customers", "customer_id")),
    ("regulatory_reports", "account_id", "relationships", ("accounts", "account_id")),
    ("regulatory_reports", "transaction_id", "relationships", ("bank_transactions", "transaction_id")),
    ("regulatory_reports", "original_report_id", "relationships", ("regulatory_reports", "report_id")),
    ("regulatory_reports", "amount_reported", "expression", "amount_reported >= 0"),
    ("regulatory_reports", "penalty_amount", "expression", "penalty_amount >= 0"),
    ("bank_transactions", "transaction_date", "recency", 24),
]
LARGE_PARENTS = {"bank_transactions"}
ROW_TESTS = ("not_null", "accepted_values", "range", "expression")


def _row_rule(col: str, test: str, arg) -> Column:
    """The failing-row condition of a row-level rule."""
    c = F.col(col)
    if test == "not_null":
        return c.isNull()
    if test == "accepted_values":
        return c.isNotNull() & ~c.isin(*arg)
    if test == "range":
        return c.isNotNull() & ((c < arg[0]) | (c > arg[1]))
    return ~F.expr(arg)


class RuleSet:
    """Declared rules over the tables of one input folder.

    ``parent`` gives the rows that a foreign key may point to, by table name; a
    relationship with a table of ``large_parents`` filters the parent by the child's keys.
    """

    def __init__(self, src: RawTables, rules: list[tuple], as_of=None, parent: Callable[[str], DataFrame] | None = None,
                 large_parents: set[str] = frozenset()) -> None:
        self.src, self.rules, self.as_of = src, rules, as_of
        self.parent, self.large_parents = parent or src.table, large_parents

    def _orphans(self, table: str, col: str, arg: tuple[str, str]) -> DataFrame:
        find = orphans_of_large_parent if arg[0] in self.large_parents else orphan_keys
        return find(self.src.table(table), col, self.parent(arg[0]), arg[1])

    def violations(self, table: str, col: str, test: str, arg) -> DataFrame:
        """The violating rows of one rule."""
        df = self.src.table(table)
        if test in ROW_TESTS:
            return df.where(_row_rule(col, test, arg))
        if test == "unique":
            return check_unique(df, col)
        if test == "relationships":
            return rows_with_keys(df, self._orphans(table, col, arg).select(col))
        if test == "recency":
            return check_recency(self.parent(table), col, arg, self.as_of)
        raise ValueError(f"unknown test {test}")

    def counts(self) -> DataFrame:
        """Failure count per rule: row-level rules of a table in one scan, key rules on per-key aggregates."""
        parts = []
        for table in dict.fromkeys(t for t, _, test, _ in self.rules if test in ROW_TESTS):
            row_rules = [(c, t, a) for tb, c, t, a in self.rules if tb == table and t in ROW_TESTS]
            one = self.src.table(table).agg(*[C.count_when(_row_rule(c, t, a)).alias(f"r{i}")
                                              for i, (c, t, a) in enumerate(row_rules)])
            rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.lit(t).alias("test"), F.col(f"r{i}").cast("bigint").alias("failures"))
                             for i, (c, t, a) in enumerate(row_rules)])
            parts.append(one.select(F.inline(rows)))
        for table, col, test, arg in self.rules:
            if test == "unique":
                n = duplicated_keys(self.src.table(table), col).agg(F.count("*").cast("bigint").alias("failures"))
            elif test == "relationships":
                n = self._orphans(table, col, arg).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures"))
            elif test == "recency":
                # Only the last hours are read, as the filter reaches the scan.
                recent = F.col(col).between(C.instant_before(self.as_of, hours=arg), C.as_of_ts(self.as_of))
                n = self.parent(table).where(recent).agg(F.when(F.count("*") > 0, 0).otherwise(1).cast("bigint").alias("failures"))
            else:
                continue
            parts.append(n.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                  F.lit(test).alias("test"), "failures"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self, spark: SparkSession, root: str, keep_violations: bool = True) -> DataFrame:
        """One row per rule with its failures; violating rows are kept in a table per rule under ``root``."""
        counts_path = os.path.join(root, "_counts")
        write_table(self.counts(), counts_path)
        counts = read_table(spark, counts_path)
        if keep_violations:
            # The failing rules are a short list (at most one row per declared rule).
            failing = {(r["table_name"], r["column_name"], r["test"])
                       for r in counts.where(F.col("failures") > 0).collect()}
            for table, col, test, arg in self.rules:
                path = os.path.join(root, f"{table}__{col}__{test}")
                if (table, col, test) in failing:
                    write_table(self.violations(table, col, test, arg), path)
                elif table_exists(spark, path):
                    write_table(read_table(spark, path).limit(0), path)
        order = F.array_position(F.array(*[F.lit(f"{t}|{c}|{x}") for t, c, x, _ in self.rules]),
                                 F.concat_ws("|", "table_name", "column_name", "test"))
        return counts.orderBy(order).select("table_name", "column_name", "test", "failures")


def run_quality_tests(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None,
                      keep_violations: bool = True) -> DataFrame:
    """Run the declared rules on the raw tables; one row per rule with its failure count.

    Not null counts NULL rows; unique counts distinct non-NULL values
    occurring more than once; relationships count child rows whose non-NULL
    key has no parent; accepted values and ranges count non-NULL rows
    outside.  Counts come from one scan per table plus one aggregate per key
    rule.  With ``keep_violations``, the violating rows of every failing rule
    are written to ``<root>/quality/<table>__<column>__<test>``; a rule that
    passes again leaves an empty table there.
    """
    root = os.path.join(dataset_root(spark, data_dir, warehouse_dir), "quality")
    return RuleSet(RawTables(spark, data_dir), QUALITY_RULES).report(spark, root, keep_violations)


def run_compliance_tests(spark: SparkSession, data_dir: str, as_of=None, warehouse_dir: str | None = None) -> DataFrame:
    """Run the declared rules on events, assessments, reports and the transactions' freshness; one row per rule.

    Relationships count rows whose key has no parent among the cleaned rows: a customer
    without an e-mail or a transaction without an account is no parent.  Expressions count values
    that break the rule, NULL aside.  Recency is 0 if a transaction lies within the 24 hours up to
    ``as_of``, else 1.  Violating rows are kept in ``<root>/compliance_tests/<table>__<column>__<test>``.
    """
    src = RawTables(spark, data_dir)
    cleaned = lambda name: src.table(name).where(required_present(name))
    root = os.path.join(dataset_root(spark, data_dir, warehouse_dir), "compliance_tests")
    return RuleSet(src, COMPLIANCE_RULES, as_of, cleaned, LARGE_PARENTS).report(spark, root)


# Loaded-at column of each table graded by the freshness check.
FRESHNESS_COLUMNS = {
    "bank_transactions": "transaction_date",
    "fraud_alerts": "alert_date",
    "customer_interactions": "interaction_date",
    "credit_applications": "application_date",
}


def source_freshness(tables: dict[str, DataFrame], columns: dict[str, str], as_of, warn_after: float = 24.0,
                     error_after: float = 48.0) -> DataFrame:
    """Pass, warn or error per table from the age of its newest loaded-at value."""
    parts = []
    for name, df in tables.items():
        g = df.agg(F.max(F.col(columns[name]).cast("timestamp_ntz")).alias("max_loaded_at"))
        age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), C.as_of_ts(as_of)) / 3.6e9
        status = (F.when(F.col("max_loaded_at").isNull(), "error").when(age <= warn_after, "pass")
                  .when(age <= error_after, "warn").otherwise("error"))
        parts.append(g.select(F.lit(name).alias("table_name"), "max_loaded_at", age.cast("double").alias("age_hours"),
                              status.alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_freshness_check(spark: SparkSession, data_dir: str, as_of=None, warn_after: float = 24.0,
                           error_after: float = 48.0) -> DataFrame:
    """Grade each raw table pass, warn or error from the age of its newest row at ``as_of``."""
    src = RawTables(spark, data_dir)
    tables = {n: src.table(n) for n in FRESHNESS_COLUMNS}
    return source_freshness(tables, FRESHNESS_COLUMNS, as_of, warn_after, error_after)


def key_quality_summary_of(df: DataFrame, name: str, key: str, updated: str) -> DataFrame:
    """Rows, distinct non-NULL keys, duplicates (rows - distinct, so NULL keys count), NULL keys, last update."""
    g = df.agg(F.count("*").alias("total_rows"), F.count_distinct(key).alias("distinct_keys"),
               C.count_when(F.col(key).isNull()).alias("null_keys"),
               F.max(F.col(updated).cast("timestamp_ntz")).alias("last_updated"))
    return g.select(F.lit(name).alias("table_name"), "total_rows", "distinct_keys",
                    (F.col("total_rows") - F.col("distinct_keys")).alias("duplicate_rows"), "null_keys", "last_updated")


# (table, key, update column) profiled by key_quality_summary.
KEY_PROFILES = [
    ("bank_transactions", "transaction_id", "transaction_date"),
    ("customer_interactions", "interaction_id", "interaction_date"),
    ("customers", "customer_id", "signup_date"),
    ("accounts", "account_id", "open_date"),
]


def key_quality_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Key profile per table: rows, distinct keys, duplicates, NULL keys and latest update."""
    src = RawTables(spark, data_dir)
    parts = [key_quality_summary_of(src.table(t), t, k, u) for t, k, u in KEY_PROFILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
