"""Customer history and PII operators: type-2 validity intervals, derived
change reasons and a salted PII extract.

A customer's versions are ranked with ``functions.stats.group_ranks`` (a
range-partitioned sort), and the next or previous version is found by an
equi-join on (customer, rank + 1 or - 1), so no customer's history has to fit
in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.sources.raw import RawTables


def _ranked_versions(history: DataFrame, cols: list[str]) -> DataFrame:
    return stats.group_ranks(history.select("segment_history_id", "customer_id", "effective_date", *cols),
                             ["customer_id"], [F.col("effective_date"), F.col("segment_history_id")])


def close_validity_intervals(history: DataFrame) -> DataFrame:
    """Each version ends the day before the next begins; only the latest is current."""
    r = stats.neighbour(_ranked_versions(history, []), ["customer_id"], ["effective_date"], 1, "next_")
    return r.select(
        "segment_history_id", "customer_id", "effective_date",
        F.date_sub(F.col("next_effective_date"), 1).alias("valid_to"),
        (F.col("__rank") == F.col("__n") - 1).alias("is_current"),
        (F.col("__rank") + 1).cast("int").alias("version_number"))


def segment_history_intervals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Rebuild validity intervals of customer segment history, ignoring stored end dates and flags."""
    h = RawTables(spark, data_dir).customer_segments_history.where(F.col("customer_id").isNotNull())
    return close_validity_intervals(h)


DEFAULT_REASON = "Periodic Review, Model Update"


def change_reasons(history: DataFrame) -> DataFrame:
    """Up to two reasons per version from segment, tier and risk moves against the prior version."""
    cols = ["customer_segment", "loyalty_tier", "risk_segment"]
    history = stats.neighbour(_ranked_versions(history, cols), ["customer_id"], cols, -1, "prev_")
    seg, prev_seg = F.col("customer_segment"), F.col("prev_customer_segment")
    tier, prev_tier = F.col("loyalty_tier"), F.col("prev_loyalty_tier")
    risk, prev_risk = F.col("risk_segment"), F.col("prev_risk_segment")
    seg_changed = prev_seg.isNotNull() & (seg != prev_seg)
    seg_reason = F.when(seg_changed, F.when((prev_seg == "Mass Market") & (seg == "Affluent"), "Income Growth")
                        .when(prev_seg.isin("Affluent", "Premium") & (seg == "Mass Market"), "Balance Decline")
                        .when(seg == "Premium", "High Value Customer")
                        .when(seg == "Business", "Business Account Conversion"))
    up = C.tier_rank(tier) > C.tier_rank(prev_tier)
    down = C.tier_rank(tier) < C.tier_rank(prev_tier)
    tier_changed = prev_tier.isNotNull() & (tier != prev_tier)
    tier_reason = F.when(tier_changed & up, "Loyalty Upgrade").when(tier_changed & down, "Tier Downgrade")
    risk_changed = prev_risk.isNotNull() & (risk != prev_risk)
    risk_reason = F.when(risk_changed & (risk == "High"), "Risk Flag Triggered").when(
        risk_changed & (risk == "Low"), "Risk Assessment Improved")
    reasons = F.slice(F.array_compact(F.array(seg_reason, tier_reason, risk_reason)), 1, 2)
    derived = F.when(F.size(reasons) > 0, F.array_join(reasons, ", ")).otherwise(DEFAULT_REASON)
    return history.select("segment_history_id", "customer_id", derived.alias("derived_reason"))


def segment_change_reasons(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Derived change reasons for every segment-history version."""
    h = RawTables(spark, data_dir).customer_segments_history.where(F.col("customer_id").isNotNull())
    return change_reasons(h)


def anonymize_customers(customers: DataFrame, salt: str) -> DataFrame:
    """Customer extract with e-mail, phone and SSN replaced by salted one-way hashes."""
    ssn_digits = C.digits_only("ssn")
    return customers.select(
        "customer_id",
        C.anonymize_pii("email", "email", salt).alias("email_hash"),
        C.anonymize_pii("phone", "phone", salt).alias("phone_hash"),
        C.anonymize_pii("ssn", "ssn", salt).alias("ssn_hash"),
        F.when(F.col("ssn").isNotNull(), F.right(ssn_digits, F.lit(4))).alias("ssn_last4"),
        "city", "state")


PII_SALT_CONF = "vaultline.pii.salt"


def anonymize_customer_pii(spark: SparkSession, data_dir: str, salt: str | None = None) -> DataFrame:
    """Salted PII extract of the customers table; the salt defaults to the session's ``vaultline.pii.salt``."""
    s = salt if salt is not None else spark.conf.get(PII_SALT_CONF, "")
    if not s:
        logging.getLogger(__name__).warning("%s is not set: hashes of an unsalted extract can be looked up", PII_SALT_CONF)
    return anonymize_customers(RawTables(spark, data_dir).customers, s)
