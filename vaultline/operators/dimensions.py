"""Star-schema dimensions built from silver tables.

Surrogate keys are MD5 hashes of the natural key's text, so facts can derive
their foreign keys from natural ids without a lookup join.  Where ids of two
kinds share one table (branches and ATMs in the location dimension) the kind
is part of the hashed text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 30)


def _with_validity(df: DataFrame, as_of) -> DataFrame:
    """Constant validity columns: these dimensions keep the current version only."""
    return df.withColumns({
        "valid_from": C.as_of_ts(as_of), "valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(True)})


def dim_customer(silver_customers: DataFrame, as_of) -> DataFrame:
    """One row per customer; the SSN is dropped, full name and age group added."""
    d = silver_customers.drop("ssn").withColumns({
        "customer_key": C.surrogate_key("customer_id"),
        "full_name": F.concat_ws(" ", "first_name", "last_name"),
        "age_group": C.age_group("age"),
    })
    return _with_validity(d, as_of)


def dim_account(silver_accounts: DataFrame, as_of) -> DataFrame:
    return _with_validity(silver_accounts.withColumn("account_key", C.surrogate_key("account_id")), as_of)


def dim_product(silver_products: DataFrame, as_of) -> DataFrame:
    return silver_products.withColumn("product_key", C.surrogate_key("product_id"))


def dim_merchant(silver_merchants: DataFrame, as_of) -> DataFrame:
    return silver_merchants.withColumn("merchant_key", C.surrogate_key("merchant_id"))


def dim_campaign(silver_campaigns: DataFrame, as_of) -> DataFrame:
    dur = F.col("duration_days")
    return silver_campaigns.withColumns({
        "campaign_key": C.surrogate_key("campaign_id"),
        "duration_category": F.when(dur < 7, "Short").when(dur < 30, "Medium").when(dur < 90, "Long")
        .otherwise("Extended"),
        "channel_group": C.channel_group(),
    })


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive (Sunday = 0)."""
    d = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day"))
    day = F.col("date_day")
    return d.select(
        C.surrogate_key(day).alias("date_key"), day,
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("week_of_year"), F.dayofmonth(day).alias("day_of_month"),
        F.dayofyear(day).alias("day_of_year"), C.weekday_sunday0(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"), F.date_format(day, "MMMM").alias("month_name"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        F.concat_ws("-", F.year(day), F.quarter(day)).alias("year_quarter"),
        C.is_weekend_day(day).alias("is_weekend"), (~C.is_weekend_day(day)).alias("is_weekday"),
        F.trunc(day, "month").alias("first_day_of_month"), F.last_day(day).alias("last_day_of_month"),
        F.trunc(day, "quarter").alias("first_day_of_quarter"), F.trunc(day, "year").alias("first_day_of_year"),
    )


def dim_location(silver_branches: DataFrame, as_of) -> DataFrame:
    """One row per branch; the key hashes the location kind with the id."""
    return silver_branches.withColumns({
        "location_key": C.surrogate_key(F.lit("BRANCH"), "branch_id"),
        "location_type": F.lit("Branch"),
    })


def dim_agent(silver_interactions: DataFrame, as_of) -> DataFrame:
    """Per service agent (case kept): contacts, durations, satisfaction, resolution and escalation."""
    g = silver_interactions.where(F.col("agent_id").isNotNull()).groupBy(F.trim("agent_id").alias("agent_id")).agg(
        F.count("*").alias("interaction_count"),
        F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"),
        F.avg(F.coalesce(F.col("satisfaction_rating"), F.lit(0))).cast("double").alias("avg_satisfaction"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        C.pct(C.count_when(F.col("resolved")), F.count("*")).alias("resolution_rate"),
        C.pct(C.count_when(F.col("escalated")), F.count("*")).alias("escalation_rate"),
    )
    s = F.col("avg_satisfaction")
    tier = (F.when(s >= 4.5, "Top Performer").when(s >= 4.0, "High Performer").when(s >= 3.5, "Average")
            .otherwise("Needs Improvement"))
    return g.select(C.surrogate_key("agent_id").alias("agent_key"), "*", tier.alias("tier"))
