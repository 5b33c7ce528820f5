"""Descriptive analytics: portfolio overviews, distributions and trends.

Each job reads the raw tables of ``data_dir``, applies the cleaning rule of
each source it needs, and returns a small result DataFrame.  Aggregations run
partial-then-final (map-side combine), so a channel or category holding a
third of all rows costs one partial row per task, not a hot reducer.
Shares are taken over the already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def _whole():
    """A window over the whole (already aggregated, small) result."""
    return Window.partitionBy()


def _share(count_col: str = "n") -> F.Column:
    """Percent of the whole result held by each row (result is small)."""
    return F.col(count_col) / F.sum(count_col).over(_whole()) * 100.0


def customer_overview(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: customers by activity, segment and churn risk, with averages."""
    c = common.customers(RawTables(spark, data_dir))
    seg = F.trim("customer_segment")
    return c.agg(
        F.count("*").alias("total_customers"),
        C.count_when(F.col("is_active")).alias("active_customers"),
        C.count_when(seg == "Mass Market").alias("mass_market"),
        C.count_when(seg == "Affluent").alias("affluent"),
        C.count_when(seg == "Premium").alias("premium"),
        C.count_when(seg == "Business").alias("business"),
        C.count_when(F.col("churn_risk_score") >= 0.6).alias("high_churn_customers"),
        C.money_sum("customer_lifetime_value").alias("total_clv"),
        C.dmean("customer_lifetime_value").alias("avg_clv"),
        C.dmean("annual_income").alias("avg_income"),
        F.avg(C.clamp_score()).cast("double").alias("avg_credit_score"),
        F.avg("churn_risk_score").alias("avg_churn_score"),
        F.avg(C.whole_months("signup_date", C.as_of_date(as_of))).cast("double").alias("avg_tenure_months"),
    )


def customer_by_segment(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count, share and mean value, income, score and tenure per segment."""
    c = common.customers(RawTables(spark, data_dir))
    g = c.groupBy(F.trim("customer_segment").alias("customer_segment")).agg(
        F.count("*").alias("customer_count"),
        C.dmean("customer_lifetime_value").alias("avg_clv"),
        C.dmean("annual_income").alias("avg_income"),
        F.avg(C.clamp_score()).cast("double").alias("avg_credit_score"),
        F.avg(C.whole_months("signup_date", C.as_of_date(as_of))).cast("double").alias("avg_tenure_months"),
    )
    return g.select(
        "customer_segment", "customer_count", _share("customer_count").alias("pct_of_total"),
        "avg_clv", "avg_income", "avg_credit_score", "avg_tenure_months",
    )


def _place_counts(c: DataFrame, keys: list) -> DataFrame:
    return c.groupBy(*keys).agg(
        F.count("*").alias("customer_count"),
        C.dmean("customer_lifetime_value").alias("avg_clv"),
        C.dmean("annual_income").alias("avg_income"),
        C.count_when(F.col("is_active")).alias("active_count"),
    )


def customer_by_age_group(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Count, share, mean value and income and active count per age group."""
    c = common.customers(RawTables(spark, data_dir))
    g = _place_counts(c, [C.age_group("age").alias("age_group")])
    return g.select("age_group", "customer_count", _share("customer_count").alias("pct_of_total"),
                    "avg_clv", "avg_income", "active_count")


def customer_by_geography(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The same measures per (state, city), with places normalised."""
    c = common.customers(RawTables(spark, data_dir))
    g = _place_counts(c, [F.upper(F.trim("state")).alias("state"), F.upper(F.trim("city")).alias("city")])
    return g.select("state", "city", "customer_count", _share("customer_count").alias("pct_of_total"),
                    "avg_clv", "avg_income", "active_count")


def customer_engagement_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per segment, means of each customer's 90-day activity and an engagement score.

    The level is read off the segment means, so it describes the typical
    customer of the segment.
    """
    src = RawTables(spark, data_dir)
    since = C.days_before(as_of, 90)
    t = common.transactions(src, ["customer_id", "transaction_date", "merchant_category", "channel"],
                            F.col("transaction_date") >= since)
    per_t = t.groupBy("customer_id").agg(
        F.count("*").alias("txns"),
        F.count_distinct(F.date_trunc("month", "transaction_date")).alias("months"),
        F.count_distinct("merchant_category").alias("categories"),
        F.count_distinct("channel").alias("channels"),
        C.count_when(F.col("channel").isin("Mobile", "Online")).alias("digital"),
    )
    per_i = common.interactions(src, F.col("interaction_date") >= since).groupBy("customer_id").agg(
        F.count("*").alias("contacts"), F.avg("satisfaction_rating").alias("satisfaction"))
    per_a = common.accounts(src).where(C.is_active_status()).groupBy("customer_id").agg(
        F.count("*").alias("products"))
    c = (
        common.customers(src).select("customer_id", "customer_segment")
        .join(per_t, "customer_id", "left").join(per_i, "customer_id", "left").join(per_a, "customer_id", "left")
        .fillna(0, ["txns", "months", "categories", "channels", "digital", "contacts", "satisfaction", "products"])
    )
    g = c.groupBy("customer_segment").agg(
        F.count("*").alias("customer_count"),
        F.avg("txns").alias("T"), F.avg("months").alias("M"), F.avg("categories").alias("Cat"),
        F.avg("channels").alias("Ch"), F.avg("satisfaction").alias("S"), F.avg("products").alias("P"),
        F.avg("contacts").alias("contacts"), F.avg("digital").alias("digital"),
        (C.count_when(F.col("channels") >= 2) / F.count("*") * 100.0).alias("multi_channel_pct"),
    )
    return g.select(
        "customer_segment", "customer_count",
        F.col("T").alias("avg_transactions_90d"), F.col("M").alias("avg_active_months"),
        F.col("Cat").alias("avg_categories"), F.col("Ch").alias("avg_channels"),
        C.pct("digital", "T").alias("digital_adoption_pct"),
        ((0.3 * F.col("T") + 10 * F.col("M") + 5 * F.col("Cat") + 15 * F.col("Ch") + 10 * F.col("S")
          + 10 * F.col("P")) / 1.5).alias("engagement_score"),
        F.when((F.col("T") >= 20) & (F.col("Ch") >= 2), "Highly Engaged")
        .when(F.col("T") >= 10, "Moderately Engaged")
        .when(F.col("T") >= 3, "Low Engagement").otherwise("Inactive").alias("engagement_level"),
        F.col("contacts").alias("avg_service_interactions"), F.col("S").alias("avg_satisfaction"),
        F.col("P").alias("avg_active_products"), "multi_channel_pct",
    )


def transaction_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row over all distinct transactions: volume, direction, channels, fraud."""
    t = common.transactions(RawTables(spark, data_dir), ["amount", "channel", "is_fraud", "is_international"])
    a = F.abs("amount")
    return t.agg(
        F.count("*").alias("total_transactions"),
        C.money_sum(a).alias("total_volume"),
        C.dmean(a).alias("avg_amount"),
        C.count_when(F.col("amount") < 0).alias("debit_count"),
        C.count_when(F.col("amount") >= 0).alias("credit_count"),
        C.count_when(F.col("channel") == "Online").alias("online_count"),
        C.count_when(F.col("channel") == "Mobile").alias("mobile_count"),
        C.count_when(F.col("channel") == "ATM").alias("atm_count"),
        C.count_when(F.col("channel") == "Branch").alias("branch_count"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
        C.money_sum(F.when(F.col("is_fraud"), a).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("fraud_amount"),
        C.pct(C.count_when(F.col("is_fraud")), F.count("*")).alias("fraud_rate"),
        C.count_when(a > 10000).alias("high_value_count"),
        C.count_when(F.col("is_international")).alias("international_count"),
    )


def transaction_by_channel(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per channel: count, share, volume, mean amount, customers and frauds."""
    t = common.transactions(RawTables(spark, data_dir), ["channel", "amount", "customer_id", "is_fraud"])
    g = t.groupBy("channel").agg(
        F.count("*").alias("transaction_count"),
        C.money_sum(F.abs("amount")).alias("total_volume"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
    )
    return g.select("channel", "transaction_count", _share("transaction_count").alias("pct_of_total"),
                    "total_volume", "avg_amount", "unique_customers", "fraud_count")


def transaction_by_category(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per named merchant category: count, share, volume, mean amount, customers."""
    t = common.transactions(RawTables(spark, data_dir), ["merchant_category", "amount", "customer_id"],
                            F.col("merchant_category").isNotNull())
    g = t.groupBy("merchant_category").agg(
        F.count("*").alias("transaction_count"),
        C.money_sum(F.abs("amount")).alias("total_volume"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return g.select("merchant_category", "transaction_count", _share("transaction_count").alias("pct_of_total"),
                    "total_volume", "avg_amount", "unique_customers")


def _latest(src: RawTables, as_of, period: Column, n: int) -> Column:
    """Keep transactions of the ``n`` latest periods with data.

    The periods are found from the dates alone, so that the scan of the other columns leaves out what is older.
    """
    known = F.col("transaction_date") <= C.as_of_ts(as_of)
    rows = src.transaction_fact if src.transaction_fact is not None else src.bank_transactions.where(F.col("account_id").isNotNull())
    starts = rows.where(known).select(period.alias("start")).distinct().orderBy(F.desc("start")).limit(n)
    first = starts.agg(F.min("start")).first()[0]
    return known if first is None else known & (F.col("transaction_date") >= F.expr(f"TIMESTAMP_NTZ '{first.isoformat()} 00:00:00'"))


def daily_transaction_trend(spark: SparkSession, data_dir: str, as_of=None, days: int = 365) -> DataFrame:
    """Per calendar date: count, volume, mean, customers, frauds; latest dates with data."""
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["transaction_date", "amount", "customer_id", "is_fraud"],
                            _latest(src, as_of, F.to_date("transaction_date"), days))
    g = t.groupBy(F.to_date("transaction_date").alias("txn_date")).agg(
        F.count("*").alias("transaction_count"),
        C.money_sum(F.abs("amount")).alias("total_volume"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
    )
    return g.orderBy(F.desc("txn_date")).limit(days)


def monthly_transaction_trend(spark: SparkSession, data_dir: str, as_of=None, months: int = 24) -> DataFrame:
    """Per calendar month: count, volume, mean, customers, frauds, fraud rate."""
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["transaction_date", "amount", "customer_id", "is_fraud"],
                            _latest(src, as_of, F.trunc("transaction_date", "month"), months))
    g = t.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        F.count("*").alias("transaction_count"),
        C.money_sum(F.abs("amount")).alias("total_volume"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        C.count_when(F.col("is_fraud")).alias("fraud_count"),
    )
    g = g.withColumn("fraud_rate", C.pct("fraud_count", "transaction_count"))
    return g.orderBy(F.desc("year_month")).limit(months)


def account_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: accounts by state, active balances, limits, utilisation, age, past due."""
    a = common.accounts(RawTables(spark, data_dir))
    active = C.is_active_status()
    age = C.whole_months("open_date", F.coalesce(F.col("close_date"), C.as_of_date(as_of)))
    g = a.agg(
        F.count("*").alias("total_accounts"),
        C.count_when(active).alias("active_accounts"),
        C.count_when(F.trim("account_status") == "Dormant").alias("dormant_accounts"),
        C.count_when(F.col("close_date").isNotNull()).alias("closed_accounts"),
        C.money_sum(F.when(active, F.col("current_balance")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("total_active_balance"),
        C.dmean(F.when(active, F.col("current_balance"))).alias("avg_active_balance"),
        C.money_sum(F.when(active & F.col("credit_limit").isNotNull(), F.col("credit_limit")).otherwise(F.lit(0).cast("decimal(18,2)")))
        .alias("total_credit_limit"),
        F.avg(F.when(active, common.utilization_pct())).alias("avg_utilization_pct"),
        F.avg(F.when(active, age)).cast("double").alias("avg_account_age_months"),
        C.count_when(common.past_due(as_of)).alias("past_due_accounts"),
    )
    return g.withColumn("past_due_rate", C.pct("past_due_accounts", "active_accounts"))


def account_by_product(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per product: accounts, share, active accounts and balance, customers."""
    src = RawTables(spark, data_dir)
    p = src.products.select("product_id", "product_name", F.upper(F.trim("category")).alias("category"))
    active = C.is_active_status()
    per = common.accounts(src).groupBy("product_id").agg(
        F.count("*").alias("account_count"),
        C.count_when(active).alias("active_accounts"),
        C.money_sum(F.when(active, F.col("current_balance")).otherwise(F.lit(0).cast("decimal(18,2)"))).alias("active_balance"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    # Aggregate first, then join the small product list: the join sees one row per product.
    g = per.join(p, "product_id")
    return g.select("product_id", "product_name", "category", "account_count",
                    _share("account_count").alias("pct_of_total"), "active_accounts", "active_balance",
                    "unique_customers")


_BAND_ORDER = ["Negative", "Zero", "Low", "Medium", "High", "Very High"]


def account_balance_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active accounts per balance band: count, share, sum, mean, min, max."""
    a = common.accounts(RawTables(spark, data_dir)).where(C.is_active_status())
    g = a.groupBy(C.balance_band("current_balance").alias("balance_category")).agg(
        F.count("*").alias("account_count"),
        C.money_sum("current_balance").alias("total_balance"),
        C.dmean("current_balance").alias("avg_balance"),
        F.min("current_balance").alias("min_balance"),
        F.max("current_balance").alias("max_balance"),
    )
    order = F.array_position(F.array(*[F.lit(b) for b in _BAND_ORDER]), F.col("balance_category")).cast("int")
    return g.select("balance_category", order.alias("band_order"), "account_count",
                    _share("account_count").alias("pct_of_total"), "total_balance", "avg_balance",
                    "min_balance", "max_balance").orderBy("band_order")


def product_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: products by premium flag and category, mean positive rate, mean fee."""
    p = RawTables(spark, data_dir).products.where(
        F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    cat = F.upper(F.trim("category"))
    return p.agg(
        F.count("*").alias("total_products"),
        C.count_when(F.col("is_premium")).alias("premium_products"),
        C.count_when(cat == "DEPOSIT").alias("deposit_products"),
        C.count_when(cat == "CREDIT").alias("credit_products"),
        C.count_when(cat == "LOAN").alias("loan_products"),
        C.count_when(cat == "INVESTMENT").alias("investment_products"),
        F.avg(F.when(F.col("interest_rate") > 0, F.col("interest_rate") * 100.0)).alias("avg_interest_rate_pct"),
        C.dmean("monthly_fee").alias("avg_monthly_fee"),
    )


def fraud_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: alert outcomes, recovery, resolution time and alert precision."""
    f = RawTables(spark, data_dir).fraud_alerts.where(F.col("alert_id").isNotNull())
    st = F.col("investigation_status")
    g = f.agg(
        F.count("*").alias("total_alerts"),
        C.count_when(st.isin("Resolved - Fraud", "Resolved - Legitimate", "False Positive")).alias("resolved_alerts"),
        C.count_when(st == "Resolved - Fraud").alias("confirmed_fraud"),
        C.count_when(st == "False Positive").alias("false_positives"),
        C.count_when(st.isin("Open", "Under Review")).alias("open_alerts"),
        C.money_sum("amount_recovered").alias("total_recovered"),
        F.avg(C.elapsed_days("alert_date", "resolution_date")).cast("double").alias("avg_resolution_days"),
    )
    return g.select(
        "*",
        C.pct("confirmed_fraud", "resolved_alerts").alias("confirmation_rate"),
        C.pct("false_positives", "total_alerts").alias("false_positive_rate"),
    )


def loan_payment_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row: full, late and missed payments, sums and rates, future rows excluded."""
    p = RawTables(spark, data_dir).loan_payments.where(
        F.col("payment_id").isNotNull() & (F.col("scheduled_date") < C.as_of_date(as_of)))
    g = p.agg(
        F.count("*").alias("total_payments"),
        C.count_when(F.col("actual_amount") >= F.col("scheduled_amount")).alias("full_payments"),
        C.count_when(F.col("is_late")).alias("late_payments"),
        C.count_when(F.col("actual_date").isNull()).alias("missed_payments"),
        C.money_sum("scheduled_amount").alias("total_scheduled"),
        C.money_sum("actual_amount").alias("total_paid"),
        C.money_sum("late_fee").alias("total_late_fees"),
        C.money_sum("outstanding_balance").alias("total_outstanding"),
    )
    return g.select("*", C.pct("late_payments", "total_payments").alias("late_rate"),
                    C.pct("missed_payments", "total_payments").alias("missed_rate"))
