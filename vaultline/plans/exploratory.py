"""Exploratory analytics: behaviour groups, time and seasonal patterns,
product co-holding, merchant spend, geography and account cohorts.

Transactions are reduced to one row per (customer) or per (merchant,
customer) before they meet the dimension tables: a marketplace merchant that
holds a large share of all rows becomes one row per distinct customer before
the join, so the join's skew is bounded by customers, not transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def customer_behavior_clusters(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active customers grouped by segment, age and income with activity shares and a score."""
    src = RawTables(spark, data_dir)
    cust = common.customers(src).where(F.col("is_active")).select(
        "customer_id", "customer_segment", C.age_group("age").alias("age_group"),
        C.income_bracket("annual_income").alias("income_bracket"))
    t = common.transactions(src, ["customer_id", "amount", "merchant_category", "channel", "transaction_date"],
                            F.col("transaction_date") >= C.days_before(as_of, 90))
    per_t = t.groupBy("customer_id").agg(
        F.count("*").alias("txns"),
        C.round_half_up(C.dmean(F.abs("amount")), 2).alias("txn_size"),
        F.count_distinct("merchant_category").alias("categories"),
        C.count_when(F.col("channel") == "Mobile").alias("mobile"),
        C.count_when(C.is_weekend_day("transaction_date")).alias("weekend"),
    )
    per_a = common.accounts(src).where(C.is_active_status()).groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.sum("current_balance").alias("balance"))
    per_i = common.interactions(src, F.col("interaction_date") >= C.days_before(as_of, 180)).groupBy(
        "customer_id").agg(F.count("*").alias("contacts"), F.avg("satisfaction_rating").alias("satisfaction"))
    c = (cust.join(per_t, "customer_id", "left").join(per_a, "customer_id", "left")
         .join(per_i, "customer_id", "left")
         .fillna(0, ["txns", "categories", "mobile", "weekend", "accounts", "contacts", "satisfaction"]))
    g = c.groupBy("customer_segment", "age_group", "income_bracket").agg(
        F.count("*").alias("customer_count"),
        F.avg("txns").alias("T"), F.avg("txn_size").alias("avg_transaction_size"),
        F.avg("categories").alias("avg_unique_categories"), F.avg("accounts").alias("A"),
        C.dmean("balance").alias("avg_total_balance"), F.avg("mobile").alias("mobile"),
        F.avg("weekend").alias("weekend"), F.avg("contacts").alias("avg_service_contacts"),
        F.avg("satisfaction").alias("S"),
    )
    return g.select(
        "customer_segment", "age_group", "income_bracket", "customer_count",
        F.col("T").alias("avg_transactions_90d"), "avg_transaction_size", "avg_unique_categories",
        F.col("A").alias("avg_accounts"), "avg_total_balance",
        C.pct("mobile", "T").alias("mobile_usage_pct"), C.pct("weekend", "T").alias("weekend_activity_pct"),
        "avg_service_contacts", F.col("S").alias("avg_satisfaction"),
        ((0.3 * F.col("T") + 10 * F.col("A") + 5 * F.col("S")) / 3).alias("engagement_score"),
    )


def transaction_time_patterns(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Ten years of transactions by weekday, hour, channel and category."""
    t = common.transactions(
        RawTables(spark, data_dir),
        ["transaction_date", "channel", "merchant_category", "amount", "customer_id", "is_fraud",
         "is_international"],
        F.col("transaction_date").between(C.years_before(as_of, 10), C.as_of_ts(as_of)))
    n = F.count("*")
    return t.groupBy(C.weekday_sunday0("transaction_date").alias("day_of_week"),
                     F.hour("transaction_date").alias("hour"), "channel", "merchant_category").agg(
        n.alias("txn_count"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
        C.pct(C.count_when(F.col("is_fraud")), n).alias("fraud_rate"),
        C.pct(C.count_when(F.abs("amount") > 10000), n).alias("high_value_rate"),
        C.pct(C.count_when(F.col("is_international")), n).alias("international_rate"),
    )


def product_cross_sell_patterns(spark: SparkSession, data_dir: str, as_of=None, min_customers: int = 10,
                                top: int = 100) -> DataFrame:
    """Product pairs held together in one customer's active accounts, with an affinity score.

    Means are over pairs of accounts.  Instead of pairing accounts, each
    customer's active accounts are first summarised per (product, age in
    months): count and balance sum.  Pairing those summaries gives the same
    sums (the newer account's age is the smaller of the two ages), while the
    rows per customer stay bounded by products x distinct ages, whatever the
    number of accounts a customer holds.
    """
    src = RawTables(spark, data_dir)
    prod = src.products.select("product_id").distinct()
    a = common.accounts(src).where(C.is_active_status()).join(prod, "product_id", "left_semi")
    h = a.groupBy("customer_id", "product_id",
                  C.whole_months("open_date", C.as_of_date(as_of)).alias("age")).agg(
        F.count("*").alias("n"), F.sum("current_balance").alias("bal"))
    x = h.select("customer_id", F.col("product_id").alias("product_a"), F.col("age").alias("age_a"),
                 F.col("n").alias("n_a"), F.col("bal").alias("bal_a"))
    y = h.select("customer_id", F.col("product_id").alias("product_b"), F.col("age").alias("age_b"),
                 F.col("n").alias("n_b"), F.col("bal").alias("bal_b"))
    p = x.join(y, "customer_id").where(F.col("product_a") < F.col("product_b"))
    pairs = F.col("n_a") * F.col("n_b")
    g = p.groupBy("product_a", "product_b").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum(pairs).alias("pairs"),
        F.sum(F.col("bal_a") * F.col("n_b") + F.col("bal_b") * F.col("n_a")).alias("combined"),
        F.sum(F.least("age_a", "age_b") * pairs).alias("age_sum"),
    ).where(F.col("customer_count") >= min_customers)
    avg_bal = C.safe_divide("combined", "pairs")
    g = g.select("product_a", "product_b", "customer_count", avg_bal.alias("avg_combined_balance"),
                 C.safe_divide("age_sum", "pairs").alias("avg_newer_account_age_months"))
    g = g.withColumn("affinity_score", F.col("customer_count") * F.log10(
        F.greatest(F.col("avg_combined_balance"), F.lit(0.0)) + 1))
    return g.orderBy(F.desc("affinity_score"), "product_a", "product_b").limit(top)


def merchant_spending_patterns(spark: SparkSession, data_dir: str, as_of=None, min_group: int = 50,
                               top: int = 200) -> DataFrame:
    """Ten years of spend by merchant group, category, region, segment and age group."""
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["merchant_id", "customer_id", "amount", "is_recurring"],
                            F.col("transaction_date").between(C.years_before(as_of, 10), C.as_of_ts(as_of)))
    # One row per (merchant, customer) before the joins: hot merchants shrink to their customers.
    mc = t.groupBy("merchant_id", "customer_id").agg(
        F.count("*").alias("n"), F.sum(F.abs("amount")).alias("spend"),
        C.count_when(F.col("is_recurring")).alias("recurring"))
    cat = F.upper(F.trim("category"))
    m = src.merchants.where(F.col("merchant_id").isNotNull() & F.col("merchant_name").isNotNull()).select(
        "merchant_id", cat.alias("category"), C.lookup(cat, C.MERCHANT_CATEGORY_GROUPS).alias("category_group"),
        C.lookup(F.col("state"), C.US_REGIONS).alias("region"))
    c = common.customers(src).select("customer_id", "customer_segment", C.age_group("age").alias("age_group"))
    j = mc.join(m, "merchant_id").join(c, "customer_id")
    keys = ["category_group", "category", "region", "customer_segment", "age_group"]
    g = j.groupBy(*keys).agg(
        F.sum("n").alias("transaction_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        C.money_sum("spend").alias("total_spend"),
        F.sum("recurring").alias("recurring"),
    ).where(F.col("transaction_count") >= min_group)
    g = g.select(*keys, "transaction_count", "unique_customers", "unique_merchants", "total_spend",
                 C.safe_divide("total_spend", "transaction_count").alias("avg_amount"),
                 C.safe_divide("transaction_count", "unique_customers").alias("transactions_per_customer"),
                 C.pct("recurring", "transaction_count").alias("recurring_pct"))
    return g.orderBy(F.desc("total_spend"), *keys).limit(top)


def credit_score_behavior_correlation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Active customers by score band, income and segment: spending, credit use and lateness."""
    src = RawTables(spark, data_dir)
    cust = common.customers(src).where(F.col("is_active")).select(
        "customer_id", "customer_segment", "annual_income", "signup_date",
        C.clamp_score("credit_score").alias("score"))
    t = common.transactions(src, ["customer_id", "amount"], F.col("transaction_date") >= C.days_before(as_of, 90))
    per_t = t.groupBy("customer_id").agg(
        F.count("*").alias("txns"),
        F.avg(F.abs("amount").cast("double")).alias("txn_size"),
        F.stddev_samp(F.abs("amount").cast("double")).alias("volatility"))
    per_a = common.accounts(src).groupBy("customer_id").agg(
        C.count_when(common.past_due(as_of)).alias("past_due"),
        F.avg(common.utilization_pct()).alias("util"),
        F.sum("current_balance").alias("balance"))
    lp = src.loan_payments.where(
        F.col("payment_id").isNotNull()
        & (F.col("scheduled_date") >= C.date_minus(as_of, 365)) & (F.col("scheduled_date") < C.as_of_date(as_of)))
    per_l = lp.groupBy("customer_id").agg(C.count_when(F.col("is_late")).alias("late"),
                                          C.count_when(F.col("actual_date").isNull()).alias("missed"))
    c = (cust.join(per_t, "customer_id", "left").join(per_a, "customer_id", "left")
         .join(per_l, "customer_id", "left").fillna(0, ["txns", "late", "missed", "past_due"]))
    return c.groupBy(C.credit_score_band("score").alias("credit_score_band"),
                     C.income_bracket("annual_income").alias("income_bracket"), "customer_segment").agg(
        F.count("*").alias("customer_count"),
        F.avg("score").cast("double").alias("avg_credit_score"),
        C.dmean("annual_income").alias("avg_annual_income"),
        F.avg("txns").cast("double").alias("avg_transactions"),
        F.avg("txn_size").alias("avg_transaction_size"),
        F.avg("volatility").alias("avg_volatility"),
        F.avg("util").alias("avg_credit_utilization_pct"),
        C.dmean("balance").alias("avg_total_balance"),
        F.avg("past_due").cast("double").alias("avg_past_due_accounts"),
        F.avg("late").cast("double").alias("avg_late_payments"),
        F.avg("missed").cast("double").alias("avg_missed_payments"),
        F.avg(C.whole_months("signup_date", C.as_of_date(as_of))).cast("double").alias("avg_tenure_months"),
    )


def geographic_clustering(spark: SparkSession, data_dir: str, as_of=None, top: int = 100) -> DataFrame:
    """Per (state, city): demographics, segment mix, recent transactions, balances, churn."""
    src = RawTables(spark, data_dir)
    cust = common.customers(src).select(
        "customer_id", F.upper(F.trim("state")).alias("state"), F.upper(F.trim("city")).alias("city"),
        C.clamp_score("credit_score").alias("score"), "annual_income", "customer_lifetime_value",
        "customer_segment", "churn_risk_score")
    t = common.transactions(src, ["customer_id", "amount"], F.col("transaction_date") >= C.days_before(as_of, 90))
    per_t = t.groupBy("customer_id").agg(F.count("*").alias("txns"), F.sum(F.abs("amount")).alias("volume"))
    per_a = common.accounts(src).where(C.is_active_status()).groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.sum("current_balance").alias("balance"))
    c = cust.join(per_t, "customer_id", "left").join(per_a, "customer_id", "left")
    g = c.groupBy("state", "city").agg(
        F.count("*").alias("customer_count"),
        F.avg("score").cast("double").alias("avg_credit_score"),
        C.dmean("annual_income").alias("avg_income"),
        C.dmean("customer_lifetime_value").alias("avg_clv"),
        C.pct(C.count_when(F.col("customer_segment") == "Premium"), F.count("*")).alias("premium_pct"),
        C.pct(C.count_when(F.col("customer_segment") == "Affluent"), F.count("*")).alias("affluent_pct"),
        F.coalesce(F.sum("txns"), F.lit(0)).cast("bigint").alias("txns_90d"),
        F.coalesce(C.money_sum("volume"), F.lit(0).cast("decimal(38,2)")).alias("volume_90d"),
        F.coalesce(F.sum("accounts"), F.lit(0)).cast("bigint").alias("total_accounts"),
        F.coalesce(C.money_sum("balance"), F.lit(0).cast("decimal(38,2)")).alias("total_balance"),
        (F.avg("churn_risk_score") * 100.0).alias("avg_churn_pct"),
    )
    g = g.select(
        "state", "city", "customer_count", "avg_credit_score", "avg_income", "avg_clv", "premium_pct",
        "affluent_pct", "txns_90d", "volume_90d",
        F.coalesce(C.safe_divide("volume_90d", "txns_90d"), F.lit(0.0)).alias("avg_txn_amount"),
        "total_accounts", "total_balance",
        F.coalesce(C.safe_divide("total_balance", "total_accounts"), F.lit(0.0)).alias("avg_balance_per_account"),
        "avg_churn_pct")
    return g.orderBy(F.desc("customer_count"), F.asc_nulls_last("state"), F.asc_nulls_last("city")).limit(top)


def _season(month):
    return (F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
            .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn"))


def seasonal_patterns(spark: SparkSession, data_dir: str, as_of=None, days: int = 730) -> DataFrame:
    """Two years of transactions by year, month, weekday and category, with season."""
    t = common.transactions(RawTables(spark, data_dir),
                            ["transaction_date", "merchant_category", "amount", "is_fraud"],
                            F.col("transaction_date") >= C.instant_before(as_of, days=days))
    g = t.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"),
                  C.weekday_sunday0("transaction_date").alias("day_of_week"), "merchant_category").agg(
        F.count("*").alias("txn_count"),
        C.money_sum(F.abs("amount")).alias("total_volume"),
        C.dmean(F.abs("amount")).alias("avg_amount"),
        C.pct(C.count_when(F.col("is_fraud")), F.count("*")).alias("fraud_rate"),
    )
    return g.select("year", "month", "day_of_week", "merchant_category", _season(F.col("month")).alias("season"),
                    "txn_count", "total_volume", "avg_amount", "fraud_rate")


def account_lifecycle_patterns(spark: SparkSession, data_dir: str, as_of=None, months: int = 36) -> DataFrame:
    """Accounts opened in the last 36 months by cohort, category, segment and age band."""
    src = RawTables(spark, data_dir)
    a = common.accounts(src).where(F.col("open_date") >= F.add_months(C.as_of_date(as_of), -months))
    prod = src.products.select("product_id", F.upper(F.trim("category")).alias("product_category"))
    cust = common.customers(src).select("customer_id", "customer_segment")
    life = common.transactions(src, ["account_id", "amount"]).groupBy("account_id").agg(
        F.count("*").alias("txns"), F.sum(F.abs("amount")).alias("volume"))
    j = (a.join(prod, "product_id").join(cust, "customer_id").join(life, "account_id", "left")
         .fillna(0, ["txns"]).withColumn("volume", F.coalesce("volume", F.lit(0))))
    age = C.whole_months("open_date", F.coalesce(F.col("close_date"), C.as_of_date(as_of)))
    bucket = (F.when(age < 3, "0-3 months").when(age < 6, "3-6 months").when(age < 12, "6-12 months")
              .when(age < 24, "12-24 months").otherwise("24+ months"))
    g = j.groupBy(F.trunc("open_date", "month").alias("cohort_month"), "product_category", "customer_segment",
                  bucket.alias("age_bucket")).agg(
        F.count("*").alias("account_count"),
        C.count_when(C.is_active_status()).alias("active_accounts"),
        C.count_when(F.col("close_date").isNotNull()).alias("closed_accounts"),
        C.dmean("current_balance").alias("avg_balance"),
        F.avg("txns").cast("double").alias("avg_lifetime_transactions"),
        C.dmean("volume").alias("avg_lifetime_volume"),
    )
    return g.select("cohort_month", "product_category", "customer_segment", "age_bucket", "account_count",
                    "active_accounts", "closed_accounts",
                    C.pct("active_accounts", "account_count").alias("retention_rate_pct"),
                    "avg_balance", "avg_lifetime_transactions", "avg_lifetime_volume")
