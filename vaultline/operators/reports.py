"""Report-shaping operators: correlation matrices, pivots, flows, rollups,
trend lines, quadrants, RFM tiles and agent scorecards.

These are the reshaping steps a dashboard needs, kept distributed: pairs are
formed over bounded sets (measures, products held by one customer, the
product catalogue), global ranks use ``functions.stats`` and rollups use
``rollup``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions import columns as C
from vaultline.functions import stats
from vaultline.operators.dimensions import dim_agent
from vaultline.plans import common
from vaultline.sources.raw import RawTables


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of different columns, in one aggregation.

    Each pair uses the rows where both values are set; the correlation is
    NULL with fewer than two such rows or no variance.
    """
    aggs = []
    for a, b in combinations(cols, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.corr(x, y).alias(f"r__{a}__{b}"), F.count(F.when(both, 1)).alias(f"n__{a}__{b}")]
    one = df.agg(*aggs)
    rows = []
    for a, b in combinations(cols, 2):
        r = F.col(f"r__{a}__{b}")
        r = F.when(F.isnan(r), F.lit(None).cast("double")).otherwise(r)
        for x, y in ((a, b), (b, a)):
            rows.append(F.struct(F.lit(x).alias("measure_a"), F.lit(y).alias("measure_b"), r.alias("correlation"),
                                 F.col(f"n__{a}__{b}").cast("bigint").alias("n_loans")))
    return one.select(F.inline(F.array(*rows)))


def loan_measure_correlations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pairwise correlations of five per-loan measures (20 ordered pairs)."""
    src = RawTables(spark, data_dir)
    loans = common.loans(src, as_of)
    cust = src.customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", C.clamp_score("credit_score").alias("credit_score"))
    l = loans.join(cust, "customer_id", "left").select(
        "credit_score", F.col("late").alias("late_count"), F.col("missed").alias("missed_count"),
        "max_days_late", F.col("latest_outstanding").alias("outstanding_balance"))
    return correlation_matrix(l, ["credit_score", "late_count", "missed_count", "max_days_late",
                                  "outstanding_balance"])


def product_affinity_matrix(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Symmetric co-holding matrix over products in active accounts, zero diagonal, with ln(1 + n).

    Pairs are formed per customer over the distinct products they hold, so a
    customer contributes at most (catalogue size)^2 rows.
    """
    a = common.accounts(RawTables(spark, data_dir)).where(C.is_active_status() & F.col("product_id").isNotNull())
    held = a.select("customer_id", "product_id").distinct()
    x = held.withColumnRenamed("product_id", "row_product")
    y = held.withColumnRenamed("product_id", "col_product")
    counts = x.join(y, "customer_id").where(F.col("row_product") != F.col("col_product")).groupBy(
        "row_product", "col_product").agg(F.count("*").alias("customers"))
    # Every ordered pair of held products: the product list is the catalogue, a fixed-size set.
    plist = held.agg(F.array_sort(F.collect_set("product_id")).alias("p"))
    grid = plist.select(F.explode("p").alias("row_product"), "p").select(
        "row_product", F.explode("p").alias("col_product"))
    m = grid.join(counts, ["row_product", "col_product"], "left").fillna(0, ["customers"])
    return m.select("row_product", "col_product", F.col("customers").cast("bigint"),
                    F.log1p(F.col("customers").cast("double")).alias("log_customers"))


def closed_account_flows(spark: SparkSession, data_dir: str, as_of=None, days: int = 180) -> DataFrame:
    """Flow links segment -> product category -> churn band for recently closed accounts."""
    src = RawTables(spark, data_dir)
    a = common.accounts(src).where((F.col("close_date") >= C.date_minus(as_of, days))
                                   & (F.col("close_date") <= C.as_of_date(as_of)))
    cust = src.customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_segment", C.churn_band("churn_risk_score").alias("churn_band"))
    prod = src.products.select("product_id", F.upper(F.trim("category")).alias("category"))
    j = a.join(cust, "customer_id").join(prod, "product_id").select("customer_segment", "category", "churn_band")
    links = j.select(F.inline(F.array(
        F.struct(F.lit(1).alias("stage"), F.col("customer_segment").alias("source"), F.col("category").alias("target")),
        F.struct(F.lit(2).alias("stage"), F.col("category").alias("source"), F.col("churn_band").alias("target")))))
    return links.groupBy("stage", "source", "target").agg(F.count("*").alias("value"))


def merchant_spend_hierarchy(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spend subtotals at each level of category, segment and channel, with a grand total."""
    src = RawTables(spark, data_dir)
    t = common.transactions(src, ["customer_id", "merchant_category", "channel", "amount"])
    per = t.groupBy("customer_id", "merchant_category", "channel").agg(
        F.sum(F.abs("amount")).alias("spend"), F.count("*").alias("n"))
    cust = src.customers.where(F.col("customer_id").isNotNull()).select("customer_id", "customer_segment")
    j = per.join(cust, "customer_id")
    g = j.rollup("merchant_category", "customer_segment", "channel").agg(
        C.money_sum("spend").alias("spend"), F.sum("n").cast("bigint").alias("txn_count"),
        (F.grouping("merchant_category") + F.grouping("customer_segment") + F.grouping("channel")).alias("rolled"))
    level = (3 - F.col("rolled")).cast("int")
    return g.select(level.alias("level"), "merchant_category", "customer_segment", "channel", "spend", "txn_count")


def top_category_monthly_series(spark: SparkSession, data_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """Monthly spend series of the ``k`` categories with the most total volume."""
    t = common.transactions(RawTables(spark, data_dir), ["merchant_category", "transaction_date", "amount"],
                            F.col("merchant_category").isNotNull())
    monthly = t.groupBy("merchant_category", F.date_format("transaction_date", "yyyy-MM").alias("year_month")).agg(
        C.money_sum(F.abs("amount")).alias("spend"), F.count("*").alias("txn_count"))
    totals = monthly.groupBy("merchant_category").agg(F.sum("spend").alias("total"))
    # One row per category: ranking them in one ordered window is cheap.
    top = totals.select("merchant_category", F.row_number().over(
        Window.orderBy(F.desc("total"), "merchant_category")).cast("int").alias("category_rank")).where(
        F.col("category_rank") <= k)
    return monthly.join(F.broadcast(top), "merchant_category").select(
        "merchant_category", "year_month", "spend", "txn_count", "category_rank")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, least-squares slope and intercept of y on x, and r2; NULL without x variance."""
    g = df.agg(F.count("*").alias("n"), F.regr_slope(F.col(y), F.col(x)).alias("slope"),
               F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
               F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias("r"),
               F.var_samp(F.col(x).cast("double")).alias("vx"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    r2 = F.when(ok & ~F.isnan("r"), F.col("r") * F.col("r"))
    return g.select("n", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                    r2.alias("r2"))


def churn_login_trend(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Least-squares line of churn risk (percent) on days since last login, over active customers."""
    c = common.customers(RawTables(spark, data_dir)).where(
        F.col("is_active") & F.col("churn_risk_score").isNotNull() & F.col("last_login_date").isNotNull())
    d = c.select(F.datediff(C.as_of_date(as_of), F.col("last_login_date")).cast("double").alias("x"),
                 (F.col("churn_risk_score") * 100).alias("y"))
    return linear_trend(d, "x", "y")


def forecast_accuracy(forecast: DataFrame, col: str = "error_pct") -> DataFrame:
    """Mean, sample deviation and median of a forecast's error over its rows."""
    e = forecast.where(F.col(col).isNotNull())
    return e.agg(F.count("*").alias("n_days"), F.avg(col).alias("mean_error_pct"),
                 F.stddev_samp(col).alias("std_error_pct"), F.median(col).alias("median_error_pct"))


def forecast_error_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Error summary of the daily volume forecast over its output days."""
    from vaultline.plans.predictive import transaction_volume_forecast

    return forecast_accuracy(transaction_volume_forecast(spark, data_dir, as_of))


QUADRANTS = ["High Risk / High Exposure", "High Risk / Low Exposure", "Low Risk / High Exposure",
             "Low Risk / Low Exposure"]


def loan_risk_quadrants(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scored loans split at the medians of default score and latest balance."""
    from vaultline.plans.predictive import _loan_scores
    from vaultline.session import checkpoint_root

    checkpoint_root(spark)
    loans = _loan_scores(RawTables(spark, data_dir), as_of).select(
        "account_id", "default_score", F.col("latest_outstanding").alias("balance"))
    med_s = stats.global_quantiles(loans, "default_score", {"median_score": 0.5})
    med_b = stats.global_quantiles(loans, "balance", {"median_balance": 0.5})
    j = stats.attach_one_row(stats.attach_one_row(loans, med_s), med_b)
    hi_s, hi_b = F.col("default_score") >= F.col("median_score"), F.col("balance") >= F.col("median_balance")
    q = (F.when(hi_s & hi_b, QUADRANTS[0]).when(hi_s, QUADRANTS[1]).when(hi_b, QUADRANTS[2]).otherwise(QUADRANTS[3]))
    return j.groupBy(q.alias("quadrant")).agg(F.count("*").alias("loan_count"), C.money_sum("balance").alias("total_balance"),
                                               F.avg("default_score").alias("avg_score"))


CATEGORY_COLUMNS = {"Grocery": "grocery", "Restaurant": "restaurant", "Retail": "retail",
                    "Online Shopping": "online_shopping", "Travel": "travel"}


def pivot_category_metrics(df: DataFrame, date_col: str, category_col: str, metric: str,
                           categories: dict[str, str]) -> DataFrame:
    """Per date, the metric's sum for each listed category as a column (0 where absent)."""
    p = df.groupBy(date_col).pivot(category_col, list(categories)).agg(F.sum(metric))
    return p.select(date_col, *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,2)").alias(name)
                                for c, name in categories.items()])


def category_daily_pivot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily volume of the five busiest named categories as columns."""
    t = common.transactions(RawTables(spark, data_dir), ["transaction_date", "merchant_category", "amount"])
    d = t.select(F.to_date("transaction_date").alias("txn_date"), "merchant_category", F.abs("amount").alias("x"))
    return pivot_category_metrics(d, "txn_date", "merchant_category", "x", CATEGORY_COLUMNS)


def agent_performance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per service agent: contacts, durations, satisfaction (NULL as 0), sentiment, rates and tier."""
    i = common.interactions(RawTables(spark, data_dir))
    return dim_agent(i, as_of).drop("agent_key")


def rfm_scores(txns: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer and their segment.

    Tiles are computed on distributed global ranks (ties broken by customer
    id), not a single-partition window.
    """
    per = txns.groupBy("customer_id").agg(
        F.datediff(C.as_of_date(as_of), F.to_date(F.max("transaction_date"))).cast("int").alias("recency_days"),
        F.count("*").alias("frequency"), C.money_sum(F.abs("amount")).alias("monetary"))
    r = stats.global_ntile(per, [F.desc("recency_days"), F.asc("customer_id")], 5, "r_score")
    r = stats.global_ntile(r, [F.asc("frequency"), F.asc("customer_id")], 5, "f_score")
    r = stats.global_ntile(r, [F.asc("monetary"), F.asc("customer_id")], 5, "m_score")
    rs, fs, ms = F.col("r_score"), F.col("f_score"), F.col("m_score")
    seg = (F.when((rs >= 4) & (fs >= 4) & (ms >= 4), "Champions").when((rs >= 3) & (fs >= 3) & (ms >= 3),
                                                                      "Loyal Customers")
           .when((rs >= 4) & (fs <= 2), "New Customers").when((rs <= 2) & (fs >= 4), "At Risk")
           .when((rs <= 2) & (fs <= 2), "Lost").otherwise("Potential Loyalists"))
    return r.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                    (rs + fs + ms).cast("int").alias("rfm_total"), seg.alias("rfm_segment"))


def rfm_segments(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """RFM quintiles and behaviour segment per customer over the last ``months`` months."""
    from vaultline.session import checkpoint_root

    checkpoint_root(spark)
    t = common.transactions(RawTables(spark, data_dir), ["customer_id", "transaction_date", "amount"],
                            F.col("transaction_date") >= C.months_before(as_of, months))
    return rfm_scores(t, as_of)


def pivot_matrix(df: DataFrame, row: str, col: str, value: str, values: list, agg: str = "avg") -> DataFrame:
    """Two-way table: one row per ``row`` value, one column per listed ``col`` value, aggregated ``value``."""
    fn = {"avg": F.avg, "sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[agg]
    return df.groupBy(row).pivot(col, values).agg(fn(value))


def metric_matrix(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """Metric columns turned into (ids..., metric, value) rows."""
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, metrics, "metric", "value")


def distribution_summary(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group: count, mean, sample deviation, min, quartiles (exact) and max of ``value``."""
    x = F.col(value).cast("double")
    g = df.groupBy(*group).agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                               F.min(x).alias("min"), F.max(x).alias("max"))
    q = stats.exact_quantiles(df, group, x, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return stats.null_safe_join(g, q, group, "left").select(*group, "n", "mean", "std", "min", "q1", "median", "q3",
                                                            "max")


def histogram(df: DataFrame, value: str, lo: float, hi: float, bins: int, group: list[str] | None = None) -> DataFrame:
    """Counts per equal-width bin of ``value`` over [lo, hi), per group.

    Bins are numbered 1..bins; values below ``lo`` fall in bin 0 and values
    at or above ``hi`` in bin bins + 1, whose open end is NULL.
    """
    group = group or []
    b = F.width_bucket(F.col(value).cast("double"), F.lit(float(lo)), F.lit(float(hi)), F.lit(bins))
    width = (hi - lo) / bins
    g = df.where(F.col(value).isNotNull()).groupBy(*group, b.alias("bin")).agg(F.count("*").alias("count"))
    start = F.when(F.col("bin") >= 1, F.lit(lo) + (F.col("bin") - 1) * width)
    end = F.when(F.col("bin") <= bins, F.lit(lo) + F.col("bin") * width)
    return g.select(*group, "bin", start.alias("bin_start"), end.alias("bin_end"), "count")


def stage_totals(df: DataFrame, stage: str, order: list[str], measures: list[str], nested: bool = False) -> DataFrame:
    """Totals per stage in the given order, and each stage's share of the first.

    Stages that follow on each other (a waterfall) get running totals.  ``nested`` stages
    (a funnel), whose rows are among those of the stage before, get what is lost at each step instead.
    """
    pos = F.array_position(F.array(*[F.lit(s) for s in order]), F.col(stage)).cast("int")
    g = df.where(F.col(stage).isin(*order)).groupBy(stage).agg(*[F.sum(m).alias(m) for m in measures])
    g = g.withColumn("stage_order", pos)
    # One row per stage: a single ordered window is small.
    run = Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = Window.orderBy("stage_order").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    steps = [(F.lag(m).over(Window.orderBy("stage_order")) - F.col(m)).alias(f"{m}_lost") if nested
             else F.sum(m).over(run).alias(f"{m}_running") for m in measures]
    return g.select(stage, "stage_order", *measures, *steps,
                    *[C.pct(F.col(m), F.first(m).over(first)).alias(f"{m}_pct_of_first") for m in measures]
                    ).orderBy("stage_order")


def group_profile(df: DataFrame, keys: list[str], means: list[str] = (), sums: list[str] = ()) -> DataFrame:
    """Roll a result up to ``keys``: row count, unweighted means and sums of the listed columns."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows"), *[F.avg(m).alias(f"avg_{m}") for m in means],
                                 *[F.sum(m).alias(f"total_{m}") for m in sums])
