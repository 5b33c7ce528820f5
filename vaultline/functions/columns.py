"""Column expressions shared by every job.

Bands, clamps, clock arithmetic and safe arithmetic are written once here as
built-in Spark expressions, so they stay inside whole-stage code generation
and every job applies the same rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaultline.settings import as_datetime

# ---------------------------------------------------------------- clock


def as_of_ts(as_of) -> Column:
    """The evaluation instant as a zone-free timestamp literal."""
    t = as_datetime(as_of)
    return F.expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}'")


def as_of_midnight(as_of) -> Column:
    """Midnight that starts the as_of date."""
    return days_before(as_of, 0)


def years_before(as_of, years: int) -> Column:
    """The instant ``as_of`` moved back by whole calendar years."""
    t = as_datetime(as_of)
    return F.expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}' - INTERVAL {int(years)} YEARS")


def as_of_date(as_of) -> Column:
    """The calendar date of the evaluation instant."""
    return F.lit(as_datetime(as_of).date())


def days_before(as_of, days: int) -> Column:
    """Midnight of (as_of date - days), for look-backs written on the date."""
    d = as_datetime(as_of).date() - dt.timedelta(days=days)
    return F.expr(f"TIMESTAMP_NTZ '{d.isoformat()} 00:00:00'")


def instant_before(as_of, **delta) -> Column:
    """The instant ``as_of - timedelta(**delta)``, for look-backs on the time."""
    t = as_datetime(as_of) - dt.timedelta(**delta)
    return F.expr(f"TIMESTAMP_NTZ '{t.isoformat(sep=' ')}'")


def date_minus(as_of, days: int) -> Column:
    """The date ``as_of date - days``."""
    return F.lit(as_datetime(as_of).date() - dt.timedelta(days=days))


def months_before(as_of, months: int) -> Column:
    """Midnight of the as_of date moved back by whole calendar months."""
    return F.add_months(as_of_date(as_of), -months).cast("timestamp_ntz")


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Completed calendar months between two dates (an 'age' in months)."""
    return F.timestamp_diff("MONTH", _c(start), _c(end))


def whole_years(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("YEAR", _c(start), _c(end))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days between two instants (not midnights crossed)."""
    return F.timestamp_diff("DAY", _c(start), _c(end))


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 .. Saturday = 6."""
    return (F.dayofweek(_c(ts)) - 1).cast("int")


def is_weekend_day(ts: Column | str) -> Column:
    return F.dayofweek(_c(ts)).isin(1, 7)


# --------------------------------------------------------------- arithmetic


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """NULL when the divisor is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """Percentage num / den * 100, NULL on a zero divisor."""
    return safe_divide(num, den) * F.lit(100.0)


def dmean(col: Column | str) -> Column:
    """Mean of a decimal column as a double: exact sum / count."""
    c = _c(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def money_sum(col: Column | str) -> Column:
    """Exact decimal total, typed as decimal(38,2)."""
    return F.sum(_c(col)).cast("decimal(38,2)")


def round_half_up(col: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (also for doubles stored just under .5)."""
    return F.round(_c(col).cast("decimal(38,8)"), scale).cast("double")


def yoy_growth(current: Column | str, previous: Column | str) -> Column:
    """Percent change to two places; NULL when the base is 0 or NULL."""
    return F.round((safe_divide(_c(current) - _c(previous), previous) * 100).cast("decimal(38,8)"), 2).cast("double")


def lifetime_value(value: Column | str, frequency: Column | str, years: Column | str) -> Column:
    """Simple lifetime value: value x purchases per month x 12 x years."""
    return _c(value) * _c(frequency) * F.lit(12) * _c(years)


def format_currency(col: Column | str) -> Column:
    """Dollar text with thousands separators, two decimals and no zero before the point: '$1,234.50', '$.00'."""
    r = _c(col).cast("decimal(38,2)")
    return F.concat(F.when(r < 0, "-$").otherwise("$"), F.regexp_replace(F.format_number(F.abs(r), 2), r"^0\.", "."))


def moving_average(col: Column | str, partition_by: list[str], order_by: list[str], n: int) -> Column:
    """Mean of the current row and the n - 1 rows before it."""
    from pyspark.sql import Window

    w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(1 - n, 0)
    return F.avg(_c(col)).over(w)


def percentile_rank(col: Column | str, partition_by: list[str]) -> Column:
    """Relative rank 0..1 of a value within its partition (small results only)."""
    from pyspark.sql import Window

    return F.percent_rank().over(Window.partitionBy(*partition_by).orderBy(_c(col)))


# -------------------------------------------------------------- keys, PII


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text, joined by '|' (dates and negative numbers hold '-'), NULL as ''."""
    parts = [F.coalesce(_c(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def digits_only(col: Column | str) -> Column:
    return F.regexp_replace(_c(col), r"[^0-9]", "")


def salted_hash(col: Column | str, salt: str) -> Column:
    """One-way hash of salt || value; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.md5(F.concat(F.lit(salt), c)))


def anonymize_pii(col: Column | str, kind: str, salt: str = "", enabled: bool = True) -> Column:
    """Salted stand-in for an e-mail, phone, SSN or any text value."""
    c = _c(col)
    if not enabled:
        return c
    if kind == "email":
        return salted_hash(F.lower(F.trim(c)), salt)
    if kind in ("phone", "ssn"):
        return salted_hash(digits_only(c), salt)
    return salted_hash(c, salt)


# -------------------------------------------------------------------- bands


def clamp_score(col: Column | str = "credit_score") -> Column:
    """Credit score clamped to 300..850; NULL stays NULL."""
    c = _c(col)
    return F.when(c < 300, F.lit(300)).when(c > 850, F.lit(850)).otherwise(c)


def credit_score_band(score: Column | str) -> Column:
    """Band of an already-clamped score; NULL falls in Poor."""
    s = _c(score)
    return (
        F.when(s >= 800, "Excellent")
        .when(s >= 740, "Very Good")
        .when(s >= 670, "Good")
        .when(s >= 580, "Fair")
        .otherwise("Poor")
    )


def income_bracket(col: Column | str = "annual_income") -> Column:
    c = _c(col)
    return F.when(c < 30000, "Low").when(c < 75000, "Medium").when(c < 150000, "High").otherwise("Very High")


def churn_band(col: Column | str = "churn_risk_score") -> Column:
    c = _c(col)
    return F.when(c >= 0.6, "High Risk").when(c >= 0.4, "Medium Risk").otherwise("Low Risk")


def risk_score_band(col: Column | str) -> Column:
    """Four-level band of a 0..1 risk score."""
    c = _c(col)
    return (
        F.when(c >= 0.7, "High Risk")
        .when(c >= 0.4, "Medium Risk")
        .when(c >= 0.2, "Low Risk")
        .otherwise("Very Low Risk")
    )


def age_group(col: Column | str = "age") -> Column:
    """Age bands; ages under 18 or NULL fall in the last band."""
    c = _c(col)
    return (
        F.when(c.between(18, 24), "18-24")
        .when(c.between(25, 34), "25-34")
        .when(c.between(35, 44), "35-44")
        .when(c.between(45, 54), "45-54")
        .when(c.between(55, 64), "55-64")
        .otherwise("65+")
    )


def dti_band(col: Column | str = "debt_to_income_ratio") -> Column:
    c = _c(col)
    return F.when(c < 0.20, "Excellent").when(c < 0.36, "Good").when(c < 0.43, "Fair").otherwise("Poor")


def balance_band(col: Column | str = "current_balance") -> Column:
    c = _c(col)
    return (
        F.when(c < 0, "Negative")
        .when(c == 0, "Zero")
        .when(c < 1000, "Low")
        .when(c < 10000, "Medium")
        .when(c < 100000, "High")
        .otherwise("Very High")
    )


def channel_group(col: Column | str = "campaign_type") -> Column:
    c = _c(col)
    return (
        F.when(c == "Email", "Digital Direct")
        .when(c.isin("Social Media", "Online Display"), "Digital Advertising")
        .when(c.isin("Direct Mail", "TV", "Radio"), "Traditional Media")
        .otherwise("Other")
    )


def roi_band(col: Column | str = "roi") -> Column:
    c = _c(col)
    return F.when(c >= 2, "Excellent").when(c >= 1, "Good").when(c >= 0, "Break Even").otherwise("Loss")


def flag(cond: Column) -> Column:
    """A condition as a non-NULL boolean: NULL comparisons count as false."""
    return F.when(cond, F.lit(True)).otherwise(F.lit(False))


def count_when(cond: Column) -> Column:
    """Rows where the condition holds (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def is_active_status(col: Column | str = "account_status") -> Column:
    return F.trim(_c(col)) == "Active"


# Merchant category (upper case) -> category group.
MERCHANT_CATEGORY_GROUPS = {
    "Essential Services": ["GROCERY", "RESTAURANT", "GAS STATION"],
    "Retail": ["RETAIL", "ONLINE SHOPPING"],
    "Lifestyle": ["ENTERTAINMENT", "TRAVEL"],
    "Professional Services": ["HEALTHCARE"],
    "Utilities & Services": ["UTILITIES"],
}

# US regions by two-letter state code.
US_REGIONS = {
    "West": ["CA", "OR", "WA", "NV", "AZ"],
    "South Central": ["TX", "OK", "NM", "AR", "LA"],
    "Southeast": ["FL", "GA", "SC", "NC", "VA", "WV", "KY", "TN", "AL", "MS"],
    "Midwest": ["IL", "IN", "OH", "MI", "WI", "MN", "IA", "MO"],
    "Northeast": ["NY", "PA", "NJ", "CT", "MA", "RI", "VT", "NH", "ME"],
    "Great Plains": ["MT", "ID", "WY", "ND", "SD", "NE", "KS"],
}


def lookup(col: Column, table: dict[str, list[str]], default: str | None = "Other") -> Column:
    """Label of the first list in ``table`` that holds the value, else ``default``."""
    expr = None
    for label, values in table.items():
        expr = F.when(col.isin(*values), label) if expr is None else expr.when(col.isin(*values), label)
    return expr.otherwise(default)


# Loyalty tiers from lowest to highest.
TIER_ORDER = ["Bronze", "Silver", "Gold", "Platinum"]


def tier_rank(col: Column) -> Column:
    """Position of a loyalty tier in Bronze < Silver < Gold < Platinum (0 if unknown)."""
    return F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), col)


def age_from_birth_date(col: Column | str, as_of) -> Column:
    """Completed years from a MM/DD/YYYY birth-date text to the as_of date (NULL when unparseable)."""
    born = F.try_to_timestamp(_c(col), F.lit("MM/dd/yyyy")).cast("date")
    return F.timestamp_diff("YEAR", born, as_of_date(as_of))
