"""The bank's products and merchants as others look them up: cleaned names with the classes that reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.silver import required_present, trim_text, with_merchant_attributes, with_product_attributes
from vaultline.sources.raw import RawTables


def _named(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Rows with an id and a name; text is trimmed and the category in upper case, but names keep their case."""
    raw = RawTables(spark, data_dir).table(table).where(required_present(table))
    return trim_text(raw).withColumn("category", F.upper("category"))


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product line, complexity, target segment, risk level and revenue model of each product."""
    return with_product_attributes(_named(spark, data_dir, "products")).select(
        "product_id", "product_name", "category", "product_line", "complexity_score", "target_segment", "risk_level", "revenue_model")


def merchant_attributes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Category group, transaction-value band, maturity and kind of business of each merchant."""
    return with_merchant_attributes(_named(spark, data_dir, "merchants"), as_of).select(
        "merchant_id", "merchant_name", "category", "category_group", "transaction_value_segment", "business_maturity", "mcc_category")
