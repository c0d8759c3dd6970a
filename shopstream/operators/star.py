"""A star schema for dashboards: one fact table of purchases and four dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import md5_uuid


def member_key(*columns: str) -> Column:
    """A key for a combination of texts; null and empty text differ."""
    return md5_uuid(F.to_json(F.struct(*columns)))


def version_spans(versions: DataFrame) -> DataFrame:
    """(customer_id, customer_version, _from, _until): when each version is the newest one known.

    Arrival order and broker time may disagree: a version counts until the
    earliest start of any later version. Version 1 also covers the time before all.
    """
    later = Window.partitionBy("customer_id").orderBy(F.desc("version"))
    until = F.min("valid_from").over(later.rowsBetween(Window.unboundedPreceding, -1))
    spans = versions.select("customer_id", F.col("version").alias("customer_version"), F.col("valid_from").alias("_from"), until.alias("_until"))
    return spans.withColumn("_from", F.when(F.col("customer_version") > 1, F.col("_from")))


def purchase_facts(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per purchase with the keys of its dimensions; ``purchases`` carry their broker_time."""
    spans = version_spans(versions).withColumnRenamed("customer_id", "_customer")
    at = F.col("broker_time")
    within = (F.col("_from").isNull() | (F.col("_from") <= at)) & (F.col("_until").isNull() | (at < F.col("_until")))
    return purchases.join(spans, (F.col("customer_id") == F.col("_customer")) & within, "left").select(
        "customer_id",
        "purchase_id",
        "customer_version",
        F.to_date("purchase_date").alias("day"),
        member_key("product_name", "product_category").alias("product_key"),
        member_key("store_location").alias("store_key"),
        "payment_method",
        "quantity",
        "total_amount",
    )


def dimensions(purchases: DataFrame, versions: DataFrame) -> dict[str, DataFrame]:
    day = purchases.select(F.to_date("purchase_date").alias("day")).distinct()
    products = purchases.select("product_name", "product_category").distinct()
    stores = purchases.select("store_location").distinct()
    return {
        "customer": versions.withColumnRenamed("version", "customer_version"),
        "product": products.withColumn("product_key", member_key("product_name", "product_category")),
        "store": stores.withColumn("store_key", member_key("store_location")),
        "day": day.withColumns({"year": F.year("day"), "month": F.month("day"), "weekday": F.weekday("day")}),
    }
