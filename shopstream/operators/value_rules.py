"""Value rules of the customers and purchases tables.

A rule maps a column to the columns it needs and the condition they must meet.
Rows where one of the needed columns is null are not checked.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.enrich import DEFAULT_MAX_PRICE, DEFAULT_MIN_PRICE
from shopstream.operators.reports import completed_years

Rules = dict[str, tuple[tuple[str, ...], Column]]


def labels_of(weights: DataFrame, attribute: str) -> Column:
    """All labels of an attribute as one array; the weight table is small configuration."""
    return weights.where(F.col("attribute") == attribute).select(F.collect_set("label")).scalar()


def customer_rules(weights: DataFrame, as_of: dt.date) -> Rules:
    return {
        "gender": (("gender",), F.array_contains(labels_of(weights, "gender"), F.col("gender"))),
        "date_of_birth": (("date_of_birth",), completed_years(F.col("date_of_birth"), F.lit(as_of)).between(18, 80)),
        "country": (("country",), F.col("country") == "USA"),
        "updated_at": (("updated_at", "created_at"), F.col("updated_at") >= F.col("created_at")),
    }


def with_context(purchases: DataFrame, customers: DataFrame, bands: DataFrame) -> DataFrame:
    """Purchases with what their rules compare them to: is the customer known, and the category's price band."""
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    bands = bands.select("product_category", F.col("min_price").alias("_low"), F.col("max_price").alias("_high"))
    return purchases.join(known, "customer_id", "left").join(bands, "product_category", "left")


def purchase_rules(weights: DataFrame) -> Rules:
    """Rules over the rows of ``with_context``."""
    low, high = (F.coalesce(c, F.lit(d).cast("decimal(10,2)")) for c, d in (("_low", DEFAULT_MIN_PRICE), ("_high", DEFAULT_MAX_PRICE)))
    latest = F.col("purchase_date") + F.make_interval(mins=F.lit(60))
    return {
        "customer_id": (("customer_id",), F.col("_known").isNotNull()),
        "product_category": (("product_category",), F.col("_low").isNotNull()),
        "product_price": (("product_price", "product_category"), F.col("product_price").between(low, high)),
        "quantity": (("quantity",), F.col("quantity").between(1, 10)),
        "payment_method": (("payment_method",), F.array_contains(labels_of(weights, "payment_method"), F.col("payment_method"))),
        "created_at": (("created_at", "purchase_date"), F.col("created_at").between(F.col("purchase_date"), latest)),
    }


def _checked(columns: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def with_failures(rows: DataFrame, rules: Rules) -> DataFrame:
    """Add failed_rules: the names of the rules that a row breaks."""
    broken = [F.when(_checked(columns) & ~holds, F.lit(rule)) for rule, (columns, holds) in rules.items()]
    return rows.withColumn("failed_rules", F.array_compact(F.array(*broken)))


def rule_counts(judged: DataFrame, rules: Rules, table_name: str) -> DataFrame:
    """Per rule the rows checked and failed, from rows with failed_rules; all rules are listed."""
    counts = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.count_if(_checked(columns)).alias("checked"),
            F.count_if(F.array_contains("failed_rules", rule)).alias("failed"),
        )
        for rule, (columns, _) in rules.items()
    ]
    return judged.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
