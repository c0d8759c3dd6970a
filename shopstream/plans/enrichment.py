"""Order-line enrichment and synthetic tables over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import enrich, synthetic
from shopstream.plans.inputs import Inputs
from shopstream.sources.warehouse import stored

DEFAULT_SEED = 42


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's list price clamped to its category band and snapped to the price grid."""
    inputs = Inputs(spark, data_dir)
    return enrich.normalize_prices(inputs.table("order_lines"), inputs.table("price_bands"))


def price_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line priced: normalised unit price, discount, 8% tax and total."""
    inputs = Inputs(spark, data_dir)
    return enrich.price_purchases(inputs.table("order_lines"), inputs.table("price_bands"))


def assign_weighted(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each order line's payment method and month-weighted category drawn from the weight table."""
    inputs = Inputs(spark, data_dir)
    return enrich.assign_weighted(inputs.table("order_lines"), inputs.table("label_weights"), seed)


def assign_customers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Order lines without a customer given a uniformly drawn current customer."""
    inputs = Inputs(spark, data_dir)
    return enrich.assign_customers(inputs.table("order_lines"), inputs.customers, seed)


def synthesize_tables(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, scale: float = 1.0) -> DataFrame:
    """Synthetic purchases sized like the folder's data, with their customers.

    As many purchases as the folder has order lines (times ``scale``) and one
    customer per eight purchases. Both tables are written; returns the purchases.
    """
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("order_lines").count()
    n_purchases = max(1, int(lines * scale))
    n_customers = max(1, n_purchases // 8)
    weights = inputs.table("label_weights")
    bands = inputs.table("price_bands")
    customers = stored(synthetic.synthesize_customers(spark, n_customers, weights, seed), "synthetic-customers")
    purchases = synthetic.synthesize_purchases(spark, n_purchases, customers, bands, weights, seed)
    return stored(purchases, "synthetic-purchases")


def synthesize_customers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, rows: int = 10_000, as_of: dt.datetime = dt.datetime(2026, 1, 1)
) -> DataFrame:
    """Write ``rows`` synthetic customers as they stand at ``as_of``; return them.

    Their genders follow the folder's label weights.
    """
    weights = Inputs(spark, data_dir).table("label_weights")
    return stored(synthetic.synthesize_customers(spark, rows, weights, seed, as_of), "synthetic-customers")
