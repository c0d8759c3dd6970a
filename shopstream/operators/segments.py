"""Customer and product analysis over the current purchases: retention, segmentation, affinity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the blocks of values that are ranked apart, so that no task ranks all of them.
RANK_BLOCK = 1000


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Buyers per month after their first purchase, by month of first purchase.

    A customer is one row with its months, however many purchases it has.
    """
    month = F.trunc("purchase_date", "month")
    buyers = purchases.groupBy("customer_id").agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    visits = buyers.select("cohort", F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = visits.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("customers"))
    everyone = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", "customers", (F.col("customers") / everyone).alias("share"))


def worse_counts(rows: DataFrame, value: str, name: str) -> DataFrame:
    """(value, name): for each distinct value, how many rows have a smaller one; null is the smallest."""
    counts = rows.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_block", F.floor(F.col(value) / RANK_BLOCK))
    so_far = F.sum("_n").over(Window.orderBy(F.asc_nulls_first("_block")).rowsBetween(Window.unboundedPreceding, 0))
    blocks = counts.groupBy("_block").agg(F.sum("_n").alias("_n")).select(F.col("_block").alias("_of"), (so_far - F.col("_n")).alias("_below"))
    inside = F.sum("_n").over(Window.partitionBy("_block").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_inside", inside - F.col("_n")).join(blocks, F.col("_block").eqNullSafe(F.col("_of")))
    return ranked.select(F.col(value).alias(f"_{name}"), (F.col("_below") + F.col("_inside")).alias(name))


def rfm_scores(summary: DataFrame, as_of: dt.date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and amount of purchases.

    A score tells which fifth of the customers does worse: equal values get equal
    scores, and 5 is best. The summary is read several times, so pass a stored one.
    """
    days = F.datediff(F.lit(as_of), F.to_date("last_purchase_date"))
    rows = summary.select("customer_id", days.alias("recency_days"), "total_purchases", "total_spent", (-days).alias("_recent"))
    total = rows.select(F.count("*")).scalar()
    scored = rows
    for value, name in (("_recent", "recency_score"), ("total_purchases", "frequency_score"), ("total_spent", "monetary_score")):
        worse = worse_counts(rows, value, name)
        scored = scored.join(worse, F.col(value).eqNullSafe(F.col(f"_{name}")))
    scored = scored.withColumn("_total", total)
    scores = [F.expr(f"cast(1 + 5 * {name} div _total as int)").alias(name) for name in ("recency_score", "frequency_score", "monetary_score")]
    return scored.select("customer_id", "recency_days", "total_purchases", "total_spent", *scores)


def product_affinity(baskets: DataFrame, min_customers: int = 3) -> DataFrame:
    """Pairs of products with at least ``min_customers`` common buyers and a lift above 1.

    ``baskets`` holds each (customer_id, product_name) once. A pair with so many
    common buyers has one outside the ``min_customers - 1`` largest baskets. So
    those baskets make no pairs of their own: they are only counted for pairs
    that other customers make, and one huge basket costs no more than its length.
    """
    buyers = baskets.groupBy("product_name").agg(F.count("*").alias("buyers"))
    everyone = baskets.select(F.count_distinct("customer_id")).scalar()
    largest = baskets.groupBy("customer_id").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "customer_id").limit(min_customers - 1)
    large = baskets.join(F.broadcast(largest.select("customer_id")), "customer_id", "left_semi")
    owners = large.groupBy("product_name").agg(F.collect_set("customer_id").alias("owners"))
    products = buyers.where(F.col("buyers") >= min_customers).join(owners, "product_name", "left")
    products = products.withColumn("owners", F.coalesce("owners", F.array().cast("array<string>")))

    usual = baskets.join(F.broadcast(largest.select("customer_id")), "customer_id", "left_anti").join(
        products.select("product_name"), "product_name", "left_semi"
    )
    left = usual.select("customer_id", F.col("product_name").alias("product_a"))
    right = usual.select("customer_id", F.col("product_name").alias("product_b"))
    pairs = left.join(right, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("usual"))
    for side in "ab":
        pairs = pairs.join(products.toDF(f"product_{side}", f"buyers_{side}", f"owners_{side}"), f"product_{side}")
    pairs = pairs.withColumn("customers", F.col("usual") + F.size(F.array_intersect("owners_a", "owners_b")))
    expected = F.col("buyers_a") * F.col("buyers_b")
    found = pairs.withColumn("_seen", F.col("customers") * everyone).where((F.col("customers") >= min_customers) & (F.col("_seen") > expected))
    return found.select("product_a", "product_b", "customers", (F.col("_seen") / expected).alias("lift"))
