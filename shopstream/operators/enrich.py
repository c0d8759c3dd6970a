"""Enrichment of order lines: price normalisation, pricing and label assignment.

The rules are applied to whole tables with built-in expressions and joins:

* ``normalize_prices`` joins each line to its category's price band, clamps
  the price into the band and snaps it to the price grid;
* ``price_purchases`` adds discount, 8% tax and total in exact decimals;
* ``assign_weighted`` draws a label per line from a weight table with a
  range join on cumulative weights;
* ``assign_customers`` gives lines without a customer a uniformly drawn
  existing one through a dense index of the customers.

Draws use ``uniform_draw``, a hash of (seed, attribute, row id), so results do
not depend on partitioning or cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import md5_uuid, uniform_draw

# Band used for a category with no configured band, and the sales tax rate.
DEFAULT_MIN_PRICE = "10.00"
DEFAULT_MAX_PRICE = "100.00"
TAX_RATE = "0.08"

def snap_price(clamped: Column) -> Column:
    """Snap a price to the grid: cents below 10, halves below 100, else units.

    Ties go to the even multiple (banker's rounding), exactly in decimal.
    """
    p = clamped.cast("decimal(24,15)")
    cents = F.bround(p, 2)
    halves = F.bround(p * 2, 0) / 2
    units = F.bround(p, 0)
    return F.when(p < 10, cents).when(p < 100, halves).otherwise(units).cast("decimal(10,2)")


def with_prices(lines: DataFrame, bands: DataFrame) -> DataFrame:
    """Add product_price: list_price clamped into its category band (default 10-100), then snapped."""
    band = F.struct("min_price", "max_price").alias("_band")
    bands = bands.dropDuplicates(["product_category"]).select("product_category", band)
    lo = F.coalesce(F.col("_band.min_price"), F.lit(DEFAULT_MIN_PRICE).cast("decimal(10,2)"))
    hi = F.coalesce(F.col("_band.max_price"), F.lit(DEFAULT_MAX_PRICE).cast("decimal(10,2)"))
    clamped = F.least(F.greatest(F.col("list_price").cast("decimal(38,15)"), lo), hi)
    price = F.when(F.col("list_price").isNotNull(), snap_price(clamped))
    return lines.join(bands, "product_category", "left").withColumn("product_price", price).drop("_band")


def with_amounts(priced: DataFrame) -> DataFrame:
    """Add discount, tax and total from product_price, quantity and discount_rate.

    Each part is rounded half up to cents from unrounded values, so the parts
    may miss the total by a cent, as the stored purchases do.
    """
    subtotal = F.col("product_price") * F.col("quantity")
    rate = F.col("discount_rate").cast("decimal(6,4)")
    discount = subtotal * rate
    tax = (subtotal - discount) * F.lit(TAX_RATE).cast("decimal(3,2)")
    parts = {"discount_amount": discount, "tax_amount": tax, "total_amount": subtotal - discount + tax}
    return priced.withColumns({name: F.round(part, 2).cast("decimal(10,2)") for name, part in parts.items()})


def normalize_prices(lines: DataFrame, bands: DataFrame) -> DataFrame:
    """Each line's list_price and the product_price that its category band makes of it."""
    return with_prices(lines, bands).select("line_id", "product_category", "list_price", "product_price")


def price_purchases(lines: DataFrame, bands: DataFrame) -> DataFrame:
    """Each line's price, quantity, discount, tax and total."""
    priced = with_amounts(with_prices(lines, bands))
    return priced.select("line_id", "product_price", "quantity", "discount_amount", "tax_amount", "total_amount")


def weight_intervals(weights: DataFrame, attribute: str) -> DataFrame:
    """Per group of one attribute: each label's end, ``hi``, of its share of the running weight.

    A label's share begins where the one before it ends. Copies of a row (same
    attribute, group and position) count once. The last label of a group is open
    above, so every draw below 1 finds a label.
    """
    rows = weights.where(F.col("attribute") == attribute).dropDuplicates(["attribute", "group_key", "position"])
    rows = rows.withColumn("group_key", F.coalesce(F.col("group_key"), F.lit("")))
    by_position = Window.partitionBy("group_key").orderBy("position")
    cumulative = F.sum("weight").over(by_position.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("weight").over(Window.partitionBy("group_key"))
    is_last = F.lead("position").over(by_position).isNull()
    return rows.select(
        "group_key", "position", "label", F.when(is_last, F.lit(float("inf"))).otherwise(cumulative / total).alias("hi")
    )


def draw_label(lines: DataFrame, intervals: DataFrame, group_key: Column, u: Column, name: str) -> DataFrame:
    """Pick the first label of the line's group whose interval ends above u; null if the group has none.

    The intervals are configuration, so they become one map value and the lines
    are neither joined nor shuffled.
    """
    choice = F.struct("hi", "position", "label")
    groups = intervals.groupBy("group_key").agg(F.sort_array(F.collect_list(choice)).alias("choices"))
    table = groups.agg(F.map_from_entries(F.collect_list(F.struct("group_key", "choices")))).scalar()
    keyed = lines.withColumns({"_choices": F.try_element_at(table, group_key), "_u": u})
    found = F.get(F.filter("_choices", lambda x: x["hi"] > F.col("_u")), F.lit(0))["label"]
    return keyed.withColumn(name, found).drop("_choices", "_u")


def assign_weighted(lines: DataFrame, weights: DataFrame, seed: int = 42) -> DataFrame:
    """A payment method and a month-weighted category for every line."""
    base = lines.select("line_id", "purchase_date")
    with_payment = draw_label(
        base,
        weight_intervals(weights, "payment_method"),
        F.lit(""),
        uniform_draw(seed, "payment_method", F.col("line_id")),
        "payment_method",
    )
    with_category = draw_label(
        with_payment,
        weight_intervals(weights, "product_category"),
        F.month("purchase_date").cast("string"),
        uniform_draw(seed, "product_category", F.col("line_id")),
        "season_category",
    )
    return with_category.select("line_id", "payment_method", "season_category")


# Leading characters of an id that pick its index bucket; ids are UUID text, so
# three hex characters give 4,096 evenly filled, order-preserving buckets.
INDEX_PREFIX_CHARS = 3


def dense_index(ids: DataFrame, column: str = "customer_id") -> DataFrame:
    """Number distinct ids 0..n-1 in ascending text order, without one global sort.

    Ids are bucketed by their leading characters, which preserves text order
    between buckets; each bucket is numbered with a window partitioned by the
    bucket, and bucket offsets come from a running sum over the per-bucket
    counts (one row per bucket).
    """
    keyed = ids.select(column).distinct().withColumn("_bucket", F.substring(F.col(column), 1, INDEX_PREFIX_CHARS))
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(column)) - 1
    numbered = keyed.withColumn("_local", local)
    return numbered.join(offsets, "_bucket").select(column, (F.col("_offset") + F.col("_local")).alias("position"))


def assign_customers(lines: DataFrame, customers: DataFrame, seed: int = 42) -> DataFrame:
    """Keep a line's customer, or draw one uniformly from the current customers.

    The drawn customer is the one at position floor(u * n) of the ids in
    ascending order; with no customers a line gets a new UUID from its id.
    """
    index = dense_index(customers)
    n = customers.select(F.count(F.lit(1))).scalar()
    missing = lines.where(F.col("customer_id").isNull()).select("line_id")
    targets = missing.withColumn(
        "position", F.floor(uniform_draw(seed, "customer_id", F.col("line_id")) * n).cast("long")
    )
    drawn = targets.join(index, "position", "left").select(
        "line_id",
        F.coalesce(
            F.col("customer_id"),
            md5_uuid(F.concat_ws(":", F.lit(str(seed)), F.lit("new_customer"), F.col("line_id").cast("string"))),
        ).alias("customer_id"),
        F.lit(True).alias("assigned"),
    )
    kept = lines.where(F.col("customer_id").isNotNull()).select("line_id", "customer_id", F.lit(False).alias("assigned"))
    return kept.unionByName(drawn)
