"""Reports over the current customers and purchases tables.

Every report is one declarative plan: hash aggregates with map-side partial
aggregation, and windows only over already-aggregated rows (days, categories,
minutes), never over raw fact rows without a partition key. Reports that relate
purchases to customers first pre-aggregate purchases per customer, so the
frequent customer becomes one row per map task before any join shuffle.

Conventions, shared by all reports:

* a null value is a group of its own, as a dictionary key would be;
* revenue sums ``total_amount`` skipping nulls and is null when all are null;
* ties in rankings go to the smaller label by code point, null last, and a
  ``rank`` column makes the order explicit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import money_average, money_sum, ratio


def _count() -> Column:
    return F.count(F.lit(1))


def _rank_all(df: DataFrame, *order: Column) -> DataFrame:
    """Number already-aggregated rows 1, 2, ... in the given total order.

    The input is one row per label (a category, a store), so the single
    window partition holds one row per group, not per fact row.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Top-k rows by a total order, numbered 1..k (a distributed top-k)."""
    top = df.orderBy(*order).limit(k)
    return _rank_all(top, *order)


# ---------------------------------------------------------------- customers


def customer_totals(customers: DataFrame) -> DataFrame:
    """total_customers, unique_cities, unique_states; no row for empty input.

    Distinct counts wrap the value in a struct so that null counts as one value.
    """
    totals = customers.agg(
        _count().alias("total_customers"),
        F.count_distinct(F.struct("city")).alias("unique_cities"),
        F.count_distinct(F.struct("state")).alias("unique_states"),
    )
    return totals.where(F.col("total_customers") > 0)


def gender_distribution(customers: DataFrame) -> DataFrame:
    """Customers per gender value, null being its own group."""
    return customers.groupBy("gender").agg(_count().alias("customers"))


def top_locations(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k cities and the k states with most customers (kind, rank, location, customers)."""
    parts = []
    for kind, column in (("city", "city"), ("state", "state")):
        counts = customers.groupBy(F.col(column).alias("location")).agg(_count().alias("customers"))
        top = _top(counts, k, F.col("customers").desc(), F.col("location").asc_nulls_last())
        parts.append(top.select(F.lit(kind).alias("kind"), "rank", "location", "customers"))
    return parts[0].unionByName(parts[1])


def known_customers(accepted_customers: DataFrame) -> DataFrame:
    """Distinct (lower-cased) ids of every accepted customer record."""
    return accepted_customers.select("customer_id").distinct()


def shared_emails(customers: DataFrame) -> DataFrame:
    """Emails, trimmed and lower-cased, held by two or more current customers."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    grouped = (
        customers.where(F.col("email").isNotNull())
        .groupBy(email.alias("email"))
        .agg(_count().alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    )
    return grouped.where(F.col("customers") >= 2)


def new_customers_per_day(customers: DataFrame) -> DataFrame:
    """Customers by UTC creation day with a running total (null day: null total)."""
    per_day = customers.groupBy(F.to_date("created_at").alias("day")).agg(_count().alias("customers"))
    running = F.sum("customers").over(
        Window.orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_day.withColumn(
        "cumulative_customers", F.when(F.col("day").isNotNull(), running).cast("long")
    )


# ---------------------------------------------------------------- purchases


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """total_purchases, total_revenue, average_order_value; no row for empty input."""
    totals = purchases.agg(_count().alias("total_purchases"), money_sum("total_amount").alias("total_revenue"))
    return totals.where(F.col("total_purchases") > 0).withColumn(
        "average_order_value", money_average(F.col("total_revenue"), F.col("total_purchases"))
    )


def category_stats(purchases: DataFrame) -> DataFrame:
    """Purchases (rows) and revenue per product category."""
    return purchases.groupBy("product_category").agg(
        _count().alias("purchases"), money_sum("total_amount").alias("revenue")
    )


def top_categories(purchases: DataFrame) -> DataFrame:
    """Every category ranked by revenue (null last), ties by name."""
    ranked = _rank_all(
        category_stats(purchases),
        F.col("revenue").desc_nulls_last(),
        F.col("product_category").asc_nulls_last(),
    )
    return ranked.select("rank", "product_category", "purchases", "revenue")


def payment_distribution(purchases: DataFrame) -> DataFrame:
    """Purchases per payment method, null being its own group."""
    return purchases.groupBy("payment_method").agg(_count().alias("purchases"))


def payment_by_category(purchases: DataFrame) -> DataFrame:
    """Purchases per category and payment method, with the method's share of the category."""
    counts = purchases.groupBy("product_category", "payment_method").agg(_count().alias("purchases"))
    in_category = F.sum("purchases").over(Window.partitionBy("product_category"))
    return counts.withColumn("share", ratio(F.col("purchases"), in_category))


def quantity_distribution(purchases: DataFrame) -> DataFrame:
    """Purchases and units per category and quantity."""
    counts = purchases.groupBy("product_category", "quantity").agg(_count().alias("purchases"))
    return counts.withColumn("units", (F.col("quantity").cast("long") * F.col("purchases")))


def discount_usage(purchases: DataFrame) -> DataFrame:
    """Per category: purchases, discounted purchases and their share, total discount and tax."""
    usage = purchases.groupBy("product_category").agg(
        _count().alias("purchases"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted"),
        money_sum("discount_amount").alias("total_discount"),
        money_sum("tax_amount").alias("total_tax"),
    )
    return usage.select(
        "product_category",
        "purchases",
        "discounted",
        ratio(F.col("discounted"), F.col("purchases")).alias("discount_share"),
        "total_discount",
        "total_tax",
    )


def pricing_audit(purchases: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Purchases whose price parts miss the stored total by more than a cent."""
    parts = ["product_price", "quantity", "total_amount", "discount_amount", "tax_amount"]
    complete = purchases.where(F.greatest(*[F.col(c).isNull() for c in parts]) == F.lit(False))
    expected = (
        F.col("product_price") * F.col("quantity") - F.col("discount_amount") + F.col("tax_amount")
    ).cast("decimal(20,2)")
    audited = complete.select(
        "customer_id",
        "purchase_id",
        "total_amount",
        expected.alias("expected_total"),
    ).withColumn("difference", (F.col("total_amount") - F.col("expected_total")).cast("decimal(20,2)"))
    return audited.where(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(3,2)"))


def _day(c: str = "purchase_date") -> Column:
    return F.to_date(F.col(c))


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per UTC purchase day."""
    return purchases.groupBy(_day().alias("day")).agg(
        _count().alias("purchases"),
        money_sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def category_daily_revenue(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per category and UTC purchase day."""
    return purchases.groupBy("product_category", _day().alias("day")).agg(
        _count().alias("purchases"), money_sum("total_amount").alias("revenue")
    )


def monthly_category_share(purchases: DataFrame) -> DataFrame:
    """Each category's share of a calendar month's purchases, months pooled across years."""
    counts = purchases.groupBy(
        F.month("purchase_date").cast("int").alias("month"), "product_category"
    ).agg(_count().alias("purchases"))
    in_month = F.sum("purchases").over(Window.partitionBy("month"))
    return counts.withColumn("share", ratio(F.col("purchases"), in_month))


def store_revenue(purchases: DataFrame) -> DataFrame:
    """Purchases, revenue and distinct buyers per store, ranked by revenue."""
    stores = purchases.groupBy("store_location").agg(
        _count().alias("purchases"),
        money_sum("total_amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )
    ranked = _rank_all(stores, F.col("revenue").desc_nulls_last(), F.col("store_location").asc_nulls_last())
    return ranked.select("rank", "store_location", "purchases", "revenue", "customers")


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour of day."""
    return purchases.groupBy(F.hour("purchase_date").cast("int").alias("hour")).agg(
        _count().alias("purchases"), money_sum("total_amount").alias("revenue")
    )


def running_category_revenue(purchases: DataFrame) -> DataFrame:
    """Daily revenue per category with its running total over the category's days."""
    daily = purchases.groupBy("product_category", _day().alias("day")).agg(
        money_sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("product_category").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast("decimal(20,2)"))


def moving_average_revenue(purchases: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of every calendar day in the purchase range with a trailing average.

    The calendar is generated from the first and last purchase day, so its size
    is bounded by the time span, not by the number of purchases.
    """
    daily = purchases.groupBy(_day().alias("day")).agg(money_sum("total_amount").alias("revenue"))
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).where(F.col("lo").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    dense = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue")
    )
    w = Window.orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    avg = F.round(F.sum("revenue").over(w) / F.count(F.lit(1)).over(w).cast("decimal(20,0)"), 2)
    return dense.withColumn("avg_7d", avg.cast("decimal(20,2)"))


def top_products(purchases: DataFrame, k: int = 20) -> DataFrame:
    """The k products selling the most units, with purchases and revenue."""
    products = purchases.groupBy("product_name").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        _count().alias("purchases"),
        money_sum("total_amount").alias("revenue"),
    )
    top = _top(
        products,
        k,
        F.col("units").desc(),
        F.col("revenue").desc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    )
    return top.select("rank", "product_name", "units", "purchases", "revenue")


def recent_purchases_per_customer(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's k latest purchases.

    ``row_number() <= k`` is planned with a partial WindowGroupLimit before the
    shuffle, so a customer with millions of purchases sends only k rows per map
    task.
    """
    w = Window.partitionBy("customer_id").orderBy(F.col("purchase_date").desc(), F.col("purchase_id").asc())
    ranked = purchases.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("customer_id", "rank", "purchase_id", "purchase_date", "product_category", "total_amount")


def approx_order_value_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category p50, p90 and p99 of total_amount from a mergeable quantile sketch.

    ``percentile_approx`` returns values from the data with rank error at most
    1/accuracy of the group size, and aggregates partially on the map side.
    """
    rows = purchases.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    stats = rows.groupBy("product_category").agg(_count().alias("purchases"), q.alias("_q"))
    return stats.select(
        "product_category",
        "purchases",
        F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
    )


def approx_daily_unique_customers(purchases: DataFrame) -> DataFrame:
    """Distinct buyers per day, counted exactly: a day's buyers are few beside its purchases."""
    return purchases.groupBy(_day().alias("day")).agg(
        _count().alias("purchases"),
        F.count_distinct("customer_id").cast("double").alias("unique_customers"),
    )


def basket_size_by_payment(purchases: DataFrame) -> DataFrame:
    """Average quantity and order value per payment method and category; a null method is a group."""
    return purchases.groupBy("payment_method", "product_category").agg(
        _count().alias("purchases"),
        F.avg("quantity").alias("average_quantity"),
        money_average(money_sum("total_amount"), _count()).alias("average_order_value"),
    )


def customer_churn(purchases: DataFrame, cutoff: dt.date, as_of: dt.date) -> DataFrame:
    """Customers who last bought on a UTC day before ``cutoff``, with the days from then to ``as_of``."""
    last = purchases.groupBy("customer_id").agg(F.max("purchase_date").alias("last_purchase_date"))
    day = F.to_date("last_purchase_date")
    days = F.datediff(F.lit(as_of), day).alias("days_since_last_purchase")
    return last.where(day < F.lit(cutoff)).select("customer_id", "last_purchase_date", days)


def resend_changes(accepted_purchases: DataFrame) -> DataFrame:
    """Re-sent purchases whose amount, category or date differs from the record just before.

    The input holds each accepted record once. Two nulls are equal.
    """
    before = Window.partitionBy("customer_id", "purchase_id").orderBy("offset", "partition")
    now = F.struct("total_amount", "product_category", "purchase_date")
    pairs = accepted_purchases.select(
        "customer_id", "purchase_id", "partition", "offset", F.col("broker_time").alias("resent_at"), now.alias("new"),
        F.lag(now).over(before).alias("old"),
    )
    return pairs.where(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "customer_id",
        "purchase_id",
        "partition",
        "offset",
        "resent_at",
        F.col("old.total_amount").alias("old_total_amount"),
        F.col("new.total_amount").alias("new_total_amount"),
        F.col("old.product_category").alias("old_category"),
        F.col("new.product_category").alias("new_category"),
        F.col("old.purchase_date").alias("old_purchase_date"),
        F.col("new.purchase_date").alias("new_purchase_date"),
    )


# ------------------------------------------------------- per-customer summary


def customer_summary(purchases: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """One row per customer with a purchase, orphans included.

    Plain aggregates plus ``mode(..., deterministic=True)``, which picks the
    most frequent non-null value and, on a tie, the smallest. All of them
    aggregate partially on the map side, so the frequent customer is combined
    before the shuffle.
    """
    last_updated = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    summary = purchases.groupBy("customer_id").agg(
        _count().alias("_n"),
        money_sum("total_amount").alias("total_spent"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.mode("product_category", True).alias("favorite_category"),
        F.mode("payment_method", True).alias("preferred_payment_method"),
    )
    return summary.select(
        "customer_id",
        F.col("_n").cast("int").alias("total_purchases"),
        "total_spent",
        money_average(F.col("total_spent"), F.col("_n")).alias("average_order_value"),
        "first_purchase_date",
        "last_purchase_date",
        "favorite_category",
        "preferred_payment_method",
        last_updated.alias("last_updated"),
    )


def top_customers_by_spend(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k customers who spent the most, with their summary figures."""
    top = _top(summary, k, F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc())
    return top.select("rank", "customer_id", "total_purchases", "total_spent", "average_order_value")


def customer_purchase_frequency(summary: DataFrame) -> DataFrame:
    """Customers and their revenue per number of purchases made."""
    return summary.groupBy(F.col("total_purchases").alias("purchases_per_customer")).agg(
        _count().alias("customers"), F.sum("total_spent").cast("decimal(20,2)").alias("revenue")
    )


def customer_profiles(customers: DataFrame, summary: DataFrame) -> DataFrame:
    """Each current customer with summary figures; no purchases gives 0 and 0.00."""
    joined = customers.select("customer_id", "city", "state", "gender", "date_of_birth").join(
        summary, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        "city",
        "state",
        "gender",
        "date_of_birth",
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("int").alias("total_purchases"),
        F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(20,2)")).alias("total_spent"),
        "average_order_value",
        "last_purchase_date",
        "favorite_category",
    )


# ------------------------------------------------ purchases joined to customers


def spend_per_customer(purchases: DataFrame) -> DataFrame:
    """Purchases and revenue per customer_id: the pre-aggregate for joins."""
    return purchases.groupBy("customer_id").agg(
        _count().alias("purchases"), money_sum("total_amount").alias("revenue")
    )


def _revenue_by_customer_attribute(purchases: DataFrame, customers: DataFrame, attribute: Column, name: str) -> DataFrame:
    spend = spend_per_customer(purchases)
    matched = spend.join(customers.select("customer_id", attribute.alias(name)), "customer_id", "inner")
    return matched.groupBy(name).agg(
        F.sum("purchases").cast("long").alias("purchases"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        _count().alias("customers"),
    )


def revenue_by_state(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, revenue and buyers per state of the buying customer."""
    return _revenue_by_customer_attribute(purchases, customers, F.col("state"), "state")


def revenue_by_gender(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, revenue and average order value per customer gender."""
    grouped = _revenue_by_customer_attribute(purchases, customers, F.col("gender"), "gender")
    return grouped.select(
        "gender",
        "purchases",
        "revenue",
        money_average(F.col("revenue"), F.col("purchases")).alias("average_order_value"),
    )


# Age bands as (label, lowest age in the band), youngest first.
AGE_BANDS = (
    ("under 18", None),
    ("18-24", 18),
    ("25-34", 25),
    ("35-44", 35),
    ("45-54", 45),
    ("55-64", 55),
    ("65+", 65),
)


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on`` (birthday not yet reached: one less)."""
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(born: Column, on: Column) -> Column:
    age = completed_years(born, on)
    band = F.when(born.isNull(), F.lit(None).cast("string"))
    for label, lowest in reversed(AGE_BANDS[1:]):
        band = band.when(age >= lowest, F.lit(label))
    return band.otherwise(F.lit(AGE_BANDS[0][0]))


def revenue_by_age_band(purchases: DataFrame, customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Purchases, revenue and buyers per customer age band on ``as_of``."""
    on = F.lit(str(as_of)[:10]).cast("date")
    return _revenue_by_customer_attribute(purchases, customers, age_band(F.col("date_of_birth"), on), "age_band")


def orphan_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases whose customer_id has no customer row.

    Buyers are first reduced to distinct ids and anti-joined with the
    customers, which finds the orphan ids without moving purchase rows; the
    purchases are then semi-joined with that id set, which AQE broadcasts when
    it is small (it usually is) and otherwise splits on skew.
    """
    buyers = purchases.select("customer_id").distinct()
    orphans = buyers.join(customers.select("customer_id"), "customer_id", "left_anti")
    return purchases.join(orphans, "customer_id", "left_semi").select(
        "customer_id", "purchase_id", "purchase_date", "total_amount"
    )


def inactive_customers(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers with no purchase; buyers are reduced to distinct ids first."""
    buyers = purchases.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select("customer_id", "email", "created_at")


def rows_for_ids(table: DataFrame, requests: DataFrame, column: str = "customer_id") -> DataFrame:
    """Rows of ``table`` whose id matches a requested id, compared lower-cased.

    Requests are reduced to distinct non-null ids, then semi-joined, so repeated
    or unknown ids add no rows.
    """
    ids = requests.select(F.lower(F.col(column)).alias(column)).where(F.col(column).isNotNull()).distinct()
    return table.join(ids, column, "left_semi")
