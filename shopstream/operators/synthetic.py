"""Seeded synthetic customers and purchases of any size, for load tests.

Rows come from ``spark.range`` and every random choice is ``uniform_draw`` of
(seed, attribute, row id), so the tables depend only on the seed, the sizes and
``as_of``, never on partitioning. The value rules follow the warehouse's data:
gender, payment method and month-weighted category from the weight table; a
log-normal price around a point of the category's band, normalised to the
band's price grid; an exponential quantity with the category's mean, held to
1..10; a 30% chance of a 5-25% discount; and exact 8% tax pricing.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.columns import md5_uuid, uniform_draw
from shopstream.operators.enrich import assign_weighted, draw_label, weight_intervals, with_amounts, with_prices

# Syllables that names, streets and cities are composed from.
SYLLABLES = ("ka", "lo", "mar", "el", "ve", "ri", "do", "sa", "ne", "tu", "bel", "cor", "fen", "wy", "thi", "zu")
STREET_KINDS = ("St", "Ave", "Rd", "Ln", "Way", "Ct", "Blvd", "Dr")
CITY_SUFFIXES = ("", " Falls", " Springs", " Harbor", "ville", "ton")
STATES = ("AL", "AZ", "CA", "CO", "CT", "FL", "GA", "IL", "IN", "MA", "MI", "MN", "MO", "NC", "NJ", "NY", "OH", "OR", "PA", "TN", "TX", "VA", "WA", "WI")
EMAIL_DOMAINS = ("mail.example", "post.example", "letters.test", "courier.test")
PRODUCT_WORDS = ("Lamp", "Kettle", "Scarf", "Helmet", "Rug", "Charger", "Vase", "Kite", "Bench", "Frame")
COLOURS = ("Cobalt", "Crimson", "Ivory", "Jade", "Onyx", "Teal", "Umber", "Violet")


def _pick(options: tuple[str, ...], u: Column) -> Column:
    """The option at position floor(u * len) of a fixed vocabulary."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.floor(u * len(options)) + 1).cast("int"))


def _word(seed: int, name: str, row_id: Column, parts: int = 2) -> Column:
    pieces = [_pick(SYLLABLES, uniform_draw(seed, f"{name}{i}", row_id)) for i in range(parts)]
    return F.initcap(F.concat(*pieces))


def _mailbox(seed: int, row: Column, first: Column, last: Column) -> Column:
    """The part of an e-mail address before @, in one of six usual forms of a name."""
    number = lambda most: (F.floor(uniform_draw(seed, "mail_number", row) * most) + 1).cast("string")
    forms = F.array(
        F.concat(first, F.lit("."), last),
        F.concat(first, last),
        F.concat(first, F.lit("_"), last),
        F.concat(F.left(first, F.lit(1)), last),
        F.concat(first, number(999)),
        F.concat(first, F.lit("."), last, number(99)),
    )
    return F.get(forms, F.floor(uniform_draw(seed, "mail_form", row) * 6).cast("int"))


def synthesize_customers(spark: SparkSession, n: int, weights: DataFrame, seed: int = 42, as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """``n`` customers with the 14 customer columns."""
    ids = spark.range(n).withColumnRenamed("id", "row")
    row = F.col("row")
    genders = draw_label(ids, weight_intervals(weights, "gender"), F.lit(""), uniform_draw(seed, "gender", row), "gender")
    first = _word(seed, "first", row)
    last = _word(seed, "last", row, 3)
    created = F.lit(as_of).cast("timestamp") - F.make_interval(
        mins=F.floor(uniform_draw(seed, "created", row) * 2 * 365 * 24 * 60).cast("int")
    )
    # Whole years from 18 to 80, then less than a year more in days.
    years = F.floor(18 + uniform_draw(seed, "age", row) * 63).cast("int")
    days = F.floor(uniform_draw(seed, "birthday", row) * 365).cast("int")
    born = F.date_sub(F.add_months(F.lit(as_of.date()), -12 * years), days)
    return genders.select(
        md5_uuid(F.concat_ws(":", F.lit(str(seed)), F.lit("customer"), row.cast("string"))).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat(_mailbox(seed, row, F.lower(first), F.lower(last)), F.lit("@"), _pick(EMAIL_DOMAINS, uniform_draw(seed, "domain", row))).alias("email"),
        F.concat(F.lit("+1-555-"), F.lpad((F.floor(uniform_draw(seed, "phone", row) * 10000)).cast("string"), 4, "0")).alias("phone"),
        F.concat_ws(" ", (F.floor(uniform_draw(seed, "house", row) * 9899) + 100).cast("string"), _word(seed, "street", row), _pick(STREET_KINDS, uniform_draw(seed, "kind", row))).alias("address"),
        F.concat(_word(seed, "city", row), _pick(CITY_SUFFIXES, uniform_draw(seed, "suffix", row))).alias("city"),
        _pick(STATES, uniform_draw(seed, "state", row)).alias("state"),
        F.lit("USA").alias("country"),
        F.lpad((F.floor(uniform_draw(seed, "zip", row) * 100000)).cast("string"), 5, "0").alias("zip_code"),
        born.alias("date_of_birth"),
        "gender",
        created.alias("created_at"),
        (created + F.make_interval(mins=F.floor(uniform_draw(seed, "updated", row) * (F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(created)) / 60).cast("int"))).alias("updated_at"),
    )


def synthesize_purchases(
    spark: SparkSession,
    n: int,
    customers: DataFrame,
    bands: DataFrame,
    weights: DataFrame,
    seed: int = 42,
    as_of: dt.datetime = dt.datetime(2026, 1, 1),
) -> DataFrame:
    """``n`` priced purchases of uniformly chosen ``customers`` (13 purchase columns)."""
    from shopstream.operators.enrich import assign_customers

    rows = spark.range(n).withColumnRenamed("id", "line_id")
    row = F.col("line_id")
    dated = rows.select(
        "line_id",
        (F.lit(as_of).cast("timestamp") - F.make_interval(secs=F.floor(uniform_draw(seed, "date", row) * 365 * 86400).cast("int"))).alias("purchase_date"),
    )
    labels = assign_weighted(dated, weights, seed)
    band = bands.select("product_category", "min_price", "max_price", "quantity_mean")
    lines = dated.join(labels, "line_id").withColumnRenamed("season_category", "product_category").join(
        F.broadcast(band), "product_category", "left"
    )
    lo = F.coalesce(F.col("min_price"), F.lit(10)).cast("double")
    hi = F.coalesce(F.col("max_price"), F.lit(100)).cast("double")
    centre = lo + uniform_draw(seed, "centre", row) * ((lo + hi) / 2 - lo)
    sigma = (hi - lo) / 4 / ((lo + hi) / 2)
    # Box-Muller normal draw from two uniforms, then a log-normal price.
    normal = F.sqrt(-2 * F.log(1 - uniform_draw(seed, "n1", row))) * F.cos(2 * math.pi * uniform_draw(seed, "n2", row))
    price = F.exp(F.log(centre) + sigma * normal)
    mean = F.coalesce(F.col("quantity_mean"), F.lit(1.5))
    quantity = F.least(F.greatest(F.floor(-mean * F.log(1 - uniform_draw(seed, "qty", row))), F.lit(1)), F.lit(10)).cast("int")
    rate = F.when(uniform_draw(seed, "has_discount", row) < 0.3, F.round(0.05 + uniform_draw(seed, "rate", row) * 0.20, 4)).otherwise(0.0)
    order_lines = lines.select(
        "line_id",
        "product_category",
        "purchase_date",
        "payment_method",
        price.alias("list_price"),
        quantity.alias("quantity"),
        rate.alias("discount_rate"),
        F.concat_ws(" ", _pick(COLOURS, uniform_draw(seed, "colour", row)), _pick(PRODUCT_WORDS, uniform_draw(seed, "word", row))).alias("product_name"),
        F.lit(None).cast("string").alias("customer_id"),
    )
    buyers = assign_customers(order_lines, customers, seed).select("line_id", "customer_id")
    out = with_amounts(with_prices(order_lines, bands)).drop("customer_id").join(buyers, "line_id")
    return out.select(
        "customer_id",
        md5_uuid(F.concat_ws(":", F.lit(str(seed)), F.lit("purchase"), row.cast("string"))).alias("purchase_id"),
        "product_name",
        "product_category",
        "product_price",
        "quantity",
        "total_amount",
        "purchase_date",
        "payment_method",
        F.concat(_word(seed, "store", row), F.lit(", "), _pick(STATES, uniform_draw(seed, "store_state", row))).alias("store_location"),
        "discount_amount",
        "tax_amount",
        (F.col("purchase_date") + F.make_interval(mins=F.floor(uniform_draw(seed, "created_lag", row) * 61).cast("int"))).alias("created_at"),
    )
