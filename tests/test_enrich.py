"""Price normalisation, pricing, weighted labels and customer assignment.

Order lines and weights are made up for the tests; expected values follow the
pricing rules and are checked against a brute-force computation where one exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import enrich, synthetic
from shopstream.plans import enrichment

D = Decimal
LINE_SCHEMA = (
    "line_id long, order_ref string, customer_id string, product_category string, product_name string,"
    " list_price double, quantity int, discount_rate double, purchase_date timestamp"
)
BAND_SCHEMA = "product_category string, min_price decimal(10,2), max_price decimal(10,2), quantity_mean double"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def bands_df(spark):
    return spark.createDataFrame([("Wide", D("0.01"), D("100000.00"), 1.5)], BAND_SCHEMA)


@pytest.mark.parametrize(
    "price, expected",
    [(9.994, "9.99"), (10.25, "10.00"), (10.75, "11.00"), (99.80, "100.00"), (100.50, "100.00"), (101.50, "102.00")],
)
def test_price_snapping(spark, price, expected):
    line = (1, "r", None, "Wide", "n", price, 1, 0.0, dt.datetime(2025, 1, 1))
    row = enrich.normalize_prices(lines_df(spark, [line]), bands_df(spark)).collect()[0]
    assert row.product_price == D(expected)


def test_unknown_category_uses_the_default_band_and_null_price_stays_null(spark):
    rows = [(1, "r", None, "Nope", "n", 500.0, 1, 0.0, dt.datetime(2025, 1, 1)),
            (2, "r", None, None, "n", 1.0, 1, 0.0, dt.datetime(2025, 1, 1)),
            (3, "r", None, "Wide", "n", None, 1, 0.0, dt.datetime(2025, 1, 1))]
    out = {r.line_id: r.product_price for r in enrich.normalize_prices(lines_df(spark, rows), bands_df(spark)).collect()}
    assert out == {1: D("100.00"), 2: D("10.00"), 3: None}


@pytest.mark.parametrize(
    "price, qty, rate, discount, tax, total",
    [(100.00, 2, 0.10, "20.00", "14.40", "194.40"), (19.50, 3, 0.0, "0.00", "4.68", "63.18"), (10.50, 1, 0.05, "0.53", "0.80", "10.77")],
)
def test_pricing_examples(spark, price, qty, rate, discount, tax, total):
    line = (1, "r", None, "Wide", "n", price, qty, rate, dt.datetime(2025, 1, 1))
    row = enrich.price_purchases(lines_df(spark, [line]), bands_df(spark)).collect()[0]
    assert (row.discount_amount, row.tax_amount, row.total_amount) == (D(discount), D(tax), D(total))


def test_null_inputs_give_null_outputs(spark):
    line = (1, "r", None, "Wide", "n", 10.0, None, 0.1, dt.datetime(2025, 1, 1))
    row = enrich.price_purchases(lines_df(spark, [line]), bands_df(spark)).collect()[0]
    assert row.product_price == D("10.00") and row.total_amount is None


def draw(seed, attribute, line_id):
    return int(hashlib.md5(f"{seed}:{attribute}:{line_id}".encode()).hexdigest()[:8], 16) / 2**32


def weights_df(spark):
    rows = [("payment_method", None, "Card", 1, 3.0), ("payment_method", None, "Cash", 2, 1.0),
            ("payment_method", None, "Cash", 2, 1.0),  # an exact copy counts once
            ("product_category", "1", "Books", 1, 1.0), ("product_category", "1", "Toys", 2, 1.0),
            ("product_category", "2", "Books", 1, 0.0), ("product_category", "2", "Toys", 2, 2.0)]
    return spark.createDataFrame(rows, "attribute string, group_key string, label string, position int, weight double")


def test_weighted_labels_match_brute_force(spark):
    rows = [(i, "r", None, "c", "n", 1.0, 1, 0.0, dt.datetime(2025, 1 + i % 2, 15)) for i in range(2000)]
    out = {r.line_id: r for r in enrich.assign_weighted(lines_df(spark, rows), weights_df(spark), 42).collect()}
    for i in range(2000):
        expected_pay = "Card" if draw(42, "payment_method", i) < 0.75 else "Cash"
        month = 1 + i % 2
        expected_cat = ("Books" if draw(42, "product_category", i) < 0.5 else "Toys") if month == 1 else "Toys"
        assert (out[i].payment_method, out[i].season_category) == (expected_pay, expected_cat)
    share = sum(1 for r in out.values() if r.payment_method == "Card") / 2000
    assert abs(share - 0.75) < 0.03


def test_assign_customers_matches_brute_force(spark):
    ids = sorted(hashlib.md5(str(i).encode()).hexdigest()[:8] + "-0000-4000-8000-000000000000" for i in range(300))
    customers = spark.createDataFrame([(c,) for c in ids], "customer_id string")
    rows = [(i, "r", None if i % 3 else "kept", "c", "n", 1.0, 1, 0.0, dt.datetime(2025, 1, 1)) for i in range(500)]
    out = {r.line_id: r for r in enrich.assign_customers(lines_df(spark, rows), customers, 42).collect()}
    assert len(out) == 500
    for i in range(500):
        if i % 3 == 0:
            assert (out[i].customer_id, out[i].assigned) == ("kept", False)
        else:
            assert out[i].customer_id == ids[int(draw(42, "customer_id", i) * len(ids))] and out[i].assigned


def test_assign_customers_without_customers_makes_new_ids(spark):
    customers = spark.createDataFrame([], "customer_id string")
    rows = [(i, "r", None, "c", "n", 1.0, 1, 0.0, dt.datetime(2025, 1, 1)) for i in range(20)]
    out = enrich.assign_customers(lines_df(spark, rows), customers, 42).collect()
    assert len({r.customer_id for r in out}) == 20 and all(r.assigned for r in out)
    assert all(len(r.customer_id) == 36 and r.customer_id == r.customer_id.lower() for r in out)


def test_dense_index_does_not_depend_on_partitioning(spark):
    ids = spark.createDataFrame([(hashlib.md5(str(i).encode()).hexdigest(),) for i in range(1000)], "customer_id string")
    one = sorted(enrich.dense_index(ids.coalesce(1)).collect())
    many = sorted(enrich.dense_index(ids.repartition(13)).collect())
    assert one == many
    assert [r.position for r in sorted(one, key=lambda r: r.customer_id)] == list(range(1000))


def test_synthetic_tables_are_reproducible(spark):
    weights = spark.createDataFrame(
        [("gender", None, "Female", 1, 1.0), ("gender", None, "Male", 2, 1.0), ("payment_method", None, "Cash", 1, 1.0)]
        + [("product_category", str(m), "Books", 1, 1.0) for m in range(1, 13)],
        "attribute string, group_key string, label string, position int, weight double",
    )
    bands = spark.createDataFrame([("Books", D("5.00"), D("50.00"), 1.5)], BAND_SCHEMA)
    customers = synthetic.synthesize_customers(spark, 50, weights, 7)
    a = synthetic.synthesize_purchases(spark, 200, customers, bands, weights, 7)
    b = synthetic.synthesize_purchases(spark, 200, customers.repartition(5), bands, weights, 7)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert all(D("5.00") <= r.product_price <= D("50.00") and 1 <= r.quantity <= 10 for r in rows)
    assert {r.customer_id for r in rows} <= {r.customer_id for r in customers.collect()}


def test_synthesized_purchases_follow_the_configured_rules(spark):
    import os

    from pyspark.sql import functions as F

    from shopstream.plans import enrichment
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    purchases = enrichment.synthesize_tables(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "order_lines.parquet")).count()
    assert purchases.count() == lines
    assert purchases.select("purchase_id").distinct().count() == lines
    bands = spark.read.parquet(os.path.join(folder, "price_bands.parquet"))
    joined = purchases.join(bands, "product_category", "left")
    outside = joined.where(
        (F.col("product_price") < F.coalesce("min_price", F.lit(D("10.00"))))
        | (F.col("product_price") > F.coalesce("max_price", F.lit(D("100.00"))))
    )
    assert outside.count() == 0
    assert purchases.where("quantity < 1 or quantity > 10").count() == 0
    assert purchases.where(F.col("customer_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")).count() == lines


def test_weighted_payment_shares_approach_the_weights(spark):
    import os

    from pyspark.sql import functions as F

    from shopstream.plans import enrichment
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    drawn = enrichment.assign_weighted(spark, folder)
    n = drawn.count()
    shares = {r.payment_method: r["count"] / n for r in drawn.groupBy("payment_method").count().collect()}
    weights = (
        spark.read.parquet(os.path.join(folder, "label_weights.parquet"))
        .where(F.col("attribute") == "payment_method")
        .dropDuplicates(["attribute", "group_key", "position"])
        .collect()
    )
    total = sum(w.weight for w in weights)
    for w in weights:
        assert abs(shares.get(w.label, 0.0) - w.weight / total) < 0.02


def test_seasonal_category_shares_approach_each_months_weights(spark):
    import os

    from pyspark.sql import functions as F

    from shopstream.plans import enrichment
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    lines = spark.read.parquet(os.path.join(folder, "order_lines.parquet")).select(
        "line_id", F.month("purchase_date").cast("string").alias("month")
    )
    drawn = enrichment.assign_weighted(spark, folder).join(lines, "line_id")
    counts = {(r.month, r.season_category): r["count"] for r in drawn.groupBy("month", "season_category").count().collect()}
    per_month = {r.month: r["count"] for r in drawn.groupBy("month").count().collect()}
    weights = (
        spark.read.parquet(os.path.join(folder, "label_weights.parquet"))
        .where(F.col("attribute") == "product_category")
        .dropDuplicates(["attribute", "group_key", "position"])
        .collect()
    )
    totals = {}
    for w in weights:
        totals[w.group_key] = totals.get(w.group_key, 0.0) + w.weight
    for w in weights:
        if w.group_key in per_month:
            share = counts.get((w.group_key, w.label), 0) / per_month[w.group_key]
            assert abs(share - w.weight / totals[w.group_key]) < 0.05


def test_customers_as_of_a_day(spark, small_dir):
    as_of = dt.datetime(2020, 5, 1)
    first, last = enrichment.synthesize_customers(spark, small_dir, rows=200, as_of=as_of).agg(F.min("created_at"), F.max("updated_at")).first()
    assert dt.datetime(2018, 4, 30) < first <= last <= as_of
