"""Reports without reference SQL, checked against exact or component results on real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import batch
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_statistics_report_agrees_with_its_parts(spark, scale):
    folder = os.path.join(data_root(), scale)
    row = batch.statistics_report(spark, folder).collect()[0]
    ct = batch.customer_totals(spark, folder).collect()[0]
    pt = batch.purchase_totals(spark, folder).collect()[0]
    assert (row.total_customers, row.unique_cities, row.unique_states) == tuple(ct)
    assert (row.total_purchases, row.total_revenue, row.average_order_value) == tuple(pt)

    def by_label(rows):
        return sorted(rows, key=lambda r: (r[0] is None, r[0] or ""))

    assert [tuple(x) for x in row.gender_distribution] == [tuple(r) for r in by_label(batch.gender_distribution(spark, folder).collect())]
    assert [tuple(x) for x in row.payment_method_distribution] == [
        tuple(r) for r in by_label(batch.payment_distribution(spark, folder).collect())
    ]
    stats = by_label(batch.category_stats(spark, folder).collect())
    assert [tuple(x) for x in row.category_distribution] == [(r.product_category, r.purchases) for r in stats]
    assert [tuple(x) for x in row.category_revenue] == [(r.product_category, r.revenue) for r in stats]
    ranked = batch.top_categories(spark, folder).orderBy("rank").collect()
    assert [tuple(x) for x in row.top_categories] == [(r.product_category, r.revenue) for r in ranked]
    locations = batch.top_locations(spark, folder).orderBy("kind", "rank").collect()
    assert [tuple(x) for x in row.top_cities] == [(r.location, r.customers) for r in locations if r.kind == "city"]
    assert [tuple(x) for x in row.top_states] == [(r.location, r.customers) for r in locations if r.kind == "state"]


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_buyers_meet_their_bounds(spark, scale):
    folder = os.path.join(data_root(), scale)
    purchases = batch.current_purchases(spark, folder)
    exact = {
        r.day: (r.n, r.buyers)
        for r in purchases.groupBy(F.to_date("purchase_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("buyers"))
        .collect()
    }
    approx = {r.day: r for r in batch.approx_daily_unique_customers(spark, folder).collect()}
    assert set(approx) == set(exact)
    errors = []
    for day, (n, buyers) in exact.items():
        assert approx[day].purchases == n
        if buyers < 100:
            assert approx[day].unique_customers == buyers
        errors.append(abs(approx[day].unique_customers - buyers) / buyers)
    assert max(errors) <= 0.15
    assert sorted(errors)[int(0.95 * (len(errors) - 1))] <= 0.05


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quantiles_meet_their_rank_bounds(spark, scale):
    folder = os.path.join(data_root(), scale)
    purchases = batch.current_purchases(spark, folder).where(F.col("total_amount").isNotNull())
    amounts = {}
    for r in purchases.select("product_category", "total_amount").collect():
        amounts.setdefault(r.product_category, []).append(r.total_amount)
    for row in batch.approx_order_value_quantiles(spark, folder).collect():
        values = amounts[row.product_category]
        assert row.purchases == len(values)
        for value, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert value in values
            at_or_below = sum(1 for v in values if v <= value)
            assert abs(at_or_below - q * len(values)) <= 0.01 * len(values) + 1
