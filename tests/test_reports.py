"""Reports on small hand-made tables, checked against values worked out by hand.

Rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream.operators import reports
from shopstream.operators.quality import statistics_report
from shopstream.schemas import PURCHASE_COLUMNS

D = Decimal
T0 = dt.datetime(2025, 1, 1, 10, 0)


def purchases_df(spark, rows):
    """rows: (customer_id, purchase_id, category, payment, amount, date, quantity, store)."""
    data = []
    for cid, pid, cat, pay, amount, when, qty, store in rows:
        data.append((cid, pid, "thing", cat, D("1.00"), qty, amount, when, pay, store, D("0.00"), D("0.00"), when))
    schema = (
        "customer_id string, purchase_id string, product_name string, product_category string, product_price decimal(10,2),"
        " quantity int, total_amount decimal(10,2), purchase_date timestamp, payment_method string, store_location string,"
        " discount_amount decimal(10,2), tax_amount decimal(10,2), created_at timestamp"
    )
    return spark.createDataFrame(data, schema).select(*PURCHASE_COLUMNS)


def customers_df(spark, rows):
    """rows: (customer_id, city, state, gender, date_of_birth, email)."""
    schema = "customer_id string, city string, state string, gender string, date_of_birth date, email string, created_at timestamp"
    return spark.createDataFrame([(*r, T0) for r in rows], schema)


def test_favourite_category_ties_go_to_the_smallest(spark):
    rows = [("c", f"p{i}", cat, "Cash", D("1.00"), T0, 1, "s") for i, cat in enumerate(["b", "a", "b", "a", "c"])]
    summary = reports.customer_summary(purchases_df(spark, rows), dt.datetime(2026, 4, 1)).collect()[0]
    assert summary.favorite_category == "a"
    assert summary.total_purchases == 5 and summary.total_spent == D("5.00")
    assert summary.last_updated == dt.datetime(2026, 4, 1)


def test_average_is_rounded_once_half_up(spark):
    amounts = [D("0.01"), D("0.01"), D("0.00"), D("0.00")]  # 0.02 / 4 = 0.005 -> 0.01
    rows = [("c", f"p{i}", "a", "Cash", a, T0, 1, "s") for i, a in enumerate(amounts)]
    totals = reports.purchase_totals(purchases_df(spark, rows)).collect()[0]
    assert totals.average_order_value == D("0.01")


def test_null_city_counts_as_one_distinct_value(spark):
    customers = customers_df(spark, [("1", "x", "S", "Male", None, None), ("2", "x", "S", "Male", None, None), ("3", None, "S", None, None, None)])
    row = reports.customer_totals(customers).collect()[0]
    assert (row.total_customers, row.unique_cities, row.unique_states) == (3, 2, 1)


def test_empty_input_gives_no_rows(spark):
    empty_p = purchases_df(spark, []).limit(0)
    empty_c = customers_df(spark, []).limit(0)
    assert reports.purchase_totals(empty_p).count() == 0
    assert reports.customer_totals(empty_c).count() == 0
    assert statistics_report(empty_c, empty_p).count() == 0


def test_report_with_one_empty_side_has_nulls_there(spark):
    rows = [("c", "p1", "a", "Cash", D("2.00"), T0, 1, "s")]
    report = statistics_report(customers_df(spark, []).limit(0), purchases_df(spark, rows)).collect()[0]
    assert report.total_customers is None and report.top_cities is None
    assert report.total_purchases == 1 and report.top_categories[0].product_category == "a"


def test_rankings_break_ties_by_name_with_null_last(spark):
    customers = customers_df(
        spark,
        [(str(i), city, "S", "Male", None, None) for i, city in enumerate(["b", "a", None, "b", "a", None, "c"])],
    )
    top = reports.top_locations(customers, 10).where("kind = 'city'").orderBy("rank").collect()
    assert [(r.location, r.customers) for r in top] == [("a", 2), ("b", 2), (None, 2), ("c", 1)]


def test_category_revenue_adds_up_to_total_revenue(spark):
    rows = [("c", f"p{i}", ["a", "b", None][i % 3], "Cash", D(f"{i}.25"), T0, 1, "s") for i in range(10)]
    df = purchases_df(spark, rows)
    total = reports.purchase_totals(df).collect()[0].total_revenue
    assert sum(r.revenue for r in reports.category_stats(df).collect()) == total


def test_revenue_is_null_when_every_amount_is_null(spark):
    rows = [("c", "p1", "a", "Cash", None, T0, 1, "s"), ("c", "p2", "b", "Cash", D("3.00"), T0, 1, "s")]
    stats = {r.product_category: r for r in reports.category_stats(purchases_df(spark, rows)).collect()}
    assert stats["a"].revenue is None and stats["a"].purchases == 1


def test_moving_average_covers_every_day_in_range(spark):
    rows = [("c", "p1", "a", "Cash", D("7.00"), T0, 1, "s"), ("c", "p2", "a", "Cash", D("1.00"), T0 + dt.timedelta(days=3), 1, "s")]
    out = reports.moving_average_revenue(purchases_df(spark, rows)).orderBy("day").collect()
    assert [r.revenue for r in out] == [D("7.00"), D("0.00"), D("0.00"), D("1.00")]
    assert [r.avg_7d for r in out] == [D("7.00"), D("3.50"), D("2.33"), D("2.00")]


def test_age_bands_use_completed_years(spark):
    customers = customers_df(
        spark,
        [
            ("a", "x", "S", "M", dt.date(2008, 4, 2), None),  # 17 on 2026-04-01
            ("b", "x", "S", "M", dt.date(2008, 4, 1), None),  # 18
            ("c", "x", "S", "M", dt.date(1961, 4, 1), None),  # 65
            ("d", "x", "S", "M", None, None),
        ],
    )
    rows = [(cid, f"p{cid}", "a", "Cash", D("1.00"), T0, 1, "s") for cid in "abcd"]
    bands = {r.age_band: r.customers for r in reports.revenue_by_age_band(purchases_df(spark, rows), customers, "2026-04-01").collect()}
    assert bands == {"under 18": 1, "18-24": 1, "65+": 1, None: 1}


def test_recent_purchases_keep_three_per_customer(spark):
    rows = [("hot", f"p{i}", "a", "Cash", D("1.00"), T0 + dt.timedelta(days=i), 1, "s") for i in range(50)]
    rows += [("cold", "q1", "a", "Cash", D("1.00"), T0, 1, "s")]
    out = reports.recent_purchases_per_customer(purchases_df(spark, rows)).collect()
    hot = sorted((r.rank, r.purchase_id) for r in out if r.customer_id == "hot")
    assert hot == [(1, "p49"), (2, "p48"), (3, "p47")]
    assert [(r.rank, r.purchase_id) for r in out if r.customer_id == "cold"] == [(1, "q1")]


def test_shared_emails_compare_trimmed_lower_case(spark):
    customers = customers_df(
        spark,
        [("2", "x", "S", "M", None, " A@x.test"), ("1", "x", "S", "M", None, "a@X.test\t"), ("3", "x", "S", "M", None, None), ("4", "x", "S", "M", None, "b@x.test")],
    )
    out = reports.shared_emails(customers).collect()
    assert [(r.email, r.customers, r.customer_ids) for r in out] == [("a@x.test", 2, ["1", "2"])]


def test_approximate_quantiles_are_within_bounds(spark):
    rows = [("c", f"p{i}", "a", "Cash", D(i) / 100, T0, 1, "s") for i in range(1, 2001)]
    q = reports.approx_order_value_quantiles(purchases_df(spark, rows)).collect()[0]
    for value, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        at_or_below = int(value * 100)
        assert abs(at_or_below - p * 2000) <= 0.01 * 2000 + 1


def test_approximate_distinct_is_exact_for_small_days(spark):
    rows = [(f"c{i % 40}", f"p{i}", "a", "Cash", D("1.00"), T0, 1, "s") for i in range(400)]
    rows += [(f"d{i}", f"q{i}", "a", "Cash", D("1.00"), T0 + dt.timedelta(days=1), 1, "s") for i in range(3000)]
    out = {r.day: r for r in reports.approx_daily_unique_customers(purchases_df(spark, rows)).collect()}
    small, big = out[T0.date()], out[T0.date() + dt.timedelta(days=1)]
    assert small.unique_customers == 40 and small.purchases == 400
    assert abs(big.unique_customers - 3000) <= 0.05 * 3000


def test_orphans_and_inactive_customers(spark):
    customers = customers_df(spark, [("c1", "x", "S", "M", None, None), ("c2", "x", "S", "M", None, None)])
    rows = [("c1", "p1", "a", "Cash", D("1.00"), T0, 1, "s"), ("zz", "p2", "a", "Cash", D("1.00"), T0, 1, "s")]
    p = purchases_df(spark, rows)
    assert [r.customer_id for r in reports.orphan_purchases(p, customers).collect()] == ["zz"]
    assert [r.customer_id for r in reports.inactive_customers(customers, p).collect()] == ["c2"]
    profiles = {r.customer_id: r for r in reports.customer_profiles(customers, reports.customer_summary(p, T0)).collect()}
    assert profiles["c2"].total_purchases == 0 and profiles["c2"].total_spent == D("0.00")
    assert set(profiles) == {"c1", "c2"}


def test_pricing_audit_flags_gaps_above_a_cent(spark):
    base = purchases_df(spark, [("c", "p1", "a", "Cash", D("2.00"), T0, 2, "s"), ("c", "p2", "a", "Cash", D("2.01"), T0, 2, "s"),
                                ("c", "p3", "a", "Cash", D("2.02"), T0, 2, "s")])
    out = reports.pricing_audit(base.withColumn("product_price", F.lit(D("1.00")).cast("decimal(10,2)")))
    assert [(r.purchase_id, r.difference) for r in out.collect()] == [("p3", D("0.02"))]
