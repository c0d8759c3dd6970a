"""Retention, scores, affinity, star schema and exports against plain Python on the same purchases."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from shopstream.operators import segments, star
from shopstream.operators.synthetic import synthesize_customers
from shopstream.plans import batch, marts, outputs
from shopstream.plans.inputs import Inputs


def test_cohorts_count_each_customer_once_a_month(spark):
    visits = [("a", 2025, 12), ("a", 2025, 12), ("a", 2026, 2), ("b", 2025, 12), ("c", 2026, 1)]
    rows = spark.createDataFrame([(c, dt.datetime(y, m, 5)) for c, y, m in visits], "customer_id string, purchase_date timestamp")
    found = {(r.cohort, r.months_since): (r.customers, r.share) for r in segments.cohort_retention(rows).collect()}
    december, january = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    assert found == {(december, 0): (2, 1.0), (december, 2): (1, 0.5), (january, 0): (1, 1.0)}


def test_scores_follow_the_share_of_worse_customers(spark):
    draw = random.Random(5)
    rows = [
        (str(i), dt.datetime(2026, 1, draw.randint(1, 28)), draw.randint(1, 4), draw.choice([None, Decimal(draw.randint(-500, 900_000)) / 100]))
        for i in range(83)
    ]
    summary = spark.createDataFrame(rows, "customer_id string, last_purchase_date timestamp, total_purchases int, total_spent decimal(20,2)")
    lowest = Decimal(-10**9)
    values = [(day, n, lowest if spent is None else spent) for _, day, n, spent in rows]
    want = {
        row[0]: tuple(1 + 5 * sum(other[i] < mine[i] for other in values) // len(values) for i in range(3))
        for row, mine in zip(rows, values, strict=True)
    }
    found = segments.rfm_scores(summary, dt.date(2026, 4, 1)).collect()
    assert {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in found} == want
    assert len(found) == len(rows)


def test_affinity_equals_counting_all_pairs(spark):
    draw = random.Random(3)
    products = [f"p{i}" for i in range(14)]
    # One customer has bought everything; the others have small baskets.
    baskets = {"all": set(products)} | {f"c{i}": set(draw.sample(products, draw.randint(1, 5))) for i in range(40)}
    rows = spark.createDataFrame([(c, p) for c, basket in baskets.items() for p in basket], "customer_id string, product_name string")
    common, buyers = defaultdict(int), defaultdict(int)
    for basket in baskets.values():
        for product in basket:
            buyers[product] += 1
        for pair in combinations(sorted(basket), 2):
            common[pair] += 1
    want = {
        (a, b): (n, n * len(baskets) / (buyers[a] * buyers[b]))
        for (a, b), n in common.items()
        if n >= 3 and n * len(baskets) > buyers[a] * buyers[b]
    }
    found = {(r.product_a, r.product_b): (r.customers, r.lift) for r in segments.product_affinity(rows).collect()}
    assert found == want and want


def test_a_purchase_gets_the_newest_version_known_at_its_time(spark):
    at = lambda minute: dt.datetime(2026, 1, 1, 0, minute)
    # Version 2 arrived after version 3 started, by broker time.
    versions = spark.createDataFrame([("a", 1, at(10)), ("a", 2, at(30)), ("a", 3, at(20))], "customer_id string, version int, valid_from timestamp")
    times = [("a", 5), ("a", 10), ("a", 19), ("a", 20), ("a", 40), ("b", 10)]
    purchases = spark.createDataFrame([(c, str(m), at(m)) for c, m in times], "customer_id string, purchase_id string, broker_time timestamp")
    purchases = purchases.withColumn("purchase_date", F.col("broker_time"))
    for column in ("product_name", "product_category", "store_location", "payment_method", "quantity", "total_amount"):
        purchases = purchases.withColumn(column, F.lit(None).cast("string"))
    found = {(r.customer_id, int(r.purchase_id)): r.customer_version for r in star.purchase_facts(purchases, versions).collect()}
    assert found == {("a", 5): 1, ("a", 10): 1, ("a", 19): 1, ("a", 20): 3, ("a", 40): 3, ("b", 10): None}


def test_star_schema_keeps_every_purchase(spark, small_dir):
    joined = marts.build_star_schema(spark, small_dir)
    same = ["customer_id", "purchase_id", "product_name", "product_category", "store_location", "quantity", "total_amount"]
    purchases = batch.current_purchases(spark, small_dir)
    assert joined.count() == purchases.count()
    assert joined.select(same).exceptAll(purchases.select(same)).isEmpty()


def test_exported_changes_bring_the_old_state_up_to_date(spark, small_dir):
    since = dt.datetime(2026, 3, 1)
    listed = marts.export_changes(spark, small_dir, since).where("table_name = 'customers'")
    accepted = Inputs(spark, small_dir).accepted(marts.CUSTOMER)
    new = {r.customer_id: r for r in marts.latest_by_key(accepted, ["customer_id"]).select(*marts.CUSTOMER_COLUMNS).collect()}
    earlier = accepted.where(F.col("broker_time") < F.lit(since))
    old = {r.customer_id: r for r in marts.latest_by_key(earlier, ["customer_id"]).select(*marts.CUSTOMER_COLUMNS).collect()}
    want = {k: "update" if k in old else "insert" for k, row in new.items() if old.get(k) != row}
    assert {r.customer_id: r.operation for r in listed.collect()} == want


def test_named_tables_can_be_filled_again(spark, small_dir):
    first, again = (marts.create_tables(spark, small_dir, "retail_test").collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    rows = {r.table_name: r.row_count for r in first}
    assert rows["purchases"] == batch.current_purchases(spark, small_dir).count()
    assert spark.table("retail_test.purchases_by_category").where("product_category is null").isEmpty()


def test_synthetic_customers_follow_the_value_rules(spark, small_dir):
    as_of = dt.date(2026, 1, 1)
    people = synthesize_customers(spark, 2000, Inputs(spark, small_dir).table("label_weights"))
    rules = marts.value_rules.customer_rules(Inputs(spark, small_dir).table("label_weights"), as_of)
    assert marts.value_rules.with_failures(people, rules).where("size(failed_rules) > 0").isEmpty()
    assert people.dropna().select("customer_id").distinct().count() == 2000


def test_erased_customers_are_gone_from_all_tables(spark, small_dir):
    report = {r.table_name: r for r in outputs.erase_customers(spark, small_dir).collect()}
    asked = Inputs(spark, small_dir).table("id_lookups").select(F.lower("customer_id").alias("customer_id")).distinct()
    # A record's key names its customer as well, so ids in rows alone give a lower bound.
    left = batch.current_customers(spark, small_dir).join(asked, "customer_id", "left_anti").count()
    assert 0 < report["customers"].rows_after <= left
    assert all(r.erased > 0 for r in report.values()) and len(report) == 7
