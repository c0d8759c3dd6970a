"""What happens when purchases are re-sent with new values, on hand-worked records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import reports
from shopstream.operators.decode import decode_records
from shopstream.operators.enrich import normalize_prices
from shopstream.operators.validate import accepted
from shopstream.schemas import PURCHASE
from tests.records import purchase, record, records_df

# Made-up purchases of one customer.
FIRST = purchase(product_category="Books", total_amount=10.0)
MOVED = purchase(product_category="Toys", total_amount=10.0)


def test_resend_changes_lists_only_changes(spark):
    values = [FIRST, FIRST, MOVED]
    rows = records_df(spark, [record(v, "purchases", 0, i) for i, v in enumerate(values)])
    found = reports.resend_changes(accepted(decode_records(rows, PURCHASE), PURCHASE)).collect()
    assert [(r.offset, r.old_category, r.new_category, r.old_total_amount) for r in found] == [(2, "Books", "Toys", Decimal("10.00"))]


def test_churn_and_basket_size(spark):
    at = lambda day: dt.datetime(2025, 11, day, 23, 59)
    rows = [("a", at(29), "card", 2, Decimal("10.00")), ("a", at(30), None, 4, None), ("b", dt.datetime(2025, 12, 1), "card", None, Decimal("5.01"))]
    data = spark.createDataFrame(rows, "customer_id string, purchase_date timestamp, payment_method string, quantity int, total_amount decimal(10,2)")
    data = data.withColumn("product_category", F.lit("Books"))
    churn = reports.customer_churn(data, dt.date(2025, 12, 1), dt.date(2026, 4, 1)).collect()
    assert [(r.customer_id, r.days_since_last_purchase) for r in churn] == [("a", 122)]
    sizes = {r.payment_method: tuple(r)[2:] for r in reports.basket_size_by_payment(data).collect()}
    assert sizes == {"card": (2, 2.0, Decimal("7.51")), None: (1, 4.0, None)}


@pytest.mark.parametrize("extra", [" trailing", "}", ", {}"])
def test_text_after_the_object_makes_it_invalid(spark, extra):
    row = records_df(spark, [record(FIRST, "purchases", 0, 0)]).withColumn("value", F.concat("value", F.lit(extra).cast("binary")))
    assert not decode_records(row, PURCHASE).first().payload_ok


def test_prices_are_rounded_once(spark):
    lines = spark.createDataFrame([(1, "x", 9.99499996), (2, "x", 10.2500001)], "line_id long, product_category string, list_price double")
    bands = spark.createDataFrame([("x", 1, 100)], "product_category string, min_price int, max_price int")
    bands = bands.select("product_category", *[F.col(c).cast("decimal(10,2)") for c in ("min_price", "max_price")])
    prices = {r.line_id: r.product_price for r in normalize_prices(lines, bands).collect()}
    assert prices == {1: Decimal("9.99"), 2: Decimal("10.50")}
