"""Decoding and validation of topic records, on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopstream.operators.decode import decode_records, encode_records
from shopstream.operators.validate import accepted, reject_reason
from shopstream.schemas import CUSTOMER, CUSTOMER_COLUMNS, PURCHASE
from tests.records import DELETE, customer, purchase, record, records_df


def decode_one(spark, value, payload=PURCHASE):
    topic = "purchases" if payload is PURCHASE else "customers"
    df = decode_records(records_df(spark, [record(value, topic, 0, 1, key="k")]), payload)
    return df.withColumn("reason", reject_reason(payload)).collect()[0]


def test_valid_message_decodes_every_field(spark):
    row = decode_one(spark, purchase())
    assert row.payload_ok and row.reason is None
    assert row.product_price == Decimal("100.00") and row.quantity == 2
    assert row.total_amount == Decimal("194.40")
    assert row.purchase_date == dt.datetime(2024, 3, 1, 10, 0)
    assert row.sent_at == dt.datetime(2024, 3, 1, 10, 5, 0, 123456)
    assert row.event_type == "purchase_made" and row.record_key == "k"


@pytest.mark.parametrize(
    "changes, field, expected",
    [
        ({"total_amount": 1.005}, "total_amount", Decimal("1.01")),
        ({"total_amount": "12.5"}, "total_amount", Decimal("12.50")),
        ({"total_amount": 123456789.5}, "total_amount", None),
        ({"total_amount": "x"}, "total_amount", None),
        ({"quantity": "2"}, "quantity", None),
        ({"quantity": 2.5}, "quantity", None),
        ({"purchase_id": 7}, "purchase_id", "7"),
        ({"purchase_date": "2024-03-01T23:30:00-05:00"}, "purchase_date", dt.datetime(2024, 3, 2, 4, 30)),
        ({"purchase_date": "2024-03-01T10:00:00Z"}, "purchase_date", dt.datetime(2024, 3, 1, 10, 0)),
        ({"purchase_date": "nope"}, "purchase_date", None),
        ({"purchase_date": "2024"}, "purchase_date", None),
        ({"loyalty_tier": "gold"}, "product_name", "Desk Lamp"),
    ],
)
def test_mistyped_fields_are_null_and_siblings_survive(spark, changes, field, expected):
    row = decode_one(spark, purchase(**changes))
    assert row.payload_ok
    assert row[field] == expected
    assert row.product_name == "Desk Lamp"


@pytest.mark.parametrize(
    "value, reason",
    [
        (purchase(), None),
        ({**purchase(), "event_type": "purchase_updated"}, None),
        (purchase(purchase_date="2024-03-01T23:30:00-05:00"), None),
        (purchase(purchase_date="nope"), "null_key"),
        (purchase(customer_id=DELETE), "null_key"),
        (purchase(product_category=DELETE), "null_key"),
        (purchase(purchase_id=DELETE), "null_id"),
        (purchase(purchase_id=""), "invalid_uuid"),
        (purchase(purchase_id=7), "invalid_uuid"),
        (purchase(purchase_id=" 00000000-0000-4000-8000-0000000000a1"), "invalid_uuid"),
        (purchase(customer_id="not-a-uuid"), "invalid_uuid"),
        (purchase(purchase_id="00000000-0000-4000-8000-0000000000A1"), None),
        ('{"event_type": "purchase_made", "timestamp": "', "malformed_json"),
        ("plain text", "malformed_json"),
        (None, "malformed_json"),
        ({"event_type": "purchase_made", "data": None}, "malformed_json"),
        ({"event_type": "purchase_made", "data": 5}, "malformed_json"),
    ],
)
def test_first_failing_reason(spark, value, reason):
    assert decode_one(spark, value).reason == reason


def test_malformed_payload_nulls_every_payload_column(spark):
    row = decode_one(spark, {"event_type": "purchase_made", "timestamp": "2024-03-01T10:00:00", "data": None})
    assert not row.payload_ok
    assert row.event_type is None and row.sent_at is None and row.purchase_id is None


@pytest.mark.parametrize(
    "dob, expected",
    [("1990-05-17", dt.date(1990, 5, 17)), ("1990-13-45", None), ("2023-02-30", None), ("unknown", None), ("", None)],
)
def test_dates_of_birth(spark, dob, expected):
    row = decode_one(spark, customer(date_of_birth=dob), CUSTOMER)
    assert row.date_of_birth == expected


def test_customer_text_is_kept_exactly(spark):
    row = decode_one(spark, customer(city=" São Paulo ", email="Ana@Example.TEST"), CUSTOMER)
    assert row.city == " São Paulo " and row.email == "Ana@Example.TEST"


def test_accepted_ids_are_lower_cased(spark):
    df = records_df(spark, [record(purchase(purchase_id="00000000-0000-4000-8000-0000000000A1"), "purchases", 0, 1)])
    rows = accepted(decode_records(df, PURCHASE), PURCHASE).collect()
    assert rows[0].purchase_id == "00000000-0000-4000-8000-0000000000a1"


def test_encoding_round_trips_through_decoding(spark):
    msgs = [
        customer(),
        customer(customer_id="00000000-0000-4000-8000-0000000000c2", phone=None, city="Zürich", date_of_birth="2000-02-29"),
    ]
    typed = decode_records(records_df(spark, [record(m, "customers", 0, i) for i, m in enumerate(msgs)]), CUSTOMER)
    rows = typed.select(*CUSTOMER_COLUMNS)
    encoded = encode_records(rows, CUSTOMER, CUSTOMER_COLUMNS)
    back = decode_records(
        encoded.selectExpr(
            "cast(key as binary) as key",
            "cast(value as binary) as value",
            "'customers' as topic",
            "0 as partition",
            "0L as offset",
            "current_timestamp() as timestamp",
            "0 as timestampType",
        ),
        CUSTOMER,
    ).select(*CUSTOMER_COLUMNS)
    assert sorted(back.collect()) == sorted(rows.collect())


# Made-up values that a lenient reader would take for something else.
@pytest.mark.parametrize(
    "value",
    [
        "{'data':{'purchase_id':'a'}}",
        '{"data":{"purchase_id":"a","quantity":NaN}}',
        '{"data":{"purchase_id":"a"}}]junk',
        '{"data":{"purchase_id":"a"}},{"data":{}}',
        '{"data":{"purchase_id":"a"}} x',
        '{"data":{"purchase_id":"a","product_name":01}}',
        "null",
        "",
    ],
)
def test_only_one_whole_json_object_is_accepted(spark, value):
    row = decode_records(records_df(spark, [record(value, "purchases", 0, 0)]), PURCHASE).first()
    assert row.payload_ok is False and row.purchase_id is None


@pytest.mark.parametrize(
    "literal, text",
    [
        ("1.50", "1.50"), ("1e3", "1e3"), ("-0", "-0"), ("12345678901234567890123.50", "12345678901234567890123.50"),
        ("true", None), ('{"a": 1}', None), ("[1]", None), ("null", None), ('"true"', "true"), ('"1.50"', "1.50"), ('"[1]"', "[1]"),
    ],
)
def test_text_fields_take_text_and_numbers_as_written(spark, literal, text):
    other = '"nested": {"product_name": 7}, "store_location": false'
    value = f'{{"event_type": {literal}, "data": {{"purchase_id": "a", "product_name" : {literal}, {other}, "quantity": 3}}}}'
    row = decode_records(records_df(spark, [record(value, "purchases", 0, 0)]), PURCHASE).first()
    assert (row.event_type, row.product_name) == (text, text)
    assert (row.payload_ok, row.purchase_id, row.quantity, row.store_location) == (True, "a", 3, None)
