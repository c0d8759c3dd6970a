"""Builders of small topic records for tests.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import RECORD_SCHEMA

BASE_PURCHASE = {
    "event_type": "purchase_made",
    "timestamp": "2024-03-01T10:05:00.123456",
    "data": {
        "purchase_id": "00000000-0000-4000-8000-0000000000a1",
        "customer_id": "00000000-0000-4000-8000-0000000000c1",
        "product_name": "Desk Lamp",
        "product_category": "Home & Garden",
        "product_price": 100,
        "quantity": 2,
        "total_amount": 194.4,
        "purchase_date": "2024-03-01T10:00:00",
        "payment_method": "Cash",
        "store_location": "Denver, CO",
        "discount_amount": 20.0,
        "tax_amount": 14.4,
        "created_at": "2024-03-01T10:04:00",
    },
}

BASE_CUSTOMER = {
    "event_type": "customer_created",
    "timestamp": "2024-03-01T09:00:00.000001",
    "data": {
        "customer_id": "00000000-0000-4000-8000-0000000000c1",
        "first_name": "Ana",
        "last_name": "Ortiz",
        "email": "ana.ortiz@example.test",
        "phone": "+1-555-0100",
        "address": "1 Main St",
        "city": "Denver",
        "state": "CO",
        "country": "USA",
        "zip_code": "00123",
        "date_of_birth": "1990-05-17",
        "gender": "Female",
        "created_at": "2024-01-01T00:00:00",
        "updated_at": "2024-02-01T00:00:00",
    },
}


def purchase(**changes) -> dict:
    """The base purchase message with data fields replaced (None deletes a field)."""
    msg = copy.deepcopy(BASE_PURCHASE)
    for k, v in changes.items():
        if v is _DELETE:
            msg["data"].pop(k, None)
        else:
            msg["data"][k] = v
    return msg


def customer(**changes) -> dict:
    msg = copy.deepcopy(BASE_CUSTOMER)
    for k, v in changes.items():
        if v is _DELETE:
            msg["data"].pop(k, None)
        else:
            msg["data"][k] = v
    return msg


class _Delete:
    pass


_DELETE = _Delete()
DELETE = _DELETE


def record(value, topic: str, partition: int, offset: int, key: str | None = None, minute: int = 0) -> tuple:
    """One topic record; ``value`` is a message dict, raw text, or None."""
    if isinstance(value, dict):
        raw = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        raw = value.encode("utf-8")
    else:
        raw = None
    broker = dt.datetime(2026, 1, 1, 0, 0, 0) + dt.timedelta(minutes=minute, seconds=offset)
    return (key.encode("utf-8") if key is not None else None, raw, topic, partition, offset, broker, 0)


def records_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def write_topic(df: DataFrame, folder: str, files: int = 1, mode: str = "overwrite") -> None:
    """Write records as Parquet files in offset order (one file per slice)."""
    df.repartitionByRange(files, "offset").sortWithinPartitions("offset", "partition").write.mode(mode).parquet(folder)
