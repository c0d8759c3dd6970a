"""Validation of decoded messages: what the warehouse tables accept.

A decoded record is rejected with the first failing reason, in this order:

1. ``malformed_json``: the value is not a JSON object whose ``data`` is an object;
2. ``null_id``: the message id is null (customer_id for customers, purchase_id
   for purchases);
3. ``invalid_uuid``: the id, or a non-null purchase customer_id, is not an
   8-4-4-4-12 hexadecimal UUID (either case passes; surrounding space fails);
4. ``null_key`` (purchases only): customer_id, purchase_date or
   product_category is null, so the row could not be keyed in every table.

Accepted records have their ids lower-cased. Accepted plus rejected is the
input; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.columns import is_uuid, utf8_text
from shopstream.schemas import CUSTOMER, PURCHASE, Payload

REJECT_REASONS = ("malformed_json", "null_id", "invalid_uuid", "null_key")


def reject_reason(payload: Payload) -> Column:
    """The first failing reason of a decoded row, or null if it is accepted."""
    ok = F.col("payload_ok")
    if payload is PURCHASE:
        pid, cid = F.col("purchase_id"), F.col("customer_id")
        return (
            F.when(~ok, F.lit("malformed_json"))
            .when(pid.isNull(), F.lit("null_id"))
            .when(~is_uuid(pid) | (cid.isNotNull() & ~is_uuid(cid)), F.lit("invalid_uuid"))
            .when(
                cid.isNull() | F.col("purchase_date").isNull() | F.col("product_category").isNull(),
                F.lit("null_key"),
            )
        )
    if payload is CUSTOMER:
        cid = F.col("customer_id")
        return (
            F.when(~ok, F.lit("malformed_json"))
            .when(cid.isNull(), F.lit("null_id"))
            .when(~is_uuid(cid), F.lit("invalid_uuid"))
        )
    raise ValueError(f"unknown payload {payload.name}")


def with_reject_reason(decoded: DataFrame, payload: Payload) -> DataFrame:
    return decoded.withColumn("reject_reason", reject_reason(payload))


def accepted(decoded: DataFrame, payload: Payload) -> DataFrame:
    """Rows that pass validation, with customer_id and purchase_id lower-cased."""
    lowered = {"customer_id", "purchase_id"} if payload is PURCHASE else {"customer_id"}
    columns = [F.lower(F.col(c)).alias(c) if c in lowered else F.col(c) for c in decoded.columns]
    return decoded.where(reject_reason(payload).isNull()).select(*columns)


def rejected(decoded: DataFrame, payload: Payload) -> DataFrame:
    """Rejected rows: topic, partition, offset, broker_time, reject_reason, raw_value.

    ``decoded`` must carry the raw ``value`` column (``decode_records(...,
    keep_value=True)``).
    """
    rows = with_reject_reason(decoded, payload).where(F.col("reject_reason").isNotNull())
    return rows.select(
        "topic",
        "partition",
        "offset",
        "broker_time",
        "reject_reason",
        utf8_text("value").alias("raw_value"),
    )
