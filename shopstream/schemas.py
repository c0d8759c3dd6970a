"""Wire and table schemas of the retail event warehouse.

Two kinds of schema live here:

* the *wire* schemas: the stream record layout (Kafka's record schema, shared by
  the file-backed topics) and the JSON envelope ``{event_type, timestamp, data}``
  carried in a record's value;
* the *table* schemas: the typed rows the warehouse keeps, with each table's
  primary key, partition column and clustering order.

Every wire field is nullable and is declared by hand; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STRING = T.StringType()
MONEY = T.DecimalType(10, 2)

# The record layout of a topic, identical to Spark's Kafka source schema.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", STRING),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class Payload:
    """One kind of message: its topic, envelope fields and typed fields.

    ``wire`` lists the fields of ``data`` with the type the JSON parser reads
    them as; ``timestamps`` and ``dates`` name the text fields that are parsed
    afterwards into TIMESTAMP and DATE.
    """

    name: str
    topic: str
    event_type: str
    id_column: str
    wire: tuple[tuple[str, T.DataType], ...]
    timestamps: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    # Order of the typed fields in decoded rows (defaults to the wire order).
    output_order: tuple[str, ...] = ()

    @property
    def field_names(self) -> list[str]:
        return list(self.output_order) or [name for name, _ in self.wire]

    def envelope_schema(self) -> T.StructType:
        data = T.StructType([T.StructField(n, t) for n, t in self.wire])
        return T.StructType(
            [
                T.StructField("event_type", STRING),
                T.StructField("timestamp", STRING),
                T.StructField("data", data),
            ]
        )


CUSTOMER = Payload(
    name="customers",
    topic="customers",
    event_type="customer_created",
    id_column="customer_id",
    wire=tuple(
        (n, STRING)
        for n in (
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "phone",
            "address",
            "city",
            "state",
            "country",
            "zip_code",
            "date_of_birth",
            "gender",
            "created_at",
            "updated_at",
        )
    ),
    timestamps=("created_at", "updated_at"),
    dates=("date_of_birth",),
)

PURCHASE = Payload(
    name="purchases",
    topic="purchases",
    event_type="purchase_made",
    id_column="purchase_id",
    wire=(
        ("purchase_id", STRING),
        ("customer_id", STRING),
        ("product_name", STRING),
        ("product_category", STRING),
        ("product_price", MONEY),
        ("quantity", T.IntegerType()),
        ("total_amount", MONEY),
        ("purchase_date", STRING),
        ("payment_method", STRING),
        ("store_location", STRING),
        ("discount_amount", MONEY),
        ("tax_amount", MONEY),
        ("created_at", STRING),
    ),
    timestamps=("purchase_date", "created_at"),
    output_order=(
        "customer_id",
        "purchase_id",
        "product_name",
        "product_category",
        "product_price",
        "quantity",
        "total_amount",
        "purchase_date",
        "payment_method",
        "store_location",
        "discount_amount",
        "tax_amount",
        "created_at",
    ),
)

@dataclass(frozen=True)
class TableSpec:
    """A keyed warehouse table: columns, primary key, partitioning, clustering."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    # (column, descending) pairs in storage order within a partition.
    clustering: tuple[tuple[str, bool], ...] = ()
    # Columns looked up by equality that the compacted files index with
    # Parquet bloom filters, so point reads skip row groups without the value.
    bloom_filters: tuple[str, ...] = ()
    # Whether ``partition_by`` has few values, so that every task may write to all folders.
    few_folders: bool = False

    @property
    def storage_order(self) -> tuple[tuple[str, bool], ...]:
        """The clustering, or the key of a table that has none."""
        return self.clustering or tuple((c, False) for c in self.key)


CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "country",
    "zip_code",
    "date_of_birth",
    "gender",
    "created_at",
    "updated_at",
)

PURCHASE_COLUMNS = (
    "customer_id",
    "purchase_id",
    "product_name",
    "product_category",
    "product_price",
    "quantity",
    "total_amount",
    "purchase_date",
    "payment_method",
    "store_location",
    "discount_amount",
    "tax_amount",
    "created_at",
)

CUSTOMERS = TableSpec("customers", CUSTOMER_COLUMNS, ("customer_id",), bloom_filters=("email", "city"))

PURCHASES = TableSpec(
    "purchases",
    PURCHASE_COLUMNS,
    ("customer_id", "purchase_id"),
    clustering=(("customer_id", False), ("purchase_id", True)),
    bloom_filters=("product_category",),
)

PURCHASES_BY_DATE = TableSpec(
    "purchases_by_date",
    (
        "date_bucket",
        "purchase_time",
        "purchase_id",
        "customer_id",
        "product_name",
        "product_category",
        "product_price",
        "quantity",
        "total_amount",
        "payment_method",
        "store_location",
    ),
    ("date_bucket", "purchase_time", "purchase_id"),
    partition_by="date_bucket",
    clustering=(("purchase_time", True), ("purchase_id", False)),
)

PURCHASES_BY_CATEGORY = TableSpec(
    "purchases_by_category",
    (
        "product_category",
        "purchase_date",
        "purchase_id",
        "customer_id",
        "product_name",
        "product_price",
        "quantity",
        "total_amount",
        "payment_method",
        "store_location",
    ),
    ("product_category", "purchase_date", "purchase_id"),
    partition_by="product_category",
    clustering=(("purchase_date", True), ("purchase_id", False)),
    few_folders=True,
)

CUSTOMER_SUMMARY = TableSpec(
    "customer_summary",
    (
        "customer_id",
        "total_purchases",
        "total_spent",
        "average_order_value",
        "first_purchase_date",
        "last_purchase_date",
        "favorite_category",
        "preferred_payment_method",
        "last_updated",
    ),
    ("customer_id",),
)

# Signed counts of purchases, from which summaries are read (operators.tallies).
PURCHASE_TALLIES = TableSpec(
    "purchase_tallies",
    ("customer_id", "day", "kind", "label", "at", "purchases", "amounts", "spent"),
    ("customer_id", "day", "kind", "label", "at"),
)

STREAMING_EVENTS = TableSpec(
    "streaming_events",
    (
        "event_id",
        "event_type",
        "event_timestamp",
        "customer_id",
        "event_data",
        "processed",
        "created_at",
    ),
    ("event_id",),
    partition_by="event_type",
    clustering=(("event_timestamp", True), ("event_id", False)),
    few_folders=True,
)

REJECTS = TableSpec(
    "rejects",
    ("topic", "partition", "offset", "broker_time", "reject_reason", "raw_value"),
    ("topic", "partition", "offset"),
)

UPSERTED_TABLES = (
    CUSTOMERS,
    PURCHASES,
    PURCHASES_BY_DATE,
    PURCHASES_BY_CATEGORY,
    STREAMING_EVENTS,
)

# The version of a change row: later offsets win; partition breaks ties.
VERSION_COLUMNS = ("offset", "partition")
