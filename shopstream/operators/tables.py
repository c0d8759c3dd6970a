"""Keyed tables built from accepted change rows.

The warehouse keeps its tables as change logs of accepted rows, each row
carrying its version ``(offset, partition)``. A table's current state is
``latest_by_key``: per primary key, the row with the greatest version wins and
replaces the whole row, nulls included. Written out, the same operator is the
compaction job.

``latest_by_key`` is a ``row_number() = 1`` filter over a window partitioned by
the key. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle,
so each map task forwards at most one row per key: a key that holds a third of
all changes does not overload the task that receives it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import md5_uuid, utf8_text
from shopstream.schemas import (
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    VERSION_COLUMNS,
)


def latest_by_key(
    changes: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """One row per key: the change with the greatest version (all columns kept)."""
    order = [F.col(c).desc() for c in version]
    w = Window.partitionBy(*key).orderBy(*order)
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_customers(accepted_customers: DataFrame) -> DataFrame:
    """The customers table: one row per customer_id, latest version wins."""
    return latest_by_key(accepted_customers, ["customer_id"]).select(*CUSTOMER_COLUMNS)


def current_purchases(accepted_purchases: DataFrame) -> DataFrame:
    """The purchases table: one row per (customer_id, purchase_id)."""
    return latest_by_key(accepted_purchases, ["customer_id", "purchase_id"]).select(*PURCHASE_COLUMNS)


def date_bucket(ts_col: str) -> F.Column:
    """The UTC day of a timestamp as YYYY-MM-DD text (session zone is UTC)."""
    return F.date_format(F.col(ts_col), "yyyy-MM-dd")


def by_date_changes(accepted_purchases: DataFrame) -> DataFrame:
    """Change rows of purchases_by_date: day bucket, time, id, no discount or tax."""
    return accepted_purchases.select(
        date_bucket("purchase_date").alias("date_bucket"),
        F.col("purchase_date").alias("purchase_time"),
        "purchase_id",
        "customer_id",
        "product_name",
        "product_category",
        "product_price",
        "quantity",
        "total_amount",
        "payment_method",
        "store_location",
        *VERSION_COLUMNS,
    )


def by_category_changes(accepted_purchases: DataFrame) -> DataFrame:
    """Change rows of purchases_by_category: category first, no discount or tax."""
    return accepted_purchases.select(*PURCHASES_BY_CATEGORY.columns, *VERSION_COLUMNS)


def project_by_date(accepted_purchases: DataFrame) -> DataFrame:
    """purchases_by_date: latest per (date_bucket, purchase_time, purchase_id).

    A purchase re-sent with a new date keeps a row under each date, exactly as a
    keyed store written by upserts would.
    """
    rows = latest_by_key(by_date_changes(accepted_purchases), PURCHASES_BY_DATE.key)
    return rows.select(*PURCHASES_BY_DATE.columns)


def project_by_category(accepted_purchases: DataFrame) -> DataFrame:
    """purchases_by_category: latest per (product_category, purchase_date, purchase_id)."""
    rows = latest_by_key(by_category_changes(accepted_purchases), PURCHASES_BY_CATEGORY.key)
    return rows.select(*PURCHASES_BY_CATEGORY.columns)


def event_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> F.Column:
    """MD5 of 'topic:partition:offset' in UUID form, so a replay keeps its id."""
    text = F.concat_ws(":", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
    return md5_uuid(text)


def event_log_rows(decoded_with_reason: DataFrame, with_version: bool = False) -> DataFrame:
    """streaming_events rows from records decoded with their value and envelope.

    event_type is the envelope's, falling back to 'unknown'; event_timestamp is
    the envelope's send time, falling back to the broker time; processed means
    validation accepted the record. ``with_version`` keeps the record's
    (offset, partition) for change-log storage.
    """
    version = list(VERSION_COLUMNS) if with_version else []
    return decoded_with_reason.select(
        event_id().alias("event_id"),
        F.coalesce(F.col("envelope_event_type"), F.lit("unknown")).alias("event_type"),
        F.coalesce(F.col("envelope_sent_at"), F.col("broker_time")).alias("event_timestamp"),
        F.lower(F.col("customer_id")).alias("customer_id"),
        utf8_text("value").alias("event_data"),
        F.col("reject_reason").isNull().alias("processed"),
        F.col("broker_time").alias("created_at"),
        *version,
    )


def customer_versions(accepted_customers: DataFrame, slice_offsets: int = 100_000) -> DataFrame:
    """Every accepted version of each customer with its validity interval.

    version numbers follow arrival order (offset, partition); valid_to is the
    broker time of the next version, null for the current one. The input must
    hold each record once (deduplicated on its coordinates).

    A customer's history may be long, so it is not numbered in one task: it is
    cut into slices of ``slice_offsets`` offsets; each slice numbers its rows,
    and a small table with one row per (slice, customer) supplies the count of
    earlier versions and the first broker time of the next slice.
    """
    sliced = accepted_customers.withColumn("_slice", F.floor(F.col("offset") / slice_offsets))
    in_slice = Window.partitionBy("_slice", "customer_id").orderBy("offset", "partition")
    local = sliced.select(
        "*",
        F.row_number().over(in_slice).alias("_local"),
        F.lead("broker_time").over(in_slice).alias("_next_in_slice"),
    )
    per_slice = local.groupBy("_slice", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("broker_time", F.struct("offset", "partition")).alias("_first_time"),
    )
    across = Window.partitionBy("customer_id").orderBy("_slice")
    bases = per_slice.select(
        "_slice",
        "customer_id",
        (F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_base"),
        F.lead("_first_time").over(across).alias("_next_slice_time"),
    )
    joined = local.join(bases, ["_slice", "customer_id"])
    valid_to = F.coalesce(F.col("_next_in_slice"), F.col("_next_slice_time"))
    is_last_in_slice = F.col("_next_in_slice").isNull()
    return joined.select(
        *CUSTOMER_COLUMNS,
        (F.col("_base") + F.col("_local")).cast("int").alias("version"),
        F.col("broker_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        (is_last_in_slice & F.col("_next_slice_time").isNull()).alias("is_current"),
    )


def sort_for_storage(df: DataFrame, clustering: Sequence[tuple[str, bool]], partition_by: str | None) -> DataFrame:
    """Lay rows out in clustering order within each written file."""
    order = []
    if partition_by:
        order.append(F.col(partition_by))
    for column, descending in clustering:
        order.append(F.col(column).desc() if descending else F.col(column).asc())
    return df.sortWithinPartitions(*order) if order else df

