"""Keyed reads over the warehouse tables.

Each read returns a table's columns in its clustering order and takes an
optional ``limit``. Time ranges are half-open, ``[start, end)``.

Filters on key columns are applied before last-write-wins resolution by
Catalyst itself (a filter on window partition columns is pushed below the
window), and reads of the day-keyed table also filter on ``date_bucket`` so that
a partitioned table is pruned to the days in range. Filters on non-key columns
(email, city, category of the full purchase row) must see current rows only, so
callers pass the current table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.reports import rows_for_ids


def _ts(value: dt.datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df.limit(limit) if limit is not None else df


def customers_by_id(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Current customer rows for a table of requested ids (compared lower-cased)."""
    return rows_for_ids(customers, requests)


def customers_by_email(customers: DataFrame, email: str | Column) -> DataFrame:
    """Customers whose current email equals ``email`` exactly."""
    target = email if isinstance(email, Column) else F.lit(email)
    return customers.where(F.col("email") == target)


def customers_by_city(customers: DataFrame, city: str) -> DataFrame:
    return customers.where(F.col("city") == F.lit(city))


def customer_purchases(
    purchases: DataFrame, customer_id: str, purchase_id: str | None = None, limit: int | None = None
) -> DataFrame:
    """One customer's purchases by purchase_id descending (not by time)."""
    rows = purchases.where(F.col("customer_id") == F.lower(F.lit(customer_id)))
    if purchase_id is not None:
        rows = rows.where(F.col("purchase_id") == F.lower(F.lit(purchase_id)))
    return _limited(rows.orderBy(F.col("purchase_id").desc()), limit)


def purchases_with_category(purchases: DataFrame, category: str) -> DataFrame:
    return purchases.where(F.col("product_category") == F.lit(category))


def purchases_at(purchases: DataFrame, at: dt.datetime | str | Column) -> DataFrame:
    target = at if isinstance(at, Column) else _ts(at)
    return purchases.where(F.col("purchase_date") == target)


def bucket_bounds(start: dt.datetime | str, end: dt.datetime | str) -> tuple[Column, Column]:
    """The first and last YYYY-MM-DD day bucket a range [start, end) can touch."""
    lo = F.date_format(_ts(start), "yyyy-MM-dd")
    hi = F.date_format(_ts(end) - F.expr("INTERVAL 1 MICROSECOND"), "yyyy-MM-dd")
    return lo, hi


def purchases_in_range(
    by_date: DataFrame, start: dt.datetime | str, end: dt.datetime | str, limit: int | None = None
) -> DataFrame:
    """Rows of purchases_by_date with start <= purchase_time < end, newest first."""
    lo, hi = bucket_bounds(start, end)
    rows = by_date.where(
        (F.col("date_bucket") >= lo)
        & (F.col("date_bucket") <= hi)
        & (F.col("purchase_time") >= _ts(start))
        & (F.col("purchase_time") < _ts(end))
    )
    ordered = rows.orderBy(F.col("purchase_time").desc(), F.col("purchase_id").asc())
    return _limited(ordered, limit)


def category_timeline(
    by_category: DataFrame,
    category: str,
    start: dt.datetime | str,
    end: dt.datetime | str,
    limit: int | None = None,
) -> DataFrame:
    """One category of purchases_by_category over [start, end), newest first."""
    rows = by_category.where(
        (F.col("product_category") == F.lit(category))
        & (F.col("purchase_date") >= _ts(start))
        & (F.col("purchase_date") < _ts(end))
    )
    ordered = rows.orderBy(F.col("purchase_date").desc(), F.col("purchase_id").asc())
    return _limited(ordered, limit)


def events_by_type(
    events: DataFrame,
    event_type: str,
    start: dt.datetime | str,
    end: dt.datetime | str,
    processed: bool | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Event log rows of one type over [start, end), newest first."""
    cond = (
        (F.col("event_type") == F.lit(event_type))
        & (F.col("event_timestamp") >= _ts(start))
        & (F.col("event_timestamp") < _ts(end))
    )
    if processed is not None:
        cond = cond & (F.col("processed") == F.lit(processed))
    ordered = events.where(cond).orderBy(F.col("event_timestamp").desc(), F.col("event_id").asc())
    return _limited(ordered, limit)
