"""Batch jobs over a data folder: decoding, validation, tables, reports, lookups.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame plan over the folder's tables; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import lookups, quality, reports, segments
from shopstream.operators.tables import customer_versions as versions_of
from shopstream.operators.tables import event_log_rows
from shopstream.operators.tables import project_by_category as by_category
from shopstream.operators.tables import project_by_date as by_date
from shopstream.operators.decode import decode_records, dedupe_records
from shopstream.operators.validate import accepted, with_reject_reason
from shopstream.plans.inputs import Inputs
from shopstream.schemas import CUSTOMER, PURCHASE, PURCHASES_BY_CATEGORY, PURCHASES_BY_DATE, STREAMING_EVENTS
from shopstream.sources.topics import read_topic
from shopstream.sources.warehouse import partitioned_table, stored, table_file

# The time customer summaries are stamped with, unless a job passes another.
DEFAULT_AS_OF = dt.datetime(2026, 4, 1)

# ------------------------------------------------------------ decode, validate


def decode_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase topic record decoded into typed fields, repeats kept."""
    return Inputs(spark, data_dir).decoded(PURCHASE)


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer topic record decoded into typed fields, repeats kept."""
    return Inputs(spark, data_dir).decoded(CUSTOMER)


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of either topic that fails validation, with its reason."""
    inputs = Inputs(spark, data_dir)
    return inputs.rejected(CUSTOMER).unionByName(inputs.rejected(PURCHASE))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per topic and reason, with their share of the topic's distinct records."""
    return quality.reject_summary(Inputs(spark, data_dir).checked_both)


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed records and re-sent messages per topic, in one pass per topic."""
    inputs = Inputs(spark, data_dir)
    parts = []
    for payload, keys in ((CUSTOMER, ["customer_id"]), (PURCHASE, ["customer_id", "purchase_id"])):
        checked = with_reject_reason(inputs.decoded(payload), payload)
        copies = checked.groupBy("topic", "partition", "offset").agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("reject_reason").alias("reject_reason"),
            *[F.first(F.lower(key)).alias(key) for key in keys],
        )
        parts.append(quality.duplicate_messages(copies, {payload.topic: keys}))
    return parts[0].unionByName(parts[1])


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted purchase records by whole days between purchase time and broker time."""
    return quality.late_arrivals(Inputs(spark, data_dir).accepted(PURCHASE))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and broker minute: events, errors, running totals and running rate."""
    return quality.ingest_throughput(Inputs(spark, data_dir).checked_both)


# -------------------------------------------------------------- current tables


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers table as an upserting ingest leaves it."""
    return Inputs(spark, data_dir).customers


def current_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases table as an upserting ingest leaves it."""
    return Inputs(spark, data_dir).purchases


def project_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day-keyed purchases table, a folder per day: latest row per (day, time, purchase_id)."""
    return partitioned_table(by_date(Inputs(spark, data_dir).accepted(PURCHASE, distinct=False)), PURCHASES_BY_DATE)


def project_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category-keyed purchases table, a folder per category: latest row per (category, date, purchase_id)."""
    return partitioned_table(by_category(Inputs(spark, data_dir).accepted(PURCHASE, distinct=False)), PURCHASES_BY_CATEGORY)


def build_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streaming_events, a folder per event type: one row per distinct record of either topic."""
    return partitioned_table(event_log_rows(Inputs(spark, data_dir).checked_both), STREAMING_EVENTS)


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted customer version with its validity interval, in arrival order."""
    return versions_of(Inputs(spark, data_dir).accepted(CUSTOMER))


def known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids of all accepted customer records."""
    return reports.known_customers(Inputs(spark, data_dir).accepted(CUSTOMER, distinct=False))


def customer_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-customer purchase summary stamped with ``as_of``."""
    return reports.customer_summary(Inputs(spark, data_dir).purchases, as_of)


# ------------------------------------------------------------------- reports


def _customers(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Inputs(spark, data_dir).customers)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _purchases(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(Inputs(spark, data_dir).purchases)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


customer_totals = _customers(reports.customer_totals)
gender_distribution = _customers(reports.gender_distribution)
top_locations = _customers(reports.top_locations)
shared_emails = _customers(reports.shared_emails)
new_customers_per_day = _customers(reports.new_customers_per_day)

purchase_totals = _purchases(reports.purchase_totals)
category_stats = _purchases(reports.category_stats)
top_categories = _purchases(reports.top_categories)
payment_distribution = _purchases(reports.payment_distribution)
payment_by_category = _purchases(reports.payment_by_category)
quantity_distribution = _purchases(reports.quantity_distribution)
discount_usage = _purchases(reports.discount_usage)
pricing_audit = _purchases(reports.pricing_audit)
daily_revenue = _purchases(reports.daily_revenue)
category_daily_revenue = _purchases(reports.category_daily_revenue)
monthly_category_share = _purchases(reports.monthly_category_share)
store_revenue = _purchases(reports.store_revenue)
hourly_purchase_profile = _purchases(reports.hourly_purchase_profile)
running_category_revenue = _purchases(reports.running_category_revenue)
moving_average_revenue = _purchases(reports.moving_average_revenue)
top_products = _purchases(reports.top_products)
recent_purchases_per_customer = _purchases(reports.recent_purchases_per_customer)
approx_order_value_quantiles = _purchases(reports.approx_order_value_quantiles)
approx_daily_unique_customers = _purchases(reports.approx_daily_unique_customers)
basket_size_by_payment = _purchases(reports.basket_size_by_payment)


def customer_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 12, 1), as_of: dt.date = dt.date(2026, 4, 1)
) -> DataFrame:
    """Customers whose last current purchase is older than ``cutoff``."""
    return reports.customer_churn(Inputs(spark, data_dir).purchases, cutoff, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back in the months after their first purchase."""
    return segments.cohort_retention(Inputs(spark, data_dir).purchases)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Customers scored on recency, frequency and amount of their purchases."""
    return segments.rfm_scores(stored(customer_summary(spark, data_dir), "rfm_scores"), as_of)


def product_affinity(spark: SparkSession, data_dir: str, min_customers: int = 3) -> DataFrame:
    """Products that the same customers buy more often than chance suggests."""
    bought = Inputs(spark, data_dir).purchases.where("product_name is not null").select("customer_id", "product_name")
    return segments.product_affinity(stored(bought.distinct(), "product_affinity"), min_customers)


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in re-sent purchases, over the purchase topic and its later corrections."""
    inputs = Inputs(spark, data_dir)
    corrections = read_topic(inputs.spark, table_file(data_dir, "correction_topic"))
    records = inputs.records(PURCHASE).unionByName(corrections)
    return reports.resend_changes(dedupe_records(accepted(decode_records(records, PURCHASE), PURCHASE)))


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row customer and purchase statistics report."""
    inputs = Inputs(spark, data_dir)
    return quality.statistics_report(inputs.customers, inputs.purchases)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and buyers per state of the current customers."""
    inputs = Inputs(spark, data_dir)
    return reports.revenue_by_state(inputs.purchases, inputs.customers)


def revenue_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, purchases and average order value per customer gender."""
    inputs = Inputs(spark, data_dir)
    return reports.revenue_by_gender(inputs.purchases, inputs.customers)


def revenue_by_age_band(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Revenue and buyers per customer age band on ``as_of``."""
    inputs = Inputs(spark, data_dir)
    return reports.revenue_by_age_band(inputs.purchases, inputs.customers, as_of)


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases whose customer has no customer record."""
    inputs = Inputs(spark, data_dir)
    return reports.orphan_purchases(inputs.purchases, inputs.customers)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers with no current purchase."""
    inputs = Inputs(spark, data_dir)
    return reports.inactive_customers(inputs.customers, inputs.purchases)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers who spent the most."""
    return reports.top_customers_by_spend(customer_summary(spark, data_dir))


def customer_purchase_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers made each number of purchases, with their revenue."""
    return reports.customer_purchase_frequency(customer_summary(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current customer's demographics with purchase summary figures."""
    inputs = Inputs(spark, data_dir)
    return reports.customer_profiles(inputs.customers, reports.customer_summary(inputs.purchases, DEFAULT_AS_OF))


def summaries_by_id(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer summaries for the requested ids (lower-cased, repeats and unknowns ignored)."""
    inputs = Inputs(spark, data_dir)
    return reports.rows_for_ids(reports.customer_summary(inputs.purchases, as_of), inputs.table("id_lookups"))


# ------------------------------------------------------------------- lookups


def customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers for the requested ids (lower-cased, repeats and unknowns ignored)."""
    inputs = Inputs(spark, data_dir)
    return lookups.customers_by_id(inputs.customers, inputs.table("id_lookups"))


def customers_by_email(spark: SparkSession, data_dir: str, email: str | None = None) -> DataFrame:
    """Customers with one email; by default the smallest current email."""
    inputs = Inputs(spark, data_dir)
    target = email if email is not None else inputs.min_of(inputs.customers, "email")
    return lookups.customers_by_email(inputs.customers, target)


def customers_by_city(spark: SparkSession, data_dir: str, city: str = "Marquibar Falls") -> DataFrame:
    """Current customers living in one city (exact text)."""
    return lookups.customers_by_city(Inputs(spark, data_dir).customers, city)


def customer_purchases(
    spark: SparkSession,
    data_dir: str,
    customer_id: str = "3c9f00c6-1b72-45ca-acd6-022c97a27077",
    purchase_id: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One customer's current purchases by purchase_id descending."""
    return lookups.customer_purchases(Inputs(spark, data_dir).purchases, customer_id, purchase_id, limit)


def purchases_with_category(spark: SparkSession, data_dir: str, category: str = "Home & Garden") -> DataFrame:
    """Current purchases of one exact product category."""
    return lookups.purchases_with_category(Inputs(spark, data_dir).purchases, category)


def purchases_at(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Purchases at one instant; by default that of the smallest purchase_id."""
    inputs = Inputs(spark, data_dir)
    if at is None:
        first = inputs.purchases.select(
            F.min_by("purchase_date", F.struct("purchase_id", "customer_id"))
        ).scalar()
        return lookups.purchases_at(inputs.purchases, first)
    return lookups.purchases_at(inputs.purchases, at)


def purchases_in_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-12-01 00:00:00",
    end: str = "2025-12-08 00:00:00",
    limit: int | None = None,
) -> DataFrame:
    """Day-keyed purchases with start <= time < end, newest first."""
    return lookups.purchases_in_range(by_date(Inputs(spark, data_dir).accepted(PURCHASE, distinct=False)), start, end, limit)


def category_timeline(
    spark: SparkSession,
    data_dir: str,
    category: str = "Electronics",
    start: str = "2025-10-01 00:00:00",
    end: str = "2026-01-01 00:00:00",
    limit: int | None = None,
) -> DataFrame:
    """One category's purchases over [start, end), newest first."""
    return lookups.category_timeline(by_category(Inputs(spark, data_dir).accepted(PURCHASE, distinct=False)), category, start, end, limit)


def events_by_type(
    spark: SparkSession,
    data_dir: str,
    event_type: str = "purchase_made",
    start: str = "2026-02-01 00:00:00",
    end: str = "2026-02-02 00:00:00",
    processed: bool | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Event log rows of one type over [start, end), newest first."""
    return lookups.events_by_type(event_log_rows(Inputs(spark, data_dir).checked_both), event_type, start, end, processed, limit)

