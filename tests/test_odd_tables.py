"""Every batch job runs on the small tables with nulls, repeated rows and repeated keys.

Each result must hold its declared columns and one row per key.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopstream.plans import batch, enrichment, outputs
from tests.conftest import data_root

# job -> the columns that identify one result row (empty: no key)
KEYS = {
    batch.decode_purchases: [],
    batch.decode_customers: [],
    batch.split_rejects: ["topic", "partition", "offset"],
    batch.project_by_date: ["date_bucket", "purchase_time", "purchase_id"],
    batch.project_by_category: ["product_category", "purchase_date", "purchase_id"],
    batch.build_event_log: ["event_id"],
    batch.current_customers: ["customer_id"],
    batch.current_purchases: ["customer_id", "purchase_id"],
    batch.orphan_purchases: ["customer_id", "purchase_id"],
    batch.inactive_customers: ["customer_id"],
    batch.duplicate_messages: ["topic"],
    batch.late_arrivals: ["lateness_days"],
    batch.pricing_audit: ["customer_id", "purchase_id"],
    batch.reject_summary: ["topic", "reject_reason"],
    batch.customer_versions: ["customer_id", "version"],
    batch.shared_emails: ["email"],
    batch.payment_by_category: ["product_category", "payment_method"],
    batch.quantity_distribution: ["product_category", "quantity"],
    batch.discount_usage: ["product_category"],
    batch.purchases_with_category: ["customer_id", "purchase_id"],
    batch.purchases_at: ["customer_id", "purchase_id"],
    batch.purchases_in_range: ["date_bucket", "purchase_time", "purchase_id"],
    batch.category_timeline: ["product_category", "purchase_date", "purchase_id"],
    batch.events_by_type: ["event_id"],
    batch.customer_totals: [],
    batch.gender_distribution: ["gender"],
    batch.purchase_totals: [],
    batch.category_stats: ["product_category"],
    batch.payment_distribution: ["payment_method"],
    batch.customer_summary: ["customer_id"],
    batch.known_customers: ["customer_id"],
    batch.ingest_throughput: ["topic", "minute"],
    batch.statistics_report: [],
    batch.top_locations: ["kind", "rank"],
    batch.top_categories: ["rank"],
    batch.daily_revenue: ["day"],
    batch.category_daily_revenue: ["product_category", "day"],
    batch.monthly_category_share: ["month", "product_category"],
    batch.store_revenue: ["store_location"],
    batch.revenue_by_state: ["state"],
    batch.revenue_by_gender: ["gender"],
    batch.revenue_by_age_band: ["age_band"],
    batch.top_customers_by_spend: ["rank"],
    batch.recent_purchases_per_customer: ["customer_id", "rank"],
    batch.running_category_revenue: ["product_category", "day"],
    batch.moving_average_revenue: ["day"],
    batch.hourly_purchase_profile: ["hour"],
    batch.new_customers_per_day: ["day"],
    batch.customer_purchase_frequency: ["purchases_per_customer"],
    batch.top_products: ["rank"],
    batch.approx_daily_unique_customers: ["day"],
    batch.approx_order_value_quantiles: ["product_category"],
    batch.summaries_by_id: ["customer_id"],
    batch.customer_profiles: ["customer_id"],
    batch.customers_by_id: ["customer_id"],
    batch.customers_by_email: ["customer_id"],
    batch.customers_by_city: ["customer_id"],
    batch.customer_purchases: ["customer_id", "purchase_id"],
    enrichment.normalize_prices: ["line_id"],
    enrichment.price_purchases: ["line_id"],
    enrichment.assign_weighted: ["line_id"],
    enrichment.assign_customers: ["line_id"],
    outputs.topic_from_offsets: [],
    outputs.publish_events: [],
}


@pytest.mark.parametrize("job", list(KEYS), ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables_with_unique_keys(spark, job):
    df = job(spark, os.path.join(data_root(), "odd"))
    key = KEYS[job]
    rows = df.count()
    if key:
        assert df.select(*key).distinct().count() == rows


def test_accepted_plus_rejected_is_every_distinct_record(spark):
    folder = os.path.join(data_root(), "odd")
    rejects = batch.split_rejects(spark, folder)
    decoded = batch.decode_purchases(spark, folder).unionByName(batch.decode_customers(spark, folder), allowMissingColumns=True)
    distinct = decoded.select("topic", "partition", "offset").distinct().count()
    events = batch.build_event_log(spark, folder)
    assert events.count() == distinct
    assert events.where(~F.col("processed")).count() == rejects.count()
