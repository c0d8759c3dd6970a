"""Reports on the topic records themselves: volume, replays, lateness, rejects.

They work on *distinct* records, one per (topic, partition, offset), each with
its validation outcome (``reject_reason``, null when accepted). The statistics
report combining the customer and purchase reports lives here too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.columns import money_average, money_sum, ratio

MICROS_PER_DAY = 86_400_000_000


def throughput_counts(checked: DataFrame) -> DataFrame:
    """Per topic and UTC minute of broker time: events and rejected events.

    ``checked`` holds distinct records with ``topic``, ``broker_time`` and
    ``reject_reason``. A plain grouped count, so it is also the streaming form.
    """
    return checked.groupBy("topic", F.date_trunc("minute", "broker_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("errors"),
    )


def ingest_throughput(checked: DataFrame) -> DataFrame:
    """Per topic and minute: events, errors, running totals and running rate.

    The running window is partitioned by topic and spans one row per minute, so
    its size is bounded by the time span, not by the record count.
    """
    counts = throughput_counts(checked)
    upto = Window.partitionBy("topic").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("minute").over(Window.partitionBy("topic"))
    elapsed = (F.unix_seconds(F.col("minute")) - F.unix_seconds(first)) / 60 + 1
    running_events = F.sum("events").over(upto)
    return counts.select(
        "topic",
        "minute",
        "events",
        "errors",
        running_events.cast("long").alias("running_events"),
        F.sum("errors").over(upto).cast("long").alias("running_errors"),
        F.coalesce(ratio(running_events, elapsed), F.lit(0.0)).alias("events_per_minute"),
    )


def duplicate_messages(copies: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Per topic: records, distinct records, replayed rows, distinct keys, re-sent messages.

    ``copies`` holds one row per distinct record with ``copies`` (how many
    times it appeared), ``topic`` and ``reject_reason`` and the key columns of
    every topic named in ``keys`` (topic -> key columns).
    """
    parts = []
    for topic, key_columns in keys.items():
        rows = copies.where(F.col("topic") == topic)
        ok = F.col("reject_reason").isNull()
        key = F.when(ok, F.struct(*[F.col(c) for c in key_columns]))
        parts.append(
            rows.groupBy("topic").agg(
                F.sum("copies").cast("long").alias("records"),
                F.count(F.lit(1)).alias("distinct_records"),
                F.count_if(ok).alias("_accepted"),
                F.count_distinct(key).alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "topic",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("replayed_rows"),
        "distinct_keys",
        (F.col("_accepted") - F.col("distinct_keys")).alias("resent_messages"),
    )


def late_arrivals(accepted_purchase_records: DataFrame) -> DataFrame:
    """Counts by whole days between purchase time and broker time (may be negative)."""
    lateness = F.floor(
        (F.unix_micros("broker_time") - F.unix_micros("purchase_date")) / F.lit(float(MICROS_PER_DAY))
    ).cast("int")
    counts = accepted_purchase_records.groupBy(lateness.alias("lateness_days")).agg(F.count(F.lit(1)).alias("records"))
    return counts.withColumn("share", ratio(F.col("records"), F.sum("records").over(Window.partitionBy())))


def reject_summary(checked: DataFrame) -> DataFrame:
    """Rejects per topic and reason with their share of the topic's distinct records."""
    per_reason = checked.groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
    with_share = per_reason.withColumn(
        "share", ratio(F.col("rejects"), F.sum("rejects").over(Window.partitionBy("topic")))
    )
    return with_share.where(F.col("reject_reason").isNotNull())


def _ordered(c: Column, *fields: str) -> Column:
    """Sort collected structs and keep only the named fields."""
    return F.transform(F.sort_array(c), lambda s: F.struct(*[s[f].alias(f) for f in fields]))


def _grouped(df: DataFrame, columns: list[str], measures: list[Column], rank_by: Column) -> DataFrame:
    """The grand total and each column's groups, from one aggregation, ranked per grouping.

    Rows carry ``_set`` (the grouped column, '' for the total), ``label`` (the
    group's value) and ``rank`` within their grouping by ``rank_by`` then label
    ascending with null last. Ranking runs on the aggregated rows, one per group.
    """
    sets = [[]] + [[c] for c in columns]
    grouped = df.groupingSets(sets, *columns).agg(*measures, F.grouping_id().alias("_gid"))
    n = len(columns)
    name, label = F.lit(""), F.lit(None).cast("string")
    for i, c in enumerate(columns):
        # grouping_id sets bit (n - 1 - i) when column i is not grouped.
        only_c = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        name = F.when(F.col("_gid") == only_c, F.lit(c)).otherwise(name)
        label = F.when(F.col("_gid") == only_c, F.col(c)).otherwise(label)
    labelled = grouped.select(name.alias("_set"), label.alias("label"), *[m for m in grouped.columns if m not in columns and m != "_gid"])
    order = Window.partitionBy("_set").orderBy(rank_by, F.col("label").asc_nulls_last())
    return labelled.withColumn("rank", F.row_number().over(order))


def _collect(set_name: str, *fields: Column, keep: Column | None = None) -> Column:
    cond = F.col("_set") == set_name
    if keep is not None:
        cond = cond & keep
    return F.collect_list(F.when(cond, F.struct(*fields)))


def _by_label(value: str) -> list[Column]:
    return [F.col("label").isNull().alias("_null"), F.col("label").alias("label"), F.col(value).alias("value")]


def statistics_report(customers: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """One row combining the customer and purchase statistics.

    Each table is aggregated once with grouping sets (total, and per gender,
    city, state, or per category and payment method); groups are ranked within
    their grouping and folded into one row by a single global aggregation. A
    side with no rows yields nulls; with neither there is no row.
    """
    c = _grouped(customers, ["gender", "city", "state"], [F.count(F.lit(1)).alias("customers")], F.col("customers").desc())
    c_fold = c.agg(
        F.max(F.when(F.col("_set") == "", F.col("customers"))).alias("total_customers"),
        F.count_if(F.col("_set") == "city").alias("unique_cities"),
        F.count_if(F.col("_set") == "state").alias("unique_states"),
        _collect("gender", *_by_label("customers")).alias("_gender"),
        _collect("city", "rank", F.col("label").alias("location"), "customers", keep=F.col("rank") <= k).alias("_city"),
        _collect("state", "rank", F.col("label").alias("location"), "customers", keep=F.col("rank") <= k).alias("_state"),
    )
    p = _grouped(
        purchases,
        ["product_category", "payment_method"],
        [F.count(F.lit(1)).alias("purchases"), money_sum("total_amount").alias("revenue")],
        F.col("revenue").desc_nulls_last(),
    )
    p_fold = p.agg(
        F.max(F.when(F.col("_set") == "", F.col("purchases"))).alias("total_purchases"),
        F.max(F.when(F.col("_set") == "", F.col("revenue"))).alias("total_revenue"),
        _collect("product_category", *_by_label("purchases")).alias("_cat_count"),
        _collect("product_category", *_by_label("revenue")).alias("_cat_revenue"),
        _collect("payment_method", *_by_label("purchases")).alias("_payment"),
        _collect("product_category", "rank", F.col("label").alias("product_category"), "revenue").alias("_top_cat"),
    )
    both = c_fold.unionByName(p_fold, allowMissingColumns=True)
    folded = both.agg(*[F.first(col, ignorenulls=True).alias(col) for col in both.columns])
    has_c = F.col("total_customers").isNotNull()
    has_p = F.col("total_purchases").isNotNull()
    report = folded.select(
        "total_customers",
        F.when(has_c, F.col("unique_cities")).alias("unique_cities"),
        F.when(has_c, F.col("unique_states")).alias("unique_states"),
        F.when(has_c, _ordered(F.col("_gender"), "label", "value")).alias("gender_distribution"),
        F.when(has_c, _ordered(F.col("_city"), "location", "customers")).alias("top_cities"),
        F.when(has_c, _ordered(F.col("_state"), "location", "customers")).alias("top_states"),
        "total_purchases",
        "total_revenue",
        F.when(has_p, money_average(F.col("total_revenue"), F.col("total_purchases"))).alias("average_order_value"),
        F.when(has_p, _ordered(F.col("_cat_count"), "label", "value")).alias("category_distribution"),
        F.when(has_p, _ordered(F.col("_cat_revenue"), "label", "value")).alias("category_revenue"),
        F.when(has_p, _ordered(F.col("_payment"), "label", "value")).alias("payment_method_distribution"),
        F.when(has_p, _ordered(F.col("_top_cat"), "product_category", "revenue")).alias("top_categories"),
    )
    return report.where(has_c | has_p)
