"""Jobs that build tables for other users: named tables, a star schema, rule checks, changes since an export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import star, value_rules
from shopstream.operators.reports import customer_summary
from shopstream.operators.tables import customer_versions, event_log_rows, latest_by_key, project_by_category, project_by_date
from shopstream.plans.batch import DEFAULT_AS_OF
from shopstream.plans.inputs import Inputs
from shopstream.schemas import (
    CUSTOMER,
    CUSTOMER_COLUMNS,
    CUSTOMER_SUMMARY,
    CUSTOMERS,
    PURCHASE,
    PURCHASE_COLUMNS,
    PURCHASES,
    PURCHASES_BY_CATEGORY,
    PURCHASES_BY_DATE,
    STREAMING_EVENTS,
    TableSpec,
)
from shopstream.sources.warehouse import join_path, laid_out, stored, work_root


def fill_named_table(rows: DataFrame, spec: TableSpec, database: str, folder: str) -> DataFrame:
    """Create ``database.<name>`` if missing, replace its rows, and read it by name.

    A partitioned table's files are the table ``<name>_files``; ``<name>`` is a
    view of it that tells empty text from null.
    """
    spark = rows.sparkSession
    name = f"{database}.{spec.name}"
    files = f"{name}_files" if spec.partition_by else name
    columns = [c for c in spec.columns if c != spec.partition_by] + ([spec.partition_by] if spec.partition_by else [])
    rows = rows.select(*columns)
    layout = f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    described = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({described}) USING parquet {layout} LOCATION '{join_path(folder, spec.name)}'")
    (laid_out(rows, spec) if spec.partition_by else rows).write.insertInto(files, overwrite=True)
    if spec.partition_by:
        shown = [f"coalesce({c}, '') AS {c}" if c == spec.partition_by else c for c in spec.columns]
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(shown)} FROM {files}")
    return spark.table(name)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its type, the table's rows, and the rows where it is null."""
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(f.name).isNull()).alias("null_count"),
        )
        for f in table.schema
    ]
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def create_tables(spark: SparkSession, data_dir: str, database: str = "retail") -> DataFrame:
    """Create and fill the database's six tables; describe every column as read by table name."""
    inputs = Inputs(spark, data_dir)
    folder = work_root(spark, "create_tables")
    changes = inputs.accepted(PURCHASE, distinct=False)
    tables = [
        (CUSTOMERS, inputs.customers),
        (PURCHASES, inputs.purchases),
        (PURCHASES_BY_DATE, project_by_date(changes)),
        (PURCHASES_BY_CATEGORY, project_by_category(changes)),
        (CUSTOMER_SUMMARY, customer_summary(inputs.purchases, DEFAULT_AS_OF)),
        (STREAMING_EVENTS, event_log_rows(inputs.checked_both)),
    ]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    report = None
    for spec, rows in tables:
        columns = column_report(fill_named_table(rows, spec, database, folder), spec.name)
        report = columns if report is None else report.unionByName(columns)
    return report


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase facts and their four dimensions; return them joined, one row per purchase."""
    inputs = Inputs(spark, data_dir)
    versions = customer_versions(inputs.accepted(CUSTOMER))
    purchases = latest_by_key(inputs.accepted(PURCHASE, distinct=False), PURCHASES.key).select(*PURCHASE_COLUMNS, "broker_time")
    purchases = stored(purchases, "star-purchases")
    dims = {name: stored(rows, f"star-{name}") for name, rows in star.dimensions(purchases, versions).items()}
    facts = stored(star.purchase_facts(purchases, dims["customer"].withColumnRenamed("customer_version", "version")), "star-facts")
    people = dims["customer"].select("customer_id", "customer_version", "city", "state")
    joined = facts.join(people, ["customer_id", "customer_version"], "left")
    joined = joined.join(dims["product"], "product_key").join(dims["store"], "store_key").join(dims["day"], "day")
    return joined.select(
        "customer_id", "purchase_id", "customer_version", "city", "state", "day", "product_name", "product_category",
        "store_location", "payment_method", "quantity", "total_amount",
    )


def check_tables(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF.date()) -> DataFrame:
    """Check customers and purchases against the value rules; write the failing rows and count them per rule."""
    inputs = Inputs(spark, data_dir)
    weights = inputs.table("label_weights")
    purchases = value_rules.with_context(inputs.purchases, inputs.customers, inputs.table("price_bands"))
    report = None
    for name, rows, rules in (
        ("customers", inputs.customers, value_rules.customer_rules(weights, as_of)),
        ("purchases", purchases, value_rules.purchase_rules(weights)),
    ):
        judged = stored(value_rules.with_failures(rows, rules), f"checked-{name}")
        failing = judged.select(F.explode("failed_rules").alias("rule"), *[c for c in judged.columns if c != "failed_rules" and c[0] != "_"])
        stored(failing, f"failing-{name}")
        counts = value_rules.rule_counts(judged, rules, name)
        report = counts if report is None else report.unionByName(counts)
    return report


def changed_rows(accepted: DataFrame, key: tuple[str, ...], columns: tuple[str, ...], since: dt.datetime) -> DataFrame:
    """Full new rows whose table row differs from that before ``since``, with the operation that brings them over."""
    row, version = F.struct(*columns), F.struct("offset", "partition")
    before = F.col("broker_time") < F.lit(since).cast("timestamp")
    both = accepted.groupBy(*key).agg(F.max_by(row, version).alias("new"), F.max_by(row, F.when(before, version)).alias("old"))
    operation = F.when(F.col("old").isNull(), "insert").otherwise("update").alias("operation")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(operation, "new.*")


def export_changes(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2026, 3, 1)) -> DataFrame:
    """Write the customers and purchases that are new or changed since the last export; list their keys."""
    inputs = Inputs(spark, data_dir)
    listed = []
    for payload, spec, columns in ((CUSTOMER, CUSTOMERS, CUSTOMER_COLUMNS), (PURCHASE, PURCHASES, PURCHASE_COLUMNS)):
        changes = changed_rows(inputs.accepted(payload, distinct=False), spec.key, columns, since)
        written = stored(changes, f"export-{spec.name}")
        purchase_id = F.col("purchase_id") if payload is PURCHASE else F.lit(None).cast("string").alias("purchase_id")
        listed.append(written.select(F.lit(spec.name).alias("table_name"), "customer_id", purchase_id, "operation"))
    return listed[0].unionByName(listed[1])
