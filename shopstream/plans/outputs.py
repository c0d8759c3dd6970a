"""Jobs that write: exports, publishing, compaction, and reading from offsets.

Each writes into a fresh folder under the cluster's checkpoint folder and
returns what it wrote, read back, so the result can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.decode import encode_records
from shopstream.operators.reports import top_categories
from shopstream.plans.inputs import Inputs
from shopstream.schemas import CUSTOMER, CUSTOMER_COLUMNS, PURCHASE, PURCHASE_COLUMNS, UPSERTED_TABLES
from shopstream.sources import exports
from shopstream.sources.topics import from_offsets, kafka_sink_options, keyed_partition, median_offsets, publish
from shopstream.sources.warehouse import ChangeLog, compact, full_text_folders, join_path, stored, work_root
from shopstream.streaming.ingest import Warehouse


def export_customers_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current customers as JSON Lines; return the files read back."""
    inputs = Inputs(spark, data_dir)
    folder = join_path(work_root(spark, "export_customers_json"), "customers")
    exports.write_json_lines(inputs.customers, folder)
    return exports.read_json_lines(spark, folder, inputs.customers.schema)


def export_category_csv(spark: SparkSession, data_dir: str, row_limit: int | None = None) -> DataFrame:
    """Write the category ranking as one CSV file with a header; return it read back."""
    inputs = Inputs(spark, data_dir)
    folder = join_path(work_root(spark, "export_category_csv"), "top_categories")
    ranking = top_categories(inputs.purchases)
    exports.write_csv(ranking, folder, order_by=["rank"], row_limit=row_limit)
    return exports.read_csv(spark, folder, ranking.schema)


def publish_events(spark: SparkSession, data_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publish current customers and purchases as enveloped, keyed records; return them.

    Each row becomes one record on its topic (``customers`` or ``purchases``),
    keyed by customer_id, on partition pmod(hash(key), 3) so a customer's
    records share a partition. With ``kafka_servers`` the records go to Kafka
    with acks=all, 3 retries and gzip; otherwise they are written as Parquet
    record files. The written records are read back and returned.
    """
    inputs = Inputs(spark, data_dir)
    parts = []
    for rows, payload, columns in (
        (inputs.customers, CUSTOMER, CUSTOMER_COLUMNS),
        (inputs.purchases, PURCHASE, PURCHASE_COLUMNS),
    ):
        records = encode_records(rows, payload, columns)
        parts.append(
            records.select(
                F.col("key").cast("binary").alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(payload.topic).alias("topic"),
                keyed_partition("key").alias("partition"),
                F.col("sent_at").alias("timestamp"),
            )
        )
    records = parts[0].unionByName(parts[1])
    if kafka_servers is not None:
        for topic in (CUSTOMER.topic, PURCHASE.topic):
            publish(records.where(F.col("topic") == topic), kafka=kafka_sink_options(kafka_servers, topic))
        return records.select("topic", F.col("key").cast("string").alias("key"), "partition",
                              F.col("value").cast("string").alias("value"),
                              F.get_json_object(F.col("value").cast("string"), "$.event_type").alias("event_type"))
    folder = join_path(work_root(spark, "publish_events"), "topics")
    publish(records, path=folder, partition_by="topic")
    written = spark.read.schema(records.schema).parquet(folder)
    return written.select(
        "topic",
        F.col("key").cast("string").alias("key"),
        "partition",
        F.col("value").cast("string").alias("value"),
        F.get_json_object(F.col("value").cast("string"), "$.event_type").alias("event_type"),
    )


def topic_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase records from each partition's median offset on, as a restart reads them."""
    records = Inputs(spark, data_dir).records(PURCHASE)
    return from_offsets(records, median_offsets(records))


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill the warehouse from the topics, compact every upserted table, report sizes.

    The change logs are written once (as one batch per topic), then each table's
    current rows are written to a new folder sorted on its clustering key.
    change_rows counts the distinct records that reached a table, current_rows
    the rows of its compacted form.
    """
    inputs = Inputs(spark, data_dir)
    root = work_root(spark, "compact_tables")
    warehouse = Warehouse(spark, root)
    warehouse.create_tables()
    warehouse.ingest_customer_batch(inputs.records(CUSTOMER), 0)
    warehouse.ingest_purchase_batch(inputs.records(PURCHASE), 0, live=False)
    target = join_path(root, "compacted")
    parts = []
    for spec in UPSERTED_TABLES:
        log: ChangeLog = warehouse.log(spec.name)
        path = compact(spark, log, target)
        changes = log.changes(spark).select("offset", "partition", "source").distinct().count()
        compacted = full_text_folders(spark.read.schema(log.current(spark).schema).parquet(path), spec)
        parts.append((spec.name, int(changes), compacted))
    out = None
    for name, changes, compacted in parts:
        row = compacted.agg(F.count(F.lit(1)).alias("current_rows")).select(
            F.lit(name).alias("table_name"), F.lit(changes).cast("long").alias("change_rows"), "current_rows"
        )
        out = row if out is None else out.unionByName(row)
    return out


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the customers of ``id_lookups`` from every stored table; report each table's rows before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, work_root(spark, "erase_customers"))
    warehouse.create_tables()

    def load() -> DataFrame:
        warehouse.ingest_customer_batch(inputs.records(CUSTOMER), 0)
        warehouse.ingest_purchase_batch(inputs.records(PURCHASE), 0, live=False)
        return stored(warehouse.table_counts(), "table-counts")

    before = load()
    warehouse.erase(inputs.table("id_lookups"))
    after = load()
    both = before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")
    return both.withColumn("erased", F.col("rows_before") - F.col("rows_after"))
