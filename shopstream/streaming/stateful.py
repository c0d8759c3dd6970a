"""Stateful streams: replay removal and per-minute throughput counts.

Both rely on Structured Streaming state (the state store checkpointed with
the query) rather than on change logs:

* ``start_dedupe`` keeps each record once with ``dropDuplicates`` on its
  coordinates and appends first copies to a Parquet sink, whose metadata log
  makes the output exactly-once across restarts;
* ``start_throughput`` drops replays the same way, then maintains per-topic,
  per-minute event and error counts; every update is written as a change row,
  and the current counts are the latest row per (topic, minute).

Neither sets a watermark: the counts must include every record however late
it arrives, so the deduplication state holds one small key per record. Use
the RocksDB state store provider for large topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.quality import throughput_counts
from shopstream.schemas import CUSTOMER, PURCHASE, RECORD_COLUMNS, TableSpec
from shopstream.sources.warehouse import BATCH_COLUMN, ChangeLog, join_path
from shopstream.streaming.ingest import checked_rows

RECORD_KEY = ["topic", "partition", "offset"]
THROUGHPUT = TableSpec("ingest_throughput", ("topic", "minute", "events", "errors"), ("topic", "minute"))


def start_dedupe(records: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct record once to ``output_path``."""
    distinct = records.dropDuplicates(RECORD_KEY).select(*RECORD_COLUMNS)
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def checked_stream(customer_records: DataFrame, purchase_records: DataFrame) -> DataFrame:
    """Both topics' records with coordinates, broker time and validation outcome."""
    cols = ["topic", "partition", "offset", "broker_time", "reject_reason"]
    return checked_rows(customer_records, CUSTOMER).select(*cols).unionByName(
        checked_rows(purchase_records, PURCHASE).select(*cols)
    )


def throughput_log(spark: SparkSession, root: str) -> ChangeLog:
    schema = "topic string, minute timestamp, events long, errors long"
    return ChangeLog(THROUGHPUT, root, spark.createDataFrame([], schema).schema, version=(BATCH_COLUMN,))


def start_throughput(
    spark: SparkSession,
    customer_records: DataFrame,
    purchase_records: DataFrame,
    root: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-minute event and error counts of both topics."""
    log = throughput_log(spark, root)
    log.create(spark)
    counts = throughput_counts(checked_stream(customer_records, purchase_records).dropDuplicates(RECORD_KEY))

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        log.write_batch(updates, "counts", batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", join_path(root, "_checkpoints", "throughput"))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_throughput(spark: SparkSession, root: str) -> DataFrame:
    return throughput_log(spark, root).current(spark)
