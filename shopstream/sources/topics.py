"""Topic sources and sinks: Kafka when available, Parquet record files otherwise.

Both carry the same record layout (``RECORD_SCHEMA``), so every operator
downstream is identical. Kafka needs the ``spark-sql-kafka`` package on the
cluster; the option builders below are what the jobs pass to it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schemas import RECORD_COLUMNS, RECORD_SCHEMA

# Producer settings of the publishing job: wait for all replicas, retry three
# times, gzip batches of 16 KiB with 10 ms linger.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "10",
}
TOPIC_PARTITIONS = 3
# What one micro-batch takes from a topic at most, so that a backlog is worked off
# in batches of a size that the cluster can hold and repeat.
BATCH_BYTES = 32 << 30
BATCH_RECORDS = 50_000_000


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | Mapping[int, int] = "latest",
    fail_on_data_loss: bool = False,
    batch_records: int = BATCH_RECORDS,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` on one topic.

    ``starting_offsets`` is "latest", "earliest" or a partition -> offset map;
    ``failOnDataLoss=false`` lets a restart continue when its offsets have aged out.
    """
    if isinstance(starting_offsets, Mapping):
        import json

        offsets = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    else:
        offsets = starting_offsets
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "maxOffsetsPerTrigger": str(batch_records),
    }


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **PRODUCER_OPTIONS}


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """A topic as a streaming DataFrame: from Kafka, or from Parquet record files.

    ``path`` is a folder of record files, or a pattern of folders or files; local
    files are streamed by watching their folder with a file-name filter, since a file
    stream source watches folders. A micro-batch takes files up to ``batch_bytes``, one at least,
    or ``max_files_per_trigger`` files if that is given.
    """
    if kafka is not None:
        return spark.readStream.format("kafka").options(**kafka).load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if _is_local_file(path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    """True for a plain or file: path naming local files: one, or several by a pattern with braces."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return False
    while local.startswith("//"):
        local = local[1:]
    return os.path.isfile(re.sub(r"\{([^,}]*)[^}]*\}", r"\1", local))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic's records as a batch DataFrame (Parquet record files).

    The record schema is given, so no file footers are read to infer it.
    """
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def from_offsets(records: DataFrame, start: DataFrame) -> DataFrame:
    """Records at or after a per-partition starting offset, as a restart reads them.

    ``start`` holds (partition, start_offset). A start below the earliest
    offset simply begins at the earliest; a partition without a start begins at
    its end and yields nothing. Copies of a record are kept as they appear.
    """
    return records.join(F.broadcast(start), "partition", "inner").where(
        F.col("offset") >= F.col("start_offset")
    ).select(*RECORD_COLUMNS)


def median_offsets(records: DataFrame) -> DataFrame:
    """Per partition, the median offset of its distinct records (lower middle).

    Offsets of a partition are usually contiguous, and then the median is
    min + (count - 1) / 2 from three partial aggregates. Only partitions with
    gaps are ranked exactly, over their own distinct offsets.
    """
    distinct = records.select("partition", "offset").distinct()
    stats = distinct.groupBy("partition").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    contiguous = stats.where(F.col("_hi") - F.col("_lo") + 1 == F.col("_n")).select(
        "partition", (F.col("_lo") + F.floor((F.col("_n") - 1) / 2)).cast("long").alias("start_offset")
    )
    gapped = stats.where(F.col("_hi") - F.col("_lo") + 1 != F.col("_n")).select("partition")
    ranked = distinct.join(gapped, "partition", "left_semi").groupBy("partition").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY offset)").cast("long").alias("start_offset")
    )
    return contiguous.unionByName(ranked)


def keyed_partition(key_col: str = "key", partitions: int = TOPIC_PARTITIONS) -> F.Column:
    """The topic partition of a record: a hash of its key, so equal keys share one."""
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions)).cast("int")


def publish(
    records: DataFrame,
    kafka: Mapping[str, str] | None = None,
    path: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Write enveloped records to Kafka, or to Parquet record files when offline.

    The Kafka sink takes key, value and the target partition from the rows,
    and the producer settings (acks, retries, compression) from ``kafka``.
    """
    if kafka is not None:
        records.select(
            F.col("key").cast("binary"), F.col("value").cast("binary"), F.col("partition")
        ).write.format("kafka").options(**kafka).save()
    else:
        writer = records.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
