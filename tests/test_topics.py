"""Topic source and sink settings. The Kafka paths need the Kafka connector and
a broker, which are not available here; their option building is checked."""

from __future__ import annotations

import json

from shopstream.sources.topics import PRODUCER_OPTIONS, kafka_sink_options, kafka_source_options, read_topic_stream
from tests.records import purchase, record, records_df, write_topic


def test_source_reads_one_topic_and_tolerates_lost_offsets():
    opts = kafka_source_options("broker:9092", "purchases")
    assert opts["subscribe"] == "purchases" and opts["startingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_source_can_start_from_offsets_per_partition():
    opts = kafka_source_options("broker:9092", "purchases", {0: 10, 2: 7})
    assert json.loads(opts["startingOffsets"]) == {"purchases": {"0": 10, "2": 7}}


def test_sink_waits_for_all_replicas_retries_and_compresses():
    opts = kafka_sink_options("broker:9092", "customers")
    assert opts["topic"] == "customers"
    assert opts["kafka.acks"] == "all" and opts["kafka.retries"] == "3"
    assert opts["kafka.compression.type"] == "gzip"
    assert set(PRODUCER_OPTIONS) <= set(opts)


def test_a_backlog_is_read_in_several_batches_and_nothing_is_dropped(spark, tmp_path):
    source = str(tmp_path / "topic")
    rows = [record(purchase(), "purchases", 0, offset) for offset in range(40)]
    write_topic(records_df(spark, rows), source, files=4)
    batches = []
    stream = read_topic_stream(spark, source, batch_bytes=1)
    keep = lambda batch, number: batches.append([r.offset for r in batch.select("offset").collect()])
    stream.writeStream.foreachBatch(keep).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 4 and sorted(sum(batches, [])) == list(range(40))
    assert int(kafka_source_options("broker:9092", "purchases")["maxOffsetsPerTrigger"]) > 0
