"""Jobs that write: publishing, exports, compaction and reading from offsets."""

from __future__ import annotations

import os
import statistics
import tempfile

from pyspark.sql import functions as F

from shopstream.operators.decode import decode_records
from shopstream.plans import batch, outputs
from shopstream.schemas import CUSTOMER, CUSTOMER_COLUMNS, PURCHASE, PURCHASE_COLUMNS
from shopstream.sources import exports
from tests.conftest import data_root
from tests.helpers import spark_rows


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def test_published_records_decode_back_to_the_rows(spark):
    folder = odd_dir()
    published = outputs.publish_events(spark, folder)
    for payload, columns, current in (
        (CUSTOMER, CUSTOMER_COLUMNS, batch.current_customers(spark, folder)),
        (PURCHASE, PURCHASE_COLUMNS, batch.current_purchases(spark, folder)),
    ):
        mine = published.where(F.col("topic") == payload.topic)
        records = mine.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            "topic",
            "partition",
            F.lit(0).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        decoded = decode_records(records, payload).select(*columns)
        assert spark_rows(decoded) == spark_rows(current)
        assert mine.select("event_type").distinct().collect()[0][0] == payload.event_type
    assert published.where("partition < 0 or partition > 2").count() == 0
    per_key = published.groupBy("topic", "key").agg(F.count_distinct("partition").alias("n"))
    assert per_key.where("n > 1").count() == 0


def test_json_export_reads_back_exactly(spark):
    folder = odd_dir()
    assert spark_rows(outputs.export_customers_json(spark, folder)) == spark_rows(batch.current_customers(spark, folder))


def test_csv_export_with_a_cap_keeps_the_first_ranks(spark):
    folder = odd_dir()
    ranking = batch.top_categories(spark, folder)
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    exports.write_csv(ranking, target, order_by=["rank"], row_limit=3)
    back = exports.read_csv(spark, target, ranking.schema)
    assert [r["rank"] for r in back.collect()] == [1, 2, 3]
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "rank,product_category,purchases,revenue"
    assert spark_rows(outputs.export_category_csv(spark, folder)) == spark_rows(ranking)


def test_reading_from_offsets_starts_at_each_partitions_median(spark):
    folder = odd_dir()
    raw = spark.read.parquet(os.path.join(folder, "purchase_topic.parquet"))
    starts = {}
    for p in {r.partition for r in raw.select("partition").distinct().collect()}:
        offsets = sorted({r.offset for r in raw.where(F.col("partition") == p).select("offset").collect()})
        starts[p] = statistics.median_low(offsets)
    got = outputs.topic_from_offsets(spark, folder)
    expected = raw.where(" or ".join(f"(partition = {p} and offset >= {o})" for p, o in starts.items()))
    assert spark_rows(got) == spark_rows(expected.select(*got.columns))
