"""The input tables of a data folder and the frames every job derives from them.

A data folder holds one Parquet table per name: the two topic logs
(``customer_topic``, ``purchase_topic``), ``order_lines``, ``id_lookups``,
``price_bands`` and ``label_weights``. ``Inputs`` reads them lazily and builds
the standard derived frames (decoded, validated, current tables) as plans;
nothing is computed until a job's result is.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.decode import decode_records, dedupe_records
from shopstream.operators.tables import current_customers, current_purchases
from shopstream.operators.validate import accepted, rejected, with_reject_reason
from shopstream.schemas import CUSTOMER, PURCHASE, Payload
from shopstream.sources.topics import read_topic
from shopstream.sources.warehouse import table_file


def prepare_session(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC for zone-less times, AQE on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


class Inputs:
    """Lazily built frames over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_file(self.data_dir, name))

    def records(self, payload: Payload) -> DataFrame:
        name = "customer_topic" if payload is CUSTOMER else "purchase_topic"
        return read_topic(self.spark, table_file(self.data_dir, name))

    # raw decoding, one row per record, repeats kept
    def decoded(self, payload: Payload) -> DataFrame:
        return decode_records(self.records(payload), payload)

    # distinct records with their validation outcome and raw value; decoded before
    # they are shuffled, so that only the columns a job uses travel
    def checked(self, payload: Payload) -> DataFrame:
        decoded = decode_records(self.records(payload), payload, keep_value=True)
        return dedupe_records(with_reject_reason(decoded, payload))

    # accepted change rows: every accepted record once, ids lower-cased
    def accepted(self, payload: Payload, distinct: bool = True) -> DataFrame:
        rows = accepted(self.decoded(payload), payload)
        return dedupe_records(rows) if distinct else rows

    # distinct rejected records with their reason and raw value
    def rejected(self, payload: Payload) -> DataFrame:
        return dedupe_records(rejected(decode_records(self.records(payload), payload, keep_value=True), payload))

    @cached_property
    def customers(self) -> DataFrame:
        """Current customers (replays need no dedupe: last-write-wins keeps one)."""
        return current_customers(self.accepted(CUSTOMER, distinct=False))

    @cached_property
    def purchases(self) -> DataFrame:
        return current_purchases(self.accepted(PURCHASE, distinct=False))

    @cached_property
    def checked_both(self) -> DataFrame:
        cols = [
            "topic",
            "partition",
            "offset",
            "broker_time",
            "reject_reason",
            "value",
            "envelope_event_type",
            "envelope_sent_at",
            "customer_id",
        ]
        return self.checked(CUSTOMER).select(*cols).unionByName(self.checked(PURCHASE).select(*cols))

    def min_of(self, df: DataFrame, column: str):
        """A scalar subquery: the smallest value of a column (no driver round trip)."""
        return df.select(F.min(column)).scalar()
