"""File exports: JSON Lines and CSV, written by executors, never via the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# JSON written by exports: nulls kept, dates as YYYY-MM-DD, zone-less ISO
# timestamps with microseconds, non-ASCII text as UTF-8.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# Text comes back as it was: white space and line breaks stay, and null differs from empty.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quoteAll": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": "true",
}


def write_json_lines(df: DataFrame, folder: str) -> None:
    """One JSON object per line, in as many files as the data has partitions."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(folder)


def write_csv(df: DataFrame, folder: str, order_by: Sequence[str], row_limit: int | None = None) -> None:
    """One UTF-8 CSV file with a header, rows in ``order_by`` order, optionally capped.

    The single file is written by one task after a global sort; use it for
    report-sized results such as rankings, as the configured caps intend.
    """
    rows = df.orderBy(*order_by)
    if row_limit is not None:
        rows = rows.limit(row_limit)
    rows.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)
