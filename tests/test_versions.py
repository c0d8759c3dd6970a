"""Customer versions numbered in range slices equal one window per customer."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopstream.operators.tables import customer_versions
from shopstream.plans.inputs import Inputs
from shopstream.schemas import CUSTOMER, CUSTOMER_COLUMNS
from tests.conftest import data_root
from tests.helpers import spark_rows


def one_window(accepted):
    w = Window.partitionBy("customer_id").orderBy("offset", "partition")
    return accepted.select(
        *CUSTOMER_COLUMNS,
        F.row_number().over(w).cast("int").alias("version"),
        F.col("broker_time").alias("valid_from"),
        F.lead("broker_time").over(w).alias("valid_to"),
        F.lead("offset").over(w).isNull().alias("is_current"),
    )


@pytest.mark.parametrize("slices", [1, 7, 100, 100_000])
def test_slices_match_one_window(spark, slices):
    accepted = Inputs(spark, os.path.join(data_root(), "odd")).accepted(CUSTOMER)
    assert spark_rows(customer_versions(accepted, slices)) == spark_rows(one_window(accepted))


def test_a_customer_holding_every_record_is_split_and_numbered_exactly(spark):
    accepted = Inputs(spark, os.path.join(data_root(), "odd")).accepted(CUSTOMER)
    # every record re-keyed to one made-up customer id, to make it hot
    hot = accepted.withColumn("customer_id", F.lit("00000000-0000-4000-8000-000000000001"))
    got = customer_versions(hot, 8)
    assert spark_rows(got) == spark_rows(one_window(hot))
    assert [r.version for r in got.orderBy("version").collect()] == list(range(1, hot.count() + 1))
