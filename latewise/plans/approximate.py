"""Approximate and sampled report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewise.operators import approximate
from latewise.sources.tables import read_table


def _shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_lines")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_sales_quantiles(_shipments(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_orders(_shipments(spark, data_dir))


def approx_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_cities(_shipments(spark, data_dir))


def sampled_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.sampled_late_rate(_shipments(spark, data_dir))
