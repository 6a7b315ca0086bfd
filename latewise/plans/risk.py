"""Risk-scoring jobs: store the region-mode scores and flag open orders.

The scores are first stored as a small table; flagging then broadcasts that
table to the orders (in batch here, or as orders stream in, see
:mod:`latewise.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latewise.operators import flags, reports
from latewise.sources.tables import TableStore, read_table

SCORES = "risk_scores"


def store_scores(store: TableStore, shipments: DataFrame) -> DataFrame:
    """Compute the region-mode risk scores and store them as a table."""
    return store.replace(SCORES, reports.risk_score(shipments))


def flag_high_risk(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "flag_high_risk")
    scores = store_scores(store, read_table(spark, data_dir, "shipment_lines"))
    return flags.flag_high_risk(read_table(spark, data_dir, "open_orders"), scores)


def risk_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.risk_flag_backtest(read_table(spark, data_dir, "shipment_lines"))


def open_order_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.open_order_outlook(read_table(spark, data_dir, "shipment_lines"), read_table(spark, data_dir, "open_orders"))
