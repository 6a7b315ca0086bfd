"""Model jobs: evaluate the late-delivery classifier and score open orders.

``evaluate_model`` trains on orders placed before the cut-off month, stores
the fitted pipeline, and measures it on later orders against the
region-mode baseline. ``score_orders`` trains on every labelled shipment
and gives each open order a late probability.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.operators import risk_model
from latewise.sources.tables import TableStore, read_table

MODEL = "_models/late_risk_model"
EVALUATION_SCHEMA = "n_train bigint, n_test bigint, auc double, baseline_auc double"


def _store_model(store: TableStore, name: str, model: PipelineModel) -> None:
    version = store.new_version(name)
    model.save(version)
    store.publish(version)


def evaluate_model(store: TableStore, shipments: DataFrame, test_from: str = risk_model.TEST_FROM) -> DataFrame:
    labelled = risk_model.labelled_shipments(shipments).where(F.col("order_date_dateorders").isNotNull())
    before = F.col("order_date_dateorders") < F.lit(test_from).cast("timestamp_ntz")
    groups = risk_model.feature_groups(labelled.where(before)).persist(StorageLevel.MEMORY_AND_DISK)
    test_rows = labelled.where(~before).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = risk_model.build_pipeline().fit(groups)
        _store_model(store, MODEL, model)
        scored = risk_model.late_probability(model, test_rows)
        model_auc = risk_model.auc(scored, "late_probability")
        baseline = risk_model.auc(risk_model.pair_rate_scores(groups, test_rows), "baseline_score")
        n_train, n_test = int(groups.agg(F.sum(risk_model.WEIGHT)).first()[0]), test_rows.count()
    finally:
        groups.unpersist()
        test_rows.unpersist()
    return store.spark.createDataFrame([(n_train, n_test, model_auc, baseline)], EVALUATION_SCHEMA)


def score_orders(store: TableStore, shipments: DataFrame, orders: DataFrame) -> DataFrame:
    groups = risk_model.feature_groups(risk_model.labelled_shipments(shipments))
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = risk_model.build_pipeline().fit(groups)
    finally:
        groups.unpersist()
    _store_model(store, f"{MODEL}_all", model)
    featured = risk_model.order_features(orders, "order_date")
    scored = risk_model.late_probability(model, featured)
    return store.replace("open_order_scores", scored.select("order_id", "late_probability"))


# -- (spark, data_dir) jobs ---------------------------------------------------

def late_risk_model(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "late_risk_model")
    return evaluate_model(store, read_table(spark, data_dir, "shipment_lines"))


def score_open_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "score_open_orders")
    return score_orders(store, read_table(spark, data_dir, "shipment_lines"),
                        read_table(spark, data_dir, "open_orders"))
