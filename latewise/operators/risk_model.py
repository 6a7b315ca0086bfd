"""A late-delivery classifier trained on shipped orders.

Only what is known when an order is placed goes in: destination region,
market, shipping mode and its promised days, quantity, sales, product
category, customer segment and the order's calendar position. Real days,
ship date, delay and the source's own late flag are never used. City and
country are left out: with thousands of levels and no signal beyond the
region they let the model overfit (measured: 0.04 lower AUC on later
months). Categorical values (NULL and unseen ones included) get their own
one-hot slot, and the region x mode pair is crossed so the model can learn
every pair's own rate - the same information the region-mode risk score
uses - with L2 regularisation damping the weaker features. The model is a
Spark ML pipeline (string indexing, one-hot encoding, logistic regression),
trained with distributed gradient aggregation on weighted groups of equal
features. Sales enter by doubling (rounded log2), which keeps the groups few.

Model quality is measured as the area under the ROC curve on later months,
with tied scores counting half; the baseline scores each test order by the
training late rate of its (region, mode).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions.lateness import REAL_DAYS, SCHEDULED_DAYS, with_lateness
from latewise.session import storage_root

CATEGORICAL = ["order_region", "market", "shipping_mode", "category_name", "customer_segment", "region_mode"]
NUMERIC = ["days_for_shipment_scheduled", "order_item_quantity", "sales", "order_month_of_year", "order_weekday"]
TEST_FROM = "2017-07-01"
LABEL = "is_late"
WEIGHT = "weight"


def order_features(df: DataFrame, order_ts: str) -> DataFrame:
    """Canonical feature columns from order-time attributes (missing ones as NULL)."""
    def col(name, dtype="string"):
        return F.col(name) if name in df.columns else F.lit(None).cast(dtype)

    day = F.to_date(F.col(order_ts))
    numeric = {
        "days_for_shipment_scheduled": col("days_for_shipment_scheduled", "int").cast("double"),
        "order_item_quantity": col("order_item_quantity", "int").cast("double"),
        "sales": F.round(F.log2(F.greatest(col("sales", "double").cast("double"), F.lit(0.0)) + 1)),
        "order_month_of_year": F.month(day).cast("double"),
        "order_weekday": (F.weekday(day) + 1).cast("double"),
    }
    cols = {name: col(name) for name in CATEGORICAL if name != "region_mode"}
    cols["region_mode"] = F.concat_ws("|", F.coalesce(col("order_region"), F.lit("?")),
                                      F.coalesce(col("shipping_mode"), F.lit("?")))
    for name, value in numeric.items():
        cols[name] = F.coalesce(value, F.lit(0.0))
        cols[f"{name}_missing"] = value.isNull().cast("double")
    return df.withColumns(cols)


def labelled_shipments(shipments: DataFrame) -> DataFrame:
    """Shipments with both day counts, their label and features."""
    known = shipments.where(F.col(REAL_DAYS).isNotNull() & F.col(SCHEDULED_DAYS).isNotNull())
    rows = with_lateness(known).withColumn(LABEL, F.col(LABEL).cast("double"))
    return order_features(rows, "order_date_dateorders")


def build_pipeline(reg_param: float = 0.01, max_iter: int = 20) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    numeric = NUMERIC + [f"{n}_missing" for n in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=encoded + numeric, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, regParam=reg_param,
                           maxIter=max_iter, standardization=True),
    ])


def feature_groups(rows: DataFrame) -> DataFrame:
    """One row per distinct features and label, with its number of rows as ``weight``.

    A fit on the weighted groups equals one on all rows, but its input is
    bounded by the combinations of features instead of growing with the rows.
    """
    columns = [*CATEGORICAL, *NUMERIC, *(f"{name}_missing" for name in NUMERIC), LABEL]
    return rows.groupBy(*columns).agg(F.count("*").cast("double").alias(WEIGHT))


def train(shipments: DataFrame, **params) -> PipelineModel:
    return build_pipeline(**params).fit(feature_groups(labelled_shipments(shipments)))


def late_probability(model: PipelineModel, featured: DataFrame) -> DataFrame:
    scored = model.transform(featured)
    return scored.withColumn("late_probability", vector_to_array("probability").getItem(1))


def auc(scored: DataFrame, score_col: str, label: str = LABEL) -> float:
    """Exact area under the ROC curve; tied scores count half.

    AUC = sum over distinct scores s of pos(s) x (negatives below s +
    neg(s) / 2), divided by positives x negatives. Rows are first reduced
    to one per distinct score; "negatives below" is a prefix sum, computed
    without a single-task window: the distinct scores are range-partitioned
    (and checkpointed, so the boundaries are fixed), each partition adds its
    own prefix sums, and a per-partition offset - one row per partition -
    adds the negatives of all lower partitions.
    """
    storage_root(scored.sparkSession)  # makes sure a checkpoint folder is set
    y = F.col(label).cast("long")
    by_score = scored.groupBy(F.col(score_col).cast("double").alias("_s")).agg(
        F.sum(y).alias("_pos"), F.sum(F.lit(1) - y).alias("_neg")
    )
    ranged = (
        by_score.repartitionByRange("_s")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum("_neg").alias("_part_neg")).select(
        "_part", F.coalesce(F.sum("_part_neg").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_part").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_neg").over(within), F.lit(0)) + F.col("_offset")
    terms = ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_pos").cast("decimal(19,0)") * (below * 2 + F.col("_neg")).cast("decimal(19,0)")).alias("_twice"), "_pos", "_neg"
    )
    total = terms.agg(F.sum("_twice"), F.sum("_pos"), F.sum("_neg")).first()
    twice, pos, neg = (int(v or 0) for v in total)
    return twice / (2 * pos * neg) if pos and neg else float("nan")


def pair_rate_scores(groups: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Score test rows by the late rate of their (region, mode) in the weighted training ``groups``.

    Unseen pairs and NULL keys get the overall training rate. The rates
    table has one row per pair seen in training and is joined after the
    planner has checked its size.
    """
    keys = ["order_region", "shipping_mode"]
    late_rate = F.try_divide(F.sum(F.col(LABEL) * F.col(WEIGHT)), F.sum(WEIGHT))
    rates = groups.groupBy(*keys).agg(late_rate.alias("_pair_rate"))
    overall = groups.agg(late_rate.alias("_overall")).withColumn("_one", F.lit(1))
    scored = test_rows.join(rates, keys, "left").withColumn("_one", F.lit(1))
    scored = scored.join(F.broadcast(overall), "_one")  # a global aggregate: one row
    return scored.withColumn("baseline_score", F.coalesce("_pair_rate", "_overall"))
