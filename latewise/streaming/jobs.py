"""Streaming jobs: the weather log, hub conditions, risk scores and order flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from latewise.operators import measures as M
from latewise.operators import weather_log
from latewise.operators.flags import HIGH_RISK_THRESHOLD, flag_high_risk
from latewise.plans.weather_feed import append_observations, read_log
from latewise.sources.tables import TableStore

LATEST = "hub_latest_conditions"
SCORES = "risk_scores"
FLAGS = "open_order_flags"
SCORE_KEYS = ["order_region", "shipping_mode"]


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything landed so far, then stop (progress kept in ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_weather_log(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       schema: StructType, files_per_batch: int = 32) -> DataFrame:
    """Ingest landed hub responses into the weather log, batch by batch, in landing order.

    Each micro-batch goes through the same idempotent append as a batch
    load, so a batch replayed after a failure adds nothing; no observation is
    dropped for landing late.
    """
    stream = read_stream(spark, landing, schema, files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda batch, _: append_observations(store, batch)), checkpoint)
    return read_log(store)


def stream_latest_conditions(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                             schema: StructType, files_per_batch: int = 32) -> DataFrame:
    """Keep a table of each hub's most recent valid observation.

    A streaming ``max_by`` per hub keeps one row of state per hub in the
    checkpoint; after each batch the full (small) table is republished, so
    a late landing replaces an older observation but never a newer one.
    """
    stream = read_stream(spark, landing, schema, files_per_batch)
    latest = weather_log.latest_conditions(weather_log.valid_observations(stream))
    writer = latest.writeStream.outputMode("complete").foreachBatch(lambda batch, _: store.replace(LATEST, batch))
    run_available(writer, checkpoint)
    return store.read_or_empty(LATEST, latest.schema)


def _scored(sums: DataFrame, min_rows: int) -> DataFrame:
    return sums.where(sums[M.ROWS] > min_rows).select(
        *SCORE_KEYS, M.total_shipments(), M.late_pct(), M.avg_delay_days(), M.risk_score()
    )


def stream_risk_scores(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                       schema: StructType, files_per_batch: int | None = None,
                       min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Keep the region-mode risk scores current while shipment rows arrive.

    The state is the four additive sums per (region, mode); scores are
    derived from it after every batch. Restarting from the checkpoint
    resumes the sums without counting any row twice.
    """
    sums = M.summarize(read_stream(spark, source, schema, files_per_batch), SCORE_KEYS)
    writer = sums.writeStream.outputMode("complete").foreachBatch(
        lambda batch, _: store.replace(SCORES, _scored(batch, min_rows))
    )
    run_available(writer, checkpoint)
    table = store.read_or_empty(SCORES, _scored(sums, min_rows).schema)
    return M.order_worst_first(table, "risk_score", SCORE_KEYS, measure_nulls_first=True)


def stream_open_order_flags(spark: SparkSession, source: str, scores: DataFrame, store: TableStore,
                            checkpoint: str, schema: StructType, files_per_batch: int | None = None,
                            threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Flag open orders as they arrive with their region-mode risk score.

    Orders are joined to the (static, broadcast) score table and appended
    through the file sink, whose commit log makes each order appear once
    however often the job is restarted.
    """
    flags = flag_high_risk(read_stream(spark, source, schema, files_per_batch), scores, threshold)
    writer = flags.writeStream.format("parquet").option("path", store.path(FLAGS)).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.schema(flags.schema).parquet(store.path(FLAGS))
