"""The lateness measures shared by the grouped reports.

Reports aggregate four additive quantities per group - rows, late rows,
summed delay and the number of rows with a known delay - and derive every
published figure from them after the shuffle. Because the four are plain
sums, Spark combines them map-side (partial aggregation), so a key holding a
third of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewise.functions import ratios
from latewise.functions.lateness import with_lateness

ROWS, LATE, DELAY_SUM, DELAY_N = "_rows", "_late", "_delay_sum", "_delay_n"
MIN_ROWS_FOR_SCORE = 30


def lateness_sums() -> list[Column]:
    """The four additive aggregates; the input needs is_late and delay_days."""
    return [
        F.count(F.lit(1)).alias(ROWS),
        F.sum("is_late").cast("long").alias(LATE),
        F.sum("delay_days").cast("long").alias(DELAY_SUM),
        F.count("delay_days").alias(DELAY_N),
    ]


def resum() -> list[Column]:
    """Re-aggregate already summed groups into coarser ones."""
    return [F.sum(c).cast("long").alias(c) for c in (ROWS, LATE, DELAY_SUM, DELAY_N)]


def total_shipments() -> Column:
    return F.col(ROWS).alias("total_shipments")


def late_shipments() -> Column:
    return F.coalesce(F.col(LATE), F.lit(0)).cast("long").alias("late_shipments")


def late_pct(places: int = 1) -> Column:
    return ratios.pct(F.col(LATE), F.col(ROWS), places).alias("late_pct")


def avg_delay_days() -> Column:
    return ratios.mean(F.col(DELAY_SUM), F.col(DELAY_N), 2).alias("avg_delay_days")


def risk_score() -> Column:
    return ratios.risk_score(F.col(LATE), F.col(ROWS), F.col(DELAY_SUM), F.col(DELAY_N)).alias("risk_score")


def summarize(shipments: DataFrame, keys: list) -> DataFrame:
    """Group shipments by ``keys`` (names or aliased columns) with the four sums."""
    return with_lateness(shipments).groupBy(*keys).agg(*lateness_sums())


def scored_groups(shipments: DataFrame, keys: list[str], min_rows: int = MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Groups of more than ``min_rows`` rows with volume, rates and risk score."""
    return (
        summarize(shipments, keys)
        .where(F.col(ROWS) > min_rows)
        .select(*keys, total_shipments(), late_pct(), avg_delay_days(), risk_score())
    )


def order_worst_first(df: DataFrame, measure: str, keys: list[str], measure_nulls_first: bool = False) -> DataFrame:
    """Sort by ``measure`` descending, then each key ascending with NULL last."""
    first = F.desc_nulls_first(measure) if measure_nulls_first else F.desc_nulls_last(measure)
    return df.orderBy(first, *[F.asc_nulls_last(k) for k in keys])
