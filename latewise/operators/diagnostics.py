"""Diagnostics: structural lateness, factor spread and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.functions import ratios
from latewise.functions.lateness import REAL_DAYS, SCHEDULED_DAYS, with_lateness
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, ratio_sql, risk_sql
from latewise.operators import measures as M
from latewise.schemas import SHIPMENT_LINE_COLUMNS

# Candidate lateness drivers compared by driver_spread.
DRIVER_DIMENSIONS = [
    "order_region",
    "shipping_mode",
    "market",
    "category_name",
    "customer_segment",
    "order_item_quantity",
]


def _both_known():
    return F.col(REAL_DAYS).isNotNull() & F.col(SCHEDULED_DAYS).isNotNull()


def _promise_extremes() -> list:
    """Extremes of the day counts over rows where both are known."""
    both = _both_known()
    return [
        F.count(F.when(both, F.lit(1))).alias("_n_both"),
        F.min(F.when(both, F.col(SCHEDULED_DAYS))).alias("_s_lo"),
        F.max(F.when(both, F.col(SCHEDULED_DAYS))).alias("_s_hi"),
        F.min(F.when(both, F.col(REAL_DAYS))).alias("_r_lo"),
        F.max(F.when(both, F.col(REAL_DAYS))).alias("_r_hi"),
    ]


def _structurally_late() -> F.Column:
    return (
        (F.col("_n_both") >= 1)
        & (F.col("_s_lo") == F.col("_s_hi"))
        & (F.col("_r_lo") == F.col("_r_hi"))
        & (F.col("_r_hi") > F.col("_s_hi"))
    )


def sla_audit(shipments: DataFrame) -> DataFrame:
    """Modes always late by the same amount: the promise, not the process, is wrong."""
    groups = shipments.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.min(SCHEDULED_DAYS).alias("min_scheduled"),
        F.max(SCHEDULED_DAYS).alias("max_scheduled"),
        F.min(REAL_DAYS).alias("min_real"),
        F.max(REAL_DAYS).alias("max_real"),
        *_promise_extremes(),
    )
    return groups.select(
        "shipping_mode", "total_shipments", "min_scheduled", "max_scheduled", "min_real", "max_real",
        F.coalesce(_structurally_late(), F.lit(False)).alias("structurally_late"),
    )


def operational_risk_ranking(shipments: DataFrame, min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """The region-mode risk ranking without structurally late modes.

    One aggregate per (region, mode) feeds both the scores and, rolled up
    to modes, the structural flags, so the shipments are scanned once.
    """
    keys = ["order_region", "shipping_mode"]
    pairs = with_lateness(shipments).groupBy(*keys).agg(*M.lateness_sums(), *_promise_extremes())
    modes = pairs.groupBy("shipping_mode").agg(
        F.sum("_n_both").alias("_n_both"),
        F.min("_s_lo").alias("_s_lo"), F.max("_s_hi").alias("_s_hi"),
        F.min("_r_lo").alias("_r_lo"), F.max("_r_hi").alias("_r_hi"),
    )
    structural = modes.where(F.col("shipping_mode").isNotNull() & _structurally_late()).select("shipping_mode")
    scored = pairs.where(F.col(M.ROWS) > min_rows).select(
        *keys, M.total_shipments(), M.late_pct(), M.avg_delay_days(), M.risk_score()
    )
    kept = scored.join(structural, "shipping_mode", "left_anti").select(
        *keys, "total_shipments", "late_pct", "avg_delay_days", "risk_score"
    )
    return M.order_worst_first(kept, "risk_score", keys, measure_nulls_first=True)


def driver_spread(shipments: DataFrame, dimensions: list[str] | None = None,
                  min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Range of group late rates per candidate driver, in one scan.

    Order lines are first summed per combination of all drivers; only these
    sums are expanded into one (dimension, value) pair per driver.
    """
    dimensions = dimensions or DRIVER_DIMENSIONS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions
    ])).alias("_pair")
    combined = with_lateness(shipments).groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_late").alias("late")
    )
    expanded = combined.select(pairs, "rows", "late")
    groups = (
        expanded.groupBy(F.col("_pair.dimension").alias("dimension"), F.col("_pair.value").alias("value"))
        .agg(F.sum("rows").alias("rows"), F.sum("late").cast("long").alias("late"))
        .where(F.col("value").isNotNull() & (F.col("rows") > min_rows))
    )
    rate = F.col("late") / F.col("rows")
    per_dim = groups.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.min_by(F.struct("late", "rows"), rate).alias("_lo"),
        F.max_by(F.struct("late", "rows"), rate).alias("_hi"),
    )
    return per_dim.select(
        "dimension", "n_groups",
        ratios.pct(F.col("_lo.late"), F.col("_lo.rows"), 1).alias("min_late_pct"),
        ratios.pct(F.col("_hi.late"), F.col("_hi.rows"), 1).alias("max_late_pct"),
        ratios.difference_of_ratios(
            F.col("_hi.late") * F.lit(100), F.col("_hi.rows"), F.col("_lo.late") * F.lit(100), F.col("_lo.rows"), 1
        ).alias("spread"),
    )


def shipment_quality_profile(shipments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count and exact distinct count of every column, in one scan.

    Rows are expanded into (column, value-as-text) pairs; the first
    aggregate removes repeated values map-side, the second counts them.
    Casting to text keeps values distinct (every stored type has one text
    form per value).
    """
    columns = columns or [c for c in shipments.columns if c in SHIPMENT_LINE_COLUMNS] or shipments.columns
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_pair")
    values = shipments.select(pairs).groupBy(
        F.col("_pair.column_name").alias("column_name"), F.col("_pair.value").alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def repeated_shipment_rows(shipments: DataFrame) -> DataFrame:
    """Rows occurring more than once (all columns equal, NULL matching NULL).

    One scan and one shuffle. Nearly all rows differ, so combining copies before the
    shuffle would only hold every row that a task reads in memory; rows are dealt out
    first and counted where their copies meet. The copies of a row repeated very often
    shuffle as few bytes and are counted as they arrive.
    """
    cols = [c for c in SHIPMENT_LINE_COLUMNS if c in shipments.columns]
    dealt = shipments.select(*cols).repartition(*cols)
    return dealt.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def city_name_collisions(shipments: DataFrame) -> DataFrame:
    """City names used in two or more countries."""
    pairs = shipments.where(F.col("order_city").isNotNull()).groupBy("order_city", "order_country").agg(
        F.count(F.lit(1)).alias("n")
    )
    cities = pairs.groupBy("order_city").agg(
        F.count("order_country").alias("n_countries"), F.sum("n").cast("long").alias("shipment_count")
    )
    return cities.where(F.col("n_countries") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

SLA_AUDIT_SQL = """SELECT shipping_mode, count(*)::BIGINT AS total_shipments,
    min(days_for_shipment_scheduled) AS min_scheduled, max(days_for_shipment_scheduled) AS max_scheduled,
    min(days_for_shipping_real) AS min_real, max(days_for_shipping_real) AS max_real,
    coalesce(count(*) FILTER (WHERE days_for_shipping_real IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL) >= 1
      AND count(DISTINCT days_for_shipment_scheduled) FILTER (WHERE days_for_shipping_real IS NOT NULL) = 1
      AND count(DISTINCT days_for_shipping_real) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL) = 1
      AND max(days_for_shipping_real) FILTER (WHERE days_for_shipment_scheduled IS NOT NULL)
          > max(days_for_shipment_scheduled) FILTER (WHERE days_for_shipping_real IS NOT NULL), false)
      AS structurally_late
FROM shipment_lines GROUP BY shipping_mode"""

OPERATIONAL_RISK_RANKING_SQL = f"""WITH {LATENESS_CTE},
flags AS ({SLA_AUDIT_SQL}),
scores AS (
    SELECT order_region, shipping_mode, count(*)::BIGINT AS total_shipments,
           {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
           {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days,
           {risk_sql()} AS risk_score
    FROM shipments GROUP BY 1, 2 HAVING count(*) > 30)
SELECT s.* FROM scores s
WHERE s.shipping_mode IS NULL
   OR s.shipping_mode NOT IN (SELECT shipping_mode FROM flags WHERE structurally_late AND shipping_mode IS NOT NULL)
ORDER BY risk_score DESC NULLS FIRST, order_region ASC NULLS LAST, shipping_mode ASC NULLS LAST"""


def _spread_groups_sql() -> str:
    parts = [
        f"SELECT '{d}' AS dimension, {d}::VARCHAR AS value, count(*) AS rows, sum(is_late) AS late "
        f"FROM shipments WHERE {d} IS NOT NULL GROUP BY 2 HAVING count(*) > 30"
        for d in DRIVER_DIMENSIONS
    ]
    return "\nUNION ALL\n".join(parts)


DRIVER_SPREAD_SQL = f"""WITH {LATENESS_CTE},
g AS ({_spread_groups_sql()}),
d AS (SELECT dimension, count(*)::BIGINT AS n_groups,
        arg_min(struct_pack(late := late, rows := rows), late / rows) AS lo,
        arg_max(struct_pack(late := late, rows := rows), late / rows) AS hi
      FROM g GROUP BY dimension)
SELECT dimension, n_groups,
       {pct_sql('lo.late', 'lo.rows')} AS min_late_pct,
       {pct_sql('hi.late', 'hi.rows')} AS max_late_pct,
       {ratio_sql('100 * (hi.late::HUGEINT * lo.rows - lo.late::HUGEINT * hi.rows)', 'hi.rows::HUGEINT * lo.rows', 1)}
           AS spread
FROM d"""

REPEATED_SHIPMENT_ROWS_SQL = f"""SELECT {', '.join(SHIPMENT_LINE_COLUMNS)}, count(*)::BIGINT AS copies
FROM shipment_lines GROUP BY ALL HAVING count(*) >= 2"""

CITY_NAME_COLLISIONS_SQL = """SELECT order_city, count(DISTINCT order_country)::BIGINT AS n_countries,
       count(*)::BIGINT AS shipment_count
FROM shipment_lines WHERE order_city IS NOT NULL GROUP BY order_city
HAVING count(DISTINCT order_country) >= 2"""


def _profile_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*)::BIGINT AS total_rows, "
        f"(count(*) - count({c}))::BIGINT AS null_count, count(DISTINCT {c})::BIGINT AS distinct_count "
        f"FROM shipment_lines"
        for c in SHIPMENT_LINE_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


SHIPMENT_QUALITY_PROFILE_SQL = _profile_sql()
