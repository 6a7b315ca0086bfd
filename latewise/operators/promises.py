"""Promised days against what each shipping mode really takes.

Real days are small whole numbers, so each mode has few distinct values. Their
counts, one scan and one partial aggregate away, give exact medians and the
late rate under any other promise; no list of values is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import ratios
from latewise.functions.lateness import REAL_DAYS, SCHEDULED_DAYS
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, ratio_sql
from latewise.operators import measures as M

MODE = "shipping_mode"


def typical_real_days(groups: DataFrame) -> DataFrame:
    """(shipping_mode, typical_real_days): the median of the real days, from row counts per mode and day count."""
    days = groups.where(F.col(REAL_DAYS).isNotNull()).groupBy(MODE, REAL_DAYS).agg(F.sum(M.ROWS).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(MODE).orderBy(REAL_DAYS))
    total = F.sum("n").over(Window.partitionBy(MODE))
    placed = days.select(MODE, REAL_DAYS, upto.alias("upto"), total.alias("total"))
    # The two middle values, which are one and the same for an odd number.
    value_at = lambda place: F.min(F.when(F.col("upto") >= place, F.col(REAL_DAYS)))
    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return placed.groupBy(MODE).agg(((value_at(lower) + value_at(upper)) / 2).alias("typical_real_days"))


def late_by_promise_gap(shipments: DataFrame) -> DataFrame:
    """Lateness of each mode's promises by how far they lie below its typical real days.

    A positive gap means that the promise is shorter than the process.
    """
    groups = M.summarize(shipments.where(F.col(MODE).isNotNull()), [MODE, SCHEDULED_DAYS, REAL_DAYS])
    promises = groups.where(F.col(SCHEDULED_DAYS).isNotNull()).groupBy(MODE, SCHEDULED_DAYS).agg(*M.resum())
    out = promises.join(typical_real_days(groups), MODE, "left").select(
        MODE, F.col(SCHEDULED_DAYS).alias("promised_days"), "typical_real_days",
        (F.col("typical_real_days") - F.col(SCHEDULED_DAYS)).alias("gap_days"),
        M.total_shipments(), M.late_pct(), M.avg_delay_days(),
    )
    return out.orderBy(
        F.desc_nulls_last("gap_days"), F.desc_nulls_last("late_pct"), F.asc_nulls_last(MODE), F.asc_nulls_last("promised_days")
    )


def promise_what_if(shipments: DataFrame) -> DataFrame:
    """Late rates of each mode, and overall, if all its rows had been promised another number of days.

    Tries every number of real days that the mode has taken. A row without
    real days is never late.
    """
    groups = M.summarize(shipments, [MODE, REAL_DAYS])
    of_mode = Window.partitionBy(MODE)
    overall = Window.partitionBy(F.lit(0))  # a few rows per mode
    longer = F.sum(F.when(F.col(REAL_DAYS).isNotNull(), F.col(M.ROWS))).over(
        of_mode.orderBy(F.desc_nulls_last(REAL_DAYS)).rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = groups.select(
        MODE, REAL_DAYS, F.coalesce(longer, F.lit(0)).alias("new_late"),
        F.sum(M.ROWS).over(of_mode).alias("total_shipments"), F.sum(M.LATE).over(of_mode).alias("late"),
        F.sum(M.ROWS).over(overall).alias("all_rows"), F.sum(M.LATE).over(overall).alias("all_late"),
    )
    return counted.where(F.col(MODE).isNotNull() & F.col(REAL_DAYS).isNotNull()).select(
        MODE, F.col(REAL_DAYS).alias("promised_days"), "total_shipments",
        ratios.pct(F.col("late"), F.col("total_shipments")).alias("current_late_pct"),
        ratios.pct(F.col("new_late"), F.col("total_shipments")).alias("new_late_pct"),
        ratios.pct(F.col("all_late") - F.col("late") + F.col("new_late"), F.col("all_rows")).alias("new_overall_late_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LATE_BY_PROMISE_GAP_SQL = f"""WITH {LATENESS_CTE},
typical AS (SELECT shipping_mode, median(days_for_shipping_real) AS days FROM shipments GROUP BY 1),
g AS (SELECT shipping_mode, days_for_shipment_scheduled AS promised_days, count(*)::BIGINT AS total_shipments,
        {pct_sql('sum(is_late)', 'count(*)')} AS late_pct, {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
      FROM shipments WHERE shipping_mode IS NOT NULL AND days_for_shipment_scheduled IS NOT NULL GROUP BY 1, 2)
SELECT shipping_mode, promised_days, days::DOUBLE AS typical_real_days, (days - promised_days)::DOUBLE AS gap_days,
       total_shipments, late_pct, avg_delay_days
FROM g JOIN typical USING (shipping_mode)
ORDER BY gap_days DESC NULLS LAST, late_pct DESC NULLS LAST, shipping_mode, promised_days"""

PROMISE_WHAT_IF_SQL = f"""WITH {LATENESS_CTE},
tried AS (SELECT DISTINCT shipping_mode, days_for_shipping_real AS promised_days FROM shipments
          WHERE shipping_mode IS NOT NULL AND days_for_shipping_real IS NOT NULL),
g AS (SELECT t.shipping_mode, t.promised_days, count(*) AS n, sum(is_late) AS late,
        count(*) FILTER (WHERE s.days_for_shipping_real > t.promised_days) AS new_late
      FROM tried t JOIN shipments s ON s.shipping_mode = t.shipping_mode GROUP BY 1, 2),
a AS (SELECT count(*) AS n, sum(is_late) AS late FROM shipments)
SELECT shipping_mode, promised_days, g.n::BIGINT AS total_shipments, {pct_sql('g.late', 'g.n')} AS current_late_pct,
       {pct_sql('new_late', 'g.n')} AS new_late_pct, {pct_sql('a.late - g.late + new_late', 'a.n')} AS new_overall_late_pct
FROM g, a"""
