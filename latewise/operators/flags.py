"""Flagging upcoming orders with the historical risk of their region and mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.functions import calendar, ratios
from latewise.functions.lateness import SCHEDULED_DAYS
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, risk_sql
from latewise.operators import measures as M

HIGH_RISK_THRESHOLD = 60.0
PAIR = ["order_region", "shipping_mode"]
BACKTEST_FROM = "2017-07-01"
THRESHOLDS = range(0, 101, 5)


def flag_high_risk(orders: DataFrame, scores: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Each order with the score of its exact (region, mode); unscored orders get NULLs.

    ``scores`` holds one row per scored (order_region, shipping_mode) - at
    most one per combination seen in history - so the planner can broadcast
    it and leave the orders where they are. Works on a stream of orders as
    well as on a table.
    """
    lookup = scores.select("order_region", "shipping_mode", "risk_score")
    joined = orders.join(lookup, ["order_region", "shipping_mode"], "left")
    return joined.select(
        "order_id", "order_region", "shipping_mode", "risk_score",
        F.when(F.col("risk_score").isNotNull(), F.col("risk_score") >= F.lit(threshold)).alias("high_risk"),
    )


def risk_flag_backtest(shipments: DataFrame, first_day: str = BACKTEST_FROM, thresholds=THRESHOLDS) -> DataFrame:
    """How well flags at each threshold would have found the late rows from ``first_day`` on.

    Scores come from the rows before that day. The later rows are counted per
    region and mode, and all thresholds are read off these counts. Rows
    without a score are never flagged, but missing them lowers the recall.
    """
    later = F.col(calendar.ORDER_TS) >= F.lit(first_day).cast("timestamp_ntz")
    scores = M.scored_groups(shipments.where(~later), PAIR).select(*PAIR, "risk_score")
    pairs = M.summarize(shipments.where(later), PAIR).join(scores, PAIR, "left")
    flagged = lambda column, at: F.coalesce(F.sum(F.when(F.col("risk_score") >= at, F.col(column))), F.lit(0))
    counts = pairs.agg(
        F.sum(M.LATE).alias("all_late"),
        F.array(*(
            F.struct(F.lit(at).alias("threshold"), flagged(M.ROWS, at).alias("flagged"), flagged(M.LATE, at).alias("flagged_late"))
            for at in thresholds
        )).alias("at"),
    )
    return counts.select("all_late", F.inline("at")).select(
        "threshold", "flagged", "flagged_late",
        ratios.pct(F.col("flagged_late"), F.col("flagged")).alias("precision_pct"),
        ratios.pct(F.col("flagged_late"), F.col("all_late")).alias("recall_pct"),
    )


def open_order_outlook(shipments: DataFrame, orders: DataFrame, min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Open orders per region and promised day: how many will be late, and what those are worth.

    An order is late with the chance that its region and mode had so far;
    pairs with ``min_rows`` rows or fewer give no chance. Orders are counted per pair
    and day before the chances are joined.
    """
    known = shipments.where(F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull())
    chances = M.summarize(known, PAIR).where(F.col(M.ROWS) > min_rows).select(
        *PAIR, (F.col(M.LATE) / F.col(M.ROWS)).alias("chance")
    )
    due = F.date_add(F.to_date("order_date"), F.col(SCHEDULED_DAYS)).alias("due_date")
    counted = orders.groupBy(*PAIR, due).agg(F.count(F.lit(1)).alias("n"), F.sum("sales").cast("double").alias("sales"))
    scored = counted.join(chances, PAIR, "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return scored.groupBy("order_region", "due_date").agg(
        F.sum("n").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("chance").isNull(), F.col("n"))), F.lit(0)).alias("unscored_orders"),
        total(F.col("n") * F.col("chance")).alias("expected_late"),
        total(F.col("sales") * F.col("chance")).alias("sales_at_risk"),
    )


FLAG_HIGH_RISK_SQL = f"""WITH {LATENESS_CTE},
scores AS (
    SELECT order_region, shipping_mode, {risk_sql()} AS risk_score
    FROM shipments GROUP BY 1, 2 HAVING count(*) > 30)
SELECT o.order_id, o.order_region, o.shipping_mode, s.risk_score,
       CASE WHEN s.risk_score IS NULL THEN NULL ELSE s.risk_score >= 60.0 END AS high_risk
FROM open_orders o LEFT JOIN scores s ON s.order_region = o.order_region AND s.shipping_mode = o.shipping_mode"""

RISK_FLAG_BACKTEST_SQL = f"""WITH {LATENESS_CTE},
scores AS (
    SELECT order_region, shipping_mode, {risk_sql()} AS risk_score FROM shipments
    WHERE order_date_dateorders < '2017-07-01' GROUP BY 1, 2 HAVING count(*) > 30),
later AS (SELECT is_late, risk_score FROM shipments LEFT JOIN scores USING (order_region, shipping_mode)
          WHERE order_date_dateorders >= '2017-07-01'),
t AS (SELECT unnest(range(0, 101, 5))::INTEGER AS threshold),
g AS (SELECT threshold, count(*) FILTER (WHERE risk_score >= threshold)::BIGINT AS flagged,
        coalesce(sum(is_late) FILTER (WHERE risk_score >= threshold), 0)::BIGINT AS flagged_late, sum(is_late) AS late
      FROM t LEFT JOIN later ON true GROUP BY 1)
SELECT threshold, flagged, flagged_late, {pct_sql('flagged_late', 'flagged')} AS precision_pct,
       {pct_sql('flagged_late', 'late')} AS recall_pct FROM g"""

OPEN_ORDER_OUTLOOK_SQL = f"""WITH {LATENESS_CTE},
chances AS (SELECT order_region, shipping_mode, avg(is_late) AS chance FROM shipments GROUP BY 1, 2 HAVING count(*) > 30)
SELECT o.order_region, (o.order_date::DATE + o.days_for_shipment_scheduled)::DATE AS due_date, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE chance IS NULL)::BIGINT AS unscored_orders, coalesce(sum(chance), 0) AS expected_late,
       coalesce(sum(chance * o.sales), 0)::DOUBLE AS sales_at_risk
FROM open_orders o LEFT JOIN chances c ON c.order_region = o.order_region AND c.shipping_mode = o.shipping_mode
GROUP BY 1, 2"""
