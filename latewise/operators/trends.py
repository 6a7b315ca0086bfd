"""Month-by-month views of lateness.

Each view first reduces the shipments to one row per (key, month) with a
partial aggregate; the windows and self-joins that follow run on that small
monthly table, never on the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import calendar, ratios
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, risk_sql
from latewise.operators import measures as M

ROLLING_MONTHS = 3


def _dated(shipments: DataFrame) -> DataFrame:
    return shipments.where(F.col(calendar.ORDER_TS).isNotNull())


def monthly_risk_trend(shipments: DataFrame, min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Risk score per (region, mode, month) for groups of more than ``min_rows`` rows."""
    keys = ["order_region", "shipping_mode", calendar.month_start().alias("order_month")]
    groups = M.summarize(_dated(shipments), keys).where(F.col(M.ROWS) > min_rows)
    return groups.select("order_region", "shipping_mode", "order_month", M.total_shipments(), M.risk_score())


def rolling_late_rate(shipments: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Late rate over each month and the ``months - 1`` calendar months before it, per region."""
    rows = _dated(shipments).where(F.col("order_region").isNotNull())
    monthly = M.summarize(rows, ["order_region", calendar.month_start().alias("order_month")])
    monthly = monthly.withColumn("_m", calendar.month_index(F.col("order_month")))
    span = Window.partitionBy("order_region").orderBy("_m").rangeBetween(-(months - 1), 0)
    return monthly.select(
        "order_region", "order_month",
        F.sum(M.ROWS).over(span).cast("long").alias("rows_3m"),
        F.sum(M.LATE).over(span).cast("long").alias("late_3m"),
    ).withColumn("rolling_late_pct", ratios.pct(F.col("late_3m"), F.col("rows_3m"), 1))


def month_over_month_change(shipments: DataFrame) -> DataFrame:
    """Overall late rate per month against the previous calendar month.

    The previous month is found with an equi-join of the monthly table to
    itself shifted by one month, so a missing month yields NULL rather than
    the rate of an earlier month. ``change_pts`` is the difference of the
    two rounded rates, computed on their integer tenths.
    """
    monthly = M.summarize(_dated(shipments), [calendar.month_start().alias("order_month")])
    units = ratios.rounded_units(F.col(M.LATE) * F.lit(100), F.col(M.ROWS), 1)
    current = monthly.select("order_month", M.total_shipments(), units.alias("_tenths"))
    previous = current.select(
        F.add_months("order_month", 1).alias("order_month"), F.col("_tenths").alias("_prev_tenths")
    )
    joined = current.join(previous, "order_month", "left")
    return joined.select(
        "order_month", "total_shipments",
        (F.col("_tenths") / F.lit(10.0)).alias("late_pct"),
        (F.col("_prev_tenths") / F.lit(10.0)).alias("prev_late_pct"),
        ((F.col("_tenths") - F.col("_prev_tenths")) / F.lit(10.0)).alias("change_pts"),
    )


def region_rank_in_market(shipments: DataFrame) -> DataFrame:
    """Regions ranked by rounded late rate within their market (ties share a rank)."""
    rows = shipments.where(F.col("market").isNotNull() & F.col("order_region").isNotNull())
    groups = M.summarize(rows, ["market", "order_region"]).select(
        "market", "order_region", M.total_shipments(), M.late_pct()
    )
    rank = F.rank().over(Window.partitionBy("market").orderBy(F.desc("late_pct")))
    return groups.withColumn("rank_in_market", rank.cast("int"))


def coverage_gaps(shipments: DataFrame) -> DataFrame:
    """Region-months with no rows although both neighbouring months have rows.

    Such a month is exactly a one-month hole between two consecutive months
    with rows, so it is found with ``lead`` over each region's months; no
    region x month grid is built.
    """
    rows = _dated(shipments).where(F.col("order_region").isNotNull())
    monthly = rows.groupBy("order_region", calendar.month_start().alias("order_month")).agg(
        F.count(F.lit(1)).alias("prev_count")
    )
    w = Window.partitionBy("order_region").orderBy("order_month")
    nxt = monthly.select(
        "order_region", "order_month", "prev_count",
        F.lead("order_month").over(w).alias("_next_month"),
        F.lead("prev_count").over(w).alias("next_count"),
    )
    gaps = nxt.where(F.col("_next_month") == F.add_months("order_month", 2))
    return gaps.select(
        "order_region", F.add_months("order_month", 1).alias("order_month"), "prev_count", "next_count"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_MONTH = "date_trunc('month', order_date_dateorders::DATE)::DATE"

MONTHLY_RISK_TREND_SQL = f"""WITH {LATENESS_CTE}
SELECT order_region, shipping_mode, {_MONTH} AS order_month, count(*)::BIGINT AS total_shipments,
       {risk_sql()} AS risk_score
FROM shipments WHERE order_date_dateorders IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 30"""

ROLLING_LATE_RATE_SQL = f"""WITH {LATENESS_CTE},
m AS (SELECT order_region, {_MONTH} AS order_month, count(*) AS n, sum(is_late) AS late
      FROM shipments WHERE order_region IS NOT NULL AND order_date_dateorders IS NOT NULL GROUP BY 1, 2)
SELECT a.order_region, a.order_month, sum(b.n)::BIGINT AS rows_3m, sum(b.late)::BIGINT AS late_3m,
       {pct_sql('sum(b.late)', 'sum(b.n)')} AS rolling_late_pct
FROM m a JOIN m b ON a.order_region = b.order_region
  AND b.order_month BETWEEN a.order_month - INTERVAL 2 MONTH AND a.order_month
GROUP BY 1, 2"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""WITH {LATENESS_CTE},
m AS (SELECT {_MONTH} AS order_month, count(*)::BIGINT AS total_shipments,
        (2000 * sum(is_late)::HUGEINT + count(*)) // (2 * count(*)) AS t
      FROM shipments WHERE order_date_dateorders IS NOT NULL GROUP BY 1)
SELECT a.order_month, a.total_shipments, a.t / 10 AS late_pct, b.t / 10 AS prev_late_pct,
       (a.t - b.t) / 10 AS change_pts
FROM m a LEFT JOIN m b ON b.order_month = (a.order_month - INTERVAL 1 MONTH)::DATE"""

REGION_RANK_IN_MARKET_SQL = f"""WITH {LATENESS_CTE},
g AS (SELECT market, order_region, count(*)::BIGINT AS total_shipments,
        {pct_sql('sum(is_late)', 'count(*)')} AS late_pct
      FROM shipments WHERE market IS NOT NULL AND order_region IS NOT NULL GROUP BY 1, 2)
SELECT *, (rank() OVER (PARTITION BY market ORDER BY late_pct DESC))::INTEGER AS rank_in_market FROM g"""

COVERAGE_GAPS_SQL = f"""WITH m AS (
    SELECT order_region, {_MONTH} AS order_month, count(*)::BIGINT AS n
    FROM shipment_lines WHERE order_region IS NOT NULL AND order_date_dateorders IS NOT NULL GROUP BY 1, 2),
bounds AS (SELECT min({_MONTH}) AS lo, max({_MONTH}) AS hi FROM shipment_lines),
grid AS (SELECT r.order_region, g.order_month::DATE AS order_month
         FROM (SELECT DISTINCT order_region FROM m) r,
              (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS order_month FROM bounds) g)
SELECT g.order_region, g.order_month, p.n AS prev_count, x.n AS next_count
FROM grid g
LEFT JOIN m c ON c.order_region = g.order_region AND c.order_month = g.order_month
JOIN m p ON p.order_region = g.order_region AND p.order_month = (g.order_month - INTERVAL 1 MONTH)::DATE
JOIN m x ON x.order_region = g.order_region AND x.order_month = (g.order_month + INTERVAL 1 MONTH)::DATE
WHERE c.n IS NULL"""
