"""Lateness reports over the shipments table.

Every report counts rows (a shipment is an order line; repeats count), keeps
NULL keys as their own group, compares text keys exactly, and derives its
rates from the exact sums in :mod:`latewise.operators.measures`. Each is one
scan with a partial aggregate, one shuffle of per-group partial sums, and a
final sort of the (small) result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import calendar, ratios
from latewise.functions.lateness import with_lateness
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, ratio_sql, risk_sql
from latewise.operators import measures as M

TOP_CATEGORIES = 15


def delivery_kpis(shipments: DataFrame) -> DataFrame:
    """Headline on-time rate, mean delay and row count (one row, even when empty)."""
    sums = with_lateness(shipments).agg(*M.lateness_sums())
    return sums.select(
        ratios.pct(F.col(M.ROWS) - F.col(M.LATE), F.col(M.ROWS), 1).alias("on_time_pct"),
        M.avg_delay_days(),
        F.col(M.ROWS).alias("total_shipments"),
    )


def lateness_by(shipments: DataFrame, key: str, with_late_count: bool = False) -> DataFrame:
    """Volume, late rate and mean delay per value of ``key``, worst first."""
    cols = [key, M.total_shipments()]
    if with_late_count:
        cols.append(M.late_shipments())
    cols += [M.late_pct(), M.avg_delay_days()]
    return M.order_worst_first(M.summarize(shipments, [key]).select(*cols), "late_pct", [key])


def late_by_region(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "order_region", with_late_count=True)


def late_by_mode(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "shipping_mode")


def late_by_market(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "market")


def late_by_country(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "order_country")


def late_by_city(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "order_city")


def late_by_segment(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "customer_segment")


def late_by_department(shipments: DataFrame) -> DataFrame:
    return lateness_by(shipments, "department_name")


def top_late_categories(shipments: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories with the highest rounded late rate (a top-k cut)."""
    groups = M.summarize(shipments, ["category_name"]).select("category_name", M.total_shipments(), M.late_pct())
    return M.order_worst_first(groups, "late_pct", ["category_name"]).limit(n)


def late_monthly_trend(shipments: DataFrame) -> DataFrame:
    """Late rate per order month (first instant of the month), ascending, NULL month last."""
    month = calendar.month_start_instant().alias("order_month")
    groups = M.summarize(shipments, [month]).select("order_month", M.total_shipments(), M.late_pct())
    return groups.orderBy(F.asc_nulls_last("order_month"))


def risk_score(shipments: DataFrame, min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Risk score per (region, mode) with more than ``min_rows`` rows, highest first."""
    keys = ["order_region", "shipping_mode"]
    return M.order_worst_first(M.scored_groups(shipments, keys, min_rows), "risk_score", keys, measure_nulls_first=True)


def category_risk_score(shipments: DataFrame, min_rows: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """The region-mode risk score applied to (category, mode) instead."""
    keys = ["category_name", "shipping_mode"]
    return M.order_worst_first(M.scored_groups(shipments, keys, min_rows), "risk_score", keys, measure_nulls_first=True)


def late_by_promise(shipments: DataFrame) -> DataFrame:
    """Lateness per promised-days value within each mode.

    Separates the promise from the mode label: a mode whose rows all carry
    one promise and one outcome is late by design, not by operations.
    """
    keys = ["shipping_mode", "days_for_shipment_scheduled"]
    out = M.summarize(shipments, keys).select(*keys, M.total_shipments(), M.late_pct(), M.avg_delay_days())
    return out.orderBy(*[F.asc_nulls_last(k) for k in keys])


# Order size bands: (label, smallest size, largest size or None).
ORDER_SIZE_BANDS = [("1", 1, 1), ("2-3", 2, 3), ("4-6", 4, 6), ("7-12", 7, 12), ("13+", 13, None)]


def size_band(size: str) -> F.Column:
    """The band of an order's total quantity."""
    c = F.col(size)
    expr = F.when(c.isNull() | (c < 1), F.lit("unknown"))
    for label, lo, hi in ORDER_SIZE_BANDS:
        expr = expr.when(c >= lo if hi is None else c.between(lo, hi), F.lit(label))
    return expr


def late_by_order_size(shipments: DataFrame) -> DataFrame:
    """Lateness by the size band of each line's order.

    Lines are first summed per order (quantity and the four lateness sums),
    so each order is banded once and no line is joined back to its order:
    two partial aggregations instead of an aggregate plus a join.
    """
    per_order = with_lateness(shipments).groupBy("order_id").agg(
        F.sum("order_item_quantity").cast("long").alias("_size"), *M.lateness_sums()
    )
    banded = per_order.groupBy(size_band("_size").alias("size_band")).agg(*M.resum())
    out = banded.select("size_band", M.total_shipments(), M.late_pct(), M.avg_delay_days())
    return M.order_worst_first(out, "late_pct", ["size_band"])


def late_by_weekday(shipments: DataFrame) -> DataFrame:
    groups = M.summarize(shipments, [calendar.iso_weekday().alias("order_weekday")])
    out = groups.select("order_weekday", M.total_shipments(), M.late_pct(), M.avg_delay_days())
    return out.orderBy(F.asc_nulls_last("order_weekday"))


def late_by_year_mode(shipments: DataFrame) -> DataFrame:
    year = F.year(F.col(calendar.ORDER_TS)).cast("int").alias("order_year")
    groups = M.summarize(shipments, [year, "shipping_mode"])
    out = groups.select("order_year", "shipping_mode", M.total_shipments(), M.late_pct(), M.avg_delay_days())
    return out.orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("shipping_mode"))


def region_mode_month_cube(shipments: DataFrame) -> DataFrame:
    """Late counts at (region, mode, month), (region, mode), (region) and overall.

    ``rollup_level`` counts the rolled-up columns, so a NULL key from the
    data (level 0) stays apart from a rolled-up NULL.
    """
    # Sum order lines before the roll-up multiplies the rows.
    base = with_lateness(shipments).withColumn("order_month", calendar.month_start()).groupBy(
        "order_region", "shipping_mode", "order_month"
    ).agg(F.count(F.lit(1)).alias("_rows"), F.sum("is_late").alias("_late"))
    cube = base.rollup("order_region", "shipping_mode", "order_month").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("rollup_level"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias(M.ROWS),
        F.sum("_late").cast("long").alias(M.LATE),
    )
    return cube.select(
        "order_region", "shipping_mode", "order_month", "rollup_level",
        M.total_shipments(), M.late_shipments(), M.late_pct(),
    )


def mode_mix_by_region(shipments: DataFrame) -> DataFrame:
    """Share of each mode within its region (window over the small aggregate)."""
    pairs = shipments.groupBy("order_region", "shipping_mode").agg(F.count(F.lit(1)).alias("total_shipments"))
    region_rows = F.sum("total_shipments").over(Window.partitionBy("order_region"))
    return pairs.select(
        "order_region", "shipping_mode", "total_shipments",
        ratios.pct(F.col("total_shipments"), region_rows, 2).alias("share_pct"),
    )


def revenue_at_risk(shipments: DataFrame) -> DataFrame:
    """Sales shipped late per (region, mode) and its share of all sales."""
    zero = F.lit(0).cast("decimal(20,2)")
    groups = with_lateness(shipments).groupBy("order_region", "shipping_mode").agg(
        F.coalesce(F.sum("sales"), zero).cast("decimal(20,2)").alias("total_sales"),
        F.coalesce(F.sum(F.when(F.col("is_late") == 1, F.col("sales"))), zero).cast("decimal(20,2)").alias("late_sales"),
    )
    return groups.withColumn(
        "late_sales_pct", ratios.pct(ratios.scaled(F.col("late_sales"), 2), ratios.scaled(F.col("total_sales"), 2), 1)
    )


def lead_time_by_mode(shipments: DataFrame) -> DataFrame:
    """Promised and real days per mode."""
    groups = shipments.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.sum("days_for_shipment_scheduled").cast("long").alias("_s_sum"),
        F.count("days_for_shipment_scheduled").alias("_s_n"),
        F.sum("days_for_shipping_real").cast("long").alias("_r_sum"),
        F.count("days_for_shipping_real").alias("_r_n"),
        F.min("days_for_shipping_real").alias("min_real_days"),
        F.max("days_for_shipping_real").alias("max_real_days"),
    )
    return groups.select(
        "shipping_mode", "total_shipments",
        ratios.mean(F.col("_s_sum"), F.col("_s_n")).alias("avg_scheduled_days"),
        ratios.mean(F.col("_r_sum"), F.col("_r_n")).alias("avg_real_days"),
        "min_real_days", "max_real_days",
    )


def delay_distribution(shipments: DataFrame) -> DataFrame:
    """Rows per (mode, delay) and their share within the mode."""
    pairs = with_lateness(shipments).groupBy("shipping_mode", "delay_days").agg(F.count(F.lit(1)).alias("row_count"))
    mode_rows = F.sum("row_count").over(Window.partitionBy("shipping_mode"))
    return pairs.select("shipping_mode", "delay_days", "row_count",
                        ratios.pct(F.col("row_count"), mode_rows, 2).alias("share_pct"))


def schedule_outcome_matrix(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy("shipping_mode", "days_for_shipment_scheduled", "days_for_shipping_real").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def late_flag_agreement(shipments: DataFrame) -> DataFrame:
    """The source's late flag against the day-count lateness.

    The share uses a window over the aggregated pairs, which number at most
    a handful, instead of a second scan for the total.
    """
    pairs = with_lateness(shipments).groupBy("late_delivery_risk", "is_late").agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy(F.lit(0)))
    return pairs.select("late_delivery_risk", "is_late", "row_count",
                        ratios.pct(F.col("row_count"), total, 2).alias("share_pct"))


def order_level_lateness(shipments: DataFrame) -> DataFrame:
    """Lines rolled up to orders; an order is late when any line is late."""
    orders = with_lateness(shipments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("is_late").cast("long").alias("late_lines"),
        F.min(calendar.ORDER_TS).alias("first_order_date"),
    )
    return orders.select("order_id", "line_count", "late_lines",
                         (F.col("late_lines") > 0).alias("order_late"), "first_order_date")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports above return.

def _lateness_by_sql(key: str, with_late_count: bool = False) -> str:
    late_col = "sum(is_late)::BIGINT AS late_shipments, " if with_late_count else ""
    return f"""WITH {LATENESS_CTE}
SELECT {key}, count(*)::BIGINT AS total_shipments, {late_col}
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM shipments GROUP BY {key}
ORDER BY late_pct DESC NULLS LAST, {key} ASC NULLS LAST"""


DELIVERY_KPIS_SQL = f"""WITH {LATENESS_CTE}
SELECT {pct_sql('count(*) - sum(is_late)', 'count(*)')} AS on_time_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days,
       count(*)::BIGINT AS total_shipments
FROM shipments"""

LATE_BY_REGION_SQL = _lateness_by_sql("order_region", with_late_count=True)
LATE_BY_MODE_SQL = _lateness_by_sql("shipping_mode")
LATE_BY_MARKET_SQL = _lateness_by_sql("market")
LATE_BY_COUNTRY_SQL = _lateness_by_sql("order_country")
LATE_BY_CITY_SQL = _lateness_by_sql("order_city")
LATE_BY_SEGMENT_SQL = _lateness_by_sql("customer_segment")
LATE_BY_DEPARTMENT_SQL = _lateness_by_sql("department_name")

TOP_LATE_CATEGORIES_SQL = f"""WITH {LATENESS_CTE}
SELECT category_name, count(*)::BIGINT AS total_shipments, {pct_sql('sum(is_late)', 'count(*)')} AS late_pct
FROM shipments GROUP BY category_name
ORDER BY late_pct DESC NULLS LAST, category_name ASC NULLS LAST LIMIT 15"""

LATE_MONTHLY_TREND_SQL = f"""WITH {LATENESS_CTE}
SELECT date_trunc('month', order_date_dateorders::DATE)::TIMESTAMP AS order_month,
       count(*)::BIGINT AS total_shipments, {pct_sql('sum(is_late)', 'count(*)')} AS late_pct
FROM shipments GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""


def _risk_sql(k1: str, k2: str) -> str:
    return f"""WITH {LATENESS_CTE}
SELECT {k1}, {k2}, count(*)::BIGINT AS total_shipments,
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days,
       {risk_sql()} AS risk_score
FROM shipments GROUP BY {k1}, {k2} HAVING count(*) > 30
ORDER BY risk_score DESC NULLS FIRST, {k1} ASC NULLS LAST, {k2} ASC NULLS LAST"""


RISK_SCORE_SQL = _risk_sql("order_region", "shipping_mode")
CATEGORY_RISK_SCORE_SQL = _risk_sql("category_name", "shipping_mode")

LATE_BY_ORDER_SIZE_SQL = f"""WITH {LATENESS_CTE},
sized AS (SELECT *, sum(order_item_quantity) OVER (PARTITION BY order_id) AS size FROM shipments),
banded AS (SELECT *, CASE WHEN size IS NULL OR size < 1 THEN 'unknown' WHEN size = 1 THEN '1'
    WHEN size <= 3 THEN '2-3' WHEN size <= 6 THEN '4-6' WHEN size <= 12 THEN '7-12' ELSE '13+' END AS size_band
    FROM sized)
SELECT size_band, count(*)::BIGINT AS total_shipments, {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM banded GROUP BY size_band ORDER BY late_pct DESC NULLS LAST, size_band ASC"""

LATE_BY_WEEKDAY_SQL = f"""WITH {LATENESS_CTE}
SELECT isodow(order_date_dateorders)::INTEGER AS order_weekday, count(*)::BIGINT AS total_shipments,
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM shipments GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

LATE_BY_YEAR_MODE_SQL = f"""WITH {LATENESS_CTE}
SELECT year(order_date_dateorders)::INTEGER AS order_year, shipping_mode, count(*)::BIGINT AS total_shipments,
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM shipments GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"""

REGION_MODE_MONTH_CUBE_SQL = f"""WITH {LATENESS_CTE}
SELECT order_region, shipping_mode, date_trunc('month', order_date_dateorders::DATE)::DATE AS order_month,
       bit_count(grouping(order_region, shipping_mode, date_trunc('month', order_date_dateorders::DATE)::DATE))::INTEGER
           AS rollup_level,
       count(*)::BIGINT AS total_shipments, sum(is_late)::BIGINT AS late_shipments,
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct
FROM shipments
GROUP BY ROLLUP (order_region, shipping_mode, date_trunc('month', order_date_dateorders::DATE)::DATE)"""

MODE_MIX_BY_REGION_SQL = f"""WITH pairs AS (
    SELECT order_region, shipping_mode, count(*)::BIGINT AS total_shipments
    FROM shipment_lines GROUP BY 1, 2)
SELECT order_region, shipping_mode, total_shipments,
       {pct_sql('total_shipments', 'sum(total_shipments) OVER (PARTITION BY order_region)', 2)} AS share_pct
FROM pairs"""

REVENUE_AT_RISK_SQL = f"""WITH {LATENESS_CTE},
g AS (SELECT order_region, shipping_mode,
        coalesce(sum(sales), 0)::DECIMAL(20,2) AS total_sales,
        coalesce(sum(CASE WHEN is_late = 1 THEN sales END), 0)::DECIMAL(20,2) AS late_sales
      FROM shipments GROUP BY 1, 2)
SELECT *, {pct_sql('(late_sales * 100)::HUGEINT', '(total_sales * 100)::HUGEINT')} AS late_sales_pct FROM g"""

LEAD_TIME_BY_MODE_SQL = f"""SELECT shipping_mode, count(*)::BIGINT AS total_shipments,
    {ratio_sql('sum(days_for_shipment_scheduled)', 'count(days_for_shipment_scheduled)', 2)} AS avg_scheduled_days,
    {ratio_sql('sum(days_for_shipping_real)', 'count(days_for_shipping_real)', 2)} AS avg_real_days,
    min(days_for_shipping_real) AS min_real_days, max(days_for_shipping_real) AS max_real_days
FROM shipment_lines GROUP BY 1"""

DELAY_DISTRIBUTION_SQL = f"""WITH {LATENESS_CTE},
p AS (SELECT shipping_mode, delay_days, count(*)::BIGINT AS row_count FROM shipments GROUP BY 1, 2)
SELECT shipping_mode, delay_days, row_count,
       {pct_sql('row_count', 'sum(row_count) OVER (PARTITION BY shipping_mode)', 2)} AS share_pct FROM p"""

SCHEDULE_OUTCOME_MATRIX_SQL = """SELECT shipping_mode, days_for_shipment_scheduled, days_for_shipping_real,
       count(*)::BIGINT AS row_count
FROM shipment_lines GROUP BY 1, 2, 3"""

LATE_FLAG_AGREEMENT_SQL = f"""WITH {LATENESS_CTE},
p AS (SELECT late_delivery_risk, is_late, count(*)::BIGINT AS row_count FROM shipments GROUP BY 1, 2)
SELECT late_delivery_risk, is_late, row_count,
       {pct_sql('row_count', 'sum(row_count) OVER ()', 2)} AS share_pct FROM p"""

ORDER_LEVEL_LATENESS_SQL = f"""WITH {LATENESS_CTE}
SELECT order_id, count(*)::BIGINT AS line_count, sum(is_late)::BIGINT AS late_lines,
       sum(is_late) > 0 AS order_late, min(order_date_dateorders) AS first_order_date
FROM shipments GROUP BY order_id"""

LATE_BY_PROMISE_SQL = f"""WITH {LATENESS_CTE}
SELECT shipping_mode, days_for_shipment_scheduled, count(*)::BIGINT AS total_shipments,
       {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM shipments GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST"""
