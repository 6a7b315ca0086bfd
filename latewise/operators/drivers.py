"""What drives lateness beyond the shipping mode, and how sure that is.

Modes differ so much in lateness that any factor with an uneven share of
modes looks like a driver. The views here take that mix out: expected late
rows follow from each mode's own rate, a change between months is split into
changed mix and changed lateness, and weather effects are held against the
chance variation between orders. All work on counts per group, so they scan
the order lines once and never sum rounded values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import calendar
from latewise.functions.lateness import with_lateness
from latewise.functions.sqltext import LATENESS_CTE
from latewise.functions.weather import weather_condition
from latewise.operators import measures as M
from latewise.operators.reports import size_band
from latewise.operators.weather_join import CONDITION_SQL, attach_weather

MODE = "shipping_mode"
CLEAR = "Clear"
# Margin of a 95 % confidence interval in standard errors.
MARGIN = 1.96
PLACES = 6


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.sum("is_late").cast("long").alias("late")]


def late_factors_beyond_mode(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Late rows per region, order size and weather condition against those that the modes explain.

    ``expected_late`` is what a group would have if each of its rows were late
    as often as its mode is overall; ``excess_pts`` is the difference in
    points of the group's late rate, positive when it is later than its modes.
    """
    rows = with_lateness(shipments)
    regions = rows.groupBy(F.col("order_region").alias("value"), MODE).agg(*_counts())
    # Lines are summed per order and mode before the order's size is known, so a large order is no hot spot.
    lines = rows.groupBy("order_id", MODE).agg(*_counts(), F.sum("order_item_quantity").alias("quantity"))
    size = F.sum("quantity").over(Window.partitionBy("order_id"))
    sizes = lines.withColumn("size", size).groupBy(size_band("size").alias("value"), MODE).agg(
        F.sum("n").alias("n"), F.sum("late").alias("late")
    )
    conditions = attach_weather(shipments, weather).groupBy(weather_condition().alias("value"), MODE).agg(*_counts())
    named = lambda groups, factor: groups.select(F.lit(factor).alias("factor"), "value", MODE, "n", "late")
    groups = named(regions, "order_region").unionByName(named(sizes, "size_band")).unionByName(
        named(conditions, "weather_condition")
    )
    rates = regions.groupBy(F.col(MODE).alias("_mode")).agg((F.sum("late") / F.sum("n")).alias("rate"))
    expected = F.sum(F.col("n") * F.col("rate"))
    return groups.join(rates, F.col(MODE).eqNullSafe(F.col("_mode"))).groupBy("factor", "value").agg(
        F.sum("n").alias("total_shipments"),
        F.sum("late").alias("late_shipments"),
        F.round(expected, PLACES).alias("expected_late"),
        F.round(100 * (F.sum("late") - expected) / F.sum("n"), PLACES).alias("excess_pts"),
    )


def late_change_split(shipments: DataFrame) -> DataFrame:
    """Each month's change in late rate, split into changed region-mode mix and changed lateness.

    Every group of a month also stands as the "month before" of the next one,
    so both sides of a comparison meet in one aggregate. A group that one of
    the months lacks counts as mix alone.
    """
    keys = ["order_region", MODE]
    month = calendar.month_start().alias("order_month")
    monthly = with_lateness(shipments).where(F.col(calendar.ORDER_TS).isNotNull()).groupBy(*keys, month).agg(*_counts())
    none = F.lit(0).cast("long")

    def side(order_month: Column, now: tuple, before: tuple) -> Column:
        values = zip((order_month, *now, *before), ("order_month", "n1", "late1", "n0", "late0"))
        return F.struct(*(value.alias(name) for value, name in values))

    counted = F.col("n"), F.col("late")
    sides = F.array(
        side(F.col("order_month"), counted, (none, none)), side(F.add_months("order_month", 1), (none, none), counted)
    )
    pairs = monthly.select(*keys, F.inline(sides)).groupBy("order_month", *keys).agg(
        *(F.sum(name).alias(name) for name in ("n1", "late1", "n0", "late0"))
    )
    whole = Window.partitionBy("order_month")
    total = lambda name: F.sum(name).over(whole).alias(f"all_{name}")
    pairs = pairs.select("*", total("n1"), total("n0")).where("all_n1 > 0 and all_n0 > 0")
    share1, share0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    rate = lambda now, other: F.when(F.col(f"n{now}") > 0, 100 * F.try_divide(f"late{now}", f"n{now}")).otherwise(
        100 * F.try_divide(f"late{other}", f"n{other}")
    )
    rate1, rate0 = rate(1, 0), rate(0, 1)
    return pairs.groupBy("order_month").agg(
        F.round(100 * (F.sum("late1") / F.sum("n1") - F.sum("late0") / F.sum("n0")), PLACES).alias("change_pts"),
        F.round(F.sum((share1 - share0) * (rate1 + rate0) / 2), PLACES).alias("mix_pts"),
        F.round(F.sum((rate1 - rate0) * (share1 + share0) / 2), PLACES).alias("rate_pts"),
    )


def weather_effect_certainty(shipments: DataFrame, weather: DataFrame, min_orders: int = M.MIN_ROWS_FOR_SCORE) -> DataFrame:
    """Late rate per weather condition against clear days, with its 95 % margin.

    Lines of one order are late together, so the margin comes from the
    variation between orders. An order's deviation from its group's rate is
    linear in its row counts; sums of their products therefore give the margin
    in the same pass that finds the rates.
    """
    joined = attach_weather(shipments, weather)
    orders = joined.groupBy("order_id", weather_condition().alias("weather_condition")).agg(*_counts())
    clear = lambda name: F.coalesce(
        F.sum(F.when(F.col("weather_condition") == CLEAR, F.col(name))).over(Window.partitionBy("order_id")), F.lit(0)
    )
    orders = orders.withColumns({"n0": clear("n"), "late0": clear("late")})
    products = [("n", "n"), ("n", "late"), ("late", "late"), ("n", "n0"), ("n", "late0"), ("late", "n0"), ("late", "late0")]
    groups = orders.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("rows"), F.sum("late").alias("late_rows"),
        *(F.sum(F.col(a) * F.col(b)).cast("double").alias(f"{a}_{b}") for a, b in products),
    ).withColumn("rate", F.col("late_rows") / F.col("rows"))
    own = (F.col("late_late") - 2 * F.col("rate") * F.col("n_late") + F.col("rate") ** 2 * F.col("n_n")) / F.col("rows") ** 2
    groups = groups.withColumn("spread", own)
    # At most seven conditions.
    every = Window.partitionBy(F.lit(0))
    of_clear = lambda name: F.max(F.when(F.col("weather_condition") == CLEAR, F.col(name))).over(every)
    groups = groups.withColumns({f"clear_{name}": of_clear(name) for name in ("rate", "rows", "orders", "spread")})
    shared = (
        F.col("late_late0") - F.col("clear_rate") * F.col("late_n0") - F.col("rate") * F.col("n_late0")
        + F.col("rate") * F.col("clear_rate") * F.col("n_n0")
    ) / (F.col("rows") * F.col("clear_rows"))
    variance = F.greatest(F.col("spread") + F.col("clear_spread") - 2 * shared, F.lit(0.0))
    is_clear = F.col("weather_condition") == CLEAR
    compared = groups.select(
        "weather_condition", "orders", F.col("rows").alias("joined_rows"), (100 * F.col("rate")).alias("late_pct"),
        F.when(is_clear, 0.0).otherwise(100 * (F.col("rate") - F.col("clear_rate"))).alias("diff_pts"),
        F.when(is_clear, 0.0).when(F.col("clear_rate").isNotNull(), 100 * MARGIN * F.sqrt(variance)).alias("margin_pts"),
        F.least("orders", "clear_orders").alias("fewest"), F.col("clear_orders").isNotNull().alias("comparable"),
    )
    certain = (F.col("fewest") > min_orders) & (F.abs("diff_pts") > F.col("margin_pts"))
    return compared.withColumn("certain", F.when(F.col("comparable"), certain)).drop("fewest", "comparable")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_JOINED_SQL = f"""joined AS (
    SELECT s.*, {CONDITION_SQL} AS weather_condition
    FROM shipments s JOIN city_weather w ON s.order_city = w.order_city AND s.order_date_dateorders::DATE = w.date)"""

LATE_FACTORS_BEYOND_MODE_SQL = f"""WITH {LATENESS_CTE}, {_JOINED_SQL},
sized AS (SELECT *, coalesce(sum(order_item_quantity) OVER (PARTITION BY order_id), 0) AS size FROM shipments),
valued AS (
    SELECT 'order_region' AS factor, order_region AS value, shipping_mode, is_late FROM shipments
    UNION ALL
    SELECT 'size_band', CASE WHEN size < 1 THEN 'unknown' WHEN size = 1 THEN '1' WHEN size <= 3 THEN '2-3'
        WHEN size <= 6 THEN '4-6' WHEN size <= 12 THEN '7-12' ELSE '13+' END, shipping_mode, is_late FROM sized
    UNION ALL
    SELECT 'weather_condition', weather_condition, shipping_mode, is_late FROM joined),
rates AS (SELECT shipping_mode, avg(is_late) AS rate FROM shipments GROUP BY 1)
SELECT factor, value, count(*)::BIGINT AS total_shipments, sum(is_late)::BIGINT AS late_shipments,
       round(sum(rate), 6) AS expected_late, round(100 * (sum(is_late) - sum(rate)) / count(*), 6) AS excess_pts
FROM valued v JOIN rates r ON v.shipping_mode IS NOT DISTINCT FROM r.shipping_mode GROUP BY 1, 2"""

LATE_CHANGE_SPLIT_SQL = f"""WITH {LATENESS_CTE},
g AS (SELECT date_trunc('month', order_date_dateorders)::DATE AS m, coalesce('r' || order_region, '-') AS r,
        coalesce('m' || shipping_mode, '-') AS s, 100 * avg(is_late) AS rate, count(*) AS n
      FROM shipments WHERE order_date_dateorders IS NOT NULL GROUP BY ALL),
t AS (SELECT m, sum(n) AS total, sum(n * rate) / sum(n) AS rate FROM g GROUP BY 1),
pairs AS (SELECT a.m, b.m AS before, a.rate - b.rate AS change FROM t a JOIN t b ON b.m = a.m - INTERVAL 1 MONTH),
cells AS (SELECT DISTINCT p.m, p.before, p.change, g.r, g.s FROM pairs p JOIN g ON g.m IN (p.m, p.before)),
both_months AS (
    SELECT c.m, c.change, coalesce(x.n / xt.total, 0) AS s1, coalesce(y.n / yt.total, 0) AS s0,
           coalesce(x.rate, y.rate) AS r1, coalesce(y.rate, x.rate) AS r0
    FROM cells c JOIN t xt ON xt.m = c.m JOIN t yt ON yt.m = c.before
    LEFT JOIN g x ON x.m = c.m AND x.r = c.r AND x.s = c.s
    LEFT JOIN g y ON y.m = c.before AND y.r = c.r AND y.s = c.s)
SELECT m AS order_month, round(any_value(change), 6) AS change_pts, round(sum((s1 - s0) * (r1 + r0) / 2), 6) AS mix_pts,
       round(sum((r1 - r0) * (s1 + s0) / 2), 6) AS rate_pts
FROM both_months GROUP BY 1"""

WEATHER_EFFECT_CERTAINTY_SQL = f"""WITH {LATENESS_CTE}, {_JOINED_SQL},
c AS (SELECT weather_condition, count(DISTINCT order_id) AS orders, count(*) AS n, avg(is_late) AS p FROM joined GROUP BY 1),
o AS (SELECT order_id, weather_condition, count(*) AS n, sum(is_late) AS k FROM joined GROUP BY 1, 2),
e AS (SELECT o.order_id, o.weather_condition, (o.k - c.p * o.n) / c.n AS e FROM o JOIN c USING (weather_condition)),
differences AS (
    SELECT c.weather_condition, i.order_id, sum(CASE WHEN e.weather_condition = c.weather_condition THEN e ELSE -e END) AS d
    FROM c JOIN (SELECT DISTINCT order_id FROM joined) i ON true
    JOIN e ON e.order_id = i.order_id AND e.weather_condition IN (c.weather_condition, 'Clear')
    WHERE c.weather_condition <> 'Clear' GROUP BY 1, 2),
margins AS (SELECT weather_condition, 196 * sqrt(sum(d * d)) AS margin FROM differences GROUP BY 1)
SELECT c.weather_condition, c.orders::BIGINT AS orders, c.n::BIGINT AS joined_rows, 100 * c.p AS late_pct,
       CASE WHEN c.weather_condition = 'Clear' THEN 0 ELSE 100 * (c.p - z.p) END AS diff_pts,
       CASE WHEN c.weather_condition = 'Clear' THEN 0 WHEN z.p IS NOT NULL THEN m.margin END AS margin_pts,
       CASE WHEN c.weather_condition = 'Clear' THEN false
            WHEN z.p IS NOT NULL THEN c.orders > 30 AND z.orders > 30 AND abs(100 * (c.p - z.p)) > m.margin END AS certain
FROM c LEFT JOIN c z ON z.weather_condition = 'Clear' LEFT JOIN margins m ON m.weather_condition = c.weather_condition"""
