"""Shipments joined to the daily weather of their order city and order day.

The join key is the city text (without the country, so same-named cities
share weather) and the calendar day of the order time. The weather table
holds at most a few cities over a few years, which is small enough for the planner
to broadcast; every shipment then finds its weather without a shuffle of the
order lines, and a hot city costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import calendar, ratios
from latewise.functions.lateness import with_lateness
from latewise.functions.sqltext import LATENESS_CTE, pct_sql, ratio_sql
from latewise.functions.weather import precipitation_band, temperature_band, weather_condition
from latewise.operators import measures as M
from latewise.operators.geocoding import TOP_CITY_COUNT, top_cities
from latewise.operators.joins import broadcast_bounded

WEATHER_VALUES = ["precipitation_mm", "temp_mean_c", "weather_code"]


def attach_weather(shipments: DataFrame, weather: DataFrame, how: str = "inner") -> DataFrame:
    """Each shipment (with lateness and ``order_date``) meets every weather row of its city-day.

    A city-day stored twice meets the shipment twice. With ``how="left"``
    unmatched shipments stay, with NULL weather and ``_matched`` false.
    """
    s = with_lateness(shipments).withColumn("order_date", calendar.order_day())
    w = weather.select(
        F.col("order_city").alias("_w_city"), F.col("date").alias("_w_date"), *WEATHER_VALUES,
        F.lit(True).alias("_matched"),
    )
    cond = (s["order_city"] == w["_w_city"]) & (s["order_date"] == w["_w_date"])
    joined = s.join(w, cond, how)
    return joined.withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))


def late_by_weather(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Late rate per weather condition at the order's city and day.

    The denominator counts joined rows with a known order id, while the
    numerator sums every joined row, as the published report does.
    """
    joined = attach_weather(shipments, weather).withColumn("weather_condition", weather_condition())
    groups = joined.groupBy("weather_condition").agg(
        F.count("order_id").alias("shipments_in_condition"),
        F.sum("is_late").cast("long").alias(M.LATE),
        F.sum("delay_days").cast("long").alias(M.DELAY_SUM),
        F.count("delay_days").alias(M.DELAY_N),
    )
    out = groups.select(
        "weather_condition", "shipments_in_condition",
        ratios.pct(F.col(M.LATE), F.col("shipments_in_condition"), 1).alias("late_pct"),
        M.avg_delay_days(),
    )
    return out.orderBy(F.desc_nulls_first("late_pct"), F.asc("weather_condition"))


def shipments_with_weather(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Every shipment with its city-day weather; unmatched ones keep NULL weather."""
    joined = attach_weather(shipments, weather, how="left")
    return joined.select(
        "order_id", "order_city", "order_date", "shipping_mode", "is_late", *WEATHER_VALUES,
        F.when(F.col("_matched"), weather_condition()).alias("weather_condition"),
    )


def _banded(joined: DataFrame, band, name: str) -> DataFrame:
    groups = joined.groupBy(band.alias(name)).agg(*M.lateness_sums())
    return groups.select(name, M.total_shipments(), M.late_pct(), M.avg_delay_days())


def late_by_precipitation_band(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    out = _banded(attach_weather(shipments, weather), precipitation_band(), "precip_band")
    return out.orderBy(F.asc("precip_band"))


def late_by_temperature_band(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    out = _banded(attach_weather(shipments, weather), temperature_band(), "temp_band")
    return out.orderBy(F.asc_nulls_last("temp_band"))


def weather_condition_lift(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """Late rate per condition against the rate over all joined rows."""
    joined = attach_weather(shipments, weather).withColumn("weather_condition", weather_condition())
    groups = joined.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("joined_rows"), F.sum("is_late").cast("long").alias("_late")
    )
    every = Window.partitionBy(F.lit(0))  # at most seven condition rows
    base_rows, base_late = F.sum("joined_rows").over(every), F.sum("_late").over(every)
    with_base = groups.select("*", base_rows.alias("_base_rows"), base_late.alias("_base_late"))
    return with_base.select(
        "weather_condition", "joined_rows",
        ratios.pct(F.col("_late"), F.col("joined_rows"), 1).alias("late_pct"),
        ratios.pct(F.col("_base_late"), F.col("_base_rows"), 1).alias("base_late_pct"),
        ratios.difference_of_ratios(
            F.col("_late") * F.lit(100), F.col("joined_rows"),
            F.col("_base_late") * F.lit(100), F.col("_base_rows"), 1,
        ).alias("lift_pts"),
    )


def weather_join_coverage(shipments: DataFrame, weather: DataFrame, n: int = TOP_CITY_COUNT) -> DataFrame:
    """Share of each busiest city's shipments whose order day has weather."""
    top = broadcast_bounded(top_cities(shipments, n))
    rows = shipments.join(top.select("order_city"), "order_city", "left_semi").select(
        "order_city", calendar.order_day().alias("order_date")
    )
    days = weather.select(F.col("order_city").alias("_w_city"), F.col("date").alias("_w_date")).distinct()
    days = days.withColumn("_hit", F.lit(1))
    cond = (rows["order_city"] == days["_w_city"]) & (rows["order_date"] == days["_w_date"])
    flagged = rows.join(days, cond, "left")
    per_city = flagged.groupBy("order_city").agg(
        F.count(F.lit(1)).alias("shipment_count"), F.count("_hit").alias("matched_rows")
    )
    return per_city.withColumn("coverage_pct", ratios.pct(F.col("matched_rows"), F.col("shipment_count"), 1))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CONDITION_SQL = """CASE WHEN weather_code BETWEEN 0 AND 1 THEN 'Clear' WHEN weather_code BETWEEN 2 AND 3 THEN 'Cloudy'
    WHEN weather_code BETWEEN 45 AND 48 THEN 'Fog' WHEN weather_code BETWEEN 51 AND 67 THEN 'Rain'
    WHEN weather_code BETWEEN 71 AND 77 THEN 'Snow' WHEN weather_code BETWEEN 80 AND 99 THEN 'Storm'
    ELSE 'Other' END"""

_JOINED_SQL = f"""WITH {LATENESS_CTE},
joined AS (
    SELECT s.*, w.precipitation_mm, w.temp_mean_c, w.weather_code, {CONDITION_SQL} AS weather_condition
    FROM shipments s JOIN city_weather w
      ON s.order_city = w.order_city AND s.order_date_dateorders::DATE = w.date)"""

LATE_BY_WEATHER_SQL = f"""{_JOINED_SQL}
SELECT weather_condition, count(order_id)::BIGINT AS shipments_in_condition,
       {pct_sql('sum(is_late)', 'count(order_id)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM joined GROUP BY 1 ORDER BY late_pct DESC NULLS FIRST, weather_condition ASC"""

SHIPMENTS_WITH_WEATHER_SQL = f"""WITH {LATENESS_CTE}
SELECT s.order_id, s.order_city, s.order_date_dateorders::DATE AS order_date, s.shipping_mode, s.is_late,
       w.precipitation_mm, w.temp_mean_c, w.weather_code,
       CASE WHEN w.date IS NULL THEN NULL ELSE {CONDITION_SQL} END AS weather_condition
FROM shipments s LEFT JOIN city_weather w
  ON s.order_city = w.order_city AND s.order_date_dateorders::DATE = w.date"""

LATE_BY_PRECIPITATION_BAND_SQL = f"""{_JOINED_SQL}
SELECT CASE WHEN precipitation_mm IS NULL THEN 'unknown' WHEN precipitation_mm <= 0 THEN 'dry'
            WHEN precipitation_mm < 2.5 THEN 'light' WHEN precipitation_mm < 10 THEN 'moderate'
            ELSE 'heavy' END AS precip_band,
       count(*)::BIGINT AS total_shipments, {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM joined GROUP BY 1 ORDER BY 1"""

LATE_BY_TEMPERATURE_BAND_SQL = f"""{_JOINED_SQL}
SELECT (5 * floor(temp_mean_c / 5))::INTEGER AS temp_band,
       count(*)::BIGINT AS total_shipments, {pct_sql('sum(is_late)', 'count(*)')} AS late_pct,
       {ratio_sql('sum(delay_days)', 'count(delay_days)', 2)} AS avg_delay_days
FROM joined GROUP BY 1 ORDER BY 1 ASC NULLS LAST"""

WEATHER_CONDITION_LIFT_SQL = f"""{_JOINED_SQL},
g AS (SELECT weather_condition, count(*)::BIGINT AS joined_rows, sum(is_late) AS late FROM joined GROUP BY 1),
b AS (SELECT sum(joined_rows) AS br, sum(late) AS bl FROM g)
SELECT weather_condition, joined_rows, {pct_sql('late', 'joined_rows')} AS late_pct,
       {pct_sql('bl', 'br')} AS base_late_pct,
       {ratio_sql('100 * (late::HUGEINT * br - bl::HUGEINT * joined_rows)', 'joined_rows::HUGEINT * br', 1)} AS lift_pts
FROM g, b"""

WEATHER_JOIN_COVERAGE_SQL = """WITH top AS (
    SELECT order_city, count(*)::BIGINT AS shipment_count FROM shipment_lines WHERE order_city IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 10),
days AS (SELECT DISTINCT order_city, date FROM city_weather),
m AS (SELECT s.order_city, count(d.date)::BIGINT AS matched_rows
      FROM shipment_lines s LEFT JOIN days d ON d.order_city = s.order_city AND d.date = s.order_date_dateorders::DATE
      WHERE s.order_city IN (SELECT order_city FROM top) GROUP BY 1)
SELECT t.order_city, t.shipment_count, m.matched_rows,
       """ + pct_sql("m.matched_rows", "t.shipment_count") + """ AS coverage_pct
FROM top t JOIN m USING (order_city)"""
