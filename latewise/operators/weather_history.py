"""Daily city weather: decoding landed history payloads, merging, and checks.

A history payload holds four parallel arrays (day, precipitation, mean
temperature, weather code). Payloads are validated whole - a failed
request, a missing array or arrays of unequal length reject the payload -
and accepted ones are turned into one row per array position with
``inline(arrays_zip(...))``. When several accepted payloads cover the same
city-day, the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.functions import calendar, ratios
from latewise.functions.sqltext import ratio_sql
from latewise.functions.weather import weather_condition
from latewise.schemas import CITY_WEATHER_COLUMNS, DAILY_HISTORY_PAYLOAD, WEATHER_HISTORY_SCHEMA

OK = 200
_ARRAYS = {
    "time": "_day",
    "precipitation_sum": "_precip",
    "temperature_2m_mean": "_temp",
    "weathercode": "_code",
}


def _parsed(responses: DataFrame) -> DataFrame:
    request = ["request_id", "city", "start_date", "end_date", "status", "body", "fetched_at"]
    p = responses.select(*request, F.from_json("body", DAILY_HISTORY_PAYLOAD).alias("_p"))
    arrays = [F.col(f"_p.daily.{src}").alias(dst) for src, dst in _ARRAYS.items()]
    p = p.select(*request, *arrays)
    sizes = [F.size(dst) for dst in _ARRAYS.values()]
    missing = None
    for dst in _ARRAYS.values():
        cond = F.col(dst).isNull()
        missing = cond if missing is None else missing | cond
    unequal = None
    for s in sizes[1:]:
        cond = s != sizes[0]
        unequal = cond if unequal is None else unequal | cond
    reason = (
        F.when(F.col("status") != OK, F.lit("http_error"))
        .when(F.col("body").isNull() | F.json_object_keys("body").isNull(), F.lit("bad_json"))
        .when(missing, F.lit("missing_field"))
        .when(unequal, F.lit("unequal_lengths"))
    )
    return p.withColumn("reason", reason)


def history_payload_rejects(responses: DataFrame) -> DataFrame:
    """Payloads that cannot be decoded, with the reason."""
    return _parsed(responses).where(F.col("reason").isNotNull()).select(
        "request_id", "city", "status", "fetched_at", "reason"
    )


def decode_history(responses: DataFrame) -> DataFrame:
    """One weather row per city and day from the accepted payloads.

    Numbers are read from the JSON text as decimals and rounded half up to
    the stored scale; a weather code must be integral (``3.0`` is 3).
    """
    accepted = _parsed(responses).where(F.col("reason").isNull())
    days = accepted.select(
        "request_id", "city", "fetched_at", F.inline(F.arrays_zip(*_ARRAYS.values()))
    )
    candidates = days.select(
        F.col("city").alias("order_city"),
        F.try_to_date("_day").alias("date"),
        F.round("_precip", 2).try_cast("decimal(6,2)").alias("precipitation_mm"),
        F.round("_temp", 2).try_cast("decimal(5,2)").alias("temp_mean_c"),
        F.when(F.col("_code") == F.floor("_code"), F.col("_code").try_cast("int")).alias("weather_code"),
        "fetched_at", "request_id",
    )
    latest = candidates.groupBy("order_city", "date").agg(
        F.max_by(
            F.struct("precipitation_mm", "temp_mean_c", "weather_code"),
            F.struct("fetched_at", "request_id"),
        ).alias("_v")
    )
    return latest.select("order_city", "date", "_v.*").withColumn("weather_condition", weather_condition()).select(
        *WEATHER_HISTORY_SCHEMA.fieldNames()
    )


def history_build_report(responses: DataFrame) -> DataFrame:
    """Per requested city: responses, accepted payloads, and the fate of their days.

    ``days_requested`` sums the inclusive request windows of the accepted
    payloads; ``days_decoded`` counts the distinct days the build keeps;
    ``days_superseded`` counts decoded day values that lost to a later
    fetch of the same day.
    """
    parsed = _parsed(responses)
    window = F.datediff(F.try_to_date("end_date"), F.try_to_date("start_date")) + 1
    per_city = parsed.groupBy("city").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), window)), F.lit(0)).cast("long").alias("days_requested"),
    )
    days = parsed.where(F.col("reason").isNull()).select("city", F.inline(F.arrays_zip(*_ARRAYS.values())))
    per_day = days.groupBy("city", F.try_to_date("_day").alias("_date")).agg(F.count(F.lit(1)).alias("_n"))
    decoded = per_day.groupBy("city").agg(
        F.count(F.lit(1)).alias("days_decoded"), (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("days_superseded")
    )
    report = per_city.join(decoded, "city", "left")
    return report.select(
        "city", "responses", "accepted", "days_requested",
        F.coalesce("days_decoded", F.lit(0)).cast("long").alias("days_decoded"),
        F.coalesce("days_superseded", F.lit(0)).cast("long").alias("days_superseded"),
    )


def merge_city_weather(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert fresh city-day rows into the stored weather table.

    Stored rows whose (city, date) is re-fetched are replaced; all others,
    repeats included, are kept unchanged. Merging the same fresh rows again
    gives the same table.
    """
    fresh = fresh.select(*CITY_WEATHER_COLUMNS)
    keys = fresh.select("order_city", "date").distinct()
    kept = stored.select(*CITY_WEATHER_COLUMNS).join(keys, ["order_city", "date"], "left_anti")
    return kept.unionByName(fresh)


def missing_weather_days(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """(order_city, date, shipments) for each city and order day of the shipments without weather."""
    days = shipments.select("order_city", calendar.order_day().alias("date")).dropna()
    days = days.groupBy("order_city", "date").agg(F.count(F.lit(1)).alias("shipments"))
    return days.join(weather.select("order_city", "date"), ["order_city", "date"], "left_anti")


def calendar_gaps(days: DataFrame, key: str, day: str) -> DataFrame:
    """Days missing inside each key's span, from rows of (key, day).

    A window over each key's distinct days finds the next present day;
    only the holes between two present days are expanded into dates, so
    the work grows with the data and the gaps, never with a full
    key x calendar grid.
    """
    distinct = days.select(key, day).where(F.col(day).isNotNull()).distinct()
    nxt = distinct.withColumn("_next", F.lead(day).over(Window.partitionBy(key).orderBy(day)))
    holes = nxt.where(F.datediff("_next", day) > 1)
    return holes.select(key, F.explode(F.sequence(F.date_add(day, 1), F.date_sub("_next", 1))).alias(day))


def weather_history_gaps(weather: DataFrame) -> DataFrame:
    """Days missing inside each city's span of weather history."""
    return calendar_gaps(weather, "order_city", "date")


def conflicting_weather_days(weather: DataFrame) -> DataFrame:
    """City-days stored more than once, with the number of distinct versions."""
    versions = weather.groupBy("order_city", "date", "precipitation_mm", "temp_mean_c", "weather_code").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_day = versions.groupBy("order_city", "date").agg(
        F.sum("_n").cast("long").alias("stored_rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_day.where(F.col("stored_rows") > 1)


def city_monthly_climate(weather: DataFrame) -> DataFrame:
    """Monthly weather per city; exact repeated rows count once.

    Distinct days per month are counted with a set of at most 31 dates per
    group, which combines map-side like any other aggregate.
    """
    rows = weather.select(*CITY_WEATHER_COLUMNS).distinct()
    code = F.col("weather_code")
    groups = rows.groupBy("order_city", F.trunc("date", "month").alias("month")).agg(
        F.size(F.collect_set("date")).cast("long").alias("days"),
        F.sum("precipitation_mm").cast("decimal(16,2)").alias("total_precip_mm"),
        F.sum("temp_mean_c").alias("_t_sum"),
        F.count("temp_mean_c").alias("_t_n"),
        F.count(F.when(code.between(71, 77), F.lit(1))).alias("snow_rows"),
        F.count(F.when(code.between(51, 67), F.lit(1))).alias("rain_rows"),
    )
    return groups.select(
        "order_city", "month", "days", "total_precip_mm",
        ratios.round_ratio(ratios.scaled(F.col("_t_sum"), 2), F.col("_t_n") * F.lit(100), 2).alias("avg_temp_c"),
        "snow_rows", "rain_rows",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

WEATHER_HISTORY_GAPS_SQL = """WITH b AS (SELECT order_city, min(date) AS lo, max(date) AS hi FROM city_weather GROUP BY 1),
g AS (SELECT order_city, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM b)
SELECT g.order_city, g.date FROM g
WHERE NOT EXISTS (SELECT 1 FROM city_weather w WHERE w.order_city = g.order_city AND w.date = g.date)"""

CONFLICTING_WEATHER_DAYS_SQL = """WITH v AS (
    SELECT order_city, date, precipitation_mm, temp_mean_c, weather_code, count(*) AS n
    FROM city_weather GROUP BY ALL)
SELECT order_city, date, sum(n)::BIGINT AS stored_rows, count(*)::BIGINT AS versions
FROM v GROUP BY 1, 2 HAVING sum(n) > 1"""

CITY_MONTHLY_CLIMATE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM city_weather)
SELECT order_city, date_trunc('month', date)::DATE AS month, count(DISTINCT date)::BIGINT AS days,
       sum(precipitation_mm)::DECIMAL(16,2) AS total_precip_mm,
       {ratio_sql('sum(temp_mean_c) * 100', 'count(temp_mean_c) * 100', 2)} AS avg_temp_c,
       count(*) FILTER (WHERE weather_code BETWEEN 71 AND 77)::BIGINT AS snow_rows,
       count(*) FILTER (WHERE weather_code BETWEEN 51 AND 67)::BIGINT AS rain_rows
FROM d GROUP BY 1, 2"""
