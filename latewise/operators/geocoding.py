"""Busiest cities, their geocodes and the weather-history request list.

Only the busiest ``n`` cities are enriched: that cut bounds every lookup
below, so the city lists are broadcast without a further size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.functions import calendar
from latewise.operators.joins import broadcast_bounded
from latewise.schemas import GEOCODE_PAYLOAD, GEOCODE_SNAPSHOT_COLUMNS

TOP_CITY_COUNT = 10
OK = 200


def top_cities(shipments: DataFrame, n: int = TOP_CITY_COUNT) -> DataFrame:
    """The ``n`` most frequent non-NULL cities (exact text), ties by name."""
    counts = shipments.where(F.col("order_city").isNotNull()).groupBy("order_city").agg(
        F.count(F.lit(1)).alias("shipment_count")
    )
    return counts.orderBy(F.desc("shipment_count"), F.asc("order_city")).limit(n)


def order_date_range(shipments: DataFrame) -> DataFrame:
    """Earliest and latest order day as ``yyyy-MM-dd`` text (one row; NULLs when no date)."""
    bounds = shipments.agg(F.min(calendar.ORDER_TS).alias("_lo"), F.max(calendar.ORDER_TS).alias("_hi"))
    return bounds.select(
        F.date_format(F.to_date("_lo"), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.to_date("_hi"), "yyyy-MM-dd").alias("end_date"),
    )


def latest_geocode_results(responses: DataFrame) -> DataFrame:
    """(query_name, results): the results of the latest usable response for each name.

    Usable means status 200 and a non-empty ``results`` list; the latest is
    the greatest ``fetched_at``, then the greatest ``request_id``.
    """
    parsed = responses.select(
        "query_name", "status", "fetched_at", "request_id",
        F.from_json("body", GEOCODE_PAYLOAD).alias("_p"),
    )
    usable = parsed.where((F.col("status") == OK) & (F.size("_p.results") > 0))
    return usable.groupBy("query_name").agg(F.max_by("_p.results", F.struct("fetched_at", "request_id")).alias("results"))


def first_geocode_matches(responses: DataFrame) -> DataFrame:
    """Per query name, the first result of its latest usable response."""
    first = F.get("results", F.lit(0))
    return latest_geocode_results(responses).select(
        "query_name", first["name"].alias("matched_name"), *(first[name].alias(name) for name in ("country", "latitude", "longitude"))
    )


def geocode_order_places(shipments: DataFrame, responses: DataFrame) -> DataFrame:
    """Every (city, country) of the orders with the match in its own country.

    City names repeat between countries, so the first result of a response is
    often another place. Here a result counts only if its country is the
    order's; ``outcome`` tells a match from results elsewhere and from none.
    """
    keys = ["order_city", "order_country"]
    places = shipments.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("shipment_count"))
    found = latest_geocode_results(responses).withColumnRenamed("query_name", "order_city")
    in_country = F.filter("results", lambda result: result["country"] == F.col("order_country"))
    match = F.get(in_country, F.lit(0))
    outcome = F.when(F.col("results").isNull(), "not_found").when(match.isNull(), "other_country").otherwise("matched")
    return places.join(found, "order_city", "left").select(
        *keys, "shipment_count", outcome.alias("outcome"), match["name"].alias("matched_name"),
        match["latitude"].alias("latitude"), match["longitude"].alias("longitude"),
    )


def geocode_top_cities(shipments: DataFrame, responses: DataFrame, n: int = TOP_CITY_COUNT) -> DataFrame:
    """The city-coordinate snapshot: busiest cities with their first geocoding match.

    A busy city without a usable response is dropped, not replaced by the
    next one. Joined on the city text asked for, never on the matched name.
    """
    top = broadcast_bounded(top_cities(shipments, n))
    asked = responses.join(top.select(F.col("order_city").alias("query_name")), "query_name", "left_semi")
    matches = first_geocode_matches(asked)
    joined = top.join(matches, top["order_city"] == matches["query_name"], "inner")
    return joined.select(*GEOCODE_SNAPSHOT_COLUMNS)


def geocode_match_review(shipments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Snapshot rows whose matched name or country looks wrong.

    The expected country of a city is its most frequent non-NULL
    destination country in the shipments, ties alphabetically first.
    """
    cities = broadcast_bounded(snapshot.select("order_city"))
    counts = (
        shipments.where(F.col("order_country").isNotNull())
        .join(cities, "order_city", "left_semi")
        .groupBy("order_city", "order_country")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    expected = counts.groupBy("order_city").agg(
        F.min_by("order_country", F.struct(-F.col("_n"), F.col("order_country"))).alias("expected_country")
    )
    review = snapshot.join(expected, "order_city", "left").select(
        "order_city", "matched_name", "country", "expected_country",
        (~F.col("matched_name").eqNullSafe(F.col("order_city"))).alias("name_differs"),
        (F.col("country").isNull() | ~F.col("country").eqNullSafe(F.col("expected_country"))).alias("country_differs"),
    )
    return review.where(F.col("name_differs") | F.col("country_differs"))


def weather_history_requests(snapshot: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each geocoded city paired with the one global order-date range.

    The range is a global aggregate and so exactly one row; it is attached
    with a broadcast equi-join on a constant key.
    """
    window = order_date_range(shipments).withColumn("_one", F.lit(1))
    cities = snapshot.select("order_city", "latitude", "longitude").withColumn("_one", F.lit(1))
    return cities.join(broadcast_bounded(window), "_one").select(
        "order_city", "latitude", "longitude", "start_date", "end_date"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TOP_CITIES_SQL = """SELECT order_city, count(*)::BIGINT AS shipment_count
FROM shipment_lines WHERE order_city IS NOT NULL GROUP BY order_city
ORDER BY shipment_count DESC, order_city ASC LIMIT 10"""

ORDER_DATE_RANGE_SQL = """SELECT strftime(min(order_date_dateorders)::DATE, '%Y-%m-%d') AS start_date,
       strftime(max(order_date_dateorders)::DATE, '%Y-%m-%d') AS end_date
FROM shipment_lines"""

REFRESH_TOP_CITY_GEOCODES_SQL = f"""WITH top AS ({TOP_CITIES_SQL}),
usable AS (
    SELECT query_name, fetched_at, request_id,
           json_extract_string(body, '$.results[0].name') AS matched_name,
           json_extract_string(body, '$.results[0].country') AS country,
           json_extract(body, '$.results[0].latitude')::DOUBLE AS latitude,
           json_extract(body, '$.results[0].longitude')::DOUBLE AS longitude
    FROM geocode_responses
    WHERE status = 200 AND json_array_length(json_extract(body, '$.results')) > 0),
best AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT t.order_city, t.shipment_count, b.matched_name, b.country, b.latitude, b.longitude
FROM top t JOIN best b ON b.query_name = t.order_city"""

GEOCODE_MATCH_REVIEW_SQL = f"""WITH snap AS ({REFRESH_TOP_CITY_GEOCODES_SQL}),
counts AS (
    SELECT order_city, order_country, count(*) AS n FROM shipment_lines
    WHERE order_country IS NOT NULL AND order_city IN (SELECT order_city FROM snap) GROUP BY 1, 2),
expected AS (
    SELECT order_city, order_country AS expected_country FROM counts
    QUALIFY row_number() OVER (PARTITION BY order_city ORDER BY n DESC, order_country ASC) = 1),
r AS (
    SELECT s.order_city, s.matched_name, s.country, e.expected_country,
           s.matched_name IS DISTINCT FROM s.order_city AS name_differs,
           s.country IS NULL OR s.country IS DISTINCT FROM e.expected_country AS country_differs
    FROM snap s LEFT JOIN expected e USING (order_city))
SELECT * FROM r WHERE name_differs OR country_differs"""

WEATHER_HISTORY_REQUESTS_SQL = f"""WITH snap AS ({REFRESH_TOP_CITY_GEOCODES_SQL}), rng AS ({ORDER_DATE_RANGE_SQL})
SELECT s.order_city, s.latitude, s.longitude, rng.start_date, rng.end_date FROM snap s, rng"""

GEOCODE_ORDER_PLACES_SQL = """WITH places AS (
    SELECT order_city, order_country, count(*)::BIGINT AS shipment_count FROM shipment_lines
    WHERE order_city IS NOT NULL AND order_country IS NOT NULL GROUP BY 1, 2),
best AS (
    SELECT query_name, body FROM geocode_responses WHERE status = 200 AND json_array_length(body, '$.results') > 0
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY fetched_at DESC, request_id DESC) = 1),
results AS (
    SELECT query_name, i, json_extract(body, '$.results[' || i || ']') AS r
    FROM (SELECT query_name, body, unnest(range(json_array_length(body, '$.results')::BIGINT)) AS i FROM best)),
own AS (
    SELECT order_city, order_country, r FROM places JOIN results ON query_name = order_city AND r->>'$.country' = order_country
    QUALIFY row_number() OVER (PARTITION BY order_city, order_country ORDER BY i) = 1)
SELECT order_city, order_country, shipment_count,
       CASE WHEN query_name IS NULL THEN 'not_found' WHEN r IS NULL THEN 'other_country' ELSE 'matched' END AS outcome,
       r->>'$.name' AS matched_name, (r->>'$.latitude')::DOUBLE AS latitude, (r->>'$.longitude')::DOUBLE AS longitude
FROM places LEFT JOIN best ON query_name = order_city LEFT JOIN own USING (order_city, order_country)"""
