"""Enrichment jobs: geocode snapshot, weather history and weather reports.

The weather-history jobs store their result in a :class:`TableStore`:
``build_history_table`` replaces the history table only when at least one
payload is accepted, and ``merge_history_table`` upserts re-fetched days
into the stored table. The ``(spark, data_dir)`` functions run each job in the
given store, or else in a fresh one, and return the stored table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.operators import drivers, geocoding, weather_history, weather_join
from latewise.schemas import CITY_WEATHER_COLUMNS, WEATHER_HISTORY_SCHEMA
from latewise.sources.landing import Transport, fetch_by_key, land_responses
from latewise.sources.tables import TableStore, read_table

SNAPSHOT = "top_cities_geocoded"
HISTORY = "historical_weather"
HISTORY_REJECTS = "historical_weather_rejects"
CITY_WEATHER = "city_weather"
FRESH_HISTORY = "fresh_city_weather"
PLACES = "order_places"
MISSING_DAYS = "missing_weather_days"
WEATHER_REQUESTS = "weather_requests"
FILLED_DAYS = "filled_weather_days"


def _shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_lines")


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_weather")


# -- stored jobs --------------------------------------------------------------

def refresh_geocode_snapshot(store: TableStore, shipments: DataFrame, responses: DataFrame,
                             n: int = geocoding.TOP_CITY_COUNT) -> DataFrame:
    """Write the city-coordinate snapshot, replacing the previous one."""
    return store.replace(SNAPSHOT, geocoding.geocode_top_cities(shipments, responses, n))


def build_history_table(store: TableStore, responses: DataFrame) -> DataFrame:
    """Decode landed history payloads into the stored weather-history table.

    Rejected payloads are set aside with their reason. When no payload is
    accepted the stored table is left as it is.
    """
    rejected = store.replace(HISTORY_REJECTS, weather_history.history_payload_rejects(responses)).count()
    if rejected < responses.count():
        return store.replace(HISTORY, weather_history.decode_history(responses))
    return store.read_or_empty(HISTORY, WEATHER_HISTORY_SCHEMA)


def merge_history_table(store: TableStore, responses: DataFrame) -> DataFrame:
    """Upsert freshly decoded days into the stored city-weather table.

    The decoded days are stored first, so the payloads are decoded once.
    """
    fresh = store.replace(FRESH_HISTORY, weather_history.decode_history(responses).drop("weather_condition"))
    merged = weather_history.merge_city_weather(store.read_or_empty(CITY_WEATHER, fresh.schema), fresh)
    return store.replace(CITY_WEATHER, merged)


def refresh_weather_enrichment(store: TableStore, shipments: DataFrame, geocode: Transport,
                               history: Transport, n: int = geocoding.TOP_CITY_COUNT,
                               concurrency: int = 4) -> DataFrame:
    """The whole enrichment run: geocode the busiest cities, then fetch and store their weather.

    1. The ``n`` busiest cities are geocoded, one call each (``query_name``);
       responses are landed, and the snapshot is built from the landed table.
    2. Each geocoded city is paired with the global order-date range and its
       daily history is fetched, landed, decoded and stored.
    Calls run on executors; a failed call is landed with its error and only
    drops its own city. Returns the stored weather-history table.
    """
    cities = geocoding.top_cities(shipments, n).select(F.col("order_city").alias("query_name"))
    landed_geocodes = land_responses(store, "geocode_responses", fetch_by_key(cities, geocode, concurrency))
    snapshot = refresh_geocode_snapshot(store, shipments, landed_geocodes, n)
    requests = geocoding.weather_history_requests(snapshot, shipments).withColumnRenamed("order_city", "city")
    landed_history = land_responses(store, "history_responses", fetch_by_key(requests, history, concurrency))
    return build_history_table(store, landed_history)


def store_order_places(store: TableStore, shipments: DataFrame, responses: DataFrame) -> DataFrame:
    """Write the coordinates of all order cities within their countries, replacing the previous ones."""
    return store.replace(PLACES, geocoding.geocode_order_places(shipments, responses))


def fill_weather(store: TableStore, shipments: DataFrame, geocodes: DataFrame, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Request the weather that order days lack and add it to the stored city weather.

    ``ask`` gets one request per city with coordinates (city, latitude,
    longitude, start_date, end_date) and returns the rows it found
    (order_city, date and values); a city that it leaves out stays open. Only
    missing days are added, so stored rows never change and a second run adds
    nothing. Returns the report: per city that lacked days, its request, the
    days missing and filled, and the shipments that gained weather.
    """
    weather = store.read(CITY_WEATHER)
    missing = store.replace(MISSING_DAYS, weather_history.missing_weather_days(shipments, weather))
    windows = missing.groupBy("order_city").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("missing_days")
    )
    places = geocoding.first_geocode_matches(geocodes).select(F.col("query_name").alias("order_city"), "latitude", "longitude")
    requests = store.replace(WEATHER_REQUESTS, windows.join(places, "order_city", "left"))
    located = requests.dropna(subset=["latitude", "longitude"]).drop("missing_days").withColumnRenamed("order_city", "city")
    filled = ask(located).join(missing, ["order_city", "date"]).join(located.select(F.col("city").alias("order_city")), "order_city", "left_semi")
    filled = store.replace(FILLED_DAYS, filled.select(*CITY_WEATHER_COLUMNS, "shipments"))
    store.replace(CITY_WEATHER, weather.select(*CITY_WEATHER_COLUMNS).unionByName(filled.drop("shipments")))
    gained = filled.groupBy("order_city").agg(
        F.count(F.lit(1)).alias("filled_days"), F.sum("shipments").alias("shipments_gained")
    )
    return requests.join(gained, "order_city", "left").fillna(0, ["filled_days", "shipments_gained"]).select(
        "order_city", "latitude", "longitude", "start_date", "end_date", "missing_days", "filled_days", "shipments_gained"
    )


# -- (spark, data_dir) jobs ---------------------------------------------------

def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.top_cities(_shipments(spark, data_dir))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.order_date_range(_shipments(spark, data_dir))


def refresh_top_city_geocodes(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "refresh_top_city_geocodes")
    responses = read_table(spark, data_dir, "geocode_responses")
    return refresh_geocode_snapshot(store, _shipments(spark, data_dir), responses)


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "geocode_responses")
    return geocoding.geocode_top_cities(_shipments(spark, data_dir), responses)


def geocode_match_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.geocode_match_review(_shipments(spark, data_dir), _snapshot(spark, data_dir))


def weather_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.weather_history_requests(_snapshot(spark, data_dir), _shipments(spark, data_dir))


def build_weather_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "build_weather_history")
    return build_history_table(store, read_table(spark, data_dir, "history_responses"))


def history_payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history.history_payload_rejects(read_table(spark, data_dir, "history_responses"))


def history_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history.history_build_report(read_table(spark, data_dir, "history_responses"))


def merge_weather_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "merge_weather_history")
    if not store.exists(CITY_WEATHER):
        store.replace(CITY_WEATHER, _weather(spark, data_dir).select(*CITY_WEATHER_COLUMNS))
    return merge_history_table(store, read_table(spark, data_dir, "history_responses"))


def late_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.late_by_weather(_shipments(spark, data_dir), _weather(spark, data_dir))


def shipments_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.shipments_with_weather(_shipments(spark, data_dir), _weather(spark, data_dir))


def late_by_precipitation_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.late_by_precipitation_band(_shipments(spark, data_dir), _weather(spark, data_dir))


def late_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.late_by_temperature_band(_shipments(spark, data_dir), _weather(spark, data_dir))


def weather_condition_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.weather_condition_lift(_shipments(spark, data_dir), _weather(spark, data_dir))


def weather_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_join.weather_join_coverage(_shipments(spark, data_dir), _weather(spark, data_dir))


def weather_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history.weather_history_gaps(_weather(spark, data_dir))


def conflicting_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history.conflicting_weather_days(_weather(spark, data_dir))


def city_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history.city_monthly_climate(_weather(spark, data_dir))


def late_factors_beyond_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.late_factors_beyond_mode(_shipments(spark, data_dir), _weather(spark, data_dir))


def weather_effect_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.weather_effect_certainty(_shipments(spark, data_dir), _weather(spark, data_dir))


def geocode_order_places(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark, "geocode_order_places")
    return store_order_places(store, _shipments(spark, data_dir), read_table(spark, data_dir, "geocode_responses"))


def fill_weather_gaps(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Fill the stored city weather from the history responses landed so far."""
    store = store or TableStore.for_run(spark, "fill_weather_gaps")
    if not store.exists(CITY_WEATHER):
        store.replace(CITY_WEATHER, _weather(spark, data_dir).select(*CITY_WEATHER_COLUMNS))
    landed = weather_history.decode_history(read_table(spark, data_dir, "history_responses"))
    answers = lambda requests: landed.join(requests.select(F.col("city").alias("order_city")), "order_city", "left_semi")
    return fill_weather(store, _shipments(spark, data_dir), read_table(spark, data_dir, "geocode_responses"), answers)
