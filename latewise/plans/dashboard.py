"""One run from the raw export and the landed service responses to the dashboard's figures.

A refresh writes its tables - shipments, city coordinates, weather history,
what was set aside, and the figures - to a folder of its own, and one marker
makes all of them current together. Readers see the refresh before or the
whole new one, never tables of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.operators import reports, weather_join
from latewise.operators.joins import broadcast_bounded
from latewise.plans.enrichment import build_history_table, refresh_geocode_snapshot
from latewise.plans.loading import clean_feed_into
from latewise.sources.tables import TableStore, read_table

REFRESH = "_dashboard"
FIGURES = "dashboard_figures"
MEASURES = {
    "total_shipments": "long", "late_shipments": "long", "on_time_pct": "double",
    "late_pct": "double", "avg_delay_days": "double", "risk_score": "double",
}


def dashboard_figures(shipments: DataFrame, weather: DataFrame) -> DataFrame:
    """The rows of all seven dashboard reports in one table.

    ``report`` names the report; ``group_1`` and ``group_2`` hold its keys as
    text. Keys and measures that a report lacks are NULL.
    """
    by_weather = weather_join.late_by_weather(shipments, weather).withColumnRenamed("shipments_in_condition", "total_shipments")
    month = F.date_format("order_month", "yyyy-MM-dd")
    parts: list[tuple[str, DataFrame, list[Column]]] = [
        ("delivery_kpis", reports.delivery_kpis(shipments), []),
        ("late_by_region", reports.late_by_region(shipments), [F.col("order_region")]),
        ("late_by_mode", reports.late_by_mode(shipments), [F.col("shipping_mode")]),
        ("top_late_categories", reports.top_late_categories(shipments), [F.col("category_name")]),
        ("late_monthly_trend", reports.late_monthly_trend(shipments), [month]),
        ("risk_score", reports.risk_score(shipments), [F.col("order_region"), F.col("shipping_mode")]),
        ("late_by_weather", by_weather, [F.col("weather_condition")]),
    ]
    figures = None
    for name, report, keys in parts:
        keys = [*keys, F.lit(None), F.lit(None)][:2]
        rows = report.select(
            F.lit(name).alias("report"), *(key.cast("string").alias(f"group_{i}") for i, key in enumerate(keys, 1)),
            *((F.col(m) if m in report.columns else F.lit(None)).cast(kind).alias(m) for m, kind in MEASURES.items()),
        )
        figures = rows if figures is None else figures.unionByName(rows)
    return figures


def refresh_tables(store: TableStore, feed: DataFrame, geocodes: DataFrame, history: DataFrame) -> TableStore:
    """Build all tables of the dashboard anew and make them current together; returns their store.

    Weather is taken from the ``history`` responses for the busiest cities
    that have coordinates. A refresh that fails leaves the one before current.
    """
    version = store.new_version(REFRESH)
    tables = TableStore(store.spark, version)
    shipments = clean_feed_into(tables, feed).table
    cities = refresh_geocode_snapshot(tables, shipments, geocodes).select(F.col("order_city").alias("city"))
    weather = build_history_table(tables, history.join(broadcast_bounded(cities), "city", "left_semi"))
    tables.replace(FIGURES, dashboard_figures(shipments, weather))
    store.publish(version)
    return tables


def current_tables(store: TableStore) -> TableStore:
    """The tables of the latest finished refresh."""
    return TableStore(store.spark, store.path(REFRESH))


def refresh_dashboard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh everything from the tables in ``data_dir`` and return the figures."""
    store = store or TableStore.for_run(spark, "refresh_dashboard")
    refresh_tables(store, *(read_table(spark, data_dir, name) for name in ("shipment_feed", "geocode_responses", "history_responses")))
    return current_tables(store).read(FIGURES)
