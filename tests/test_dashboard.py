"""The dashboard refresh and the weather fill: whole runs on hand-written and on stored tables."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from latewise.plans import dashboard, enrichment
from latewise.sources.tables import KEEP_VERSIONS, TableStore

FEED = "order_id string, order_date_dateorders string, order_region string, order_city string, shipping_mode string, " \
       "days_for_shipping_real string, days_for_shipment_scheduled string, category_name string"
GEOCODES = "request_id long, query_name string, status int, body string, fetched_at timestamp"
HISTORY = "request_id long, city string, start_date string, end_date string, status int, body string, fetched_at timestamp"
NOON = dt.datetime(2020, 1, 1, 12)


@pytest.fixture
def inputs(spark):
    """Two cities, of which one has coordinates and one rainy day (all made up for the test)."""
    feed = [("1", "1/5/2016 8:00", "North", "Aville", "Slow", "5", "4", "Toys")] * 2
    feed += [("2", "1/6/2016 8:00", "North", "Aville", "Slow", "4", "4", "Toys"), ("3", "2/1/2016 8:00", None, "Btown", None, "NA", "4", "Pens")]
    found = json.dumps({"results": [{"name": "Aville", "country": "X", "latitude": 1.5, "longitude": 2}]})
    day = {"time": ["2016-01-05"], "precipitation_sum": [3.0], "temperature_2m_mean": [1], "weathercode": [61]}
    history = [(1, "Aville", "2016-01-05", "2016-01-05", 200, json.dumps({"daily": day}), NOON),
               (2, "Aville", "2016-01-05", "2016-01-05", 500, None, NOON), (3, "Btown", "2016-02-01", "2016-02-01", 200, json.dumps({"daily": day}), NOON)]
    return (
        spark.createDataFrame(feed, FEED), spark.createDataFrame([(1, "Aville", 200, found, NOON), (2, "Btown", 200, "{}", NOON)], GEOCODES),
        spark.createDataFrame(history, HISTORY),
    )


def figures(store):
    return {tuple(r) for r in dashboard.current_tables(store).read(dashboard.FIGURES).collect()}


def test_refresh_gives_all_reports_and_replaces_them_together(spark, scratch, inputs):
    store = TableStore(spark, scratch)
    for _ in range(2):
        tables = dashboard.refresh_tables(store, *inputs)
        assert figures(store) == {
            ("delivery_kpis", None, None, 4, None, 50.0, None, 0.67, None),
            ("late_by_region", "North", None, 3, 2, None, 66.7, 0.67, None),
            ("late_by_region", None, None, 1, 0, None, 0.0, None, None),
            ("late_by_mode", "Slow", None, 3, None, None, 66.7, 0.67, None),
            ("late_by_mode", None, None, 1, None, None, 0.0, None, None),
            ("top_late_categories", "Toys", None, 3, None, None, 66.7, None, None),
            ("top_late_categories", "Pens", None, 1, None, None, 0.0, None, None),
            ("late_monthly_trend", "2016-01-01", None, 3, None, None, 66.7, None, None),
            ("late_monthly_trend", "2016-02-01", None, 1, None, None, 0.0, None, None),
            ("late_by_weather", "Rain", None, 2, None, None, 100.0, 1.0, None),
        }
        assert [tables.read(name).count() for name in ("shipments", enrichment.SNAPSHOT, enrichment.HISTORY, enrichment.HISTORY_REJECTS)] == [4, 1, 1, 1]
    # A refresh that stops on the way leaves the last one whole.
    before = dashboard.current_tables(store).root
    with pytest.raises(PySparkException):
        dashboard.refresh_tables(store, inputs[0], inputs[1], inputs[2].withColumn("body", F.raise_error(F.lit("stop")).cast("string")))
    assert dashboard.current_tables(store).root == before and len(figures(store)) == 10


def test_weather_fill_adds_only_missing_days(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    table = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet")
    rows = table("shipment_lines").select("order_city", F.to_date("order_date_dateorders")).dropna().collect()
    known = Counter((r.order_city, r.date) for r in table("city_weather").collect())
    days = Counter(d for d in map(tuple, rows) if d not in known)
    report = enrichment.fill_weather_gaps(spark, sf0001, store).collect()
    assert {r.order_city: r.missing_days for r in report} == Counter(city for city, _ in days)
    stored = Counter((r.order_city, r.date) for r in store.read(enrichment.CITY_WEATHER).collect())
    added = stored - known
    assert known - stored == Counter() and added and set(added) <= set(days) and set(added.values()) == {1}
    gained = Counter()
    for city, day in added:
        gained[city] += days[city, day]
    assert {r.order_city: r.shipments_gained for r in report if r.filled_days} == gained
    located = {r.order_city for r in report if r.latitude is not None}
    assert {city for city, _ in added} <= located
    again = enrichment.fill_weather_gaps(spark, sf0001, store)
    assert again.agg(F.sum("filled_days")).first()[0] == 0
    assert store.read(enrichment.CITY_WEATHER).count() == sum(stored.values())


def test_a_table_replaced_very_often_keeps_few_versions(spark, scratch):
    other = TableStore(spark, scratch)
    other.replace("numbers", spark.range(1))
    store = TableStore(spark, scratch)
    versions = [store.replace("numbers", spark.range(n)) for n in range(KEEP_VERSIONS + 5)]
    assert versions[5].count() == 5 and store.read("numbers").count() == KEEP_VERSIONS + 4
    assert sum(name.endswith(".current") for name in os.listdir(f"{scratch}/numbers.versions")) == KEEP_VERSIONS + 1  # and that of the other store
