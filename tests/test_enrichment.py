"""Enrichment jobs against reference SQL and a plain-Python decoder."""

import json
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from latewise.operators import geocoding, weather_history, weather_join
from latewise.plans import enrichment as jobs
from latewise.sources.tables import TableStore
from tests.compare import assert_rows_equal, duckdb_rows, spark_rows

CASES = {
    "top_cities": (jobs.top_cities, geocoding.TOP_CITIES_SQL, True),
    "order_date_range": (jobs.order_date_range, geocoding.ORDER_DATE_RANGE_SQL, False),
    "refresh_top_city_geocodes": (jobs.refresh_top_city_geocodes, geocoding.REFRESH_TOP_CITY_GEOCODES_SQL, False),
    "geocode_match_review": (jobs.geocode_match_review, geocoding.GEOCODE_MATCH_REVIEW_SQL, False),
    "weather_history_requests": (jobs.weather_history_requests, geocoding.WEATHER_HISTORY_REQUESTS_SQL, False),
    "late_by_weather": (jobs.late_by_weather, weather_join.LATE_BY_WEATHER_SQL, True),
    "shipments_with_weather": (jobs.shipments_with_weather, weather_join.SHIPMENTS_WITH_WEATHER_SQL, False),
    "late_by_precipitation_band": (jobs.late_by_precipitation_band, weather_join.LATE_BY_PRECIPITATION_BAND_SQL, True),
    "late_by_temperature_band": (jobs.late_by_temperature_band, weather_join.LATE_BY_TEMPERATURE_BAND_SQL, True),
    "weather_condition_lift": (jobs.weather_condition_lift, weather_join.WEATHER_CONDITION_LIFT_SQL, False),
    "weather_join_coverage": (jobs.weather_join_coverage, weather_join.WEATHER_JOIN_COVERAGE_SQL, False),
    "weather_history_gaps": (jobs.weather_history_gaps, weather_history.WEATHER_HISTORY_GAPS_SQL, False),
    "conflicting_weather_days": (jobs.conflicting_weather_days, weather_history.CONFLICTING_WEATHER_DAYS_SQL, False),
    "city_monthly_climate": (jobs.city_monthly_climate, weather_history.CITY_MONTHLY_CLIMATE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_enrichment_matches_reference_sql(spark, sf001, name):
    job, sql, ordered = CASES[name]
    df = job(spark, sf001)
    cols, expected = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert_rows_equal(spark_rows(df), expected, ordered=ordered)


def _half_up(x, places):
    if x is None:
        return None
    return Decimal(str(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _decode_in_python(data_dir):
    """Brute-force decoding of the history payloads, one payload at a time."""
    rows = pq.read_table(f"{data_dir}/history_responses.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["status"] != 200 or r["body"] is None:
            continue
        body = json.loads(r["body"])
        daily = body.get("daily") if isinstance(body, dict) else None
        if not daily:
            continue
        arrays = [daily.get(k) for k in ("time", "precipitation_sum", "temperature_2m_mean", "weathercode")]
        if any(a is None for a in arrays) or len({len(a) for a in arrays}) != 1:
            continue
        for day, p, t, c in zip(*arrays):
            key = (r["city"], day)
            rank = (r["fetched_at"], r["request_id"])
            if key not in best or rank > best[key][0]:
                code = int(c) if c is not None and float(c) == int(c) else None
                best[key] = (rank, (_half_up(p, 2), _half_up(t, 2), code))
    return {k: v[1] for k, v in best.items()}


def test_build_weather_history_matches_python_decoder(spark, sf001):
    out = jobs.build_weather_history(spark, sf001)
    expected = _decode_in_python(sf001)
    got = {(r.order_city, r.date.isoformat()): (r.precipitation_mm, r.temp_mean_c, r.weather_code)
           for r in out.collect()}
    assert got == expected
    assert out.count() == len(expected)


def test_merge_weather_history_replaces_refetched_days(spark, sf001):
    out = jobs.merge_weather_history(spark, sf001)
    fresh = _decode_in_python(sf001)
    stored = pq.read_table(f"{sf001}/city_weather.parquet").to_pylist()
    kept = [r for r in stored if (r["order_city"], r["date"].isoformat()) not in fresh]
    assert out.count() == len(kept) + len(fresh)
    got_fresh = {(r.order_city, r.date.isoformat()): (r.precipitation_mm, r.temp_mean_c, r.weather_code)
                 for r in out.collect() if (r.order_city, r.date.isoformat()) in fresh}
    assert got_fresh == fresh


def test_enrichment_run_with_stand_in_services(spark, sf0001, scratch):
    import datetime as dt

    from latewise.sources.tables import TableStore

    shipments = spark.read.parquet(f"{sf0001}/shipment_lines.parquet")
    top = [r.order_city for r in geocoding.top_cities(shipments).collect()]
    failing_city = top[1]

    def geocode(request):
        # A made-up geocoding service: every city resolves except one that times out.
        if request["query_name"] == failing_city:
            raise TimeoutError("no answer")
        return 200, json.dumps({"results": [{"name": request["query_name"], "country": "X",
                                             "latitude": 1.0, "longitude": 2.0}]}), None

    def history(request):
        # A made-up daily-history service: three days of fixed weather per city.
        start = dt.date.fromisoformat(request["start_date"])
        days = [(start + dt.timedelta(days=i)).isoformat() for i in range(3)]
        body = {"daily": {"time": days, "precipitation_sum": [0.0, 1.234, None],
                          "temperature_2m_mean": [1.0, 2.0, 3.0], "weathercode": [3.0, 61, 95]}}
        return 200, json.dumps(body), None

    store = TableStore(spark, scratch)
    out = jobs.refresh_weather_enrichment(store, shipments, geocode, history, concurrency=3)
    rows = out.collect()
    assert {r.order_city for r in rows} == set(top) - {failing_city}
    assert len(rows) == 3 * (len(top) - 1)
    assert {r.weather_condition for r in rows} == {"Cloudy", "Rain", "Storm"}
    assert {str(r.precipitation_mm) for r in rows} == {"0.00", "1.23", "None"}
    assert store.read("geocode_responses").count() == len(top)


def test_merge_weather_history_is_idempotent(spark, sf0001, scratch):
    from latewise.sources.tables import TableStore

    store = TableStore(spark, scratch)
    store.replace(jobs.CITY_WEATHER, spark.read.parquet(f"{sf0001}/city_weather.parquet"))
    responses = spark.read.parquet(f"{sf0001}/history_responses.parquet")
    once = sorted(tuple(r) for r in jobs.merge_history_table(store, responses).collect())
    twice = sorted(tuple(r) for r in jobs.merge_history_table(store, responses).collect())
    assert once == twice


def test_history_build_report_matches_python(spark, sf001):
    import datetime as dt

    rows = pq.read_table(f"{sf001}/history_responses.parquet").to_pylist()
    expected = {}
    candidates = {}
    for r in rows:
        e = expected.setdefault(r["city"], [0, 0, 0])
        e[0] += 1
        body = json.loads(r["body"]) if r["status"] == 200 and r["body"] else None
        daily = body.get("daily") if isinstance(body, dict) else None
        arrays = [daily.get(k) for k in ("time", "precipitation_sum", "temperature_2m_mean", "weathercode")] \
            if daily else [None]
        if any(a is None for a in arrays) or len({len(a) for a in arrays}) != 1:
            continue
        e[1] += 1
        e[2] += (dt.date.fromisoformat(r["end_date"]) - dt.date.fromisoformat(r["start_date"])).days + 1
        for day in arrays[0]:
            candidates.setdefault(r["city"], []).append(day)
    got = {r.city: r for r in jobs.history_build_report(spark, sf001).collect()}
    assert set(got) == set(expected)
    for city, (responses, accepted, requested) in expected.items():
        days = candidates.get(city, [])
        row = got[city]
        assert (row.responses, row.accepted, row.days_requested) == (responses, accepted, requested)
        assert (row.days_decoded, row.days_superseded) == (len(set(days)), len(days) - len(set(days)))


def test_first_history_merge_needs_no_stored_table(spark, sf0001, tmp_path):
    responses = spark.read.parquet(f"{sf0001}/history_responses.parquet")
    store = TableStore(spark, str(tmp_path))
    merged = jobs.merge_history_table(store, responses)
    assert merged.count() == merged.select("order_city", "date").distinct().count() > 0
