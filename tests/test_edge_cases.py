"""Hand-written rows for the rules that plausible-looking code gets wrong."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewise.functions import ratios
from latewise.operators import geocoding, reports, weather_join

COLS = ("order_id long, order_date_dateorders timestamp_ntz, order_region string, order_city string, "
        "shipping_mode string, category_name string, days_for_shipping_real int, days_for_shipment_scheduled int")


def _lines(spark, rows):
    return spark.createDataFrame(rows, COLS)


def _row(real, sched, oid=1, region="R", city="C", mode="M", ts=dt.datetime(2017, 1, 2, 3, 0), cat="K"):
    return (oid, ts, region, city, mode, cat, real, sched)


def test_lateness_with_missing_counts(spark):
    df = _lines(spark, [_row(5, 4), _row(4, 4), _row(2, 4), _row(None, 4), _row(4, None)])
    (kpi,) = reports.delivery_kpis(df).collect()
    assert (kpi.on_time_pct, kpi.avg_delay_days, kpi.total_shipments) == (80.0, 0.33, 5)


def test_identical_rows_count_twice(spark):
    df = _lines(spark, [_row(5, 4), _row(5, 4)])
    assert reports.late_by_mode(df).collect()[0].total_shipments == 2


def test_empty_input_gives_null_rates(spark):
    (kpi,) = reports.delivery_kpis(_lines(spark, [])).collect()
    assert (kpi.on_time_pct, kpi.avg_delay_days, kpi.total_shipments) == (None, None, 0)


def test_exact_halves_round_away_from_zero(spark):
    # 200 rows with total delay 201: mean 1.005 exactly, which doubles store just below.
    rows = [_row(5, 4) if i == 0 else _row(6, 5) for i in range(199)] + [_row(6, 4)]
    assert reports.late_by_mode(_lines(spark, rows)).collect()[0].avg_delay_days == 1.01
    # 36 rows, 3 late, total delay 5: exact score 70*3/36 + 3*5/36 = 6.25, so 6.3.
    rows = [_row(6, 4), _row(6, 4), _row(5, 4)] + [_row(4, 4)] * 33
    assert reports.risk_score(_lines(spark, rows)).collect()[0].risk_score == 6.3


def test_score_needs_more_than_thirty_rows(spark):
    rows = [_row(2, 1, mode="A")] * 30 + [_row(2, 1, mode="B")] * 31
    out = reports.risk_score(_lines(spark, rows)).collect()
    assert [(r.shipping_mode, r.risk_score) for r in out] == [("B", 73.0)]


def test_null_month_sorts_last_and_null_city_is_not_a_top_city(spark):
    rows = [_row(2, 1, ts=None, city=None)] * 3 + [_row(2, 1, ts=dt.datetime(2016, 5, 9), city="X")]
    months = [r.order_month for r in reports.late_monthly_trend(_lines(spark, rows)).collect()]
    assert months == [dt.datetime(2016, 5, 1), None]
    assert [r.order_city for r in geocoding.top_cities(_lines(spark, rows)).collect()] == ["X"]


def test_weather_rate_counts_known_ids_only(spark):
    ts = dt.datetime(2017, 3, 4, 22, 30)
    lines = _lines(spark, [_row(3, 1, oid=None, ts=ts), _row(3, 1, oid=7, ts=ts)])
    weather = spark.createDataFrame([("C", dt.date(2017, 3, 4), None, None, 61)],
                                    "order_city string, date date, precipitation_mm decimal(6,2), "
                                    "temp_mean_c decimal(5,2), weather_code int")
    (row,) = weather_join.late_by_weather(lines, weather).collect()
    assert (row.weather_condition, row.shipments_in_condition, row.late_pct) == ("Rain", 1, 200.0)


def test_geocode_misses_and_partial_results(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up service responses: an empty object, an empty list, a result without a country.
    responses = spark.createDataFrame([
        (1, "A", 200, "{}", t), (2, "B", 200, '{"results": []}', t),
        (3, "C", 200, '{"results": [{"name": "C", "latitude": 1.5, "longitude": 2.5}]}', t),
        (4, "C", 500, None, t),
    ], "request_id long, query_name string, status int, body string, fetched_at timestamp")
    rows = {r.query_name: r for r in geocoding.first_geocode_matches(responses).collect()}
    assert set(rows) == {"C"} and rows["C"].country is None and rows["C"].latitude == 1.5


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratios.round_ratio(F.col("a"), F.col("b"), places)).collect()]
    for (a, b), g in zip(pairs, got):
        q = (Decimal(a) / Decimal(b)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
        assert g == float(q)


def test_repeated_rows_exact_despite_hash_collisions(spark):
    from latewise.operators import diagnostics
    from latewise.schemas import SHIPMENT_LINE_FIELDS
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(n, t) for n, t in SHIPMENT_LINE_FIELDS])
    blank = [None] * len(SHIPMENT_LINE_FIELDS)
    # NULLs are skipped by the row hash, so (city=NULL, country=X) and (city=X, country=NULL)
    # share a hash without being equal; only the true repeat may be reported.
    a, b, c = list(blank), list(blank), list(blank)
    a[4], b[5] = "X", "X"
    c[0], c[6] = 7, "M"
    df = spark.createDataFrame([tuple(a), tuple(b), tuple(c), tuple(c), tuple(c)], schema)
    out = diagnostics.repeated_shipment_rows(df).collect()
    assert [(r.order_id, r.market, r.copies) for r in out] == [(7, "M", 3)]
