"""Streaming jobs over landing folders built here, including stop and restart."""

import datetime as dt
import os

from latewise.operators import reports
from latewise.sources.tables import TableStore
from latewise.streaming import jobs as streams


def _land(df, folder, name):
    """Add one file of ``df`` to the landing folder (``name`` only labels the step)."""
    df.coalesce(1).write.mode("append").parquet(folder)


def test_latest_conditions_stream_keeps_newest(spark, scratch):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    body = '{{"main":{{"temp":{t},"humidity":5}},"wind":{{"speed":1}},"weather":[{{"main":"M{t}","description":"d"}}]}}'
    schema = ("pull_id long, city string, latitude double, longitude double, status int, body string, "
              "error string, fetched_at timestamp, batch_no int")
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ckpt")
    # Made-up hub responses: the second batch lands an older observation late.
    first = [(1, "H", 0.0, 0.0, 200, body.format(t=5), None, t0 + dt.timedelta(hours=2), 1)]
    late = [(2, "H", 0.0, 0.0, 200, body.format(t=9), None, t0, 0),
            (3, "K", 0.0, 0.0, 200, body.format(t=7), None, t0, 0)]
    _land(spark.createDataFrame(first, schema), landing, "b1")
    streams.stream_latest_conditions(spark, landing, store, checkpoint, spark.createDataFrame(first, schema).schema)
    _land(spark.createDataFrame(late, schema), landing, "b2")
    out = streams.stream_latest_conditions(spark, landing, store, checkpoint,
                                           spark.createDataFrame(first, schema).schema)
    got = {r.city: r.condition for r in out.collect()}
    assert got == {"H": "M5", "K": "M7"}


def test_risk_score_stream_equals_batch_after_restart(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/shipment_lines.parquet")
    landing = os.path.join(scratch, "landing")
    store = TableStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ckpt")
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    _land(halves[0], landing, "a")
    streams.stream_risk_scores(spark, landing, store, checkpoint, lines.schema)
    _land(halves[1], landing, "b")
    out = streams.stream_risk_scores(spark, landing, store, checkpoint, lines.schema)
    expected = reports.risk_score(lines)
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0


def test_open_order_flags_stream_flags_each_order_once(spark, sf001, scratch):
    orders = spark.read.parquet(f"{sf001}/open_orders.parquet")
    store = TableStore(spark, os.path.join(scratch, "store"))
    scores = store.replace("scores", reports.risk_score(spark.read.parquet(f"{sf001}/shipment_lines.parquet")))
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "ckpt")
    parts = orders.randomSplit([0.3, 0.7], seed=5)
    _land(parts[0], landing, "a")
    streams.stream_open_order_flags(spark, landing, scores, store, checkpoint, orders.schema)
    _land(parts[1], landing, "b")
    streams.stream_open_order_flags(spark, landing, scores, store, checkpoint, orders.schema)
    out = streams.stream_open_order_flags(spark, landing, scores, store, checkpoint, orders.schema)
    assert out.count() == orders.count() == out.select("order_id").distinct().count()


def test_empty_landing_folders_give_empty_tables(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    store = TableStore(spark, os.path.join(scratch, "store"))
    schema = lambda name: spark.read.parquet(f"{sf0001}/{name}.parquet").schema
    latest = streams.stream_latest_conditions(spark, landing, store, f"{scratch}/c1", schema("weather_pulls"))
    scores = streams.stream_risk_scores(spark, landing, store, f"{scratch}/c2", schema("shipment_lines"))
    flags = streams.stream_open_order_flags(spark, landing, scores, store, f"{scratch}/c3", schema("open_orders"))
    assert [latest.count(), scores.count(), flags.count()] == [0, 0, 0]
    assert "risk_score" in scores.columns and "risk_score" in flags.columns
