"""Raw export reading, response landing and CSV logs."""

import json
import os

import pytest

from latewise.sources.landing import fetch_by_key, land_responses
from latewise.sources.tables import TableStore


def test_fetch_by_key_isolates_failures(spark, scratch):
    requests = spark.createDataFrame([(f"City_{i}", float(i)) for i in range(12)], "city string, lat double")

    def transport(request):
        # An in-process stand-in for the geocoding service (made up for the test).
        if request["city"] == "City_7":
            raise TimeoutError("no answer")
        if request["city"] == "City_3":
            return 500, None, "HTTP 500"
        return 200, json.dumps({"results": [{"name": request["city"], "latitude": request["lat"]}]}), None

    store = TableStore(spark, scratch)
    landed = land_responses(store, "geocode_responses", fetch_by_key(requests, transport, concurrency=3))
    rows = {r.city: r for r in landed.collect()}
    assert len(rows) == 12
    assert rows["City_7"].status is None and rows["City_7"].error.startswith("TimeoutError")
    assert rows["City_3"].status == 500 and rows["City_3"].body is None
    assert rows["City_1"].status == 200 and json.loads(rows["City_1"].body)["results"][0]["name"] == "City_1"
    assert all(r.fetched_at is not None for r in rows.values())


@pytest.mark.parametrize("name", ["shipment_lines", "city_weather"])
def test_table_store_replace_keeps_old_table_on_refusal(spark, sf0001, scratch, name):
    from pyspark.sql import functions as F

    from latewise.sources.tables import LoadRefused

    store = TableStore(spark, scratch)
    src = spark.read.parquet(f"{sf0001}/{name}.parquet")
    store.replace("t", src)
    with pytest.raises(LoadRefused):
        store.replace("t", src.limit(5).withColumn("_bad", F.lit(True)), reject_column="_bad")
    assert store.read("t").count() == src.count()


def test_register_tables_for_sql(spark, sf0001):
    from latewise.sources.tables import register_tables

    names = register_tables(spark, sf0001, ["shipment_lines", "no_such_table"])
    assert names == ["shipment_lines"]
    assert spark.sql("SELECT count(*) FROM shipment_lines").first()[0] > 0


def test_command_line_runner_writes_once(spark, sf0001, scratch):
    from pyspark.errors import AnalysisException

    from latewise.__main__ import main

    out = os.path.join(scratch, "risk")
    main(["latewise.plans.reports:risk_score", sf0001, out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(AnalysisException):
        main(["latewise.plans.reports:risk_score", sf0001, out])


def test_unreadable_table_is_not_taken_for_an_absent_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert not store.exists("log")
    (tmp_path / "log").mkdir()
    assert not store.exists("log")
    (tmp_path / "log" / "part-0.parquet").write_bytes(b"deliberately damaged for this test")
    with pytest.raises(Exception):
        store.exists("log")
