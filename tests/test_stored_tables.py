"""Tables that jobs keep between runs: versions, the CSV loader, the hub pull and the command line."""

import json
import os

import pytest
from pyspark.sql import functions as F
from latewise.sources.tables import TableStore


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_a_write_that_stops_halfway_leaves_the_table_as_it_was(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("numbers", spark.range(10))
    with pytest.raises(Exception):
        store.replace("numbers", spark.range(20).select(F.when(F.col("id") > 15, F.raise_error(F.lit("stop"))).otherwise(F.col("id"))))
    assert store.read("numbers").count() == 10
    store.replace("numbers", store.read("numbers").where("id < 3"))  # a table may be replaced by a part of itself
    assert store.read("numbers").count() == 3
    assert store.register_views() == ["numbers"]
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3
