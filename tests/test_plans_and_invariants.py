"""Physical-plan shape and invariants that must hold for any input."""

import contextlib
import io

import pytest

from latewise.operators import reports
from latewise.plans import enrichment
from latewise.plans import reports as report_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    report_jobs.risk_score, report_jobs.late_by_order_size, report_jobs.driver_spread,
    report_jobs.coverage_gaps, enrichment.late_by_weather, enrichment.weather_history_gaps,
    
])
def test_no_python_on_the_hot_path(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_cuts_use_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(report_jobs.top_late_categories(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(enrichment.top_cities(spark, sf0001))


def test_weather_join_broadcasts_the_weather_side(spark, sf0001):
    plan = _plan(enrichment.late_by_weather(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_rows_are_not_gathered_before_the_shuffle(spark, sf0001):
    """Nearly all rows differ, so a hash table before the shuffle would hold all rows that a task reads."""
    tree = _plan(report_jobs.repeated_shipment_rows(spark, sf0001)).split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "Aggregate" not in tree[tree.index("Exchange"):]


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(report_jobs.risk_score(spark, sf0001))
    schema_line = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "order_city" not in schema_line and "sales" not in schema_line


def test_group_counts_add_up_and_ignore_partitioning(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/shipment_lines.parquet")
    total = lines.count()
    for op in (reports.late_by_region, reports.late_by_mode, reports.late_by_city, reports.late_by_weekday):
        assert sum(r.total_shipments for r in op(lines).collect()) == total
    a = reports.risk_score(lines).collect()
    b = reports.risk_score(lines.repartition(7, "order_city")).collect()
    assert a == b
