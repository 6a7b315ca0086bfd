"""The classifier, its AUC, and the approximate measures against exact ones."""

import itertools
import math

import pyarrow.parquet as pq
import pytest

from latewise.operators import risk_model
from latewise.plans import approximate, modeling


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(spark):
    pairs = [(0.1, 0), (0.1, 1), (0.4, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, 0), (0.95, 1), (0.95, 1), (0.2, 0)]
    df = spark.createDataFrame([(float(s), float(y)) for s, y in pairs], "score double, is_late double")
    assert risk_model.auc(df.repartition(3), "score") == pytest.approx(_brute_auc(pairs), abs=1e-12)


def test_late_risk_model_not_worse_than_pair_baseline(spark, sf001):
    (row,) = modeling.late_risk_model(spark, sf001).collect()
    assert row.n_train > 0 and row.n_test > 0
    assert row.auc >= row.baseline_auc - 0.01


def test_score_open_orders_covers_every_order(spark, sf001):
    out = modeling.score_open_orders(spark, sf001)
    n = pq.read_metadata(f"{sf001}/open_orders.parquet").num_rows
    rows = out.collect()
    assert len(rows) == n == len({r.order_id for r in rows})
    assert all(r.late_probability is not None and 0.0 <= r.late_probability <= 1.0 for r in rows)


def _lines(data_dir):
    return pq.read_table(f"{data_dir}/shipment_lines.parquet").to_pylist()


def test_approx_distinct_orders_within_five_percent(spark, sf001):
    exact = {}
    for r in _lines(sf001):
        exact.setdefault(r["order_region"], set()).add(r["order_id"])
    for row in approximate.approx_distinct_orders(spark, sf001).collect():
        assert abs(row.approx_orders - len(exact[row.order_region])) <= 0.05 * len(exact[row.order_region])


def test_approx_quantiles_hit_rank_tolerance(spark, sf001):
    values = {}
    for r in _lines(sf001):
        if r["sales"] is not None:
            values.setdefault(r["category_name"], []).append(float(r["sales"]))
    for row in approximate.approx_sales_quantiles(spark, sf001).collect():
        vals = values[row.category_name]
        assert row.n_sales == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) / len(vals) >= q - 0.01
            assert sum(x < v for x in vals) / len(vals) <= q + 0.01


def test_approx_top_cities_finds_heavy_hitters(spark, sf001):
    counts = {}
    for r in _lines(sf001):
        if r["order_city"] is not None:
            counts[r["order_city"]] = counts.get(r["order_city"], 0) + 1
    total = sum(counts.values())
    got = {r.order_city: r.est_rows for r in approximate.approx_top_cities(spark, sf001).collect()}
    assert {c for c, n in counts.items() if n >= 0.02 * total} <= set(got)
    for city, est in got.items():
        assert counts[city] >= 0.015 * total
        assert abs(est - counts[city]) <= 0.005 * total


def test_sampled_late_rate_close_to_exact(spark, sf001):
    rows = _lines(sf001)
    by_mode = {}
    for r in rows:
        real, sched = r["days_for_shipping_real"], r["days_for_shipment_scheduled"]
        late = 1 if real is not None and sched is not None and real > sched else 0
        by_mode.setdefault(r["shipping_mode"], []).append(late)
    for row in approximate.sampled_late_rate(spark, sf001).collect():
        lates = by_mode[row.shipping_mode]
        assert row.sampled_rows >= min(1000, len(lates))
        if len(lates) >= 5000:
            assert abs(row.est_late_pct - 100 * sum(lates) / len(lates)) <= 3
        if len(lates) <= 1000:
            assert row.sampled_rows == len(lates)
        assert not math.isnan(row.est_late_pct)
