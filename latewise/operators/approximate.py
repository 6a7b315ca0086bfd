"""Approximate and sampled measures for quick refreshes at scale.

* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
  which returns values of the data and merges map-side.
* Distinct orders use HyperLogLog++ (``approx_count_distinct``), a few
  kilobytes of state per group instead of every order id.
* Heavy-hitter cities come from a frequent-items sketch (``approx_top_k``) of
  bounded size, built in the same scan that counts all rows.
* The sampled late rate draws a stratified Bernoulli sample per mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.functions.lateness import with_lateness

QUANTILES = [0.5, 0.9, 0.99]
# Relative error 1/accuracy of the quantile sketch: 0.0001, far inside the
# one-percentage-point rank tolerance.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.02
# Names a sketch reports, and names it can keep apart.
TOP_TRACKED, SKETCH_NAMES = 60, 4096
SAMPLE_FRACTION = 0.01
# Keeps the standard error of a mode's rate near half a percentage point.
SAMPLE_MIN_ROWS = 7000


def approx_sales_quantiles(shipments: DataFrame, quantiles=None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and upper quantiles of line sales per category."""
    quantiles = quantiles or QUANTILES
    groups = shipments.where(F.col("sales").isNotNull()).groupBy("category_name").agg(
        F.count("sales").alias("n_sales"),
        F.percentile_approx("sales", quantiles, accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return groups.select(
        "category_name", "n_sales",
        *[F.get(F.col("_q"), i).cast("double").alias(name) for i, name in enumerate(names)],
    )


def approx_distinct_orders(shipments: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows and an estimate of distinct orders per region."""
    return shipments.groupBy("order_region").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
    )


def approx_top_cities(shipments: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Cities holding at least ``share`` of the rows with a city.

    One aggregate keeps a sketch of bounded size and counts all rows. The
    sketch tracks many times more names than can hold ``share`` of the rows,
    so a heavy city's count is off by a small part of that share at most.
    """
    sketch = F.expr(f"approx_top_k(order_city, {TOP_TRACKED}, {SKETCH_NAMES})")
    found = shipments.where(F.col("order_city").isNotNull()).agg(sketch.alias("_top"), F.count("order_city").alias("_total"))
    return (
        found.select("_total", F.explode("_top").alias("_city"))
        .where(F.col("_city.count") >= F.lit(share) * F.col("_total"))
        .select(F.col("_city.item").alias("order_city"), F.col("_city.count").alias("est_rows"))
    )


def sampled_late_rate(shipments: DataFrame, fraction: float = SAMPLE_FRACTION,
                      min_rows: int = SAMPLE_MIN_ROWS, seed: int = 17) -> DataFrame:
    """Late rate per mode estimated from a stratified random sample.

    Each mode (NULL its own stratum) is sampled with probability
    ``max(fraction, target / rows)``, where the target is ``min_rows`` (or
    every row of a smaller mode) raised by five standard deviations of the
    binomial draw, so a mode yields at least ``min_rows`` rows except with
    negligible probability, and all rows when it is smaller.
    """
    counts = shipments.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n").cast("double")
    target = F.least(n, F.lit(float(min_rows)))
    boosted = target + F.lit(5.0) * F.sqrt(target) + F.lit(10.0)
    rate = F.least(F.lit(1.0), F.greatest(F.lit(fraction), boosted / n))
    rates = counts.select("shipping_mode", F.when(n <= min_rows, F.lit(1.0)).otherwise(rate).alias("_p"))
    rates = rates.withColumnRenamed("shipping_mode", "_mode")
    tagged = with_lateness(shipments).join(rates, F.col("shipping_mode").eqNullSafe(F.col("_mode")), "left")
    sample = tagged.where(F.rand(seed) < F.col("_p"))
    groups = sample.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.sum("is_late").cast("long").alias("_late")
    )
    return groups.select(
        "shipping_mode", "sampled_rows",
        (F.lit(100.0) * F.col("_late") / F.col("sampled_rows")).alias("est_late_pct"),
    )
