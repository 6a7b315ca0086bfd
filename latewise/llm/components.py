"""Connected components of a link table, by randomised contraction.

Every round gives each node the neighbour with the smallest random priority
(itself included), renames both ends of every link accordingly and drops
links that have become loops. A constant share of the nodes disappears per
round whatever the shape of the graph, so long chains take as few rounds as
stars. Minima are combined map-side, hence a node with very many links is no
hot spot, and each round is stored, so a lost executor costs one round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.session import new_run_folder


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` on the shared storage and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a long, b long).

    Nodes share ``root`` exactly when links connect them; ``root`` is one of
    them, chosen at random. Links may repeat, point either way or be loops;
    a link with a null end is ignored. No links give no rows.
    """
    folder = new_run_folder(links.sparkSession, "components")
    links = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        f"{folder}/links0",
    )
    steps: list[DataFrame] = []
    while not links.isEmpty():
        round_no = len(steps)
        rank = lambda column: F.struct(F.xxhash64(column, F.lit(round_no)), column.alias("node"))
        ends = links.select("a", "b").union(links.select("b", "a"))
        step = stored(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(rank(F.col("b"))).alias("best"))
            .select("node", F.least(F.col("best"), rank(F.col("node")))["node"].alias("next")),
            f"{folder}/step{round_no}",
        )
        steps.append(step)
        links = stored(
            links.join(step.select(F.col("node").alias("a"), F.col("next").alias("new_a")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("next").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            f"{folder}/links{round_no + 1}",
        )
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].select("node", F.col("next").alias("root"))
    for step in steps[1:]:
        roots = roots.join(step.select(F.col("node").alias("root"), "next"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    return stored(roots, f"{folder}/roots")


def linked_parts(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix the smallest id that links within it reach."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right, none).min(1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
