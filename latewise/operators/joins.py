"""Joins of the large order-line table to small lookup tables.

Most lookups are joined without a hint: the planner and adaptive execution
choose by their size in bytes, and split skewed keys such as one city holding
a tenth of all rows. Only sides whose size is bounded by construction (a top-n
cut, a one-row aggregate) are broadcast through :func:`broadcast_bounded`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_bounded(lookup: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by how it was built."""
    return F.broadcast(lookup)
