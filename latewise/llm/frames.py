"""Per-row work on a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewise.llm.tokens import forget_encoders

# Maps the texts of a batch (None where missing) to the values of the added columns.
TextFunction = Callable[[list], dict[str, list]]
# Rows whose texts are Python strings at once. A batch of long texts holds far more rows than that.
_ROWS = 128


def map_texts(docs: DataFrame, added: str, prepare: Callable[[], TextFunction], carried: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``added`` (a schema in DDL), computed from column ``text``.

    ``prepare`` runs once in each task and returns the function for its
    batches. Of the other columns those in ``carried`` stay as they are (all
    by default); one that has the name of an added column is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names and (carried is None or f.name in carried)]

    def work(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        forget_encoders()  # Spark goes on with the worker processes of earlier jobs
        function = prepare()
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            values = function(batch.column(batch.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], *(pa.array(values[f.name], types.field(f.name).type) for f in new)],
                names=[*(f.name for f in kept), *new.names],
            )

    source = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col("text").cast("string").alias("_text"))
    return source.mapInArrow(work, StructType([*kept, *new.fields]))
