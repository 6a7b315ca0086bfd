"""Landing service responses: one request per row, fetched on executors.

The weather and geocoding services are called once per key (a city, a hub,
a city and date range). :func:`fetch_by_key` runs those calls inside Python
workers with ``mapInPandas`` - the partition count bounds how many calls run
at once - and turns each call into one response row: the request columns
plus ``status``, ``body``, ``error`` and ``fetched_at``. A failed call yields
a row with its error instead of stopping the other keys; there is no retry.

Spark may run a task twice, so responses are landed once with
:func:`land_responses` and every later step parses the landed table, never
the live calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewise.sources.tables import TableStore

# A transport takes one request (column name -> value) and returns
# (status, body, error), and optionally the time (UTC) when the answer was made.
Transport = Callable[[dict], tuple]

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
]


def fetch_by_key(requests: DataFrame, transport: Transport, concurrency: int = 4) -> DataFrame:
    """Call ``transport`` once per request row; one response row per request.

    Requests without a ``request_id`` column get one (unique within the
    call), which orders responses fetched at the same instant.
    """
    if "request_id" not in requests.columns:
        requests = requests.withColumn("request_id", F.monotonically_increasing_id())
    schema = T.StructType(requests.schema.fields + RESPONSE_FIELDS)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, times = [], [], [], []
            for request in batch.to_dict("records"):
                try:
                    status, body, error, *answered = transport(request)
                except Exception as exc:
                    status, body, error, answered = None, None, f"{type(exc).__name__}: {exc}", []
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
                times.append(answered[0] if answered else pd.Timestamp.now(tz="UTC"))
            yield batch.assign(
                status=pd.array(statuses, dtype="Int32"), body=bodies, error=errors,
                fetched_at=pd.to_datetime(times, utc=True),
            )

    return requests.repartition(concurrency).mapInPandas(call, schema)


def land_responses(store: TableStore, name: str, responses: DataFrame) -> DataFrame:
    """Append fetched responses to the landed table ``name`` and return the landed table."""
    store.append(name, responses)
    return store.read(name)
