"""Token ids of a corpus in compact segments, in the order of the documents.

A segment holds the ids of consecutive documents in one array, two or four
bytes each. Where each document ends, and its doc_id, are rising sequences and
stored in Elias-Fano form: the low bits of each value are packed, and its high
bits are a one in a bit field, whose place the select structure finds. That
takes about two bits more per document than the low bits, where a table of
offsets takes 64. Segments are stored as rows of a Parquet table, because Spark
writes those to any storage and replaces what a lost task left behind.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewise.llm.tokens import text_encoder

SEGMENT_IDS = 4_000_000
_SELECT_EVERY = 512
_HEAD = struct.Struct("<4sBxxxQQqQQ")
_MAGIC = b"TKS1"


@dataclass
class EliasFano:
    """A non-decreasing sequence of ``n`` values from 0 to ``largest``."""

    n: int
    largest: int
    low: np.ndarray  # packed low bits
    high: np.ndarray  # bit field: value i has a one at (value >> low_bits) + i

    @staticmethod
    def low_bits(n: int, largest: int) -> int:
        return max(0, (largest // max(1, n)).bit_length() - 1)

    @classmethod
    def sizes(cls, n: int, largest: int) -> tuple[int, int]:
        """Bytes of the low bits and of the bit field."""
        width = cls.low_bits(n, largest)
        return (n * width + 7) // 8, (n + (largest >> width) + 8) // 8

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        width = cls.low_bits(n, largest)
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        field = np.zeros(8 * cls.sizes(n, largest)[1], dtype=np.uint8)
        field[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        return cls(n, largest, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(field, bitorder="little"))

    @classmethod
    def read(cls, n: int, largest: int, data: memoryview) -> EliasFano:
        low, high = cls.sizes(n, largest)
        return cls(n, largest, np.frombuffer(data[:low], np.uint8), np.frombuffer(data[low : low + high], np.uint8))

    def tobytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()

    def __post_init__(self):
        # Select structure: the byte that holds every so many-th one, and the ones before it.
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])
        self._bytes = np.searchsorted(before, np.arange(0, self.n, _SELECT_EVERY), side="right") - 1
        self._before = before[self._bytes]

    def select(self, i: int) -> int:
        """Value ``i`` of the sequence."""
        at, seen = int(self._bytes[i // _SELECT_EVERY]), int(self._before[i // _SELECT_EVERY])
        while seen + (ones := int(self.high[at]).bit_count()) <= i:
            at, seen = at + 1, seen + ones
        byte = int(self.high[at])
        for _ in range(i - seen):
            byte &= byte - 1
        place = 8 * at + (byte & -byte).bit_length() - 1
        width = self.low_bits(self.n, self.largest)
        first, last = i * width // 8, ((i + 1) * width + 7) // 8
        low = int.from_bytes(self.low[first:last].tobytes(), "little") >> (i * width % 8) & ((1 << width) - 1)
        return (place - i) << width | low


def pack_segment(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """A segment of documents whose doc_ids do not fall; missing ones come first."""
    known = [d for d in doc_ids if d is not None]
    first = known[0] if known else 0
    names = EliasFano.encode(np.array([d - first for d in known], dtype=np.uint64))
    ends = EliasFano.encode(np.cumsum([len(x) for x in ids]))
    head = _HEAD.pack(_MAGIC, ids[0].itemsize, len(ids), len(known), first, names.largest, ends.largest)
    return b"".join([head, names.tobytes(), ends.tobytes(), *(x.tobytes() for x in ids)])


def unpack_segment(data: bytes) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, first position and ids of each document of a segment."""
    view = memoryview(data)
    magic, width, n, known, first, last_name, total = _HEAD.unpack_from(view)
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    view = view[_HEAD.size :]
    names = EliasFano.read(known, last_name, view)
    view = view[sum(EliasFano.sizes(known, last_name)) :]
    ends = EliasFano.read(n, total, view)
    ids = np.frombuffer(view[sum(EliasFano.sizes(n, total)) :], dtype=f"<u{width}")
    start = 0
    for i in range(n):
        end = ends.select(i)
        yield (None if i < n - known else first + names.select(i - n + known)), start, ids[start:end]
        start = end


def write_token_segments(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Write the ids of all ``docs`` (doc_id, text) to ``path``, each document closed by ``end_id``.

    Documents are written in ascending order of doc_id (missing ones first,
    equal ones by a hash of their text); a missing text is empty.
    ``tokenizer_path`` must be readable on every executor.
    """

    def segments(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, part, names = text_encoder(tokenizer_path), TaskContext.get().partitionId(), ["part", "before", "n_ids", "data"]
        held: tuple[list, list] = ([], [])
        size = before = 0

        def closed() -> pa.RecordBatch:
            row = [[part], [before], [size], [pack_segment(*held)]]
            return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in row[:3]), pa.array(row[3], pa.binary())], names)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(ids, encoder.dtype.type(end_id))
                if held[0] and size + len(ids) > SEGMENT_IDS:
                    yield closed()
                    held, size, before = ([], []), 0, before + size
                held[0].append(doc_id)
                held[1].append(ids)
                size += len(ids)
        if held[0]:
            yield closed()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(segments, "part long, before long, n_ids long, data binary")
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in ``path``: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds unsigned 32-bit integers, little-endian.
    """

    def documents(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for first, data in zip(*batch.columns):
                rows = list(unpack_segment(data.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([r[0] for r in rows], pa.int64()),
                        pa.array([first.as_py() + r[1] for r in rows], pa.int64()),
                        pa.array([len(r[2]) for r in rows], pa.int64()),
                        pa.array([r[2].astype("<u4").tobytes() for r in rows], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    stored = spark.read.schema("part long, before long, n_ids long, data binary").parquet(path)
    # One row for each task that wrote: few enough for a single window and a broadcast.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start")
    )
    return (
        stored.join(F.broadcast(parts), "part")
        .select((F.col("part_start") + F.col("before")).alias("first"), "data")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )
