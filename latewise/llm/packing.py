"""Packing documents into training sequences of limited length.

A sequence has three limits at once: its tokens, the segments (pieces of
documents) in it, and its loss-bearing tokens. The next piece for an open
sequence is the one whose demands point most nearly along what is left of the
limits (the dot-product heuristic for vector bin packing). Where no document
fits whole, the longest is cut to fill the sequence and goes on in a later one.

Each task packs the rows it reads, a window of documents at a time, so nothing
is shuffled. What is left at the end of a task goes to sequences whose lengths
are powers of two, which need no padding either.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.llm.tokens import text_encoder


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most. Fewer segments than tokens suit models that attend to each segment apart."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


class Packer:
    """Places token runs in numbered sequences.

    An item is (name, ids, start): its remaining ids and how many were placed
    before. Items with the same demands - remaining ids, and how many of them
    bear no loss (the prompt of an instruction example) - wait in one queue,
    so a choice takes as long as there are different demands.
    """

    def __init__(self, limits: Limits):
        self.limits, self.held, self.sequence = limits, 0, 0
        self._queues: dict[tuple[int, int], deque] = defaultdict(deque)
        self._scale = np.array([1 / limits.tokens, 1 / limits.segments, 1 / limits.loss_tokens])

    def add(self, name, ids: np.ndarray, context: int = 0) -> None:
        self._wait(name, ids, 0, context)
        self.held += len(ids)

    def _wait(self, name, ids: np.ndarray, start: int, context: int) -> None:
        if len(ids):
            self._queues[len(ids), max(0, min(context, len(ids)))].append((name, ids, start))

    def _fill(self, size: int) -> Iterator[tuple]:
        """One sequence of ``size`` tokens, if the other limits allow it: (name, start, ids, sequence, offset)."""
        left = np.array([size, self.limits.segments, self.limits.loss_tokens])
        kinds = list(self._queues)
        lengths, contexts = np.array(kinds).T
        demands = np.stack([lengths, np.ones_like(lengths), lengths - contexts])
        waiting = np.array([len(self._queues[kind]) for kind in kinds])
        offset, rests = 0, []
        while left.min() > 0 and waiting.any():
            fits = (demands <= left[:, None]).all(0) & (waiting > 0)
            if left[1] == 1:  # the last segment must fill the sequence
                fits &= lengths == left[0]
            if fits.any():
                match = (left * self._scale**2) @ demands
                at = int(np.where(fits, match, -1.0).argmax())
                count = int(lengths[at])
            else:
                at = int(np.where(waiting > 0, lengths, -1).argmax())
                count = int(min(left[0], lengths[at], contexts[at] + left[2]))
            name, ids, start = self._queues[kinds[at]].popleft()
            waiting[at] -= 1
            context = int(contexts[at])
            yield name, start, ids[:count], self.sequence, offset
            rests.append((name, ids[count:], start + count, context - count))
            offset += count
            left -= [count, 1, max(0, count - context)]
        for at in np.flatnonzero(waiting == 0):
            del self._queues[kinds[at]]
        for rest in rests:
            self._wait(*rest)
        self.held -= offset
        self.sequence += 1

    def full(self) -> Iterator[tuple]:
        """Pieces of all sequences that the held items fill."""
        while self.held >= self.limits.tokens:
            yield from self._fill(self.limits.tokens)

    def rest(self) -> Iterator[tuple]:
        """Pieces of everything left, in sequences as long as powers of two."""
        yield from self.full()
        while self.held:
            yield from self._fill(1 << (self.held.bit_length() - 1))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    window_tokens: int = 500_000,
    prompt_column: str | None = None,
) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text), each closed by ``end_id``, packed into sequences.

    One row per piece: doc_id, start (ids of the document before the piece),
    length, ids (unsigned 32-bit integers, little-endian), doc_tokens (ids of
    the document), sequence_id and offset in the sequence. Each id is in
    exactly one piece, and the pieces of a sequence leave no gap. Column
    ``prompt_column`` says how many ids at the start of a document bear no loss
    (missing: none); without it every token bears loss. A missing text is empty, so its document is
    ``end_id`` alone; doc_id may be missing or repeat. Other columns are
    ignored. ``tokenizer_path`` must be readable on every executor.
    """

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, packer = text_encoder(tokenizer_path), Packer(limits)
        first = TaskContext.get().partitionId() << 40

        def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
            done = list(pieces)
            columns = [[p[0][0] for p in done], [p[1] for p in done], [len(p[2]) for p in done]]
            columns += [[p[0][1] for p in done], [first + p[3] for p in done], [p[4] for p in done]]
            ids = pa.array([p[2].astype("<u4").tobytes() for p in done], pa.binary())
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in columns), ids],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in batches:
            columns = batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), batch["prompt"].to_pylist()
            for doc_id, ids, prompt in zip(*columns):
                ids = np.append(ids, encoder.dtype.type(end_id))
                packer.add((doc_id, len(ids)), ids, prompt)
                if packer.held >= window_tokens:
                    yield rows(packer.full())
        yield rows(packer.rest())

    prompt = F.greatest(F.lit(0), F.col(prompt_column)) if prompt_column else F.lit(0)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), prompt.cast("long").alias("prompt")
    ).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
