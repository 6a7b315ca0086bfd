"""Toxic documents, found by a linear classifier on character n-grams.

Each n-gram of three to five characters of a lower-cased text is a feature:
present or not, wherever it stands. A feature counts by its naive Bayes
log-count ratio, the log of how much more often toxic documents have it than
others; logistic regression then weighs the features so scaled. The classifier
is fitted on a bounded sample of labelled documents, whose n-grams are counted
by all tasks; only those that tell the classes apart best reach the one task
that fits the weights. All documents are scored in full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.llm.frames import map_texts
from latewise.session import new_run_folder

# Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3_000
# N-grams that the classifier weighs: those that separate the classes most surely.
FEATURES = 2_000
THRESHOLD = 0.7
_SIZES = (3, 4, 5)
_BITS = 20
_BLOCK = 1 << 20


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """The hashed n-grams of ``text``, in blocks of bounded size; none for an empty text."""
    text = (text or "").lower()
    for start in range(0, len(text), _BLOCK):
        part = text[start : start + _BLOCK + max(_SIZES) - 1].encode("utf-32-le", "surrogatepass")
        block = np.frombuffer(part, np.uint32).astype(np.uint64)
        state = np.zeros(len(block), np.uint64)
        for i in range(min(max(_SIZES), len(block))):
            state = (state[: len(block) - i] + block[i:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if i + 1 in _SIZES:
                yield ((state ^ (state >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weights of the chosen n-grams, already scaled by their log-count ratios."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[np.ndarray], toxic: np.ndarray, buckets: np.ndarray, ratios: np.ndarray) -> ToxicityModel:
        """Fit on the places in ``buckets`` of each text's n-grams. Both classes weigh the same."""
        row, column = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)
        value, target = ratios[column], toxic.astype(float)
        importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
        weights, bias = np.zeros(len(buckets)), 0.0
        seen, seen_bias = np.full(len(buckets), 1e-8), 1e-8
        for _ in range(300):  # adaptive gradient steps
            score = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * weights[column], len(texts)) + bias, -30, 30)))
            error = (score - target) * importance
            slope = np.bincount(column, value * error[row], len(buckets)) + 1e-3 * weights
            seen, seen_bias = seen + slope**2, seen_bias + error.sum() ** 2
            weights, bias = weights - 0.3 * slope / np.sqrt(seen), bias - 0.3 * error.sum() / np.sqrt(seen_bias)
        return cls(buckets, weights * ratios, float(bias))

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        table = np.zeros(1 << _BITS)
        table[self.buckets] = self.weights
        chosen = np.zeros(1 << _BITS, bool)
        chosen[self.buckets] = True

        def score(text: str | None) -> float:
            found = [block[chosen[block]] for block in ngram_buckets(text)]
            total = self.bias + (table[np.unique(np.concatenate(found))].sum() if found else 0.0)
            return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by checksum of the doc_id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _telling_ngrams(sample: DataFrame, sizes: dict[int, int], features: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams (buckets, rising) of ``sample`` (buckets, toxic) that separate the classes best, and their log-count ratios."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts = np.zeros((2, 1 << _BITS), np.int64)
        for batch in batches:
            for buckets, toxic in zip(batch["buckets"], batch["toxic"].to_pylist()):
                counts[toxic, np.frombuffer(buckets.as_buffer(), np.int32)] += 1
        met = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c[met]) for c in counts)], ["bucket", "n0", "n1"])

    counts = sample.mapInArrow(count, "bucket long, n0 long, n1 long").groupBy("bucket").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")
    )
    both = (F.col("n0") + F.col("n1")) / sum(sizes.values())
    part = lambda share, expected: F.when(share > 0, share * F.log(share / expected)).otherwise(0.0)
    share = lambda mark: F.col(f"n{mark}") / sizes[mark]
    # How sure the difference between the classes is (log-likelihood ratio).
    gain = sum(sizes[m] * (part(share(m), both) + part(1 - share(m), 1 - both)) for m in sizes)
    smoothed = lambda mark: (F.col(f"n{mark}") + 1) / (sizes[mark] + 2)
    ratio = F.log(smoothed(1) / smoothed(0))
    best = counts.select("bucket", ratio.alias("ratio"), gain.alias("gain")).orderBy(F.desc("gain"), "bucket").limit(features)
    chosen = sorted((row["bucket"], row["ratio"]) for row in best.collect())
    return np.array([c[0] for c in chosen], np.int32), np.array([c[1] for c in chosen])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS, features: int = FEATURES
) -> ToxicityModel:
    """Fit on documents that ``labels`` (doc_id, toxic) marks, held-out ones excluded.

    Takes ``sample_per_class`` labels of each class at most, chosen by a hash
    of the doc_id, and weighs ``features`` n-grams. Labels without doc_id or
    mark are ignored. If a class has no labelled document, the model scores
    every text 0.5.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    chosen = [
        usable.where(F.col("toxic") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for mark in (0, 1)
    ]

    def distinct(texts: list) -> dict[str, list]:
        return {"buckets": [np.unique(np.concatenate([np.empty(0, np.int32), *ngram_buckets(t)])).tobytes() for t in texts]}

    # The sample of labels is bounded, so it may be broadcast.
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id"
    )
    sample = stored(
        map_texts(sample, "buckets binary", lambda: distinct, ["doc_id", "toxic"]), f"{new_run_folder(docs.sparkSession, 'toxicity')}/sample"
    )
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:  # nothing to tell apart
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), 0.0)
    buckets, ratios = _telling_ngrams(sample, sizes, features)

    def places(batches: Iterator) -> Iterator:
        import pyarrow as pa

        place = np.full(1 << _BITS, -1, np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            found = (place[np.frombuffer(b.as_buffer(), np.int32)] for b in batch["buckets"])
            yield batch.set_column(batch.schema.get_field_index("buckets"), "buckets", pa.array([f[f >= 0].tobytes() for f in found], pa.binary()))

    def fitted(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "buckets"])
        texts = [np.frombuffer(b, np.int32) for b in frame["buckets"]]
        model = ToxicityModel.fit(texts, frame["toxic"].to_numpy() == 1, buckets, ratios)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = sample.mapInArrow(places, sample.schema).groupBy().applyInPandas(fitted, "weights binary, bias double").first()
    return ToxicityModel(buckets, np.frombuffer(row["weights"]), row["bias"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with column ``name``: from 0 to 1, higher the likelier column text is toxic.

    A missing text scores like an empty one. Other columns do not affect the
    score and stay as they are; one called ``name`` is replaced.
    """

    def prepare():
        score = model.scorer()
        return lambda texts: {name: [score(text) for text in texts]}

    return map_texts(docs, f"`{name}` double", prepare, docs.columns)
