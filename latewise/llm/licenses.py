"""Licence notices in text, found by diagonal voting.

Every short run of words of every text is hashed and joined with those of the
known notices. A hit at word ``p`` of a text and word ``t`` of a notice votes
for the diagonal ``p - t``, where the notice would begin. Votes are gathered by
diagonal, and neighbouring diagonals are merged, which bridges words that were
added or left out. The merged span is then verified: it counts if the runs that
were met cover most words of the notice, so a changed word costs no more than
itself. Short phrases count only where all of their words stand together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewise.llm.exact_dedup import normalised
from latewise.llm.license_texts import NOTICES, Notice

# Words are runs of digits, letters and characters beyond ASCII; all else separates them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Runs of two words lose few words of a notice around a changed one. Whole texts hold many common pairs, so they take
# runs of three.
SHORT_NOTICE, SHORT_RUN, LONG_RUN = 32, 2, 3
# Words that may be added to or missing from a notice in all.
MAX_SHIFT = 4
MIN_COVERAGE = 0.8
# Stands in place of a notice for the end of a text, which every text has once.
_END = -1


def _words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


def _run_length(notice: Notice) -> int:
    n = len(_words(notice.text))
    return min(n, SHORT_RUN if n < SHORT_NOTICE else LONG_RUN)


def _run(length: Column, words: list[Column]) -> Column:
    """The hash of a run of words; nulls are skipped, so an incomplete run differs from all complete ones by ``length``."""
    return F.xxhash64(length, *words)


def _notice_tables(spark: SparkSession, notices: list[Notice]) -> tuple[DataFrame, DataFrame, list[int]]:
    """The notices (notice, label, exact, n, length, key), their runs (run, notice, offset), and the run lengths in use."""
    known, runs = [], []
    for number, notice in enumerate(notices):
        words, length, key = _words(notice.text), _run_length(notice), _words(notice.key)
        if not words:
            continue
        known.append((number, notice.label, notice.exact, len(words), length, [i for i, w in enumerate(words) if w in key]))
        for offset in range(len(words) - length + 1):
            run = words[offset : offset + length]
            runs.append((number, offset, length, *run, *[None] * (LONG_RUN - length)))
    lengths = sorted({row[4] for row in known}) or [SHORT_RUN]
    runs.append((_END, 0, lengths[0], *[None] * LONG_RUN))
    columns = [f"word{i}" for i in range(LONG_RUN)]
    table = spark.createDataFrame(runs, "notice int, offset int, length int, " + ", ".join(f"{c} string" for c in columns))
    return (
        spark.createDataFrame(known, "notice int, label string, exact boolean, n int, length int, key array<int>"),
        table.select(_run(F.col("length"), [F.col(c) for c in columns]).alias("run"), "notice", "offset"),
        lengths,
    )


def scan_licenses(docs: DataFrame, notices: list[Notice] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the licences it names.

    Returns doc_id; n_words; n_base, first_word and last_word (the places of
    exact notices, and the first and last word where one begins, from 0; null
    without any); base_labels (labels of exact notices) and labels (of all),
    each distinct, sorted and joined by commas; score, the largest share of a
    notice found; spans (label, start, end and share of each notice found, in
    words, end exclusive). A missing text has no words. doc_id may be missing
    or repeat; other columns are ignored. ``notices`` are few by nature and
    are sent to every executor.
    """
    known, notice_runs, lengths = _notice_tables(docs.sparkSession, notices)
    words = F.array_remove(F.split(normalised(F.col("text")), SEPARATORS), "")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    # One place more than there are words: the end of the text.
    places = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("place"))
    run_of = lambda length: _run(F.lit(length), [F.get("words", F.col("place") + i) for i in range(length)])
    hits = places.select("row", "doc_id", "place", F.explode(F.array(*map(run_of, lengths))).alias("run")).join(
        F.broadcast(notice_runs), "run"
    )
    votes = hits.groupBy("row", "doc_id", "notice", (F.col("place") - F.col("offset")).alias("diagonal")).agg(
        F.collect_set("offset").alias("offsets"), F.min("place").alias("first"), F.max("place").alias("last")
    )

    by_diagonal = Window.partitionBy("row", "notice").orderBy("diagonal")
    merged = by_diagonal.rangeBetween(0, MAX_SHIFT)
    around = by_diagonal.rangeBetween(-MAX_SHIFT, MAX_SHIFT)
    own_or = lambda column, of_merged: F.when(F.col("exact"), F.col(column)).otherwise(of_merged)
    run_words = lambda offset: F.sequence(offset, offset + F.col("length") - 1)
    share = F.size("covered") / F.col("n")
    found = (
        votes.join(F.broadcast(known), "notice", "left")
        .withColumns({
            "met": own_or("offsets", F.flatten(F.collect_list("offsets").over(merged))),
            "start": own_or("first", F.min("first").over(merged)),
            "end": own_or("last", F.max("last").over(merged)) + F.col("length"),
        })
        .withColumn("covered", F.array_distinct(F.flatten(F.transform("met", run_words))))
        .withColumn(
            "share",
            F.when(F.col("exact"), (share == 1).cast("double"))
            .when(F.size(F.array_except("key", "covered")) == 0, share)
            .otherwise(F.when(F.col("notice") != _END, 0.0)),
        )
        .withColumn("rank", F.struct("share", -F.col("diagonal")))
        # Of neighbouring diagonals that see the same notice, the best one reports it.
        .withColumn("best", F.col("exact") | (F.col("rank") == F.max("rank").over(around)))
    )
    counts = F.col("share") >= MIN_COVERAGE
    base = F.col("exact") & counts
    span = F.struct(
        F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"), "label", "share"
    )
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return found.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("notice") == _END, F.col("diagonal"))).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(counts, F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(counts & F.col("best"), span))).alias("spans"),
    ).drop("row")
