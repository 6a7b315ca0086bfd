"""Spelling variants in a vocabulary: words that differ by one character.

Where two words differ by one added or replaced character, either the first or
the second half of the shorter one is the same in both. Words are therefore
dealt out by their halves, and each shard is searched with an FM-index in the
direction that starts at the shared half: the delimited words are sorted by
suffix, a half is matched exactly by narrowing an interval of suffix ranks,
and the search goes on across the other half with one error allowed. The work
per word depends on its length and its neighbours, not on the size of a shard.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.session import new_run_folder

# Entries in one index; a half that more words share is dealt out over several.
SHARD_ENTRIES = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(doc_id, word) for each longest run of Latin letters in column text, A-Z in lower case.

    Runs shorter than ``min_length`` are left out. A missing text has none.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


class FmIndex:
    """The circular suffixes of ``text`` (small integers) by rank, searched from right to left.

    Suffixes are sorted by their first ``depth`` values, enough for patterns of that length.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, step, self.n = text.astype(np.int64), 1, len(text)
        self.order = np.argsort(rank, kind="stable")
        while step < depth:
            pairs = rank * (rank.max() + 1) + np.roll(rank, -step)
            self.order = np.argsort(pairs, kind="stable")
            rank[self.order] = np.cumsum(np.diff(pairs[self.order], prepend=pairs[self.order[0]]) != 0)
            step *= 2
        self.before = text[self.order - 1].astype(np.int64)
        # Ordered by value, then rank: the place of (value, rank) is the rank of value + suffix.
        self._places = np.sort(self.before * self.n + np.arange(self.n))

    def extend(self, value: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank intervals of ``value`` followed by what has the ranks from ``low`` up to ``high``."""
        return np.searchsorted(self._places, value * self.n + low), np.searchsorted(self._places, value * self.n + high)

    def extensions(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of the interval, value) for all values that stand before disjoint rank intervals."""
        size = high - low
        of = np.repeat(np.arange(len(low)), size)
        rank = np.arange(len(of)) - np.repeat(np.cumsum(size) - size, size) + low[of]
        found = np.unique(of * (self.before.max() + 1) + self.before[rank])
        return found // (self.before.max() + 1), found % (self.before.max() + 1)


def one_error_matches(words: list[str], queries: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) positions of the words that a query becomes by one added or replaced character.

    ``queries`` are positions in ``words``. The first ``exact`` characters of each query stay as they are.
    """
    lengths = np.array([len(word) for word in words])
    letters, codes = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), return_inverse=True)
    starts = np.cumsum(lengths) - lengths
    # The delimiter 0 before each word, whose letters (from 1) are written backwards.
    text = np.zeros(len(codes) + len(words), np.int64)
    word_of = np.repeat(np.arange(len(words)), lengths)
    text[starts[word_of] + word_of + lengths[word_of] - (np.arange(len(codes)) - starts[word_of])] = codes + 1
    index = FmIndex(text, int(lengths.max()) + 3)
    at = np.arange(len(text))[text == 0]
    word_at_rank = np.searchsorted(at, index.order[: len(words)])

    def letter(query: np.ndarray, place: int) -> np.ndarray:
        inside = place < lengths[queries[query]]
        return np.where(inside, codes[np.minimum(starts[queries[query]] + place, len(codes) - 1)] + 1, 0)

    whole = [np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), len(words))]
    none = [np.empty(0, np.int64)] * 3
    changed, found = none, []
    for place in range(int(lengths[queries].max(initial=0)) + 1):
        query, low, high = whole
        free = place >= exact[query]
        starts_at, interval = np.unique(low[free], return_inverse=True)
        ends_at = np.zeros_like(starts_at)
        ends_at[interval] = high[free]
        of, value = index.extensions(starts_at, ends_at)
        of, value = of[value > 0], value[value > 0]
        new_low, new_high = index.extend(value, starts_at[of], ends_at[of])
        # Each query meets all letters that stand next in its interval.
        first, count = np.searchsorted(of, interval), np.bincount(of, minlength=len(starts_at))[interval]
        child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
        owner = np.repeat(query[free], count)
        # An added letter equal to the next one is the same word as adding it later.
        differs = value[child] != letter(owner, place)
        owner, child = owner[differs], child[differs]
        added = [owner, new_low[child], new_high[child]]
        inside = place < lengths[queries[owner]]
        replaced = [column[inside] for column in added]

        query, low, high = (np.concatenate(pair) for pair in zip(changed, added))
        low, high = index.extend(letter(query, place), low, high)
        done = (place == lengths[queries[query]]) & (high > low)
        size = (high - low)[done]
        rank = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - low[done], size)
        found.append((np.repeat(query[done], size), word_at_rank[rank]))
        goes_on = (place < lengths[queries[query]]) & (high > low)
        changed = [np.concatenate(pair) for pair in zip([c[goes_on] for c in (query, low, high)], replaced)]

        query, low, high = whole
        low, high = index.extend(letter(query, place), low, high)
        goes_on = (place < lengths[queries[query]]) & (high > low)
        whole = [column[goes_on] for column in (query, low, high)]
    return tuple(np.concatenate(column) if found else none[0] for column in zip(*found))


def _search_shard(frame: pd.DataFrame) -> pd.DataFrame:
    """What each word of a shard finds there: how many near words, and the most frequent of them."""
    frame = frame.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words, group = frame["word"].tolist(), frame["half"].to_numpy()
    forward = bool(frame["forward"].iloc[0])
    queries = np.flatnonzero(frame["asks"].to_numpy())
    total, best = np.zeros(len(frame), np.int64), np.full(len(frame), len(frame))
    if len(queries):
        length = np.array([len(words[q]) for q in queries])
        exact = length // 2 if forward else length - length // 2
        asked, met = one_error_matches(words if forward else [w[::-1] for w in words], queries, exact)
        asked = queries[asked]
        # Words may share a shard by chance, or for another half.
        same = (group[asked] == group[met]) & frame["at_home"].to_numpy()[met]
        asked, met = asked[same], met[same]
        longer = np.array([len(words[m]) > len(words[a]) for a, m in zip(asked, met)], dtype=bool)
        if not forward:  # a letter added between the halves is found from the first half already
            again = [x and words[m].startswith(words[a][: len(words[a]) // 2]) for a, m, x in zip(asked, met, longer)]
            keep = ~np.array(again, dtype=bool)
            asked, met, longer = asked[keep], met[keep], longer[keep]
        # Of two words of one length both ask; of others only the shorter one does.
        one, other = np.concatenate([asked, met[longer]]), np.concatenate([met, asked[longer]])
        np.add.at(total, one, 1)
        np.minimum.at(best, one, other)
    rows = np.flatnonzero(total)
    near = frame.iloc[best[rows]]
    return pd.DataFrame(
        {"word": frame["word"].iloc[rows].to_numpy(), "n_near": total[rows], "form": near["word"].to_numpy(), "form_n": near["n"].to_numpy()}
    )


def _entries(words: DataFrame, min_length: int, shards: int, path: str) -> DataFrame:
    """Each word under its halves: as itself, where it asks, and as a longer neighbour of shorter words."""
    length = F.char_length("word")

    def under(size: Column, forward: bool) -> Column:
        shared = F.left(F.col("word"), F.floor(size / 2)) if forward else F.right(F.col("word"), size - F.floor(size / 2))
        return F.struct(
            F.lit(forward).alias("forward"), (size == length).alias("asks"),
            F.xxhash64(F.lit(forward), size, shared).alias("half"), (size >= min_length).alias("met"),
        )

    places = F.array(*(under(length - less, forward) for less in (0, 1) for forward in (True, False)))
    entries = words.select("word", "n", F.inline(places)).where("met").drop("met")
    # Halves that many words share are few: their members are dealt out, and who asks visits all of them.
    crowded = stored(
        entries.groupBy("half").agg(F.ceil(F.count("*") / SHARD_ENTRIES).alias("blocks")).where("blocks > 1"), path
    )
    if not crowded.isEmpty():
        own = F.pmod(F.xxhash64("word"), F.col("blocks"))
        entries = (
            entries.join(crowded, "half", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))))
            .withColumn("at_home", F.col("block") == own)
            .withColumn("half", F.xxhash64("half", "block"))
        )
    else:
        entries = entries.withColumn("at_home", F.lit(True))
    return entries.withColumn("shard", F.pmod(F.xxhash64("half"), F.lit(shards)))


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (word, and optionally n, its occurrences in that row).

    Takes words of at least ``min_length`` characters that occur ``min_count``
    times in all. Returns word; form, the most frequent word that differs from
    it by one added, missing or replaced character, if that one is at least
    ``times`` as frequent (ties: the first in code-point order), else null;
    root, reached by following forms to the last (the word itself without a
    form); n, its occurrences; n_near, the number of such near words; form_n,
    the occurrences of its form. Missing words are ignored, and so are other
    columns.
    """
    folder = new_run_folder(words.sparkSession, "spelling")
    times_here = F.col("n").cast("long") if "n" in words.columns else F.lit(1).cast("long")
    known = stored(
        words.where(F.char_length("word") >= min_length)
        .groupBy("word").agg(F.sum(times_here).alias("n"))
        .where(F.col("n") >= min_count),
        f"{folder}/words",
    )
    shards = ceil(4 * known.count() / SHARD_ENTRIES) or 1
    entries = _entries(known, min_length, shards, f"{folder}/crowded")
    near = entries.groupBy("forward", "shard").applyInPandas(
        _search_shard, "word string, n_near long, form string, form_n long"
    )
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    )
    has_form = -F.col("best.less") >= times * F.col("n")
    table = stored(
        known.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        f"{folder}/forms",
    )
    # Frequencies rise along the forms, so there are no cycles; each round doubles the steps taken.
    roots, rounds = table.where("form is not null").select("word", F.col("form").alias("root")), 0
    onward = lambda: roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
    while not roots.join(onward(), "root", "left_semi").isEmpty():
        rounds += 1
        roots = stored(
            roots.join(onward(), "root", "left").select("word", F.coalesce("further", "root").alias("root")),
            f"{folder}/roots{rounds}",
        )
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
