"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from latewise.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one added, missing or replaced character makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts: dict[str, int], times: int) -> dict[str, tuple]:
    """word -> (form, root, n, n_near, form_n), by comparing all pairs."""
    rows = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_apart(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= times * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    root = lambda word: root(rows[word][0]) if rows[word][0] else word
    return {word: (form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in rows.items()}


def invented_words(seed: int, n: int, letters: str) -> list[str]:
    """Occurrences of short invented words with many near ones among them."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(letters, k=pick.randint(3, 8))) for _ in range(n)]
    return [word for word in words for _ in range(pick.choice([1, 1, 2, 3, 12, 140]))]


@pytest.mark.parametrize("shard_entries", [20, 300, 100_000])
def test_variants_equal_comparison_of_all_pairs(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(spelling, "SHARD_ENTRIES", shard_entries)
    words = [*invented_words(1, 300, "abé"), *invented_words(2, 100, "xyzuvw中😀")]
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 4 and n >= 2}
    table = spark.createDataFrame([*((w, 7) for w in words), (None, 1)], "word string, half int")
    rows = spelling.spelling_variants(table, min_length=4, times=5).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == variants(counts, 5)
    assert len(rows) == len(counts) and any(r.root not in (r.word, r.form) for r in rows)


def test_no_words_and_words_without_neighbours(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    alone = spark.createDataFrame([("interval" * 3000, 2), ("standing", 1), ("standing", 4), ("rare word", 1)], "word string, n int")
    rows = {r.word[:8]: (r.form, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(alone).collect()}
    assert rows == {"interval": (None, 2, 0, None), "standing": (None, 5, 0, None)}


def test_index_narrows_rank_intervals():
    text = np.array([0, 1, 2, 1, 0, 1, 2, 2])
    index = spelling.FmIndex(text, 4)
    low, high = index.extend(np.array([2]), np.array([0]), np.array([len(text)]))
    low, high = index.extend(np.array([1]), low, high)
    assert sorted(index.order[low[0] : high[0]]) == [1, 5]  # where 1, 2 stands


def test_letter_runs_are_whole_and_fold_only_ascii(spark):
    docs = spark.createDataFrame([(1, "ÀBC-def ghijkl9X"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Àbc", "def", "ghijkl", "x"]
    assert [r.word for r in spelling.letter_runs(docs, 4).collect()] == ["ghijkl"]
