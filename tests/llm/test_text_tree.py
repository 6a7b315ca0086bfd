"""Fingerprints of texts: equality, likeness and the places of edits."""

import random

import pytest
from pyspark.sql import functions as F

from latewise.llm import text_tree


@pytest.fixture(scope="module")
def paragraphs():
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    return [" ".join(word() for _ in range(pick.randint(5, 60))) for _ in range(60)]


def compared(spark, before, after):
    """likeness and changed paragraphs of two texts."""
    pair = spark.createDataFrame([(before, after, "x")], "before string, after string, _leaves string")
    pair = text_tree.with_fingerprint(text_tree.with_fingerprint(pair, "before", "one"), "after", "two")
    return pair.select(
        text_tree.likeness(F.col("one"), F.col("two")), text_tree.changed_paragraphs(F.col("one"), F.col("two")), F.col("one") == F.col("two")
    ).first()


def test_edits_are_located(spark, paragraphs):
    text = "\n".join(paragraphs)
    assert tuple(compared(spark, text, text)) == (1.0, [], True)
    changed = [*paragraphs[:20], "An invented new paragraph.", *paragraphs[20:40], paragraphs[40] + "!", *paragraphs[41:]]
    share, places, equal = compared(spark, text, "\n".join(changed))
    assert places == [20, 41] and not equal and 0.9 < share < 1
    share, places, _ = compared(spark, text, "\n".join(paragraphs[:30]))
    assert places == [] and 0.5 < share < 0.8
    other = " ".join(reversed(text.split()))
    assert compared(spark, text, other)[0] < 0.05


def test_half_an_edited_paragraph_counts_half(spark, paragraphs):
    words = " ".join(paragraphs[:8]).split()
    share, places, _ = compared(spark, " ".join(words), " ".join([*words[: len(words) // 2], *(w[::-1] for w in words[len(words) // 2 :])]))
    assert 0.4 < share < 0.6 and places == [0]


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", "\n", "a", "a\n", "a\r\nb", " a", "x" * 500_000, "x" * 500_001, "中" * 300, "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit(1))
    rows = text_tree.with_fingerprint(docs).orderBy("doc_id").collect()
    found = [r.fingerprint for r in rows]
    assert found[0] == found[1] and found[3] == found[10] and len(set(found)) == len(texts) - 2
    assert text_tree.with_fingerprint(docs.where("false")).count() == 0
