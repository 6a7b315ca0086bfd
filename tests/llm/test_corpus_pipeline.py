"""The stages of the corpus pipeline, each on a small table of its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity double, _row long, _place string, component_id long"
FEW = ["alpha beta gamma delta epsilon zeta eta theta iota kappa", "one two three four five six seven eight nine ten"]


def table(spark, texts):
    """Documents with columns that the stages use for themselves, too."""
    rows = [(i, text, "en", "web", None if text is None else len(text), 5.0, 6, "seven", 8) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_left(stage, docs, folder=None):
    kept = stage(docs.sparkSession, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert all(tuple(row)[5:] == (5.0, 6, "seven", 8) for row in rows)
    return sorted(row.doc_id for row in rows)


def test_toxic_documents_go(spark, scratch):
    # Made-up words stand for toxic and for harmless ones.
    texts = [f"grumblefoo {i} vexlatch" if i % 3 == 0 else f"pleasant {i} weather" for i in range(90)] + [None, ""]
    docs = table(spark, texts)
    docs.select("doc_id", F.when(F.col("doc_id") < 90, (F.col("doc_id") % 3 == 0).cast("int")).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    assert texts_left(corpus_pipeline.drop_toxic, docs, scratch) == [i for i in range(92) if i % 3 or i >= 90]


def test_one_of_each_group_of_copies_stays(spark):
    docs = table(spark, [FEW[0], FEW[0].upper(), FEW[1], None, "", FEW[0]])
    assert texts_left(corpus_pipeline.drop_copies, docs) == [2, 4, 5]
    assert texts_left(corpus_pipeline.drop_copies, docs.where("false")) == []


def test_one_row_of_each_group_of_near_copies_stays(spark):
    long = " ".join(f"word{i}" for i in range(100))
    docs = table(spark, [long, long + " more", FEW[1], None, "", long + " again"])
    assert texts_left(corpus_pipeline.drop_near_copies, docs) == [0, 2, 3, 4]
    repeated = docs.withColumn("doc_id", F.lit(7).cast("long"))
    assert texts_left(corpus_pipeline.drop_near_copies, repeated) == [7] * 4


def test_near_copies_are_dropped_by_row(spark):
    words = [f"w{i}" for i in range(200)]
    copy = lambda i: " ".join([*words, f"end{i}"])
    alone = " ".join(reversed(words))
    rows = [(5, copy(0)), (3, copy(1)), (7, copy(2)), (7, alone), (3, copy(3)), (None, copy(4)), (None, "short"), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(row) for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(left) == 4 and {(7, alone), (None, "short"), (9, "")} < set(left)
    assert [doc_id for doc_id, text in left if text.startswith("w0 ")] == [3]


def test_credentials_are_hidden_and_lengths_corrected(spark):
    # The credential is made up.
    docs = table(spark, ["mail: x, password = k9LmX2xQwv8Zr bye", None, "", "password: see below"])
    rows = corpus_pipeline.hide_secrets(spark, docs, None).orderBy("doc_id").collect()
    assert rows[0].text == "mail: x, [secret] bye" and [r.text for r in rows[1:]] == [None, "", "password: see below"]
    assert [r.n_chars for r in rows] == [21, None, 0, 19]
    assert texts_left(corpus_pipeline.hide_secrets, docs) == [0, 1, 2, 3]


def test_pipeline_runs_all_stages(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact duplicates", "near duplicates", "secrets", "packing"]
    pieces = corpus_pipeline.run(spark, sf0001)
    total = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("whole"))
    assert total.where("n <> whole").isEmpty() and not pieces.isEmpty()
