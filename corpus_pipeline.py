"""From raw documents to packed training sequences, in stored stages.

Each stage takes (spark, docs, folder), works on everything its predecessor
kept, and is written to the shared storage before the next one starts, so a
failure costs one stage. All but the last return the columns of ``documents``.
``folder`` holds the input tables; training labels are read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.llm import exact_dedup, jobs, minhash_dedup, packing, secret_scan, toxicity
from latewise.llm.components import stored
from latewise.session import new_run_folder
from latewise.sources.tables import read_table


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_" + max(docs.columns, key=len)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects; missing and empty texts score like any other."""
    # Labels belong to the original documents, of which ``docs`` is the whole set here.
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    score = unused_name(docs)
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows are told apart by a key of their own, since a doc_id may repeat or be missing.
    """
    row_key = unused_name(docs)
    rows = stored(docs.withColumn(row_key, F.monotonically_increasing_id()), f"{new_run_folder(spark, 'keyed')}/rows")
    groups = minhash_dedup.near_duplicates(rows.select(F.col(row_key).alias("doc_id"), "text"))
    others = groups.where("not kept").select(F.col("doc_id").alias(row_key), "component_id")
    members = others.union(others.select("component_id", "component_id").distinct())
    members = stored(members.join(rows.select(row_key, "doc_id"), row_key), f"{new_run_folder(spark, 'keyed')}/members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row_key)
    kept = members.groupBy("component_id").agg(F.min(order)[row_key].alias(row_key))
    return rows.join(members.join(kept, row_key, "left_anti").select(row_key), row_key, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts and correct their lengths."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.WORD_VOCABULARY), jobs.PACKED_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    docs, root = read_table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{root}/stage{number}")
    return docs
