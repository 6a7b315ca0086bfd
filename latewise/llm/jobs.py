"""The corpus operators applied to stored tables: functions of (spark, folder).

The tokenizer files are taken from the folder that the environment variable
TOKENIZER_DIR names, which must exist on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.llm import (
    exact_dedup,
    licenses,
    minhash_dedup,
    packing,
    secret_scan,
    token_files,
    toxicity,
    url_rules,
    vector_dedup,
    word_bpe,
)
from latewise.session import new_run_folder
from latewise.sources.tables import read_table

WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
DOCUMENT_END, PACKED_END = 2, 1
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of the embeddings with a cosine of at least 0.95."""
    return vector_dedup.near_vectors(read_table(spark, folder, "embeddings"), min_cosine=0.95)


def link_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the documents whose three-word runs overlap by 85 percent."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def group_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents")).drop(exact_dedup.PLACE)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each page's URL under the crawl rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = word_bpe.encode_words(docs, tokenizer_file(WORD_VOCABULARY))
    return encoded.select(
        "doc_id",
        "n_tokens",
        exact_dedup.sha256_text(F.col("token_ids")).alias("ids_sha256"),
        exact_dedup.sha256_text(F.col("decoded")).alias("decoded_sha256"),
    )


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document; a third of them takes no part in training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and list where each one lies."""
    path = f"{new_run_folder(spark, 'token-ids')}/segments"
    token_files.write_token_segments(
        read_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), DOCUMENT_END, path
    )
    return token_files.read_token_segments(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in each document, as counts and places."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    patterned = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        exact_dedup.sha256_text(_span_list(patterned)).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return with_checksums(
        packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY), PACKED_END)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
