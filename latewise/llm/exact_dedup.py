"""Exact deduplication with a stateful stream.

Each document is reduced to a digest of its normalised text, its identifier
and the place its content is read from (file and row). These small rows feed a
streaming aggregation whose state, one entry per digest, is kept on disk and
never expires: later runs with the same state folder go on from there. A
document whose digest is known already is a hit; its full text is then
compared with that of the document that stays, so a digest collision can never
drop a document. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.session import new_run_folder

# Memory of an executor for its part of the state; the rest is on disk.
STATE_MB = 128
# Copies of one text that are compared with the kept one in the same task.
COPIES_PER_TASK = 10_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with the letters A-Z in lower case and nothing else changed; a missing text is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def sha256_text(text: Column) -> Column:
    """SHA-256 of ``text`` in UTF-8, as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


PLACE = "_place"


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_place``: the file (hashed) and row that each row is read from.

    Rows that do not come straight from Parquet files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", place.alias(PLACE))
    except AnalysisException:
        docs = stored(docs, f"{new_run_folder(docs.sparkSession, 'placed')}/rows")
        return docs.select("*", place.alias(PLACE))


def fold_digests(spark: SparkSession, feed: str, state: str, out: str) -> None:
    """Run the new files of ``feed`` (doc_id, _place, digest) through the keyed state in ``state``.

    Writes the entries that changed below ``out``, one folder per batch:
    digest, keeper (the largest doc_id, and its place) and group_size.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Files of the many small stores grow as needed instead of being allocated ahead.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All stores of an executor share this memory, so their number does not matter.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", STATE_MB)
    entries = (
        session.readStream.schema(spark.read.parquet(feed).schema)
        .parquet(feed)
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", PLACE)).alias("keeper"), F.count("*").alias("group_size"))
    )
    query = (
        entries.writeStream.outputMode("update")
        .option("checkpointLocation", state)
        .trigger(availableNow=True)
        .foreachBatch(lambda changed, batch: changed.write.mode("overwrite").parquet(f"{out}/batch={batch}"))
        .start()
    )
    query.awaitTermination()


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256_text, has_places: bool = False) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), dropped ones too.

    Returns doc_id, keep_id (the doc_id of the row that stays: the largest
    among equal texts), group_size (rows with this text), kept, text_sha256
    and _place. Texts are equal when they are identical after lower-casing
    A-Z; a missing text is an empty one. Exactly one row of each group is
    kept, also where rows repeat a doc_id or have none (a missing doc_id is
    the smallest; ties are broken by place). Other columns are ignored.

    ``digest`` maps the normalised text to the key of the state. Its quality
    affects speed only, since hits are compared in full. ``has_places`` says
    that ``docs`` comes from :func:`placed`.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "exact-duplicates")
    texts = docs if has_places else placed(docs.select("doc_id", "text"))
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), PLACE, normalised(F.col("text")).alias("text"))
    rows = stored(
        texts.select("doc_id", PLACE, digest(F.col("text")).alias("digest"), sha256_text(F.col("text")).alias("text_sha256")),
        f"{folder}/feed",
    )
    fold_digests(spark, f"{folder}/feed", f"{folder}/state", f"{folder}/entries")
    entries = (
        spark.read.schema("digest string, keeper struct<doc_id:long,_place:struct<file:long,row:long>>, group_size long")
        .parquet(f"{folder}/entries")
        .groupBy("digest")
        .agg(F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))
    )
    grouped = stored(rows.join(entries, "digest"), f"{folder}/grouped")

    # Compare the full text of each hit with that of the document that stays.
    # The copies of a large group are dealt out, and the kept text goes to all of their tasks.
    shares = F.ceil(F.col("group_size") / COPIES_PER_TASK)
    hits = grouped.where("group_size > 1").select(
        PLACE, "digest", (F.col(PLACE) == F.col(f"keeper.{PLACE}")).alias("stays"), shares.alias("shares"),
        F.pmod(F.xxhash64(PLACE), shares).alias("share"),
    )
    hit_texts = stored(texts.join(hits, PLACE), f"{folder}/hits")
    collided = stored(
        hit_texts.where("not stays")
        .join(
            hit_texts.where("stays").select(
                "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share")
            ),
            ["digest", "share"],
        )
        .where("text <> kept_text")
        .select("doc_id", PLACE, "digest", "text"),
        f"{folder}/collided",
    )
    # Texts that only share the digest form groups of their own, by their full text.
    apart = collided.join(
        collided.groupBy("digest", "text").agg(
            F.max(F.struct("doc_id", PLACE)).alias("own_keeper"), F.count("*").alias("own_size")
        ),
        ["digest", "text"],
    ).select(PLACE, "own_keeper", "own_size")
    lost = collided.groupBy("digest").agg(F.count("*").alias("lost"))
    keeper = F.coalesce("own_keeper", "keeper")
    return (
        grouped.join(lost, "digest", "left")
        .join(apart, PLACE, "left")
        .select(
            "doc_id",
            keeper["doc_id"].alias("keep_id"),
            F.coalesce("own_size", F.col("group_size") - F.coalesce("lost", F.lit(0))).alias("group_size"),
            (F.col(PLACE) == keeper[PLACE]).alias("kept"),
            "text_sha256",
            PLACE,
        )
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    if PLACE in docs.columns:  # the caller's own column
        other = "_" + max(docs.columns, key=len)
        return without_exact_duplicates(docs.withColumnRenamed(PLACE, other)).withColumnRenamed(other, PLACE)
    docs = placed(docs)
    dropped = exact_duplicates(docs, has_places=True).where("not kept").select(PLACE)
    return docs.join(dropped, PLACE, "left_anti").drop(PLACE)
