"""Near-duplicate documents by an inverted index over MinHash signatures.

A document is the set of its word runs (shingles); two documents are linked
when their sets overlap by at least the given percentage. Each signature
coordinate is posted under its value. Two linked documents agree in at least
``min_matches`` coordinates, except with a chance below one in a million, so
they meet under at least one of the rarest coordinates of each (prefix
filter); all other postings are skipped, and the matches of the pairs that
did meet are then counted on the signatures. Surviving pairs are confirmed on
the full sets.

A posting list may hold a large share of all documents. Its members are first
compared with the most central one, which joins a group of copies in linear
work; lists with the same centre are treated as one. Only members left outside
the largest group are then compared with all others of the list. They are
dealt out in blocks; signatures are compared first, and full sets only where
they match. Each pair of blocks reports a spanning set of its links, so no link
is missed and pairs are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewise.llm.components import connected_components, linked_parts, stored
from latewise.llm.frames import map_texts
from latewise.llm.words import mixed, shingles
from latewise.session import new_run_folder

COORDINATES = 32
# Chance that a pair at the similarity limit agrees in too few coordinates.
MISS_CHANCE = 1e-6
_ROWS = 8192
# Documents on each side of a comparison: of full sets, and of signatures, which are much smaller.
BLOCK_ROWS = 512
SIGNATURE_ROWS = 4096


def min_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """The most matches that a pair at the limit reaches but for ``MISS_CHANCE``."""
    p, below = percent / 100, 0.0
    for t in range(coordinates + 1):
        below += comb(coordinates, t) * p**t * (1 - p) ** (coordinates - t)
        if below > MISS_CHANCE:
            return max(1, t)
    return coordinates


def signature(hashes: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """The smallest value of each coordinate's hash, mixed with its position."""
    seeds = mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))
    factors, offsets = seeds[:coordinates] | np.uint64(1), seeds[coordinates:]
    least = np.full(coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(hashes), _ROWS):
        block = hashes[start : start + _ROWS, None] * factors + offsets
        least = np.minimum(least, block.min(axis=0))
    return mixed(least + offsets).view(np.int64)


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature) per row; the last two are null for empty sets."""

    def prepare():
        import xxhash

        def sketch(texts: list) -> dict[str, list]:
            found = [shingles(text, width) for text in texts]
            return {
                "n_shingles": [len(hashes) for hashes in found],
                "set_key": [xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None for hashes in found],
                "signature": [signature(hashes) if len(hashes) else None for hashes in found],
            }

        return sketch

    added = "n_shingles long, set_key binary, signature array<long>"
    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), added, prepare, ["doc_id"])


def shingle_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, members) with the sorted shingle hashes of the documents in ``wanted`` (node)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node", "left_semi")
    members = lambda texts: {"members": [shingles(text, width).tobytes() for text in texts]}
    return map_texts(texts, "members binary", lambda: members, ["node"])


def rare_postings(classes: DataFrame, needed: int) -> DataFrame:
    """(key, node, weight): each document under its rarest coordinates.

    ``weight`` sums how many documents share each of its coordinates; the
    most central document of a group of copies has the largest.
    """
    postings = classes.select("node", F.explode("signature").alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    by_node = (
        postings.join(shared, "key")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("weight"))
        .where(F.size("keys") >= needed)
    )
    return by_node.select(
        F.explode(F.slice("keys.key", F.lit(1), F.size("keys") - needed + 1)).alias("key"), "node", "weight"
    )


def likely_pairs(pairs: DataFrame, classes: DataFrame, percent: int, needed: int) -> DataFrame:
    """The ``pairs`` (a, b) that agree in enough coordinates, of sets whose sizes allow the overlap."""
    side = lambda name: classes.select(
        F.col("node").alias(name), F.col("signature").alias(f"s_{name}"), F.col("n_shingles").alias(f"n_{name}")
    )
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(F.size(F.array_intersect("s_a", "s_b")) >= needed)
        .select("a", "b")
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose ``sets`` overlap by ``percent``."""

    def linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for one, other in zip(frame["members_a"], frame["members_b"]):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                x, y = (x, y) if len(x) <= len(y) else (y, x)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield frame.loc[keep, ["a", "b"]]

    members = lambda name: sets.select(F.col("node").alias(name), F.col("members").alias(f"members_{name}"))
    return pairs.join(members("a"), "a").join(members("b"), "b").mapInPandas(linked, "a long, b long")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``left`` shares with each set of ``right``."""
    sizes = [len(x) for x in [*left, *right]]
    _, column, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)[times[column] > 1]
    column = column[times[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + _ROWS + 1, _ROWS))
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        if end > start:
            has = np.zeros((len(sizes), _ROWS), dtype=np.float32)
            has[row[start:end], column[start:end] - number * _ROWS] = 1
            shared += has[: len(left)] @ has[len(left) :].T
    return shared


def _likely(guests: pd.DataFrame, home: pd.DataFrame, percent: int, needed: int) -> np.ndarray:
    """Which documents of ``guests`` and ``home`` may be linked, by their signatures and sizes."""
    g, h = np.stack(guests["signature"]), np.stack(home["signature"])
    matches = sum((g[:, i, None] == h[:, i]).astype(np.int16) for i in range(g.shape[1]))
    g, h = guests["n_shingles"].to_numpy()[:, None], home["n_shingles"].to_numpy()
    alike = 100 * np.minimum(g, h) >= percent * np.maximum(g, h)
    return (matches >= needed) & alike & (guests["node"].to_numpy()[:, None] != home["node"].to_numpy())


def _likely_members(percent: int, needed: int):
    """The outsiders and members of a large block pair that may be linked, dealt out in pairs of small blocks."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sides = [frame[frame["outside"]], frame[~frame["outside"]]]
        parts = [[side.iloc[at : at + BLOCK_ROWS] for at in range(0, len(side), BLOCK_ROWS)] for side in sides]
        found = [frame.iloc[:0].assign(i=0, j=0)]
        for i, guests in enumerate(parts[0]):
            for j, home in enumerate(parts[1]):
                likely = _likely(guests, home, percent, needed)
                found += [guests[likely.any(1)].assign(i=i, j=j), home[likely.any(0)].assign(i=i, j=j)]
        return pd.concat(found)

    return compare


def _linked_blocks(percent: int, needed: int):
    """A link from each outsider and member of a block pair to the smallest document it reaches there."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        guests, home = frame[frame["outside"]], frame[~frame["outside"]]
        if not len(guests) or not len(home):
            return pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})
        likely = _likely(guests, home, percent, needed)
        g_sets, h_sets = ([np.frombuffer(m, np.uint64) for m in side["members"]] for side in (guests, home))
        shared = _overlaps(g_sets, h_sets).astype(np.int64)
        total = np.array([len(x) for x in g_sets])[:, None] + np.array([len(x) for x in h_sets])
        linked = likely & (100 * shared >= percent * (total - shared))
        g, h = guests["node"].to_numpy(), home["node"].to_numpy()
        nodes, parts = np.concatenate([g, h]), np.concatenate(linked_parts(linked, g, h))
        return pd.DataFrame({"a": nodes[nodes != parts], "b": parts[nodes != parts]})

    return compare


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its near-duplicate component.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable
    by links, itself included) and kept (doc_id = component_id). Shingles are
    runs of ``width`` words. A text without words, or a missing one, is linked
    with nothing. Rows that repeat a doc_id are one document and get the same
    component. A row without doc_id links nothing: its component_id is null
    and it is kept. Other columns of ``docs`` are ignored.
    """
    folder = new_run_folder(docs.sparkSession, "near-duplicates")
    needed = min_matches(percent)
    rows = stored(sketches(docs, width), f"{folder}/sketches")
    classes = stored(
        rows.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")
        ),
        f"{folder}/classes",
    )
    postings = stored(rare_postings(classes, needed), f"{folder}/postings")
    centres = postings.groupBy("key").agg(
        F.max(F.struct("weight", "node"))["node"].alias("centre"), F.count("*").alias("n")
    ).where("n > 1").select("key", "centre")
    lists = stored(postings.join(centres, "key").where("node <> centre").select("centre", "node").distinct(), f"{folder}/lists")
    # Full sets are made and moved only for documents whose signatures may match.
    nearest = lists.select(F.col("centre").alias("a"), F.col("node").alias("b"))
    likely = stored(likely_pairs(nearest, classes, percent, needed), f"{folder}/likely")
    # The wanted documents are listed in a table, whose size lets the planner leave the texts where they are.
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), f"{folder}/wanted")
    sets = stored(shingle_sets(docs, wanted, width), f"{folder}/sets")
    first = stored(confirmed(likely, sets, percent), f"{folder}/first")

    # What the centres did not join: documents outside the largest group of their list.
    groups = connected_components(first).withColumnRenamed("root", "part")
    grouped = stored(
        lists.join(groups, "node", "left").select("centre", "node", F.coalesce("part", "node").alias("part")), f"{folder}/grouped"
    )
    largest = (
        grouped.groupBy("centre", "part")
        .agg(F.count("*").alias("n"))
        .groupBy("centre")
        .agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select(
            "centre", F.col("top.part").alias("largest"), F.ceil(F.col("n") / SIGNATURE_ROWS).alias("blocks"),
            F.ceil((F.col("n") - F.col("top.n")) / SIGNATURE_ROWS).alias("outside_blocks"),
        )
    )
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    block = lambda count: F.array(F.pmod(F.xxhash64("node"), F.col(count)))
    dealt = (
        grouped.join(largest, "centre")
        .withColumn("outside", F.explode(F.when(F.col("part") != F.col("largest"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
        .withColumn("block", F.explode(F.when(F.col("outside"), every("blocks")).otherwise(block("blocks"))))
        .withColumn("outside_block", F.explode(F.when(F.col("outside"), block("outside_blocks")).otherwise(every("outside_blocks"))))
        .select("centre", "block", "outside_block", "outside", "node")
    )
    block_pair = "centre long, block long, outside_block long, outside boolean, node long, n_shingles long, signature array<long>"
    members = stored(
        dealt.join(classes.select("node", "n_shingles", "signature"), "node")
        .select(*(field.split()[0] for field in block_pair.split(", ")))
        .groupBy("centre", "block", "outside_block")
        .applyInPandas(_likely_members(percent, needed), f"{block_pair}, i long, j long"),
        f"{folder}/members",
    )
    wanted = stored(members.select("node").distinct(), f"{folder}/wanted_members")
    sets = stored(shingle_sets(docs, wanted, width), f"{folder}/member_sets")
    second = stored(
        members.join(sets, "node")
        .groupBy("centre", "block", "outside_block", "i", "j")
        .applyInPandas(_linked_blocks(percent, needed), "a long, b long"),
        f"{folder}/second",
    )
    repeated = rows.where("doc_id is not null and set_key is not null").join(
        classes.select("set_key", "node"), "set_key"
    )
    links = first.union(second).union(
        # Rows that repeat a doc_id may belong to several classes, which it joins.
        repeated.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("a", "b")
    )
    roots = connected_components(links)
    names = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    of_class = classes.select("set_key", "node").join(roots.join(names, "root"), "node", "left").select(
        "set_key", F.coalesce("component_id", "node").alias("component_id")
    )
    return rows.join(of_class, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
