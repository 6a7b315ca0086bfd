"""The prefix tree of a set of conversations.

Conversations that begin with the same turns share a path from the root. A
conversation becomes a sequence of turn keys; equal sequences are combined
first, so a conversation with very many copies is one row. The distinct
sequences are sorted and dealt into ranges. Each range builds a ternary search
tree over its turns, numbered by a dictionary of its own; sequences go in
median first, which keeps the tree balanced. An iterative traversal sums up
members, leaves and savings. Only nodes on the border of two ranges exist in
both, and their sums are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewise.llm.components import stored
from latewise.session import new_run_folder

# Distinct sequences in one range.
RANGE_ROWS = 50_000
_KEY = 32
_NODES = (
    "node_key string, parent_key string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)


class TurnTree:
    """A ternary search tree over sequences of turn numbers. Node 0 is the root; -1 stands for no node.

    ``lower`` and ``higher`` lead to other turns at the same place, ``inner`` to the turns after this one.
    """

    def __init__(self):
        self.turn, self.lower, self.higher, self.inner = [-1], [-1], [-1], [-1]

    def insert(self, turns: list[int]) -> list[int]:
        """The nodes of ``turns``, root first; new ones are added."""
        path = [0]
        for turn in turns:
            link, place = self.inner, path[-1]
            while (at := link[place]) >= 0 and self.turn[at] != turn:
                link, place = (self.lower if turn < self.turn[at] else self.higher), at
            if at < 0:
                at = link[place] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, -1), (self.higher, -1), (self.inner, -1)):
                    column.append(value)
            path.append(at)
        return path

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """(node, parent, depth) of all nodes but the root, parents before their children."""
        waiting = [(self.inner[0], 0, 1)]
        while waiting:
            at, parent, depth = waiting.pop()
            if at >= 0:
                yield at, parent, depth
                waiting += [(self.lower[at], parent, depth), (self.higher[at], parent, depth), (self.inner[at], at, depth + 1)]


def _median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each stretch before its halves."""
    waiting = [(0, n)]
    while waiting:
        start, end = waiting.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            waiting += [(start, middle), (middle + 1, end)]


def _range_nodes(frame: pd.DataFrame) -> pd.DataFrame:
    """The tree nodes of one range. Those that another range may have too carry a key."""
    frame = frame.sort_values("path", ignore_index=True)
    keys = [[path[i : i + _KEY] for i in range(0, len(path), _KEY)] for path in frame["path"]]
    number = {key: i for i, key in enumerate(sorted({key for path in keys for key in path}))}
    tree, paths = TurnTree(), {}
    members, first, size, ends = [0], [None], [0], {}
    for row in _median_first(len(frame)):
        path = tree.insert([number[key] for key in keys[row]])
        new = len(tree.turn) - len(members)
        members += [0] * new
        first += [None] * new
        size += [0] * new
        n, conv_id = int(frame["n"][row]), int(frame["conv_id"][row])
        for at, length in zip(path, [0, *frame["sizes"][row]]):
            members[at] += n
            first[at] = conv_id if first[at] is None else min(first[at], conv_id)
            size[at] = int(length)
        ends[path[-1]] = frame["ends_sha256"][row]
        if row in (0, len(frame) - 1):
            paths[row] = path
    # Nodes that the range before has too (-1: there is none), and those that the next range goes on with.
    earlier = set(paths[0][: int(frame["shared_before"][0]) + 1])
    later = set(paths[len(frame) - 1][: int(frame["shared_after"][0]) + 1])
    names = {0: "root"}
    for row, path in paths.items():
        digest = hashlib.sha256()
        for at, key in zip(path[1:], keys[row]):
            digest.update(key.encode())
            if at in earlier or at in later:
                names[at] = digest.hexdigest()
    order = [(0, -1, 0), *tree.walk()]
    children, leaves = [0] * len(members), [0] * len(members)
    # A node that several ranges have counts as new in the first of them only.
    saved = [(n - (at not in earlier)) * length for at, (n, length) in enumerate(zip(members, size))]
    for at, parent, _ in reversed(order):
        leaves[at] += tree.inner[at] < 0 and at not in later
        if parent >= 0:
            children[parent] += at not in earlier
            leaves[parent] += leaves[at]
            saved[parent] += saved[at]
    rows = [
        (names.get(at), names.get(parent), depth, first[at], None if parent in names or parent < 0 else first[parent],
         members[at], children[at], leaves[at], saved[at], ends.get(at))
        for at, parent, depth in order
    ]
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in _NODES.split(", ")])
    return frame.astype({"parent_conv_id": "Int64"})


def _combined(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: its conversations' number, smallest id and the digest of their ids.

    The ids of a sequence are read in order as a stream, so their number does not matter.
    """

    def combine(batches: Iterator) -> Iterator:
        import pyarrow as pa

        path, sizes, n, least, digest = None, None, 0, None, None
        names = ["path", "sizes", "n", "conv_id", "ends_sha256"]
        types = [pa.string(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

        for batch in batches:
            done = []
            for at, (next_path, conv_id) in enumerate(zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())):
                if next_path != path:
                    if path is not None:
                        done.append((path, sizes, n, least, digest.hexdigest()))
                    path, sizes, n, least = next_path, batch["sizes"][at].as_py(), 0, conv_id
                    digest = hashlib.sha256()
                digest.update(f",{conv_id}".encode() if n else str(conv_id).encode())
                n += 1
            yield batch_of(done)
        if path is not None:
            yield batch_of([(path, sizes, n, least, digest.hexdigest())])

    return sequences.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        combine, "path string, sizes array<long>, n long, conv_id long, ends_sha256 string"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, range_rows: int = RANGE_ROWS) -> DataFrame:
    """One row per node of the prefix tree of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for the conversations (members) that begin with
    the same d turns: equal roles and texts, missing ones being empty. Turns
    are ordered by ``turn``, missing numbers first and equal ones by a digest
    of their content. ``conversations`` (conv_id) names those to include even
    if they have no turns. Rows without conv_id are ignored; without any
    conversation there are no nodes. The keys of one conversation's turns must
    fit in a task's memory (32 bytes each).

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's;
    null for the root), n_convs (members), n_children, n_leaves (childless
    nodes from here on), saved_tokens (code points not stored again because
    members share turns, from here on) and ends_sha256 (digest of the ids of
    members that end here, in order and joined by commas).
    """
    folder = new_run_folder(turns.sparkSession, "conversations")
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.left(F.sha2(F.concat_ws(":", F.length(role), role, text).cast("binary"), 256), F.lit(_KEY))
    turn = F.struct(F.col("turn"), key.alias("key"), F.char_length(text).cast("long").alias("size"))
    sequences = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.array_join("turns.key", "").alias("path"), F.col("turns.size").alias("sizes"))
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        sequences = named.join(sequences, "conv_id", "full").select(
            "conv_id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")
        )
    distinct = stored(_combined(sequences), f"{folder}/distinct")
    ranges = max(1, ceil(distinct.count() / range_rows))
    ranged = stored(distinct.repartitionByRange(ranges, "path").withColumn("range", F.spark_partition_id()), f"{folder}/ranged")

    # One row per range: how many first turns it shares with the ranges beside it.
    def shared(one: str, other: str):
        depth = (F.least(F.length(one), F.length(other)) / _KEY).cast("int")
        same = F.filter(F.sequence(F.lit(0), depth), lambda d: F.left(F.col(one), d * _KEY) == F.left(F.col(other), d * _KEY))
        return F.coalesce(F.array_max(same), F.lit(-1))

    beside = Window.orderBy("range")
    borders = (
        ranged.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
        .select("range", "first", "last", F.lag("last").over(beside).alias("before"), F.lead("first").over(beside).alias("after"))
        .select("range", shared("first", "before").alias("shared_before"), shared("last", "after").alias("shared_after"))
    )
    nodes = stored(
        ranged.join(F.broadcast(borders), "range").groupBy("range").applyInPandas(_range_nodes, _NODES), f"{folder}/nodes"
    )
    merged = stored(
        nodes.where("node_key is not null").groupBy("node_key").agg(
            *(F.max(name).alias(name) for name in ("parent_key", "depth")), F.min("conv_id").alias("conv_id"),
            F.max("parent_conv_id").alias("parent_conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
            F.max("ends_sha256").alias("ends_sha256"),
        ),
        f"{folder}/merged",
    )
    every = nodes.where("node_key is null").unionByName(merged)
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    below = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("merged_parent"))
    return every.where("parent_key is null").unionByName(below.drop("merged_parent")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
