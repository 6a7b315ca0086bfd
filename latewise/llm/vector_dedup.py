"""Near-duplicate vectors by an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each with a codebook
of its own; a pair of codewords is a cell of the product grid. Each vector
visits the cells nearest to it, in the order of the summed distances of the
two halves (multi-sequence order), until the chance of having passed a vector
at the similarity limit reaches the target recall. How far that is, is
measured with random vectors at exactly the limit, so it needs no labelled
pairs and holds for all closer ones too. The pairs that meet in a cell are
then verified in double precision.

Equal vectors are joined to one before the search. The members and visitors of
a cell are dealt out in blocks, so a dense cell is compared by many tasks; a
block pair reports link counts and a spanning set of its links, never all of
its pairs. Vectors are copied to their cells a few at a time, so a task's memory
does not depend on how many cells a vector visits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewise.llm.components import connected_components, linked_parts, stored
from latewise.session import new_run_folder

# The codebooks are fitted on about this many vectors at most.
SAMPLE_ROWS = 20_000
# The grid has about one cell for so many vectors, up to MAX_CODEWORDS squared. Comparing a
# vector with so many others costs about as much as copying it to one more cell.
ROWS_PER_CELL = 2_048
MAX_CODEWORDS = 1_024
TARGET_RECALL = 0.999
# Components of the vectors on either side of a block, and cosines that a task holds at once.
BLOCK_VALUES = 1 << 19
_COSINES = 1 << 22
# Vectors that are copied to their cells at once.
_PLACED_ROWS = 128


def unit_rows(column) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, scaled to length one in double precision."""
    rows = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.maximum((half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1), 0)


def _fit_book(half: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """A k-means codebook of at most ``size`` codewords."""
    distinct = np.unique(half, axis=0)
    book = distinct[rng.choice(len(distinct), min(size, len(distinct)), replace=False)]
    for _ in range(8):
        nearest = _distances(half, book).argmin(1)
        counts = np.bincount(nearest, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, half)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


@dataclass
class MultiIndex:
    """Two codebooks, and how much farther than the nearest cell a visit goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, min_cosine: float, recall: float) -> MultiIndex:
        rng = np.random.default_rng(7)
        cut = sample.shape[1] // 2
        index = cls((_fit_book(sample[:, :cut], codewords, rng), _fit_book(sample[:, cut:], codewords, rng)))
        rows = sample[rng.integers(0, len(sample), 10_000)]
        turn = rng.normal(size=rows.shape)
        turn -= (turn * rows).sum(1, keepdims=True) * rows
        turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        partners = min_cosine * rows + np.sqrt(max(0.0, 1 - min_cosine**2)) * turn
        near, cells = index.distances(rows), index.distances(partners)
        index.reach = float(
            np.quantile(sum(d[np.arange(len(d)), c.argmin(1)] - d.min(1) for d, c in zip(near, cells)), recall)
        )
        return index

    def distances(self, rows: np.ndarray) -> list[np.ndarray]:
        cut = rows.shape[1] // 2
        return [_distances(rows[:, :cut], self.books[0]), _distances(rows[:, cut:], self.books[1])]

    def visits(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The own cell of each row, and the cells it visits, nearest first."""
        one, two = (d - d.min(1, keepdims=True) for d in self.distances(rows))
        for a, b in zip(one, two):
            # Only codewords within reach can be part of a visited cell.
            i, j = np.argsort(a)[: (a <= self.reach).sum()], np.argsort(b)[: (b <= self.reach).sum()]
            total = a[i][:, None] + b[j]
            order = np.argsort(total, axis=None, kind="stable")[: (total <= self.reach).sum()]
            cells = (i[:, None] * len(b) + j).ravel()[order]
            yield int(a.argmin() * len(b) + b.argmin()), cells


def _places(index: MultiIndex, batches: Iterator) -> Iterator[tuple]:
    """Each vector as a member of its own cell and as a visitor of the cells from there on.

    Gives a few vectors at a time, with the vector's number, cell, visitor and at_home
    (whether the cell is its own) of each of their places. Of two cells only the lower one's
    vectors visit the other, so that a pair meets once.
    """
    for batch in (whole.slice(at, _PLACED_ROWS) for whole in batches for at in range(0, whole.num_rows, _PLACED_ROWS)):
        places = [
            (row, cell, visitor, cell == own)
            for row, (own, visited) in enumerate(index.visits(unit_rows(batch["v"])))
            for cell, visitor in [(own, False), (own, True), *((c, True) for c in visited[visited > own].tolist())]
        ]
        yield batch, *(np.array(column) for column in zip(*places))


def _placed(index: MultiIndex):
    """The vectors copied to all their places."""

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch, row, cell, visitor, at_home in _places(index, batches):
            copies = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*copies.columns, pa.array(cell), pa.array(visitor), pa.array(at_home)],
                [*batch.schema.names, "cell", "visitor", "at_home"],
            )

    return place


def _counted(index: MultiIndex):
    """How many members and visitors each cell has."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        counts = np.zeros((2, len(index.books[0]) * len(index.books[1])), np.int64)
        for _, _, cell, visitor, _ in _places(index, batches):
            np.add.at(counts, (visitor.astype(int), cell), 1)
        met = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(met), *(pa.array(c[met]) for c in counts)], ["cell", "home", "guests"])

    return count


def _compared(min_cosine: float):
    """Links between the visitors and members of a block: counts, and one link to the smallest id reached."""

    def compare(table):
        import pyarrow as pa
        import pyarrow.compute as pc

        visitor = table["visitor"]
        home, guests = table.filter(pc.invert(visitor)), table.filter(visitor)
        out = [np.empty((3, 0), dtype=np.int64)]
        if len(home) and len(guests):
            units, home_ids, home_copies = unit_rows(home["v"].combine_chunks()), *(home[c].to_numpy() for c in ("node", "copies"))
            step = max(1, _COSINES // len(home))
            for some in (guests.slice(at, step) for at in range(0, len(guests), step)):
                linked = unit_rows(some["v"].combine_chunks()) @ units.T >= min_cosine
                g, copies = some["node"].to_numpy(), some["copies"].to_numpy()
                # Vectors of one cell meet from both sides: the smaller id counts as the visitor.
                linked &= ~some["at_home"].to_numpy()[:, None] | (g[:, None] < home_ids)
                i, j = linked.any(1), linked.any(0)
                if i.any():
                    linked, g, h = linked[i][:, j], g[i], home_ids[j]
                    g_part, h_part = linked_parts(linked, g, h)
                    out.append(np.stack([g, linked @ home_copies[j], g_part]))
                    out.append(np.stack([h, linked.T @ copies[i], h_part]))
        return pa.table(dict(zip(["node", "n_links", "other"], np.concatenate(out, axis=1))))

    return compare


def _links(classes: DataFrame, n: int, length: int, min_cosine: float, recall: float, path: str) -> DataFrame:
    """(node, n_links, other) for the links among ``n`` distinct vectors of ``length``, stored in ``path``."""
    share = min(1.0, SAMPLE_ROWS / n)
    sample = classes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < max(1, int(share * 1_000_000)))
    fitted_on = sample.select("v").toArrow()["v"]
    fitted_on = fitted_on if len(fitted_on) else classes.select("v").limit(1_000).toArrow()["v"]
    codewords = int(np.clip(np.sqrt(n / ROWS_PER_CELL), 1, MAX_CODEWORDS))
    index = MultiIndex.fit(unit_rows(fitted_on.combine_chunks()), codewords, min_cosine, recall)
    block_rows = max(1, BLOCK_VALUES // length)
    # At most one row for each cell of the grid.
    blocks = classes.select("v").mapInArrow(_counted(index), "cell long, home long, guests long").groupBy("cell").agg(
        *(F.ceil(F.sum(side) / block_rows).alias(side) for side in ("home", "guests"))
    ).where("home > 0")
    schema = StructType([*classes.schema.fields]).add("cell", "long").add("visitor", "boolean").add("at_home", "boolean")
    block = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    dealt = (
        classes.mapInArrow(_placed(index), schema)
        .join(F.broadcast(blocks), "cell")
        .withColumn("home_block", F.explode(F.when(F.col("visitor"), every("home")).otherwise(F.array(block("home")))))
        .withColumn("guest_block", F.explode(F.when(F.col("visitor"), F.array(block("guests"))).otherwise(every("guests"))))
    )
    return stored(
        dealt.groupBy("cell", "home_block", "guest_block").applyInArrow(
            _compared(min_cosine), "node long, n_links long, other long"
        ),
        path,
    )


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.95,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per row of ``vectors``: how many others it links to, and its component.

    Returns the id column, n_links (other rows with a cosine of at least
    ``min_cosine``), component_id (the smallest id reachable by links, itself
    included) and kept (id = component_id). A vector that is null, zero, empty
    or holds null or non-finite components links with nothing; so does one that
    has no id (its component_id is null and it is kept). Vectors of different
    lengths are not linked. Rows that repeat an id share their links. Other
    columns are ignored.
    """
    folder = new_run_folder(vectors.sparkSession, "near-vectors")
    v = F.col(vector_column)
    usable = (
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    )
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable, v).alias("v"))
    comparable = rows.where("id is not null and v is not null")
    classes = stored(
        comparable.groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        f"{folder}/classes",
    )
    # Only vectors of one length can be compared, so each length has an index of its own.
    sizes = classes.groupBy(F.size("v").alias("length")).count().where("count > 1").orderBy("length").collect()
    found = classes.where("false").selectExpr("node", "copies as n_links", "node as other")
    for length, n in sizes:
        links = _links(classes.where(F.size("v") == length), n, length, min_cosine, recall, f"{folder}/found{length}")
        found = found.union(links)
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    of_class = (
        classes.join(found.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
        .join(roots.join(names, "root").select("node", "component"), "node", "left")
        .select(
            "v",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        rows.withColumn("v", F.when(F.col("id").isNotNull(), F.col("v")))
        .join(of_class, "v", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
