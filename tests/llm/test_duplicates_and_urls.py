"""Duplicate search and URL rules, against brute force on small tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from latewise.llm import exact_dedup, minhash_dedup, url_rules, vector_dedup


def components(n, linked):
    """Smallest index reachable from each of ``n`` items."""
    part = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked[i][j] and part[j] < part[i]:
                    part[i], changed = part[j], True
    return part


@pytest.fixture(scope="module")
def copies():
    """Invented texts: groups of edited copies, exact copies, short, empty and missing ones."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = []
    for size in (40, 3, 2, 1, 1):
        base = [word() for _ in range(120)]
        for _ in range(size):
            changed = list(base)
            for _ in range(pick.randrange(8)):
                changed[pick.randrange(120)] = word()
            texts.append(" ".join(changed))
    return [*texts, texts[0].upper(), "one two", "One  Two", "one", "", None, " \n"]


def test_near_duplicates_equal_brute_force(spark, copies):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(copies)], "doc_id long, text string, n_shingles int")
    sets = []
    for text in copies:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    linked = [[bool(a) and 100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets]
    rows = minhash_dedup.near_duplicates(docs, width=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == components(len(copies), linked)
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = minhash_dedup.near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "c"), (2, "c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_exact_duplicates_survive_digest_collisions(spark):
    rows = [(1, "A b"), (2, "a B"), (3, "c"), (4, "É"), (5, "é"), (6, None), (7, ""), (None, "c"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for digest in (exact_dedup.sha256_text, lambda text: F.lit("same")):
        found = exact_dedup.exact_duplicates(docs, digest).collect()
        assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in found) == [
            (0, 3, 2), (1, 2, 2), (2, 2, 2), (3, 3, 2), (4, 4, 1), (5, 5, 1), (6, 7, 3), (7, 7, 3), (7, 7, 3),
        ]
        assert sum(r.kept for r in found) == 5
    assert exact_dedup.without_exact_duplicates(docs).count() == 5


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:20] + 0.07 * rng.normal(size=(20, 16)), base[:1], 3 * base[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert [found[i].component_id for i in range(len(vectors))] == components(len(vectors), linked)
    assert [found[i].n_links for i in range(len(vectors))] == (linked.sum(1) - 1).tolist()
    assert all((found[i].n_links, found[i].kept) == (0, True) for i in (900, 901, 902, 903, None))


@pytest.mark.parametrize("per_cell, block_values", [(8, 1 << 20), (60, 320)])
def test_near_vectors_meet_in_many_cells_and_blocks(spark, monkeypatch, per_cell, block_values):
    """Links across cells are found, however small the blocks in which a cell is compared."""
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", per_cell)
    monkeypatch.setattr(vector_dedup, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(vector_dedup, "_COSINES", 50)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:200] + 0.05 * rng.normal(size=(200, 16)), base[:1] + 0.02 * rng.normal(size=(60, 16))])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    rows = vector_dedup.near_vectors(table).orderBy("vec_id").collect()
    assert [r.component_id for r in rows] == components(len(vectors), linked)
    assert [r.n_links for r in rows] == (linked.sum(1) - 1).tolist()


def test_near_vectors_are_placed_a_few_at_a_time():
    """However many vectors arrive at once and however many cells each visits, few copies are held at once."""
    vectors = np.random.default_rng(3).normal(size=(3_000, 16))
    batch = pa.RecordBatch.from_arrays([pa.array(vectors.tolist())], ["v"])
    index = vector_dedup.MultiIndex.fit(vectors, 20, 0.95, 0.999)
    sizes = [placed.num_rows for placed in vector_dedup._placed(index)(iter([batch]))]
    assert sum(sizes) > 5 * len(vectors)
    assert max(sizes) < sum(sizes) / 15


def test_near_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0, 2.0], [0.0, 1.0, 0.0], [2.0, 0.0, 4.0], [1.0, 3.0], [1.0, 3.1], [2.0], [3.0], [1.0] * 5]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = vector_dedup.near_vectors(table).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in rows] == [(1, 0), (0, 1), (1, 0), (1, 3), (1, 3), (1, 5), (1, 5), (0, 7)]


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("", "/", "block")]
    urls = {
        "https://a.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://xnet/": ("xnet", "/", None, "allow"),
        "x://b.org/fr/#t": ("b.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    names = list(urls)
    table = spark.createDataFrame([(2**60 + i, url) for i, url in enumerate(names)] * 2, "page_id long, url string")
    rows = url_rules.judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(rows) == 2 * len(urls)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == urls[names[row.page_id - 2**60]]


@pytest.mark.parametrize("rows", [2, 7, 512])
def test_near_duplicates_in_small_blocks(spark, monkeypatch, rows):
    """Texts that share a passage fill long posting lists, whose blocks must find every link."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", rows)
    monkeypatch.setattr(minhash_dedup, "SIGNATURE_ROWS", 3 * rows)
    pick = random.Random(rows)
    shared, texts = [f"s{i}" for i in range(60)], []
    for group in range(25):
        own = [f"g{group}w{i}" for i in range(40)]
        texts += [" ".join([*shared, *own, *(f"x{pick.random()}" for _ in range(pick.randint(0, 3)))]) for _ in range(pick.randint(1, 4))]
    sets = [{tuple(t.split()[i : i + 3]) for i in range(len(t.split()) - 2)} for t in texts]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs, width=3, percent=85).collect()}
    assert [found[i] for i in range(len(texts))] == component
