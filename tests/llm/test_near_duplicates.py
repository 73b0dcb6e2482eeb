"""Near-duplicate texts and vectors, and exact search, against brute force."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from cardwatch.llm import pivot_search, simhash, vector_dedup
from cardwatch.operators import components

TEXTS = "doc_id long, text string, fingerprint string"
VECTORS = "vec_id long, embedding array<float>, cell string"


def groups(count, linked):
    """The smallest reachable index of each item, by walking over all links."""
    found = list(range(count))
    for start in range(count):
        waiting = [start] if found[start] == start else []
        while waiting:
            at = waiting.pop()
            for other in range(count):
                if linked(at, other) and found[other] > start:
                    found[other] = start
                    waiting.append(other)
    return found


def plain_fingerprint(text):
    import re

    import xxhash

    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_rule():
    for text in (None, "", " \t\n", "one", "One TWO", "a b c", "É é A a b\x0bc d", "x y z x y z x y z", "ẞ " * 9 + "end"):
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_text_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "TREE_ROWS", block_rows)
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(["sun", "moon", "star", "sky", "sea", "rock"], 60)) for _ in range(8)]
    texts = [None, "", "  ", "word"] + base + [b + " end" for b in base for _ in range(2)] + [b.upper() for b in base]
    texts += [" ".join(b.split()[:-1] + [w]) for b in base for w in ("one", "two", "three")]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXTS).repartition(5)
    prints = [plain_fingerprint(t) for t in texts]
    want = groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    left = simhash.drop_near_duplicates(rows)
    assert left.columns == rows.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want))


def test_tree_finds_all_links_among_close_fingerprints():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 6, dtype=np.uint64)
    prints = np.array([c ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 2))) for c in centres for _ in range(40)])
    cell = np.sort(rng.integers(0, 3, len(prints)))
    want = groups(len(prints), lambda a, b: cell[a] == cell[b] and int(prints[a] ^ prints[b]).bit_count() <= 3)
    assert simhash.tree_links(cell, prints, 3).tolist() == want


def test_no_rows(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0
    assert vector_dedup.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0
    assert pivot_search.top_k(spark.createDataFrame([], VECTORS), "vec_id", "embedding", "true", 3).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 240)] + [(7, 7), (239, 5)]
    links = spark.createDataFrame(chain + star, "a long, b long")
    found = sorted(map(tuple, components.connected_components(links, "a", "b").collect()))
    assert found == [(5, 5)] + [(i, 100) for i in range(100, 161)] + [(i, 5) for i in range(200, 240)]


def test_links_of_one_large_group_are_spread_over_tasks(spark, monkeypatch):
    salted = Mock(wraps=components.salted_join)
    monkeypatch.setattr(components, "salted_join", salted)
    texts = spark.range(60).selectExpr("id AS doc_id", "concat('one two three four ', repeat('same words here ', 40), id) AS text")
    assert {r.component_id for r in simhash.near_duplicates(texts).collect()} == {0}
    assert salted.called
    salted.reset_mock()
    vectors = spark.range(60).selectExpr("id AS vec_id", "array(1D, id / 1000) AS embedding")
    assert {r.component_id for r in vector_dedup.near_duplicates(vectors).collect()} == {0}
    assert salted.called


def some_vectors():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    near = base[:15] + 0.05 * rng.normal(size=(15, 8))
    rows = np.concatenate([base, near, base[:5], 3 * base[:3]]).astype(np.float32).tolist()
    return rows + [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7]


@pytest.mark.parametrize(("block_rows", "cell_rows"), [(4096, 2048), (7, 10)])
def test_vector_groups_equal_brute_force(spark, monkeypatch, block_rows, cell_rows):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    vectors = some_vectors()
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], VECTORS).repartition(4)

    def linked(a, b):
        x, y = (np.array(vectors[i] if vectors[i] else [0] * 8, float) for i in (a, b))
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.9)

    want = groups(len(vectors), linked)
    # With the full slack no link can be missed.
    got = sorted(vector_dedup.near_duplicates(rows, slack=0.4473).collect())
    assert [r.component_id for r in got] == want
    assert [r.n_links for r in got] == [sum(linked(a, b) for b in range(len(vectors)) if b != a) for a in range(len(vectors))]
    assert [r.kept for r in got] == [r.vec_id == r.component_id for r in got]


def test_no_vector_link_is_lost_between_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 25)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1600, 4)) @ rng.normal(size=(4, 16))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for cosine in (0.9, 0.99):
        near = units @ units.T >= cosine
        got = sorted(vector_dedup.near_duplicates(rows, cosine=cosine).collect())
        assert [r.n_links for r in got] == (near.sum(axis=1) - 1).tolist()
        assert [r.component_id for r in got] == groups(len(vectors), lambda a, b: near[a, b])


def test_vectors_are_not_copied_to_each_cell_they_visit(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", 10)
    tables, materialize = [], vector_dedup.materialize
    monkeypatch.setattr(vector_dedup, "materialize", lambda df: tables.append(materialize(df)) or tables[-1])
    vectors = np.random.default_rng(4).normal(size=(300, 8)).tolist()
    vector_dedup.near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert [table.count() for table in tables if "v" in table.columns] == [300, 300]


def test_search_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "CANDIDATES", 50)
    monkeypatch.setattr(pivot_search, "QUERIES", 7)
    monkeypatch.setattr(pivot_search, "STEP", 8)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, size=(230, 5)).tolist() + [None, [1, None, 0, 0, 0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, v array<long>, pivots string")
    want = []
    for q in range(0, 230, 10):
        best = sorted((-int(np.dot(vectors[q], vectors[i])), i) for i in range(230) if i != q)[:5]
        want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, pivot_search.top_k(rows, "vec_id", "v", "vec_id % 10 = 0", 5).collect())) == want
    few = rows.where("vec_id < 3")
    assert pivot_search.top_k(few, "vec_id", "v", "vec_id = 0", 5).count() == 2


@pytest.mark.parametrize("outlier", [2**13, 256 * 10**6, 2**55])
def test_top_k_is_exact_with_one_large_component(spark, outlier):
    rng = np.random.default_rng(8)
    rows = [(i, [int(x) for x in rng.integers(-200, 200, 4)]) for i in range(60)] + [(60, [outlier, -3, 1, 7]), (61, [-outlier + 8, 5, 0, 0])]
    found = pivot_search.top_k(spark.createDataFrame(rows, "vec_id long, v array<long>"), "vec_id", "v", "vec_id % 10 = 0", 5).collect()
    clipped = lambda x: max(min(x, 2**63 - 1), 1 - 2**63)
    want = []
    for i, v in rows[::10]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)[:5]
        want += [(i, rank, j, clipped(-score)) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(600).selectExpr("(id * 7) % 601 AS a", "((id + 1) * 7) % 601 AS b")
    got = sorted(map(tuple, components.connected_components(chain, "a", "b").collect()))
    assert got == [(i, 0) for i in range(601)]
