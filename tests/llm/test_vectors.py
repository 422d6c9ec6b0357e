"""Vector searches against brute force, over several blocks of rows and queries."""

import numpy as np
import pytest

from blotter.llm.exact_search import top_products
from blotter.llm.nearest import nearest
from blotter.llm.vectors import block_count

SCHEMA = "vec_id long, embedding array<double>, label int, rank int"
ODD = [(10_000, None), (10_020, [None] * 8), (10_040, [float("nan")] * 8), (10_060, [float("inf")] * 8)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    v = rng.standard_normal((600, 8))
    v[5] = v[7] = v[9]  # ties
    return v


def rows(vectors):
    return [(i, [float(x) for x in v], 0, 0) for i, v in enumerate(vectors)] + [(i, v, 0, 0) for i, v in ODD]


def expected(v, query, k):
    scores = (v * v[query]).sum(axis=1)
    order = np.lexsort((np.arange(len(v)), -scores))
    return [(int(i), scores[i]) for i in order if i != query][:k]


@pytest.mark.parametrize("sizes", [(1000, 1000), (100, 100)])
def test_exact_search(table, vectors, sizes):
    found = top_products(table(rows(vectors), SCHEMA), every=20, sizes=sizes).collect()
    whole = np.floor(256 * vectors)
    for query in range(0, 600, 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(i, s) for _, i, s in own] == expected(whole, query, 5)
    assert len(found) == 30 * 5


@pytest.mark.parametrize("sizes", [(1000, 1000), (200, 200)])
def test_nearest_recall(table, vectors, sizes):
    found = nearest(table(rows(vectors), SCHEMA), every=20, k=10, sizes=sizes).collect()
    assert len(found) == 30 * 10
    hits = 0
    for query in range(0, 600, 20):
        hits += len({r.vec_id for r in found if r.query_id == query} & {i for i, _ in expected(vectors, query, 10)})
    assert hits >= 0.9 * 300


def test_nearest_recall_with_unequal_lengths(table):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((6000, 32))
    v *= rng.uniform(0.5, 1.5, (6000, 1)) / np.linalg.norm(v, axis=1, keepdims=True)
    v[11] *= 5 / np.linalg.norm(v[11])
    found = nearest(table([(i, x) for i, x in enumerate(v.tolist())], "vec_id long, embedding array<double>"), every=100, k=10).collect()
    hits = sum(len({r.vec_id for r in found if r.query_id == q} & {i for i, _ in expected(v, q, 10)}) for q in range(0, 6000, 100))
    assert len(found) == 600 and hits >= 0.9 * 600


def test_few_rows_and_none(table):
    two = table([(0, [1.0, 0.0], 0, 0), (1, [0.5, 0.0], 0, 0), (2, [0.0, 0.0], 0, 0)], SCHEMA)
    assert [(r.query_id, r.vec_id, r.score) for r in nearest(two, every=20).collect()] == [(0, 1, 0.5)]
    assert [(r.vec_id, r.score) for r in top_products(two, every=20).collect()] == [(1, 32768), (2, 0)]
    assert nearest(table([], SCHEMA), every=20).collect() == []
    assert top_products(table([], SCHEMA), every=20).collect() == []


@pytest.mark.parametrize("search", [nearest, top_products])
def test_repeated_query_row_keeps_all_places(table, vectors, search):
    own = rows(vectors)
    once = search(table(own, SCHEMA), every=20).where("query_id = 40").collect()
    twice = search(table([*own, own[40]], SCHEMA), every=20).where("query_id = 40").collect()
    assert sorted(once) == sorted(twice) and len({r.vec_id for r in twice}) == len(twice) == len(once)


def test_very_large_components(table):
    found = nearest(table([(0, [1e200, 0.0]), (1, [1e100, 1e90]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>"), every=20)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [1, 2]


def test_queries_are_copied_no_more_often_in_larger_tables():
    assert [block_count(n) for n in (0, 16_384, 1_000_000, 3_000_000, 6_000_000)] == [1, 1, 62, 64, 100]


def test_rows_are_shuffled_once(table, vectors):
    plan = top_products(table(rows(vectors), SCHEMA), every=20, sizes=(100, 100))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("explode(") == 1 and plan.index("explode(") > plan.index("Union")
