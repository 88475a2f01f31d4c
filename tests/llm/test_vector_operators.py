"""Vector operators on small made-up vectors, against brute force."""

import numpy as np
import pytest

from ledgerflow.llm import vector_dedup, vector_search
from ledgerflow.llm.components import components

SCHEMA = "vec_id bigint, embedding array<float>, rank string"


@pytest.fixture(scope="module")
def made_up_rows():
    """Invented vectors: a tight cluster, equal and scaled copies, and vectors that can't be compared."""
    chance = np.random.default_rng(8)
    free = chance.normal(size=(60, 16))
    cluster = free[0] + chance.normal(size=(40, 16)) * 0.25
    rows = np.concatenate([free, cluster, free[:3], free[3:5] * 7]).astype(np.float32).tolist()
    return [*rows, None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]


@pytest.fixture(scope="module")
def vectors(spark, made_up_rows):
    return spark.createDataFrame([(i, x, "clash") for i, x in enumerate(made_up_rows)], SCHEMA)


@pytest.mark.parametrize("tile", [1024, 7])
def test_near_vectors_equal_brute_force(spark, vectors, made_up_rows, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", tile)
    good = np.array(made_up_rows[:105], float)
    near = (lambda u: u @ u.T >= 0.9)(good / np.linalg.norm(good, axis=1)[:, None])
    root = np.arange(105)
    for _ in range(105):
        root = np.array([root[row].min() for row in near])
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_vectors(vectors).collect()}
    # Hashing may miss a link at the very threshold, never add one.
    assert all(found[i][0] <= near[i].sum() - 1 for i in range(105))
    assert sum(found[i][0] for i in range(105)) >= 0.97 * (near.sum() - 105)
    assert np.mean([found[i][1] == root[i] for i in range(105)]) > 0.97
    assert all(found[i] == (0, i) for i in range(105, 112))
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_top_matches_equal_brute_force(vectors, made_up_rows):
    whole = np.floor(1024 * np.array(made_up_rows[:105] + [[0.0] * 16], float)).astype(int)
    ids = [*range(105), 107]
    want = []
    for query in (0, 50, 100):
        scores = sorted((-int(whole[query] @ row), i) for i, row in zip(ids, whole) if i != query)[:10]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, found)) == want
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}
