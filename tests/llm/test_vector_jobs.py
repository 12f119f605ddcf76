"""Vector operators against brute force, on small made-up vectors."""

import numpy as np
import pytest

from forkcast.llm.components import connected_components
from forkcast.llm.exact_search import top_k
from forkcast.llm.near_vectors import link_near_vectors


def test_top_k_equals_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.integers(-40, 40, (900, 48))
    vectors[100:140] = vectors[0]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    got = {}
    for x in top_k(rows.where("id % 50 = 0"), rows, 5, block_queries=7).collect():
        got[x["query_id"], x["rank"]] = (x["vec_id"], x["score"])
    for q in range(0, 900, 50):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, score[i]) for i in best]


def test_top_k_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    got = [tuple(x) for x in top_k(rows.where("id = 0"), rows).collect()]
    assert got == [(0, 1, 1, 11)]
    assert top_k(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.parametrize("complete", [True, False])
def test_links_of_near_vectors(spark, complete):
    r = np.random.default_rng(2)
    base = r.normal(size=(120, 32))
    vectors = np.concatenate([base, base[:60] + r.normal(size=(60, 32)) * 0.2, base[:20], base[:1] + r.normal(size=(80, 32)) * 0.25])
    label = np.arange(len(vectors)) % 2
    label[120:] = 0
    rows = [(i, int(x), v.tolist()) for i, (x, v) in enumerate(zip(label, vectors))]
    odd = [(900, 0, None), (901, 0, [0.0] * 32), (902, None, vectors[0].tolist()), (903, 0, [float("nan")] * 32)]
    data = spark.createDataFrame(rows + odd, "id long, label int, vector array<double>")
    got = {x["id"]: x for x in link_near_vectors(data, list_rows=20, block_rows=16, complete=complete).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    link = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.where(link, group, len(vectors)).min(1)
    links = np.array([got[i]["n_links"] for i in range(len(vectors))])
    if complete:
        assert (links == link.sum(1) - 1).all()
        assert [got[i]["component_id"] for i in range(len(vectors))] == group.tolist()
    else:
        assert (links <= link.sum(1) - 1).all() and links.sum() >= 0.9 * (link.sum() - len(vectors))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (900, 901, 902, 903))


def test_links_of_no_vectors(spark):
    assert link_near_vectors(spark.createDataFrame([], "id long, label int, vector array<float>")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({got[i] for i in range(41)}) == 1 and len({got[i] for i in range(100, 130)}) == 1
    assert got[0] != got[100]
