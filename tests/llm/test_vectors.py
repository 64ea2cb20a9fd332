"""Top-k search and near-copy links of vectors against brute force."""

import numpy as np
import pytest

from subsight.llm.cap_filters import CapFilters, link_near_vectors
from subsight.llm.voronoi_join import best_products

SCHEMA = "vec_id bigint, v array<double>, score string"
#: Made up: vectors that no operator can compare.
UNUSABLE = [(901, None, "x"), (902, [1.0, None], "x"), (903, [float("nan")] * 8, "x"), (904, [float("inf")] * 8, "x")]


def _vectors(seed=1, n=300, width=8):
    random = np.random.default_rng(seed)
    rows = np.floor(random.normal(size=(n, width)) * 40)
    rows[100:200] = rows[100]  # a third of all rows are copies
    rows[250:280] = rows[250] * 4 + np.round(random.normal(size=(30, width)))  # near copies
    return rows


def test_best_products_match_brute_force(spark):
    v = _vectors()
    df = spark.createDataFrame([(i, x.tolist(), "own") for i, x in enumerate(v)] + UNUSABLE, SCHEMA)
    found = best_products(df.where("vec_id % 50 = 0"), df, "vec_id", "v").collect()
    expected = set()
    for q in range(0, len(v), 50):
        scores = v @ v[q]
        best = sorted((i for i in range(len(v)) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("rows, results", [([], 0), ([(0, [1.0, 2.0], "x")], 0), ([(0, [1.0], "x"), (0, [1.0], "x"), (3, [2.0, 1.0], "x")], 1)])
def test_best_products_of_few_rows(spark, rows, results):
    df = spark.createDataFrame(rows, SCHEMA)
    assert best_products(df.where("vec_id = 0"), df, "vec_id", "v").count() == results


@pytest.mark.parametrize("width, rows", [(64, 50_000), (64, 1_000_000), (8, 1_000_000), (3, 1000)])
def test_near_pairs_share_a_filter_however_many_rows(width, rows):
    random = np.random.default_rng(7)
    filters = CapFilters.plan(width, rows)
    v, other = random.normal(size=(2, 2000, len(filters.codes[0][0])))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    other -= (v * other).sum(1, keepdims=True) * v
    near = 0.9 * v + np.sqrt(0.19) * other / np.linalg.norm(other, axis=1, keepdims=True)
    found = [len(np.intersect1d(a, b)) > 0 for start in range(0, 2000, 100)
             for a, b in zip(filters.exceeded(v[start:start + 100]), filters.exceeded(near[start:start + 100]))]
    assert np.mean(found) >= 0.99


@pytest.mark.parametrize("width", [3, 8])
def test_near_vectors_match_brute_force(spark, width):
    v = _vectors(2, width=width)
    v[5] = 0
    df = spark.createDataFrame([(i, x.tolist(), "own") for i, x in enumerate(v)] + UNUSABLE, SCHEMA)
    found = {r["vec_id"]: r for r in link_near_vectors(df, "vec_id", "v").collect()}
    assert len(found) == len(v) + len(UNUSABLE)
    length = np.linalg.norm(v, axis=1)
    with np.errstate(invalid="ignore"):
        near = (v @ v.T) / length[:, None] / length >= 0.9
    np.fill_diagonal(near, False)
    assert [found[i]["n_links"] for i in range(len(v))] == near.sum(1).tolist()
    component = np.arange(len(v))
    for _ in range(len(v)):
        component = np.minimum(component, np.where(near, component, len(v)).min(1))
    assert [found[i]["component_id"] for i in range(len(v))] == component.tolist()
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert all(found[row[0]]["n_links"] == 0 and found[row[0]]["kept"] for row in UNUSABLE)


def test_near_vectors_of_an_empty_table(spark):
    assert link_near_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "v").count() == 0
