"""Links of vectors of any length, near the limit and in odd tables."""

import numpy as np
import pytest

from pumpline.llm import binary_codes

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("size", [2, 8, 16, 32, 768])
def test_links_near_the_limit_are_found(spark, size):
    rng = np.random.default_rng(size)
    base, side = rng.normal(size=(2, 300, size))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.98, 0.985, (300, 1))
    x = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * side])
    near = x @ x.T >= 0.98
    np.fill_diagonal(near, False)
    found = binary_codes.near_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], SCHEMA)).collect()
    links = np.array([r.n_links for r in sorted(found)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum()


@pytest.mark.parametrize("n", [0, 1, 3])
def test_tables_of_one_vector(spark, n):
    found = binary_codes.near_vectors(spark.createDataFrame([(i, [1.0, 2.0, 0.5], 1) for i in range(n)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(i, n - 1, 0) for i in range(n)]
