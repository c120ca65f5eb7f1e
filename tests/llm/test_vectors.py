"""The quantised vector join against all cosines."""

from __future__ import annotations

import numpy as np

from sellside.llm import vectors


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "ROWS_PER_LIST", 60)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[rng.integers(0, 20, 100)] + rng.normal(size=(100, 16)) * 0.2
    label = rng.integers(0, 2, 300)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    # Made-up faulty vectors: none of them may link.
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [1.0, None] * 8, 0), (304, x[0].tolist(), None), (305, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.similar_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= vectors.THRESHOLD) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(300))
    assert all(got[i].n_links <= near[i].sum() for i in range(300)) and found >= 0.9 * near.sum() > 0
    assert all(got[i].kept and got[i].n_links == 0 for i in range(300, 306))
    assert vectors.similar_vectors(df.where("false")).count() == 0


def test_vectors_of_each_length_link(spark):
    """Made-up vectors of two models: close ones of either length link, and lengths never mix."""
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), 0) for i in range(20)] + [(20, [1.0, 2.0, 3.0], 0), (21, [1.0, 2.0, 3.01], 0), (22, [-1.0, 2.0, 3.0], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got[20] == (1, 20) and got[21] == (1, 20) and got[22] == (0, 22)
