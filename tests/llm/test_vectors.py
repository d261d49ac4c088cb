"""Vector operators against brute force in double precision."""

from __future__ import annotations

import numpy as np

from wavecast.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_vectors() -> np.ndarray:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16))
    near = np.repeat(centres, 15, axis=0) + rng.normal(scale=0.35, size=(300, 16))
    return np.vstack([near, np.repeat(near[:1], 40, axis=0)]).astype(np.float32)


def frame(spark, rows):
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (None, [1.0] * 16, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)] + odd + [(3, rows[3].tolist(), 0)], SCHEMA)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    rows = made_vectors()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    while True:
        new = np.array([min([label[i], *label[linked[i]]]) for i in range(len(rows))])
        if (new == label).all():
            break
        label = new
    got = {r.vec_id: r for r in vectors.near_duplicates(frame(spark, rows)).collect()}
    assert len(got) == len(rows) + 4 and linked.any()
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    rows = made_vectors()
    table = frame(spark, rows)
    product = rows.astype(float) @ rows.astype(float).T
    got = vectors.nearest(table.where("vec_id % 20 = 0"), table).toPandas().sort_values(["query_id", "rank"])
    for q in range(0, len(rows), 20):
        order = [i for i in np.lexsort((np.arange(len(rows)), -product[q].round(12))) if i != q][:20]
        found = got[got.query_id == q]
        assert np.allclose(found.score, product[q][order]) and set(found.vec_id) <= set(range(len(rows)))
    assert set(got.query_id) == set(range(0, len(rows), 20))


def test_empty_tables_give_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vectors.near_duplicates(empty).count() == 0 and vectors.nearest(empty, empty).count() == 0
