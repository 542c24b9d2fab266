"""Whitened embeddings against a plain decomposition of the whole matrix."""

import math

import numpy as np
import pytest

from slotwise.llm import queries, whitening

VECTORS = "vec_id long, vector array<double>, row long, whitened string"


def plain(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return np.abs(centred @ directions / np.sqrt(values)), values / np.trace(centred.T @ centred / len(vectors))


def test_components_match_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)     # many blocks, the last one part full
    vectors = np.random.default_rng(5).normal(3, [5, 3, 2, 1, 0.5], (203, 5))
    vectors[50:120] = vectors[50]
    rows = spark.createDataFrame([(i, v.tolist(), 0, "") for i, v in enumerate(vectors)], VECTORS).repartition(5)
    found = whitening.whiten(rows, 3).toPandas().sort_values("vec_id")
    wanted, explained = plain(vectors, 3)
    assert np.abs(np.abs(np.array(found.whitened.tolist())) - wanted).max() < 1e-9
    assert found.explained[0] == pytest.approx(explained) and found.identity_error[0] < 1e-9


def test_odd_vectors(spark):
    odd = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [3.0, 1.0]),
           (6, [3.0, 1.0]), (None, [0.0, 0.5]), (7, [1.0]), (8, [])]
    rows = spark.createDataFrame([(*r, 0, "") for r in odd], VECTORS)
    found = whitening.whiten(rows).collect()
    assert sorted(r.vec_id or 0 for r in found) == [0, 1, 6, 6] and {len(r.whitened) for r in found} == {2}
    equal = [r.whitened for r in found if r.vec_id == 6]
    assert equal[0] == equal[1] and found[0].n == 4
    same = whitening.whiten(rows.where("vec_id = 6")).collect()
    assert [r.whitened for r in same] == [[], []] and same[0].sums == [6.0, 2.0]
    assert whitening.whiten(rows.limit(0)).count() == 0


def test_stored_embeddings(spark, odd):
    found = queries.whitened_embeddings(spark, odd).toPandas()
    stored = [r.embedding for r in queries.table(spark, odd, "embeddings").collect()]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in stored
                  if v is not None and all(c is not None and math.isfinite(c) for c in v)])
    first = found[found.component == 1]
    assert sorted(first.deviation) == sorted(((len(x) * x - x.sum(0)) ** 2).sum(1))
    assert sorted(found.component.unique()) == list(range(1, 9)) and set(found.n) == {len(x)}
    assert np.abs(np.sort(first.whitened.abs()) - np.sort(plain(x, 1)[0][:, 0])).max() < 1e-8
