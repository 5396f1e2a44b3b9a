"""Nearest vectors against a plain double-precision ranking, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.nearest_vectors import nearest_vectors


@pytest.mark.parametrize("block_values", [1 << 20, 400])
def test_equals_plain_ranking(spark, block_values):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:180] = vectors[7]
    vectors[200:210] *= 1e6
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows += [(1000 + 10 * i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 8), (2000, [1.0, 2.0]), (2001, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    got = nearest_vectors(table, "id", "v", F.col("id") % 10 == 0, 20, block_values).collect()
    exact = vectors.astype(np.float64)
    want = {}
    for q in range(0, 300, 10):
        scores = (exact * exact[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        want |= {(q, k + 1): (i, scores[i]) for k, i in enumerate(order)}
    want[2000, 1] = (2001, 5.0)
    assert {(r["query_id"], r["rank"]): r["id"] for r in got} == {k: v[0] for k, v in want.items()}
    assert all(r["score"] == pytest.approx(want[r["query_id"], r["rank"]][1], rel=1e-12) for r in got)


def test_doubles_keep_their_precision(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0 + 1e-12, 1.0]), (3, [1e60, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    got = nearest_vectors(table, "id", "v", F.col("id") == 0).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in got] == [(3, 1e60), (2, 1.0 + 1e-12), (1, 1.0)]


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], "id long, v array<float>"), "id", "v", F.lit(True)).count() == 0
