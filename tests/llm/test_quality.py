"""The additive model on made-up features, and held-out accuracy on the given tables."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from tillroll.llm.quality import FEATURES, AdditiveModel, fit_quality, quality, text_features
from tillroll.llm.queries import document_quality


def test_learns_single_effects_and_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 4))
    y = ((x[:, 0] > 0.6) ^ ((x[:, 1] > 0.5) & (x[:, 2] > 0.5))).astype(float)
    model = AdditiveModel.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.93
    assert AdditiveModel.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]
    assert AdditiveModel.fit(x[:50], np.ones(50)).score(x[:2]).min() > 0.9


def test_features_of_made_up_texts():
    got = text_features(pa.array(["One two two", None, "", "!!!!"]))
    named = dict(zip(FEATURES, got[0]))
    assert named["capitals"] == 1 / 11 and named["distinct_words"] == 2 / 3 and named["same_as_last_word"] == 1 / 3 and named["word_length"] == 3
    assert not got[1].any() and not got[2].any() and got[3][FEATURES.index("symbols")] == 1


def test_held_out_accuracy(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    got = document_quality(spark, source).join(spark.read.parquet(os.path.join(source, "labels.parquet")), "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.97
    assert got["score"].between(0, 1).all()


def test_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([None, "", "x" * 100_000])
    model = fit_quality(docs, "doc_id", "text", labels, "quality")
    assert [r[0] for r in docs.select(quality("text", model)).collect()] == [0.5] * 3
    assert documents([]).select(quality("text", model)).collect() == []
