"""Domain shares and mixing rates on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.mixing import DomainModel, fit_domains, mixing_rates


def _documents(documents):
    rng = random.Random(9)
    word = {"north": "abcdef", "south": "efghij", "west": "xyz"}
    kinds = [rng.choice(["north"] * 6 + ["south"] * 2 + ["west"]) for _ in range(600)]
    texts = [" ".join("".join(rng.choice(word[k]) for _ in range(5)) for _ in range(rng.randint(5, 200))) for k in kinds]
    return documents(texts + [None, "", " "]), kinds, texts


def test_expected_tokens_match_targets(spark, documents):
    docs, kinds, texts = _documents(documents)
    labels = spark.createDataFrame([(i, k) for i, k in enumerate(kinds[:200])] + [(200, None), (201, "elsewhere")], "doc_id long, domain string")
    domains = ["north", "south", "west"]
    model = fit_domains(docs, "doc_id", "text", labels, "domain", domains)
    got = mixing_rates(docs, "doc_id", "text", model, {"north": 2, "south": 1, "west": 1}).toPandas().sort_values("id")
    shares = np.stack(got["shares"])
    assert np.mean([domains[k] == d for k, d in zip(shares.argmax(1), kinds)]) > 0.97
    assert got["tokens"].tolist() == [len(t.split()) for t in texts] + [0, 0, 0]
    assert got["rate"].min() >= 0 and (got["copies"] - got["rate"]).abs().max() < 1
    tokens = (got["tokens"] * got["rate"]).to_numpy() @ shares
    assert tokens / tokens.sum() == pytest.approx([0.5, 0.25, 0.25], abs=0.002)


def test_rates_stay_at_zero_and_missing_domains_short(documents):
    docs, *_ = _documents(documents)
    model = DomainModel(["a", "b"], np.zeros((256, 2)), np.log([0.5, 0.5]))
    got = mixing_rates(docs, "doc_id", "text", model, {"a": 1}, tokens=100.0).toPandas()
    assert got["rate"].min() >= 0 and (got["tokens"] * got["rate"]).sum() == pytest.approx(100, rel=0.05)
    assert mixing_rates(documents([]), "doc_id", "text", model, {"a": 1, "b": 1}).count() == 0
