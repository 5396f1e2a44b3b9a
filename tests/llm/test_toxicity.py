"""Ordered grades learned from made-up texts, and held-out accuracy on the given tables."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tillroll.llm.toxicity import fit_toxicity, toxicity_scores


def test_severity_follows_the_grades(spark, documents):
    # Made-up words stand for mild and strong insults.
    rng = random.Random(6)
    texts, grades = [], []
    for i in range(1200):
        grade = rng.choice([0, 0, 1, 2, 3])
        words = [f"word{rng.randint(0, 300)}" for _ in range(rng.randint(3, 60))] + ["Grr", "grrr"][:1] * (grade == 1) + ["boo", "boo!"] * (grade == 2) + ["boo", "grr", "zapped"] * (grade == 3)
        rng.shuffle(words)
        texts.append(" ".join(words))
        grades.append((i, grade))
    docs = documents(texts + [None, ""])
    model = fit_toxicity(docs, "doc_id", "text", spark.createDataFrame(grades[:900], "doc_id long, grade int"), "grade")
    got = {r["id"]: r for r in toxicity_scores(docs, "doc_id", "text", model).collect()}
    held = [(got[i]["severity"], got[i]["grade"], g) for i, g in grades[900:]]
    assert sum(round(s) == g for s, _, g in held) / len(held) > 0.9
    assert all((s > 0.5) == (g > 0) for s, _, g in held)
    assert not got[1200]["toxic"] and not got[1201]["toxic"] and len(got) == 1202


def test_held_out_accuracy(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(source, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_toxicity(docs, "doc_id", "text", labels.where("doc_id % 4 <> 1"), "toxic")
    held = labels.where("doc_id % 4 = 1").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    got = toxicity_scores(docs, "doc_id", "text", model).join(held, "id").toPandas()
    # Some insults of the smaller languages occur in held-out texts only.
    assert got[got["label"] == 1]["toxic"].mean() > 0.88
    assert got[got["label"] == 0]["toxic"].mean() < 0.01


def test_without_grades_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = fit_toxicity(documents(["a"]), "doc_id", "text", none, "grade")
    assert [(r["severity"], r["toxic"]) for r in toxicity_scores(documents(["a"]), "doc_id", "text", model).collect()] == [(0.0, False)]
    assert toxicity_scores(documents([]), "doc_id", "text", model).count() == 0
