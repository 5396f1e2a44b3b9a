"""Each stage of the corpus pipeline on small tables made up for the test, with null and repeated ids and columns of clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copies string, shard string, covered string"
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def _text(seed, words=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 5000)}" for _ in range(words))


@pytest.fixture()
def source(spark, tmp_path):
    """A folder with labels for ids from 0 to 99, and one benchmark item."""
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("item", _text("benchmark", 40))], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "r", "c", "h", "v") for i, t in texts], SCHEMA)


def _kept(df):
    assert df.columns == COLUMNS
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_duplicates_go_by_row(spark, source):
    same, other, third = _text(1), _text(2), _text(3)
    docs = _docs(spark, [(None, same), (None, same), (7, same), (7, other), (None, third), (None, None)])
    kept = _kept(pipeline.drop_near_duplicates(spark, docs, source))
    assert sorted(str(t) for _, t in kept) == sorted([same, other, third, "None"])
    assert (7, other) in kept and (None, third) in kept


def test_contaminated_text_goes_whatever_its_id(spark, source):
    leaked, clean = "so " + _text("benchmark", 40), _text(4)
    docs = _docs(spark, [(None, leaked), (5, leaked), (5, clean), (None, clean), (6, "")])
    assert _kept(pipeline.drop_benchmark_text(spark, docs, source)) == sorted([(5, clean), (None, clean), (6, "")], key=str)


def test_poor_text_goes(spark, source):
    good = lambda i: "The old house stood by the river, and people often came to see it. " * (3 + i % 5)
    bad = lambda i: "$$ buy!!! click >>> http://x " * (3 + i % 5)
    docs = _docs(spark, [(i, good(i) if i % 2 else bad(i)) for i in range(100)] + [(None, good(1)), (None, bad(1))])
    kept = _kept(pipeline.drop_poor_text(spark, docs, source))
    assert {t[:3] for _, t in kept} == {"The"} and len(kept) == 51


def test_mixing_repeats_rows_and_keeps_columns(spark, source):
    english = [(i, "the cat and the dog went with them to the water " * 5) for i in range(40)]
    german = [(40 + i, "der Hund und die Katze gingen nicht über das Wasser " * 5) for i in range(4)] + [(None, "das Haus und der Baum sind nicht schön " * 5)]
    docs = _docs(spark, english).unionByName(_docs(spark, german, "de"))
    kept = _kept(pipeline.mix_languages(spark, docs, source))
    share = lambda texts: sum(t.startswith("d") for _, t in texts) / len(texts)
    assert share(kept) > 1.5 * share([*english, *german]) and set(kept) <= {*english, *german}


def test_documents_without_ids_are_spread_over_shards(spark, source, monkeypatch):
    monkeypatch.setattr(pipeline, "SHARD_BYTES", 4000)
    texts = [(None if i % 2 else 1, _text(i)) for i in range(60)]
    got = pipeline.shard(spark, _docs(spark, texts), source).toPandas()
    assert sorted(got["text"]) == sorted(t for _, t in texts) and set(got.columns) == set(COLUMNS)
    sizes = got.groupby("shard")["text"].apply(lambda t: t.str.len().sum())
    assert len(sizes) > 3 and sizes.max() < 2 * sizes.min()
