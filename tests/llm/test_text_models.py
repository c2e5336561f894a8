"""Quality and toxicity models, judged on documents they haven't learned from. All texts are made up for the tests."""

import random

import pytest

from shelfmark.llm import quality, toxicity

WORDS = "river stone garden window letter morning paper market bridge summer teacher kitchen music village winter".split()
RUDE = ["grubwort", "snorfle", "blatherskunk"]  # invented insults


def prose(rng, rude=False):
    words = [rng.choice(WORDS) for _ in range(rng.randint(20, 80))]
    if rude:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words).capitalize() + "."


def junk(rng):
    return " ".join(rng.choice(["$$$", "#1", "CLICK", "%%", "WIN!!"]) for _ in range(rng.randint(20, 80)))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(400):
        good, toxic = i % 3 > 0, i % 4 == 0
        docs.append((i, prose(rng, toxic) if good else junk(rng)))
        labels.append((i, int(good), int(good and toxic)))
    docs += [(400, None), (401, ""), (None, "a stone"), (402, "river " * 30_000)]
    labels += [(None, 1, 0), (401, None, None), (999, 1, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("models")
    for name, table in zip(("documents", "labels"), tables, strict=True):
        table.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("report, label", [(quality.quality_report, 1), (toxicity.toxicity_report, 2)])
def test_held_out_documents_are_told_apart(spark, tables, folder, report, label):
    rows = report(spark, folder).collect()
    assert len(rows) == tables[0].count()
    assert all(0 <= r.score <= 1 for r in rows)
    truth = {r[0]: r[label] for r in tables[1].collect() if r[0] is not None and r[0] < 400}
    held_out = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held_out) > 50
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_toxic_words_are_located(spark, tables, folder):
    texts = {r.doc_id: r.text for r in tables[0].collect()}
    found = [texts[r.doc_id][s.start:s.end].lower() for r in toxicity.toxicity_report(spark, folder).collect() for s in r.spans]
    assert sum(w in RUDE for w in found) >= 0.95 * len(found) > 0


def test_only_good_documents_stay(spark, tables):
    docs, labels = tables
    kept = {r.doc_id for r in quality.drop_low_quality(docs, labels).collect()}
    good = {r.doc_id for r in labels.collect() if r.quality and r.doc_id is not None and r.doc_id < 400}
    assert len(kept & good) >= 0.95 * len(good)
    assert len(kept & set(range(400)) - good) <= 5


def test_models_without_documents(spark, tables):
    docs, labels = tables
    assert quality.drop_low_quality(docs.limit(0), labels).count() == 0
    model = toxicity.fit_toxicity_model(docs.limit(0), labels.limit(0))
    assert docs.select(toxicity.toxicity(docs.text, model).alias("t")).where("t.score < 0.5").count() == docs.count()
