"""The whole pipeline on small tables with odd rows; all texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ("river stone market window garden letter winter summer island bridge copper silver forest meadow harbour village "
         "station library painter captain morning evening journey kitchen shoulder thunder blanket candle ribbon hammer").split()


def good(seed):
    pick = random.Random(seed)
    return " ".join(" ".join(pick.choices(WORDS, k=12)).capitalize() + "." for _ in range(12))


def bad(seed):
    pick = random.Random(seed)
    return " ".join(pick.choices(["CLICK!!!", "$$$", "buy", "NOW!!!", "###", "free"], k=60))


@pytest.fixture()
def write(spark, scratch):
    def tables(documents):
        labels = [(i, int(i % 3 != 0), 0) for i in range(300)]
        question = good(1000).split(". ")
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame([(1, " ".join(question)), (2, None), (3, "")], "item_id long, text string").write.parquet(
            f"{scratch}/benchmark.parquet")
        return scratch
    return tables


def test_stages_on_odd_rows(spark, write):
    rows = [(i, bad(i) if i % 3 == 0 else good(i), "en", "web", 1) for i in range(300)]
    rows += [(400, good(1), "en", "web", 1), (401, good(1000), "en", "web", 1), (1, good(1), "en", "web", 1),
             (402, good(402) + " Write to anna.miller@mail.example.org today.", "en", "web", 1),
             (403, None, None, None, None), (None, good(404), None, None, None), (405, "", "en", "web", 0)]
    folder = write(rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "mixture":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = {i for i in range(300) if i % 3}
    assert len(clean & set(kept["quality"])) > 0.95 * len(clean)
    assert len({i for i in range(300) if i % 3 == 0} & set(kept["quality"])) < 5
    assert kept["near duplicates"].count(1) + kept["near duplicates"].count(400) == 1
    assert 401 in kept["near duplicates"] and 401 not in kept["decontamination"]
    assert set(kept["mixture"]) <= set(kept["personal data"])
    assert docs.where(F.contains("text", F.lit("anna.miller"))).isEmpty()


def test_no_documents(spark, write):
    assert corpus_pipeline.run(spark, write([])).count() == 0
