import pytest
from pyspark.sql import functions as F

from shelfmark.llm import mixing

CELLS = [("web", "en", "a", 600), ("web", "de", "a", 100), ("book", "en", "b", 200), ("book", "de", "a", 50), ("web", "en", "b", 50)]
TARGETS = {"source": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"a": 0.7, "b": 0.3}}


def shares(spark, targets):
    return {m: spark.createDataFrame(list(t.items()), "value string, share double") for m, t in targets.items()}


def test_every_margin_meets_its_target(spark):
    cells = spark.createDataFrame(CELLS, "source string, lang string, topic string, tokens long")
    rows = mixing.rake(cells, shares(spark, TARGETS)).collect()
    assert len(rows) == len(CELLS)
    for margin, target in TARGETS.items():
        for value, share in target.items():
            assert sum(r.wanted for r in rows if r[margin] == value) == pytest.approx(1000 * share, rel=0.01)


def test_drawn_tokens_come_near_the_targets(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "web").otherwise("book").alias("source"),
        F.when(F.col("id") % 5 > 0, "en").otherwise("de").alias("lang"), F.lit("one two three four").alias("text"))
    rows = mixing.draw(docs, F.lit("general"), mixing.count_tokens(F.col("text")),
                       targets=shares(spark, {"source": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.7, "de": 0.3}})).collect()
    assert len(rows) == 6000
    drawn = [r for r in rows if r.sampled]
    total = sum(r.weight * r.tokens for r in drawn)
    assert total == pytest.approx(0.5 * 4 * 6000, rel=0.06)
    assert sum(r.weight * r.tokens for r in drawn if r.source == "book") / total == pytest.approx(0.5, abs=0.04)
    assert sum(r.weight * r.tokens for r in drawn if r.lang == "de") / total == pytest.approx(0.3, abs=0.04)
    # The rarest cell can't be drawn more than whole, so its documents count for more.
    assert all(r.probability == 1 or r.weight == 1 for r in rows)


def test_scripts_without_spaces_count_by_character(spark):
    sizes = {"one two": 2, "déjà vu\nça": 3, "今天天气很好。": 6, "今天 天气": 4, "Hello世界": 3, "世界Hello you": 4, "こんにちは": 5,
             "ที่นี่": 2, "안녕 하세요": 2, "𠀀𠀁": 2, "": 0}
    rows = spark.createDataFrame([(t,) for t in sizes], "text string").select("text", mixing.count_tokens(F.col("text")).alias("n"))
    assert {r.text: r.n for r in rows.collect()} == sizes


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, tokens string, row string, weight int"
    docs = spark.createDataFrame([(1, None, None, None, "x", "y", 1), (None, "", "web", None, None, None, None),
                                  (3, "a b", "web", "en", "x", "y", 2), (3, "a b", "web", "en", "x", "y", 2)], schema)
    drawn = mixing.sample_mixture(docs)
    assert drawn.columns == [*docs.columns, "sampling_weight"]
    assert sum(r.doc_id == 3 for r in drawn.collect()) in (0, 2)
    assert mixing.sample_mixture(docs.limit(0)).count() == 0
