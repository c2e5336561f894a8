import math

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import topics as tp


def test_top_topics_order_and_ties(spark):
    df = spark.createDataFrame([([0.1, 0.4, 0.4, 0.1, 0.0],), ([0.0] * 5,)], "s array<double>")
    rows = df.select(*tp.top_topics(F.col("s"))).collect()
    assert [rows[0][f"topic_{i}"]["cluster_id"] for i in (3, 2, 1, 0)] == [2, 1, 3, 0]
    assert [rows[1][f"topic_{i}"]["cluster_id"] for i in (3, 2, 1, 0)] == [4, 3, 2, 1]
    assert all(rows[1][f"topic_{i}"]["score"] == 0 for i in range(4))


def test_nth_lowest_and_labels(spark):
    df = spark.createDataFrame([([0.1, 0.4, 0.4, 0.1, 0.0],)], "s array<double>")
    labels = ["a", "b", "c", "d", "e"]
    row = df.select(tp.nth_lowest_topic(F.col("s"), labels, 3).alias("t"),
                    *tp.labelled_top_topics(F.col("s"), labels)).first()
    assert row["t"]["cluster_id"] == 1 and row["t"]["value"] == "b"
    assert row["topic_3"]["value"] == "c"


def test_vocabulary_ranks_by_count_then_term(spark):
    rows = spark.createDataFrame([(1, ["a"] * 10 + ["b"] * 9), (2, ["b"] * 9 + ["c"]), (3, ["d", "c"])],
                                 "row_id long, tokens array<string>")
    vocab = tp.build_vocabulary(rows, "tokens", 3).orderBy("term_id").collect()
    assert [(r["term"], r["tf"], r["df"]) for r in vocab] == [("b", 18, 2), ("a", 10, 1), ("c", 2, 2)]
    counts = tp.term_counts(rows, "tokens", ["row_id"], tp.build_vocabulary(rows, "tokens", 3), 10)
    assert {(r["row_id"], r["term"], r["count"]) for r in counts.collect()} == {(1, "a", 10)}


def test_resolve_terms(spark):
    vocab = spark.createDataFrame([(0, "x"), (1, "y"), (2, "z")], "term_id int, term string")
    ids = spark.createDataFrame([(0, 1, 2), (0, 2, 0)], "topic int, rank int, term_id int")
    assert tp.topic_words(tp.resolve_terms(ids, vocab)) == ["z x"]


@pytest.fixture(scope="module")
def small_model(spark):
    # Made-up documents drawn from two separate word groups.
    docs = []
    for i in range(60):
        words = ["river", "bridge", "harbour", "boat"] if i % 2 else ["poem", "verse", "novel", "author"]
        docs.append((i, [words[(i + j) % 4] for j in range(12)]))
    docs.append((60, ["unknown"]))
    rows = spark.createDataFrame(docs, "row_id long, tokens array<string>")
    vocab = tp.build_vocabulary(rows, "tokens", 100)
    vectors = tp.count_vectors(rows.where(F.col("row_id") < 60).unionByName(
        rows.where(F.col("row_id") == 60)), "tokens", tp.vocabulary_terms(vocab.where(F.col("term") != "unknown")), 1)
    model = tp.fit_lda(vectors, 2, 30, ["row_id"], seed=3, partitions=2)
    return rows, vocab, vectors, model


def test_lda_invariants(small_model):
    rows, vocab, vectors, model = small_model
    terms = tp.describe_topics(model, vocab, 4).collect()
    by_topic = {}
    for r in terms:
        by_topic.setdefault(r["topic"], []).append(r)
    assert set(by_topic) == {0, 1}
    for rs in by_topic.values():
        rs.sort(key=lambda r: r["rank"])
        weights = [r["weight"] for r in rs]
        assert weights == sorted(weights, reverse=True) and all(0 < w <= 1 for w in weights)
        assert len({r["term"] for r in rs}) == len(rs)
    mixes = tp.topic_distribution(model, vectors).select("row_id", "mixture").collect()
    for r in mixes:
        s = sum(r["mixture"])
        assert (r["row_id"] == 60 and s == 0) or abs(s - 1) < 1e-6


def test_lda_is_reproducible(small_model):
    rows, vocab, vectors, model = small_model
    again = tp.fit_lda(vectors, 2, 30, ["row_id"], seed=3, partitions=2)
    a = [r["weight"] for r in tp.describe_topics(model, vocab, 4).orderBy("topic", "rank").collect()]
    b = [r["weight"] for r in tp.describe_topics(again, vocab, 4).orderBy("topic", "rank").collect()]
    assert a == pytest.approx(b)


def test_model_does_not_depend_on_how_the_input_is_split(spark, small_model):
    vectors = small_model[2]
    one, other = (tp.fit_lda(v, 2, 10, ["row_id"], partitions=3).topicsMatrix().toArray()
                  for v in (vectors.coalesce(1), vectors.repartition(7)))
    assert abs(one - other).max() < 1e-6 * one.max()


def test_counts_shuffle_no_tokens(spark):
    rows = spark.createDataFrame([(1, ["a", "b", "a"]), (1, [])], "k int, tokens array<string>")
    vocab = spark.createDataFrame([(0, "a")], "term_id int, term string")
    counts = tp.term_counts(rows, "tokens", ["k"], vocab)
    assert [tuple(r) for r in counts.collect()] == [(1, 0, "a", 2)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_coherence_equals_plain_python(spark):
    rows = [["a", "b", "b"], ["a"], ["b", "c", "a"], [], ["d"], None]
    topics = [(0, ["a", "b", "c"]), (1, ["c", "d"]), (2, ["d"]), (3, [])]
    got = tp.topic_coherence(spark.createDataFrame([(r,) for r in rows], "tokens array<string>"), "tokens",
                             spark.createDataFrame(topics, "topic int, terms array<string>")).collect()

    def held(*terms):
        return sum(set(terms) <= set(r or []) for r in rows)

    for r in got:
        values = [math.log((held(a, b) + 1) / held(a)) for i, a in enumerate(r.terms) for b in r.terms[i + 1:]]
        assert r.coherence == (pytest.approx(sum(values) / len(values)) if values else None)
