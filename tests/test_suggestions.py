from collections import defaultdict

from shelfmark.plans import suggestions


def test_strongest_records_of_each_topic(spark):
    rows = [("b", "B", [0.5, 0.0, 0.5]), ("a", "A", [0.5, 0.1, 0.4]), ("c", None, [0.9, 0.0, 0.1]), ("d", "D", [0.0, 0.0, 0.0])]
    got = suggestions.strongest_records(spark.createDataFrame(rows, "id string, title string, mixture array<double>"), 2).collect()
    assert sorted((r.topic, r["rank"], r.id, r.score) for r in got) == [
        (0, 1, "c", 0.9), (0, 2, "a", 0.5), (1, 1, "a", 0.1), (2, 1, "b", 0.5), (2, 2, "a", 0.4)]


def test_pages_of_one_topic_get_the_same_records(spark, odd):
    pages, lists = defaultdict(list), {}
    for r in suggestions.reading_suggestions(spark, odd).collect():
        pages[r.url].append((r["rank"], r.topic, r.id, r.score))
    assert pages
    for rows in pages.values():
        rows.sort()
        ranks, topics, ids, scores = zip(*rows)
        assert ranks == tuple(range(1, len(rows) + 1)) and len(rows) <= 10 and len(set(topics)) == 1 and len(set(ids)) == len(ids)
        assert list(scores) == sorted(scores, reverse=True) and min(scores) > 0
        assert lists.setdefault(topics[0], ids) == ids
