import random
import re

import pytest

from shelfmark.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window=13):
    doc, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        size = min(window, len(w))
        for p in range(len(w) - size + 1) if size else ():
            for a in range(len(doc) - size + 1):
                if doc[a:a + size] == w[p:p + size]:
                    hit |= set(range(a, a + size))
                    found.add(str(item))
    return len(doc), hit, sorted(found)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(4)
    vocabulary = ["the", "of", "É9", "cat", "ß", "x1", "dog", "über"]
    items = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([0, 1, 6, 12, 13, 14, 30, 45]))))
             for k in range(25)] + [(99, "the the the the the the the the the the the the the the the"), (100, None)]
    docs = ["", None, "...", "the " * 60]
    for _ in range(80):
        doc = [rng.choice(vocabulary) for _ in range(rng.randint(1, 30))]
        w = words(rng.choice(items)[1])
        cut = rng.randint(0, 20)
        doc[5:5] = w[cut:cut + rng.randint(10, 25)]
        docs.append("".join(x.upper() + rng.choice([" ", "\n", ", ", "--"]) if x.isascii() else x + "! " for x in doc))
    return items, docs


def test_hits_equal_brute_force(case):
    items, docs = case
    matcher = dc.ItemMatcher(tuple((str(i), (t or "").encode()) for i, t in items), 13)
    for text in docs:
        n_words, hit, found = brute(text, items)
        got = matcher.scan(None if text is None else text.encode())
        assert got[:3] == (n_words, len(hit), found)
        assert sum(len(words(text[s["start"]:s["end"]])) for s in got[3]) == len(hit)


def test_report_and_filter(spark, case, tmp_path):
    items, docs = case
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = spark.createDataFrame([(i, t, i) for i, t in enumerate(docs)], "doc_id long, text string, n_words long")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    bad = set()
    for r in dc.contamination_report(spark, str(tmp_path)).collect():
        n_words, hit, found = brute(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, len(hit), len(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= n_words)
        bad |= {r.doc_id} if r.contaminated else set()
    kept = dc.drop_contaminated(table, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(docs))) - bad


def test_an_empty_or_oversized_benchmark(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert dc.drop_contaminated(docs, items.limit(0)).count() == 1
    assert dc.drop_contaminated(docs, items).count() == 0
    monkeypatch.setattr(dc, "MAX_ITEM_BYTES", 2)
    with pytest.raises(ValueError):
        dc.drop_contaminated(docs, items)
