import random

import numpy as np
from pyspark.sql import functions as F

from shelfmark.llm import repeated_text


def brute(rows):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for p in range(len(b) - 49):
            first[b[p:p + 50]] = min(i, first.get(b[p:p + 50], i))
    out = {}
    for i, b in data:
        gone = [False] * len(b)
        for p in range(len(b) - 49):
            if first[b[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(b), sum(gone), runs, bytes(c for c, g in zip(b, gone) if not g))
    return out


def test_cuts_equal_brute_force(spark):
    rng = random.Random(6)
    def prose(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (48, 49, 50, 51, 90, 300)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 200, "x" * 130, shared[5], shared[5]]
    for _ in range(60):
        texts.append(prose(rng.randint(0, 80)) + rng.choice(shared) + prose(rng.randint(0, 60)) + rng.choice(shared)[20:])
    rng.shuffle(texts)
    rows = [(3 * k + 1, t) for k, t in enumerate(texts)]
    got = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(rows)


def test_a_very_common_passage_makes_no_large_group(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    whole_groups = repeated_text.whole_groups

    def watched(chunks, keys):
        for rows in whole_groups(chunks, keys):
            if keys == ["key"]:
                sizes.add(int((np.bincount(rows["_group"]) > 700).sum()))
            yield rows

    monkeypatch.setattr(repeated_text, "whole_groups", watched)
    monkeypatch.setattr(repeated_text, "CROWDED", 20)
    rng = random.Random(7)
    def prose(n):
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    common, line = prose(200), prose(45)
    rows = [(k, prose(60) + common + prose(60) + line + prose(rng.randint(0, 40))) for k in range(3000)]
    rows += [(5000 + k, rows[7 * k][1][20:]) for k in range(100)]
    rng.shuffle(rows)
    got = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(rows)
    assert sizes.value == 0


def test_odd_rows(spark):
    long = "0123456789" * 6
    docs = spark.createDataFrame([(None, long), (4, long), (4, long), (5, long)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_removed) for r in repeated_text.without_repeats(docs).collect()), key=str)
    assert got == [(4, 0), (4, 0), (5, 60), (None, 0)]
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_texts_with_one_id_are_told_apart(spark):
    rng = random.Random(8)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(80))
    own = ["".join(rng.choice("ijklmnop ") for _ in range(60)) + "." for _ in range(900)]
    texts = [t + shared if k % 3 == 0 else shared[:20] + t for k, t in enumerate(own)]
    docs = spark.createDataFrame([(1, shared)] + [(9, t) for t in texts], "doc_id long, text string")
    kept = [bytes(r.kept).decode() for r in repeated_text.without_repeats(docs).where("doc_id = 9").collect()]
    assert sorted(kept) == sorted(t.removesuffix(shared) for t in texts)


def test_whole_copies_are_not_compared_by_passage(spark, monkeypatch):
    sent = spark.sparkContext.accumulator(0)
    whole_groups = repeated_text.whole_groups

    def watched(chunks, keys):
        for rows in whole_groups(chunks, keys):
            sent.add(len(rows["key"]) if keys == ["key"] else 0)
            yield rows

    monkeypatch.setattr(repeated_text, "whole_groups", watched)
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(20)]
    rows = [(k, texts[k % 20]) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(rows)
    assert sent.value == 0


def test_the_table_grows_with_the_repeated_keys(spark):
    def table(n):
        # Each text is there twice, with a different end.
        text = F.concat(*(F.sha2(F.concat("id", F.lit(f"/{k}")), 256) for k in range(100)))
        texts = spark.range(n).select(F.explode(F.array(F.concat(text, F.lit("a")), F.concat(text, F.lit("b")))).alias("t"))
        return repeated_text.repeated_key_table(texts.select(F.col("t").cast("binary").alias("text")))[0]

    few, many = table(20), table(2000)
    assert few.size < many.size
    assert np.unpackbits(many).mean() < 0.3
