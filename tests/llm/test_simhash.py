import random

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfmark.llm import common, simhash

SCHEMA = "doc_id long, text string"


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows):
    prints = {i: brute_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"Wort{i}é" if i % 5 == 0 else f"word{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 400))] for _ in range(60)]
    out = []
    for k, b in enumerate(base):
        out.append(" ".join(b))
        for _ in range(k % 4):
            near = list(b)
            near[rng.randrange(len(near))] = rng.choice(words)
            out.append("\n".join(near))
    out += ["", "  \t ", None, "One", "one", "two words", "x y z w"]
    rng.shuffle(out)
    return list(enumerate(out, 10))


@pytest.mark.parametrize("bucket", [2, 4096])
def test_groups_equal_brute_force(spark, rows, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket)
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_groups(rows)


def test_links_cover_all_near_fingerprints(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << p for p in rng.sample(range(64), k)) for b in base for k in (1, 2, 3, 4)]
    signed = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    links = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 3 for r in links)
    group = {x: x for x in signed}
    for _ in signed:
        for r in links:
            group[r.a] = group[r.b] = min(group[r.a], group[r.b])
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                assert group[a] == group[b]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "q r s t")], SCHEMA)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()), key=str)
    assert got == [(3, 3), (3, 3), (None, 3), (None, None)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (2, "a b c d"), (5, "e f g h"), (5, "e f g h"),
                                  (7, "i j k l")], SCHEMA).withColumn("component_id", F.lit("own column"))
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 7]


@pytest.mark.parametrize("links_per_task", [9, 1_000_000])
def test_components_of_a_long_chain(spark, links_per_task, monkeypatch):
    monkeypatch.setattr(common, "LINKS_PER_TASK", links_per_task)
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 8)], "a long, b long")
    got = {r.node: r.component for r in common.connected_components(chain, "chain").collect()}
    assert got == {i: 100 for i in range(100, 141)} | {7: 7, 8: 7, 9: 7}
