from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import manifest
from shelfmark.llm.manifest import addresses, digest_of, verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(leaves):
    """(root, siblings of each leaf), level by level over whole lists."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, p in enumerate(at):
            if p ^ 1 < len(level):
                paths[i].append(level[p ^ 1])
        at = [p // 2 for p in at]
        level = [h(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    built = {k: plain_tree([leaf(r) for r in trees[k]]) for k in order}
    root, above = plain_tree([built[k][0] for k in order])
    return sorted((str(r[0]), leaf(r), built[k][0], root, h(*path, *above[i]))
                  for i, k in enumerate(order) for r, path in zip(trees[k], built[k][1]))


def documents(n):
    rows = [(i * 3, "web", ["en", "en", "en", "de", None, "fr", "é"][i % 7], i, f"text {i}", "extra") for i in range(n)]
    return rows + [(1, None, None, None, None, None), (4, "", "", 0, "", ""), (7, "x", "one", 5, "ü" * 50_000, "")]


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = documents(60)
    out = verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in out) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in out)


def test_an_altered_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame(documents(20), SCHEMA)
    text = F.when(F.col("doc_id") == 6, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    received = digest_of(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    out = verified_documents(docs, received).collect()
    assert [r.doc_id for r in out if not r.verified] == [6]


def test_odd_tables(spark):
    docs = spark.createDataFrame(documents(0)[:1] * 3 + [(None, None, "en", None, None, None)] * 2, SCHEMA)
    assert verified_documents(docs).where("verified").count() == 5
    one = verified_documents(docs.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == h()
    assert verified_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("levels", range(1, 12))
def test_each_node_has_its_own_place(levels):
    at = addresses(levels)[1:]
    assert sorted(at) == list(range(2 ** levels - 1)) and at[0] == 0


def test_halves_are_laid_out_together():
    # Four levels: the upper two come first, then the four lower subtrees one after another.
    at = addresses(4)
    assert [at[n] for n in (1, 2, 3)] == [0, 1, 2]
    assert [[at[n] for n in (4 + s, 8 + 2 * s, 9 + 2 * s)] for s in range(4)] == [
        [3 + 3 * s, 4 + 3 * s, 5 + 3 * s] for s in range(4)]
