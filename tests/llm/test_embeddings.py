import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import embeddings


def brute(rows, threshold=0.95):
    good = {}
    for i, v in rows:
        if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            good[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    links = {i: {j for j in good if j != i and len(good[j]) == len(good[i]) and good[i] @ good[j] >= threshold}
             if i in good else set() for i, _ in rows}
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i in group:
            least = min([group[i], *(group[j] for j in links[i])])
            changed |= least < group[i]
            group[i] = least
    return {i: (len(links[i]), group[i], group[i] == i) for i, _ in rows}


@pytest.mark.parametrize("bucket", [8, 2048])
def test_links_equal_brute_force(spark, bucket, monkeypatch):
    monkeypatch.setattr(embeddings, "BUCKET_ROWS", bucket)
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        center = rng.standard_normal(16)
        rows += [(center + rng.standard_normal(16) * s).tolist() for s in rng.choice([0.01, 0.2, 0.3, 1.0], 6)]
    rows += [rows[0]] * 30 + [[x * 1e-200 for x in rows[1]]]
    rows += [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(rows)) + 5, rows)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("copies", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()}
    assert got == brute([(i, None if v is not None and i is None else v) for i, v in rows])


def test_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicate_vectors(table).count() == 0
