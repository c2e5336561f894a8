from pyspark.sql import functions as F

from shelfmark.plans import dc


def test_estimates_are_within_five_percent(spark, odd):
    rows = spark.read.parquet(f"{odd}/oai_envelopes.parquet").where(F.col("record.id").isNotNull())
    exact = {r.set_spec: r.n for r in rows.groupBy("set_spec").agg(F.countDistinct("record.id").alias("n")).collect()}
    got = {r.set_spec: r.approx_ids for r in dc.approx_distinct_ids_by_set(spark, odd).collect()}
    assert got.keys() == exact.keys() and exact
    assert all(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())
