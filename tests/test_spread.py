"""Rows are dealt out before a parse only where the scan gives too few tasks."""

from pyspark.sql import functions as F

from shelfmark.sources.tables import read_table, spread


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_small_tables_are_dealt_out(spark, sf01):
    table = read_table(spark, sf01, "oai_envelopes")
    assert "RebalancePartitions" in plan(spread(table))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert "RebalancePartitions" not in plan(spread(table))
        assert "RebalancePartitions" in plan(spread(table, "set_spec"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_one_row_group_is_parsed_by_several_tasks(spark, scratch):
    path = f"{scratch}/one_group"
    spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text")).coalesce(1).write.parquet(path)
    dealt = spread(spark.read.parquet(path)).groupBy(F.spark_partition_id()).agg(F.max(F.length("text")))
    assert len(dealt.collect()) > 1
