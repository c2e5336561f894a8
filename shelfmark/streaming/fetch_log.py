"""The guide fetch log as a stream: per URL and attempt in stream state, outcomes on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.tables import GUIDE_FETCH_SCHEMA
from shelfmark.streaming.tables import file_stream, latest_per_key, read_log, run_available, write_epoch

ATTEMPT_SCHEMA = ("url string, attempt int, last struct<fetched_at:timestamp,status:int,has_content:boolean>, "
                  "first_fetched_at timestamp, last_fetched_at timestamp, epoch long")


def follow_fetch_log(spark: SparkSession, source: str, target: str, checkpoint: str,
                     max_files: int | None = None, max_attempts: int = 6) -> DataFrame:
    """Keep per (url, attempt) the latest row and the fetch times, as the log streams in."""
    log = file_stream(spark, source, GUIDE_FETCH_SCHEMA, max_files)
    has_content = F.coalesce(F.col("content"), F.lit("")) != ""
    per_attempt = log.groupBy("url", "attempt").agg(
        F.max(F.struct("fetched_at", "status", has_content.alias("has_content"))).alias("last"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{target}/log", epoch_id)

    run_available(per_attempt.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return url_outcomes(spark, target, max_attempts)


def url_outcomes(spark: SparkSession, target: str, max_attempts: int = 6) -> DataFrame:
    """Per URL: distinct attempts, the answer's status, success and first/last fetch time."""
    log = read_log(spark, f"{target}/log", ATTEMPT_SCHEMA)
    attempts = latest_per_key(log, ["url", "attempt"], ["epoch"])
    in_range = F.col("attempt").between(1, max_attempts)
    answer = F.min(F.when(in_range & F.col("last.status").isNotNull(),
                          F.struct("attempt", F.col("last.status").alias("status"),
                                   F.col("last.has_content").alias("has_content"))))
    per_url = attempts.groupBy("url").agg(
        F.count_distinct("attempt").alias("attempts"), answer.alias("a"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"))
    return per_url.select(
        "url", F.col("attempts").cast("bigint").alias("attempts"), F.col("a.status").alias("status"),
        F.coalesce((F.col("a.status") == 200) & F.col("a.has_content"), F.lit(False)).alias("succeeded"),
        "first_fetched_at", "last_fetched_at")
