"""Suggestions drawn from the catalogue's topic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import tokenize_whitespace
from shelfmark.operators import topics as tp
from shelfmark.operators.sinks import write_stage
from shelfmark.plans import catalogue_topics, guides
from shelfmark.session import run_dir

RECORDS_A_PAGE = 10


def strongest_records(records: DataFrame, count: int) -> DataFrame:
    """(topic, rank, id, title, score): the ``count`` records with the highest share of each topic, ties by id.

    Each task keeps its own strongest records of a topic before they are shuffled.
    """
    shares = records.select("id", "title", F.posexplode("mixture").alias("topic", "score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "id"))
    return shares.withColumn("rank", rank).where(F.col("rank") <= count).select("topic", "rank", "id", "title", "score")


def reading_suggestions(spark: SparkSession, folder: str, count: int = RECORDS_A_PAGE) -> DataFrame:
    """For each guide page, the catalogue records that belong most strongly to the page's main catalogue topic.

    The list of records is made once per topic; pages only look it up, so no page is compared with a record.
    """
    records, _, (lda, terms) = catalogue_topics.current_mixtures(spark, folder)
    strongest = write_stage(strongest_records(records, count), run_dir(spark, "strongest_records"))
    pages = guides.page_text(spark, folder).where("url is not null and words is not null").select("url", "words").dropDuplicates(["url"])
    vectors = tp.count_vectors(pages.select("url", tokenize_whitespace(F.col("words")).alias("tokens")), "tokens", terms)
    best = F.get(tp.ranked_topics(F.col("mixture")), 0)
    topics = tp.topic_distribution(lda, vectors).select("url", best.alias("best")).where("best.s > 0").select("url", F.col("best.i").alias("topic"))
    return topics.join(F.broadcast(strongest), "topic").select("url", "rank", "topic", "id", "title", "score")
