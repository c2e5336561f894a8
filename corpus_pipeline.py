"""From raw documents to a training mix.

Each stage of ``STAGES`` takes (spark, docs, folder) and returns the documents it keeps;
``folder`` holds the tables that some stages need besides the documents. ``run`` writes each
stage's result to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.common import read, saved
from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.mixing import sample_mixture
from shelfmark.llm.personal_data import redact_documents
from shelfmark.llm.quality import drop_low_quality
from shelfmark.llm.simhash import keep_one_per_group


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return drop_low_quality(docs, read(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return redact_documents(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents to the target mix."""
    return sample_mixture(docs)


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("personal data", personal_data), ("mixture", mixture)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix made from ``<folder>/documents.parquet``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
