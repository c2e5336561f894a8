"""Row counts of every stage of the three jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.basic import row_count
from shelfmark.plans import dc, guides, marc


def _count(df: DataFrame, stage: str) -> DataFrame:
    return row_count(df, stage)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stage with its number of rows."""
    text = guides.page_text(spark, folder)
    parts = [
        _count(dc.harvest_dc_table(spark, folder), "dc_records"),
        _count(dc.upsert_latest(spark, folder), "dc_current"),
        _count(text, "guide_fetched"),
        _count(text.where(F.col("content").isNotNull()), "guide_with_content"),
        _count(text.where(F.col("words").isNotNull()), "guide_words"),
        _count(guides.guide_tokens_from(text), "guide_model_rows"),
        _count(marc.load_bibs(spark, folder), "marc_bibs"),
        _count(marc.bib_upsert(spark, folder), "marc_current"),
    ]
    return reduce(DataFrame.unionByName, parts)
