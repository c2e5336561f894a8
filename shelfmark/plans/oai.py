"""Jobs over saved OAI-PMH ListRecords responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.oai_pages import ListWalk, chain_summary, parse_pages, reach_by_doubling, replay_records
from shelfmark.operators.sinks import write_stage
from shelfmark.session import run_dir
from shelfmark.sources.tables import read_table


def walk(spark: SparkSession, folder: str, state: str | None = None, max_steps: int | None = None) -> ListWalk:
    pages = read_table(spark, folder, "oai_pages")
    w = ListWalk(spark, pages, state or run_dir(spark, "oai_walk"))
    w.run(max_steps)
    return w


def good_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every good saved page parsed once and written, so later joins read the parse."""
    pages = read_table(spark, folder, "oai_pages")
    return write_stage(parse_pages(pages), run_dir(spark, "oai_good_pages"))


def replay_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each harvested record once, following resumption tokens; written as Parquet."""
    good = good_pages(spark, folder)
    records = replay_records(good, reach_by_doubling(good))
    return write_stage(records, run_dir(spark, "oai_records"))


def resume_after_stop(spark: SparkSession, folder: str, state: str | None = None,
                      max_steps: int | None = None) -> DataFrame:
    """The replay with its state in ``state``: rerunning after a stop resumes there."""
    state = state or run_dir(spark, "oai_resume")
    w = walk(spark, folder, state, max_steps)
    return w.record_table()


def page_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each saved list can be followed from its first page to its end."""
    good = good_pages(spark, folder)
    return chain_summary(good, reach_by_doubling(good))
