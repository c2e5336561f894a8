"""Declared schemas of the raw input tables and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfmark.session import parallelism, table_path

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("set_spec", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("harvested_at", T.TimestampType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("record", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("document", T.StringType()),
        T.StructField("set_ids", T.ArrayType(T.StringType())),
    ])),
    T.StructField("set", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("document", T.StringType()),
    ])),
    T.StructField("error", T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("url", T.StringType()),
    ])),
])

HARVEST_TARGET_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("set_spec", T.StringType()),
    T.StructField("set_name", T.StringType()),
    T.StructField("metadata_prefix", T.StringType()),
    T.StructField("index_resource", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

OAI_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("set_spec", T.StringType()),
    T.StructField("request_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

OAI_LONG_PAGE_SCHEMA = T.StructType([OAI_PAGE_SCHEMA[0], T.StructField("run_id", T.LongType()), *OAI_PAGE_SCHEMA[1:]])

GUIDE_LIST_SCHEMA = T.StructType([
    T.StructField("guide_id", T.LongType()),
    T.StructField("guide_name", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("url", T.StringType()),
])

GUIDE_FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.StringType()),
])

MARC_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "oai_envelopes": ENVELOPE_SCHEMA,
    "harvest_targets": HARVEST_TARGET_SCHEMA,
    "oai_pages": OAI_PAGE_SCHEMA,
    "oai_long_pages": OAI_LONG_PAGE_SCHEMA,
    "guide_list": GUIDE_LIST_SCHEMA,
    "guide_fetches": GUIDE_FETCH_SCHEMA,
    "guide_refetches": GUIDE_FETCH_SCHEMA,
    "marc_files": MARC_FILE_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a costly parse enough tasks of a fair size.

    A file with a single row group is read by a single task, and its rows are dealt out before the
    parse; adaptive execution chooses the partitions by their bytes. Tables so large that reading them
    already takes every core several tasks are left as they are, so they are not shuffled. ``keys``
    always deal the rows out, by their values: for rows that came out of one large row. Nothing is run to decide.
    """
    if not keys and not df.isStreaming and _many_splits(df):
        return df
    return df.hint("rebalance", *keys)


def _many_splits(df: DataFrame) -> bool:
    """Whether the files behind ``df`` make at least two read tasks for every core."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    split = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return size >= 2 * parallelism(spark) * split


def read_guide_list_json(spark: SparkSession, path: str) -> DataFrame:
    """The guide page list exported as JSON Lines, read with its declared schema."""
    return spark.read.schema(GUIDE_LIST_SCHEMA).json(path)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """MARCXML export files directly in ``folder`` as (path, modified_at, content).

    Only ``*.xml`` names are read and subfolders are not entered.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xml")
             .option("recursiveFileLookup", "false").load(folder))
    return files.select("path", files["modificationTime"].alias("modified_at"), "content")
