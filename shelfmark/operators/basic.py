"""Small table operators shared by the jobs: null filters, counts and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns`` ('' is kept)."""
    return df.na.drop(how="any", subset=columns)


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not NULL, e.g. pages whose fetch failed."""
    return df.where(F.col(column).isNotNull())


def row_count(df: DataFrame, stage: str) -> DataFrame:
    """One row (stage, rows) with the number of rows of a stage."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(stage).alias("stage"), "rows")


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)
