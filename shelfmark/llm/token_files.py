"""Document lengths in flat token files: unsigned integers end to end, each document closed by a separator.

The files carry no index. They are cut into blocks of equal size; every block is searched for the
separator in one vectorised comparison. A document may begin in an earlier block, so a prefix
scan over the blocks of a file (last separator so far, separators so far) stitches the parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.common import saved

BLOCK_BYTES = 16 << 20


#: File systems whose files are read block by block; on any other, Spark reads each file whole.
BY_BLOCK = ("file", "s3", "gs", "abfs", "abfss")
POSITIONS = "path string, start long, tokens long, ends array<long>"


def _positions(path: str, start: int, tokens: np.ndarray, separator: int) -> pa.RecordBatch:
    ends = np.flatnonzero(tokens == separator) + start // tokens.itemsize
    return pa.RecordBatch.from_pydict({"path": [path], "start": [start], "tokens": [len(tokens)], "ends": [ends]})


def separator_positions(blocks: DataFrame, separator: int, dtype: str) -> DataFrame:
    """``blocks`` (path, start, size in bytes) with ``ends``: the token numbers of their separators."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                # Spark writes local paths as file:/..., which URIs here need as file:///...
                store, path = fs.FileSystem.from_uri(row["path"].replace("file:/", "file:///", 1)
                                                     if not row["path"].startswith("file://") else row["path"])
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(row["size"], row["start"]), dtype)
                yield _positions(row["path"], row["start"], tokens, separator)

    return blocks.mapInArrow(run, POSITIONS)


def separator_positions_in_files(files: DataFrame, separator: int, dtype: str, step: int) -> DataFrame:
    """The same for ``files`` (path, content), searched ``step`` bytes at a time."""

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                tokens = np.frombuffer(content.as_buffer(), dtype)
                block = step // tokens.itemsize
                for first in range(0, len(tokens), block):
                    yield _positions(path, first * tokens.itemsize, tokens[first:first + block], separator)

    return files.mapInArrow(run, POSITIONS)


def document_lengths(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, first_token, n_tokens, closed) for each document of the files in ``folder``.

    Documents are numbered from 0 in each file; separators aren't counted. Tokens after a file's
    last separator are a document that isn't ``closed``. A file of some other length than whole
    tokens raises ValueError. Files of any size are read from the file systems of ``BY_BLOCK``. Elsewhere
    (s3a, hdfs and others) a task holds a whole file, and Spark refuses files over 2 GB.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    if not files.where(F.col("length") % width != 0).isEmpty():
        raise ValueError(f"a file in {folder} doesn't hold whole tokens of {width} bytes")
    step = block_bytes // width * width
    first = files.select("path").first()
    if first and first["path"].partition(":")[0] not in BY_BLOCK:
        searched = separator_positions_in_files(files.select("path", "content"), separator, dtype, step)
    else:
        starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step)))
        blocks = (files.select("path", "length", starts.alias("start"))
                  .select("path", "start", F.least(F.lit(step), F.col("length") - F.col("start")).alias("size"))
                  .repartition("path", "start"))
        searched = separator_positions(blocks, separator, dtype)
    found = saved(searched, "token-files")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    carried = found.select("path", "start", last.alias("last"), F.size("ends").alias("n")).select(
        "path", "start", F.coalesce(F.last("last", True).over(before), F.lit(-1)).alias("open_after"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("closed_before"))
    previous = F.when(F.col("k") == 0, F.col("open_after")).otherwise(F.expr("ends[k - 1]"))
    closed = (found.join(carried, ["path", "start"]).select("*", F.posexplode("ends").alias("k", "end"))
              .select("path", (F.col("closed_before") + F.col("k")).alias("document"), (previous + 1).alias("first_token"),
                      (F.col("end") - previous - 1).alias("n_tokens"), F.lit(True).alias("closed")))
    rest = (found.groupBy("path").agg(F.sum("tokens").alias("tokens"), F.sum(F.size("ends")).alias("document"),
                                      (F.coalesce(F.max(last), F.lit(-1)) + 1).alias("first_token"))
            .where(F.col("tokens") > F.col("first_token"))
            .select("path", "document", "first_token", (F.col("tokens") - F.col("first_token")).alias("n_tokens"),
                    F.lit(False).alias("closed")))
    return closed.unionByName(rest).withColumnRenamed("path", "file")
