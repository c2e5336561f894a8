"""Sinks: Parquet stages, versioned tables with merge, and search-index export.

A search index is written through an ``IndexSink``. ``FolderIndex`` keeps the
index as a Parquet table of ``(_index, _id, source)`` actions — appends add
documents, keyed writes replace by ``_id`` — which is what tests and offline
runs use. ``BulkHttpIndex`` posts the same actions to a search cluster's bulk
endpoint, one batched request stream per partition.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import path_kind


def write_stage(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write a stage as Parquet and return it read back from the files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A Parquet table replaced as a whole by each commit.

    Each commit writes a new folder and then records it in a small log; readers see the last logged one. A run
    stopped between the two steps leaves an unlogged folder that nobody reads.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> str:
        return f"{self.path}/_versions"

    def _latest(self) -> Row | None:
        if path_kind(self.spark, self._log()) is None:
            return None
        return self.spark.read.parquet(self._log()).agg(F.max(F.struct("version", "folder"))).first()[0]

    def latest_version(self) -> int | None:
        """The last logged version, None before the first. A log that can't be read raises."""
        latest = self._latest()
        return latest and latest.version

    def read(self) -> DataFrame | None:
        latest = self._latest()
        return latest and self.spark.read.parquet(f"{self.path}/{latest.folder}")

    def commit(self, df: DataFrame) -> DataFrame:
        version = (self.latest_version() or 0) + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        log = self.spark.createDataFrame([(version, folder)], "version long, folder string")
        log.coalesce(1).write.mode("append").parquet(self._log())
        return self.spark.read.parquet(f"{self.path}/{folder}")


class IndexSink:
    def append(self, docs: DataFrame, resource: str, source_col: str = "source") -> None:
        raise NotImplementedError

    def upsert(self, docs: DataFrame, resource: str, id_col: str = "_id",
               source_col: str = "source") -> None:
        raise NotImplementedError


class FolderIndex(IndexSink):
    """An index kept as Parquet actions under a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _appended(self) -> str:
        return f"{self.path}/appended"

    def append(self, docs: DataFrame, resource: str, source_col: str = "source") -> None:
        actions = docs.select(F.lit(resource).alias("_index"),
                              F.lit(None).cast("string").alias("_id"),
                              F.col(source_col).alias("source"))
        actions.write.mode("append").parquet(self._appended())

    def upsert(self, docs: DataFrame, resource: str, id_col: str = "_id",
               source_col: str = "source") -> None:
        table = VersionedTable(self.spark, f"{self.path}/keyed")
        current = table.read()
        version = (table.latest_version() or 0) + 1
        incoming = docs.select(F.lit(resource).alias("_index"), F.col(id_col).alias("_id"),
                               F.col(source_col).alias("source"), F.lit(version).alias("_version"))
        rows = incoming if current is None else current.unionByName(incoming)
        latest = rows.groupBy("_index", "_id").agg(
            F.max_by(F.struct("source", "_version"), F.col("_version")).alias("w"))
        table.commit(latest.select("_index", "_id", "w.source", "w._version"))

    def documents(self) -> DataFrame:
        """Every document now in the index: appended ones and keyed ones."""
        parts = []
        if path_kind(self.spark, self._appended()):
            parts.append(self.spark.read.parquet(self._appended()).select("_index", "_id", "source"))
        keyed = VersionedTable(self.spark, f"{self.path}/keyed").read()
        if keyed is not None:
            parts.append(keyed.select("_index", "_id", "source"))
        if not parts:
            return self.spark.createDataFrame([], "_index string, _id string, source string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def bulk_bodies(rows, resource: str, id_col: str | None, source_col: str, batch_size: int):
    """NDJSON request bodies of at most ``batch_size`` index actions each.

    A resource is ``index/type``; index names can't hold a slash, so only the index is sent.
    """
    lines, index = [], resource.split("/", 1)[0]
    for row in rows:
        meta = {"_index": index}
        if id_col:
            meta["_id"] = row[id_col]
        lines.append(json.dumps({"index": meta}))
        lines.append(row[source_col])
        if len(lines) >= 2 * batch_size:
            yield ("\n".join(lines) + "\n").encode("utf-8")
            lines = []
    if lines:
        yield ("\n".join(lines) + "\n").encode("utf-8")


class BulkHttpIndex(IndexSink):
    """Post actions to a search cluster's ``_bulk`` endpoint from the executors.

    Each partition sends batches of ``batch_size`` actions. Without ``_id`` a
    retried task may index a document twice; keyed writes are idempotent.
    """

    def __init__(self, nodes: str, port: int = 9200, batch_size: int = 1000, timeout: float = 60.0):
        self.base = f"http://{nodes}:{port}"
        self.batch_size = batch_size
        self.timeout = timeout

    def _send(self, docs: DataFrame, resource: str, id_col: str | None, source_col: str) -> None:
        base, batch_size, timeout = self.base, self.batch_size, self.timeout
        cols = [source_col] + ([id_col] if id_col else [])

        def post(rows):
            import urllib.request

            for body in bulk_bodies(rows, resource, id_col, source_col, batch_size):
                req = urllib.request.Request(f"{base}/_bulk", data=body, method="POST",
                                             headers={"Content-Type": "application/x-ndjson"})
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    result = json.loads(resp.read().decode("utf-8"))
                if result.get("errors"):
                    raise RuntimeError("bulk request reported errors")

        docs.select(*cols).foreachPartition(post)

    def append(self, docs, resource, source_col="source"):
        self._send(docs, resource, None, source_col)

    def upsert(self, docs, resource, id_col="_id", source_col="source"):
        self._send(docs, resource, id_col, source_col)
