"""Streams over the OAI envelope table: version log, current table, hourly traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import dublin_core as dc
from shelfmark.operators.sinks import VersionedTable
from shelfmark.sources.tables import ENVELOPE_SCHEMA
from shelfmark.streaming.tables import file_stream, latest_per_key, read_log, run_available, write_epoch

VERSION_COLUMNS = ["oai_id", "datestamp", "deleted", "harvested_at", *dc.DC_ELEMENTS]


def envelope_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The envelope files under ``path`` as a stream, in file order."""
    return file_stream(spark, path, ENVELOPE_SCHEMA, max_files)


def _version_rows(batch: DataFrame) -> DataFrame:
    parsed = dc.versions(dc.parse_records(batch))
    cols = [F.when(~F.col("deleted"), dc.dc_value(e)).alias(e) for e in dc.DC_ELEMENTS]
    return parsed.select("oai_id", "datestamp", "deleted", "harvested_at", *cols)


def ingest_versions(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Append every record version to ``target``, once per (oai_id, datestamp).

    Within a batch and across batches the envelope harvested last wins; a
    replayed batch overwrites its own epoch. Returns the version table.
    """
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = latest_per_key(_version_rows(batch), ["oai_id", "datestamp"], ["harvested_at"])
        write_epoch(rows.select(*VERSION_COLUMNS), f"{target}/log", epoch_id)

    run_available(envelope_stream(spark, source, max_files).writeStream.foreachBatch(per_batch), checkpoint)
    return version_table(spark, target)


def version_table(spark: SparkSession, target: str) -> DataFrame:
    log = read_log(spark, f"{target}/log")
    if log is None:
        return _version_rows(spark.createDataFrame([], ENVELOPE_SCHEMA)).select(*VERSION_COLUMNS)
    return latest_per_key(log.select(*VERSION_COLUMNS), ["oai_id", "datestamp"], ["harvested_at"]).select(
        *VERSION_COLUMNS)


def upsert_current(spark: SparkSession, source: str, target: str, checkpoint: str,
                   max_files: int | None = None, compact_every: int = 20) -> DataFrame:
    """Keep the current DC table up to date from the envelope stream.

    Each micro-batch is reduced to one winning version per identifier and
    written under its batch id, so a batch costs in proportion to its own size
    and a replayed batch overwrites itself. Every ``compact_every`` batches the
    logged batches are merged into a new base version. Deletions stay in the
    state as tombstones, so an older version never brings a record back.
    """
    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        incoming = dc.merge_state(None, dc.version_rows(dc.versions(dc.parse_records(batch))))
        write_epoch(incoming, f"{target}/log", epoch_id)
        if compact_every and (epoch_id + 1) % compact_every == 0:
            compact(spark, target, epoch_id)

    run_available(envelope_stream(spark, source, max_files).writeStream.foreachBatch(per_batch), checkpoint)
    return current_table(spark, target)


def _state(spark: SparkSession, target: str) -> DataFrame | None:
    """Base version merged with every batch logged after it."""
    base = VersionedTable(spark, f"{target}/base").read()
    through = -1
    if base is not None:
        through = base.agg(F.max("through_epoch")).first()[0]
        through = -1 if through is None else through
        base = base.drop("through_epoch")
    log = read_log(spark, f"{target}/log")
    if log is not None:
        log = log.where(F.col("epoch") > through).drop("epoch")
    if base is None and log is None:
        return None
    if log is None:
        return base
    return dc.merge_state(base, log)


def compact(spark: SparkSession, target: str, through_epoch: int) -> None:
    """Write base ∪ logged batches up to ``through_epoch`` as the new base version."""
    state = _state(spark, target)
    if state is not None:
        VersionedTable(spark, f"{target}/base").commit(state.withColumn("through_epoch", F.lit(through_epoch)))


def current_table(spark: SparkSession, target: str) -> DataFrame:
    state = _state(spark, target)
    if state is None:
        return spark.createDataFrame([], "oai_id string").select("oai_id")
    return dc.current_records(state).select(*dc.CURRENT_COLUMNS)


def set_hourly(spark: SparkSession, source: str, target: str, checkpoint: str,
               max_files: int | None = None) -> DataFrame:
    """Envelopes, records, deletions and errors per set and hour, kept in stream state.

    No watermark: every row counts however late it arrives. Each batch emits the
    groups it changed (update mode), logged by batch id; the table keeps the last.
    """
    stream = envelope_stream(spark, source, max_files)
    is_record = F.col("record").isNotNull()
    parsed = dc.with_document_fields(stream, F.col("record.document"))
    hour = F.lit(3_600_000_000)
    window_start = F.timestamp_micros(F.floor(F.unix_micros("harvested_at") / hour) * hour)
    counted = parsed.groupBy("set_spec", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.when(is_record, True)).alias("records"),
        F.count_if("deleted").alias("deleted"),
        F.count(F.col("error")).alias("errors"))

    def per_batch(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{target}/log", epoch_id)

    run_available(counted.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint)
    return hourly_table(spark, target)


def hourly_table(spark: SparkSession, target: str) -> DataFrame:
    log = read_log(spark, f"{target}/log",
                   "set_spec string, window_start timestamp, envelopes bigint, records bigint, "
                   "deleted bigint, errors bigint, epoch long")
    return latest_per_key(log, ["set_spec", "window_start"], ["epoch"]).select(
        "set_spec", "window_start", "envelopes", "records", "deleted", "errors")
