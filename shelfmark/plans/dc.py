"""Dublin Core jobs over harvested OAI-PMH envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import dublin_core as dc
from shelfmark.operators.sinks import FolderIndex, VersionedTable, write_stage
from shelfmark.operators.similarity import near_duplicate_pairs
from shelfmark.session import run_dir
from shelfmark.streaming.live_harvest import ListHarvest
from shelfmark.sources.tables import ENVELOPE_SCHEMA, read_table, spread


def _envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "oai_envelopes")


def harvest_live(spark: SparkSession, endpoint: str, sets: list[str], out: str,
                 metadata_prefix: str = "oai_dc") -> DataFrame:
    """Harvest sets from a live repository and save their DC table as Parquet."""
    from shelfmark.sources.oai_harvest import register

    register(spark)
    env = (spark.read.format("oai").option("endpoint", endpoint).option("setlist", ",".join(sets))
           .option("metadataPrefix", metadata_prefix).load())
    return write_stage(dc.dc_table(dc.parse_records(env)), out)


def harvest_lists(spark: SparkSession, lists: DataFrame, keys: list[str], out: str, **options) -> DataFrame:
    """Harvest many lists to their ends and save their DC table, one row per record received, with the list's ``keys``.

    ``lists`` and ``options`` are those of ``ListHarvest``. Calling it again with the same ``out`` continues a
    harvest that was stopped. Lists that broke off or repeated a token are in ``<out>/harvest_errors``.
    """
    envelopes = ListHarvest(spark, lists, keys, f"{out}/state", **options).run()
    errors = envelopes.where(F.col("error").isNotNull()).select(*keys, "endpoint", "set_spec", "harvested_at", "page_no", "error.*")
    write_stage(errors, f"{out}/harvest_errors")
    parsed = dc.parse_records(envelopes, keep=keys)
    return write_stage(parsed.select(*keys, "oai_id", *dc.dc_columns(), "parse_error"), f"{out}/dc_table")


def harvest_dc_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row of Dublin Core columns per record envelope (not yet written)."""
    return dc.dc_table(dc.parse_records(_envelopes(spark, folder)))


def harvest_to_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Record envelopes → DC table, saved as Parquet and read back."""
    out = out or run_dir(spark, "dc_table")
    return write_stage(harvest_dc_table(spark, folder), out)


def merge_current_table(spark: SparkSession, parsed: DataFrame, table: VersionedTable) -> DataFrame:
    """Merge the versions of ``parsed`` into the versioned current-table state."""
    incoming = dc.version_rows(dc.versions(parsed))
    return table.commit(dc.merge_state(table.read(), incoming))


def current_state(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """State of the current table after merging every envelope: winners and tombstones.

    ``target`` names an existing table to merge into; by default a new one is made.
    """
    table = VersionedTable(spark, target or run_dir(spark, "dc_current"))
    return merge_current_table(spark, dc.parse_records(_envelopes(spark, folder)), table)


def current_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The current DC table with its extra ``subjects`` column (all subject values)."""
    return dc.current_records(current_state(spark, folder, target))


def upsert_latest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Current DC table: newest datestamp per identifier wins, deletions remove."""
    return current_records(spark, folder, target).select(*dc.CURRENT_COLUMNS)


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per set and DC element: current records, those filling it, and the share."""
    cur = current_records(spark, folder)
    counts = cur.groupBy("set_spec").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.col(e)).alias(e) for e in dc.DC_ELEMENTS],
    )
    long = counts.unpivot(["set_spec", "records"], dc.DC_ELEMENTS, "element", "filled")
    return long.select("set_spec", "element", "records", "filled",
                       (F.col("filled") / F.col("records")).cast("double").alias("share"))


def subject_counts(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The most frequent subject headings of current records, ranked."""
    return dc.ranked_subjects(current_records(spark, folder), top)


def approx_distinct_ids_by_set(spark: SparkSession, folder: str, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct identifiers per set, one pass, no parsing; near exact for small sets."""
    env = _envelopes(spark, folder).where(F.col("record.id").isNotNull())
    return env.groupBy("set_spec").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("record.id", log_registers)).cast("double").alias("approx_ids"))


def description_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of description length per set."""
    cur = current_records(spark, folder).where(F.col("description").isNotNull())
    q = F.percentile_approx(F.char_length("description"), [0.5, 0.9, 0.99], accuracy)
    agg = cur.groupBy("set_spec").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("set_spec", "n",
                      F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"),
                      F.col("q")[2].cast("bigint").alias("p99"))


def near_duplicate_records(spark: SparkSession, folder: str, threshold: float = 0.8,
                           min_words: int = 5) -> DataFrame:
    """Pairs of current records whose title+description word sets have Jaccard ≥ threshold."""
    cur = current_records(spark, folder)
    docs = cur.select(F.col("oai_id").alias("id"),
                      dc.near_duplicate_words(F.col("title"), F.col("description")).alias("words"))
    docs = docs.where(F.size("words") >= min_words)
    pairs = near_duplicate_pairs(docs, threshold)
    return pairs.select(F.col("id_a").alias("oai_id_a"), F.col("id_b").alias("oai_id_b"), "jaccard")


def facet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the facet-like elements over current records, trimmed, with counts."""
    return dc.facet_value_counts(current_records(spark, folder))


def selective_harvest(spark: SparkSession, folder: str,
                      from_ts: str = "2025-03-01T00:00:00Z",
                      until_ts: str = "2025-03-31T23:59:59Z") -> DataFrame:
    """Versions whose datestamp lies in [from, until], as an incremental harvest returns."""
    parsed = dc.parse_records(_envelopes(spark, folder))
    lo, hi = dc.oai_timestamp(F.lit(from_ts)), dc.oai_timestamp(F.lit(until_ts))
    v = dc.versions(parsed).where(F.col("datestamp").between(lo, hi))
    cols = [F.when(~F.col("deleted"), dc.dc_value(e)).alias(e) for e in dc.DC_ELEMENTS]
    return v.select("oai_id", "datestamp", "deleted", *cols)


def element_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Every DC element with all its repeated values."""
    return dc.element_arrays(dc.parse_records(_envelopes(spark, folder), with_elements=True))


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every DC element that differs between one version of a record and the next."""
    parsed = dc.parse_records(_envelopes(spark, folder), with_elements=True)
    kept = parsed.select("oai_id", "parse_error", "datestamp", "deleted", "harvested_at", "elements")
    return dc.change_log(write_stage(kept, run_dir(spark, "dc_versions")))


def repeated_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers delivered more than once, with their versions and delivery times."""
    parsed = dc.parse_records(_envelopes(spark, folder)).where(F.col("oai_id").isNotNull())
    is_version = F.col("parse_error").isNull() & F.col("datestamp").isNotNull()
    agg = parsed.groupBy("oai_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.when(is_version, F.col("datestamp"))).alias("versions"),
        F.min("harvested_at").alias("first_harvested_at"),
        F.max("harvested_at").alias("last_harvested_at"),
        F.max(F.when(is_version, F.struct("datestamp", "harvested_at", "deleted"))).alias("w"),
    )
    return agg.where(F.col("deliveries") > 1).select(
        "oai_id", "deliveries", "versions", "first_harvested_at", "last_harvested_at",
        F.col("w.deleted").alias("deleted_now"))


def harvest_stats_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """What was harvested for every configured target, from one scan of the envelopes."""
    targets = read_table(spark, folder, "harvest_targets")
    env = dc.with_document_fields(spread(_envelopes(spark, folder)), F.col("record.document"))
    stats = env.groupBy(
        "endpoint", "set_spec").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.col("record")).alias("records"),
        F.count_distinct(F.col("record.id")).alias("distinct_ids"),
        F.count_if("deleted").alias("deleted"),
        F.count(F.col("error")).alias("errors"),
        F.max("harvested_at").alias("last_harvested_at"),
    )
    out = targets.join(stats, ["endpoint", "set_spec"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "target_id", "set_spec", "enabled",
        F.coalesce("envelopes", zero).alias("envelopes"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("distinct_ids", zero).alias("distinct_ids"),
        F.coalesce("deleted", zero).alias("deleted"),
        F.coalesce("errors", zero).alias("errors"),
        "last_harvested_at",
    )


def set_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Current records shared by each pair of sets."""
    return dc.set_pair_counts(current_records(spark, folder))


def new_records_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers by the UTC day of their earliest datestamp."""
    v = dc.versions(dc.parse_records(_envelopes(spark, folder)))
    first = v.groupBy("oai_id").agg(F.min("datestamp").alias("first_seen"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("first_seen") / F.lit(86_400_000_000)).cast("int"))
    return first.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("new_ids"))


def harvest_to_index(spark: SparkSession, folder: str, index=None, resource: str = "dc/records") -> DataFrame:
    """Send each usable record's DC elements to a search index as a schemaless document.

    Unusable documents are written to a harvest-error table beside the index.
    """
    base = run_dir(spark, "dc_index")
    index = index or FolderIndex(spark, f"{base}/index")
    parsed = dc.parse_records(_envelopes(spark, folder), with_elements=True)
    staged = write_stage(parsed.select("oai_id", "parse_error", "endpoint", "set_spec", "harvested_at",
                                       dc.dc_document_json(F.col("elements")).alias("doc")),
                         f"{base}/parsed")
    errors = staged.where(F.col("parse_error").isNotNull()).select(
        "endpoint", "set_spec", "harvested_at", "oai_id", F.lit("unusable_document").alias("code"),
        F.col("parse_error").alias("message"))
    errors.write.parquet(f"{base}/harvest_errors")
    docs = staged.where(F.col("parse_error").isNull() & F.col("doc").isNotNull()).select("oai_id", "doc")
    index.append(docs, resource, source_col="doc")
    return docs


def table_to_index(spark: SparkSession, folder: str, index=None, resource: str = "dc/records") -> DataFrame:
    """Load the saved DC Parquet table and append every row to the index."""
    base = run_dir(spark, "dc_table_index")
    harvest_to_parquet(spark, folder, f"{base}/dc_table")
    saved = spark.read.parquet(f"{base}/dc_table")
    docs = saved.select(F.to_json(F.struct("oai_id", *dc.DC_ELEMENTS)).alias("doc"))
    index = index or FolderIndex(spark, f"{base}/index")
    index.append(docs, resource, source_col="doc")
    return docs


def harvest_enabled_targets(spark: SparkSession, folder: str) -> DataFrame:
    """DC rows of enabled targets only, tagged with target and index resource,
    written as Parquet with one folder per target."""
    targets = read_table(spark, folder, "harvest_targets").where(F.col("enabled"))
    targets = targets.select("endpoint", "set_spec", "target_id", "index_resource")
    env = _envelopes(spark, folder).join(targets, ["endpoint", "set_spec"])
    parsed = dc.parse_records(env, keep=["target_id", "index_resource"])
    rows = parsed.select("target_id", "index_resource", "oai_id", *dc.dc_columns(), "parse_error")
    out = run_dir(spark, "dc_by_target")
    return write_stage(rows, out, partition_by=["target_id"]).select(
        F.col("target_id").cast("bigint").alias("target_id"), "index_resource", "oai_id", *dc.DC_ELEMENTS, "parse_error")


def set_list(spark: SparkSession, folder: str) -> DataFrame:
    """OAI sets described by ListSets envelopes."""
    return dc.set_descriptions(_envelopes(spark, folder))


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every harvest error envelope."""
    return dc.error_report(_envelopes(spark, folder))


def envelope_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every envelope: invalid ones go to a quarantine table, valid ones
    to the envelope table the DC stage reads."""
    out = run_dir(spark, "envelope_validation")
    checked = write_stage(dc.validate_envelopes(_envelopes(spark, folder)), f"{out}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{out}/quarantine")
    checked.where(F.col("valid")).select(*ENVELOPE_SCHEMA.fieldNames()).write.parquet(f"{out}/valid_envelopes")
    return checked.select(*dc.CHECK_COLUMNS)
