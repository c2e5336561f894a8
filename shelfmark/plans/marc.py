"""Catalogue jobs over a folder of MARCXML exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import CATALOGUE_STOP_WORDS, flatten_text, remove_stop_words, tokenize_words
from shelfmark.operators import headings as variants
from shelfmark.operators import marc as m
from shelfmark.operators.sinks import FolderIndex, VersionedTable, write_stage
from shelfmark.session import run_dir
from shelfmark.sources.tables import read_table

# Note fields (with subfields) of the extended note specification.
EXTENDED_NOTE_SPEC = "500a:508a:511a:515a:518a:521ab:530abcd:533abcdefmn:534pabcefklmnt:538aiu:546ab:550a:586a:588a"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marc_files")


def load_records(spark: SparkSession, folder: str, job: str = "marc_load"):
    """(parsed records, file status) of the export folder, staged under a run folder."""
    return m.load_records(_files(spark, folder), run_dir(spark, job))


def bib_table(spark: SparkSession, folder: str) -> DataFrame:
    """Bibliographic rows with the extra ``modified_at`` and ``leader`` columns."""
    records, _ = load_records(spark, folder)
    return m.bib_rows(records)


def load_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """MARCXML exports → bib rows, saved as Parquet; unparsable files are reported."""
    out = run_dir(spark, "marc_bibs")
    records, status = m.load_records(_files(spark, folder), f"{out}/stage")
    status.where(~F.col("well_formed")).write.parquet(f"{out}/unparsed_files")
    return write_stage(m.bib_rows(records).select(*m.BIB_COLUMNS), f"{out}/bibs")


def file_inventory(spark: SparkSession, folder: str, export_folder: str = "marc/exports/") -> DataFrame:
    """Every file with whether it was selected, repaired and well-formed, and its records."""
    files = _files(spark, folder)
    _, status = m.load_records(files, run_dir(spark, "marc_inventory"), export_folder)
    selected = m.select_exports(files, export_folder).select("path", F.lit(True).alias("selected"))
    out = files.select("path").join(selected, "path", "left").join(status, "path", "left")
    sel = F.coalesce(F.col("selected"), F.lit(False))
    return out.select(
        "path", sel.alias("selected"),
        (sel & F.coalesce(F.col("repaired"), F.lit(False))).alias("repaired"),
        F.when(sel, F.col("well_formed")).alias("well_formed"),
        F.when(sel & F.col("well_formed"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("records"),
    )


def record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a missing id or title, repaired characters, deletion or duplicate id."""
    out = run_dir(spark, "marc_validation")
    records, _ = m.load_records(_files(spark, folder), f"{out}/stage")
    fields = F.col("p.fields")
    f245_ok = F.exists(m.data_fields(fields, "245"),
                       lambda f: F.coalesce(m.first_subfield(f, "a"), F.lit("")) != F.lit(""))
    rows = records.select("path", "position", m.marc_id(fields).alias("id"),
                          "replaced_chars", m.is_deleted(F.col("p.leader")).alias("deleted"),
                          (~f245_ok).alias("no_title"))
    rows = rows.withColumn("no_id", F.coalesce(F.col("id"), F.lit("")) == F.lit(""))
    dup_ids = (rows.where(~F.col("no_id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("id", F.lit(True).alias("duplicate_id")))
    flagged = rows.join(dup_ids, "id", "left").select(
        "path", "position", "id", "no_id", "no_title",
        F.coalesce(F.col("replaced_chars"), F.lit(False)).alias("replaced_chars"),
        F.coalesce(F.col("deleted"), F.lit(False)).alias("deleted"),
        F.coalesce(F.col("duplicate_id"), F.lit(False)).alias("duplicate_id"))
    flagged = flagged.where(F.col("no_id") | F.col("no_title") | F.col("replaced_chars")
                            | F.col("deleted") | F.col("duplicate_id"))
    return write_stage(flagged, f"{out}/quarantine")


BIB_STATE = ["id", "modified_at", "path", "position", "deleted", "titles", "subjects", "notes", "allTextArray"]


def merge_bibs(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per id keep the record of the newest file (then greater path, then position);
    the winner may be a deletion, which stays as a tombstone."""
    rows = incoming.select(*BIB_STATE)
    if state is not None:
        rows = state.select(*BIB_STATE).unionByName(rows)
    winner = F.max(F.struct("modified_at", "path", "position", "deleted", "titles", "subjects",
                            "notes", "allTextArray")).alias("w")
    return rows.groupBy("id").agg(winner).select("id", "w.*").select(*BIB_STATE)


def current_bibs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The current catalogue: one row per id from the newest export, deletions removed.

    ``target`` names an existing bib table to merge into; by default a new one is made.
    """
    bibs = bib_table(spark, folder).where(F.col("id").isNotNull())
    incoming = bibs.withColumn("deleted", m.is_deleted(F.col("leader")))
    table = VersionedTable(spark, target or run_dir(spark, "marc_current"))
    state = table.commit(merge_bibs(table.read(), incoming))
    return state.where(~F.col("deleted"))


def bib_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return current_bibs(spark, folder, target).select("id", "path", "titles", "subjects", "notes", "allTextArray")


def from_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw title and subjects re-derived from the saved MARC-in-JSON column."""
    saved = load_bibs(spark, folder)
    schema = "array<struct<leader:string,fields:array<map<string,string>>>>"
    data_schema = "struct<ind1:string,ind2:string,subfields:array<map<string,string>>>"
    rec = saved.select("path", "position", "id",
                       F.get(F.from_json("marc", schema), 0)["fields"].alias("entries"))
    # Each entry maps one tag to a value: text for control fields, an object for data fields.
    fields = F.transform(F.coalesce(F.col("entries"), F.array()), lambda e: F.struct(
        F.get(F.map_keys(e), 0).alias("tag"),
        F.from_json(F.get(F.map_values(e), 0), data_schema).alias("d"),
        F.get(F.map_values(e), 0).alias("v")))
    as_fields = F.transform(fields, lambda f: F.struct(
        f["tag"].alias("tag"), f["d"].isNull().alias("control"), f["v"].alias("value"),
        f["d"]["ind1"].alias("ind1"), f["d"]["ind2"].alias("ind2"),
        F.flatten(F.transform(f["d"]["subfields"], lambda s: F.transform(
            F.map_entries(s), lambda kv: F.struct(kv["key"].alias("code"), kv["value"].alias("value"))
        ))).alias("subfields")))
    out = rec.select("path", "position", "id", as_fields.alias("fields"))
    return out.select("path", "position", "id", m.raw_title(F.col("fields")).alias("title"),
                      F.coalesce(m.raw_subjects(F.col("fields")), F.array().cast("array<string>")).alias("subjects"))


def extract_by_spec(spark: SparkSession, folder: str, spec: str = EXTENDED_NOTE_SPEC) -> DataFrame:
    """Note values selected by a tag-and-subfield specification, every repeat kept."""
    records, _ = load_records(spark, folder, "marc_spec")
    fields = F.col("p.fields")
    return records.select("path", "position", m.marc_id(fields).alias("id"),
                          m.extract_spec(fields, spec).alias("values"))


def to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each record serialised as MARC-in-JSON."""
    records, _ = load_records(spark, folder, "marc_json")
    return records.select("path", "position", m.marc_json(F.col("p.leader"), F.col("p.fields")).alias("marc_json"))


def subject_counts(spark: SparkSession, folder: str, top: int = 200) -> DataFrame:
    """Most used subject terms of the current catalogue."""
    cur = current_bibs(spark, folder)
    per_record = (cur.select("id", F.explode("subjects").alias("subject"))
                  .where(F.col("subject") != "")
                  .groupBy("id", "subject").agg(F.count(F.lit(1)).alias("n")))
    counts = per_record.groupBy("subject").agg(F.count(F.lit(1)).alias("records"),
                                               F.sum("n").alias("occurrences"))
    order = [F.desc("records"), F.desc("occurrences"), F.asc("subject")]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select("subject", "records", "occurrences",
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def heading_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names and subjects of the current catalogue that differ only by small slips, with the form to keep."""
    out = run_dir(spark, "heading_variants")
    records, _ = m.load_records(_files(spark, folder), f"{out}/stage")
    used = m.current_values(records, headings=m.headings(F.col("p.fields")))
    counts = used.select(F.explode("headings").alias("heading")).groupBy("heading").agg(F.count(F.lit(1)).alias("records"))
    return variants.heading_variants(write_stage(counts, f"{out}/headings"), f"{out}/groups")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Current records sharing a normalised title."""
    return m.shared_titles(current_bibs(spark, folder))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Joined text, word tokens and stop-word-free tokens of every bib row."""
    records, _ = load_records(spark, folder, "marc_tokens")
    return catalogue_tokens(m.bib_rows(records)).select("path", "position", "id", "allTextString", "stop_removed")


def catalogue_tokens(bibs: DataFrame) -> DataFrame:
    with_text = bibs.select("path", "position", "id", "subjects",
                            flatten_text(F.col("allTextArray")).alias("allTextString"))
    tok = with_text.withColumn("word_tokens", tokenize_words(F.col("allTextString")))
    out = remove_stop_words(tok, "word_tokens", "stop_removed", CATALOGUE_STOP_WORDS)
    return out.drop("word_tokens")


def index_export_keyed(spark: SparkSession, folder: str, index=None, resource: str = "marc/record") -> DataFrame:
    """Export the current catalogue keyed by id: reruns replace documents."""
    cur = current_bibs(spark, folder)
    docs = cur.select(F.col("id").alias("_id"),
                      F.to_json(F.struct("id", "titles", "subjects", "notes", "allTextArray")).alias("source"))
    base = run_dir(spark, "marc_keyed_index")
    index = index or FolderIndex(spark, f"{base}/index")
    index.upsert(docs, resource)
    return index.documents().select("_id", "source")
