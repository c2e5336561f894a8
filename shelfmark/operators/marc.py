"""MARCXML catalogue records.

Export files are decoded with invalid UTF-8 replaced by U+FFFD and cut into
record elements inside the JVM. The records are then spread over the cluster
— one export may hold a third of the catalogue — and each is parsed with
``from_xml`` into its leader and ordered fields. Only the small remainder of
each file outside its records goes through a Python well-formedness check. Titles, subjects, notes, JSON and validation flags
are higher-order column expressions over those fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import merge_arrays, normalize_term
from shelfmark.functions.xml_records import marc_fields, marc_record, marc_xml, mixes_fields, parsed_once, well_formed
from shelfmark.sources.tables import spread

# Comments and CDATA sections (group 1), whose content is no markup, or a record element with any
# namespace prefix: self-closed, or through its closing tag.
RECORD_ELEMENT = (r"(?s)(<!--.*?-->|<!\[CDATA\[.*?\]\]>)|<(?:[A-Za-z_][\w.\-]*:)?record(?:\s[^>]*)?/>"
                  r"|<(?:[A-Za-z_][\w.\-]*:)?record(?:\s[^>]*)?>.*?</(?:[A-Za-z_][\w.\-]*:)?record\s*>")
# The attributes of the document's root start tag, after any prolog.
ROOT_ATTRIBUTES = r"^\s*(?:(?:<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)\s*)*<[A-Za-z_][\w.:\-]*([^>]*)>"
NS_DECLARATION = r"""(xmlns(?::[\w.\-]+)?\s*=\s*(?:"[^"]*"|'[^']*'))"""

# Subject-added-entry fields: personal, corporate and meeting names, uniform
# titles, chronological and topical terms, geographic names, uncontrolled and
# faceted terms, hierarchical places, and the local 69X fields.
SUBJECT_TAGS = ["600", "610", "611", "630", "648", "650", "651", "653", "654", "655", "656",
                "657", "658", "662", "690", "691", "696", "697", "698", "699"]

# Note fields and the subfields read from the first field of each tag, in order.
NOTE_SPEC = [("500", "a"), ("502", "abcgo"), ("505", "agrt"), ("508", "a"), ("511", "a"),
             ("515", "a"), ("518", "a")]


def select_exports(files: DataFrame, folder: str = "marc/exports/") -> DataFrame:
    """Files named ``*.xml`` directly inside ``folder`` (not in subfolders)."""
    return files.where(F.col("path").startswith(folder)
                       & F.substring(F.col("path"), len(folder) + 1, 1 << 30).rlike(r"^[^/]*\.xml$"))


def decode_exports(files: DataFrame) -> DataFrame:
    """Decode bytes as UTF-8 with U+FFFD replacements and cut the record elements."""
    raw = F.col("content").cast("string")
    decoded = spread(files).select("path", "modified_at",
                           (~F.is_valid_utf8(raw)).alias("repaired"),
                           F.make_valid_utf8(raw).alias("text"))
    return decoded.select(
        "path", "modified_at", "repaired",
        F.array_join(F.regexp_extract_all(
            F.regexp_extract(F.col("text"), ROOT_ATTRIBUTES, 1), F.lit(NS_DECLARATION), 1),
            " ").alias("ns_decls"),
        well_formed(F.regexp_replace(F.col("text"), RECORD_ELEMENT, "$1")).alias("skeleton_ok"),
        F.filter(F.regexp_extract_all(F.col("text"), F.lit(RECORD_ELEMENT), 0), lambda c: ~c.startswith("<!")).alias("chunks"),
    )


def parse_exports(decoded: DataFrame) -> DataFrame:
    """One row per record element with its parse, carrying its file's flags.

    A file without record elements keeps one row with a NULL ``position``, so
    every file's flags reach ``file_status``.
    """
    chunks = decoded.select("path", "modified_at", "repaired", "skeleton_ok", "ns_decls",
                            F.posexplode_outer("chunks").alias("pos", "chunk"))
    chunks = spread(chunks, "path", "pos")
    # The JVM parse groups fields by kind, so records that mix them are parsed in document order instead.
    mixed = mixes_fields(F.col("chunk"))
    raw = chunks.select("path", "modified_at", "repaired", "skeleton_ok", "pos", "chunk", "ns_decls", mixed.alias("mixed"),
                        marc_record(F.when(mixed, F.col("chunk")), F.when(mixed, F.col("ns_decls"))).alias("in_order"))
    raw = raw.select("*", parsed_once(marc_xml(F.when(~F.col("mixed"), F.col("chunk")), F.col("ns_decls"))).alias("x"))
    return raw.select("path", "modified_at", "repaired", "skeleton_ok",
                      (F.col("pos") + 1).cast("int").alias("position"),
                      (F.instr(F.col("chunk"), "\ufffd") > 0).alias("replaced_chars"),
                      F.when(F.col("mixed"), F.col("in_order")).when(F.col("chunk").isNotNull(),
                             marc_fields(F.col("x"), F.col("chunk"), F.col("ns_decls"))).alias("p"))


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file: repaired, well-formed (the part outside its records and every
    record parse) and the number of MARC records."""
    is_record = F.col("position").isNotNull()
    per_file = parsed.groupBy("path").agg(
        F.bool_and(F.col("repaired")).alias("repaired"),
        F.bool_and(F.col("skeleton_ok")).alias("skeleton_ok"),
        F.bool_and(F.when(is_record, F.col("p.ok")).otherwise(F.lit(True))).alias("chunks_ok"),
        F.count(F.when(is_record & F.col("p.ok") & F.col("p.marc"), True)).alias("marc_records"))
    ok = F.coalesce(F.col("skeleton_ok"), F.lit(False)) & F.col("chunks_ok")
    return per_file.select("path", "repaired", ok.alias("well_formed"),
                           F.col("marc_records").cast("bigint").alias("records"))


def data_fields(fields: Column, tag: str) -> Column:
    return F.filter(fields, lambda f: ~f["control"] & (f["tag"] == F.lit(tag)))


def first_subfield(field: Column, code: str) -> Column:
    return F.get(F.filter(field["subfields"], lambda s: s["code"] == F.lit(code)), 0)["value"]


def marc_id(fields: Column) -> Column:
    """Value of the first control field 001, NULL if none."""
    return F.get(F.filter(fields, lambda f: f["control"] & (f["tag"] == F.lit("001"))), 0)["value"]


def raw_title(fields: Column) -> Column:
    """First 245 $a, plus ' ' and $b when both exist; NULL without 245 or $a."""
    f245 = F.get(data_fields(fields, "245"), 0)
    a, b = first_subfield(f245, "a"), first_subfield(f245, "b")
    return F.when(a.isNotNull() & b.isNotNull(), F.concat(a, F.lit(" "), b)).otherwise(a)


def raw_subjects(fields: Column) -> Column:
    """Every subfield a-z of every subject field, in record order."""
    tags = F.array(*[F.lit(t) for t in SUBJECT_TAGS])
    subject_fields = F.filter(fields, lambda f: ~f["control"] & F.array_contains(tags, f["tag"]))
    return F.flatten(F.transform(subject_fields, lambda f: F.transform(
        F.filter(f["subfields"], lambda s: s["code"].rlike("^[a-z]$")), lambda s: s["value"])))


def notes(fields: Column, spec=NOTE_SPEC) -> Column:
    """For each note tag present, its first field's first subfield per code ('' if absent)."""
    parts = []
    for tag, codes in spec:
        first = F.get(data_fields(fields, tag), 0)
        values = F.array(*[normalize_term(first_subfield(first, c)) for c in codes])
        parts.append(F.when(F.size(data_fields(fields, tag)) > 0, values)
                     .otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def parse_spec(spec: str) -> list[tuple[str, str]]:
    """'500a:521ab' → [('500', 'a'), ('521', 'ab')]."""
    out = []
    for entry in spec.split(":"):
        entry = entry.strip()
        if entry:
            out.append((entry[:3], entry[3:]))
    return out


def extract_spec(fields: Column, spec: str) -> Column:
    """Normalised values of every listed subfield of every field of each listed tag."""
    parts = []
    for tag, codes in parse_spec(spec):
        code_arr = F.array(*[F.lit(c) for c in codes])
        parts.append(F.flatten(F.transform(data_fields(fields, tag), lambda f: F.transform(
            F.filter(f["subfields"], lambda s: F.array_contains(code_arr, s["code"])),
            lambda s: normalize_term(s["value"])))))
    if not parts:
        return F.array().cast("array<string>")
    return F.concat(*parts)


def marc_json(leader: Column, fields: Column) -> Column:
    """MARC-in-JSON: a one-element array of {"leader", "fields"}."""
    opts = {"ignoreNullFields": "false"}

    def field_json(f):
        data = F.struct(f["ind1"].alias("ind1"), f["ind2"].alias("ind2"),
                        F.transform(f["subfields"], lambda s: F.create_map(s["code"], s["value"]))
                        .alias("subfields"))
        return F.when(f["control"], F.to_json(F.create_map(f["tag"], f["value"]), opts)).otherwise(
            F.to_json(F.create_map(f["tag"], data), opts))

    head = F.regexp_replace(F.to_json(F.struct(leader.alias("leader")), opts), r"\}$", "")
    body = F.array_join(F.transform(F.coalesce(fields, F.array()), field_json), ",")
    return F.concat(F.lit("["), head, F.lit(',"fields":['), body, F.lit("]}]"))


def bib_rows(records: DataFrame) -> DataFrame:
    """Bibliographic rows: id, marc JSON, normalised titles, subjects, notes, all text."""
    fields = F.col("p.fields")
    titles = F.array(normalize_term(raw_title(fields)))
    subjects = F.transform(raw_subjects(fields), normalize_term)
    out = records.select(
        "path", "position", marc_id(fields).alias("id"),
        marc_json(F.col("p.leader"), fields).alias("marc"),
        titles.alias("titles"), subjects.alias("subjects"), notes(fields).alias("notes"),
        "modified_at", F.col("p.leader").alias("leader"),
    )
    return out.withColumn("allTextArray", merge_arrays(F.col("titles"), F.col("subjects"), F.col("notes")))


BIB_COLUMNS = ["path", "position", "id", "marc", "titles", "subjects", "notes", "allTextArray"]


def load_records(files: DataFrame, stage: str, folder: str = "marc/exports/") -> tuple[DataFrame, DataFrame]:
    """(records of well-formed selected files, per-file status of selected files).

    Files are decoded, cut and parsed in one pass whose rows are written under
    ``stage`` once, so the status and the records read the same parse.
    """
    spark = files.sparkSession
    parse_exports(decode_exports(select_exports(files, folder))).write.parquet(f"{stage}/records")
    parsed = spark.read.parquet(f"{stage}/records")
    status = file_status(parsed)
    good = status.where(F.col("well_formed")).select("path")
    records = (parsed.where(F.col("position").isNotNull()).join(good, "path", "left_semi")
               .where(F.col("p.ok") & F.col("p.marc")))
    return records, status


def is_deleted(leader: Column) -> Column:
    return F.substring(leader, 6, 1) == F.lit("d")


def current_values(records: DataFrame, **values: Column) -> DataFrame:
    """(id, *values) of the current catalogue: per id the record of the newest file, then the greater path and
    position, without deleted ones. Values that can't be ordered, such as maps, can't be taken."""
    rows = records.select(marc_id(F.col("p.fields")).alias("id"), "modified_at", "path", "position",
                          is_deleted(F.col("p.leader")).alias("deleted"), *(v.alias(k) for k, v in values.items()))
    winner = F.max(F.struct("modified_at", "path", "position", "deleted", *values)).alias("w")
    return rows.where("id is not null").groupBy("id").agg(winner).where("not w.deleted").select("id", *(f"w.{k}" for k in values))


# Fields of personal, corporate and meeting names as main and added entries.
NAME_TAGS = ["100", "110", "111", "700", "710", "711"]


def headings(fields: Column) -> Column:
    """The distinct normalised names and subjects of a record: subfields a, spaces made single, none empty."""
    tags = F.array(*(F.lit(t) for t in NAME_TAGS + SUBJECT_TAGS))
    wanted = F.filter(fields, lambda f: ~f["control"] & F.array_contains(tags, f["tag"]))
    values = F.flatten(F.transform(wanted, lambda f: F.transform(F.filter(f["subfields"], lambda s: s["code"] == "a"), lambda s: s["value"])))
    clean = F.transform(values, lambda v: F.trim(F.regexp_replace(normalize_term(v), r"(?U)\s+", " ")))
    return F.array_distinct(F.filter(clean, lambda v: v != ""))


def shared_titles(bibs: DataFrame) -> DataFrame:
    """Normalised first titles held by at least two ids, with the ids sorted."""
    key = F.trim(F.regexp_replace(F.get(F.col("titles"), 0), r"(?U)\s+", " "))
    keyed = bibs.select(key.alias("title_key"), "id").where(F.col("title_key") != "")
    counts = keyed.groupBy("title_key").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)
    shared = keyed.join(counts, "title_key", "left_semi")
    return shared.groupBy("title_key").agg(F.array_sort(F.collect_list("id")).alias("ids"),
                                           F.count(F.lit(1)).alias("records"))
