"""Dublin Core records from OAI-PMH envelopes.

An envelope row carries one of three structs: ``record`` (an OAI record
document), ``set`` (a set description) or ``error`` (a harvest error). The
record documents are parsed once; every later step — versions, the current
table, counts — is a Spark expression over the parsed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.xml_records import (
    common_record, DC_ELEMENTS, dc_record, dc_record_native, parsed_once, set_doc_fields, set_doc_xml,
)
from shelfmark.sources.tables import spread

_OAI_DATESTAMP = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?$"


def oai_records(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose ``record`` is not NULL."""
    return envelopes.where(F.col("record").isNotNull())


def oai_sets(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose ``set`` is not NULL."""
    return envelopes.where(F.col("set").isNotNull())


def oai_errors(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose ``error`` is not NULL."""
    return envelopes.where(F.col("error").isNotNull())


def oai_timestamp(text: Column) -> Column:
    """An OAI datestamp (YYYY-MM-DD or YYYY-MM-DDThh:mm:ssZ) as a UTC timestamp.

    Text in any other form gives NULL.
    """
    full = F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z"))).otherwise(text)
    parsed = F.try_to_timestamp(F.regexp_replace(full, "Z$", "+00:00"),
                                F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(text.rlike(_OAI_DATESTAMP), parsed)


def with_document_fields(rows: DataFrame, document: Column, with_elements: bool = False) -> DataFrame:
    """``rows`` plus what their OAI record documents hold, parsed once each.

    This decides for every job whether a document is usable: ``parse_error`` is NULL then. Also adds
    ``header_id``, ``datestamp_text``, ``datestamp`` (timestamp or NULL), ``deleted`` and ``dc``, a struct with the
    texts of each of the 15 DC elements in document order. Documents of the common shape are parsed inside
    the JVM, the few others by a parser that follows namespaces.

    ``with_elements`` also adds ``elements``: every DC child under any name (only where the document is
    usable), and leaves all documents to that parser.
    """
    columns = rows.columns
    whole = rows.withColumn("_document", document)
    document = F.col("_document")
    # One decision per document names the parser that everything about it comes from.
    common = F.lit(False) if with_elements else F.coalesce(common_record(document), F.lit(False))
    parsed = (whole.withColumn("_common", common)
              .withColumn("_other", dc_record(F.when(~F.col("_common"), document)))
              .select("*", parsed_once(dc_record_native(F.when(F.col("_common"), document))).alias("_p")))
    broken = F.when(F.col("_common"), F.col("_p").isNull() | F.col("_p._corrupt_record").isNotNull()).otherwise(
        F.col("_other.parse_error").isNotNull())
    error = (F.when(document.isNull(), F.lit("document is NULL")).when(broken, F.lit("not well-formed XML")))
    elements = F.map_from_entries("_other.elements")

    def either(native, other):
        return F.when(error.isNull(), F.when(F.col("_common"), native).otherwise(other))

    stamp = either(F.col("_p.header.datestamp"), F.col("_other.datestamp"))
    return parsed.select(
        *columns, error.alias("parse_error"),
        either(F.col("_p.header.identifier"), F.col("_other.header_id")).alias("header_id"),
        stamp.alias("datestamp_text"), oai_timestamp(stamp).alias("datestamp"),
        F.coalesce(either(F.col("_p.header._status") == F.lit("deleted"), F.col("_other.deleted")),
                   F.lit(False)).alias("deleted"),
        either(F.col("_p.metadata.dc"),
               F.struct(*(F.try_element_at(elements, F.lit(e)).alias(e) for e in DC_ELEMENTS))).alias("dc"),
        *([F.when(error.isNull(), elements).alias("elements")] if with_elements else []))


def parse_records(envelopes: DataFrame, keep: list[str] | None = None, with_elements: bool = False) -> DataFrame:
    """Parse the record document of every record envelope: its delivery, ``oai_id``, ``set_ids`` and the
    columns of ``with_document_fields``."""
    records = spread(oai_records(envelopes))
    whole = records.select(
        *(keep or []), "set_spec", "endpoint", "harvested_at", "page_no", F.col("record.id").alias("oai_id"),
        F.col("record.set_ids").alias("set_ids"), F.col("record.document").alias("document"))
    return with_document_fields(whole, F.col("document"), with_elements).drop("document")


def dc_value(name: str, dc: Column | None = None) -> Column:
    """Text of the last occurrence of a DC element; NULL when absent or empty."""
    dc = F.col("dc") if dc is None else dc
    return F.nullif(F.try_element_at(dc[name], F.lit(-1)), F.lit(""))


def dc_columns(dc: Column | None = None) -> list[Column]:
    """The fifteen DC columns: last occurrence wins, empty or absent is NULL."""
    return [dc_value(name, dc).alias(name) for name in DC_ELEMENTS]


def dc_table(parsed: DataFrame) -> DataFrame:
    """One row per record envelope: ``oai_id``, the 15 DC columns, ``parse_error``."""
    return parsed.select("oai_id", *dc_columns(), "parse_error")


def element_arrays(parsed: DataFrame) -> DataFrame:
    """Every DC element with all its repeated values, for usable documents
    (``parsed`` from ``parse_records(..., with_elements=True)``)."""
    usable = parsed.where(F.col("parse_error").isNull() & F.col("oai_id").isNotNull()
                          & F.col("elements").isNotNull())
    return usable.select("oai_id", F.col("elements").alias("elements"))


def dc_document_json(elements: Column) -> Column:
    """A schemaless JSON document: each element's last value, JSON null when empty."""
    last = F.transform_values(elements, lambda k, v: F.nullif(F.try_element_at(v, F.lit(-1)), F.lit("")))
    return F.to_json(last)


def versions(parsed: DataFrame) -> DataFrame:
    """Record envelopes with a usable document and an OAI-form datestamp."""
    return parsed.where(
        F.col("oai_id").isNotNull() & F.col("parse_error").isNull() & F.col("datestamp").isNotNull()
    )


def change_log(parsed: DataFrame) -> DataFrame:
    """(oai_id, datestamp, element, deleted, old_values, new_values): what each version changed in the one before it.

    ``parsed`` comes from ``parse_records(..., with_elements=True)``. Only datestamps are put in order, so an identifier with
    very many versions never has its texts in one place: each version meets its predecessor by id and datestamp.
    """
    elements = F.when(F.col("deleted"), F.create_map().cast("map<string,array<string>>")).otherwise(F.col("elements"))
    latest = versions(parsed).groupBy("oai_id", "datestamp").agg(
        F.max_by(F.struct("deleted", elements.alias("elements")), F.struct("harvested_at", F.to_json(elements))).alias("v"))
    latest = latest.select("oai_id", "datestamp", "v.*")
    order = Window.partitionBy("oai_id").orderBy("datestamp")
    stamps = latest.select("oai_id", "datestamp").withColumn("before", F.lag("datestamp").over(order)).where("before is not null")
    before = latest.select("oai_id", F.col("datestamp").alias("before"), F.col("elements").alias("old"))
    both = stamps.join(latest, ["oai_id", "datestamp"]).join(before, ["oai_id", "before"])
    none = F.array().cast("array<string>")
    names = F.array_union(F.map_keys("old"), F.map_keys("elements"))
    values = both.select("oai_id", "datestamp", F.explode(names).alias("element"), "deleted", "old", "elements").select(
        "oai_id", "datestamp", "element", "deleted", F.coalesce(F.try_element_at("old", F.col("element")), none).alias("old_values"),
        F.coalesce(F.try_element_at("elements", F.col("element")), none).alias("new_values"))
    return values.where(F.col("old_values") != F.col("new_values"))


# Columns of the current-table state: the winning version of every identifier,
# deletions included so that a stale copy cannot bring a deleted record back.
STATE_COLUMNS = ["oai_id", "datestamp", "harvested_at", "deleted", "set_spec", "set_ids",
                 *DC_ELEMENTS, "subjects"]


def version_rows(parsed_versions: DataFrame) -> DataFrame:
    """Project versions onto the state columns (deleted versions carry no DC values)."""
    live = ~F.col("deleted")
    cols = [F.when(live, dc_value(n)).alias(n) for n in DC_ELEMENTS]
    subjects = F.when(live, F.coalesce(F.col("dc.subject"), F.array().cast("array<string>")))
    return parsed_versions.select(
        "oai_id", "datestamp", "harvested_at", "deleted", "set_spec", "set_ids", *cols,
        subjects.alias("subjects"),
    )


def merge_state(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge version rows into the state: per identifier the latest datestamp wins,
    then the latest harvest time; further ties resolve on the remaining values.

    A max over one struct is a hash-partitioned aggregate with map-side
    combining, so an identifier delivered many times never lands whole in one
    task. Merging the same rows again returns the same state.
    """
    rows = incoming.select(*STATE_COLUMNS)
    if state is not None:
        rows = state.select(*STATE_COLUMNS).unionByName(rows)
    rest = [c for c in STATE_COLUMNS if c not in ("oai_id", "datestamp", "harvested_at")]
    winner = F.max(F.struct("datestamp", "harvested_at", *rest)).alias("w")
    merged = rows.groupBy("oai_id").agg(winner)
    return merged.select("oai_id", "w.*").select(*STATE_COLUMNS)


CURRENT_COLUMNS = ["oai_id", "datestamp", "set_spec", "set_ids", *DC_ELEMENTS]


def current_records(state: DataFrame) -> DataFrame:
    """The current DC table: winning versions that are not deletions."""
    return state.where(~F.col("deleted"))


def set_descriptions(envelopes: DataFrame) -> DataFrame:
    """The latest description of every (endpoint, set id) from ListSets envelopes."""
    sets = oai_sets(envelopes).where(F.col("set.id").isNotNull())
    latest = sets.groupBy("endpoint", F.col("set.id").alias("set_id")).agg(
        F.max_by(F.col("set.document"), F.col("harvested_at")).alias("document"))
    raw = latest.select("endpoint", "set_id", parsed_once(set_doc_xml(F.col("document"))).alias("x"))
    parsed = raw.select("endpoint", "set_id", set_doc_fields(F.col("x")).alias("d"))
    return parsed.select("endpoint", "set_id", "d.set_name", "d.set_description")


def error_report(envelopes: DataFrame) -> DataFrame:
    """Every harvest error envelope with where and when it happened."""
    return oai_errors(envelopes).select(
        "endpoint", "set_spec", "harvested_at", "page_no",
        F.col("error.code").alias("code"), F.col("error.message").alias("message"),
        F.col("error.url").alias("url"),
    )


def envelope_kind() -> Column:
    r, s, e = (F.col(c).isNotNull().cast("int") for c in ("record", "set", "error"))
    one = (r + s + e) == 1
    return (F.when(one & F.col("record").isNotNull(), "record")
            .when(one & F.col("set").isNotNull(), "set")
            .when(one & F.col("error").isNotNull(), "error")
            .otherwise("invalid"))


CHECK_COLUMNS = ["set_spec", "endpoint", "harvested_at", "oai_id", "kind", "valid", "deleted", "reason"]


def validate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Classify every envelope and say why an invalid one is invalid.

    The envelope's own columns are kept beside the check columns, so valid
    envelopes can go on to the DC stage and invalid ones to quarantine.
    """
    env = envelopes.withColumn("kind", envelope_kind())
    is_record = F.col("kind") == "record"
    env = with_document_fields(env, F.when(is_record, F.col("record.document")))
    reason = (
        F.when(F.col("kind") == "invalid", F.lit("envelope does not hold exactly one of record, set, error"))
        .when(is_record & F.col("record.id").isNull(), F.lit("record id is NULL"))
        .when(is_record & F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(is_record & (F.col("header_id").isNull() | (F.col("header_id") != F.col("record.id"))),
              F.lit("header identifier differs from record id"))
        .when(is_record & (F.coalesce(F.col("datestamp_text"), F.lit("")) == ""),
              F.lit("header has no datestamp"))
        .when((F.col("kind") == "set") & F.col("set.id").isNull(), F.lit("set id is NULL"))
        .when((F.col("kind") == "error") & F.col("error.code").isNull(), F.lit("error code is NULL"))
    )
    env = env.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return env.select(
        "set_spec", "endpoint", "harvested_at", "page_no", "record", "set", "error",
        F.col("record.id").alias("oai_id"),
        "kind",
        valid.alias("valid"),
        (valid & is_record & F.col("deleted")).alias("deleted"),
        "reason",
    )


def near_duplicate_words(title: Column, description: Column) -> Column:
    """Distinct lower-cased runs of Unicode letters and digits in title and description."""
    text = F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(description, F.lit("")))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(words)



def set_pair_counts(records: DataFrame) -> DataFrame:
    """(set_a < set_b, shared): records whose ``set_ids`` hold both sets.

    The pairs of one record come from its own short list of sets; the counts are
    a hash aggregate over those pairs.
    """
    sets = records.select(F.array_sort(F.array_distinct(F.filter("set_ids", lambda s: s.isNotNull()))).alias("s"))
    sets = sets.where(F.size("s") >= 2)
    n = F.size("s")
    pairs = F.flatten(F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.transform(
        F.sequence(i + 1, n), lambda j: F.struct(F.element_at("s", i).alias("set_a"),
                                                 F.element_at("s", j).alias("set_b")))))
    exploded = sets.select(F.explode(pairs).alias("p")).select("p.set_a", "p.set_b")
    return exploded.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).alias("shared"))


def normalize_heading(value: Column) -> Column:
    """Trim, turn each whitespace run into one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(value, r"(?U)\s+", " ")))


def ranked_subjects(records: DataFrame, top: int = 100) -> DataFrame:
    """(subject, records, rank): normalised headings by the number of records holding
    them, ties by heading; each record counts once per heading."""
    subjects = records.select(F.array_distinct(F.filter(
        F.transform("subjects", normalize_heading), lambda s: s != F.lit(""))).alias("s"))
    counts = subjects.select(F.explode("s").alias("subject")).groupBy("subject").agg(
        F.count(F.lit(1)).alias("records"))
    order = [F.desc("records"), F.asc("subject")]
    ranked = counts.orderBy(*order).limit(top)
    return ranked.select("subject", "records", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


# Elements whose values serve as search facets.
FACET_ELEMENTS = ["type", "format", "language", "rights"]


def facet_value_counts(records: DataFrame) -> DataFrame:
    """(element, value, records) over the facet elements, values trimmed, empty skipped."""
    long = records.select(*FACET_ELEMENTS).unpivot([], FACET_ELEMENTS, "element", "raw")
    trimmed = F.regexp_replace(F.col("raw"), r"(?U)^\s+|\s+$", "")
    vals = long.select("element", trimmed.alias("value")).where(
        F.col("value").isNotNull() & (F.col("value") != ""))
    return vals.groupBy("element", "value").agg(F.count(F.lit(1)).alias("records"))
