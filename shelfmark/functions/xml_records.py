"""Parsers for the XML documents the jobs read.

Each parser takes one document per row and returns a struct of the few values
the jobs need: well-formedness, header fields, element texts. All selection,
grouping, merging and counting afterwards happens in Spark expressions. The
parsers use the standard library's expat-based ElementTree, which checks
well-formedness, resolves namespaces to URIs and decodes entity and character
references. Documents reach them a few at a time, not in columnar batches of
thousands, which large documents would turn into gigabytes.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Namespace URIs defined by the OAI-PMH, OAI Dublin Core and MARC21 slim schemas.
OAI_DC_NS = "http://www.openarchives.org/OAI/2.0/oai_dc/"
MARC_NS = "http://www.loc.gov/MARC21/slim"


def local_name(tag) -> str | None:
    if not isinstance(tag, str):
        return None
    return tag.rsplit("}", 1)[-1]


def namespace(tag) -> str:
    if isinstance(tag, str) and tag.startswith("{"):
        return tag[1:].split("}", 1)[0]
    return ""


def _child(el, name):
    for c in el:
        if local_name(c.tag) == name:
            return c
    return None


def _header(root):
    if local_name(root.tag) == "header":
        return root
    for el in root.iter():
        if local_name(el.tag) == "header":
            return el
    return None


def _dc_elements(root):
    """Direct children of every oai_dc:dc element, in document order."""
    out: dict[str, list[str]] = {}
    for dc in root.iter(f"{{{OAI_DC_NS}}}dc"):
        for child in dc:
            name = local_name(child.tag)
            if name is None:
                continue
            out.setdefault(name, []).append(child.text or "")
    return out


# ---------------------------------------------------------------- OAI record, natively
# The fifteen elements of simple Dublin Core, in their standard order.
DC_ELEMENTS = [
    "title", "creator", "subject", "description", "publisher", "contributor", "date",
    "type", "format", "identifier", "source", "language", "relation", "coverage", "rights",
]

DC_XML_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([
        T.StructField("identifier", T.StringType()),
        T.StructField("datestamp", T.StringType()),
        T.StructField("_status", T.StringType()),
    ])),
    T.StructField("metadata", T.StructType([
        T.StructField("dc", T.StructType([T.StructField(e, T.ArrayType(T.StringType())) for e in DC_ELEMENTS])),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

# Element names match by local name whatever the prefix; text keeps its spaces;
# a document that is not well-formed keeps only its text in _corrupt_record.
XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def parsed_once(parsed: Column) -> Column:
    """Wrap a parse so it is computed once per row.

    The optimizer may copy an expression into every filter and projection that
    reads its fields; producing the value from a one-element generator makes it
    a column of its own that later operators only reference.
    """
    return F.explode(F.array(parsed))


def dc_record_native(doc: Column) -> Column:
    """Parse an OAI ``<record>`` inside the JVM: header fields and the 15 DC elements,
    each as the array of its texts in document order ('' for an empty element)."""
    return F.from_xml(doc, DC_XML_SCHEMA, XML_OPTIONS)


def common_record(doc: Column) -> Column:
    """Whether an OAI ``<record>`` has the shape that ``dc_record_native`` reads exactly.

    One record element and nothing after it, at most one DC block, which stands directly under
    ``metadata`` in the OAI-DC namespace, no prefix but the declared usual ones, no comments or CDATA,
    and no markup within an element's text. Other documents need a parser that follows namespaces.
    """
    blocks = F.regexp_count(doc, F.lit(r"<(?:[\w.-]+:)?dc[\s/>]"))
    usual = doc.rlike(rf'<metadata>\s*<oai_dc:dc\s[^>]*xmlns:oai_dc="{OAI_DC_NS}"')
    within = rf"<(?:dc:)?(?:{'|'.join(DC_ELEMENTS)})(?:\s[^>]*)?(?<!/)>[^<]*<[^/]"
    return (doc.rlike(r"^\s*<record[\s>]") & ~doc.rlike(within) & doc.rlike(r"</record>\s*$")
            & (F.regexp_count(doc, F.lit(r"</?record[\s/>]")) == 2) & ((blocks == 0) | ((blocks == 1) & usual))
            & ~doc.rlike(r"<!|</?(?!oai_dc:|dc:)[\w.-]+:|\s(?!xmlns:|xml:|xsi:)[\w.-]+:[\w.-]+\s*=\s*[\"']")
            & (~doc.contains("<dc:") | doc.contains(" xmlns:dc="))
            & (~doc.contains(" xsi:") | doc.contains(" xmlns:xsi=")))


# ---------------------------------------------------------------- OAI record, any element name
DC_RECORD_SCHEMA = T.StructType([
    T.StructField("parse_error", T.StringType()),
    T.StructField("header_id", T.StringType()),
    T.StructField("datestamp", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("elements", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("values", T.ArrayType(T.StringType())),
    ]))),
])


def parse_dc_record(doc: str | None) -> dict:
    if doc is None:
        return {"parse_error": "document is NULL", "header_id": None, "datestamp": None,
                "deleted": None, "elements": None}
    try:
        root = ET.fromstring(doc)
    except ET.ParseError as exc:
        return {"parse_error": f"not well-formed XML: {exc}", "header_id": None,
                "datestamp": None, "deleted": None, "elements": None}
    header = _header(root)
    header_id = datestamp = None
    deleted = False
    if header is not None:
        ident = _child(header, "identifier")
        stamp = _child(header, "datestamp")
        header_id = None if ident is None else (ident.text or "")
        datestamp = None if stamp is None else (stamp.text or "")
        deleted = header.get("status") == "deleted"
    elements = [{"name": k, "values": v} for k, v in _dc_elements(root).items()]
    return {"parse_error": None, "header_id": header_id, "datestamp": datestamp,
            "deleted": deleted, "elements": elements}


_dc_record_udf = F.udf(parse_dc_record, DC_RECORD_SCHEMA, useArrow=False)


def dc_record(doc: Column) -> Column:
    """Parse an OAI ``<record>`` document: header fields and every DC child."""
    return _dc_record_udf.asNondeterministic()(doc)


# ---------------------------------------------------------------- OAI set
def parse_set_doc(doc: str | None) -> dict:
    """Name and description of a set description with ElementTree (used to check
    the ``from_xml`` version)."""
    if doc is None:
        return {"set_name": None, "set_description": None}
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return {"set_name": None, "set_description": None}
    name = _child(root, "setName")
    desc = _child(root, "setDescription")
    return {"set_name": (name.text or None) if name is not None else None,
            "set_description": (desc.text or None) if desc is not None else None}


SET_XML_SCHEMA = T.StructType([
    T.StructField("setName", T.ArrayType(T.StringType())),
    T.StructField("setDescription", T.ArrayType(T.StringType())),
    T.StructField("_corrupt_record", T.StringType()),
])


def set_doc_xml(doc: Column) -> Column:
    """``from_xml`` of an OAI ``<set>`` description."""
    return F.from_xml(doc, SET_XML_SCHEMA, XML_OPTIONS)


def set_doc_fields(x: Column) -> Column:
    """Struct(set_name, set_description): the first child's text, NULL when absent or empty."""
    ok = x.isNotNull() & x["_corrupt_record"].isNull()

    def first(name):
        return F.when(ok, F.nullif(F.get(x[name], 0), F.lit("")))

    return F.struct(first("setName").alias("set_name"), first("setDescription").alias("set_description"))


# ---------------------------------------------------------------- OAI response page
PAGE_RECORD = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("oai_id", T.StringType()),
    T.StructField("datestamp", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("title", T.StringType()),
])

LIST_RECORDS_SCHEMA = T.StructType([
    T.StructField("good", T.BooleanType()),
    T.StructField("token", T.StringType()),
    T.StructField("complete_list_size", T.StringType()),
    T.StructField("records", T.ArrayType(PAGE_RECORD)),
])


def parse_list_records(body: str | None) -> dict:
    bad = {"good": False, "token": None, "complete_list_size": None, "records": None}
    if body is None:
        return bad
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return bad
    lr = root if local_name(root.tag) == "ListRecords" else None
    if lr is None:
        for el in root.iter():
            if local_name(el.tag) == "ListRecords":
                lr = el
                break
    if lr is None:
        return bad
    token = size = None
    records = []
    for child in lr:
        name = local_name(child.tag)
        if name == "resumptionToken" and token is None:
            token = child.text or ""
            size = child.get("completeListSize")
        elif name == "record":
            header = _header(child)
            oai_id = stamp = None
            deleted = False
            if header is not None:
                ident = _child(header, "identifier")
                ds = _child(header, "datestamp")
                oai_id = None if ident is None else (ident.text or "")
                stamp = None if ds is None else (ds.text or "")
                deleted = header.get("status") == "deleted"
            titles = _dc_elements(child).get("title")
            title = (titles[-1] or None) if titles else None
            records.append({"pos": len(records) + 1, "oai_id": oai_id, "datestamp": stamp,
                            "deleted": deleted, "title": title})
    return {"good": True, "token": token, "complete_list_size": size, "records": records}


_list_records_udf = F.udf(parse_list_records, LIST_RECORDS_SCHEMA, useArrow=False)


def list_records(body: Column) -> Column:
    """Split a ListRecords response of any shape into its token and record headers."""
    return _list_records_udf.asNondeterministic()(body)


LIST_RECORDS_XML_SCHEMA = T.StructType([
    T.StructField("ListRecords", T.StructType([
        T.StructField("record", T.ArrayType(T.StructType([
            T.StructField("header", T.StructType([
                T.StructField("identifier", T.StringType()),
                T.StructField("datestamp", T.StringType()),
                T.StructField("_status", T.StringType()),
            ])),
            T.StructField("metadata", T.StructType([
                T.StructField("dc", T.StructType([T.StructField("title", T.ArrayType(T.StringType()))])),
            ])),
        ]))),
        T.StructField("resumptionToken", T.StructType([
            T.StructField("_VALUE", T.StringType()),
            T.StructField("_completeListSize", T.StringType()),
        ])),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])


def list_records_xml(body: Column) -> Column:
    """``from_xml`` of an OAI-PMH response with its ListRecords content."""
    return F.from_xml(body, LIST_RECORDS_XML_SCHEMA, XML_OPTIONS)


def common_page(body: Column) -> Column:
    """Whether an OAI-PMH response has the shape that ``list_records_xml`` reads exactly.

    One root and nothing after it, the list directly below, and what ``common_record`` asks of each record.
    """
    def count(pattern):
        return F.regexp_count(body, F.lit(pattern))

    blocks = count(r"<(?:[\w.-]+:)?dc[\s/>]")
    texts = "dc:title|title|identifier|datestamp|resumptionToken"
    return (body.rlike(r"^\s*(?:<\?xml[^>]*\?>\s*)?<OAI-PMH[\s>]") & body.rlike(r"</OAI-PMH>\s*$")
            & (count(r"</?OAI-PMH[\s/>]") == 2) & (count(r"<resumptionToken[\s/>]") <= 1)
            & (count(r"<ListRecords[\s/>]") == count(r"(?:</request>|<request[^>]*/>)\s*<ListRecords[\s/>]"))
            & (count(r"<ListRecords[\s/>]") <= 1)
            & (blocks == count(rf'<metadata>\s*<oai_dc:dc\s[^>]*xmlns:oai_dc="{OAI_DC_NS}"'))
            & ((count("<dc:") == 0) | ((blocks > 0) & (count(r"<oai_dc:dc\s[^>]*xmlns:dc=") == blocks)))
            & ~body.rlike(rf"<(?:{texts})(?:\s[^>]*)?(?<!/)>[^<]*<[^/]")
            & ~body.rlike(r"<!|</?(?!oai_dc:|dc:)[\w.-]+:|\s(?!xmlns:|xml:|xsi:)[\w.-]+:[\w.-]+\s*=\s*[\"']")
            & (~body.contains(" xsi:") | body.contains(" xmlns:xsi=")))


def list_records_fields(x: Column) -> Column:
    """The struct of ``list_records`` from a ``list_records_xml`` parse column."""
    lr = x["ListRecords"]
    good = x.isNotNull() & x["_corrupt_record"].isNull() & lr.isNotNull()
    token = lr["resumptionToken"]
    records = F.transform(F.coalesce(lr["record"], F.array()), lambda r, i: F.struct(
        (i + 1).cast("int").alias("pos"), r["header"]["identifier"].alias("oai_id"),
        r["header"]["datestamp"].alias("datestamp"),
        F.coalesce(r["header"]["_status"] == F.lit("deleted"), F.lit(False)).alias("deleted"),
        F.nullif(F.try_element_at(r["metadata"]["dc"]["title"], F.lit(-1)), F.lit("")).alias("title")))
    return F.struct(
        F.coalesce(good, F.lit(False)).alias("good"),
        F.when(good & token.isNotNull(), F.coalesce(token["_VALUE"], F.lit(""))).alias("token"),
        F.when(good, token["_completeListSize"]).alias("complete_list_size"),
        F.when(good, records).alias("records"))


# ---------------------------------------------------------------- MARCXML record
MARC_SUBFIELD = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("value", T.StringType()),
])
MARC_FIELD = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("control", T.BooleanType()),
    T.StructField("value", T.StringType()),
    T.StructField("ind1", T.StringType()),
    T.StructField("ind2", T.StringType()),
    T.StructField("subfields", T.ArrayType(MARC_SUBFIELD)),
])
MARC_RECORD_SCHEMA = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("marc", T.BooleanType()),
    T.StructField("leader", T.StringType()),
    T.StructField("fields", T.ArrayType(MARC_FIELD)),
])


def parse_marc_record(chunk: str | None, ns_decls: str | None) -> dict:
    """Parse one ``<record>`` element cut from a collection file.

    ``ns_decls`` are the namespace declarations of the file's root element, so
    that a prefixed record still resolves to its namespace.
    """
    if chunk is None:
        return {"ok": False, "marc": False, "leader": None, "fields": None}
    try:
        wrapper = ET.fromstring(f"<shelfmark-wrap {ns_decls or ''}>{chunk}</shelfmark-wrap>")
    except ET.ParseError:
        return {"ok": False, "marc": False, "leader": None, "fields": None}
    if len(wrapper) != 1:
        return {"ok": False, "marc": False, "leader": None, "fields": None}
    rec = wrapper[0]
    is_marc = local_name(rec.tag) == "record" and namespace(rec.tag) == MARC_NS
    leader = ""
    fields = []
    for el in rec:
        name = local_name(el.tag)
        if name == "leader" and not leader:
            leader = el.text or ""
        elif name == "controlfield":
            fields.append({"tag": el.get("tag"), "control": True, "value": el.text or "",
                           "ind1": None, "ind2": None, "subfields": None})
        elif name == "datafield":
            subs = [{"code": s.get("code"), "value": s.text or ""}
                    for s in el if local_name(s.tag) == "subfield"]
            fields.append({"tag": el.get("tag"), "control": False, "value": None,
                           "ind1": el.get("ind1"), "ind2": el.get("ind2"), "subfields": subs})
    return {"ok": True, "marc": is_marc, "leader": leader, "fields": fields}


_marc_record_udf = F.udf(parse_marc_record, MARC_RECORD_SCHEMA, useArrow=False)


def marc_record(chunk: Column, ns_decls: Column) -> Column:
    """Parse one MARCXML record into leader and ordered fields."""
    return _marc_record_udf.asNondeterministic()(chunk, ns_decls)


MARC_XML_SCHEMA = T.StructType([
    T.StructField("record", T.StructType([
        T.StructField("leader", T.StringType()),
        T.StructField("controlfield", T.ArrayType(T.StructType([
            T.StructField("_tag", T.StringType()), T.StructField("_VALUE", T.StringType())]))),
        T.StructField("datafield", T.ArrayType(T.StructType([
            T.StructField("_tag", T.StringType()), T.StructField("_ind1", T.StringType()),
            T.StructField("_ind2", T.StringType()),
            T.StructField("subfield", T.ArrayType(T.StructType([
                T.StructField("_code", T.StringType()), T.StructField("_VALUE", T.StringType())])))]))),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])


def mixes_fields(chunk: Column) -> Column:
    """Whether a record may have a control field after a data field, or no content at all."""
    from_first = F.substr(chunk, F.length(F.substring_index(chunk, "datafield", 1)) + 1)
    return from_first.contains("controlfield") | chunk.endswith("/>")


def _bound_namespace(chunk: Column, ns_decls: Column) -> Column:
    """Namespace URI bound to the prefix of the chunk's root element: from its own
    start tag, else from the file root's declarations."""
    prefix = F.regexp_extract(chunk, r"^<(?:([A-Za-z_][\w.\-]*):)?record", 1)
    attr = F.when(prefix == "", F.lit("xmlns")).otherwise(F.concat(F.lit("xmlns:"), prefix))
    pattern = F.concat(F.lit("\\Q"), attr, F.lit("\\E\\s*=\\s*[\"']([^\"']*)[\"']"))
    scope = F.concat(F.regexp_extract(chunk, r"^<[^>]*>", 0), F.lit(" "), F.coalesce(ns_decls, F.lit("")))
    return F.call_function("regexp_extract", scope, pattern, F.lit(1))


def marc_xml(chunk: Column, ns_decls: Column) -> Column:
    """``from_xml`` of one record element, wrapped in the file root's declarations."""
    wrapped = F.concat(F.lit("<shelfmark-wrap "), F.coalesce(ns_decls, F.lit("")), F.lit(">"), chunk,
                       F.lit("</shelfmark-wrap>"))
    return F.from_xml(wrapped, MARC_XML_SCHEMA, XML_OPTIONS)


def marc_fields(x: Column, chunk: Column, ns_decls: Column) -> Column:
    """The struct of ``marc_record`` from a ``marc_xml`` parse (read it from a column,
    so the parse itself runs once).

    Control fields come before data fields; see ``mixes_fields`` for records laid out otherwise.
    """
    rec = x["record"]
    control = F.transform(F.coalesce(rec["controlfield"], F.array()), lambda c: F.struct(
        c["_tag"].alias("tag"), F.lit(True).alias("control"), F.coalesce(c["_VALUE"], F.lit("")).alias("value"),
        F.lit(None).cast("string").alias("ind1"), F.lit(None).cast("string").alias("ind2"),
        F.lit(None).cast(T.ArrayType(MARC_SUBFIELD)).alias("subfields")))
    data = F.transform(F.coalesce(rec["datafield"], F.array()), lambda d: F.struct(
        d["_tag"].alias("tag"), F.lit(False).alias("control"), F.lit(None).cast("string").alias("value"),
        d["_ind1"].alias("ind1"), d["_ind2"].alias("ind2"),
        F.transform(F.coalesce(d["subfield"], F.array()), lambda sf: F.struct(
            sf["_code"].alias("code"), F.coalesce(sf["_VALUE"], F.lit("")).alias("value"))).alias("subfields")))
    ok = chunk.isNotNull() & x["_corrupt_record"].isNull() & rec.isNotNull()
    return F.struct(ok.alias("ok"), (ok & (_bound_namespace(chunk, ns_decls) == F.lit(MARC_NS))).alias("marc"),
                    F.when(ok, F.coalesce(rec["leader"], F.lit(""))).alias("leader"),
                    F.when(ok, F.concat(control, data)).alias("fields"))


def marc_record_native(chunk: Column, ns_decls: Column) -> Column:
    """Parse one MARCXML record inside the JVM into the same struct as ``marc_record``."""
    return marc_fields(marc_xml(chunk, ns_decls), chunk, ns_decls)


def is_well_formed(text: str | None) -> bool | None:
    if text is None:
        return None
    try:
        ET.fromstring(text)
    except ET.ParseError:
        return False
    return True


_well_formed_udf = F.udf(is_well_formed, T.BooleanType(), useArrow=False)


def well_formed(text: Column) -> Column:
    """True when the text is a well-formed XML document."""
    return _well_formed_udf.asNondeterministic()(text)
