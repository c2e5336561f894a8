import re
import string
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfmark.operators import marc as m
from shelfmark.plans import marc as plans
from shelfmark.sources.tables import MARC_FILE_SCHEMA

# A made-up catalogue record for the test.
M1 = """<record>
  <leader>00000nam a2200000 a 4500</leader>
  <controlfield tag="001">0099</controlfield>
  <datafield tag="245" ind1="1" ind2="0">
    <subfield code="a">Data-driven maps :</subfield>
    <subfield code="b">a reader's guide /</subfield>
    <subfield code="c">A. Lee.</subfield>
  </datafield>
  <datafield tag="500" ind1=" " ind2=" "><subfield code="a">First note.</subfield></datafield>
  <datafield tag="500" ind1=" " ind2=" "><subfield code="a">Second note.</subfield></datafield>
  <datafield tag="505" ind1="0" ind2="0">
    <subfield code="t">One --</subfield><subfield code="t">Two</subfield>
  </datafield>
  <datafield tag="650" ind1=" " ind2="7">
    <subfield code="a">Maps</subfield><subfield code="z">United States.</subfield>
    <subfield code="2">fast</subfield>
  </datafield>
  <datafield tag="651" ind1=" " ind2="0"><subfield code="a">Québec</subfield></datafield>
</record>"""
M2 = '<record><controlfield tag="001">0100</controlfield></record>'
M3 = '<record><leader>00000dam a2200000 a 4500</leader><datafield tag="245" ind1="0" ind2="0"><subfield code="a"></subfield></datafield></record>'


def collection(records, prefixed=False):
    body = "".join(records)
    if prefixed:
        body = re.sub(r"<(/?)(record|leader|controlfield|datafield|subfield)\b", r"<\1marc:\2", body)
        return f'<?xml version="1.0"?><marc:collection xmlns:marc="http://www.loc.gov/MARC21/slim">{body}</marc:collection>'
    return f'<?xml version="1.0"?><collection xmlns="http://www.loc.gov/MARC21/slim">{body}</collection>'


def files_df(spark, files):
    from datetime import datetime

    rows = [(p, datetime(2025, 1, i + 1), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, MARC_FILE_SCHEMA)


def test_record_rules_on_built_files(spark, scratch):
    # Deliberately corrupted inputs made up for the test: an invalid UTF-8 byte
    # and a file cut off before its end.
    bad = collection([M1]).encode("utf-8").replace(b"Lee", b"L\xffe")
    files = files_df(spark, [
        ("marc/exports/a.xml", collection([M1, M2, M3]).encode("utf-8")),
        ("marc/exports/b.xml", collection([M1], prefixed=True).encode("utf-8")),
        ("marc/exports/c.xml", bad),
        ("marc/exports/cut.xml", collection([M1, M2]).encode("utf-8")[:-40]),
        ("marc/exports/notes.txt", b"not a catalogue"),
        ("marc/exports/archive/old.xml", collection([M2]).encode("utf-8")),
    ])
    records, status = m.load_records(files, scratch)
    bibs = {(r["path"], r["position"]): r for r in m.bib_rows(records).collect()}
    one = bibs[("marc/exports/a.xml", 1)]
    assert one["id"] == "0099"
    assert one["titles"] == ["datadriven maps  a readers guide "]
    assert one["subjects"] == ["maps", "united states", "québec"]
    assert one["notes"] == ["first note", "", "", "", "one "]
    two = bibs[("marc/exports/a.xml", 2)]
    assert two["titles"] == [""] and two["subjects"] == [] and two["notes"] == []
    assert bibs[("marc/exports/a.xml", 3)]["id"] is None
    prefixed = bibs[("marc/exports/b.xml", 1)]
    assert (prefixed["titles"], prefixed["subjects"], prefixed["notes"]) == (one["titles"], one["subjects"], one["notes"])
    assert "�" in bibs[("marc/exports/c.xml", 1)]["marc"]
    assert {p for p, _ in bibs} == {"marc/exports/a.xml", "marc/exports/b.xml", "marc/exports/c.xml"}
    st = {r["path"]: r for r in status.collect()}
    assert st["marc/exports/cut.xml"]["well_formed"] is False
    assert st["marc/exports/c.xml"]["repaired"] is True
    assert st["marc/exports/a.xml"]["records"] == 3


def brute_bibs(path):
    punct = set(string.punctuation)

    def norm(s):
        return "" if s is None else "".join(c for c in s if c not in punct).lower()

    ns = "{http://www.loc.gov/MARC21/slim}"
    tags = set(m.SUBJECT_TAGS)
    out = {}
    for f in pq.read_table(path).to_pylist():
        if not re.fullmatch(r"marc/exports/[^/]*\.xml", f["path"]):
            continue
        try:
            root = ET.fromstring(f["content"].decode("utf-8", errors="replace"))
        except ET.ParseError:
            continue
        for i, r in enumerate(root.iter(ns + "record")):
            df = [d for d in r if d.tag == ns + "datafield"]

            def sub(d, code):
                s = [x.text or "" for x in d if x.get("code") == code]
                return s[0] if s else None

            f245 = [d for d in df if d.get("tag") == "245"]
            t = None
            if f245:
                a, b = sub(f245[0], "a"), sub(f245[0], "b")
                t = a + " " + b if a is not None and b is not None else a
            subjects = [norm(x.text or "") for d in df if d.get("tag") in tags for x in d
                        if re.fullmatch("[a-z]", x.get("code") or "")]
            ids = [c.text or "" for c in r if c.tag == ns + "controlfield" and c.get("tag") == "001"]
            out[(f["path"], i + 1)] = (ids[0] if ids else None, [norm(t)], subjects)
    return out


def test_load_bibs_matches_brute_force(spark, odd):
    got = {(r["path"], r["position"]): (r["id"], list(r["titles"]), list(r["subjects"]))
           for r in plans.load_bibs(spark, odd).collect()}
    assert got == brute_bibs(f"{odd}/marc_files.parquet")


def test_spec_extraction_keeps_repeats(spark):
    df = spark.createDataFrame([(M1,)], "x string")
    from shelfmark.functions.xml_records import marc_record

    p = df.select(marc_record(F.col("x"), F.lit('xmlns="http://www.loc.gov/MARC21/slim"')).alias("p"))
    row = p.select(m.extract_spec(F.col("p.fields"), "500a:505t").alias("v"),
                   m.marc_json(F.col("p.leader"), F.col("p.fields")).alias("j")).first()
    assert row["v"] == ["first note", "second note", "one ", "two"]
    import json

    parsed = json.loads(row["j"])
    assert parsed[0]["leader"] == "00000nam a2200000 a 4500"
    assert parsed[0]["fields"][0] == {"001": "0099"}
    assert parsed[0]["fields"][1]["245"]["subfields"][1] == {"b": "a reader's guide /"}


def test_native_record_parse_equals_python_parser(spark, sf01):
    from shelfmark.functions.xml_records import marc_record, marc_record_native
    from shelfmark.sources.tables import read_table

    dec = m.decode_exports(m.select_exports(read_table(spark, sf01, "marc_files")))
    chunks = dec.select("ns_decls", F.explode("chunks").alias("chunk"))
    both = chunks.select(marc_record(F.col("chunk"), F.col("ns_decls")).alias("a"),
                         marc_record_native(F.col("chunk"), F.col("ns_decls")).alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert both.count() > 0


def test_bib_upsert_reruns_and_order(spark, sf01, scratch):
    cols = ["id", "path", "titles", "subjects", "notes"]
    first = {tuple(str(r[c]) for c in cols) for r in plans.bib_upsert(spark, sf01, f"{scratch}/bibs").collect()}
    again = {tuple(str(r[c]) for c in cols) for r in plans.bib_upsert(spark, sf01, f"{scratch}/bibs").collect()}
    assert first == again
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    files = spark.read.parquet(f"{sf01}/marc_files.parquet")
    bibs = m.bib_rows(m.load_records(files, f"{scratch}/stage")[0]).where("id IS NOT NULL").withColumn(
        "deleted", m.is_deleted(F.col("leader")))
    newest = bibs.agg(F.max("modified_at")).first()[0]
    # The newest export arrives first, the older ones later.
    part_a, part_b = bibs.where(F.col("modified_at") == newest), bibs.where(F.col("modified_at") != newest)
    merged = plans.merge_bibs(plans.merge_bibs(None, part_a), part_b).where("NOT deleted")
    assert {tuple(str(r[c]) for c in cols) for r in merged.collect()} == first


def test_shared_titles(spark):
    rows = spark.createDataFrame([("b", ["maps  of x "]), ("a", ["maps of x"]), ("c", [""]), ("d", [""]), ("e", ["other"])],
                                 "id string, titles array<string>")
    got = [(r["title_key"], r["ids"], r["records"]) for r in m.shared_titles(rows).collect()]
    assert got == [("maps of x", ["a", "b"], 2)]


def test_comments_hide_records_and_fields_keep_their_order(spark):
    """Made-up export: one record commented out, one in CDATA, one self-closed, one with mixed fields."""
    field = '<datafield tag="245" ind1=" " ind2=" "><subfield code="a">T</subfield></datafield>'
    xml = ('<collection xmlns="http://www.loc.gov/MARC21/slim"><!-- <record><leader>x</leader></record> -->'
           f'<record><leader>a</leader><controlfield tag="001">1</controlfield>{field}</record><record/>'
           f'<record><leader>b</leader>{field}<controlfield tag="001">2</controlfield>{field}</record>'
           '<note><![CDATA[<record></record>]]></note></collection>')
    files = spark.createDataFrame([("marc/exports/a.xml", None, xml.encode())],
                                  "path string, modified_at timestamp, content binary")
    parsed = m.parse_exports(m.decode_exports(m.select_exports(files))).orderBy("position")
    rows = parsed.select("position", "p.ok", "p.marc", "p.leader", "p.fields.tag").collect()
    assert [tuple(r) for r in rows] == [(1, True, True, "a", ["001", "245"]), (2, True, True, "", []),
                                        (3, True, True, "b", ["245", "001", "245"])]
    assert tuple(m.file_status(parsed).first()) == ("marc/exports/a.xml", False, True, 3)


def test_few_documents_are_in_python_memory_at_once(spark):
    from shelfmark.functions.xml_records import dc_record, list_records, marc_record, well_formed

    text = F.concat(F.lit("<record><leader>"), F.col("id").cast("string"), F.lit("</leader></record>"))
    rows = spark.range(0, 3000, 1, 1).select(
        marc_record(text, F.lit("")).alias("m"), well_formed(text).alias("w"), dc_record(text).alias("d"), list_records(text).alias("l"))
    assert "ArrowEvalPython" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.where("m.ok and m.leader != '' and w and d.parse_error is null and not l.good").count() == 3000
