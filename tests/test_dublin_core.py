import pyarrow.parquet as pq
import xml.etree.ElementTree as ET
from datetime import datetime

from pyspark.sql import functions as F

from shelfmark.functions.xml_records import parse_dc_record
from shelfmark.operators import dublin_core as dc
from shelfmark.plans import dc as plans
from shelfmark.sources.tables import ENVELOPE_SCHEMA

# A made-up OAI record for the test.
RECORD = """<record xmlns="http://www.openarchives.org/OAI/2.0/">
  <header><identifier>oai:example:1</identifier><datestamp>2025-03-02</datestamp><setSpec>maps</setSpec></header>
  <metadata>
    <oai_dc:dc xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/"
               xmlns:dc="http://purl.org/dc/elements/1.1/">
      <dc:title xml:lang="en"> Roads &amp; Rivers </dc:title>
      <dc:subject>Rivers</dc:subject>
      <dc:subject>Maps</dc:subject>
      <date>0901</date>
      <dc:rights/>
    </oai_dc:dc>
  </metadata>
</record>"""


def envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def env(oai_id, doc, harvested, set_ids=None):
    return ("maps", "https://oai.example.org", datetime.fromisoformat(harvested), 1,
            (oai_id, doc, set_ids), None, None)


def test_parse_keeps_last_repeat_and_decodes():
    r = parse_dc_record(RECORD)
    el = {e["name"]: e["values"] for e in r["elements"]}
    assert el["title"] == [" Roads & Rivers "]
    assert el["subject"] == ["Rivers", "Maps"]
    assert el["date"] == ["0901"]
    assert el["rights"] == [""]
    assert r["header_id"] == "oai:example:1" and r["datestamp"] == "2025-03-02" and not r["deleted"]
    # A made-up record cut off before its end.
    assert parse_dc_record(RECORD[:-30])["parse_error"]
    assert parse_dc_record(None)["parse_error"]


def test_dc_table_columns(spark):
    # Made-up envelopes: a good record, a truncated document and a NULL one.
    df = envelopes(spark, [env("oai:example:1", RECORD, "2025-04-01 00:00:00"),
                           env("oai:example:2", "<record><header/>", "2025-04-01 00:00:00"),
                           env("oai:example:3", None, "2025-04-01 00:00:00")])
    rows = {r["oai_id"]: r for r in dc.dc_table(dc.parse_records(df)).collect()}
    one = rows["oai:example:1"]
    assert one["title"] == " Roads & Rivers " and one["subject"] == "Maps" and one["date"] == "0901"
    assert one["rights"] is None and one["creator"] is None and one["parse_error"] is None
    assert rows["oai:example:2"]["parse_error"] and rows["oai:example:2"]["title"] is None
    assert rows["oai:example:3"]["parse_error"]


def test_oai_timestamp_forms(spark):
    df = spark.createDataFrame([("2025-03-02",), ("2025-03-02T10:11:12Z",), ("ca. 1900",), ("2025-03-02T10:11Z",)], "t string")
    got = [r["ts"] for r in df.select(dc.oai_timestamp(F.col("t")).alias("ts")).collect()]
    assert got[0] == datetime(2025, 3, 2) and got[1] == datetime(2025, 3, 2, 10, 11, 12)
    assert got[2] is None and got[3] is None


def deleted_record(oai_id, stamp):
    return (f'<record xmlns="http://www.openarchives.org/OAI/2.0/"><header status="deleted">'
            f'<identifier>{oai_id}</identifier><datestamp>{stamp}</datestamp></header></record>')


def titled(oai_id, stamp, title):
    return RECORD.replace("oai:example:1", oai_id).replace("2025-03-02", stamp).replace(" Roads &amp; Rivers ", title)


def test_merge_is_idempotent_and_ignores_stale_copies(spark):
    first = envelopes(spark, [env("a", titled("a", "2025-01-01", "old"), "2025-02-01 00:00:00"),
                              env("a", titled("a", "2025-01-05", "new"), "2025-02-02 00:00:00"),
                              env("b", titled("b", "2025-01-01", "b1"), "2025-02-01 00:00:00"),
                              env("b", deleted_record("b", "2025-01-09"), "2025-02-03 00:00:00")])
    late = envelopes(spark, [env("a", titled("a", "2024-12-01", "stale"), "2025-06-01 00:00:00"),
                             env("b", titled("b", "2025-01-02", "b-stale"), "2025-06-01 00:00:00")])
    def rows(d):
        return dc.version_rows(dc.versions(dc.parse_records(d)))

    state = dc.merge_state(None, rows(first))
    state2 = dc.merge_state(state, rows(late))
    state3 = dc.merge_state(state2, rows(first))
    cur = {r["oai_id"]: r["title"] for r in dc.current_records(state3).collect()}
    assert cur == {"a": "new"}
    assert sorted(map(tuple, state3.collect())) == sorted(map(tuple, state2.collect()))


def brute_current(path):
    rows = pq.read_table(path).to_pylist()
    best = {}
    for e in rows:
        r = e["record"]
        if r is None or r["id"] is None or r["document"] is None:
            continue
        try:
            root = ET.fromstring(r["document"])
        except ET.ParseError:
            continue
        header = next(x for x in root.iter() if x.tag.endswith("header"))
        stamps = [c.text for c in header if c.tag.endswith("datestamp")]
        stamp = stamps[0] if stamps else None
        try:
            d = datetime.strptime(stamp, "%Y-%m-%dT%H:%M:%SZ") if stamp and "T" in stamp else datetime.strptime(stamp, "%Y-%m-%d")
        except (TypeError, ValueError):
            continue
        el = {}
        for block in root.iter("{http://www.openarchives.org/OAI/2.0/oai_dc/}dc"):
            for c in block:
                el[c.tag.split("}")[-1]] = c.text or None
        key = (d, e["harvested_at"].replace(tzinfo=None))
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, header.get("status") == "deleted", el)
    return {k: v[2].get("title") for k, v in best.items() if not v[1]}


def test_upsert_latest_matches_brute_force_on_odd_rows(spark, odd):
    got = {r["oai_id"]: r["title"] for r in plans.upsert_latest(spark, odd).collect()}
    assert got == brute_current(f"{odd}/oai_envelopes.parquet")


def test_native_parse_equals_python_parser_on_odd_rows(spark, odd):
    from shelfmark.functions.xml_records import DC_ELEMENTS

    cols = ["oai_id"] + DC_ELEMENTS
    got = sorted((tuple(r[c] for c in cols) + (r["parse_error"] is None,)
                  for r in plans.harvest_dc_table(spark, odd).collect()), key=repr)
    want = []
    for e in pq.read_table(f"{odd}/oai_envelopes.parquet").to_pylist():
        r = e["record"]
        if r is None:
            continue
        p = parse_dc_record(r["document"])
        el = {x["name"]: x["values"] for x in (p["elements"] or [])}
        want.append(tuple([r["id"]] + [((el.get(k) or [None])[-1] or None) for k in DC_ELEMENTS])
                    + (p["parse_error"] is None,))
    assert got == sorted(want, key=repr)


def test_set_list_matches_python_parser(spark, odd):
    from shelfmark.functions.xml_records import parse_set_doc

    got = {(r["endpoint"], r["set_id"]): (r["set_name"], r["set_description"])
           for r in plans.set_list(spark, odd).collect()}
    best = {}
    for e in pq.read_table(f"{odd}/oai_envelopes.parquet").to_pylist():
        s = e["set"]
        if s is None or s["id"] is None:
            continue
        key = (e["endpoint"], s["id"])
        if key not in best or e["harvested_at"] > best[key][0]:
            best[key] = (e["harvested_at"], s["document"])
    want = {k: (parse_set_doc(v[1])["set_name"], parse_set_doc(v[1])["set_description"]) for k, v in best.items()}
    assert got == want


def test_envelope_validation_rules(spark):
    from datetime import datetime as dt

    t = dt(2025, 1, 1)
    # Made-up envelopes, one per rule.
    no_stamp = RECORD.replace("<datestamp>2025-03-02</datestamp>", "")
    rows = [
        ("s", "e", t, 1, ("oai:example:1", RECORD, None), None, None),
        ("s", "e", t, 1, ("oai:other", RECORD, None), None, None),
        ("s", "e", t, 1, ("oai:example:1", no_stamp, None), None, None),
        ("s", "e", t, 1, ("oai:example:1", RECORD[:-20], None), None, None),
        ("s", "e", t, 1, ("oai:example:1", deleted_record("oai:example:1", "2025-01-01"), None), None, None),
        ("s", "e", t, 1, None, ("maps", "<set/>"), None),
        ("s", "e", t, 1, None, None, (None, "m", "u")),
        ("s", "e", t, 1, None, ("maps", "<set/>"), ("c", "m", "u")),
    ]
    got = [(r["kind"], r["valid"], r["deleted"], r["reason"] is None)
           for r in dc.validate_envelopes(envelopes(spark, rows)).select(*dc.CHECK_COLUMNS).collect()]
    assert got == [("record", True, False, True), ("record", False, False, False),
                   ("record", False, False, False), ("record", False, False, False),
                   ("record", True, True, True), ("set", True, False, True),
                   ("error", False, False, False), ("invalid", False, False, False)]


def test_set_pair_counts(spark):
    rows = spark.createDataFrame([(["b", "a", "c"],), (["a", "b", "b"],), (["a"],), (None,), (["B", "a", None],)],
                                 "set_ids array<string>")
    got = {(r["set_a"], r["set_b"]): r["shared"] for r in dc.set_pair_counts(rows).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("B", "a"): 1}


def test_subject_ranking_and_facets(spark):
    rows = spark.createDataFrame([
        (["Maps -- History", " maps  --  history ", "Rivers"], " Image ", "text/html", None, ""),
        (["Rivers", "RIVERS"], "image", None, "en", "  "),
        ([], "Image", None, None, None),
    ], "subjects array<string>, type string, format string, language string, rights string")
    ranked = [(r["subject"], r["records"], r["rank"]) for r in dc.ranked_subjects(rows, 2).collect()]
    assert ranked == [("rivers", 2, 1), ("maps -- history", 1, 2)]
    facets = {(r["element"], r["value"]): r["records"] for r in dc.facet_value_counts(rows).collect()}
    assert facets == {("type", "Image"): 2, ("type", "image"): 1, ("format", "text/html"): 1, ("language", "en"): 1}
