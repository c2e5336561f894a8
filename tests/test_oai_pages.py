import re
import xml.etree.ElementTree as ET
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfmark.functions.xml_records import common_page, list_records
from shelfmark.operators.oai_pages import parse_pages
from shelfmark.plans import oai as plans
from shelfmark.sources.tables import OAI_PAGE_SCHEMA, read_table


def ln(tag):
    return tag.rsplit("}", 1)[-1]


def brute_walk(path):
    pages = pq.read_table(path).to_pylist()
    good = {}
    for p in pages:
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            root = ET.fromstring(p["body"])
        except ET.ParseError:
            continue
        lists = [e for e in root.iter() if ln(e.tag) == "ListRecords"]
        if not lists:
            continue
        token, recs = None, []
        for c in lists[0]:
            if ln(c.tag) == "resumptionToken" and token is None:
                token = c.text or ""
            elif ln(c.tag) == "record":
                h = next(e for e in c.iter() if ln(e.tag) == "header")
                ident = [e.text or "" for e in h if ln(e.tag) == "identifier"]
                stamp = [e.text or "" for e in h if ln(e.tag) == "datestamp"]
                recs.append((ident[0] if ident else None, stamp[0] if stamp else None))
        good[p["page_id"]] = (p, token, recs)

    def stamp(s):
        for fmt, pat in (("%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"), ("%Y-%m-%d", r"\d{4}-\d\d-\d\d")):
            if s and re.fullmatch(pat, s):
                return datetime.strptime(s, fmt)
        return None

    best, chains = {}, {}
    for g in good.values():
        if g[0]["request_token"] is not None:
            continue
        seen, cur, n, r, complete = set(), g, 0, 0, False
        while True:
            seen.add(cur[0]["page_id"])
            n += 1
            r += len(cur[2])
            for pos, (i, d) in enumerate(cur[2]):
                if i is None:
                    continue
                k = (cur[0]["endpoint"], cur[0]["set_spec"], i)
                key = (stamp(d) or datetime.min, cur[0]["fetched_at"].replace(tzinfo=None), pos)
                if k not in best or key > best[k][0]:
                    best[k] = (key, stamp(d))
            if not cur[1]:
                complete = True
                break
            cands = [x for x in good.values() if x[0]["endpoint"] == cur[0]["endpoint"]
                     and x[0]["set_spec"] == cur[0]["set_spec"] and x[0]["request_token"] == cur[1]]
            if not cands:
                break
            nxt = max(cands, key=lambda x: (x[0]["fetched_at"], x[0]["page_id"]))
            if nxt[0]["page_id"] in seen:
                break
            cur = nxt
        chains[g[0]["page_id"]] = (n, r, complete)
    return {k: v[1] for k, v in best.items()}, chains


def test_replay_and_chain_match_brute_force(spark, sf01):
    want_records, want_chains = brute_walk(f"{sf01}/oai_pages.parquet")
    got = {(r["endpoint"], r["set_spec"], r["oai_id"]): r["datestamp"] for r in plans.replay_pages(spark, sf01).collect()}
    assert got == want_records
    chains = {r["first_page_id"]: (r["pages"], r["records"], r["complete"])
              for r in plans.page_chain_check(spark, sf01).collect()}
    assert chains == want_chains


def test_resume_after_stop_equals_one_run(spark, sf01, scratch):
    state = f"{scratch}/walk"
    partial = plans.resume_after_stop(spark, sf01, state=state, max_steps=2)
    assert partial.count() > 0
    final = {tuple(r) for r in plans.resume_after_stop(spark, sf01, state=state).collect()}
    whole = {tuple(r) for r in plans.replay_pages(spark, sf01).collect()}
    assert final == whole


def test_doubling_stops_at_cycles_and_dangling_tokens(spark):
    from shelfmark.operators.oai_pages import chain_summary, reach_by_doubling

    t = datetime(2025, 1, 1)
    rec = [(1, "oai:x", "2025-01-01", False, None)]
    schema = ("page_id long, endpoint string, set_spec string, request_token string, fetched_at timestamp, "
              "token string, complete_list_size string, records array<struct<pos:int,oai_id:string,"
              "datestamp:string,deleted:boolean,title:string>>")
    # List A: 1 -> 2 -> 3 -> back to 2 (a cycle). List B: 10 -> dangling token.
    # List C: 20 -> 21 (end), with 21 saved twice under one token.
    rows = [(1, "e", "a", None, t, "t1", "3", rec), (2, "e", "a", "t1", t, "t2", None, rec),
            (3, "e", "a", "t2", t, "t1", None, rec),
            (10, "e", "b", None, t, "nowhere", "x", []),
            (20, "e", "c", None, t, "u1", "2", rec), (21, "e", "c", "u1", t, "", None, rec),
            (22, "e", "c", "u1", datetime(2024, 1, 1), "", None, rec)]
    good = spark.createDataFrame(rows, schema)
    reach = reach_by_doubling(good)
    got = {r["first_page_id"]: (r["pages"], r["records"], r["complete"], r["declared_size"])
           for r in chain_summary(good, reach).collect()}
    assert got == {1: (3, 3, False, 3), 10: (1, 0, False, None), 20: (2, 2, True, 2)}


def test_page_parse_equals_python_parser(spark, sf01):
    pages = read_table(spark, sf01, "oai_pages").where("http_status = 200 AND body IS NOT NULL")
    other = pages.select("page_id", list_records(F.col("body")).alias("p")).where("p.good").select(
        "page_id", "p.token", "p.complete_list_size", "p.records")
    got = parse_pages(pages).select("page_id", "token", "complete_list_size", "records")
    assert got.count() > 0
    assert sorted(got.collect()) == sorted(other.collect())


def test_pages_of_unusual_shape(spark):
    # Made-up responses for the test.
    ns = ('xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/" xmlns:dc="http://purl.org/dc/elements/1.1/"')

    def block(title):
        return f"<oai_dc:dc {ns}><dc:title>{title}</dc:title></oai_dc:dc>"

    def page(metadata, after=""):
        return ('<?xml version="1.0"?><OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><responseDate>2025</responseDate>'
                "<request>e</request><ListRecords><record><header><identifier>i</identifier><datestamp>2025-01-02</datestamp>"
                f"</header><metadata>{metadata}</metadata></record><resumptionToken>t</resumptionToken></ListRecords></OAI-PMH>{after}")

    pages = {"common": (page(block("A")), "A"), "two blocks": (page(block("A") + block("B")), "B"),
             "markup": (page(block("A<b>x</b>c")), "A"), "nested": (page(f"<wrap>{block('A')}</wrap>"), "A"),
             "foreign": (page('<dc xmlns="urn:other"><title>no</title></dc>'), None), "empty": (page(block("")), None),
             "comment": (page(f"<!-- {block('no')} -->{block('A')}"), "A")}
    bad = {"text after": page(block("A"), "rest"), "second root": page("", "<a/>"), "prefix": page("<dc:title>A</dc:title>"),
           "cut off": page("")[:-5], "other": "<OAI-PMH><request>e</request><error/></OAI-PMH>", "empty body": ""}
    rows = [(n, k, "s", None, datetime(2025, 1, 1), 200, body) for n, (k, body) in
            enumerate([*((k, b) for k, (b, _) in pages.items()), *bad.items()])]
    table = spark.createDataFrame(rows, OAI_PAGE_SCHEMA)
    got = {r.endpoint: (r.token, [x.title for x in r.records]) for r in parse_pages(table).collect()}
    assert got == {k: ("t", [title]) for k, (_, title) in pages.items()}


def test_nearly_all_pages_are_parsed_in_the_jvm(spark, sf01):
    pages = read_table(spark, sf01, "oai_pages").where("http_status = 200 AND body LIKE '%</OAI-PMH>'")
    assert pages.agg(F.avg(common_page(F.col("body")).cast("int"))).first()[0] > 0.95
