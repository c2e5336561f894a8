"""OAI records of unusual shape; all records are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import dublin_core as dc
from shelfmark.sources.tables import ENVELOPE_SCHEMA

OAI = 'xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/" xmlns:dc="http://purl.org/dc/elements/1.1/"'
HEAD = "<header><identifier>oai:x:1</identifier><datestamp>2025-01-02</datestamp></header>"


def block(title):
    return f"<oai_dc:dc {OAI}><dc:title>{title}</dc:title></oai_dc:dc>"


SHAPES = {
    "common": (f"<record>{HEAD}<metadata>{block('A')}</metadata></record>", "A"),
    "two blocks": (f"<record>{HEAD}<metadata>{block('A')}{block('B')}</metadata></record>", "B"),
    "nested": (f"<record>{HEAD}<metadata><wrap>{block('A')}</wrap></metadata></record>", "A"),
    "foreign": (f'<record>{HEAD}<metadata><dc xmlns="urn:other"><title>no</title></dc></metadata></record>', None),
    "foreign beside": (f'<record>{HEAD}<metadata>{block("A")}</metadata><about><dc xmlns="urn:other"><title>no</title>'
                       "</dc></about></record>", "A"),
    "markup within": (f"<record>{HEAD}<metadata>{block('A<b>x</b>c')}</metadata></record>", "A"),
    "comment": (f"<record>{HEAD}<metadata><!-- {block('no')} -->{block('A')}</metadata></record>", "A"),
}
BROKEN = {
    "text after": f"<record>{HEAD}</record> rest",
    "second root": f"<record>{HEAD}</record><record>{HEAD}</record>",
    "open tag after": f"<record>{HEAD}</record><open>",
    "undeclared prefix": f"<record>{HEAD}<metadata><dc:title>A</dc:title></metadata></record>",
    "cut off": f"<record>{HEAD}<metadata>",
}


@pytest.fixture(scope="module")
def envelopes(spark):
    docs = {k: v[0] for k, v in SHAPES.items()} | BROKEN | {"null": None}
    rows = [("s", "e", None, 1, (k, d, None), None, None) for k, d in docs.items()]
    by_name = dict(zip(("set_spec", "endpoint", "harvested_at", "page_no", "record", "set", "error"), zip(*rows)))
    return spark.createDataFrame([tuple(by_name[f.name][n] for f in ENVELOPE_SCHEMA) for n in range(len(rows))],
                                 ENVELOPE_SCHEMA)


def test_validation_takes_the_same_documents(envelopes):
    checked = {r.oai_id or "null": r for r in dc.validate_envelopes(envelopes.withColumn(
        "record", envelopes.record.withField("document", F.replace("record.document", F.lit("oai:x:1"), F.col("record.id"))))).collect()}
    assert {k for k, r in checked.items() if r.valid} == set(SHAPES)
    assert all(checked[k].reason == "not well-formed XML" for k in BROKEN)


@pytest.mark.parametrize("with_elements", [False, True])
def test_every_block_in_the_namespace_counts(envelopes, with_elements):
    parsed = dc.parse_records(envelopes, with_elements=with_elements)
    got = {r.oai_id: (r.title, r.parse_error) for r in dc.dc_table(parsed).collect()}
    assert {k: got[k] for k in SHAPES} == {k: (title, None) for k, (_, title) in SHAPES.items()}
    assert {k: got[k][1] for k in BROKEN} == dict.fromkeys(BROKEN, "not well-formed XML")
    assert got["null"] == (None, "document is NULL")
    if with_elements:
        assert dc.element_arrays(parsed).count() == len(SHAPES)
