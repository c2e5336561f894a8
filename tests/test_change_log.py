from collections import defaultdict

from shelfmark.operators import dublin_core as dc
from shelfmark.plans import dc as dc_plans
from shelfmark.sources.tables import read_table


def plain_changes(parsed):
    versions = defaultdict(dict)
    for r in sorted(parsed, key=lambda r: (r.harvested_at, str(r.elements))):
        if r.oai_id is not None and r.parse_error is None and r.datestamp is not None:
            versions[r.oai_id][r.datestamp] = (r.deleted, {} if r.deleted else r.elements)
    out = []
    for oai_id, by_stamp in versions.items():
        stamps = sorted(by_stamp)
        for before, stamp in zip(stamps, stamps[1:]):
            old, (deleted, new) = by_stamp[before][1], by_stamp[stamp]
            out += [(oai_id, stamp, e, deleted, old.get(e, []), new.get(e, []))
                    for e in {*old, *new} if old.get(e, []) != new.get(e, [])]
    return sorted(map(str, out))


def test_changes_equal_plain_python(spark, odd):
    envelopes = read_table(spark, odd, "oai_envelopes")
    want = plain_changes(dc.parse_records(envelopes, with_elements=True).collect())
    got = sorted(str(tuple(r)) for r in dc_plans.change_log(spark, odd).collect())
    assert got == want and len(want) > 20
    # Late and repeated envelopes change nothing.
    again = dc.parse_records(envelopes.unionByName(envelopes).orderBy("harvested_at", ascending=False), with_elements=True)
    assert sorted(str(tuple(r)) for r in dc.change_log(again).collect()) == want
