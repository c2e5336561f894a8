"""Harvests of several lists through an injected transport; all responses are made up for the tests."""

import urllib.parse

import pytest

from shelfmark.plans import dc

def made_up_repository():
    # All in one function, so that workers receive it by value.
    ns = ('xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/" xmlns:dc="http://purl.org/dc/elements/1.1/"')

    def page(name, number, token):
        record = (f"<record><header><identifier>{name}/{number}</identifier><datestamp>2025-01-01</datestamp></header><metadata>"
                  f"<oai_dc:dc {ns}><dc:title>{name} &amp; {number}</dc:title></oai_dc:dc></metadata></record>")
        end = f"<resumptionToken>{token}</resumptionToken>" if token is not None else ""
        return f'<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>{record}{end}</ListRecords></OAI-PMH>'

    def answer(row):
        """Lists of five pages; "broken" fails on its third request, "loop" names its first token again, "slow" needs two tries."""
        tries = {}

        def fetch(url, timeout):
            query = {k: v[0] for k, v in urllib.parse.parse_qs(urllib.parse.urlsplit(url).query).items()}
            if "resumptionToken" in query:
                assert set(query) == {"verb", "resumptionToken"}
                number = int(query["resumptionToken"][1:])
            else:
                assert query == {"verb": "ListRecords", "metadataPrefix": "oai_dc", "set": row["set_spec"]}
                number = 0
            tries[number] = tries.get(number, 0) + 1
            name = row["set_spec"]
            if name == "broken" and number == 2:
                raise OSError("refused")
            if name == "slow" and tries[number] == 1:
                return (503, "") if number % 2 else (200, page(name, number, "t9")[:-30])
            token = "t1" if name == "loop" and number == 3 else f"t{number + 1}" if number < 4 else [None, ""][name == "slow"]
            return 200, page(name, number, token)

        return fetch

    return answer


repository = made_up_repository()


@pytest.fixture()
def lists(spark):
    return spark.createDataFrame([(i, "https://oai.example.org", s, "oai_dc") for i, s in enumerate(("plain", "slow", "broken", "loop"))],
                                 "list_id long, endpoint string, set_spec string, metadata_prefix string")


def test_lists_are_followed_to_their_ends(spark, lists, scratch):
    rows = dc.harvest_lists(spark, lists, ["list_id"], f"{scratch}/h", transport=repository, pause=0).collect()
    assert sorted((r.list_id, r.oai_id, r.title) for r in rows) == sorted(
        (i, f"{s}/{k}", f"{s} & {k}") for i, (s, n) in enumerate((("plain", 5), ("slow", 5), ("broken", 2), ("loop", 4))) for k in range(n))
    errors = {r.set_spec: r.code for r in spark.read.parquet(f"{scratch}/h/harvest_errors").collect()}
    assert errors == {"broken": "connection", "loop": "repeatedToken"}
