import pytest

from shelfmark.llm.url_filter import RULES, fit_url_model, judged_urls, labelled_urls

# Invented addresses.
URLS = ["http://A.Example.NET/en/1?x=/de/", "https://example.net/de/1", "https://badexample.net/en/1", "http://x.example.com/de/7#f",
        "http://x.example.com/en/de/", "https://www.charity.org/fr/x", "https://www.charity.org/FR/x", "http://net/", "http://net",
        "http://a.net?q=http://b.org/fr/", "no scheme", "", None, "://", "http:///en/", "ÄÖ://ÉCOLE.org/fr/ü",
        "https://lucky-slots-casino.example.com/en/4", "https://county-museum.example.com/en/4", "http://h/" + "a" * 300_000]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = rest[:end], rest[end:]
        path = rest.split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(labelled_urls(spark))


def test_parts_and_rules_equal_plain_python(spark, model):
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)] * 2, "page_id long, url string, score string")
    out = judged_urls(rows, model).collect()
    assert len(out) == 2 * len(URLS)
    for r in out:
        host, path, rule, verdict = plain(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow")) and 0 <= r.score <= 1
    verdicts = {URLS[r.page_id]: r.verdict for r in out}
    assert verdicts["https://lucky-slots-casino.example.com/en/4"] == "block"
    assert verdicts["https://county-museum.example.com/en/4"] == "allow"


def test_addresses_that_the_table_does_not_hold(spark, model):
    bad = ["grand-casino-slots", "pharmacy-pills-cheap", "adult-cams-live", "poker-bonus-club", "track-ads-click", "quick-cash-loan",
           "spam-link-directory", "free-prize-winner"]
    good = ["village-library", "museum-of-clocks", "university-choir", "garden-society", "history-of-maps", "school-orchestra",
            "weather-notes", "river-walks"]
    urls = [(f"https://www.{h}.example/en/{i}",) for i, h in enumerate(bad + good)]
    out = judged_urls(spark.createDataFrame(urls, "url string"), model).collect()
    right = sum((r.verdict == "block") == any(h in r.url for h in bad) for r in out)
    assert right >= 14


def test_no_rows(spark, model):
    assert judged_urls(spark.createDataFrame([], "page_id long, url string"), model).count() == 0
