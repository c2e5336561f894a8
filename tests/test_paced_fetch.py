"""Live page fetches through injected transports; sites and answers are made up for the tests."""

from collections import defaultdict

from shelfmark.operators import guides as g


def test_all_tasks_together_keep_a_host_to_its_limit(spark):
    def transport(url, timeout):
        import time

        if "down" in url:
            raise OSError("refused")
        return 200, str(time.time())

    urls = [(f"https://{host}/{i}",) for host in ("One.example.org", "one.example.org", "two.example.org") for i in range(12)]
    out = g.fetch_live(spark.createDataFrame(urls + urls[:3], "url string"), transport, requests_a_second=20).collect()
    assert len(out) == len(urls)
    asked = defaultdict(list)
    for r in out:
        asked[r.url.split("/")[2].lower()].append(float(r.content))
    for times in asked.values():
        times.sort()
        # In any stretch of time a host gets its rate, and one more from each lane.
        for i, start in enumerate(times):
            for n, end in enumerate(times[i:], 1):
                assert n <= (end - start) * 20 + g.HOST_LANES + 1


def test_each_url_is_asked_six_times_at_most(spark):
    def counted(row):
        asked = []

        def transport(url, timeout):
            asked.append(url)
            if len(asked) <= row["fails"]:
                raise OSError(f"refused {len(asked)}")
            return 302 if row["fails"] == 0 else 200, "moved"

        return transport

    urls = spark.createDataFrame([(f"https://a.example.org/{n}", n) for n in (0, 5, 6, 9)] + [(None, 0)], "url string, fails int")
    out = {r.url[-1]: r for r in g.fetch_live(urls, transport_of=counted, pause=0, requests_a_second=0).collect()}
    assert {k: (r.status, r.content) for k, r in out.items()} == {"0": (302, None), "5": (200, "moved"), "6": (None, None), "9": (None, None)}
    assert out["9"].error.endswith("refused 6")
