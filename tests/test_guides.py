from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from shelfmark.operators import guides as g
from shelfmark.plans import guides as plans

SQL = Path(__file__).resolve().parent.parent / "shelfmark" / "plans"


def oracle(folder, sql_file):
    con = duckdb.connect()
    for t in ["guide_list", "guide_fetches", "oai_envelopes"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute((SQL / sql_file).read_text()).df()


def as_set(df: pd.DataFrame, cols):
    out = set()
    for rec in df[cols].itertuples(index=False):
        out.add(tuple(None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v for v in rec))
    return out


def spark_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_fetch_pages_match_sql(spark, sf01, odd):
    cols = ["guide_id", "guide_name", "page_id", "page_name", "url", "status", "content", "error"]
    for folder in (sf01, odd):
        got = plans.fetch_pages(spark, folder)
        want = oracle(folder, "fetched_pages.sql")
        assert got.count() == len(want)
        assert spark_set(got, cols) == as_set(want, cols)


def test_fetch_resume_after_stop_equals_one_run(spark, sf01, scratch):
    cols = ["guide_id", "page_id", "url", "status", "content", "error"]
    state = f"{scratch}/resume"
    assert plans.fetch_resume(spark, sf01, state=state, stop_after=3) is None
    saved = spark.read.parquet(f"{state}/outcomes").count()
    resumed = plans.fetch_resume(spark, sf01, state=state)
    assert spark.read.parquet(f"{state}/outcomes").count() == spark.read.parquet(f"{state}/outcomes").select("url").distinct().count()
    assert saved > 0
    assert sorted(spark_set(resumed, cols), key=str) == sorted(spark_set(plans.fetch_pages(spark, sf01), cols), key=str)


def test_outcomes_by_host_and_list_checks_match_sql(spark, odd):
    got = spark_set(plans.fetch_outcomes_by_host(spark, odd), ["host", "outcome", "urls"])
    assert got == as_set(oracle(odd, "fetch_outcomes_by_host.sql"), ["host", "outcome", "urls"])
    cols = ["guide_id", "guide_name", "page_id", "page_name", "url", "copies", "url_null", "name_null",
            "url_untrimmed", "not_https", "host_upper", "shared_page", "valid"]
    assert spark_set(plans.list_validation(spark, odd), cols) == as_set(oracle(odd, "guide_list_checks.sql"), cols)


def test_error_report_matches_sql(spark, odd):
    from shelfmark.plans import dc

    cols = ["endpoint", "set_spec", "page_no", "code", "message", "url"]
    assert spark_set(dc.error_report(spark, odd), cols) == as_set(oracle(odd, "harvest_errors.sql"), cols)


def test_live_fetch_retries_without_redirects(spark):
    calls = {}

    # Made-up responses standing in for web servers.
    def transport(url, timeout):
        calls[url] = calls.get(url, 0) + 1
        if url == "https://x/flaky" and calls[url] <= 2:
            raise OSError("connection refused")
        if url == "https://x/down":
            raise OSError("connection refused")
        if url == "https://x/moved":
            return 301, "moved"
        return 200, "<html>ok</html>"

    urls = spark.createDataFrame([("https://x/ok",), ("https://x/flaky",), ("https://x/down",),
                                  ("https://x/moved",), (None,)], "url string")
    got = {r["url"]: r for r in g.fetch_live(urls, transport, pause=0).collect()}
    assert got["https://x/ok"]["content"] == "<html>ok</html>"
    assert got["https://x/flaky"]["status"] == 200
    assert got["https://x/down"]["status"] is None and got["https://x/down"]["error"]
    assert got["https://x/moved"]["status"] == 301 and got["https://x/moved"]["content"] is None
    assert None not in got


def test_page_words_example(spark):
    df = spark.createDataFrame([("Art", "Old maps 1900", "Intro", "Café hours 9-5 daily")],
                               "s string, d string, h string, m string")
    words = df.select(g.page_words(F.col("s"), F.col("d"), F.col("h"), F.col("m")).alias("w")).first()["w"]
    assert words == " ".join(["Art"] * 19 + ["Old maps"] * 9) + " IntroCaf hours daily"


def test_duplicate_word_pages(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "a b"), (2, "a b"), (3, "a  b"), (4, ""), (5, None), (6, ""), (7, "c")],
                                 "page_id long, words string")
    got = [(r["first_page_id"], r["page_ids"], r["pages"]) for r in g.duplicate_word_pages(rows).collect()]
    assert got == [(1, [1, 2], 2)]


def test_live_fetch_job_keeps_every_list_row(spark, sf01):
    # A made-up transport: every page answers 200 with a tiny body.
    def transport(url, timeout):
        return 200, f"<html><body>{len(url)}</body></html>"

    got = plans.fetch_pages_live(spark, sf01, transport=transport)
    listed = spark.read.parquet(f"{sf01}/guide_list.parquet")
    assert got.count() == listed.count()
    assert got.where("url IS NOT NULL AND status = 200 AND error IS NULL").count() == listed.where("url IS NOT NULL").count()
    assert got.where("url IS NULL").where("error IS NOT NULL AND status IS NULL").count() == listed.where("url IS NULL").count()
