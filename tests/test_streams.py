import pyarrow.parquet as pq
import pytest

from shelfmark.plans import dc as dc_plans
from shelfmark.streaming import fetch_log, harvest


def split_table(src, folder, parts):
    """Copy a table into several files, so a stream sees several arrivals."""
    import os

    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    step = max(1, (table.num_rows + parts - 1) // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_upsert_stream_survives_restarts(spark, odd, scratch):
    import os
    import shutil

    parts = split_table(f"{odd}/oai_envelopes.parquet", f"{scratch}/parts", 6)
    src = f"{scratch}/env"
    os.makedirs(src)
    target, ckpt = f"{scratch}/t", f"{scratch}/c"
    names = sorted(os.listdir(parts))
    # The stream stops after the first files; more files arrive; it restarts from its checkpoint.
    for name in names[:3]:
        shutil.copy(f"{parts}/{name}", src)
    harvest.upsert_current(spark, src, target, ckpt, max_files=2, compact_every=2)
    for name in names[3:]:
        shutil.copy(f"{parts}/{name}", src)
    got = harvest.upsert_current(spark, src, target, ckpt, max_files=1, compact_every=2)
    cols = ["oai_id", "datestamp", "set_spec", "title", "description"]
    assert rows(got, cols) == rows(dc_plans.upsert_latest(spark, odd), cols)


def test_ingest_and_hourly_equal_batch(spark, odd, scratch):
    src = split_table(f"{odd}/oai_envelopes.parquet", f"{scratch}/env", 5)
    versions = harvest.ingest_versions(spark, src, f"{scratch}/v", f"{scratch}/vc", max_files=1)
    assert versions.count() == versions.select("oai_id", "datestamp").distinct().count()
    hourly = harvest.set_hourly(spark, src, f"{scratch}/h", f"{scratch}/hc", max_files=2)
    env = spark.read.parquet(f"{odd}/oai_envelopes.parquet")
    assert hourly.agg({"envelopes": "sum"}).first()[0] == env.count()
    assert hourly.agg({"errors": "sum"}).first()[0] == env.where("error IS NOT NULL").count()


def test_fetch_stream_matches_sql(spark, odd, scratch):
    from tests.test_guides import as_set, oracle

    src = split_table(f"{odd}/guide_fetches.parquet", f"{scratch}/log", 4)
    got = fetch_log.follow_fetch_log(spark, src, f"{scratch}/f", f"{scratch}/fc", max_files=1)
    cols = ["url", "attempts", "status", "succeeded"]
    assert {tuple(r[c] for c in cols) for r in got.collect()} == as_set(oracle(odd, "fetch_log_outcomes.sql"), cols)


def test_ingest_stream_restart_equals_batch(spark, odd, scratch):
    import os
    import shutil

    parts = split_table(f"{odd}/oai_envelopes.parquet", f"{scratch}/parts", 4)
    src = f"{scratch}/env"
    os.makedirs(src)
    names = sorted(os.listdir(parts))
    shutil.copy(f"{parts}/{names[0]}", src)
    harvest.ingest_versions(spark, src, f"{scratch}/v", f"{scratch}/c", max_files=1)
    for name in names[1:]:
        shutil.copy(f"{parts}/{name}", src)
    streamed = harvest.ingest_versions(spark, src, f"{scratch}/v", f"{scratch}/c", max_files=1)
    whole = harvest.ingest_versions(spark, f"{odd}/oai_envelopes.parquet", f"{scratch}/w", f"{scratch}/wc")
    cols = ["oai_id", "datestamp", "deleted", "harvested_at", "title"]
    assert rows(streamed, cols) == rows(whole, cols)


def test_hourly_stream_equals_batch_counts(spark, odd, scratch):
    import collections

    from shelfmark.functions.xml_records import parse_dc_record

    src = split_table(f"{odd}/oai_envelopes.parquet", f"{scratch}/env", 3)
    got = {(r["set_spec"], r["window_start"]): (r["envelopes"], r["records"], r["deleted"], r["errors"])
           for r in harvest.set_hourly(spark, src, f"{scratch}/h", f"{scratch}/hc", max_files=1).collect()}
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for e in pq.read_table(f"{odd}/oai_envelopes.parquet").to_pylist():
        hour = e["harvested_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        c = want[(e["set_spec"], hour)]
        c[0] += 1
        if e["record"] is not None:
            c[1] += 1
            p = parse_dc_record(e["record"]["document"])
            c[2] += int(p["parse_error"] is None and bool(p["deleted"]))
        c[3] += int(e["error"] is not None)
    assert got == {k: tuple(v) for k, v in want.items()}
