from pathlib import Path

import pytest

from shelfmark.operators.sinks import FolderIndex, VersionedTable


def test_append_duplicates_and_keyed_replaces(spark, scratch):
    index = FolderIndex(spark, f"{scratch}/index")
    docs = spark.createDataFrame([("1", '{"a":1}'), ("2", '{"a":2}')], "_id string, source string")
    index.append(docs.select("source"), "r")
    index.append(docs.select("source"), "r")
    assert index.documents().where("_id IS NULL").count() == 4
    index.upsert(docs, "r")
    index.upsert(spark.createDataFrame([("1", '{"a":9}')], "_id string, source string"), "r")
    keyed = {r["_id"]: r["source"] for r in index.documents().where("_id IS NOT NULL").collect()}
    assert keyed == {"1": '{"a":9}', "2": '{"a":2}'}


def test_versioned_table_reads_last_commit(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/vt")
    assert t.read() is None
    t.commit(spark.range(3))
    t.commit(spark.range(5))
    assert t.read().count() == 5 and t.latest_version() == 2


def test_bulk_bodies_pair_actions_with_sources():
    import json

    from shelfmark.operators.sinks import bulk_bodies

    rows = [{"_id": str(i), "source": json.dumps({"n": i})} for i in range(5)]
    bodies = list(bulk_bodies(rows, "marc/record", "_id", "source", 2))
    assert len(bodies) == 3
    lines = b"".join(bodies).decode().splitlines()
    assert json.loads(lines[0]) == {"index": {"_index": "marc", "_id": "0"}}
    assert json.loads(lines[9]) == {"n": 4}
    plain = b"".join(bulk_bodies(rows, "dc", None, "source", 100)).decode().splitlines()
    assert json.loads(plain[0]) == {"index": {"_index": "dc"}} and len(plain) == 10


def test_a_log_that_cannot_be_read_is_not_taken_for_a_new_table(spark, scratch):
    table = VersionedTable(spark, scratch + "/t")
    assert table.latest_version() is None
    (Path(scratch) / "t" / "_versions").mkdir(parents=True)
    (Path(scratch) / "t" / "_versions" / "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception):
        table.commit(spark.range(3).toDF("id"))
    assert not list((Path(scratch) / "t").glob("v*"))
