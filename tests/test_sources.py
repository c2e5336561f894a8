import json
import os

from shelfmark.operators.basic import drop_incomplete, drop_missing, preview, row_count
from shelfmark.sources.tables import read_export_folder, read_guide_list_json


def test_guide_list_json_has_declared_types(spark, scratch):
    path = f"{scratch}/list.json"
    # Made-up list rows for the test, one with a missing name and one with a string id.
    with open(path, "w") as fh:
        fh.write(json.dumps({"guide_id": 1, "guide_name": "Maps", "page_id": 10, "page_name": "Home",
                             "url": "https://g.example.org/a"}) + "\n")
        fh.write(json.dumps({"guide_id": 2, "page_id": 11, "page_name": "Books", "url": None}) + "\n")
    df = read_guide_list_json(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "bigint", "string", "string"]
    assert df.count() == 2
    assert drop_incomplete(df, ["guide_name"]).count() == 1
    assert drop_missing(df, "url").count() == 1
    assert row_count(df, "list").first()["rows"] == 2
    assert [r["page_id"] for r in preview(df, 1, ["page_id"]).collect()] == [10]


def test_export_folder_reads_only_top_level_xml(spark, scratch):
    folder = f"{scratch}/exports"
    os.makedirs(f"{folder}/archive")
    for name in ("a.xml", "b.txt", "archive/c.xml"):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(b"<collection/>")
    names = sorted(os.path.basename(r["path"]) for r in read_export_folder(spark, folder).collect())
    assert names == ["a.xml"]
