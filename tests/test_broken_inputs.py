"""Old, damaged and awkward input files; their contents are made up for the tests."""

import json
import os
import time

import pytest
from vitrine.sources import delimited
from vitrine.streaming.folder_feed import read_landing, start_ingest


def drop(folder, name, text, days_old=0):
    path = folder / name
    path.write_text(text)
    then = time.time() - days_old * 86_400
    os.utime(path, (then, then))


def test_old_files_land_and_only_whole_arrays_count(spark, tmp_path):
    folder = tmp_path / "feed"
    folder.mkdir()

    def ingest():
        start_ingest(spark, str(folder), str(tmp_path / "landing"), str(tmp_path / "state"),
                     max_files_per_trigger=2).awaitTermination()

    drop(folder, "new.json", '[{"item_key": "1"}]')
    ingest()
    drop(folder, "old.json", '[{"item_key": "2"}]', days_old=10)
    for name, text in {"trailing": '[{"item_key": "3"}] xyz', "joined": '[{"item_key": "4"}][{"item_key": "5"}]',
                       "quotes": "[{'item_key':'6'}]", "cut": '[{"item_key": "7"', "none": "[]"}.items():
        drop(folder, f"{name}.json", text)
    ingest()
    rows = {r.file_name: r.kind for r in read_landing(spark, str(tmp_path / "landing")).collect()}
    assert rows == {"new.json": "object", "old.json": "object", "trailing.json": "file", "joined.json": "file",
                    "quotes.json": "file", "cut.json": "file", "none.json": "empty"}


def test_reports_are_one_file_and_keep_backslash_n(spark, tmp_path):
    df = spark.range(100).selectExpr("concat('0', id) AS code", "if(id = 3, '\\\\N', 'x') AS name").repartition(8)
    delimited.write_csv(df, str(tmp_path / "report"), ";")
    assert len(list((tmp_path / "report").glob("*.csv"))) == 1
    back = delimited.read_delimited(spark, str(tmp_path / "report"), infer=False)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.where("name = '\\\\N'").count() == 1
