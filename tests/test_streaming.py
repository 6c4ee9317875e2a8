"""The folder stream on hand-made files: parsing, rejects, restarts, running counts and the keyed upsert."""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from vitrine.sources.versioned import VersionedTable
from vitrine.streaming import folder_feed

FIELDS = folder_feed.RECORD_FIELDS


def _record(i, **over):
    rec = {f: f"{f}-{i}" for f in FIELDS}
    rec["item_key"] = f"{i:011d}"
    rec["region"] = "Nord" if i % 2 else "Sud"
    rec.update(over)
    return rec


def _drop(folder, name, content, at):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(content if isinstance(content, str) else json.dumps(content, indent=2, ensure_ascii=False))
    os.utime(path, (at, at))


def test_folder_stream_scenario(spark):
    base = tempfile.mkdtemp(prefix="vitrine-stream-")
    folder, landing, archive = f"{base}/in", f"{base}/landing", f"{base}/archive"
    os.makedirs(folder)
    t0 = time.time() - 1000
    # Files made up for the test: valid, odd, broken and ignored ones.
    ten = [_record(i) for i in range(10)]
    _drop(folder, "a.json", ten, t0)
    odd = _record(20, source_url="http://example.invalid/x")
    del odd["city"]
    _drop(folder, "b.json", [odd], t0 + 1)
    _drop(folder, "c.json", [_record(30), _record(31), 5], t0 + 2)
    _drop(folder, "d.json", '[{"item_key": "1"', t0 + 3)
    _drop(folder, "e.json", [], t0 + 4)
    _drop(folder, "f.json.tmp", ten, t0 + 5)
    _drop(folder, "G.JSON", ten, t0 + 6)
    _drop(folder, "retry/h.json", ten, t0 + 7)
    folder_feed.start_ingest(spark, folder, landing, f"{base}/ck", archive).awaitTermination()
    counts = VersionedTable(spark, base, "counts", fresh=True)
    latest = VersionedTable(spark, base, "latest", fresh=True)
    folder_feed.start_running_counts(spark, landing, counts, f"{base}/ck_counts").awaitTermination()
    folder_feed.start_upsert_latest(spark, landing, latest, f"{base}/ck_latest").awaitTermination()
    for q in folder_feed.start_split(spark, landing, f"{base}/target", f"{base}/rejects", f"{base}/ck_split"):
        q.awaitTermination()

    rows = folder_feed.read_table(spark, f"{base}/target", folder_feed.TARGET_SCHEMA)
    assert rows.count() == 13
    b = rows.where(F.col("item_key") == f"{20:011d}").first()
    assert b["city"] is None and "source_url" not in rows.columns
    rejects = {(r["file_name"], r["position"], r["kind"])
               for r in folder_feed.read_table(spark, f"{base}/rejects", folder_feed.REJECT_SCHEMA).collect()}
    assert rejects == {("c.json", 2, "record"), ("d.json", None, "file")}
    per_file = {r["file_name"]: r["row_count"]
                for r in folder_feed.rows_per_file(folder_feed.read_landing(spark, landing)).collect()}
    assert per_file == {"a.json": 10, "b.json": 1, "c.json": 2, "d.json": 0, "e.json": 0}

    # Same records under a new name, with a changed author for key 3, then a restart.
    again = [_record(i, author="new") if i == 3 else _record(i) for i in range(10)]
    _drop(folder, "i.json", again, t0 + 10)
    folder_feed.start_ingest(spark, folder, landing, f"{base}/ck", archive).awaitTermination()
    folder_feed.start_ingest(spark, folder, landing, f"{base}/ck", archive).awaitTermination()
    folder_feed.start_running_counts(spark, landing, counts, f"{base}/ck_counts").awaitTermination()
    folder_feed.start_upsert_latest(spark, landing, latest, f"{base}/ck_latest").awaitTermination()
    for q in folder_feed.start_split(spark, landing, f"{base}/target", f"{base}/rejects", f"{base}/ck_split"):
        q.awaitTermination()
    rows = folder_feed.read_table(spark, f"{base}/target", folder_feed.TARGET_SCHEMA)
    assert rows.count() == 23
    region_counts = {r["region"]: r["records"] for r in counts.read().collect()}
    want = {}
    for r in rows.collect():
        want[r["region"]] = want.get(r["region"], 0) + 1
    assert region_counts == want
    kept = {r["item_key"]: r for r in latest.read().collect()}
    assert len(kept) == 13 and kept[f"{3:011d}"]["author"] == "new"
    assert "a.json" in os.listdir(os.path.join(archive, folder.lstrip("/")))
    folder_feed.archive_landed(spark, folder, landing, archive)
    assert sorted(os.listdir(folder)) == ["G.JSON", "f.json.tmp", "retry"]
    assert "i.json" in os.listdir(os.path.join(archive, folder.lstrip("/")))


def test_many_small_files_take_few_tasks_and_all_reach_the_archive(spark, tmp_path):
    folder, landing, archive = (str(tmp_path / name) for name in ("in", "landing", "archive"))
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(2 * most + 40):
        _drop(folder, f"{i:04d}.json", [_record(i)], time.time() - 1000 + i)
    query = folder_feed.start_ingest(spark, folder, landing, str(tmp_path / "state"), archive, max_files_per_trigger=most + 20)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) <= most
    folder_feed.archive_landed(spark, folder, landing, archive)
    assert os.listdir(folder) == [] and len(os.listdir(archive + folder)) == 2 * most + 40
    assert folder_feed.read_landing(spark, landing).select("item_key").distinct().count() == 2 * most + 40


def test_a_batch_of_small_files_is_read_in_few_tasks_and_written_to_few_files(spark, tmp_path):
    folder, landing = str(tmp_path / "in"), str(tmp_path / "landing")
    most = 4 * spark.sparkContext.defaultParallelism
    for i in range(40 * most):
        _drop(folder, f"{i:04d}.json", [_record(i)], time.time() - 1000)
    folder_feed.start_ingest(spark, folder, landing, str(tmp_path / "state")).awaitTermination()
    landed = folder_feed.read_landing(spark, landing)
    assert len(landed.inputFiles()) <= most
    assert landed.select("item_key").distinct().count() == landed.count() == 40 * most


def test_each_element_is_parsed_into_its_fields_once(spark):
    files = spark.createDataFrame([("a.json", None, json.dumps([_record(1), 7]))], "file_name string, arrived_at timestamp, content string")
    rows = folder_feed.parse_drops(files)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(StructField") == 1
    assert [[row[f] for f in FIELDS] for row in rows.orderBy("position").collect()] == [list(_record(1).values()), [None] * len(FIELDS)]


def test_merge_latest_keeps_the_later_record_and_reads_bucketed_table_without_shuffle(spark):
    import contextlib
    import datetime as dt
    import io

    cols = ["item_key", "arrived_at", "file_name", "position"] + [f for f in FIELDS if f != "item_key"]
    t1, t2 = dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 2)

    def rows(specs):
        return spark.createDataFrame(
            [(k, at, name, pos) + tuple(f"{k}-{name}" for _ in FIELDS[1:]) for k, at, name, pos in specs],
            ", ".join(f"{c} {'timestamp' if c == 'arrived_at' else 'int' if c == 'position' else 'string'}"
                      for c in cols))

    base = tempfile.mkdtemp(prefix="vitrine-merge-")
    table = VersionedTable(spark, base, "latest_t", fresh=True, bucket_by="item_key", buckets=4)
    table.publish(rows([("a", t1, "f1", 0), ("b", t2, "f2", 3), ("c", t1, "f1", 5)]))
    incoming = rows([("a", t2, "f0", 0), ("b", t2, "f2", 1), ("d", t1, "f1", 0), ("c", t1, "f1", 6)])
    merged = folder_feed.merge_latest(table.read(), incoming)
    got = {r["item_key"]: (r["file_name"], r["position"]) for r in merged.collect()}
    assert got == {"a": ("f0", 0), "b": ("f2", 3), "c": ("f1", 6), "d": ("f1", 0)}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        merged.explain()
    assert "Exchange hashpartitioning(_e_item_key" not in out.getvalue()
