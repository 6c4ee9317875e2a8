"""Late files against a brute-force search, and the daily figures across restarts, on files made up for the test."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from vitrine.__main__ import main
from vitrine.streaming import feed_monitor, producer_order

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_late_files_equal_a_search_through_all_pairs(spark, tmp_path, block):
    draw = random.Random(block)
    rows = []
    for k in range(300):
        number = draw.choice([draw.randrange(60), draw.randrange(10 ** 17, 10 ** 17 + 9)])
        name = draw.choice(["a", "a_1", "b\nc", ""]) + f"_{number:03}_20250501_000000.json"
        rows.append((k, draw.choice([name] * 9 + [f"x/{name}", name.upper(), f"{name}.tmp"]),
                     START + dt.timedelta(microseconds=draw.randrange(50))))
    drops = spark.createDataFrame(rows, "drop_id long, file_name string, arrived_at timestamp")
    for part in (1, 0):
        drops.where(F.col("drop_id") % 2 == part).write.mode("append").parquet(f"{tmp_path}/drops")
        stream = spark.readStream.schema(drops.schema).parquet(f"{tmp_path}/drops")
        producer_order.start_register(stream, f"{tmp_path}/register", f"{tmp_path}/state").awaitTermination()
    register = spark.read.schema(producer_order.REGISTER_SCHEMA).parquet(f"{tmp_path}/register")

    known = [(i, n.rsplit("_", 3)[0], int(n.rsplit("_", 3)[1]), t) for i, n, t in rows if "/" not in n and n.endswith(".json")]
    expected = {}
    for i, series, number, at in known:
        first = min((t for _, s, n, t in known if s == series and n > number), default=at)
        if first < at:
            expected[i] = (at - first).total_seconds()
    assert expected
    assert {r.drop_id: r.delay_seconds for r in producer_order.late_files(register, block).collect()} == pytest.approx(expected)


def drop(folder, name, content, day):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(content if isinstance(content, str) else json.dumps(content), encoding="utf-8")
    at = (START + dt.timedelta(days=day)).timestamp()
    os.utime(folder / name, (at, at))


def test_figures_go_on_after_a_restart(spark, tmp_path):
    spark.createDataFrame([("Nord",)], "region string").write.parquet(f"{tmp_path}/territories.parquet")
    good = {"item_key": "1", "region": "Nord", "created_text": "1900"}
    command = ["--master", "local[4]", "feed-monitor", str(tmp_path / "in"), "--tables", str(tmp_path), "--figures", str(tmp_path / "out"),
               "--checkpoint", str(tmp_path / "state"), "--clock", "2025-06-01"]
    drop(tmp_path / "in", "a.json", [good, {**good, "region": "Sud", "description": "short"}, 5], 0)
    drop(tmp_path / "in", "b.json", [], 1)
    main(command)
    drop(tmp_path / "in", "c.json", '[{"item_key": "1"}', 0)
    drop(tmp_path / "in", "d.json", [{**good, "created_text": "2026"}, {**good, "item_key": None}, good], 1)
    main(command)
    rows = feed_monitor.figures_table(spark, str(tmp_path / "out")).read().orderBy("arrival_date").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 1, 2, 1, 1), (2, 0, 3, 0, 2)]
    assert [r.arrival_date for r in rows] == [dt.date(2025, 5, 1), dt.date(2025, 5, 2)]
