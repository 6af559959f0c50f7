"""Archive, backfill, summaries, surveys and coverage on small hand-built tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tagfleet.functions.text import fixed_decimals
from tagfleet.operators import upkeep as up
from tagfleet.plans import ingest, upkeep
from tagfleet.sources import records

from conftest import readings, tables

H = 3600


def store(df, folder: str, name: str) -> str:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_decimals_are_printed_as_in_c(spark):
    random.seed(2)
    some = [2.675, 0.0625, 1.005, -0.0001, -0.0, 0.5, 999.9995, 68.135] + [round(random.uniform(-200, 200), 3) for _ in range(3000)]
    some += [random.uniform(-1, 1) * 10 ** random.randrange(-6, 9) for _ in range(3000)]
    table = spark.createDataFrame([(x,) for x in some], "x double").select("x", fixed_decimals("x", 2).alias("two"), fixed_decimals("x", 3).alias("three"))
    assert all((r.two, r.three) == (f"{r.x:.2f}", f"{r.x:.3f}") for r in table.collect())


def test_archive_brings_back_any_text(spark, scratch):
    texts = ['a,b', 'say "hi"', '"', '""', "two\nlines", "cr\rlf\r\n", " spaced ", "é漢\t", "\\", 'x\\"y', "#no comment", "", None, "\n", ",", "NULL"]
    given = [{"hub_id": t, "tag_id": texts[-i - 1], "temperature": 2.675, "x_accel": 0.0625, "timestamp": i * 86400} for i, t in enumerate(texts)]
    given += [{"hub_id": None, "tag_id": None, "temperature": None, "x_accel": None, "y_accel": None, "z_accel": None, "rssi": None, "timestamp": None}] * 2
    folder = store(readings(spark, given), scratch, "readings")
    for _ in range(2):
        found = upkeep.restore_archive(spark, folder, os.path.join(scratch, "out")).collect()
        want = [(g["hub_id"] or None, g["tag_id"] or None, g["temperature"] and 2.67, g["x_accel"] and 0.062, g["timestamp"]) for g in given]
        assert sorted([(r.hub_id, r.tag_id, r.temperature, r.x_accel, r.timestamp) for r in found], key=repr) == sorted(want, key=repr)


def test_backfill_adds_nothing_twice(spark, scratch):
    frame = "043E2102010000" + "010203040506" + "15020104" + "0" * 8 + "010003000300" + "0000000000080010" + "C4"
    lines = [
        "2026-11-01 01:30:00.500000 > " + frame[:40], "  " + frame[40:], "2026-11-01 01:30:01.000000 < 01 02", "2026-11-01 01:30:02.000000 > " + frame,
        "2026-11-01 01:30:03.000000 > " + frame[:-2],
    ]
    dumps = spark.createDataFrame([("captures/h1/a.log", i + 1, t) for i, t in enumerate(lines)], "file string, line_no long, line string")
    hubs = spark.createDataFrame([("h1", "America/New_York")], "hub_id string, tz string")
    first = 1793511000  # 01:30 on the clock, before it was set back
    held = readings(spark, [{"tag_id": "060504030201 ", "timestamp": first + 2}])
    for df, name in ((dumps, "dump_lines"), (hubs, "hubs"), (held, "readings")):
        store(df, scratch, name)
    out = os.path.join(scratch, "out")
    [added] = upkeep.backfill_from_captures(spark, scratch, out).collect()
    assert (added.line_no, added.hub_id, added.tag_id, added.timestamp, added.rssi, added.z_accel) == (1, "h1", "060504030201", first, -60, 2.0)
    assert upkeep.backfill_from_captures(spark, scratch, out).count() == 0
    assert spark.read.parquet(os.path.join(out, "recovered")).count() == 1


def test_broadcast_copies_add_up(spark):
    table = readings(spark, [
        {"hub_id": "b", "rssi": -50}, {"hub_id": "a", "rssi": -50, "tag_id": "T1 "}, {"hub_id": None, "rssi": -50}, {"hub_id": "0", "rssi": -70}, {"hub_id": "a", "rssi": -50},
        {"temperature": None, "rssi": None, "hub_id": None}, {"temperature": None, "rssi": None, "hub_id": "z"}, {"temperature": None, "rssi": None, "hub_id": "y"},
        {"timestamp": 1, "hub_id": None},
    ])
    found = sorted((r.timestamp, r.copies, r.hubs, r.rssi, r.nearest_hub) for r in up.merge_broadcasts(table).collect())
    assert found == [(0, 3, ["y", "z"], None, "y"), (0, 5, ["0", "a", "b"], -50, "a"), (1, 1, [], -60, None)]


def test_summaries_do_not_depend_on_runs(spark, scratch):
    random.seed(4)
    given = [
        {"tag_id": random.choice(["t1", "T1", "t2", None]), "hub_id": random.choice(["h1", None]), "timestamp": random.choice([None, random.randrange(40 * 86400)]),
         "temperature": random.choice([None, float("nan"), 70.5, 60.25]), "rssi": random.choice([None, -60, -61])}
        for _ in range(400)
    ]
    table, now = readings(spark, given), 30 * 86400
    whole = upkeep.downsample_history(spark, store(table, os.path.join(scratch, "all"), "readings"), os.path.join(scratch, "once"), now=now).collect()
    for upto in (150, 150, 290, 400, 400):
        arrived = store(table.where(F.col("seq") < upto), os.path.join(scratch, str(upto)), "readings")
        found = upkeep.downsample_history(spark, arrived, os.path.join(scratch, "often"), now=now)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole))
    kept = spark.read.parquet(os.path.join(scratch, "often", "version=5", "readings"))
    assert sum(r.readings for r in whole) + kept.count() == 400
    assert kept.where("timestamp is not null").agg(F.min("timestamp")).first()[0] >= 16 * 86400 - H
    # A run that stopped before its last write doesn't count.
    store(table, os.path.join(scratch, "often", "version=6"), "summaries")
    again = upkeep.downsample_history(spark, arrived, os.path.join(scratch, "often"), now=now)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, whole))


def test_old_surveys_are_replaced_even_by_none(spark, scratch):
    surveys = [("fresh", "a", -50, 9000), ("fresh", "b", None, 9000), ("fresh", "a", -40, 9000), ("fresh", "old", -1, 10), ("stale", "c", -50, 8799), ("silent", "d", -50, 1)]
    store(spark.createDataFrame(surveys, "hub_id string, tag_id string, avg_rssi long, taken_at long"), scratch, "surveys")
    heard = [("stale", "X ", -60, 9999), ("stale", "x", -61, 9000), ("stale", "y", -60, 9000), ("stale", "late", -1, 10000), ("stale", "early", -1, 8999), ("new", "z", -70, 9500), ("fresh", "q", -1, 9500)]
    store(readings(spark, [{"hub_id": h, "tag_id": t, "rssi": r, "timestamp": s} for h, t, r, s in heard]), scratch, "readings")
    found = upkeep.refresh_watchlist(spark, scratch, now=10000, seconds=1000, n=2)
    assert sorted(tuple(r) for r in found.collect()) == [("fresh", "a", 1, -40, 9000), ("new", "z", 1, -70, 10000), ("stale", "x", 2, -61, 10000), ("stale", "y", 1, -60, 10000)]
    with pytest.raises(ValueError):
        upkeep.refresh_watchlist(spark, scratch, n=0)


def test_cover_takes_the_most_useful_hub_first(spark):
    heard = {"a": "123", "b": "3456", "c": "12", "d": "7", "e": "7"}
    table = readings(spark, [{"hub_id": h, "tag_id": t} for h, tags in heard.items() for t in tags] + [{"hub_id": None, "tag_id": "9"}])
    assert [tuple(r) for r in up.hub_cover(table).orderBy("step").collect()] == [(1, "b", 4, 3), (2, "a", 2, 1), (3, "d", 1, 0)]
    assert up.hub_cover(table.where("false")).count() == 0


def test_every_record_is_loaded_or_reported(spark):
    frame = "0" * 26 + "15020104" + "0" * 8 + "010003000300" + "0" * 18
    good = [
        ("measurement_json", '{"a":1,"a":2}'), ("frame_json", f' {{"packet_data":"x","packet_data":"{frame}"}}'), ("frame_bar", "\tab | x"), ("frame_epoch", "[12]\tAB\t"),
        ("measurement_csv", "h,t,1, 2e0,3,\t4,5,6\r"), ("payload_csv", " 1,t,m,2,3"),
    ]
    bad = [
        ("measurement_json", '{"a":1} 2'), ("measurement_json", '﻿{"a":1}'), ("frame_json", '{"packet_data":"00"}'), ("frame_bar", "ab|\t"), ("frame_bar", "ab"), ("frame_epoch", "[] ab"),
        ("measurement_csv", "h,t,1d,2,3,4,5,6"), ("measurement_csv", "h,t,0x1p3,2,3,4,5,6"), ("measurement_csv", ""), ("payload_csv", "1,t,m,2"), ("frame_bar", ""), ("other", "x"),
    ]
    rows = [(kind, "f", i, line) for i, (kind, line) in enumerate(good + bad)] + [("measurement_csv", "f", 99, "h,t,1,2,3,4,5,6\r\rh")]
    lines = spark.createDataFrame(rows, "kind string, file string, line_no long, line string")
    found = [(r.kind, r.line_no, r.record_no, r.raw) for r in records.rejected_rows(lines).orderBy("line_no", "record_no").collect()]
    assert found == [(kind, i + len(good), 1, line) for i, (kind, line) in enumerate(bad)] + [("measurement_csv", 99, 2, ""), ("measurement_csv", 99, 3, "h")]
    loaded, refused = records.read_measurement_csv(lines.where("kind = 'measurement_csv'").drop("kind"))
    assert (loaded.count(), refused.count()) == (2, 5)
    [bar] = records.read_frame_lines(lines.where("kind = 'frame_bar'").drop("kind"), "bar")[0].collect()
    assert (bar.timestamp, bar.packet_data) == ("x", "ab")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loaded_and_rejected_add_up(spark, scale):
    lines = spark.read.parquet(os.path.join(tables(scale), "record_lines.parquet"))
    of = lambda kind: lines.where(F.col("kind") == kind).drop("kind")
    loads = {
        "measurement_csv": records.read_measurement_csv(of("measurement_csv")), "payload_csv": records.read_payload_csv(of("payload_csv")),
        "frame_bar": records.read_frame_lines(of("frame_bar"), "bar"), "frame_epoch": records.read_frame_lines(of("frame_epoch"), "epoch"),
        "measurement_json": records.read_measurement_json(of("measurement_json"), 1), "frame_json": ingest.frame_measurements(of("frame_json")),
    }
    rejected = {r.kind: r["count"] for r in records.rejected_rows(lines).groupBy("kind").count().collect()}
    for kind, (loaded, refused) in loads.items():
        parts = F.size(records.csv_records(F.col("line"))) if kind == "measurement_csv" else F.lit(1)
        size = of(kind).agg(F.sum(parts)).first()[0]
        assert refused.count() == rejected.get(kind, 0) and loaded.count() + refused.count() == size
