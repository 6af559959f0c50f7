"""Reports over the stored tables and changes to them, worked out by hand on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import struct

import pytest
from pyspark.sql import functions as F

from tagfleet.operators import batching as bat
from tagfleet.operators import reports as rep
from tagfleet.plans import hubstore, ingest, survey, warehouse
from tagfleet.sinks import writers

from conftest import readings

NOON = int(dt.datetime(2021, 6, 9, 19, tzinfo=dt.timezone.utc).timestamp())  # in Los Angeles
MIDNIGHT = NOON + 12 * 3600


def store(df, folder: str, name: str) -> str:
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def log(spark):
    """Readings around a local midnight; the last has no time."""
    given = [("gate", "a", MIDNIGHT - 1), ("gate", "a", MIDNIGHT), ("gate", "b", MIDNIGHT + 3599), ("yard", "a", MIDNIGHT), (None, "a", NOON), ("yard", None, None)]
    return readings(spark, [{"hub_id": h, "tag_id": t, "timestamp": s} for h, t, s in given])


def test_readings_and_tags_are_counted_as_stored(log):
    assert rep.count_readings(log).first().readings == 6
    assert rep.count_readings(log.where("false")).first().readings == 0
    assert found(rep.distinct_tags(log), "tag_id") == [("a",), ("b",), (None,)]


def test_last_seen_is_one_row_for_any_hub(log):
    seen = lambda hub: [r.last_seen for r in rep.hub_last_seen(log, hub).collect()]
    assert seen("gate") == [dt.datetime(2021, 6, 10, 0, 59, 59)]
    assert seen("nowhere") == [None]


def test_events_fall_on_local_hours_and_days(spark, log, scratch):
    evening, night, first, second = dt.datetime(2021, 6, 9, 23), dt.datetime(2021, 6, 10), dt.datetime(2021, 6, 9), dt.datetime(2021, 6, 10)
    noon = dt.datetime(2021, 6, 9, 12)
    want = {
        ("tag", "hour"): {("a", noon): 1, ("a", evening): 1, ("a", night): 2, ("b", night): 1},
        ("tag", "day"): {("a", first): 2, ("a", second): 2, ("b", second): 1},
        ("hub", "hour"): {("gate", evening): 1, ("gate", night): 2, ("yard", night): 1, (None, noon): 1},
        ("hub", "day"): {("gate", first): 1, ("gate", second): 2, ("yard", second): 1, (None, first): 1},
    }
    reports = rep.event_reports(log)
    for (entity, grain), events in want.items():
        part = reports.where((F.col("entity") == entity) & (F.col("grain") == grain))
        assert {(r.key, r.period): r.events for r in part.collect()} == events

    path = writers.write_event_reports(reports, scratch, "2021-06-10")
    assert path == os.path.join(scratch, "events", "2021-06-10")
    daily = spark.read.option("header", True).csv(os.path.join(path, "entity=hub", "grain=day"))
    assert sorted((r.key or "", r.events) for r in daily.collect()) == [("", "1"), ("gate", "1"), ("gate", "2"), ("yard", "1")]
    writers.write_event_reports(reports, scratch, "2021-06-10")  # a second run of a day replaces the first
    assert spark.read.option("header", True).csv(path).count() == reports.count()


def test_readings_since_leave_out_the_bound(log):
    since = rep.hub_readings_since(log, "gate", MIDNIGHT)
    assert found(since, "tag_id", "timestamp") == [("b", MIDNIGHT + 3599)]
    dated = log.withColumn("event_date", F.to_date(F.timestamp_seconds("timestamp")))
    assert found(rep.hub_readings_since(dated, "gate", MIDNIGHT - 1), "tag_id") == [("a",), ("b",)]


def test_history_lists_one_tag_at_one_hub_newest_first(log):
    rows = rep.tag_history(log, "a", "gate", MIDNIGHT - 2, MIDNIGHT + 1).collect()
    assert [(r.ts_datetime, r.seq) for r in rows] == [(dt.datetime(2021, 6, 10), 1), (dt.datetime(2021, 6, 9, 23, 59, 59), 0)]
    assert rep.tag_history(log, "a", "gate", MIDNIGHT - 1, MIDNIGHT).count() == 0


def test_purging_a_hub_writes_a_new_table(spark, log, scratch):
    folder = store(log, scratch, "readings")
    left = warehouse.purge_hub(spark, folder, os.path.join(scratch, "versions"), "gate")
    assert found(left, "hub_id", "seq") == [("yard", 3), ("yard", 5), (None, 4)]
    assert spark.read.parquet(os.path.join(folder, "readings.parquet")).count() == 6


def test_hex_rows_are_decoded_or_rejected(spark, scratch):
    word = struct.pack("<4h", 0, 2048, -1024, 512).hex()
    given = [(1, "gate", "AB", word.upper(), 86399), (2, "gate", "cd", word[:-1], 0), (3, None, None, "g" * 16, 0), (4, "gate", "ef", None, 0), (5, "yard", "ef", word, None)]
    schema = "seq long, hub_id string, tag_id string, measurements string, timestamp long"
    rows = spark.createDataFrame(given, schema).withColumns({"rssi": F.lit(-50), "hci": F.lit(1)})
    decoded = warehouse.decode_hex_table(spark, store(rows, scratch, "hex_readings"), os.path.join(scratch, "out"))
    assert sorted((r.seq, r.tag_id, round(r.temperature, 6), r.x_accel, r.y_accel, r.z_accel, r.event_date) for r in decoded.collect()) == [
        (1, "ab", 69.8, 1.0, -0.5, 0.25, dt.date(1970, 1, 1)), (5, "ef", 69.8, 1.0, -0.5, 0.25, None)
    ]


@pytest.fixture(scope="module")
def waiting(spark):
    """Payload rows of three hubs: pending ones in batch 0, cut ones above."""
    given = [("gate", 0)] * 3 + [("gate", 7), ("gate", 4), ("gate", 4), ("yard", 0), ("yard", 0), ("dock", 2)]
    schema = "seq long, hub_id string, batch_id long, timestamp long, tag_id string, measurements string, hci int, rssi int"
    return spark.createDataFrame([(i, h, b, 50, "t", "00", 0, -9) for i, (h, b) in enumerate(given)], schema)


def test_batches_in_store(waiting):
    assert found(bat.batch_inventory(waiting), "hub_id", "batch_id", "rows") == [("dock", 2, 1), ("gate", 0, 3), ("gate", 4, 2), ("gate", 7, 1), ("yard", 0, 2)]
    assert found(bat.batch_backlog(waiting, size=2), "hub_id", "pending", "due", "shortfall") == [("dock", 0, False, 2), ("gate", 3, True, None), ("yard", 2, False, 0)]
    assert found(bat.oldest_unsent_batch(waiting), "hub_id", "seq") == [("dock", 8), ("gate", 4), ("gate", 5)]
    assert [r.seq for r in rep.preview_rows(waiting.orderBy(F.desc("seq")), 2).collect()] == [0, 1]


def test_released_batches_are_pending_again(spark, waiting, scratch):
    released = hubstore.release_batches(spark, store(waiting, scratch, "payloads"), os.path.join(scratch, "out"))
    assert found(released, "seq", "batch_id") == [(i, 0) for i in range(9)]
    assert released.drop("batch_id").exceptAll(waiting.drop("batch_id")).isEmpty()


def test_discoveries_are_counted_per_radio_and_period(spark, scratch):
    heard = [("gate", 0, "aa", 60.0), ("gate", 0, "aa", 62.5), ("gate", 0, "bb", 69.999), ("gate", 0, "aa", 70.0), ("gate", 1, "aa", 60.0)]
    adverts = spark.createDataFrame(heard, "hub_id string, hci int, addr string, at double").select("hub_id", "hci", "addr", F.timestamp_seconds("at").alias("received_at"))
    rate = ingest.discovery_rate(spark, store(adverts, scratch, "adverts"), scan_seconds=10)
    assert found(rate, "hub_id", "hci", "period_start", "discoveries", "devices", "rate") == [("gate", 0, 60, 3, 2, 0), ("gate", 0, 70, 1, 1, 0), ("gate", 1, 60, 1, 1, 0)]
    assert {r.rate for r in ingest.discovery_rate(spark, scratch, scan_seconds=2).where("period_start = 60").collect()} == {1}


def test_json_lines_are_appended(spark, scratch):
    for text in ('say "hi"', "two\nlines"):
        writers.write_json_lines(spark.createDataFrame([(text, None)], "packet_data string, timestamp string"), scratch)
    lines = [json.loads(r.value) for r in spark.read.text(scratch).collect()]
    assert sorted(x["packet_data"] for x in lines) == ['say "hi"', "two\nlines"]


def test_watched_and_silent_tags(spark, scratch):
    listed = [("gate", "A "), ("gate", "a"), ("gate", "b"), ("yard", "a"), (None, "a")]
    store(spark.createDataFrame(listed, "hub_id string, tag_id string"), scratch, "watchlist")
    heard = [("gate", " a", 5), ("gate", "a", 20), ("gate", "b", 9), ("yard", "b", 20), (None, "a", 20)]
    store(readings(spark, [{"hub_id": h, "tag_id": t, "timestamp": s} for h, t, s in heard]), scratch, "readings")
    assert found(survey.watched_readings(spark, scratch), "seq") == [(0,), (1,), (2,)]
    assert found(survey.silent_tags(spark, scratch, start=10), "hub_id", "tag_id") == [("gate", "b"), ("yard", "a"), (None, "a")]


def test_a_survey_is_compared_with_the_one_before_and_replaces_it(spark, scratch):
    heard = [("gate", "A", -50, 100), ("gate", "a", -53, 199), ("gate", "b", -40, 150), ("gate", "b", -90, 200), ("yard", "c", -70, 100)]
    first = store(readings(spark, [{"hub_id": h, "tag_id": t, "rssi": r, "timestamp": s} for h, t, r, s in heard]), os.path.join(scratch, "first"), "readings")
    # No survey was ever saved here.
    assert survey.nearest_tags(spark, first).isEmpty()
    setup = survey.tag_survey_setup(spark, first, os.path.join(scratch, "out"), start=100, seconds=100)
    assert found(setup, "hub_id", "rank", "tag_id", "avg_rssi", "delta") == [("gate", 1, "b", -40, None), ("gate", 2, "a", -52, None), ("yard", 1, "c", -70, None)]

    second = os.path.join(scratch, "second")
    before = [("gate", "A", -60, 90), ("gate", "a", -1, 80), ("gate", "gone", -30, 90), ("dock", "d", -20, 90)]
    store(spark.createDataFrame(before, "hub_id string, tag_id string, avg_rssi long, taken_at long"), second, "surveys")
    store(spark.read.parquet(os.path.join(first, "readings.parquet")), second, "readings")
    saved = os.path.join(scratch, "saved")
    setup = survey.tag_survey_setup(spark, second, saved, start=100, seconds=100)
    assert found(setup, "tag_id", "delta") == [("a", -8), ("b", None), ("c", None)]
    (run,) = os.listdir(saved)
    table = spark.read.parquet(os.path.join(saved, run, "surveys.parquet"))
    assert found(table, "hub_id", "tag_id", "avg_rssi", "taken_at") == [("dock", "d", -20, 90), ("gate", "a", -52, 200), ("gate", "b", -40, 200), ("yard", "c", -70, 200)]
