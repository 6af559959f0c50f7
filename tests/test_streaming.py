"""Streams equal their batch form when the input arrives over several micro-batches,
and a restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagfleet import session
from tagfleet.plans import history, hubstore, ingest, warehouse
from tagfleet.sources import captures
from tagfleet.streaming import jobs as streams

from conftest import duck, rows, tables

TABLES = ["adverts", "payloads", "envelopes", "readings", "dump_lines", "record_lines", "hubs", "watchlist"]


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The small tables rewritten as folders of three part files each, in arrival
    order, so a stream sees them as three arrivals."""
    root = str(tmp_path_factory.mktemp("split"))
    src = tables("sf0.001")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        order = "seq" if "seq" in df.columns else ("file" if "file" in df.columns else df.columns[0])
        parts = df.withColumn("_part", F.ntile(3).over(Window.orderBy(order))).persist()
        for part in (1, 2, 3):
            one = parts.where(F.col("_part") == part).drop("_part").coalesce(1)
            one.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
            time.sleep(1.1)
    return root


def _same(got, sql, table_dir):
    want = duck(table_dir).execute(sql).df()
    assert rows(got.toPandas()) == rows(want)


def test_ingest_over_several_batches(spark, split_tables, scratch):
    _same(streams.stream_ingest(spark, split_tables, scratch, files_per_trigger=1), ingest.STREAM_INGEST_SQL, tables("sf0.001"))


def test_count_batches_over_several_batches(spark, split_tables, scratch):
    got = streams.stream_count_batches(spark, split_tables, scratch, files_per_trigger=1)
    _same(got, hubstore.STREAM_COUNT_BATCHES_SQL, tables("sf0.001"))


def test_drain_over_several_batches(spark, split_tables, scratch):
    _same(streams.stream_drain(spark, split_tables, scratch, files_per_trigger=1), ingest.STREAM_DRAIN_SQL, tables("sf0.001"))


def test_drain_dedupe_keeps_one_delivery_per_message(spark, split_tables, scratch):
    got = streams.stream_drain(spark, split_tables, scratch, files_per_trigger=1, dedupe=True)
    deliveries = got.select("message_id", "publish_time").distinct()
    assert deliveries.count() == deliveries.select("message_id").distinct().count()


def test_captures_over_several_batches(spark, split_tables, scratch):
    got = streams.stream_capture_to_frames(spark, split_tables, scratch, files_per_trigger=1)
    _same(got, ingest.STREAM_CAPTURE_TO_FRAMES_SQL, tables("sf0.001"))


def test_weekly_frames_over_several_batches(spark, split_tables, scratch):
    got = streams.stream_frames_to_weekly_csv(spark, split_tables, scratch, files_per_trigger=1)
    _same(got, ingest.STREAM_FRAMES_TO_WEEKLY_CSV_SQL, tables("sf0.001"))
    sent = spark.read.option("recursiveFileLookup", True).text(os.path.join(scratch, "sink0")).count()
    assert sent == got.count() == spark.read.option("recursiveFileLookup", True).text(os.path.join(scratch, "sink1")).count()


def test_hub_health_over_several_batches(spark, split_tables, scratch):
    _same(streams.stream_hub_health(spark, split_tables, scratch, files_per_trigger=1), warehouse.HUB_COUNT_GROWTH_SQL, tables("sf0.001"))


def test_flip_monitor_reports_each_flip_once(spark, split_tables, scratch):
    got = streams.stream_flip_monitor(spark, split_tables, scratch, files_per_trigger=1)
    assert got.count() == got.select("hub_id", "tag_id", "slot").distinct().count()
    assert got.where(F.abs("delta") <= 0.5).count() == 0


def test_restart_neither_loses_nor_repeats(spark, split_tables, scratch):
    arriving = os.path.join(scratch, "arriving")
    os.makedirs(os.path.join(arriving, "adverts.parquet"))
    shutil.copy(os.path.join(split_tables, "hubs.parquet"), arriving) if os.path.isfile(
        os.path.join(split_tables, "hubs.parquet")
    ) else None
    parts = sorted(p for p in os.listdir(os.path.join(split_tables, "adverts.parquet")) if p.endswith(".parquet"))
    out = os.path.join(scratch, "out")
    shutil.copy(os.path.join(split_tables, "adverts.parquet", parts[0]), os.path.join(arriving, "adverts.parquet"))
    first = streams.stream_ingest(spark, arriving, out).count()
    for part in parts[1:]:
        shutil.copy(os.path.join(split_tables, "adverts.parquet", part), os.path.join(arriving, "adverts.parquet"))
    after = streams.stream_ingest(spark, arriving, out)
    assert first < after.count()
    _same(after, ingest.STREAM_INGEST_SQL, tables("sf0.001"))


def test_batch_upload_writes_one_file_per_bundle(spark, scratch):
    ingest.frames_to_weekly_csv(spark, tables("sf0.01"), scratch, n_sinks=1)
    files = [
        os.path.join(d, f)
        for d, _, names in os.walk(scratch)
        for f in names
        if f.startswith("part-") and "/sink0/" in d
    ]
    sizes = {}
    for path in files:
        hub = os.path.basename(os.path.dirname(path))
        with open(path) as fh:
            sizes.setdefault(hub, []).append(sum(1 for _ in fh))
    for hub, counts in sizes.items():
        assert all(c <= ingest.BUNDLE_ROWS for c in counts)
        assert sum(1 for c in counts if c < ingest.BUNDLE_ROWS) <= 1, hub


def test_empty_carry_is_the_latest_carry(spark, scratch):
    root = os.path.join(scratch, "carry")
    schema = "hub_id string, seq long"
    spark.createDataFrame([("a", 1)], schema).write.parquet(streams.batch_folder(root, 0))
    spark.createDataFrame([], schema).write.parquet(streams.batch_folder(root, 1))
    empty = spark.createDataFrame([], schema).schema
    assert streams._previous_carry(spark, root, 1, empty).count() == 1
    assert streams._previous_carry(spark, root, 2, empty).count() == 0


def test_only_missing_output_counts_as_none(spark, scratch):
    root = os.path.join(scratch, "outputs")
    assert streams._read_batches(spark, root, "n long").count() == 0
    assert streams._latest_batch(spark, root, 5) is None
    os.makedirs(streams.batch_folder(root, 0))
    assert streams._read_batches(spark, root, "n long").count() == 0
    with pytest.raises(AnalysisException) as other:
        spark.range(1).select("absent").collect()
    with pytest.raises(AnalysisException):
        streams.raise_unless_absent(other.value)


def test_count_batches_after_the_buffer_empties(spark, scratch):
    table_dir = os.path.join(scratch, "tables")
    schema = "seq long, hub_id string, batch_id long"
    # Three arrivals of hub a: 3 rows, 1 row, 1 row, cut in batches of 2 rows. The
    # second arrival empties the buffer; the third must not see older rows again.
    for part in ([1, 2, 3], [4], [5]):
        spark.createDataFrame([(s, "a", 0) for s in part], schema).coalesce(1).write.mode("append").parquet(
            os.path.join(table_dir, "payloads.parquet")
        )
        time.sleep(1.1)
    got = streams.stream_count_batches(spark, table_dir, os.path.join(scratch, "out"), files_per_trigger=1, size=2, strict=False)
    assert sorted((r["seq"], r["batch_no"]) for r in got.collect()) == [(1, 1), (2, 1), (3, 2), (4, 2)]


def _flips_model(arrivals, start, step, threshold):
    """Plain-Python flips: the latest value per slot, each compared with the slot before."""
    slots = {}
    for seq, hub, tag, ts, z in (row for rows in arrivals for row in rows):
        known = slots.setdefault((hub, tag), {})
        slot = (ts - start) // step
        if slot not in known or seq > known[slot][0]:
            known[slot] = (seq, 0.0 if z is None else z)
    out = []
    for (hub, tag), known in slots.items():
        filled = sorted(known)
        for earlier, later in zip(filled, filled[1:]):
            delta = known[later][1] - known[earlier][1]
            if abs(delta) > threshold:
                out.append((hub, tag, later, round(delta, 9)))
    return sorted(out)


def test_flip_monitor_matches_a_model_over_arrivals(spark, scratch):
    import random

    from tagfleet.plans import survey

    rnd = random.Random(5)
    start, step = survey.GRID_START, survey.GRID_STEP
    table_dir = os.path.join(scratch, "tables")
    spark.createDataFrame([("h", "aa"), ("h", "BB"), ("g", "aa")], "hub_id string, tag_id string").write.parquet(
        os.path.join(table_dir, "watchlist.parquet")
    )
    rows, seq = [], 0
    for part, (lo, hi) in enumerate([(0, 120), (100, 260), (30, 400)]):  # the third arrival is partly late
        batch = []
        for hub, tag in (("h", "aa"), ("h", "bb"), ("g", "aa"), ("h", "cc")):
            z = 1.0
            for slot in range(lo, hi):
                for _ in range(rnd.choice([0, 1, 1, 2])):
                    seq += 1
                    if rnd.random() < 0.05:
                        z = -z
                    value = None if rnd.random() < 0.02 else z
                    batch.append((seq, hub, tag.upper() if rnd.random() < 0.1 else tag, start + slot * step + rnd.randint(0, step - 1), value))
        rows.append(batch)
    cols = "seq long, hub_id string, tag_id string, timestamp long, z_accel double"
    for batch in rows:
        spark.createDataFrame(batch, cols).coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "readings.parquet"))
        time.sleep(1.1)
    got = streams.stream_flip_monitor(spark, table_dir, os.path.join(scratch, "out"), files_per_trigger=1)
    got = sorted((r["hub_id"], r["tag_id"], r["slot"], round(r["delta"], 9)) for r in got.collect())
    watched = [[(s, h, t.lower(), ts, z) for s, h, t, ts, z in b if (h, t.lower()) in {("h", "aa"), ("h", "bb"), ("g", "aa")}] for b in rows]
    want = _flips_model(watched, start, step, survey.FLIP_THRESHOLD)
    assert got == want
    assert len(want) > 10


def test_drain_dedupe_across_arrivals(spark, scratch):
    import base64
    import datetime as dt

    table_dir = os.path.join(scratch, "tables")
    # A made-up one-line message body: time, tag, sensor words, radio, signal.
    body = base64.b64encode(b"1793577600,aabbccddeeff,0102030405060708,0,-50").decode()
    day0 = dt.datetime(2026, 11, 2, 12, 0)
    arrivals = [
        [("m1", day0), ("m3", day0)],
        [("m1", day0 + dt.timedelta(days=2)), ("m2", day0 + dt.timedelta(days=3))],
        [("m2", day0 + dt.timedelta(days=1))],
        [("m3", day0 + dt.timedelta(days=20))],
    ]
    cols = "message_id string, publish_time timestamp, data string, attributes map<string,string>"
    for part in arrivals:
        spark.createDataFrame([(m, t, body, {"hub_id": "hub-1"}) for m, t in part], cols).coalesce(1).write.mode(
            "append"
        ).parquet(os.path.join(table_dir, "envelopes.parquet"))
        time.sleep(1.1)
    got = streams.stream_drain(spark, table_dir, os.path.join(scratch, "out"), files_per_trigger=1, dedupe=True)
    deliveries = sorted((r["message_id"], r["publish_time"]) for r in got.select("message_id", "publish_time").collect())
    # m2's earlier-published copy arrives last; m3 comes again after twenty days.
    assert deliveries == [("m1", day0), ("m2", day0 + dt.timedelta(days=1)), ("m3", day0)]


@pytest.mark.parametrize("stream", ["stream_ingest", "stream_count_batches", "stream_drain", "stream_flip_monitor", "stream_hub_health"])
def test_a_table_folder_given_by_uri_gives_the_same(spark, split_tables, scratch, stream):
    run = getattr(streams, stream)
    by_path = run(spark, split_tables, os.path.join(scratch, "path")).collect()
    by_uri = run(spark, f"file://{split_tables}", os.path.join(scratch, "uri")).collect()
    assert sorted(map(str, by_path)) == sorted(map(str, by_uri))


def test_restart_uploads_the_tail_once(spark, split_tables, scratch):
    sent = lambda: spark.read.option("recursiveFileLookup", True).text(os.path.join(scratch, "sink0")).count()
    first = streams.stream_frames_to_weekly_csv(spark, split_tables, scratch).count()
    assert sent() == first > 0
    assert streams.stream_frames_to_weekly_csv(spark, split_tables, scratch).count() == first == sent()


def _arrive(split_tables, arriving: str, name: str, parts) -> None:
    os.makedirs(os.path.join(arriving, f"{name}.parquet"), exist_ok=True)
    files = sorted(p for p in os.listdir(os.path.join(split_tables, f"{name}.parquet")) if p.endswith(".parquet"))
    for i in parts:
        shutil.copy(os.path.join(split_tables, f"{name}.parquet", files[i]), os.path.join(arriving, f"{name}.parquet"))


@pytest.mark.parametrize("failing", [1, 2, 3, 4])
def test_weekly_upload_stopped_at_any_write(spark, split_tables, scratch, monkeypatch, failing):
    """Two uploads to two sinks in the first run; each test stops it at another one, before new data arrives."""
    arriving, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    _arrive(split_tables, arriving, "record_lines", [0])
    calls, write = [], ingest.writers.write_weekly_csv

    def stop_once(*args, **kwargs):
        calls.append(1)
        if len(calls) == failing:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    monkeypatch.setattr(ingest.writers, "write_weekly_csv", stop_once)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_frames_to_weekly_csv(spark, arriving, out)
    _arrive(split_tables, arriving, "record_lines", [1, 2])
    got = streams.stream_frames_to_weekly_csv(spark, arriving, out)
    _same(got, ingest.STREAM_FRAMES_TO_WEEKLY_CSV_SQL, tables("sf0.001"))
    for sink in ("sink0", "sink1"):
        assert spark.read.option("recursiveFileLookup", True).text(os.path.join(out, sink)).count() == got.count()


def test_a_refused_first_delivery_is_not_replaced_by_a_copy(spark, scratch):
    import base64
    import datetime as dt

    # Made-up deliveries of one message: the earliest is not valid base64.
    body = base64.b64encode(b"1793577600,aabbccddeeff,0102030405060708,0,-50").decode()
    day = dt.datetime(2026, 11, 2)
    sent = [("m1", day, "%%"), ("m1", day + dt.timedelta(hours=1), body), ("m2", day, body)]
    rows_ = [(m, t, data, {"hub_id": "hub-1"}) for m, t, data in sent]
    spark.createDataFrame(rows_, "message_id string, publish_time timestamp, data string, attributes map<string,string>").write.parquet(
        os.path.join(scratch, "envelopes.parquet")
    )
    got = streams.stream_drain(spark, scratch, os.path.join(scratch, "out"), dedupe=True)
    assert [r.message_id for r in got.collect()] == ["m2"]


def test_tag_state_keeps_the_newest_reading(spark, split_tables, scratch):
    arriving, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    for part in (2, 0, 1):  # the newest arrive first, with a restart before every part
        _arrive(split_tables, arriving, "readings", [part])
        got = streams.stream_tag_state(spark, arriving, out)
    _same(got, history.TAG_STATE_SQL, tables("sf0.001"))
    _same(streams.stream_tag_state(spark, split_tables, os.path.join(scratch, "once"), files_per_trigger=1), history.TAG_STATE_SQL, tables("sf0.001"))


def test_flush_period_needs_five_seconds(spark, split_tables):
    with pytest.raises(ValueError, match="at least 5 seconds"):
        streams.stream_timed_export(spark, split_tables, trigger={"processingTime": "500 milliseconds"})


def test_open_frames_wait_until_their_file_goes_on(spark, scratch):
    lines = spark.read.parquet(os.path.join(tables("sf0.001"), "dump_lines.parquet")).select("file", "line_no", "line")
    files = sorted(r.file for r in lines.select("file").distinct().limit(3).collect())
    lines = lines.where(F.col("file").isin(files)).persist()
    arriving, out = os.path.join(scratch, "arriving"), os.path.join(scratch, "out")
    middle = lines.groupBy("file").agg(F.median("line_no").alias("middle"))
    early = F.col("line_no") <= F.col("middle")
    for arrival in [early, *[~early & (F.col("file") == f) for f in files]]:
        lines.join(middle, "file").where(arrival).drop("middle").coalesce(1).write.mode("append").parquet(os.path.join(arriving, "dump_lines.parquet"))
        found = streams.stream_capture_to_frames(spark, arriving, out)
    assert rows(found.toPandas()) == rows(captures.capture_to_frames(lines).toPandas())
    groups = [len([g for g in os.listdir(os.path.join(out, "open", f"batch={i}")) if g.startswith("files=")]) for i in range(4)]
    assert groups[0] >= 1 and groups[1:] == [1, 1, 1]


def test_cached_sides_do_not_pile_up(spark, monkeypatch):
    monkeypatch.setattr(session, "MOST_CACHED_SIDES", 2)
    session.release_small_sides()
    sides = [session.small_side(spark.range(n + 1)) for n in range(4)]
    assert len(session._CACHED_SIDES) == 2
    assert [side.count() for side in sides] == [1, 2, 3, 4]
