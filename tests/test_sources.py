"""Readers of capture dumps, advertisements and hub line files."""

from __future__ import annotations

import datetime as dt
import os
import struct

from pyspark.sql import functions as F

from tagfleet.operators import decode as dec
from tagfleet.sources import captures, records

SENSOR = struct.pack("<4h", 1200, -40, 90, 2000).hex().upper()


def _frame(rssi: int) -> str:
    """A made-up sensor frame of tag 0102030405a6."""
    return "043E21020103" + "01" + "A60504030201" + "15020104" + "11FF5900" + "010003000300" + SENSOR + f"{256 + rssi:02X}"


def _printed(time: str, frame: str) -> str:
    """A frame as a capture prints it: dated, in spaced bytes, twenty to a line."""
    pairs = [frame[i : i + 2] for i in range(0, len(frame), 2)]
    return f"2026-11-04 {time} > " + "\n  ".join(" ".join(pairs[i : i + 20]) for i in range(0, len(pairs), 20))


# Two banner lines, another device's frame, a command sent out, and two sensor frames.
CAPTURE = "\n".join([
    "capture tool", "device: radio1", _printed("09:30:00.000001", "AB" * 45), "2026-11-04 09:30:00.000002 < 01 02 03",
    _printed("09:30:01.500000", _frame(-70)), "", _printed("09:30:01.600000", "0405060708"), _printed("09:30:02.250000", _frame(-71)),
])


def _lines(spark, text: str, file: str = "captures/h/c.log"):
    return spark.createDataFrame(
        [(file, i + 1, line) for i, line in enumerate(text.split("\n"))], "file string, line_no long, line string"
    )


def test_capture_frames(spark):
    frames = captures.reassemble_frames(_lines(spark, CAPTURE)).orderBy("line_no").collect()
    assert [r["line_no"] for r in frames] == [3, 7, 10, 11]
    assert frames[1]["packet_data"] == _frame(-70)
    sensor = captures.capture_to_frames(_lines(spark, CAPTURE)).orderBy("line_no").collect()
    assert [(r["line_no"], r["timestamp"]) for r in sensor] == [
        (7, "2026-11-04 09:30:01.500000"), (11, "2026-11-04 09:30:02.250000")
    ]


def test_capture_frames_stay_in_their_file(spark):
    two = _lines(spark, CAPTURE, "a.log").unionByName(_lines(spark, "  00 11\n" + CAPTURE, "b.log"))
    got = captures.capture_to_frames(two).groupBy("file").count().collect()
    assert sorted((r["file"], r["count"]) for r in got) == [("a.log", 2), ("b.log", 2)]


def test_decoded_capture_frame(spark):
    frames = captures.capture_to_frames(_lines(spark, CAPTURE))
    r = dec.decode_frames(frames, "UTC").orderBy("line_no").first()
    assert (r["tag_id"], r["rssi"]) == ("0102030405a6", -70)
    assert r["timestamp"] == int(dt.datetime(2026, 11, 4, 9, 30, 1, tzinfo=dt.timezone.utc).timestamp())


def entry(adtype: int, value: str) -> tuple:
    return (adtype, "Manufacturer" if adtype == 255 else "Flags", value)


ADVERT_SCHEMA = (
    "seq long, hub_id string, addr string, rssi int, hci int, received_at timestamp, "
    "scan_data array<struct<adtype:int, description:string, value:string>>"
)


def test_adverts(spark):
    when = dt.datetime(2026, 11, 2, 12, 0, 0, 900000)
    adverts = spark.createDataFrame(
        [
            (1, "h", "01:02:03:04:05:a6", -60, 0, when, [entry(1, "06"), entry(255, "59000100030003000102030405060708")]),
            (2, "h", "01:02:03:04:05:a7", -60, 0, when, [entry(255, "4c0010020b00")]),
            (3, "h", "aa:bb:cc:dd:ee:ff", -60, 0, when, [entry(255, "59000100030003000102030405060708"), entry(255, "4c00")]),
            (4, "h", "aa:bb:cc:dd:ee:00", -60, 0, when, []),
            (5, "h", "aa:bb:cc:dd:ee:01", -60, 0, when, None),
            (6, "h", "aa:bb:cc:dd:ee:02", -501, 0, when, [entry(255, "59000100030003000102030405060708")]),
        ],
        ADVERT_SCHEMA,
    )
    decoded = dec.decode_adverts(adverts, -500).collect()
    assert [(r["seq"], r["tag_id"]) for r in decoded] == [(1, "0102030405a6")]
    assert decoded[0]["timestamp"] == int(adverts.select(F.unix_seconds("received_at")).first()[0])
    payloads = dec.reduce_to_payloads(dec.filter_sensor_packets(dec.extract_packets(adverts))).collect()
    assert sorted(r["seq"] for r in payloads) == [1, 6]


def test_measurement_csv_with_bare_carriage_return(spark):
    # Made-up bundle lines: two rows split by a bare carriage return, a row with a
    # semicolon, and non-hex tag ids kept as written.
    lines = spark.createDataFrame(
        [
            ("b.csv", 1, "hub,dummy-tag-01,70.5,0.1,0.2,1.0,-60,1792454142\rhub,dummy-tag-02,71.5,0.1,0.2,1.0,-61,1792454143"),
            ("b.csv", 2, "hub;x,70.5,0.1,0.2,1.0,-60,1792454142"),
            ("b.csv", 3, "hub,x,warm,0.1,0.2,1.0,-60,1792454142"),
        ],
        "file string, line_no long, line string",
    )
    loaded, rejected = records.read_measurement_csv(lines)
    assert sorted(r["tag_id"] for r in loaded.collect()) == ["dummy-tag-01", "dummy-tag-02"]
    assert sorted(r["reason"] for r in rejected.collect()) == ["not 8 fields", "number does not parse"]


def test_frame_line_layouts(spark):
    lines = spark.createDataFrame(
        [("f", 1, "043E21|2026-11-04 17:16:44.417416"), ("f", 2, "043E21|"), ("f", 3, "04 ZZ|t"),
         ("g", 1, "[1793748810] 043E21"), ("g", 2, "[] 043E21"), ("g", 3, "1793748810 043E21")],
        "file string, line_no long, line string",
    )
    bar, bar_bad = records.read_frame_lines(lines.where("file = 'f'"), "bar")
    epoch, epoch_bad = records.read_frame_lines(lines.where("file = 'g'"), "epoch")
    assert [(r["timestamp"], r["packet_data"]) for r in bar.collect()] == [("2026-11-04 17:16:44.417416", "043E21")]
    assert [(r["timestamp"], r["packet_data"]) for r in epoch.collect()] == [("1793748810", "043E21")]
    assert bar_bad.count() == 2 and epoch_bad.count() == 2


def test_lines_of_files(spark, scratch):
    folder = os.path.join(scratch, "bundles")
    os.makedirs(folder)
    with open(os.path.join(folder, "hub-1-s00.csv"), "w") as f:
        f.write("1,a,m,0,-1\n2,b,m,1,-2\n")
    got = records.lines_of_files(spark, folder).collect()
    assert [(r["line_no"], r["line"]) for r in sorted(got, key=lambda r: r["line_no"])] == [(1, "1,a,m,0,-1"), (2, "2,b,m,1,-2")]
    loaded, _ = records.read_payload_csv(records.lines_of_files(spark, folder))
    assert {r["hub_id"] for r in loaded.collect()} == {"hub-1"}
    assert loaded.select(F.sum("rssi")).first()[0] == -3


def test_json_lines_are_whole_objects(spark):
    # Made-up lines: text after the object, a number where text belongs, and a list.
    texts = ['{"hub_id":"h","tag_id":"t","rssi":-5}', '{"hub_id":123,"tag_id":"t"}', '{"hub_id":"h"} junk', '{"hub_id":"h"} {}', "[1]", ""]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no long, line string")
    rows, refused = records.read_measurement_json(lines, 9)
    assert sorted((r["line_no"], r["hub_id"], r["tag_id"], r["rssi"]) for r in rows.collect()) == [(0, "h", "t", -5), (1, None, "t", None)]
    assert sorted(r["line_no"] for r in refused.collect()) == [2, 3, 4, 5]
