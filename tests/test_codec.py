"""Sensor-word decoding and fixed-decimal printing, checked value by value."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from tagfleet.functions import hexcodec as hx
from tagfleet.functions.text import display_id, fixed_decimals, measurement_csv_line

def _word(raw: tuple[int, int, int, int]) -> tuple:
    """A made-up sensor word with the values that it stands for."""
    t, x, y, z = raw
    return struct.pack("<4h", *raw).hex(), ((t / 333.87 + 21) * 9 / 5) + 32, x / 2048, y / 2048, z / 2048


# Raw temperature and x, y, z, the last row at the limits of a signed 16-bit number.
WORDS = [_word(r) for r in [(0, 0, 0, 0), (1500, -77, 310, 2048), (-900, 2047, -2049, -1), (-32768, 32767, -1, 128)]]


def test_sensor_words_decode(spark):
    df = spark.createDataFrame([(w[0],) for w in WORDS], "m string")
    got = df.select("m", *[c.alias(n) for n, c in hx.sensor_columns("m").items()]).collect()
    by_hex = {r["m"]: r for r in got}
    for hex_text, t, x, y, z in WORDS:
        r = by_hex[hex_text]
        assert r["temperature"] == pytest.approx(t, abs=1e-12)
        assert (r["x_accel"], r["y_accel"], r["z_accel"]) == (x, y, z)


def test_limits_print_like_printf(spark):
    row = spark.createDataFrame(
        [("hub", "tag", WORDS[-1][1], WORDS[-1][2], WORDS[-1][3], WORDS[-1][4], -60, 1)],
        "hub_id string, tag_id string, temperature double, x_accel double, y_accel double, z_accel double, rssi int, timestamp long",
    ).select(measurement_csv_line(3).alias("line")).first()
    assert row["line"] == "hub,tag,-106.86,16.000,-0.000,0.062,-60,1"


def test_hex_validation(spark):
    cases = ["0080ff7fffff8000", "0080FF7FFFFF8000", "0080ff7fffff800", "0080ff7fffff80000", "0080ff7f ffff8000",
             "zz80ff7fffff8000", "", None, "0080ff7fffff8000\n"]
    got = spark.createDataFrame([(c,) for c in cases], "m string").select(hx.is_hex16("m").alias("ok")).collect()
    assert [r["ok"] for r in got] == [True, True, False, False, False, False, False, False, False]


@pytest.mark.parametrize("places", [2, 3, 5])
def test_every_raw_value_prints_like_printf(spark, places):
    """All 65,536 raw words, as temperature and as acceleration, print exactly as a
    C-style printf rounds the exact binary value."""
    raws = spark.range(-32768, 32768).select(F.col("id").cast("int").alias("raw"))
    values = raws.select(hx.temperature_f(F.col("raw")).alias("t"), hx.accel_g(F.col("raw")).alias("a"))
    got = values.select("t", "a", fixed_decimals("t", places).alias("tp"), fixed_decimals("a", places).alias("ap"))
    bad = [r for r in got.toLocalIterator() if r["tp"] != f"%.{places}f" % r["t"] or r["ap"] != f"%.{places}f" % r["a"]]
    assert bad == []


def test_signed_words_cover_both_limits(spark):
    words = ["0080", "ff7f", "ffff", "0000", "0100"]
    df = spark.createDataFrame([(w * 4,) for w in words], "m string")
    got = [r["v"] for r in df.select(hx.signed_word_le("m", 1).alias("v")).collect()]
    assert got == [struct.unpack("<h", bytes.fromhex(w))[0] for w in words]


def test_display_id(spark):
    df = spark.createDataFrame([("0123456789ab",), ("abcdefgh",), ("abcdef",), ("",)], "t string")
    got = [r["d"] for r in df.select(display_id("t").alias("d")).collect()]
    assert got == ["0123 4567 89AB", "ABCD EFGH", "ABCD EF", ""]


def test_frame_fields(spark):
    # A made-up frame of tag 0102030405a6 heard at -40 dBm.
    sensor = WORDS[1][0].upper()
    frame = "00" * 7 + "A60504030201" + "15020104" + "00000000" + "010003000300" + sensor + f"{256 - 40:02X}"
    df = spark.createDataFrame([(frame,)], "p string")
    r = df.select(
        hx.frame_is_sensor("p").alias("ok"), hx.frame_tag_id("p").alias("tag"), hx.frame_rssi("p").alias("rssi"),
        hx.frame_sensor_hex("p").alias("hex"),
    ).first()
    assert (r["ok"], r["tag"], r["rssi"], r["hex"]) == (True, "0102030405a6", -40, sensor)
