"""Report thresholds, bounds and the local-time buckets on both sides of each edge."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from tagfleet.operators import reports as rep
from tagfleet.operators.decode import filter_signal
from tagfleet.operators.proximity import floor_div, snapshot_freshness

READING_SCHEMA = (
    "seq long, hub_id string, tag_id string, temperature double, x_accel double, y_accel double, z_accel double, "
    "rssi int, hci int, timestamp long"
)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(i + 1, hub, tag, 70.0, 0.0, 0.0, 1.0, rssi, 0, ts) for i, (hub, tag, rssi, ts) in enumerate(rows)],
        READING_SCHEMA,
    )


def test_hourly_status_threshold(spark):
    base = 1793984400  # a Friday 16:00 UTC
    rows = [("h", "a", -50, base + i) for i in range(100)] + [("h", "b", -50, base + i) for i in range(101)]
    got = {r["tag_id"]: (r["readings"], r["status"]) for r in rep.tag_reporting_status(_readings(spark, rows), "hour").collect()}
    assert got == {"a": (100, "off"), "b": (101, "on")}


def test_daily_status_threshold(spark):
    base = 1793984400
    rows = [("h", "a", -50, base + i) for i in range(1000)] + [("h", "b", -50, base + i) for i in range(1001)]
    got = {r["tag_id"]: r["status"] for r in rep.tag_reporting_status(_readings(spark, rows), "day").collect()}
    assert got == {"a": "off", "b": "on"}


def test_repeated_autumn_hour_is_one_bucket(spark):
    rows = [("h", "a", -50, 1541320200), ("h", "a", -50, 1541323800)]
    got = rep.tag_reporting_status(_readings(spark, rows), "hour", threshold=1).collect()
    assert [(r["hour"], r["readings"], r["status"]) for r in got] == [(dt.datetime(2018, 11, 4, 1, 0), 2, "on")]


def test_null_hub_counts_zero(spark):
    rows = [(None, "a", -50, 1), (None, "a", -50, 2), ("h", "a", -50, 3)]
    got = {r["hub_id"]: r["readings"] for r in rep.hub_counts(_readings(spark, rows)).collect()}
    assert got == {None: 0, "h": 1}


def test_time_range_bounds_are_exclusive(spark):
    rows = [("h", "a", -50, t) for t in (10, 11, 19, 20)]
    got = sorted(r["timestamp"] for r in rep.filter_time_range(_readings(spark, rows), 10, 20).collect())
    assert got == [11, 19]


def test_scan_hours(spark):
    zone = ZoneInfo("America/Los_Angeles")

    def at(day: int, hour: int, minute: int = 0, second: int = 0) -> int:
        return int(dt.datetime(2026, 11, day, hour, minute, second, tzinfo=zone).timestamp())

    # 2026-11-02 is a Monday and 2026-11-07 a Saturday.
    inside = [at(2, 8), at(2, 17, 59, 59), at(6, 12)]
    outside = [at(2, 7, 59, 59), at(2, 18), at(7, 12)]
    rows = [("h", "a", -50, t) for t in inside + outside]
    got = sorted(r["timestamp"] for r in rep.filter_collection_hours(_readings(spark, rows)).collect())
    assert got == sorted(inside)


def test_status_text(spark):
    rows = [("h", "a", -50, 1539648267)]
    got = rep.hub_status(_readings(spark, rows)).first()
    assert got["last_seen"] == "Mon Oct 15, 2018 - 05:04:27 PM"


def test_growth_of_a_new_hub_is_zero(spark):
    rows = [("old", "a", -50, 1), ("old", "a", -50, 2), ("new", "a", -50, 3)]
    got = {r["hub_id"]: (r["current"], r["baseline"], r["growth"]) for r in rep.hub_count_growth(_readings(spark, rows), 2).collect()}
    assert got == {"old": (2, 2, 0), "new": (1, None, 0)}


def test_signal_threshold_keeps_equal(spark):
    df = spark.createDataFrame([(-500,), (-501,), (-20,)], "rssi int")
    assert sorted(r["rssi"] for r in filter_signal(df, -500).collect()) == [-500, -20]


def test_floored_mean(spark):
    df = spark.createDataFrame([(-109, 2), (-110, 2), (109, 2), (-1213, 22)], "s long, n long")
    got = [r["m"] for r in df.select(floor_div(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [-55, -55, 54, -56]


def test_survey_age_limit(spark):
    hubs = spark.createDataFrame([("a",), ("b",), ("c",)], "hub_id string")
    snaps = spark.createDataFrame([("a", "t", -40, 8800), ("b", "t", -40, 8799)], "hub_id string, tag_id string, avg_rssi long, taken_at long")
    got = {r["hub_id"]: (r["age"], r["stale"]) for r in snapshot_freshness(hubs, snaps, 10000).collect()}
    assert got == {"a": (1200, False), "b": (1201, True), "c": (10000, True)}


def test_latest_rows_is_a_top_k(spark):
    df = spark.createDataFrame(
        [(i, "h", 0, t, "a", "m", 0, -1) for i, t in enumerate([5, 9, None, 9, 1])],
        "seq long, hub_id string, batch_id long, timestamp long, tag_id string, measurements string, hci int, rssi int",
    )
    top = rep.latest_rows(df, 3)
    assert [r["seq"] for r in top.collect()] == [3, 1, 0]
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()


def test_hub_local_status_uses_each_hubs_zone(spark):
    # 2026-11-02 16:30 UTC is 08:30 in Los Angeles and 10:30 in Chicago.
    ts = 1793637000
    rows = [("west", "a", -50, ts), ("central", "a", -50, ts), ("unlisted", "a", -50, ts), (None, "a", -50, ts)]
    hubs = spark.createDataFrame(
        [("west", "America/Los_Angeles", 2), ("central", "America/Chicago", 1), ("central", "America/Chicago", 1)],
        "hub_id string, tz string, radios int",
    )
    got = {
        r["hub_id"]: (r["tz"], r["hour"].hour, r["readings"])
        for r in rep.hub_local_tag_status(_readings(spark, rows), hubs, default_tz="America/Denver").collect()
    }
    assert got == {
        "west": ("America/Los_Angeles", 8, 1),
        "central": ("America/Chicago", 10, 1),
        "unlisted": ("America/Denver", 9, 1),
        None: ("America/Denver", 9, 1),
    }


def test_radio_echo_share(spark):
    cols = "seq long, hub_id string, tag_id string, temperature double, x_accel double, y_accel double, " \
        "z_accel double, rssi int, hci int, timestamp long"
    rows = [
        # heard by radios 0 and 1: one echoed broadcast
        (1, "h", "a", 70.0, 0.0, 0.0, 1.0, -50, 0, 100),
        (2, "h", "a", 70.0, 0.0, 0.0, 1.0, -61, 1, 100),
        # the same row stored twice by one radio: not an echo
        (3, "h", "a", 70.0, 0.0, 0.0, 1.0, -50, 0, 101),
        (4, "h", "a", 70.0, 0.0, 0.0, 1.0, -50, 0, 101),
        # same second, other values: a broadcast of its own
        (5, "h", "a", 71.0, 0.0, 0.0, 1.0, -50, 1, 100),
        # unknown radio next to a known one is not a second radio
        (6, "h", "b", 70.0, 0.0, 0.0, None, -50, None, 100),
        (7, "h", "b", 70.0, 0.0, 0.0, None, -50, 2, 100),
        # no hub: a group of its own
        (8, None, "c", 70.0, 0.0, 0.0, 1.0, -50, 0, 100),
        (9, None, "c", 70.0, 0.0, 0.0, 1.0, -50, 3, 100),
    ]
    hubs = spark.createDataFrame([("h", "UTC", 2)], "hub_id string, tz string, radios int")
    got = {
        r["hub_id"]: (r["radios"], r["broadcasts"], r["echoed"], r["echo_share"])
        for r in rep.radio_echo_share(spark.createDataFrame(rows, cols), hubs).collect()
    }
    assert got == {"h": (2, 4, 1, 0.25), None: (None, 1, 1, 1.0)}


def test_arrival_lag(spark):
    rows = [
        ("h", "a", -50, 10_000),
        ("h", "a", -50, 10_100),
        ("h", "a", -50, 6_000),  # 4100 s behind: late
        ("h", "a", -50, 9_000),  # 1100 s behind: behind, not late
        ("h", "a", -50, None),
        ("h", "a", -50, 10_200),
        ("g", "a", -50, 5),
        (None, "a", -50, 7),
        (None, "a", -50, 3),
    ]
    got = {r["hub_id"]: (r["readings"], r["late"], r["max_lag"]) for r in rep.arrival_lag(_readings(spark, rows)).collect()}
    assert got == {"h": (6, 1, 4100), "g": (1, 0, 0), None: (2, 0, 4)}


def test_tag_temperature_counts_each_broadcast_once(spark):
    cols = "seq long, hub_id string, tag_id string, temperature double, x_accel double, y_accel double, " \
        "z_accel double, rssi int, hci int, timestamp long"
    ts = 1793637000  # 2026-11-02 08:30 in Los Angeles
    rows = [
        (1, "h", "abc", 60.0, 0.0, 0.0, 1.0, -50, 0, ts),
        (2, "h", "abc", 60.0, 0.0, 0.0, 1.0, -58, 1, ts),  # second radio
        (3, "g", "ABC ", 60.0, 0.0, 0.0, 1.0, -70, 0, ts),  # other hub, upper case, padded
        (4, "h", "abc", 63.0, 0.0, 0.0, 1.0, -50, 0, ts + 1),
        (5, "h", "abc", None, 0.0, 0.0, 1.0, -50, 0, ts + 2),
        (6, "h", "abc", 99.0, 0.0, 0.0, 1.0, -50, 0, None),  # no time, no day
    ]
    got = [
        (r["tag_id"], r["day"].day, r["broadcasts"], r["min_temperature"], r["max_temperature"], r["mean_temperature"])
        for r in rep.tag_temperature_daily(spark.createDataFrame(rows, cols)).collect()
    ]
    assert got == [("abc", 2, 3, 60.0, 63.0, 61.5)]


def test_scan_hour_coverage(spark):
    import datetime as _dt

    la = ZoneInfo("America/Los_Angeles")

    def at(day, hour, minute=0):
        return int(_dt.datetime(2026, 11, day, hour, minute, tzinfo=la).timestamp())

    rows = [
        ("h", "a", -50, at(2, 8)), ("h", "a", -50, at(2, 8, 30)), ("h", "a", -50, at(2, 17, 59)),  # Monday: 2 hours
        ("h", "a", -50, at(2, 18)), ("h", "a", -50, at(2, 7)),  # outside the scan hours
        ("h", "a", -50, at(7, 10)),  # Saturday
        ("h", "a", -50, at(5, 9)),  # Thursday; Tuesday and Wednesday are outages
        ("h", "a", -50, 7 * 3600 + 16 * 3600),  # a 1970 clock, Thursday 1970-01-01 15:00 local
        ("h", "a", -50, int(_dt.datetime(2099, 6, 1, 9, tzinfo=la).timestamp())),  # a clock far ahead, on a Monday
        (None, "a", -50, at(3, 9)),
    ]
    hubs = spark.createDataFrame(
        [("h", "America/Los_Angeles", 1, _dt.datetime(2025, 1, 1))], "hub_id string, tz string, radios int, installed_at timestamp"
    )
    got = sorted(
        (r["hub_id"], r["day"].isoformat(), r["hours_heard"], r["coverage"])
        for r in rep.scan_hour_coverage(_readings(spark, rows), hubs, now=at(6, 12)).collect()
    )
    assert got == [
        ("h", "1970-01-01", 1, 0.1),
        ("h", "2026-11-02", 2, 0.2),
        ("h", "2026-11-03", 0, 0.0),
        ("h", "2026-11-04", 0, 0.0),
        ("h", "2026-11-05", 1, 0.1),
        ("h", "2099-06-01", 1, 0.1),
    ]
