"""Writers: upload folders, empty input, chunk sizes, fan-out failure and versions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tagfleet.sinks import writers


def _ts(y, m, d):
    return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp())


def test_upload_folders():
    assert writers.upload_folder(_ts(2018, 7, 31), "weekly") == "2018/07/31"
    assert writers.upload_folder(_ts(2019, 1, 1), "weekly") == "2019/01/00"
    assert writers.upload_folder(_ts(2019, 1, 1), "daily") == "2019/01/01"


def test_empty_input_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "csv_line string")
    assert writers.write_daily_csv(empty, scratch, _ts(2026, 11, 2)) is False
    assert os.listdir(scratch) == []


def test_daily_csv_lines(spark, scratch):
    lines = spark.createDataFrame([("a,b",), ("c,d",)], "csv_line string")
    assert writers.write_daily_csv(lines, scratch, _ts(2026, 11, 2))
    got = sorted(r["value"] for r in spark.read.text(os.path.join(scratch, "2026/11/02")).collect())
    assert got == ["a,b", "c,d"]


def test_chunks_hold_at_most_the_limit(spark, scratch):
    df = spark.range(3).coalesce(1)
    writers.write_chunked(df, scratch, max_rows=2)
    counts = sorted(spark.read.parquet(f).count() for f in glob.glob(os.path.join(scratch, "*.parquet")))
    assert counts == [1, 2]


def test_failing_sink_fails_the_job(spark):
    seen = []

    def good(df):
        seen.append(df.count())

    def bad(df):
        raise OSError("sink unavailable")

    with pytest.raises(OSError):
        writers.write_fanout(spark.range(5), [good, bad, good])
    assert seen == [5]


def test_table_versions_do_not_overwrite(spark, scratch):
    first = writers.write_table_version(spark.range(2), scratch)
    second = writers.write_table_version(spark.range(3), scratch)
    assert first != second
    assert spark.read.parquet(first).count() == 2 and spark.read.parquet(second).count() == 3


def test_partitioned_table(spark, scratch):
    df = spark.createDataFrame([(1, "2026-11-01"), (2, "2026-11-02")], "seq long, d string").withColumn(
        "event_date", F.to_date("d")
    ).drop("d")
    writers.write_partitioned_table(df, scratch)
    assert {"event_date=2026-11-01", "event_date=2026-11-02"} <= set(os.listdir(scratch))
    back = spark.read.parquet(scratch).where("event_date = date'2026-11-02'")
    assert [r["seq"] for r in back.collect()] == [2]
