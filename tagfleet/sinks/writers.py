"""Sinks: the warehouse table, CSV bundles, JSON lines, chunked inserts and fan-out.

Writers never collect rows. Partitioned writes sort within each task by the
partition column instead of shuffling, so a task writes one file per partition
value and a hot day or hub never lands on a single task.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Sink = Callable[[DataFrame], None]


def upload_folder(upload_ts: int, layout: str) -> str:
    """``%Y/%m/%d`` (daily) or ``%Y/%m/%W`` (weekly) of a UTC upload time."""
    t = dt.datetime.fromtimestamp(upload_ts, tz=dt.timezone.utc)
    if layout == "daily":
        return t.strftime("%Y/%m/%d")
    if layout == "weekly":
        return t.strftime("%Y/%m/%W")
    raise ValueError(f"layout must be 'daily' or 'weekly', not {layout!r}")


def write_partitioned_table(df: DataFrame, path: str, column: str = "event_date", mode: str = "append") -> None:
    """Append (or replace) Parquet partitioned by ``column``."""
    df.sortWithinPartitions(column).write.mode(mode).partitionBy(column).parquet(path)


def write_table_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version of the table at ``base`` and return its folder.

    Parquet cannot be changed in place; readers switch to the newest version.
    """
    version = os.path.join(base, f"version={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    df.write.mode("error").parquet(version)
    return version


def write_csv_lines(
    lines: DataFrame,
    path: str,
    column: str = "csv_line",
    max_rows: int | None = None,
    partition_by: str | None = None,
    mode: str = "append",
) -> bool:
    """Headerless CSV text, one prepared line per row, optionally in one folder per
    value of ``partition_by``. Empty input writes nothing.

    Returns whether anything was written.
    """
    extra = [partition_by] if partition_by else []
    text = lines.select(F.col(column).alias("value"), *extra)
    if text.isEmpty():
        return False
    writer = text.write.mode(mode)
    if max_rows:
        writer = writer.option("maxRecordsPerFile", max_rows)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
    return True


def write_daily_csv(lines: DataFrame, root: str, upload_ts: int, column: str = "csv_line", mode: str = "append") -> bool:
    """CSV lines under ``root/%Y/%m/%d`` of the upload time."""
    return write_csv_lines(lines, os.path.join(root, upload_folder(upload_ts, "daily")), column, mode=mode)


def write_weekly_csv(
    lines: DataFrame,
    root: str,
    upload_ts: int,
    column: str = "csv_line",
    bundle_rows: int | None = None,
    partition_by: str | None = None,
    mode: str = "append",
) -> bool:
    """CSV lines under ``root/%Y/%m/%W`` of the upload time.

    With ``bundle_rows`` each file holds one bundle: the rows must arrive sorted by
    ``partition_by`` and bundle, every bundle but the last of each ``partition_by``
    value full, and each bundle within one task.
    """
    folder = os.path.join(root, upload_folder(upload_ts, "weekly"))
    return write_csv_lines(lines, folder, column, bundle_rows, partition_by, mode)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("append").json(path)


def write_chunked(df: DataFrame, path: str, max_rows: int = 10000) -> None:
    """Append in files of at most ``max_rows`` rows, as a warehouse insert limit asks."""
    df.write.mode("append").option("maxRecordsPerFile", max_rows).parquet(path)


def write_fanout(df: DataFrame, sinks: Sequence[Sink]) -> None:
    """Send the same rows to every sink. The rows are computed once; the first failing
    sink fails the job."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for sink in sinks:
            sink(cached)
    finally:
        cached.unpersist()


def write_event_reports(reports: DataFrame, root: str, run_date: str) -> str:
    """The four event-count reports as CSV with a header under
    ``root/events/<run_date>/entity=<tag|hub>/grain=<hour|day>``, written in one job."""
    path = os.path.join(root, "events", run_date)
    reports.write.mode("overwrite").partitionBy("entity", "grain").option("header", True).csv(path)
    return path
