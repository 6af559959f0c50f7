"""Warehouse jobs over the decoded ``readings`` table and the undecoded ``hex_readings``.

Every job takes the session and the folder holding the tables, chooses its
parameters, runs on whole tables and returns a DataFrame. Jobs with side effects
(writing the decoded table, quarantining bad rows) write below the session's
checkpoint folder, or ``out_dir`` when given, and return what they wrote.

``*_SQL`` constants state the same results in DuckDB SQL over views named like the
tables; the tests compare each job with its SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.timecols import DEFAULT_TZ
from tagfleet.operators import decode as dec
from tagfleet.operators import reports as rep
from tagfleet.session import read_table, run_dir, scratch_dir
from tagfleet.sinks import writers

# Time range of the range queries: the second week of readings, 2026-10-26 00:00 UTC
# up to 2026-11-02 00:00 UTC, which spans the autumn clock change.
RANGE_AFTER = 1792972800
RANGE_BEFORE = 1793577600

TZ = DEFAULT_TZ
_LOCAL = f"timezone('{TZ}', to_timestamp(timestamp))"


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "readings")


def first_hub(spark: SparkSession, table_dir: str) -> str:
    """The first hub of the fleet by id, the hub the single-hub reports look at."""
    return read_table(spark, table_dir, "hubs").agg(F.min("hub_id")).first()[0]


def middle_seq(spark: SparkSession, table_dir: str) -> int:
    """The middle of the arrival order, the baseline point of the growth report."""
    lo, hi = _readings(spark, table_dir).agg(F.min("seq"), F.max("seq")).first()
    return (lo + hi) // 2


def first_pair(spark: SparkSession, table_dir: str) -> tuple[str, str]:
    """(tag_id, hub_id) of the earliest arrived reading with a hub."""
    row = (
        _readings(spark, table_dir)
        .where(F.col("hub_id").isNotNull())
        .orderBy("seq")
        .select("tag_id", "hub_id")
        .first()
    )
    return row[0], row[1]


# --- counts and status --------------------------------------------------------------

COUNT_READINGS_SQL = "SELECT count(*) AS readings FROM readings"


def count_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return rep.count_readings(_readings(spark, table_dir))


DISTINCT_TAGS_SQL = "SELECT DISTINCT tag_id FROM readings"


def distinct_tags(spark: SparkSession, table_dir: str) -> DataFrame:
    return rep.distinct_tags(_readings(spark, table_dir))


HUB_COUNTS_SQL = "SELECT hub_id, count(hub_id) AS readings FROM readings GROUP BY hub_id"


def hub_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return rep.hub_counts(_readings(spark, table_dir))


HUB_STATUS_REPORT_SQL = f"""
SELECT hub_id, count(hub_id) AS readings,
       strftime(timezone('{TZ}', to_timestamp(max(timestamp))), '%a %b %d, %Y - %I:%M:%S %p') AS last_seen
FROM readings GROUP BY hub_id
"""


def hub_status_report(spark: SparkSession, table_dir: str, tz: str = TZ) -> DataFrame:
    return rep.hub_status(_readings(spark, table_dir), tz)


HUB_LAST_SEEN_SQL = f"""
SELECT timezone('{TZ}', to_timestamp(max(timestamp))) AS last_seen
FROM readings WHERE hub_id = (SELECT min(hub_id) FROM hubs)
"""


def hub_last_seen(spark: SparkSession, table_dir: str, hub_id: str | None = None, tz: str = TZ) -> DataFrame:
    return rep.hub_last_seen(_readings(spark, table_dir), hub_id or first_hub(spark, table_dir), tz)


def hub_activity_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return rep.hub_activity_summary(_readings(spark, table_dir))


HUB_COUNT_GROWTH_SQL = """
WITH b AS (SELECT (min(seq) + max(seq)) // 2 AS base FROM readings)
SELECT hub_id, count(*) AS current,
       CASE WHEN count(*) FILTER (WHERE seq <= (SELECT base FROM b)) > 0
            THEN count(*) FILTER (WHERE seq <= (SELECT base FROM b)) END AS baseline,
       CASE WHEN count(*) FILTER (WHERE seq <= (SELECT base FROM b)) > 0
            THEN count(*) - count(*) FILTER (WHERE seq <= (SELECT base FROM b)) ELSE 0 END AS growth
FROM readings WHERE hub_id IS NOT NULL GROUP BY hub_id
"""


def hub_count_growth(spark: SparkSession, table_dir: str, base_seq: int | None = None) -> DataFrame:
    return rep.hub_count_growth(_readings(spark, table_dir), middle_seq(spark, table_dir) if base_seq is None else base_seq)


def _status_sql(grain: str, threshold: int, where: str = "") -> str:
    return f"""
SELECT hub_id, tag_id, date_trunc('{grain}', {_LOCAL}) AS {grain},
       count(*) AS readings, CASE WHEN count(*) > {threshold} THEN 'on' ELSE 'off' END AS status
FROM readings WHERE timestamp IS NOT NULL {where} GROUP BY 1, 2, 3
"""


TAG_STATUS_HOURLY_SQL = _status_sql("hour", rep.HOURLY_ON_THRESHOLD)
TAG_STATUS_DAILY_SQL = _status_sql("day", rep.DAILY_ON_THRESHOLD)
_SCAN_HOURS = f"AND isodow({_LOCAL}) <= 5 AND hour({_LOCAL}) >= 8 AND hour({_LOCAL}) < 18"
COLLECTION_HOURS_TAG_STATUS_SQL = _status_sql("hour", rep.HOURLY_ON_THRESHOLD, _SCAN_HOURS)


def tag_status_hourly(spark: SparkSession, table_dir: str, threshold: int = rep.HOURLY_ON_THRESHOLD, tz: str = TZ) -> DataFrame:
    return rep.tag_reporting_status(_readings(spark, table_dir), "hour", threshold, tz)


def tag_status_daily(spark: SparkSession, table_dir: str, threshold: int = rep.DAILY_ON_THRESHOLD, tz: str = TZ) -> DataFrame:
    return rep.tag_reporting_status(_readings(spark, table_dir), "day", threshold, tz)


def collection_hours_tag_status(
    spark: SparkSession, table_dir: str, threshold: int = rep.HOURLY_ON_THRESHOLD, tz: str = TZ
) -> DataFrame:
    scan_hours = rep.filter_collection_hours(_readings(spark, table_dir), tz)
    return rep.tag_reporting_status(scan_hours, "hour", threshold, tz)


HUB_LOCAL_TAG_STATUS_SQL = f"""
WITH z AS (SELECT hub_id, min(tz) AS tz FROM hubs WHERE hub_id IS NOT NULL GROUP BY hub_id),
r AS (
  SELECT r.hub_id, r.tag_id, coalesce(z.tz, '{TZ}') AS tz, r.timestamp
  FROM readings r LEFT JOIN z ON r.hub_id = z.hub_id WHERE r.timestamp IS NOT NULL
)
SELECT hub_id, tag_id, tz, date_trunc('hour', timezone(tz, to_timestamp(timestamp))) AS hour,
       count(*) AS readings, CASE WHEN count(*) > {rep.HOURLY_ON_THRESHOLD} THEN 'on' ELSE 'off' END AS status
FROM r GROUP BY 1, 2, 3, 4
"""


def hub_local_tag_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly tag status on each hub's own clock (its zone from the hub list)."""
    hubs = read_table(spark, table_dir, "hubs")
    return rep.hub_local_tag_status(_readings(spark, table_dir), hubs, rep.HOURLY_ON_THRESHOLD, TZ)


SCAN_HOUR_COVERAGE_SQL = f"""
WITH z AS (
  SELECT hub_id, min(tz) AS tz, min(installed_at) AS installed FROM hubs WHERE hub_id IS NOT NULL GROUP BY hub_id
),
l AS (
  SELECT r.hub_id, timezone(coalesce(z.tz, '{TZ}'), to_timestamp(r.timestamp)) AS t,
         CAST(timezone(coalesce(z.tz, '{TZ}'), z.installed) AS DATE) AS installed_day,
         CAST(timezone(coalesce(z.tz, '{TZ}'), now()) AS DATE) AS today
  FROM readings r LEFT JOIN z ON r.hub_id = z.hub_id
  WHERE r.timestamp IS NOT NULL AND r.hub_id IS NOT NULL
),
h AS (
  SELECT hub_id, CAST(t AS DATE) AS day, count(DISTINCT hour(t)) AS hours_heard, max(installed_day) AS installed_day,
         max(today) AS today
  FROM l WHERE isodow(t) <= 5 AND hour(t) >= 8 AND hour(t) < 18 GROUP BY 1, 2
),
c AS (
  SELECT hub_id, CAST(d AS DATE) AS day
  FROM (SELECT hub_id, min(day) AS f, max(day) AS l FROM h
        WHERE (installed_day IS NULL OR day >= installed_day) AND day <= today GROUP BY hub_id) s,
       generate_series(CAST(s.f AS TIMESTAMP), CAST(s.l AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5
)
SELECT coalesce(c.hub_id, h.hub_id) AS hub_id, coalesce(c.day, h.day) AS day,
       coalesce(h.hours_heard, 0)::BIGINT AS hours_heard, coalesce(h.hours_heard, 0) / 10 AS coverage
FROM c FULL JOIN h ON c.hub_id = h.hub_id AND c.day = h.day
"""


def scan_hour_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scan hours heard per hub and local weekday, outage days included."""
    hubs = read_table(spark, table_dir, "hubs")
    return rep.scan_hour_coverage(_readings(spark, table_dir), hubs, default_tz=TZ)


RADIO_ECHO_SHARE_SQL = """
WITH b AS (
  SELECT hub_id, coalesce(min(hci) < max(hci), false) AS echoed
  FROM readings GROUP BY hub_id, timestamp, tag_id, temperature, x_accel, y_accel, z_accel
),
h AS (SELECT hub_id, count(*) AS broadcasts, count(*) FILTER (WHERE echoed) AS echoed FROM b GROUP BY hub_id),
r AS (SELECT hub_id, max(radios) AS radios FROM hubs WHERE hub_id IS NOT NULL GROUP BY hub_id)
SELECT h.hub_id, r.radios, h.broadcasts, h.echoed, h.echoed / h.broadcasts AS echo_share
FROM h LEFT JOIN r ON h.hub_id = r.hub_id
"""


def radio_echo_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each hub's broadcasts stored by more than one of its radios."""
    hubs = read_table(spark, table_dir, "hubs")
    return rep.radio_echo_share(_readings(spark, table_dir), hubs)


ARRIVAL_LAG_SQL = f"""
WITH b AS (
  SELECT hub_id, timestamp,
         max(timestamp) OVER (PARTITION BY hub_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - timestamp AS lag
  FROM readings
)
SELECT hub_id, count(*) AS readings, count(*) FILTER (WHERE lag > {rep.LATE_SECONDS}) AS late,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0)::BIGINT AS max_lag
FROM b GROUP BY hub_id
"""


def arrival_lag(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far behind each hub's readings arrive, in arrival order."""
    return rep.arrival_lag(_readings(spark, table_dir))


TAG_TEMPERATURE_DAILY_SQL = f"""
WITH b AS (
  SELECT DISTINCT lower(trim(tag_id)) AS tag_id, timestamp, temperature, x_accel, y_accel, z_accel
  FROM readings WHERE timestamp IS NOT NULL
)
SELECT tag_id, date_trunc('day', {_LOCAL}) AS day, count(*) AS broadcasts,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM b GROUP BY 1, 2
"""


def tag_temperature_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily temperature range and mean of every tag, each broadcast counted once."""
    return rep.tag_temperature_daily(_readings(spark, table_dir), TZ)


EXPORT_EVENT_REPORTS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, '{grain}' AS grain, {key} AS key,
       date_trunc('{grain}', {_LOCAL}) AS period, count(*) AS events
FROM readings WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3, 4"""
    for entity, key in (("tag", "tag_id"), ("hub", "hub_id"))
    for grain in ("hour", "day")
)


def event_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four event-count reports as one DataFrame."""
    return rep.event_reports(_readings(spark, table_dir), TZ)


def export_event_reports(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Daily export: the four reports written as CSV under ``events/<run_date>/``."""
    import datetime as dt

    out_dir = out_dir or scratch_dir(spark, "event-reports")
    run_date = run_date or dt.date.today().isoformat()
    reports = event_reports(spark, table_dir).persist()
    writers.write_event_reports(reports, out_dir, run_date)
    return reports


# --- slices -------------------------------------------------------------------------

FILTER_TIME_RANGE_SQL = f"SELECT * FROM readings WHERE timestamp > {RANGE_AFTER} AND timestamp < {RANGE_BEFORE}"


def filter_time_range(spark: SparkSession, table_dir: str, after: int = RANGE_AFTER, before: int = RANGE_BEFORE) -> DataFrame:
    return rep.filter_time_range(_readings(spark, table_dir), after, before)


HUB_READINGS_SINCE_SQL = f"""
SELECT * FROM readings WHERE hub_id = (SELECT min(hub_id) FROM hubs) AND timestamp > {RANGE_BEFORE}
"""


def hub_readings_since(spark: SparkSession, table_dir: str, hub_id: str | None = None, after: int = RANGE_BEFORE) -> DataFrame:
    return rep.hub_readings_since(_readings(spark, table_dir), hub_id or first_hub(spark, table_dir), after)


FILTER_COLLECTION_HOURS_SQL = f"SELECT * FROM readings WHERE timestamp IS NOT NULL {_SCAN_HOURS}"


def filter_collection_hours(spark: SparkSession, table_dir: str, tz: str = TZ, start: int = 8, end: int = 18) -> DataFrame:
    return rep.filter_collection_hours(_readings(spark, table_dir), tz, start, end)


PURGE_HUB_SQL = "SELECT * FROM readings WHERE hub_id IS DISTINCT FROM (SELECT min(hub_id) FROM hubs)"


def purge_hub(spark: SparkSession, table_dir: str, out_dir: str | None = None, hub_id: str | None = None) -> DataFrame:
    """Delete one hub's readings by writing the rest as a new table version."""
    kept = rep.purge_hub(_readings(spark, table_dir), hub_id or first_hub(spark, table_dir))
    base = out_dir or scratch_dir(spark, "readings")
    version = writers.write_table_version(kept, base)
    return spark.read.parquet(version)


TAG_HISTORY_SQL = f"""
WITH p AS (SELECT tag_id, hub_id FROM readings WHERE hub_id IS NOT NULL ORDER BY seq LIMIT 1)
SELECT {_LOCAL} AS ts_datetime, r.*
FROM readings r, p
WHERE r.tag_id = p.tag_id AND r.hub_id = p.hub_id AND timestamp > {RANGE_AFTER} AND timestamp < {RANGE_BEFORE}
"""


def tag_history(
    spark: SparkSession, table_dir: str, tag_id: str | None = None, hub_id: str | None = None, after: int = RANGE_AFTER,
    before: int = RANGE_BEFORE, tz: str = TZ,
) -> DataFrame:
    """One tag at one hub, newest first; without both ids, those of the first reading with a hub."""
    if tag_id is None or hub_id is None:
        tag_id, hub_id = first_pair(spark, table_dir)
    return rep.tag_history(_readings(spark, table_dir), tag_id, hub_id, after, before, tz)


# --- hex table ----------------------------------------------------------------------

DECODE_HEX_TABLE_SQL = """
WITH v AS (
  SELECT *,
    ('0x' || substr(measurements, 3, 2) || substr(measurements, 1, 2))::INTEGER AS t,
    ('0x' || substr(measurements, 7, 2) || substr(measurements, 5, 2))::INTEGER AS x,
    ('0x' || substr(measurements, 11, 2) || substr(measurements, 9, 2))::INTEGER AS y,
    ('0x' || substr(measurements, 15, 2) || substr(measurements, 13, 2))::INTEGER AS z
  FROM hex_readings WHERE regexp_full_match(measurements, '[0-9A-Fa-f]{16}')
)
SELECT seq, hub_id, lower(tag_id) AS tag_id,
  (((CASE WHEN t >= 32768 THEN t - 65536 ELSE t END) / 333.87::DOUBLE + 21) * 9 / 5) + 32 AS temperature,
  (CASE WHEN x >= 32768 THEN x - 65536 ELSE x END) / 2048.0 AS x_accel,
  (CASE WHEN y >= 32768 THEN y - 65536 ELSE y END) / 2048.0 AS y_accel,
  (CASE WHEN z >= 32768 THEN z - 65536 ELSE z END) / 2048.0 AS z_accel,
  rssi, hci, timestamp, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM v
"""


def decode_hex_table(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill the decoded table from the hex table.

    Writes the decoded rows partitioned by UTC ``event_date`` and the refused rows to
    a quarantine folder, then returns the decoded table as written.
    """
    hex_rows = read_table(spark, table_dir, "hex_readings")
    out_dir = run_dir(spark, out_dir, "decode-hex")
    decoded_path = os.path.join(out_dir, "readings")
    decoded = dec.decode_hex_table(hex_rows)
    writers.write_partitioned_table(decoded, decoded_path)
    dec.rejected_hex_rows(hex_rows).write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.schema(decoded.schema).parquet(decoded_path).select(
        "seq", "hub_id", "tag_id", "temperature", "x_accel", "y_accel", "z_accel", "rssi", "hci", "timestamp",
        "event_date",
    )
