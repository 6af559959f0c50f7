"""Fleet reports over the decoded measurement table.

Each function maps a readings DataFrame (``seq, hub_id, tag_id, temperature, x_accel,
y_accel, z_accel, rssi, hci, timestamp`` and optionally ``event_date``) to a report.
Aggregations group on raw columns so Spark combines them map-side before any shuffle;
no report sorts or collects a whole group.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.functions.timecols import (
    DEFAULT_TZ,
    human_text,
    status_text,
    local_civil,
    truncate_day,
    truncate_hour,
    utc_date,
)
from tagfleet.functions.text import normalized_tag
from tagfleet.operators.ordering import running_max_before
from tagfleet.session import small_side

READING_COLUMNS = [
    "seq", "hub_id", "tag_id", "temperature", "x_accel", "y_accel", "z_accel", "rssi", "hci", "timestamp",
]

# Default reporting thresholds: a tag is "on" when it sent more than this many
# readings in the period.
HOURLY_ON_THRESHOLD = 100
DAILY_ON_THRESHOLD = 1000


def count_readings(m: DataFrame) -> DataFrame:
    return m.agg(F.count(F.lit(1)).alias("readings"))


def distinct_tags(m: DataFrame) -> DataFrame:
    return m.select("tag_id").distinct()


def hub_counts(m: DataFrame) -> DataFrame:
    """Readings per hub; the null hub is one group that counts 0."""
    return m.groupBy("hub_id").agg(F.count("hub_id").alias("readings"))


def hub_status(m: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Readings per hub and its latest reading as local display text."""
    return (
        m.groupBy("hub_id")
        .agg(F.count("hub_id").alias("readings"), F.max("timestamp").alias("_last"))
        .select(
            "hub_id",
            "readings",
            status_text(local_civil("_last", tz)).alias("last_seen"),
        )
    )


def hub_last_seen(m: DataFrame, hub_id: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Exactly one row: the hub's latest reading as local civil time, null if none."""
    return m.where(F.col("hub_id") == F.lit(hub_id)).agg(
        local_civil(F.max("timestamp"), tz).alias("last_seen")
    )


def hub_activity_summary(m: DataFrame) -> DataFrame:
    """Per hub: summed RSSI, dated rows and the distinct UTC days with readings.

    A hub has few days, so they are counted exactly.
    """
    days = F.count_distinct(utc_date("timestamp"))
    return (
        m.groupBy("hub_id")
        .agg(
            F.sum("rssi").cast("bigint").alias("rssi_sum"),
            F.count("timestamp").alias("dated_rows"),
            days.cast("bigint").alias("approx_days"),
        )
        .orderBy(F.desc("dated_rows"))
    )


def tag_reporting_status(
    m: DataFrame, grain: str = "hour", threshold: int | None = None, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Readings per hub, tag and local hour or day; ``on`` above the threshold."""
    if grain not in ("hour", "day"):
        raise ValueError(f"grain must be 'hour' or 'day', not {grain!r}")
    if threshold is None:
        threshold = HOURLY_ON_THRESHOLD if grain == "hour" else DAILY_ON_THRESHOLD
    civil = local_civil("timestamp", tz)
    period = truncate_hour(civil) if grain == "hour" else truncate_day(civil)
    return (
        m.where(F.col("timestamp").isNotNull())
        .groupBy("hub_id", "tag_id", period.alias(grain))
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("status", F.when(F.col("readings") > threshold, "on").otherwise("off"))
    )


def hub_zones(hubs: DataFrame) -> DataFrame:
    """One time zone per hub from the hub list; a hub listed twice keeps the least name."""
    return hubs.where(F.col("hub_id").isNotNull()).groupBy("hub_id").agg(F.min("tz").alias("tz"))


def hub_local_tag_status(
    m: DataFrame, hubs: DataFrame, threshold: int = HOURLY_ON_THRESHOLD, default_tz: str = DEFAULT_TZ
) -> DataFrame:
    """Readings per hub, tag and hour of the hub's own local clock; ``on`` above the
    threshold.

    A fleet spread over several zones reads each hub's hours where the hub is. The
    zone comes from the hub list; readings of a hub missing from it, or with no hub,
    are counted in ``default_tz``. The hub list holds one row per hub, so it is
    broadcast behind a size check and each reading finds its zone without a shuffle;
    the count is then combined map-side per (hub, tag, hour).
    """
    zone = F.coalesce(F.col("tz"), F.lit(default_tz))
    local = (
        m.where(F.col("timestamp").isNotNull())
        .select("hub_id", "tag_id", "timestamp")
        .join(small_side(hub_zones(hubs)), "hub_id", "left")
        .select("hub_id", "tag_id", zone.alias("tz"), local_civil("timestamp", zone).alias("_civil"))
    )
    return (
        local.groupBy("hub_id", "tag_id", "tz", truncate_hour(F.col("_civil")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("status", F.when(F.col("readings") > threshold, "on").otherwise("off"))
    )


def scan_hour_coverage(
    m: DataFrame, hubs: DataFrame, start: int = 8, end: int = 18, default_tz: str = DEFAULT_TZ, now: int | None = None
) -> DataFrame:
    """Per hub and local weekday: how many of the scan hours [start, end) on the hub's
    own clock heard at least one reading, and that share.

    Every weekday from the hub's first to its last scan-hour day since installation
    gets a row, so a day without any reading shows as 0 (an outage). Days before
    installation or after ``now`` (epoch seconds, by default the current time) come from
    a wrong clock; they are listed as heard but do not stretch the calendar. Readings are
    reduced to (hub, day, hour) map-side before the shuffle; the calendar is one row per
    hub and weekday.
    """
    now = int(time.time()) if now is None else now
    zones = hubs.where(F.col("hub_id").isNotNull()).groupBy("hub_id").agg(
        F.min("tz").alias("tz"), F.min("installed_at").alias("_installed")
    )
    zone = F.coalesce(F.col("tz"), F.lit(default_tz))
    installed_day = F.to_date(local_civil(F.unix_seconds(F.col("_installed")), zone))
    today = F.to_date(local_civil(F.lit(now).cast("long"), zone))
    civil = (
        m.where(F.col("timestamp").isNotNull() & F.col("hub_id").isNotNull())
        .select("hub_id", "timestamp")
        .join(small_side(zones), "hub_id", "left")
        .select(
            "hub_id", local_civil("timestamp", zone).alias("_civil"), installed_day.alias("_installed_day"), today.alias("_today")
        )
    )
    hour = F.hour("_civil")
    heard = (
        civil.where((F.weekday("_civil") < 5) & (hour >= start) & (hour < end))
        .groupBy("hub_id", F.to_date("_civil").alias("day"))
        .agg(
            F.count_distinct(hour).alias("hours_heard"), F.max("_installed_day").alias("_installed_day"), F.max("_today").alias("_today")
        )
    )
    in_service = F.col("_installed_day").isNull() | (F.col("day") >= F.col("_installed_day"))
    span = heard.where(in_service & (F.col("day") <= F.col("_today"))).groupBy("hub_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = span.select("hub_id", F.explode(F.sequence("_first", "_last")).alias("day")).where(
        F.weekday("day") < 5
    )
    hours = F.coalesce(F.col("hours_heard"), F.lit(0))
    return calendar.join(heard.drop("_installed_day", "_today"), ["hub_id", "day"], "full").select(
        "hub_id",
        "day",
        hours.cast("bigint").alias("hours_heard"),
        (hours / F.lit(end - start)).alias("coverage"),
    )


# What one broadcast is: a tag's values at one second, as heard at one hub. Copies
# stored from other radios of the hub differ only in ``hci`` and ``rssi``.
BROADCAST_KEY = ["hub_id", "timestamp", "tag_id", "temperature", "x_accel", "y_accel", "z_accel"]


def radio_echo_share(m: DataFrame, hubs: DataFrame) -> DataFrame:
    """Per hub: broadcasts stored, how many were stored by more than one radio, and
    that share, beside the hub's listed radio count.

    A repeated row from the same radio is not an echo. The per-broadcast step groups
    on the full broadcast key, so a hot tag spreads over all its seconds; "more than
    one radio" is ``min(hci) < max(hci)``, which needs no distinct aggregation. The
    per-hub roll-up combines map-side, and the hub list joins the small result.
    """
    per_broadcast = m.groupBy(*BROADCAST_KEY).agg(
        F.coalesce(F.min("hci") < F.max("hci"), F.lit(False)).alias("_echoed")
    )
    per_hub = per_broadcast.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("broadcasts"), F.count_if("_echoed").alias("echoed")
    )
    radios = hubs.where(F.col("hub_id").isNotNull()).groupBy("hub_id").agg(F.max("radios").alias("radios"))
    return per_hub.join(radios, "hub_id", "left").select(
        "hub_id",
        "radios",
        "broadcasts",
        "echoed",
        (F.col("echoed") / F.col("broadcasts")).alias("echo_share"),
    )


def tag_temperature_daily(m: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per tag (trimmed, lower case) and local day: broadcasts, and the least, greatest
    and mean temperature over them.

    Each broadcast counts once, however many radios or hubs stored it and however
    often a row was repeated, so echoes do not weigh the mean. Broadcasts without a
    temperature count as broadcasts but not in the temperature figures. The distinct
    step groups on the time as well, so a hot tag spreads over its seconds; the
    per-day roll-up combines map-side.
    """
    broadcasts = (
        m.where(F.col("timestamp").isNotNull())
        .select(
            normalized_tag("tag_id").alias("tag_id"), "timestamp", "temperature", "x_accel", "y_accel", "z_accel"
        )
        .distinct()
    )
    day = truncate_day(local_civil("timestamp", tz)).alias("day")
    return broadcasts.groupBy("tag_id", day).agg(
        F.count(F.lit(1)).alias("broadcasts"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
    )


# A reading is late when it is older than the newest reading its hub had already
# delivered by more than this many seconds.
LATE_SECONDS = 3600


def arrival_lag(m: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per hub: readings, how many arrived late, and the greatest lag seen.

    The lag of a reading is how far its time lies behind the newest time among the
    hub's earlier arrivals (by ``seq``); it is what an event-time watermark on the
    hub's stream would have to tolerate. Rows without a time have no lag; the first
    row of a hub has none either. The running maximum is computed over range
    segments of (hub, seq), so one hub holding most rows still spreads over many
    tasks.
    """
    behind = running_max_before(
        m.select("hub_id", "seq", "timestamp"), ["hub_id"], ["seq"], F.col("timestamp"), "_newest_before"
    )
    lag = F.col("_newest_before") - F.col("timestamp")
    return behind.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(lag > F.lit(late_seconds)).alias("late"),
        F.coalesce(F.max(F.when(lag > 0, lag)), F.lit(0)).cast("bigint").alias("max_lag"),
    )


def filter_collection_hours(
    m: DataFrame, tz: str = DEFAULT_TZ, start: int = 8, end: int = 18
) -> DataFrame:
    """Readings taken Monday to Friday with local hour in [start, end)."""
    civil = local_civil("timestamp", tz)
    hour = F.hour(civil)
    return m.where(
        F.col("timestamp").isNotNull()
        & (F.weekday(civil) < 5)
        & (hour >= start)
        & (hour < end)
    )


def event_reports(m: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The four event-count reports: readings per tag and per hub, by local hour and
    by local day.

    Readings are counted once per (hub, tag, local hour), which a map-side combine
    shrinks by the readings per hour of each tag; the four reports are then rolled
    up from that small table, so raw readings are read and shuffled once.
    """
    civil = m.where(F.col("timestamp").isNotNull()).select(
        "hub_id", "tag_id", local_civil("timestamp", tz).alias("_civil")
    )
    hourly = civil.groupBy("hub_id", "tag_id", truncate_hour(F.col("_civil")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    day = F.col("hour").cast("date").cast("timestamp_ntz")
    cells = F.array(
        F.struct(F.lit("tag").alias("entity"), F.lit("hour").alias("grain"), F.col("tag_id").alias("key"), F.col("hour").alias("period")),
        F.struct(F.lit("hub").alias("entity"), F.lit("hour").alias("grain"), F.col("hub_id").alias("key"), F.col("hour").alias("period")),
        F.struct(F.lit("tag").alias("entity"), F.lit("day").alias("grain"), F.col("tag_id").alias("key"), day.alias("period")),
        F.struct(F.lit("hub").alias("entity"), F.lit("day").alias("grain"), F.col("hub_id").alias("key"), day.alias("period")),
    )
    return (
        hourly.select("n", F.inline(cells))
        .groupBy("entity", "grain", "key", "period")
        .agg(F.sum("n").cast("bigint").alias("events"))
    )


def hub_count_growth(m: DataFrame, base_seq: int) -> DataFrame:
    """Rows per hub now and at a baseline point of the arrival order."""
    baseline = F.count_if(F.col("seq") <= F.lit(base_seq))
    return (
        m.where(F.col("hub_id").isNotNull())
        .groupBy("hub_id")
        .agg(F.count(F.lit(1)).alias("current"), baseline.alias("_base"))
        .select(
            "hub_id",
            "current",
            F.when(F.col("_base") > 0, F.col("_base")).alias("baseline"),
            F.when(F.col("_base") > 0, F.col("current") - F.col("_base")).otherwise(F.lit(0)).cast("bigint").alias("growth"),
        )
    )


def _prune_dates(m: DataFrame, after: int | None, before: int | None) -> DataFrame:
    """On a table partitioned by UTC ``event_date``, add the date bounds implied by the
    time bounds so that whole partitions are skipped."""
    if "event_date" not in m.columns:
        return m
    if after is not None:
        m = m.where(F.col("event_date") >= utc_date(F.lit(after)))
    if before is not None:
        m = m.where(F.col("event_date") <= utc_date(F.lit(before)))
    return m


def filter_time_range(m: DataFrame, after: int, before: int) -> DataFrame:
    """Readings strictly between two epoch times."""
    m = _prune_dates(m, after, before)
    return m.where((F.col("timestamp") > after) & (F.col("timestamp") < before))


def hub_readings_since(m: DataFrame, hub_id: str, after: int) -> DataFrame:
    m = _prune_dates(m, after, None)
    return m.where((F.col("hub_id") == F.lit(hub_id)) & (F.col("timestamp") > after))


def purge_hub(m: DataFrame, hub_id: str) -> DataFrame:
    """All readings except those of one hub; rows with a null hub stay."""
    return m.where(~F.col("hub_id").eqNullSafe(F.lit(hub_id)))


def tag_history(
    m: DataFrame, tag_id: str, hub_id: str, after: int, before: int, tz: str = DEFAULT_TZ
) -> DataFrame:
    """One tag at one hub in an open time range, newest first, with local time."""
    m = _prune_dates(m, after, before)
    rows = m.where(
        (F.col("tag_id") == F.lit(tag_id))
        & (F.col("hub_id") == F.lit(hub_id))
        & (F.col("timestamp") > after)
        & (F.col("timestamp") < before)
    )
    return rows.select(
        local_civil("timestamp", tz).alias("ts_datetime"), *[c for c in rows.columns if c != "event_date"]
    ).orderBy(F.desc("timestamp"), F.desc("seq"))


def latest_rows(payloads: DataFrame, n: int = 20, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``n`` newest rows with a local human-readable time (a top-k, not a sort)."""
    cols = [c for c in payloads.columns]
    top = payloads.orderBy(F.desc_nulls_last("timestamp"), F.desc("seq")).limit(n)
    human = human_text(local_civil("timestamp", tz)).alias("human_time")
    out = ["seq", "hub_id", "batch_id", human, *[c for c in cols if c not in ("seq", "hub_id", "batch_id")]]
    return top.select(*out)


def preview_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` rows with the smallest ``seq``, so the preview repeats."""
    return df.orderBy("seq").limit(n)
