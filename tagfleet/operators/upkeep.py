"""Keeping the tables in order: merged broadcasts, hourly summaries of old readings, lost
measurements found in captures, renewed surveys, and the hubs that cover the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfleet.functions.text import normalized_tag
from tagfleet.functions.timecols import DEFAULT_TZ
from tagfleet.operators import decode as dec
from tagfleet.operators import proximity as px
from tagfleet.operators.motion import int_div
from tagfleet.session import materialize, small_side

BROADCAST_VALUES = ["timestamp", "temperature", "x_accel", "y_accel", "z_accel"]
DEFAULT_KEEP_DAYS = 14


def merge_broadcasts(m: DataFrame) -> DataFrame:
    """One row per tag broadcast, whichever radios, hubs and deliveries stored it.

    Readings belong together if the tag (trimmed, lower case), time, temperature and
    accelerations agree, null with null. ``copies`` counts them, ``hubs`` lists who heard it,
    ``rssi`` is the greatest signal and ``nearest_hub`` the hub that had it (the least
    non-null id among several). The key holds the time, so a hot tag spreads over its seconds.
    """
    strongest = F.min(F.struct(F.col("rssi").isNull(), -F.col("rssi"), F.col("hub_id").isNull(), F.col("hub_id").alias("hub_id")))
    return m.groupBy(normalized_tag("tag_id").alias("tag_id"), *BROADCAST_VALUES).agg(
        F.count("*").alias("copies"), F.array_sort(F.collect_set("hub_id")).alias("hubs"), F.max("rssi").alias("rssi"),
        strongest["hub_id"].alias("nearest_hub"),
    )


# --- hourly summaries ------------------------------------------------------------------------

SUMMARY_KEY = ["hub_id", "tag_id", "hour"]
# How each stored figure of two summaries of one hour combines.
_MERGES = {
    "readings": F.sum, "temperatures": F.sum, "temperature_sum": F.sum, "coldest": F.min, "warmest": F.max,
    "rssis": F.sum, "rssi_sum": F.sum, "lowest_z": F.min, "highest_z": F.max,
}


def hour_of(timestamp: Column) -> Column:
    return int_div(timestamp, 3600) * 3600


def summarise_hours(m: DataFrame) -> DataFrame:
    """Readings summed up per hub, tag (trimmed, lower case) and UTC hour, in figures that can
    be merged later. Null and NaN values are ignored; null ids form groups of their own."""
    number = lambda c: F.when(~F.isnan(c), F.col(c))
    temperature, z = number("temperature"), number("z_accel")
    return m.groupBy("hub_id", normalized_tag("tag_id").alias("tag_id"), hour_of(F.col("timestamp")).alias("hour")).agg(
        F.count("*").alias("readings"), F.count(temperature).alias("temperatures"), F.sum(temperature).alias("temperature_sum"),
        F.min(temperature).alias("coldest"), F.max(temperature).alias("warmest"), F.count("rssi").alias("rssis"), F.sum("rssi").alias("rssi_sum"),
        F.min(z).alias("lowest_z"), F.max(z).alias("highest_z"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries of the same hub, tag and hour as one row."""
    return summaries.groupBy(*SUMMARY_KEY).agg(*[merge(c).alias(c) for c, merge in _MERGES.items()])


def summary_report(summaries: DataFrame) -> DataFrame:
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return summaries.select(
        *SUMMARY_KEY, "readings", mean("temperature_sum", "temperatures").alias("mean_temperature"), "coldest", "warmest",
        mean("rssi_sum", "rssis").alias("mean_rssi"), "lowest_z", "highest_z",
    )


# --- lost measurements -------------------------------------------------------------------------

def captured_measurements(frames: DataFrame, hubs: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Measurements of whole sensor frames, their times read on the clock of the frame's hub."""
    zones = hubs.groupBy(F.col("hub_id").alias("_hub")).agg(F.min("tz").alias("_tz"))
    placed = frames.join(small_side(zones), F.col("hub_id") == F.col("_hub"), "left").withColumn("_tz", F.coalesce("_tz", F.lit(default_tz)))
    return dec.decode_frames(placed, F.col("_tz")).drop("_hub", "_tz")


def missing_from(measurements: DataFrame, m: DataFrame) -> DataFrame:
    """Those ``measurements`` for which ``m`` has no row of equal hub, tag and time.

    Only the span of times that the measurements cover is read from ``m``.
    """
    first, last = measurements.agg(F.min("timestamp"), F.max("timestamp")).first()
    known = m.where(F.col("timestamp").between(F.lit(first), F.lit(last))).select(
        "hub_id", "timestamp", normalized_tag("tag_id").alias("tag_id")
    )
    return measurements.join(known, ["hub_id", "timestamp", "tag_id"], "left_anti")


# --- surveys -------------------------------------------------------------------------------------

def renewed_surveys(surveys: DataFrame, m: DataFrame, now: int, seconds: int, max_age: int = px.DEFAULT_MAX_AGE) -> DataFrame:
    """The survey table after renewing what is older than ``max_age`` seconds.

    Hubs with such a survey, or none, get one over the last ``seconds`` in its place; it may be
    empty. Surveys of the other hubs stay.
    """
    fresh = surveys.groupBy("hub_id").agg(F.max("taken_at").alias("_taken")).where(F.lit(now) - F.col("_taken") <= max_age)
    fresh = small_side(fresh.select("hub_id"))
    heard = px.average_rssi(m.where(F.col("tag_id").isNotNull()), now - seconds, seconds)
    renewed = heard.join(fresh, "hub_id", "left_anti").withColumn("taken_at", F.lit(now).cast("bigint"))
    return surveys.join(fresh, "hub_id", "left_semi").select(*renewed.columns).unionByName(renewed)


# --- coverage --------------------------------------------------------------------------------------

def hub_cover(m: DataFrame) -> DataFrame:
    """Hubs in the order in which they add most tags not heard by those before, until every tag
    is covered: ``step``, ``hub_id``, ``new_tags`` and ``tags_left``.

    Tags heard by the same hubs are counted as one kind, so a step only sums kinds. There are
    at most as many steps as hubs.
    """
    spark = m.sparkSession
    heard = m.where(F.col("hub_id").isNotNull() & F.col("tag_id").isNotNull())
    by_tag = heard.groupBy(normalized_tag("tag_id").alias("tag_id")).agg(F.array_sort(F.collect_set("hub_id")).alias("hubs"))
    kinds = materialize(by_tag.groupBy("hubs").agg(F.count("*").alias("tags")))
    left, steps = kinds.agg(F.sum("tags")).first()[0] or 0, []
    while left:
        chosen = F.array(*[F.lit(hub) for _, hub, _, _ in steps]).cast("array<string>")
        gains = kinds.where(~F.arrays_overlap("hubs", chosen)).select(F.explode("hubs").alias("hub_id"), "tags").groupBy("hub_id").agg(F.sum("tags").alias("gain"))
        hub, gain = gains.orderBy(F.desc("gain"), "hub_id").first()
        left -= gain
        steps.append((len(steps) + 1, hub, gain, left))
    return spark.createDataFrame(steps, "step int, hub_id string, new_tags bigint, tags_left bigint")
