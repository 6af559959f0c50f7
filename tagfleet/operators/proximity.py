"""Signal-strength surveys: which tags are nearest each hub.

A survey averages each tag's RSSI over a period and ranks the tags, strongest first.
Surveys are stored as snapshot rows (hub_id, tag_id, avg_rssi, taken_at); the latest
``taken_at`` of a hub is its current survey, so saving a new one replaces the old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.functions.text import display_id, normalized_tag
from tagfleet.session import small_side

SNAPSHOT_SCHEMA = "hub_id string, tag_id string, avg_rssi long, taken_at long"
# A survey older than this many seconds is too old to pick tags from.
DEFAULT_MAX_AGE = 1200


def floor_div(num, den):
    """Integer division rounding toward minus infinity (-109 div 2 is -55), exact."""
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def average_rssi(m: DataFrame, start: int, seconds: int) -> DataFrame:
    """Mean RSSI per hub and tag over [start, start + seconds), floored."""
    window = m.where(
        (F.col("timestamp") >= F.lit(start))
        & (F.col("timestamp") < F.lit(start + seconds))
        & F.col("hub_id").isNotNull()
        & F.col("rssi").isNotNull()
    )
    sums = window.groupBy("hub_id", normalized_tag("tag_id").alias("tag_id")).agg(
        F.sum("rssi").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    return sums.select("hub_id", "tag_id", floor_div(F.col("_sum"), F.col("_n")).alias("avg_rssi"))


def rank_by_signal(survey: DataFrame) -> DataFrame:
    """Number each hub's tags from 1, strongest mean signal first, ties by tag id."""
    w = Window.partitionBy("hub_id").orderBy(F.desc("avg_rssi"), F.asc_nulls_last("tag_id"))
    return survey.withColumn("rank", F.row_number().over(w))


def latest_survey(snapshots: DataFrame) -> DataFrame:
    """Each hub's rows with its greatest ``taken_at``."""
    latest = snapshots.groupBy("hub_id").agg(F.max("taken_at").alias("taken_at"))
    return snapshots.join(small_side(latest), ["hub_id", "taken_at"], "left_semi")


def survey_setup(m: DataFrame, snapshots: DataFrame, start: int, seconds: int) -> DataFrame:
    """Rank the tags of a new survey and compare them with the previous survey.

    ``delta`` is previous minus current mean RSSI; a tag absent from the previous
    survey gets null, a tag only in the previous survey gives no row.
    """
    ranked = rank_by_signal(average_rssi(m, start, seconds))
    previous = latest_survey(snapshots).select(
        "hub_id", normalized_tag("tag_id").alias("tag_id"), F.col("avg_rssi").alias("_prev")
    )
    previous = previous.groupBy("hub_id", "tag_id").agg(F.max("_prev").alias("_prev"))
    joined = ranked.join(previous, ["hub_id", "tag_id"], "left")
    return joined.select(
        "hub_id",
        "tag_id",
        F.col("rank").cast("int").alias("rank"),
        display_id("tag_id").alias("display_id"),
        "avg_rssi",
        (F.col("_prev") - F.col("avg_rssi")).cast("bigint").alias("delta"),
    )


def new_snapshot(setup: DataFrame, now: int) -> DataFrame:
    """Snapshot rows to save for a survey taken at ``now``."""
    return setup.select("hub_id", "tag_id", "avg_rssi", F.lit(now).cast("bigint").alias("taken_at"))


def replace_surveys(surveys: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The survey table with the surveyed hubs' earlier surveys replaced by ``snapshot``.
    Readings without a tag id are left out."""
    hubs = small_side(snapshot.select("hub_id").distinct())
    return surveys.join(hubs, "hub_id", "left_anti").unionByName(snapshot.where(F.col("tag_id").isNotNull()))


def nearest_tags(snapshots: DataFrame, n: int) -> DataFrame:
    """The ``n`` strongest tags of each hub's latest survey; ``short`` flags a hub whose
    survey has fewer than ``n`` tags. A tag listed twice counts once, at its strongest."""
    if n <= 0:
        raise ValueError("n must be positive")
    latest = snapshots.groupBy("hub_id").agg(F.max("taken_at").alias("taken_at"))
    current = snapshots.join(small_side(latest), ["hub_id", "taken_at"], "left_semi").where(
        F.col("avg_rssi").isNotNull()
    )
    current = current.groupBy("hub_id", "tag_id").agg(F.max("avg_rssi").alias("avg_rssi"))
    ranked = rank_by_signal(current)
    sizes = Window.partitionBy("hub_id")
    return (
        ranked.withColumn("_size", F.count(F.lit(1)).over(sizes))
        .where(F.col("rank") <= n)
        .select(
            "hub_id",
            "tag_id",
            F.col("rank").cast("int").alias("rank"),
            "avg_rssi",
            (F.col("_size") < n).alias("short"),
        )
    )


def snapshot_freshness(hubs: DataFrame, snapshots: DataFrame, now: int, max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Age of each hub's latest survey; a hub without one counts as surveyed at 0."""
    latest = snapshots.groupBy("hub_id").agg(F.max("taken_at").alias("_taken"))
    joined = hubs.select("hub_id").join(latest, ["hub_id"], "left")
    taken = F.coalesce(F.col("_taken"), F.lit(0)).cast("bigint")
    return joined.select(
        "hub_id",
        taken.alias("taken_at"),
        (F.lit(now) - taken).cast("bigint").alias("age"),
        ((F.lit(now) - taken) > F.lit(max_age)).alias("stale"),
    )


def silent_tags(watchlist: DataFrame, m: DataFrame, start: int) -> DataFrame:
    """Watched (hub, tag) pairs with no reading at or after ``start``.

    Only readings of watched pairs are considered, so the large side is reduced by a
    broadcast semi join before the distinct.
    """
    watched = watchlist.select("hub_id", normalized_tag("tag_id").alias("tag_id")).distinct()
    heard = (
        m.where(F.col("timestamp") >= F.lit(start))
        .select("hub_id", normalized_tag("tag_id").alias("tag_id"))
        .join(small_side(watched), ["hub_id", "tag_id"], "left_semi")
        .distinct()
    )
    return watched.join(heard, ["hub_id", "tag_id"], "left_anti")
