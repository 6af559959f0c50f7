"""What happened to tags and hubs over time: stays, excursions, handling, outages, sensor bias.

Readings are first reduced to one row per tag and hour, or per tag and moment. Handling and
excursions are looked for inside each tag's day first, so that few rows are left to put in
order over the whole history. Runs in time order are then found over range segments
(``operators/ordering.py``), so the history of a tag or hub that holds a large share of all
rows spans many tasks. Arrival order and repeated readings don't change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.functions.text import normalized_tag
from tagfleet.functions.timecols import DEFAULT_TZ, local_civil
from tagfleet.operators.motion import int_div
from tagfleet.operators.ordering import number_runs, previous_value
from tagfleet.session import materialize, small_side

HOUR, DAY = 3600, 86400
LOW_TEMPERATURE, HIGH_TEMPERATURE = 60.0, 85.0
HANDLING_CHANGE, HANDLING_GAP = 0.5, 3600
MIN_LOST_SECONDS = 3600
MIN_TAGS_FOR_BIAS = 3
MIN_TOGETHER = 2
# Scan hours: Monday to Friday from 08:00 up to 18:00 on the hub's clock.
SCAN_START, SCAN_END, SCAN_DAYS = 8 * HOUR, 18 * HOUR, 5


def _number(c: str) -> Column:
    """A double with NaN turned into null."""
    return F.when(~F.isnan(c), F.col(c))


def _by_day(m: DataFrame, *values: str) -> DataFrame:
    """``tag_id`` (trimmed, lower case), ``_day`` (UTC), ``timestamp`` and ``values``, with all that
    one tag sent in one day in the same task.

    Grouping and windows within tag and day then need no further shuffle, and a tag with a
    long or busy history still spans many tasks.
    """
    day = F.floor(F.col("timestamp") / DAY).alias("_day")
    return m.select(normalized_tag("tag_id").alias("tag_id"), day, "timestamp", *values).repartition("tag_id", "_day")


def hourly_hub(m: DataFrame) -> DataFrame:
    """``tag_id`` (trimmed, lower case), ``hour`` (UTC, as its first epoch second) and ``hub_id``:
    where each tag was in each hour in which it was heard.

    That is the hub with the greatest mean signal over the hour, the least ``hub_id`` among
    equals. Readings with a null hub, tag, signal or time don't count. A tag's hours are
    returned in one task; they are at most 24 a day, however often it was heard.
    """
    whole = m.where(F.col("hub_id").isNotNull() & F.col("tag_id").isNotNull() & F.col("rssi").isNotNull() & F.col("timestamp").isNotNull())
    hour = int_div(F.col("timestamp"), HOUR) * HOUR
    means = whole.groupBy(normalized_tag("tag_id").alias("tag_id"), hour.alias("hour"), "hub_id").agg(F.avg("rssi").alias("_mean"))
    nearest = F.min(F.struct((-F.col("_mean")).alias("_far"), F.col("hub_id").alias("hub_id")))
    return means.repartition("tag_id").groupBy("tag_id", "hour").agg(nearest["hub_id"].alias("hub_id"))


def tag_stays(m: DataFrame) -> DataFrame:
    """Every stay of a tag at one hub: ``first_hour``, ``last_hour`` and ``hours`` heard.

    A stay goes on over hours in which no hub heard the tag and ends when another hub is
    nearest.
    """
    placed = number_runs(hourly_hub(m), ["tag_id"], ["hour"], F.col("hub_id"), lambda before, now: before != now, "_stay")
    stays = placed.groupBy("tag_id", "hub_id", "_stay").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"), F.count("*").alias("hours"))
    return stays.select(
        "tag_id", "hub_id", F.timestamp_seconds("_first").alias("first_hour"), F.timestamp_seconds("_last").alias("last_hour"), "hours"
    )


def assets_moved_together(m: DataFrame, min_together: int = MIN_TOGETHER) -> DataFrame:
    """Pairs of tags that changed from one hub to another in the same hour at least
    ``min_together`` times, with the moves they share and all moves of each.

    A tag moves in an hour if it was at another hub in the last hour it was heard. Only tags
    with enough moves are paired, and only those that made the same move.
    """
    before = previous_value(hourly_hub(m), ["tag_id"], ["hour"], F.col("hub_id"), "_from", short_groups=True)
    moves = before.where(F.col("_from") != F.col("hub_id")).withColumn("_moves", F.count("*").over(Window.partitionBy("tag_id")))
    mobile = materialize(moves.where(F.col("_moves") >= min_together))
    side = lambda s: mobile.select(F.col("tag_id").alias(f"tag_{s}"), "hour", "_from", "hub_id", F.col("_moves").alias(f"moves_{s}"))
    shared = side("a").join(side("b"), ["hour", "_from", "hub_id"]).where(F.col("tag_a") < F.col("tag_b"))
    pairs = shared.groupBy("tag_a", "tag_b", "moves_a", "moves_b").agg(F.count("*").alias("together"))
    return pairs.where(F.col("together") >= min_together).select("tag_a", "tag_b", "together", "moves_a", "moves_b")


def temperature_excursions(m: DataFrame, low: float = LOW_TEMPERATURE, high: float = HIGH_TEMPERATURE) -> DataFrame:
    """Every longest run of a tag's successive moments with a temperature below ``low`` or above
    ``high``, with its extremes; ``ongoing`` if it includes the tag's last moment.

    A moment is a time at which the tag was heard, by whichever hubs, and is out of range if
    any temperature then was. Null and NaN temperatures don't count.
    """
    whole = m.where(F.col("tag_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn("temperature", _number("temperature"))
    heard = _by_day(whole.where(F.col("temperature").isNotNull()), "temperature")
    moment, day = Window.partitionBy("tag_id", "_day", "timestamp"), Window.partitionBy("tag_id", "_day").orderBy("timestamp")
    marked = heard.withColumn("_out", F.bool_or((F.col("temperature") < low) | (F.col("temperature") > high)).over(moment))
    changed = marked.withColumn("_changed", F.col("_out") != F.lag("_out").over(day))
    extremes = lambda first, last, coldest, warmest: [
        F.min(first).alias("started"), F.max(last).alias("ended"), F.min(coldest).alias("coldest"), F.max(warmest).alias("warmest")
    ]
    # Runs are summed up within each day, then joined where they go on over midnight.
    parts = changed.withColumn("_part", F.count_if("_changed").over(day)).groupBy("tag_id", "_day", "_part", "_out").agg(
        *extremes("timestamp", "timestamp", "temperature", "temperature")
    )
    runs = number_runs(materialize(parts.drop("_day", "_part")), ["tag_id"], ["started"], F.col("_out"), lambda before, now: before != now, "_run")
    summed = materialize(runs.groupBy("tag_id", "_run", "_out").agg(*extremes("started", "ended", "coldest", "warmest")))
    last = summed.groupBy("tag_id").agg(F.max("ended").alias("_last"))
    return summed.where("_out").join(last, "tag_id").select(
        "tag_id", "started", "ended", (F.col("ended") - F.col("started")).alias("seconds"), "coldest", "warmest",
        (F.col("ended") == F.col("_last")).alias("ongoing"),
    )


def handling_periods(m: DataFrame, threshold: float = HANDLING_CHANGE, gap: int = HANDLING_GAP) -> DataFrame:
    """Periods in which a tag was turned or tilted: ``moves`` at most ``gap`` seconds apart.

    A move is a reading that differs from the tag's previous one by more than ``threshold``
    on any axis. Of readings at one time the last to arrive counts; readings with a null tag,
    time or axis, or a NaN, don't.
    """
    axes = ["x_accel", "y_accel", "z_accel"]
    whole = m.where(F.col("tag_id").isNotNull() & F.col("timestamp").isNotNull())
    for axis in axes:
        whole = whole.where(_number(axis).isNotNull())
    moments = _by_day(whole, *axes, "seq").groupBy("tag_id", "_day", "timestamp").agg(F.max_by(F.struct(*axes), "seq").alias("_now"))
    change = F.greatest(*[F.abs(F.col(f"_now.{axis}") - F.col(f"_before.{axis}")) for axis in axes]).alias("_change")
    day = Window.partitionBy("tag_id", "_day").orderBy("timestamp")
    first, last = F.lag("timestamp").over(day).isNull(), F.lead("timestamp").over(day).isNull()
    within = moments.withColumns({"_before": F.lag("_now").over(day), "_first": first, "_border": first | last})
    kept = materialize(within.select("tag_id", "timestamp", "_now", "_first", "_border", change).where(F.col("_border") | (F.col("_change") > threshold)))
    # Only the first moment of a day is compared with an earlier day.
    borders = previous_value(kept.where("_border").drop("_change"), ["tag_id"], ["timestamp"], F.col("_now"), "_before").where("_first")
    changes = kept.select("tag_id", "timestamp", "_change").union(borders.select("tag_id", "timestamp", change))
    moves = changes.where(F.col("_change") > threshold)
    periods = number_runs(moves, ["tag_id"], ["timestamp"], F.col("timestamp"), lambda last, now: now - last > gap, "_period")
    return periods.groupBy("tag_id", "_period").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("moves"), F.max("_change").alias("greatest_change")
    ).drop("_period")


def scan_seconds_until(epoch_seconds: Column, tz: Column) -> Column:
    """Scan time that has passed on a hub's clock up to a moment, counted from a fixed Monday.

    The difference of two such totals is the scan time between two moments, however far
    apart. Clock changes fall outside scan hours.
    """
    civil = local_civil(epoch_seconds, tz)
    days = F.datediff(F.to_date(civil), F.lit("1969-12-29").cast("date"))
    weekday = F.pmod(days, F.lit(7))
    clock = F.hour(civil) * 3600 + F.minute(civil) * 60 + F.second(civil).cast("int")
    today = F.when(weekday < SCAN_DAYS, F.greatest(F.lit(0), F.least(clock, F.lit(SCAN_END)) - SCAN_START)).otherwise(0)
    full_days = F.floor(days / 7) * SCAN_DAYS + F.least(weekday, F.lit(SCAN_DAYS))
    return (full_days * (SCAN_END - SCAN_START) + today).cast("bigint")


def hub_outages(m: DataFrame, hubs: DataFrame, min_lost: int = MIN_LOST_SECONDS, now: int | None = None, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """Silences of a hub that cost more than ``min_lost`` seconds of scan time.

    ``heard_again`` is null for a hub still silent at ``now`` (by default the newest time in
    the readings). Readings later than ``now`` or from before the hub's installation come
    from a wrong clock and don't count. A silence that long never lies between two readings
    of one ``min_lost``-second slot, so each slot is reduced to its first and last reading
    before anything is put in order.
    """
    if min_lost < 0:
        raise ValueError("min_lost must not be negative")
    if now is None:
        now = m.agg(F.max("timestamp")).first()[0]
    known = hubs.groupBy(F.col("hub_id").alias("_hub")).agg(F.min("tz").alias("_tz"), F.min(F.unix_micros("installed_at")).alias("_installed"))
    heard = m.where(F.col("hub_id").isNotNull() & (F.col("timestamp") <= F.lit(now))).select("hub_id", "timestamp")
    heard = heard.join(small_side(known), F.col("hub_id") == F.col("_hub"), "left")
    heard = heard.where(F.coalesce(F.col("timestamp") >= F.col("_installed") / 1_000_000, F.lit(True)))
    zone = F.coalesce("_tz", F.lit(default_tz))
    slots = materialize(
        heard.groupBy("hub_id", zone.alias("_zone"), int_div(F.col("timestamp"), max(1, min_lost)).alias("_slot"))
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    )
    between = previous_value(slots, ["hub_id"], ["_slot"], F.col("_last"), "last_heard").where(F.col("last_heard").isNotNull())
    until_now = slots.groupBy("hub_id", "_zone").agg(F.max("_last").alias("last_heard"))
    silences = between.select("hub_id", "_zone", "last_heard", F.col("_first").alias("heard_again")).unionByName(
        until_now.withColumn("heard_again", F.lit(None).cast("bigint"))
    )
    end = F.coalesce("heard_again", F.lit(now).cast("bigint"))
    lost = scan_seconds_until(end, F.col("_zone")) - scan_seconds_until(F.col("last_heard"), F.col("_zone"))
    return silences.select("hub_id", "last_heard", "heard_again", lost.alias("lost_seconds")).where(F.col("lost_seconds") > min_lost)


def sensor_bias(m: DataFrame, min_tags: int = MIN_TAGS_FOR_BIAS) -> DataFrame:
    """How much warmer (positive) or colder each tag reads than the tags around it, in °F.

    In every hub and UTC hour with at least ``min_tags`` tags, a tag's mean temperature is
    compared with the exact median of all tags' means. ``bias`` is the mean over ``hours``
    such comparisons, rounded to 3 decimals. Null and NaN temperatures don't count.
    """
    whole = m.where(F.col("hub_id").isNotNull() & F.col("tag_id").isNotNull() & F.col("timestamp").isNotNull() & _number("temperature").isNotNull())
    hour = int_div(F.col("timestamp"), HOUR).alias("_hour")
    means = materialize(whole.groupBy("hub_id", hour, normalized_tag("tag_id").alias("tag_id")).agg(F.avg("temperature").alias("_mean")))
    around = means.groupBy("hub_id", "_hour").agg(F.median("_mean").alias("_median"), F.count("*").alias("_tags")).where(F.col("_tags") >= min_tags)
    return means.join(around, ["hub_id", "_hour"]).groupBy("tag_id").agg(
        F.count("*").alias("hours"), F.round(F.avg(F.col("_mean") - F.col("_median")), 3).alias("bias")
    )
