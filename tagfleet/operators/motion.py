"""Motion grids of watched tags and the flips found in them.

A tag lying flat reads about +1 g on its z axis, upside down about -1 g, so a jump
of more than half a g between neighbouring seconds marks a flip. Readings of the
watched tags are placed on a grid of ``step``-second slots counted from ``start``;
the last reading in a slot wins, empty slots repeat the slot before, and only the
trailing ``window`` slots of each tag are kept.

Scale: readings are first reduced to one value per (hub, tag, slot) with a map-side
combined aggregation, then only each tag's window (plus one earlier slot to carry
forward) is gathered, so the per-tag work is bounded by ``window`` however many
readings a tag has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.functions.text import display_id, normalized_tag
from tagfleet.session import small_side

DEFAULT_WINDOW = 80
DEFAULT_THRESHOLD = 0.5
DEFAULT_WIDTH = 80


def int_div(c: Column, d: int) -> Column:
    """Floor division by a positive integer, exact for BIGINT values."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def watched_readings(m: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Readings of the tags on each hub's watchlist (hub exact, tag trimmed and lower
    case on both sides). A repeated watchlist row does not repeat readings."""
    watched = watchlist.select(
        F.col("hub_id").alias("_w_hub"), normalized_tag("tag_id").alias("_w_tag")
    ).distinct()
    cond = (m["hub_id"] == F.col("_w_hub")) & (normalized_tag(m["tag_id"]) == F.col("_w_tag"))
    return m.join(small_side(watched), cond, "left_semi")


def slot_values(
    m: DataFrame, watchlist: DataFrame, start: int, step: int = 1, attribute: str = "z_accel"
) -> DataFrame:
    """One row per (hub_id, tag_id, slot) with a watched reading at or after ``start``:
    the value of the reading with the greatest ``seq``, null becoming 0."""
    watched = watched_readings(m.where(F.col("timestamp") >= F.lit(start)), watchlist)
    return (
        watched.select(
            "hub_id",
            normalized_tag("tag_id").alias("tag_id"),
            int_div(F.col("timestamp") - F.lit(start), step).alias("slot"),
            "seq",
            F.col(attribute).alias("_v"),
        )
        .groupBy("hub_id", "tag_id", "slot")
        .agg(F.coalesce(F.max_by("_v", "seq"), F.lit(0.0)).alias("value"))
    )


def tag_grids(
    m: DataFrame, watchlist: DataFrame, start: int, step: int = 1, window: int = DEFAULT_WINDOW,
    attribute: str = "z_accel",
) -> DataFrame:
    """One row per watched tag with readings: ``first_slot``, ``last_slot`` and
    ``grid``, the values of its kept slots in slot order (null before its first
    reading)."""
    return grids_from_slots(slot_values(m, watchlist, start, step, attribute), window)


def grids_from_slots(slots: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Grids (``hub_id, tag_id, first_slot, last_slot, grid``) from one value per
    (hub_id, tag_id, slot): the trailing ``window`` slots of each tag, gaps carried
    forward from the slot before, null before the tag's first value."""
    last = slots.groupBy("hub_id", "tag_id").agg(F.max("slot").alias("last_slot"))
    placed = slots.join(small_side(last), ["hub_id", "tag_id"])
    in_window = F.col("slot") > F.col("last_slot") - F.lit(window)
    per_tag = placed.groupBy("hub_id", "tag_id", "last_slot").agg(
        F.max_by(F.col("value"), F.when(~in_window, F.col("slot"))).alias("_seed"),
        F.array_sort(F.collect_list(F.when(in_window, F.struct("slot", "value")))).alias("_filled"),
    )
    first_slot = F.greatest(F.lit(0).cast("bigint"), F.col("last_slot") - F.lit(window - 1))

    def value_at(s: Column) -> Column:
        at_or_before = F.filter(F.col("_filled"), lambda e: e["slot"] <= s)
        return F.coalesce(F.try_element_at(at_or_before, F.lit(-1))["value"], F.col("_seed"))

    grid = F.transform(F.sequence(first_slot, F.col("last_slot")), value_at)
    return per_tag.select("hub_id", "tag_id", first_slot.alias("first_slot"), "last_slot", grid.alias("grid"))


def motion_grid(grids: DataFrame) -> DataFrame:
    """One row per kept slot: (hub_id, tag_id, slot, value)."""
    return grids.select(
        "hub_id", "tag_id", "first_slot", F.posexplode("grid").alias("_i", "value")
    ).select("hub_id", "tag_id", (F.col("first_slot") + F.col("_i")).alias("slot"), "value")


def _deltas(grid: Column) -> Column:
    """Change from each kept slot to the next; 0 when either side is null."""
    changes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grid) - F.lit(1), F.lit(1))),
        lambda i: F.coalesce(F.get(grid, i) - F.get(grid, i - 1), F.lit(0.0)),
    )
    return F.slice(changes, F.lit(1), F.size(grid) - F.lit(1))  # none for a single slot


def flip_events(grids: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Slot-to-slot change of every kept slot after a tag's first, and whether it is
    a flip (a change of more than ``threshold`` either way)."""
    with_deltas = grids.where(F.size("grid") > 1).select(
        "hub_id", "tag_id", "first_slot", F.posexplode(_deltas(F.col("grid"))).alias("_i", "delta")
    )
    return with_deltas.select(
        "hub_id",
        "tag_id",
        (F.col("first_slot") + F.col("_i") + F.lit(1)).alias("slot"),
        "delta",
        (F.abs("delta") > F.lit(threshold)).alias("flipped"),
    )


def timeline_line(grid: Column, threshold: float = DEFAULT_THRESHOLD, width: int = DEFAULT_WIDTH) -> Column:
    """The last ``width`` marks of a grid: ``|`` for a flipped slot, ``.`` otherwise."""
    marks = F.transform(
        F.sequence(F.lit(0), F.size(grid) - F.lit(1)),
        lambda i: F.when(
            (i > 0) & (F.abs(F.coalesce(grid[i] - grid[i - 1], F.lit(0.0))) > F.lit(threshold)), F.lit("|")
        ).otherwise(F.lit(".")),
    )
    return F.substring(F.array_join(marks, ""), -width, width)


def activity_timeline(
    grids: DataFrame, threshold: float = DEFAULT_THRESHOLD, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """One line per tag: ``|`` for a flipped slot, ``.`` for any other kept slot."""
    return grids.select(
        "hub_id",
        "tag_id",
        display_id("tag_id").alias("display_id"),
        timeline_line(F.col("grid"), threshold, width).alias("timeline"),
    )


def last_flip_slot(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """The slot of a grid row's last flip, null when it has none."""
    d = _deltas(F.col("grid"))
    flipped_at = F.filter(
        F.transform(d, lambda x, i: F.when(F.abs(x) > F.lit(threshold), i)), lambda i: i.isNotNull()
    )
    return F.col("first_slot") + F.try_element_at(flipped_at, F.lit(-1)) + F.lit(1)


def flip_age(threshold: float = DEFAULT_THRESHOLD, align: str = "tag") -> Column:
    """Slots from a grid row's last flip back from the tag's own last slot
    (``align="tag"``) or from the hub's latest slot (``align="time"``); null when the
    tag did not flip."""
    if align not in ("tag", "time"):
        raise ValueError(f"align must be 'tag' or 'time', not {align!r}")
    measured_from = F.col("last_slot") if align == "tag" else F.max("last_slot").over(Window.partitionBy("hub_id"))
    return measured_from - last_flip_slot(threshold)


def flip_order(grids: DataFrame, threshold: float = DEFAULT_THRESHOLD, align: str = "tag") -> DataFrame:
    """Flipped tags numbered per hub by the age of their last flip, oldest first.

    With ``align="tag"`` the age is counted back from each tag's own last slot. With
    ``align="time"`` it is counted back from the hub's latest slot over all its
    watched tags, so the order is the order in time even when tags stopped reporting
    at different moments. Tags without a flip get no row.
    """
    aged = grids.select("hub_id", "tag_id", flip_age(threshold, align).alias("age")).where(F.col("age").isNotNull())
    w = Window.partitionBy("hub_id").orderBy(F.desc("age"), "tag_id")
    return aged.withColumn("order", F.row_number().over(w))


def flip_display(
    grids: DataFrame, threshold: float = DEFAULT_THRESHOLD, width: int = DEFAULT_WIDTH, align: str = "tag"
) -> DataFrame:
    """Timeline and flip order of every tag in one pass over its grid: ``display_id``,
    ``timeline``, ``age`` and ``order`` (both null for a tag that did not flip)."""
    shown = grids.select(
        "hub_id",
        "tag_id",
        display_id("tag_id").alias("display_id"),
        timeline_line(F.col("grid"), threshold, width).alias("timeline"),
        flip_age(threshold, align).alias("age"),
    )
    w = Window.partitionBy("hub_id").orderBy(F.desc_nulls_last("age"), "tag_id")
    return shown.withColumn("order", F.when(F.col("age").isNotNull(), F.row_number().over(w)))


def grid_summary(
    m: DataFrame, watchlist: DataFrame, start: int, step: int = 1, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Per hub: the sorted watched tags with readings and the longest grid length."""
    slots = slot_values(m, watchlist, start, step)
    per_tag = slots.groupBy("hub_id", "tag_id").agg(F.max("slot").alias("last_slot"))
    return per_tag.groupBy("hub_id").agg(
        F.sort_array(F.collect_set("tag_id")).alias("tags"),
        F.max(F.least(F.lit(window).cast("bigint"), F.col("last_slot") + F.lit(1))).alias("longest"),
    )
