"""Order-dependent operators that stay parallel when one group is huge.

Numbering a hub's rows in arrival order, or carrying the last opening line of a capture
forward, is naturally a window partitioned by the group. If one hub holds a third of
the data, that window runs in one task. Here the rows are instead range-partitioned on
(group, order): a hot group is cut into several contiguous segments, each worked on by
its own task, and a small per-segment summary carries counts or values across segment
boundaries.

The range-partitioned rows are checkpointed once, so segment ids and positions are
computed exactly one time even if an executor is lost later.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.session import materialize, small_side

SEGMENT = "_segment"
POSITION = "_position"


def _ordered_segments(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Rows range-partitioned on (keys, order), sorted within each partition, with the
    partition as ``SEGMENT`` and the position in it as ``POSITION``.

    The partition count follows ``spark.sql.shuffle.partitions``; adaptive execution
    may merge neighbouring small ranges, which keeps every segment a contiguous,
    sorted run. Both ids are fixed by the checkpoint written here.
    """
    sort_cols = [F.col(k) for k in keys] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(SEGMENT, F.spark_partition_id())
        .withColumn(POSITION, F.monotonically_increasing_id())
    )
    return materialize(ranged)


def _join_segments(big: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = summary
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_key{i}")
    renamed = renamed.withColumnRenamed(SEGMENT, "_seg")
    cond = big[SEGMENT] == F.col("_seg")
    for i, k in enumerate(keys):
        cond = cond & big[k].eqNullSafe(F.col(f"_key{i}"))
    joined = big.join(small_side(renamed), cond, how)
    return joined.drop("_seg", *[f"_key{i}" for i in range(len(keys))])


def number_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group of ``keys`` following ``order``.

    ``order`` should end in a unique column so that the numbering is fully defined.
    Null keys form one group.
    """
    ranged = _ordered_segments(df, keys, order)
    before = (
        Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = (
        ranged.groupBy(*keys, SEGMENT)
        .agg(F.min(POSITION).alias("_first"), F.count(F.lit(1)).alias("_size"))
        .withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
        .drop("_size")
    )
    numbered = _join_segments(ranged, summary, keys)
    return numbered.withColumn(
        name, (F.col(POSITION) - F.col("_first") + F.col("_offset") + F.lit(1)).cast("bigint")
    ).drop(SEGMENT, POSITION, "_first", "_offset")


def carry_last_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row within its group,
    following ``order``; null before the group's first non-null value."""
    ranged = _ordered_segments(df.withColumn("_value", value), keys, order)
    running = Window.partitionBy(*keys, SEGMENT).orderBy(POSITION).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = ranged.withColumn("_local", F.last("_value", ignorenulls=True).over(running))
    before = (
        Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = (
        ranged.groupBy(*keys, SEGMENT)
        .agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(POSITION))).alias("_seg_last"))
        .withColumn("_carry", F.last("_seg_last", ignorenulls=True).over(before))
        .drop("_seg_last")
    )
    carried = _join_segments(local, summary, keys)
    return carried.withColumn(name, F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        SEGMENT, POSITION, "_value", "_local", "_carry"
    )


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows before each row within its
    group, following ``order``; null for a group's first row and while every earlier
    value is null."""
    ranged = _ordered_segments(df.withColumn("_value", value), keys, order)
    earlier = Window.partitionBy(*keys, SEGMENT).orderBy(POSITION).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.max("_value").over(earlier))
    before = (
        Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = (
        ranged.groupBy(*keys, SEGMENT)
        .agg(F.max("_value").alias("_seg_max"))
        .withColumn("_carry", F.max("_seg_max").over(before))
        .drop("_seg_max")
    )
    carried = _join_segments(local, summary, keys)
    return carried.withColumn(name, F.greatest(F.col("_local"), F.col("_carry"))).drop(
        SEGMENT, POSITION, "_value", "_local", "_carry"
    )


def _add_previous(ranged: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """``value`` of the row before each row of its group, across segment borders."""
    inside = Window.partitionBy(*keys, SEGMENT).orderBy(POSITION)
    local = ranged.withColumn(name, F.lag(value).over(inside)).withColumn("_opens", F.row_number().over(inside) == 1)
    last = ranged.groupBy(*keys, SEGMENT).agg(F.max_by(value, POSITION).alias("_last"))
    summary = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(SEGMENT))).drop("_last")
    # Of a segment's groups only the first can have begun earlier, so few rows carry a value.
    carried = _join_segments(local, summary.where(F.col("_carry").isNotNull()), keys, "left")
    return carried.withColumn(name, F.when(F.col("_opens"), F.col("_carry")).otherwise(F.col(name))).drop("_opens", "_carry")


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, name: str, short_groups: bool = False
) -> DataFrame:
    """Add ``name``: ``value`` of the row before each row within its group, following
    ``order``; null for a group's first row.

    With ``short_groups`` each group is handled in one task, without cutting it into
    segments. That is for groups that stay short at any data size, such as one row an hour.
    """
    if short_groups:
        return df.withColumn(name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order)))
    return _add_previous(_ordered_segments(df, keys, order), keys, value, name).drop(SEGMENT, POSITION)


def number_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, starts: Callable[[Column, Column], Column], name: str
) -> DataFrame:
    """Add ``name``: the number, from 1, of the run that each row belongs to within its group.

    A run begins at a group's first row and wherever ``starts(previous, current)`` is true
    for the ``value`` (never null) of neighbouring rows. Runs may cross segments: each
    segment numbers its own and adds those begun in the group's earlier segments. Group by
    ``keys`` and ``name`` to summarise runs; rows of one run lie together, so most of that
    happens before the shuffle.
    """
    ranged = _add_previous(_ordered_segments(df, keys, order), keys, value, "_previous")
    begins = F.col("_previous").isNull() | starts(F.col("_previous"), value)
    flagged = ranged.withColumn("_begins", begins.cast("int")).drop("_previous")
    upto = Window.partitionBy(*keys, SEGMENT).orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    local = flagged.withColumn("_runs", F.sum("_begins").over(upto))
    earlier = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    summary = (
        flagged.groupBy(*keys, SEGMENT)
        .agg(F.sum("_begins").alias("_begun"))
        .withColumn("_offset", F.sum("_begun").over(earlier))
        .drop("_begun")
    )
    numbered = _join_segments(local, summary.where(F.col("_offset").isNotNull()), keys, "left")
    return numbered.withColumn(name, F.col("_runs") + F.coalesce("_offset", F.lit(0))).drop(SEGMENT, POSITION, "_begins", "_runs", "_offset")
