"""Mix sources to target weights: capped water-filling over sources, then seeded repetition.

Each source wants a share of the mix in proportion to its weight but can be repeated only
a given number of times. Sources whose share exceeds that cap are clamped to it and the
rest is shared out again among the others until no source is above its cap. A source with
target t and size s is then repeated floor(t / s) times as a whole, and the remaining
fraction is made up of documents in a seeded random order.

Only tables with one row per source, or per source and slice of the random order, are
ever joined to the documents, so a source that holds a third of them is not a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.session import materialize, small_side

# A source's sizes are added up per slice of the random order. Each level cuts the slice in
# question into 2**SLICE_BITS smaller ones, so no task sees more slices of a source than that.
PLACE_BITS = 62
SLICE_BITS = 10
LEVELS = 2


def word_count(text: Column) -> Column:
    """Runs of anything but space and the control characters 9 to 13; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def random_order(seed: int, *cols: Column) -> Column:
    """A non-negative 62-bit number per row that depends only on the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 2)


def cycled_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources ``weights`` in turn, by code point of their name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    choice = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sizes.withColumn("weight", choice)


def fill_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``sizes`` (source, source_size, weight) with the ``target`` size of every source.

    The targets add up to ``share`` times all sizes, unless every source is at its cap of
    ``max_epochs`` times its size. An empty source has target 0. Every round clamps at
    least one source or ends.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    free = F.col("source_size") > 0
    budget = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        over = free & (cap <= F.col("weight") * F.lit(level))
        clamped, weight = sizes.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(free & ~over, F.col("weight"))), F.lit(0.0)),
        ).first()
        higher = (budget - clamped) / weight if weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sizes.withColumn("target", F.when(free, F.least(cap, F.col("weight") * F.lit(level))).otherwise(F.lit(0.0)))


def plan_repetition(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, ``whole`` repetitions of everything and the last place in the random
    order (``last_place``) whose document is taken once more.

    ``sized`` has source, size and place. Sizes are added up per slice of the random order
    first; only the slice in which the fraction runs out is looked at more closely, at last
    document by document.
    The words taken miss the target by at most half a document.
    """
    want = targets.select(
        F.col("source").alias("_source"), "source_size", "target",
        F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)).alias("whole"),
    ).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    want = small_side(want)
    slice_of = lambda level: F.shiftright("place", PLACE_BITS - SLICE_BITS * level)
    in_cut = lambda level: F.col("source").eqNullSafe(F.col("_source")) & (slice_of(level) == F.col("_slice"))
    sized = sized.filter("size > 0")
    cut = want.select("_source", F.lit(0).cast("long").alias("_slice"), F.col("rest").alias("left"))
    for level in range(LEVELS):
        slices = sized.join(cut, in_cut(level)).groupBy("source", slice_of(level + 1).alias("slice")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left")
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
        cut = small_side(
            slices.withColumn("before", upto - F.col("size"))
            .filter((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("size")))
            .select(F.col("source").alias("_source"), F.col("slice").alias("_slice"), (F.col("left") - F.col("before")).alias("left"))
        )
    inside = sized.join(cut, in_cut(LEVELS))
    order = Window.partitionBy("source").orderBy("place")
    taken = (
        inside.groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("left").alias("left"))
        .withColumn("middle", F.sum("size").over(order) - F.col("size") / 2)
        .filter("middle <= left")
        .groupBy("source").agg(F.max("place").alias("last_place"))
    )
    first_of_slice = F.shiftleft(F.col("_slice"), PLACE_BITS - SLICE_BITS * LEVELS) - 1
    ends = cut.select("_source", first_of_slice.alias("slice_start")).join(taken, F.col("_source").eqNullSafe(F.col("source")), "left")
    ends = ends.select(F.col("_source").alias("_cut_source"), F.coalesce("last_place", "slice_start").alias("last_place"))
    return want.join(small_side(ends), F.col("_source").eqNullSafe(F.col("_cut_source")), "left").select(
        F.col("_source"), "source_size", "target", "whole", F.coalesce("last_place", F.lit(-1)).alias("last_place"),
    )


def plan_mix(sized: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The repetition plan, one row per source, for documents given as source, size, place."""
    sizes = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return materialize(plan_repetition(sized, fill_targets(cycled_weights(sizes, weights), share, max_epochs)))


def copies(plan_whole: str = "whole") -> Column:
    """How often a document joined with its source's plan is taken."""
    return (F.col(plan_whole) + F.when(F.col("place") <= F.col("last_place"), 1).otherwise(0)).cast("int")


def mix_sizes(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """What a mix takes of every document: doc_id, size, source_size, target, taken.

    Sizes are word counts; a null text has size 0 and a null source is a source of its
    own. Equal rows (same id and text) are taken equally often. An empty table gives an
    empty result.
    """
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random_order(seed, F.col("doc_id"), F.col("text")).alias("place"))
    )
    plan = small_side(plan_mix(sized, weights, share, max_epochs))
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    columns = docs.columns
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), "source",
        word_count(F.col("text")).alias("size"), random_order(seed, F.col("doc_id"), F.col("text")).alias("place"),
    )
    sized = materialize(row.select("source", "size", "place"))
    plan = small_side(plan_mix(sized, weights, share, max_epochs))
    taken = row.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_copies", copies())
    return taken.filter("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
