"""The hub payload store: cutting batches, compacting them into messages and
expanding delivered messages back into rows.

A hub keeps pending rows (``batch_id`` 0). Once more than a batch is waiting, the
oldest rows are cut into numbered batches; every unacknowledged batch is compacted
into a text body (rows sorted by tag, a tag id equal to the line before written
empty) and published as base64. The warehouse side reverses this.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfleet.operators.ordering import number_in_order
from tagfleet.session import small_side

PAYLOAD_COLUMNS = ["seq", "hub_id", "batch_id", "timestamp", "tag_id", "measurements", "hci", "rssi"]
DEFAULT_BATCH_SIZE = 20000
DEFAULT_BUNDLE_SIZE = 100


def _keys_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    return big.join(small_side(small), list(keys), how)


def bundle_by_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    size: int = DEFAULT_BUNDLE_SIZE,
    keep_tail: bool = True,
    name: str = "bundle",
) -> DataFrame:
    """Number groups of ``size`` consecutive rows within each group of ``keys``.

    Adds ``name`` (0-based bundle number). Without ``keep_tail`` the incomplete
    last bundle of each group is held back, as a bundler that only sends full
    bundles does.
    """
    numbered = number_in_order(df, keys, order, "_n")
    bundled = numbered.withColumn(name, F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint"))
    if not keep_tail:
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
        bundled = bundled.join(small_side(counts), [bundled[k].eqNullSafe(counts[k]) for k in keys]).select(
            bundled["*"], counts["_total"]
        )
        bundled = bundled.where(F.col(name) < F.floor(F.col("_total") / F.lit(size))).drop("_total")
    return bundled.drop("_n")


def assign_batches(payloads: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The store after cutting batches until no hub has more than ``size`` pending rows.

    With ``n`` pending rows of a hub ranked by (timestamp, seq), the first
    ``size * ((n - 1) div size)`` of them get new batch ids after the hub's greatest
    one, ``size`` rows per batch; the rest stay pending.
    """
    stats = payloads.groupBy("hub_id").agg(
        F.max("batch_id").alias("_max_batch"),
        F.count_if(F.col("batch_id") == 0).alias("_pending"),
    )
    pending = payloads.where(F.col("batch_id") == 0)
    ranked = number_in_order(pending, ["hub_id"], [F.col("timestamp").asc_nulls_first(), "seq"], "_rank")
    ranked = _keys_join(ranked, stats, ["hub_id"])
    b = F.floor((F.col("_rank") - 1) / F.lit(size))
    k = F.when(F.col("_pending") > size, F.floor((F.col("_pending") - 1) / F.lit(size))).otherwise(F.lit(0))
    cut = ranked.withColumn(
        "batch_id",
        F.when(b < k, F.col("_max_batch") + b + F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
    ).select(*PAYLOAD_COLUMNS)
    kept = payloads.where(F.col("batch_id") != 0).select(*PAYLOAD_COLUMNS)
    return kept.unionByName(cut)


def acknowledged_batches(acks: DataFrame) -> DataFrame:
    """(hub_id, batch_id) of batches confirmed as delivered (status ``ok`` in any case)."""
    return (
        acks.where(F.lower(F.col("status")) == "ok")
        .select("hub_id", "batch_id")
        .distinct()
    )


def drop_acknowledged(payloads: DataFrame, acks: DataFrame) -> DataFrame:
    """Remove the rows of delivered batches; failed ones stay for a retry."""
    return payloads.join(acknowledged_batches(acks), ["hub_id", "batch_id"], "left_anti")


def compact_batches(batch_rows: DataFrame) -> DataFrame:
    """One row per (hub_id, batch_id) with its row count and compacted text body.

    Lines are ``timestamp,tag_id,measurements,hci,rssi`` sorted by tag then seq; a
    tag id equal to the previous line's is written empty. A batch is bounded by the
    batch size, so it is collected and sorted inside one task.
    """
    rows = F.sort_array(
        F.collect_list(F.struct("tag_id", "seq", "timestamp", "measurements", "hci", "rssi"))
    )

    def line(r: Column, i: Column, arr: Column) -> Column:
        prev_tag = F.when(i > 0, arr[i - 1]["tag_id"])
        same = (i > 0) & prev_tag.eqNullSafe(r["tag_id"])
        tag = F.when(same, F.lit("")).otherwise(F.coalesce(r["tag_id"], F.lit("")))
        fields = [
            F.coalesce(r["timestamp"].cast("string"), F.lit("")),
            tag,
            F.coalesce(r["measurements"], F.lit("")),
            F.coalesce(r["hci"].cast("string"), F.lit("")),
            F.coalesce(r["rssi"].cast("string"), F.lit("")),
        ]
        return F.concat_ws(",", *fields)

    grouped = batch_rows.groupBy("hub_id", "batch_id").agg(
        F.count(F.lit(1)).alias("rows"), rows.alias("_rows")
    )
    body = F.array_join(F.transform("_rows", lambda r, i: line(r, i, F.col("_rows"))), "\n")
    return grouped.select("hub_id", "batch_id", "rows", body.alias("body"))


def encode_body(body: Column) -> Column:
    """Standard base64 of the UTF-8 text, on one line."""
    return F.regexp_replace(F.base64(F.encode(body, "UTF-8")), "[\r\n]", "")


def pack_envelopes(bodies: DataFrame) -> DataFrame:
    """Messages ready to publish: base64 data and a ``hub_id`` attribute."""
    return bodies.select(
        "hub_id",
        "batch_id",
        encode_body(F.col("body")).alias("data"),
        F.create_map(F.lit("hub_id"), F.col("hub_id")).alias("attributes"),
    )


def publish_pending_batches(
    payloads: DataFrame, acks: DataFrame, size: int = DEFAULT_BATCH_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Cut due batches, drop acknowledged ones and compact every other batch.

    Returns the messages (hub_id, batch_id, rows, body, data) and the store as it
    is after publishing: new batch ids written, acknowledged rows deleted.
    """
    store = drop_acknowledged(assign_batches(payloads, size), acks)
    return batch_messages(store), store


def batch_messages(store: DataFrame) -> DataFrame:
    """One message (hub_id, batch_id, rows, body, data) per cut batch of a store."""
    bodies = compact_batches(store.where(F.col("batch_id") > 0))
    return bodies.withColumn("data", encode_body(F.col("body")))


def release_batches(payloads: DataFrame) -> DataFrame:
    """Every row back to pending."""
    return payloads.withColumn("batch_id", F.lit(0).cast("bigint"))


def batch_inventory(payloads: DataFrame) -> DataFrame:
    return payloads.groupBy("hub_id", "batch_id").agg(F.count(F.lit(1)).alias("rows"))


def batch_backlog(payloads: DataFrame, size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per hub: pending rows, whether a batch is due and the rows still missing."""
    pending = F.count_if(F.col("batch_id") == 0)
    return (
        payloads.groupBy("hub_id")
        .agg(pending.alias("pending"))
        .select(
            "hub_id",
            "pending",
            (F.col("pending") > size).alias("due"),
            F.when(F.col("pending") <= size, F.lit(size) - F.col("pending")).cast("bigint").alias("shortfall"),
        )
    )


def oldest_unsent_batch(payloads: DataFrame) -> DataFrame:
    """Rows of each hub's lowest batch id above 0, the next batch to publish."""
    lowest = (
        payloads.where(F.col("batch_id") > 0)
        .groupBy("hub_id")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    return payloads.join(small_side(lowest), ["hub_id", "batch_id"], "left_semi").select(*payloads.columns)
