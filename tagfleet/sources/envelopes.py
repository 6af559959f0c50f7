"""Delivered messages: unpack the envelope and expand the compacted body into rows.

A body holds lines ``timestamp,tag_id,measurements,hci,rssi`` sorted by tag, where a
tag id equal to the line before is left empty. Expansion carries the tag forward
within one message only. A message is one row, so the whole expansion is done with
array and regex expressions on that row: no window, no shuffle, and redelivered
copies of a message are expanded independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_ROW_COLUMNS = ["tag_id", "measurements", "hub_id", "timestamp", "rssi", "hci"]

# Standard base64 with padding; anything else is not a valid message body.
BASE64_PATTERN = "^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\\z"


def unpack_envelopes(envelopes: DataFrame) -> DataFrame:
    """Adds ``hub_id`` (the attribute, exactly as given) and ``body`` (the data
    decoded from base64 as UTF-8, null when it is not valid base64 or UTF-8)."""
    data = F.col("data")
    raw = F.when(data.rlike(BASE64_PATTERN), F.try_to_binary(data, F.lit("base64")))
    text = raw.cast("string")
    return envelopes.withColumn(
        "hub_id", F.try_element_at(F.col("attributes"), F.lit("hub_id"))
    ).withColumn("body", F.when(F.is_valid_utf8(text), text))


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def _line_is_valid(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    return (
        (F.size(fields) == 5)
        & F.try_element_at(fields, F.lit(1)).try_cast("bigint").isNotNull()
        & F.try_element_at(fields, F.lit(4)).try_cast("int").isNotNull()
        & F.try_element_at(fields, F.lit(5)).try_cast("int").isNotNull()
    )


def message_reject_reason(body: Column) -> Column:
    """Why a whole message is refused, null when it is accepted: a body that does not
    decode, or any non-blank line without exactly 5 fields and integer timestamp,
    hci and rssi. One bad line refuses the message, since dropping only that line
    could give the lines after it the wrong tag."""
    lines = F.split(body, "\n", -1)
    bad_line = F.exists(lines, lambda l: ~_is_blank(l) & ~F.coalesce(_line_is_valid(l), F.lit(False)))
    return F.when(body.isNull(), "not base64 or not UTF-8").when(bad_line, "malformed line")


def expand_bodies(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank body line of each message, with ``line_no`` (1-based
    position in the body) and the hex-row fields. ``keep`` names message columns
    carried to every row.

    The body is cut into runs that start at a line with a tag id; each run's lines
    take that id. The lines are numbered first so the cut keeps their positions.
    """
    lines = F.split(F.col("body"), "\n", -1)
    numbered = F.array_join(
        F.transform(lines, lambda l, i: F.concat((i + 1).cast("string"), F.lit("\t"), l)), "\n"
    )
    runs = F.split(numbered, "\n(?=[0-9]+\t[^,\n]*,[^,\n])")
    with_runs = messages.select(*keep, F.explode(runs).alias("_run"))
    run_lines = F.split(F.col("_run"), "\n")
    first_text = F.substring_index(F.try_element_at(run_lines, F.lit(1)), "\t", -1)
    run_tag = F.nullif(F.split_part(first_text, F.lit(","), F.lit(2)), F.lit(""))
    per_line = with_runs.select(*keep, run_tag.alias("_run_tag"), F.explode(run_lines).alias("_line"))
    text = F.substr(F.col("_line"), F.instr(F.col("_line"), "\t") + 1)
    fields = F.split(text, ",", -1)
    own_tag = F.try_element_at(fields, F.lit(2))
    return per_line.where(~_is_blank(text)).select(
        *keep,
        F.substring_index(F.col("_line"), "\t", 1).cast("bigint").alias("line_no"),
        F.coalesce(F.nullif(own_tag, F.lit("")), F.col("_run_tag")).alias("tag_id"),
        F.try_element_at(fields, F.lit(3)).alias("measurements"),
        F.try_element_at(fields, F.lit(1)).try_cast("bigint").alias("timestamp"),
        F.try_element_at(fields, F.lit(5)).try_cast("int").alias("rssi"),
        F.try_element_at(fields, F.lit(4)).try_cast("int").alias("hci"),
    )


def drain_envelopes(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delivered messages to hex warehouse rows, and the refused messages.

    Every delivery is drained, so a redelivered message gives its rows again, as a
    retrying consumer stores them.
    """
    unpacked = unpack_envelopes(envelopes).withColumn("reason", message_reject_reason(F.col("body")))
    accepted = unpacked.where(F.col("reason").isNull())
    rows = expand_bodies(accepted, ["message_id", "publish_time", "hub_id"]).select(
        "message_id", "publish_time", "line_no", "tag_id", "measurements", "hub_id", "timestamp", "rssi", "hci"
    )
    rejected = unpacked.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "data", "attributes", "hub_id", "reason"
    )
    return rows, rejected
