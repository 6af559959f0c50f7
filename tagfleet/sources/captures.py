"""Radio capture text to whole frames.

The capture tool writes one frame over several lines: a line that starts with the
hub-local date-time and ``>`` opens a frame (``<`` marks an outgoing command) and the
indented lines after it continue it. Reassembly gives every line the line number of
the dated line that opened its frame, then concatenates each frame's hex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.functions.hexcodec import contains_marker
from tagfleet.operators.ordering import carry_last_value

DATED_LINE = "^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6})"
INCOMING = DATED_LINE + " > "


def reassemble_frames(lines: DataFrame) -> DataFrame:
    """All incoming frames of capture lines (file, line_no, line), whatever device
    sent them: (file, line_no of the opening line, timestamp text, packet_data).

    A frame runs from its dated line up to the next dated line of the same file;
    lines before a file's first dated line belong to no frame, outgoing records are
    dropped and the last frame of each file is kept. ``packet_data`` is the frame's
    hex with white space removed, in the case it was written.
    """
    line = F.col("line")
    dated = line.rlike(DATED_LINE)
    staged = lines.select(
        "file",
        "line_no",
        F.when(dated, F.regexp_extract(line, DATED_LINE, 1)).alias("_stamp"),
        F.when(dated, line.rlike(INCOMING)).alias("_incoming"),
        F.regexp_replace(
            F.when(dated, F.substr(line, F.lit(27))).otherwise(line), "\\s", ""
        ).alias("_hex"),
        dated.alias("_dated"),
    )
    staged = staged.withColumn(
        "_hex", F.when(F.col("_dated"), F.regexp_replace("_hex", "^[<>]", "")).otherwise(F.col("_hex"))
    )
    opened = carry_last_value(
        staged, ["file"], ["line_no"], F.when(F.col("_dated"), F.col("line_no")), "_frame"
    ).where(F.col("_frame").isNotNull())
    frames = opened.groupBy("file", "_frame").agg(
        F.max(F.when(F.col("_dated"), F.col("_stamp"))).alias("timestamp"),
        F.max(F.when(F.col("_dated"), F.col("_incoming"))).alias("_incoming"),
        F.sort_array(F.collect_list(F.struct("line_no", "_hex"))).alias("_parts"),
    )
    return frames.where(F.col("_incoming")).select(
        "file",
        F.col("_frame").alias("line_no"),
        "timestamp",
        F.array_join(F.transform("_parts", lambda p: p["_hex"]), "").alias("packet_data"),
    )


def capture_to_frames(lines: DataFrame) -> DataFrame:
    """Reassembled frames that come from sensor tags (the marker in any case)."""
    return reassemble_frames(lines).where(contains_marker("packet_data"))
