"""Readers for the line-oriented files hubs produce.

Every reader takes a DataFrame of text lines with ``file``, ``line_no`` and ``line``
(as the ``record_lines`` table stores them, or as ``lines_of_files`` reads them from
disk) and returns the parsed rows plus, where the format can be malformed, the
rejected lines with a reason. Parsing is done with native JSON, regex and cast
expressions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.timecols import utc_date
from tagfleet.operators.decode import frame_reject_reason

MEASUREMENT_JSON_SCHEMA = (
    "hub_id string, tag_id string, temperature double, x_acc double, y_acc double, z_acc double, rssi int"
)


def lines_of_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Text files under ``path`` as (file, line_no, line), one row per line.

    Each file is read whole by one task so line numbers are exact; hub files are
    rotated (one hub and hour or day each), which keeps every file small.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    return files.select(
        "file",
        F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n")).alias("pos", "line"),
    ).select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def hub_from_path_segment(file: Column, segment: int = 2) -> Column:
    """The ``segment``-th (1-based) part of a slash-separated path, e.g. the hub of
    ``frames/hub-6fdb/2026-11-11-s00.jsonl``."""
    return F.try_element_at(F.split(file, "/"), F.lit(segment))


def hub_from_file_name(file: Column) -> Column:
    """The part of the file's base name before ``-s`` (``hub-14ec-s00.csv`` gives
    ``hub-14ec``)."""
    base = F.substring_index(file, "/", -1)
    return F.substring_index(base, "-s", 1)


# --- what each kind of record must look like --------------------------------------------

# White space around hex digits, times and numbers doesn't matter.
WHITE_SPACE = " \t\n\r\f\v"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BAR_FRAME = "(?s)^([^|]*)\\|(.*)\\z"
_EPOCH_FRAME = "(?s)^\\[([0-9]+)\\](.*)\\z"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_json_object(line: Column) -> Column:
    """True when the text is one JSON object and nothing else; it may repeat a key.

    JSON functions ignore what follows a value, so the text is parsed as the first of two
    members: anything after it breaks the second.
    """
    framed = F.concat(F.lit('{"line":'), line, F.lit(',"end":1}'))
    parsed = F.from_json(framed, "line map<string,string>, end int", _STRICT_JSON)
    members = F.json_object_keys(framed) == F.array(F.lit("line"), F.lit("end"))
    return F.coalesce(parsed["line"].isNotNull() & (parsed["end"] == 1) & members, F.lit(False))


def text_member(line: Column, name: str) -> Column:
    """A text member of a JSON object, the last of that name; null if it is missing or of
    another type."""
    value = F.from_json(line, f"`{name}` variant", _STRICT_JSON)[name]
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def double_field(text: Column) -> Column:
    """A number in decimal notation; null for anything else, type suffixes (``1d``) and
    hexadecimal numbers included."""
    return F.when(~text.rlike("(?i)0x|[0-9.][df]\\s*$"), text.try_cast("double"))


def _csv_refusal(record: Column, width: int, doubles: list[int], integers: list[tuple[int, str]]) -> Column:
    fields = F.split(record, ",", -1)
    number = F.lit(True)
    for i in doubles:
        number = number & double_field(_field(fields, i)).isNotNull()
    for i, kind in integers:
        number = number & _field(fields, i).try_cast(kind).isNotNull()
    return F.when(F.size(fields) != width, f"not {width} fields").when(~number, "number does not parse")


def _hex_refusal(packet: Column, time_ok: Column, matched: Column) -> Column:
    return (
        F.when(~matched, "not in the layout of the file")
        .when(~trimmed(packet).rlike("^[0-9A-Fa-f]+\\z"), "packet_data empty or not hex")
        .when(~time_ok, "no time")
    )


def refusal(kind: str, record: Column) -> Column:
    """Why a record of a text file is not loaded, null if it is. Readers and the reject report
    share these rules."""
    if kind in ("measurement_json", "frame_json"):
        reason = F.when(~is_json_object(record), "not a JSON object")
        return reason if kind == "measurement_json" else F.coalesce(reason, frame_reject_reason(text_member(record, "packet_data")))
    if kind == "frame_bar":
        packet, time = F.regexp_extract(record, _BAR_FRAME, 1), F.regexp_extract(record, _BAR_FRAME, 2)
        return _hex_refusal(packet, trimmed(time) != "", record.rlike(_BAR_FRAME))
    if kind == "frame_epoch":
        return _hex_refusal(F.regexp_extract(record, _EPOCH_FRAME, 2), F.lit(True), record.rlike(_EPOCH_FRAME))
    if kind == "measurement_csv":
        return _csv_refusal(record, 8, [3, 4, 5, 6], [(7, "int"), (8, "bigint")])
    if kind == "payload_csv":
        return _csv_refusal(record, 5, [], [(1, "bigint"), (4, "int"), (5, "int")])
    return F.lit("unknown kind of file")


KINDS = ["measurement_json", "frame_json", "frame_bar", "frame_epoch", "measurement_csv", "payload_csv"]


def csv_records(line: Column) -> Column:
    """The records of a line of measurement CSV: a carriage return parts two, except at the end."""
    return F.split(F.regexp_replace(line, "\r\\z", ""), "\r")


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Every record that no reader loads: ``kind``, ``file``, ``line_no``, ``record_no`` (from 1
    within the line), ``raw`` (the record unchanged) and ``reason``.

    ``lines`` has ``kind``, ``file``, ``line_no`` and ``line``. A null line is an empty record.
    """
    line = F.coalesce("line", F.lit(""))
    records = lines.select(
        "kind", "file", "line_no",
        F.posexplode(F.when(F.col("kind") == "measurement_csv", csv_records(line)).otherwise(F.array(line))).alias("_place", "raw"),
    )
    reason = F.when(F.col("kind").isNull() | ~F.col("kind").isin(KINDS), refusal("", F.col("raw")))
    for kind in KINDS:
        reason = reason.when(F.col("kind") == kind, refusal(kind, F.col("raw")))
    return records.select("kind", "file", "line_no", (F.col("_place") + 1).alias("record_no"), "raw", reason.alias("reason")).where(F.col("reason").isNotNull())


# --- frames -------------------------------------------------------------------------

def read_frame_json(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """JSON frame lines ``{"timestamp", "packet_data"}`` as frames, and the lines that
    are not JSON objects."""
    ok = is_json_object(F.coalesce("line", F.lit("")))
    frames = lines.where(ok).select(
        *[c for c in lines.columns if c != "line"],
        text_member(F.col("line"), "timestamp").alias("timestamp"),
        text_member(F.col("line"), "packet_data").alias("packet_data"),
    )
    rejected = lines.where(~ok).withColumn("reason", F.lit("not a JSON object"))
    return frames, rejected


def read_frame_lines(lines: DataFrame, layout: str) -> tuple[DataFrame, DataFrame]:
    """One-line frames in the ``bar`` layout (``HEX|TIME``) or the ``epoch`` layout
    (``[DIGITS] HEX``). Kept when the hex is non-empty hex only and the time is
    non-empty."""
    if layout not in ("bar", "epoch"):
        raise ValueError(f"layout must be 'bar' or 'epoch', not {layout!r}")
    pattern, packet, stamp = (_BAR_FRAME, 1, 2) if layout == "bar" else (_EPOCH_FRAME, 2, 1)
    checked = lines.withColumn("reason", refusal(f"frame_{layout}", F.coalesce("line", F.lit(""))))
    part = lambda group: trimmed(F.regexp_extract("line", pattern, group))
    frames = checked.where(F.col("reason").isNull()).select(
        *[c for c in lines.columns if c != "line"], F.lit(layout).alias("layout"), part(stamp).alias("timestamp"), part(packet).alias("packet_data")
    )
    return frames, checked.where(F.col("reason").isNotNull())


# --- decoded measurements -----------------------------------------------------------

def read_measurement_json(lines: DataFrame, ingest_ts: int) -> tuple[DataFrame, DataFrame]:
    """Decoded measurement JSON lines in the measurement shape.

    ``x_acc``-style names become ``x_accel``; a missing or mistyped field is null.
    The ingest time replaces any time in the line, as the replay tool stamps rows
    with the moment they are sent on.
    """
    ok = is_json_object(F.col("line"))
    parsed = lines.where(ok).withColumn("_j", F.from_json("line", MEASUREMENT_JSON_SCHEMA))
    rows = parsed.select(
        *[c for c in lines.columns if c != "line"],
        text_member(F.col("line"), "hub_id").alias("hub_id"),
        text_member(F.col("line"), "tag_id").alias("tag_id"),
        F.col("_j.temperature").alias("temperature"),
        F.col("_j.x_acc").alias("x_accel"),
        F.col("_j.y_acc").alias("y_accel"),
        F.col("_j.z_acc").alias("z_accel"),
        F.col("_j.rssi").alias("rssi"),
        F.lit(ingest_ts).cast("bigint").alias("timestamp"),
    )
    rejected = lines.where(~ok).withColumn("reason", F.lit("not a JSON object"))
    return rows, rejected


def _field(fields: Column, i: int) -> Column:
    return F.try_element_at(fields, F.lit(i))


def read_measurement_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headerless 8-column measurement CSV: hub_id, tag_id, temperature, x, y, z, rssi,
    timestamp. A bare carriage return also ends a record. Duplicates stay.

    Returns the loaded rows (with ``event_date``) and the rejected records.
    """
    passed = [c for c in lines.columns if c != "line"]
    records = lines.select(*passed, F.posexplode(csv_records(F.coalesce("line", F.lit("")))).alias("record_no", "record"))
    checked = records.withColumn("record_no", F.col("record_no") + 1).withColumn("reason", refusal("measurement_csv", F.col("record")))
    fields = F.split("record", ",", -1)
    loaded = checked.where(F.col("reason").isNull()).select(
        _field(fields, 1).alias("hub_id"),
        _field(fields, 2).alias("tag_id"),
        *[double_field(_field(fields, i)).alias(c) for i, c in enumerate(["temperature", "x_accel", "y_accel", "z_accel"], 3)],
        _field(fields, 7).try_cast("int").alias("rssi"),
        _field(fields, 8).try_cast("bigint").alias("timestamp"),
    )
    return loaded.withColumn("event_date", utc_date("timestamp")), checked.where(F.col("reason").isNotNull())


def read_payload_csv(lines: DataFrame, hub_id: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Headerless 5-column payload CSV (timestamp, tag_id, measurements, hci, rssi) as
    pending rows of the hub payload store. The hub is taken from the file name
    unless given."""
    checked = lines.withColumn("reason", refusal("payload_csv", F.coalesce("line", F.lit(""))))
    fields = F.split("line", ",", -1)
    loaded = checked.where(F.col("reason").isNull()).select(
        *[c for c in lines.columns if c != "line"],
        (hub_id if hub_id is not None else hub_from_file_name(F.col("file"))).alias("hub_id"),
        F.lit(0).cast("bigint").alias("batch_id"),
        _field(fields, 1).try_cast("bigint").alias("timestamp"),
        _field(fields, 2).alias("tag_id"),
        _field(fields, 3).alias("measurements"),
        _field(fields, 4).try_cast("int").alias("hci"),
        _field(fields, 5).try_cast("int").alias("rssi"),
    )
    return loaded, checked.where(F.col("reason").isNotNull())
