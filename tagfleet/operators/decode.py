"""Decoders: advertisements, radio frames and hex warehouse rows to measurements.

All three paths share the column expressions of ``tagfleet.functions.hexcodec``. Each
decoder splits its input into decoded rows and rejected rows with a reason, so bad
input is kept for inspection instead of being decoded silently as zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagfleet.functions import hexcodec as hx
from tagfleet.functions.timecols import DEFAULT_TZ, civil_to_epoch, epoch_of_timestamp, utc_date

MANUFACTURER_ADTYPE = 255
# A reading is dropped when its signal is weaker than this (dBm); equal stays.
DEFAULT_MIN_RSSI = -500


def _decoded(measurements: Column) -> list[Column]:
    return [c.alias(n) for n, c in hx.sensor_columns(measurements).items()]


# --- warehouse hex rows -------------------------------------------------------------

def decode_hex_table(hex_rows: DataFrame) -> DataFrame:
    """Decoded measurement rows for every hex row whose measurements are 16 hex digits.

    ``event_date`` is the UTC date of the reading, the partition column of the
    decoded table.
    """
    valid = hex_rows.where(hx.is_hex16("measurements"))
    return valid.select(
        "seq",
        "hub_id",
        F.lower("tag_id").alias("tag_id"),
        *_decoded(F.col("measurements")),
        "rssi",
        "hci",
        "timestamp",
        utc_date("timestamp").alias("event_date"),
    )


def rejected_hex_rows(hex_rows: DataFrame) -> DataFrame:
    """Hex rows the decoder refuses, with the reason."""
    m = F.col("measurements")
    reason = (
        F.when(m.isNull(), "null measurements")
        .when(F.length(m) != 16, "measurements not 16 characters")
        .otherwise("measurements not hex")
    )
    return hex_rows.where(~hx.is_hex16("measurements")).withColumn("reason", reason)


# --- scanner advertisements ---------------------------------------------------------

def filter_signal(df: DataFrame, min_rssi: int = DEFAULT_MIN_RSSI) -> DataFrame:
    """Drop distant devices; a reading equal to the threshold stays."""
    return df.where(F.col("rssi") >= F.lit(min_rssi))


def manufacturer_value(scan_data: Column | str = "scan_data") -> Column:
    """Value of the last manufacturer-data entry (type 255), null when there is none."""
    sd = F.col(scan_data) if isinstance(scan_data, str) else scan_data
    entries = F.filter(sd, lambda e: e["adtype"] == F.lit(MANUFACTURER_ADTYPE))
    return F.try_element_at(entries, F.lit(-1))["value"]


def extract_packets(adverts: DataFrame) -> DataFrame:
    """Cut each advertisement to a packet: address without colons, whole-second time
    and its last manufacturer data. Adverts without manufacturer data are dropped."""
    return (
        adverts.select(
            "seq",
            "hub_id",
            F.lower(F.translate("addr", ":", "")).alias("tag_id"),
            "rssi",
            "hci",
            epoch_of_timestamp("received_at").alias("timestamp"),
            manufacturer_value().alias("mfr_data"),
        ).where(F.col("mfr_data").isNotNull())
    )


def filter_sensor_packets(packets: DataFrame, column: str = "mfr_data") -> DataFrame:
    """Keep packets whose data contain the sensor marker anywhere, in either case."""
    return packets.where(hx.contains_marker(column))


def reduce_to_payloads(packets: DataFrame) -> DataFrame:
    """Pending payload rows: the last 16 characters of the data, unchecked."""
    return packets.select(
        "seq",
        "hub_id",
        F.lit(0).cast("bigint").alias("batch_id"),
        "timestamp",
        "tag_id",
        F.substring("mfr_data", -16, 16).alias("measurements"),
        "hci",
        "rssi",
    )


def decode_packets(packets: DataFrame) -> DataFrame:
    """Measurements from packets whose data end in the marker plus 16 hex digits."""
    sensor = hx.trailing_sensor_hex("mfr_data")
    with_hex = packets.withColumn("_sensor", sensor).where(F.col("_sensor").isNotNull())
    return with_hex.select(
        "seq", "hub_id", "tag_id", *_decoded(F.col("_sensor")), "rssi", "hci", "timestamp"
    )


def decode_adverts(adverts: DataFrame, min_rssi: int = DEFAULT_MIN_RSSI) -> DataFrame:
    """Advertisements to decoded measurements: signal filter, packet cut, decode."""
    return decode_packets(extract_packets(filter_signal(adverts, min_rssi)))


# --- radio frames -------------------------------------------------------------------

def decode_frames(frames: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Measurements from frames with the exact sensor layout.

    ``frames`` has ``timestamp`` (hub-local text) and ``packet_data``; other columns
    pass through. The time is read as civil time in ``tz`` and stored as epoch
    seconds, null when it cannot be read.
    """
    p = F.col("packet_data")
    civil = (F.col("timestamp")).try_cast("timestamp_ntz")
    passthrough = [c for c in frames.columns if c not in ("timestamp", "packet_data")]
    return frames.where(hx.frame_is_sensor(p)).select(
        *passthrough,
        hx.frame_tag_id(p).alias("tag_id"),
        *_decoded(hx.frame_sensor_hex(p)),
        hx.frame_rssi(p).alias("rssi"),
        civil_to_epoch(civil, tz).alias("timestamp"),
    )


def frame_reject_reason(packet_data: Column) -> Column:
    """Why a frame does not have the sensor layout, null when it does."""
    p = F.upper(packet_data)
    return (
        F.when(packet_data.isNull(), "no packet_data")
        .when(~p.rlike("^[0-9A-F]*\\z"), "packet_data not hex")
        .when(F.length(p) != hx.FRAME_HEX_LENGTH, "packet_data not 72 characters")
        .when(F.substring(p, 27, 8) != hx.SENSOR_FLAGS, "flags field missing")
        .when(F.substring(p, 43, 12) != hx.SENSOR_MARKER, "sensor marker missing")
    )
