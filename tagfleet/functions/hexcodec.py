"""Column expressions that decode the tags' hex payloads.

A sensor tag packs four little-endian signed 16-bit words into 16 hex digits:
temperature, then x, y and z acceleration. Everything here is a native Spark
expression so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manufacturer-data marker that identifies the sensor tags among all advertisers.
SENSOR_MARKER = "010003000300"
# Fixed flags field that every sensor frame carries at 1-based positions 27-34.
SENSOR_FLAGS = "15020104"
# A full sensor frame is exactly this many hex characters.
FRAME_HEX_LENGTH = 72

# Conversion constants of the tag firmware: raw temperature counts per degree C and
# its offset, and raw acceleration counts per g.
TEMPERATURE_DIVISOR = 333.87
TEMPERATURE_OFFSET_C = 21.0
ACCEL_COUNTS_PER_G = 2048.0

HEX16_PATTERN = "^[0-9A-Fa-f]{16}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hex16(measurements) -> Column:
    """True when the text is exactly 16 hex digits in either case; null input is false."""
    return F.coalesce(_col(measurements).rlike(HEX16_PATTERN), F.lit(False))


def swap_bytes(hex_text, n_bytes: int) -> Column:
    """Reverse the byte order of ``n_bytes`` bytes written as hex."""
    c = _col(hex_text)
    return F.concat(*[F.substring(c, 2 * i + 1, 2) for i in reversed(range(n_bytes))])


def signed_word_le(hex_text, position: int) -> Column:
    """The signed 16-bit value of the little-endian word at 1-based ``position``."""
    c = _col(hex_text)
    big_endian = swap_bytes(F.substring(c, position, 4), 2)
    unsigned = F.conv(big_endian, 16, 10).cast("int")
    return F.when(unsigned >= 32768, unsigned - 65536).otherwise(unsigned)


def temperature_f(raw: Column) -> Column:
    """Degrees Fahrenheit from the raw temperature word, evaluated in doubles."""
    celsius = raw.cast("double") / F.lit(TEMPERATURE_DIVISOR) + F.lit(TEMPERATURE_OFFSET_C)
    return celsius * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def accel_g(raw: Column) -> Column:
    return raw.cast("double") / F.lit(ACCEL_COUNTS_PER_G)


def sensor_columns(measurements) -> dict[str, Column]:
    """temperature, x_accel, y_accel, z_accel decoded from 16 hex digits.

    The caller validates the text first (``is_hex16``); Spark's ``conv`` reads
    non-hex characters as zero instead of failing.
    """
    m = _col(measurements)
    return {
        "temperature": temperature_f(signed_word_le(m, 1)),
        "x_accel": accel_g(signed_word_le(m, 5)),
        "y_accel": accel_g(signed_word_le(m, 9)),
        "z_accel": accel_g(signed_word_le(m, 13)),
    }


def frame_is_sensor(packet_data) -> Column:
    """The exact layout of a sensor advertising frame: 72 hex characters, the flags
    field at 27-34 and the marker at 43-54 (1-based, either case)."""
    p = F.upper(_col(packet_data))
    return F.coalesce(
        p.rlike(f"^[0-9A-F]{{{FRAME_HEX_LENGTH}}}\\z")
        & (F.substring(p, 27, 8) == F.lit(SENSOR_FLAGS))
        & (F.substring(p, 43, 12) == F.lit(SENSOR_MARKER)),
        F.lit(False),
    )


def frame_tag_id(packet_data) -> Column:
    """Device address of a frame: the bytes at 15-26 in reverse order, lower case."""
    return F.lower(swap_bytes(F.substring(_col(packet_data), 15, 12), 6))


def frame_sensor_hex(packet_data) -> Column:
    return F.substring(_col(packet_data), 55, 16)


def frame_rssi(packet_data) -> Column:
    """Signal strength byte at 71-72; the firmware stores it as ``byte - 256``."""
    return F.conv(F.substring(_col(packet_data), 71, 2), 16, 10).cast("int") - F.lit(256)


def contains_marker(text) -> Column:
    return F.coalesce(F.upper(_col(text)).contains(SENSOR_MARKER), F.lit(False))


def trailing_sensor_hex(value) -> Column:
    """The 16 hex digits after a trailing marker, or null when the value does not end
    in the marker followed by exactly 16 hex digits."""
    found = F.regexp_extract(
        _col(value), f"(?i){SENSOR_MARKER}([0-9a-f]{{16}})\\z", 1
    )
    return F.when(found != "", found)
