"""Text expressions: fixed-decimal numbers, display ids and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_decimals(x, places: int) -> Column:
    """``x`` printed with ``places`` decimals as C's ``printf`` does: the exact binary value
    rounded, ties to even, so 2.675 gives 2.67 and 0.0625 gives 0.062.

    Only where ``x * 10**places`` comes out as a tie can its own rounding have decided the
    digit. There the exact error of the product, from the upper and lower half of the bits of
    ``x``, tells on which side the value lies. The result is the double nearest to the
    printed decimal, which ``%f`` prints unchanged. This holds up to 2^52 / 10**places; the
    sign of a negative value that rounds to zero is kept (-0.000) and null stays null.
    """
    x, scale = _col(x), F.lit(float(10**places))
    product = x * scale
    shifted = x * F.lit(134217729.0)  # 2^27 + 1
    upper = shifted - (shifted - x)
    error = (upper * scale - product) + (x - upper) * scale
    tie = F.abs(product - F.rint(product)) == 0.5
    rounded = F.when(tie & (error != 0), F.rint(product + F.signum(error) * 0.25)).otherwise(F.rint(product))
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", rounded / scale))


def display_id(tag_id) -> Column:
    """Tag id in upper case with a space after every 4 characters except at the end."""
    return F.regexp_replace(F.upper(_col(tag_id)), "(.{4})(?!$)", "$1 ")


def normalized_tag(tag_id) -> Column:
    """Tag id as watchlists and surveys compare it: trimmed and lower case."""
    return F.lower(F.trim(_col(tag_id)))


def measurement_csv_line(accel_places: int) -> Column:
    """``hub_id,tag_id,temperature,x,y,z,rssi,timestamp`` with 2 decimals of temperature
    and ``accel_places`` of acceleration; a null field is written empty."""
    fields = [
        F.col("hub_id"),
        F.col("tag_id"),
        fixed_decimals("temperature", 2),
        fixed_decimals("x_accel", accel_places),
        fixed_decimals("y_accel", accel_places),
        fixed_decimals("z_accel", accel_places),
        F.col("rssi").cast("string"),
        F.col("timestamp").cast("string"),
    ]
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])
