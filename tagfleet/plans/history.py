"""History jobs over ``readings`` and ``hubs``: where assets stayed and moved, when they were too
cold, too warm or handled, when hubs fell silent, and which sensors are off.

``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagfleet.functions.timecols import DEFAULT_TZ
from tagfleet.operators import history as hi
from tagfleet.session import read_table


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "readings")


_HOURLY_HUB_SQL = """
means AS (
  SELECT lower(trim(tag_id)) AS tag_id, hub_id, floor(timestamp / 3600)::BIGINT AS hour, avg(rssi) AS mean
  FROM readings
  WHERE hub_id IS NOT NULL AND tag_id IS NOT NULL AND rssi IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY ALL),
placed AS (
  SELECT tag_id, hour, hub_id FROM means
  QUALIFY row_number() OVER (PARTITION BY tag_id, hour ORDER BY mean DESC, hub_id) = 1),
before AS (
  SELECT *, lag(hub_id) OVER (PARTITION BY tag_id ORDER BY hour) AS last_hub FROM placed)"""

TAG_STAYS_SQL = f"""
WITH {_HOURLY_HUB_SQL},
runs AS (
  SELECT *, count(*) FILTER (WHERE last_hub IS DISTINCT FROM hub_id) OVER (PARTITION BY tag_id ORDER BY hour) AS stay FROM before)
SELECT tag_id, hub_id, make_timestamp(min(hour) * 3600000000) AS first_hour,
       make_timestamp(max(hour) * 3600000000) AS last_hour, count(*) AS hours
FROM runs GROUP BY tag_id, hub_id, stay"""


def tag_stays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Follow each asset through the sites: at which hub its tag was, from when until when."""
    return hi.tag_stays(_readings(spark, table_dir))


ASSETS_MOVED_TOGETHER_SQL = f"""
WITH {_HOURLY_HUB_SQL},
moves AS (
  SELECT *, count(*) OVER (PARTITION BY tag_id) AS moves FROM before WHERE last_hub <> hub_id)
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS together, a.moves AS moves_a, b.moves AS moves_b
FROM moves a JOIN moves b ON a.hour = b.hour AND a.last_hub = b.last_hub AND a.hub_id = b.hub_id AND a.tag_id < b.tag_id
GROUP BY ALL HAVING count(*) >= {hi.MIN_TOGETHER}"""


def assets_moved_together(spark: SparkSession, table_dir: str, min_together: int = hi.MIN_TOGETHER) -> DataFrame:
    """Find assets that travel together, such as goods on one pallet."""
    return hi.assets_moved_together(_readings(spark, table_dir), min_together)


TEMPERATURE_EXCURSIONS_SQL = f"""
WITH moments AS (
  SELECT lower(trim(tag_id)) AS tag_id, timestamp, min(temperature) AS coldest, max(temperature) AS warmest,
         min(temperature) < {hi.LOW_TEMPERATURE} OR max(temperature) > {hi.HIGH_TEMPERATURE} AS out
  FROM readings
  WHERE tag_id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
  GROUP BY 1, 2),
runs AS (
  SELECT *, count(*) FILTER (WHERE NOT out) OVER (PARTITION BY tag_id ORDER BY timestamp) AS calm,
         max(timestamp) OVER (PARTITION BY tag_id) AS last
  FROM moments)
SELECT tag_id, min(timestamp) AS started, max(timestamp) AS ended, max(timestamp) - min(timestamp) AS seconds,
       min(coldest) AS coldest, max(warmest) AS warmest, max(timestamp) = any_value(last) AS ongoing
FROM runs WHERE out GROUP BY tag_id, calm"""


def temperature_excursions(
    spark: SparkSession, table_dir: str, low: float = hi.LOW_TEMPERATURE, high: float = hi.HIGH_TEMPERATURE
) -> DataFrame:
    """List every period in which an asset was too cold or too warm."""
    return hi.temperature_excursions(_readings(spark, table_dir), low, high)


HANDLING_PERIODS_SQL = f"""
WITH moments AS (
  SELECT lower(trim(tag_id)) AS tag_id, timestamp, x_accel AS x, y_accel AS y, z_accel AS z FROM readings
  WHERE tag_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(x_accel) AND isfinite(y_accel) AND isfinite(z_accel)
  QUALIFY row_number() OVER (PARTITION BY lower(trim(tag_id)), timestamp ORDER BY seq DESC) = 1),
changes AS (
  SELECT tag_id, timestamp, greatest(abs(x - lag(x) OVER t), abs(y - lag(y) OVER t), abs(z - lag(z) OVER t)) AS change
  FROM moments WINDOW t AS (PARTITION BY tag_id ORDER BY timestamp)),
moves AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY tag_id ORDER BY timestamp) AS pause
  FROM changes WHERE change > {hi.HANDLING_CHANGE}),
periods AS (
  SELECT *, count(*) FILTER (WHERE pause > {hi.HANDLING_GAP}) OVER (PARTITION BY tag_id ORDER BY timestamp) AS period FROM moves)
SELECT tag_id, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS moves, max(change) AS greatest_change
FROM periods GROUP BY tag_id, period"""


def handling_periods(
    spark: SparkSession, table_dir: str, threshold: float = hi.HANDLING_CHANGE, gap: int = hi.HANDLING_GAP
) -> DataFrame:
    """List when each asset was turned or tilted."""
    return hi.handling_periods(_readings(spark, table_dir), threshold, gap)


# Lost time is counted over a calendar of scan days here, unlike in the job.
HUB_OUTAGES_SQL = f"""
WITH h AS (SELECT hub_id, min(tz) AS tz, min(installed_at) AS installed FROM hubs GROUP BY hub_id),
n AS (SELECT max(timestamp) AS now FROM readings),
m AS (
  SELECT DISTINCT r.hub_id, coalesce(h.tz, '{DEFAULT_TZ}') AS tz, r.timestamp
  FROM readings r LEFT JOIN h ON r.hub_id = h.hub_id
  WHERE r.hub_id IS NOT NULL AND r.timestamp IS NOT NULL AND (h.installed IS NULL OR r.timestamp >= epoch(h.installed))),
s AS (
  SELECT hub_id, tz, timestamp AS last_heard, lead(timestamp) OVER (PARTITION BY hub_id ORDER BY timestamp) AS heard_again FROM m),
g AS (
  SELECT s.*, timezone(tz, to_timestamp(last_heard)) AS a, timezone(tz, to_timestamp(coalesce(heard_again, now))) AS b
  FROM s, n WHERE coalesce(heard_again, now) - last_heard > {hi.MIN_LOST_SECONDS}),
d AS (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM g)
SELECT hub_id, last_heard, heard_again,
       sum(greatest(0, epoch(least(b, day + INTERVAL 18 HOUR)) - epoch(greatest(a, day + INTERVAL 8 HOUR))))::BIGINT AS lost_seconds
FROM d WHERE isodow(day) <= 5 GROUP BY ALL HAVING lost_seconds > {hi.MIN_LOST_SECONDS}"""


def hub_outages(spark: SparkSession, table_dir: str, min_lost: int = hi.MIN_LOST_SECONDS, now: int | None = None) -> DataFrame:
    """List when each hub fell silent and how much scan time was lost."""
    return hi.hub_outages(_readings(spark, table_dir), read_table(spark, table_dir, "hubs"), min_lost, now)


SENSOR_BIAS_SQL = f"""
WITH means AS (
  SELECT hub_id, floor(timestamp / 3600) AS hour, lower(trim(tag_id)) AS tag_id, avg(temperature) AS mean
  FROM readings
  WHERE hub_id IS NOT NULL AND tag_id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
  GROUP BY ALL),
around AS (SELECT hub_id, hour, median(mean) AS middle FROM means GROUP BY ALL HAVING count(*) >= {hi.MIN_TAGS_FOR_BIAS})
SELECT tag_id, count(*) AS hours, round(avg(mean - middle), 3) AS bias FROM means JOIN around USING (hub_id, hour) GROUP BY tag_id"""


def sensor_bias(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find miscalibrated sensors: how far each tag reads from the tags around it."""
    return hi.sensor_bias(_readings(spark, table_dir))


TAG_STATE_SQL = """
SELECT lower(trim(tag_id)) AS tag_id, seq, timestamp, hub_id, temperature, x_accel, y_accel, z_accel, rssi, hci
FROM readings WHERE tag_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(trim(tag_id)) ORDER BY timestamp DESC, rssi DESC NULLS LAST, seq DESC) = 1"""
