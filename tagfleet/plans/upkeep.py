"""Upkeep jobs: archive and restore, backfill, merged broadcasts, hourly summaries, surveys and
hub coverage, over ``readings``, ``dump_lines``, ``surveys`` and ``hubs``.

``*_SQL`` constants state the same results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.hexcodec import contains_marker
from tagfleet.functions.text import fixed_decimals
from tagfleet.functions.timecols import DEFAULT_TZ, utc_date
from tagfleet.operators import decode as dec
from tagfleet.operators import proximity as px
from tagfleet.operators import upkeep as up
from tagfleet.plans import ingest, survey
from tagfleet.session import raise_unless_absent, read_table, run_dir, scratch_dir
from tagfleet.sinks import writers
from tagfleet.sources import captures, records

ARCHIVE_SCHEMA = (
    "hub_id string, tag_id string, temperature double, x_accel double, y_accel double, z_accel double, rssi int, timestamp bigint"
)
# Quotes are doubled inside quoted fields, and only \n ends a record, so text keeps its line breaks.
CSV_FORMAT = {
    "escape": '"', "lineSep": "\n", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# Files with line breaks inside fields are read whole by one task each.
ARCHIVE_FILE_ROWS = 500_000


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "readings")


# --- archive -----------------------------------------------------------------------------------

def write_archive(m: DataFrame, path: str) -> None:
    """Readings as headerless CSV files below ``year=/month=/day=`` of their UTC date, with 2
    decimals of temperature and 3 of acceleration. Rows without a time lie in a folder of
    their own."""
    day = utc_date("timestamp")
    lines = m.select(
        "hub_id", "tag_id", fixed_decimals("temperature", 2).alias("temperature"),
        *[fixed_decimals(c, 3).alias(c) for c in ("x_accel", "y_accel", "z_accel")], "rssi", "timestamp",
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
    )
    sorted_lines = lines.sortWithinPartitions("year", "month", "day")
    writer = sorted_lines.write.partitionBy("year", "month", "day").options(**CSV_FORMAT, quoteAll=False)
    writer.option("maxRecordsPerFile", ARCHIVE_FILE_ROWS).csv(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files in the folder tree ``path``. A file that breaks the format stops the job."""
    reader = spark.read.schema(ARCHIVE_SCHEMA).options(**CSV_FORMAT, multiLine=True, recursiveFileLookup=True, mode="FAILFAST")
    return reader.csv(path)


RESTORE_ARCHIVE_SQL = """
SELECT nullif(hub_id, '') AS hub_id, nullif(tag_id, '') AS tag_id, printf('%.2f', temperature)::DOUBLE AS temperature,
       printf('%.3f', x_accel)::DOUBLE AS x_accel, printf('%.3f', y_accel)::DOUBLE AS y_accel,
       printf('%.3f', z_accel)::DOUBLE AS z_accel, rssi, timestamp
FROM readings"""


def restore_archive(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the readings as dated CSV files, then rebuild the measurement table from every
    file in the archive and put it in place of the old one, as a new table version."""
    out_dir = run_dir(spark, out_dir, "archive")
    archive = os.path.join(out_dir, "archive")
    write_archive(_readings(spark, table_dir), archive)
    restored = read_archive(spark, archive)
    return spark.read.parquet(writers.write_table_version(restored, os.path.join(out_dir, "readings")))


# --- lost measurements ----------------------------------------------------------------------------

BACKFILL_FROM_CAPTURES_SQL = f"""
WITH {ingest.FRAMES_OF_DUMPS_SQL},
p AS (
  SELECT f.*, split_part(file, '/', 2) AS hub, upper(packet_data) AS p FROM frames f),
t AS (
  SELECT *, coalesce((SELECT min(tz) FROM hubs h WHERE h.hub_id = hub), '{DEFAULT_TZ}') AS tz, timestamp::TIMESTAMP AS civil FROM p),
u AS (SELECT *, floor(epoch(timezone(tz, civil)))::BIGINT AS later FROM t),
d AS (
  SELECT file, line_no, hub AS hub_id, {ingest.frame_tag_sql('p')} AS tag_id, {ingest.decoded_sql('substr(p, 55, 16)')},
         ('0x' || substr(p, 71, 2))::INTEGER - 256 AS rssi,
         CASE WHEN timezone(tz, to_timestamp(later - 3600)) = date_trunc('second', civil) THEN later - 3600 ELSE later END AS timestamp
  FROM u WHERE regexp_full_match(p, '[0-9A-F]{{72}}') AND substr(p, 27, 8) = '15020104' AND substr(p, 43, 12) = '010003000300')
SELECT * FROM d
WHERE NOT EXISTS (
  SELECT 1 FROM readings r WHERE r.hub_id = d.hub_id AND r.timestamp = d.timestamp AND lower(trim(r.tag_id)) = d.tag_id)"""


def backfill_from_captures(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the hubs' raw capture files and append what the measurement table lacks to
    ``recovered`` below ``out_dir``, which belongs to the table. Sensor frames that break the
    layout go to ``quarantine``. A later run with the same ``out_dir`` adds only what is new;
    the rows added are returned."""
    store = out_dir or scratch_dir(spark, "backfill")
    this_run = run_dir(spark, out_dir, "backfill-run")
    frames = captures.reassemble_frames(read_table(spark, table_dir, "dump_lines"))
    frames = ingest.written_once(frames.where(contains_marker("packet_data")), os.path.join(this_run, "frames"))
    reason = dec.frame_reject_reason(F.col("packet_data"))
    frames.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.parquet(os.path.join(this_run, "quarantine"))
    placed = frames.withColumn("hub_id", records.hub_from_path_segment(F.col("file")))
    found = up.captured_measurements(placed, read_table(spark, table_dir, "hubs")).select("file", "line_no", *ingest.MEASUREMENT_COLUMNS)
    lost = up.missing_from(found, _readings(spark, table_dir))
    recovered = os.path.join(store, "recovered")
    try:
        earlier = spark.read.schema(lost.schema).parquet(recovered)
        lost = lost.join(earlier.select("file", "line_no"), ["file", "line_no"], "left_anti").select(*lost.columns)
    except AnalysisException as error:
        raise_unless_absent(error)
    added = ingest.written_once(lost, os.path.join(this_run, "added"))
    added.write.mode("append").parquet(recovered)
    return added.select("file", "line_no", *ingest.MEASUREMENT_COLUMNS)


# --- broadcasts -------------------------------------------------------------------------------------

MERGE_BROADCASTS_SQL = """
SELECT lower(trim(tag_id)) AS tag_id, timestamp, temperature, x_accel, y_accel, z_accel, count(*) AS copies,
       coalesce(list_sort(list(DISTINCT hub_id) FILTER (WHERE hub_id IS NOT NULL)), []) AS hubs, max(rssi) AS rssi,
       first(hub_id ORDER BY rssi DESC NULLS LAST, hub_id NULLS LAST) AS nearest_hub
FROM readings GROUP BY 1, 2, 3, 4, 5, 6"""


def merge_broadcasts(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the clean broadcast table, partitioned by UTC date: one row per tag broadcast."""
    merged = up.merge_broadcasts(_readings(spark, table_dir))
    path = os.path.join(run_dir(spark, out_dir, "broadcasts"), "broadcasts")
    dated = merged.withColumn("event_date", utc_date("timestamp"))
    writers.write_partitioned_table(dated, path)
    return spark.read.schema(dated.schema).parquet(path).select(*merged.columns)


# --- old readings -------------------------------------------------------------------------------------

DOWNSAMPLE_HISTORY_SQL = f"""
WITH n AS (SELECT max(timestamp) - {up.DEFAULT_KEEP_DAYS * 86400} AS cut FROM readings),
r AS (
  SELECT *, (floor(timestamp / 3600) * 3600)::BIGINT AS hour, CASE WHEN NOT isnan(temperature) THEN temperature END AS t,
         CASE WHEN NOT isnan(z_accel) THEN z_accel END AS z
  FROM readings)
SELECT hub_id, lower(trim(tag_id)) AS tag_id, hour, count(*) AS readings, avg(t) AS mean_temperature, min(t) AS coldest,
       max(t) AS warmest, avg(rssi) AS mean_rssi, min(z) AS lowest_z, max(z) AS highest_z
FROM r, n WHERE hour + 3600 <= cut GROUP BY 1, 2, 3"""


def downsample_history(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, keep_days: int = up.DEFAULT_KEEP_DAYS, now: int | None = None
) -> DataFrame:
    """Replace readings in hours that ended ``keep_days`` before ``now`` (by default the newest
    reading) with hourly summaries, and return the summaries.

    ``out_dir`` keeps versions of both tables: ``summaries`` and ``readings``, those that stay.
    A run takes the latest version and the readings that arrived since (by ``seq``), merges
    late ones into stored summaries and writes the next version. A version counts only once
    its last part, ``state``, is written, so a run stopped in between loses and doubles
    nothing.
    """
    store = out_dir or scratch_dir(spark, "downsample")
    arrived = _readings(spark, table_dir)
    if now is None:
        now = arrived.agg(F.max("timestamp")).first()[0] or 0
    version, last_seq = 0, None
    try:
        states = spark.read.option("basePath", store).schema("last_seq bigint, version int").parquet(os.path.join(store, "version=*", "state"))
        version, last_seq = states.orderBy(F.desc("version")).select("version", "last_seq").first()
    except AnalysisException as error:
        raise_unless_absent(error)
    part = lambda number, name: os.path.join(store, f"version={number}", name)
    if last_seq is not None:
        arrived = arrived.where(F.col("seq") > last_seq)
    readings = arrived if not version else arrived.unionByName(spark.read.parquet(part(version, "readings")))
    old = F.coalesce(up.hour_of(F.col("timestamp")) + 3600 <= now - keep_days * 86400, F.lit(False))
    summaries = up.summarise_hours(readings.where(old))
    if version:
        summaries = up.merge_summaries(summaries.unionByName(spark.read.parquet(part(version, "summaries"))))
    summaries.write.mode("overwrite").parquet(part(version + 1, "summaries"))
    readings.where(~old).write.mode("overwrite").parquet(part(version + 1, "readings"))
    newest = arrived.agg(F.coalesce(F.max("seq"), F.lit(last_seq).cast("bigint")).alias("last_seq"))
    newest.write.mode("overwrite").parquet(part(version + 1, "state"))
    return up.summary_report(spark.read.parquet(part(version + 1, "summaries")))


# --- surveys and coverage ---------------------------------------------------------------------------------

REFRESH_WATCHLIST_SQL = f"""
WITH now AS (SELECT max(taken_at) + {px.DEFAULT_MAX_AGE} AS t FROM surveys),
latest AS (SELECT hub_id, max(taken_at) AS taken_at FROM surveys GROUP BY hub_id),
fresh AS (SELECT latest.* FROM latest, now WHERE t - taken_at <= {px.DEFAULT_MAX_AGE}),
renewed AS (
  SELECT hub_id, lower(trim(tag_id)) AS tag_id, floor(avg(rssi))::BIGINT AS avg_rssi, any_value(t) AS taken_at
  FROM readings, now
  WHERE timestamp >= t - {survey.SURVEY_SECONDS} AND timestamp < t AND hub_id IS NOT NULL AND tag_id IS NOT NULL
    AND rssi IS NOT NULL AND hub_id NOT IN (SELECT hub_id FROM fresh)
  GROUP BY 1, 2),
store AS (
  SELECT hub_id, tag_id, max(avg_rssi) AS avg_rssi, taken_at FROM surveys JOIN fresh USING (hub_id, taken_at)
  WHERE avg_rssi IS NOT NULL GROUP BY ALL
  UNION ALL SELECT * FROM renewed)
SELECT hub_id, tag_id, row_number() OVER (PARTITION BY hub_id ORDER BY avg_rssi DESC, tag_id)::INTEGER AS rank, avg_rssi, taken_at
FROM store QUALIFY rank <= {survey.NEAREST_N}"""


def refresh_watchlist(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, now: int | None = None, seconds: int = survey.SURVEY_SECONDS,
    n: int = survey.NEAREST_N, max_age: int = px.DEFAULT_MAX_AGE,
) -> DataFrame:
    """Choose the ``n`` nearest tags to watch at each hub, renewing surveys older than
    ``max_age`` first. The renewed survey table is written as ``surveys.parquet``, and the tags
    are chosen from it as read back."""
    if n <= 0:
        raise ValueError("n must be positive")
    now = survey.freshness_now(spark, table_dir) if now is None else now
    path = os.path.join(run_dir(spark, out_dir, "watchlist"), "surveys.parquet")
    up.renewed_surveys(survey.stored_surveys(spark, table_dir), _readings(spark, table_dir), now, seconds, max_age).write.parquet(path)
    store = spark.read.parquet(path)
    taken = store.groupBy("hub_id").agg(F.max("taken_at").alias("taken_at"))
    return px.nearest_tags(store, n).join(taken, "hub_id").select("hub_id", "tag_id", "rank", "avg_rssi", "taken_at")


def hub_cover(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find which hubs the fleet could do without: those not listed."""
    return up.hub_cover(_readings(spark, table_dir))
