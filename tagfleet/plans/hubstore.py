"""Jobs over the hubs' payload store (``payloads``) and delivery results (``acks``).

The batching jobs cut batches of ``size`` rows, 20,000 unless told otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.timecols import DEFAULT_TZ
from tagfleet.operators import batching as bat
from tagfleet.operators import reports as rep
from tagfleet.session import read_table, run_dir, scratch_dir
from tagfleet.sinks import writers

TZ = DEFAULT_TZ
LATEST_ROWS = 20
PREVIEW_ROWS = 1


def _payloads(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "payloads")


_SIZE_SQL = f"size AS (SELECT {bat.DEFAULT_BATCH_SIZE} AS s)"

BATCH_INVENTORY_SQL = "SELECT hub_id, batch_id, count(*) AS rows FROM payloads GROUP BY hub_id, batch_id"


def batch_inventory(spark: SparkSession, table_dir: str) -> DataFrame:
    return bat.batch_inventory(_payloads(spark, table_dir))


BATCH_BACKLOG_SQL = f"""
WITH {_SIZE_SQL},
p AS (SELECT hub_id, count(*) FILTER (WHERE batch_id = 0) AS pending FROM payloads GROUP BY hub_id)
SELECT hub_id, pending, pending > s AS due, CASE WHEN pending <= s THEN s - pending END AS shortfall
FROM p, size
"""


def batch_backlog(spark: SparkSession, table_dir: str, size: int = bat.DEFAULT_BATCH_SIZE) -> DataFrame:
    return bat.batch_backlog(_payloads(spark, table_dir), size)


LATEST_READINGS_SQL = f"""
SELECT seq, hub_id, batch_id,
       strftime(timezone('{TZ}', to_timestamp(timestamp)), '%Y-%m-%d %H:%M:%S') AS human_time,
       timestamp, tag_id, measurements, hci, rssi
FROM payloads ORDER BY timestamp DESC NULLS LAST, seq DESC LIMIT {LATEST_ROWS}
"""


def latest_readings(spark: SparkSession, table_dir: str, n: int = LATEST_ROWS, tz: str = TZ) -> DataFrame:
    return rep.latest_rows(_payloads(spark, table_dir), n, tz)


PREVIEW_ROWS_SQL = f"SELECT * FROM payloads ORDER BY seq LIMIT {PREVIEW_ROWS}"


def preview_rows(spark: SparkSession, table_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    return rep.preview_rows(_payloads(spark, table_dir), n)


OLDEST_UNSENT_BATCH_SQL = """
SELECT p.* FROM payloads p
JOIN (SELECT hub_id, min(batch_id) AS b FROM payloads WHERE batch_id > 0 GROUP BY hub_id) o
  ON p.hub_id = o.hub_id AND p.batch_id = o.b
"""


def oldest_unsent_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    return bat.oldest_unsent_batch(_payloads(spark, table_dir))


RELEASE_BATCHES_SQL = (
    "SELECT seq, hub_id, 0::BIGINT AS batch_id, timestamp, tag_id, measurements, hci, rssi FROM payloads"
)


def release_batches(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row back to pending, written as a new version of the store."""
    released = bat.release_batches(_payloads(spark, table_dir))
    version = writers.write_table_version(released, out_dir or scratch_dir(spark, "payloads"))
    return spark.read.parquet(version)


_ASSIGNED_SQL = f"""WITH {_SIZE_SQL},
stats AS (SELECT hub_id, max(batch_id) AS mx, count(*) FILTER (WHERE batch_id = 0) AS n FROM payloads GROUP BY hub_id),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.hub_id ORDER BY timestamp ASC NULLS FIRST, seq) AS r
  FROM payloads p WHERE batch_id = 0),
cut AS (
  SELECT r.seq, r.hub_id,
    CASE WHEN (r.r - 1) // s < (CASE WHEN n > s THEN (n - 1) // s ELSE 0 END)
         THEN mx + (r.r - 1) // s + 1 ELSE 0 END AS batch_id,
    r.timestamp, r.tag_id, r.measurements, r.hci, r.rssi
  FROM ranked r JOIN stats USING (hub_id), size),
assigned AS (
  SELECT seq, hub_id, batch_id, timestamp, tag_id, measurements, hci, rssi FROM payloads WHERE batch_id <> 0
  UNION ALL SELECT * FROM cut)"""

ASSIGN_BATCHES_SQL = _ASSIGNED_SQL + "\nSELECT * FROM assigned"


def assign_batches(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, size: int = bat.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Cut due batches and write the store back with the new batch ids."""
    assigned = bat.assign_batches(_payloads(spark, table_dir), size)
    version = writers.write_table_version(assigned, out_dir or scratch_dir(spark, "payloads"))
    return spark.read.parquet(version)


PUBLISH_PENDING_BATCHES_SQL = _ASSIGNED_SQL + """,
acked AS (SELECT DISTINCT hub_id, batch_id FROM acks WHERE lower(status) = 'ok'),
open AS (
  SELECT a.* FROM assigned a
  WHERE a.batch_id > 0 AND NOT EXISTS (SELECT 1 FROM acked k WHERE k.hub_id = a.hub_id AND k.batch_id = a.batch_id)),
lined AS (
  SELECT hub_id, batch_id, tag_id, seq,
    concat_ws(',', coalesce(timestamp::VARCHAR, ''),
      CASE WHEN lag(tag_id) OVER w IS NOT DISTINCT FROM tag_id AND row_number() OVER w > 1 THEN ''
           ELSE coalesce(tag_id, '') END,
      coalesce(measurements, ''), coalesce(hci::VARCHAR, ''), coalesce(rssi::VARCHAR, '')) AS line
  FROM open
  WINDOW w AS (PARTITION BY hub_id, batch_id ORDER BY tag_id ASC NULLS FIRST, seq))
SELECT hub_id, batch_id, count(*) AS rows,
  string_agg(line, chr(10) ORDER BY tag_id ASC NULLS FIRST, seq) AS body,
  to_base64(encode(string_agg(line, chr(10) ORDER BY tag_id ASC NULLS FIRST, seq))) AS data
FROM lined GROUP BY hub_id, batch_id
"""


def publish_pending_batches(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, size: int = bat.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Cut due batches, compact every unacknowledged batch into a message and write
    the store back without the acknowledged rows.

    Returns the messages; each is also written with its ``hub_id`` attribute.
    """
    _, store = bat.publish_pending_batches(
        _payloads(spark, table_dir), read_table(spark, table_dir, "acks"), size
    )
    out_dir = run_dir(spark, out_dir, "publish")
    # The messages are compacted from the store version as written, so the batches
    # are cut once.
    version = writers.write_table_version(store, os.path.join(out_dir, "payloads"))
    messages = bat.batch_messages(spark.read.parquet(version))
    outbox = os.path.join(out_dir, "outbox")
    messages.select(
        "hub_id", "batch_id", "rows", "body", "data",
        F.create_map(F.lit("hub_id"), F.col("hub_id")).alias("attributes"),
    ).write.mode("append").parquet(outbox)
    return spark.read.parquet(outbox).select("hub_id", "batch_id", "rows", "body", "data")


STREAM_COUNT_BATCHES_SQL = f"""
WITH {_SIZE_SQL},
r AS (
  SELECT hub_id, seq, row_number() OVER (PARTITION BY hub_id ORDER BY seq) AS n, count(*) OVER (PARTITION BY hub_id) AS total
  FROM payloads WHERE batch_id = 0)
SELECT hub_id, seq, (n - 1) // s + 1 AS batch_no FROM r, size WHERE (n - 1) // s + 1 <= (total - 1) // s
"""
