"""Ingest jobs: scanner advertisements, capture dumps, hub text files and delivered
messages, each turned into measurements, frames, payload rows or warehouse rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.text import measurement_csv_line
from tagfleet.functions.timecols import DEFAULT_TZ, epoch_of_timestamp
from tagfleet.operators import batching as bat
from tagfleet.operators import decode as dec
from tagfleet.session import read_table, run_dir
from tagfleet.sinks import writers
from tagfleet.sinks.writers import Sink
from tagfleet.sources import captures, envelopes, records

TZ = DEFAULT_TZ
# Upload and ingest time stamped on the exported bundles: 2026-11-16 00:00 UTC, the
# Monday after the readings end.
UPLOAD_TS = 1794787200
SCAN_SECONDS = 100
BUNDLE_ROWS = bat.DEFAULT_BUNDLE_SIZE
INSERT_ROWS = 10000

MEASUREMENT_COLUMNS = ["hub_id", "tag_id", "temperature", "x_accel", "y_accel", "z_accel", "rssi", "timestamp"]


def _lines(spark: SparkSession, table_dir: str, *kinds: str) -> DataFrame:
    rl = read_table(spark, table_dir, "record_lines")
    return rl.where(F.col("kind").isin(*kinds)).select("file", "line_no", "line")


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later uses don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- advertisements -----------------------------------------------------------------

def collector_measurements(adverts: DataFrame, min_rssi: int = dec.DEFAULT_MIN_RSSI) -> DataFrame:
    """Advertisements decoded as the hub collector does, with the daily CSV line."""
    return dec.decode_adverts(adverts, min_rssi).withColumn("csv_line", measurement_csv_line(3)).select(
        "seq", *MEASUREMENT_COLUMNS[:-2], "rssi", "timestamp", "csv_line"
    )


def collector_to_daily_csv(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, min_rssi: int = dec.DEFAULT_MIN_RSSI, upload_ts: int = UPLOAD_TS
) -> DataFrame:
    """Decode scanner advertisements and write them as headerless daily CSV bundles
    under the upload date; nothing is written for empty input."""
    rows = collector_measurements(read_table(spark, table_dir, "adverts"), min_rssi)
    out_dir = run_dir(spark, out_dir, "daily-csv")
    rows = written_once(rows, os.path.join(out_dir, "decoded"))
    writers.write_daily_csv(rows, out_dir, upload_ts)
    return rows


def sniffed_payloads(adverts: DataFrame, bundle_rows: int = BUNDLE_ROWS) -> DataFrame:
    """Sensor adverts cut to payload rows; only full bundles of ``bundle_rows`` per
    radio, counted in arrival order, are stored."""
    packets = dec.filter_sensor_packets(dec.extract_packets(adverts))
    payloads = dec.reduce_to_payloads(packets)
    bundled = bat.bundle_by_count(payloads, ["hub_id", "hci"], ["seq"], bundle_rows, keep_tail=False)
    return bundled.select(*bat.PAYLOAD_COLUMNS)


def sniff_to_payload_store(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the full bundles of sniffed sensor payloads to the store as pending."""
    rows = sniffed_payloads(read_table(spark, table_dir, "adverts"))
    path = os.path.join(run_dir(spark, out_dir, "payload-store"), "payloads")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def discovery_rate(spark: SparkSession, table_dir: str, scan_seconds: int = SCAN_SECONDS) -> DataFrame:
    """Per hub radio and scan period: adverts, distinct devices, discoveries per second."""
    adverts = read_table(spark, table_dir, "adverts")
    epoch = epoch_of_timestamp("received_at")
    period = (epoch - F.pmod(epoch, F.lit(scan_seconds))).alias("period_start")
    grouped = adverts.groupBy("hub_id", "hci", period).agg(
        F.count(F.lit(1)).alias("discoveries"), F.count_distinct("addr").alias("devices")
    )
    rate = ((F.col("discoveries") - F.pmod("discoveries", F.lit(scan_seconds - 1))) / F.lit(scan_seconds - 1)).cast("bigint")
    return grouped.withColumn("rate", rate)


# --- capture dumps and frame files ----------------------------------------------------

def capture_to_frames(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reassemble capture text into frames, keep sensor frames and write them as JSON
    lines with ``timestamp`` and ``packet_data``."""
    frames = captures.capture_to_frames(read_table(spark, table_dir, "dump_lines"))
    path = os.path.join(run_dir(spark, out_dir, "frames"), "frames")
    frames.write.mode("append").parquet(path + "-table")
    kept = spark.read.parquet(path + "-table")
    writers.write_json_lines(kept.select("timestamp", "packet_data"), path)
    return kept


def read_frame_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    bar, _ = records.read_frame_lines(_lines(spark, table_dir, "frame_bar"), "bar")
    epoch, _ = records.read_frame_lines(_lines(spark, table_dir, "frame_epoch"), "epoch")
    return bar.unionByName(epoch)


def frame_measurements(lines: DataFrame, tz: str = TZ) -> tuple[DataFrame, DataFrame]:
    """JSON frame lines decoded to measurements with the weekly CSV line, and the
    refused lines with a reason."""
    frames, not_json = records.read_frame_json(lines)
    with_hub = frames.withColumn("hub_id", records.hub_from_path_segment(F.col("file")))
    decoded = dec.decode_frames(with_hub, tz).withColumn("csv_line", measurement_csv_line(5))
    rows = decoded.select("file", "line_no", *MEASUREMENT_COLUMNS, "csv_line")
    bad_layout = frames.withColumn("reason", dec.frame_reject_reason(F.col("packet_data"))).where(
        F.col("reason").isNotNull()
    ).select("file", "line_no", F.to_json(F.struct("timestamp", "packet_data")).alias("line"), "reason")
    return rows, not_json.unionByName(bad_layout)


def upload_weekly_bundles(rows: DataFrame, sinks: Sequence[Sink]) -> None:
    """Bundle rows per hub in line order and send every bundle to every sink."""
    bundled = bat.bundle_by_count(rows, ["hub_id"], ["file", "line_no"], BUNDLE_ROWS, keep_tail=True)
    ordered = bundled.repartition("hub_id", "bundle").sortWithinPartitions("hub_id", "bundle", "file", "line_no")
    writers.write_fanout(ordered, sinks)


def weekly_csv_sink(root: str, upload_ts: int, mode: str = "append") -> Sink:
    """A sink writing one CSV file per bundle under ``root/%Y/%m/%W/hub_id=<hub>``."""

    def sink(df: DataFrame) -> None:
        writers.write_weekly_csv(df, root, upload_ts, bundle_rows=BUNDLE_ROWS, partition_by="hub_id", mode=mode)

    return sink


def frames_to_weekly_csv(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, n_sinks: int = 2, upload_ts: int = UPLOAD_TS
) -> DataFrame:
    """Decode JSON frame lines, quarantine refused lines and upload bundles of 100
    rows per hub as weekly CSV to every sink (here ``n_sinks`` folders)."""
    rows, refused = frame_measurements(_lines(spark, table_dir, "frame_json"))
    out_dir = run_dir(spark, out_dir, "weekly-csv")
    rows = written_once(rows, os.path.join(out_dir, "decoded"))
    refused.write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    sinks = [weekly_csv_sink(os.path.join(out_dir, f"sink{i}"), upload_ts) for i in range(n_sinks)]
    upload_weekly_bundles(rows, sinks)
    return rows


# --- decoded measurement and payload files -------------------------------------------

def replay_measurement_json(spark: SparkSession, table_dir: str, out_dir: str | None = None, ingest_ts: int = UPLOAD_TS) -> DataFrame:
    """Replay measurement JSON lines stamped with the ingest time and write them as
    daily CSV under the upload date."""
    rows, refused = records.read_measurement_json(_lines(spark, table_dir, "measurement_json"), ingest_ts)
    out_dir = run_dir(spark, out_dir, "replay")
    rows = written_once(rows, os.path.join(out_dir, "decoded"))
    refused.write.parquet(os.path.join(out_dir, "rejected"))
    writers.write_daily_csv(rows.withColumn("csv_line", measurement_csv_line(3)), out_dir, ingest_ts)
    return rows


def load_measurement_csv(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append 8-column CSV bundles to the measurement table by ``event_date`` and
    keep the rejected records beside it."""
    loaded, rejected = records.read_measurement_csv(_lines(spark, table_dir, "measurement_csv"))
    out_dir = run_dir(spark, out_dir, "measurement-csv")
    writers.write_partitioned_table(loaded, os.path.join(out_dir, "readings"))
    rejected.write.mode("append").parquet(os.path.join(out_dir, "rejected"))
    return spark.read.schema(loaded.schema).parquet(os.path.join(out_dir, "readings")).select(*MEASUREMENT_COLUMNS, "event_date")


def load_payload_csv(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append 5-column payload CSV lines to the store as pending; rejected lines are
    kept for the report."""
    loaded, rejected = records.read_payload_csv(_lines(spark, table_dir, "payload_csv"))
    out_dir = run_dir(spark, out_dir, "payload-csv")
    loaded.write.mode("append").parquet(os.path.join(out_dir, "payloads"))
    rejected.write.mode("append").parquet(os.path.join(out_dir, "rejected"))
    return spark.read.parquet(os.path.join(out_dir, "payloads"))


def rejected_rows(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """List every record of the text files that the readers refuse, with the reason, and count
    them per kind of file and reason in ``counts``."""
    rejected = records.rejected_rows(read_table(spark, table_dir, "record_lines"))
    out_dir = run_dir(spark, out_dir, "rejected")
    rejected = written_once(rejected, os.path.join(out_dir, "records"))
    rejected.groupBy("kind", "reason").count().coalesce(1).write.parquet(os.path.join(out_dir, "counts"))
    return rejected


# --- delivered messages ---------------------------------------------------------------

def drain_to_warehouse(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack and expand every delivery, append the rows to the hex warehouse table
    in inserts of at most 10,000 rows and quarantine refused messages."""
    rows, rejected = envelopes.drain_envelopes(read_table(spark, table_dir, "envelopes"))
    out_dir = run_dir(spark, out_dir, "drain")
    writers.write_chunked(rows, os.path.join(out_dir, "hex_readings"), INSERT_ROWS)
    rejected.write.mode("append").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "hex_readings"))


# --- the same results stated in DuckDB SQL ------------------------------------

def _word_sql(hex_expr: str, pos: int) -> str:
    """Signed little-endian 16-bit word at 1-based ``pos`` of a hex expression."""
    raw = f"('0x' || substr({hex_expr}, {pos + 2}, 2) || substr({hex_expr}, {pos}, 2))::INTEGER"
    return f"(CASE WHEN {raw} >= 32768 THEN {raw} - 65536 ELSE {raw} END)"


def decoded_sql(hex_expr: str) -> str:
    return (
        f"((({_word_sql(hex_expr, 1)} / 333.87::DOUBLE + 21) * 9 / 5) + 32) AS temperature, "
        f"{_word_sql(hex_expr, 5)} / 2048.0 AS x_accel, "
        f"{_word_sql(hex_expr, 9)} / 2048.0 AS y_accel, "
        f"{_word_sql(hex_expr, 13)} / 2048.0 AS z_accel"
    )


def _floor_seconds_sql(micros: str) -> str:
    return f"(({micros}) - ((({micros}) % 1000000) + 1000000) % 1000000) // 1000000"


def _csv_sql(places: int) -> str:
    fields = [
        "coalesce(hub_id, '')", "coalesce(tag_id, '')", "printf('%.2f', temperature)",
        f"printf('%.{places}f', x_accel)", f"printf('%.{places}f', y_accel)", f"printf('%.{places}f', z_accel)",
        "coalesce(rssi::VARCHAR, '')", "coalesce(timestamp::VARCHAR, '')",
    ]
    return "concat_ws(',', " + ", ".join(fields) + ")"


_ADVERT_PACKETS_SQL = f"""p AS (
  SELECT seq, hub_id, lower(replace(addr, ':', '')) AS tag_id, rssi, hci,
         {_floor_seconds_sql('epoch_us(received_at)')} AS timestamp,
         list_filter(scan_data, lambda e: e.adtype = 255)[-1].value AS mfr_data
  FROM adverts)"""

_ADVERT_DECODED_SQL = f"""WITH {_ADVERT_PACKETS_SQL},
s AS (
  SELECT *, regexp_extract(mfr_data, '(?i)010003000300([0-9a-f]{{16}})$', 1) AS sensor
  FROM p WHERE rssi >= {dec.DEFAULT_MIN_RSSI} AND mfr_data IS NOT NULL),
d AS (SELECT seq, hub_id, tag_id, {decoded_sql('sensor')}, rssi, hci, timestamp FROM s WHERE sensor <> '')"""

STREAM_INGEST_SQL = _ADVERT_DECODED_SQL + "\nSELECT * FROM d"

COLLECTOR_TO_DAILY_CSV_SQL = _ADVERT_DECODED_SQL + f"""
SELECT seq, hub_id, tag_id, temperature, x_accel, y_accel, z_accel, rssi, timestamp, {_csv_sql(3)} AS csv_line FROM d"""

STREAM_TIMED_EXPORT_SQL = _ADVERT_DECODED_SQL + f"\nSELECT *, {_csv_sql(3)} AS csv_line FROM d"

SNIFF_TO_PAYLOAD_STORE_SQL = f"""WITH {_ADVERT_PACKETS_SQL},
k AS (
  SELECT *, row_number() OVER (PARTITION BY hub_id, hci ORDER BY seq) AS n,
         count(*) OVER (PARTITION BY hub_id, hci) AS total
  FROM p WHERE mfr_data IS NOT NULL AND contains(upper(mfr_data), '010003000300'))
SELECT seq, hub_id, 0::BIGINT AS batch_id, timestamp, tag_id, right(mfr_data, 16) AS measurements, hci, rssi
FROM k WHERE (n - 1) // {BUNDLE_ROWS} < total // {BUNDLE_ROWS}"""

DISCOVERY_RATE_SQL = f"""
WITH a AS (SELECT *, {_floor_seconds_sql('epoch_us(received_at)')} AS t FROM adverts)
SELECT hub_id, hci, t - ((t % {SCAN_SECONDS}) + {SCAN_SECONDS}) % {SCAN_SECONDS} AS period_start,
       count(*) AS discoveries, count(DISTINCT addr) AS devices, count(*) // {SCAN_SECONDS - 1} AS rate
FROM a GROUP BY 1, 2, 3"""

_DATED_SQL = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6}'"

FRAMES_OF_DUMPS_SQL = f"""l AS (SELECT file, line_no, line, regexp_matches(line, {_DATED_SQL}) AS dated FROM dump_lines),
f AS (
  SELECT *, max(CASE WHEN dated THEN line_no END)
              OVER (PARTITION BY file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS frame
  FROM l),
g AS (
  SELECT file, frame,
         max(CASE WHEN line_no = frame THEN substr(line, 1, 26) END) AS timestamp,
         bool_or(line_no = frame AND substr(line, 27, 3) = ' > ') AS incoming,
         string_agg(regexp_replace(CASE WHEN line_no = frame THEN substr(line, 30) ELSE line END, '\\s', '', 'g'), ''
                    ORDER BY line_no) AS packet_data
  FROM f WHERE frame IS NOT NULL GROUP BY file, frame),
frames AS (SELECT file, frame AS line_no, timestamp, packet_data FROM g WHERE incoming)"""

CAPTURE_TO_FRAMES_SQL = f"""
WITH {FRAMES_OF_DUMPS_SQL}
SELECT * FROM frames WHERE contains(upper(packet_data), '010003000300')"""

STREAM_CAPTURE_TO_FRAMES_SQL = CAPTURE_TO_FRAMES_SQL

READ_FRAME_LINES_SQL = """
WITH b AS (
  SELECT file, line_no, 'bar' AS layout,
         CASE WHEN instr(line, '|') > 0 THEN regexp_replace(substr(line, instr(line, '|') + 1), '^\\s+|\\s+$', '', 'g') ELSE '' END AS timestamp,
         regexp_replace(split_part(line, '|', 1), '^\\s+|\\s+$', '', 'g') AS packet_data
  FROM record_lines WHERE kind = 'frame_bar'),
e AS (
  SELECT file, line_no, 'epoch' AS layout,
         coalesce(regexp_extract(line, '(?s)^\\[([0-9]+)\\](.*)$', 1), '') AS timestamp,
         trim(coalesce(regexp_extract(line, '(?s)^\\[([0-9]+)\\](.*)$', 2), '')) AS packet_data
  FROM record_lines WHERE kind = 'frame_epoch'),
u AS (SELECT * FROM b UNION ALL SELECT * FROM e)
SELECT * FROM u WHERE regexp_full_match(packet_data, '[0-9A-Fa-f]+') AND length(timestamp) > 0"""

def frame_tag_sql(p: str) -> str:
    """The tag id of a frame: the bytes at 15-26 in reverse order."""
    return "lower(" + " || ".join(f"substr({p}, {i}, 2)" for i in range(25, 13, -2)) + ")"


_FRAME_ROWS_SQL = f"""WITH j AS (
  SELECT file, line_no, line->>'timestamp' AS ts, line->>'packet_data' AS p
  FROM record_lines WHERE kind = 'frame_json' AND json_valid(line) AND json_type(line) = 'OBJECT'),
v AS (
  SELECT * FROM j
  WHERE regexp_full_match(p, '[0-9A-Fa-f]{{72}}') AND upper(substr(p, 27, 8)) = '15020104'
    AND upper(substr(p, 43, 12)) = '010003000300'),
d AS (
  SELECT file, line_no, split_part(file, '/', 2) AS hub_id,
         {frame_tag_sql('p')} AS tag_id,
         {decoded_sql('substr(p, 55, 16)')},
         ('0x' || substr(p, 71, 2))::INTEGER - 256 AS rssi,
         {_floor_seconds_sql(f"epoch_us(timezone('{TZ}', TRY_CAST(ts AS TIMESTAMP)))")} AS timestamp
  FROM v)"""

FRAMES_TO_WEEKLY_CSV_SQL = _FRAME_ROWS_SQL + f"\nSELECT *, {_csv_sql(5)} AS csv_line FROM d"
STREAM_FRAMES_TO_WEEKLY_CSV_SQL = _FRAME_ROWS_SQL + "\nSELECT * FROM d"


def _json_number(field: str, types: str, cast: str) -> str:
    return f"CASE WHEN json_type(line, '$.{field}') IN ({types}) THEN TRY_CAST(line->>'{field}' AS {cast}) END"


REPLAY_MEASUREMENT_JSON_SQL = f"""
SELECT file, line_no, line->>'hub_id' AS hub_id, line->>'tag_id' AS tag_id,
  {_json_number('temperature', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE')} AS temperature,
  {_json_number('x_acc', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE')} AS x_accel,
  {_json_number('y_acc', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE')} AS y_accel,
  {_json_number('z_acc', "'DOUBLE', 'BIGINT', 'UBIGINT'", 'DOUBLE')} AS z_accel,
  {_json_number('rssi', "'BIGINT', 'UBIGINT'", 'INTEGER')} AS rssi,
  {UPLOAD_TS}::BIGINT AS timestamp
FROM record_lines WHERE kind = 'measurement_json' AND json_valid(line) AND json_type(line) = 'OBJECT'"""

LOAD_MEASUREMENT_CSV_SQL = """
WITH r AS (SELECT unnest(string_split(line, chr(13))) AS rec FROM record_lines WHERE kind = 'measurement_csv'),
f AS (
  SELECT string_split(rec, ',') AS x FROM r WHERE rec <> ''),
t AS (
  SELECT x[1] AS hub_id, x[2] AS tag_id, TRY_CAST(x[3] AS DOUBLE) AS temperature, TRY_CAST(x[4] AS DOUBLE) AS x_accel,
         TRY_CAST(x[5] AS DOUBLE) AS y_accel, TRY_CAST(x[6] AS DOUBLE) AS z_accel, TRY_CAST(x[7] AS INTEGER) AS rssi,
         TRY_CAST(x[8] AS BIGINT) AS timestamp
  FROM f WHERE len(x) = 8)
SELECT *, CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS event_date FROM t
WHERE temperature IS NOT NULL AND x_accel IS NOT NULL AND y_accel IS NOT NULL AND z_accel IS NOT NULL
  AND rssi IS NOT NULL AND timestamp IS NOT NULL"""

LOAD_PAYLOAD_CSV_SQL = """
WITH f AS (SELECT file, line_no, string_split(line, ',') AS x FROM record_lines WHERE kind = 'payload_csv'),
t AS (
  SELECT file, line_no, split_part(regexp_replace(file, '^.*/', ''), '-s', 1) AS hub_id, 0::BIGINT AS batch_id,
         TRY_CAST(x[1] AS BIGINT) AS timestamp, x[2] AS tag_id, x[3] AS measurements,
         TRY_CAST(x[4] AS INTEGER) AS hci, TRY_CAST(x[5] AS INTEGER) AS rssi
  FROM f WHERE len(x) = 5)
SELECT * FROM t WHERE timestamp IS NOT NULL AND hci IS NOT NULL AND rssi IS NOT NULL"""

_BASE64_SQL = "'([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'"

DRAIN_TO_WAREHOUSE_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS d, message_id, publish_time, attributes['hub_id'] AS hub_id,
         CASE WHEN regexp_full_match(data, {_BASE64_SQL}) THEN TRY(decode(from_base64(data))) END AS body
  FROM envelopes),
l AS (
  SELECT d, message_id, publish_time, hub_id, unnest(string_split(body, chr(10))) AS line,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
  FROM e WHERE body IS NOT NULL),
ok AS (
  SELECT d FROM l GROUP BY d
  HAVING bool_and(trim(line) = '' OR (len(string_split(line, ',')) = 5
    AND TRY_CAST(split_part(line, ',', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(line, ',', 4) AS INTEGER) IS NOT NULL
    AND TRY_CAST(split_part(line, ',', 5) AS INTEGER) IS NOT NULL))),
c AS (
  SELECT l.*, last_value(nullif(split_part(line, ',', 2), '') IGNORE NULLS)
           OVER (PARTITION BY l.d ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS tag
  FROM l JOIN ok USING (d))
SELECT message_id, publish_time, line_no::BIGINT AS line_no, tag AS tag_id, split_part(line, ',', 3) AS measurements,
       hub_id, TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS timestamp,
       TRY_CAST(split_part(line, ',', 5) AS INTEGER) AS rssi, TRY_CAST(split_part(line, ',', 4) AS INTEGER) AS hci
FROM c WHERE trim(line) <> ''"""

STREAM_DRAIN_SQL = DRAIN_TO_WAREHOUSE_SQL
