"""Structured Streaming forms of the ingest, batching, draining and monitoring jobs.

Every stream reads one table of the folder as a file stream, keeps its progress in a
checkpoint below the session's checkpoint folder and writes to an exactly-once sink:
the Parquet file sink, or ``foreachBatch`` writing each micro-batch to a folder named
by its batch id, so a retried micro-batch replaces its own output instead of adding
to it. The registered jobs run with ``availableNow`` (drain what has arrived, then
stop) and return the sink's content; long-running deployments pass another trigger.

Streams that must carry rows from one micro-batch to the next without per-key
Python state (open capture frames, the short tail of a bundle) keep those rows in
a small carry table, also named by batch id, and read the previous one back.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.functions.text import measurement_csv_line
from tagfleet.functions.timecols import DEFAULT_TZ
from tagfleet.operators import decode as dec
from tagfleet.operators import motion as mo
from tagfleet.operators.batching import DEFAULT_BATCH_SIZE
from tagfleet.operators.ordering import number_in_order, previous_value
from tagfleet.plans import ingest, survey
from tagfleet.session import is_written, raise_unless_absent, read_table, release_small_sides, remove_written, scratch_dir, small_side, table_path
from tagfleet.sinks import writers
from tagfleet.sources import captures, envelopes

AVAILABLE_NOW = {"availableNow": True}
DEFAULT_FLUSH = {"processingTime": "10 seconds"}
MIN_FLUSH_SECONDS = 5
# Groups of capture files whose open frames are stored together.
OPEN_GROUPS = 64


def read_stream(spark: SparkSession, table_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of ``table_dir`` as a stream of its Parquet files.

    A table written by Spark is a folder of part files, each new file a new arrival;
    a single-file table is streamed as one file.
    """
    path = table_path(table_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)


def _run(writer, trigger: dict) -> None:
    query = writer.trigger(**trigger).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _to_parquet(stream: DataFrame, root: str, trigger: dict, mode: str = "append") -> str:
    """Run ``stream`` into a Parquet file sink below ``root``; return the data path."""
    out = os.path.join(root, "data")
    writer = (
        stream.writeStream.format("parquet")
        .outputMode(mode)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .option("path", out)
    )
    _run(writer, trigger)
    return out


def _foreach_batch(stream: DataFrame, root: str, trigger: dict, fn: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            fn(batch, batch_id)
        finally:
            release_small_sides()

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .foreachBatch(run)
    )
    _run(writer, trigger)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch outputs below ``root`` with their ``batch`` id (empty when
    none was written)."""
    try:
        return spark.read.option("basePath", root).parquet(os.path.join(root, "batch=*"))
    except AnalysisException as error:
        raise_unless_absent(error)
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("int"))


def _latest_batch(spark: SparkSession, root: str, before: int) -> int | None:
    """Id of the latest micro-batch folder below ``root`` written before ``before``,
    found by its files, so a batch that carried nothing (an empty part file) still
    counts as the latest.

    Micro-batch ids follow each other, so the folder of ``before - 1`` is looked at
    first; only when it is missing are all folders listed.
    """
    if 0 < before < 1 << 62:
        try:
            spark.read.format("binaryFile").load(batch_folder(root, before - 1)).select("path").limit(1).collect()
            return before - 1
        except AnalysisException as error:
            raise_unless_absent(error)
    try:
        files = spark.read.format("binaryFile").option("basePath", root).load(os.path.join(root, "batch=*"))
    except AnalysisException as error:
        raise_unless_absent(error)
        return None
    return files.select("batch").where(F.col("batch") < before).agg(F.max("batch")).first()[0]


def _previous_carry(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    """Rows carried out of the latest micro-batch before ``batch_id``."""
    last = _latest_batch(spark, root, batch_id)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(batch_folder(root, last)).select(*schema.fieldNames())


def _kept_setting(spark: SparkSession, root: str, name: str, value: int) -> int:
    """The value a stream first started with, stored beside its checkpoint, so that a
    restart goes on with it."""
    path = os.path.join(root, "settings", name)
    try:
        return spark.read.schema("value long").parquet(path).first()[0]
    except AnalysisException as error:
        raise_unless_absent(error)
    spark.createDataFrame([(value,)], "value long").coalesce(1).write.parquet(path)
    return value


# --- stateless ingest -----------------------------------------------------------------

def stream_ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW) -> DataFrame:
    """Arriving advertisements to decoded measurements, row by row."""
    root = out_dir or scratch_dir(spark, "stream-ingest")
    decoded = dec.decode_adverts(read_stream(spark, table_dir, "adverts", files_per_trigger))
    return spark.read.parquet(_to_parquet(decoded, root, trigger))


def stream_timed_export(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Decode arriving advertisements and flush each processing-time period as daily
    CSV under its upload date; an empty period writes nothing. Returns every
    flushed row."""
    if "processingTime" in trigger:
        period = F.lit(0).cast("timestamp") + F.expr(f"interval {trigger['processingTime']}")
        seconds = spark.range(1).select(F.unix_millis(period) / 1000).first()[0]
        if seconds < MIN_FLUSH_SECONDS:
            raise ValueError(f"flush period must be at least {MIN_FLUSH_SECONDS} seconds")
    root = out_dir or scratch_dir(spark, "stream-timed-export")
    decoded = dec.decode_adverts(read_stream(spark, table_dir, "adverts", files_per_trigger)).withColumn(
        "csv_line", measurement_csv_line(3)
    )

    def flush(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upload_ts = int(dt.datetime.now(dt.timezone.utc).timestamp())
        cached = batch.persist()
        writers.write_daily_csv(cached, os.path.join(root, "csv", f"batch={batch_id}"), upload_ts, mode="overwrite")
        cached.write.mode("overwrite").parquet(batch_folder(os.path.join(root, "flushed"), batch_id))
        cached.unpersist()

    _foreach_batch(decoded, root, trigger, flush)
    return _read_batches(spark, os.path.join(root, "flushed"), decoded.schema).drop("batch")


# --- counted batches ------------------------------------------------------------------

def stream_count_batches(
    spark: SparkSession,
    table_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
    size: int = DEFAULT_BATCH_SIZE,
    strict: bool = True,
    trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Buffer arriving pending payload rows per hub and emit a numbered batch whenever
    more than ``size`` rows (``strict``) or ``size`` rows are buffered.

    Each micro-batch pools its rows with the rows still buffered, numbers every hub's
    pool in ``seq`` order with the segmented numbering (a hot hub spans many tasks),
    and emits the full batches. What stays buffered (at most ``size`` rows a hub) and
    each hub's next batch number are written as small tables named by the batch id,
    so a retried micro-batch recomputes the same result and a restart resumes.
    """
    root = out_dir or scratch_dir(spark, "stream-count-batches")
    size = _kept_setting(spark, root, "size", size)
    emitted_root = os.path.join(root, "batches")
    buffered_root = os.path.join(root, "buffered")
    next_root = os.path.join(root, "next")
    pending = read_stream(spark, table_dir, "payloads", files_per_trigger).where(F.col("batch_id") == 0).select("hub_id", "seq")
    buffered_schema = spark.createDataFrame([], "hub_id string, seq long").schema
    next_schema = spark.createDataFrame([], "hub_id string, next_batch long").schema
    held_back = 1 if strict else 0

    def cut(batch: DataFrame, batch_id: int) -> None:
        pool = batch.unionByName(_previous_carry(spark, buffered_root, batch_id, buffered_schema)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        totals = pool.groupBy("hub_id").agg(F.count(F.lit(1)).alias("_total"))
        earlier = _previous_carry(spark, next_root, batch_id, next_schema).withColumnRenamed("hub_id", "_hub")
        hubs = totals.join(earlier, totals["hub_id"].eqNullSafe(earlier["_hub"]), "full").select(
            F.coalesce(F.col("hub_id"), F.col("_hub")).alias("hub_id"),
            F.coalesce(F.col("next_batch"), F.lit(1)).cast("bigint").alias("first_batch"),
            F.coalesce(F.floor((F.col("_total") - F.lit(held_back)) / F.lit(size)), F.lit(0)).cast("bigint").alias("full"),
        )
        state_path = batch_folder(next_root, batch_id)
        hubs.withColumn("next_batch", F.col("first_batch") + F.col("full")).write.mode("overwrite").parquet(state_path)
        state = spark.read.parquet(state_path).withColumnRenamed("hub_id", "_hub")
        numbered = number_in_order(pool, ["hub_id"], ["seq"], "_n")
        placed = numbered.join(small_side(state), numbered["hub_id"].eqNullSafe(state["_hub"]))
        emit = F.col("_n") <= F.col("full") * F.lit(size)
        batch_no = F.col("first_batch") + F.floor((F.col("_n") - F.lit(1)) / F.lit(size))
        placed.where(emit).select("hub_id", "seq", batch_no.cast("bigint").alias("batch_no")).write.mode(
            "overwrite"
        ).parquet(batch_folder(emitted_root, batch_id))
        placed.where(~emit).select("hub_id", "seq").write.mode("overwrite").parquet(batch_folder(buffered_root, batch_id))
        pool.unpersist()

    _foreach_batch(pending, root, trigger, cut)
    return _read_batches(spark, emitted_root, "hub_id string, seq long, batch_no long").drop("batch")


# --- draining messages ------------------------------------------------------------------

DRAIN_COLUMNS = ["message_id", "publish_time", "line_no", "tag_id", "measurements", "hub_id", "timestamp", "rssi", "hci"]

def stream_drain(
    spark: SparkSession,
    table_dir: str,
    out_dir: str | None = None,
    files_per_trigger: int | None = None,
    dedupe: bool = False,
    trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Unpack and expand arriving messages and append their rows to the warehouse.

    Each micro-batch is written to its own folder, so a retried micro-batch is
    written once. With ``dedupe`` only the earliest-published delivery of a message
    is returned, however late or out of order its copies arrive: every delivery is
    stored with its publish time and the earliest is chosen when the rows are read.
    If that one was refused, its message gives no rows.
    """
    root = out_dir or scratch_dir(spark, "stream-drain")
    rows_root, deliveries_root = os.path.join(root, "hex_readings"), os.path.join(root, "deliveries")
    stream = read_stream(spark, table_dir, "envelopes", files_per_trigger)

    def drain(batch: DataFrame, batch_id: int) -> None:
        if dedupe:
            batch = batch.dropDuplicates(["message_id", "publish_time"])
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rows, rejected = envelopes.drain_envelopes(batch)
        rows.write.mode("overwrite").option("maxRecordsPerFile", ingest.INSERT_ROWS).parquet(
            batch_folder(rows_root, batch_id)
        )
        rejected.write.mode("overwrite").parquet(batch_folder(os.path.join(root, "quarantine"), batch_id))
        batch.select("message_id", "publish_time").write.mode("overwrite").parquet(batch_folder(deliveries_root, batch_id))
        batch.unpersist()

    _foreach_batch(stream, root, trigger, drain)
    schema = "message_id string, publish_time timestamp, line_no long, tag_id string, measurements string, hub_id string, timestamp long, rssi int, hci int"
    rows = _read_batches(spark, rows_root, schema)
    if dedupe:
        delivery = F.struct("publish_time", "batch")
        deliveries = _read_batches(spark, deliveries_root, "message_id string, publish_time timestamp")
        first = deliveries.groupBy("message_id").agg(F.min(delivery).alias("_first"))
        rows = rows.join(first, "message_id").where(delivery == F.col("_first"))
    return rows.select(*DRAIN_COLUMNS)


# --- hub health ------------------------------------------------------------------------

def stream_hub_health(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, base_seq: int | None = None,
    trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Live per-hub counts and growth since a baseline point of the arrival order.

    The running counts are Spark's streaming aggregation state; each micro-batch
    rewrites the small per-hub table.
    """
    from tagfleet.plans.warehouse import middle_seq

    root = out_dir or scratch_dir(spark, "stream-hub-health")
    base_seq = _kept_setting(spark, root, "base_seq", middle_seq(spark, table_dir) if base_seq is None else base_seq)
    counts = (
        read_stream(spark, table_dir, "readings", files_per_trigger)
        .where(F.col("hub_id").isNotNull())
        .groupBy("hub_id")
        .agg(F.count(F.lit(1)).alias("current"), F.count_if(F.col("seq") <= F.lit(base_seq)).alias("_base"))
    )
    table = os.path.join(root, "health")

    def publish(batch: DataFrame, batch_id: int) -> None:
        health = batch.select(
            "hub_id",
            "current",
            F.when(F.col("_base") > 0, F.col("_base")).alias("baseline"),
            F.when(F.col("_base") > 0, F.col("current") - F.col("_base")).otherwise(F.lit(0)).cast("bigint").alias("growth"),
        )
        health.write.mode("overwrite").parquet(batch_folder(table, batch_id))

    _foreach_batch(counts, root, trigger, publish, mode="complete")
    last = _latest_batch(spark, table, 1 << 62)
    if last is None:
        return spark.createDataFrame([], "hub_id string, current long, baseline long, growth long")
    return spark.read.parquet(batch_folder(table, last))


# --- newest reading per tag ---------------------------------------------------------------

STATE_COLUMNS = ["tag_id", "seq", "timestamp", "hub_id", "temperature", "x_accel", "y_accel", "z_accel", "rssi", "hci"]


def newest_readings(readings: DataFrame) -> DataFrame:
    """Each tag's reading with the greatest time, then signal (null lowest), then ``seq``."""
    rest = [c for c in STATE_COLUMNS if c not in ("tag_id", "timestamp", "rssi", "seq")]
    newest = F.max(F.struct("timestamp", "rssi", "seq", *rest)).alias("_newest")
    return readings.groupBy("tag_id").agg(newest).select("tag_id", "_newest.*").select(*STATE_COLUMNS)


def stream_tag_state(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Keep a live table with every tag's newest reading, one whole row per tag.

    Each micro-batch is reduced to one reading per tag and merged with the table as the
    micro-batch before left it, into a version of its own, so a retry gives the same table and
    a late reading never replaces a newer one. Versions older than the last two that this
    run wrote are removed. Returns the table after the last micro-batch.
    """
    root = out_dir or scratch_dir(spark, "stream-tag-state")
    table, written = os.path.join(root, "state"), []
    readings = read_stream(spark, table_dir, "readings", files_per_trigger).where(
        F.col("tag_id").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("tag_id", F.lower(F.trim("tag_id"))).select(*STATE_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        before = _previous_carry(spark, table, batch_id, readings.schema)
        newest_readings(batch.unionByName(before)).write.mode("overwrite").parquet(batch_folder(table, batch_id))
        written.append(batch_folder(table, batch_id))
        if len(written) > 2:
            remove_written(spark, written.pop(0))

    _foreach_batch(readings, root, trigger, merge)
    return _previous_carry(spark, table, 1 << 62, readings.schema)


# --- flip monitor --------------------------------------------------------------------

SLOT_SCHEMA = "hub_id string, tag_id string, slot long, value double, seq long"


def _flips_of_slots(slots: DataFrame) -> DataFrame:
    """Flips between each filled slot of a tag and the filled slot before it; empty slots
    repeat the one before, so they hold none."""
    keys = ["hub_id", "tag_id"]
    newest = slots.groupBy(*keys, "slot").agg(F.max_by("value", "seq").alias("value"))
    changes = previous_value(newest, keys, ["slot"], F.col("value"), "_before").withColumn("delta", F.col("value") - F.col("_before"))
    return changes.where(F.abs("delta") > F.lit(survey.FLIP_THRESHOLD)).select(*keys, "slot", "delta")


def stream_flip_monitor(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Follow watched tags over arriving readings and report flips as they happen.

    Each micro-batch reduces its readings to one value per (hub, tag, slot), the latest by
    ``seq``, and stores them in a folder of its own. The flips of the tags it touched are
    found over all their stored slots and published, so a late reading corrects what was
    reported before. Returns the flips of all slots, the same in whatever order and
    number of arrivals the readings came.
    """
    root = out_dir or scratch_dir(spark, "stream-flip-monitor")
    slots_root = os.path.join(root, "slots")
    keys = ["hub_id", "tag_id"]
    readings = read_stream(spark, table_dir, "readings", files_per_trigger).where(F.col("timestamp") >= F.lit(survey.GRID_START))
    watched = mo.watched_readings(readings, read_table(spark, table_dir, "watchlist")).select(
        "hub_id", F.lower(F.trim("tag_id")).alias("tag_id"), "timestamp", "seq", "z_accel"
    )

    def monitor(batch: DataFrame, batch_id: int) -> None:
        slot = mo.int_div(F.col("timestamp") - F.lit(survey.GRID_START), survey.GRID_STEP)
        arrived = batch.groupBy(*keys, slot.alias("slot")).agg(
            F.coalesce(F.max_by("z_accel", "seq"), F.lit(0.0)).alias("value"), F.max("seq").alias("seq")
        )
        path = batch_folder(slots_root, batch_id)
        arrived.write.mode("overwrite").parquet(path)
        touched = small_side(spark.read.parquet(path).select(*keys).distinct())
        stored = _read_batches(spark, slots_root, SLOT_SCHEMA).drop("batch").join(touched, keys, "left_semi")
        _flips_of_slots(stored).write.mode("overwrite").parquet(batch_folder(os.path.join(root, "flips"), batch_id))

    _foreach_batch(watched, root, trigger, monitor)
    return _flips_of_slots(_read_batches(spark, slots_root, SLOT_SCHEMA))


# --- captures and frame files ----------------------------------------------------------

def stream_capture_to_frames(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, trigger: dict = AVAILABLE_NOW
) -> DataFrame:
    """Reassemble arriving capture lines into sensor frames.

    A frame is final once a later dated line of its file has arrived; the lines of
    each file's last, still open frame wait for the next micro-batch that holds lines of
    it and are emitted when the stream stops (the files are then complete). Frames go out
    as JSON lines; each micro-batch writes its own folder, so a restart repeats none.

    Open lines are stored in ``OPEN_GROUPS`` groups of files. A micro-batch reads and
    rewrites only the groups that it has lines for, and notes which micro-batch wrote each
    group last.
    """
    root = out_dir or scratch_dir(spark, "stream-captures")
    frames_root = os.path.join(root, "frames")
    open_root, newest_root = os.path.join(root, "open"), os.path.join(root, "open-newest")
    stream = read_stream(spark, table_dir, "dump_lines", files_per_trigger)
    line_schema = "file string, line_no long, line string"
    newest_schema = spark.createDataFrame([], "files int, written_by long").schema
    group = F.pmod(F.xxhash64("file"), F.lit(OPEN_GROUPS)).cast("int").alias("files")

    def newest_before(batch_id: int) -> dict[int, int]:
        return {r["files"]: r["written_by"] for r in _previous_carry(spark, newest_root, batch_id, newest_schema).collect()}

    def open_lines(newest: dict[int, int]) -> DataFrame:
        paths = [os.path.join(batch_folder(open_root, written_by), f"files={files}") for files, written_by in newest.items()]
        return spark.read.schema(line_schema).parquet(*paths) if paths else spark.createDataFrame([], line_schema)

    def reassemble(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("file", "line_no", "line").persist(StorageLevel.MEMORY_AND_DISK)
        touched = {r["files"] for r in arrived.select(group).distinct().collect()}
        newest = newest_before(batch_id)
        lines = arrived.unionByName(open_lines({files: by for files, by in newest.items() if files in touched}))
        dated = lines.where(F.col("line").rlike(captures.DATED_LINE))
        last_open = dated.groupBy("file").agg(F.max("line_no").alias("_last_open"))
        marked = lines.join(last_open, "file", "left")
        still_open = marked.where(F.col("_last_open").isNull() | (F.col("line_no") >= F.col("_last_open")))
        closed = marked.where(F.col("line_no") < F.col("_last_open")).select("file", "line_no", "line")
        # Reassemble once: the table copy is written first and the JSON lines are
        # written from it.
        table = batch_folder(frames_root + "-table", batch_id)
        captures.capture_to_frames(closed).write.mode("overwrite").parquet(table)
        spark.read.parquet(table).write.mode("overwrite").json(batch_folder(frames_root, batch_id))
        still_open.select("file", "line_no", "line", group).hint("rebalance", "files").write.mode("overwrite").partitionBy(
            "files"
        ).parquet(batch_folder(open_root, batch_id))
        newest |= dict.fromkeys(touched, batch_id)
        spark.createDataFrame(list(newest.items()), newest_schema).coalesce(1).write.mode("overwrite").parquet(
            batch_folder(newest_root, batch_id)
        )
        arrived.unpersist()

    _foreach_batch(stream, root, trigger, reassemble)
    schema = "file string, line_no long, timestamp string, packet_data string"
    emitted = _read_batches(spark, frames_root + "-table", schema).drop("batch")
    last = captures.capture_to_frames(open_lines(newest_before(1 << 62)))
    # A later line may still belong to these frames, so every stop replaces them.
    last.write.mode("overwrite").json(os.path.join(root, "last-frames"))
    return emitted.unionByName(last)


def stream_frames_to_weekly_csv(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, files_per_trigger: int | None = None, n_sinks: int = 2,
    tz: str = DEFAULT_TZ, upload_ts: int | None = None, trigger: dict = AVAILABLE_NOW,
) -> DataFrame:
    """Decode arriving JSON frame lines and upload bundles of 100 rows per hub as
    CSV to every sink, filed under the week of the upload (``upload_ts``, or the current time). A hub's short tail waits for the next micro-batch and
    is flushed when the stream stops; refused lines are quarantined.

    A tail counts as sent once it is stored among the sent rows, so the next run no longer
    takes it up. A run that was stopped between storing and uploading a tail, or earlier,
    finishes that first.
    """
    root = out_dir or scratch_dir(spark, "stream-weekly-csv")
    held_root = os.path.join(root, "held")
    sent_root = os.path.join(root, "sent")
    uploaded_root = os.path.join(root, "uploaded-tails")
    stream = read_stream(spark, table_dir, "record_lines", files_per_trigger).where(F.col("kind") == "frame_json")

    def sinks(part: str) -> list[writers.Sink]:
        folders = [os.path.join(root, f"sink{i}", part) for i in range(n_sinks)]
        # A repeated upload goes to the week of its first attempt and so replaces it.
        week_of = _kept_setting(spark, root, f"upload-{part}", int(time.time()) if upload_ts is None else upload_ts)
        return [ingest.weekly_csv_sink(folder, week_of, mode="overwrite") for folder in folders]

    row_schema = (
        "file string, line_no long, hub_id string, tag_id string, temperature double, x_accel double, "
        "y_accel double, z_accel double, rssi int, timestamp long, csv_line string"
    )
    empty = spark.createDataFrame([], row_schema).schema

    def held_before(batch_id: int) -> DataFrame:
        last = _latest_batch(spark, held_root, batch_id)
        if last is None or is_written(spark, batch_folder(sent_root, -1 - last)):
            return spark.createDataFrame([], empty)
        return spark.read.schema(empty).parquet(batch_folder(held_root, last))

    def flush_tail(last: int) -> None:
        tail, uploaded = batch_folder(sent_root, -1 - last), batch_folder(uploaded_root, last)
        if not is_written(spark, tail):
            spark.read.schema(empty).parquet(batch_folder(held_root, last)).write.mode("overwrite").parquet(tail)
        if not is_written(spark, uploaded):
            sent = spark.read.schema(empty).parquet(tail)
            ingest.upload_weekly_bundles(sent, sinks(f"tail={last}"))
            sent.select("hub_id").distinct().write.mode("overwrite").parquet(uploaded)

    def upload(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file", "line_no", "line").persist(StorageLevel.MEMORY_AND_DISK)
        rows, refused = ingest.frame_measurements(lines, tz)
        refused.write.mode("overwrite").parquet(batch_folder(os.path.join(root, "quarantine"), batch_id))
        pool = rows.unionByName(held_before(batch_id))
        numbered = number_in_order(pool, ["hub_id"], ["file", "line_no"], "_n")
        totals = small_side(pool.groupBy("hub_id").agg(F.count(F.lit(1)).alias("_total")))
        placed = numbered.join(totals, [numbered["hub_id"].eqNullSafe(totals["hub_id"])]).select(
            numbered["*"], totals["_total"]
        )
        full = F.col("_n") <= F.floor(F.col("_total") / F.lit(ingest.BUNDLE_ROWS)) * F.lit(ingest.BUNDLE_ROWS)
        ready = placed.where(full).drop("_n", "_total")
        ready.write.mode("overwrite").parquet(batch_folder(sent_root, batch_id))
        sent = spark.read.parquet(batch_folder(sent_root, batch_id))
        ingest.upload_weekly_bundles(sent, sinks(f"batch={batch_id}"))
        placed.where(~full).drop("_n", "_total").write.mode("overwrite").parquet(batch_folder(held_root, batch_id))
        lines.unpersist()

    stopped_at = _latest_batch(spark, held_root, 1 << 62)
    if stopped_at is not None and _latest_batch(spark, sent_root, -stopped_at) == -1 - stopped_at:
        flush_tail(stopped_at)
    _foreach_batch(stream, root, trigger, upload)
    last = _latest_batch(spark, held_root, 1 << 62)
    if last is not None:
        flush_tail(last)
    return _read_batches(spark, sent_root, empty).drop("batch", "csv_line")
