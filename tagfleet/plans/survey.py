"""Tag survey and flip identification jobs over ``readings``, ``watchlist``,
``surveys`` and ``hubs``.

The grid jobs count seconds from the first Monday of the readings and keep the
last 80 of each watched tag, the flip display's width.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagfleet.operators import motion as mo
from tagfleet.operators import proximity as px
from tagfleet.session import raise_unless_absent, read_table, run_dir

# Grid origin 2026-10-19 00:00 UTC, one-second slots, 80 slots kept.
GRID_START = 1792368000
GRID_STEP = 1
GRID_WINDOW = mo.DEFAULT_WINDOW
FLIP_THRESHOLD = mo.DEFAULT_THRESHOLD
TIMELINE_WIDTH = mo.DEFAULT_WIDTH

# Survey period: the week from 2026-11-02 00:00 UTC, saved at its end.
SURVEY_START = 1793577600
SURVEY_SECONDS = 7 * 86400
NEAREST_N = 3


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "readings")


def stored_surveys(spark: SparkSession, table_dir: str) -> DataFrame:
    """The survey table, empty as long as no survey was saved."""
    try:
        return read_table(spark, table_dir, "surveys")
    except AnalysisException as error:
        raise_unless_absent(error)
        return spark.createDataFrame([], px.SNAPSHOT_SCHEMA)


def _grids(spark: SparkSession, table_dir: str, start: int, step: int, window: int) -> DataFrame:
    return mo.tag_grids(_readings(spark, table_dir), read_table(spark, table_dir, "watchlist"), start, step, window)


WATCHED_READINGS_SQL = """
SELECT r.* FROM readings r
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.hub_id = r.hub_id AND lower(trim(w.tag_id)) = lower(trim(r.tag_id)))
"""


def watched_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    return mo.watched_readings(_readings(spark, table_dir), read_table(spark, table_dir, "watchlist"))


SILENT_TAGS_SQL = f"""
SELECT DISTINCT w.hub_id, lower(trim(w.tag_id)) AS tag_id FROM watchlist w
WHERE NOT EXISTS (
  SELECT 1 FROM readings r
  WHERE r.hub_id = w.hub_id AND lower(trim(r.tag_id)) = lower(trim(w.tag_id)) AND r.timestamp >= {GRID_START})
"""


def silent_tags(spark: SparkSession, table_dir: str, start: int = GRID_START) -> DataFrame:
    return px.silent_tags(read_table(spark, table_dir, "watchlist"), _readings(spark, table_dir), start)


_DISPLAY_SQL = "array_to_string(list_transform(range(0, (length({t}) + 3) // 4), lambda i: substr(upper({t}), i * 4 + 1, 4)), ' ')"

_GRID_SQL = f"""
WITH w AS (SELECT DISTINCT hub_id, lower(trim(tag_id)) AS tag_id FROM watchlist),
r AS (
  SELECT r.hub_id, lower(trim(r.tag_id)) AS tag_id, (r.timestamp - {GRID_START}) // {GRID_STEP} AS slot, r.seq, r.z_accel
  FROM readings r JOIN w ON r.hub_id = w.hub_id AND lower(trim(r.tag_id)) = w.tag_id
  WHERE r.timestamp >= {GRID_START}),
s AS (SELECT hub_id, tag_id, slot, coalesce(arg_max_null(z_accel, seq), 0) AS value FROM r GROUP BY 1, 2, 3),
l AS (SELECT hub_id, tag_id, max(slot) AS last FROM s GROUP BY 1, 2),
g AS (
  SELECT l.hub_id, l.tag_id, gs.slot, l.last
  FROM l, generate_series(greatest(0, l.last - {GRID_WINDOW} + 1), l.last) AS gs(slot)),
u AS (
  SELECT coalesce(g.hub_id, s.hub_id) AS hub_id, coalesce(g.tag_id, s.tag_id) AS tag_id,
         coalesce(g.slot, s.slot) AS slot, g.slot IS NOT NULL AS kept, s.value
  FROM g FULL JOIN s ON g.hub_id = s.hub_id AND g.tag_id = s.tag_id AND g.slot = s.slot),
grid AS (
  SELECT hub_id, tag_id, slot,
         last_value(value IGNORE NULLS) OVER (PARTITION BY hub_id, tag_id ORDER BY slot ROWS UNBOUNDED PRECEDING) AS value,
         kept
  FROM u),
kept AS (
  SELECT hub_id, tag_id, slot, value,
         row_number() OVER (PARTITION BY hub_id, tag_id ORDER BY slot) AS rn,
         coalesce(value - lag(value) OVER (PARTITION BY hub_id, tag_id ORDER BY slot), 0) AS delta
  FROM grid WHERE kept)"""

MOTION_GRID_SQL = _GRID_SQL + "\nSELECT hub_id, tag_id, slot, value FROM kept"

FLIP_EVENTS_SQL = _GRID_SQL + f"""
SELECT hub_id, tag_id, slot, delta, abs(delta) > {FLIP_THRESHOLD} AS flipped FROM kept WHERE rn > 1"""

ACTIVITY_TIMELINE_SQL = _GRID_SQL + f"""
SELECT hub_id, tag_id, {_DISPLAY_SQL.format(t='tag_id')} AS display_id,
  right(string_agg(CASE WHEN rn > 1 AND abs(delta) > {FLIP_THRESHOLD} THEN '|' ELSE '.' END, '' ORDER BY slot),
        {TIMELINE_WIDTH}) AS timeline
FROM kept GROUP BY hub_id, tag_id"""

FLIP_ORDER_SQL = _GRID_SQL + f""",
aged AS (
  SELECT hub_id, tag_id,
         max(slot) - max(slot) FILTER (WHERE rn > 1 AND abs(delta) > {FLIP_THRESHOLD}) AS age
  FROM kept GROUP BY hub_id, tag_id)
SELECT hub_id, tag_id, age, row_number() OVER (PARTITION BY hub_id ORDER BY age DESC, tag_id)::INTEGER AS "order"
FROM aged WHERE age IS NOT NULL"""

GRID_SUMMARY_SQL = _GRID_SQL + f"""
SELECT hub_id, list_sort(list(DISTINCT tag_id)) AS tags, max(least({GRID_WINDOW}, last + 1)) AS longest
FROM l GROUP BY hub_id"""


def motion_grid(
    spark: SparkSession, table_dir: str, start: int = GRID_START, step: int = GRID_STEP, window: int = GRID_WINDOW
) -> DataFrame:
    return mo.motion_grid(_grids(spark, table_dir, start, step, window))


def flip_events(
    spark: SparkSession, table_dir: str, start: int = GRID_START, step: int = GRID_STEP, window: int = GRID_WINDOW,
    threshold: float = FLIP_THRESHOLD,
) -> DataFrame:
    return mo.flip_events(_grids(spark, table_dir, start, step, window), threshold)


def activity_timeline(
    spark: SparkSession, table_dir: str, start: int = GRID_START, step: int = GRID_STEP, window: int = GRID_WINDOW,
    threshold: float = FLIP_THRESHOLD, width: int = TIMELINE_WIDTH,
) -> DataFrame:
    return mo.activity_timeline(_grids(spark, table_dir, start, step, window), threshold, width)


def flip_order(
    spark: SparkSession, table_dir: str, start: int = GRID_START, step: int = GRID_STEP, window: int = GRID_WINDOW,
    threshold: float = FLIP_THRESHOLD,
) -> DataFrame:
    return mo.flip_order(_grids(spark, table_dir, start, step, window), threshold)


def grid_summary(
    spark: SparkSession, table_dir: str, start: int = GRID_START, step: int = GRID_STEP, window: int = GRID_WINDOW
) -> DataFrame:
    return mo.grid_summary(_readings(spark, table_dir), read_table(spark, table_dir, "watchlist"), start, step, window)


TAG_SURVEY_SETUP_SQL = f"""
WITH a AS (
  SELECT hub_id, lower(trim(tag_id)) AS tag_id, floor(sum(rssi)::DOUBLE / count(*))::BIGINT AS avg_rssi
  FROM readings
  WHERE timestamp >= {SURVEY_START} AND timestamp < {SURVEY_START + SURVEY_SECONDS}
    AND hub_id IS NOT NULL AND rssi IS NOT NULL
  GROUP BY 1, 2),
latest AS (SELECT hub_id, max(taken_at) AS taken_at FROM surveys GROUP BY hub_id),
prev AS (
  SELECT s.hub_id, lower(trim(s.tag_id)) AS tag_id, max(s.avg_rssi) AS prev
  FROM surveys s JOIN latest USING (hub_id, taken_at) GROUP BY 1, 2)
SELECT a.hub_id, a.tag_id,
  row_number() OVER (PARTITION BY a.hub_id ORDER BY a.avg_rssi DESC, a.tag_id)::INTEGER AS rank,
  {_DISPLAY_SQL.format(t='a.tag_id')} AS display_id,
  a.avg_rssi, prev.prev - a.avg_rssi AS delta
FROM a LEFT JOIN prev ON a.hub_id = prev.hub_id AND a.tag_id = prev.tag_id
"""


def tag_survey_setup(
    spark: SparkSession, table_dir: str, out_dir: str | None = None, start: int = SURVEY_START, seconds: int = SURVEY_SECONDS
) -> DataFrame:
    """Survey each hub's tags over ``seconds`` from ``start``, rank them, compare with the
    previous survey and save a new version of the survey table, ``surveys.parquet``, in
    which the new surveys stand in place of their hubs' old ones."""
    surveys = stored_surveys(spark, table_dir)
    setup = px.survey_setup(_readings(spark, table_dir), surveys, start, seconds)
    out_dir = run_dir(spark, out_dir, "surveys")
    setup.write.parquet(os.path.join(out_dir, "setup"))
    result = spark.read.parquet(os.path.join(out_dir, "setup"))
    px.replace_surveys(surveys, px.new_snapshot(result, start + seconds)).write.parquet(os.path.join(out_dir, "surveys.parquet"))
    return result


NEAREST_TAGS_SQL = f"""
WITH latest AS (SELECT hub_id, max(taken_at) AS taken_at FROM surveys GROUP BY hub_id),
cur AS (
  SELECT hub_id, tag_id, max(avg_rssi) AS avg_rssi FROM surveys JOIN latest USING (hub_id, taken_at)
  WHERE avg_rssi IS NOT NULL GROUP BY hub_id, tag_id),
ranked AS (
  SELECT hub_id, tag_id, avg_rssi,
         row_number() OVER (PARTITION BY hub_id ORDER BY avg_rssi DESC, tag_id) AS rank,
         count(*) OVER (PARTITION BY hub_id) AS n
  FROM cur)
SELECT hub_id, tag_id, rank::INTEGER AS rank, avg_rssi, n < {NEAREST_N} AS short FROM ranked WHERE rank <= {NEAREST_N}
"""


def nearest_tags(spark: SparkSession, table_dir: str, n: int = NEAREST_N) -> DataFrame:
    return px.nearest_tags(stored_surveys(spark, table_dir), n)


def freshness_now(spark: SparkSession, table_dir: str) -> int:
    """A clock just old enough that the newest survey is exactly at the age limit."""
    newest = stored_surveys(spark, table_dir).agg(F.max("taken_at")).first()[0]
    return int(newest or 0) + px.DEFAULT_MAX_AGE


SNAPSHOT_FRESHNESS_SQL = f"""
WITH now AS (SELECT coalesce(max(taken_at), 0) + {px.DEFAULT_MAX_AGE} AS t FROM surveys),
latest AS (SELECT hub_id, max(taken_at) AS taken_at FROM surveys GROUP BY hub_id)
SELECT h.hub_id, coalesce(l.taken_at, 0) AS taken_at, now.t - coalesce(l.taken_at, 0) AS age,
       now.t - coalesce(l.taken_at, 0) > {px.DEFAULT_MAX_AGE} AS stale
FROM hubs h LEFT JOIN latest l ON h.hub_id = l.hub_id, now
"""


def snapshot_freshness(spark: SparkSession, table_dir: str, now: int | None = None, max_age: int = px.DEFAULT_MAX_AGE) -> DataFrame:
    now = freshness_now(spark, table_dir) if now is None else now
    return px.snapshot_freshness(read_table(spark, table_dir, "hubs"), stored_surveys(spark, table_dir), now, max_age)


def tag_flip_identify(
    spark: SparkSession, table_dir: str, n: int = NEAREST_N, start: int = GRID_START, step: int = GRID_STEP,
    window: int = GRID_WINDOW, threshold: float = FLIP_THRESHOLD, width: int = TIMELINE_WIDTH,
) -> DataFrame:
    """For each hub's ``n`` nearest tags in its latest survey, the flip display: a timeline
    line per tag with readings, whether it flipped and the order of its last flip
    (null when it did not flip)."""
    nearest = px.nearest_tags(stored_surveys(spark, table_dir), n)
    grids = mo.tag_grids(_readings(spark, table_dir), nearest.select("hub_id", "tag_id"), start, step, window)
    display = mo.flip_display(grids, threshold, width)
    ranks = nearest.select("hub_id", F.lower(F.trim("tag_id")).alias("tag_id"), F.col("rank").alias("survey_rank"))
    return (
        display.join(ranks, ["hub_id", "tag_id"], "left")
        .select(
            "hub_id", "tag_id", "display_id", "survey_rank", "timeline",
            F.col("order").isNotNull().alias("flipped"), "age", F.col("order").alias("flip_order"),
        )
    )
