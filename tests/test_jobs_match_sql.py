"""Every job that has a DuckDB statement of its result returns exactly the rows of that SQL, on the
regular tables and on the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tagfleet.plans import history, hubstore, ingest, survey, upkeep, warehouse
from tagfleet.streaming import jobs as streams

from conftest import duck, rows, tables

CASES = {
    "count_readings": (warehouse.count_readings, warehouse.COUNT_READINGS_SQL),
    "distinct_tags": (warehouse.distinct_tags, warehouse.DISTINCT_TAGS_SQL),
    "hub_counts": (warehouse.hub_counts, warehouse.HUB_COUNTS_SQL),
    "hub_status_report": (warehouse.hub_status_report, warehouse.HUB_STATUS_REPORT_SQL),
    "hub_last_seen": (warehouse.hub_last_seen, warehouse.HUB_LAST_SEEN_SQL),
    "hub_count_growth": (warehouse.hub_count_growth, warehouse.HUB_COUNT_GROWTH_SQL),
    "tag_status_hourly": (warehouse.tag_status_hourly, warehouse.TAG_STATUS_HOURLY_SQL),
    "tag_status_daily": (warehouse.tag_status_daily, warehouse.TAG_STATUS_DAILY_SQL),
    "hub_local_tag_status": (warehouse.hub_local_tag_status, warehouse.HUB_LOCAL_TAG_STATUS_SQL),
    "radio_echo_share": (warehouse.radio_echo_share, warehouse.RADIO_ECHO_SHARE_SQL),
    "arrival_lag": (warehouse.arrival_lag, warehouse.ARRIVAL_LAG_SQL),
    "tag_temperature_daily": (warehouse.tag_temperature_daily, warehouse.TAG_TEMPERATURE_DAILY_SQL),
    "scan_hour_coverage": (warehouse.scan_hour_coverage, warehouse.SCAN_HOUR_COVERAGE_SQL),
    "collection_hours_tag_status": (warehouse.collection_hours_tag_status, warehouse.COLLECTION_HOURS_TAG_STATUS_SQL),
    "export_event_reports": (warehouse.export_event_reports, warehouse.EXPORT_EVENT_REPORTS_SQL),
    "filter_time_range": (warehouse.filter_time_range, warehouse.FILTER_TIME_RANGE_SQL),
    "hub_readings_since": (warehouse.hub_readings_since, warehouse.HUB_READINGS_SINCE_SQL),
    "filter_collection_hours": (warehouse.filter_collection_hours, warehouse.FILTER_COLLECTION_HOURS_SQL),
    "purge_hub": (warehouse.purge_hub, warehouse.PURGE_HUB_SQL),
    "tag_history": (warehouse.tag_history, warehouse.TAG_HISTORY_SQL),
    "decode_hex_table": (warehouse.decode_hex_table, warehouse.DECODE_HEX_TABLE_SQL),
    "batch_inventory": (hubstore.batch_inventory, hubstore.BATCH_INVENTORY_SQL),
    "batch_backlog": (hubstore.batch_backlog, hubstore.BATCH_BACKLOG_SQL),
    "latest_readings": (hubstore.latest_readings, hubstore.LATEST_READINGS_SQL),
    "preview_rows": (hubstore.preview_rows, hubstore.PREVIEW_ROWS_SQL),
    "oldest_unsent_batch": (hubstore.oldest_unsent_batch, hubstore.OLDEST_UNSENT_BATCH_SQL),
    "release_batches": (hubstore.release_batches, hubstore.RELEASE_BATCHES_SQL),
    "assign_batches": (hubstore.assign_batches, hubstore.ASSIGN_BATCHES_SQL),
    "publish_pending_batches": (hubstore.publish_pending_batches, hubstore.PUBLISH_PENDING_BATCHES_SQL),
    "watched_readings": (survey.watched_readings, survey.WATCHED_READINGS_SQL),
    "silent_tags": (survey.silent_tags, survey.SILENT_TAGS_SQL),
    "motion_grid": (survey.motion_grid, survey.MOTION_GRID_SQL),
    "flip_events": (survey.flip_events, survey.FLIP_EVENTS_SQL),
    "activity_timeline": (survey.activity_timeline, survey.ACTIVITY_TIMELINE_SQL),
    "flip_order": (survey.flip_order, survey.FLIP_ORDER_SQL),
    "grid_summary": (survey.grid_summary, survey.GRID_SUMMARY_SQL),
    "tag_survey_setup": (survey.tag_survey_setup, survey.TAG_SURVEY_SETUP_SQL),
    "nearest_tags": (survey.nearest_tags, survey.NEAREST_TAGS_SQL),
    "snapshot_freshness": (survey.snapshot_freshness, survey.SNAPSHOT_FRESHNESS_SQL),
    "collector_to_daily_csv": (ingest.collector_to_daily_csv, ingest.COLLECTOR_TO_DAILY_CSV_SQL),
    "sniff_to_payload_store": (ingest.sniff_to_payload_store, ingest.SNIFF_TO_PAYLOAD_STORE_SQL),
    "discovery_rate": (ingest.discovery_rate, ingest.DISCOVERY_RATE_SQL),
    "capture_to_frames": (ingest.capture_to_frames, ingest.CAPTURE_TO_FRAMES_SQL),
    "read_frame_lines": (ingest.read_frame_lines, ingest.READ_FRAME_LINES_SQL),
    "frames_to_weekly_csv": (ingest.frames_to_weekly_csv, ingest.FRAMES_TO_WEEKLY_CSV_SQL),
    "replay_measurement_json": (ingest.replay_measurement_json, ingest.REPLAY_MEASUREMENT_JSON_SQL),
    "load_measurement_csv": (ingest.load_measurement_csv, ingest.LOAD_MEASUREMENT_CSV_SQL),
    "load_payload_csv": (ingest.load_payload_csv, ingest.LOAD_PAYLOAD_CSV_SQL),
    "drain_to_warehouse": (ingest.drain_to_warehouse, ingest.DRAIN_TO_WAREHOUSE_SQL),
    "tag_stays": (history.tag_stays, history.TAG_STAYS_SQL),
    "assets_moved_together": (history.assets_moved_together, history.ASSETS_MOVED_TOGETHER_SQL),
    "temperature_excursions": (history.temperature_excursions, history.TEMPERATURE_EXCURSIONS_SQL),
    "handling_periods": (history.handling_periods, history.HANDLING_PERIODS_SQL),
    "hub_outages": (history.hub_outages, history.HUB_OUTAGES_SQL),
    "sensor_bias": (history.sensor_bias, history.SENSOR_BIAS_SQL),
    "restore_archive": (upkeep.restore_archive, upkeep.RESTORE_ARCHIVE_SQL),
    "backfill_from_captures": (upkeep.backfill_from_captures, upkeep.BACKFILL_FROM_CAPTURES_SQL),
    "merge_broadcasts": (upkeep.merge_broadcasts, upkeep.MERGE_BROADCASTS_SQL),
    "downsample_history": (upkeep.downsample_history, upkeep.DOWNSAMPLE_HISTORY_SQL),
    "refresh_watchlist": (upkeep.refresh_watchlist, upkeep.REFRESH_WATCHLIST_SQL),
    "stream_tag_state": (streams.stream_tag_state, history.TAG_STATE_SQL),
    "stream_ingest": (streams.stream_ingest, ingest.STREAM_INGEST_SQL),
    "stream_timed_export": (streams.stream_timed_export, ingest.STREAM_TIMED_EXPORT_SQL),
    "stream_drain": (streams.stream_drain, ingest.STREAM_DRAIN_SQL),
    "stream_capture_to_frames": (streams.stream_capture_to_frames, ingest.STREAM_CAPTURE_TO_FRAMES_SQL),
    "stream_frames_to_weekly_csv": (streams.stream_frames_to_weekly_csv, ingest.STREAM_FRAMES_TO_WEEKLY_CSV_SQL),
    "stream_hub_health": (streams.stream_hub_health, warehouse.HUB_COUNT_GROWTH_SQL),
    "stream_count_batches": (streams.stream_count_batches, hubstore.STREAM_COUNT_BATCHES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    table_dir = tables(scale)
    got = job(spark, table_dir).toPandas()
    want = duck(table_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows(got) == rows(want)
