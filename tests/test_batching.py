"""Cutting batches, compacting them into messages and expanding them again."""

from __future__ import annotations

import base64

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagfleet.operators import batching as bat
from tagfleet.sources.envelopes import drain_envelopes

PAYLOAD_SCHEMA = "seq long, hub_id string, batch_id long, timestamp long, tag_id string, measurements string, hci int, rssi int"


def _pending(spark, n: int, hub: str = "hub-1", first_seq: int = 1):
    return spark.createDataFrame(
        [(first_seq + i, hub, 0, 1000 + i // 3, f"t{i % 4}", "0102030405060708", i % 2, -50) for i in range(n)],
        PAYLOAD_SCHEMA,
    )


@pytest.mark.parametrize("pending, batches", [(100, 0), (101, 1), (200, 1), (201, 2)])
def test_batches_are_cut_only_when_more_than_a_batch_waits(spark, pending, batches):
    out = bat.assign_batches(_pending(spark, pending), size=100)
    cut = out.where(F.col("batch_id") > 0).groupBy("batch_id").count().collect()
    assert len(cut) == batches
    assert all(r["count"] == 100 for r in cut)
    assert out.count() == pending


def test_new_batches_follow_the_greatest_id_and_oldest_rows_go_first(spark):
    store = _pending(spark, 250).unionByName(
        spark.createDataFrame([(9999, "hub-1", 7, 1, "x", "00", 0, -1)], PAYLOAD_SCHEMA)
    )
    out = {r["seq"]: r["batch_id"] for r in bat.assign_batches(store, size=100).collect()}
    assert out[9999] == 7
    assert {out[s] for s in range(1, 101)} == {8}
    assert {out[s] for s in range(101, 201)} == {9}
    assert {out[s] for s in range(201, 251)} == {0}


def test_acknowledged_batches_are_dropped_in_any_case(spark):
    store = spark.createDataFrame(
        [(1, "h", 1, 1, "a", "m", 0, -1), (2, "h", 2, 1, "a", "m", 0, -1), (3, "h", 3, 1, "a", "m", 0, -1)], PAYLOAD_SCHEMA
    )
    acks = spark.createDataFrame(
        [("h", 1, "m1", "OK"), ("h", 2, None, "failed"), ("h", 3, "m3", "timeout")],
        "hub_id string, batch_id long, message_id string, status string",
    )
    assert sorted(r["batch_id"] for r in bat.drop_acknowledged(store, acks).collect()) == [2, 3]


def test_compacted_body_blanks_repeated_tags(spark):
    store = spark.createDataFrame(
        [
            (8, "h", 1, 400, "oak", "00", 2, -31),
            (5, "h", 1, 402, "elm", "01", 3, -32),
            (6, "h", 1, 401, "elm", "02", 2, -33),
        ],
        PAYLOAD_SCHEMA,
    )
    r = bat.compact_batches(store).first()
    assert r["rows"] == 3
    assert r["body"] == (
        "402,elm,01,3,-32\n401,,02,2,-33\n400,oak,00,2,-31"
    )


def _envelopes(spark, bodies):
    return spark.createDataFrame(
        [(f"m{i}", b, {"hub_id": "h"}) for i, b in enumerate(bodies)],
        "message_id string, data string, attributes map<string,string>",
    ).withColumn("publish_time", F.current_timestamp())


def _b64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def test_expansion_carries_tags_within_one_message_only(spark):
    # Made-up message bodies: a tag id left out repeats the one before, but not across messages.
    evening = "70,oak,0a,2,-81\n71,,0b,2,-82\n\n72,elm,0c,3,-33"
    morning = "90,,0d,1,-44\n91,,0e,1,-45\n92,fir,0f,1,-46\n93,,10,1,-47\n"
    rows, rejected = drain_envelopes(_envelopes(spark, [_b64(evening), _b64(morning)]))
    got = sorted((r["message_id"], r["line_no"], r["tag_id"]) for r in rows.collect())
    assert got == [
        ("m0", 1, "oak"), ("m0", 2, "oak"), ("m0", 4, "elm"),
        ("m1", 1, None), ("m1", 2, None), ("m1", 3, "fir"), ("m1", 4, "fir"),
    ]
    assert rejected.count() == 0


def test_bad_messages_are_refused_whole(spark):
    # Made-up corrupt deliveries: a 4-field line, a text timestamp, and text that is not base64.
    bodies = [_b64("1,a,aa,0,-1\n1,a,aa,0"), _b64("x,a,aa,0,-1"), "@@not base64@@", _b64("1,a,aa,0,-1")]
    rows, rejected = drain_envelopes(_envelopes(spark, bodies))
    assert sorted(r["message_id"] for r in rejected.collect()) == ["m0", "m1", "m2"]
    assert [r["message_id"] for r in rows.collect()] == ["m3"]


line = st.tuples(
    st.integers(0, 2_000_000_000), st.sampled_from(["oak", "elm", "fir"]),
    st.text("0123456789abcdef", min_size=16, max_size=16), st.integers(0, 3), st.integers(-120, -20),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_expand_undoes_compact(spark, lines):
    store = spark.createDataFrame(
        [(i + 1, "h", 1, t, tag, m, hci, rssi) for i, (t, tag, m, hci, rssi) in enumerate(lines)], PAYLOAD_SCHEMA
    )
    messages = bat.pack_envelopes(bat.compact_batches(store)).withColumn("message_id", F.lit("m")).withColumn(
        "publish_time", F.current_timestamp()
    )
    rows, rejected = drain_envelopes(messages)
    assert rejected.count() == 0
    back = sorted((r["timestamp"], r["tag_id"], r["measurements"], r["hci"], r["rssi"]) for r in rows.collect())
    assert back == sorted(lines)


def test_bundles_keep_or_hold_the_tail(spark):
    df = _pending(spark, 250)
    kept = bat.bundle_by_count(df, ["hub_id"], ["seq"], 100, keep_tail=True)
    held = bat.bundle_by_count(df, ["hub_id"], ["seq"], 100, keep_tail=False)
    assert sorted(r["bundle"] for r in kept.groupBy("bundle").count().collect()) == [0, 1, 2]
    assert held.count() == 200
    one = bat.bundle_by_count(_pending(spark, 100), ["hub_id"], ["seq"], 100, keep_tail=False)
    assert one.select("bundle").distinct().count() == 1 and one.count() == 100
