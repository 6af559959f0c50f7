"""Queries whose result is not stated as SQL, checked against brute-force versions."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest

from tagfleet.plans import survey, warehouse

from conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_days_within_tolerance(spark, scale):
    got = {r["hub_id"]: r for r in warehouse.hub_activity_summary(spark, tables(scale)).collect()}
    exact = duckdb.sql(
        f"""SELECT hub_id, sum(rssi) AS s, count(timestamp) AS n,
                   count(DISTINCT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE)) AS days
            FROM '{tables(scale)}/readings.parquet' GROUP BY hub_id"""
    ).fetchall()
    assert len(got) == len(exact)
    for hub, s, n, days in exact:
        r = got[hub]
        assert (r["rssi_sum"], r["dated_rows"]) == (s, n)
        assert abs(r["approx_days"] - days) <= math.ceil(0.1 * days)
        if days <= 1:
            assert r["approx_days"] == days
    ordered = [r["dated_rows"] for r in warehouse.hub_activity_summary(spark, tables(scale)).collect()]
    assert ordered == sorted(ordered, reverse=True)


def _brute_force_flips(table_dir: str):
    con = duckdb.connect()
    surveys = con.execute(f"SELECT hub_id, tag_id, avg_rssi, taken_at FROM '{table_dir}/surveys.parquet'").fetchall()
    latest = {}
    for hub, _, _, taken in surveys:
        latest[hub] = max(latest.get(hub, taken), taken)
    current = defaultdict(list)
    for hub, tag, rssi, taken in surveys:
        if taken == latest[hub] and rssi is not None:
            current[hub].append((-rssi, tag))
    nearest = {(hub, tag.strip().lower()) for hub, tags in current.items() for _, tag in sorted(tags)[: survey.NEAREST_N]}
    readings = con.execute(f"SELECT hub_id, tag_id, seq, z_accel, timestamp FROM '{table_dir}/readings.parquet'").fetchall()
    slots = defaultdict(dict)
    for hub, tag, seq, z, ts in readings:
        if hub is None or tag is None or ts is None or ts < survey.GRID_START:
            continue
        key = (hub, tag.strip().lower())
        if key not in nearest:
            continue
        slot = (ts - survey.GRID_START) // survey.GRID_STEP
        if slot not in slots[key] or seq > slots[key][slot][0]:
            slots[key][slot] = (seq, 0.0 if z is None else z)
    result = {}
    for key, filled in slots.items():
        last = max(filled)
        value, grid = None, []
        for s in range(0, last + 1):
            if s in filled:
                value = filled[s][1]
            grid.append(value)
        kept = grid[-survey.GRID_WINDOW:]
        first = last + 1 - len(kept)
        marks, flips = ".", []
        for i in range(1, len(kept)):
            a, b = kept[i - 1], kept[i]
            delta = b - a if a is not None and b is not None else 0.0
            if abs(delta) > survey.FLIP_THRESHOLD:
                marks += "|"
                flips.append(first + i)
            else:
                marks += "."
        age = last - flips[-1] if flips else None
        result[key] = (marks[-survey.TIMELINE_WIDTH:], age)
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flip_identify_matches_brute_force(spark, scale):
    expected = _brute_force_flips(tables(scale))
    got = {(r["hub_id"], r["tag_id"]): r for r in survey.tag_flip_identify(spark, tables(scale)).collect()}
    assert set(got) == set(expected)
    for key, (timeline, age) in expected.items():
        r = got[key]
        assert r["timeline"] == timeline
        assert r["age"] == age
        assert r["flipped"] == (age is not None)
    by_hub = defaultdict(list)
    for (hub, tag), (_, age) in expected.items():
        if age is not None:
            by_hub[hub].append((-age, tag))
    for hub, tags in by_hub.items():
        for order, (_, tag) in enumerate(sorted(tags), start=1):
            assert got[(hub, tag)]["flip_order"] == order
