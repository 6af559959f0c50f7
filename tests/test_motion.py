"""Motion grids and what is read from them, against a plain-Python model on random readings, and a
few cases worked out by hand."""

from __future__ import annotations

import random

import pytest

from tagfleet.operators import motion as mo
from tagfleet.operators.proximity import nearest_tags, rank_by_signal

from conftest import readings

START = 50_000
CRATES = {"dock": ["pallet-1", "pallet-2", "keg", "crate"], "yard": ["keg", "drum"]}


def modelled(given: list[dict], step: int, window: int) -> dict[tuple[str, str], dict[int, float | None]]:
    """Kept slots of every watched tag: the last arrival in a slot counts, null as 0, and empty
    slots repeat the one before."""
    filled: dict = {}
    for seq, r in enumerate(given):
        tag = r["tag_id"].strip().lower()
        if r["timestamp"] >= START and tag in CRATES.get(r["hub_id"], []):
            filled.setdefault((r["hub_id"], tag), {})[(r["timestamp"] - START) // step] = r["z_accel"] or 0.0
    grids = {}
    for key, slots in filled.items():
        value, series = None, {}
        for slot in range(max(slots) + 1):
            value = slots.get(slot, value)
            series[slot] = value
        grids[key] = {s: v for s, v in series.items() if s > max(slots) - window}
    return grids


def changes(grid: dict[int, float | None]) -> dict[int, float]:
    slots = sorted(grid)
    return {b: 0.0 if grid[a] is None or grid[b] is None else grid[b] - grid[a] for a, b in zip(slots, slots[1:])}


@pytest.fixture(scope="module")
def given() -> list[dict]:
    random.seed(21)
    return [
        {"hub_id": (hub := random.choice(["dock", "yard", None])), "tag_id": random.choice(["Pallet-1", "pallet-2 ", "keg", "drum", "stray"]),
         "z_accel": random.choice([1.0, 0.5, 0.0, -1.0, None]), "timestamp": START + random.randrange(-20, 90 if hub == "dock" else 240)}
        for _ in range(260)
    ]


@pytest.fixture(scope="module")
def watchlist(spark):
    return spark.createDataFrame([(h, t.upper()) for h, tags in CRATES.items() for t in tags * 2], "hub_id string, tag_id string")


@pytest.mark.parametrize(("step", "window"), [(1, 80), (7, 5)])
def test_grids_flips_and_display_follow_the_model(spark, given, watchlist, step, window):
    want = modelled(given, step, window)
    grids = mo.tag_grids(readings(spark, given), watchlist, START, step, window).cache()
    key = lambda r: (r.hub_id, r.tag_id)
    found: dict = {}
    for r in mo.motion_grid(grids).collect():
        found.setdefault(key(r), {})[r.slot] = r.value
    assert found == want

    events = {(*key(r), r.slot): (r.delta, r.flipped) for r in mo.flip_events(grids).collect()}
    assert events == {(*k, s): (d, abs(d) > 0.5) for k, grid in want.items() for s, d in changes(grid).items()}

    flips = {k: [s for s, d in changes(grid).items() if abs(d) > 0.5] for k, grid in want.items()}
    lines = {k: "".join("|" if s in flips[k] else "." for s in sorted(grid)) for k, grid in want.items()}
    assert {key(r): r.timeline for r in mo.activity_timeline(grids).collect()} == lines

    for align in ("tag", "time"):
        newest = lambda k: max(max(g) for other, g in want.items() if other[0] == k[0] and (align == "time" or other == k))
        ages = {k: newest(k) - max(s) for k, s in flips.items() if s}
        order = {k: 1 + sum(o[0] == k[0] and (-a, o[1]) < (-ages[k], k[1]) for o, a in ages.items()) for k in ages}
        assert {key(r): (r.age, r.order) for r in mo.flip_order(grids, align=align).collect()} == {k: (a, order[k]) for k, a in ages.items()}
        shown = {key(r): (r.timeline, r.age, r.order) for r in mo.flip_display(grids, align=align).collect()}
        assert shown == {k: (line, ages.get(k), order.get(k)) for k, line in lines.items()}


def test_summary_lists_tags_with_readings(spark, given, watchlist):
    want = modelled(given, 1, 60)
    found = {r.hub_id: (r.tags, r.longest) for r in mo.grid_summary(readings(spark, given), watchlist, START, window=60).collect()}
    assert found == {h: (sorted(t for hub, t in want if hub == h), max(len(g) for (hub, _), g in want.items() if hub == h)) for h in CRATES}


def test_half_a_g_is_no_flip_and_one_reading_neither(spark, watchlist):
    leaning = [{"hub_id": "yard", "tag_id": "drum", "z_accel": z, "timestamp": START + i} for i, z in enumerate([0.75, 0.25, 0.75, 0.2])]
    once = {"hub_id": "dock", "tag_id": "crate", "timestamp": START}
    grids = mo.tag_grids(readings(spark, [*leaning, once]), watchlist, START)
    assert {r.tag_id: (r.timeline, r.age) for r in mo.flip_display(grids).collect()} == {"drum": ("...|", 0), "crate": (".", None)}


def test_nearest_tags_of_the_latest_survey(spark):
    survey = [("dock", "keg", -44, 70), ("dock", "keg", -39, 70), ("dock", "crate", -71, 70), ("dock", "drum", None, 70), ("dock", "lid", -71, 70), ("dock", "gone", -5, 69), ("yard", "keg", -90, 3)]
    table = spark.createDataFrame(survey, "hub_id string, tag_id string, avg_rssi long, taken_at long")
    assert {(r.hub_id, r.tag_id): r.rank for r in rank_by_signal(table.where("taken_at = 69 or hub_id = 'yard'")).collect()} == {("dock", "gone"): 1, ("yard", "keg"): 1}
    found = sorted((r.hub_id, r.rank, r.tag_id, r.avg_rssi, r.short) for r in nearest_tags(table, 2).collect())
    assert found == [("dock", 1, "keg", -39, False), ("dock", 2, "crate", -71, False), ("yard", 1, "keg", -90, True)]
