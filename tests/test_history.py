"""History reports on small hand-built readings, with results worked out by hand."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tagfleet.operators import history, ordering

from conftest import readings

H = 3600


@pytest.fixture(params=[1, 50])
def partitions(spark, request):
    """The same result whether a history lies in one task or in many."""
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before[0])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_runs_cross_segments(spark, partitions):
    random.seed(3)
    values = [("hot", i, random.random() < 0.02) for i in range(600)] + [("cold", 5, True), (None, 1, True), (None, 2, False)]
    shuffled = random.sample(values, len(values))
    table = spark.createDataFrame(shuffled, "k string, at int, v boolean")
    found = ordering.number_runs(table, ["k"], ["at"], F.col("v"), lambda a, b: a != b, "run").collect()
    want, run, last = {}, {}, {}
    for k, at, v in values:
        run[k] = run.get(k, 0) + (last.get(k) != v)
        last[k] = v
        want[k, at] = run[k]
    assert {(r.k, r.at): r.run for r in found} == want
    previous = ordering.previous_value(table, ["k"], ["at"], F.col("at"), "before").collect()
    assert {(r.k, r.at): r.before for r in previous} == {(k, at): at - 1 if at and k == "hot" or (k, at) == (None, 2) else None for k, at, _ in values}


def test_tables_sent_to_all_tasks_do_not_grow_with_groups(spark, partitions, monkeypatch):
    sizes, small_side = [], ordering.small_side
    monkeypatch.setattr(ordering, "small_side", lambda df: sizes.append(df.count()) or small_side(df))
    table = spark.range(900).selectExpr("case when id < 600 then 'long' else concat('short ', id div 2) end k", "id at", "id % 3 = 0 v")
    found = ordering.number_runs(table, ["k"], ["at"], F.col("v"), lambda a, b: a != b, "run")
    assert found.where("k = 'long'").agg(F.max("run")).first()[0] == 400 and found.count() == 900
    assert len(sizes) == 2 and max(sizes) < partitions  # a value for each border between tasks at most, not for each group


def test_stays_end_only_at_another_hub(spark, partitions):
    given = [
        {"hub_id": "b", "timestamp": 0}, {"hub_id": "a", "timestamp": 10, "rssi": -60}, {"hub_id": "c", "timestamp": 20, "rssi": -61},
        {"hub_id": "a", "timestamp": 90 * H, "tag_id": " T1"},  # days later, still at a
        {"hub_id": "c", "timestamp": 91 * H, "rssi": -50}, {"hub_id": "a", "timestamp": 91 * H + 1, "rssi": -40}, {"hub_id": "a", "timestamp": 91 * H + 2, "rssi": -70},
        {"hub_id": "a", "timestamp": 92 * H}, {"hub_id": None, "timestamp": 93 * H}, {"hub_id": "z", "timestamp": 93 * H, "rssi": None},
    ]
    when = lambda hour: datetime.fromtimestamp(hour * H, timezone.utc).replace(tzinfo=None)
    stays = sorted(tuple(r) for r in history.tag_stays(readings(spark, given)).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("first_hour", "last_hour")}).collect())
    assert stays == [("t1", "a", when(0), when(90), 2), ("t1", "a", when(92), when(92), 1), ("t1", "c", when(91), when(91), 1)]


def test_excursions_carry_extremes(spark, partitions):
    temperatures = [70, 59.9, 40, 90, 60, 85, float("nan"), 85.1]
    given = [{"timestamp": 100 * i, "temperature": float(t)} for i, t in enumerate(temperatures)]
    given += [{"timestamp": 200, "temperature": 65.0, "hub_id": "h2", "tag_id": "T1 "}, {"timestamp": None, "temperature": 5.0}]
    found = sorted(tuple(r) for r in history.temperature_excursions(readings(spark, given)).collect())
    assert found == [("t1", 100, 300, 200, 40.0, 90.0, False), ("t1", 700, 700, 0, 85.1, 85.1, True)]


def test_handling_is_grouped_by_pauses(spark, partitions):
    z = [(0, 1.0), (10, -1.0), (20, -1.5), (30, 1.0), (30 + H, 0.0), (31 + 2 * H, 1.0), (9 * H, 1.2)]
    given = [{"timestamp": t, "z_accel": v} for t, v in z] + [{"timestamp": 5, "z_accel": float("nan")}, {"timestamp": 9 * H, "z_accel": 1.1}]
    found = sorted(tuple(r) for r in history.handling_periods(readings(spark, given)).collect())
    assert found == [("t1", 10, 30 + H, 3, 2.5), ("t1", 31 + 2 * H, 31 + 2 * H, 1, 1.0)]


@pytest.fixture()
def ordered_rows(monkeypatch):
    """How many rows the history reports put in order over a tag's whole history, by operator."""
    counts = {}

    def counted(name):
        operator = getattr(ordering, name)

        def run(df, *given):
            counts[name] = df.count()
            return operator(df, *given)

        monkeypatch.setattr(history, name, run)

    for name in ("previous_value", "number_runs"):
        counted(name)
    return counts


def many_days(days: int = 5) -> list[dict]:
    """Readings of two tags from before 1970 on, a quiet day among them, with repeats and gaps."""
    random.seed(11)
    times = [random.randrange(d * 24 * H, (d + 1) * 24 * H) for d in range(-2, days - 2) if d for _ in range(80)] + [-1, 0, 24 * H - 1, 24 * H]
    given = [{"tag_id": random.choice(["t1", " T1", "t2"]), "timestamp": t, "seq": i} for i, t in enumerate(times + times[::7])]
    for r in given:
        r |= {"z_accel": random.choice([1.0] * 12 + [-1.0]), "temperature": random.choice([70.0] * 12 + [50.0, 90.0]), "hub_id": random.choice("a" * 12 + "b")}
    odd = [{"tag_id": None}, {"timestamp": None}, {"z_accel": None, "temperature": None, "hub_id": None}, {"z_accel": float("nan"), "temperature": float("nan"), "rssi": None}]
    return given + [{"timestamp": 5, "seq": 10_000 + i} | r for i, r in enumerate(odd)] + random.sample(given, 20)


def by_time(given: list[dict], *values: str) -> dict[str, dict[int, list[dict]]]:
    """Readings with a tag, a time and ``values``, by tag and moment in time order."""
    found = {}
    for r in sorted((r for r in given if r.get("tag_id") and r["timestamp"] is not None and all(r[v] == r[v] is not None for v in values)), key=lambda r: (r["timestamp"], r["seq"])):
        found.setdefault(r["tag_id"].strip().lower(), {}).setdefault(r["timestamp"], []).append(r)
    return found


def test_handling_over_days_orders_few_rows(spark, partitions, ordered_rows):
    given, want = many_days(), []
    for tag, moments in by_time(given, "z_accel").items():
        now = [(t, rs[-1]["z_accel"]) for t, rs in moments.items()]
        periods = []
        for t in [t for (_, before), (t, z) in zip(now, now[1:]) if abs(z - before) > 0.5]:
            if not periods or t - periods[-1][-1] > H:
                periods.append([])
            periods[-1].append(t)
        want += [(tag, p[0], p[-1], len(p), 2.0) for p in periods]
    assert sorted(tuple(r) for r in history.handling_periods(readings(spark, given)).collect()) == sorted(want)
    assert ordered_rows["previous_value"] <= 2 * 2 * 5  # first and last moment of each tag's day


def test_excursions_over_days_order_few_rows(spark, partitions, ordered_rows):
    given, want, changes = many_days(), [], 0
    for tag, moments in by_time(given, "temperature").items():
        runs = []
        for t, rs in moments.items():
            heard = [r["temperature"] for r in rs]
            out = min(heard) < 60 or max(heard) > 85
            if not runs or runs[-1][0] != out:
                runs.append((out, [], []))
            runs[-1][1].append(t)
            runs[-1][2].extend(heard)
        changes += len(runs)
        want += [(tag, at[0], at[-1], at[-1] - at[0], min(heard), max(heard), at is runs[-1][1]) for out, at, heard in runs if out]
    assert sorted(tuple(r) for r in history.temperature_excursions(readings(spark, given)).collect()) == sorted(want)
    assert ordered_rows["number_runs"] <= changes + 2 * 5  # each run, once more for each tag's day


def test_outages_cost_scan_time_only(spark, partitions):
    at = lambda *when: int(datetime(*when, tzinfo=timezone.utc).timestamp())
    hubs = spark.createDataFrame([("h1", "America/New_York", datetime(2026, 10, 1)), ("h1", "America/New_York", datetime(2026, 10, 1))], "hub_id string, tz string, installed_at timestamp")
    friday, monday = at(2026, 10, 30, 21), at(2026, 11, 2, 16)  # 17:00 before and 11:00 after the clock change
    now = at(2036, 11, 3, 16)
    given = [{"timestamp": friday}, {"timestamp": friday}, {"timestamp": monday}, {"timestamp": 5}, {"timestamp": now + 1}]
    given += [{"hub_id": "other", "timestamp": now - 3600}]
    found = sorted(tuple(r) for r in history.hub_outages(readings(spark, given), hubs, now=now).collect())
    # Ten years: 7 hours of that Monday, 2,610 whole week days and 3 hours of the last Monday.
    assert found[0] == ("h1", friday, monday, 4 * H) and found[1][:3] == ("h1", monday, None) and len(found) == 2
    days = sum(datetime.fromtimestamp(d * 86400, timezone.utc).weekday() < 5 for d in range(monday // 86400 + 1, now // 86400))
    assert found[1][3] == 7 * H + days * 10 * H + 3 * H


def test_bias_is_measured_against_the_median(spark):
    temperatures = {"a": [70.0, 72.0], "b": [73.0], "c": [75.0], "D ": [80.0]}
    given = [{"tag_id": t, "temperature": v, "timestamp": 60 * i} for t, vs in temperatures.items() for i, v in enumerate(vs)]
    given += [{"tag_id": t, "temperature": 90.0, "hub_id": "two tags only"} for t in "ab"] + [{"tag_id": "e", "temperature": float("nan")}]
    table = readings(spark, given)
    want = [("a", 1, -3.0), ("b", 1, -1.0), ("c", 1, 1.0), ("d", 1, 6.0)]
    assert sorted(tuple(r) for r in history.sensor_bias(table).collect()) == want
    assert sorted(tuple(r) for r in history.sensor_bias(table.withColumn("temperature", F.col("temperature") + 8)).collect()) == want


def test_tags_on_one_pallet_move_together(spark):
    path = {"p": "aabbca", "q": "ababca", "r": "aaccaa", "s": "a-bbca"}
    given = [{"tag_id": t, "hub_id": hub, "timestamp": i * H} for t, hubs in path.items() for i, hub in enumerate(hubs) if hub != "-"]
    found = sorted(tuple(r) for r in history.assets_moved_together(readings(spark, given)).collect())
    assert found == [("p", "q", 2, 3, 5), ("p", "s", 3, 3, 3), ("q", "s", 2, 5, 3)]


def test_moves_are_found_where_hours_lie_together(spark, monkeypatch):
    random.seed(5)
    path = {t: {hour: random.choice("aabc") for hour in range(-20, 60) if random.random() < 0.9} for t in ("p", "q", "r")}
    path["r"] |= {hour: hub for hour, hub in path["p"].items() if hour > 20}
    given = [{"tag_id": t, "hub_id": hub, "timestamp": hour * H} for t, hubs in path.items() for hour, hub in hubs.items()]
    given += random.sample(given, 30) + [{"tag_id": t, "hub_id": None} for t in path] + [{"tag_id": None}, {"tag_id": "p", "rssi": None}, {"tag_id": "q", "timestamp": None}]
    moves = {}
    for t, hubs in path.items():
        heard = sorted(hubs.items())
        moves[t] = {(hour, before, hub) for (_, before), (hour, hub) in zip(heard, heard[1:]) if hub != before}
    want = [(a, b, len(moves[a] & moves[b]), len(moves[a]), len(moves[b])) for a, b in (("p", "q"), ("p", "r"), ("q", "r"))]

    plans = []
    for module in (history, ordering):
        written = module.materialize
        monkeypatch.setattr(module, "materialize", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or written(df))
    assert sorted(tuple(r) for r in history.assets_moved_together(readings(spark, given)).collect()) == [w for w in want if w[2] >= 2]
    # One shuffle for the mean signals and one for each tag's hours, which then give the moves and their number.
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_no_readings_no_history(spark):
    none = readings(spark, [{}]).where("false")
    hubs = spark.createDataFrame([], "hub_id string, tz string, installed_at timestamp")
    reports = [history.tag_stays, history.temperature_excursions, history.handling_periods, history.sensor_bias, history.assets_moved_together]
    assert [r(none).count() for r in reports] == [0] * 5 and history.hub_outages(none, hubs).count() == 0
