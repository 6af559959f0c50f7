"""Numbering and carrying values in order when one group holds most of the rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagfleet.operators.ordering import (
    SEGMENT,
    _ordered_segments,
    carry_last_value,
    number_in_order,
    running_max_before,
)


def _rows(n_hot: int = 3000, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(n_hot):
        seq += 1
        rows.append(("hot", rnd.randint(0, 500), seq))
    for hub in ("a", "b", None):
        for _ in range(50):
            seq += 1
            rows.append((hub, rnd.randint(0, 500), seq))
    rnd.shuffle(rows)
    return rows


def test_numbering_matches_a_sort_per_group(spark):
    data = _rows()
    df = spark.createDataFrame(data, "hub string, t int, seq long").repartition(5)
    got = {r["seq"]: r["n"] for r in number_in_order(df, ["hub"], ["t", "seq"], "n").collect()}
    expected = {}
    for hub in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == hub), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_numbering_does_not_depend_on_partition_count(spark):
    data = _rows(800)
    df = spark.createDataFrame(data, "hub string, t int, seq long")
    first = {r["seq"]: r["n"] for r in number_in_order(df.repartition(2), ["hub"], ["t", "seq"], "n").collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {r["seq"]: r["n"] for r in number_in_order(df.repartition(7), ["hub"], ["t", "seq"], "n").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_hot_group_is_split_over_segments(spark):
    df = spark.createDataFrame(_rows(4000), "hub string, t int, seq long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = _ordered_segments(df, ["hub"], ["t", "seq"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot_segments = ranged.where(F.col("hub") == "hot").select(SEGMENT).distinct().count()
    assert hot_segments > 1
    numbered = number_in_order(df, ["hub"], ["t", "seq"], "n")
    assert sorted(r["n"] for r in numbered.where(F.col("hub") == "hot").collect()) == list(range(1, 4001))


def test_carry_last_value(spark):
    data = []
    rnd = random.Random(3)
    for file in ("f1", "f2"):
        for line in range(1, 400):
            marked = rnd.random() < 0.1 and line > 5
            data.append((file, line, line if marked else None))
    df = spark.createDataFrame(data, "file string, line long, mark long")
    got = {(r["file"], r["line"]): r["opened"] for r in carry_last_value(df, ["file"], ["line"], F.col("mark"), "opened").collect()}
    for file in ("f1", "f2"):
        last = None
        for _, line, mark in sorted(r for r in data if r[0] == file):
            last = mark if mark is not None else last
            assert got[(file, line)] == last


def test_running_max_before_matches_a_scan_per_group(spark):
    rnd = random.Random(11)
    data = [(hub, t if rnd.random() > 0.05 else None, seq) for hub, t, seq in _rows(3000)]
    df = spark.createDataFrame(data, "hub string, t int, seq long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["seq"]: r["m"] for r in running_max_before(df, ["hub"], ["seq"], F.col("t"), "m").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for hub in {r[0] for r in data}:
        newest = None
        for _, t, seq in sorted((r for r in data if r[0] == hub), key=lambda r: r[2]):
            assert got[seq] == newest
            if t is not None:
                newest = t if newest is None else max(newest, t)
