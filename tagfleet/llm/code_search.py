"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and an index lists the codes by the value of each
segment. A search looks up segment values at growing Hamming radius r. Once every segment
was searched to radius r, all codes within ``segments * (r + 1) - 1`` bits have been seen,
so the search ends as soon as the k-th verified distance is within that bound.

The codes are dealt into blocks with an index each, and the queries into blocks too, so
every task holds one block of either. Equal codes are searched once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagfleet.session import materialize

BITS = 64
CODES_PER_BLOCK = 1 << 18
QUERIES_PER_BLOCK = 1 << 14
LEAST_BLOCKS = 16


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``code``: bit i is set if entry i of the vector is above 0.

    Missing entries give 0. Rows with a null id or vector are left out. A vector of more than
    64 entries does not fit a code and stops the job, so none is searched by a part of it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            if len(lengths) and lengths.max() > BITS:
                raise ValueError(f"a code holds {BITS} entries, but a vector has {lengths.max()}")
            values = np.nan_to_num(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            on = values > 0
            codes = np.zeros(len(lengths), np.uint64)
            np.bitwise_or.at(codes, row[on], np.uint64(1) << place[on].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes.view(np.int64))], names=["id", "code"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).dropna()
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, code bigint")


@cache
def _flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.int64)


class MultiIndex:
    """Codes listed by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        width = int(np.clip(np.log2(max(len(codes), 2)), 4, 16))
        starts = np.linspace(0, BITS, -(-BITS // width) + 1).astype(int)
        self.segments = []
        for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist()):
            values = self._part(codes, lo, hi)
            first = np.r_[0, np.cumsum(np.bincount(values, minlength=1 << (hi - lo)))]
            self.segments.append((lo, hi, np.argsort(values, kind="stable"), first))

    @staticmethod
    def _part(codes, lo: int, hi: int):
        return ((codes >> np.uint64(lo)) & np.uint64((1 << (hi - lo)) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of all codes at least as near as the k-th nearest."""
        seen = np.zeros(len(self.codes), bool)
        for radius in range(BITS + 1):
            for lo, hi, order, first in self.segments:
                if radius > hi - lo:
                    continue
                probes = int(self._part(query, lo, hi)) ^ _flips(hi - lo, radius)
                begin, size = first[probes], first[probes + 1] - first[probes]
                begin, size = begin[size > 0], size[size > 0]
                if len(size):
                    seen[order[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
            places = np.flatnonzero(seen)
            distance = np.bitwise_count(self.codes[places] ^ query)
            covered = len(self.segments) * (radius + 1) - 1
            if len(places) == len(seen) or np.count_nonzero(distance <= covered) >= k:
                break
        if len(places) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            places, distance = places[near], distance[near]
        return places, distance.astype(np.int64)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the k nearest codes of every query.

    Both tables hold ``id`` and ``code``. A row is no neighbour of a query with its id; ties
    go to the smaller id. A query with fewer than k other rows to find gets those.
    """
    most = k + 1  # one may be the query itself
    ranked = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    listed = materialize(codes.dropna().withColumn("_place", ranked).filter(F.col("_place") <= most))
    distinct = listed.filter("_place = 1").select("code", F.col("id").alias("least"))
    asked = materialize(queries.dropna().select(F.col("id").alias("query_id"), F.col("code").alias("query_code")))
    wanted = asked.select("query_code").distinct()
    blocks = max(LEAST_BLOCKS, distinct.count() // CODES_PER_BLOCK + 1)
    query_blocks = wanted.count() // QUERIES_PER_BLOCK + 1

    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    mine = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    left = distinct.select(mine("code", blocks).alias("block"), spread(query_blocks).alias("query_block"), "code", "least")
    right = wanted.select(spread(blocks).alias("block"), mine("query_code", query_blocks).alias("query_block"), "query_code")

    def search(codes: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if codes.num_rows and queries.num_rows:
            codes = codes.sort_by("least")
            index = MultiIndex(codes["code"].to_numpy().view(np.uint64))
            for query in queries["query_code"].to_numpy():
                places, distance = index.nearest(query.view(np.uint64), most)
                best = np.lexsort((places, distance))[:most]
                out.append((np.full(len(best), query), places[best], distance[best]))
        query, place, distance = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        found = codes.select(["code", "least"]).take(pa.array(place))
        return pa.table({"query_code": query, "code": found["code"], "least": found["least"], "distance": distance})

    kind = codes.schema["id"].dataType.simpleString()
    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInArrow(
        search, f"query_code bigint, code bigint, least {kind}, distance bigint"
    )
    top = lambda df, key, by, n: df.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("distance", by))).filter(F.col("rank") <= n)
    best = top(found, "query_code", "least", most).drop("rank", "least")
    rows = top(best.join(listed.select("code", "id"), "code"), "query_code", "id", most).drop("rank", "code")
    mine = asked.join(rows, "query_code").filter(F.col("query_id") != F.col("id"))
    return top(mine, "query_id", "id", k).select("query_id", "rank", "id", "distance")
