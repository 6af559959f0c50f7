"""Bounded, repeatable choices of rows for fitting: labelled examples and frequent words."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """All ``rows`` if there are at most ``at_most``, else about that many, chosen by a hash
    of ``key`` so that every run takes the same. Rows of one key stay together."""
    share = at_most / max(rows.count(), 1)
    if share >= 1:
        return rows
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 32)) < int(share * (1 << 32)))


def most_frequent(counts: DataFrame, at_most: int) -> pa.Table:
    """The words of greatest ``n``. Their least count is found from a histogram first, so that no
    task sorts all words."""
    step = F.floor(F.log2("n") * 16).cast("int")
    histogram = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    taken, least = 0, 0
    for least, size in histogram:
        taken += size
        if taken >= at_most:
            break
    return counts.filter(step >= least).orderBy(F.desc("n"), "word").limit(at_most).toArrow()
