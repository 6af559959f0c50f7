"""Near-duplicate texts by b-bit MinHash, with every link confirmed on full shingle sets.

A text's signature holds, for each of ``HASHES`` hash functions, the low ``BITS`` bits of the
least hash among its word shingles, packed into a few numbers. Bands of ``ROWS`` full minima
propose candidates; two texts at the threshold share a band all but certainly. Bit counts of
two packed signatures estimate the similarity, corrected for low bits that agree by chance,
and drop candidates far below the threshold. The rest form families, and within each family
links are confirmed on full sets.

Texts with equal sets are one node, so a group of copies costs one row. No comparison gives
more links than it has nodes, as pairs joined through others are passed over. Crowded bands
and large families are compared as pairs of blocks, each by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.llm.components import components
from tagfleet.llm.words import hash_words, mix, small_batches
from tagfleet.session import materialize, small_side

SHINGLE_WORDS = 5
MIN_PERCENT = 80
HASHES = 128
ROWS = 4
BITS = 2
# Six standard deviations of an estimate from 128 pairs of two low bits.
ESTIMATE_ROOM = 0.22
# Nodes of one band, and shingles of one family, that a task compares at once with as many others.
BAND_BLOCK = 2048
FAMILY_BLOCK = 1 << 17

_RANDOM = np.random.default_rng(12)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different ``size``-word shingles of each text, ascending, and the position
    where each text's begin. A shorter text is one shingle; one without words has none."""
    words = hash_words(column)
    count = np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    joined = np.zeros(len(words.hashes), np.uint64)
    for place in range(size):
        joined += mix(padded[place : place + len(joined)] + _PLACES[place]) * _PLACES[place]
    for i in np.flatnonzero((count > 0) & (count < size)):  # words of the next text don't belong
        own = words.hashes[words.first[i] : words.first[i + 1]]
        joined[words.first[i]] = (mix(own + _PLACES[: len(own)]) * _PLACES[: len(own)]).sum() + np.uint64(len(own))
    shingles = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    ends = words.first[:-1] + shingles
    parts = [np.sort(joined[a:b]) for a, b in zip(words.first[:-1].tolist(), ends.tolist())]
    hashes = mix(np.concatenate([np.zeros(0, np.uint64), *parts]))
    first = np.r_[0, np.cumsum(shingles)]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[first[:-1][shingles > 0]] = True
    return hashes[fresh], np.r_[0, np.cumsum(fresh)][first]


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of the least hashes of non-empty sets, one row per set."""
    minima = np.empty((len(first) - 1, HASHES), np.uint64)
    lo = 0
    while lo < len(minima):  # sets that fit the processor's cache together
        hi = max(lo + 1, int(np.searchsorted(first, first[lo] + (1 << 15), "right")) - 1)
        some, starts = hashes[first[lo] : first[hi]], first[lo:hi] - first[lo]
        for i, factor in enumerate(_FACTORS):
            minima[lo:hi, i] = np.minimum.reduceat(some * factor, starts)
        lo = hi
    mixed = mix(minima)
    bands = np.zeros((len(minima), HASHES // ROWS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands + mixed[:, row::ROWS] + _PLACES[row])
    bands = mix(bands + np.arange(HASHES // ROWS, dtype=np.uint64))
    low = (mixed & np.uint64((1 << BITS) - 1)).reshape(len(minima), HASHES * BITS // 64, 64 // BITS)
    packed = np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)
    return bands.view(np.int64), packed.view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.ravel()))


def _add_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (a digest of the set), ``bands`` and ``bits``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingle_sets(batch.column("text"), size)
            count = np.diff(first)
            full = np.flatnonzero(count)
            bands, bits = signatures(hashes, np.r_[first[:-1][full], first[-1]])
            total = np.r_[np.uint64(0), np.cumsum(hashes)], np.r_[np.uint64(0), np.cumsum(mix(hashes + _PLACES[0]))]
            digest = [pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64)) for t in total]
            per_row = lambda values: _lists(values, np.r_[0, np.cumsum((count > 0) * values.shape[1])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count.astype(np.int64)), *digest, per_row(bands), per_row(bits)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node``, ``component`` and ``shingles``, the hashes of the text's different shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, first = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("component"), _lists(hashes.view(np.int64), first)], names=["node", "component", "shingles"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"node {kind}, component {kind}, shingles array<bigint>")


_LOWEST = np.uint64(sum(1 << (BITS * i) for i in range(64 // BITS)))


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to ``others``, by the share of equal low bits less
    those that agree by chance."""
    differing = bits ^ others
    for i in range(1, BITS):
        differing = differing | (differing >> np.uint64(i))
    unequal = np.bitwise_count(differing & _LOWEST).sum(axis=-1)
    return 1 - unequal / (HASHES * (1 - 0.5**BITS))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rows sorted by a number ``key``, in tables that part no group, with the borders of the groups."""

    def table(parts: list[pa.RecordBatch]) -> tuple[pa.Table, list[int]]:
        whole = pa.Table.from_batches(parts).combine_chunks()
        return whole, [0, *(np.flatnonzero(np.diff(whole[key].to_numpy())) + 1).tolist(), len(whole)]

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column(key).to_numpy()
        start = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
        if start:
            yield table([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield table(held)


def _node_pairs(table: pa.Table, links: list[tuple[int, int]]) -> pa.RecordBatch:
    node = table["node"].combine_chunks()
    node = node.chunk(0) if isinstance(node, pa.ChunkedArray) else node
    at = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([node.take(pa.array(at[:, 0])), node.take(pa.array(at[:, 1]))], names=["a", "b"])


def _matrix(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column and the position where each row's begin."""
    column = table[name].combine_chunks()
    lists = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy().view(np.uint64), offsets - offsets[0]


def likely_links(bits: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Fewer links than signatures that join all estimated at ``least`` alike, directly or through others."""
    links, rest = [], np.arange(len(bits))
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            close = estimated_similarity(bits[at], bits[rest]) >= least
            found = rest[close].tolist()
            links += [(at, other) for other in found]
            waiting += found
            rest = rest[~close]
    return links


def confirmed_links(hashes: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets at least ``percent`` alike that join all that belong together.

    Pairs that are joined already are passed over.
    """
    number = np.unique(hashes, return_inverse=True)[1]
    size, group, links = np.diff(first), np.arange(len(first) - 1), []
    own = np.zeros(len(number), bool)
    for at in range(len(size) - 1):
        fits = 100 * np.minimum(size[at + 1 :], size[at]) >= percent * np.maximum(size[at + 1 :], size[at])
        others = np.flatnonzero(fits & (group[at + 1 :] != group[at])) + at + 1
        if not len(others):
            continue
        own[number[first[at] : first[at + 1]]] = True
        within = np.arange(size[others].sum()) + np.repeat(first[others] - np.r_[0, np.cumsum(size[others])[:-1]], size[others])
        both = np.add.reduceat(own[number[within]], np.r_[0, np.cumsum(size[others])[:-1]], dtype=np.int64)
        own[number[first[at] : first[at + 1]]] = False
        near = others[100 * both >= percent * (size[at] + size[others] - both)]
        links += [(at, other) for other in near.tolist()]
        group[np.isin(group, group[near])] = group[at]
    return links


def _links(sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links that join all nodes of ``sets`` (``node``, ``bands``, ``bits``) that belong together."""
    least = percent / 100 - ESTIMATE_ROOM
    kind = sets.schema["node"].dataType.simpleString()

    def compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in _whole_groups(batches, "key"):
            bits = _matrix(table, "bits")[0].reshape(len(table), -1)
            yield _node_pairs(table, [(lo + a, lo + b) for lo, hi in zip(borders, borders[1:]) for a, b in likely_links(bits[lo:hi], least)])

    def compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in _whole_groups(batches, "key"):
            hashes, first = _matrix(table, "shingles")
            found = []
            for lo, hi in zip(borders, borders[1:]):
                own = confirmed_links(hashes[first[lo] : first[hi]], first[lo : hi + 1] - first[lo], percent)
                found += [(lo + a, lo + b) for a, b in own]
            yield _node_pairs(table, found)

    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy(F.col("band").alias("_band")).agg(F.count("*").alias("members")).filter("members > 1")
    crowd = members.join(shared, F.col("band") == F.col("_band")).withColumn("blocks", F.ceil(F.col("members") / BAND_BLOCK).cast("int"))
    compared = _dealt(crowd, "band").join(sets.select("node", "bits"), "node").select("key", "node", "bits")
    likely = compared.repartition("key").sortWithinPartitions("key").mapInArrow(compare_signatures, f"a {kind}, b {kind}")

    families = components(likely).withColumnRenamed("node", "_node")
    texts = docs.join(small_side(families), F.col("doc_id") == F.col("_node"))
    full = materialize(_full_sets(texts.select("doc_id", "text", "component"), size))
    sizes = full.groupBy(F.col("component").alias("_component")).agg(F.sum(F.size("shingles")).alias("shingles_in"), F.count("*").alias("members"))
    blocks = F.greatest(F.lit(1), F.least(F.ceil(F.col("shingles_in") / FAMILY_BLOCK), F.floor(F.col("members") / 16))).cast("int")
    sized = full.join(small_side(sizes.withColumn("blocks", blocks)), F.col("component") == F.col("_component"))
    return _dealt(sized, "component").select("key", "node", "shingles").repartition("key").sortWithinPartitions("key").mapInArrow(compare_sets, f"a {kind}, b {kind}")


def _dealt(rows: DataFrame, group: str) -> DataFrame:
    """Rows with a ``key`` for every comparison they take part in.

    A group of several ``blocks`` has its nodes dealt into them, and each pair of blocks is
    compared apart from the others.
    """
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(group, F.least(other, mine), F.greatest(other, mine)))
    return rows.withColumn("key", F.explode(meetings))


def near_duplicates(docs: DataFrame, text_col: str = "text", size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked if their sets of ``size``-word shingles (A-Z lower-cased) share at least
    ``percent`` of their union. ``component_id`` is the smallest ``doc_id`` reachable over links,
    itself included, and ``kept`` marks the row that carries it. A null, empty or blank text
    has no shingles and is linked with nothing. Rows that share a ``doc_id`` count as one
    document. A row without an id takes the component of the rows with its set, or null if
    none has an id, and is not kept.
    """
    texts = docs.select("doc_id", F.col(text_col).alias("text"))
    rows = materialize(_add_sets(texts, size))
    filled = rows.filter("n_shingles > 0 and doc_id is not null")
    sets = materialize(
        filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    groups = components(_links(sets, texts, size, percent)).withColumnRenamed("node", "_node")
    found = sets.join(groups, F.col("node") == F.col("_node"), "left").select(
        F.col("set_a").alias("_a"), F.col("set_b").alias("_b"), F.coalesce("component", "node").alias("component")
    )
    same = (F.col("set_a") == F.col("_a")) & (F.col("set_b") == F.col("_b")) & (F.col("n_shingles") > 0)
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return rows.join(found, same, "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    )
