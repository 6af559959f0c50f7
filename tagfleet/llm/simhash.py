"""SimHash near-duplicates by anchor-point covering.

A text's 64-bit fingerprint holds, per bit, the majority over the hashes of its word
shingles. Two fingerprints within 3 bits differ in at most one bit in one of their 32-bit
halves. Each half is covered by anchors: the code words of a Hamming code of length 31,
with both values of the last bit. Every 32-bit word lies within one bit of an anchor
(covering radius 1), so a fingerprint copied to all anchors within radius plus threshold,
1 + 1, meets every fingerprint near it at that one's own anchor.

Equal fingerprints are merged before and linked components after the comparison, so a
group of copies costs one row. Anchors with very many different fingerprints are compared
as pairs of blocks in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfleet.llm.components import components
from tagfleet.llm.words import put_column, small_batches, text_bytes
from tagfleet.session import materialize, small_side

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Fingerprints of one anchor that a task compares at once.
ANCHOR_BLOCK = 4096


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text: A-Z lower-cased, ``size``-word shingles, repeats included.

    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    n = max(1, len(words) - size + 1)
    starts = (ends - lengths + 1)[:n].tolist()
    stops = ends[min(size, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for lo in range(0, n, 1 << 15):
        hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts[lo : lo + (1 << 15)], stops[lo : lo + (1 << 15)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint", size: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of its text as a signed 64-bit number; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            data, at = text_bytes(batch.column(text_col))
            found = [fingerprint(data[a:b].tobytes(), size) for a, b in zip(at[:-1], at[1:])]
            yield put_column(batch, {out: pa.array(np.array(found, np.uint64).view(np.int64))})

    kept = [f for f in docs.schema.fields if f.name != out]
    return docs.mapInArrow(run, T.StructType(kept + [T.StructField(out, T.LongType())]))


# Syndrome of the Hamming code: the exclusive or of the positions (1 to 31) of the set bits.
_SYNDROME = np.zeros((4, 256), np.uint32)
for _byte in range(4):
    for _bit in range(8):
        _has = (np.arange(256) >> _bit) & 1
        _SYNDROME[_byte] ^= np.where(_has == 1, (8 * _byte + _bit + 1) % 32, 0).astype(np.uint32)


def anchors_near(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 32-bit word, its own anchor and all anchors within two bits, own included.

    A word with syndrome s is turned into a code word by flipping bit s, or any two bits
    whose positions combine to s. Bit 32 has position 0 and is free.
    """
    half = half.astype(np.uint32)
    s = np.zeros(len(half), np.uint32)
    for byte in range(4):
        s ^= _SYNDROME[byte][(half >> np.uint32(8 * byte)) & np.uint32(255)]
    flip = lambda place: np.where(place > 0, np.uint32(1) << ((place - 1) % 32).astype(np.uint32), 0).astype(np.uint32)
    own = half ^ flip(s)
    near = [own, own ^ np.uint32(1 << 31)]
    for p in range(1, 32):
        other = s ^ np.uint32(p)
        pair = half ^ flip(np.full_like(s, p)) ^ flip(other)
        near.append(np.where((other > p) & (s > 0), pair, own))
    return own, np.stack(near, axis=1)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy every fingerprint to its anchors, once for either half."""
    for batch in batches:
        every = batch.column("fingerprint").to_numpy().view(np.uint64)
        nodes = batch.column("node").to_numpy()
        for lo in range(0, len(every), 1 << 14):
            prints, node = every[lo : lo + (1 << 14)], nodes[lo : lo + (1 << 14)]
            for side in (0, 1):
                own, near = anchors_near((prints >> np.uint64(32 * side)) & np.uint64(0xFFFFFFFF))
                fresh = np.ones(near.shape, bool)
                fresh[:, 1:] = near[:, 1:] != own[:, None]
                row, col = np.nonzero(fresh)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[row, col].astype(np.int64) * 2 + side), pa.array(prints[row].view(np.int64)), pa.array(node[row])],
                    names=["anchor", "fingerprint", "node"],
                )


def spanning_links(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Positions of linked pairs that connect all fingerprints within ``most`` bits, directly
    or through others, with fewer links than fingerprints."""
    links, rest = [], np.arange(len(prints))
    while len(rest) > 1:
        waiting, rest = [int(rest[0])], rest[1:]
        while waiting and len(rest):
            at = waiting.pop()
            close = np.bitwise_count(prints[rest] ^ prints[at]) <= most
            found = rest[close].tolist()
            links += [(at, other) for other in found]
            waiting += found
            rest = rest[~close]
    return links


def _compare_anchors(most: int):
    """Compare the fingerprints of each anchor; rows arrive sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            anchor, node = table["anchor"].to_numpy(), table["node"].to_numpy()
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            cut = np.flatnonzero(np.diff(anchor)) + 1
            first, last = np.r_[0, cut], np.r_[cut, len(anchor)]
            a, b = [], []
            pairs = first[last - first == 2]
            close = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= most]
            a.append(node[close])
            b.append(node[close + 1])
            for lo, hi in zip(*(x[last - first > 2].tolist() for x in (first, last))):
                if found := spanning_links(prints[lo:hi], most):
                    pair = node[np.array(found) + lo]
                    a.append(pair[:, 0])
                    b.append(pair[:, 1])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

        for batch in batches:
            if batch.num_rows == 0:
                continue
            anchor = batch.column("anchor").to_numpy()
            start = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if start:
                yield links(pa.Table.from_batches([*held, batch.slice(0, start)]))
                held = []
            held.append(batch.slice(start))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def near_links(prints: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of fingerprints within ``most`` (at most 3) bits.

    ``prints`` holds different fingerprints with one node each. The links connect every
    group fully but leave out pairs that are already connected at the same anchor.
    """
    if not 0 <= most <= 3:
        raise ValueError("anchors cover distances of 0 to 3 bits")
    near = prints.select("fingerprint", "node").mapInArrow(_to_anchors, "anchor bigint, fingerprint bigint, node bigint")
    crowded = small_side(
        near.groupBy("anchor").count().filter(F.col("count") > ANCHOR_BLOCK)
        .select(F.col("anchor").alias("_crowded"), F.ceil(F.col("count") / ANCHOR_BLOCK).cast("int").alias("_blocks"))
    )
    if crowded.isEmpty():
        dealt = near
    else:
        mine = F.pmod(F.xxhash64("fingerprint"), F.col("_blocks")).cast("int")
        both = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.least(other, mine).cast("long") * (1 << 15) + F.greatest(other, mine))
        marked = near.join(crowded, F.col("anchor") == F.col("_crowded"), "left")
        dealt = marked.withColumn("_pair", F.explode(F.when(F.col("_blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(both)))
        dealt = dealt.select((F.col("anchor") + F.col("_pair") * (1 << 33)).alias("anchor"), "fingerprint", "node")
    together = dealt.repartition("anchor").sortWithinPartitions("anchor")
    return together.mapInArrow(_compare_anchors(most), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text_col: str = "text", size: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    The component is the smallest ``doc_id`` reachable over fingerprints within ``most``
    bits, itself included. Null, empty and blank texts share fingerprint 0 and are linked
    like any others. A row without an id takes the component of the rows with its
    fingerprint, or null if none has an id; it links no others.
    """
    prints = materialize(add_fingerprints(docs.select("doc_id", F.col(text_col).alias("_text")), "_text", size=size).select("doc_id", "fingerprint"))
    groups = materialize(prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("rows")))
    linked = components(near_links(groups, most)).withColumnRenamed("node", "_node")
    shared = (
        groups.join(linked, F.col("node") == F.col("_node"), "left")
        .filter((F.col("rows") > 1) | F.col("_node").isNotNull())
        .select(F.col("fingerprint").alias("_shared"), F.coalesce("component", "node").alias("component"))
    )
    return prints.join(small_side(shared), F.col("fingerprint") == F.col("_shared"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, text_col: str = "text", size: int = SHINGLE_WORDS, most: int = MAX_DISTANCE) -> DataFrame:
    """The row with the smallest ``doc_id`` of every group of near-duplicates, columns unchanged.

    Rows without an id all stay. Of rows that share an id, one of each fingerprint stays if it
    is the first of its group, so different texts are both kept.
    """
    found = materialize(near_duplicates(docs, text_col, size, most))
    repeated = small_side(found.filter("doc_id is not null").groupBy(F.col("doc_id").alias("again")).count().filter("count > 1").select("again"))
    gone = small_side(found.filter("doc_id <> component_id").select(F.col("doc_id").alias("gone")).distinct())
    again, late = docs["doc_id"] == repeated["again"], docs["doc_id"] == gone["gone"]
    if repeated.isEmpty():
        return docs.join(gone, late, "left_anti")
    once = docs.join(repeated, again, "left_anti").join(gone, late, "left_anti")
    first = found.filter("doc_id = component_id").select("doc_id", F.conv("fingerprint", 16, -10).cast("long").alias("print")).distinct()
    whole = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("whole")
    unclear = docs.join(repeated, again, "left_semi").select(docs["doc_id"], docs[text_col].alias("text"), whole)
    kept = add_fingerprints(unclear, "text", "print", size).join(first, ["doc_id", "print"], "left_semi")
    place = F.row_number().over(Window.partitionBy("doc_id", "print").orderBy("text"))
    return once.unionByName(kept.withColumn("place", place).filter("place = 1").select("whole.*"))
