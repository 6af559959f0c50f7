"""Pack tokenized documents into training sequences by best-fit decreasing.

Documents longer than a window are first cut into full windows. The remaining pieces are
packed longest first, each into the open window with the least room that still holds it.
A segment tree over remaining room finds that window in logarithmic time.

Only lengths and checksums leave the tokenizing tasks. Pieces are dealt into groups of
about ``GROUP_PIECES`` that are packed on their own; a group leaves a few windows partly
filled, which does not matter among the thousands that it fills.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagfleet.llm.words import small_batches
from tagfleet.session import materialize

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 50_000

# How the vocabulary's tokenizer cuts text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Marks that are one token wherever a text holds them.
MARKS = {"<|endoftext|>": 50256}


def ranks_path() -> str:
    """The file of merge ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenBytes:
    """Token ids of texts as little-endian 32-bit numbers, from a file of merge ranks.

    ``description`` is the same vocabulary in the JSON form of the ``tokenizers`` library.
    It encodes the few texts that the faster encoder refuses: those with some hundred
    thousand white-space characters in a row.
    """

    def __init__(self, ranks: bytes, description: str):
        self._description = description
        self._slow: Tokenizer | None = None
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=MARKS)

    def __call__(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._slow = self._slow or Tokenizer.from_str(self._description)
            ids = np.array(self._slow.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


def token_pieces(docs: DataFrame, ranks_file: str, text_col: str = "text", window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens, its end token included, cut into windows and a shorter rest.

    One row per piece: doc_id, start, length, ids_crc32 (of the ids as little-endian 32-bit
    numbers) and doc_tokens. A null or empty text is its end token alone. Beside
    ``ranks_file`` lies the same vocabulary with the ending ``.json``.
    """
    ranks, description = Path(ranks_file).read_bytes(), Path(ranks_file).with_suffix(".json").read_text()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenBytes(ranks, description)
        for batch in small_batches(batches, text_col):
            row, start, length, crc, total = [], [], [], [], []
            for i, text in enumerate(batch.column(text_col).to_pylist()):
                ids = tokens(text or "") + end
                for lo in range(0, len(ids), 4 * window):
                    piece = ids[lo : lo + 4 * window]
                    row.append(i)
                    start.append(lo // 4)
                    length.append(len(piece) // 4)
                    crc.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, total)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *numbers], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return docs.select("doc_id", text_col).mapInArrow(run, schema)


def best_fit(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """Window number and offset for pieces given longest first, none longer than a window."""
    leaves = 1 << window.bit_length()
    tree = [0] * (2 * leaves)  # open windows below each node; leaf r holds those with room r
    open_with: list[list[int]] = [[] for _ in range(window + 1)]
    placed, offsets, windows = [], [], 0

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            tree[node] += by
            node >>= 1

    for length in lengths:
        node = length + leaves
        while not tree[node]:  # next subtree to the right
            while node & 1:
                node >>= 1
            if not node:
                break
            node += 1
        if node:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            at = open_with[room].pop()
            change(room, -1)
        else:
            room, at = window, windows
            windows += 1
        placed.append(at)
        offsets.append(window - room)
        if room > length:
            open_with[room - length].append(at)
            change(room - length, 1)
    return placed, offsets


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; a sequence has no gaps from offset 0."""
    pieces = materialize(pieces)
    groups = pieces.count() // group_pieces + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        placed, offsets = best_fit(table["length"].to_pylist(), window)
        group = table["_group"][0].as_py() << 32
        return table.drop_columns("_group").append_column("sequence_id", pa.array(np.array(placed, np.int64) + group)).append_column("offset", pa.array(offsets, pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("_group").applyInArrow(run, f"{fields}, sequence_id bigint, offset bigint")
