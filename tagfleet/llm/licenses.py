"""Licence scans: winnowed fingerprints pick candidates, banded alignment confirms them.

Every licence text is cut into grams of five words, and of each run of neighbouring grams
the one with the smallest hash enters an inverted index. A document's grams are looked up
in it. Where one hits, the licence is aligned with the words around it, allowing for words
that were added, dropped or changed, and the share of the licence found there is reported.
The index depends only on the licence texts, so documents are scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagfleet.llm.license_texts import LICENSES
from tagfleet.llm.words import LETTERS_ONLY, hash_words, mix, small_batches

GRAM = 5
WINNOW = 4
# Places that words may shift within a licence: a tenth of its words, this many at least.
BAND = 8
LEAST_COVERAGE = 0.7


def _grams(words: np.ndarray) -> np.ndarray:
    """Hash of every run of GRAM words."""
    total = np.zeros(max(len(words) - GRAM + 1, 0), np.uint64)
    for i in range(GRAM):
        total = mix(total + words[i : i + len(total)])
    return total


def winnow(grams: np.ndarray, window: int = WINNOW) -> list[int]:
    """Places of the smallest hash of every ``window`` neighbours, the last one if tied."""
    if not len(grams):
        return []
    chosen = set()
    for lo in range(max(1, len(grams) - window + 1)):
        part = grams[lo : lo + window]
        chosen.add(lo + len(part) - 1 - int(np.argmin(part[::-1])))
    return sorted(chosen)


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Words matched, and first and last matched place, of the best local alignment.

    ``template[i]`` may stand up to ``band`` places from ``words[i + shift]``. A match
    scores 1; a changed, added or dropped word costs 1. Words are numbers from 0 up, and
    words that the template lacks are -1.
    """
    # A cell holds score, matched words and first matched place, 20 bits each, so that the
    # greatest cell is the best alignment.
    point, match = 1 << 40, (1 << 40) + (1 << 20)
    width = 2 * band + 1
    left, right = max(0, band - shift), max(0, len(template) + shift + band - len(words))
    padded = np.concatenate([np.full(left, -1), words, np.full(right, -1)])
    steps = np.arange(width) * point
    above = np.zeros(width + 1, np.int64)  # the cell behind the last stays empty
    best, end = 0, 0
    for i, word in enumerate(template.tolist()):
        lo = i + shift - band
        same = padded[lo + left : lo + left + width] == word
        before = above[:-1]
        row = np.where(same, before + match + (before == 0) * np.arange(lo, lo + width), before - point)
        np.maximum(row, above[1:] - point, out=row)
        row = np.maximum.accumulate(row + steps) - steps
        row[row < point] = 0
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), lo + at
        above[:-1] = row
    return best >> 20 & 0xFFFFF, best & 0xFFFFF, end


class LicenseIndex:
    """Winnowed grams of all licences, and where in which licence each stands."""

    def __init__(self, texts: dict[str, str]):
        self.names = list(texts)
        words = hash_words(pa.array(list(texts.values()), pa.string()), LETTERS_ONLY)
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        entries = sorted((int(grams[at]), n, at) for n, grams in enumerate(map(_grams, self.words)) for at in winnow(grams))
        self.keys = np.array([e[0] for e in entries], np.uint64)
        self.entries = np.array([e[1:] for e in entries], np.int64).reshape(-1, 2)
        self.bands = [max(BAND, len(w) // 10) for w in self.words]
        self.known = [np.unique(w, return_inverse=True, return_counts=True) for w in self.words]

    def match(self, n: int, words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """Words of licence ``n`` found near ``shift``, and the first and last place of them,
        if they are enough to report."""
        size, band = len(self.words[n]), self.bands[n]
        lo = max(0, shift - band)
        part = words[lo : shift + size + band]
        if len(part) < LEAST_COVERAGE * size:
            return None
        known, template, times = self.known[n]
        at = np.minimum(np.searchsorted(known, part), len(known) - 1)
        at[known[at] != part] = -1
        # No alignment matches more words than the two have in common in any order.
        if np.minimum(np.bincount(at[at >= 0], minlength=len(known)), times).sum() < LEAST_COVERAGE * size:
            return None
        matched, first, last = align(template, at, shift - lo, band)
        return (matched, lo + first, lo + last) if matched >= LEAST_COVERAGE * size else None

    def scan(self, words: np.ndarray, grams: np.ndarray, hits: np.ndarray) -> list[tuple[str, float, int, int]]:
        """Licence, coverage, first and last word of every match.

        Of matches that overlap, the one stays that explains the words best: matched words
        count for it, the licence's missing words and foreign words in between against it.
        """
        lo, hi = np.searchsorted(self.keys, grams[hits]), np.searchsorted(self.keys, grams[hits], "right")
        times = hi - lo
        entry = np.arange(times.sum()) + np.repeat(lo - (np.cumsum(times) - times), times)
        number, shift = self.entries[entry, 0], np.repeat(hits, times) - self.entries[entry, 1]
        found = []
        for n in np.unique(number).tolist():
            size, shifts = len(self.words[n]), np.sort(shift[number == n])
            while len(shifts):
                # Begin where most grams agree. Two copies that are each complete enough to
                # report can't be closer than this, so shifts in between mean the same copy.
                reach = self.bands[n] // 2
                votes = np.searchsorted(shifts, shifts + reach, "right") - np.searchsorted(shifts, shifts - reach)
                best = int(shifts[votes.argmax()])
                if match := self.match(n, words, best):
                    matched, first, last = match
                    found.append((3 * matched - size - (last - first + 1), matched, n, first, last))
                shifts = shifts[np.abs(shifts - best) >= max((2 * LEAST_COVERAGE - 1) * size - reach, 1)]
        kept: list[tuple] = []
        for _, matched, n, first, last in sorted(found, key=lambda f: (-f[0], *f[2:])):
            if all(last < a or first > b for _, _, a, b in kept):
                kept.append((matched, n, first, last))
        return [(self.names[n], matched / len(self.words[n]), a, b) for matched, n, a, b in sorted(kept, key=lambda k: k[2])]


def find_licenses(docs: DataFrame, text_col: str = "text", texts: dict[str, str] = LICENSES) -> DataFrame:
    """``doc_id``, ``license``, ``coverage``, ``start`` and ``end`` of every licence text found.

    Coverage is the share of the licence's words that match; start and end are characters,
    end exclusive. Licences of fewer than five words can't be found. A text without a
    licence, a null or an empty one gives no row.
    """
    index = LicenseIndex(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            words = hash_words(batch.column(text_col), LETTERS_ONLY)
            grams = _grams(words.hashes)
            at = np.minimum(np.searchsorted(index.keys, grams), max(len(index.keys) - 1, 0))
            hits = np.flatnonzero(index.keys[at] == grams) if len(index.keys) else np.zeros(0, np.int64)
            text = np.searchsorted(words.first, hits, "right") - 1
            whole = hits + GRAM <= words.first[text + 1]
            hits, text = hits[whole], text[whole]
            rows: list[tuple] = []
            for n in np.unique(text).tolist():
                lo, hi = words.first[n], words.first[n + 1]
                chars = lambda byte: len(words.data[words.offsets[n] : byte].tobytes().decode())
                for name, share, a, b in index.scan(words.hashes[lo:hi], grams[lo:hi], hits[text == n] - lo):
                    rows.append((n, name, share, chars(words.start[lo + a]), chars(words.end[lo + b])))
            place, name, share, start, end = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(place, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                names=["doc_id", "license", "coverage", "start", "end"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_col).mapInArrow(run, f"doc_id {kind}, license string, coverage double, start bigint, end bigint")
