"""Language-model scoring: a log-bilinear neural model over words and their counts.

The most frequent words are known to the neural model one by one; all others share an entry
for each ending (their last two letters) and are weighted within it by smoothed counts. The
model sees the last words of a text and learns from every word of the corpus
(``log_bilinear``): tasks train copies of it on their texts, and the copies are averaged.

Counts of all words stay in a distributed table. Only those of the most frequent words
travel to the tasks; the rarer words of a text look theirs up in a join, which has no hot
keys since the frequent words are gone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagfleet.llm.log_bilinear import CONTEXT, RATE, LogBilinear, Training, begin_training
from tagfleet.llm.sampling import most_frequent
from tagfleet.llm.words import Words, hash_words, small_batches, sum_by_text
from tagfleet.session import materialize

OWN_WORDS = 1 << 14
ENDINGS = 255
FREQUENT_WORDS = 1 << 17
SMOOTHING = 0.1
# The copies that tasks train are averaged after each round. A round takes its share of the texts;
# in corpora of fewer words than this it takes all, repeatedly if need be.
ROUNDS = 4
LEAST_PRESENTATIONS = 1 << 21
_HELD_WORDS = 1 << 20
_PART_ROWS = 256


def _ending(words: Words) -> np.ndarray:
    last = words.data[words.end - 1].astype(np.int64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.int64)
    fold = lambda c: np.where((c >= 65) & (c <= 90), c + 32, c)
    return (fold(last) * 257 + fold(before)) * 40503 % 65521 % ENDINGS


def _count_words(text_col: str):
    def merged(parts: list[tuple]) -> tuple:
        h, ending, n = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(h, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(h[order]) != 0]) if len(h) else np.zeros(0, np.int64)
        return h[order][first], ending[order][first], np.add.reduceat(n[order], first) if len(h) else n

    def rows(h, ending, n) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(ending.astype(np.int16)), pa.array(n)], names=["word", "ending", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in small_batches(batches, text_col):
            words = hash_words(batch.column(text_col))
            held.append(merged([(words.hashes, _ending(words), np.ones(len(words.hashes), np.int64))]))
            size += len(held[-1][0])
            if size > _HELD_WORDS:
                held = [merged(held)]
                size = len(held[0][0])
                if size > _HELD_WORDS // 2:
                    yield rows(*held[0])
                    held, size = [], 0
        if held:
            yield rows(*merged(held))

    return run


@dataclass(frozen=True)
class Lookup:
    """What tasks need: frequent words sorted by hash, with their counts and their numbers in the
    neural model (-1: by ending), the numbers of the endings and of a text's end, and the
    log10 size of every ending."""

    words: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    endings: np.ndarray
    end: int
    ending_size: np.ndarray

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (-1 if not frequent), number in the model, and ending (-1 if it has its own number)."""
        ending = _ending(words)
        if not len(self.words):
            return np.full(len(ending), -1), self.endings[ending], ending
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        hit = self.words[at] == words.hashes
        own = np.where(hit, self.own[at], -1)
        return np.where(hit, self.counts[at], -1), np.where(own >= 0, own, self.endings[ending]), np.where(own >= 0, -1, ending)


@dataclass(frozen=True)
class LanguageModel:
    counts: DataFrame
    tokens: int
    distinct: int
    ends: int
    lookup: Lookup
    network: LogBilinear
    presentations: int  # words and ends that the neural model was shown, repeats included


def _with_context(numbers: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token with those before it, a text's end included, and where texts begin. What
    lies before a text counts as an end."""
    at = first + np.arange(len(first))
    now = np.full(len(numbers) + len(first) - 1, end, np.int64)
    inner = np.ones(len(now), bool)
    inner[at[1:] - 1] = False
    now[inner] = numbers
    place = np.arange(len(now)) - np.repeat(at[:-1], np.diff(at))
    before = [np.where(place >= i, np.r_[np.full(i, end), now][: len(now)], end) for i in range(1, CONTEXT + 1)]
    return np.stack(before, axis=1), now, at


def _parts(training: Training) -> list[tuple[int, slice]]:
    """The model's tables cut into pieces of a few hundred rows."""
    return [(i, slice(lo, lo + _PART_ROWS)) for i, table in enumerate(training.tables) for lo in range(0, len(table), _PART_ROWS)]


def _train_round(texts: DataFrame, text_col: str, lookup: Lookup, training: Training, number: int, repeats: int) -> tuple[Training, int]:
    """Train a copy of the model in every task and average them; also, how many words were shown.

    A row counts by how much each task moved it, so that a word which few tasks met keeps
    what they learned. Pieces of the tables are averaged apart from each other.
    """
    parts = _parts(training)
    rate = RATE * (1 - number / ROUNDS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        rng, mine, held, size, shown = np.random.default_rng([number, task]), training.copy(), [], 0, 0

        def show() -> int:
            before, now = (np.concatenate(x) for x in zip(*held))
            for _ in range(repeats):
                mine.learn(before, now, rate, rng)
            return repeats * len(now)

        for batch in small_batches(batches, text_col):
            words = hash_words(batch.column(text_col))
            before, now, _ = _with_context(lookup.find(words)[1], words.first, lookup.end)
            held.append((before.astype(np.int16), now.astype(np.int16)))
            size += len(now)
            if size > _HELD_WORDS:
                shown += show()
                held, size = [], 0
        if held:
            shown += show()
        if shown:
            for part, (i, rows) in enumerate(parts):
                weight = (mine.moved[i][rows] - training.moved[i][rows])[:, None]
                data = np.hstack([weight * mine.tables[i][rows], weight * mine.moved[i][rows, None], weight])
                yield pa.RecordBatch.from_pydict({"part": [part], "task": [task], "shown": [shown if part == 0 else 0], "data": [data.tobytes()]}, schema)

    def add(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in group["data"])
        return pa.table({"part": group["part"][:1], "shown": [pc.sum(group["shown"]).as_py()], "data": [total.tobytes()]})

    schema = pa.schema([("part", pa.int32()), ("task", pa.int32()), ("shown", pa.int64()), ("data", pa.binary())])
    sums = texts.mapInArrow(learn, "part int, task int, shown bigint, data binary").groupBy("part").applyInArrow(add, "part int, shown bigint, data binary").collect()
    average = training.copy()
    for row in sums:
        i, rows = parts[row.part]
        total = np.frombuffer(row.data).reshape(len(average.moved[i][rows]), -1)
        moved = total[:, -1] > 0
        mean = total[moved, :-1] / total[moved, -1:]
        average.tables[i][rows][moved], average.moved[i][rows][moved] = mean[:, :-1], mean[:, -1]
    return average, sum(r.shown for r in sums)


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn word counts and the neural model from the texts of ``docs``.

    A null text is an empty one and counts as a single end token. With an empty table every
    ending is equally likely.
    """
    texts = docs.select(text_col)
    ends = texts.count()
    counts = materialize(
        texts.mapInArrow(_count_words(text_col), "word bigint, ending smallint, n bigint").groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    )
    sizes = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens = sum(r.n for r in sizes) + ends
    top = most_frequent(counts, FREQUENT_WORDS)
    hashes, n, ending = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["ending"].to_numpy()
    left = np.zeros((ENDINGS, 2))
    for row in sizes:
        left[row.ending] = row.n, row.words
    known = min(OWN_WORDS, len(n))
    np.subtract.at(left, ending[:known], np.stack([n[:known], np.ones(known)], 1))

    # The model numbers words, endings and the end together, by falling frequency.
    often = np.r_[n[:known], left[:, 0], ends].astype(float)
    by_frequency = np.argsort(-often, kind="stable")
    number = np.argsort(by_frequency)
    own = np.r_[number[:known], np.full(len(n) - known, -1)]
    order = np.argsort(hashes)
    ending_size = np.log10(left[:, 0] + SMOOTHING * (left[:, 1] + 1))
    lookup = Lookup(hashes[order], n[order], own[order], number[known:-1], int(number[-1]), ending_size)
    training, shown = begin_training(often[by_frequency]), 0
    slices = ROUNDS if tokens >= LEAST_PRESENTATIONS else 1
    repeats = math.ceil(LEAST_PRESENTATIONS / ROUNDS / max(tokens, 1)) if slices == 1 else 1
    for i in range(ROUNDS if tokens else 0):
        part = texts.filter(F.pmod(F.xxhash64(text_col), F.lit(slices)) == i % slices)
        training, n = _train_round(part, text_col, lookup, training, i, repeats)
        shown += n
    return LanguageModel(counts, tokens, sum(r.words for r in sizes) + (ends > 0), ends, lookup, training.model(), shown)


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text and its end: the first by
    smoothed word counts alone, the second by the neural model with counts inside endings.
    Every row of ``docs`` gives one row; a null text is an empty one.
    """
    lookup, network, ends = model.lookup, model.network, model.ends

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            words = hash_words(batch.column(text_col))
            count, numbers, ending = lookup.find(words)
            before, now, at = _with_context(numbers, words.first, lookup.end)
            frequent = count >= 0
            weight = np.where(frequent, np.log10(np.maximum(count, 0) + SMOOTHING), 0.0)
            inside = np.where(ending >= 0, weight - lookup.ending_size[ending], 0.0)
            score = sum_by_text(network.log_probabilities(before, now) / math.log(10), at) + sum_by_text(inside, words.first)
            base = sum_by_text(weight, words.first) + math.log10(ends + SMOOTHING)
            known = sum_by_text(frequent.astype(np.int64), words.first) + (ends > 0)
            row = batch.column("_row").to_numpy()
            about = pa.StructArray.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first) + 1), pa.array(known), pa.array(base), pa.array(score)],
                names=["doc_id", "n_tokens", "known", "base", "score"],
            )
            # The row about the text itself goes to any task: its key is no word.
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(row * 0x5851F42D4C957F2D), pa.array(np.zeros(len(row), np.int32)), about], names=["row", "word", "n", "about"])
            rare = np.flatnonzero(~frequent)
            if len(rare):
                text, word = words.text_of_word()[rare], words.hashes[rare]
                order = np.lexsort((word, text))
                text, word = text[order], word[order]
                first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(word) != 0)])
                n = np.diff(np.r_[first, len(text)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[text[first]]), pa.array(word[first].view(np.int64)), pa.array(n), pa.nulls(len(first), about.type)], names=["row", "word", "n", "about"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    about = f"struct<doc_id:{kind},n_tokens:bigint,known:bigint,base:double,score:double>"
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", text_col)
    parts = numbered.mapInArrow(run, f"row bigint, word bigint, n int, about {about}")
    counts = model.counts.select(F.col("word").alias("_word"), F.col("n").alias("_count"))
    rare = F.col("n") * F.log10(F.coalesce("_count", F.lit(0)) + SMOOTHING)
    summed = (
        parts.join(counts, F.col("word") == F.col("_word"), "left")
        .groupBy("row")
        .agg(F.first("about", ignorenulls=True).alias("about"), F.sum(rare).alias("rare"), F.sum(F.when(F.col("_count") > 0, F.col("n")).otherwise(0)).alias("rare_known"))
    )
    size = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return summed.select(
        "about.doc_id", "about.n_tokens", (F.col("about.known") + F.col("rare_known")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("about.base") + F.col("rare") - F.col("about.n_tokens") * size).alias("base_score"), (F.col("about.score") + F.col("rare")).alias("score"),
    )
