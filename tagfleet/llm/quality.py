"""Quality classifier: random-indexing word vectors, pooled per text, into a small network.

Every word has a sparse random index vector taken from its hash. A word's context vector
is the sum of the index vectors of its neighbours over the whole corpus. A text is the
mean and the spread of its words' vectors, and a two-layer network turns that into a
probability, whose temperature is set on labelled texts that the network did not see.

The most frequent words have a vector each; rarer ones share a fixed number of hash buckets,
so the vector table is bounded for any corpus. Each task adds up its own table and one
aggregation merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagfleet.llm.sampling import hashed_sample, most_frequent
from tagfleet.llm.words import LETTERS_OR_SYMBOLS, hash_words, put_column, small_batches, sum_by_text
from tagfleet.session import materialize

OWN_WORDS = 1 << 14
BUCKETS = 1 << 13
DIMENSIONS = 32
NONZEROS = 2
# The network is fitted on about this many labelled texts at most, chosen by a hash of their id.
MAX_LABELLED = 20_000
FEATURES = 2 * DIMENSIONS + 2

_CHUNK_WORDS = 1 << 17


def _index_positions(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and signs of the non-zero entries of each word's index vector."""
    out = []
    for j in range(NONZEROS):
        part = hashes >> np.uint64(24 + 8 * j)
        sign = 1 - 2 * ((part >> np.uint64(6)) & np.uint64(1)).astype(np.int64)
        out.append(((part % np.uint64(DIMENSIONS)).astype(np.int64), sign))
    return out


@dataclass(frozen=True)
class WordVectors:
    """``table`` has one row for each of the frequent words, whose hashes ``own`` lists in
    ascending order, and then ``BUCKETS`` rows that all other words share."""

    own: np.ndarray
    table: np.ndarray

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """The row of every word."""
        return _places(self.own, hashes)


def _places(own: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    shared = (hashes % np.uint64(BUCKETS)).astype(np.int64) + len(own)
    if not len(own):
        return shared
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    return np.where(own[at] == hashes, at, shared)


def _count_words(text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            found, n = np.unique(hash_words(batch.column(text_col), LETTERS_OR_SYMBOLS, lower=False).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return run


def _context_tables(text_col: str, own: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = len(own) + BUCKETS
        size = rows * DIMENSIONS
        table, count = np.zeros(size), np.zeros(rows, np.int64)
        for batch in small_batches(batches, text_col):
            words = hash_words(batch.column(text_col), LETTERS_OR_SYMBOLS, lower=False)
            ids = _places(own, words.hashes)
            count += np.bincount(ids, minlength=rows)
            inner = np.ones(max(len(ids) - 1, 0), bool)  # neighbours of one text
            cuts = words.first[1:-1]
            inner[cuts[(cuts > 0) & (cuts < len(ids))] - 1] = False
            left = np.flatnonzero(inner)
            for at, sign in _index_positions(words.hashes):
                table += np.bincount(ids[left] * DIMENSIONS + at[left + 1], sign[left + 1], size)
                table += np.bincount(ids[left + 1] * DIMENSIONS + at[left], sign[left], size)
                table += np.bincount(ids * DIMENSIONS + at, sign, size)
        table = table.astype(np.int64).reshape(rows, DIMENSIONS)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(table[used, d]) for d in range(DIMENSIONS)], names=["place"] + [f"v{d}" for d in range(DIMENSIONS)])

    return run


def learn_word_vectors(docs: DataFrame, text_col: str = "text", own_words: int = OWN_WORDS) -> WordVectors:
    """Context vectors counted over every text of ``docs``.

    The ``own_words`` most frequent words get a vector each. Unused rows are zero.
    """
    texts = docs.select(F.col(text_col))
    counts = texts.mapInArrow(_count_words(text_col), "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    own = np.sort(most_frequent(materialize(counts), own_words)["word"].to_numpy().view(np.uint64))
    sums = [f"v{d}" for d in range(DIMENSIONS)]
    tables = texts.mapInArrow(_context_tables(text_col, own), ", ".join(f"{c} bigint" for c in ["place", *sums]))
    merged = tables.groupBy("place").agg(*[F.sum(c).alias(c) for c in sums]).toArrow()
    vectors = np.zeros((len(own) + BUCKETS, DIMENSIONS), np.float32)
    if merged.num_rows:
        raw = np.stack([merged[c].to_numpy() for c in sums], axis=1).astype(np.float64)
        vectors[merged["place"].to_numpy()] = raw / np.maximum(np.linalg.norm(raw, axis=1, keepdims=True), 1e-9)
    return WordVectors(own, vectors)


def pool(column: pa.Array, vectors: WordVectors) -> np.ndarray:
    """One row per text: mean and standard deviation of its words' vectors, the log of its
    word count and the share of words equal to the word before. A text without words gives
    zeros."""
    words = hash_words(column, LETTERS_OR_SYMBOLS, lower=False)
    ids = vectors.places(words.hashes)
    n = len(words.first) - 1
    total, squares = np.zeros((n, DIMENSIONS)), np.zeros((n, DIMENSIONS))
    for lo in range(0, len(ids), _CHUNK_WORDS):
        hi = min(lo + _CHUNK_WORDS, len(ids))
        a = int(np.searchsorted(words.first, lo, "right")) - 1
        b = int(np.searchsorted(words.first, hi, "left"))
        first = np.clip(words.first[a : b + 1], lo, hi) - lo
        part = vectors.table[ids[lo:hi]]
        total[a:b] += sum_by_text(part, first)
        squares[a:b] += sum_by_text(part * part, first)
    count = np.maximum(np.diff(words.first), 1)[:, None]
    mean = total / count
    spread = np.sqrt(np.maximum(squares / count - mean * mean, 0))
    again = np.zeros(len(ids))
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.first[:-1][np.diff(words.first) > 0]] = 0
    return np.hstack([mean, spread, np.log1p(np.diff(words.first))[:, None] / 10, sum_by_text(again, words.first)[:, None] / count])


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the fitted network; ``score`` gives the probability of label 1."""

    vectors: WordVectors
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def score(self, column: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(pool(column, self.vectors)) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def fit_network(vectors: WordVectors, features: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    Without labelled rows every text scores 0.5; with labels of one value only, the score
    is the share of that value, smoothed by one row of each.
    """
    width = FEATURES
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat, 1.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held = order[: len(order) // 5]
    train = order[len(order) // 5 :]
    centre, scale = features[train].mean(0), features[train].std(0) + 1e-3
    x, y = (features - centre) / scale, labels.astype(float)
    params = [rng.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 64)):
            step += 1
            inner = np.tanh(x[rows] @ params[0] + params[1])
            error = (_sigmoid(inner @ params[2] + params[3]) - y[rows]) / len(rows)
            back = error[:, None] * params[2] * (1 - inner * inner)
            slopes = [x[rows].T @ back + 1e-4 * params[0], back.sum(0), inner.T @ error + 1e-4 * params[2], error.sum(keepdims=True)]
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    layers = (params[0], params[1], params[2], float(params[3][0]))
    raw = QualityModel(vectors, centre, scale, layers, 1.0).logits(features)
    checked = held if len(held) else train
    choices = np.geomspace(0.5, 8, 41)
    best = min(choices, key=lambda t: _log_loss(raw[checked] / t, y[checked]))
    return QualityModel(vectors, centre, scale, layers, float(best))


def fit_quality_model(docs: DataFrame, labels: DataFrame, text_col: str = "text", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from its labelled texts.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); rows with a null in either are
    left out. About ``max_labelled`` of them are used at most, chosen by a hash of the id.
    """
    vectors = learn_word_vectors(docs, text_col)
    chosen = (
        labels.filter("doc_id is not null and quality in (0, 1)")
        .select(F.col("doc_id").alias("_labelled"), F.col("quality").cast("int").alias("_quality"))
    )
    chosen = hashed_sample(chosen, "_labelled", max_labelled)
    texts = docs.select("doc_id", F.col(text_col).alias("_text")).join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            x = pool(batch.column("_text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("_quality"), pa.array(list(x.astype(np.float64)))],
                names=["id", "quality", "x"],
            )

    rows = texts.select("doc_id", "_text", "_quality").mapInArrow(features, "id string, quality int, x array<double>").toArrow()
    rows = rows.sort_by([("id", "ascending"), ("quality", "ascending")])  # the same fit on every run
    x = np.array(rows["x"].to_pylist()).reshape(-1, FEATURES)
    return fit_network(vectors, x, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if the score is 0.5 or more).

    A null text counts as empty and gets a score like any other. Existing columns named
    ``score`` or ``predicted`` are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            score = model.score(batch.column(text_col))
            yield put_column(batch, {"score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32))})

    kept = [f for f in docs.schema.fields if f.name not in ("score", "predicted")]
    schema = T.StructType(kept + [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(run, schema)
