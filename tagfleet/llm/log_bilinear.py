"""A log-bilinear neural language model in numpy, trained by noise-contrastive estimation.

The vectors of the last ``CONTEXT`` words, each turned by the matrix of its position, add up
to a prediction. Words are scored by their product with it. Words form classes of similar
frequency, so a probability is that of a class times that of a word within it, and both are
normalised by batched matrix products over a few hundred scores instead of all words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CONTEXT = 3
DIMENSIONS = 32
CLASSES = 160
CLASS_NOISE, WORD_NOISE = 64, 16
BATCH = 8192
RATE = 0.2


@dataclass(frozen=True)
class LogBilinear:
    """``turned[i]`` holds every word's vector turned for position ``i`` before the predicted
    word. Words are numbered so that each class is a range, from ``starts[c]`` to ``starts[c + 1]``.
    The last entry of the vectors of words and classes is their bias; predictions have a 1 there."""

    turned: np.ndarray
    words: np.ndarray
    classes: np.ndarray
    starts: np.ndarray

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of P(word | context) for rows of ``CONTEXT`` words, the nearest first."""
        own = (np.searchsorted(self.starts, word, "right") - 1).astype(np.int16)
        order = np.argsort(own, kind="stable")
        out = np.empty(len(word))
        for lo in range(0, len(word), 1 << 17):
            at = order[lo : lo + (1 << 17)]
            predicted = sum(turned[context[at, i]] for i, turned in enumerate(self.turned))
            found = _log_share(predicted, self.classes, own[at])
            cut = np.flatnonzero(np.diff(own[at])) + 1
            for a, b in zip(np.r_[0, cut], np.r_[cut, len(at)]):
                first, last = self.starts[own[at[a]]], self.starts[own[at[a]] + 1]
                if last - first > 1:
                    found[a:b] += _log_share(predicted[a:b], self.words[first:last], word[at[a:b]] - first)
            out[at] = found
        return out


def _log_share(predicted: np.ndarray, vectors: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen vector's share of all, a few thousand predictions at a time."""
    out, block = np.empty(len(predicted)), max(1, (1 << 19) // len(vectors))
    for lo in range(0, len(predicted), block):
        scores = predicted[lo : lo + block] @ vectors.T
        mine = scores[np.arange(len(scores)), chosen[lo : lo + block]]
        top = scores.max()
        if top > 60:  # too great to add up as they are
            tops = scores.max(axis=1)
            scores, mine = scores - tops[:, None], mine - tops
        out[lo : lo + block] = mine - np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


def class_starts(often: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Borders of classes over words in falling order of frequency: frequent words share theirs
    with few others, rare ones with many."""
    upto = np.cumsum(np.sqrt(often))
    return np.r_[np.unique(np.searchsorted(upto, upto[-1] * np.arange(classes) / classes)), len(often)]


def _slope(score: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    score *= 0.5
    np.tanh(score, out=score)
    score += 1
    score *= 0.5
    return score


def _add_up(total: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Add every row of ``slopes`` to the row of ``total`` that ``rows`` names."""
    if not len(rows):
        return
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    pairs = np.take(slopes, order, axis=0).view(np.complex64)  # adds two numbers at a time
    total[rows[first]] += np.add.reduceat(pairs, first, axis=0).view(np.float32)


@dataclass(frozen=True)
class Training:
    """A model while it learns: the vectors of words as context, those of words and classes as
    predictions with their bias last, and a row for the matrix of each position. ``moved`` tells
    for every row how far it was moved so far; steps get shorter with it."""

    share: np.ndarray
    starts: np.ndarray
    tables: list[np.ndarray]
    moved: list[np.ndarray]

    def learn(self, before: np.ndarray, target: np.ndarray, rate: float, rng: np.random.Generator) -> None:
        """Show every example once, in random order.

        Examples are told from noise: classes drawn by frequency, and words drawn by frequency
        from the right word's class. Examples of one batch share the noise.
        """
        order = rng.permutation(len(target))
        for lo in range(0, len(order), BATCH):
            some = order[lo : lo + BATCH]
            some = some[np.argsort(target[some], kind="stable")]
            self._step(before[some], target[some], rate, rng)

    def _step(self, before: np.ndarray, target: np.ndarray, rate: float, rng: np.random.Generator) -> None:
        context, words, classes, position = self.tables
        turns = position.reshape(CONTEXT, DIMENSIONS, DIMENSIONS)
        sizes, class_share = np.diff(self.starts), np.add.reduceat(self.share, self.starts[:-1])
        slopes = [np.zeros_like(t) for t in self.tables]
        seen = [np.take(context, before[:, i], axis=0) for i in range(CONTEXT)]
        predicted = sum(s @ turn for s, turn in zip(seen, turns))
        predicted[:, -1] = 1

        own = np.searchsorted(self.starts, target, "right") - 1
        other = rng.choice(len(sizes), CLASS_NOISE, p=class_share)
        noise = np.log(CLASS_NOISE * class_share).astype(np.float32)
        vectors, drawn = np.take(classes, own, axis=0), classes[other]
        drawn[:, -1] -= noise[other]
        right = _slope(np.einsum("bd,bd->b", predicted, vectors) - noise[own]) - 1
        wrong = _slope(predicted @ drawn.T)
        back = wrong @ drawn
        vectors *= right[:, None]
        back += vectors
        _add_up(slopes[2], other, wrong.T @ predicted)
        border = np.searchsorted(own, np.arange(len(sizes) + 1))
        for i in np.flatnonzero(np.diff(border)):
            slopes[2][i] += right[border[i] : border[i + 1]] @ predicted[border[i] : border[i + 1]]

        noise = np.log(WORD_NOISE * self.share / np.repeat(class_share, sizes)).astype(np.float32)
        vectors = np.take(words, target, axis=0)
        right = _slope(np.einsum("bd,bd->b", predicted, vectors) - noise[target]) - 1
        right[sizes[own] == 1] = 0
        vectors *= right[:, None]
        back += vectors
        _add_up(slopes[1], target, right[:, None] * predicted)
        upto = np.r_[0, np.cumsum(self.share)]
        many = np.flatnonzero((np.diff(border) > 0) & (sizes > 1))
        drawn = upto[self.starts[many]][:, None] + rng.random((len(many), WORD_NOISE)) * class_share[many][:, None]
        rows = np.clip(np.searchsorted(upto, drawn, "right") - 1, self.starts[many][:, None], self.starts[many + 1][:, None] - 1)
        vectors, turned = words[rows], np.empty((*rows.shape, DIMENSIONS), np.float32)
        vectors[:, :, -1] -= noise[rows]
        for i, (a, b) in enumerate(zip(border[many], border[many + 1])):
            wrong = _slope(predicted[a:b] @ vectors[i].T)
            back[a:b] += wrong @ vectors[i]
            turned[i] = wrong.T @ predicted[a:b]
        _add_up(slopes[1], rows.reshape(-1), turned.reshape(-1, DIMENSIONS))

        back[:, -1] = 0
        _add_up(slopes[0], before.T.reshape(-1), np.concatenate([back @ turn.T for turn in turns]))
        slopes[3][:] = [(s.T @ back).reshape(-1) for s in seen]
        for table, moved, slope, length in zip(self.tables, self.moved, slopes, (rate, rate, rate, rate / 10)):
            moved += np.einsum("rd,rd->r", slope, slope) / slope.shape[1]
            slope *= (length / np.sqrt(moved))[:, None]
            table -= slope

    def copy(self) -> Training:
        return Training(self.share, self.starts, [t.copy() for t in self.tables], [m.copy() for m in self.moved])

    def model(self) -> LogBilinear:
        context, words, classes, position = self.tables
        turned = np.stack([context @ turn for turn in position.reshape(CONTEXT, DIMENSIONS, DIMENSIONS)])
        turned[:, :, -1] = np.array([[1]] + [[0]] * (CONTEXT - 1))
        return LogBilinear(turned, words, classes, self.starts)


def begin_training(often: np.ndarray, seed: int = 5) -> Training:
    """A model that gives the words' frequencies. ``often`` holds their counts in falling order."""
    rng = np.random.default_rng(seed)
    share = (often + 0.5) / (often + 0.5).sum()
    starts = class_starts(share)
    class_share = np.add.reduceat(share, starts[:-1])
    context, classes = rng.normal(0, 0.1, (len(share), DIMENSIONS)), rng.normal(0, 0.01, (len(class_share), DIMENSIONS))
    words = np.zeros((len(share), DIMENSIONS))
    words[:, -1] = np.log(share / np.repeat(class_share, np.diff(starts)))
    classes[:, -1] = np.log(class_share)
    position = np.stack([np.eye(DIMENSIONS).reshape(-1) / (i + 1) for i in range(CONTEXT)])
    tables = [context, words, classes, position]
    return Training(share, starts, [t.astype(np.float32) for t in tables], [np.ones(len(t), np.float32) for t in tables])


def fit_log_bilinear(often: np.ndarray, examples: np.ndarray, presentations: int, seed: int = 5) -> LogBilinear:
    """Learn from ``examples`` in memory: rows of ``CONTEXT`` words, the nearest first, and the word after them."""
    training, rng = begin_training(often, seed), np.random.default_rng(seed)
    passes = math.ceil(presentations / len(examples)) if len(examples) else 0
    for i in range(passes):
        training.learn(examples[:, :CONTEXT], examples[:, CONTEXT], RATE * (1 - i / passes), rng)
    return training.model()
