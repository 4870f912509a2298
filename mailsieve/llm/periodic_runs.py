"""Runs: stretches of words that repeat with a fixed period, such as a phrase said over and over.

Word k and word k + q are equal all through a run of period q.  If a run holds
at least four periods, that holds for 3q words in a row, so it is enough to
compare words at every 2q-th place with those q further on: some such place
lies in the run with q equal words from there.  Over all periods these places
form a harmonic grid of n log n points, most of which end at the first word.

How far two places agree is found with a difference cover: only suffixes
that start at four of every 13 places are sorted.  Any two places
reach such starts after the same few words; from there, the shortest agreement
between neighbours in sorted order, kept in a sparse table, gives the rest.

Texts are handled many at once, joined by marks that differ from each other, so
that no agreement crosses the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS = 4         # the grid is made for this many; more can be asked for
COVER_MODULUS, COVER = 13, (0, 1, 3, 9)  # every difference modulo 13 is one of two members
BYTES_AT_ONCE = 4 << 20
POINTS_AT_ONCE = 1 << 22
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _steps_to_cover() -> np.ndarray:
    """By the places' remainders, how many words on both are in the cover."""
    members = np.isin(np.arange(2 * COVER_MODULUS) % COVER_MODULUS, COVER)
    steps = np.array([members[r:r + COVER_MODULUS] for r in range(COVER_MODULUS)])
    return (steps[:, None, :] & steps[None, :, :]).argmax(axis=2)


class SharedWords:
    """How many words from two places on are equal, in a sequence whose last word is unique."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.zeros(COVER_MODULUS, words.dtype)])
        self.steps = _steps_to_cover()
        places = np.concatenate([np.arange(r, len(words), COVER_MODULUS) for r in COVER])
        self.number = np.full(len(words) + COVER_MODULUS, len(places))  # of each sampled place
        self.number[places] = np.arange(len(places))
        following = self.number[places + COVER_MODULUS]
        # Names of the next 13 words, then of 26, 52, ...: the order of names becomes the order of suffixes.
        names = [self._blocks(places)]
        after = [following]
        while names[-1].max(initial=0) < len(places) - 1:
            nexts = np.append(names[-1] + 1, 0)[after[-1]]
            names.append(np.unique(names[-1] * (len(places) + 1) + nexts, return_inverse=True)[1])
            after.append(np.append(after[-1], len(places))[after[-1]])
        self.rank = names[-1]
        order = self.rank.argsort()
        self.least = [self._neighbours(places, order, names, after)]
        while 1 << len(self.least) < len(order):
            row, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(row[:-half], row[half:]))

    def _blocks(self, places: np.ndarray) -> np.ndarray:
        names = self.words[places]
        for k in range(1, COVER_MODULUS):
            names = names * (self.words.max() + 1) + self.words[places + k]
            names = np.unique(names, return_inverse=True)[1]
        return names

    def _neighbours(self, places, order, names, after) -> np.ndarray:
        """Words shared by each suffix and the next one in sorted order."""
        left, right = order[:-1].copy(), order[1:].copy()
        for name, further in zip(reversed(names), reversed(after), strict=True):
            name, further = np.append(name, -1), np.append(further, len(places))
            same = (name[left] == name[right]) & (left < len(places)) & (right < len(places))
            left, right = np.where(same, further[left], left), np.where(same, further[right], right)
        blocks = places[left] - places[order[:-1]]
        return blocks + self._direct(places[left], places[right], np.full(len(left), COVER_MODULUS))

    def _direct(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both places on, compared one by one, ``most`` at the most."""
        shared, open_at = np.zeros(len(left), int), np.arange(len(left))
        for k in range(most.max(initial=0)):
            open_at = open_at[(most[open_at] > k) & (self.words[left[open_at] + k] == self.words[right[open_at] + k])]
            shared[open_at] += 1
        return shared

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        steps = self.steps[left % COVER_MODULUS, right % COVER_MODULUS]
        shared = self._direct(left, right, steps)
        far = np.nonzero(shared == steps)[0]
        ranks = [self.rank[self.number[side[far] + steps[far]]] for side in (left, right)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            shared[far[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return shared


def grid_points(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of the grid from which ``period`` words equal those one period on, as far as 13 words tell."""
    text = np.repeat(np.arange(len(sizes)), sizes // LEAST_PERIODS)
    period = np.arange(len(text)) - np.searchsorted(text, text) + 1
    points = -(-(sizes[text] - period) // (2 * period))
    found = [(np.empty(0, int), np.empty(0, int))]
    bounds = np.searchsorted(points.cumsum(), np.arange(0, points.sum() + POINTS_AT_ONCE, POINTS_AT_ONCE))
    for a, b in zip(bounds, [*bounds[1:], len(text)], strict=True):
        count = points[a:b]
        q = np.repeat(period[a:b], count)
        step = np.arange(len(q)) - np.repeat(count.cumsum() - count, count)
        place = np.repeat(starts[text[a:b]], count) + 2 * q * step
        for k in range(COVER_MODULUS):
            same = (k >= q) | (words[np.minimum(place + k, len(words) - 1)] == words[np.minimum(place + q + k, len(words) - 1)])
            place, q = place[same], q[same]
        found.append((place, q))
    return np.concatenate([p for p, _ in found]), np.concatenate([q for _, q in found])


def runs_of(words: np.ndarray, sizes: np.ndarray, least_words: int, least_periods: int) -> np.ndarray:
    """``text, start, length, period`` of all runs, in this order, in texts whose words follow each other in ``words``."""
    marks = np.cumsum(sizes + 1) - 1
    starts = marks - sizes
    joined = np.empty(len(words) + len(sizes), np.int64)
    is_mark = np.zeros(len(joined), bool)
    is_mark[marks] = True
    joined[~is_mark], joined[marks] = words, words.max(initial=0) + 1 + np.arange(len(sizes))
    place, period = grid_points(joined, starts, sizes)
    if not len(place):
        return np.empty((0, 4), int)
    # Only texts with a point left are searched further, each between its own mark and the one before.
    kept = np.unique(np.searchsorted(marks, place))
    inside = np.zeros(len(joined) + 1, int)
    np.add.at(inside, starts[kept], 1)
    np.add.at(inside, marks[kept] + 1, -1)
    taken = np.nonzero(inside.cumsum()[:-1])[0]
    place = np.searchsorted(taken, place)
    part = np.concatenate([[joined.max() + 1], joined[taken]])
    part = np.unique(part, return_inverse=True)[1]
    forward = SharedWords(part)(place + 1, place + 1 + period)
    last = len(part) - 1
    backward = SharedWords(part[::-1].copy())(last - place, last - place - period)
    length = backward + forward + period
    long = length >= np.maximum(least_words, least_periods * period)
    start = taken[place[long]] - backward[long]
    text = np.searchsorted(marks, start)
    rows = np.stack([text, start - starts[text], length[long], period[long]], axis=1)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A stretch found with several periods has the smallest of them.
    rows = rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)][:len(rows)]]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def collapse(texts: Sequence[bytes], least_words: int, least_periods: int) -> list[dict]:
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], int)
    codes = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
    runs = runs_of(codes.to_numpy().astype(np.int64), sizes, least_words, least_periods)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    rows = []
    for k, words in enumerate(split):
        own = runs[bounds[k]:bounds[k + 1], 1:]
        if len(own):
            change = np.zeros(len(words) + 1, int)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = compress(words, change.cumsum()[:-1] == 0)
        found = [dict(zip(("start", "length", "period"), run, strict=True)) for run in own.tolist()]
        rows.append({"n_words": int(sizes[k]), "runs": found, "collapsed": b" ".join(words).decode()})
    return rows


def find_runs(text: Column, least_words: int = 6, least_periods: int = 4) -> Column:
    """``n_words, runs, collapsed`` of a text; its words are what ASCII white space separates.

    ``runs`` holds ``start, length, period`` of every stretch of words that has
    this smallest period, at least ``least_words`` words and ``least_periods``
    periods, and cannot be extended, by start, then period.  ``collapsed`` is the
    text without what a run holds after its first period, words joined by one
    space.  A null text has no words.
    """
    if least_periods < LEAST_PERIODS:
        raise ValueError(f"runs of fewer than {LEAST_PERIODS} periods are not searched for")

    @F.arrow_udf(returnType="n_words long, runs array<struct<start long, length long, period long>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, held, size = [], [], 0
            for raw in batch.cast(pa.binary()).to_pylist():
                held.append(raw or b"")
                size += len(held[-1])
                if size >= BYTES_AT_ONCE:
                    rows += collapse(held, least_words, least_periods)
                    held, size = [], 0
            yield pa.array(rows + collapse(held, least_words, least_periods), RESULT)

    return found(text)
