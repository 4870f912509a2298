"""Which languages a text is written in, and in what shares.

A language's model is how often each letter trigram occurs in its labelled
texts, word edges included.  A text is taken for a mixture: each of its words
comes from one language, and expectation-maximisation finds the shares that
explain the words best.  Then the language with the smallest share is left out,
again and again; of all these sets the one with the highest likelihood, less a
penalty for each language, is selected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIGRAM_BITS = 16         # trigrams are hashed to so many bits
SMOOTHING = 0.1           # added to every trigram count
FIRST_STEPS, MORE_STEPS = 8, 4  # of expectation-maximisation: with all languages, and after one is left out
PENALTY = 2.0             # log-likelihood that each language must add, times the log of the text's words
LEAST_LIKELY = -40.0      # a word speaks no stronger against a language than this, relative to its best one
CHARS_AT_ONCE = 1 << 20
UNDETERMINED = "und"
RESULT = "language string, score double, shares map<string, double>"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words of several texts: a trigram for every letter, where each word begins, and the text it is from."""

    trigrams: np.ndarray
    starts: np.ndarray
    text: np.ndarray


def words_of(texts: Sequence[str | None]) -> Words:
    """Split texts into lower-case words, which are runs of letters."""
    lower = [(text or "").lower() for text in texts]
    chars = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[chars]
    padded = np.zeros(len(chars) + 2, np.uint32)
    padded[1:-1] = np.where(letter, chars, 0)
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1]) * np.uint32(0x85EBCA77) + padded[2:]
    trigrams = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TRIGRAM_BITS)
    first = letter & (padded[:-2] == 0)
    ends = np.cumsum([len(text) + 1 for text in lower])
    return Words(trigrams[letter], np.nonzero(first[letter])[0], np.searchsorted(ends, np.nonzero(first)[0], "right"))


def portions(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    """Cut a list of texts into lists of about ``CHARS_AT_ONCE`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= CHARS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_trigrams(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, trigram, n`` over all texts with a language; each task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                total = totals.setdefault(lang, np.zeros(1 << TRIGRAM_BITS, np.int64))
                for some in portions(texts):
                    total += np.bincount(words_of(some).trigrams, minlength=len(total))
        for lang, total in totals.items():
            seen = np.nonzero(total)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                ["lang", "trigram", "n"],
            )

    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    return known.mapInArrow(count, "lang string, trigram int, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Log-likelihood of each trigram by language, one row a language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """``language, score, shares`` of a text.

        ``shares`` are those of the selected languages.  ``language`` has the
        largest one (of equals, the first by name), and ``score`` is that share,
        lower for short texts.  Null texts, texts without letters, and all texts if
        no language was learned are ``und`` with score 0.
        """
        model = self

        @F.arrow_udf(returnType=RESULT)
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.struct([("language", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])
            for batch in batches:
                yield pa.array([row for some in portions(batch.to_pylist()) for row in model.describe(some)], kind)

        return predicted(text)

    def describe(self, texts: Sequence[str | None]) -> list[tuple[str, float, list[tuple[str, float]]]]:
        words = words_of(texts)
        if not self.languages or not len(words.starts):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        fit = np.stack([np.add.reduceat(row[words.trigrams], words.starts) for row in self.weights])
        shares = mixture_shares(fit, words.text, len(texts))
        size = np.bincount(words.text, minlength=len(texts))
        best = shares.argmax(axis=0)
        score = (size * shares.max(axis=0) + 0.5) / (size + 0.5 * len(self.languages))
        return [
            (self.languages[best[k]], min(1.0, float(score[k])), [(name, float(s)) for name, s in zip(self.languages, shares[:, k]) if s > 0])
            if size[k] else (UNDETERMINED, 0.0, [])
            for k in range(len(texts))
        ]


def mixture_shares(fit: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Shares of the selected languages in each text, from each word's log-likelihood by language (one row a language)."""
    count = len(fit)
    likely = np.exp(np.maximum(fit - fit.max(axis=0), LEAST_LIKELY))
    size = np.maximum(np.bincount(text, minlength=texts), 1)
    shares = np.full((count, texts), 1 / count)
    chosen, highest = shares, np.full(texts, -np.inf)
    steps = FIRST_STEPS
    while True:
        for _ in range(steps):
            joint = likely * shares[:, text]
            joint /= joint.sum(axis=0)
            shares = np.stack([np.bincount(text, row, texts) for row in joint]) / size
        explained = np.bincount(text, np.log((likely * shares[:, text]).sum(axis=0)), texts)
        value = explained - PENALTY * np.log1p(size) * (shares > 0).sum(axis=0)
        better = value > highest
        chosen, highest = np.where(better, shares, chosen), np.maximum(value, highest)
        if ((shares > 0).sum(axis=0) <= 1).all():
            return chosen
        # The smallest share goes, and with it all that amount to less than half a word.
        at = np.arange(texts)
        smallest = count - 1 - np.where(shares > 0, shares, np.inf)[::-1].argmin(axis=0)
        gone = shares < 0.5 / size
        gone[smallest, at] = True
        gone[shares.argmax(axis=0), at] = False
        shares = np.where(gone, 0, shares)
        shares /= np.maximum(shares.sum(axis=0), np.finfo(float).tiny)  # texts without words have none
        steps = MORE_STEPS


def fit_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from all rows with a text and a language.  The model has one table of trigrams per language."""
    rows = count_trigrams(labelled, lang_col, text_col).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << TRIGRAM_BITS), SMOOTHING)
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["trigram"]] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
