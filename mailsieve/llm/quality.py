"""Text quality by compression: which of two dictionaries shortens a text more?

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text is compressed whole with both; the difference of the two
sizes, relative to the text's length, says which class it resembles.  A
logistic calibration, fitted on labelled texts that did not enter the
dictionaries, turns the sizes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.logistic import Logistic, fit_logistic

DICTIONARY_BYTES = 256 << 10
SAMPLE_BYTES = 1000
LEVEL = 3
# Bounds of the labelled sample that is gathered to fit the model.
MAX_TEXTS = 8_000
MAX_CHARS = 20_000


@dataclass
class QualityModel:
    """Two compression dictionaries and the calibration of their sizes."""

    bad: bytes
    good: bytes
    calibration: Logistic

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the text is good.  Null counts as the empty text."""
        model = self

        @F.arrow_udf(returnType=T.DoubleType())
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            sizes = CompressedSizes(model.bad, model.good)
            for batch in batches:
                rows = [sizes(raw.as_py() or b"") for raw in batch.cast(pa.binary())]
                yield pa.array(model.calibration(features(rows)) if rows else [], type=pa.float64())

        return scores(text)


class CompressedSizes:
    """Sizes of a text compressed with the bad and the good dictionary, and its own size."""

    def __init__(self, bad: bytes, good: bytes):
        self._compressors = [
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data),
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            for data in (bad, good)
        ]

    def __call__(self, raw: bytes) -> tuple[int, int, int]:
        bad, good = (len(c.compress(raw)) for c in self._compressors)
        return bad, good, len(raw)


def features(sizes: Sequence[tuple[int, int, int]]) -> np.ndarray:
    """Size difference and compressed share of the text, their products with its length, per row."""
    bad, good, raw = np.array(sizes, dtype=float).reshape(-1, 3).T
    difference, share, length = (bad - good) / (raw + 1), good / (raw + 1), np.log1p(raw)
    return np.c_[
        difference, (bad - good) / (bad + good), share, share**2,
        length, length**2, difference * length, share * length,
    ]


def dictionary(texts: Sequence[bytes]) -> bytes:
    """A zstandard dictionary of the texts' typical strings; raw text if they are too few to train one."""
    pieces = [t[k:k + SAMPLE_BYTES] for t in texts for k in range(0, len(t), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def fit_quality(labelled: Sequence[tuple[str, int]]) -> QualityModel:
    """Fit on ``(text, label)`` pairs, label 1 for good: even rows build dictionaries, odd rows calibrate.

    Without both labels the score is the smoothed share of label 1.
    """
    raw = [(text.encode(), label) for text, label in labelled]
    bad, good = (dictionary([t for t, label in raw[::2] if label == k]) for k in (0, 1))
    sizes = CompressedSizes(bad, good)
    held = raw[1::2]
    calibration = fit_logistic(features([sizes(t) for t, _ in held]), np.array([label for _, label in held], float))
    return QualityModel(bad, good, calibration)
