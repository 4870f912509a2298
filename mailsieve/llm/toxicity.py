"""Toxicity by a subsequence string kernel and a support vector machine.

Two strings are alike when they share many three-character subsequences, gaps
allowed up to a span and discounted by their length; inserted characters only
dim the likeness.  Labelled texts show which words come up in toxic ones far
more often than chance.  These and ordinary words train a support vector
machine in the space of similarities to landmark words (Nystroem's method).
The machine is linear in the landmarks' subsequences, so it folds into one
table, and a word is scored by looking up its own subsequences.  A document's
probability follows from its highest word scores.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve.llm.logistic import Logistic, fit_logistic

SPAN = 6          # characters that a subsequence of three may stretch over
DECAY = 0.6       # weight of a subsequence per skipped character
SYMBOLS = 97      # characters are told apart by code point modulo this prime
SPELT = (4, 10)   # letters of a word that is written with spaces in it
SVM_COST = 10.0
MAX_EXAMPLES = 3_000
COMMON_WORDS, OTHER_WORDS, MISTAKEN_WORDS = 2_000, 6_000, 4_000
ROUNDS = 3        # trainings, each with the ordinary words that the last one mistook
# Bounds of the labelled sample that is gathered to fit the model.
MAX_TEXTS = 12_000
MAX_CHARS = 20_000
# Distinct words whose scores a worker remembers.
MEMORY = 300_000

# Three or more single letters in a row, each between white space.
_LETTERS_APART = re.compile(r"(?<!\S)[^\W\d](?:\s[^\W\d](?!\S)){2,}+")


def plain_words(text: str) -> list[str]:
    """Lower-cased words between white space, and what may be spelt by letters that stand apart ("i d i o t").

    Where one word ends and the next starts in a row of such letters is
    unknown, so every stretch of the row within ``SPELT`` letters counts.
    """
    text = text.lower()
    words = text.split()
    for row in _LETTERS_APART.findall(text):
        letters = "".join(row.split())
        most = min(len(letters), SPELT[-1])
        words += [letters[k:k + size] for size in range(min(SPELT[0], most), most + 1) for k in range(len(letters) - size + 1)]
    return words


def bare(word: str) -> str:
    """The word without ASCII punctuation around it, unless it is nothing else."""
    return word.strip(string.punctuation) or word


def subsequences(words: Sequence[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Per word length: the words' places, their subsequence codes (a row each) and the codes' weights.

    Words are framed by start and end marks.  Weights have norm 1, which makes
    the kernel of any two words comparable.
    """
    by_length = defaultdict(list)
    for place, word in enumerate(words):
        by_length[len(word)].append(place)
    for length, places in by_length.items():
        joined = "".join(f"\x02{words[p]}\x03" for p in places)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(len(places), length + 2).astype(np.int64) % SYMBOLS
        grams, weights, size = [], [], length + 2
        for last in range(2, min(SPAN, size)):
            for middle in range(1, last):
                head, mid, tail = codes[:, :size - last], codes[:, middle:size - last + middle], codes[:, last:]
                grams.append((head * SYMBOLS + mid) * SYMBOLS + tail)
                weights.append(np.full(size - last, DECAY ** (last - 2)))
        if grams:
            weight = np.concatenate(weights)
            yield places, np.concatenate(grams, axis=1), weight / np.sqrt((weight**2).sum())


@dataclass
class WordMachine:
    """The trained machine as one table of subsequence weights and an offset."""

    table: np.ndarray
    offset: float

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        out = np.full(len(words), self.offset, np.float32)
        for places, grams, weights in subsequences(words):
            for at in range(0, len(places), 4096):
                out[places[at:at + 4096]] += self.table[grams[at:at + 4096]] @ weights
        return out


class WordScores(dict):
    """Remembered scores by word as written."""

    def __init__(self, machine: WordMachine):
        super().__init__()
        self._machine = machine

    def learn(self, texts: Sequence[Sequence[str]]) -> None:
        """Score the texts' new words; forgets the old ones when there are too many."""
        if len(self) > MEMORY:
            self.clear()
        new = list({word for words in texts for word in words if word not in self})
        self.update(zip(new, self._machine([bare(w) for w in new]).tolist(), strict=True))

    def of(self, texts: Sequence[str] | pa.Array) -> list[list[float]]:
        """Features of each text; null is the empty text."""
        out = []
        for at in range(0, len(texts), 256):
            part = texts[at:at + 256]
            part = [plain_words(t or "") for t in (part.to_pylist() if isinstance(part, pa.Array) else part)]
            self.learn(part)
            out += [self.features(words) for words in part]
        return out

    def features(self, words: Sequence[str]) -> list[float]:
        """Second to fourth highest word score, summed excess and length of a text."""
        scores = np.fromiter(map(self.__getitem__, words), np.float64, len(words))
        top = np.full(4, -1.0)
        high = scores[scores > -1.0]
        if len(high) > 4:
            high = np.partition(high, len(high) - 4)[-4:]
        top[:len(high)] = np.sort(high)[::-1]
        excess = np.clip(scores - 0.5, 0, 0.5).sum()
        return [*np.clip(2 * top[1:] - 1, 0, 1), min(2 * excess, 8.0), 2 * excess / np.sqrt(len(words) + 1), np.log1p(len(words))]


@dataclass
class ToxicityModel:
    machine: WordMachine
    calibration: Logistic

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that the text is toxic.  Null counts as the empty text."""
        model = self

        @F.arrow_udf(returnType=T.DoubleType())
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = WordScores(model.machine)
            for batch in batches:
                out = known.of(batch)
                yield pa.array(model.calibration(np.array(out)) if out else [], type=pa.float64())

        return scores(text)


def word_evidence(texts: Sequence[tuple[str, int]]) -> tuple[dict[str, float], Counter]:
    """Signed log-likelihood ratio of each word for toxic texts, and its count in the others."""
    toxic, other = Counter(), Counter()
    for text, label in texts:
        (toxic if label else other).update({bare(w) for w in plain_words(text)})
    share = min(max(sum(label for _, label in texts) / max(len(texts), 1), 1e-6), 1 - 1e-6)
    evidence = {}
    for word in sorted(toxic.keys() | other.keys()):
        a, b = toxic[word], other[word]
        p = a / (a + b)
        ratio = (a * np.log(p / share) if a else 0.0) + (b * np.log((1 - p) / (1 - share)) if b else 0.0)
        evidence[word] = ratio if p > share else -ratio
    return evidence, other


def fit_words(texts: Sequence[tuple[str, int]]) -> WordMachine:
    """Train the word machine: toxic examples by evidence, ordinary words by how common or how mistakable they are.

    A word's evidence must outweigh the number of words tried, so that chance
    alone hardly makes an example.
    """
    evidence, other = word_evidence(texts)
    ranked = sorted(evidence, key=lambda w: (-evidence[w], w))
    enough = np.log(len(evidence) + 1)
    toxic = [w for w in ranked[:MAX_EXAMPLES] if evidence[w] > enough]
    ordinary = sorted((w for w in other if evidence[w] < 0), key=lambda w: (-other[w], w))
    rest = ordinary[COMMON_WORDS:]
    plain = ordinary[:COMMON_WORDS] + rest[::max(1, len(rest) // OTHER_WORDS)][:OTHER_WORDS]
    machine = WordMachine(np.zeros(SYMBOLS**3, np.float32), -1.0)
    if not toxic or not plain:
        return machine
    for _ in range(ROUNDS):
        machine = train_machine(toxic, plain, [evidence[w] for w in toxic], [min(5.0, 1 + other[w] / 5) for w in plain])
        scores = machine(ordinary)
        mistaken = [ordinary[k] for k in (-scores).argsort(kind="stable")[:MISTAKEN_WORDS] if scores[k] > -0.5]
        plain += sorted(set(mistaken) - set(plain))
    return machine


def train_machine(toxic: list[str], plain: list[str], toxic_weight: list[float], plain_weight: list[float]) -> WordMachine:
    """Support vector machine over similarities to landmark words, folded into a table of subsequences."""
    table = np.zeros(SYMBOLS**3, np.float32)
    landmarks = toxic[:250] + plain[:150] + plain[COMMON_WORDS::60][:100] + plain[-100:]
    landmarks = list(dict.fromkeys(landmarks))
    columns = np.unique(np.concatenate([grams.ravel() for _, grams, _ in subsequences(landmarks)]))

    def rows(words: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(words), len(columns)), np.float32)
        for places, grams, weights in subsequences(words):
            at = np.searchsorted(columns, grams).clip(max=len(columns) - 1)
            row = np.repeat(places, grams.shape[1]).reshape(grams.shape)
            hit = columns[at] == grams
            np.add.at(out, (row[hit], at[hit]), np.broadcast_to(weights, grams.shape)[hit])
        return out

    marks = rows(landmarks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    use = values > 1e-4
    whiten = vectors[:, use] / np.sqrt(values[use])
    examples = toxic + plain
    sign = np.r_[np.ones(len(toxic)), -np.ones(len(plain))]
    points = np.concatenate([rows(examples[k:k + 250]) @ marks.T @ whiten for k in range(0, len(examples), 250)])
    weight = np.r_[toxic_weight, plain_weight]
    weight *= np.where(sign > 0, 1 / weight[sign > 0].sum(), 1 / weight[sign < 0].sum()) * len(sign) / 2
    normal = fit_svm(np.c_[points, np.ones(len(points))], sign, weight)
    table[columns] = marks.T @ (whiten @ normal[:-1])
    return WordMachine(table, float(normal[-1]))


def fit_svm(points: np.ndarray, sign: np.ndarray, weight: np.ndarray, steps: int = 40) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the points inside the margin."""
    normal = np.zeros(points.shape[1])
    before = None
    for _ in range(steps):
        inside = sign * (points @ normal) < 1
        if before is not None and (inside == before).all():
            break
        before = inside
        rows, cost = points[inside], SVM_COST * weight[inside]
        normal = np.linalg.solve(np.eye(len(normal)) + (rows * cost[:, None]).T @ rows, rows.T @ (cost * sign[inside]))
    return normal


def fit_toxicity(labelled: Sequence[tuple[str, int]]) -> ToxicityModel:
    """Fit on ``(text, label)`` pairs, label 1 for toxic: two of three texts train words, the rest calibrate.

    Without both labels the score is the smoothed share of label 1.
    """
    machine = fit_words([t for k, t in enumerate(labelled) if k % 3])
    known, held = WordScores(machine), labelled[::3]
    rows = np.array(known.of([text for text, _ in held])).reshape(len(held), len(known.features([])))
    return ToxicityModel(machine, fit_logistic(rows, np.array([label for _, label in held], float)))
