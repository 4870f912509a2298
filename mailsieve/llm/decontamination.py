"""Find and cut passages of test items inside training texts.

The test items' words form one generalised suffix automaton.  Streaming a
document's words through it keeps, at every word, the length of the longest
run that also occurs in some item; wherever that run reaches a whole window,
the words of the window are marked.  Documents are only mapped, never
shuffled, and the automaton's size is bounded by ``max_item_words``: larger
test sets are split into several automata whose marks are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 13
MAX_ITEM_WORDS = 1_000_000

# Word bytes: digits, letters (capitals lowered) and everything beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_RAW_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
    ]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def normal_words(text: bytes) -> list[bytes]:
    """Lower-cased words of UTF-8 text; ASCII punctuation and spaces separate them."""
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several test items."""

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        kept = [(name, words) for name, words in items if words]
        for _, words in kept:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Windows by the state that holds them: state -> {length: item names}.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in kept:
            size = min(window, len(words))
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 < size:
                    continue
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                names = self.windows.setdefault(state, {}).setdefault(size, set())
                if name is not None:
                    names.add(name)
        self._set_triggers()

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        state = last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _split(self, state: int, word: bytes, target: int) -> int:
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _add(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _set_triggers(self) -> None:
        """Per state, the shortest matched length that completes a window."""
        never = 1 << 60
        self.trigger = [never] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = min(self.windows.get(state, {never: None}))
            self.trigger[state] = min(own, self.trigger[self.link[state]])

    def overlaps(self, words: Sequence[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged ``[start, end)`` word spans covered by windows, and the items they come from."""
        edges, link, length, trigger = self.next, self.link, self.length, self.trigger
        spans: list[list[int]] = []
        names: set[str] = set()
        state = matched = 0
        for i, word in enumerate(words):
            target = edges[state].get(word)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = edges[state].get(word)
            if target is None:
                continue
            state = target
            matched += 1
            if matched >= trigger[state]:
                start = i + 1 - self._collect(state, matched, names)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, names

    def _collect(self, state: int, matched: int, names: set[str]) -> int:
        """Add the items whose windows end here; returns the longest such window."""
        longest = 0
        while state > 0:
            for size, found in self.windows.get(state, {}).items():
                if size <= matched:
                    longest = max(longest, size)
                    names |= found
            state = self.link[state]
        return longest


def item_automata(
    spark: SparkSession, items: DataFrame, id_col: str, text_col: str, window: int, max_item_words: int
) -> list:
    """Broadcast automata that together hold every item, each of at most ``max_item_words`` words.

    An item longer than that gets an automaton of its own.
    """

    def shards() -> Iterator[list[tuple[str | None, list[bytes]]]]:
        shard, size = [], 0
        rows = items.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator()
        for name, text in rows:
            words = normal_words((text or "").encode())
            if shard and size + len(words) > max_item_words:
                yield shard
                shard, size = [], 0
            shard.append((name, words))
            size += len(words)
        yield shard

    return [spark.sparkContext.broadcast(ItemAutomaton(s, window)) for s in shards()]


def overlap_with(
    spark: SparkSession,
    text: Column,
    items: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window: int = WINDOW,
    max_item_words: int = MAX_ITEM_WORDS,
) -> Column:
    """Struct column: word count, words inside windows of the items, their spans, and the items.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window as a whole.  Item names are sorted as strings and listed once; items
    without an id still mark words but are not listed.  Null and empty texts
    have no words, spans or items, and neither do null or empty items.
    """
    automata = item_automata(spark, items, id_col, text_col, window, max_item_words)

    @F.arrow_udf(returnType=OVERLAP)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for raw in texts.cast(pa.binary()):
            words = normal_words(raw.as_py() or b"")
            spans: list[list[int]] = []
            names: set[str] = set()
            for automaton in automata:
                found, by = automaton.value.overlaps(words)
                spans += found
                names |= by
            spans = merged(spans) if len(automata) > 1 else spans
            out.append({
                "n_words": len(words),
                "n_hit": sum(end - start for start, end in spans),
                "spans": [{"start": start, "end": end} for start, end in spans],
                "items": sorted(names),
            })
        return pa.array(out, type=_arrow_type())

    return scan(text)


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Union of ``[start, end)`` spans."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _arrow_type() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()),
        ("spans", pa.list_(span)), ("items", pa.list_(pa.string())),
    ])


def over_limit(overlap: Column, max_share: float = 0.05) -> Column:
    """True where marked words make up ``max_share`` of the document or more."""
    hit = overlap["n_hit"]
    return (hit > 0) & (hit >= overlap["n_words"] * F.lit(max_share))


@F.arrow_udf(returnType=T.StringType())
def cut_spans(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
    """The text without its marked word spans; other characters stay as they are."""
    out = []
    for text, overlap in zip(texts, overlaps, strict=True):
        text, spans = text.as_py(), (overlap.as_py() or {}).get("spans")
        if text is not None and spans:
            raw = text.encode()
            words = [m.span() for m in _RAW_WORD.finditer(raw)]
            pieces, at = [], 0
            for span in spans:
                pieces.append(raw[at:words[span["start"]][0]])
                at = words[span["end"] - 1][1]
            text = b"".join([*pieces, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, type=pa.string())
