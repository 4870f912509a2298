"""Runs against a plain search for every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mailsieve.llm import periodic_runs


def plain_runs(words: list[str], least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, each with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // least_periods + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            length = k - start + period
            if length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            k += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_rest(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_words(rng: random.Random) -> list[str]:
    size = rng.choice([0, 1, 5, 6, 7, 30, 90, 300])
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(size)]
    if size > 10 and rng.random() < 0.7:
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 4))
        words = [words[k if k < start else start + (k - start) % period] for k in range(size)]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_equals_a_plain_search(seed):
    rng = random.Random(seed)
    texts = [made_words(rng) for _ in range(rng.randint(0, 8))]
    for words, row in zip(texts, periodic_runs.collapse([" ".join(t).encode() for t in texts], 6, 4), strict=True):
        runs = plain_runs(words)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (len(words), plain_rest(words, runs))


def test_more_periods_can_be_asked_for_but_not_fewer():
    text = b"x a b a b a b a b a b y " + b"c " * 8
    assert [list(r.values()) for r in periodic_runs.collapse([text], 8, 5)[0]["runs"]] == [[1, 10, 2], [12, 8, 1]]
    assert [list(r.values()) for r in periodic_runs.collapse([text], 6, 6)[0]["runs"]] == [[12, 8, 1]]
    with pytest.raises(ValueError):
        periodic_runs.find_runs(F.lit(""), least_periods=3)


def test_column_on_odd_texts(spark):
    long = "one two three " * 40_000 + "end"
    texts = [None, "", " \t\n", "héé x " * 5, " a\x0ba\n\na a  a a ", long, "a a a a a a", "a a a a a a"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").repartition(2)
    found = [r["f"] for r in rows.select("k", periodic_runs.find_runs(F.col("text")).alias("f")).orderBy("k").collect()]
    assert [f["n_words"] for f in found] == [0, 0, 0, 5, 6, 120_001, 6, 6]
    assert [f["collapsed"] for f in found] == ["", "", "", " ".join(["héé x"] * 5), "a", "one two three end", "a", "a"]
    assert [tuple(r) for r in found[5]["runs"]] == [(0, 120_000, 3)] and found[3]["runs"] == []
    assert rows.limit(0).select(periodic_runs.find_runs(F.col("text"))).count() == 0
