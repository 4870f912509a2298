"""Blocks of count lines are read as plain Python reads each line (lines made up for the test)."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from mailsieve.functions import int_fields

ODD = ["1  2 0", " 1 0", "x", "1 x 0", "+3 -4 12", "99999999999 1", "2147483647 -2147483648", "2147483648 0", "1- 2", "é 1", "0", "7",
       "0000000000012 1", "1\t2", "3 1\r", "0 0 0", "123456789 1234567890 1", "0" * 5000 + " 1"]


def _plain(line: str) -> list[int] | None:
    if not re.fullmatch(r"[+-]?[0-9]+( [+-]?[0-9]+)*", line):
        return None
    numbers = [int(n) if len(n) < 100 else 0 for n in line.split(" ")]  # the only long one is 0
    return numbers if all(-(2**31) <= n < 2**31 for n in numbers) else None


def _lines() -> list[str]:
    draw = random.Random(5)
    usual = [" ".join(str(draw.choice([0, 0, 0, 0, 1, 12, 345])) for _ in range(draw.randint(1, 30))) for _ in range(300)]
    return [line for k, line in enumerate(usual) for line in ([line, ODD[k // 9 % len(ODD)]] if k % 9 == 0 else [line])]


def test_counts_and_cells_equal_plain_python(monkeypatch):
    monkeypatch.setattr(int_fields, "BYTES_AT_ONCE", 500)  # many blocks
    lines = _lines()
    texts = pa.array(["not read ", *[f"{line} " for line in lines]])[1:]
    rows, cells = int_fields.read_counts(texts).to_pylist(), int_fields.read_cells(texts).to_pylist()
    for line, row, cell in zip(lines, rows, cells, strict=True):
        numbers = _plain(line)
        if numbers is None:
            assert row is None and cell is None
            continue
        *counts, label = numbers
        listed = [k for k, n in enumerate(counts) if n != 0 or k == len(counts) - 1]
        assert row == {"label": label, "features": counts}
        assert cell == {"label": label, "n_features": len(counts), "positions": listed, "counts": [counts[k] for k in listed]}


def test_no_lines():
    nothing = pa.array([], pa.string())
    assert len(int_fields.read_counts(nothing)) == len(int_fields.read_cells(nothing)) == 0


def test_bytes_that_are_no_text_make_a_line_invalid():
    texts = pa.array([b"1 \xff 0 ", b"1 2 0 "]).view(pa.string())  # a damaged line, made up for the test
    assert int_fields.read_counts(texts).to_pylist() == [None, {"label": 0, "features": [1, 2]}]
