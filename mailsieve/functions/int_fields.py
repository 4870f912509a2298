"""Lines of single-space separated integers, read many at once.

Nearly all fields of a count line are one digit long, so a block of lines is
read by a few array operations over its bytes.  Lines with signs or long
numbers are rare and read one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A 32-bit integer has at most ten digits after its leading zeros.
INTEGERS = re.compile(r"[+-]?[0-9]{1,10}(?: [+-]?[0-9]{1,10})*")
LEADING_ZEROS = re.compile(r"(?<![0-9])0+(?=[0-9])")
# Longest number that is read without looking at its range.
PLAIN_DIGITS = 9
# Text that is read at once; its arrays then stay near the processor.
BYTES_AT_ONCE = 1 << 17
SPACE, ZERO = 32, 48
COUNTS = pa.struct([("label", pa.int32()), ("features", pa.list_(pa.int32()))])
CELLS = pa.struct([
    ("label", pa.int32()), ("n_features", pa.int32()), ("positions", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
])


def _one_line(text: str) -> np.ndarray | None:
    """A line's 32-bit integers, or None if it has anything else."""
    text = LEADING_ZEROS.sub("", text)
    if not INTEGERS.fullmatch(text):
        return None
    numbers = [int(field) for field in text.split(" ")]
    if min(numbers) < -(1 << 31) or max(numbers) >= 1 << 31:
        return None
    return np.array(numbers, np.int32)


def _block(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``values, sizes, valid`` of lines that each end in one added space; ``starts`` has one more entry, the end."""
    ends = np.flatnonzero(data == SPACE)
    lengths = np.diff(ends, prepend=-1) - 1
    values = (data[ends - 1] - ZERO).astype(np.int32)
    longer, power = np.flatnonzero(lengths > 1), 1
    for digit in range(2, PLAIN_DIGITS + 1):
        power *= 10
        longer = longer[lengths[longer] >= digit]
        if not len(longer):
            break
        values[longer] += (data[ends[longer] - digit].astype(np.int32) - ZERO) * power
    bounds = np.searchsorted(ends, starts)
    odd = np.flatnonzero((data - ZERO > 9) & (data != SPACE))  # unsigned: what lies before the digits is large
    odd = np.concatenate([odd, ends[(lengths < 1) | (lengths > PLAIN_DIGITS)]])
    sizes, valid = np.diff(bounds), np.ones(len(starts) - 1, bool)
    if len(odd):
        parts = np.split(values, bounds[1:-1])
        for k in np.unique(np.searchsorted(starts, odd, "right") - 1).tolist():
            line = _one_line(data[starts[k]:starts[k + 1] - 1].tobytes().decode(errors="replace"))
            valid[k] = line is not None
            parts[k] = values[:0] if line is None else line
            sizes[k] = len(parts[k])
        values = np.concatenate(parts)
    return values, sizes, valid


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``_block`` of as many lines at a time as ``BYTES_AT_ONCE`` holds."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        yield _block(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values)


def _structs(kind: pa.StructType, columns: list[pa.Array], valid: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(columns, fields=list(kind), mask=pa.array(~valid))


def _labels(values: np.ndarray, ends: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """The last integer of each valid line, and 0 for the others."""
    labels = np.zeros(len(ends), np.int32)
    labels[valid] = values[ends[valid] - 1]
    return labels


def read_counts(texts: pa.Array) -> pa.Array:
    """Each line's label and counts; null for a line that has anything but integers.  Lines end in one added space."""
    found = []
    for values, sizes, valid in blocks(texts):
        ends = np.cumsum(sizes)
        count = np.ones(len(values), bool)
        count[ends[valid] - 1] = False
        found.append((_labels(values, ends, valid), np.maximum(sizes - 1, 0), values[count], valid))
    if not found:
        return pa.array([], COUNTS)
    labels, sizes, counts, valid = (np.concatenate(p) for p in zip(*found, strict=True))
    return _structs(COUNTS, [pa.array(labels), _lists(sizes, counts)], valid)


def read_cells(texts: pa.Array) -> pa.Array:
    """The same with each line's number of counts, and only those that are not zero and the last one."""
    found = []
    for values, sizes, valid in blocks(texts):
        ends = np.cumsum(sizes)
        listed = values != 0
        listed[ends[sizes > 1] - 2] = True
        listed[ends[valid] - 1] = False
        at = np.flatnonzero(listed)
        listed_sizes = np.diff(np.searchsorted(at, np.concatenate([[0], ends])))
        positions = (at - np.repeat(ends - sizes, listed_sizes)).astype(np.int32)
        found.append((_labels(values, ends, valid), np.maximum(sizes - 1, 0), listed_sizes, positions, values[at], valid))
    if not found:
        return pa.array([], CELLS)
    labels, widths, sizes, positions, counts, valid = (np.concatenate(p) for p in zip(*found, strict=True))
    columns = [pa.array(labels), pa.array(widths.astype(np.int32)), _lists(sizes, positions), _lists(sizes, counts)]
    return _structs(CELLS, columns, valid)


def label_and_counts(text: Column) -> Column:
    """``label, features`` of a count line whose trailing spaces are gone, or NULL if it has anything but 32-bit integers."""
    return F.arrow_udf(read_counts, "label int, features array<int>")(F.concat(text, F.lit(" ")))


def label_and_cells(text: Column) -> Column:
    """``label, n_features, positions, counts`` of the same line: how many counts it has, and those that are not zero.

    The last count is listed even if it is zero, so that the cells of many lines tell how long each was.
    """
    kind = "label int, n_features int, positions array<int>, counts array<int>"
    return F.arrow_udf(read_cells, kind)(F.concat(text, F.lit(" ")))
