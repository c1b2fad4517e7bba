"""Hashes of byte ranges in whole buffers, and numpy columns that Spark deals out by key.

A range's hash comes from running sums of byte values times powers of an odd
number, all modulo 2**64: two look-ups and two products, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)
FACTOR = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def powers(number: int, size: int) -> np.ndarray:
    """number**0, number**1, ... modulo 2**64."""
    known = _powers.get(number)
    if known is None or len(known) < size:
        steps = np.full(1 << max(16, (size - 1).bit_length()), number, dtype=np.uint64)
        steps[0] = 1
        known = _powers[number] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    values = (values ^ (values >> np.uint64(29))) * FACTOR
    return values ^ (values >> np.uint64(32))


class RangeHashes:
    """64-bit hashes of ranges [start, end) of a buffer; ``seed`` gives independent ones."""

    def __init__(self, values: np.ndarray, seed: int = 0):
        if values.dtype == np.uint8:
            table = np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype=np.uint64)
            values = table[values]
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of every range of one length, by its start."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length])


def packed(columns: dict[str, np.ndarray], part: np.ndarray, **same: object) -> pa.RecordBatch:
    """One row per part with the bytes of its values of every column, and the values in ``same``."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(part)).astype(np.int64)
    arrays = [pa.array(parts.astype(np.int32))]
    for values in columns.values():
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
        arrays.append(pa.Array.from_buffers(pa.binary(), len(parts),
                                            [None, offsets, pa.py_buffer(np.ascontiguousarray(values[order]))]))
    arrays += [pa.array([value] * len(parts)) for value in same.values()]
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns, *same])


def unpacked(batches: list[pa.RecordBatch], kinds: dict[str, str]) -> dict[str, np.ndarray]:
    """The values of all rows of packed batches, by column."""
    return {name: np.concatenate([np.frombuffer(x.as_buffer(), dtype=kind) for b in batches for x in b.column(name)]
                                 or [np.zeros(0, dtype=kind)]) for name, kind in kinds.items()}


def first_of_each(*keys: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the row before."""
    new = np.ones(len(keys[0]), dtype=bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def byte_chunks(texts: list[bytes], size: int, overlap: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffers of about ``size`` bytes with whole texts, or stretches of long ones.

    Yields (bytes, row of each stretch, its place in the buffer and the end,
    its place in the text).  Stretches of a text overlap by ``overlap`` bytes.
    """
    held, total = [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - overlap), size):
            stretch = text[at:at + size + overlap] if len(text) > size + overlap else text
            held.append((row, at, stretch))
            total += len(stretch)
            if total >= size:
                yield _joined(held)
                held, total = [], 0
            if len(text) <= size + overlap:
                break
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([0] + [len(x) for _, _, x in held])
    return (np.frombuffer(b"".join(x for _, _, x in held), dtype=np.uint8), np.array([r for r, _, _ in held]), ends,
            np.array([a for _, a, _ in held]))
