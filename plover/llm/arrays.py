"""NumPy views of text columns: slices, words, rolling hashes.

Everything here works on one Arrow batch inside a task. Hashes are polynomials
modulo 2**64 over random byte codes, so the hash of any run of tokens comes from
two prefix sums, and equal texts hash alike in every task and process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
# Random 64-bit code of each byte value; the seed is part of the hash function.
BYTE_CODES = np.random.Generator(np.random.PCG64(20_240_229)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
# The white space that separates words: space and the control characters 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
LOWER_ASCII = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 .. size-1 and their inverses."""
    if _powers["up"].size < size:
        size = max(size, 1 << 20)
        for key, base in (("up", MULTIPLIER), ("down", pow(MULTIPLIER, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = values ^ (values >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class RollingHash:
    """Hashes of any token run of one sequence of 64-bit token codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = powers(codes.size + 1)
        self.sums = np.zeros(codes.size + 1, np.uint64)
        np.cumsum(codes * up[: codes.size], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` tokens, by its first token."""
        count = max(0, self.sums.size - length)
        return (self.sums[length:] - self.sums[:count]) * self.down[:count]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    if values.size < width:
        return values[:0]
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column laid end to end, and each row's bounds; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``most_bytes`` of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
            end = min(batch.num_rows, max(end, start + 1))
            yield batch.slice(start, end - start)
            start = end


def words(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and count per row of the words; ``breaks`` flags the bytes between words."""
    inside = ~breaks[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < data.size)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(starts, bounds))


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of each word's bytes."""
    return mixed(RollingHash(BYTE_CODES[data]).runs(starts, ends))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of every run, laid end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if ends.size else 0
    return np.arange(total) - np.repeat(ends - lengths - starts, lengths)
