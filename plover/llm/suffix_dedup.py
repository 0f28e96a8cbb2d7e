"""Remove byte passages that occur more than once in a corpus, by sharded suffix arrays.

Texts are dealt out so that equal passages meet in one shard (see ``repeats``). A
shard's suffix array is built by induced sorting: suffixes are classified, the
leftmost-smaller ones are sorted as a shorter string of names, and all others follow
from them in two linear passes over the character buckets. Permuted common prefixes
then tell which passages a neighbour in the array shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plover.llm.arrays import BYTE_CODES, RollingHash, ragged, text_bytes, words
from plover.llm.repeats import Runs, Tokens, WindowRule, apply_to_repeats

PASSAGE_BYTES = 400
# Short passages take a quarter of their length, so that enough of them share a minimiser.
MINIMISER_BYTES = 80
# No UTF-8 text holds this byte, so it can end every string of a shard.
END = 0xFF


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one a place later; the end counts as smallest."""
    size = text.size
    step = np.flatnonzero(text[1:] != text[:-1])
    rises = text[step + 1] > text[step]
    return np.repeat(np.append(rises, False), np.diff(np.append(step, size - 1), prepend=-1))


def deal(targets: list[list[np.ndarray]], suffixes: np.ndarray, characters: np.ndarray) -> None:
    """Append suffixes to the buckets of their first characters, keeping their order."""
    order = np.argsort(characters, kind="stable")
    sorted_characters = characters[order]
    edges = np.flatnonzero(np.diff(sorted_characters.astype(np.int16), prepend=-1, append=-1))
    suffixes = suffixes[order]
    for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        targets[sorted_characters[begin]].append(suffixes[begin:end])


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order all suffixes from the leftmost-smaller ones, given in order."""
    none = np.zeros(0, np.int32)
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    upper: list[list[np.ndarray]] = [[] for _ in range(256)]
    deal(seeds, leftmost, text[leftmost])
    larger[text[-1]].append(np.array([text.size - 1], np.int32))
    for c in range(256):
        scanned = []
        current = np.concatenate(larger[c]) if larger[c] else none
        while current.size:
            scanned.append(current)
            before = current[current > 0] - 1
            before = before[~smaller[before]]
            characters = text[before]
            same = characters == c
            deal(larger, before[~same], characters[~same])
            current = before[same]
        larger[c] = [np.concatenate(scanned)] if scanned else []
        if seeds[c]:
            before = np.concatenate(seeds[c]) - 1
            deal(larger, before, text[before])
    for c in range(255, -1, -1):
        scanned = []
        current = np.concatenate(upper[c]) if upper[c] else none
        while current.size:
            scanned.append(current)
            before = current[current > 0] - 1
            before = before[smaller[before]]
            characters = text[before]
            same = characters == c
            deal(upper, before[~same], characters[~same])
            current = before[same]
        upper[c] = [np.concatenate(scanned)[::-1]] if scanned else []
        if larger[c]:
            before = larger[c][0][::-1]
            before = before[before > 0] - 1
            before = before[smaller[before]]
            deal(upper, before, text[before])
    return np.concatenate([part for c in range(256) for part in (*larger[c], *upper[c])])


def order_of_names(names: np.ndarray, rounds: int) -> np.ndarray:
    """Order the suffixes of a string of names by their first 2**rounds names."""
    size = names.size
    order = np.argsort(names, kind="stable")
    sorted_names = names[order]
    heads = np.flatnonzero(np.append(True, sorted_names[1:] != sorted_names[:-1]))
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    counts = np.diff(np.append(heads, size))
    rank[order] = np.repeat(heads, counts)
    open_places = np.flatnonzero(np.repeat(counts > 1, counts))
    step = 1
    for _ in range(rounds):
        if not open_places.size:
            break
        members = order[open_places]
        keys = (rank[members] << 32) | (rank[np.minimum(members + step, size)] + 1)
        sorting = np.argsort(keys, kind="stable")
        members, keys = members[sorting], keys[sorting]
        order[open_places] = members
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.diff(np.append(heads, keys.size))
        rank[members] = np.repeat(open_places[heads], counts)
        open_places = open_places[np.repeat(counts > 1, counts)]
        step *= 2
    return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffixes in order; with ``depth``, those equal in that many bytes may come in any order."""
    if text.size < 2:
        return np.arange(text.size, dtype=np.int32)
    smaller = smaller_than_next(text)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    if leftmost.size > 1:
        # A name stands for the bytes from one leftmost-smaller suffix to the next. Inducing from
        # unsorted suffixes sorts these substrings; neighbours with equal hashes get one name.
        sorted_once = induce(text, smaller, leftmost)
        chosen = np.zeros(text.size, bool)
        chosen[leftmost] = True
        sorted_once = sorted_once[chosen[sorted_once]]
        index = np.cumsum(chosen, dtype=np.int32)[sorted_once] - 1
        ends = np.append(leftmost[1:] + 1, text.size)[index]
        hashes = RollingHash(BYTE_CODES[text]).runs(sorted_once, ends)
        # The last substring runs to the end of the text and is like no other.
        new = (hashes[1:] != hashes[:-1]) | (index[1:] == leftmost.size - 1) | (index[:-1] == leftmost.size - 1)
        names = np.empty(leftmost.size, np.int64)
        names[index] = np.cumsum(np.append(0, new))
        # Names span two bytes or more, so this many doublings reach the depth asked for.
        leftmost = leftmost[order_of_names(names, int(depth or text.size).bit_length())]
    return induce(text, smaller, leftmost)


def common_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``left`` and ``right`` share: eight at a time, then by hashes."""
    size = text.size
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray((size,), "<u8", padded, strides=(1,))
    length = np.zeros(left.size, np.int64)
    active = np.arange(left.size)
    for _ in range(4):
        a, b = left[active] + length[active], right[active] + length[active]
        room = size - np.maximum(a, b)
        differ = eight[np.minimum(a, size - 1)] ^ eight[np.minimum(b, size - 1)]
        same = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
        step = np.minimum(same, room)
        length[active] += step
        active = active[step == 8]
    if active.size:
        rolling = RollingHash(BYTE_CODES[text])
        for power in range(size.bit_length(), -1, -1):
            a, b = left[active] + length[active], right[active] + length[active]
            fits = np.flatnonzero(np.maximum(a, b) + (1 << power) <= size)
            a, b = a[fits], b[fits]
            equal = rolling.runs(a, a + (1 << power)) == rolling.runs(b, b + (1 << power))
            length[active[fits[equal]]] += 1 << power
    return length


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per suffix: bytes shared with the suffix before it in the array.

    Where a suffix and its neighbour both move on by one place, the value falls by one. Only
    at the other places must bytes be compared.
    """
    size = text.size
    before = np.empty(size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    place = np.arange(size)
    fresh = np.ones(size, bool)
    fresh[1:] = (before[:-1] < 0) | (before[1:] != before[:-1] + 1) | (text[:-1] != text[before[:-1]])
    left = place[fresh & (before >= 0)]
    shared = np.zeros(size, np.int64)
    length = common_lengths(text, left, before[left])
    shared[left] = length
    latest = np.maximum.accumulate(np.where(fresh, place, 0))
    return np.maximum(shared[latest] - (place - latest), 0)


def passages_in_suffix_array(length: int):
    """Find repeated passages of packed strings: a neighbour in the suffix array shares them."""

    def find(runs: Runs) -> np.ndarray:
        text = np.frombuffer(bytes([END]).join([*runs.texts, b""]), np.uint8)
        order = suffix_array(text, length)
        near = permuted_common_prefixes(text, order)[order] >= length
        near[:-1] |= near[1:]
        found = np.empty(text.size, bool)
        found[order] = near
        sizes = np.array([len(t) for t in runs.texts], np.int64) + 1
        # A string that stands for several equal ones repeats as a whole.
        return found[ragged(np.cumsum(sizes) - sizes, runs.windows)] | np.repeat(runs.twice, runs.windows)

    return find


def byte_tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    return Tokens(BYTE_CODES[data], bounds[1:], data)


def run_starts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a run of set flags starts; runs end with their text."""
    opens = flags.copy()
    opens[1:] &= ~flags[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    opens[heads] = flags[heads]
    return opens


def long_runs(flags: np.ndarray, opens: np.ndarray, found: tuple[np.ndarray, ...], least: tuple[int, int]) -> np.ndarray:
    """Keep the runs of set flags that touch at least so many words or span so many bytes."""
    starts, ends, _ = found
    run = np.cumsum(opens) - 1
    places = np.flatnonzero(flags)
    size = np.bincount(run[places], minlength=np.count_nonzero(opens))
    first = np.flatnonzero(opens)
    held = np.searchsorted(starts, first + size) - np.searchsorted(ends, first, side="right")
    kept = flags.copy()
    kept[places] = ((held >= least[0]) | (size >= least[1]))[run[places]]
    return kept


def remove_repeated_passages(docs: DataFrame, text: str = "text", passage: int = PASSAGE_BYTES, as_text: bool = False, least: tuple[int, int] | None = None) -> DataFrame:
    """Drop each byte that a string of ``passage`` bytes covers which also starts anywhere else.

    Strings are UTF-8 bytes of one row's text, may overlap and are judged on the input; a
    second start in the same row counts. Adds ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_bytes`` (binary, as a cut may fall inside a
    character); columns of the input with these names are replaced. A null text is empty,
    and shorter texts lose nothing. Repeated rows are separate texts, so both lose their
    shared passages. An empty table gives an empty result. With ``as_text``, ``kept_text``
    takes the place of ``kept_bytes``; it leaves out characters that a cut went through. With
    ``least`` (words, bytes), a covered stretch that has fewer of both stays.
    """
    name, kind = ("kept_text", T.StringType()) if as_text else ("kept_bytes", T.BinaryType())
    rule = WindowRule(passage, min(MINIMISER_BYTES, max(1, passage // 4)), byte_tokens, passages_in_suffix_array(passage))

    def result(batch: pa.RecordBatch, tokens: Tokens, gone: np.ndarray) -> dict[str, pa.Array]:
        data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        opens = run_starts(gone, bounds)
        if least:
            gone = long_runs(gone, opens, words(data, bounds), least)
            opens &= gone
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
        kept_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) - removed)])
        raw = data[~gone].tobytes()
        kept = [raw[a:b] for a, b in zip(kept_bounds[:-1].tolist(), kept_bounds[1:].tolist())]
        rest = pa.array([k.decode(errors="ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        return {
            "n_bytes": pa.array(np.diff(bounds), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(np.diff(np.concatenate([[0], np.cumsum(opens)])[bounds]), pa.int64()),
            name: rest,
        }

    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return apply_to_repeats(docs, text, rule, result, [*fields, T.StructField(name, kind)])
