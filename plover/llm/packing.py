"""Pack tokenised documents into training sequences of a fixed size.

Best fit decreasing: documents longer than a sequence are first cut into full
sequences; what is left goes, longest first, to the open sequence with the least room
that still holds it. A segment tree over remaining room finds that sequence in
logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plover.llm.arrays import ragged, slices
from plover.llm.bpe import SLICE_BYTES, read_vocabulary

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens packed together; bounds a task's memory whatever its input.
GROUP_TOKENS = 6 << 20
# An open sequence with more padding than this is cut into parts that need none.
MOST_PADDING = 64


class OpenSequences:
    """Open sequences by remaining room; ``take`` gives the tightest one that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.waiting: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, room: int, sequence: int) -> None:
        self.waiting[room].append(sequence)
        node = room + self.leaves
        while node:
            self.filled[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``need``."""
        node = need + self.leaves
        if not self.filled[node]:
            # Climb to the first subtree on the right that holds anything, then go down to its left end.
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.filled[node] -= 1
            node >>= 1
        return room, self.waiting[room].pop()


@dataclass
class Pieces:
    """Where the tokens of each piece come from and go to."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> Pieces:
    """Place documents of the given lengths into sequences numbered from 0."""
    full = lengths // capacity
    rest = lengths - full * capacity
    documents = np.arange(lengths.size)
    whole = np.repeat(documents, full)
    whole_start = ragged(np.zeros(lengths.size, np.int64), full) * capacity
    left = np.flatnonzero(rest)
    left = left[np.argsort(-rest[left], kind="stable")]
    tree = OpenSequences(capacity)
    sequence, offset, used = [], [], whole.size
    for length in rest[left].tolist():
        found = tree.take(length)
        room, number = found or (capacity, used)
        used += found is None
        sequence.append(number)
        offset.append(capacity - room)
        if room > length:
            tree.put(room - length, number)
    return cut_loose_sequences(Pieces(
        np.concatenate([whole, left]),
        np.concatenate([whole_start, (full * capacity)[left]]),
        np.concatenate([np.full(whole.size, capacity), rest[left]]),
        np.concatenate([np.arange(whole.size), np.array(sequence, np.int64)]),
        np.concatenate([np.zeros(whole.size, np.int64), np.array(offset, np.int64)]),
    ), capacity)


def cut_loose_sequences(pieces: Pieces, capacity: int) -> Pieces:
    """Cut sequences with much padding into lengths that are powers of two, which need none."""
    fill = np.bincount(pieces.sequence, pieces.length).astype(np.int64)
    loose = np.flatnonzero((capacity - fill > MOST_PADDING) & (np.bitwise_count(fill) > 1))
    if not loose.size:
        return pieces
    moved = np.isin(pieces.sequence, loose)
    columns = [c[~moved] for c in (pieces.document, pieces.start, pieces.length, pieces.sequence, pieces.offset)]
    members: dict[int, list[int]] = {int(s): [] for s in loose}
    for i in np.flatnonzero(moved)[np.argsort(pieces.offset[moved], kind="stable")].tolist():
        members[int(pieces.sequence[i])].append(i)
    added, used = [], fill.size
    for number, inside in members.items():
        size, target, done = int(fill[number]), number, 0
        part = 1 << (size.bit_length() - 1)
        for i in inside:
            start, length = int(pieces.start[i]), int(pieces.length[i])
            while length:
                step = min(length, part - done)
                added.append((int(pieces.document[i]), start, step, target, done))
                start, length, done = start + step, length - step, done + step
                if done == part:
                    size -= part
                    part, done, target, used = (1 << (size.bit_length() - 1)) if size else 0, 0, used, used + 1
        used -= 1
    return Pieces(*[np.concatenate([old, new]) for old, new in zip(columns, np.array(added, np.int64).T)])


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document's tokens are the ids of its whole text and one end mark; a null or empty
    text has the mark alone. Every token lies in exactly one piece. Replaces the text
    column by ``start`` (the document's tokens before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps). Sequences are to be padded to
    ``capacity`` unless their length is a power of two. Other columns are kept; those with
    the new names are replaced. Repeated rows are packed separately.
    """
    added = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType())]
    added += [T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")]
    named = {f.name for f in added}
    docs = docs.select([c for c in docs.columns if c == text or c.lower() not in named])
    others = [c for c in docs.columns if c != text]
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def packed(held: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]], base: int) -> tuple[pa.RecordBatch, int]:
        rows = pa.Table.from_batches([h[0] for h in held]).select(others)
        ids, lengths = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
        first = np.cumsum(lengths) - lengths
        pieces = best_fit_decreasing(lengths, capacity)
        begin = first[pieces.document] + pieces.start
        data = ids.astype("<u4").tobytes()
        cut = [data[4 * a : 4 * b] for a, b in zip(begin.tolist(), (begin + pieces.length).tolist())]
        columns = dict(zip(others, rows.take(pa.array(pieces.document)).combine_chunks().columns))
        columns |= {"start": pa.array(pieces.start, pa.int64()), "length": pa.array(pieces.length, pa.int64()), "token_ids": pa.array(cut, pa.binary())}
        columns |= {"doc_tokens": pa.array(lengths[pieces.document], pa.int64()), "sequence_id": pa.array(base + pieces.sequence, pa.int64())}
        columns["offset"] = pa.array(pieces.offset, pa.int64())
        return pa.table(columns).to_batches(), base + int(pieces.sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        # Sequence numbers are unique because each task has a range of its own.
        base = TaskContext.get().partitionId() << 33
        held, tokens = [], 0
        for part in slices(batches, text, SLICE_BYTES):
            ids, edges = encoder.encode([t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()])
            ids = np.insert(ids, edges[1:], END_OF_DOCUMENT)
            held.append((part, ids, np.diff(edges) + 1))
            tokens += ids.size
            if tokens >= GROUP_TOKENS:
                rows, base = packed(held, base)
                yield from rows
                held, tokens = [], 0
        if held:
            yield from packed(held, base)[0]

    fields = [f for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(pack, T.StructType([*fields, *added]))
