"""Find every window of k tokens that also occurs elsewhere in a corpus.

Texts are first stored as blocks of a few megabytes. Windows that share a
minimiser (the smallest hash of the m-token runs inside them) and follow each other
in a text form one run, which travels as one packed string to the task that owns
its minimiser. Equal windows share their minimiser, so that task sees every copy
and can decide alone; its answers go back to the blocks by position.

What keeps tasks even:

* a run that repeats inside a block travels once, marked as repeated;
* blocks first list their minimisers and learn which occur again anywhere. A run that is
  alone at its minimiser holds no repeated window and stays where it is;
* the windows of minimisers with very many different runs (a line that a third of all texts
  quote in different surroundings) travel one by one as 128-bit fingerprints and are dealt
  out by fingerprint.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import RollingHash, mixed, ragged, slices, sliding_minimum, text_bytes
from plover.session import run_folder

BLOCK_BYTES = 2 << 20
# Texts whose runs one task should decide, in bytes before runs overlap.
TASK_BYTES = 16 << 20
# A minimiser with more different runs than this is split.
HOT_RUNS = 1000
ALONE, AGAIN, HOT = range(3)
PLACE_BITS = 22


@dataclass
class Tokens:
    """The tokens of one block: codes, and where each token's bytes and text end."""

    codes: np.ndarray
    text_ends: np.ndarray  # per text: the number of tokens up to its end
    data: np.ndarray
    first_byte: np.ndarray | None = None  # None: tokens are the bytes themselves
    end_byte: np.ndarray | None = None

    def room(self) -> np.ndarray:
        """Per token: tokens from here to the end of its text."""
        sizes = np.diff(self.text_ends, prepend=0)
        return np.repeat(self.text_ends, sizes) - np.arange(self.codes.size)

    def byte_bounds(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.first_byte is None:
            return starts, ends
        return self.first_byte[starts], self.end_byte[ends - 1]


@dataclass
class Runs:
    """Different strings whose repeated windows are to be found; ``twice`` marks known repeats."""

    texts: list[bytes]
    windows: np.ndarray
    minimisers: np.ndarray
    twice: np.ndarray


@dataclass(frozen=True)
class WindowRule:
    """Which windows to look for, how to read tokens, and how one task finds repeats."""

    length: int
    minimiser: int
    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    # Returns one flag per window of all runs, laid end to end.
    find: Callable[[Runs], np.ndarray]


def store_blocks(docs: DataFrame, text: str, folder: str) -> DataFrame:
    """Write the rows as blocks (block, size, payload), each holding about two megabytes of text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=packer())) as out:
                out.write_batch(part)
            size = text_bytes(part.column(part.schema.get_field_index(text)))[0].size
            yield pa.RecordBatch.from_pydict({"size": [size], "payload": [sink.getvalue().to_pybytes()]})

    packed = docs.mapInArrow(pack, "size long, payload binary")
    packed = packed.select(F.monotonically_increasing_id().alias("block"), "size", "payload")
    packed.write.option("compression", "none").parquet(folder)
    return docs.sparkSession.read.schema("block long, size long, payload binary").parquet(folder)


def packer() -> pa.Codec:
    """Texts are packed once and moved often, so a slower, closer packing pays."""
    return pa.Codec("zstd", compression_level=6)


def unpack(payload) -> pa.RecordBatch:
    with pa.ipc.open_stream(pa.py_buffer(payload)) as stream:
        return stream.read_next_batch()


def block_tokens(payload, text: str, rule: WindowRule) -> Tokens:
    batch = unpack(payload)
    return rule.tokens(*text_bytes(batch.column(batch.schema.get_field_index(text))))


def minimiser_runs(tokens: Tokens, rule: WindowRule) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First token, window count, minimiser and string hash of the runs, one row per different string.

    The last array tells which strings occur more than once in this block.
    """
    k = rule.length
    rolling = RollingHash(tokens.codes)
    hashes = mixed(rolling.windows(rule.minimiser))
    # The place in the low bits makes the leftmost of equal hashes win, so a periodic text gives several runs.
    places = np.arange(hashes.size, dtype=np.uint64) & np.uint64((1 << PLACE_BITS) - 1)
    hashes = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places
    smallest = sliding_minimum(hashes, k - rule.minimiser + 1)
    valid = tokens.room()[: smallest.size] >= k
    joined = valid[1:] & valid[:-1] & (smallest[1:] == smallest[:-1])
    opens, closes = valid.copy(), valid.copy()
    opens[1:] &= ~joined
    closes[:-1] &= ~joined
    starts = np.flatnonzero(opens)
    counts = np.flatnonzero(closes) + 1 - starts
    strings = mixed(rolling.runs(starts, starts + counts + k - 1) + counts.astype(np.uint64))
    _, first, times = np.unique(strings, return_index=True, return_counts=True)
    starts = starts[first]
    return starts, counts[first], smallest[starts] >> np.uint64(PLACE_BITS), strings[first], times > 1


def window_prints(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit fingerprints of every window."""
    return mixed(RollingHash(codes).windows(length)), mixed(RollingHash(mixed(codes)).windows(length))


def minimiser_lists(minimisers: np.ndarray, twice: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per run the place of its minimiser in the block's list; and of that list, tasks and run counts.

    The list is in order of the task that judges a minimiser. A run that repeats in the block counts twice.
    """
    values, places = np.unique(minimisers, return_inverse=True)
    runs = np.bincount(places, 1.0 + twice, values.size).astype(np.int64)
    task = (values % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    rank = np.empty(order.size, np.int64)
    rank[order] = np.arange(order.size)
    return rank[places], values[order], runs[order]


def minimiser_kinds(blocks: DataFrame, text: str, rule: WindowRule, tasks: int) -> DataFrame:
    """(block, task, kinds): whether each of a block's minimisers is ALONE in the corpus, comes AGAIN or is HOT.

    Codes are cut to 32 bits beside the task's number. The few that meet by chance are only sent in vain.
    """
    most = HOT_RUNS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                _, _, found, _, twice = minimiser_runs(block_tokens(payload.as_buffer(), text, rule), rule)
                _, values, runs = minimiser_lists(found, twice, tasks)
                task = (values % np.uint64(tasks)).astype(np.int64)
                codes = (values // np.uint64(tasks)).astype(np.uint32)
                runs = np.minimum(runs, 65535).astype(np.uint16)
                edges = np.flatnonzero(np.diff(task, prepend=-1, append=-1)) if task.size else np.zeros(1, int)
                rows = [(int(task[a]), block, codes[a:b].tobytes(), runs[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
                if rows:
                    yield pa.RecordBatch.from_arrays(columns, ["task", "block", "codes", "runs"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pa.Table.from_batches(list(batches), pa.schema([("task", pa.int32()), ("block", pa.int64()), ("codes", pa.binary()), ("runs", pa.binary())]))
        if not tables.num_rows:
            return
        codes, runs = joined(tables.column("codes").to_pylist(), np.uint32), joined(tables.column("runs").to_pylist(), np.uint16)
        # One partition may hold several tasks.
        sizes = np.array([len(r) // 2 for r in tables.column("runs").to_pylist()])
        owner = np.repeat(np.asarray(tables.column("task")).astype(np.uint64), sizes)
        _, group = np.unique(owner << np.uint64(32) | codes, return_inverse=True)
        total = np.bincount(group, runs)[group]
        kinds = np.where(total > most, HOT, np.where(total > 1, AGAIN, ALONE)).astype(np.uint8)
        parts = [k.tobytes() for k in np.split(kinds, np.cumsum(sizes)[:-1])]
        yield pa.RecordBatch.from_arrays([tables.column("block").combine_chunks(), tables.column("task").combine_chunks(), pa.array(parts, pa.binary())], ["block", "task", "kinds"])

    listed = blocks.select("block", "payload").mapInArrow(count, "task int, block long, codes binary, runs binary")
    return listed.repartitionById(tasks, F.col("task")).mapInArrow(judge, "block long, task int, kinds binary")


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``chosen``."""
    if not chosen.size:
        return np.zeros(values.size, bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), chosen.size - 1)] == values


SENT = "task int, block long, keys binary, checks binary, starts binary, windows binary, sizes binary, twice binary, texts binary"
SPANS = "block long, spans binary"


def send_runs(blocks: DataFrame, text: str, rule: WindowRule, tasks: int) -> DataFrame:
    """One row per block and task: packed runs that may repeat, or fingerprints of the windows of hot minimisers."""

    def rows(block: int, payload, kinds: np.ndarray) -> Iterator[dict]:
        tokens = block_tokens(payload, text, rule)
        starts, counts, minimisers, strings, twice = minimiser_runs(tokens, rule)
        kind = kinds[minimiser_lists(minimisers, twice, tasks)[0]]
        split = kind == HOT
        if split.any():
            at = ragged(starts[split], counts[split])
            prints, checks = window_prints(tokens.codes, rule.length)
            # A string that repeats in the block brought only its first place here.
            known = np.repeat(twice[split], counts[split])
            _, first, group, times = np.unique(prints[at], return_index=True, return_inverse=True, return_counts=True)
            more = (times > 1) | (np.bincount(group, known) > 0)
            at = at[first]
            yield from cut(block, prints[at], checks[at], at, None, None, more, None)
        keep = np.flatnonzero(kind == AGAIN)
        first, last = tokens.byte_bounds(starts[keep], starts[keep] + counts[keep] + rule.length - 1)
        yield from cut(
            block, minimisers[keep], strings[keep], starts[keep], counts[keep], last - first, twice[keep],
            (tokens.data.tobytes(), first, last),
        )

    def cut(block, keys, checks, starts, windows, sizes, twice, source) -> Iterator[dict]:
        task = (keys % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        edges = np.flatnonzero(np.diff(task[order], prepend=-1, append=-1))
        for begin, end in zip(edges[:-1], edges[1:]):
            chosen = order[begin:end]
            row = {"task": task[chosen[0]], "block": block, "keys": keys[chosen].tobytes(), "checks": checks[chosen].tobytes()}
            row |= {"starts": starts[chosen].astype(np.int32).tobytes(), "twice": twice[chosen].tobytes(), "windows": None, "sizes": None, "texts": None}
            if source is not None:
                data, first, last = source
                texts = b"".join([data[a:b] for a, b in zip(first[chosen].tolist(), last[chosen].tolist())])
                row |= {"windows": windows[chosen].astype(np.int32).tobytes(), "sizes": sizes[chosen].astype(np.int32).tobytes()}
                row["texts"] = packer().compress(texts, asbytes=True)
            yield row

    schema = pa.schema(
        [("task", pa.int32()), ("block", pa.int64())]
        + [(name, pa.binary()) for name in ("keys", "checks", "starts", "windows", "sizes", "twice", "texts")]
    )

    def send(block: pa.Table, judged: pa.Table) -> pa.Table:
        kinds = joined(judged.sort_by("task").column("kinds").to_pylist(), np.uint8)
        return pa.Table.from_pylist(list(rows(block.column("block")[0].as_py(), block.column("payload")[0].as_buffer(), kinds)), schema)

    kinds = minimiser_kinds(blocks, text, rule, tasks)
    return blocks.select("block", "payload").groupBy("block").cogroup(kinds.groupBy("block")).applyInArrow(send, SENT)


def joined(parts: list[bytes], kind) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def answer(rule: WindowRule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Decide all runs and windows of one task; answer with repeated window spans per block."""

    def spans(owner: np.ndarray, starts: np.ndarray, lengths: np.ndarray, twice: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Rows of (first window, number of windows, whether the block holds more such strings)."""
        order = np.argsort(owner, kind="stable")
        owner, found = owner[order], np.stack([starts, lengths, twice], 1)[order].astype(np.int32)
        edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1)) if owner.size else np.zeros(1, int)
        for begin, end in zip(edges[:-1], edges[1:]):
            yield pa.RecordBatch.from_pydict({"block": [int(owner[begin])], "spans": [found[begin:end].tobytes()]})

    def single_windows(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        keys, checks = joined([r["keys"] for r in rows], np.uint64), joined([r["checks"] for r in rows], np.uint64)
        starts, twice = joined([r["starts"] for r in rows], np.int32), joined([r["twice"] for r in rows], bool)
        owner = np.repeat([r["block"] for r in rows], [len(r["twice"]) for r in rows])
        order = np.argsort(keys)
        equal = (keys[order][1:] == keys[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        found = twice[order]
        found[1:] |= equal
        found[:-1] |= equal
        chosen = order[found]
        yield from spans(owner[chosen], starts[chosen], np.ones(chosen.size, np.int32), twice[chosen])

    def runs(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        keys, checks = joined([r["keys"] for r in rows], np.uint64), joined([r["checks"] for r in rows], np.uint64)
        starts, windows = joined([r["starts"] for r in rows], np.int32), joined([r["windows"] for r in rows], np.int32)
        twice = joined([r["twice"] for r in rows], bool)
        counts = [len(r["twice"]) for r in rows]
        owner = np.repeat([r["block"] for r in rows], counts)
        # Only strings whose minimiser comes more than once can hold a repeated window.
        _, first, group, times = np.unique(checks, return_index=True, return_inverse=True, return_counts=True)
        again = (times > 1) | (np.bincount(group, twice, first.size) > 0)
        _, family, members = np.unique(keys[first], return_inverse=True, return_counts=True)
        wanted = (members[family] > 1) | again
        place = np.full(keys.size, -1)
        place[first[wanted]] = np.flatnonzero(wanted)
        texts: list[bytes | None] = [None] * first.size
        edge = np.cumsum([0, *counts])
        for row, begin, end in zip(rows, edge[:-1], edge[1:]):
            here = np.flatnonzero(place[begin:end] >= 0)
            if here.size:
                ends = np.cumsum(np.frombuffer(row["sizes"], np.int32), dtype=np.int64)
                data = pa.decompress(row["texts"], int(ends[-1]), codec="zstd", asbytes=True)
                for i in here.tolist():
                    texts[place[begin + i]] = data[ends[i - 1] if i else 0 : ends[i]]
            row["texts"] = None
        # Strings are handled family by family, so that equal windows meet in one call.
        chosen = np.flatnonzero(wanted)
        chosen = chosen[np.argsort(family[chosen], kind="stable")]
        size = np.array([len(texts[i]) for i in chosen], np.int64)
        last = np.flatnonzero(np.diff(family[chosen], append=-1)) + 1
        members_of = np.argsort(group, kind="stable")
        member_edge = np.concatenate([[0], np.cumsum(times)])
        filled = np.concatenate([[0], np.cumsum(size)])
        begin = 0
        while begin < chosen.size:
            end = int(last[max(np.searchsorted(filled[last], filled[begin] + BLOCK_BYTES, side="right") - 1, np.searchsorted(last, begin, side="right"))])
            part = chosen[begin:end]
            flags = rule.find(Runs([texts[i] for i in part], windows[first[part]], keys[first[part]], again[part]))
            for i in part:
                texts[i] = None
            edges = np.concatenate([[0], np.cumsum(windows[first[part]])])
            opens = flags.copy()
            opens[1:] &= ~flags[:-1]
            opens[edges[:-1]] = flags[edges[:-1]]
            closes = flags.copy()
            closes[:-1] &= ~flags[1:]
            closes[edges[1:] - 1] = flags[edges[1:] - 1]
            at, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            string = np.searchsorted(edges, at, side="right") - 1
            copies = times[part[string]]
            member = members_of[ragged(member_edge[part[string]], copies)]
            offset, length = np.repeat(at - edges[string], copies), np.repeat(stop - at, copies)
            yield from spans(owner[member], starts[member] + offset, length, twice[member])
            begin = end

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        single, packed = [r for r in rows if r["texts"] is None], [r for r in rows if r["texts"] is not None]
        del rows
        if single:
            yield from single_windows(single)
        if packed:
            yield from runs(packed)

    return decide


def covered(tokens: Tokens, rule: WindowRule, spans: np.ndarray) -> np.ndarray:
    """Per token: whether a repeated window covers it, from the answers for this block."""
    size = tokens.codes.size
    starts = [ragged(spans[:, 0].astype(np.int64), spans[:, 1])]
    named = np.flatnonzero(spans[:, 2])
    if named.size:
        # Of strings that the block holds several times only one was asked about: find the others.
        prints = mixed(RollingHash(tokens.codes).windows(rule.length))
        wanted = np.unique(prints[ragged(spans[named, 0].astype(np.int64), spans[named, 1])])
        low = np.uint64((1 << 22) - 1)
        marked = np.zeros(1 << 22, bool)
        marked[wanted & low] = True
        maybe = np.flatnonzero(marked[prints & low] & (tokens.room()[: prints.size] >= rule.length))
        starts.append(maybe[among(prints[maybe], wanted)])
    starts = np.concatenate(starts)
    hit = np.bincount(starts, minlength=size + 1) - np.bincount(starts + rule.length, minlength=size + 1)
    return np.cumsum(hit[:size]) > 0


def apply_to_repeats(
    docs: DataFrame,
    text: str,
    rule: WindowRule,
    result: Callable[[pa.RecordBatch, Tokens, np.ndarray], dict[str, pa.Array]],
    fields: list[T.StructField],
) -> DataFrame:
    """Add the columns that ``result`` makes from each block's tokens and their covered flags.

    Columns of ``docs`` that carry the name of a result column are replaced.
    """
    spark: SparkSession = docs.sparkSession
    named = {f.name.lower() for f in fields}
    docs = docs.select([c for c in docs.columns if c.lower() not in named])
    schema = T.StructType([*docs.schema.fields, *fields])
    folder = f"{run_folder(spark, 'repeats')}-{uuid.uuid4().hex[:6]}"
    blocks = store_blocks(docs, text, folder)
    total = blocks.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / TASK_BYTES))
    sent = send_runs(blocks, text, rule, tasks).repartitionById(tasks, F.col("task"))
    spans = sent.mapInArrow(answer(rule), SPANS)

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        payload = block.column("payload")[0].as_buffer()
        batch = unpack(payload)
        tokens = rule.tokens(*text_bytes(batch.column(batch.schema.get_field_index(text))))
        answers = joined(found.column("spans").to_pylist(), np.int32).reshape(-1, 3)
        added = result(batch, tokens, covered(tokens, rule, answers))
        return pa.table(dict(zip(batch.schema.names, batch.columns)) | added)

    left, right = blocks.select("block", "payload").groupBy("block"), spans.groupBy("block")
    return left.cogroup(right).applyInArrow(finish, schema)
