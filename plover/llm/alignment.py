"""Align the tokens of two tokenizers, and count how widely each pair of tokens is linked.

Both tokenizers cut the same bytes. Where tokens of both end, a group closes, and within a
group every token of one side is linked with every token of the other.

How many texts of a corpus link a pair is counted by external merging. Each block of texts
writes its pairs in order as compressed runs, one for each class of left ids. Tasks merge
a bounded number of runs with a heap, as often as needed to leave one run per class. Runs
are in order of the left id, so each left id's highest count is known once its pairs have
passed. The counts then go back to the blocks, pair by pair in the order of their runs.
"""

from __future__ import annotations

import heapq
import json
import math
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken_ext.openai_public import r50k_pat_str
from tokenizers import Tokenizer

from plover.llm.arrays import ragged, slices
from plover.llm.bpe import byte_characters
from plover.llm.components import stored
from plover.llm.repeats import packer
from plover.session import run_folder

BLOCK_BYTES = 4 << 20
# Left ids are dealt into this many classes; a task merges the runs of so many blocks.
CLASSES = 64
FAN_IN = 256
# Pairs of one compressed piece of a run, the least that a merge holds of it.
PIECE_PAIRS = 1 << 16
# Groups with more links than this count equal tokens first.
WIDE_GROUP = 4096
SPACE_MARK = "▁"


def merges_in_id_order(tokenizer: Tokenizer, described: dict) -> bool:
    """Whether a tokenizer cuts texts as usual for byte-level ones and merges the pair with the lowest id first."""
    model, cuts = described["model"], described["pre_tokenizer"] or {}
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    usual = cuts.get("type") == "ByteLevel" and not cuts["add_prefix_space"] and cuts.get("use_regex", True)
    if not (plain and usual) or described["normalizer"] or not all(t["special"] for t in described["added_tokens"]):
        return False
    pieces = sorted(model["vocab"], key=model["vocab"].get)
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    in_order = pieces[256:] == merged and {*pieces[:256]} == {*byte_characters()}
    # A piece that its own merges don't reach could be merged from other pairs.
    return in_order and all([t.id for t in tokenizer.model.tokenize(p)] == [model["vocab"][p]] for p in merged)


@cache
def byte_tokenizer(source: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoder of a byte-level tokenizer, which reads special strings as plain text, and the bytes of its ids.

    ``tiktoken`` finds the same tokens as ``tokenizers`` in a quarter of the time, but only where ids follow merges.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    described = json.loads(source)
    byte = {character: bytes([i]) for i, character in enumerate(byte_characters())}
    pieces = [b""] * (1 + max(tokenizer.get_vocab(True).values()))
    for piece, i in described["model"]["vocab"].items():
        pieces[i] = b"".join([byte.get(c, b"") for c in piece])
    if merges_in_id_order(tokenizer, described):
        ranks = {pieces[i]: i for i in described["model"]["vocab"].values()}
        ranked = tiktoken.Encoding("byte-level", pat_str=r50k_pat_str, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [ranked.encode_ordinary(t) for t in texts], pieces
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pieces


@cache
def piece_tokenizer(source: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    model = SentencePieceProcessor(model_proto=source)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]


class Alignment:
    """Groups and links of a block of texts, from the ids of both sides (one array per text)."""

    def __init__(self, left: list[np.ndarray], right: list[np.ndarray], sizes: tuple[np.ndarray, np.ndarray]):
        none = np.zeros(0, np.uint16)
        self.texts_left = left
        self.left, self.right = np.concatenate([none, *left]), np.concatenate([none, *right])
        self.n_left, self.n_right = (np.array([len(ids) for ids in side], np.int64) for side in (left, right))
        ends_left, ends_right = np.cumsum(sizes[0][self.left]), np.cumsum(sizes[1][self.right])
        place = np.searchsorted(ends_right, ends_left)
        shared = ends_right[place] == ends_left if place.size else np.zeros(0, bool)
        # Per group: its last tokens, its numbers of tokens and its text.
        self.last_left, self.last_right = np.flatnonzero(shared), place[shared]
        self.in_left, self.in_right = np.diff(self.last_left, prepend=-1), np.diff(self.last_right, prepend=-1)
        self.text = np.searchsorted(np.cumsum(self.n_left), self.last_left, side="right")

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a value of each group over the groups of each text."""
        sums = np.concatenate([[0], np.cumsum(values)])
        edges = np.searchsorted(self.text, np.arange(self.n_left.size + 1))
        return np.diff(sums[edges])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair (left id << 16 | right id) and number of its links, in order, one row per text and pair."""
        left, right = self.left.astype(np.int64), self.right.astype(np.int64)
        wide = self.in_left * self.in_right > WIDE_GROUP
        first_right = self.last_right - self.in_right + 1
        partners = np.repeat(np.where(wide, 0, self.in_right), self.in_left)
        head = np.repeat(self.text << 32, self.in_left) | left << 16
        keys = np.repeat(head, partners) | right[ragged(np.repeat(first_right, self.in_left), partners)]
        keys, times = np.unique(keys, return_counts=True)
        if wide.any():
            parts, weights = [keys], [times]
            for group in np.flatnonzero(wide).tolist():
                a, many_a = np.unique(left[self.last_left[group] - self.in_left[group] + 1 : self.last_left[group] + 1], return_counts=True)
                b, many_b = np.unique(right[first_right[group] : self.last_right[group] + 1], return_counts=True)
                parts.append((self.text[group] << 32 | a[:, None] << 16 | b).ravel())
                weights.append((many_a[:, None] * many_b).ravel())
            keys, times = summed(np.concatenate(parts), np.concatenate(weights))
        return keys >> 32, keys & 0xFFFFFFFF, times

    def written(self) -> list[str]:
        """Per text: its groups as ``a1,a2|b1;a3|b2,b3``."""
        ids = np.empty(self.left.size + self.right.size, np.uint16)
        breaks = np.full(ids.size, ord(","), np.uint8)
        before = np.cumsum(self.in_right) - self.in_right
        ids[np.arange(self.left.size) + np.repeat(before, self.in_left)] = self.left
        ids[np.arange(self.right.size) + np.repeat(self.last_left + 1, self.in_right)] = self.right
        breaks[self.last_left + before] = ord("|")
        breaks[self.last_left + self.last_right + 1] = ord(";")
        digits, width = decimals()
        rows, width = digits[ids], width[ids]
        rows[np.arange(ids.size), width] = breaks
        text = rows[np.arange(rows.shape[1]) <= width[:, None]].tobytes().decode("ascii")
        ends = np.concatenate([[0], np.cumsum(width + 1)])[np.concatenate([[0], np.cumsum(self.n_left + self.n_right)])].tolist()
        return [text[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


@cache
def decimals() -> tuple[np.ndarray, np.ndarray]:
    """The digits of every 16-bit number, with room for one more character, and their count."""
    texts = [str(i) for i in range(1 << 16)]
    return np.array([t.ljust(6).encode() for t in texts]).view(np.uint8).reshape(-1, 6), np.array([len(t) for t in texts])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[heads], np.add.reduceat(values[order], heads) if heads.size else values[:0]


def packed_run(pairs: np.ndarray, values: np.ndarray) -> list[bytes]:
    """A run in order, as compressed pieces."""
    cuts = range(0, pairs.size, PIECE_PAIRS)
    return [pa.compress(np.stack([np.diff(p, prepend=0), v]).astype(np.int64).tobytes(), "zstd", asbytes=True) for p, v in ((pairs[i : i + PIECE_PAIRS], values[i : i + PIECE_PAIRS]) for i in cuts)]


def unpacked(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    with pa.CompressedInputStream(pa.BufferReader(piece), "zstd") as stream:
        steps, values = np.frombuffer(stream.read(), np.int64).reshape(2, -1)
    return np.cumsum(steps), values


def merged(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge runs; pairs come in order, each once with its summed value.

    The heap holds the last pair read of every run. Up to the smallest of them nothing is missing.
    """
    rest = [iter(run) for run in runs]
    loaded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    heap: list[tuple[int, int]] = []

    def load(run: int) -> None:
        piece = next(rest[run], None)
        loaded.pop(run, None)
        if piece is not None:
            loaded[run] = unpacked(piece)
            heapq.heappush(heap, (int(loaded[run][0][-1]), run))

    for run in range(len(runs)):
        load(run)
    while heap:
        limit, run = heapq.heappop(heap)
        ready = []
        for other, (pairs, values) in loaded.items():
            cut = int(np.searchsorted(pairs, limit, side="right"))
            ready.append((pairs[:cut], values[:cut]))
            loaded[other] = pairs[cut:], values[cut:]
        load(run)
        yield summed(np.concatenate([p for p, _ in ready]), np.concatenate([v for _, v in ready]))


def with_highest(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Double each count and add one where it is the highest of its left id."""

    def marked(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = np.flatnonzero(np.diff(pairs >> 16, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, heads), np.diff(heads, append=pairs.size))
        return pairs, counts * 2 + (counts == highest)

    open_pairs, open_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for pairs, counts in runs:
        pairs, counts = np.concatenate([open_pairs, pairs]), np.concatenate([open_counts, counts])
        closed = np.searchsorted(pairs, pairs[-1] >> 16 << 16) if pairs.size else 0
        if closed:
            yield marked(pairs[:closed], counts[:closed])
        open_pairs, open_counts = pairs[closed:], counts[closed:]
    if open_pairs.size:
        yield marked(open_pairs, open_counts)


def span_count(blocks: int) -> int:
    """How many spans of about FAN_IN blocks there are."""
    return max(1, math.ceil(blocks / FAN_IN))


def span_of(block: str, spans: int) -> Column:
    return F.pmod(F.xxhash64(block), F.lit(spans)).alias("span")


def merge_class(mark: bool):
    """Merge the runs of one class and span to one; ``mark`` the highest counts once all are in."""

    def merge(key: tuple, group: pa.Table) -> pa.Table:
        parts = merged(group.column("run").to_pylist())
        pieces = [piece for part in (with_highest(parts) if mark else parts) for piece in packed_run(*part)]
        return pa.table({"class": group.column("class")[:1], "block": [key[1].as_py()], "run": pa.array([pieces], pa.list_(pa.binary()))})

    return merge


def pair_counts(runs: DataFrame, blocks: int, folder: str) -> DataFrame:
    """Merge the blocks' runs (class, block, run) to one run per class, with highest counts marked."""
    spans = span_count(blocks)
    while True:
        merge = merge_class(mark=spans == 1)
        runs = runs.groupBy("class", span_of("block", spans)).applyInArrow(merge, "class int, block long, run array<binary>")
        if spans == 1:
            return runs
        runs = stored(runs, folder, f"merged-{spans}")
        spans = span_count(spans)


def answers(runs: DataFrame, totals: DataFrame, blocks: int) -> DataFrame:
    """(block, class, values): the marked counts of each block's pairs, in the order of its run."""
    spans = span_count(blocks)

    def answer(asked: pa.Table, total: pa.Table) -> pa.Table:
        known = [unpacked(piece) for piece in total.column("run")[0].as_py()] if total.num_rows else []
        pairs, values = (np.concatenate([part[i] for part in known]) if known else np.zeros(0, np.int64) for i in (0, 1))
        found = []
        for run in asked.column("run"):
            wanted = np.concatenate([unpacked(piece)[0] for piece in run.as_py()])
            found.append(values[np.searchsorted(pairs, wanted)].tobytes())
        return pa.table({"block": asked.column("block"), "class": asked.column("class"), "values": pa.array(found, pa.binary())})

    left = runs.select("*", span_of("block", spans)).groupBy("class", "span")
    everywhere = F.explode(F.expr(f"sequence(0L, {spans - 1}L)")).alias("span")
    right = totals.select("class", "run", everywhere).groupBy("class", "span")
    return left.cogroup(right).applyInArrow(answer, "block long, class int, values binary")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Encode each text with a byte-level (A) and a piece tokenizer (B) and align the tokens.

    A reads a space and the text, B the text, to which it adds that space. Special strings
    inside texts are plain text. Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is linked in as many texts as the best pair of
    its A id), ``count_sum`` (over the links, texts that link the pair) and ``token_groups``
    (``a1,a2|b1;a3|b2,b3``, decimal ids in order). Input columns of these names are replaced.

    Null and empty texts, and texts that either side's tokens don't spell out exactly, have
    no tokens: zeros and an empty ``token_groups``. Repeated rows count as texts of their
    own. An empty table gives an empty result. Vocabularies may have up to 65,536 ids.
    """
    spark = docs.sparkSession
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    docs = docs.select([f"`{c}`" for c in docs.columns if c.lower() not in (*names, "token_groups")])
    with open(byte_file, encoding="utf-8") as left, open(piece_file, "rb") as right:
        sources = left.read(), right.read()
    pieces = byte_tokenizer(sources[0])[1], piece_tokenizer(sources[1])[1]
    if max(map(len, pieces)) > 1 << 16:
        raise ValueError("a vocabulary has more than 65,536 ids")
    sizes = tuple(np.array([len(p) for p in side], np.int64) for side in pieces)
    sources, pieces = spark.sparkContext.broadcast(sources), spark.sparkContext.broadcast(pieces[0])
    folder = run_folder(spark, "alignment")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_left, left_bytes), (right, right_bytes) = byte_tokenizer(sources.value[0]), piece_tokenizer(sources.value[1])
        for part in slices(batches, text, BLOCK_BYTES):
            texts = [t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()]
            sides = encode_left([" " + t for t in texts]), right.encode(texts, num_threads=1)
            kept = [[], []]
            for t, a, b in zip(texts, *sides):
                whole = b" " + t.encode()
                spelt = t and b"".join([left_bytes[i] for i in a]) == whole == b"".join([right_bytes[i] for i in b])
                for side, ids in zip(kept, (a, b)):
                    side.append(np.array(ids if spelt else [], np.uint16).tobytes())
            # The ids travel as two unnamed columns behind those of the table. They spell their texts, which stay behind.
            place = part.schema.get_field_index(text)
            columns = [*part.columns, *(pa.array(side, pa.binary()) for side in kept)]
            columns[place] = pa.array([None if ids else t for t, ids in zip(columns[place].to_pylist(), kept[0])], columns[place].type)
            held = pa.RecordBatch.from_arrays(columns, [*part.schema.names, "", ""])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held.schema, options=pa.ipc.IpcWriteOptions(compression=packer())) as out:
                out.write_batch(held)
            yield pa.RecordBatch.from_pydict({"payload": [sink.getvalue().to_pybytes()]})

    def opened(payload: pa.Scalar) -> tuple[pa.RecordBatch, Alignment]:
        with pa.ipc.open_stream(payload.as_buffer()) as stream:
            batch = stream.read_next_batch()
        left, right = ([np.frombuffer(ids, np.uint16) for ids in batch.column(batch.num_columns - i).to_pylist()] for i in (2, 1))
        return batch, Alignment(left, right, sizes)

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch.column(0).to_pylist(), batch.column(1)):
                pairs, texts = np.unique(opened(payload)[1].links()[1], return_counts=True)
                owner = (pairs >> 16) % CLASSES
                held = np.unique(owner)
                if held.size:
                    runs = pa.array([packed_run(pairs[owner == c], texts[owner == c]) for c in held], pa.list_(pa.binary()))
                    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array([block] * held.size), runs], ["class", "block", "run"])

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        batch, aligned = opened(block.column("payload")[0])
        text_of, pair_of, times = aligned.links()
        pairs, inverse = np.unique(pair_of, return_inverse=True)
        found = found.sort_by("class")
        values = np.empty(pairs.size, np.int64)
        values[np.argsort((pairs >> 16) % CLASSES, kind="stable")] = np.frombuffer(b"".join(found.column("values").to_pylist()), np.int64)
        values = values[inverse]
        edges = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
        over_texts = lambda each: np.diff(np.concatenate([[0], np.cumsum(each)])[edges])
        groups = aligned.per_text(np.ones(aligned.text.size, np.int64))
        results = [aligned.n_left, aligned.n_right, groups, over_texts(times), over_texts(times * (values & 1)), over_texts(times * (values >> 1))]
        place = batch.schema.get_field_index(text)
        spelt = [b"".join([pieces.value[i] for i in ids.tolist()])[1:].decode() if len(ids) else None for ids in aligned.texts_left]
        whole = [t if s is None else s for t, s in zip(batch.column(place).to_pylist(), spelt)]
        columns = [*batch.columns[:-2], *map(pa.array, results), pa.array(aligned.written(), pa.string())]
        columns[place] = pa.array(whole, columns[place].type)
        return pa.Table.from_arrays(columns, [*batch.schema.names[:-2], *names, "token_groups"])

    blocks = docs.mapInArrow(encode, "payload binary").select(F.monotonically_increasing_id().alias("block"), "payload")
    blocks.write.option("compression", "none").parquet(f"{folder}/texts")
    blocks = spark.read.schema("block long, payload binary").parquet(f"{folder}/texts")
    count = blocks.count()
    runs = stored(blocks.mapInArrow(list_pairs, "class int, block long, run array<binary>"), folder, "runs")
    found = answers(runs, pair_counts(runs, count, folder), count)
    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, T.LongType()) for n in names], T.StructField("token_groups", T.StringType())])
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema)
