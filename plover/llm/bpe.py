"""Byte-pair encoding of a text column, with a pair occurrence index per batch.

The different words of a batch are laid end to end and every mergeable pair is indexed
by all its positions. Active ranks are applied in ascending order; each merge adds the
pairs it creates to their lists. A merged pair can only create pairs of higher rank, so
one ascending sweep gives each word the same result as encoding it alone. Words seen
before in the process are looked up.

The vocabulary is read from a ``tokenizers`` JSON file with this kind of model: NFC,
lower case, a split into letter runs, single digits and other runs, and ``</w>`` at word
ends. Its size is fixed, so the tables travel with the task.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import RollingHash, mixed, ragged, slices

WORD_END = "</w>"
SLICE_BYTES = 4 << 20
# Words remembered by one worker process; beyond it the memory starts anew.
MOST_WORDS = 1_000_000
OTHER, LETTER, NUMBER, SPACE = range(4)
# Unicode white space.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Endings split off after an apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


@cache
def character_kinds() -> np.ndarray:
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    kinds[SPACES] = SPACE
    return kinds


def byte_characters() -> list[str]:
    """The printable stand-in of each byte: itself where printable, else the next free character from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merges and special strings of one tokenizer file."""

    def __init__(self, text: str):
        source = json.loads(text)
        ids = source["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in source["added_tokens"]}
        self.pieces = {i: piece for piece, i in (ids | self.special).items()}
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + WORD_END] for c in characters]
        self.shared: Encoder | None = None
        self.ranks: dict[int, int] = {}
        self.merges: list[tuple[int, int, int]] = []
        for rank, pair in enumerate(source["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks.setdefault(ids[left] << 20 | ids[right], rank)
            self.merges.append((ids[left], ids[right], ids[left + right]))

    def encoder(self) -> Encoder:
        """One encoder per process, so that tasks run by the same worker share its memory."""
        if self.shared is None:
            self.shared = Encoder(self)
        return self.shared

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and each word's count."""
        ranks, merges = self.ranks, self.merges
        symbols: list[int] = []
        sizes = []
        for word in words:
            data = word.encode()
            symbols.extend([self.inner[b] for b in data[:-1]])
            symbols.append(self.last[data[-1]])
            sizes.append(len(data))
        # Symbols are linked both ways; a word's last symbol links to the end mark, whose id fits no pair.
        edges = np.cumsum(sizes)
        end = len(symbols)
        after = np.arange(1, end + 1)
        after[edges - 1] = end
        before = np.arange(-1, end - 1)
        before[edges - sizes] = end
        flat = np.array(symbols, np.int64)
        keys = flat[:-1] << 20 | flat[1:]
        keys[edges[:-1] - 1] = -1
        known, inverse = np.unique(keys, return_inverse=True)
        found = np.array([ranks.get(k, -1) for k in known.tolist()], np.int64)[inverse]
        order = np.argsort(found, kind="stable")
        order = order[np.searchsorted(found[order], 0) :]
        heads = np.flatnonzero(np.diff(found[order], prepend=-1))
        active = found[order[heads]].tolist()
        index: list[list[int] | None] = [None] * len(merges)
        for rank, positions in zip(active, np.split(order, heads[1:])):
            index[rank] = positions.tolist()
        symbols.append(-1)
        after, before = after.tolist(), before.tolist()
        get = ranks.get
        while active:
            rank = heappop(active)
            left, right, merged = merges[rank]
            positions = index[rank]
            positions.sort()
            for i in positions:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                symbols[i] = merged
                symbols[j] = -1
                k = after[i] = after[j]
                if k != end:
                    before[k] = i
                    created = get(merged << 20 | symbols[k])
                    if created is not None:
                        if index[created] is None:
                            index[created] = [i]
                            heappush(active, created)
                        else:
                            index[created].append(i)
                k = before[i]
                if k != end:
                    created = get(symbols[k] << 20 | merged)
                    if created is not None:
                        if index[created] is None:
                            index[created] = [k]
                            heappush(active, created)
                        else:
                            index[created].append(k)
        flat = np.array(symbols[:-1], np.int64)
        kept = flat >= 0
        return flat[kept].astype(np.uint32), np.add.reduceat(kept, edges - sizes, dtype=np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Pieces joined by spaces, as files without a decoder ask for."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


def split_words(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in normal form end to end; start, end and code of each word; words per text."""
    texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
    everything = "\n".join([*texts, "  "])
    bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
    points = np.frombuffer(everything.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[points]
    opens = kinds != SPACE
    opens[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
    quotes = np.flatnonzero((points == ord("'")) & opens)
    quotes = quotes[kinds[quotes + 1] == LETTER]
    if quotes.size:
        first, second = points[quotes + 1], points[quotes + 2]
        length = np.where(np.isin(first, [ord(c) for c in SHORT_ENDINGS]), 2, 0)
        for a, b in LONG_ENDINGS:
            length[(first == ord(a)) & (second == ord(b))] = 3
        quotes, length = quotes[length > 0], length[length > 0]
        opens[quotes + 1] = False
        rest = quotes + length
        opens[rest[kinds[rest] == LETTER]] = True
    inside = kinds != SPACE
    closes = inside.copy()
    closes[:-1] &= opens[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = mixed(RollingHash(mixed(points.astype(np.uint64) + np.uint64(1))).runs(starts, ends))
    return everything, starts, ends, codes, np.diff(np.searchsorted(starts, bounds))


class Encoder:
    """Encodes batches of texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.codes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, codes: np.ndarray, words: list[str]) -> None:
        ids, counts = self.vocabulary.encode_words(words)
        starts = self.ids.size + np.cumsum(counts) - counts
        places = np.concatenate([self.places, self.counts.size + np.arange(counts.size)])
        self.ids = np.concatenate([self.ids, ids])
        self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])
        codes = np.concatenate([self.codes, codes])
        order = np.argsort(codes)
        self.codes, self.places = codes[order], places[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the bounds of each text."""
        parts, marks, owners = self.cut_special(texts)
        everything, starts, ends, codes, per_part = split_words(parts)
        different, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
        if self.codes.size > MOST_WORDS:
            self.forget()
        slot = np.minimum(np.searchsorted(self.codes, different), max(self.codes.size - 1, 0))
        new = self.codes[slot] != different if self.codes.size else np.ones(different.size, bool)
        if new.any():
            chosen = first[new]
            self.learn(different[new], [everything[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
        place = self.places[np.searchsorted(self.codes, different)][inverse]
        counts = self.counts[place]
        ids = self.ids[ragged(self.starts[place], counts)]
        totals = np.concatenate([[0], np.cumsum(counts)])
        edges = totals[np.concatenate([[0], np.cumsum(per_part)])]
        if len(parts) == len(texts):
            return ids, edges
        special = np.flatnonzero(marks >= 0)
        ids = np.insert(ids, edges[1:][special], marks[special])
        sizes = np.diff(edges) + (marks >= 0)
        return ids, np.concatenate([[0], np.cumsum(np.bincount(owners, sizes, len(texts)).astype(np.int64))])

    def cut_special(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Cut texts after each special string; per part its special id (or -1) and its text's number."""
        parts, marks, owners = [], [], []
        for number, text in enumerate(texts):
            while True:
                found = [(text.find(s), -len(s), s) for s in self.vocabulary.special if s in text]
                if not found:
                    break
                at, _, special = min(found)
                parts.append(text[:at])
                marks.append(self.vocabulary.special[special])
                owners.append(number)
                text = text[at + len(special) :]
            parts.append(text)
            marks.append(-1)
            owners.append(number)
        return parts, np.array(marks, np.int64), np.array(owners, np.int64)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file that the driver can open; the tables then travel with the tasks."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids``: the ids of the whole text as little-endian unsigned 32-bit integers.

    With ``decoded``, also add ``decoded_text``, made back from those ids. Input columns of
    these names are replaced. A null or blank text has no ids; repeated rows are encoded
    alike; an empty table gives an empty result.
    """
    added = [T.StructField("token_ids", T.BinaryType())] + [T.StructField("decoded_text", T.StringType())] * decoded
    named = {f.name for f in added}
    docs = docs.select([c for c in docs.columns if c.lower() not in named])
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder()
        for part in slices(batches, text, SLICE_BYTES):
            ids, edges = encoder.encode([t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()])
            rows = [ids[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            columns = dict(zip(part.schema.names, part.columns))
            columns["token_ids"] = pa.array([r.astype("<u4").tobytes() for r in rows], pa.binary())
            if decoded:
                columns["decoded_text"] = pa.array([vocabulary.value.decode(r) for r in rows], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, *added]))


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
