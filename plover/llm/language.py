"""Identify the language of texts and of spans inside mixed texts.

Each word gets one score per language from its letter triples. The script of its first
letter narrows the candidates: only languages that were seen in that script compete. A
Viterbi pass over the words, with a penalty for switching, then labels spans. The model
is learned from labelled texts by counting; it holds 2**16 numbers per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import mixed, slices
from plover.llm.bpe import LETTER, character_kinds

UNKNOWN = "und"
TRIPLE_BITS = 16
SLICE_BYTES = 2 << 20
SWITCH_PENALTY = 12.0
# A language uses a script if at least this share of its letters is in it.
SCRIPT_SHARE = 0.01
IMPOSSIBLE = -1e4
# First code points of Unicode's script areas; each lasts to the next one.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B00: "oriya", 0x0B80: "tamil",
    0x0C00: "telugu", 0x0C80: "kannada", 0x0D00: "malayalam", 0x0D80: "sinhala", 0x0E00: "thai", 0x0E80: "lao",
    0x0F00: "tibetan", 0x1000: "burmese", 0x10A0: "georgian", 0x1100: "hangul", 0x1200: "ethiopic", 0x13A0: "other",
    0x1780: "khmer", 0x1800: "other", 0x1E00: "latin", 0x1F00: "greek", 0x2000: "other", 0x3040: "kana",
    0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul", 0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
    0x20000: "han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
SCRIPT_EDGES = np.array(list(SCRIPT_STARTS), np.uint32)
SCRIPT_IDS = np.array([SCRIPTS.index(s) for s in SCRIPT_STARTS.values()])


@dataclass
class Letters:
    """Letter triples of a batch of texts, and the words they form."""

    triples: np.ndarray
    word_starts: np.ndarray  # by letter
    scripts: np.ndarray  # by word
    text_words: np.ndarray  # words per text


def read_letters(texts: list[str]) -> Letters:
    texts = [t.lower() for t in texts]
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *[len(t) + 1 for t in texts]])
    letter = character_kinds()[points] == LETTER
    at = np.flatnonzero(letter)
    shown = np.where(letter, points, 0).astype(np.uint64)
    triples = mixed(shown[at - 1] << np.uint64(42) | shown[at] << np.uint64(21) | shown[at + 1]) >> np.uint64(64 - TRIPLE_BITS)
    starts = np.flatnonzero(~letter[at - 1])
    scripts = SCRIPT_IDS[np.searchsorted(SCRIPT_EDGES, points[at[starts]], side="right") - 1]
    return Letters(triples.astype(np.int64), starts, scripts, np.diff(np.searchsorted(at[starts], bounds)))


@dataclass
class LanguageModel:
    languages: list[str]
    triple_scores: np.ndarray  # triple x language
    script_scores: np.ndarray  # script x language: 0 or IMPOSSIBLE

    def word_scores(self, letters: Letters) -> np.ndarray:
        scores = np.add.reduceat(self.triple_scores[letters.triples], letters.word_starts, axis=0)
        return scores + self.script_scores[letters.scripts]


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Count letter triples and scripts per language over all rows with a label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        size = (1 << TRIPLE_BITS) + len(SCRIPTS)
        for part in slices(batches, "text", SLICE_BYTES):
            labels = np.array(part.column(1).to_pylist(), object)
            texts = np.array(part.column(0).to_pylist(), object)
            for label in set(labels.tolist()):
                letters = read_letters(texts[labels == label].tolist())
                total = totals.setdefault(label, np.zeros(size, np.int64))
                total += np.bincount(letters.triples, minlength=size)
                total += np.bincount((1 << TRIPLE_BITS) + letters.scripts, minlength=size)
        for label, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([label] * used.size), pa.array(used), pa.array(total[used])], ["language", "feature", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counted = rows.mapInArrow(count, "language string, feature long, n long").groupBy("language", "feature").agg(F.sum("n").alias("n"))
    # At most 2**16 triples and a few scripts per language come to the driver.
    found = counted.toArrow()
    languages = sorted(set(found.column("language").to_pylist()))
    table = np.zeros(((1 << TRIPLE_BITS) + len(SCRIPTS), len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    table[found.column("feature").to_numpy(), [place[x] for x in found.column("language").to_pylist()]] = found.column("n").to_numpy()
    triples, scripts = table[: 1 << TRIPLE_BITS], table[1 << TRIPLE_BITS :]
    smoothed = np.log((triples + 0.1) / (triples.sum(0) + 0.1 * (1 << TRIPLE_BITS)))
    used = scripts >= SCRIPT_SHARE * scripts.sum(0)
    # A script that no language was seen in leaves all candidates open.
    possible = used | ~used.any(1, keepdims=True)
    return LanguageModel(languages, smoothed.astype(np.float32), np.where(possible, 0, IMPOSSIBLE).astype(np.float32))


def label_words(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word: highest total score less ``penalty`` per switch.

    All texts of the batch advance together, longest first, one word at a time.
    """
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    start = (np.cumsum(counts) - counts)[order]
    sizes = counts[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right") if order.size else []
    switched = np.zeros(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int16)
    best = scores[start].copy() if order.size else scores
    for step, n in enumerate(active):
        if not step:
            continue
        row, now = start[:n] + step, best[:n]
        leader = now.argmax(1)
        floor = (now[np.arange(n), leader] - penalty)[:, None]
        switched[row] = now < floor
        came_from[row] = leader
        best[:n] = np.maximum(now, floor) + scores[row]
    labels = np.zeros(len(scores), np.int16)
    last = best.argmax(1) if order.size else None
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        row = start[:n] + step
        labels[row] = last[:n]
        last[:n] = np.where(switched[row, last[:n]], came_from[row], last[:n])
    return labels


SPAN = T.ArrayType(T.StructType([T.StructField("language", T.StringType()), T.StructField("words", T.IntegerType())]))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` from the text alone.

    ``lang_spans`` lists the runs of words labelled alike; ``lang_pred`` is the language
    with most words (the first by name on a tie) and ``score`` its share. A text that is
    null or has no letter gets ``und``, 0 and no spans, as does every text if the model
    has no language. Input columns with these names are replaced.
    """
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_spans", SPAN)]
    named = {f.name for f in added}
    docs = docs.select([c for c in docs.columns if c.lower() not in named])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("language", pa.string()), ("words", pa.int32())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for part in slices(batches, text, SLICE_BYTES):
            letters = read_letters([t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()])
            counts = letters.text_words if model.languages else np.zeros(part.num_rows, np.int64)
            labels = label_words(model.word_scores(letters), counts) if counts.any() else np.zeros(0, np.int16)
            owner = np.repeat(np.arange(part.num_rows), counts)
            kinds = len(names)
            votes = np.bincount(owner * kinds + labels, minlength=part.num_rows * kinds).reshape(-1, kinds)
            winner = np.where(counts > 0, votes.argmax(1), kinds - 1)
            score = votes[np.arange(part.num_rows), winner] / np.maximum(counts, 1)
            heads = np.flatnonzero(np.diff(owner * kinds + labels, prepend=-1))
            runs = pa.StructArray.from_arrays(
                [pa.array(names[labels[heads]], pa.string()), pa.array(np.diff(np.append(heads, labels.size)), pa.int32())], fields=list(span)
            )
            bounds = np.searchsorted(owner[heads], np.arange(part.num_rows + 1))
            columns = dict(zip(part.schema.names, part.columns))
            columns |= {"lang_pred": pa.array(names[winner], pa.string()), "score": pa.array(score, pa.float64())}
            columns["lang_spans"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(identify, T.StructType([*docs.schema.fields, *added]))
