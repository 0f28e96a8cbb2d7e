"""Remove word windows that occur more than once in a corpus.

Consecutive windows that share a minimiser travel as one packed string to the task
that owns the minimiser (see ``repeats``); there, sorting the windows counts them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plover.llm.arrays import text_bytes, word_codes, words
from plover.llm.repeats import Runs, Tokens, WindowRule, apply_to_repeats, window_prints

WINDOW_WORDS = 35
MINIMISER_WORDS = 3


def word_tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    starts, ends, counts = words(data, bounds)
    return Tokens(word_codes(data, starts, ends), np.cumsum(counts), data, starts, ends)


def sorted_windows(length: int):
    """Find repeated windows of packed strings: equal windows are neighbours once sorted."""

    def find(runs: Runs) -> np.ndarray:
        sizes = np.array([len(t) for t in runs.texts], np.int64)
        tokens = word_tokens(np.frombuffer(b"".join(runs.texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
        inside = tokens.room()
        prints, checks = window_prints(tokens.codes, length)
        inside = np.flatnonzero(inside[: prints.size] >= length)
        prints, checks = prints[inside], checks[inside]
        order = np.argsort(prints)
        equal = (prints[order][1:] == prints[order][:-1]) & (checks[order][1:] == checks[order][:-1])
        found = np.repeat(runs.twice, runs.windows)
        found[order[1:]] |= equal
        found[order[:-1]] |= equal
        return found

    return find


def remove_repeated_windows(docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Drop each word that a window of ``window`` words covers whose sequence also starts elsewhere.

    Words are runs of bytes other than space and the control characters 9 to 13. Windows
    stay inside one row's text, are judged on the input, and count the same row too.
    Adds ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one space);
    columns of the input with these names are replaced. A null text has no words, and a
    text shorter than the window loses nothing. Repeated rows are separate texts, so both
    lose their shared windows. An empty table gives an empty result.
    """
    rule = WindowRule(window, min(MINIMISER_WORDS, window), word_tokens, sorted_windows(window))

    def result(batch: pa.RecordBatch, tokens: Tokens, gone: np.ndarray) -> dict[str, pa.Array]:
        data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        raw, kept, keep = data.tobytes(), [], ~gone
        ends = tokens.text_ends
        starts = ends - np.diff(ends, prepend=0)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], ends])])
        for i, lost in enumerate(removed.tolist()):
            found = raw[bounds[i] : bounds[i + 1]].split()
            kept.append(b" ".join(compress(found, keep[starts[i] : ends[i]].tolist()) if lost else found))
        return {
            "n_words": pa.array(ends - starts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        }

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    return apply_to_repeats(docs, text, rule, result, fields)
