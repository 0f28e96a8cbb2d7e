"""Sentence splitting, word tokens, keyword phrases and sentiment labels as
column expressions, so text work stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence ends at a newline, or after '.', '!' or '?' followed by a space.
SENTENCE_BREAK = r"\n|(?<=[.!?]) "
# A word token: a maximal run of ASCII letters and digits in lower-cased text.
TOKEN = r"[a-z0-9]+"
# Sentiment labels of the five classes 0..4.
LABELS = {0: "NEGATIVE", 1: "NEGATIVE", 2: "NEUTRAL", 3: "POSITIVE", 4: "POSITIVE"}


def sentences(text: Column) -> Column:
    """Trimmed, non-empty sentences of ``text`` in order; none for null text."""
    pieces = F.split(F.coalesce(text, F.lit("")), SENTENCE_BREAK)
    trimmed = F.transform(pieces, lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda p: p != "")


def tokens(text: Column) -> Column:
    """Word tokens in order, repeats kept; empty for null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), 0)


def longest(pieces: Column) -> Column:
    """The first of the longest strings by code points; null for an empty array."""
    keyed = F.transform(
        pieces, lambda s, i: F.struct((-F.length(s)).alias("neg_len"), i.alias("pos"), s.alias("text"))
    )
    return F.array_min(keyed).getField("text")


def sentiment_class(score: Column) -> Column:
    """Class 0..4: two plus the score clamped to -2..2."""
    return (F.lit(2) + F.greatest(F.lit(-2), F.least(F.lit(2), score))).cast("int")


def sentiment_label(cls: Column) -> Column:
    """NEGATIVE for 0 or 1, NEUTRAL for 2, POSITIVE for 3 or 4; other values fail."""
    return (
        F.when(cls.isNull(), F.lit(None).cast("string"))
        .when(cls.isin(0, 1), F.lit(LABELS[0]))
        .when(cls == 2, F.lit(LABELS[2]))
        .when(cls.isin(3, 4), F.lit(LABELS[4]))
        .otherwise(F.raise_error(F.concat(F.lit("sentiment class out of range: "), cls.cast("string"))))
    )


def phrase_words(phrase: str) -> list[str]:
    """Lower-cased space-separated words of a keyword phrase."""
    return [w for w in phrase.lower().split(" ") if w]


def matches_phrase(token_array: Column, phrase: str) -> Column:
    """Every word of ``phrase`` is among the tokens, in any order."""
    words = phrase_words(phrase)
    cond = F.lit(True)
    for w in words:
        cond = cond & F.array_contains(token_array, F.lit(w))
    return cond


def holds_words(text: Column, phrase: str) -> Column:
    """Every word of ``phrase`` stands somewhere in the lower-cased text, even inside other words."""
    cond = F.lit(True)
    for w in phrase_words(phrase):
        cond = cond & F.contains(F.lower(text), F.lit(w))
    return cond


def matches_any(text: Column, phrases: Sequence[str]) -> Column:
    """Some phrase matches the text's tokens; false for an empty phrase list.

    Only a text that holds all words of a phrase is cut into tokens for it: a filter cuts it
    anew for every word it compares.
    """
    cond = F.lit(False)
    for p in phrases:
        cond = cond | (holds_words(text, p) & matches_phrase(tokens(text), p))
    return cond
