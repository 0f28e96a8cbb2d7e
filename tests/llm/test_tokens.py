"""Encoding against the tokenizers library, and packing against its own rules."""

import os
import random

import numpy as np
import pytest

from plover.llm import packing
from plover.llm.bpe import encode_texts
from plover.llm.packing import best_fit_decreasing, pack_documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    """Made up: contractions, control strings, rare letters, long runs, blanks and nulls."""
    chance = random.Random(1)
    letters = "abst'dvemlr'!!  \n\tAZΣσς0129½éİıßﬁ中😀‍́\xa0\x85_-<|>"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randrange(60))) for _ in range(300)]
    return [*texts, "", "  ", None, "'sss ''s !'s 'tis I'M we'll", "a<|endoftext|>b <|startoftext|><|endoftext|>", "a" * 900, "word " * 3000]


def test_encoding_and_decoding_match_the_library(spark, vocabulary_file):
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    rows = list(enumerate(odd_texts()))
    out = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file, decoded=True).collect()
    for (i, text), row in zip(rows, sorted(out)):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, text
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("capacity, longest", [(16, 60), (2048, 5000)])
def test_pieces_cover_documents_once(capacity, longest):
    chance = np.random.default_rng(0)
    for _ in range(50):
        lengths = chance.integers(1, longest, chance.integers(1, 60))
        pieces = best_fit_decreasing(lengths, capacity)
        order = np.lexsort((pieces.start, pieces.document))
        for document, length in enumerate(lengths):
            own = order[pieces.document[order] == document]
            assert pieces.start[own].tolist() == [0, *np.cumsum(pieces.length[own])[:-1]] and pieces.length[own].sum() == length
        order = np.lexsort((pieces.offset, pieces.sequence))
        for sequence in np.unique(pieces.sequence):
            own = order[pieces.sequence[order] == sequence]
            assert pieces.offset[own].tolist() == [0, *np.cumsum(pieces.length[own])[:-1]] and pieces.length[own].sum() <= capacity


def test_packed_tokens_are_the_documents(spark, vocabulary_file, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_BYTES", 1000)
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    rows = list(enumerate(odd_texts()))
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary_file).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += np.frombuffer(p.token_ids, "<u4").tolist()
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT] for i, t in rows}
