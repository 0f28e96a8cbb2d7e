"""Token alignment against a plain version, on texts made up for the test."""

import base64
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plover.llm import alignment
from plover.llm.alignment import align_tokens, byte_tokenizer, merged, merges_in_id_order, packed_run


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(text, left, right, ranks):
    """Groups of (A ids, B ids), cut where the tokens of both sides end."""
    if not text:
        return []
    sides = []
    for ids, spell in (
        (left.encode(" " + text, add_special_tokens=False).ids, ranks.__getitem__),
        (right.encode(text), lambda i: bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()),
    ):
        if b"".join(map(spell, ids)) != b" " + text.encode():
            return []
        sides.append([(i, len(spell(i))) for i in ids])
    groups, at = [([], [])], [0, 0]
    a, b = sides
    while a or b:
        side = 0 if at[0] <= at[1] and a else 1
        token, size = sides[side].pop(0)
        at[side] += size
        groups[-1][side].append(token)
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_alignment_and_corpus_counts(spark, monkeypatch, files):
    for name, value in (("BLOCK_BYTES", 400), ("FAN_IN", 3), ("PIECE_PAIRS", 5), ("WIDE_GROUP", 6)):
        monkeypatch.setattr(alignment, name, value)
    chance = random.Random(2)
    parts = ["the ", "token", "é", "日本", "  ", "\n\n", "<|endoftext|>", "<s>", "123", "aaaa", "\U0001f600", "ing", "'s ", "\t", "ñ", "xqzj"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "▁odd", "a\0b", "x" * 500, *texts[:5]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_A string")
    out = {r.doc_id: r for r in align_tokens(docs, *files).collect()}
    assert len(out) == len(texts)

    left, right = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    left.encode_special_tokens = True
    lines = open(files[0].replace(".json", ".tiktoken"), "rb").read().splitlines()
    ranks = {int(i): base64.b64decode(piece) for piece, i in map(bytes.split, lines)}
    groups = [plain_groups(t, left, right, ranks) for t in texts]
    linked = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    held = Counter(pair for pairs in linked for pair in pairs)
    best = {}
    for (a, _), count in held.items():
        best[a] = max(best.get(a, 0), count)
    for i, (g, pairs) in enumerate(zip(groups, linked)):
        r = out[i]
        assert r.text == texts[i]
        assert r.token_groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert (r.n_links, r.count_sum) == (sum(pairs.values()), sum(n * held[p] for p, n in pairs.items()))
        assert r.n_best == sum(n for p, n in pairs.items() if held[p] == best[p[0]])


def test_byte_level_tokens_equal_the_tokenizer_files(files):
    """Also where ids don't follow merges or texts are cut otherwise; the changed files are made up for the test."""
    with open(files[0], encoding="utf-8") as file:
        usual = json.load(file)
    swapped, digits, added = (json.loads(json.dumps(usual)) for _ in range(3))
    ids = swapped["model"]["vocab"]
    ids["Ġt"], ids["he"] = ids["he"], ids["Ġt"]
    digits["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [{"type": "Digits", "individual_digits": True}, usual["pre_tokenizer"]]}
    added["added_tokens"].append({**usual["added_tokens"][0], "id": 50257, "content": "token", "special": False})
    chance = random.Random(3)
    parts = ["the ", "token", "'s", "'", "ll", " ", "\n", "\r\n", "\u3000", "\x85", "é", "e\u0301", "日本", "٣", "<|endoftext|>", "123", "\0", "\U0001f600", "..."]
    texts = ["", " " * 5000 + "x", "ab" * 3000, *("".join(chance.choices(parts, k=chance.randint(1, 40))) for _ in range(2000))]
    for described, in_order in ((usual, True), (swapped, False), (digits, False), (added, False)):
        source = json.dumps(described)
        tokenizer = Tokenizer.from_str(source)
        tokenizer.encode_special_tokens = True
        assert merges_in_id_order(tokenizer, described) == in_order
        assert byte_tokenizer(source)[0](texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_merging_equals_counting():
    chance = np.random.default_rng(1)
    runs = [np.unique(chance.integers(0, 50, size)) for size in (40, 1, 12, 30)]
    found = list(merged([[p for at in range(0, r.size, 4) for p in packed_run(r[at : at + 4], r[at : at + 4] + 1)] for r in runs]))
    pairs, values = (np.concatenate([part[i] for part in found]) for i in (0, 1))
    want = Counter()
    for r in runs:
        want.update({int(p): int(p) + 1 for p in r})
    assert dict(zip(pairs.tolist(), values.tolist())) == want and pairs.tolist() == sorted(want)


def test_no_texts(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
    assert align_tokens(spark.createDataFrame([(1, None)], "doc_id long, text string"), *files).first().n_a == 0
