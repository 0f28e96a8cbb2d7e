"""Text operators against brute-force versions on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from plover.llm import minhash_dedup, repeats
from plover.llm.language import fit_languages, identify_languages
from plover.llm.minhash_dedup import group_near_duplicates
from plover.llm.substring_dedup import remove_repeated_windows
from plover.llm.suffix_dedup import remove_repeated_passages

SPACE = rb"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, n_words string, lang string"


def made_up_rows():
    """Copies, near copies, a shared passage, a periodic text, a long text, blanks and nulls."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choice("abcdeé") for _ in range(chance.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    base, passage = text(60), text(25)
    texts = [base, base, base + " end", "x " + base, base.replace(" ", "\t\n", 3), f"{text(9)} {passage} {text(8)}", f"{passage} {text(30)}"]
    texts += ["ab cd " * 40, "one", "one", "", "  \n", None, None, text(9000), "no break", "A B c d", "a b C D"]
    texts += [text(chance.randint(1, 40)) for _ in range(30)]
    return [(i, t, "clash", "xx") for i, t in enumerate(texts)]


def covered(sequences, length):
    """Flags of the items covered by a window whose content starts more than once."""
    count = Counter(tuple(s[i : i + length]) for s in sequences for i in range(len(s) - length + 1))
    flags = [[False] * len(s) for s in sequences]
    for s, f in zip(sequences, flags):
        for i in range(len(s) - length + 1):
            if count[tuple(s[i : i + length])] > 1:
                f[i : i + length] = [True] * length
    return flags


@pytest.mark.parametrize("hot_runs", [1000, 1])
def test_repeated_windows(spark, monkeypatch, hot_runs):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot_runs)
    rows = made_up_rows()
    out = {r.doc_id: r for r in remove_repeated_windows(spark.createDataFrame(rows, SCHEMA), window=6).collect()}
    words = [re.findall(SPACE, (t or "").encode()) for _, t, *_ in rows]
    for (i, *_), found, gone in zip(rows, words, covered(words, 6)):
        kept = b" ".join(w for w, g in zip(found, gone) if not g).decode()
        assert (out[i].n_words, out[i].n_removed, out[i].kept_text, out[i].lang) == (len(found), sum(gone), kept, "xx")


@pytest.mark.parametrize("hot_runs", [1000, 1])
def test_repeated_passages(spark, monkeypatch, hot_runs):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot_runs)
    rows = made_up_rows()
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), passage=30).collect()}
    data = [(t or "").encode() for _, t, *_ in rows]
    for (i, *_), text, gone in zip(rows, data, covered(data, 30)):
        runs = len(re.findall("1+", "".join("01"[g] for g in gone)))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert (out[i].n_bytes, out[i].n_removed, out[i].n_spans, bytes(out[i].kept_bytes)) == (len(text), sum(gone), runs, kept)


def test_training_texts_lose_repeated_runs_of_51_words(spark):
    """The words are made up: of one letter, and of about five."""
    chance = random.Random(6)
    word = lambda n: "".join(chance.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    rows = []
    for size in (1, 5):
        run = " ".join(word(size) for _ in range(51))
        rows += [(len(rows) + i, f"{i}{word(9)}|{run}|{word(9)}{i}", 0) for i in range(2)]
    # A phrase of 20 words that two texts share is no passage.
    phrase = " ".join(word(7) for _ in range(20))
    shared = [(10 + i, f"{word(9)} {phrase} {word(9)}", 0) for i in range(2)]
    docs = spark.createDataFrame(rows + shared, "doc_id long, text string, n_chars long")
    out = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    for i, text, _ in rows:
        head, _, tail = text.split("|")
        assert (out[i].text, out[i].n_chars) == (head + tail, 20)
    assert all(out[i].text == text for i, text, _ in shared)


@pytest.mark.parametrize("rare_texts", [32, 1])
def test_near_duplicates(spark, monkeypatch, rare_texts):
    monkeypatch.setattr(minhash_dedup, "RARE_TEXTS", rare_texts)
    rows = made_up_rows()
    out = {r.doc_id: r for r in group_near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=4).collect()}
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(SPACE, bytes(minhash_dedup.LOWER_ASCII[b] for b in (text or "").encode()))
        sets[i] = {tuple(words[j : j + 4]) for j in range(len(words) - 3)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in out.items()} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_crowded_buckets_lose_no_group(spark):
    """Texts around one shared half, some of them alike: each must find its own group."""
    chance = random.Random(9)
    words = lambda n: [f"w{chance.randrange(10**6)}" for _ in range(n)]
    half, rows = words(70), []
    for group in range(40):
        own = words(50)
        for copy in range(2):
            rows.append((2 * group + copy, " ".join(half + own + words(3))))
    out = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 for i, _ in rows}


def test_near_copies_on_one_template(spark):
    """Texts that are just not alike by their template, with a few that also share a rare part."""
    chance = random.Random(4)
    words = lambda n: [f"w{chance.randrange(10**9)}" for _ in range(n)]
    template, rows = words(239), []
    for i in range(1500):
        # All share 235 of 299 shingles (78.6 %), a pair three more (80.4 %).
        own = words(32)
        if i % 2 and i < 80:
            own[:3] = rows[-1][1].split()[239:242]
        rows.append((i, " ".join(template + own)))
    out = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 if i < 80 else i for i, _ in rows}


@pytest.mark.parametrize("tile_rows", [1024, 7])
def test_texts_alike_by_common_shingles_alone(spark, monkeypatch, tile_rows):
    """Texts with different gaps in one template and own endings, against all pairs."""
    monkeypatch.setattr(minhash_dedup, "RARE_TEXTS", 3)
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", tile_rows)
    chance = random.Random(8)
    template, sets = [f"t{i}" for i in range(60)], {}
    for i in range(90):
        gaps = chance.sample(range(60), chance.randint(3, 9))
        sets[i] = [t for j, t in enumerate(template) if j not in gaps] + [f"w{i}x{j}" for j in range(chance.randint(0, 7))]
    near = {(i, j) for i, a in sets.items() for j, b in sets.items() if 100 * len({*a} & {*b}) >= 80 * len({*a} | {*b})}
    group = {i: i for i in sets}
    for _ in sets:
        for i, j in near:
            group[i] = min(group[i], group[j])
    rows = [(i, " ".join(words)) for i, words in sets.items()]
    out = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1).collect()
    assert len(set(group.values())) > 5
    assert {r.doc_id: r.component_id for r in out} == group


def test_languages(spark):
    """Held-out texts, a mixed text and texts without letters; the languages are made up."""
    chance = random.Random(3)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["да", "не", "та"]}
    text = lambda lang, n: " ".join("".join(chance.choice(sounds[lang]) for _ in range(chance.randint(1, 4))) for _ in range(n))
    rows = [(text(lang, 40), lang) for lang in sounds for _ in range(20)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    tests = [(text(lang, 12), lang) for lang in sounds for _ in range(10)]
    tests += [(text("aa", 30) + " " + text("bb", 20), "aa"), (None, "und"), ("", "und"), ("12 !", "und")]
    out = identify_languages(spark.createDataFrame(tests, "text string, score string"), model).collect()
    assert [r.lang_pred for r in out] == [lang for _, lang in tests]
    assert [(s.language, s.words) for s in out[30].lang_spans] == [("aa", 30), ("bb", 20)]
    assert all(0 <= r.score <= 1 for r in out)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert remove_repeated_windows(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert group_near_duplicates(empty).count() == 0
    assert identify_languages(empty, fit_languages(empty)).count() == 0
