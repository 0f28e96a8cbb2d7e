"""Operators that compare texts with benchmark items, against brute-force versions on made-up rows."""

import math
import random
import re

from plover.llm import term_search
from plover.llm.decontamination import mark_benchmark_quotes
from plover.llm.term_search import rank_texts

WORD = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normal(text):
    found = re.findall(WORD, (text or "").encode())
    return [bytes(b + 32 if 65 <= b <= 90 else b for b in word) for word in found]


def made_up_texts(seed):
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abAÉé1") for _ in range(chance.randint(1, 3)))
    text = lambda n: "".join(word() + chance.choice([" ", ", ", "\n", "_", "\0", "@[", "`{\x7f", "/:"]) for _ in range(n))
    return chance, text


def test_quotes_of_benchmark_items(spark):
    chance, text = made_up_texts(3)
    items = [(i, text(n)) for i, n in enumerate([12, 9, 3, 2, 1, 14, 6])] + [(20, None), (21, " ,"), (None, text(5)), (3, text(2))]
    bodies = [f"{text(5)}{items[i][1].upper()}{text(4)}" for i in range(7)] + [text(chance.randint(0, 60)) for _ in range(30)]
    bodies += [None, "", " ", items[0][1] * 3, text(3000)] + bodies[:2]
    rows = [(i if i else None, t, "row", 5) for i, t in enumerate(bodies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, N_HIT int")
    out = {r.doc_id or 0: r for r in mark_benchmark_quotes(docs, spark.createDataFrame(items, "item_id long, text string"), window=4).collect()}
    assert len(out) == len(rows)
    windows = {}
    for i, t in items:
        words = normal(t)
        if words and i is not None:
            k = min(4, len(words))
            for at in range(len(words) - k + 1):
                windows.setdefault(tuple(words[at : at + k]), set()).add(str(i))
    for i, body in enumerate(bodies):
        words, hit, quoted = normal(body), set(), set()
        for at in range(len(words)):
            for k in range(1, 5):
                if tuple(words[at : at + k]) in windows and at + k <= len(words):
                    hit |= set(range(at, at + k))
                    quoted |= windows[tuple(words[at : at + k])]
        found = out[i]
        assert (found.n_words, found.n_hit, found.quoted_items, found.contaminated) == (len(words), len(hit), sorted(quoted), bool(hit))
        assert found.row == "row"
        if body is None or not hit:
            assert found.kept_text == body
        else:
            assert normal(found.kept_text) == [w for at, w in enumerate(words) if at not in hit]


def test_quotes_of_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    none, one = spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b")], docs)
    assert mark_benchmark_quotes(none, spark.createDataFrame([(1, "a")], items)).collect() == []
    found = mark_benchmark_quotes(one, spark.createDataFrame([], items)).first()
    assert (found.n_words, found.n_hit, found.quoted_items, found.kept_text) == (2, 0, [], "a b")


def test_ranking_of_texts(spark, monkeypatch):
    monkeypatch.setattr(term_search, "BLOCK_BYTES", 300)
    monkeypatch.setattr(term_search, "BUNDLE_ITEMS", 3)
    monkeypatch.setattr(term_search, "PASS_BYTES", 150)
    chance, text = made_up_texts(4)
    bodies = [text(chance.randint(0, 40)) for _ in range(60)] + [None, "", ", ", text(2000)]
    bodies += bodies[:9]
    ids = [i * 7 % 100 for i in range(len(bodies) - 1)] + [None]
    items = [(i, text(chance.randint(1, 12))) for i in range(9)] + [(9, None), (10, "!"), (None, "a"), (3, text(3)), (11, "absent")]
    docs = spark.createDataFrame(list(zip(ids, bodies)), "doc_id long, text string")
    found = rank_texts(docs, spark.createDataFrame(items, "item_id long, text string"), k=5).collect()
    terms = [normal(t) for t in bodies]
    n, total = sum(bool(t) for t in terms), sum(map(len, terms))
    asked = {}
    for i, t in items:
        if i is not None:
            asked.setdefault(i, set()).update(normal(t))
    want = []
    for i, query in asked.items():
        scored = []
        for name, body in zip(ids, terms):
            m, score = 10 + 90 * len(body) * n // total, 0
            for term in query:
                df, tf = sum(term in b for b in terms), body.count(term)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, name is None, name or 0, name))
        want += [(i, rank, best[3], -best[0]) for rank, best in enumerate(sorted(scored)[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_ranking_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_texts(none, items).collect() == []
    assert rank_texts(none, items.where("item_id > 1")).collect() == []
