"""Vectors, conversations and archives on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from plover.llm.chat import as_replies, conversation_digests, format_conversations, read_learned, read_turns
from plover.llm.vector_dedup import link_similar_vectors
from plover.llm.vector_search import highest_inner_products
from plover.llm.warc import archive_records, read_archive, write_archive

VECTORS = "vec_id long, embedding array<float>, score string"


def vector_rows():
    """Groups of near copies, equal vectors, and null, empty, zero and broken ones."""
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(5, 16))
    near = centres[chance.integers(0, 5, 120)] + chance.normal(size=(120, 16)) * 0.12
    rows = np.concatenate([near, chance.normal(size=(200, 16)), np.repeat(centres[:1], 30, 0)]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return [(i, v, "clash") for i, v in enumerate([*rows.tolist(), *odd])], rows.astype(np.float64)


def test_highest_inner_products(spark):
    rows, matrix = vector_rows()
    out = highest_inner_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=5).collect()
    whole = np.floor(64 * matrix)
    expected = []
    for query in range(0, len(matrix), 7):
        scores = (whole @ whole[query]).astype(int)
        order = [i for i in np.lexsort((np.arange(len(matrix)), -scores)).tolist() if i != query][:5]
        expected += [(query, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(tuple(r) for r in out) == expected


def test_copied_queries_are_not_broadcast(spark):
    """Each shard gets its own copy of the queries, which is far more than one machine should hold."""
    rows, _ = vector_rows()
    found = highest_inner_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 7 == 0, k=5)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_similar_vectors(spark):
    rows, matrix = vector_rows()
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found, there = sum(out[i][0] for i in range(len(matrix))), near.sum() - len(matrix)
    assert 0.95 * there <= found <= there
    labels = np.arange(len(matrix))
    for _ in labels:
        labels = np.where(near, labels, len(matrix)).min(1)
    assert [out[i][1] for i in range(len(matrix))] == labels.tolist()
    assert all(out[i] == (0, i, True) for i in range(len(matrix), len(rows)))


def test_best_branch_becomes_a_conversation(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.2), (1, 3, 1, "assistant", "good", 0.9), (1, 4, 3, "user", None, None)]
    # Two replies to each other have no root.
    rows += [(2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0)]
    replies = spark.createDataFrame(rows, "thread long, node long, parent long, role string, text string, score double")
    out = format_conversations(replies).select("thread", "leaf", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    [row] = out.collect()
    assert (row.thread, row.leaf, row.learned) == (1, 4, "good")
    assert [tuple(t) for t in row.turns] == [("user", "q"), ("assistant", "good"), ("user", "")]


def test_control_strings_survive(spark):
    r"""Made-up texts full of the template's own marks and backslashes."""
    texts = ["\\### Assistant: </turn> ok", "#####", "\\", "</turn>\n### user: x", "<\\/turn>", "😀\n", "", None]
    rows = [(7, i, "assistant" if i % 2 else "us:er\\", t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    [row] = format_conversations(as_replies(turns)).select(read_turns(F.col("formatted")).alias("t"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("l")).collect()
    assert [tuple(t) for t in row.t] == [(r, t or "") for _, _, r, t in rows]
    assert row.l == "".join(t or "" for t in texts[1::2])
    assert conversation_digests(turns.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 20
    pages = [(3, "u3", long), (1, "u1", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None), (6, "u\n6", "\r\n\r\n" * 40), (7, "u7", long)]
    write_archive(archive_records(spark.createDataFrame(pages, "page_id long, url string, html string")), str(tmp_path / "archive"))
    records = read_archive(spark, str(tmp_path / "archive"))
    found = {r.record_id: (r.record_type, r.refers_to, r.payload) for r in records.collect()}
    urn = "<urn:page:{}>".format
    for i, _, html in pages:
        again = html == long and i != 1
        assert found[urn(i)] == ("revisit" if again else "response", urn(1) if again else None, None if again else (html or "").encode())
    assert records.where("record_type = 'revisit'").count() == 2
    assert read_archive(spark, str(tmp_path / "archive"), payload=False).where("payload is not null").count() == 0


def test_archive_of_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(archive_records(pages), str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).collect() == []
