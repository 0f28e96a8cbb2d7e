"""Rank all texts for each of a set of queries by the terms they share, exactly.

Texts are indexed in blocks. The queries' terms are divided among owners, rarest terms
first, and the queries travel through the owners in that order: at each stage a bundle of
queries meets one owner's postings of a block and carries on with the scores so far.
Scores only grow, so a text that even the highest contributions still to come can't lift
to its block's current k-th place is left behind. Frequent terms therefore rarely add texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import LOWER_ASCII, slices, text_bytes, word_codes, words
from plover.session import run_folder

# A term is a run of ASCII letters and digits and of bytes beyond ASCII.
TERM_BREAKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
BLOCK_BYTES = 16 << 20
OWNERS = 4
# Queries of one bundle, and the query text searched in one pass over the index.
BUNDLE_ITEMS = 1000
PASS_BYTES = 8 << 20
# No text's share of a term's weight exceeds this: tf / (tf + m / 125) in millionths.
FULL_SHARE = 1_000_000


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all terms end to end, and the number of terms per text."""
    data, bounds = text_bytes(column)
    starts, ends, counts = words(data, bounds, TERM_BREAKS)
    return word_codes(LOWER_ASCII[data], starts, ends), counts


@dataclass
class Queries:
    """Different query ids, and one row per query and term, ordered by query."""

    ids: pa.Array
    owners: np.ndarray
    terms: np.ndarray  # places in ``vocabulary``
    vocabulary: np.ndarray
    bundle: int  # queries that travel together

    def bundles(self) -> int:
        return math.ceil(len(self.ids) / self.bundle)


def read_queries(items: DataFrame) -> Queries | None:
    """Collect the terms of one pass's queries (id, text), whose size the caller has bounded."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = text_terms(batch.column(1))
            ends = np.cumsum(counts)
            found = [codes[end - count : end].tobytes() for end, count in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "terms"])

    schema = T.StructType([items.schema["id"], T.StructField("terms", T.BinaryType())])
    found = items.mapInArrow(find, schema).where("length(terms) > 0").toArrow()
    if not found.num_rows:
        return None
    ids = found.column("id").combine_chunks().dictionary_encode()
    codes = [np.frombuffer(terms, np.uint64) for terms in found.column("terms").to_pylist()]
    owners = np.repeat(np.asarray(ids.indices), [c.size for c in codes]).astype(np.int64)
    vocabulary, terms = np.unique(np.concatenate(codes), return_inverse=True)
    pairs = np.unique(owners * vocabulary.size + terms)
    return Queries(ids.dictionary, pairs // vocabulary.size, pairs % vocabulary.size, vocabulary, BUNDLE_ITEMS)


INDEX = "texts long, terms long, present array<int>, held array<long>, sizes binary, postings binary"


def index_blocks(docs: DataFrame, vocabulary, folder: str) -> DataFrame:
    """Store one row per block of texts (id, text): its totals and the postings of the vocabulary.

    Postings are (place in the vocabulary, text, occurrences), ordered by term and text.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for part in slices(batches, "text", BLOCK_BYTES):
            codes, counts = text_terms(part.column(1))
            term = np.minimum(np.searchsorted(known, codes), known.size - 1)
            wanted = known[term] == codes
            text = np.repeat(np.arange(counts.size), counts)[wanted]
            pairs, times = np.unique(term[wanted] * counts.size + text, return_counts=True)
            present, held = np.unique(pairs // counts.size, return_counts=True)
            postings = np.stack([pairs // counts.size, pairs % counts.size, times]).astype(np.int32)
            row = {"texts": np.count_nonzero(counts), "terms": counts.sum(), "present": present.astype(np.int32), "held": held}
            row |= {"sizes": counts.astype(np.int64).tobytes(), "postings": postings.tobytes()}
            columns = {name: pa.array([value]) for name, value in row.items()}
            columns["ids"] = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*T.StructType.fromDDL(INDEX).fields, T.StructField("ids", T.ArrayType(docs.schema["id"].dataType))])
    indexed = docs.mapInArrow(index, schema).withColumn("block", F.monotonically_increasing_id())
    indexed.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def rank_texts(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` highest-scoring texts of each query: the item, ``rank`` from 1, the text's id and ``score``.

    Only A-Z is lower-cased. With N texts that have terms, L terms in all, n terms in a
    text and df texts holding a term, the term weighs w = floor(1000 ln((2N+2) / (2df+1)))
    and a text's length factor is m = 10 + 90nN div L. A text scores the sum of
    w * (10**9 tf div (1000 tf + 8m)) over the query's different terms. Only scores above 0
    count; equal scores go by ascending id, null last.

    Null and empty texts hold no term. Rows with the same text id are texts of their own;
    queries with the same id are one query with all their terms, and those without id or
    terms find nothing. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / PASS_BYTES) or 1
    found = None
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number) if passes > 1 else items
        queries = read_queries(chosen)
        if queries is not None:
            part = search(docs, queries, items.schema["id"].dataType, k, run_folder(spark, "term-search"))
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = spark.createDataFrame([], T.StructType([T.StructField("item", items.schema["id"].dataType), T.StructField("id", docs.schema["id"].dataType), T.StructField("score", T.LongType())]))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item), "rank", F.col("id").alias(doc), "score")


def search(docs: DataFrame, queries: Queries, item_type: T.DataType, k: int, folder: str) -> DataFrame:
    """(item, id, score): up to ``k`` texts of every block for each query."""
    spark = docs.sparkSession
    blocks = index_blocks(docs, spark.sparkContext.broadcast(queries.vocabulary), f"{folder}/blocks")
    texts, terms = blocks.agg(F.sum("texts"), F.sum("terms")).first()
    held = blocks.select(F.explode(F.arrays_zip("present", "held")).alias("t")).groupBy("t.present").agg(F.sum("t.held").alias("held")).toArrow()
    frequency = np.zeros(queries.vocabulary.size, np.int64)
    frequency[np.asarray(held.column("present"))] = np.asarray(held.column("held"))
    weights = np.array([math.floor(1000 * math.log((2 * (texts or 0) + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    # Each owner holds a like share of the postings; the first one has the rarest terms.
    order = np.argsort(frequency, kind="stable")
    before = np.cumsum(frequency[order]) - frequency[order]
    owner = np.empty(order.size, np.int64)
    owner[order] = np.minimum(before * OWNERS // max(int(frequency.sum()), 1), OWNERS - 1)
    plan = spark.sparkContext.broadcast((queries, weights, owner))

    dealt = f"{folder}/owners"
    deal_postings(blocks, plan, texts or 0, terms or 1).write.partitionBy("owner").option("compression", "zstd").parquet(dealt)
    owned = spark.read.schema("bundle int, block long, shares binary, owner int").parquet(dealt)
    state = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(queries.bundles() - 1))).alias("bundle"), "block", "ids", F.lit(None).cast("binary").alias("scores"))
    result = T.StructType([T.StructField("item", item_type), T.StructField("id", docs.schema["id"].dataType), T.StructField("score", T.LongType())])
    for stage in range(OWNERS):
        last = stage == OWNERS - 1
        postings = owned.where(F.col("owner") == stage).drop("owner")
        step = add_contributions(plan, stage, k, result if last else None)
        state = state.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block")).applyInArrow(step, result if last else state.schema)
    return state


def deal_postings(blocks: DataFrame, plan, texts: int, terms: int) -> DataFrame:
    """(owner, bundle, block, shares): a block's postings for each owner and bundle of queries.

    A posting holds what part of the term's weight the text gets, in millionths.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, _, owner = plan.value
        asked = [np.unique(queries.terms[queries.owners // queries.bundle == b]) for b in range(queries.bundles())]
        for batch in batches:
            for block, sizes, packed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                length = 10 + 90 * np.frombuffer(sizes.as_buffer(), np.int64) * texts // terms
                term, text, times = np.frombuffer(packed.as_buffer(), np.int32).reshape(3, -1).astype(np.int64)
                share = 1_000_000_000 * times // (1000 * times + 8 * length[text])
                rows = []
                for bundle, wanted in enumerate(asked):
                    inside = np.isin(term, wanted)
                    for stage in np.unique(owner[term[inside]]).tolist():
                        chosen = inside & (owner[term] == stage)
                        shares = np.stack([term[chosen], text[chosen], share[chosen]]).astype(np.int32).tobytes()
                        rows.append({"owner": stage, "bundle": bundle, "block": block, "shares": shares})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("owner", pa.int32()), ("bundle", pa.int32()), ("block", pa.int64()), ("shares", pa.binary())]))

    return blocks.select("block", "sizes", "postings").mapInArrow(deal, "owner int, bundle int, block long, shares binary")


def add_contributions(plan, stage: int, k: int, result: T.StructType | None):
    """One stage: add an owner's contributions to a bundle's scores in one block.

    Scores travel as (query, text, score) of the texts that can still be among the ``k`` best.
    With ``result``, the best are returned as rows.
    """

    def add(state: pa.Table, postings: pa.Table) -> pa.Table:
        queries, weights, owner = plan.value
        bundle, ids = state.column("bundle")[0].as_py(), state.column("ids").combine_chunks().flatten()
        packed = state.column("scores")[0].as_py() or b""
        asked, texts, scores = np.frombuffer(packed, np.int64).reshape(3, -1)
        term, text, share = np.frombuffer(postings.column("shares")[0].as_buffer() if postings.num_rows else b"", np.int32).reshape(3, -1)
        first, end = np.searchsorted(queries.owners, [bundle * queries.bundle, (bundle + 1) * queries.bundle])
        query, wanted = queries.owners[first:end], queries.terms[first:end]
        names = np.unique(query)
        edges = np.searchsorted(query, [*names, names[-1] + 1])
        kept_edges = np.searchsorted(asked, [*names, names[-1] + 1])
        begins, ends = np.searchsorted(term, wanted), np.searchsorted(term, wanted, side="right")
        later = np.concatenate([[0], np.cumsum(np.where(owner[wanted] > stage, weights[wanted], 0))]) * FULL_SHARE
        total = np.zeros(len(ids), np.int64)
        kept = []
        for i, name in enumerate(names.tolist()):
            total[:] = 0
            mine = slice(kept_edges[i], kept_edges[i + 1])
            total[texts[mine]] = scores[mine]
            for at in range(edges[i], edges[i + 1]):
                if ends[at] > begins[at]:
                    total[text[begins[at] : ends[at]]] += weights[wanted[at]] * share[begins[at] : ends[at]].astype(np.int64)
            found = np.flatnonzero(total)
            if found.size > k:
                reached = np.partition(total[found], found.size - k)[found.size - k]
                found = found[total[found] + (later[edges[i + 1]] - later[edges[i]]) >= reached]
            kept.append(np.stack([np.full(found.size, name), found, total[found]]))
        kept = np.concatenate(kept, 1)
        if result is None:
            return state.set_column(state.schema.get_field_index("scores"), "scores", pa.array([kept.tobytes()], pa.binary()))
        found = pa.table({"query": kept[0], "item": queries.ids.take(pa.array(kept[0])), "id": ids.take(pa.array(kept[1])), "score": kept[2]})
        found = found.take(pc.sort_indices(found, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
        query = np.asarray(found.column("query"))
        place = np.arange(query.size) - np.searchsorted(query, query)
        return found.filter(pa.array(place < k)).drop_columns(["query"])

    return add
