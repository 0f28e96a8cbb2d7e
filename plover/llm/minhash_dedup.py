"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

One-permutation MinHash signatures are cut into bands; texts that agree in a band share a
bucket. In each bucket only the pairs with its centre are candidates, so a bucket of n
texts gives n - 1 pairs. Each text first meets one centre, and then only the centres of
other components. Candidates are confirmed on the full shingle sets.

Texts may be alike without being like a centre. Those in buckets that still hold several
components are therefore joined on their shingles, so that every pair that can reach the
similarity is compared. Sorted from rare to common, two such sets share a shingle among
the first of both: if it is rare, it brings the pair together. If not, the two have only
common shingles in common, and counting those decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.arrays import LOWER_ASCII, RollingHash, mixed, slices, text_bytes, word_codes, words
from plover.llm.components import components, stored
from plover.session import run_folder

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 80  # per cent
SLICE_BYTES = 2 << 20
BINS = 128
# Texts that are 80 % alike miss all bands of the first round with a chance of 5e-8.
FIRST_BANDS = np.arange(BINS).reshape(-1, 4)
# A shingle in more of the remaining texts than this is common.
RARE_TEXTS = 32
TILE_ROWS = 1024
TILE_SHINGLES = 4096
# For each bin, the order in which it looks for a filled bin to copy.
DONORS = np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle codes of each text; a shorter text is one shingle."""
    data = LOWER_ASCII[data]
    starts, ends, counts = words(data, bounds)
    rolling = RollingHash(word_codes(data, starts, ends))
    windows = mixed(rolling.windows(size))
    sets, first = [], 0
    for count in counts.tolist():
        if count >= size:
            codes = np.sort(windows[first : first + count - size + 1])
            sets.append(codes[np.append(True, codes[1:] != codes[:-1])])
        else:
            short = rolling.runs(np.array([first]), np.array([first + count])) + np.uint64(count)
            sets.append(mixed(short)[: min(count, 1)])
        first += count
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One-permutation MinHash: the smallest code in each of BINS equal ranges.

    An empty bin copies the first filled one in its own random order of bins. The order is
    the same for all texts, so copies agree as often as the sets do.
    """
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
    out = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for i, codes in enumerate(sets):
        at = np.searchsorted(codes, edges)
        stop = np.append(at[1:], codes.size)
        filled[i] = at < stop
        out[i, filled[i]] = codes[at[filled[i]]]
    row, column = np.nonzero(~filled & filled.any(1, keepdims=True))
    for attempt in range(BINS):
        if not row.size:
            break
        donor = DONORS[column, attempt]
        found = filled[row, donor]
        out[row[found], column[found]] = out[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return out


def band_buckets(signed: DataFrame, bands: np.ndarray) -> DataFrame:
    """(bucket, id, component) for every band of every signature."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                signature = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32).reshape(-1, BINS)
                code = np.tile(mixed(np.arange(1, len(bands) + 1, dtype=np.uint64)), (len(signature), 1))
                for column in bands.T:
                    code = mixed(code ^ signature[:, column])
                ids, labels = (np.repeat(part.column(i).to_numpy(), len(bands)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([code.ravel().view(np.int64), ids, labels], ["bucket", "id", "component"])

    return signed.select("id", "component", "signature").mapInArrow(cut, "bucket long, id long, component long")


def first_pairs(buckets: DataFrame) -> DataFrame:
    """At most one pair (left, right) for each text: with the first ranked centre of all its buckets.

    The rank is the same in every bucket, so most of a large group meets one centre once.
    """
    rank = F.xxhash64("id").alias("rank")
    centres = buckets.groupBy("bucket").agg(F.min(F.struct(rank, F.col("id").alias("right"))).alias("centre"))
    pairs = buckets.join(centres, "bucket").groupBy("id").agg(F.min("centre").getField("right").alias("right"))
    return pairs.where("id <> right").select(F.greatest("id", "right").alias("left"), F.least("id", "right").alias("right"))


def star_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (left, right) of each bucket's centre with its members from other components.

    The centre is drawn by hash, so that a text meets different centres in its buckets.
    """
    order = F.xxhash64("id", "bucket")
    centres = buckets.groupBy("bucket").agg(
        F.min(F.struct(order.alias("rank"), "id", "component")).alias("centre"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    centres = centres.where("least < most").select("bucket", F.col("centre.id").alias("right"), F.col("centre.component").alias("own"))
    pairs = buckets.join(centres, "bucket").where("component <> own")
    return pairs.select(F.greatest("id", "right").alias("left"), F.least("id", "right").alias("right")).distinct()


def alike(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    for side in ("left", "right"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")), side)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "left_text", SLICE_BYTES), "right_text", SLICE_BYTES):
            first = shingle_sets(*text_bytes(part.column(2)), size)
            second = shingle_sets(*text_bytes(part.column(3)), size)
            common = np.array([np.intersect1d(a, b, assume_unique=True).size for a, b in zip(first, second)])
            union = np.array([a.size + b.size for a, b in zip(first, second)]) - common
            yield part.select(["left", "right"]).filter(pa.array(100 * common >= percent * union))

    return pairs.select("left", "right", "left_text", "right_text").mapInArrow(confirm, "left long, right long")


def leading_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component, n, rare, common) of the texts that can be like one of another component.

    Shingles are ordered by the number of texts that have them, after those that only one
    component has. ``rare`` holds the rare ones among the first of a text, of which similar
    texts share at least one unless they share common ones only; ``common`` holds all common
    ones, or is null if such a text can't exist.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(*text_bytes(part.column(2)), size)
            counts = np.array([s.size for s in sets])
            columns = [np.repeat(x, counts) for x in (part.column(0).to_numpy(), part.column(1).to_numpy(), counts)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.concatenate(sets).view(np.int64))], ["id", "component", "n", "shingle"])

    rows = texts.select("id", "component", "text").mapInArrow(cut, "id long, component long, n long, shingle long")
    shared = rows.groupBy("shingle").agg(F.count("id").alias("texts"), F.min("component").alias("least"), F.max("component").alias("most"))
    shared = shared.where("least < most").select("shingle", "texts")
    sets = rows.join(shared, "shingle").groupBy("id", "component", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    # A similar text has at least ``percent`` of the shingles, so one of them is among the first.
    first = F.expr(f"n * {100 - percent} div 100 + 1 - (n - size(shared))").cast("int")
    sets = sets.withColumn("first", F.least(first, F.size("shared"))).where("first > 0")
    leading = F.slice("shared", F.lit(1), F.col("first"))
    is_rare = lambda s: s["texts"] <= RARE_TEXTS
    common = F.filter("shared", lambda s: ~is_rare(s))
    return sets.select(
        "id", "component", "n",
        F.filter(leading, is_rare)["shingle"].alias("rare"),
        F.when(~is_rare(F.element_at(leading, -1)), common["shingle"]).alias("common"),
    )


def rare_pairs(leading: DataFrame, percent: int) -> DataFrame:
    """Pairs (left, right) of different components that share a rare leading shingle."""
    rows = leading.select("id", "component", "n", F.explode("rare").alias("shingle"))
    left, right = (rows.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "component", "n")]) for side in ("left", "right"))
    pairs = left.join(right, "shingle").where("left_id > right_id and left_component <> right_component")
    pairs = pairs.where(f"100 * least(left_n, right_n) >= {percent} * greatest(left_n, right_n)")
    return pairs.select(F.col("left_id").alias("left"), F.col("right_id").alias("right")).distinct()


def common_links(leading: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links (left, right) between texts that are alike by their common shingles alone.

    At least one text of such a pair is ``light``: it has few other shingles. Light texts
    with the same common shingles are all alike, so the smallest of them stands for the
    rest, as does the smallest of each component among other texts.
    """
    texts = leading.where("common is not null").withColumn("content", F.sha2(F.array_join("common", ","), 256))
    texts = stored(texts.select("id", "component", "n", "common", "content"), folder, "common")
    smallest = F.min_by(F.struct("id", "n", "common"), F.struct("n", "id")).alias("text")
    light = texts.where(f"{2 * percent} * n <= {100 + percent} * size(common)")
    heads = stored(light.groupBy("content").agg(smallest).select("content", "text.*"), folder, "light")
    same = light.join(heads.select("content", F.col("id").alias("right")), "content").where("id <> right").select(F.col("id").alias("left"), "right")
    others = stored(texts.groupBy("component", "content").agg(smallest).select("text.*"), folder, "others")
    high, wide = (max(1, -(-frame.count() // TILE_ROWS)) for frame in (heads, others))
    tile = lambda count: F.pmod(F.xxhash64("id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    heads = heads.select("id", "n", "common", tile(high).alias("row"), every(wide).alias("column"))
    others = others.select("id", "n", "common", every(high).alias("row"), tile(wide).alias("column"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [t.combine_chunks() for t in (left, right)]
        ids, sizes = ([t[name].to_numpy() for t in sides] for name in ("id", "n"))
        near = np.zeros((ids[0].size, ids[1].size), bool)
        if near.size:
            lists = [t["common"].combine_chunks() for t in sides]
            owner = [np.repeat(np.arange(len(c)), c.value_lengths().to_numpy()) for c in lists]
            codes, place = np.unique(np.concatenate([c.flatten().to_numpy() for c in lists]), return_inverse=True)
            place = np.split(place, [owner[0].size])
            common = np.zeros(near.shape, np.int64)
            for start in range(0, codes.size, TILE_SHINGLES):
                has = [np.zeros((i.size, TILE_SHINGLES), np.float32) for i in ids]
                for matrix, row, column in zip(has, owner, place):
                    inside = (column >= start) & (column < start + TILE_SHINGLES)
                    matrix[row[inside], column[inside] - start] = 1
                common += (has[0] @ has[1].T).astype(np.int64)
            near = 100 * common >= percent * (sizes[0][:, None] + sizes[1][None, :] - common)
        reached = smallest_across(near, *ids)
        return pa.table({"left": np.concatenate(ids), "right": np.concatenate(reached)})

    keys = ("row", "column")
    across = heads.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(compare, "left long, right long")
    return same.unionByName(across.where("left <> right"))


def smallest_across(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches over the links between them."""
    none = np.iinfo(np.int64).max
    while near.size:
        best = np.minimum(rows, np.where(near, columns[None, :], none).min(1))
        across = np.minimum(columns, np.where(near, best[:, None], none).min(0))
        if (best == rows).all() and (across == columns).all():
            break
        rows, columns = best, across
    return rows, columns


def group_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, percent: int = LEAST_SIMILARITY
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each row.

    Words are runs of bytes other than white space, with A-Z in lower case. A text's set
    holds its distinct runs of ``shingle`` words, or its whole word sequence if shorter.
    Rows are linked if 100 * common >= ``percent`` * union; ``component_id`` is the smallest
    id reachable over links and ``kept`` marks the row that has it. A text that is null or
    has no words is linked with nothing. Rows with one id count as one text's versions and
    stay together; a row whose id is null is kept and names no component of its own. Input
    columns with the new names are replaced; an empty table gives an empty result.
    """
    added = {"n_shingles", "component_id", "kept"}
    docs = docs.select([c for c in docs.columns if c.lower() not in added])
    folder = run_folder(docs.sparkSession, "near-duplicates")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            sets = shingle_sets(*text_bytes(part.column(2)), shingle)
            columns = {"id": part.column(0), "print": part.column(1), "n_shingles": pa.array([s.size for s in sets], pa.int64())}
            columns["content"] = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if s.size else None for s in sets], pa.binary())
            columns["signature"] = pa.array([s.tobytes() for s in (signatures(sets) >> np.uint64(20)).astype(np.uint32)], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id).cast("long").alias("id"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(sign, "id long, print long, n_shingles long, content binary, signature binary"), folder, "signed")
    # Texts with equal sets are one node, named by their smallest id.
    first = F.struct("id", "print")
    classes = signed.where("content is not null and id is not null").groupBy("content").agg(
        F.min(first).alias("first"), F.min_by("signature", first).alias("signature")
    )
    classes = stored(classes.select("content", "first.id", "first.print", "signature"), folder, "classes")
    buckets = band_buckets(classes.withColumn("component", F.col("id")), FIRST_BANDS)
    shared = buckets.groupBy("bucket").count().where("count > 1")
    buckets = stored(buckets.join(shared, "bucket", "left_semi"), folder, "buckets")
    members = classes.join(buckets.select("id").distinct(), "id", "left_semi").select("id", "print")
    texts = stored(rows.join(members, ["id", "print"], "left_semi").dropDuplicates(["id", "print"]), folder, "texts")

    def labelled(nodes: DataFrame) -> DataFrame:
        return nodes.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))

    buckets = buckets.drop("component")
    links = stored(alike(first_pairs(buckets), texts, shingle, percent), folder, "found-first")
    labels = components(links)
    links = links.unionByName(stored(alike(star_pairs(labelled(buckets)), texts, shingle, percent), folder, "found-0"))
    labels = components(links)
    known = labelled(buckets)
    open_buckets = known.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    crowd = known.join(open_buckets, "bucket", "left_semi").select("id", "component").distinct()
    leading = stored(leading_shingles(texts.join(crowd, "id"), shingle, percent), folder, "leading")
    links = links.unionByName(stored(alike(rare_pairs(leading, percent), texts, shingle, percent), folder, "found-rare"))
    links = links.unionByName(stored(common_links(leading, percent, folder), folder, "found-common"))
    labels = components(links)

    named = classes.join(labels, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    # Each row finds its class by content, which takes one more look at the text's hash only.
    keyed = signed.select(F.col("id").alias("_id"), F.col("print").alias("_print"), "n_shingles", "content").distinct()
    keyed = keyed.join(named, "content", "left").drop("content")
    out = docs.withColumns({"_id": F.col(id).cast("long"), "_print": F.xxhash64(text)})
    same = out["_id"].eqNullSafe(keyed["_id"]) & (out["_print"] == keyed["_print"])
    component = F.coalesce(keyed["component"], out["_id"])
    return out.join(keyed, same, "left").select(
        *[out[c] for c in docs.columns], keyed["n_shingles"], component.alias("component_id"), F.coalesce(out["_id"] == component, F.lit(True)).alias("kept")
    )
