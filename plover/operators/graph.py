"""Set intersections over a graph without materialising any neighbourhood.

``shared_member_counts`` answers "how many members do the sets of u and v share"
for a given list of pairs. For each pair the smaller set travels, as lists of members, to
the larger one. Sets lie in parts of about PART_MEMBERS members, and each member of the smaller
set meets only the part that could hold it. What is shuffled is the sum over pairs of the
smaller set size, the classic bound for triangle listing, and no row ever holds a
large set, so a hub with millions of members costs only the members that reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members in a part of a set, on average.
PART_MEMBERS = 1000


def _part(member: Column, size: Column, part_members: int) -> Column:
    return F.pmod(F.xxhash64(member), F.ceil(size / part_members))


def _shared(pairs: DataFrame, members: DataFrame, part_members: int) -> DataFrame:
    """``user_a, user_b, found``: shared members in one list or several, null where nothing meets.

    Every pair stays in the joins, so that it need not be listed again for its zero.
    """
    sizes = members.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    parts = members.join(sizes, "owner").groupBy("owner", _part(F.col("member"), F.col("size"), part_members).alias("part")).agg(
        F.collect_list("member").alias("members"))
    expand_a = F.col("n_a") <= F.col("n_b")
    starts = pairs.select(
        "user_a",
        "user_b",
        F.when(expand_a, F.col("user_a")).otherwise(F.col("user_b")).alias("owner"),
        F.greatest("n_a", "n_b").alias("size"),
    )
    # A set of one part takes the list as it is.
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("part"), F.col("members").alias("sought")))
    single = F.transform("members", lambda m: F.struct(_part(m, F.col("size"), part_members).alias("part"), F.array(m).alias("sought")))
    sent = starts.join(parts.drop("part"), "owner", "left").select(
        "user_a",
        "user_b",
        F.when(F.col("owner") == F.col("user_a"), F.col("user_b")).otherwise(F.col("user_a")).alias("owner"),
        F.explode_outer(F.when(F.col("size") <= part_members, whole).otherwise(single)).alias("s"),
    )
    met = sent.select("user_a", "user_b", "owner", "s.part", "s.sought").join(parts, ["owner", "part"], "left")
    return met.select("user_a", "user_b", F.array_intersect("members", "sought").alias("found"))


def shared_member_counts(pairs: DataFrame, members: DataFrame, part_members: int = PART_MEMBERS) -> DataFrame:
    """``user_a, user_b, n_shared`` for every pair, zero counts included.

    ``pairs`` holds distinct ``user_a, user_b`` with set sizes ``n_a, n_b``;
    ``members`` holds the sets as distinct ``owner, member`` rows.
    """
    hits = _shared(pairs, members, part_members)
    return hits.groupBy("user_a", "user_b").agg(F.sum(F.coalesce(F.array_size("found"), F.lit(0))).cast("bigint").alias("n_shared"))


def shared_member_lists(pairs: DataFrame, members: DataFrame, part_members: int = PART_MEMBERS) -> DataFrame:
    """``user_a, user_b, shared`` (ascending ids) for every pair, empty lists included."""
    hits = _shared(pairs, members, part_members)
    return hits.groupBy("user_a", "user_b").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("shared"))


def tiled_pairs(left: DataFrame, right: DataFrame, group: str, tile_rows: int = 1000,
                unordered_self: bool = False) -> DataFrame:
    """All (left, right) row pairs within each ``group``, spread over bounded tiles.

    Each side is hashed into ``ceil(size / tile_rows)`` tiles per group and
    every tile pair becomes its own join key, so no task ever holds more than
    two tiles however large a group is. Columns of ``left`` get the suffix
    ``_l`` and of ``right`` ``_r`` (except ``group``); both need an ``id``
    column. With ``unordered_self`` (``right`` is ``left``) each unordered
    pair of distinct ids appears once.
    """
    def tile_counts(df: DataFrame, name: str) -> DataFrame:
        sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
        return sizes.select(group, F.greatest(F.lit(1), F.ceil(F.col("_n") / tile_rows)).cast("int").alias(name))

    counts = tile_counts(left, "_tiles_l").join(tile_counts(right, "_tiles_r"), group)
    l_cols = [c for c in left.columns if c != group]
    r_cols = [c for c in right.columns if c != group]
    # Each row is copied once per tile of the other side, so tile pair (tl, tr)
    # meets the left rows of tile tl and the right rows of tile tr.
    lx = left.join(counts, group).select(
        group,
        F.pmod(F.xxhash64("id"), F.col("_tiles_l")).cast("int").alias("_tl"),
        F.explode(F.sequence(F.lit(0), F.col("_tiles_r") - 1)).alias("_tr"),
        *[F.col(c).alias(f"{c}_l") for c in l_cols],
    )
    rx = right.join(counts, group).select(
        group,
        F.explode(F.sequence(F.lit(0), F.col("_tiles_l") - 1)).alias("_tl"),
        F.pmod(F.xxhash64("id"), F.col("_tiles_r")).cast("int").alias("_tr"),
        *[F.col(c).alias(f"{c}_r") for c in r_cols],
    )
    pairs = lx.join(rx, [group, "_tl", "_tr"])
    if unordered_self:
        pairs = pairs.where(F.col("id_l") < F.col("id_r"))
    return pairs.drop("_tl", "_tr")
