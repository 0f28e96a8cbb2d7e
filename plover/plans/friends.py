"""Friend-graph jobs: parsing adjacency lists, friendships, common friends,
triangles, degrees and profile enrichment.

Model. A raw line names a user and a comma-separated text of friend ids.
After parsing, a user's *set* is the distinct listed ids without the user's
own id. A *friendship* is an unordered pair of distinct users who both have
a kept line, where at least one lists the other. Common friends of a
friendship are the ids present in both users' sets.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.graph import shared_member_counts, shared_member_lists
from plover.operators.quarantine import Checked, split_valid
from plover.operators.ranking import greatest_per_key, top_k
from plover.plans.output import RunOutputs, materialize
from plover.sources.sinks import write_single_file, write_table, write_tsv
from plover.sources.tables import read_table

DIGITS = r"^[0-9]+\z"
PROFILE_FIELDS = ["first_name", "last_name", "address"]
PROFILE_TIEBREAK = ["city", "state", "zipcode", "country", "username", "birthday"]


def friend_tokens(text: Column) -> Column:
    """Comma-separated tokens with surrounding spaces trimmed, empties dropped."""
    return F.filter(
        F.transform(F.split(F.coalesce(text, F.lit("")), ","), lambda t: F.trim(t)),
        lambda t: t != "",
    )


def parse_friend_lists(raw: DataFrame) -> Checked:
    """Typed friend sets, with lines holding a non-numeric or oversized id set aside.

    ``raw`` has ``user_id bigint, friends string``. Good rows are
    ``user_id, friends array<bigint>`` with distinct ascending ids, never the
    user's own; bad rows keep the offending text.
    """
    tokens = friend_tokens(F.col("friends"))
    ok = ~F.exists(tokens, lambda t: ~t.rlike(DIGITS) | t.try_cast("bigint").isNull())
    ids = F.transform(tokens, lambda t: t.try_cast("bigint"))
    clean = F.array_sort(F.array_distinct(F.filter(ids, lambda x: x != F.col("user_id"))))
    return split_valid(
        raw,
        ok,
        good_cols=["user_id", clean.alias("friends")],
        bad_cols=["user_id", "friends"],
        reason=F.lit("friend id is not a bigint"),
    )


class FriendGraph:
    """Derived relations of a parsed friend-list table, built lazily."""

    def __init__(self, lists: DataFrame):
        self.lists = lists.select("user_id", "friends", F.size("friends").cast("bigint").alias("n"))

    @classmethod
    def from_raw(cls, raw: DataFrame) -> FriendGraph:
        return cls(parse_friend_lists(raw).good)

    def memberships(self) -> DataFrame:
        """Each set as ``owner, member`` rows (listed ids, kept or not)."""
        return self.lists.select(F.col("user_id").alias("owner"), F.explode("friends").alias("member"))

    def links(self) -> DataFrame:
        """Listings whose member also has a kept line: ``owner, owner_n, member, member_n``."""
        listed = self.lists.select(
            F.col("user_id").alias("owner"), F.col("n").alias("owner_n"), F.explode("friends").alias("member")
        )
        kept = self.lists.select(F.col("user_id").alias("member"), F.col("n").alias("member_n"))
        return listed.join(kept, "member")

    def edges(self) -> DataFrame:
        """Friendships ``user_a < user_b`` with ``one_sided`` and set sizes ``n_a, n_b``."""
        low_first = F.col("owner") < F.col("member")
        sides = self.links().select(
            F.least("owner", "member").alias("user_a"),
            F.greatest("owner", "member").alias("user_b"),
            F.when(low_first, F.col("owner_n")).otherwise(F.col("member_n")).alias("n_a"),
            F.when(low_first, F.col("member_n")).otherwise(F.col("owner_n")).alias("n_b"),
        )
        return sides.groupBy("user_a", "user_b").agg(
            (F.count(F.lit(1)) == 1).alias("one_sided"),
            F.max("n_a").alias("n_a"),
            F.max("n_b").alias("n_b"),
        )

    def neighbours(self, edges: DataFrame | None = None) -> DataFrame:
        """The symmetric friendship relation as ``owner, member`` rows."""
        e = self.edges() if edges is None else edges
        return e.select(F.col("user_a").alias("owner"), F.col("user_b").alias("member")).unionByName(
            e.select(F.col("user_b").alias("owner"), F.col("user_a").alias("member"))
        )


def friendship_edges(raw: DataFrame) -> DataFrame:
    return FriendGraph.from_raw(raw).edges().select("user_a", "user_b", "one_sided")


def mutual_friend_counts(raw: DataFrame) -> DataFrame:
    """Every friendship with the number of ids in both users' sets."""
    graph = FriendGraph.from_raw(raw)
    counts = shared_member_counts(graph.edges(), graph.memberships())
    return counts.select("user_a", "user_b", F.col("n_shared").alias("n_mutual"))


def canonical_pairs(pairs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Requested pairs as distinct ``user_a < user_b``; a pair naming one id twice is dropped."""
    return (
        pairs.where(F.col(x) != F.col(y))
        .select(F.least(x, y).alias("user_a"), F.greatest(x, y).alias("user_b"))
        .distinct()
    )


def mutual_friend_lists(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """Common friends of the requested pairs that are friendships.

    ``pairs`` has columns ``x, y`` in any order; repeats do not matter.
    """
    graph = FriendGraph.from_raw(raw)
    wanted = graph.edges().join(canonical_pairs(pairs), ["user_a", "user_b"], "left_semi")
    lists = shared_member_lists(wanted, graph.memberships())
    return lists.select("user_a", "user_b", F.col("shared").alias("mutual"))


def mutual_pairs_from_values(spark: SparkSession, pairs: Iterable[tuple[int, int]]) -> DataFrame:
    """A small table of requested pairs, for calling :func:`mutual_friend_lists` by hand."""
    return spark.createDataFrame(list(pairs), "x bigint, y bigint")


def rank_order() -> list[Column]:
    """Most common friends first; ties to the smaller user_a, then user_b."""
    return [F.desc("n_mutual"), F.asc("user_a"), F.asc("user_b")]


def top_mutual_pairs(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` friendships with the most common friends; ties to smaller ids."""
    return top_k(mutual_friend_counts(raw), rank_order(), k)


def profile_per_user(profiles: DataFrame) -> DataFrame:
    """One profile per user: the greatest (first_name, last_name, address), then the rest."""
    cols = ["user_id", *PROFILE_FIELDS, *PROFILE_TIEBREAK]
    return greatest_per_key(profiles.select(*cols), ["user_id"], [*PROFILE_FIELDS, *PROFILE_TIEBREAK])


def _attach_profiles(ranked: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join both users' names and addresses onto a bounded ranked list."""
    ids = ranked.select(F.col("user_a").alias("user_id")).unionByName(ranked.select(F.col("user_b").alias("user_id")))
    needed = profiles.join(F.broadcast(ids.distinct()), "user_id", "left_semi")
    people = profile_per_user(needed).select("user_id", *PROFILE_FIELDS)
    a = people.select(F.col("user_id").alias("user_a"), *[F.col(c).alias(f"a_{c}") for c in PROFILE_FIELDS])
    b = people.select(F.col("user_id").alias("user_b"), *[F.col(c).alias(f"b_{c}") for c in PROFILE_FIELDS])
    return (
        ranked.join(F.broadcast(a), "user_a").join(F.broadcast(b), "user_b")
        .select("user_a", "user_b", "n_mutual", *[f"a_{c}" for c in PROFILE_FIELDS], *[f"b_{c}" for c in PROFILE_FIELDS])
        .orderBy(*rank_order())
    )


def top_mutual_profiles(raw: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Rank first, then attach profiles: pairs without both profiles drop out."""
    return _attach_profiles(top_mutual_pairs(raw, k), profiles)


def top_mutual_profiles_join_first(raw: DataFrame, profiles: DataFrame, k: int = 10) -> DataFrame:
    """Keep pairs where both users have a profile, then rank and take ``k``."""
    with_profile = profiles.select("user_id").distinct()
    counts = mutual_friend_counts(raw)
    both = counts.join(with_profile.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi").join(
        with_profile.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi"
    )
    return _attach_profiles(top_k(both, rank_order(), k), profiles)


def friend_degrees(raw: DataFrame) -> DataFrame:
    """Listed set size and the number of kept users whose sets hold the user."""
    graph = FriendGraph.from_raw(raw)
    # Counted before any join, so that a hub's listings are combined inside each task.
    named = graph.memberships().groupBy(F.col("member").alias("user_id")).agg(F.count(F.lit(1)).alias("n_named_by"))
    return graph.lists.join(named, "user_id", "left").select(
        "user_id",
        F.col("n").alias("n_friends"),
        F.coalesce(F.col("n_named_by"), F.lit(0)).cast("bigint").alias("n_named_by"),
    )


def triangle_counts(raw: DataFrame) -> DataFrame:
    """Triangles per kept user, zero included.

    A friendship (a, b) closes one triangle per common neighbour; a user's
    count is the sum over its friendships, each triangle seen twice.
    """
    graph = FriendGraph.from_raw(raw)
    edges = graph.edges()
    nbrs = graph.neighbours(edges)
    degree = nbrs.groupBy(F.col("owner").alias("user")).agg(F.count(F.lit(1)).alias("deg"))
    sized = (
        edges.select("user_a", "user_b")
        .join(degree.select(F.col("user").alias("user_a"), F.col("deg").alias("n_a")), "user_a")
        .join(degree.select(F.col("user").alias("user_b"), F.col("deg").alias("n_b")), "user_b")
    )
    per_edge = shared_member_counts(sized, nbrs)
    ends = per_edge.select(F.col("user_a").alias("user_id"), "n_shared").unionByName(
        per_edge.select(F.col("user_b").alias("user_id"), "n_shared")
    )
    per_user = ends.groupBy("user_id").agg((F.sum("n_shared") / 2).cast("bigint").alias("n_triangles"))
    return graph.lists.select("user_id").join(per_user, "user_id", "left").select(
        "user_id", F.coalesce(F.col("n_triangles"), F.lit(0)).cast("bigint").alias("n_triangles")
    )


COMMON_COUNT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION common_count(a ARRAY<BIGINT>, b ARRAY<BIGINT>)
RETURNS INT
RETURN CASE WHEN a IS NULL OR b IS NULL THEN NULL
            ELSE size(filter(array_intersect(a, b), x -> x IS NOT NULL)) END
"""


def register_common_count(spark: SparkSession) -> None:
    """Register ``common_count(a, b)``: distinct non-null values in both arrays."""
    spark.sql(COMMON_COUNT_SQL)


def common_count_friendships(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Friendship counts computed in SQL through the session function.

    The smaller set of each friendship is joined first, so that only it travels to the
    larger one: a hub's long list is not copied to each of its friendships.
    """
    register_common_count(spark)
    graph = FriendGraph.from_raw(raw)
    a_first = F.col("n_a") <= F.col("n_b")
    graph.edges().select(
        "user_a",
        "user_b",
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("smaller"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("larger"),
    ).createOrReplaceTempView("plover_friendships")
    graph.lists.select("user_id", "friends").createOrReplaceTempView("plover_friend_sets")
    return spark.sql(
        """
        SELECT e.user_a, e.user_b, common_count(s.friends, l.friends) AS n_mutual
        FROM plover_friendships e
        JOIN plover_friend_sets s ON s.user_id = e.smaller
        JOIN plover_friend_sets l ON l.user_id = e.larger
        """
    )


# Reference SQL (DuckDB dialect) over a view ``friend_lists``: the same results,
# stated independently of the join strategy above. Tests compare against it.
FRIEND_SETS_CTE = """
friend_tok AS (
  SELECT user_id,
         list_filter(list_transform(string_split(coalesce(friends, ''), ','), lambda t: trim(t)),
                     lambda t: t <> '') AS toks
  FROM friend_lists
),
friend_sets AS (
  SELECT user_id,
         list_sort(list_distinct(list_filter(list_transform(toks, lambda t: TRY_CAST(t AS BIGINT)),
                                             lambda x: x <> user_id))) AS friends
  FROM friend_tok
  WHERE len(list_filter(toks, lambda t: NOT regexp_full_match(t, '[0-9]+')
                                        OR TRY_CAST(t AS BIGINT) IS NULL)) = 0
),
memberships AS (SELECT user_id AS owner, unnest(friends) AS member FROM friend_sets),
links AS (SELECT m.owner, m.member FROM memberships m JOIN friend_sets s ON s.user_id = m.member),
friendships AS (
  SELECT least(owner, member) AS user_a, greatest(owner, member) AS user_b, count(*) = 1 AS one_sided
  FROM links GROUP BY 1, 2
),
friendship_counts AS (
  SELECT f.user_a, f.user_b, len(list_intersect(a.friends, b.friends))::BIGINT AS n_mutual
  FROM friendships f
  JOIN friend_sets a ON a.user_id = f.user_a
  JOIN friend_sets b ON b.user_id = f.user_b
)
"""

PARSED_FRIEND_LISTS_SQL = f"WITH {FRIEND_SETS_CTE} SELECT user_id, friends FROM friend_sets"

FRIENDSHIP_EDGES_SQL = f"WITH {FRIEND_SETS_CTE} SELECT user_a, user_b, one_sided FROM friendships"

MUTUAL_FRIEND_COUNTS_SQL = f"WITH {FRIEND_SETS_CTE} SELECT user_a, user_b, n_mutual FROM friendship_counts"

COMMON_COUNT_FRIENDSHIPS_SQL = (
    f"WITH {FRIEND_SETS_CTE} SELECT user_a, user_b, n_mutual::INTEGER AS n_mutual FROM friendship_counts"
)

TOP_MUTUAL_PAIRS_SQL = (
    f"WITH {FRIEND_SETS_CTE} SELECT user_a, user_b, n_mutual FROM friendship_counts "
    "ORDER BY n_mutual DESC, user_a, user_b LIMIT 10"
)

PROFILE_PER_USER_SQL = """
SELECT user_id, first_name, last_name, address, city, state, zipcode, country, username, birthday
FROM profiles
QUALIFY row_number() OVER (
  PARTITION BY user_id
  ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, address DESC NULLS LAST,
           city DESC NULLS LAST, state DESC NULLS LAST, zipcode DESC NULLS LAST,
           country DESC NULLS LAST, username DESC NULLS LAST, birthday DESC NULLS LAST) = 1
"""

_PROFILE_JOIN = f"""
people AS ({PROFILE_PER_USER_SQL})
SELECT r.user_a, r.user_b, r.n_mutual,
       a.first_name AS a_first_name, a.last_name AS a_last_name, a.address AS a_address,
       b.first_name AS b_first_name, b.last_name AS b_last_name, b.address AS b_address
FROM ranked r
JOIN people a ON a.user_id = r.user_a
JOIN people b ON b.user_id = r.user_b
ORDER BY r.n_mutual DESC, r.user_a, r.user_b
"""

TOP_MUTUAL_PROFILES_SQL = f"""
WITH {FRIEND_SETS_CTE},
ranked AS (SELECT * FROM friendship_counts ORDER BY n_mutual DESC, user_a, user_b LIMIT 10),
{_PROFILE_JOIN}
"""

TOP_MUTUAL_PROFILES_JOIN_FIRST_SQL = f"""
WITH {FRIEND_SETS_CTE},
ranked AS (
  SELECT * FROM friendship_counts c
  WHERE c.user_a IN (SELECT user_id FROM profiles) AND c.user_b IN (SELECT user_id FROM profiles)
  ORDER BY n_mutual DESC, user_a, user_b LIMIT 10
),
{_PROFILE_JOIN}
"""

FRIEND_DEGREES_SQL = f"""
WITH {FRIEND_SETS_CTE}
SELECT s.user_id, len(s.friends)::BIGINT AS n_friends,
       (SELECT count(*) FROM links l WHERE l.member = s.user_id)::BIGINT AS n_named_by
FROM friend_sets s
"""

TRIANGLE_COUNTS_SQL = f"""
WITH {FRIEND_SETS_CTE},
nbr AS (SELECT user_a AS u, user_b AS v FROM friendships UNION ALL SELECT user_b, user_a FROM friendships),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM nbr x JOIN nbr y ON y.u = x.v JOIN nbr z ON z.u = y.v AND z.v = x.u
  WHERE x.u < x.v AND x.v < y.v
),
per_user AS (
  SELECT u, count(*) AS n FROM (SELECT a AS u FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
  GROUP BY u
)
SELECT s.user_id, coalesce(p.n, 0)::BIGINT AS n_triangles
FROM friend_sets s LEFT JOIN per_user p ON p.u = s.user_id
"""


# ---------------------------------------------------------------------------
# Jobs: read the raw tables from a folder, write the required outputs, and
# return the result.
# ---------------------------------------------------------------------------


def _raw_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "friend_lists")


def _set_aside(raw: DataFrame, outputs: RunOutputs) -> None:
    parse_friend_lists(raw).write_rejects(outputs.path("rejected_lines"))


def parse_friend_lists_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the raw lines, store the rejects and the typed sets as tables."""
    outputs = RunOutputs(spark, "parse_friend_lists", out)
    checked = parse_friend_lists(_raw_lists(spark, folder))
    checked.write_rejects(outputs.path("rejected_lines"))
    write_table(checked.good, outputs.path("friend_sets"))
    return spark.read.parquet(outputs.path("friend_sets"))


def friendship_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    return friendship_edges(_raw_lists(spark, folder))


def mutual_friend_lists_job(spark: SparkSession, folder: str, pairs: DataFrame, out: str | None = None) -> DataFrame:
    """Common friends of requested pairs, written as tab-separated lines (never over old output)."""
    outputs = RunOutputs(spark, "mutual_friend_lists", out)
    raw = _raw_lists(spark, folder)
    _set_aside(raw, outputs)
    result = materialize(mutual_friend_lists(raw, pairs))
    write_tsv(result, outputs.path("mutual_lists"), mode="errorifexists")
    return result


def mutual_friend_counts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "mutual_friend_counts", out)
    raw = _raw_lists(spark, folder)
    _set_aside(raw, outputs)
    result = materialize(mutual_friend_counts(raw))
    write_tsv(result, outputs.path("mutual_counts"))
    return result


def top_mutual_pairs_job(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "top_mutual_pairs", out)
    result = materialize(top_mutual_pairs(_raw_lists(spark, folder), k))
    write_single_file(result, outputs.path("top_pairs"), rank_order())
    return result


def top_mutual_profiles_job(spark: SparkSession, folder: str, k: int = 10, out: str | None = None) -> DataFrame:
    outputs = RunOutputs(spark, "top_mutual_profiles", out)
    result = materialize(top_mutual_profiles(_raw_lists(spark, folder), read_table(spark, folder, "profiles"), k))
    write_single_file(result, outputs.path("top_profiles"), rank_order())
    return result


def top_mutual_profiles_join_first_job(
    spark: SparkSession, folder: str, k: int = 10, out: str | None = None
) -> DataFrame:
    outputs = RunOutputs(spark, "top_mutual_profiles_join_first", out)
    result = materialize(
        top_mutual_profiles_join_first(_raw_lists(spark, folder), read_table(spark, folder, "profiles"), k)
    )
    write_single_file(result, outputs.path("top_profiles"), rank_order())
    return result


def profile_per_user_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_per_user(read_table(spark, folder, "profiles"))


def friend_degrees_job(spark: SparkSession, folder: str) -> DataFrame:
    return friend_degrees(_raw_lists(spark, folder))


def triangle_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return triangle_counts(_raw_lists(spark, folder))


def common_count_function_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``common_count`` for the session and count friendships through it."""
    return common_count_friendships(spark, _raw_lists(spark, folder))
