import pytest

from plover.operators import graph
from plover.plans import friends as fr
from plover.sources.tables import read_table
from tests.oracle import assert_matches

# A small adjacency table with the awkward cases: one-sided links (5 lists 1, 2
# and 7), an empty and a null list, a space, a trailing comma, a repeated id,
# the user's own id and a non-numeric token.
LINES = [
    (1, "2,3,4,10"),
    (2, "1,3, 10"),
    (3, "1,2"),
    (4, "1"),
    (7, ""),
    (8, None),
    (9, "10,"),
    (10, "1,2,9"),
    (5, "1,2,2,5,7"),
    (11, "1,x2"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(LINES, "user_id bigint, friends string")


def test_parse_sets_aside_bad_lines(raw):
    checked = fr.parse_friend_lists(raw)
    good = {r.user_id: r.friends for r in checked.good.collect()}
    assert good[5] == [1, 2, 7]
    assert good[7] == [] and good[8] == []
    assert good[2] == [1, 3, 10]
    assert 11 not in good
    assert [r.user_id for r in checked.bad.collect()] == [11]


def test_edges_and_one_sided(raw):
    edges = {(r.user_a, r.user_b): r.one_sided for r in fr.friendship_edges(raw).collect()}
    assert edges[(1, 2)] is False
    assert edges[(1, 5)] is True and edges[(5, 7)] is True
    assert (5, 5) not in edges
    assert all(a < b for a, b in edges)


def test_mutual_counts_zero_included(raw):
    counts = {(r.user_a, r.user_b): r.n_mutual for r in fr.mutual_friend_counts(raw).collect()}
    assert counts[(1, 2)] == 2  # 3 and 10
    assert counts[(1, 4)] == 0
    assert counts[(1, 5)] == 1 and counts[(2, 5)] == 1
    assert counts[(9, 10)] == 0


def test_mutual_lists_for_requested_pairs(spark, raw):
    pairs = fr.mutual_pairs_from_values(spark, [(2, 1), (1, 4), (3, 10), (1, 2), (4, 4)])
    got = {(r.user_a, r.user_b): r.mutual for r in fr.mutual_friend_lists(raw, pairs).collect()}
    assert got == {(1, 2): [3, 10], (1, 4): []}


def test_top_pairs_ties_and_size(raw):
    rows = [tuple(r) for r in fr.top_mutual_pairs(raw, 3).collect()]
    assert rows[0] == (1, 2, 2)
    assert len(rows) == 3
    assert fr.top_mutual_pairs(raw, 1000).count() == fr.mutual_friend_counts(raw).count()


def test_triangles_sum_to_three_per_triangle(raw):
    tri = {r.user_id: r.n_triangles for r in fr.triangle_counts(raw).collect()}
    # triangles: (1,2,3), (1,2,10), (1,2,5)
    assert tri[1] == 3 and tri[2] == 3 and tri[3] == 1 and tri[10] == 1 and tri[5] == 1
    assert tri[7] == 0 and tri[9] == 0


def test_common_count_function(spark, raw):
    fr.register_common_count(spark)
    row = spark.sql(
        "SELECT common_count(array(1L, 2L, 2L, NULL), array(2L, NULL, 3L)) AS a,"
        " common_count(NULL, array(1L)) AS b"
    ).first()
    assert row.a == 1 and row.b is None
    assert spark.sql("SELECT array_intersect(array(1), array(1)) AS x").first().x == [1]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_against_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = read_table(spark, path, "friend_lists")
    profiles = read_table(spark, path, "profiles")
    assert_matches(fr.parse_friend_lists(raw).good, path, fr.PARSED_FRIEND_LISTS_SQL)
    assert_matches(fr.friendship_edges(raw), path, fr.FRIENDSHIP_EDGES_SQL)
    assert_matches(fr.mutual_friend_counts(raw), path, fr.MUTUAL_FRIEND_COUNTS_SQL)
    assert_matches(fr.top_mutual_pairs(raw), path, fr.TOP_MUTUAL_PAIRS_SQL, ordered=True)
    assert_matches(fr.profile_per_user(profiles), path, fr.PROFILE_PER_USER_SQL)
    assert_matches(fr.top_mutual_profiles(raw, profiles), path, fr.TOP_MUTUAL_PROFILES_SQL, ordered=True)
    assert_matches(
        fr.top_mutual_profiles_join_first(raw, profiles), path, fr.TOP_MUTUAL_PROFILES_JOIN_FIRST_SQL, ordered=True
    )
    assert_matches(fr.friend_degrees(raw), path, fr.FRIEND_DEGREES_SQL)
    assert_matches(fr.triangle_counts(raw), path, fr.TRIANGLE_COUNTS_SQL)
    assert_matches(fr.common_count_friendships(spark, raw), path, fr.COMMON_COUNT_FRIENDSHIPS_SQL)


@pytest.fixture(scope="module")
def hub(spark):
    """User 0 lists 40 users; each of them lists the hub and its own two neighbours."""
    lines = [(0, ",".join(map(str, range(1, 41))))] + [(u, f"0,{u - 1},{u + 1}") for u in range(1, 41)]
    return spark.createDataFrame(lines, "user_id bigint, friends string")


def test_common_count_sends_the_smaller_set(spark, hub):
    counts = {(r.user_a, r.user_b): r.n_mutual for r in fr.common_count_friendships(spark, hub).collect()}
    assert counts[(0, 1)] == 1 and counts[(0, 2)] == 2 and counts[(2, 3)] == 1
    of_hub = spark.table("plover_friendships").where("user_a = 0").collect()
    assert len(of_hub) == 40 and all(r.larger == 0 for r in of_hub)


@pytest.mark.parametrize("part_members", [1000, 7, 1])
def test_shared_members_of_sets_in_parts(hub, part_members):
    sets = fr.FriendGraph.from_raw(hub)
    pairs, members = sets.edges(), sets.memberships()
    counts = {(r.user_a, r.user_b): r.n_shared for r in graph.shared_member_counts(pairs, members, part_members).collect()}
    lists = {(r.user_a, r.user_b): r.shared for r in graph.shared_member_lists(pairs, members, part_members).collect()}
    assert counts == {p: len(found) for p, found in lists.items()} and len(counts) == 79
    assert lists[(0, 1)] == [2] and lists[(0, 5)] == [4, 6] and lists[(5, 6)] == [0]


def test_small_sets_travel_whole(hub):
    sets = fr.FriendGraph.from_raw(hub)
    assert graph._shared(sets.edges(), sets.memberships(), 1000).count() == 79


def test_pairs_are_listed_once_for_counts_and_zeros(spark):
    """Pairs without a shared member stay, also where a set is empty or missing; the ids are made up."""
    members = spark.createDataFrame([(1, 7), (1, 8), (2, 8), (2, 9), (3, 5)], "owner bigint, member bigint")
    pairs = spark.createDataFrame([(1, 2, 2, 2), (1, 3, 2, 1), (2, 4, 2, 0), (4, 5, 0, 0)], "user_a bigint, user_b bigint, n_a bigint, n_b bigint")
    for part_members in (1, 1000):
        counts = graph.shared_member_counts(pairs, members, part_members)
        assert sorted(map(tuple, counts.collect())) == [(1, 2, 1), (1, 3, 0), (2, 4, 0), (4, 5, 0)]
        lists = graph.shared_member_lists(pairs, members, part_members)
        assert sorted(map(tuple, lists.collect())) == [(1, 2, [8]), (1, 3, []), (2, 4, []), (4, 5, [])]
        assert not any("Union" in found._jdf.queryExecution().optimizedPlan().toString() for found in (counts, lists))
