from itertools import combinations

import pytest

from plover.plans.fans import movie_fan_rules
from plover.sources.tables import SCHEMAS, read_table


def rules_by_counting(ratings, least_users=15, least_share=0.05):
    """Grow frequent sets item by item and try every split of each."""
    valid = [(u, i, r) for u, i, r in ratings if r is not None and 1 <= r <= 5]
    users = {u for u, _, _ in valid}
    fans = {}
    for u, i, r in valid:
        if r >= 4:
            fans.setdefault(i, set()).add(u)
    enough = lambda s: len(s) >= least_users and len(s) * round(1 / least_share) >= len(users)
    level = {(i,): s for i, s in fans.items() if enough(s)}
    sets = dict(level)
    while level:
        level = {(*k, i): both for k, s in level.items() for i in fans if i > k[-1] and enough(both := s & fans[i])}
        sets |= level
    found = {}
    for items, both in sets.items():
        for liked in combinations(items, len(items) - 1):
            if liked and len(both) / len(sets[liked]) >= 0.5:
                (item,) = set(items) - set(liked)
                confidence = len(both) / len(sets[liked])
                found[",".join(map(str, liked)), item] = (len(both), confidence, confidence / (len(fans[item]) / len(users)))
    return found


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_rules_equal_counting_all_sets(spark, request, folder):
    raw = read_table(spark, request.getfixturevalue(folder), "ratings")
    want = rules_by_counting([(r.user_id, r.item_id, r.rating) for r in raw.collect()])
    found = {(r.liked, r.item_id): (r.n_users, r.confidence, r.lift) for r in movie_fan_rules(raw).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_limits_and_sets_of_two(spark):
    """Of 20 users 16 like 9 and 10, 15 of them 100 too; repeated and invalid ratings change nothing."""
    rows = [(u, i, 5.0, None) for u in range(16) for i in (9, 10)] + [(u, 100, 4.0, None) for u in range(15)]
    rows += [(u, 100, 3.0, None) for u in range(20)] + [(15, 100, 9.0, None), (15, 100, None, None)]
    raw = spark.createDataFrame(rows, SCHEMAS["ratings"])
    found = {(r.liked, r.item_id): (r.n_users, r.confidence, round(r.lift, 6)) for r in movie_fan_rules(raw).collect()}
    assert found["9,10", 100] == (15, 15 / 16, 1.25) and found["10,100", 9] == (15, 1.0, 1.25) and len(found) == 9
    assert movie_fan_rules(raw, least_users=17).count() == 0
    assert movie_fan_rules(raw.limit(0)).count() == 0
