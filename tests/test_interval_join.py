"""The bucketed interval join against a brute-force pairing of made-up records."""

import random

import pytest

from fixtures import like_rows, records, view_rows
from reelpulse.operators import ratings
from reelpulse.sources import topics


def brute_force(views, likes, tolerance):
    return sorted((v[0], lk[0]) for v in views for lk in likes
                  if v[2] == lk[2] and abs(v[1] - lk[1]) <= tolerance + 1e-9)


@pytest.mark.parametrize("tolerance", [0, 0.5, 30, 45.25])
def test_bucketed_join_equals_brute_force(spark, tolerance):
    rng = random.Random(int(tolerance * 100) + 7)
    ids = [1, 2, 3, 42]
    # Times on a 0.25 s grid so many pairs sit exactly on the tolerance bounds.
    views = [(seq, rng.randrange(0, 2400) / 4, rng.choice(ids + [1, 1, 1]), "T", "half")
             for seq in range(1, 301)]
    likes = [(seq, rng.randrange(0, 2400) / 4, rng.choice(ids), 1.0) for seq in range(1, 121)]
    v = topics.views_source(records(spark, view_rows(views)))
    lk = topics.likes_source(records(spark, like_rows(likes)))
    got = sorted((r["view_seq"], r["like_seq"])
                 for r in ratings.views_likes_interval_join(v, lk, tolerance).collect())
    assert got == brute_force(views, likes, tolerance)
    assert len(got) == len(set(got))


def test_null_keys_never_match(spark):
    v_rows = [(None, r[1], r[2], r[3], r[4]) for r in view_rows([(1, 10, 5, "T", "full")])]
    l_rows = [(None, r[1], r[2], r[3], r[4]) for r in like_rows([(1, 10, 5, 2.0)])]
    v = topics.views_source(records(spark, v_rows))
    lk = topics.likes_source(records(spark, l_rows))
    assert ratings.views_likes_interval_join(v, lk).count() == 0


def test_pairs_of_two_old_records_are_left_out(spark):
    v = topics.views_source(records(spark, view_rows([(1, 10, 5, "T", "full"), (2, 20, 5, "T", "full")])))
    lk = topics.likes_source(records(spark, like_rows([(1, 15, 5, 2.0), (2, 25, 5, 2.0)])))
    got = ratings.views_likes_interval_join(v.withColumn("is_new", v.seq == 2), lk.withColumn("is_new", lk.seq == 2), new="is_new")
    assert sorted((r.view_seq, r.like_seq) for r in got.collect()) == [(1, 2), (2, 1), (2, 2)]
