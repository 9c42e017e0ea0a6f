"""Approximate most-viewed titles: the error bound and the recall promise."""

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import heavy_hitters, leaderboards
from reelpulse.plans import tables


def check(views, k, epsilon):
    exact = {r["title"]: r["views"] for r in leaderboards.views_per_title(views).collect()}
    n = sum(exact.values())
    got = heavy_hitters.approx_best_by_views(views, k, epsilon).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len(got) <= k
    for r in got:
        c = exact[r["title"]]
        assert c <= r["views"] <= c + epsilon * n
    counts = sorted(exact.values(), reverse=True)
    c_k = counts[k - 1] if len(counts) >= k else 0
    must = {t for t, c in exact.items() if c > c_k + epsilon * n}
    assert must <= {r["title"] for r in got}
    estimates = [(-r["views"], r["title"]) for r in got]
    assert estimates == sorted(estimates)


def test_exact_when_summary_is_large(spark, data_root):
    views = tables.views(spark, f"{data_root}/odd")
    got = heavy_hitters.approx_best_by_views(views, 10, 0.001).collect()
    want = leaderboards.best_by_views(leaderboards.views_per_title(views), 10).collect()
    assert [(r["title"], r["views"]) for r in got] == [(r["title"], r["views"]) for r in want]


@pytest.mark.parametrize("epsilon", [0.05, 0.2])
def test_bound_holds_when_counters_are_cut(spark, data_root, epsilon):
    views = tables.views(spark, f"{data_root}/odd").repartition(6)
    check(views, 5, epsilon)


def test_skewed_made_up_titles(spark):
    rows = [("hot",)] * 3000 + [(f"t{i % 400}",) for i in range(6000)] + [("warm",)] * 700
    views = spark.createDataFrame(rows, "title string").repartition(4, F.rand(7))
    check(views, 3, 0.01)
