"""Sums of doubles against exact fractions; all numbers are made up for the tests."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from reelpulse.functions import exact_sums


def summed(spark, groups):
    rows = [(g, x) for g, numbers in enumerate(groups) for x in numbers]
    random.Random(4).shuffle(rows)
    sums = spark.createDataFrame(rows, "g int, x double").repartition(5).groupBy("g").agg(
        *(F.sum(part).alias(name) for name, part in exact_sums.parts_of(F.col("x")).items()))
    found = sums.select("g", exact_sums.total({name: F.col(name) for name in exact_sums.PARTS}).alias("x")).collect()
    return [r.x for r in sorted(found)]


def test_sums_are_the_nearest_doubles(spark):
    rng = random.Random(7)
    groups = [[0.1] * 10, [1e20, 1e-13, -1e20], [1e-13, 2e-13], [0.1234567890123456], [5e-324], [1e300], [-0.0, 0.0],
              [-2.5, 1 / 3], [1e15, 0.1, 0.2, -1e15], [2.0 ** 72, 1.0, 2.0 ** -60]]
    groups += [[rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-14, 20) for _ in range(rng.randint(1, 60))]
               for _ in range(200)]
    assert summed(spark, groups) == [float(sum(map(Fraction, numbers))) for numbers in groups]


def test_order_of_tiny_means_on_a_board(spark):
    from reelpulse.operators import leaderboards, ratings
    pairs = spark.createDataFrame([("a", 1e-13), ("b", 2e-13), ("c", 0.1234567890123456)], "title string, score double")
    board = leaderboards.best_by_score(ratings.mean_score_per_title(pairs)).orderBy("rank").collect()
    assert [(r.title, r.score) for r in board] == [("c", 0.1234567890123456), ("b", 2e-13), ("a", 1e-13)]
