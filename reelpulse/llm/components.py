"""Groups of linked nodes, by distributed relabelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelpulse.session import work_dir


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for links (a, b): the smallest node that links reach.

    Works in rounds of two star steps: every node tells its larger neighbours,
    then its smaller ones, of the smallest node it knows.  The links shrink to
    stars around each group's smallest node in a number of rounds that grows
    with the logarithm of the group's size.  Each round is written to the
    checkpoint folder, so a lost executor costs no earlier round.  Links with a
    null end are ignored; nodes without links are not returned.
    """
    work_dir(links.sparkSession)  # sets a checkpoint folder where none is set
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while True:
        large = _star(links.union(links.select("b", "a")), "b > a")
        small = _star(large, "true").distinct().checkpoint()
        # a star around the smallest node: no node is both a centre and a member
        changed = small.join(small.select(F.col("a").alias("b")).distinct(), "b", "left_semi").limit(1).count()
        several = small.groupBy("a").count().where("count > 1").limit(1).count()
        links = small
        if not changed and not several:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())


def _star(links: DataFrame, which: str) -> DataFrame:
    """Link each node's neighbours, and itself, to the smallest of all of these."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = links.join(least, "a")
    others = joined.where(which).select(F.col("b").alias("a"), F.col("low").alias("b"))
    itself = least.select("a", F.col("low").alias("b"))
    return others.union(itself).where("a <> b")
