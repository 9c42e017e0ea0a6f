"""Title-grain results and the four best/worst leaderboards.

Titles are exact text: ids sharing a title merge and a renamed movie splits.
Boards order by their value, then by title ascending (Spark compares strings
by UTF-8 bytes, which is Unicode code point order), and take the first k.
The top-k runs as a per-partition bounded heap plus one merge
(``TakeOrderedAndProject``), never as a full sort; ranks are numbered over
the k surviving rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def views_per_title(views: DataFrame) -> DataFrame:
    """Per title, the number of accepted view records, any category."""
    return views.groupBy("title").agg(F.count(F.lit(1)).alias("views"))


def top_k(df: DataFrame, value: str, descending: bool, k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``value`` (ties by title), numbered from 1."""
    if k < 0:
        raise ValueError("k must be non-negative")
    order: list[Column] = [F.col(value).desc() if descending else F.col(value).asc(),
                           F.col("title").asc()]
    top = df.where(F.col(value).isNotNull()).select("title", value).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "title", value)


def best_by_views(per_title: DataFrame, k: int = 10) -> DataFrame:
    return top_k(per_title, "views", True, k)


def worst_by_views(per_title: DataFrame, k: int = 10) -> DataFrame:
    """Fewest views first; titles never viewed have no row and never appear."""
    return top_k(per_title, "views", False, k)


def best_by_score(scores: DataFrame, k: int = 10) -> DataFrame:
    return top_k(scores, "score", True, k)


def worst_by_score(scores: DataFrame, k: int = 10) -> DataFrame:
    """Lowest mean first; titles with no view-like pair never appear."""
    return top_k(scores, "score", False, k)


BOARDS = {
    "best/score": ("score", True),
    "best/views": ("views", True),
    "worst/score": ("score", False),
    "worst/views": ("views", False),
}


def all_boards(per_title: DataFrame, scores: DataFrame, k: int = 10) -> DataFrame:
    """The four boards in one frame: board, rank, title, score, views."""
    parts = []
    for board, (value, descending) in BOARDS.items():
        source = scores if value == "score" else per_title
        top = top_k(source, value, descending, k)
        parts.append(top.select(
            F.lit(board).alias("board"), "rank", "title",
            (F.col("score") if value == "score" else F.lit(None).cast("double")).alias("score"),
            (F.col("views") if value == "views" else F.lit(None).cast("bigint")).alias("views")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
