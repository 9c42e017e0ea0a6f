"""Replaying the read side's request log against the view history.

A request is answered as it should have been at its arrival time
``received_at``: only views with ``ts <= received_at`` exist for it.

Routes:

* ``/movies/{id}``: one non-empty segment without ``/``.  A segment that is
  not all Unicode decimal digits answers 404; digits beyond signed 64 bits,
  or an id with no view yet, answer 500; otherwise 200 with the report.
* ``/stats/ten/{best|worst}/{score|views}``, matched exactly: 200.
* anything else: route ``none``, 404.

The movie report at time t (no retention) needs, per request, the movie's
counters up to t.  Joining every request to every earlier view of its movie
would be quadratic for a popular movie, so the counters are assembled from
bounded pieces:

* whole one-minute windows before t's minute: a running sum over the
  minute windows, taken in two levels (days of minutes per movie, then
  minutes within a day), each a window function over a bounded group;
* views inside t's own minute up to t: a running count over that minute's
  views and requests, ordered by time;
* the recent buckets ("last minute", "last five minutes") are at most five
  whole minute windows plus the partial minute, found by equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelpulse.functions import exact_sums
from reelpulse.functions.ids import id_value, is_decimal_text
from reelpulse.functions.time_windows import window_start
from reelpulse.operators.engagement import tumbling_stats
from reelpulse.session import work_dir

MOVIE_PATH = r"^/movies/([^/]+)$"
# The four leaderboard routes, matched exactly and case-sensitively.
BOARD_PATHS = {
    "/stats/ten/best/score": "best/score",
    "/stats/ten/best/views": "best/views",
    "/stats/ten/worst/score": "worst/score",
    "/stats/ten/worst/views": "worst/views",
}
COUNTERS = ["start_only", "half", "full"]
MINUTES_PER_BLOCK = 1440
# What a title's value is made of: exact sums of scores, as in the batch mean score, and a count.
SUMS = (*exact_sums.PARTS, "n")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Adds route, board, segment, is_digits and parsed _id (movie routes)."""
    segment = F.regexp_extract("path", MOVIE_PATH, 1)
    is_movie = F.col("path").rlike(MOVIE_PATH)
    board = F.create_map(*[F.lit(x) for kv in BOARD_PATHS.items() for x in kv])[F.col("path")]
    return requests.select(
        "request_id", "received_at", "path",
        F.when(is_movie, F.lit("movie")).when(board.isNotNull(), F.lit("leaderboard"))
        .otherwise(F.lit("none")).alias("route"),
        board.alias("board"),
        F.when(is_movie, is_decimal_text(segment)).alias("is_digits"),
        F.when(is_movie, id_value(segment)).alias("_id"))


def first_view_times(views: DataFrame) -> DataFrame:
    return views.groupBy("_id").agg(F.min("ts").alias("first_ts"))


def request_status(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Per request: request_id, route and the status the read side answers."""
    parsed = parse_requests(requests)
    # requests without an id would all meet on the null key, in one task
    asked = parsed.where(F.col("_id").isNotNull()).join(first_view_times(views), "_id", "left")
    known = asked.unionByName(parsed.where(F.col("_id").isNull()), allowMissingColumns=True)
    status = (F.when(F.col("route") == "leaderboard", F.lit(200))
              .when(F.col("route") == "none", F.lit(404))
              .when(~F.col("is_digits"), F.lit(404))
              .when(F.col("_id").isNull(), F.lit(500))
              .when(F.col("first_ts") <= F.col("received_at"), F.lit(200))
              .otherwise(F.lit(500)))
    return known.select("request_id", "route", status.cast("int").alias("status"))


def _minute_index(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(60))


def _prefix_before(minutes: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (_id, minute_ix): counters of whole minutes strictly before it."""
    data = minutes.select("_id", "minute_ix", *COUNTERS)
    data = data.withColumn("block", F.floor(F.col("minute_ix") / F.lit(MINUTES_PER_BLOCK)))
    keys = probes.select("_id", "minute_ix").distinct() \
        .withColumn("block", F.floor(F.col("minute_ix") / F.lit(MINUTES_PER_BLOCK)))

    def running(rows: DataFrame, part: list[str], order: str) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(order, "is_data") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return rows.select("*", *[F.sum(F.col(c)).over(w).alias(f"cum_{c}") for c in COUNTERS]) \
            .where(~F.col("is_data"))

    blocks = data.groupBy("_id", "block").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    level1 = running(
        blocks.withColumn("is_data", F.lit(True)).unionByName(
            keys.select("_id", "block").distinct()
            .select("_id", "block", *[F.lit(None).cast("bigint").alias(c) for c in COUNTERS],
                    F.lit(False).alias("is_data"))),
        ["_id"], "block").select("_id", "block", *[F.col(f"cum_{c}").alias(f"b_{c}") for c in COUNTERS])
    level2 = running(
        data.withColumn("is_data", F.lit(True)).unionByName(
            keys.select("_id", "block", "minute_ix",
                        *[F.lit(None).cast("bigint").alias(c) for c in COUNTERS],
                        F.lit(False).alias("is_data"))),
        ["_id", "block"], "minute_ix").select(
            "_id", "block", "minute_ix", *[F.col(f"cum_{c}").alias(f"m_{c}") for c in COUNTERS])
    joined = level2.join(level1, ["_id", "block"], "left")
    return joined.select("_id", "minute_ix", *[
        (F.coalesce(F.col(f"b_{c}"), F.lit(0)) + F.coalesce(F.col(f"m_{c}"), F.lit(0)))
        .alias(f"before_{c}") for c in COUNTERS])


def _partial_minute(views: DataFrame, probes: DataFrame) -> DataFrame:
    """Per request: counters and last-arriving title of its minute's views up to t."""
    keys = probes.select("_id", "minute_ix").distinct()
    in_minute = views.withColumn("minute_ix", _minute_index(F.col("ts"))) \
        .join(keys, ["_id", "minute_ix"], "left_semi")
    rows = in_minute.select(
        "_id", "minute_ix", F.col("ts").alias("at"), F.lit(0).alias("kind"),
        "partition", "seq", F.lit(None).cast("bigint").alias("request_id"),
        "title", *[(F.col("view_category") == c).cast("int").alias(c) for c in COUNTERS]
    ).unionByName(probes.select(
        "_id", "minute_ix", F.col("received_at").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("seq"),
        "request_id", F.lit(None).cast("string").alias("title"),
        *[F.lit(None).cast("int").alias(c) for c in COUNTERS]))
    w = Window.partitionBy("_id", "minute_ix").orderBy("at", "kind", "partition", "seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "request_id", "kind",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"part_{c}") for c in COUNTERS],
        F.last("title", ignorenulls=True).over(w).alias("part_title")
    ).where(F.col("kind") == 1).drop("kind")


def answer_movie_requests(requests: DataFrame, views: DataFrame) -> DataFrame:
    """Per movie request: status and, for 200, the report as of its arrival."""
    status = request_status(requests, views).where(F.col("route") == "movie")
    parsed = parse_requests(requests).where(F.col("route") == "movie") \
        .select("request_id", "received_at", "_id")
    answered = status.join(parsed, "request_id")
    ok = answered.where(F.col("status") == 200).select(
        "request_id", "_id", "received_at",
        _minute_index(F.col("received_at")).alias("minute_ix"),
        window_start(F.col("received_at"), 60).alias("minute_start"),
        window_start(F.col("received_at"), 300).alias("five_start"))

    minutes = tumbling_stats(views, 60).select(
        "_id", "window_start", "title", *COUNTERS,
        _minute_index(F.col("window_start")).alias("minute_ix"))
    before = _prefix_before(minutes, ok)
    partial = _partial_minute(views, ok)

    # Whole minutes inside the two recent buckets: at most five windows.
    offsets = F.sequence(F.lit(1), F.lit(5))
    recent = ok.select(
        "request_id", "_id", "minute_ix", "received_at", "minute_start", "five_start",
        F.explode(offsets).alias("back"))
    recent = recent.withColumn("probe_ix", F.col("minute_ix") - F.col("back"))
    on_minute = F.col("received_at") == F.col("minute_start")
    on_five = F.col("received_at") == F.col("five_start")
    five_first = F.when(on_five, _minute_index(F.col("five_start")) - 5) \
        .otherwise(_minute_index(F.col("five_start")))
    recent = recent.where(F.col("probe_ix") >= five_first) \
        .withColumn("in_minute", on_minute & (F.col("back") == 1))
    whole = recent.join(minutes.select("_id", F.col("minute_ix").alias("probe_ix"), *COUNTERS),
                        ["_id", "probe_ix"])
    recent_sums = whole.groupBy("request_id").agg(
        *[F.sum(c).alias(f"five_{c}") for c in COUNTERS],
        *[F.sum(F.when(F.col("in_minute"), F.col(c)).otherwise(0)).alias(f"min_{c}")
          for c in COUNTERS])

    first = minutes.groupBy("_id").agg(
        F.min("minute_ix").alias("first_ix"), F.min_by("title", "minute_ix").alias("first_title"))

    report = (ok.join(before, ["_id", "minute_ix"], "left")
              .join(partial, "request_id", "left")
              .join(recent_sums, "request_id", "left")
              .join(first, "_id", "left"))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    past = {c: zero(f"before_{c}") + zero(f"part_{c}") for c in COUNTERS}
    last_minute = {c: zero(f"part_{c}") + zero(f"min_{c}") for c in COUNTERS}
    last_five = {c: zero(f"part_{c}") + zero(f"five_{c}") for c in COUNTERS}
    title = F.when(F.col("first_ix") < F.col("minute_ix"), F.col("first_title")) \
        .otherwise(F.col("part_title"))
    filled = report.select(
        "request_id", title.alias("title"),
        (past["start_only"] + past["half"] + past["full"]).alias("view_count"),
        F.struct(*[past[c].alias(c) for c in COUNTERS]).alias("past"),
        F.struct(*[last_minute[c].alias(c) for c in COUNTERS]).alias("last_minute"),
        F.struct(*[last_five[c].alias(c) for c in COUNTERS]).alias("last_five_minutes"))
    out = answered.join(filled, "request_id", "left")
    return out.select("request_id", "status", "_id", "title", "view_count", "past",
                      "last_minute", "last_five_minutes")


# ------------------------------------------------------------ leaderboards
#
# A board at time t ranks every title by its value at t.  Valuing every title
# for every request would take titles x requests rows.  Instead, time is cut
# into days, these into hours, and these into minutes.  Within each, a title's
# value stays between two bounds, which follow from its value at the start and
# the views or ratings it gains.  A title whose better bound is behind the worse
# bounds of k others can't reach the board there, so only the others, the
# contenders, are looked at in the next smaller span, and in the end at t.


def _board_events(views: DataFrame, pairs: DataFrame) -> DataFrame:
    """Value events: metric, title, at, the score they bring, and what they add to each of SUMS."""
    view_events = views.select(F.lit("views").alias("metric"), "title", F.col("ts").alias("at"),
                               F.lit(None).cast("double").alias("score"),
                               *(F.lit(0).cast(kind).alias(name) for name, kind in exact_sums.TYPES.items()),
                               F.lit(1).cast("bigint").alias("n"))
    pair_events = pairs.select(F.lit("score").alias("metric"), "title",
                               F.greatest("view_ts", "like_ts").alias("at"), "score",
                               *(part.alias(name) for name, part in exact_sums.parts_of(F.col("score")).items()),
                               F.lit(1).cast("bigint").alias("n"))
    return view_events.unionByName(pair_events)


def _value() -> Column:
    """A title's number of views or mean score; null without any."""
    mean = exact_sums.total({name: F.col(name) for name in exact_sums.PARTS}) / F.nullif("n", F.lit(0))
    return F.when(F.col("metric") == "views", F.nullif("n", F.lit(0)).cast("double")).otherwise(mean)


def _added_up() -> list[Column]:
    """SUMS of a group, in types that don't grow from sum to sum."""
    return [F.sum(name).cast("decimal(38,0)" if exact_sums.TYPES.get(name) == exact_sums.WHOLE
                             else exact_sums.TYPES.get(name, "bigint")).alias(name) for name in SUMS]


def _start(second: Column, span: int | None) -> Column:
    """The first second of the span that holds `second`; all time is one span."""
    return second - F.pmod(second, F.lit(span)) if span else F.lit(0).cast("bigint")


def _contenders(among: DataFrame, changes: DataFrame, asks: DataFrame, outer: int | None, span: int, k: int) -> DataFrame:
    """Titles that can be on a board within each asked span, with their SUMS at its start.

    ``among`` holds the contenders of the ``outer`` spans, in the same columns:
    metric, descending, title, start and SUMS.
    """
    board, title = ["metric", "descending", "outer"], ["metric", "title", "outer"]
    among = among.withColumnRenamed("start", "outer")
    asked = asks.groupBy("metric", "descending", _start(F.col("second"), outer).alias("outer")) \
        .agg(F.collect_set(_start(F.col("second"), span)).alias("starts"))
    # What a title has at the outer start comes first, as a row without a start of its own.
    begun = among.join(asked, board).select(
        *board, "title", *SUMS, F.explode(F.concat(F.array(F.lit(None).cast("bigint")), "starts")).alias("start"))
    begun = begun.select(*board, "title", "start", F.col("start").isNotNull().alias("asked"),
                         *(F.when(F.col("start").isNull(), F.col(name)).otherwise(0).alias(name) for name in SUMS))
    gained = changes.withColumn("outer", _start(F.col("second"), outer)) \
        .join(among.select(*title, "descending"), title) \
        .select(*board, "title", _start(F.col("second"), span).alias("start"), F.lit(False).alias("asked"),
                *SUMS, "least", "most")
    steps = begun.unionByName(gained, allowMissingColumns=True).groupBy(*board, "title", "start").agg(
        F.max("asked").alias("asked"), F.min("least").alias("least"), F.max("most").alias("most"), *_added_up())
    before = Window.partitionBy(*board, "title").orderBy(F.col("start").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    spans = steps.select("metric", "descending", "title", "start", "asked", "least", "most", F.col("n").alias("more"),
                         *(F.sum(name).over(before).alias(name) for name in SUMS)) \
        .where(F.col("asked") & (F.col("n") + F.col("more") > 0)).withColumn("value", _value())

    # A mean moves furthest if all new ratings are the greatest, or the least, of them.
    share = F.col("more") / (F.col("n") + F.col("more"))

    def reached(score: str) -> Column:
        return F.coalesce(F.col("value") * (1 - share) + F.col(score) * share, score)

    slack = F.coalesce((F.abs("least") + F.abs("most") + F.coalesce(F.abs("value"), F.lit(0))) * 1e-9,
                       F.lit(0))  # more than rounding can move a mean
    is_views = F.col("metric") == "views"
    low = F.when(is_views, F.coalesce("value", F.lit(1.0))).otherwise(F.least("value", reached("least")) - slack)
    high = F.when(is_views, (F.col("n") + F.col("more")).cast("double")) \
        .otherwise(F.greatest("value", reached("most")) + slack)
    bounds = spans.withColumn("best", F.when(F.col("descending"), high).otherwise(-low)) \
        .withColumn("worst", F.when(F.col("descending"), low).otherwise(-high))

    # The k-th title of those that exist all along, taken at their worst.
    order = Window.partitionBy("metric", "descending", "start") \
        .orderBy((F.col("n") > 0).desc(), F.col("worst").desc(), "title") \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.nth_value(F.when(F.col("n") > 0, F.struct("worst", "title")), k).over(order)
    return bounds.withColumn("last", last).where(
        F.col("last").isNull() | (F.col("best") > F.col("last.worst"))
        | ((F.col("best") == F.col("last.worst")) & (F.col("title") <= F.col("last.title")))) \
        .select("metric", "descending", "title", "start", *SUMS)


def answer_leaderboard_requests(requests: DataFrame, views: DataFrame, pairs: DataFrame,
                                k: int = 10, spans: tuple[int, ...] = (86_400, 3_600, 60)) -> DataFrame:
    """Per leaderboard request, the k board rows as of its arrival time.

    ``pairs`` are the view-like pairs of the interval join; a pair exists
    from the later of its two timestamps.  ``spans`` are the lengths in seconds
    of the spans that narrow the contenders down, each a multiple of the next.
    Columns: request_id, board, rank, title, score, views (the value the board
    does not rank by is null).
    """
    work_dir(requests.sparkSession)  # sets a checkpoint folder where none is set
    asks = parse_requests(requests).where(F.col("route") == "leaderboard").select(
        "request_id", "received_at", "board", F.unix_seconds("received_at").alias("second"),
        F.when(F.col("board").endswith("score"), F.lit("score")).otherwise(F.lit("views")).alias("metric"),
        F.col("board").startswith("best").alias("descending"))
    events = _board_events(views, pairs).withColumn("start", _start(F.unix_seconds("at"), spans[-1]))
    changes = events.groupBy("metric", "title", F.col("start").alias("second")).agg(
        F.min("score").alias("least"), F.max("score").alias("most"), *_added_up()).checkpoint()

    contenders = changes.select("metric", "title").distinct().select(
        "metric", F.explode(F.array(F.lit(True), F.lit(False))).alias("descending"), "title",
        _start(F.lit(0), None).alias("start"), *(F.lit(0).cast(changes.schema[name].dataType).alias(name) for name in SUMS))
    for outer, span in zip((None, *spans), spans):
        contenders = _contenders(contenders, changes, asks, outer, span, k).checkpoint()

    # Their values at each request's time: a running sum over what they start with, events and requests.
    title = ["metric", "descending", "title", "start"]
    moments = asks.withColumn("start", _start(F.col("second"), spans[-1])) \
        .join(contenders.select(title), ["metric", "descending", "start"]) \
        .select(*title, F.col("received_at").alias("at"), "request_id", "board")
    gained = events.join(contenders.select(title), ["metric", "title", "start"]).select(*title, "at", *SUMS)
    upto = Window.partitionBy(title).orderBy(F.col("at").asc_nulls_first(), F.col("board").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = contenders.unionByName(gained, allowMissingColumns=True).unionByName(moments, allowMissingColumns=True) \
        .select(*title, "request_id", "board", *(F.sum(name).over(upto).alias(name) for name in SUMS)) \
        .where(F.col("board").isNotNull() & (F.col("n") > 0)).withColumn("value", _value())
    order = Window.partitionBy("request_id").orderBy(
        F.when(F.col("descending"), -F.col("value")).otherwise(F.col("value")), "title")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "request_id", "board", F.col("rank").cast("int").alias("rank"), "title",
        F.when(F.col("metric") == "score", F.col("value")).alias("score"),
        F.when(F.col("metric") == "views", F.col("n")).cast("bigint").alias("views"))
