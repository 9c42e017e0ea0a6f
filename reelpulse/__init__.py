"""reelpulse: movie audience analytics on Spark.

From two keyed event topics (views and ratings) and a movie catalog export,
reelpulse computes how far each movie was watched in one-minute and
five-minute tumbling windows, pairs ratings with nearby views through an
event-time interval join, keeps per-title view counts and pair-weighted mean
scores, and serves per-movie reports and best/worst leaderboards.  Every
result is a DataFrame transform, so the same code runs as a batch job over
history and under Structured Streaming over live topics.
"""

__all__ = ["session", "schemas"]
