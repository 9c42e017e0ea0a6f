"""Typed views and ratings decoded from topic records, with a quarantine.

Record handling, identical in batch and streaming:

* a record with a null value is a tombstone and is skipped;
* every other record is decoded strictly (see ``functions.strict_json``) and
  either accepted or rejected with a reason;
* stored rows repeating ``(partition, seq)`` are one record (a redelivered
  copy), while producer resends at other offsets stay separate records.

Decoding happens before de-duplication, so the de-duplication shuffle moves
only the narrow typed columns; the raw payload is carried for rejected
records alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelpulse import schemas
from reelpulse.functions.strict_json import with_decoded_object
from reelpulse.session import run_dir

ENVELOPE = ["key", "ts", "partition", "seq"]


def _decode(records: DataFrame, fields: dict[str, str], types: dict[str, str], tombstones: bool = False) -> DataFrame:
    if not tombstones:
        records = records.where(F.col("value").isNotNull())
    decoded = with_decoded_object(records, "value", fields)
    live = F.col("value").isNotNull()
    return decoded.select(
        *ENVELOPE, *[F.col(name).cast(types[name]).alias(name) for name in fields],
        F.when(live, F.col("reason")).alias("reason"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(live, F.col("reason").isNull()).alias("accepted"))


def decode_views(records: DataFrame, tombstones: bool = False) -> DataFrame:
    """Every non-tombstone view record, decoded, one row per stored row.

    Columns: key, ts, partition, seq, _id, title, view_category, reason,
    value (the raw payload, kept only when ``reason`` is set), accepted.
    With ``tombstones`` these have a row too; for them ``accepted`` is null.
    """
    return _decode(records, schemas.VIEW_FIELDS,
                   {"_id": "bigint", "title": "string", "view_category": "string"}, tombstones)


def decode_likes(records: DataFrame, tombstones: bool = False) -> DataFrame:
    """Every non-tombstone like record, decoded; as ``decode_views``."""
    return _decode(records, schemas.LIKE_FIELDS, {"_id": "bigint", "score": "double"}, tombstones)


def distinct_records(decoded: DataFrame) -> DataFrame:
    """One row per record: stored copies sharing ``(partition, seq)`` collapse.

    Copies are equal in every column, so keeping any one of them is exact.
    The partial aggregate removes copies map-side before the shuffle, so even
    a record copied very many times costs one row per map task.  Because the
    decoded fields are aggregate outputs here, not grouping keys, later
    filters on them (including the not-null filters inferred for joins) stop
    at this aggregate instead of being pushed under the decoding, where they
    would parse every payload a second time.
    """
    return decoded.dropDuplicates(["partition", "seq"])


def decoded_view_records(records: DataFrame) -> DataFrame:
    return distinct_records(decode_views(records))


def decoded_like_records(records: DataFrame) -> DataFrame:
    return distinct_records(decode_likes(records))


VIEW_COLUMNS = [f.name for f in schemas.VIEW.fields]
LIKE_COLUMNS = [f.name for f in schemas.LIKE.fields]
REJECT_COLUMNS = [f.name for f in schemas.REJECT.fields]


def _is_accepted() -> Column:
    # A partition column read back from files holds the flag as text.
    return F.col("accepted").cast("boolean")


def accepted(decoded: DataFrame, columns: list[str]) -> DataFrame:
    return decoded.where(_is_accepted()).select(*columns)


def rejected(decoded: DataFrame) -> DataFrame:
    return decoded.where(~_is_accepted()).select(*REJECT_COLUMNS)


def newest_view_time(records: DataFrame) -> Column:
    """The greatest ts of an accepted view, as a literal; null if there is none.

    Looks at the last stored hour first, and further back only while nothing in
    there is accepted, so few payloads are parsed.
    """
    us = F.unix_micros("ts")
    first, last = records.agg(F.min(us), F.max(us)).first()
    newest, span = None, 3_600_000_000
    while last is not None and newest is None:
        recent = decode_views(records.where(F.col("ts") >= F.timestamp_micros(F.lit(last - span))))
        newest = recent.agg(F.max(F.when(F.col("accepted"), us))).first()[0]
        if last - span <= first:
            break
        span *= 24
    return F.timestamp_micros(F.lit(newest).cast("bigint"))


def busiest_id(records: DataFrame) -> str:
    """The id that most record keys name (the smallest on ties), read from the keys alone."""
    row = (records.where(F.col("key").rlike(r"\A[0-9]{1,18}\z")).groupBy("key").count()
           .orderBy(F.col("count").desc(), F.col("key").cast("bigint")).first())
    return "0" if row is None else row["key"]


def records_of_movie(records: DataFrame, movie_id: int) -> DataFrame:
    """View records that can be of this movie: their payload holds its id's digits somewhere."""
    return records.where(F.col("value").contains(str(movie_id)))


def _fail_on_reject(decoded: DataFrame, topic: str) -> DataFrame:
    """Stop the job on the first rejected record it reaches."""
    message = F.concat(
        F.lit(f"rejected {topic} record at partition "), F.col("partition").cast("string"),
        F.lit(" seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))
    return decoded.where(
        F.when(~F.col("accepted"), F.raise_error(message)).otherwise(F.lit(True)))


def _source(decoded: DataFrame, columns: list[str], topic: str, mode: str,
            rejects_path: str | None) -> DataFrame:
    if mode == "failfast":
        return _fail_on_reject(decoded, topic).select(*columns)
    if mode == "quarantine":
        if rejects_path is None:
            raise ValueError("quarantine mode needs rejects_path")
        # Decode once: the typed records go to a table under the work folder,
        # split by outcome; rejects are copied to their own table from there
        # and the accepted part is returned from the written table.
        spark = decoded.sparkSession
        staged = run_dir(spark, f"{topic}_records")
        decoded.write.partitionBy("accepted").parquet(staged)
        typed = spark.read.schema(decoded.schema).parquet(staged)  # a topic of tombstones writes no files
        rejected(typed).write.mode("overwrite").parquet(rejects_path)
        return accepted(typed, columns)
    if mode == "drop":
        return accepted(decoded, columns)
    raise ValueError(f"unknown mode {mode!r}; use failfast, quarantine or drop")


def views_source(records: DataFrame, mode: str = "failfast",
                 rejects_path: str | None = None) -> DataFrame:
    """Typed views: key, ts, partition, seq, _id, title, view_category.

    ``failfast`` (default) raises on the first rejected record; ``quarantine``
    writes rejects to ``rejects_path`` and returns the accepted views;
    ``drop`` returns the accepted views without writing rejects.
    """
    return _source(decoded_view_records(records), VIEW_COLUMNS, "view", mode, rejects_path)


def likes_source(records: DataFrame, mode: str = "failfast",
                 rejects_path: str | None = None) -> DataFrame:
    """Typed ratings: key, ts, partition, seq, _id, score.  Modes as views."""
    return _source(decoded_like_records(records), LIKE_COLUMNS, "like", mode, rejects_path)


def view_rejects(records: DataFrame) -> DataFrame:
    """Rejected view records with partition, seq, key, value, ts and reason."""
    return rejected(decoded_view_records(records))


def like_rejects(records: DataFrame) -> DataFrame:
    """Rejected like records with partition, seq, key, value, ts and reason."""
    return rejected(decoded_like_records(records))
