"""Writing typed events back as keyed JSON records, and JSON documents.

Record key is the decimal text of ``_id`` (whatever the stored key was);
value is a JSON object with exactly the typed fields, which decodes back to
the same values under the source rules.  Writes replace their target folder
as a whole, so re-running a failed write leaves one copy of every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelpulse.session import hadoop_path

RECORD_OUT = T.StructType([
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])


def encode(events: DataFrame, fields: list[str]) -> DataFrame:
    """Keyed JSON records: source_partition, source_seq, key, value, ts."""
    return events.select(
        F.col("partition").alias("source_partition"),
        F.col("seq").alias("source_seq"),
        F.col("_id").cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"),
        "ts")


def encode_views(views: DataFrame) -> DataFrame:
    return encode(views, ["_id", "title", "view_category"])


def encode_likes(likes: DataFrame) -> DataFrame:
    return encode(likes, ["_id", "score"])


def write_records(encoded: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace ``path`` with the encoded records (idempotent on retry)."""
    encoded.write.mode("overwrite").format(fmt).save(path)


def read_written_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(RECORD_OUT).format(fmt).load(path)


def add_missing(rows: DataFrame, path: str, keys: list[str], folders: tuple[str, ...] = ()) -> DataFrame:
    """Append the rows whose keys ``path`` does not hold yet; return the whole table.

    ``rows`` have one row per key.  Running again, after a success or a failure,
    therefore adds no row twice.  ``folders`` are the keys that the table is split by;
    only folders that the rows touch are compared.
    """
    spark = rows.sparkSession
    files, folder = hadoop_path(spark, path)
    files.mkdirs(folder)
    stored = spark.read.schema(rows.schema).parquet(path)
    new = rows.join(stored.select(*keys), keys, "left_anti")
    if folders:
        new = new.hint("rebalance", *folders)
    new.write.mode("append").partitionBy(*folders).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def archive_topics(topics: dict[str, DataFrame], path: str) -> DataFrame:
    """Copy the topics' records into an archive by topic and day; return its manifest.

    Every record is kept once, as stored, in the folder of its event time's UTC day.
    The manifest has one row per topic, day and partition: records, first_seq, last_seq.
    """
    rows = None
    for name, records in topics.items():
        part = records.dropDuplicates(["partition", "seq"]).select(
            F.lit(name).alias("topic"), F.to_date("ts").alias("day"), "key", "value", "ts", "partition", "seq")
        rows = part if rows is None else rows.unionByName(part)
    archive = add_missing(rows, path, ["topic", "day", "partition", "seq"], folders=("topic", "day"))
    return archive.groupBy("topic", "day", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Write ``(name, doc)`` rows as JSON lines, replacing ``path``."""
    docs.write.mode("overwrite").json(path)


def _board_document(board: DataFrame, value: str) -> DataFrame:
    """One JSON array of ``{title, value}`` objects in rank order."""
    entries = F.array_sort(F.collect_list(F.struct("rank", "title", value)))
    return board.agg(F.to_json(F.transform(
        entries, lambda e: F.struct(e["title"].alias("title"), e[value].alias(value)))).alias("doc"))


def json_documents(report: DataFrame, boards: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Movie reports as JSON objects named ``movies/<_id>``, boards as arrays."""
    docs = report.select(
        F.concat(F.lit("movies/"), F.col("_id").cast("string")).alias("name"),
        F.to_json(F.struct("_id", "title", "view_count", "past", "last_minute",
                           "last_five_minutes")).alias("doc"))
    for name, (board, value) in boards.items():
        # A board holds at most k rows, so collecting it into one array is bounded.
        docs = docs.unionByName(_board_document(board, value).select(F.lit(name).alias("name"), "doc"))
    return docs
