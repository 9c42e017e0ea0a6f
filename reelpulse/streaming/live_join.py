"""The view-like interval join over live topics, without state in memory.

Records are kept as files by the quarter day of their event time.  A micro-batch adds
its records, then joins only the time that its own records touch, and keeps the pairs
with a new record.  So every pair comes out once, when its second record arrives,
however late that is.

Folders are made and moved one after the other, so a backlog of months must not touch
too many; within a folder, files and their parts are passed over by their times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from reelpulse.operators.ratings import views_likes_interval_join
from reelpulse.session import hadoop_path
from reelpulse.streaming.result_tables import Appended

PERIOD_US = 6 * 3_600_000_000

# Views and likes in one table; a like has no title and category, a view no score.
RECORDS = T.StructType([
    T.StructField("is_view", T.BooleanType()), T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()), T.StructField("_id", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("view_category", T.StringType()),
    T.StructField("score", T.DoubleType())])
STORED = T.StructType(RECORDS.fields + [T.StructField("period", T.LongType()), T.StructField("batch_id", T.LongType())])


def records_of(views: DataFrame, likes: DataFrame) -> DataFrame:
    """Both topics' records that can be matched, with the columns RECORDS."""
    def filled(rows: DataFrame, is_view: bool) -> DataFrame:
        rows = rows.where(F.col("key").isNotNull()).withColumn("is_view", F.lit(is_view))
        return rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in RECORDS))

    return filled(views, True).unionByName(filled(likes, False))


def _period(us: Column) -> Column:
    return F.floor(us / F.lit(PERIOD_US))


class LiveJoin:
    """Matches each micro-batch of records with those before it; pairs go to an appended table."""

    def __init__(self, path: str, pairs: Appended, tolerance_seconds: float):
        self.path = path.rstrip("/")
        self.pairs = pairs
        self.tolerance_seconds = tolerance_seconds

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the records and add their pairs; a retry replaces what a failed try has stored."""
        us, reach = F.unix_micros("ts"), round(self.tolerance_seconds * 1_000_000)
        touched = batch.select(us.alias("us"), F.explode(F.sequence(_period(us - reach), _period(us + reach))).alias("period")) \
            .groupBy("period").agg(F.min("us").alias("first"), F.max("us").alias("last")).collect()
        if not touched:
            return
        (batch.withColumn("period", _period(us)).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "period")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch_id")
         .parquet(self.path))
        first, last = min(row["first"] for row in touched) - reach, max(row["last"] for row in touched) + reach
        stored = self.read(batch.sparkSession, [row["period"] for row in touched]).where(
            (F.col("batch_id") <= batch_id)
            & F.col("ts").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
        stored = stored.withColumn("is_new", F.col("batch_id") == batch_id)
        self.pairs.write_batch(views_likes_interval_join(
            stored.where("is_view").drop("score"), stored.where("not is_view").drop("title", "view_category"),
            self.tolerance_seconds, new="is_new"), batch_id)

    def read(self, spark: SparkSession, periods: list[int]) -> DataFrame:
        """Stored records of the given periods, with period and batch_id."""
        folders = []
        for period in periods:
            files, folder = hadoop_path(spark, f"{self.path}/period={period}")
            if files.exists(folder):
                folders.append(folder.toString())
        return spark.read.schema(STORED).option("basePath", self.path).parquet(*folders)
