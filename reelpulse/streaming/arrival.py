"""Records of a live topic in the order of their arrival: redeliveries and stream time.

What passes from one micro-batch to the next is small: per topic partition, the
ranges of offsets that have come, and the greatest time of an accepted record.

* A record whose offset has come before is a redelivered copy and is dropped.
  Files may arrive in any order; a gap that they leave stays open until its
  records come.
* A record's stream time is the greatest ts among accepted records of its
  partition that arrived before it, in offset order within a micro-batch.  It
  decides zero-grace lateness exactly.

All work on records is done by blocks of offsets, so a partition's records spread
over as many tasks as they have blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from reelpulse.functions.time_windows import window_end
from reelpulse.operators.lateness import BLOCK_ROWS

SEEN = "partition int, first long, last long, newest timestamp"  # newest: of the whole partition


def _block(seq, block_rows: int):
    return F.floor(seq / F.lit(block_rows))


def in_blocks(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct records (partition, seq, ts, accepted, ...) dealt out once by blocks of offsets.

    Adds block, run (the same for offsets of a block that follow each other without a
    gap) and newest (the greatest accepted ts of the block up to the record).  The other
    functions take records with these columns as they are.
    """
    if "run" in records.columns:
        return records
    offsets = Window.partitionBy("partition", "block").orderBy("seq")
    placed = records.withColumn("block", _block(F.col("seq"), block_rows)).select(
        "*", (F.col("seq") - F.dense_rank().over(offsets)).alias("run"),
        F.lag("seq").over(offsets).eqNullSafe(F.col("seq")).alias("is_copy"),
        F.max(F.when(F.col("accepted"), F.col("ts"))).over(
            offsets.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("newest"))
    return placed.where(~F.col("is_copy")).drop("is_copy")


def unseen(records: DataFrame, seen: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Distinct records (partition, seq, ...) whose offset is in none of the ranges.

    Ranges are cut to the offsets that the records span and then to blocks, so that
    each block of records meets only its own.
    """
    records = in_blocks(records, block_rows)
    spans = records.groupBy("partition").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    met = seen.join(spans, "partition").where("last >= low and first <= high").select(
        "partition", "first", "last",
        F.explode(F.sequence(_block(F.greatest("first", "low"), block_rows),
                             _block(F.least("last", "high"), block_rows))).alias("block"))
    r, m = records.alias("r"), met.alias("m")
    return r.join(m, (F.col("r.partition") == F.col("m.partition")) & (F.col("r.block") == F.col("m.block"))
                  & F.col("r.seq").between(F.col("m.first"), F.col("m.last")), "left_anti")


def with_clock(records: DataFrame, seen: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``stream_time`` to new records (partition, seq, ts, accepted, ...); null until one was accepted.

    It is the greatest of what earlier micro-batches, earlier blocks and the record's
    own block have reached.  There is one row per block, so records stay where they are.
    """
    records = in_blocks(records, block_rows)
    before = seen.groupBy("partition").agg(F.max("newest").alias("newest_before"))
    blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = records.groupBy("partition", "block").agg(F.max("newest").alias("reached")).select(
        "partition", "block", F.max("reached").over(blocks).alias("newest_earlier"))
    return (records.join(F.broadcast(earlier), ["partition", "block"], "left")
            .join(F.broadcast(before), "partition", "left")
            .withColumn("stream_time", F.greatest("newest", "newest_earlier", "newest_before"))
            .drop("block", "run", "newest", "newest_earlier", "newest_before"))


def with_lateness(timed: DataFrame) -> DataFrame:
    """Add late_1m and late_5m: whether the stream time has reached the end of the record's window."""
    return timed.select("*", *((F.col("stream_time") >= window_end(F.col("ts"), size)).alias(name)
                               for name, size in (("late_1m", 60), ("late_5m", 300))))


def seen_after(records: DataFrame, seen: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ranges and newest times once these records (partition, seq, ts, accepted) have come as well.

    Runs of offsets are found within blocks first; a partition then has little more
    than one run per block to join up.
    """
    runs = in_blocks(records, block_rows).groupBy("partition", "block", "run").agg(
        F.min("seq").alias("first"), F.max("seq").alias("last"), F.max("newest").alias("newest"))
    ranges = runs.select("partition", "first", "last", "newest").unionByName(seen)
    ordered = Window.partitionBy("partition").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    joined = begins.withColumn("range", F.sum("begins").over(ordered)).groupBy("partition", "range").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("newest").alias("newest"))
    return joined.select("partition", "first", "last", F.max("newest").over(Window.partitionBy("partition")).alias("newest"))
