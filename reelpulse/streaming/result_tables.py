"""Named, queryable result tables fed by streaming queries.

Parquet has no upsert, so a result table is a folder of micro-batch folders
``batch_id=N``.  A micro-batch always replaces its own folder, so a retried
batch (after a failure or a restart) leaves exactly one copy.  A folder counts
once its write is complete, which its ``_SUCCESS`` file tells; until then readers
see the state before it.

Four layouts:

``Appended``
    Each batch adds rows that never change, so that other streams can read them.
    A batch's folder appears whole, by a rename, which the shared file system must
    do in one step, as it must for streaming checkpoints.
``UpsertLog``
    Each batch writes only the rows it changed.  Readers take the latest row
    per key.  Every few batches the log is folded into one table, and what that
    replaces is removed.  For key spaces that grow with the data.
``CounterLog``
    The same, but each batch writes only what it adds to the counters of its keys,
    and readers add up.  The stream then keeps no state.  For windows.
``Snapshot``
    Each batch writes the whole current table: the previous snapshot merged
    with the changed rows.  Readers take the newest folder, and the last few are
    kept.  For key spaces bounded by the catalog, such as titles; it also lets
    every batch refresh derived results (the leaderboards) from the complete table.

A table object removes only folders that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelpulse.plans.tables import staged
from reelpulse.session import hadoop_path


class _Batches:
    """Micro-batch folders under one path."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.written: set[int] = set()

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self.folder(batch_id))
        self.written.add(batch_id)

    def finished(self, spark: SparkSession) -> list[int]:
        """Ids of the batches whose write is complete, in order."""
        files, marks = hadoop_path(spark, f"{self.path}/batch_id=*/_SUCCESS")
        return sorted(int(mark.getPath().getParent().getName().split("=")[1])
                      for mark in files.globStatus(marks) or ())

    def read(self, spark: SparkSession, ids: list[int]) -> DataFrame:
        """Rows of the given batches with their ``batch_id``."""
        return (spark.read.option("basePath", self.path).parquet(*map(self.folder, ids))
                .withColumn("batch_id", F.col("batch_id").cast("bigint")))

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        for old in [n for n in self.written if n < batch_id]:
            files, folder = hadoop_path(spark, self.folder(old))
            files.delete(folder, True)
            self.written.remove(old)


class Appended:
    """Rows added by micro-batches, for batch readers and for streams."""

    # Folder names are no columns: a stream that starts before the first batch would not know them.
    AS_FILES = {"recursiveFileLookup": "true"}

    def __init__(self, path: str, schema: T.StructType, rows_per_file: int = 0):
        self.path = path.rstrip("/")
        self.schema = schema
        self.rows_per_file = rows_per_file  # 0: no bound

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows, unless an earlier try of this batch has already done so."""
        spark = rows.sparkSession
        files, target = hadoop_path(spark, f"{self.path}/batch_id={batch_id}")
        if files.exists(target):
            return
        writing = f"{self.path}/_writing/batch_id={batch_id}"  # readers pass over names with an underscore
        (rows.select(self.schema.names).write.mode("overwrite").option("maxRecordsPerFile", self.rows_per_file)
         .parquet(writing))
        if not files.rename(hadoop_path(spark, writing)[1], target):
            raise OSError(f"can't move {writing} to {target}")

    def _made(self, spark: SparkSession) -> str:
        """The path, which readers need to exist before the first batch."""
        files, folder = hadoop_path(spark, self.path)
        files.mkdirs(folder)
        return self.path

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).options(**self.AS_FILES).parquet(self._made(spark))

    def stream(self, spark: SparkSession, files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**self.AS_FILES)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
        return reader.parquet(self._made(spark))


class UpsertLog:
    """Changed rows per micro-batch; latest row per key on read.

    Rows are stored in order of their keys, so that a filter on the first key reads
    only the files, and the parts of files, that can hold it.
    """

    def __init__(self, path: str, keys: list[str], fold_every: int = 20):
        self.keys = keys
        self.fold_every = fold_every
        self.changes = _Batches(path)
        self.folded = _Batches(f"{path.rstrip('/')}/_folded")
        self.repairs = _Batches(f"{path.rstrip('/')}/_repairs")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the changed rows; fold the log when enough batches have come since the last time."""
        spark = batch.sparkSession
        self.changes.write(batch.sortWithinPartitions(*self.keys), batch_id)
        folded = [n for n in self.folded.finished(spark) if n < batch_id]
        since = [n for n in self.changes.finished(spark) if not folded or n > folded[-1]]
        if len(since) >= self.fold_every:
            latest = self._latest(spark, folded[-1:], since)
            self.folded.write(latest.repartitionByRange(*self.keys).sortWithinPartitions(*self.keys), batch_id)
            if folded:  # readers may still use what this fold replaces, but not what the last one did
                self.changes.remove_before(spark, folded[-1] + 1)
                self.folded.remove_before(spark, folded[-1])

    def _log(self, spark: SparkSession, folded: list[int], changes: list[int]) -> DataFrame:
        """All rows that count, with batch_id and is_repair."""
        repairs = [n for n in self.repairs.finished(spark) if not folded or n >= folded[0]]
        log = None
        for table, ids in ((self.folded, folded), (self.changes, changes), (self.repairs, repairs)):
            if ids:
                part = table.read(spark, ids).withColumn("is_repair", F.lit(table is self.repairs))
                log = part if log is None else log.unionByName(part, allowMissingColumns=True)
        return log

    def _latest(self, spark: SparkSession, folded: list[int], changes: list[int]) -> DataFrame:
        log = self._log(spark, folded, changes)
        values = [c for c in log.columns if c not in (*self.keys, "batch_id", "is_repair")]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.struct("batch_id", "is_repair")).alias("row"))
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in values])

    def repair(self, rows: DataFrame) -> None:
        """Put rows in the place of those of the last finished batch or before; later batches go on over them.

        A further repair after the same batch replaces this one.
        """
        newest = self.newest(rows.sparkSession)
        if newest is None:
            raise ValueError(f"{self.changes.path} has no finished batch to repair")
        self.repairs.write(rows.sortWithinPartitions(*self.keys), newest)

    def newest(self, spark: SparkSession) -> int | None:
        """The last finished batch, or None."""
        return max(self.changes.finished(spark), default=None)

    def read(self, spark: SparkSession) -> DataFrame:
        folded = self.folded.finished(spark)[-1:]
        return self._latest(spark, folded, [n for n in self.changes.finished(spark) if not folded or n > folded[0]])

    def compact(self, spark: SparkSession, out: str) -> None:
        """Write the latest rows as one plain table, in order of their keys (a batch maintenance job)."""
        self.read(spark).repartitionByRange(*self.keys).sortWithinPartitions(*self.keys) \
            .write.mode("overwrite").parquet(out)


class CounterLog(UpsertLog):
    """What each micro-batch adds to the counters of its keys; their sums on read.

    Other columns are those of the row with the greatest ``order``.  A batch has one row
    per key.  A repair stands for all batches up to its own, and later ones add to it.
    """

    def __init__(self, path: str, keys: list[str], counters: list[str], order: str, fold_every: int = 20):
        super().__init__(path, keys, fold_every)
        self.counters = counters
        self.order = order

    def _latest(self, spark: SparkSession, folded: list[int], changes: list[int]) -> DataFrame:
        log = self._log(spark, folded, changes)
        repairs = self.repairs.finished(spark)
        if not repairs and len(folded) + len(changes) == 1:
            return log.drop("batch_id", "is_repair")
        if repairs:
            since = log.where("is_repair").groupBy(*self.keys).agg(F.max("batch_id").alias("since"))
            log = log.join(since, self.keys, "left").where(
                F.col("since").isNull() | (F.col("batch_id") > F.col("since"))
                | (F.col("is_repair") & (F.col("batch_id") == F.col("since")))).drop("since")
        values = [c for c in log.columns if c not in (*self.keys, *self.counters, "batch_id", "is_repair")]
        last = F.max_by(F.struct(*values), F.struct(self.order, "batch_id")).alias("last")
        summed = log.groupBy(*self.keys).agg(last, *(F.sum(name).alias(name) for name in self.counters))
        return summed.select(*self.keys, *(F.col(f"last.{c}").alias(c) for c in values), *self.counters)


class Snapshot:
    """The whole current table per micro-batch; the newest folder on read."""

    def __init__(self, path: str, keys: list[str], keep: int = 3):
        self.keys = keys
        self.keep = keep
        self.batches = _Batches(path)

    def previous(self, spark: SparkSession, before: int) -> DataFrame | None:
        """The newest snapshot older than batch ``before``, or None."""
        older = [n for n in self.batches.finished(spark) if n < before]
        return self.batches.read(spark, older[-1:]).drop("batch_id") if older else None

    def as_of(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The snapshot that this batch wrote."""
        return self.batches.read(spark, [batch_id]).drop("batch_id")

    def replace(self, table: DataFrame, batch_id: int) -> None:
        """Write the whole table as of batch ``batch_id`` and drop all but the last few."""
        self.batches.write(table, batch_id)
        self.batches.remove_before(table.sparkSession, batch_id - self.keep + 1)

    def write_batch(self, spark: SparkSession, changed: DataFrame, batch_id: int) -> DataFrame:
        """Merge ``changed`` into the previous snapshot and write it as batch ``batch_id``."""
        prior = self.previous(spark, batch_id)
        if prior is None:
            self.replace(changed, batch_id)
        else:
            with staged(changed, "changed") as rows:  # used twice, and costly to make
                self.replace(prior.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(rows), batch_id)
        return self.as_of(spark, batch_id)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The newest finished snapshot, or None."""
        newest = self.batches.finished(spark)[-1:]
        return self.batches.read(spark, newest).drop("batch_id") if newest else None
