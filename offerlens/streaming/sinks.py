"""Idempotent micro-batch sinks and the tables read back from them.

Every micro-batch writes into its own ``batch_id=<n>`` partition with dynamic
partition overwrite. A batch that is run again after a failure (Structured
Streaming replays the batch recorded in the checkpoint's offset log with the
same input) replaces its own partition, so a restart neither loses nor doubles
rows. Readers resolve the log into the current table.

A :class:`MergedTable` holds current rows instead: a merge rewrites the partitions
it touches and leaves the files of all others alone.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.errors import AnalysisException

BATCH = "batch_id"


def _read_or_empty(spark: SparkSession, path: str, layout: T.StructType) -> DataFrame:
    """The Parquet files of a folder; no rows before it is first written."""
    try:
        return spark.read.schema(layout).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], layout)


class BatchLog:
    """A Parquet table written one micro-batch at a time."""

    def __init__(self, path: str, layout: T.StructType, partitions=()):
        self.path = path
        self.layout = layout
        self.partitions = list(partitions)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        if self.partitions:
            # Rebalancing on the partition columns gives each task few partition
            # folders (few files); adaptive execution splits a hot partition
            # value over several tasks and merges small ones.
            rows = rows.hint("rebalance", *self.partitions)
        (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partitions, BATCH).parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows written so far, with their batch_id (empty before the first write)."""
        layout = T.StructType(list(self.layout.fields) + [T.StructField(BATCH, T.LongType())])
        return _read_or_empty(spark, self.path, layout)

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Rows of earlier batches: what a replayed batch must compare against."""
        return self.read(spark).where(F.col(BATCH) < F.lit(int(batch_id)))

    def latest(self, spark: SparkSession, key) -> DataFrame:
        """Current value of a keyed log: per key, the row of the newest batch."""
        return self.newest(self.read(spark), key)

    @staticmethod
    def newest(rows: DataFrame, key) -> DataFrame:
        """Per key, the row of the newest batch among ``rows``."""
        w = Window.partitionBy(*key)
        return (rows.withColumn("_newest", F.max(BATCH).over(w))
                .where(F.col(BATCH) == F.col("_newest")).drop("_newest", BATCH))


class MergedTable:
    """A partitioned Parquet table of which a merge rewrites only some partitions.

    The new content of those partitions is first written beside the table, then put in
    their place. A merge that was stopped while it replaced them is finished by the next
    use of the table, from the copy. One job at a time may merge into a table.
    """

    _STATE = T.StructType([T.StructField("state", T.StringType())])
    _CREATED, _MERGE = 0, 1

    def __init__(self, folder: str, layout: T.StructType, partition: str, key: str):
        """``key`` is a column that is never null; a partition that lost all its rows
        keeps one without a key, as an empty partition can't be written."""
        self.layout, self.partition, self.key = layout, partition, key
        self._rows, self._staged = f"{folder}/rows", f"{folder}/staged"
        self._journal = BatchLog(f"{folder}/journal", self._STATE)

    def exists(self, spark: SparkSession) -> bool:
        """Whether :meth:`create` has finished."""
        return not self._journal.read(spark).where(F.col(BATCH) == self._CREATED).isEmpty()

    def create(self, rows: DataFrame, dealt: bool = False) -> None:
        """Write the whole table, replacing what a stopped attempt left.

        ``dealt`` says that each task already holds few partitions, so rows needn't move.
        """
        rows = rows.select(self.layout.fieldNames())
        ((rows if dealt else rows.hint("rebalance", self.partition))
         .write.mode("overwrite").partitionBy(self.partition).parquet(self._rows))
        self._note(rows.sparkSession, "done", self._CREATED)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows (none before the table is first written)."""
        self._finish(spark)
        rows = _read_or_empty(spark, self._rows, self.layout)
        return rows.where(F.col(self.key).isNotNull()).select(self.layout.fieldNames())

    def partitions(self, spark: SparkSession, values: list) -> DataFrame:
        """The current rows of some partitions; no other folder is read."""
        column = F.col(self.partition)
        wanted = column.isin([v for v in values if v is not None])
        return self.read(spark).where(wanted | column.isNull() if None in values else wanted)

    def replace(self, rows: DataFrame, values: list) -> None:
        """Make ``rows`` the whole content of the partitions with these values."""
        spark = rows.sparkSession
        field = self.layout[self.partition]
        kept = spark.createDataFrame([(v,) for v in values], T.StructType([field]))
        (rows.select(self.layout.fieldNames()).unionByName(kept, allowMissingColumns=True)
         .hint("rebalance", self.partition)
         .write.mode("overwrite").partitionBy(self.partition).parquet(self._staged))
        self._note(spark, "staged", self._MERGE)
        self._finish(spark)

    def _finish(self, spark: SparkSession) -> None:
        staged = (F.col(BATCH) == self._MERGE) & (F.col("state") == "staged")
        if self._journal.read(spark).where(staged).isEmpty():
            return
        (spark.read.schema(self.layout).parquet(self._staged)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self._rows))
        self._note(spark, "done", self._MERGE)

    def _note(self, spark: SparkSession, state: str, entry: int) -> None:
        self._journal.write(spark.createDataFrame([(state,)], self._STATE), entry)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop.

    ``on_batch(rows, batch_id)`` writes one micro-batch. Progress is kept in
    ``checkpoint``; running again resumes after the last finished batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
