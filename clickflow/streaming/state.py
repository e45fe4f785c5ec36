"""Keyed state tables kept as Parquet, written idempotently per batch.

They suit results that are read now and then.  State that every batch reads back belongs in
:mod:`clickflow.streaming.merged_state`, whose reads stay as cheap as at the start.

Both tables store the rows of every write unit (a stream micro-batch, or one load of
several batches) in their own directory ``<batch_col>=<id>`` under the table, and a write
replaces exactly that directory, so a retried or redelivered unit replaces what it wrote
before and never counts twice.  Writing a unit's own directory, rather than the table root,
also leaves alone any cached plan that reads the table: Spark re-plans cached reads of a
path whenever that path is written.  Directories follow write units rather than every
logical batch, which keeps the number of files proportional to the writes, not to the
length of the history.  The tables differ in how the current state is read:

* :class:`IncrementTable` -- rows are count increments; the state of a key is their sum.
* :class:`LatestTable` -- rows are absolute values (such as running totals emitted by a
  streaming aggregation); the state of a key is the row of its latest batch.

Optional ``partition_by`` columns (text, for example the day) partition each unit further,
so a reader that needs only some days prunes the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


class BatchPartitionedTable:
    """Rows stored per write unit (``batch_col``), each unit replaced as a whole on rewrite.

    A rewrite deletes before it writes, so readers should use units that are complete: the
    batches before their own.
    """

    def __init__(self, path: str, keys: Sequence[str], batch_col: str = "batch_id",
                 partition_by: Sequence[str] = (), schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.batch_col = batch_col
        self.partition_by = list(partition_by)
        # Schema of the stored rows (without the batch column); inferred from the files
        # on first read when not given, then remembered.
        self.schema = schema

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def _spark(self, df: DataFrame | None = None) -> SparkSession:
        return df.sparkSession if df is not None else SparkSession.getActiveSession()

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as write unit ``batch_id``, replacing whatever that unit held.

        Rows keep the partitioning they arrive with (scan splits or an aggregation's
        shuffle), so a unit is written by many tasks and costs no extra shuffle.
        """
        rows = rows.drop(self.batch_col)
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.data_path}/{self.batch_col}={int(batch_id)}")

    def _stored_schema(self, spark: SparkSession) -> StructType | None:
        if self.schema is None:
            try:
                self.schema = spark.read.parquet(self.data_path).schema
            except Exception as err:  # nothing written yet
                if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                    return None
                raise
        return self.schema

    def read_rows(self, spark: SparkSession | None = None, before: int | None = None) -> DataFrame | None:
        """Stored rows (all batches, or only batches below ``before``); None before any write."""
        spark = spark or self._spark()
        schema = self._stored_schema(spark)
        if schema is None:
            return None
        # Partition values are read back as written (text), never re-typed from their look.
        fields = [f for f in schema.fields if f.name != self.batch_col and f.name not in self.partition_by]
        fields += [StructField(c, StringType()) for c in self.partition_by]
        typed = StructType(fields + [StructField(self.batch_col, LongType())])
        try:
            rows = spark.read.schema(typed).parquet(self.data_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        if before is not None:
            rows = rows.where(F.col(self.batch_col) < before)
        return rows


class IncrementTable(BatchPartitionedTable):
    """Additive state: per-batch count increments; a key's value is the sum of its rows."""

    def __init__(self, path: str, keys: Sequence[str], batch_col: str = "batch_id",
                 value_col: str = "count", partition_by: Sequence[str] = (),
                 schema: StructType | None = None):
        super().__init__(path, keys, batch_col, partition_by, schema)
        self.value_col = value_col

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/applied_batches"

    def applied_batches(self, spark: SparkSession, id_col: str = "batch_id") -> DataFrame | None:
        """Batch ids applied through :meth:`apply` with the load that holds each; None before any."""
        schema = StructType([StructField(id_col, LongType()), StructField(self.batch_col, LongType())])
        try:
            return spark.read.schema(schema).parquet(self.ledger_path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def apply(self, increments: DataFrame, id_col: str = "batch_id") -> None:
        """Merge the increments of one or more batches (``id_col``) exactly once per batch.

        Batches already recorded in the ledger are skipped.  The remaining ones are written as
        one load under a new id, which is then recorded with its batches in a single small
        file.  Readers count recorded loads only, so what a failed run left behind before that
        file was written never counts, whatever batches the next run brings.
        """
        spark = increments.sparkSession
        ledger = self.applied_batches(spark, id_col)
        if ledger is None:
            empty = StructType([StructField(id_col, LongType()), StructField(self.batch_col, LongType())])
            spark.createDataFrame([], empty).write.mode("ignore").parquet(self.ledger_path)
            ledger = self.applied_batches(spark, id_col)
        fresh = increments.join(ledger.select(id_col), id_col, "left_anti").persist()
        try:
            if fresh.isEmpty():
                return
            load = uuid.uuid4().int >> 66
            self.write_batch(fresh, load)
            (fresh.select(F.col(id_col).cast("bigint")).distinct().withColumn(self.batch_col, F.lit(load))
             .coalesce(1).write.mode("append").parquet(self.ledger_path))
        finally:
            fresh.unpersist()

    def read_increments(self, spark: SparkSession | None = None, before: int | None = None) -> DataFrame:
        spark = spark or self._spark()
        rows = self.read_rows(spark, before)
        if rows is None:
            raise ValueError(f"no increments stored under {self.path}")
        ledger = self.applied_batches(spark)
        if ledger is not None:
            rows = rows.join(ledger.select(self.batch_col).distinct(), self.batch_col, "left_semi")
        return rows

    def read_totals(self, spark: SparkSession | None = None, before: int | None = None) -> DataFrame:
        """Current state: one row per key with the summed value."""
        return (self.read_increments(spark, before).groupBy(*self.keys)
                .agg(F.sum(self.value_col).cast("bigint").alias(self.value_col)))


class LatestTable(BatchPartitionedTable):
    """Absolute state: each batch writes current values; a key's state is its latest row."""

    def read_latest(self, spark: SparkSession | None = None, complete: bool = False) -> DataFrame:
        """One row per key with the values of its latest batch.

        With ``complete=True`` every batch wrote the whole state (a ``complete``-mode
        aggregation), so only the newest batch directory is read; otherwise each key's newest
        row is picked across all batches.
        """
        spark = spark or self._spark()
        rows = self.read_rows(spark)
        if rows is None:
            raise ValueError(f"no rows stored under {self.path}")
        values = [c for c in rows.columns if c not in self.keys and c != self.batch_col]
        if complete:
            last = rows.agg(F.max(self.batch_col)).first()[0]
            return rows.where(F.col(self.batch_col) == last).select(*self.keys, *values)
        latest = F.max_by(F.struct(*values), F.col(self.batch_col)).alias("_v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, *[f"_v.{c}" for c in values])
