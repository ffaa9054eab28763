"""A table that a stream keeps current, on disk: a base, and the few micro-batches since it was written.

Each micro-batch writes only its own rows, to one of a fixed ring of folders. After every ``fold_every`` batches, base
and batches are merged into a new base, which alternates between two folders. So disk use does not grow with the
number of batches, and what a batch replays after a crash finds its input untouched: the folders it overwrites hold
either its own unfinished rows or rows that are in the base already.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topiary.session import is_written

FOLD_EVERY = 16


@dataclass
class StoredTable:
    """The table at ``path``; ``merge(base, batches)`` brings a base up to date with the rows of later batches.

    The result of ``merge`` has the columns of ``base``. ``schema`` and ``batch_schema`` describe both kinds of rows.
    """

    path: str
    schema: str
    batch_schema: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    fold_every: int = FOLD_EVERY

    def start(self, spark: SparkSession, base: Callable[[], DataFrame]) -> None:
        """Write the first base, unless the table has been started before."""
        if not any(is_written(spark, f"{self.path}/base-{i}") for i in (0, 1)):
            self._write(base(), "base-1", -1)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch; storing the same batch again changes nothing."""
        self._write(rows, f"batch-{batch_id % (2 * self.fold_every)}", batch_id)
        if (batch_id + 1) % self.fold_every == 0:
            self._write(self.read(rows.sparkSession), f"base-{batch_id // self.fold_every % 2}", batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as the newest complete micro-batch left it."""
        newest, base = -1, spark.createDataFrame([], self.schema)
        for i in (0, 1):
            if is_written(spark, f"{self.path}/base-{i}"):
                found = spark.read.schema(f"{self.schema}, _batch bigint").parquet(f"{self.path}/base-{i}")
                version = found.agg(F.max("_batch")).first()[0]
                if version is not None and version >= newest:
                    newest, base = version, found.drop("_batch")
        paths = [p for i in range(2 * self.fold_every) if is_written(spark, p := f"{self.path}/batch-{i}")]
        if not paths:
            return base
        batches = spark.read.schema(f"{self.batch_schema}, _batch bigint").parquet(*paths)
        return self.merge(base, batches.where(F.col("_batch") > newest).drop("_batch"))

    def _write(self, rows: DataFrame, folder: str, batch_id: int) -> None:
        rows.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{self.path}/{folder}")
