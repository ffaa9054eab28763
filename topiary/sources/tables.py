"""Reading the input tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a table for text-heavy work if most cores would otherwise have no rows to work on.

    A file with one row group is read by a single task, however many splits it has. What counts is therefore
    how many partitions hold rows, which a scan without columns tells. A shuffle of the texts pays only if it
    puts at least four times as many cores to work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    filled = df.select(F.spark_partition_id().alias("p")).distinct().count()
    return df.repartition(cores) if 0 < filled * 4 <= cores else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None, balance: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, pruned to ``columns`` so the scan reads only those."""
    df = spark.read.parquet(table_path(data_dir, name))
    df = df.select(*columns) if columns else df
    return spread(df) if balance else df


def read_documents(spark: SparkSession, data_dir: str, columns: list[str] | None = None, balance: bool = True) -> DataFrame:
    """The plain-text corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, data_dir, "documents", columns or ["doc_id", "text"], balance)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept stop-word list: ``word, lang, source``."""
    return read_table(spark, data_dir, "stop_words", ["word", "lang", "source"])
