"""Writers for stored outputs: partitioned Parquet, restart-safe appends, parameters, text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators.joins import matched


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object storage)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def folder_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``column=n`` under ``path``, those of stopped writes included."""
    if not path_exists(spark, path):
        return []
    fs, root = _fs(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(root)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}="))


def partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n of the folders ``column=n`` under ``path`` whose write was completed."""
    return [n for n in folder_numbers(spark, path, column) if path_exists(spark, f"{path}/{column}={n}/_SUCCESS")]


def write_partitions(df: DataFrame, path: str, partition_by, mode: str = "overwrite") -> None:
    """Partitioned Parquet; in overwrite mode only the partitions present in ``df`` are replaced.

    Rows are clustered by the partition columns, so that each task writes few files. The rebalance hint lets
    adaptive execution split a partition that is too large for one task and join small ones.
    """
    cols = list(partition_by)
    (df.hint("rebalance", *cols).write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def _record(path: str) -> str:
    return f"{path.rstrip('/')}.finished"


def unfinished(spark: SparkSession, df: DataFrame, path: str, partition_by) -> DataFrame:
    """Rows of ``df`` whose partition under ``path`` isn't recorded as finished yet.

    Several tasks may write one partition, so after a stop a folder can exist without all of its files.
    """
    if not path_exists(spark, f"{_record(path)}/_SUCCESS"):
        return df
    return matched(df, spark.read.parquet(_record(path)), *partition_by, how="left_anti")


def record_finished(df: DataFrame, path: str, partition_by) -> None:
    """Record that the partitions named in ``df`` are completely stored under ``path``."""
    df.select(*partition_by).distinct().write.mode("append").parquet(_record(path))


def save_params(df: DataFrame, path: str) -> None:
    """Stores a small fitted-parameter table as one Parquet file."""
    df.coalesce(1).write.mode("overwrite").parquet(path)
