"""A partitioned table that is updated area by area, each update taking effect at once or not at all.

Rows are written to a folder of their own for every update. A commit then names the areas that this folder
holds, and from that moment on it is their current copy. Areas that no update touches keep their files. What a
stopped update leaves behind is named by no commit, so no reader ever sees it, and the next run starts afresh.
Earlier copies stay, so that the table can be read as it was at any commit.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.joins import checked_broadcast
from loadcast.sources.sinks import folder_numbers, partition_numbers


class VersionedTable:
    """Rows of ``schema`` under ``path``, kept by the values of ``area`` (string columns that are never null)."""

    def __init__(self, spark: SparkSession, path: str, schema: str, area: tuple[str, ...]):
        self.spark, self.path, self.schema, self.area = spark, path.rstrip("/"), schema, area

    def versions(self) -> list[int]:
        """The numbers of the completed commits."""
        return partition_numbers(self.spark, f"{self.path}/commits", "version")

    def commits(self, at: int | None = None) -> DataFrame:
        """``(version, run, upto, *area)``: the areas replaced by each commit up to ``at`` (default: all)."""
        names = [n for n in self.versions() if at is None or n <= at]
        schema = ", ".join([f"{c} string" for c in self.area] + ["run string", "upto timestamp_ntz", "version int"])
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/commits").parquet(
            *[f"{self.path}/commits/version={n}" for n in names])

    def rows(self, at: int | None = None, areas: DataFrame | None = None) -> DataFrame:
        """The table as of commit ``at`` (default: now), restricted to ``areas`` if given.

        The join with the current copies runs on partition columns, so only their files are read.
        """
        latest = self.commits(at).groupBy(*self.area).agg(F.max_by("run", "version").alias("run"))
        if areas is not None:
            latest = latest.join(areas.select(*self.area).distinct(), list(self.area), "left_semi")
        if not self.versions():
            return self.spark.createDataFrame([], f"{self.schema}, {', '.join(f'{c} string' for c in self.area)}")
        partitions = ", ".join(f"{c} string" for c in ("run", *self.area))
        stored = self.spark.read.schema(f"{self.schema}, {partitions}").parquet(f"{self.path}/rows")
        return stored.join(checked_broadcast(latest)[0], ["run", *self.area]).drop("run")

    def replace(self, rows: DataFrame, upto: Column) -> int:
        """Make ``rows`` the current copy of all areas they belong to; ``upto`` is noted with the commit.

        Two updates at once can't both take effect: the second one's commit finds its number taken and fails.
        """
        number = max(folder_numbers(self.spark, f"{self.path}/commits", "version"), default=0) + 1
        run = uuid.uuid4().hex
        rows.hint("rebalance", *self.area).write.partitionBy(*self.area).parquet(f"{self.path}/rows/run={run}")
        written = self.spark.read.schema(", ".join(f"{c} string" for c in self.area)).parquet(f"{self.path}/rows/run={run}")
        written.distinct().select(*self.area, F.lit(run).alias("run"), upto.cast("timestamp_ntz").alias("upto")).coalesce(
            1).write.mode("error").parquet(f"{self.path}/commits/version={number}")
        return number
