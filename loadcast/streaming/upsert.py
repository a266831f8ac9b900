"""Streaming upsert of arriving readings into a current table (latest arrival wins).

Readings are read with Structured Streaming and handled per micro-batch with ``foreachBatch``:
each batch is first reduced to its own current rows, which are written under the batch's id. A
batch replayed after a failure rewrites exactly its own folder, and the stream's checkpoint
records which input files were consumed, so a restart neither loses nor duplicates rows.

The current table is the latest row per key over all stored batches (merge on read). There is no
watermark: a reading that arrives 60 days late still replaces an older one. ``compact`` folds the
batches into one snapshot so reads stay cheap; the result is the same whatever the batching,
because "latest ``loaded_at`` wins" is associative and commutative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.readings import current_readings
from loadcast.sources.sinks import is_file, partition_numbers, path_exists

KEY = ("building_id", "ts")
VALUES = ("energy_kwh",)
ORDER = "loaded_at"


class ReadingsUpsert:
    """A current-readings table kept under ``path`` (batches, snapshot and stream checkpoint)."""

    def __init__(self, spark: SparkSession, path: str, key=KEY, values=VALUES, order: str = ORDER):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key, self.values, self.order = list(key), list(values), order

    @property
    def batches(self) -> str:
        return f"{self.path}/batches"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/_stream_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stores one micro-batch's current rows under its id (a replay overwrites the same folder)."""
        rows = current_readings(batch, self.key, self.order, self.values)
        rows.write.mode("overwrite").parquet(f"{self.batches}/batch_id={batch_id}")

    def run(self, source: DataFrame, max_files_per_trigger: int | None = None):
        """Consumes everything available in the streaming ``source`` and stops."""
        q = (source.select(*self.key, *self.values, self.order).writeStream
             .foreachBatch(self.apply_batch)
             .option("checkpointLocation", self.checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q

    def current(self) -> DataFrame:
        """One row per key with the values of its latest arrival: the last snapshot and the batches after it."""
        columns = [*self.key, *self.values, self.order]
        if not path_exists(self.spark, self.batches):
            schema = "building_id bigint, ts timestamp_ntz, energy_kwh double, loaded_at timestamp_ntz"
            return self.spark.createDataFrame([], schema)
        stored, done = self.spark.read.parquet(self.batches), self.snapshot()
        if done is not None:
            snapshot = self.spark.read.parquet(f"{self.path}/snapshot/upto={done}")
            stored = stored.filter(F.col("batch_id") > done).select(*columns).unionByName(snapshot.select(*columns))
        return current_readings(stored, self.key, self.order, self.values).select(*columns)

    def snapshot(self) -> int | None:
        """The last batch that the newest complete snapshot holds."""
        return max(partition_numbers(self.spark, f"{self.path}/snapshot", "upto"), default=None)

    def compact(self, after: int = 1) -> None:
        """Write a snapshot of the current table if at least ``after`` batches came since the last one."""
        done = self.snapshot()
        newer = [b for b in partition_numbers(self.spark, self.batches, "batch_id") if done is None or b > done]
        if newer and len(newer) >= after:
            self.current().write.mode("overwrite").parquet(f"{self.path}/snapshot/upto={newer[-1]}")


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files under ``path`` with a fixed schema.

    A path naming a single file streams its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def upsert_stream(spark: SparkSession, source_path: str, table_path: str,
                  max_files_per_trigger: int | None = None, compact_after: int = 20) -> DataFrame:
    """Runs the upsert over all files available at ``source_path``; returns the current table.

    Every ``compact_after`` batches, a snapshot spares later reads the batches before it.
    """
    schema = spark.read.parquet(source_path).schema
    table = ReadingsUpsert(spark, table_path)
    table.run(stream_files(spark, source_path, schema, max_files_per_trigger))
    table.compact(compact_after)
    return table.current()

