"""Metric state kept across batches of forecasts, stored so a stopped run resumes where it was.

Each batch is written once under its number: its new forecast rows (those not already stored by
an earlier batch, so a forecast repeated across batches counts once) and the state after it. A
rerun skips batches already stored, and writing a batch again replaces only that batch's folder,
so replaying a batch can neither lose nor double rows. Stored tables also cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import metrics as mt
from loadcast.sources.sinks import path_exists


class MetricAccumulator:
    """Running per-(model, building, step) sums under a folder of the shared storage."""

    def __init__(self, spark: SparkSession, path: str, key=mt.FORECAST_KEY, by=("model", "building_id", "step")):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.by = list(by)

    def _rows(self, batch: int) -> str:
        return f"{self.path}/rows/batch={batch}"

    def _state(self, batch: int) -> str:
        return f"{self.path}/state/batch={batch}"

    def last_batch(self) -> int | None:
        i, last = 0, None
        while path_exists(self.spark, self._state(i) + "/_SUCCESS"):
            last, i = i, i + 1
        return last

    def add(self, batch: int, forecasts: DataFrame) -> None:
        """Adds one batch; a batch already stored is skipped."""
        if path_exists(self.spark, self._state(batch) + "/_SUCCESS"):
            return
        rows = mt.distinct_forecasts(forecasts)
        earlier = [self._rows(i) for i in range(batch) if path_exists(self.spark, self._rows(i) + "/_SUCCESS")]
        if earlier:
            seen = self.spark.read.parquet(*earlier).select(*self.key)
            rows = rows.join(seen, self.key, "left_anti")
        rows.write.mode("overwrite").parquet(self._rows(batch))
        new = mt.metric_state(self.spark.read.parquet(self._rows(batch)), self.by)
        prev = self._state(batch - 1) if batch > 0 else None
        state = new
        if prev and path_exists(self.spark, prev + "/_SUCCESS"):
            state = mt.merge_state(self.spark.read.parquet(prev), new, self.by)
        state.write.mode("overwrite").parquet(self._state(batch))

    def state(self) -> DataFrame:
        """The state after the last stored batch (empty with no batch)."""
        last = self.last_batch()
        if last is None:
            schema = ("model string, building_id bigint, step int, n bigint, sum_y double, sum_e double, "
                      "sum_abs_e double, sum_e2 double")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self._state(last)).withColumn("n", F.col("n").cast("bigint"))
