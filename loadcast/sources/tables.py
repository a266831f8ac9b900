"""Access to the stored tables of a data folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "building_catalog", "meter_readings", "county_weather", "site_weather", "puma_centroids", "tract_lookup",
    "withheld_pumas", "load_codebook", "model_forecasts", "metric_results", "out_of_range_list",
    "export_lines",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet``; projections and filters applied later reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the tables of one folder: ``Tables(spark, root).meter_readings``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
