"""Forecasting models by name, each loaded once per task where the windows are."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.windows import CONTEXT, HORIZON

#: Turns contexts (one row per window, oldest load first) into forecasts (one row per window).
Forecaster = Callable[[np.ndarray], np.ndarray]
MAX_PARAMETER_BYTES = 256 << 20


class ModelRegistry:
    """Named models. ``load`` gets the content of the model's parameter file and returns its forecaster."""

    def __init__(self):
        self._models: dict[str, tuple[Callable[[bytes | None], Forecaster], str | None]] = {}

    def register(self, name: str, load: Callable[[bytes | None], Forecaster], parameters: str | None = None) -> None:
        """Add a model. ``parameters`` is a file on storage that Spark can read; a name can be taken once only."""
        if name in self._models:
            raise ValueError(f"a model named {name!r} is registered already")
        self._models[name] = load, parameters

    def names(self) -> list[str]:
        return sorted(self._models)

    def chosen(self, spark: SparkSession, names: Iterable[str]) -> dict[str, tuple[Callable, bytes | None]]:
        """The loaders of ``names`` with their parameters; an unknown name fails before any window is read."""
        names = list(names)
        unknown = sorted(set(names) - set(self._models))
        if unknown:
            raise KeyError(f"unknown models {unknown}; registered are {self.names()}")
        return {name: (self._models[name][0], _content(spark, self._models[name][1])) for name in names}


def _content(spark: SparkSession, path: str | None) -> bytes | None:
    if path is None:
        return None
    size, = spark.read.format("binaryFile").load(path).select("length").first()
    if size > MAX_PARAMETER_BYTES:
        raise ValueError(f"{path} has {size} bytes; models of up to {MAX_PARAMETER_BYTES} can be sent to the executors")
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def predict_named(windows: DataFrame, registry: ModelRegistry, names: Iterable[str], keys=("building_id",),
                  horizon: int = HORIZON) -> DataFrame:
    """``model, keys, origin_ts, step, y, y_hat`` of the named models over every window.

    Each task loads each model once, before its first window. Models get contexts only, never targets.
    """
    spark = windows.sparkSession
    chosen = registry.chosen(spark, names)
    loaders = {name: load for name, (load, _) in chosen.items()}
    parameters = spark.sparkContext.broadcast({name: content for name, (_, content) in chosen.items()})

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = None
        for batch in batches:
            if batch.empty:
                continue
            models = models or {name: load(parameters.value[name]) for name, load in loaders.items()}
            contexts = np.stack(batch.pop("context").to_numpy()).astype(float)
            for name, forecaster in models.items():
                found = np.asarray(forecaster(contexts.copy()), float)
                if found.shape != (len(batch), horizon):
                    raise ValueError(f"model {name!r} gave forecasts of shape {found.shape}, not {(len(batch), horizon)}")
                yield batch.assign(model=name, forecast=list(found))

    types = dict(windows.dtypes)
    kept = [*keys, "origin_ts", "target"]
    schema = ", ".join(f"`{c}` {types[c]}" for c in kept) + ", model string, forecast array<double>"
    steps = F.posexplode(F.arrays_zip(F.col("target").alias("y"), F.col("forecast").alias("y_hat"))).alias("step", "_v")
    return windows.select(*kept, "context").mapInPandas(predict, schema).select("model", *keys, "origin_ts", steps).select(
        "model", *keys, "origin_ts", "step", "_v.y", "_v.y_hat")


def same_hour_mean(days: Iterable[int]) -> Callable[[bytes | None], Forecaster]:
    """Loader of the model that averages the loads at the target's hour so many ``days`` before."""
    starts = [CONTEXT - HORIZON * day for day in days]
    return lambda _: lambda contexts: np.mean([contexts[:, at:at + HORIZON] for at in starts], axis=0)


def persistence_registry() -> ModelRegistry:
    """The three persistence models, to which users add their own."""
    registry = ModelRegistry()
    registry.register("persist_day", same_hour_mean([1]))
    registry.register("persist_week", same_hour_mean([7]))
    registry.register("gauss_avg", same_hour_mean(range(1, 8)))
    return registry
