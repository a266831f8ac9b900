"""loadcast: building energy series, day-ahead forecasts and their scores as Spark DataFrame jobs.

The package turns raw meter readings and weather into clean hourly series, derives calendar,
location, scaled and tokenized features, cuts context/target windows, runs persistence, linear
and boosted-tree forecasters (or a user's own model) across all buildings at once, and scores
them with point and probabilistic metrics rolled up into leaderboards with bootstrap intervals.

Every operator is a plain ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; series never come to the driver, only file lists and fitted
parameters of fixed size do.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value so executors need not have it installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
