"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor: about 100 MB for a few narrow columns.
BROADCAST_ROWS = 5_000_000
SALTS = 64


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows (one counting job)."""
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small), True
    return small, False


def matched(left: DataFrame, right: DataFrame, *names: str, how: str = "inner") -> DataFrame:
    """Join on equal values in the named columns, nulls included, which the result has once.

    The right side's keys get names of their own, so that both sides may come from the same table.
    """
    keys = {n: f"_{n}_key" for n in names}
    on = reduce(lambda a, b: a & b, (F.col(n).eqNullSafe(F.col(k)) for n, k in keys.items()))
    return left.join(right.withColumnsRenamed(keys), on, how).drop(*keys.values())


def expand_by(big: DataFrame, small: DataFrame, key: str, max_rows: int = BROADCAST_ROWS,
              salts: int = SALTS) -> DataFrame:
    """Join every ``big`` row to the ``small`` rows of the same ``key`` (a few key values).

    Each big row gets many small rows, so the output is big x small per key. With a checked
    broadcast every big row expands in its own task. Beyond the size bound, the small side is
    copied into ``salts`` buckets and the big side spread over them, so no key's product lands
    in one task.
    """
    side, ok = checked_broadcast(small, max_rows)
    if ok:
        return big.join(side, key)
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int"))
    return salted_big.join(salted_small, [key, "_salt"]).drop("_salt")
