"""Seeded hashes standing in for random generators, so samples do not depend on task layout.

The hash is the first 15 hex digits of ``md5("<seed>:<value>")``, a 60-bit integer that both Spark
and DuckDB compute identically; the same seed always selects the same rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int, col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def seeded_uniform(seed: int, col: Column | str) -> Column:
    """A uniform in [0, 1) from ``seeded_hash``."""
    return seeded_hash(seed, col).cast("double") / float(2 ** HASH_BITS)


def seeded_hash_sql(seed: int, expr: str) -> str:
    """DuckDB text of the same hash of the SQL expression ``expr``."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({expr} AS VARCHAR)), 1, 15))::BIGINT)"


def xxh64_int(seeds: np.ndarray, value: np.ndarray) -> np.ndarray:
    """XXH64 of 32-bit integers, each with its own 64-bit seed; ``xxhash64(..., value)`` continues ``xxhash64(...)`` this way."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (seeds.astype(np.uint64) + p5 + np.uint64(4)) ^ (value.astype(np.uint64) * p1)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))
