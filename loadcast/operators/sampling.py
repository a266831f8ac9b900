"""Seeded samples: k smallest hashes per group, clustered subsets and training shards.

Exact top-k per group never sorts a whole group: a per-group hash threshold first keeps a
candidate set of about ``2k`` rows (hashes are uniform), and only those are ranked. A group whose
candidates fall short of k is redone with a wider threshold, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.hashing import seeded_uniform
from loadcast.operators.joins import checked_broadcast, matched
from loadcast.session import checkpoint_root

OVERSAMPLE = 2.0
MARGIN = 50


def smallest_k(df: DataFrame, keys, order: str, k: int) -> DataFrame:
    """Rows with the ``k`` smallest ``order`` values per group (all rows of smaller groups).

    ``order`` must lie in [0, 1) and should be roughly uniform (a seeded hash) for the candidate
    cut to be tight; correctness does not depend on it. The per-group cut table is joined to the
    rows by a checked broadcast, so the rows are not shuffled on the (possibly few and hot) group
    keys. A group whose candidates fall short of ``k`` gets a four times wider cut and is redone,
    until it has enough; a cut widened past 1 keeps every row of the group, so the loop ends and
    the result is exact. Rows with a null ``order`` come last.
    """
    keys = list(keys)
    work, group = (df, keys) if keys else (df.withColumn("_all", F.lit(0)), ["_all"])
    sizes = work.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    cuts = sizes.withColumn("_cut", F.least(F.lit(1.0), (OVERSAMPLE * k + MARGIN) / F.col("_n")))
    while True:
        side, _ = checked_broadcast(cuts)
        cand = matched(work, side, *group).filter((F.col(order) < F.col("_cut")) | (F.col("_cut") > 1.0))
        counts = cand.groupBy(*group).agg(F.count(F.lit(1)).alias("_c"))
        short = (matched(cuts, counts, *group, how="left")
                 .filter((F.coalesce(F.col("_c"), F.lit(0)) < F.least(F.col("_n"), F.lit(k))) & (F.col("_cut") <= 1.0))
                 .select(*group, F.lit(True).alias("_short")))
        if not short.limit(1).count():
            break
        checkpoint_root(work.sparkSession)
        wider = F.when(F.col("_cut") * 4 >= 1.0, F.lit(2.0)).otherwise(F.col("_cut") * 4)
        cuts = (matched(cuts, short, *group, how="left")
                .withColumn("_cut", F.when(F.col("_short"), wider).otherwise(F.col("_cut")))
                .drop("_short").checkpoint())
    w = Window.partitionBy(*group).orderBy(F.col(order).asc_nulls_last())
    out = cand.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    return out.drop("_rk", "_n", "_cut", "_all")


def sample_per_group(df: DataFrame, keys, id_col: str, k: int, seed: int) -> DataFrame:
    """Exactly ``k`` rows per group (all if fewer), chosen by a seeded hash of ``id_col``."""
    return smallest_k(df.withColumn("_u", seeded_uniform(seed, id_col)), keys, "_u", k).drop("_u")


def clustered_subset(buildings: DataFrame, n: int, seed: int, dataset: str = "dataset", region: str = "census_region",
                     area: str = "puma_id", building: str = "building_id") -> DataFrame:
    """``n // 4`` buildings per dataset, taken area by area in a seeded order of regions and areas.

    Areas are ordered by (hash of region, hash of area); whole areas are taken while they fit and
    the boundary area contributes its lowest building ids. Only per-area counts are ranked, never
    all buildings of a dataset.
    """
    quota = n // 4
    areas = (buildings.groupBy(dataset, region, area).agg(F.count(F.lit(1)).alias("_cnt"))
             .withColumn("_ro", seeded_uniform(seed, F.coalesce(F.col(region), F.lit(""))))
             .withColumn("_ao", seeded_uniform(seed, F.coalesce(F.col(area), F.lit("")))))
    w = Window.partitionBy(dataset).orderBy("_ro", region, "_ao", area).rowsBetween(Window.unboundedPreceding, 0)
    areas = areas.withColumn("_before", F.sum("_cnt").over(w) - F.col("_cnt"))
    areas = areas.withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_cnt"), F.lit(quota) - F.col("_before"))))
    areas = areas.filter(F.col("_take") > 0).select(dataset, region, area, "_cnt", "_take")
    j = matched(buildings, areas, dataset, region, area)
    full = j.filter(F.col("_take") == F.col("_cnt"))
    part = j.filter(F.col("_take") < F.col("_cnt"))
    rk = Window.partitionBy(dataset, region, area).orderBy(building)
    part = part.withColumn("_rk", F.row_number().over(rk)).filter(F.col("_rk") <= F.col("_take")).drop("_rk")
    return full.unionByName(part).drop("_cnt", "_take")


def shard_windows(index: DataFrame, shards: int, token_budget: int, seed: int, horizon: int = 24,
                  key=("building_id", "pointer")) -> DataFrame:
    """Keeps about ``token_budget / horizon`` windows by a seeded hash and spreads them over shards.

    The hash's cut is read off a sketch of the hashes below twice the expected cut, so the kept count is
    within a thousandth of the budget; shard and order within the shard come from two more seeded hashes,
    and each output partition is one shard in that order.
    """
    ident = F.concat_ws(":", *[F.col(c).cast("string") for c in key])
    total = index.count()
    want = token_budget / horizon
    kept = index
    if total > want:
        draw = index.select(seeded_uniform(seed, ident).alias("u")).filter(F.col("u") < 2 * want / total)
        n, cut = draw.agg(F.count(F.lit(1)), F.percentile_approx("u", F.lit(min(1.0, want / max(1, draw.count()))), F.lit(10_000))).first()
        kept = index.filter(seeded_uniform(seed, ident) <= (cut if n else 0.0))
    kept = kept.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), ident), F.lit(shards)).cast("int"))
    kept = kept.withColumn("_order", F.xxhash64(F.lit(seed), F.lit("order"), ident))
    return kept.repartition(shards, "shard").sortWithinPartitions("shard", "_order").drop("_order")
