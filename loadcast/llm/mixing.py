"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import packed
from loadcast.operators.joins import checked_broadcast, matched
from loadcast.session import checkpointed

#: A Poisson number with a larger mean is drawn as a sum of numbers with at most this mean each, because exp(-mean) must not vanish.
PART_MEAN = 64.0


def hashed_uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on ``seed`` and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(2 ** 53))


def inverse_poisson(u: Column, mean: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``u``.

    The probabilities are summed up to 12 standard deviations beyond the mean, where the rest is below
    the resolution of ``u``.
    """
    ks = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 24).cast("int"))
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
    step = lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"), (s["below"] + s["p"] * mean / k).alias("below"),
        F.when(s["below"] <= u, k).otherwise(s["n"]).alias("n"))
    return F.aggregate(ks, start, step, lambda s: s["n"])


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5,
                     size_factor: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often to repeat each source's documents to reach its share of the mix.

    Sizes are characters. ``weights`` names the target shares; sources that it leaves out get weight 0.
    Without it, a source's share is in proportion to its size to the power ``flatten`` (1 keeps the
    shares, 0 makes them equal). The mix holds ``size_factor`` times the characters of ``docs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit("")))).cast("double").alias("size"))
    if weights is None:
        target = F.pow("size", F.lit(flatten))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        target = F.coalesce(F.try_element_at(given, F.col("source")), F.lit(0.0))
    sizes = sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    share = F.try_divide(F.col("target"), F.col("all_target")) * F.col("all_size") * F.lit(size_factor)
    return sizes.join(F.broadcast(total)).select(
        "source", F.coalesce(F.try_divide(share, F.col("size")), F.lit(0.0)).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, copy_as: str | None = "copy") -> DataFrame:
    """Repeat each row of ``docs`` a Poisson number of times with its source's mean, in a global shuffle.

    The count is the Poisson distribution inverted at a hash of seed, doc_id and text, so a rerun
    after a lost executor repeats the same rows. Returns the columns of ``docs`` and the copy's number (0,
    1, ...) as column ``copy_as``, which replaces an input column of that name; None leaves it out. Rows are
    spread over partitions and ordered within them by a hash. A null source is a source like others; a source without characters or without a rate is left
    out; a null text is repeated at its source's rate; repeated rows get the same count.
    """
    docs = docs.drop(copy_as) if copy_as else docs
    rows = docs.select(packed(docs), "source", F.xxhash64("doc_id", "text").alias("row_hash"))
    # Few rows, one per source; without the check, a broadcast could still fail on a table of many small sources.
    rates, _ = checked_broadcast(checkpointed(rates))
    rated = matched(rows, rates, "source").select("_doc", "row_hash", "rate")
    parts = F.ceil(F.col("rate") / PART_MEAN).cast("int")
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.greatest(parts, F.lit(1))), F.lit(0),
        lambda n, part: n + inverse_poisson(hashed_uniform(seed, F.col("row_hash"), part), F.col("rate") / F.greatest(parts, F.lit(1))))
    copies = rated.withColumn("n", F.when(F.col("rate") > 0, drawn).otherwise(0)).where("n > 0").select(
        "_doc", "row_hash", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "row_hash", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place", "copy").select(
        "_doc.*", *([F.col("copy").alias(copy_as)] if copy_as else []))
