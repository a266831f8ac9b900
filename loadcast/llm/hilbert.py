"""Shards of documents in Hilbert-curve order of their metadata, so that filters skip whole files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.common import packed
from loadcast.session import checkpointed

#: Bits per dimension; the curve has 2 ** (3 * BITS) cells.
BITS = 5
#: Rows that one sorting group holds on average where a cell is crowded.
GROUP_ROWS = 1_000_000


def value_bin(value: Column) -> Column:
    """The bin of a name. A filter on the name becomes a filter on its bin, which file statistics answer."""
    return F.pmod(F.xxhash64(value), F.lit(1 << BITS)).cast("int")


def size_bin(size: Column) -> Column:
    """The bin of a size in characters: two per doubling, null as none."""
    return F.least(F.floor(2 * F.log2(F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)))), F.lit((1 << BITS) - 1)).cast("int")


def hilbert_index(axes: list[Column], bits: int = BITS) -> Column:
    """Position on the Hilbert curve of a point with ``bits``-bit coordinates.

    From the highest bit down, each coordinate's bit decides whether the lower bits of the first
    coordinate are inverted or exchanged with that coordinate's. A Gray code of the outcome, read bit
    by bit across the coordinates, is the position.
    """
    n = len(axes)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1)
                      for i in range(n)])

    def turn(x: Column, s: Column) -> Column:
        low, own = s["bit"] - 1, F.element_at(x, s["axis"] + 1)
        swapped = x[0].bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(s["bit"]) != 0
        first = x[0].bitwiseXOR(F.when(is_set, low).otherwise(swapped))
        other = own.bitwiseXOR(F.when(is_set, F.lit(0)).otherwise(swapped))
        return F.transform(x, lambda v, i: F.when(i == 0, first).when(i == s["axis"], other).otherwise(v))

    def spread(x: Column) -> Column:
        gray = [x[0]]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(x[i]))
        last = F.element_at(x, -1) if n == 1 else gray[-1]
        flip = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(0))
        out = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                out = out * 2 + F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(F.lit(1))
        return out

    return F.aggregate(steps, F.array(*axes), turn, spread)


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """Number all rows along the curve of (source, lang, n_chars) and cut them into runs of equal row counts.

    Adds source_bin, lang_bin, size_bin, shard (0 to ``n_shards`` - 1; row counts differ by at most one)
    and slot (0, 1, ... within the shard) to the columns of ``docs``; input columns of these names are
    replaced. A null is a value of its own; repeated rows take neighbouring slots; an empty table gives
    an empty result.

    The numbers come from counts per curve cell. A crowded cell is cut by a hash into groups of about
    ``GROUP_ROWS`` rows, so no task sorts a whole cell, and only the counts, at most one per cell and per
    ``GROUP_ROWS`` rows, are broadcast.
    """
    docs = docs.drop("source_bin", "lang_bin", "size_bin", "shard", "slot")
    axes = [value_bin(F.col("source")).alias("source_bin"), value_bin(F.col("lang")).alias("lang_bin"),
            size_bin(F.col("n_chars")).alias("size_bin")]
    rows = docs.select(packed(docs), *axes, F.xxhash64("doc_id", "source", "lang", "n_chars").alias("row_hash"))
    rows = rows.withColumn("cell", hilbert_index([F.col("source_bin"), F.col("lang_bin"), F.col("size_bin")]))
    cells = checkpointed(rows.groupBy("cell").agg(F.count("*").alias("n")))
    parts = cells.select("cell", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias("parts"))
    rows = rows.join(F.broadcast(parts), "cell").withColumn(
        "part", F.floor(F.shiftrightunsigned("row_hash", 40) * F.col("parts") / F.lit(2 ** 24)).cast("int"))

    total = F.sum("n").over(Window.partitionBy())
    before_cell = F.coalesce(F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = cells.select("cell", total.alias("total"), before_cell.alias("before_cell"))
    groups = rows.groupBy("cell", "part").agg(F.count("*").alias("n"))
    before_part = F.coalesce(F.sum("n").over(
        Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.withColumn("before_part", before_part).join(F.broadcast(starts), "cell").select(
        "cell", "part", "total", (F.col("before_cell") + F.col("before_part")).alias("start"))

    turn = F.row_number().over(Window.partitionBy("cell", "part").orderBy("row_hash", "_doc.doc_id"))
    return (rows.withColumn("turn", turn).join(F.broadcast(groups), ["cell", "part"])
            .withColumn("place", F.col("start") + F.col("turn") - 1)
            .withColumn("shard", F.expr(f"place * {n_shards} div total").cast("int"))
            .select("_doc.*", "source_bin", "lang_bin", "size_bin", "shard",
                    F.expr(f"place - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot")))


def in_files(sharded: DataFrame, n_shards: int = 40) -> DataFrame:
    """The rows arranged so that writing them gives each shard files of its own tasks, in slot order."""
    return sharded.repartition(n_shards, "shard").sortWithinPartitions("shard", "slot")
