"""Near-equal lines across documents by MinHash over character shingles, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.common import stored
from loadcast.llm.components import connected_components
from loadcast.operators.joins import checked_broadcast

#: Characters per shingle, and bytes per character while shingles are cut.
SHINGLE, WIDTH = 5, 4
#: A signature has SIDE x SIDE minima. Each row, column and diagonal of this square is a band; two of them share one minimum at most.
SIDE = 4
BANDS = [[at(i, j) for j in range(SIDE)] for at in (
    lambda i, j: SIDE * i + j, lambda i, j: SIDE * j + i, lambda i, j: SIDE * j + (i + j) % SIDE) for i in range(SIDE)]
#: Of long lines, so many hashes around each number that a minimum is looked for at, and so many first ones.
NEAR, FIRST = 6, 32
#: In keys with more lines than this, only lines that share a rare shingle are compared.
CROWD = 128
#: Shingles are counted in so many classes to tell rare ones from frequent ones.
CLASSES = 2 ** 16
LAST = 2 ** 63 - 1


def starts(chars: Column) -> Column:
    """Where the shingles of a line in UTF-32 start: at every character. A shorter line is one shingle."""
    return F.sequence(F.lit(0), F.greatest(F.length(chars) - SHINGLE * WIDTH, F.lit(0)), F.lit(WIDTH))


def shingle(chars: Column, start: Column) -> Column:
    """The hash of the shingle at ``start``."""
    return F.hash(F.substring(chars, start + 1, F.lit(SHINGLE * WIDTH)))


def shingles(line: Column) -> Column:
    """The different shingle hashes of a line."""
    # the array of one keeps Spark from encoding the line again for each shingle
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), lambda c: F.transform(starts(c), lambda i: shingle(c, i)))[0])


def signatures(lines: DataFrame) -> DataFrame:
    """``(line_id, m0, m1, ...)``: per line the shingle hashes nearest to each of evenly spread numbers.

    Two lines agree in each with the probability of their Jaccard similarity. Of long lines, only hashes that are near
    one of the numbers are looked at, and those of the first shingles, in case the line repeats itself.
    """
    minima = SIDE * SIDE
    span = 2 ** 32 // minima
    chars = lines.select("line_id", F.encode("line", "UTF-32").alias("chars"))
    near = F.least(F.lit(span), F.lit(NEAR * 2 ** 32 * WIDTH) / F.length("chars")).cast("int").alias("near")
    hashes = chars.select("line_id", "chars", near, F.explode(starts(F.col("chars"))).alias("start")).select(
        "line_id", "start", "near", shingle(F.col("chars"), F.col("start")).alias("h"))
    hashes = hashes.where((F.col("h").bitwiseAND(F.lit(span - 1)) < F.col("near")) | (F.col("start") < FIRST * WIDTH))
    return hashes.groupBy("line_id").agg(*[
        F.min(F.col("h").bitwiseXOR(F.lit(k * span - 2 ** 31))).alias(f"m{k}") for k in range(minima)])


def band_keys(signed: DataFrame) -> DataFrame:
    """``(line_id, key, sketch)`` for every band of the signatures.

    The sketch holds four bits of each minimum, turned so that it begins with another one in each band.
    """
    whole = reduce(Column.bitwiseOR, (F.shiftleft(F.col(f"m{k}").bitwiseAND(15).cast("long"), 4 * k) for k in range(SIDE * SIDE)))
    keys = F.array(*[F.xxhash64(F.lit(i), *[f"m{k}" for k in band]) for i, band in enumerate(BANDS)])
    turned = F.expr("shiftleft(whole, 4 * band) | shiftrightunsigned(whole, 64 - 4 * band)")
    return signed.select("line_id", whole.alias("whole"), F.posexplode(keys).alias("band", "key")).select(
        "line_id", "key", turned.alias("sketch"))


def promising(a: str, b: str) -> Column:
    """Whether two sketches of one band agree in over half of the minima: lines of a similarity of 0.8 do so 993 times in 1,000."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    each = reduce(Column.bitwiseOR, (F.shiftrightunsigned(differ, k) for k in range(4))).bitwiseAND(0x1111111111111111)
    return F.bit_count(each) < SIDE * SIDE // 2


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, pos, line, line_id)`` of the lines with ``min_chars`` characters: lower case, single spaces."""
    split = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n", -1)).alias("pos", "raw"))
    uneven = reduce(or_, (F.contains("raw", F.lit(c)) for c in ("  ", "\t", "\r", "\f", "\v")))
    single = F.when(uneven, F.regexp_replace("raw", r"\s+", " ")).otherwise(F.col("raw"))
    lines = split.select("doc_id", "pos", F.trim(single).alias("line")).where(F.length("line") >= min_chars)
    return lines.withColumn("line_id", F.xxhash64("line"))


def ordered_pairs(pairs: DataFrame) -> DataFrame:
    """The different pairs ``(a, b)`` of ``(x, sketch_x, y, sketch_y)`` that are worth a comparison."""
    return pairs.where("x != y").where(promising("sketch_x", "sketch_y")).select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def meetings(lines: DataFrame) -> DataFrame:
    """``(key, line_id, sketch, first, before)`` of the lines that share a band key with another.

    The lines under a key are ordered by their sketches, which puts the most similar ones side by side.
    ``first`` and ``before`` are the key's first line and the one before.
    """
    keyed = band_keys(signatures(lines))
    order = Window.partitionBy("key").orderBy("sketch", "line_id")
    one = F.struct("line_id", "sketch")
    return keyed.select("key", "line_id", "sketch", F.first(one).over(order).alias("first"), F.lag(one).over(order).alias("before"),
                        F.lead("line_id").over(order).alias("after")).where("before is not null or after is not null").drop("after")


def similar(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The pairs ``(a, b)`` of line ids whose shingle sets have a Jaccard similarity of ``threshold``."""
    sets = stored(shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("line_id")), lines), "shingle_sets")
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    # shared >= threshold * (a + b - shared), solved for shared so that the sets are intersected once
    least = threshold / (1 + threshold) * (F.size("set_a") + F.size("set_b")) - 1e-6
    return both.where(shared >= least).select("a", "b")


def shingle_sets(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """``(line_id, set)`` of the lines whose ids are in ``ids``."""
    wanted, _ = checked_broadcast(ids.distinct())
    return lines.join(wanted, "line_id", "left_semi").select("line_id", "line").distinct().select(
        "line_id", shingles(F.col("line")).alias("set"))


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``(line_id, rare)``: so many of each line's rarest shingles that two similar lines share one of them.

    That holds for any order of the shingles that is the same for all lines.
    """
    group = lambda h: F.pmod(h, F.lit(CLASSES))
    counts = dict(sets.select(F.explode("set").alias("h")).groupBy(group(F.col("h"))).count().collect())
    weights = F.split(F.lit(",".join(str(counts.get(i, 0)) for i in range(CLASSES))), ",").cast("array<bigint>")
    ranked = F.array_sort(F.transform("set", lambda h: F.struct(F.get(weights, group(h)).alias("n"), h.alias("h"))))
    n = F.size("set")
    return sets.select("line_id", F.explode(F.slice(ranked, 1, n - F.ceil(threshold * n).cast("int") + 1)["h"]).alias("rare"))


def pairs_apart(met: DataFrame, roots: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """All pairs ``(a, b)`` under one key that ``roots`` leaves in different classes and that can be similar.

    Keys of up to three lines have none, since every line was compared with the first and the one before.
    """
    placed = met.join(roots, F.col("line_id") == F.col("node"), "left").select(
        "key", "line_id", "sketch", F.coalesce("root", "line_id").alias("root"))
    keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    placed = stored(placed.join(keys.where("low < high and n > 3").select("key", "n"), "key"), "lines_apart")

    def crossed(rows: DataFrame, *on: str) -> DataFrame:
        left = rows.select(*on, F.col("line_id").alias("x"), F.col("sketch").alias("sketch_x"), F.col("root").alias("root_x"))
        right = rows.select(*on, F.col("line_id").alias("y"), F.col("sketch").alias("sketch_y"), F.col("root").alias("root_y"))
        return ordered_pairs(left.join(right, list(on)).where(F.col("root_x") < F.col("root_y")))

    crowded = placed.where(F.col("n") > CROWD)
    sets = stored(shingle_sets(crowded.select("line_id"), lines), "crowded_sets")
    return crossed(placed.where(F.col("n") <= CROWD), "key").union(
        crossed(crowded.join(rare_shingles(sets, threshold), "line_id"), "key", "rare")).distinct()


def similar_classes(lines: DataFrame, threshold: float) -> DataFrame:
    """``(node, root)`` of all lines that are linked to another one.

    Each line is first compared with two others of its keys, so a large group of copies costs a few comparisons
    per line. Then all pairs are compared that share a key and are still in different classes.
    """
    met = stored(meetings(lines), "meetings")
    near = met.select(F.col("line_id").alias("x"), F.col("sketch").alias("sketch_x"), F.inline(F.array("first", "before")).alias("y", "sketch_y"))
    near = stored(ordered_pairs(near), "near_pairs")
    links = stored(similar(near, lines, threshold), "links")
    apart = stored(pairs_apart(met, connected_components(links), lines, threshold).join(near, ["a", "b"], "left_anti"), "pairs_apart")
    return connected_components(links.union(similar(apart, lines, threshold)))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, min_chars: int = 24) -> DataFrame:
    """``(doc_id, pos, class_id)`` of the lines to remove so that one line of each class of similar ones stays.

    The kept line is the first by doc_id and position. Positions count from 0 over all lines of the text. Lines under
    ``min_chars`` characters are always kept, as are null and empty texts. Rows without a doc_id rank last; rows that
    share a doc_id count as one document. An empty table gives an empty result.
    """
    lines = document_lines(docs, min_chars)
    classes, _ = checked_broadcast(similar_classes(lines, threshold))
    placed = lines.drop("line").join(classes, F.col("line_id") == F.col("node"), "left").select(
        "doc_id", "pos", F.coalesce("root", "line_id").alias("class_id"))
    rank = F.coalesce("doc_id", F.lit(LAST)).alias("rank")
    first = placed.groupBy("class_id", rank).agg(F.min("pos").alias("pos"), F.count("*").alias("n")).groupBy("class_id").agg(
        F.min("rank").alias("first_doc"), F.min_by("pos", "rank").alias("first_pos"), F.sum("n").alias("n"))
    return placed.join(first.where("n > 1"), "class_id").where((rank != F.col("first_doc")) | (F.col("pos") != F.col("first_pos"))).select(
        "doc_id", "pos", "class_id")
