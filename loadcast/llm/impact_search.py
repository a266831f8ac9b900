"""Ranked search of whole texts by sequential reads of impact-sorted postings, with no random access."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadcast.llm.common import stored
from loadcast.operators.joins import checked_broadcast

#: Terms looked up in one scan of the documents, about; more terms take more scans.
TERMS_PER_SCAN = 500_000
#: Each round reads on to impacts this many times smaller.
STEP = 4
#: Letters, digits and all bytes above ASCII stay, A-Z as lower case; every other byte ends a term.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """``(item, item_id, term)``: the distinct terms of each row of ``items``, numbered as ``item``."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms_of(t))) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item"), pa.array(found, pa.list_(pa.binary()))], ["item", "terms"])

    rows = stored(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text"), "items")
    found = rows.select("item", "text").mapInArrow(terms, "item long, terms array<binary>")
    return rows.select("item", "item_id").join(found, "item").select("item", "item_id", F.explode("terms").alias("term"))


def term_counts(docs: DataFrame, terms: list) -> DataFrame:
    """``(row, doc_id, n, terms, counts)``: each document's number of terms, and how often it has the given ones."""
    numbers = docs.sparkSession.sparkContext.broadcast({bytes(t["term"]): t["number"] for t in terms})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            sizes, offsets, found, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                held = Counter(words)
                hits = [w for w in held if w in known]
                found += [known[w] for w in hits]
                counts += [held[w] for w in hits]
                sizes.append(len(words))
                offsets.append(len(found))
            ends = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int64())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["row", "doc_id", "n", "terms", "counts"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        count, "row long, doc_id long, n long, terms array<long>, counts array<long>")


def impact(weight: Column, tf: Column, n: Column, documents: int, length: int) -> Column:
    """What a term adds to a document's score: its weight, damped by repetition and by the document's length.

    Integers throughout, so that equal scores are equal on every machine.
    """
    size = F.lit(10) + F.call_function("div", 90 * n * F.lit(documents), F.lit(length))
    return weight * F.call_function("div", 1_000_000_000 * tf, 1000 * tf + 8 * size)


def impact_postings(docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(number, row, impact)``, each file in descending order of impact, and ``(row, doc_id)`` of all documents.

    ``terms (term, number)`` are looked up in shares of about ``TERMS_PER_SCAN`` terms, each with its own scan. The weight of a
    term is floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with any term and df with this one.
    """
    shares = terms.count() // TERMS_PER_SCAN + 1
    scans = [term_counts(docs, terms.where(F.pmod(F.xxhash64("term"), F.lit(shares)) == share).collect())
             for share in range(shares)]
    parts = [stored(scan, "term_counts") for scan in scans]
    documents, length = parts[0].where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part)
    postings = counts.select("row", "n", F.explode(F.arrays_zip("terms", "counts")).alias("p")).select(
        "row", "n", F.col("p.terms").alias("number"), F.col("p.counts").alias("tf"))
    weights, _ = checked_broadcast(stored(postings.groupBy("number").agg(F.count("*").alias("df")).select(
        "number", F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1))).alias("weight")), "weights"))
    impacts = postings.join(weights, "number").select(
        "number", "row", impact(F.col("weight"), F.col("tf"), F.col("n"), documents, max(length, 1)).alias("impact"))
    ordered = impacts.where("impact > 0").repartition("row").sortWithinPartitions(F.desc("impact"))
    return stored(ordered, "impacts"), parts[0].select("row", "doc_id")


def best_matches(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs (doc_id, text)`` that match each row of ``items (item_id, text)`` best.

    Postings are read from the largest impact down, in rounds. What an item's documents have gathered so far is
    the lower end of their scores; the upper end adds, for each term not met yet, the largest impact still unread.
    An item needs no new documents once the unread impacts together stay below its k-th lower end. From then on
    only documents whose upper end reaches that score are followed, to the end of the lists, where their scores are exact.

    Returns item_id, rank, doc_id and score, for scores above 0. Equal scores rank by doc_id, null ids first.
    Null and empty texts match nothing. Repeated rows of either table count as rows of their own. Texts are read
    whole, whatever their length. An empty table on either side gives an empty result.
    """
    wanted = stored(item_terms(items), "item_terms")
    numbered = stored(wanted.select("term").distinct().select("term", F.monotonically_increasing_id().alias("number")), "terms")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    impacts, ids = impact_postings(docs, numbered)
    ranges = impacts.groupBy("number").agg(F.max("impact").alias("most"), F.min("impact").alias("least"))
    lists = stored(wanted.join(numbered, "term").join(ranges, "number").select(
        "item", "item_id", "number", "most", "least"), "lists")
    scores = exact_scores(impacts, lists, k).join(ids, "row")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("low"), "doc_id", "row"))
    best = scores.withColumn("rank", place).where(F.col("rank") <= k)
    return best.join(lists.select("item", "item_id").distinct(), "item").select(
        "item_id", "rank", "doc_id", F.col("low").alias("score"))


def exact_scores(impacts: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """``(item, row, low)``: the exact scores of all rows that may be among the ``k`` best of an item.

    ``met`` counts the terms of the item that a row has shown so far. Every other term adds at most what its
    list still holds, which is below ``bound`` in every list.
    """
    nothing = F.lit(0).cast("long")
    state = impacts.select(nothing.alias("item"), "row", F.col("impact").alias("low"), nothing.alias("met")).limit(0)
    closed = lists.select("item").limit(0)
    wanted, _ = checked_broadcast(lists.select("item", "number"))
    last, read_on = (lists.agg(F.max("most")).first()[0] or 0) + 1, True
    while last > 1:
        bound = max(last // STEP, 1) if read_on else 1
        band = impacts.where((F.col("impact") < last) & (F.col("impact") >= bound))
        opened, _ = checked_broadcast(lists.join(closed, "item", "left_anti").select("item", "number"))
        followed, _ = checked_broadcast(state.join(closed, "item", "left_semi").select("item", "row"))
        reads = band.join(opened, "number").select("item", "row", "impact").unionByName(
            band.join(followed, "row").join(wanted, ["item", "number"], "left_semi").select("item", "row", "impact"))
        reads = reads.select("item", "row", F.col("impact").alias("low"), F.lit(1).cast("long").alias("met"))
        seen = stored(state.unionByName(reads).groupBy("item", "row").agg(
            F.sum("low").alias("low"), F.sum("met").alias("met")), "seen")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("low"), "row"))
        kth = seen.withColumn("place", place).where(F.col("place") == k).select("item", F.col("low").alias("kth"))
        left = F.least(F.lit(bound - 1), "most")
        limits = stored(lists.groupBy("item").agg(
            F.sum(left).alias("any"), F.sum(F.when(F.col("least") < bound, left).otherwise(0)).alias("unread")).join(
            kth, "item", "left").withColumn("kth", F.coalesce("kth", F.lit(0))), "limits")
        closed = limits.where((F.col("unread") < F.col("kth")) | (F.col("unread") == 0)).select("item")
        high = F.col("low") + F.least("unread", F.col("any") - F.col("met") * (bound - 1))
        state = stored(seen.join(checked_broadcast(limits)[0], "item").where(high >= F.col("kth")).select(
            "item", "row", "low", "met"), "state")
        last = bound
        # Once every item is closed and the followed rows hardly get fewer, the rest of the lists is read at once.
        read_on = closed.count() < limits.count() or 2 * state.count() < seen.count()
    return state
