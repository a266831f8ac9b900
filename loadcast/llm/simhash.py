"""Near-duplicate documents by SimHash, found with balls of half the radius around each fingerprint."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.common import packed, text_key
from loadcast.llm.components import connected_components
from loadcast.operators.joins import matched
from loadcast.session import checkpointed

SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``.

    Bit i of all eight bytes is counted at once in byte-wide lanes, in runs of 255 hashes so that no
    lane overflows.
    """
    out = 0
    runs = np.arange(0, len(hashes), 255)
    for i in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(i)) & LOW_BITS, runs)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << (8 * int(byte) + i)
    return out


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash over the XXH64 hashes of all word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:len(words) - width].tolist()]
    stops = (ends[width - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` of every row, the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return docs.select("doc_id", text_key().alias("text_hash"), simhash("text").alias("fingerprint"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Each fingerprint emits itself and every variant within half of ``max_bits`` flipped bits. Two
    fingerprints within the full distance share a variant, and all that share one are within that
    distance of each other. So a variant's fingerprints, at most as many as a ball holds, are linked to
    their smallest member instead of pairwise.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that half of it is a whole number of bits")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - 2 ** 64 if m >= 2 ** 63 else m) for m in flips])
    variants = prints.select("fingerprint", F.explode(F.transform(masks, lambda m: m.bitwiseXOR(F.col("fingerprint"))))
                             .alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (variants.select(F.col("fingerprint").alias("a"), smallest.alias("b")).where("a != b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` whose fingerprints are linked by at most ``max_bits`` bits.

    Returns doc_id, text_hash, fingerprint (16 hex digits), component_id (the smallest doc_id that links
    reach) and first_text_hash (of that document). Texts without words, null ones included, have
    fingerprint zero and are linked like any other. Rows without a doc_id take part, but never name a
    group unless it has no other rows (component_id is then null). An empty table gives an empty result.
    """
    rows = checkpointed(fingerprints(docs, shingle_words))
    distinct = rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    classes = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = classes.groupBy("root").agg(F.min("first").alias("first"))
    named = classes.drop("first").join(first, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_text_hash"))
    return rows.join(named, "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "first_text_hash")


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The row of ``docs`` that names each group, once even if that row is repeated; columns as in ``docs``."""
    first = groups.select(F.col("component_id").alias("doc_id"), F.col("first_text_hash").alias("text_hash")).distinct()
    rows = docs.select(packed(docs), "doc_id", text_key().alias("text_hash"))
    kept = matched(rows, first, "doc_id", "text_hash", how="left_semi")
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("text_hash"))
    return kept.withColumn("_turn", turn).where("_turn = 1").select("_doc.*")
