"""Quality rules: per-document counts and lines that too many documents of one host share."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import packed, text_key
from loadcast.operators.joins import checked_broadcast, matched
from loadcast.session import checkpointed

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "line_hashes array<long>, line_words array<int>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return sum(covered)


def measure(text: str | None) -> tuple:
    """The counts of one text and, per line, the hash of its normalised form and its number of words.

    Normalised means lower case, single spaces and every digit as 0.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    seen: set[bytes] = set()
    repeated = 0
    for line in data.split(b"\n"):
        if line in seen and line.split():
            repeated += 1
        seen.add(line)
    lines = [line.split() for line in text.lower().encode().translate(DIGITS_AS_ZERO).split(b"\n")]
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(parts)) for parts in lines], np.uint64).view(np.int64)
    return (len(words), len(text) - sum(data.count(c) for c in WHITE_SPACE), sum(data.count(c) for c in SYMBOLS),
            repeated, repeated_words(words), hashes, [len(parts) for parts in lines])


def quality_verdicts(docs: DataFrame, min_documents: int = 5, max_share: float = 0.01,
                     max_removed: float = 0.7) -> DataFrame:
    """Judge every row of ``docs (doc_id, text, source)`` by its own counts and by its host's common lines.

    A line is too common when more distinct texts of the same source hold it than ``max_share`` of that
    source's distinct texts, at every size. ``min_documents`` only keeps chance repeats in small sources. Exact copies count once, so a copied
    document is not mistaken for a page template. A document is depleted when such lines make up more
    than ``max_removed`` of its words.

    Returns doc_id, source, text_hash, the counts, base_failed, n_removed_words, removed_lines (their
    indices in the text) and kept. A null text has no words and fails; null sources form
    one host; repeated rows give repeated verdicts; an empty table gives an empty result.
    """
    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pd.DataFrame([measure(t) for t in texts], columns=names)

    described = checkpointed(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", text_key().alias("text_hash"),
        measures("text").alias("m")).select("row", "doc_id", "source", "text_hash", "m.*"))
    host_size = described.select("source", "text_hash").distinct().groupBy("source").agg(F.count("*").alias("texts"))
    lines = described.select(
        "row", "source", "text_hash", F.posexplode(F.arrays_zip("line_hashes", "line_words")).alias("pos", "line"),
    ).select("row", "source", "text_hash", "pos", F.col("line.line_hashes").alias("hash"),
             F.col("line.line_words").alias("words")).where("words > 0")
    shared = (lines.select("source", "hash", "text_hash").distinct().groupBy("source", "hash")
              .agg(F.count("*").alias("texts")).where(F.col("texts") > min_documents))
    common = (matched(shared, host_size.withColumnRenamed("texts", "all_texts"), "source")
              .where(F.col("texts") > max_share * F.col("all_texts")).select("source", "hash"))
    common, _ = checked_broadcast(checkpointed(common))
    removed = (matched(lines, common, "source", "hash", how="left_semi").groupBy("row")
               .agg(F.sum("words").alias("n_removed_words"), F.sort_array(F.collect_list("pos")).alias("removed_lines")))
    judged = described.drop("line_hashes", "line_words").join(removed, "row", "left").drop("row")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    gone = F.coalesce("n_removed_words", F.lit(0))
    return judged.withColumns({
        "n_removed_words": gone, "base_failed": base_failed,
        "kept": ~base_failed & (gone <= max_removed * F.col("n_words"))})


def apply_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The kept rows of ``docs`` without their too common lines; columns as in ``docs``, n_chars updated."""
    kept = verdicts.where("kept").select("doc_id", "source", "text_hash", "removed_lines").dropDuplicates(
        ["doc_id", "source", "text_hash"])
    rows = docs.select(packed(docs), "doc_id", "source", text_key().alias("text_hash"))
    joined = matched(rows, kept, "doc_id", "source", "text_hash").select("_doc", "removed_lines")
    lines = F.split(F.col("_doc.text"), "\n", -1)
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("removed_lines", i)), "\n")
    text = F.when(F.col("removed_lines").isNull(), F.col("_doc.text")).otherwise(left)
    out = {"text": text, "n_chars": F.when(F.col("removed_lines").isNull(), F.col("_doc.n_chars")).otherwise(
        F.length(text).cast("long"))} if "n_chars" in docs.columns else {"text": text}
    return joined.select(*[out.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])
