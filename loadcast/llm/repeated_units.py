"""Passages that repeat anywhere in the corpus, found by hashing sentences of lines."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import packed, text_key
from loadcast.operators.joins import matched
from loadcast.session import checkpointed

#: Where a unit ends: at a line break and before a capitalised word, so that a passage pasted into the middle of a sentence is cut out too.
BREAK = re.compile(r"\n\s*|[ ]+(?=[A-ZÀ-ÖØ-Þ])")
UNITS = "doc_id long, text_hash long, pos int, digest binary, again boolean, start int, stop int, words int"
PASSAGES = "array<struct<start: int, stop: int>>"
LAST = 2 ** 63 - 1


def units(text: str | None) -> list[tuple[int, bytes, bool, int, int, int]]:
    """``(pos, digest, again, start, stop, words)`` of each unit; ``again`` marks one met before in this text.

    Case, spacing and punctuation at the end of a unit don't count.
    """
    text = text or ""
    breaks = [m.span() for m in BREAK.finditer(text)]
    starts, stops = [0, *(b for _, b in breaks)], [*(a for a, _ in breaks), len(text)]
    out, seen = [], set()
    for start, stop in zip(starts, stops):
        words = text[start:stop].lower().split()
        if words:
            digest = xxhash.xxh3_128_digest(" ".join(words).rstrip(".,;:!?").encode())
            out.append((len(out), digest, digest in seen, start, stop, len(words)))
            seen.add(digest)
    return out


def unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The units of each text, passed on in small batches so that long texts don't add up."""
    kinds = [pa.int32(), pa.binary(), pa.bool_(), pa.int32(), pa.int32(), pa.int32()]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            found = [units(t) for t in part.column("text").to_pylist()]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(us) for us in found]))
            columns = zip(*(u for us in found for u in us)) if len(owner) else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(owner), part.column("text_hash").take(owner),
                 *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "text_hash", "pos", "digest", "again", "start", "stop", "words"])


def runs(lost: list[dict], min_words: int) -> list[dict]:
    """Join neighbouring units to passages and keep those of at least ``min_words`` words."""
    out: list[dict] = []
    for u in sorted(lost, key=lambda u: u["pos"]):
        if out and u["pos"] == out[-1]["pos"]:
            continue
        if out and u["pos"] == out[-1]["pos"] + 1:
            out[-1] |= {"pos": u["pos"], "stop": u["stop"], "words": out[-1]["words"] + u["words"]}
        else:
            out.append(dict(u))
    return [{"start": r["start"], "stop": r["stop"]} for r in out if r["words"] >= min_words]


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """The passages of ``docs (doc_id, text)`` to remove: ``doc_id, text_hash, passages``.

    Equal units keep their occurrence in the document of the lowest doc_id, there the first, and lose the
    others. Neighbouring lost units make up a passage (start, stop: code points, end exclusive). Passages
    under ``min_words`` words stay, because short sentences recur by chance. Null and empty texts have no
    units. Rows without doc_id rank last and count as one document, as do rows that share a doc_id.
    """
    @F.udf(PASSAGES)
    def joined(lost):
        return runs([u.asDict() for u in lost], min_words)

    found = docs.select("doc_id", text_key().alias("text_hash"), "text").mapInArrow(unit_rows, UNITS)
    rank = F.coalesce("doc_id", F.lit(LAST))
    # Stored, so that both sides of the join are plain shuffles and adaptive execution can split a frequent digest.
    repeated = checkpointed(found.groupBy("digest").agg(F.count("*").alias("n"), F.min(rank).alias("first"))
                            .where("n > 1").select("digest", "first"))
    lost = found.join(repeated, "digest").where(F.col("again") | (rank != F.col("first")))
    per_text = lost.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("pos", "start", "stop", "words")).alias("lost"))
    return per_text.select("doc_id", "text_hash", joined("lost").alias("passages")).where(F.size("passages") > 0)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages cut out of ``text``; ``removed`` lists their places in the original text."""
    @F.udf("string")
    def cut(text, spans):
        if not spans:
            return text
        edges = [0, *(x for s in spans for x in (s["start"], s["stop"])), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))

    rows = docs.drop("removed").select(packed(docs.drop("removed")), "doc_id", text_key().alias("text_hash"))
    joined = matched(rows, passages, "doc_id", "text_hash", how="left").select("_doc", "passages")
    text = F.when(F.col("passages").isNull(), F.col("_doc.text")).otherwise(cut("_doc.text", "passages"))
    columns = [text.alias(c) if c == "text" else F.col(f"_doc.`{c}`").alias(c) for c in docs.columns if c != "removed"]
    return joined.select(*columns, F.coalesce("passages", F.array().cast(PASSAGES)).alias("removed"))
