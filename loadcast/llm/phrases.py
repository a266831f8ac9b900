"""Frequent phrases of a corpus, found on a sample and counted exactly over all texts, and their cohesion."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loadcast.llm.common import stored
from loadcast.llm.hashing import END, MIX, WordHashes, mixed

MAX_WORDS = 4
#: Text handled at once by a task, in bytes; a longer text is handled alone.
CHUNK_BYTES = 4 << 20
BATCH_ROWS = 100_000
#: The phrases known to be frequent are marked in a map of 2 ** MAP_BITS bits, whatever their number.
MAP_BITS = 27
SEGMENT_BITS = 19
#: A-Z become lower case, the signs that end a piece become END, and tabs spaces.
TEXT_BYTES = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b
                   for b in range(256))
COUNTS = "lang string, phrase string, n long"


class Chunk:
    """The words of several texts in a row, with the hash of every phrase of up to ``MAX_WORDS`` words.

    A phrase's hash depends on the language, so that languages are counted apart. ``whole[k - 1]`` tells where a
    phrase of k words lies within one piece of a text.
    """

    def __init__(self, texts: list[bytes | None], langs: list[str], hashes: WordHashes):
        self.tokens: list[bytes] = []
        sizes = []
        for text in texts:
            found = (text or b"").translate(TEXT_BYTES).replace(END, b" " + END + b" ").split()
            self.tokens += found
            self.tokens.append(END)
            sizes.append(len(found) + 1)
        self.names = sorted(set(langs))
        code = {lang: i for i, lang in enumerate(self.names)}
        self.lang = np.repeat([code[lang] for lang in langs], sizes) if langs else np.zeros(0, int)
        words = hashes.of(self.tokens)
        seeds = hashes.of([lang.encode() for lang in self.names])
        inside = words != np.uint64(hashes[END])
        self.whole, self.keys = [inside], [mixed(seeds[self.lang] ^ (words * MIX))] if langs else [words]
        for k in range(1, MAX_WORDS):
            self.whole.append(self.whole[-1][:-1] & inside[k:])
            self.keys.append(mixed(self.keys[-1][:-1] + words[k:]))

    @cached_property
    def text(self) -> tuple[bytes, np.ndarray]:
        """All words joined by single spaces, and where each begins. The words themselves are then given up."""
        tokens, self.tokens = self.tokens, []
        return b" ".join(tokens), np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1)])

    def counts(self, chosen: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
        """``(lang, phrase, n)`` of the phrases of k words that start at the ``chosen`` places."""
        places = np.flatnonzero(chosen)
        order = np.argsort(self.keys[k - 1][places])
        keys = self.keys[k - 1][places[order]]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
        n = np.diff(np.append(first, len(keys)))
        places = places[order[first]]
        for part in range(0, len(places), BATCH_ROWS):
            at = places[part:part + BATCH_ROWS]
            text, start = self.text
            phrases = [text[a:b] for a, b in zip(start[at].tolist(), (start[at + k] - 1).tolist())]
            yield counts_of(pa.DictionaryArray.from_arrays(self.lang[at], self.names).cast(pa.string()), phrases, n[part:part + BATCH_ROWS])


def counts_of(langs: pa.Array, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """The texts of ``batches (text, lang)`` in chunks of bounded size."""
    hashes = WordHashes()
    for batch in batches:
        texts, langs, size = [], [], 0
        for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang").to_pylist()):
            texts.append(text.as_py())
            langs.append("und" if lang is None else lang)
            size += len(texts[-1] or b"")
            if size >= CHUNK_BYTES:
                yield Chunk(texts, langs, hashes)
                texts, langs, size = [], [], 0
        yield Chunk(texts, langs, hashes)


def marked(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their bit set in the map."""
    at = keys >> np.uint64(64 - MAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_map(keys: DataFrame) -> np.ndarray:
    """The map with the bits of all hashes in ``keys (key)`` set. Its size is fixed, and only it reaches the driver."""
    def packed(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << SEGMENT_BITS, bool)
        bits[table.column("place").to_numpy()] = True
        return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    place = F.shiftrightunsigned("key", 64 - MAP_BITS)
    places = keys.select(place.alias("place")).distinct().select(
        F.shiftright("place", SEGMENT_BITS).alias("segment"), F.col("place").bitwiseAND((1 << SEGMENT_BITS) - 1).alias("place"))
    out = np.zeros((1 << MAP_BITS - SEGMENT_BITS, 1 << SEGMENT_BITS - 3), np.uint8)
    for r in places.groupBy("segment").applyInArrow(packed, "segment long, bits binary").toLocalIterator():
        out[r["segment"]] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def shared(spark: SparkSession, bits: np.ndarray) -> Broadcast:
    """The map for all executors, compressed, so that its size follows the number of marks."""
    return spark.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1))


def unpacked(bits: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits.value), np.uint8)


def sampled_keys(docs: DataFrame, one_in: int, least: int) -> DataFrame:
    """Hashes of the phrases, short of the longest size, that occur ``least`` times or more in one of ``one_in`` rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for k in range(MAX_WORDS - 1):
                keys, n = np.unique(chunk.keys[k][chunk.whole[k]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], ["key", "n"])

    part = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_in)) == 0).select("text", "lang")
    return part.mapInArrow(counted, "key long, n int").repartition("key").groupBy("key").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least).select("key")


def counted_phrases(docs: DataFrame, known: Broadcast, before: Broadcast | None = None) -> DataFrame:
    """Exact counts of the phrases whose two parts, one word shorter, are both marked in ``known``.

    These are the proposed phrases and their negative border: the shortest ones that were not proposed. Single words
    are all counted. The number of all words is given as the count of the empty phrase.

    With ``before``, the map of an earlier pass, phrases counted in that pass are left out, and what is counted now
    may be a part as well, whether it turns out to be frequent or not. So one such pass reaches every size.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, old_marks = unpacked(known), before and unpacked(before)
        for chunk in chunks(batches):
            if before is None:
                totals = np.bincount(chunk.lang[chunk.whole[0]], minlength=len(chunk.names))
                yield counts_of(pa.array(chunk.names, pa.string()), [b""] * len(totals), totals)
                yield from chunk.counts(chunk.whole[0], 1)
            chosen = np.zeros(len(chunk.lang), bool)
            for k in range(2, MAX_WORDS + 1):
                held = marked(chunk.keys[k - 2], marks)
                if before is not None:
                    held |= chosen
                    done = marked(chunk.keys[k - 2], old_marks)
                chosen = chunk.whole[k - 1] & held[:-1] & held[1:]
                if before is not None:
                    chosen &= ~(done[:-1] & done[1:])
                yield from chunk.counts(chosen, k)

    # Dealt out before they are summed: the chunks have combined what they can, and a second attempt on the same side of the
    # shuffle would only fill memory with phrases that occur once.
    return docs.select("text", "lang").mapInArrow(counted, COUNTS).repartition("lang", "phrase").groupBy(
        "lang", "phrase").agg(F.sum("n").alias("n"))


def unmarked_keys(found: DataFrame, known: Broadcast) -> DataFrame:
    """The hashes of those phrases of ``found`` that longer ones can extend and that ``known`` does not mark."""
    def missed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = unpacked(known)
        for chunk in chunks(batches):
            ends = np.flatnonzero(~chunk.whole[0])
            starts = np.concatenate([[0], ends[:-1] + 1])[:len(ends)]
            keys = np.concatenate([chunk.keys[k - 1][starts[ends - starts == k]] for k in range(1, MAX_WORDS)])
            keys = keys[~marked(keys, marks)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return found.where(F.col("size").between(1, MAX_WORDS - 1)).select(F.col("phrase").alias("text"), "lang").mapInArrow(
        missed, "key long")


def frequent_phrases(docs: DataFrame, min_count: int = 30, one_in: int = 8, least: int = 2) -> DataFrame:
    """``(lang, phrase, n, size)``: exact counts of all phrases of up to four words with ``min_count`` occurrences.

    The empty phrase has the number of all words.

    One of ``one_in`` rows proposes the phrases it holds ``least`` times. A pass over all texts counts these and
    their negative border. Where a phrase of the border proves frequent, longer ones may have been missed, and another
    pass counts all that these finds make possible, which closes the search: every frequent phrase has frequent parts. The
    sample decides only how much is counted in which pass, never the result.
    """
    bits = bit_map(sampled_keys(docs, one_in, least))
    known = shared(docs.sparkSession, bits)

    def frequent(counts: DataFrame) -> DataFrame:
        size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
        return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")).withColumn("size", size), "phrases")

    found = frequent(counted_phrases(docs, known))
    missed = stored(unmarked_keys(found, known), "missed")
    if missed.isEmpty():
        return found
    more = shared(docs.sparkSession, bits | bit_map(missed))
    return found.unionByName(frequent(counted_phrases(docs, more, known)))


def collocations(docs: DataFrame, min_count: int = 30, best: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The phrases of each language in ``docs (doc_id, text, lang)`` whose words hold together most.

    A phrase of two to four words within one piece of a text is cut where it holds least: with a occurrences of
    the phrase, l of the first part and r of the rest, its score is floor(2,000,000 a / (l + r)). A phrase is
    dropped if some longer frequent one that holds it has ``covered_percent`` of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null text has no words, a null
    lang counts as ``und``, repeated rows count each time, texts count whole at any length, and an empty table
    gives an empty result.
    """
    found = stored(frequent_phrases(docs, min_count), "frequent")
    parts = found.where(f"size between 1 and {MAX_WORDS - 1}").select("lang", "phrase", "n")
    phrases = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("head"),
        F.array_join(F.expr("slice(words, cut + 1, 4)"), " ").alias("tail"))
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    weakest = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("c")).select("lang", "phrase", "a", "c.l", "c.r", "c.score")
    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> "
                   "array_join(slice(words, i, k), ' '))))")
    covers = phrases.where("size > 2").select("lang", F.col("a").alias("most"), F.explode(inner).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("most").alias("most"))
    kept = weakest.join(covers, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.lit(100).cast("decimal(3, 0)") * F.col("most") < F.lit(covered_percent) * F.col("a")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = found.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
