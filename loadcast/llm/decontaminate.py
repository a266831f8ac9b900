"""Benchmark passages inside documents, found by the q-gram lemma and confirmed by banded alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the character q-grams.
Q = 12
#: Character edits allowed per character of a passage.
EDIT_RATE = 0.06
#: Characters of benchmark text that are indexed and broadcast at a time (about 40 bytes each).
BLOCK_CHARS = 2_000_000
SLOT_BITS = 22
PRIME = 0x9E3779B97F4A7C15
MATCHES = "array<struct<item_id: long, start: int, stop: int, edits: int>>"


def normalised(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every window of ``Q`` characters, put together from windows of 4."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    power = lambda n: np.uint64(pow(PRIME, n, 2 ** 64))
    one = codes.astype(np.uint64)
    two = one[:-1] * power(1) + one[1:]
    four = two[:-2] * power(2) + two[2:]
    whole = four[:-8] * power(8) + four[4:-4] * power(4) + four[8:]
    return whole ^ (whole >> np.uint64(29))


def align(item: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a part of ``region``, and where that part ends.

    The part may start anywhere within the first ``band`` characters, and only the ``band`` diagonals
    from there are filled in.
    """
    far = len(item) + band
    region = np.concatenate([region, np.zeros(max(0, far - len(region)), np.uint32)])
    steps, cost = np.arange(band), np.zeros(band, np.int64)
    for i, c in enumerate(item):
        row = cost + (region[i:i + band] != c)
        row[:-1] = np.minimum(row[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(row - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), len(item) + best


class PassageIndex:
    """The q-grams of a bounded block of passages."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float):
        self.ids = [i for i, _ in items]
        self.texts = [normalised(t) for _, t in items]
        self.codes = [code_points(t) for t in self.texts]
        grams = [qgrams(c) for c in self.codes]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        # The lemma needs at least one shared q-gram to say anything, which limits the edits of short passages.
        self.edits = np.minimum((edit_rate * sizes).astype(np.int64), np.maximum((sizes - Q) // Q, 0))
        self.needed = sizes - Q + 1 - Q * self.edits
        self.least = int(self.needed.min())
        owner = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        flat = np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        self.keys, first, self.counts = np.unique(flat[order], return_index=True, return_counts=True)
        self.first, self.owner, self.place = first, owner[order], place[order]
        self.slots = np.zeros(1 << SLOT_BITS, bool)
        self.slots[self.keys >> np.uint64(64 - SLOT_BITS)] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(item, first diagonal)`` of the bands that hold enough shared q-grams.

        A band spans two steps, each as wide as the edits can shift an alignment. Bands overlap by one
        step, so one of them holds all q-grams that a match within the edits keeps.
        """
        grams = qgrams(codes)
        at = np.flatnonzero(self.slots[grams >> np.uint64(64 - SLOT_BITS)])
        if len(at) < self.least:
            return
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        hit = self.keys[key] == grams[at]
        at, key = at[hit], key[hit]
        if len(at) < self.least:
            return
        counts = self.counts[key]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        posting = np.repeat(self.first[key], counts) + within
        item = self.owner[posting]
        diagonal = np.repeat(at, counts) - self.place[posting]
        # One number per hit: the item above 32 bits, the step of its diagonal below.
        steps, shared = np.unique((item << 32) + diagonal // (self.edits[item] + 1) + 2 ** 31, return_counts=True)
        follows = np.append(np.diff(steps) == 1, False)
        shared = shared + np.append(shared[1:], 0) * follows
        item = steps >> 32
        enough = shared >= self.needed[item]
        for i, step in zip(item[enough], (steps - (item << 32) - 2 ** 31)[enough]):
            yield int(i), int(step * (self.edits[i] + 1))

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, stop, edits)`` in the text as it was given; the best place per passage."""
        plain = normalised(text or "")
        codes = code_points(plain)
        best: dict[int, tuple[int, int, int]] = {}
        for i, diagonal in self.regions(codes):
            if i in best and best[i][0] == 0:
                continue
            item, budget = self.codes[i], int(self.edits[i])
            low, band = max(0, diagonal), 2 * (budget + 1) + min(0, diagonal)
            exact = plain.find(self.texts[i], low, max(0, diagonal) + len(item) + 2 * (budget + 1))
            if exact >= 0:
                best[i] = (0, exact, exact + len(item))
            elif band > 0 and budget:
                region = codes[low:low + len(item) + band]
                edits, stop = align(item, region, band)
                if edits <= budget and edits < best.get(i, (budget + 1,))[0]:
                    stop = min(stop, len(region))
                    _, back = align(item[::-1], region[:stop][::-1], budget + 1)
                    best[i] = (edits, low + max(0, stop - back), low + stop)
        if not best:
            return []
        places = source_places(text)
        return [(self.ids[i], places[a], places[b - 1] + 1, edits) for i, (edits, a, b) in sorted(best.items())]


def source_places(text: str) -> list[int]:
    """For each character of the normalised text, the place of the source character it comes from."""
    places: list[int] = []
    for m in re.finditer(r"\S+", text):
        if places:
            places.append(m.start() - 1)
        for i, c in enumerate(m.group(), m.start()):
            places += [i] * len(c.lower())
    return places


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages in blocks of about ``BLOCK_CHARS`` characters, each small enough to broadcast."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        if len(normalised(row["text"])) >= Q:  # so every block has q-grams
            block.append((row["item_id"], row["text"]))
            size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def matches_of(docs: DataFrame, items: list[tuple[int, str]], edit_rate: float):
    """A column function giving a text's matches with one block of passages."""
    index = docs.sparkSession.sparkContext.broadcast(PassageIndex(items, edit_rate))

    @F.pandas_udf(MATCHES)
    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "stop", "edits")
        return pd.Series([[dict(zip(names, m)) for m in index.value.matches(t)] for t in texts])

    return find


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every benchmark passage in every row of ``docs (doc_id, text)``: doc_id, item_id, start, stop, edits.

    A passage matches where ``edit_rate`` edits per character, spacing and case aside, turn it into a part
    of the text. start and stop are code points of the original text, end exclusive, at its best place.
    All of the benchmark is searched, one bounded block after the other. Passages that are null or have
    under 12 characters carry no evidence and are skipped. Null and empty texts match nothing; repeated
    rows give repeated matches; two equal passages both match.
    """
    found = None
    for items in benchmark_blocks(benchmark):
        part = docs.select("doc_id", F.explode(matches_of(docs, items, edit_rate)("text")).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, stop int, edits int")
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged."""
    for items in benchmark_blocks(benchmark):
        docs = docs.where(F.size(matches_of(docs, items, edit_rate)(docs["text"])) == 0)
    return docs
