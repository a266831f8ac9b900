"""A Katz backoff model of word pairs, learnt from a corpus of any size and applied to each of its texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.common import stored
from loadcast.llm.hashing import END, MIX, WordHashes, mixed

#: Texts are handled in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 8 << 20
#: About how many tokens' n-grams one partition of the count table answers for.
PARTITION_TOKENS = 1_000_000
#: Up to this count Good-Turing estimates come from the counts of counts.
LAST_COUNT = 5
LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

CHUNKS = ("chunk long, doc_id array<long>, training array<boolean>, sizes array<int>, words array<long>, tokens array<int>")
ASKED = "part int, chunk long, keys array<long>, n array<int>"
ANSWERED = "part int, chunk long, n array<long>, first array<boolean>, seen array<long>"
SCORED = ("kind string, chunk long, place int, doc_id long, training boolean, n_tokens long, n_known long, "
          "base_score double, score double, word long, times long, freed double, lower double")


def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts as chunks: the hashes of the chunk's distinct words, and every token as a number among them."""
    hashes, base, done = WordHashes(), TaskContext.get().partitionId() << 32, 0

    def chunk(ids, training, sizes, words):
        known, tokens = np.unique(hashes.of(words), return_inverse=True)
        values = [base + done, ids, training, sizes, known.view(np.int64), tokens.astype(np.int32)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)],
                                          ["chunk", "doc_id", "training", "sizes", "words", "tokens"])

    ids, training, sizes, words, size = [], [], [], [], 0
    for batch in batches:
        for doc_id, learnt, text in zip(batch.column("doc_id").to_pylist(), batch.column("training").to_pylist(),
                                        batch.column("text").cast(pa.binary())):
            text = text.as_py() or b""
            found = text.translate(LOWER_CASE).split()
            words += found
            words.append(END)
            ids.append(doc_id)
            training.append(learnt)
            sizes.append(len(found) + 1)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield chunk(ids, training, sizes, words)
                ids, training, sizes, words, size, done = [], [], [], [], 0, done + 1
    if ids:
        yield chunk(ids, training, sizes, words)


class Grams:
    """The distinct words and word pairs of a chunk, in the order in which the count table is asked for them.

    A text's first token follows the end of the text before. So ends are histories too, each as often as it is a token.
    ``order`` sorts the keys of all words, then of all pairs; the lowest bit of a key tells pairs from words.
    """

    def __init__(self, row: dict):
        self.words = np.asarray(row["words"], np.int64).view(np.uint64)
        self.tokens = np.asarray(row["tokens"], np.int64)
        self.sizes = np.asarray(row["sizes"], np.int64)
        self.training = np.asarray(row["training"], bool)
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        pairs, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.after = np.divmod(pairs, len(self.words))
        bit = np.uint64(1)
        keys = np.concatenate([mixed(self.words) & ~bit, mixed(self.words[self.before] * MIX + self.words[self.after]) | bit])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def learnt(self) -> np.ndarray:
        """How often each word and pair occurs in the texts to learn from, in the order of ``keys``."""
        weight = np.repeat(self.training, self.sizes).astype(float)
        n = np.concatenate([np.bincount(self.tokens, weight, len(self.words)), np.bincount(self.pair, weight, len(self.before))])
        return n[self.order].astype(np.int32)


def asking(parts: int):
    """Splits each chunk's keys by partition of the count table."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = row_of(batch, i)
                grams = Grams(row)
                n = grams.learnt()
                cuts = np.searchsorted(grams.keys, np.array([part * 2 ** 64 // parts for part in range(1, parts)], np.uint64))
                ends = np.concatenate([[0], cuts, [len(n)]]).astype(np.int32)
                held = np.flatnonzero(np.diff(ends)).astype(np.int32)
                ends = pa.array(np.append(ends[held], len(n)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), pa.array(np.full(len(held), row["chunk"])),
                     pa.ListArray.from_arrays(ends, pa.array(grams.keys.view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(n))], ["part", "chunk", "keys", "n"])
    return ask


def row_of(table: pa.RecordBatch | pa.Table, i: int) -> dict:
    """Row ``i``, with lists as arrays."""
    cells = {name: table.column(name)[i] for name in table.schema.names}
    return {name: cell.values.to_numpy(zero_copy_only=False) if pa.types.is_list(cell.type) and cell.is_valid else cell.as_py()
            for name, cell in cells.items()}


def answered(table: pa.Table) -> pa.Table:
    """Total counts of one partition's n-grams, for each chunk that asked and in its order.

    ``first`` marks one asking chunk per n-gram, so that each is summed up once later. One more row has what
    Good-Turing needs: per order the numbers of n-grams with counts of 1, 2 and so on, then of all, and their total.
    """
    rows = sorted((row_of(table, i) for i in range(table.num_rows)), key=lambda row: row["chunk"])
    keys, first, at = np.unique(np.concatenate([row["keys"] for row in rows]), return_index=True, return_inverse=True)
    n = np.bincount(at, np.concatenate([row["n"] for row in rows])).astype(np.int64)
    mark = np.zeros(len(at), bool)
    mark[first] = True
    ends = np.cumsum([0] + [len(row["keys"]) for row in rows])
    cut = lambda values: [values[a:b] for a, b in zip(ends, ends[1:])]
    seen = np.concatenate([[*np.bincount(np.minimum(c, LAST_COUNT + 2), minlength=LAST_COUNT + 3)[1:LAST_COUNT + 2], len(c), c.sum()]
                           for c in (n[(keys & 1 == order) & (n > 0)] for order in (0, 1))])
    part = rows[0]["part"]
    return pa.table({
        "part": pa.array([part] * (len(rows) + 1), pa.int32()), "chunk": pa.array([row["chunk"] for row in rows] + [None], pa.int64()),
        "n": pa.array(cut(n[at]) + [None], pa.list_(pa.int64())), "first": pa.array(cut(mark) + [None], pa.list_(pa.bool_())),
        "seen": pa.array([None] * len(rows) + [seen], pa.list_(pa.int64()))})


class Discounts:
    """How much of each count is set aside for what was not seen.

    Good-Turing puts a count c at (c + 1) n[c+1] / n[c]. Where that does not lie between 0 and c, as with few or
    copied texts, half an occurrence is set aside. Above ``LAST_COUNT`` the last discount goes on.
    """

    def __init__(self, seen: list[int]):
        *of, self.kinds, self.total = seen
        self.by_count = np.zeros(LAST_COUNT + 2)
        for c in range(1, LAST_COUNT + 1):
            estimate = (c + 1) * of[c] / of[c - 1] if of[c - 1] else 0
            self.by_count[c] = c - estimate if 0 < estimate < c else 0.5
        self.by_count[-1] = self.by_count[LAST_COUNT]
        few = sum(of[:LAST_COUNT])
        self.sum = float(np.dot(of[:LAST_COUNT], self.by_count[1:-1]) + (self.kinds - few) * self.by_count[-1])

    def __call__(self, n: np.ndarray) -> np.ndarray:
        return self.by_count[np.minimum(n, LAST_COUNT + 1)]


def scoring(words: Discounts, pairs: Discounts):
    """Scores the texts of a chunk from the counts that came back for it.

    Gives a row for each text, what each history sets aside and which probability its known successors have in the
    lower order (from the n-grams that fall to this chunk), and the histories whose backoff weight a text still needs.
    """
    def score(rows: pa.Table) -> pa.Table:
        chunk, answers = rows.filter(pc.is_valid(rows["words"])), rows.filter(pc.is_null(rows["words"]))
        row = row_of(chunk, 0)
        grams = Grams(row)
        parts = sorted((row_of(answers, i) for i in range(answers.num_rows)), key=lambda answer: answer["part"])
        n, first = np.zeros(len(grams.order), np.int64), np.zeros(len(grams.order), bool)
        n[grams.order] = np.concatenate([answer["n"] for answer in parts])
        first[grams.order] = np.concatenate([answer["first"] for answer in parts])
        n, of_pair, first = n[:len(grams.words)], n[len(grams.words):], first[len(grams.words):]
        total = max(words.total, 1)
        lower = np.where(n > 0, n - words(n), words.sum or 1) / total
        history = n[grams.before]
        with np.errstate(divide="ignore", invalid="ignore"):
            log = np.where(of_pair > 0, np.log10((of_pair - pairs(of_pair)) / history), np.log10(lower[grams.after]))
        ends = np.cumsum(grams.sizes) - grams.sizes
        per_text = lambda values: np.add.reduceat(values, ends)
        base = np.log10((n + 1) / (words.total + words.kinds + 1))[grams.tokens]
        texts = pa.table({
            "place": np.arange(len(ends), dtype=np.int32), "doc_id": chunk.column("doc_id")[0].values, "training": grams.training,
            "n_tokens": grams.sizes, "n_known": per_text((n > 0)[grams.tokens].astype(np.int64)),
            "base_score": per_text(base), "score": per_text(log[grams.pair])})
        own = first & (of_pair > 0)
        sums = [np.bincount(grams.before[own], v[own], len(n)).astype(float) for v in (pairs(of_pair), lower[grams.after])]
        held = np.flatnonzero(sums[0])
        weights = pa.table({"word": grams.words[held].view(np.int64), "times": n[held], "freed": sums[0][held], "lower": sums[1][held]})
        open_ = np.flatnonzero(((of_pair == 0) & (history > 0))[grams.pair])
        text = np.repeat(np.arange(len(ends)), grams.sizes)[open_]
        needed, times = np.unique(text * len(n) + grams.before[grams.pair[open_]], return_counts=True)
        needs = pa.table({"place": (needed // len(n)).astype(np.int32), "word": grams.words[needed % len(n)].view(np.int64), "times": times})
        out = [t.append_column("kind", pa.array([kind] * t.num_rows, pa.string()))
               for kind, t in (("text", texts), ("history", weights), ("backoff", needs))]
        joined = pa.concat_tables(out, promote_options="default")
        return joined.append_column("chunk", pa.array(np.full(joined.num_rows, row["chunk"]))).select(
            [field.split()[0] for field in SCORED.split(", ")])
    return score


def score_texts(docs: DataFrame, training: str = "true") -> DataFrame:
    """The log10 probability of every text of ``docs (doc_id, text)`` under a model learnt from some of them.

    ``training`` is an SQL condition on the columns of ``docs``; where it is null a row is learnt from. Tokens are
    words in lower case and one end per text. A pair that was seen has its discounted count over that of its first
    word. Any other pair has the probability of its second word alone, times a backoff weight that makes each history's
    probabilities add up to 1. Words never learnt share what the known ones set aside, as one word.

    The n-grams are counted in a table partitioned by their hash. Each chunk of texts asks for each of its n-grams
    once, so frequent ones weigh no more than others, and the counts come back to the chunk.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score (of a word model with one added to each
    count) and score. A null or empty text has the end as its only token. Repeated rows are scored, and learnt from,
    each time. Texts count whole at any length, and an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(True)).alias("training"))
    chunks = stored(rows.mapInArrow(encoded, CHUNKS), "chunks", group_rows=1)
    tokens = chunks.agg(F.sum(F.size("tokens"))).first()[0] or 0
    parts = tokens // PARTITION_TOKENS + 1
    asked = chunks.mapInArrow(asking(parts), ASKED)
    # a chunk gets one answer from each part, so this many hold about as much as one chunk
    answers = stored(asked.groupBy("part").applyInArrow(answered, ANSWERED), "answers", group_rows=parts)
    sums = answers.where("seen is not null").select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col")).collect()
    seen = [n for _, n in sorted(map(tuple, sums))] or [0] * 2 * (LAST_COUNT + 3)
    words, pairs = Discounts(seen[:len(seen) // 2]), Discounts(seen[len(seen) // 2:])
    met = chunks.unionByName(answers.where("chunk is not null").drop("seen"), allowMissingColumns=True)
    scored = stored(met.groupBy("chunk").applyInArrow(scoring(words, pairs), SCORED), "scored")
    weights = scored.where("kind = 'history'").groupBy("word").agg(
        F.log10(F.sum("freed") / F.max("times") / (1 - F.sum("lower"))).alias("weight"))
    backoff = scored.where("kind = 'backoff'").select("chunk", "place", "word", "times").join(weights, "word").groupBy(
        "chunk", "place").agg(F.sum(F.col("times") * F.col("weight")).alias("backoff"))
    return scored.where("kind = 'text'").drop("word", "times").join(backoff, ["chunk", "place"], "left").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score",
        (F.col("score") + F.coalesce("backoff", F.lit(0.0))).alias("score"))
