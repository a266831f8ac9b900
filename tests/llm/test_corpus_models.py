"""Phrases, ranked search and text scores against plain Python over small random corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadcast.llm import impact_search, jobs, katz, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, n long, score string, rank string"


def random_texts(seed: int, n: int) -> list[tuple]:
    """Made-up texts of frequent and rare words, with copies, signs, tabs, umlauts and missing values."""
    rng = random.Random(seed)
    words = ["of", "The", "house", "Ärger", "x1", "naïve", "river", "old", "\x1fodd", "it's"]
    out = []
    for i in range(n):
        text = "".join(rng.choices(words, [40, 30, 9, 7, 5, 4, 2, 1, 1, 1])[0] + rng.choice("     \t.,\n") for _ in range(rng.randrange(60)))
        out.append((i, rng.choice([text, out[-1][1] if out else text, text, None, ""]), rng.choice(["en", "en", "de", None]), 1, "s", "r"))
    return out + [(n, "of the house " * 3000, "en", 1, "s", "r"), (None, "of the old river", "en", 1, "s", "r"), out[0]]


def collocations_in(rows: list[tuple], least: int) -> list[tuple]:
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                   if 100 * b >= 80 * often[q[i:i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked), 1)]
    return sorted(out)


@pytest.mark.parametrize("one_in,least", [(2, 1), (3, 6), (1, 1)])
def test_collocations_are_exact_whatever_the_sample_proposes(spark, monkeypatch, one_in, least):
    rows = random_texts(5, 400)
    whole = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, count: whole(docs, count, one_in, least))
    got = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), min_count=8).collect()
    assert sorted(map(tuple, got)) == collocations_in(rows, 8)


@pytest.mark.parametrize("terms_per_scan", [500_000, 4])
def test_search_finds_the_best_documents_exactly(spark, monkeypatch, terms_per_scan):
    monkeypatch.setattr(impact_search, "TERMS_PER_SCAN", terms_per_scan)
    rows = [r for r in random_texts(7, 300) if r[0] is not None][:-1]
    items = [(1, "the OLD river, of naïve people"), (2, "ärger"), (3, None), (4, "nothing here"), (5, "of of the the")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = {r[0]: Counter(word.findall((r[1] or "").translate(LOWER))) for r in rows}
    held = {i: c for i, c in held.items() if c}
    df, length = Counter(w for c in held.values() for w in c), sum(c.total() for c in held.values())
    want = []
    for item, text in items:
        scores = []
        for i, c in held.items():
            m = 10 + 90 * c.total() * len(held) // length
            weight = lambda w: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in set(word.findall((text or "").translate(LOWER))) & set(c))
            scores += [(-score, i)] if score > 0 else []
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    got = impact_search.best_matches(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_text_scores_follow_a_normalised_backoff_model(spark, monkeypatch):
    monkeypatch.setattr(katz, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(katz, "PARTITION_TOKENS", 3_000)
    rows = random_texts(9, 300)[:-2]
    texts = [(i, i % 5 != 0, re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]) for i, text, *_ in rows]
    one, two = Counter(), Counter()
    for _, learnt, words in texts:
        if learnt:
            one.update(words)
            two.update(zip([None, *words], words))

    def left(counts):
        of, out = Counter(counts.values()), {}
        for c in range(1, 6):
            estimate = (c + 1) * of[c + 1] / of[c] if of[c] else 0
            out[c] = c - estimate if 0 < estimate < c else 0.5
        return lambda c: out[min(c, 5)]

    left1, left2, total = left(one), left(two), one.total()
    unknown = sum(left1(c) for c in one.values()) / total
    alone = lambda w: (one[w] - left1(one[w])) / total if one[w] else unknown
    freed, lower = Counter(), Counter()
    for (h, w), c in two.items():
        freed[h] += left2(c)
        lower[h] += alone(w)

    def chance(h, w):
        if two[h, w]:
            return (two[h, w] - left2(two[h, w])) / one[h]
        return alone(w) * (freed[h] / one[h] / (1 - lower[h]) if one[h] else 1)

    assert all(sum(chance(h, w) for w in one) + chance(h, "never seen") == pytest.approx(1) for h in one)
    got = {r["doc_id"]: r for r in katz.score_texts(spark.createDataFrame(rows, DOCS).repartition(2), "doc_id % 5 != 0").collect()}
    for i, learnt, words in texts:
        r = got[i]
        assert (r["training"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (learnt, len(words), sum(one[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((one[w] + 1) / (total + len(one) + 1)) for w in words))
        assert r["score"] == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([None, *words], words)))


def test_odd_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None, None, 1, "s", "r"), (None, None, None, None, None, None), (1, None, None, 1, "s", "r")], DOCS)
    items = spark.createDataFrame([(None, "of the"), (1, None)], "item_id long, text string")
    for docs in (odd, odd.limit(0)):
        assert phrases.collocations(docs).collect() == []
        assert impact_search.best_matches(docs, items).collect() == impact_search.best_matches(docs, items.limit(0)).collect() == []
        assert katz.score_texts(docs).count() == docs.count()


def test_jobs_return_their_columns(spark, small_root):
    assert jobs.collocations(spark, small_root).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = jobs.ranked_search(spark, small_root)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() > 0
    scores = jobs.text_scores(spark, small_root)
    assert scores.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    sums = scores.where("held_out").agg({"score": "sum", "base_score": "sum"}).first()
    assert sums["sum(score)"] > sums["sum(base_score)"]


def test_chunks_of_texts_are_read_one_at_a_time(spark, monkeypatch):
    kept, stored = {}, katz.stored

    def keep(df, name, *args, **options):
        kept[name] = stored(df, name, *args, **options)
        return kept[name]

    monkeypatch.setattr(katz, "stored", keep)
    # made-up texts of a chunk's size, with few words
    docs = spark.range(3).coalesce(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x" * 1000 + " "), 8500).alias("text"))
    assert {r["n_tokens"] for r in katz.score_texts(docs).collect()} == {8501}
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in kept["chunks"].inputFiles()]
    assert [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups) if m.num_rows] == [1, 1, 1]
