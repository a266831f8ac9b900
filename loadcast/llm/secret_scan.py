"""Secrets in texts: known forms by pattern, and random strings by their poor fit to a token vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ANY_DIGIT = re.compile(r"[0-9]")
LETTERS = re.compile(r"[A-Za-z]+")
SIGNS = re.compile(r"[+/_=-]+")
#: Strings that may be random: 20 or more letters, digits and the signs of base64.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Random-looking strings that are no secrets: digests of the usual lengths, UUIDs and plain numbers.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NUMBER = re.compile(r"[0-9+/_=-]+")
#: The form of words in snake_case, kebab-case, camelCase or a path, with at most a number behind each.
IDENTIFIER = re.compile(r"(?:[A-Za-z]{3,}[0-9]{0,4}[+/_=-]*)+")
KINDS = ("assign", "access", "hex", "random")
#: How a byte-level vocabulary of this family splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs},
                             special_tokens={})


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, stop)`` of the assigned values, access keys and hexadecimal strings."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def made_of_words(s: str, tokenizer: tiktoken.Encoding, max_ratio: float) -> bool:
    """Whether ``s`` has the form of an identifier and its letters take few tokens, as those of words do.

    Random strings often have that form too. Of words between signs, all but one have a token free, so short ones pass.
    """
    if ANY_DIGIT.search(s) and not IDENTIFIER.fullmatch(s):
        return False
    runs = LETTERS.findall(s)
    tokens = sum(len(tokenizer.encode_ordinary(run)) for run in runs)
    return sum(map(len, runs)) >= max_ratio * (tokens + 1 - len(SIGNS.split(s.strip("+/_=-"))))


def random_spans(text: str, tokenizer: tiktoken.Encoding, max_ratio: float) -> list[tuple[int, int, int]]:
    """Strings that take more than one token per ``max_ratio`` characters, which language never does.

    Digests, UUIDs, numbers and identifiers made of words are passed over.
    """
    spans = []
    for m in CANDIDATE.finditer(text):
        s = m.group()
        if any(p.fullmatch(s) for p in (DIGEST, UUID, NUMBER)):
            continue
        if len(s) < max_ratio * len(tokenizer.encode_ordinary(s)) and not made_of_words(s, tokenizer, max_ratio):
            spans.append((m.start(), 3, m.end()))
    return spans


def beyond(added: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans of ``added`` that no span of ``known`` holds whole. Both are in order of start."""
    out, at, reach = [], 0, 0
    for span in added:
        while at < len(known) and known[at][0] <= span[0]:
            reach = max(reach, known[at][2])
            at += 1
        if reach < span[2]:
            out.append(span)
    return out


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for start, kind, stop in spans)


def find_secrets(spark: SparkSession, docs: DataFrame, vocabulary: str | None = None, max_ratio: float = 2.2) -> DataFrame:
    """``(doc_id, known, spans)`` per row of ``docs (doc_id, text)``.

    ``known`` holds what patterns find, ``spans`` also the random strings that reach beyond these, as kind:start:stop in order of
    start (code points, end exclusive). A null or empty text has none; repeated rows give repeated results.
    ``vocabulary`` is a tiktoken rank file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    The Spark driver reads it and broadcasts its 1 MB, so executors need no copy.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("known string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        tokenizer = encoding(ranks.value)
        out = []
        for text in texts:
            known = known_spans(text or "")
            added = beyond(random_spans(text or "", tokenizer, max_ratio), known)
            out.append((written(known), written(sorted(known + added))))
        return pd.DataFrame(out, columns=["known", "spans"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")
