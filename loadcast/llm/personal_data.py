"""Personal data in texts, also where letters, digits or signs are disguised."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The characters of an address before its at sign, and the part from there on.
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

#: Cyrillic and Greek letters and the Latin ones that they look like.
LOOKALIKES = dict(zip("абвгеіјкмнорсԛѕтхуԝАВЕІЈКМНОРСЅТХУΑΒΕΖΗΙΚΜΝΟΡΤΥΧαγικνορτυχ",
                      "a6breijkmhopcqstxywABEIJKMHOPCSTXYABEZHIKMNOPTYXayiknoptux"))
#: Full-width forms of ASCII lie 0xFEE0 above it.
DISGUISED = {ord(a): b for a, b in LOOKALIKES.items()} | {c + 0xFEE0: chr(c) for c in range(0x21, 0x7F)} | {0x3000: " "}
ANY_DISGUISED = re.compile("[" + "".join(LOOKALIKES) + "！-～　]")

#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {word: str(digit % 10) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())} | {"oh": "0", "plus": "+"}
AT_WORDS, DOT_WORDS = "at|arroba|arobase|ät", "dot|punkt|point|punto"
WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
#: Runs of at least four spelled digits, an at sign in brackets or between a name and a spelled-out domain, and a dot in either form.
SPELLED = re.compile(rf"""(?ix)
    \b (?P<digits> (?:{WORD}) (?: [\x20-]+ (?:{WORD}|[0-9]) ){{3,}} ) \b
    | (?P<at> (?:(?<!\x20)\x20+)? [\[({{<] \x20* (?:{AT_WORDS}|@) \x20* [\])}}>] \x20*
            | (?<=[a-z0-9]) \x20+ (?:{AT_WORDS}) \x20+ (?= [a-z0-9-]+ \x20* [\[({{<]? \x20* (?:{DOT_WORDS}) \b ) )
    | (?P<dot> (?:(?<!\x20)\x20+)? [\[({{<] \x20* (?:{DOT_WORDS}|\.) \x20* [\])}}>] \x20*
             | (?<=[a-z0-9]) \x20+ (?:{DOT_WORDS}) \x20+ (?=[a-z0-9]) )""")
ONE_DIGIT = re.compile(rf"(?i){WORD}|[0-9]")
#: How every bracketed sign in SPELLED begins.
BRACKETED = re.compile(rf"(?i)[\[({{<]\x20*(?:{AT_WORDS}|{DOT_WORDS}|[@.])")
#: Letters that a pattern takes for i or s when it ignores case, but lower() does not.
FOLDED = re.compile("[İıſ]")
ONE_DIGIT_WORDS = frozenset(DIGIT_WORDS) | frozenset("0123456789")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from the at sign to both sides so that long runs without one cost nothing."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in NAME:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, stop)`` of undisguised personal data."""
    spans = [(0, *span) for span in email_spans(text)]
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in m.group().split("."))):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append((3, *m.span()))
    return spans


class Plain:
    """A text without its disguises, and the way back to places in the original.

    Letters are exchanged one for one. Spelled signs shrink to one character; each piece, copied or
    shrunk, remembers where it came from.
    """

    def __init__(self, text: str):
        text = text.translate(DISGUISED) if ANY_DISGUISED.search(text) else text
        self.parts: list[str] = []
        self.starts: list[int] = []
        self.source: list[tuple[int, int]] = []
        self.length = 0
        done = 0
        for m in SPELLED.finditer(text):
            self.add(text[done:m.start()], done, m.start())
            if m.group("digits"):
                for d in ONE_DIGIT.finditer(text, *m.span("digits")):
                    self.add(DIGIT_WORDS.get(d.group().lower(), d.group()), *d.span())
            else:
                self.add("@" if m.group("at") else ".", *m.span())
            done = m.end()
        self.add(text[done:], done, len(text))
        self.text = "".join(self.parts)

    def add(self, piece: str, start: int, stop: int) -> None:
        if piece:
            self.parts.append(piece)
            self.starts.append(self.length)
            self.source.append((start, stop))
            self.length += len(piece)

    def original(self, start: int, stop: int) -> tuple[int, int]:
        """The span of the source text that became ``text[start:stop]``."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, stop - 1) - 1
        copied = lambda i: len(self.parts[i]) == self.source[i][1] - self.source[i][0]
        a = self.source[first][0] + (start - self.starts[first] if copied(first) else 0)
        b = self.source[last][0] + stop - self.starts[last] if copied(last) else self.source[last][1]
        return a, b


def maybe_disguised(text: str) -> bool:
    """A cheap test that passes every text with a disguise.

    Each alternative of ``SPELLED`` needs a bracketed sign, a dot word, or two single digits in a row: the inner
    ones of its four, which have spaces or hyphens on both sides.
    """
    if ANY_DISGUISED.search(text) or FOLDED.search(text) or BRACKETED.search(text):
        return True
    low = text.lower()
    if any(word in low for word in DOT_WORDS.split("|")):
        return True
    digits = list(map(ONE_DIGIT_WORDS.__contains__, low.replace("-", " ").split()))
    return any(map(and_, digits, digits[1:]))


def find_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain spans, and all spans with the disguised ones that reach beyond plain ones of their kind."""
    text = text or ""
    known = plain_spans(text)
    if not maybe_disguised(text):
        return known, known
    plain = Plain(text)
    if plain.text == text:
        return known, known
    added = [(kind, *plain.original(a, b)) for kind, a, b in plain_spans(plain.text)]

    def covered(span: tuple[int, int, int]) -> bool:
        """Whether a plain span holds this one: plain spans of a kind never overlap, so only the last to begin before it can."""
        kind, start, stop = span
        at = bisect_right(known, (kind, start, len(text))) - 1
        return at >= 0 and known[at][0] == kind and known[at][2] >= stop

    return known, sorted(known + [s for s in added if not covered(s)])


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for kind, start, stop in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, known, spans)`` per row of ``docs (doc_id, text)``.

    ``known`` lists e-mail addresses, IP addresses, card and phone numbers as kind:start:stop (code
    points, end exclusive) by kind, then start. ``spans`` adds those found after undoing look-alike
    letters, spelled digits and spelled at and dot signs, at their places in the original text. A null or
    empty text has none; repeated rows give repeated results.
    """
    @F.pandas_udf("known string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tuple(map(written, find_spans(t))) for t in texts], columns=["known", "spans"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")
