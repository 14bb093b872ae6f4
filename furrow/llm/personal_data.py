"""Personal data in documents, also where it is disguised, with offsets in the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, texts

Span = tuple[int, int]
KINDS = ("email", "ip", "card", "phone")

# An email is found from its @; the local part before it is then read backwards, in linear time.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for m in _AT_DOMAIN.finditer(text):
        start, step = m.start(), 64
        while start > done:
            low = max(done, start - step)
            outside = [x.end() for x in _LOCAL_END.finditer(text, low, start)]
            start = low + (outside[-1] - low if outside else 0)
            if outside:
                break
            step *= 2
        if start < m.start():
            yield start, m.end()
            done = m.end()


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield m.span()


def _passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


def identifiers(text: str) -> dict[str, list[Span]]:
    """The plainly written identifiers of a text by kind, leftmost and without overlaps."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        found["email"] = list(_emails(text))
    if "+" in text:
        found["phone"] = list(_phones(text))
    found["card"] = list(_cards(text))
    found["ip"] = list(_ips(text))
    return found


# Letters of other scripts that look like Latin ones.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕкмтвнАЕОРСУХІЈЅКМТВНαορνικτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijskmtbhAEOPCYXIJSKMTBHaopviktABEZHIKMNOPTYX",
)
# In English, Spanish, French and German.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
DIGIT_NAMES = {name: str(digit) for names in _DIGIT_WORDS for digit, name in enumerate(names.split())}
# How each language reads out the marks of an address. They only count in pairs: "at this point" is prose.
SPOKEN_MARKS = (("at", "dot"), ("arroba", "punto"), ("arobase", "point"), ("at", "punkt"))
_ATS, _DOTS = ("|".join(dict.fromkeys(marks)) for marks in zip(*SPOKEN_MARKS))
_DIGIT = "(?a:" + "|".join(DIGIT_NAMES) + ")"
# Characters that take no room, and marks that may split a number or a name unseen.
_INVISIBLE = re.compile("[­​-‏⁠﻿]")
_SPELLED = re.compile(rf"(?i)\b(plus[\x20-]+)?({_DIGIT}(?:[\x20-]+{_DIGIT})*)\b")
# Blanks are taken from the first of a row on, so that long rows of them cost linear time.
_BRACKETED = re.compile(rf"(?i)(?:(?<!\x20)\x20++)?[\[({{<]\x20*(?:({_ATS}|@)|{_DOTS}|\.)\x20*[\])}}>]\x20*")
_NAME = "[A-Za-z0-9_%+-]"


def _spoken_email(at: str, dot: str) -> re.Pattern:
    """An address read out; one is only looked for where a row of dotted names begins, which takes linear time."""
    begin = rf"(?<!{_NAME})(?<!{_NAME}\.)(?<!{_NAME}\x20{dot}\x20)"
    local = rf"{_NAME}++(?:(?:\.|\x20{dot}\x20){_NAME}++)*+"
    return re.compile(rf"(?i){begin}{local}\x20{at}\x20[A-Za-z0-9-]++(?:(?:\.|\x20{dot}\x20)[A-Za-z0-9-]++)*?\x20{dot}\x20[A-Za-z]{{2,}}\b")


_SPOKEN_EMAILS = [_spoken_email(at, dot) for at, dot in SPOKEN_MARKS]
_SPOKEN_NUMBER = re.compile(rf"(?i)(?<![0-9])[0-9]++(?:\x20(?:{_DOTS})\x20[0-9]++){{3}}")
_SPOKEN_MARK = re.compile(rf"(?i)\x20(?:({_ATS})|{_DOTS})\x20")
_SPOKEN_DOT = re.compile(rf"(?i)\x20(?:{_DOTS})\x20")
_NUMBER_AFTER = re.compile(rf"(?i)\x20(?:{_DOTS})\x20|[\x20-][0-9]")
_NUMBER_BEFORE = re.compile(rf"(?i)\x20(?:{_DOTS})\x20$|[0-9][\x20-]$")
_FOREIGN = re.compile("[­Ͱ-ϿЀ-ӿ٠-٩۰-۹ -⃿℀-⅏①-⓿︀-￯\U0001d400-\U0001d7ff]")


class Aligned:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self._starts = np.arange(len(text), dtype=np.int64)
        self._ends = self._starts + 1

    def rewrite(self, changes: Iterable[tuple[int, int, str]]) -> None:
        """Put new text in place of the given spans, which are in order and do not overlap."""
        texts, starts, ends, at = [], [], [], 0
        for start, end, new in changes:
            texts += [self.text[at:start], new]
            starts += [self._starts[at:start], np.full(len(new), self._starts[start])]
            ends += [self._ends[at:start], np.full(len(new), self._ends[end - 1])]
            at = end
        if at:
            self.text = "".join([*texts, self.text[at:]])
            self._starts = np.concatenate([*starts, self._starts[at:]])
            self._ends = np.concatenate([*ends, self._ends[at:]])

    def source(self, span: Span) -> Span:
        return int(self._starts[span[0]]), int(self._ends[span[1] - 1])


def _plain(character: str) -> str:
    """The ASCII character that a compatible form such as a full-width digit stands for."""
    plain = unicodedata.normalize("NFKC", character)
    if len(plain) == 1 and plain.isdecimal():
        return str(unicodedata.decimal(plain))
    return plain if len(plain) == 1 and plain.isascii() else character.translate(LOOKALIKES)


def _digits(m: re.Match) -> tuple[int, int, str]:
    names = re.split(r"[\x20-]+", m[2].lower())
    return m.start(), m.end(), ("+" if m[1] else "") + "".join(DIGIT_NAMES[n] for n in names)


def undisguise(text: str) -> Aligned | None:
    """The text with disguises undone, or None if it has none.

    The steps are: drop invisible characters, replace look-alikes, write spelled digits as
    digits, and at and dot as marks where brackets, or the form of an address, show that
    they stand for them.
    """
    foreign = not text.isascii() and _FOREIGN.search(text)
    # Spoken addresses and numbers all have a dot; the other steps tell by their own patterns.
    if not (foreign or _SPOKEN_DOT.search(text) or _BRACKETED.search(text) or any(_spelled_numbers(text))):
        return None
    new = Aligned(text)
    if foreign:
        new.rewrite((m.start(), m.end(), "") for m in _INVISIBLE.finditer(new.text))
        new.rewrite((m.start(), m.end(), _plain(m[0])) for m in _FOREIGN.finditer(new.text))
    new.rewrite(map(_digits, _spelled_numbers(new.text)))
    new.rewrite((m.start(), m.end(), "@" if m[1] else ".") for m in _BRACKETED.finditer(new.text))
    for form in (*_SPOKEN_EMAILS, _SPOKEN_NUMBER) if _SPOKEN_DOT.search(new.text) else ():
        marks = [x for m in form.finditer(new.text) for x in _SPOKEN_MARK.finditer(new.text, *m.span())]
        new.rewrite((x.start(), x.end(), "@" if x[1] else ".") for x in marks)
    return new


def _spelled_numbers(text: str) -> Iterator[re.Match]:
    """Digits written as words. A single one, such as "one", is a word unless a number goes on beside it."""
    return (m for m in _SPELLED.finditer(text) if m[1] or " " in m[2] or "-" in m[2] or _beside_number(text, m))


def _beside_number(text: str, m: re.Match) -> bool:
    return bool(_NUMBER_AFTER.match(text, m.end()) or _NUMBER_BEFORE.search(text[max(0, m.start() - 7) : m.start()]))


def _overlapping(spans: list[Span], start: int, end: int) -> list[Span]:
    """Those of ``spans``, which are in order and apart, that overlap a span."""
    return spans[bisect_right(spans, start, key=itemgetter(1)) : bisect_left(spans, end, key=itemgetter(0))]


def all_identifiers(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain identifiers, and further ones found once disguises are undone, in source offsets."""
    plain = identifiers(text)
    more: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if (new := undisguise(text)) is not None:
        for kind, spans in identifiers(new.text).items():
            for start, end in map(new.source, spans):
                # What was found before stays; a wider span, of which it showed only a part, is new.
                inside = [span for known in plain.values() for span in _overlapping(known, start, end)]
                if (start, end) not in inside and all(start <= a and b <= end for a, b in inside):
                    more[kind].append((start, end))
    return plain, more


def personal_spans(docs: DataFrame) -> DataFrame:
    """Email addresses, IP addresses, card numbers and phone numbers in every whole text.

    Returns (doc_id, plain, disguised), one row per row of ``docs``: arrays of structs of kind,
    start and end, in the order of start and kind. Offsets count code points of the original
    text; the end is exclusive. A null or empty text has none.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def ordered(found: dict[str, list[Span]]) -> list[dict]:
        spans = sorted((start, place, end) for place, kind in enumerate(KINDS) for start, end in found[kind])
        return [{"kind": KINDS[place], "start": start, "end": end} for start, place, end in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_identifiers(text.as_py()) for text in batch.column("text")]
            columns = [pa.array([ordered(x[i]) for x in found], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "plain", "disguised"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    rows = texts(docs)
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, plain {spans}, disguised {spans}")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document, with counts of the plainly written kinds."""
    def text(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    place = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    every = F.transform(
        F.array_sort(F.transform(F.concat("plain", "disguised"), lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return personal_spans(documents(spark, sf_dir)).select(
        "doc_id", *map(count, KINDS),
        F.sha2(text("plain").cast("binary"), 256).alias("base_sha256"),
        text(every).alias("spans"),
        F.size("disguised").cast("long").alias("n_disguised"),
    )
