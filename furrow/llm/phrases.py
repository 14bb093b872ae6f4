"""Phrases whose words occur together far more often than chance would have it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.common import documents, saved
from furrow.llm.words import BLOCK, Words, other_hashes, slices, text_words

MAX_WORDS = 5
# Phrases are counted in steps: those of a later step consist of frequent ones of the step before.
STEPS = ((0, 1), (2,), (3, 4, 5))
# Bits of the tables that say which phrases may be frequent: a few for each, within these bounds.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 29
# Counters lie in tables of so many cells, with one table for so many bytes of text.
CELLS, TEXT_OF_PART = 1 << 22, 1 << 24
LEAST_PARTS, MOST_PARTS = 1 << 5, 1 << 16
# Bytes of text whose phrases a task holds at once; each byte takes about a hundred for their hashes.
SLICE = 1 << 20

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SEPARATORS = _BREAKS | np.isin(np.arange(256), list(b" \t"))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.full(BLOCK + MAX_WORDS, 0xD1342543DE82EF95, np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)
_INVERSES = np.full(BLOCK + MAX_WORDS, pow(0xD1342543DE82EF95, -1, 1 << 64), np.uint64)
_INVERSES[0] = 1
_INVERSES = np.multiply.accumulate(_INVERSES)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FACTOR
    return x ^ (x >> np.uint64(29))


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words: a difference of two prefixes of one polynomial.

    Runs that would pass the end of the array get the hash of a shorter run.
    """
    out = np.empty(len(words), np.uint64)
    for start in range(0, len(words), BLOCK):
        part = words[start : start + BLOCK + size]
        prefix = np.zeros(len(part) + size + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=prefix[1 : len(part) + 1])
        prefix[len(part) + 1 :] = prefix[len(part)]
        many = min(BLOCK, len(words) - start)
        out[start : start + many] = (prefix[size : size + many] - prefix[:many]) * _INVERSES[:many]
    return out


class _Text:
    """The words of several texts with the fingerprints of their phrases."""

    def __init__(self, part: pa.RecordBatch, bits: int):
        self.words: Words = text_words(part.column("text"), _SEPARATORS)
        self.text = np.repeat(np.arange(part.num_rows), np.diff(self.words.texts))
        self._language = part.column("lang_key").to_numpy(zero_copy_only=False).view(np.uint64)[self.text]
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[self.words.data])])
        self._piece = breaks[self.words.begins] + self.text
        self._kept = np.uint64((1 << bits) - 1)
        self._hashes = _mixed(self.words.hashes)

    def places(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words begin; one never goes on in the next piece."""
        last = max(size, 1) - 1
        if not last:
            return np.arange(len(self.text))
        return np.flatnonzero(self._piece[last:] == self._piece[:-last])

    def fingerprints(self, size: int) -> np.ndarray:
        """One for the phrase of ``size`` words at each word; language and size are part of it."""
        return _mixed(_run_hashes(self._hashes, size) + self._language + np.uint64(size)) & self._kept

    def others(self) -> np.ndarray:
        """Independent hashes of the words, to tell phrases with equal fingerprints apart."""
        return _mixed(other_hashes(self.words) ^ self._language)

    def phrase(self, place: int, size: int) -> str:
        at = zip(self.words.begins[place : place + size], self.words.ends[place : place + size])
        return b" ".join(self.words.data[b:e].tobytes() for b, e in at).lower().decode()


class _Frequent(NamedTuple):
    """Says which phrases of a step may be frequent: all that are, and few others."""

    bits: np.ndarray
    shift: int

    def __call__(self, fingerprints: np.ndarray) -> np.ndarray:
        slots = (fingerprints >> np.uint64(self.shift)) & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent(numbers: DataFrame, shift: int = 0) -> _Frequent:
    """Sets a bit for each of the fingerprints in ``numbers``, which lack their last ``shift`` bits.

    The table takes from 128 KB to 64 MB. If it is too small for so many fingerprints, it excludes
    less, and more phrases are counted in full.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (64 * numbers.count()).bit_length()))
    slot = F.col("fingerprint").bitwiseAND(bits - 1) + 1
    rows = numbers.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((bits // 32768, 4096), np.uint8)
    for row in rows.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return _Frequent(table.ravel(), shift)


def _places(text: _Text, size: int, shorter: int, frequent: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``size`` words begin whose parts of ``shorter`` words are all frequent."""
    at = text.places(size)
    if frequent is not None:
        for k in range(size - shorter + 1):
            at = at[frequent[at + k]]
    return at


def _likely(rows: DataFrame, sizes: Sequence[int], known: _Frequent | None, parts: int, least: int, bits: int) -> _Frequent:
    """The phrases of so many words that may occur ``least`` times, from counters that several share.

    The counters lie in ``parts`` tables of ``CELLS``. Tasks send each table what they counted, in
    four bytes for each counter, and a table adds that up in a fixed amount of memory.
    """
    part_bits, cell_bits = (parts - 1).bit_length(), (CELLS - 1).bit_length()
    shift = 64 - part_bits - cell_bits
    most = (1 << (32 - cell_bits)) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2 * SLICE):
                text = _Text(piece, bits)
                frequent = known(text.fingerprints(sizes[0] - 1)) if known else None
                cells = np.sort(np.concatenate([text.fingerprints(n)[_places(text, n, sizes[0] - 1, frequent)] for n in sizes]) >> np.uint64(shift))
                if not len(cells):
                    continue
                first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
                many = np.minimum(np.diff(first, append=len(cells)), most).astype(np.uint32)
                part = (cells[first] >> np.uint64(cell_bits)).astype(np.int64)
                packed = (cells[first] & np.uint64(CELLS - 1)).astype(np.uint32) | many << np.uint32(cell_bits)
                cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
                counts = [packed[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(packed)])]
                yield pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array(counts, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                packed = np.frombuffer(counts.as_buffer(), np.uint32)
                total[packed & np.uint32(CELLS - 1)] += packed >> np.uint32(cell_bits)
        found = np.flatnonzero(total >= min(least, most)) + (part << cell_bits)
        yield pa.RecordBatch.from_arrays([pa.array(found)], names=["fingerprint"])

    counted = rows.mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "fingerprint long")
    return _frequent(saved(counted), shift)


def _counted(rows: DataFrame, likely: Sequence[_Frequent], least: int, bits: int) -> DataFrame:
    """Frequent fingerprints with their counts, a place where each occurs, and the range of
    independent hashes that its phrases have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                text = _Text(part, bits)
                others, found = text.others(), []
                for sizes, frequent in zip(STEPS, likely):
                    for size in sizes:
                        at, prints = text.places(size), text.fingerprints(size)
                        at = at[frequent(prints[at])]
                        found.append((prints[at], _run_hashes(others, size)[at], at, np.full(len(at), size)))
                prints, checks, at, size = (np.concatenate(x) for x in zip(*found))
                if not len(prints):
                    continue
                order = np.lexsort((checks, prints)) if bits < 64 else np.argsort(prints)
                changes = (prints[order[1:]] != prints[order[:-1]]) | (checks[order[1:]] != checks[order[:-1]])
                first = np.flatnonzero(np.concatenate([[True], changes]))
                one = order[first]
                keys = part.column("text_key").to_numpy(zero_copy_only=False)[text.text[at[one]]]
                place = (at[one] - text.words.texts[text.text[at[one]]]) * 8 + size[one]
                columns = prints[one].view(np.int64), checks[one].view(np.int64) >> 32, np.diff(first, append=len(order)), keys, place
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["fingerprint", "check", "n", "text_key", "place"])

    seen = rows.mapInArrow(count, "fingerprint long, check long, n long, text_key long, place long")
    sums = seen.groupBy("fingerprint").agg(
        F.sum("n").alias("n"), F.min("check").alias("low"), F.max("check").alias("high"), F.first("text_key").alias("text_key"), F.first("place").alias("place")
    )
    return saved(sums.where(F.col("n") >= least))


def _materialised(rows: DataFrame, counted: DataFrame, bits: int) -> DataFrame:
    """The phrases (fingerprint, lang, phrase, n) behind fingerprints, read where they occur.

    A fingerprint is left out if different phrases have it or the text does not confirm it.
    """
    at = counted.where("low = high").groupBy("text_key").agg(F.collect_list(F.struct("fingerprint", "place", "n")).alias("phrases"))
    pointed = rows.join(at.select("text_key"), "text_key", "left_semi").dropDuplicates(["text_key"]).join(at, "text_key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                text = _Text(part, bits)
                prints = [text.fingerprints(size).view(np.int64) for size in range(MAX_WORDS + 1)]
                out = []
                for start, many, lang, phrases in zip(text.words.texts, np.diff(text.words.texts), part.column("lang").to_pylist(), part.column("phrases").to_pylist()):
                    for p in phrases:
                        place, size = divmod(p["place"], 8)
                        if place + size <= many and prints[size][start + place] == p["fingerprint"]:
                            out.append((p["fingerprint"], lang, text.phrase(start + place, size), p["n"]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["fingerprint", "lang", "phrase", "n"])

    return saved(pointed.select("lang", "text", "lang_key", "phrases").mapInArrow(read, "fingerprint long, lang string, phrase string, n long"))


def _told_apart(rows: DataFrame, mixed: DataFrame, least: int, bits: int) -> DataFrame:
    """Counts phrases with these fingerprints again, by their text."""
    likely = _frequent(mixed)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                text, langs, found = _Text(part, bits), part.column("lang").to_pylist(), {}
                for size in range(MAX_WORDS + 1):
                    prints = text.fingerprints(size)
                    places = text.places(size)
                    for at in places[likely(prints[places])]:
                        key = int(prints[at : at + 1].view(np.int64)[0]), langs[text.text[at]], text.phrase(at, size)
                        found[key] = found.get(key, 0) + 1
                if found:
                    columns = [*zip(*found), list(found.values())]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fingerprint", "lang", "phrase", "n"])

    spelled = rows.mapInArrow(spell, "fingerprint long, lang string, phrase string, n long")
    spelled = spelled.join(mixed.select("fingerprint"), "fingerprint", "left_semi")
    return spelled.groupBy("fingerprint", "lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int = 100, bits: int = 64) -> DataFrame:
    """Phrases of up to five words that occur at least ``least`` times in a language: (lang, phrase, n).

    The phrase of no words counts the words of a language. Texts have A-Z in lower case; a phrase
    does not go past a full stop, comma, colon, semicolon, exclamation or question mark or line
    end. A null language counts as ``und``, a null text as empty.

    Phrases are counted by fingerprints of ``bits`` bits. Shared counters first tell which may be
    frequent, step by step, since every part of a frequent phrase is frequent too. Then tasks
    count those exactly, and frequent ones are read back as text. Where different phrases share a
    fingerprint, they are counted again by their text, so counts are right at any number of bits.
    """
    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit(""))
    rows = docs.select(lang.alias("lang"), text.alias("text"), F.xxhash64(lang).alias("lang_key"), F.xxhash64(lang, text).alias("text_key"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(MOST_PARTS, max(LEAST_PARTS, 1 << (size // TEXT_OF_PART).bit_length()))
    likely: list[_Frequent] = []
    for sizes in STEPS:
        likely.append(_likely(rows, sizes, likely[-1] if likely else None, parts, least, bits))
    everything = _counted(rows, likely, least, bits)
    phrases = _materialised(rows, everything, bits)
    mixed = saved(everything.join(phrases, "fingerprint", "left_anti"))
    if not mixed.isEmpty():
        phrases = phrases.unionByName(saved(_told_apart(rows, mixed, least, bits)))
    return phrases.select("lang", "phrase", "n")


def collocations(phrases: DataFrame, most: int = 2000) -> DataFrame:
    """The phrases of each language that are the most frequent for what their parts would suggest.

    ``phrases`` comes from ``frequent_phrases``. A phrase is cut in two where that explains it
    best: its score is 1000 times its count, times the words of the language, over the product
    of its parts' counts, at the cut where this is lowest. Phrases that only occur inside a longer
    one are left out. Equal scores are ordered by count, then by phrase.

    Returns each language's first ``most``: (lang, rank, phrase, a, l, r, n, score), where a, l and
    r count the phrase and its parts.
    """
    words = F.split("phrase", " ")
    known = phrases.where("phrase <> ''")
    totals = phrases.where("phrase = ''").select("lang", F.col("n").alias("total"))
    longer = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where("size(words) > 1")

    starts = F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start")
    inner = longer.where("size(words) > 2").select("lang", "a", "words", starts)
    sizes = F.explode(F.expr("filter(sequence(2, size(words) - 1), x -> x <= size(words) - start + 1)")).alias("many")
    inner = inner.select("lang", "a", "words", "start", sizes)
    inner = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("many")), " ").alias("phrase")).agg(F.max("a").alias("inside"))
    alone = longer.join(inner, ["lang", "phrase"], "left").where("inside is null or inside < a")

    cuts = alone.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    parts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("right"),
    )
    parts = parts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    parts = parts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Products pass 64 bits, so they are taken as decimals.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = parts.join(totals, "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's strongest phrases of two to five words among those found 100 times or more."""
    return collocations(frequent_phrases(documents(spark, sf_dir)))
