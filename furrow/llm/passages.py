"""Passages that documents have in common, by MinHash banding of short paragraphs and by exact runs of words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.common import documents, saved, spread_join, stored, texts
from furrow.llm.shingles import id_filter, minhashes, passes, similar_components, word_runs
from furrow.llm.words import Words, slices, text_words

SHINGLE_WORDS, PERCENT = 5, 80
# A sentence of so many words is a paragraph of its own; shorter ones in a row are put together.
PARAGRAPH_WORDS = 8
# A paragraph with fewer different shingles says too little, such as one word over and over.
MIN_SHINGLES = 4
# Repeated paragraphs in a row make a passage from so many words on.
PASSAGE_WORDS = 20
# So many words in a row that documents share are found wherever sentences and lines end.
SURE_WORDS = 50
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))


def bands(similarity: float, rows: int, recall: float) -> int:
    """How many bands of ``rows`` MinHash values find similar sets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


# Unrelated paragraphs hardly ever share five words in a row, so one value a band is choosy enough.
BANDS = bands(PERCENT / 100, 1, 0.998)


def paragraph_ends(words: Words) -> np.ndarray:
    """How many words of a batch of texts stand before the end of each paragraph.

    Text is cut after sentences and lines, wherever it stands, so a passage yields the same
    paragraphs in each document that has it.
    """
    stop = SENTENCE_ENDS[words.data[words.ends - 1]]
    before = np.searchsorted(words.begins, np.flatnonzero(words.data == ord("\n")))
    stop[before[before > 0] - 1] = True
    last = words.texts[1:][words.texts[1:] > 0] - 1
    stop[last] = True
    closed = np.zeros(len(stop), bool)
    closed[last] = True
    stops = np.flatnonzero(stop)
    ends: list[int] = []
    at = done = 0  # words before this sentence, and in paragraphs so far
    for end, closes in zip((stops + 1).tolist(), closed[stops].tolist()):
        if end - at >= PARAGRAPH_WORDS and at > done:  # what came before stays apart
            ends.append(at)
            done = at
        if closes or end - done >= PARAGRAPH_WORDS:
            ends.append(end)
            done = end
        at = end
    return np.array(ends, np.int64)


class Paragraphs(NamedTuple):
    """Paragraphs of a batch of texts: arrays with an entry each, and their shingle sets in a row."""

    text: np.ndarray
    first_word: np.ndarray
    words: np.ndarray
    id: np.ndarray
    size: np.ndarray
    starts: np.ndarray
    members: np.ndarray


def paragraphs(found: Words) -> Paragraphs:
    """The paragraphs of a batch of texts that have enough different shingles."""
    ends = paragraph_ends(found)
    begins = np.append(0, ends)[:-1]
    words = ends - begins
    # A run belongs to the paragraph it starts in, if it ends there too.
    starts = np.arange(max(0, len(found.hashes) - SHINGLE_WORDS + 1))
    owner = np.repeat(np.arange(len(ends)), words)[: len(starts)]
    inside = starts + SHINGLE_WORDS <= ends[owner]
    owner, member = owner[inside], word_runs(found.hashes, SHINGLE_WORDS)[inside]
    # Each paragraph counts a run once.
    both = member ^ (owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(both)
    again = order[1:][both[order[1:]] == both[order[:-1]]]
    owner, member = np.delete(owner, again), np.delete(member, again)
    size = np.bincount(owner, minlength=len(ends))
    enough = size >= MIN_SHINGLES
    member, size = member[enough[owner]], size[enough]
    starts = np.cumsum(size) - size
    ids = np.add.reduceat(member * np.uint64(0xD6E8FEB86659FD93), starts) if len(size) else member
    text = np.searchsorted(found.texts, begins, "right") - 1
    first_word = begins - found.texts[text]
    return Paragraphs(text[enough], first_word[enough], words[enough], ids.view(np.int64), size, starts, member)


def _windows(pick: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """The least or greatest value, as ``pick`` says, of each ``length`` values in a row."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


class Runs(NamedTuple):
    """Runs of PASSAGE_WORDS words of a batch of texts: arrays with an entry each."""

    text: np.ndarray
    first_word: np.ndarray
    words: np.ndarray
    id: np.ndarray


def runs(found: Words) -> Runs:
    """Runs of words chosen by their content alone, so that texts in common yield the same ones.

    Any SURE_WORDS words in a row hold a chosen run: the one that begins with the least shingle.
    Runs with too few different shingles are left out, as for paragraphs.
    """
    windows = len(found.hashes) - SURE_WORDS + 1
    if windows <= 0:
        return Runs(*[np.empty(0, np.int64)] * 4)
    shingles = word_runs(found.hashes, SHINGLE_WORDS)
    places = SURE_WORDS - PASSAGE_WORDS + 1
    begins = shingles[: windows + places - 1]
    text_end = np.repeat(found.texts[1:], np.diff(found.texts))
    within = np.arange(windows) + SURE_WORDS <= text_end[:windows]
    least = np.where(within, _windows(np.minimum, begins, places), np.uint64(0))
    chosen = np.flatnonzero(_windows(np.maximum, np.pad(least, places - 1), places) == begins)

    def varied(some: np.ndarray) -> np.ndarray:
        members = np.sort(shingles[some[:, None] + np.arange(PASSAGE_WORDS - SHINGLE_WORDS + 1)])
        return 1 + np.count_nonzero(np.diff(members), axis=1) >= MIN_SHINGLES

    chosen = chosen[np.concatenate([varied(some) for some in np.array_split(chosen, len(chosen) // 65_536 + 1)])]
    parts = np.arange(0, PASSAGE_WORDS, SHINGLE_WORDS)
    ids = word_runs(shingles[chosen[:, None] + parts].ravel(), len(parts))[:: len(parts)]
    text = np.searchsorted(found.texts, chosen, "right") - 1
    return Runs(text, chosen - found.texts[text], np.full(len(chosen), PASSAGE_WORDS), ids.view(np.int64))


KEYS = [f"key{band}" for band in range(BANDS)]


def _keyed(docs: DataFrame) -> DataFrame:
    """(id, doc_id, n, and a table key for each band) for each paragraph of each document.

    Runs of words are only compared exactly: their n is 0, and they have no keys.
    """
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = text_words(batch.column("text"))
            found, exact = paragraphs(words), runs(words)
            if len(exact.id):
                none = pa.nulls(len(exact.id), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(exact.id), batch.column("doc_id").take(pa.array(exact.text)), pa.array(np.zeros_like(exact.id)), *[none] * BANDS],
                    names=["id", "doc_id", "n", *KEYS],
                )
            if len(found.id):
                band = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                keys = (minhashes(found.members, found.starts, BANDS) ^ band).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.id), batch.column("doc_id").take(pa.array(found.text)), pa.array(found.size), *map(pa.array, keys.T)],
                    names=["id", "doc_id", "n", *KEYS],
                )

    return docs.mapInArrow(key, ", ".join(f"{name} long" for name in ("id", "doc_id", "n", *KEYS)))


def _members(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, members): the shingle sets of the paragraphs in ``ids``.

    Tasks leave out nearly all other paragraphs by themselves, so neither texts nor their sets
    are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = paragraphs(text_words(batch.column("text")))
            if len(found.id):
                offsets = pa.array(np.append(found.starts, len(found.members)), pa.int32())
                sets = pa.ListArray.from_arrays(offsets, pa.array(found.members.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.id), sets], names=["id", "members"]).filter(pa.array(passes(shared.value, found.id)))

    return docs.mapInArrow(read, "id long, members array<long>").join(ids, "id", "left_semi").dropDuplicates(["id"])


def _placed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, first_word, words, id) for the paragraphs and runs of each document that are in
    ``ids``, and for a few others."""
    names = ("first_word", "words", "id")
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = text_words(batch.column("text"))
            for found in (paragraphs(words), runs(words)):
                wanted = passes(shared.value, found.id)
                if wanted.any():
                    columns = [pa.array(getattr(found, name)[wanted], pa.int64()) for name in names]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(found.text[wanted])), *columns], names=["doc_id", *names])

    return docs.mapInArrow(place, "doc_id long, first_word long, words long, id long")


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages that occur in two or more documents, exactly or with small changes.

    Paragraphs are linked if the Jaccard similarity of their five-word shingle sets is at least
    0.8, and connected links make a cluster. Clusters in two or more documents count as repeated,
    and repeated paragraphs that follow each other, 20 words or more in all, form a passage. So
    do those with fewer than eight words between them, such as a sentence too short to compare.
    Runs of 20 words that documents share exactly count like repeated paragraphs, so 50 words
    in common are found in text without sentences too.

    Returns (doc_id, first_word, words, clusters, original, removed): the passage's place and
    length in words, the clusters of its paragraphs and runs, and the least doc_id that has one of these. It can
    be removed from all documents but that one. Documents without such passages have no rows.
    Null and empty texts have no passages. Rows with a null doc_id take no part. An empty table
    gives an empty result.
    """
    rows = texts(docs).where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))
    distinct = stored(
        _keyed(rows).groupBy("id").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.any_value("n").alias("n"), *[F.any_value(key).alias(key) for key in KEYS]
        )
    )

    near = similar_components(distinct.where("n > 0").select("id", "n", F.explode(F.array(*KEYS)).alias("key")), lambda ids: _members(rows, ids), PERCENT)
    named = distinct.select("id", "first", "last").join(near, F.col("id") == F.col("node"), "left")
    named = saved(named.select("id", "first", "last", "component").where("component is not null or first < last"))
    joint = named.where("component is not null").groupBy("component").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    alone = named.where("component is null").select("id", F.col("id").alias("cluster"), F.col("first").alias("original"))
    together = named.select("id", "component").join(joint.where("first < last"), "component")
    repeated = saved(alone.union(together.select("id", F.col("component").alias("cluster"), F.col("first").alias("original"))))

    found = spread_join(_placed(rows, repeated), repeated, ["id"], "doc_id").where("cluster is not null")
    order = Window.partitionBy("doc_id").orderBy("first_word")
    between = F.col("first_word") - F.max(F.col("first_word") + F.col("words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("gap", F.coalesce(between >= PARAGRAPH_WORDS, F.lit(True)).cast("int"))
    found = found.withColumn("passage", F.sum("gap").over(order))
    whole = found.groupBy("doc_id", "passage").agg(
        F.min("first_word").alias("first_word"), (F.max(F.col("first_word") + F.col("words")) - F.min("first_word")).alias("words"),
        F.collect_set("cluster").alias("clusters"), F.min("original").alias("original"),
    )
    return whole.where(F.col("words") >= PASSAGE_WORDS).select(
        "doc_id", "first_word", "words", "clusters", "original", (F.col("doc_id") > F.col("original")).alias("removed")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages that each document shares with others."""
    return shared_passages(documents(spark, sf_dir))
