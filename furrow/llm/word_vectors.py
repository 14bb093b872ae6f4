"""Quality scores of documents: random-indexing word vectors, pooled, and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import bounded_labels, documents, labels, remainder, stored, texts
from furrow.llm.shingles import word_runs
from furrow.llm.words import Words, slices, text_words

FOLDS, HELD_OUT_FOLD = 4, 2
# The network learns from about so many labelled documents at most.
MAX_LABELLED = 50_000
GOOD_FROM = 0.7

# Words share so many vectors by their hashes, so the table has that size at any input.
WORDS, LENGTH = 1 << 14, 32
# Neighbours on either side that shape a word's vector.
REACH = 2
# Words worked on at once, so that a very long text takes no more memory than many short ones.
BLOCK = 1 << 16
# Words of the table that are summed up together.
GROUP = 16

HIDDEN, EPOCHS, STEP = 32, 40, 3e-3


def _signs() -> np.ndarray:
    """The class of each byte, as one bit: kinds of letters, digits and punctuation."""
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "'\"()-[]", "|/\\{}", "#$%&*+<=>@^_`~"]
    table = np.full(256, 1 << len(kinds), np.uint16)
    table[:33] = 0
    for bit, letters in enumerate(kinds):
        table[list(letters.encode())] = 1 << bit
    return table


_KINDS = _signs()
FORMS = 1 << 11


def _index_vectors(many: int, seed: int) -> np.ndarray:
    """A fixed sparse vector of -1, 0 and 1 for each number."""
    made = np.random.default_rng(seed).integers(-4, 5, (many, LENGTH))
    return np.where(np.abs(made) == 4, np.sign(made), 0).astype(np.int8)


_WORD_INDEX, _FORM_INDEX = _index_vectors(WORDS, 5), _index_vectors(FORMS, 6)


def word_forms(words: Words, text: np.ndarray) -> np.ndarray:
    """What each word looks like: its kinds of characters, and whether it or its run was there before.

    Bits tell whether one of the three words before is the same, and whether the text has the
    run of three words that ends here earlier on.
    """
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    forms = np.bitwise_or.reduceat(_KINDS[words.data], words.begins).astype(np.int64)
    for back in (1, 2, 3):
        same = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
        forms[back:] |= same * (1 << 9)
    if len(text) > 2:
        runs = word_runs(words.hashes, 3) + text[2:].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(runs, kind="stable")
        again = order[1:][runs[order[1:]] == runs[order[:-1]]] + 2
        forms[again[text[again] == text[again - 2]]] |= 1 << 10
    return forms


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of an ordered array that isn't empty, and where each begins."""
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], first


class _Read(NamedTuple):
    """Word and form numbers of several texts, and the text that each word is in."""

    words: np.ndarray
    forms: np.ndarray
    text: np.ndarray


def _read(column: pa.Array) -> _Read:
    words = text_words(column)
    text = np.repeat(np.arange(len(column)), np.diff(words.texts))
    return _Read((words.hashes % np.uint64(WORDS)).astype(np.uint16), word_forms(words, text), text)


def _contexts(read: _Read, start: int, end: int) -> np.ndarray:
    """For each word from start to end, the sum of the index vectors of its neighbours and their forms."""
    first, last = max(0, start - REACH), min(len(read.text), end + REACH)
    own = (_WORD_INDEX[read.words[first:last]] + _FORM_INDEX[read.forms[first:last]]).astype(np.int32)
    total = np.zeros((end - start, LENGTH), np.int32)
    for away in (*range(-REACH, 0), *range(1, REACH + 1)):
        low, high = max(start, -away), min(end, len(read.text) - away)
        if low >= high:
            continue
        total[low - start : high - start] += own[low + away - first : high + away - first]
        apart = low + np.flatnonzero(read.text[low:high] != read.text[low + away : high + away])
        total[apart - start] -= own[apart + away - first]
    return total


def learn_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each word number: the scaled sum of its neighbours' index vectors in all texts.

    The sums are whole numbers, so they do not depend on the order in which tasks add them.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WORDS, LENGTH), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                read = _read(part.column("text"))
                for start in range(0, len(read.text), BLOCK):
                    end = min(start + BLOCK, len(read.text))
                    order = np.argsort(read.words[start:end], kind="stable")
                    found, first = _runs(read.words[start:end][order])
                    total[found] += np.add.reduceat(_contexts(read, start, end)[order], first, axis=0)
        groups = total.reshape(-1, GROUP * LENGTH)
        used = np.flatnonzero(groups.any(axis=1))
        sums = [groups[i].astype(np.int32 if abs(groups[i]).max() < 1 << 31 else np.int64).tobytes() for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(sums, pa.binary())], names=["part", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(GROUP * LENGTH, np.int64), None
        for batch in batches:
            part = batch.column("part")[:1]
            for sums in batch.column("sums"):
                data = sums.as_buffer()
                total += np.frombuffer(data, np.int32 if data.size == 4 * len(total) else np.int64)
        if part is not None:
            yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], names=["part", "sums"])

    kind = "part long, sums binary"
    table = np.zeros((WORDS // GROUP, GROUP * LENGTH))
    for row in docs.select("text").mapInArrow(gather, kind).groupBy("part").applyInArrow(add, kind).collect():
        table[row.part] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(WORDS, LENGTH)
    return (table / np.maximum(1e-9, np.linalg.norm(table, axis=1, keepdims=True))).astype(np.float32)


def document_vectors(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(doc_id, x): the mean vector of a text's words, and the mean index vector of their forms."""
    both = np.hstack([vectors, np.zeros_like(vectors)]), np.hstack([np.zeros((FORMS, LENGTH), np.float32), _FORM_INDEX])

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                read = _read(part.column("text"))
                total = np.zeros((part.num_rows, 2 * LENGTH))
                for start in range(0, len(read.text), BLOCK):
                    text = read.text[start : start + BLOCK]
                    found, first = _runs(text)
                    rows = both[0][read.words[start : start + BLOCK]] + both[1][read.forms[start : start + BLOCK]]
                    total[found] += np.add.reduceat(rows, first, axis=0)
                total /= np.maximum(1, np.bincount(read.text, minlength=part.num_rows))[:, None]
                x = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel().astype(np.float32)), 2 * LENGTH)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), x.cast(pa.list_(pa.float32()))], names=["doc_id", "x"])

    return docs.mapInArrow(pool, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<float>")


class Network(NamedTuple):
    """Two layers and a temperature that turns their output into a probability."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum(0, (x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Learns y, 0 or 1, from the rows of x.

    A tenth of the rows only sets the temperature, at which their labels are likeliest. Rows of a
    single label give a network that answers with that label's smoothed share.
    """
    random = np.random.default_rng(7)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    share = (y.sum() + 1) / (len(y) + 2)
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(share / (1 - share)))]
    if min(y.sum(), len(y) - y.sum()) < 1:
        return Network(mean, scale, layers, 1.0)
    order = random.permutation(len(x))
    kept, rest = order[: len(x) // 10], order[len(x) // 10 :]
    layers[2] = random.normal(0, HIDDEN**-0.5, HIDDEN)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    count = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(rest), max(1, len(rest) // 128)):
            z = (x[rows] - mean) / scale
            inner = np.maximum(0, z @ layers[0] + layers[1])
            off = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(off, layers[2]) * (inner > 0)
            slopes = [z.T @ back + 1e-4 * layers[0], back.sum(axis=0), inner.T @ off + 1e-4 * layers[2], off.sum()]
            count += 1
            for i, slope in enumerate(slopes):
                first, second = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
                moments[i] = first, second
                layers[i] = layers[i] - STEP * (first / (1 - 0.9**count)) / (np.sqrt(second / (1 - 0.999**count)) + 1e-8)
    fitted = Network(mean, scale, layers, 1.0)
    if not len(kept):
        return fitted
    logits, sign = fitted.logits(x[kept]), 2 * y[kept] - 1
    return fitted._replace(temperature=min(np.geomspace(1, 8, 31), key=lambda t: np.logaddexp(0, -sign * logits / t).sum()))


def quality_scores(docs: DataFrame, known: DataFrame, most_labelled: int = MAX_LABELLED) -> DataFrame:
    """The probability that each whole text is good: (doc_id, score, predicted).

    ``known`` has the labels (doc_id, quality) to learn from: 1 for good, 0 for poor. Word
    vectors come from all texts, and the network from ``most_labelled`` labelled ones at most.
    Nothing but the text enters a score. A null or empty text has a vector of zeros. Without
    labels of both kinds every score is the same. Returns one row per row of ``docs``.
    """
    rows = texts(docs)
    x = stored(document_vectors(rows, learn_vectors(rows)))
    known = known.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    learned = x.join(F.broadcast(bounded_labels(known, most_labelled)), "doc_id").orderBy("doc_id", "quality", "x").select("x", "quality").toArrow()
    inputs = learned.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * LENGTH)
    network = fit_network(inputs.astype(np.float64), learned.column("quality").to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * LENGTH)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(network.probability(inputs.astype(np.float64)))], names=["doc_id", "score"])

    scored = x.mapInArrow(score, f"doc_id {x.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned from three quarters of the labelled documents."""
    held_out: Column = remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    scores = quality_scores(documents(spark, sf_dir), labels(spark, sf_dir).where(~held_out).select("doc_id", "quality"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
