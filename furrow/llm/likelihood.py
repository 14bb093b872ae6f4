"""Language-model scores of documents: the probability of a text over all its segmentations."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from furrow.llm.common import documents, remainder, saved, texts, tokenizer_dir

FOLDS, HELD_OUT_FOLD = 7, 2
# Words that make up at least this share of all words, of which there can be 500,000 at most.
COMMON_SHARE = 2e-6
# Taken from the count of each word and given to words spelled from pieces.
DISCOUNT = 0.7
# Distinct words that a task counts before it hands them on.
MAX_COUNTED = 300_000
WORD_START = "▁"
LN10 = math.log(10)


def words_of(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case; other letters stay as they are."""
    return text.encode().lower().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs``, and where ``learn`` holds: (word, n, c)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, learned = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(every.keys(), pa.binary()), pa.array(every.values(), pa.int64()), pa.array([learned[w] for w in every], pa.int64())],
                names=["word", "n", "c"],
            )

        for batch in batches:
            for text, learn in zip(batch.column("text"), batch.column("learn").to_pylist(), strict=True):
                words = words_of(text.as_py())
                every.update(words)
                if learn:
                    learned.update(words)
                if len(every) > MAX_COUNTED:
                    yield rows()
                    every.clear()
                    learned.clear()
        if every:
            yield rows()

    counts = docs.select("text", "learn").mapInArrow(count, "word binary, n long, c long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def piece_counts(words: DataFrame, model_file: str) -> dict[int, int]:
    """How often the vocabulary's pieces occur in the learned words: as many rows as it has pieces at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model, found = sentencepiece.SentencePieceProcessor(model_file=model_file), Counter()
        for batch in batches:
            words = [w.decode() for w in batch.column("word").to_pylist()]
            for pieces, c in zip(model.encode(words, num_threads=1), batch.column("c").to_pylist(), strict=True):
                for piece in pieces:
                    found[piece] += c
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["piece", "n"])

    pieces = words.where("c > 0").select("word", "c").mapInArrow(count, "piece long, n long")
    return {r.piece: r.n for r in pieces.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


class Lattice:
    """Log-probabilities of words as sums over every way to spell them with a vocabulary's pieces.

    ``pieces`` maps pieces to log-probabilities, ``byte`` is that of a single byte, which
    spells characters that no piece has.
    """

    def __init__(self, pieces: dict[str, float], byte: float):
        self._byte = byte
        # Also holds the beginnings of pieces, as None, so that a walk along a word ends early.
        self._arcs: dict[str, float | None] = {p[:n]: None for p in pieces for n in range(1, len(p))} | pieces

    def log_probability(self, word: str) -> float:
        text = WORD_START + word
        paths: list[list[float]] = [[0.0], *([] for _ in text)]
        for start in range(len(text)):
            if not paths[start]:
                continue
            here = _log_sum(paths[start])
            paths[start] = []
            for end in range(start + 1, len(text) + 1):
                part = text[start:end]
                if part not in self._arcs:
                    break
                if (arc := self._arcs[part]) is not None:
                    paths[end].append(here + arc)
            if self._arcs.get(text[start]) is None:
                paths[start + 1].append(here + self._byte * len(text[start].encode()))
        return _log_sum(paths[-1])


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def piece_lattice(counts: dict[int, int], ends: int, model_file: str) -> Lattice:
    """The lattice of a sentencepiece vocabulary with scores from ``counts``; a document ends ``ends`` times."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    in_bytes = sum(n for i, n in counts.items() if model.is_byte(i))
    total = math.log(sum(counts.values()) + ends + len(usual) + 256)
    scores = {model.id_to_piece(i): math.log(counts.get(i, 0) + 1) - total for i in usual}
    return Lattice(scores, math.log((in_bytes + 256) / 256) - total)


def scored_words(words: DataFrame, total: int, types: int, lattice: Lattice) -> DataFrame:
    """``words`` with the log10 probability of each.

    A word is either taken whole, as often as it was learned less a discount, or spelled from
    pieces, in all possible ways; the two add up. ``total`` also counts the ends of texts, and
    ``types`` the distinct words learned.
    """
    spelled = DISCOUNT * types / max(total, 1) if types else 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for word, c in zip(batch.column("word").to_pylist(), batch.column("c").to_pylist(), strict=True):
                rest = math.log(spelled) + lattice.log_probability(word.decode())
                scores.append((_log_sum([rest, math.log((c - DISCOUNT) / total)]) if c else rest) / LN10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["word", "n", "c", "score"])

    return words.select("word", "n", "c").mapInArrow(score, "word binary, n long, c long, score double")


def document_sums(docs: DataFrame, common: dict[bytes, tuple]) -> DataFrame:
    """The number of words per document, sums over its common words, and its other words.

    Returns (row, doc_id, words, known, base, score, word, n): for each document a row with its
    sums, and one without doc_id for each of its distinct words that ``common`` lacks. The number
    ``row`` keeps documents apart whose doc_id is null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)
    ids = docs.schema["doc_id"].dataType
    id_type = to_arrow_type(ids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look_up = shared.value.get
        for batch in batches:
            sums, rest = [], []
            for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = words_of(text.as_py())
                known, base, score = 0, 0.0, 0.0
                for word, n in Counter(words).items():
                    if (found := look_up(word)) is None:
                        rest.append((row, word, n))
                    else:
                        known += n * found[0]
                        base += n * found[1]
                        score += n * found[2]
                # No word has a blank, so this one matches none; it spreads the rows of the join.
                sums.append((row, doc_id, len(words), known, base, score, b" %d" % row))
                if len(rest) > 500_000:
                    yield _sums(sums, rest, id_type)
                    sums, rest = [], []
            yield _sums(sums, rest, id_type)

    schema = f"row long, doc_id {ids.simpleString()}, words long, known long, base double, score double, word binary, n long"
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return numbered.mapInArrow(add, schema)


def _sums(sums: list[tuple], rest: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    row, doc_id, words, known, base, score, none = zip(*sums) if sums else [()] * 7
    rare_row, rare, n = zip(*rest) if rest else [()] * 3
    gap = [0] * len(rest)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*row, *rare_row], pa.int64()), pa.array([*doc_id, *([None] * len(rest))], id_type), pa.array([*words, *gap], pa.int64()), pa.array([*known, *gap], pa.int64()),
            pa.array([*base, *gap], pa.float64()), pa.array([*score, *gap], pa.float64()),
            pa.array([*none, *rare], pa.binary()), pa.array([*([0] * len(sums)), *n], pa.int64()),
        ],
        names=["row", "doc_id", "words", "known", "base", "score", "word", "n"],
    )


def score_documents(docs: DataFrame, learn: Column, model_file: str) -> DataFrame:
    """The log10 probability of every whole text under a model learned where ``learn`` holds.

    The model spells words with the pieces of an existing vocabulary and sums over all
    segmentations; their probabilities, and those of whole words, come from the learned texts.
    Common words are looked up in each task. The others are joined to the table of all words,
    so no task holds the whole vocabulary of the corpus.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per row of
    ``docs``: tokens are words and one end per text; base_score is that of an add-one unigram
    model. A null or empty text has just the end. With nothing to learn from, all words are
    spelled from equally likely pieces.
    """
    rows = texts(docs).withColumn("learn", F.coalesce(learn, F.lit(False)))
    words = word_counts(rows).persist()
    ends = rows.where("learn").count()
    n_words, types = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    total = n_words + ends
    lattice = piece_lattice(piece_counts(words, model_file), ends, model_file)
    table = saved(scored_words(words, total, types, lattice))
    types += ends > 0
    words.unpersist()

    base = F.log10((F.col("c") + 1) / F.lit(float(total + types + 1)))
    table = table.select("word", "n", (F.col("c") > 0).cast("int").alias("known"), base.alias("base"), "score")
    every = table.agg(F.sum("n")).first()[0] or 0
    often = F.col("n") >= max(1, COMMON_SHARE * every)
    common = {bytes(r.word): (r.known, r.base, r.score) for r in table.where(often).toLocalIterator()}
    sums = document_sums(rows, common)
    rare = table.where(~often).select("word", *[F.col(c).alias(f"word_{c}") for c in ("known", "base", "score")])

    def both(column: str) -> Column:
        return F.sum(F.col(column) + F.col("n") * F.coalesce(f"word_{column}", F.lit(0))).alias(column)

    found = sums.join(rare, "word", "left").groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("words").alias("words"), *map(both, ("known", "base", "score")))
    end_base = math.log10((ends + 1) / (total + types + 1))
    end_score = math.log10(max(ends, 1) / max(total, 1))
    return found.select(
        "doc_id",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + end_score).alias("score"),
    )


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-probability; a seventh of the documents is held out from learning."""
    held_out = remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    model_file = os.path.join(tokenizer_dir(None), "piece_bpe_32k.model")
    scores = score_documents(documents(spark, sf_dir), ~held_out, model_file)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
