"""Toxicity scores of documents from learned terms, their misspellings and their context."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import bounded_labels, documents, labels, remainder, texts

FOLDS, HELD_OUT_FOLD = 5, 0
# A term must follow at least so many different words in toxic texts: copies of one text show one.
MIN_CONTEXTS = 5
# Standard errors by which a term's log-odds of being in a toxic text must exceed even odds.
MIN_EVIDENCE = 3.0
# Terms of fewer characters must be spelled exactly.
MIN_FUZZY = 5
WINDOW = 4
MAX_CACHED_WORDS = 400_000

EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[]^_`{|}~«»“”„‘’…¿¡"
LOOKALIKE_SIGNS = str.maketrans("013457@$!", "oieastasi")
QUOTES = re.compile(r"[\"“”„«»]")
# Words that report what somebody else said, in the languages of the corpus.
REPORTING = frozenset(
    "said says say called quote quoted quotes quoting wrote writes word words term terms phrase insult insults slur "
    "sagte sagt nannte zitat wort wörter beleidigung dit disait appelé mot mots citation insulte "
    "dijo dice llamó palabra palabras cita insulto".split()
)


def plain_words(text: str) -> list[str]:
    """Words in lower case, without punctuation around them."""
    return [w.strip(EDGES) for w in text.lower().split()]


class FuzzyLexicon:
    """Finds the term that a word is, or is one edit away from.

    The states are those of a Levenshtein automaton run along a trie of all terms at once:
    (node, edits, awaited), where ``awaited`` is the second letter of two that changed places.
    Sets of states are kept with the letters that lead on from them, so most words end after a
    few steps.
    """

    def __init__(self, terms: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._term: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._term.append(None)
                node = self._next[node][letter]
            self._term[node] = term
        self._states = [self._with_gaps({(0, 0, "")})]
        self._numbers = {self._states[0]: 0}
        self._steps: list[dict[str, int]] = [{}]

    def _with_gaps(self, states: set) -> frozenset:
        """Adds the states in which the word lacks the term's next letter."""
        gaps = {(child, 1, "") for node, edits, awaited in states if not edits and not awaited for child in self._next[node].values()}
        return frozenset(states | gaps)

    def _step(self, number: int, letter: str) -> int:
        after = set()
        for node, edits, awaited in self._states[number]:
            children = self._next[node]
            if awaited:
                if letter == awaited:
                    after.add((node, edits, ""))
                continue
            if letter in children:
                after.add((children[letter], edits, ""))
            if not edits:
                after.add((node, 1, ""))
                for first, child in children.items():
                    after.add((child, 1, ""))
                    if letter in self._next[child]:
                        after.add((self._next[child][letter], 1, first))
        state = self._with_gaps(after)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._steps.append({})
        self._steps[number][letter] = self._numbers[state]
        return self._numbers[state]

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and the number of edits, 0 or 1."""
        number = 0
        for letter in word:
            following = self._steps[number].get(letter)
            number = self._step(number, letter) if following is None else following
            if not self._states[number]:
                return None
        ends = [
            (edits, term) for node, edits, awaited in self._states[number]
            if not awaited and (term := self._term[node]) and (not edits or len(term) >= MIN_FUZZY)
        ]
        return min(ends)[::-1] if ends else None


class ToxicTerms(dict):
    """Word to (weight, is exact), or None; remembers the words it has seen, up to a limit."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights, self._lexicon = weights, FuzzyLexicon(sorted(weights))

    def __missing__(self, word: str) -> tuple[float, bool] | None:
        found = self._lexicon.find(word)
        if found is None and not word.isalpha():
            found = self._lexicon.find(word.translate(LOOKALIKE_SIGNS))
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = hit = found and (self._weights[found[0]], not found[1])
        return hit


def evidence(text: str, terms: ToxicTerms) -> list[float]:
    """What a text shows: log-scaled sums of exact, misspelled and quoted terms, and their number.

    A term counts as quoted between quotation marks, or with a reporting word within four
    words of it.
    """
    words = plain_words(text)
    hits = [(i, hit) for i, word in enumerate(words) if word and (hit := terms[word])]
    exact = misspelled = quoted = 0.0
    if hits:
        raw = text.split()
        marks = np.cumsum([len(QUOTES.findall(w)) for w in raw])
        for i, (weight, is_exact) in hits:
            opened = marks[i - 1] % 2 if i else 0
            near = words[max(0, i - WINDOW) : i + WINDOW + 1]
            if (opened and marks[-1] > marks[i - 1]) or QUOTES.match(raw[i]) or not REPORTING.isdisjoint(near):
                quoted += weight
            elif is_exact:
                exact += weight
            else:
                misspelled += weight
    return [math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.log1p(len({words[i] for i, _ in hits}))]


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts, with their log-odds, from rows (text, toxic).

    Every word is counted and tested where the rows are; only terms that pass are gathered.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str | None], list[int]] = {}  # texts of either label by word and, if toxic, the word before
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = plain_words(text.as_py())
                first = {}
                for before, word in zip(["", *words], words):
                    if len(word) > 2:
                        first.setdefault(word, before)
                        if toxic:
                            found.setdefault((word, before), [0, 0])
                for word, before in first.items():
                    found.setdefault((word, before if toxic else None), [0, 0])[toxic] += 1
            word, before = zip(*found) if found else [()] * 2
            others, toxic_texts = zip(*found.values()) if found else [()] * 2
            columns = [pa.array(word, pa.string()), pa.array(before, pa.string()), pa.array(toxic_texts, pa.int64()), pa.array(others, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "before", "n", "m"])

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    seen = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "word string, before string, n long, m long")
    seen = seen.groupBy("word", "before").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    terms = seen.groupBy("word").agg(F.sum("n").alias("n"), F.sum("m").alias("m"), F.count("before").alias("contexts"))
    n, m = F.col("n"), F.col("m")
    cells = n + 0.5, F.lit(sizes.get(1, 0)) - n + 0.5, m + 0.5, F.lit(sizes.get(0, 0)) - m + 0.5
    odds = F.log(cells[0] * cells[3] / (cells[1] * cells[2]))
    error = F.sqrt(sum((1 / c for c in cells), F.lit(0.0)))
    passed = terms.where(F.col("contexts") >= MIN_CONTEXTS).select("word", odds.alias("odds"), error.alias("error"))
    return {r.word: r.odds for r in passed.where(F.col("odds") > MIN_EVIDENCE * F.col("error")).collect()}


def evidence_rows(docs: DataFrame, terms: dict[str, float], *more: str) -> DataFrame:
    """``evidence`` of every text in column x, next to the columns ``more``."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _terms(terms)
        for batch in batches:
            found = [evidence(text.as_py(), known) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in more), pa.array(found, pa.list_(pa.float64()))], names=[*more, "x"])

    rows = docs.select(*more, "text")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text"]
    return rows.mapInArrow(show, ", ".join([*columns, "x array<double>"]))


_made: list[tuple[dict, ToxicTerms]] = []  # the latest lexicon of this worker process


def _terms(weights: dict[str, float]) -> ToxicTerms:
    if not _made or _made[0][0] != weights:
        _made[:] = [(weights, ToxicTerms(weights))]
    return _made[0][1]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton steps, the first being the constant's."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def toxicity_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The probability that each whole text is toxic: (doc_id, score, predicted).

    ``labelled`` has the rows (text, toxic) to learn terms and the weights of the four kinds of
    evidence from. Nothing but the text enters a score. A null
    or empty text has no evidence and gets the score of texts without any. With no labels to
    learn from, every score is 0. Returns one row per row of ``docs``.
    """
    labelled = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    terms = learn_terms(labelled)
    fitted = evidence_rows(labelled, terms, "toxic").groupBy("x", "toxic").count().collect()
    weights = [-math.inf] + [0.0] * 4
    if fitted:
        rows = np.repeat(np.array([r.x for r in fitted]), [r["count"] for r in fitted], axis=0)
        weights = fit_logistic(rows, np.repeat([r.toxic for r in fitted], [r["count"] for r in fitted]))
    sums = sum((F.lit(float(w)) * F.get("x", F.lit(i)) for i, w in enumerate(weights[1:])), F.lit(float(weights[0])))
    scored = evidence_rows(texts(docs), terms, "doc_id").select("doc_id", (1 / (1 + F.exp(-sums))).alias("score"), "x")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("x").alias("evidence"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    docs = documents(spark, sf_dir)
    held_out: Column = remainder(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD
    known = labels(spark, sf_dir).where(~held_out).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(F.broadcast(bounded_labels(known)), "doc_id").select("text", "toxic")
    scores = toxicity_scores(docs, labelled)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")
