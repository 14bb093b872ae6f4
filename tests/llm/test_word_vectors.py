"""The quality network on made-up texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest

from documents import table
from furrow.llm import word_vectors

WORDS = [f"w{i}" for i in range(300)]


def made_text(good: bool, seed: int) -> str:
    """Made-up prose, or made-up rows of a menu."""
    random.seed(seed)
    words = random.choices(WORDS, k=random.randint(20, 200))
    return " ".join(words) + "." if good else " | ".join(words)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, made_text(i % 3 > 0, i)) for i in range(600)]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (None, made_text(True, 7)), (1003, " ".join(made_text(True, k) for k in range(3000))), (5, made_text(False, 5))]
    known = spark.createDataFrame([(i, int(i % 3 > 0) if i % 50 else None) for i in range(400)], "doc_id long, quality int")
    found = word_vectors.quality_scores(table(spark, rows), known)
    assert found.columns == ["doc_id", "score", "predicted"]
    return rows, found.collect()


def test_held_out_documents_are_told_apart(scored):
    right = [r.predicted == (r.doc_id % 3 > 0) for r in scored[1] if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert sum(right) >= 0.95 * len(right) == 190


def test_every_row_has_a_score(scored):
    rows, found = scored
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in rows)
    assert all(0 <= r.score <= 1 for r in found)
    assert len({r.score for r in found if r.doc_id in (1000, 1001, 1002)}) == 1
    assert [r.predicted for r in found if r.doc_id in (None, 1003)] == [1, 1]


def test_without_labels_all_scores_are_equal(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = word_vectors.quality_scores(table(spark, {1: "a b", 2: "c"}), none).collect()
    assert {r.score for r in found} == {0.5}
    assert word_vectors.quality_scores(table(spark, []), none).count() == 0


def test_contexts_stay_within_a_text():
    words = np.array([1, 2, 3, 4], np.uint16)
    read = word_vectors._Read(words, np.zeros(4, np.int64), np.array([0, 0, 1, 1]))
    index = word_vectors._WORD_INDEX.astype(int) + word_vectors._FORM_INDEX[0]
    for start, end in ((0, 4), (1, 3)):
        assert (word_vectors._contexts(read, start, end) == index[[2, 1, 4, 3]][start:end]).all()
