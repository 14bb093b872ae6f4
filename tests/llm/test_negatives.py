"""Hard negatives against the full table of scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from furrow.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score int, id long"


def plain_negatives(rows, positives=5, many=10):
    """(anchor, positive, rank, negative and both scores) from all scores of every tenth row."""
    usable = [(i, k, [math.floor(256 * x) for x in v]) for i, k, v in rows if k is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, kind, anchor in usable:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, k) for i, k, v in usable if i != a)
        for s, p, _ in [x for x in scored if x[2] == kind][:positives]:
            band = [x for x in scored if x[2] != kind and 30 * -s <= 100 * -x[0] <= 90 * -s][:many]
            out += [(a, p, rank, i, -s, -score) for rank, (score, i, _) in enumerate(band, 1)]
    return sorted(out)


def mined(spark, rows):
    table = spark.createDataFrame([(i, k, v, 1, 2) for i, k, v in rows], SCHEMA)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return sorted(map(tuple, found.collect()))


def clusters(seed: int, many: int, spread: float) -> list[tuple]:
    """Made-up vectors around a few centres, so that a distance says much about a score."""
    random = np.random.default_rng(seed)
    centres = random.normal(0, 1, (6, 8))
    return [(i, int(random.integers(3)), (centres[i % 6] + spread * random.normal(0, 1, 8)).tolist()) for i in range(many)]


def test_negatives_equal_the_full_table_of_scores(spark):
    rows = clusters(1, 400, 0.05) + [(1000, None, [1.0] * 8), (1010, 1, None), (1020, 1, [math.nan] + [1.0] * 7), (1030, 1, [math.inf] * 8)]
    rows += [(1040, 2, [None] * 8), (1050, 0, [0.0] * 8), (1060, 1, [2.0, 1.0]), (1070, 1, []), (1081, 1, rows[0][2]), (1082, 2, rows[0][2])]
    assert mined(spark, rows) == plain_negatives(rows)


def test_scores_beyond_the_exact_range_of_doubles(spark):
    rows = [(i, k, [x * 2**20 for x in v]) for i, k, v in clusters(2, 60, 0.3)]
    assert mined(spark, rows) == plain_negatives(rows)


def test_a_repeated_id_counts_once_by_its_least_row(spark):
    rows = clusters(3, 50, 0.3)
    again = [(i, 9, v) for i, _, v in rows[:20]]
    assert mined(spark, rows + again + rows) == plain_negatives(rows)


def test_tables_without_anchors_or_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 1, [1.0])]) == []


def test_the_tree_skips_rows_out_of_reach():
    random = np.random.default_rng(5)
    vectors = np.floor(256 * np.array([v for _, _, v in clusters(6, 3000, 0.01)]))
    rows = negatives._Rows(np.arange(3000), random.integers(0, 2, 3000), vectors)
    anchors = negatives._Rows(*(x[::50] for x in rows))
    high = (anchors.vectors**2).sum(axis=1).astype(np.int64)[:, None]
    best = negatives._Best(high * 99 // 100, high, 3000)
    asked = []
    plain = best.add
    best.add = lambda a, i, s: (asked.append(len(a)), plain(a, i, s))
    negatives.search(rows, anchors, best, same_label=True)
    scores = anchors.vectors @ vectors.T
    wanted = (scores >= best.low) & (scores <= high) & (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    assert len(best.found[0][0]) == wanted.sum() > 0
    assert sum(asked) < scores.size / 3
