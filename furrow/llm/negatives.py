"""Hard negatives: rows of another label that score almost as high as an anchor's own kind."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import saved

# A task holds at most about so many rows and anchors; a small table is cut into more, smaller parts.
ROWS, ANCHORS, SMALL_ROWS, SMALL_PARTS = 1 << 17, 1 << 14, 1 << 12, 64
# Anchors that one spanning tree connects, and the most rows it scores at once.
TREE, STEP = 1 << 10, 1 << 12
# Where so large a share of a tree level's scores is needed, all of them are computed at once.
DENSE = 0.05
# Whole numbers up to this size are exact as doubles.
EXACT = 2.0**53
# Beyond any score.
ANY = 1 << 62

FOUND = "anchor_id long, positive_id long, id long, score long"


class _Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _rows(table: pa.Table) -> _Rows:
    """Ids, labels and whole-number vectors; shorter vectors end in zeros."""
    column = table.column("embedding").combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    width = int(lengths.max(initial=0))
    vectors = np.zeros((len(lengths), width))
    vectors[np.arange(width) < lengths[:, None]] = values
    return _Rows(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), vectors)


def spanning_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The shortest tree over all points: its levels from the root down, as (members, their
    parents, distances between both)."""
    many = len(points)
    parent, depth = np.zeros(many, np.int64), np.zeros(many, np.int64)
    away = np.linalg.norm(points - points[0], axis=1)
    length, waiting = away.copy(), np.ones(many, bool)
    waiting[0] = False
    for _ in range(1, many):
        one = int(np.argmin(np.where(waiting, away, np.inf)))
        waiting[one], length[one] = False, away[one]
        depth[one] = depth[parent[one]] + 1
        new = np.linalg.norm(points - points[one], axis=1)
        closer = waiting & (new < away)
        away[closer], parent[closer] = new[closer], one
    levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
    return [(at, parent[at], length[at]) for at in levels]


class _Best:
    """The highest scores for each anchor and window so far, ties going to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.reach = low.copy()  # from which score on a row would still be among the best
        none = np.zeros(0, np.int64)
        self.found = [(none, none, none) for _ in range(low.shape[1])]

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for window in range(self.low.shape[1]):
            fits = (scores >= self.reach[anchor, window]) & (scores <= self.high[anchor, window])
            if not fits.any():
                continue
            a, i, s = (np.concatenate(x) for x in zip(self.found[window], (anchor[fits], ids[fits], scores[fits])))
            order = np.lexsort((i, -s, a))
            a, i, s = a[order], i[order], s[order]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            full = place == self.keep - 1
            self.reach[a[full], window] = np.maximum(self.reach[a[full], window], s[full])
            self.found[window] = tuple(x[place < self.keep] for x in (a, i, s))


def search(rows: _Rows, anchors: _Rows, best: _Best, same_label: bool) -> None:
    """Finds the rows whose score with an anchor lies in one of its windows.

    A row's score with an anchor is its score with the parent in the tree, give or take the
    distance between both times the row's norm. Rows whose range misses all of an anchor's
    windows aren't scored with it; they hand the range on to the next level.
    """
    norms = np.linalg.norm(rows.vectors, axis=1)
    largest = norms.max(initial=0) * np.linalg.norm(anchors.vectors, axis=1).max(initial=0)
    kind = np.float64 if largest < EXACT else np.int64
    vectors, points = rows.vectors.astype(kind), anchors.vectors.astype(kind)
    slack = 1 + 1e-9 * largest
    for first in range(0, len(points), TREE):
        members = np.arange(first, min(first + TREE, len(points)))
        tree = spanning_tree(anchors.vectors[members])
        start, step = 0, STEP // 16
        while start < len(vectors):
            part = slice(start, start + step)
            start, step = start + step, min(STEP, 2 * step)
            least = np.empty((len(members), len(vectors[part])))
            most = np.empty_like(least)
            for level, (at, parents, lengths) in enumerate(tree):
                here = members[at]
                other = anchors.ids[here][:, None] != rows.ids[part]
                wanted = ((anchors.labels[here][:, None] == rows.labels[part]) == same_label) & other
                if level:
                    spread = lengths[:, None] * norms[part] + slack
                    low, high = least[parents] - spread, most[parents] + spread
                    wanted &= (high >= best.reach[here].min(axis=1)[:, None]) & (low <= best.high[here].max(axis=1)[:, None])
                if not level or wanted.mean() > DENSE:
                    scores = points[here] @ vectors[part].T
                    least[at] = most[at] = scores
                    wanted &= (scores >= best.reach[here].min(axis=1)[:, None]) & (scores <= best.high[here].max(axis=1)[:, None])
                    i, j = np.nonzero(wanted)
                    found = scores[i, j]
                else:
                    i, j = np.nonzero(wanted)
                    found = np.einsum("ij,ij->i", points[here[i]], vectors[part][j])
                    low[i, j] = high[i, j] = found
                    least[at], most[at] = low, high
                best.add(here[i], rows.ids[part][j], found.astype(np.int64))


def _found(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The best ``keep`` rows of every window of every anchor, from all pairs of a part of the
    rows and a part of the anchors."""
    n, m = rows.count(), anchors.count()
    row_parts = max(math.ceil(n / ROWS), min(SMALL_PARTS, math.ceil(n / SMALL_ROWS)), 1)
    anchor_parts = max(math.ceil(m / ANCHORS), 1)

    def part(parts: int, name: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)

    def every(parts: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    left = rows.select("*", part(row_parts, "row_part"), every(anchor_parts, "anchor_part"))
    # Anchors come from the same table, so their columns need identities of their own.
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], part(anchor_parts, "anchor_part"), every(row_parts, "row_part"))

    def scan(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 4
        if left.num_rows and right.num_rows:
            some, near = _rows(left), _rows(right)
            width = max(some.vectors.shape[1], near.vectors.shape[1])
            some, near = (r._replace(vectors=np.pad(r.vectors, ((0, 0), (0, width - r.vectors.shape[1])))) for r in (some, near))
            windows = [right.column(c).combine_chunks() for c in ("positives", "low", "high")]
            many = windows[0].value_lengths().to_numpy()
            tables = []
            for column, empty in zip(windows, (0, ANY, -ANY)):  # no score lies in the windows that pad short lists
                table = np.full((len(many), many.max()), empty, np.int64)
                table[np.arange(many.max()) < many[:, None]] = column.flatten().to_numpy()
                tables.append(table)
            best = _Best(tables[1], tables[2], keep)
            search(some, near, best, same_label)
            found = [(near.ids[a], tables[0][a, w], i, s) for w, (a, i, s) in enumerate(best.found)]
            out = [np.concatenate(x) for x in zip(*found)]
        return pa.table([pa.array(x, pa.int64()) for x in out], names=["anchor_id", "positive_id", "id", "score"])

    keys = ["row_part", "anchor_part"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scan, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a band below it.

    ``vectors`` has the columns vec_id, label and embedding; ``is_anchor`` picks the anchors from
    it. A component x counts as floor(256 x), and a score is the whole-number inner product with
    the anchor. Higher scores come first, then smaller ids. An anchor's positives are the first
    rows of its label. Its negatives for a positive are the first rows of other labels that
    score from ``least`` to ``most`` percent of what the positive scores. Scores and their multiples
    by 9 must fit 64 bits.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows take
    no part whose label or vector is null, or that have a null or non-finite component. A
    shorter vector counts as one that ends in zeros. If rows repeat a vec_id, the least of them
    by label and vector counts. An empty table or one without anchors gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf) & ~F.isnan(x))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor"))
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def longs(*values: Column | int) -> Column:
        return F.array(*[v if isinstance(v, Column) else F.lit(v) for v in values]).cast("array<long>")

    everything = anchors.withColumns({"positives": longs(-1), "low": longs(-ANY), "high": longs(ANY)})
    own = _found(rows, everything, positives, same_label=True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    own = saved(own)
    score = F.col("positive_score")
    # Whole numbers from least to most percent of the score; div rounds towards zero.
    low, high = (_floor_percent(score, -least) * -1, _floor_percent(score, most))
    bands = own.select(F.col("anchor_id").alias("vec_id"), F.struct("positive_id", low.alias("low"), high.alias("high")).alias("band"))
    bands = bands.groupBy("vec_id").agg(F.sort_array(F.collect_list("band")).alias("bands"))
    banded = anchors.join(bands, "vec_id").select(
        "vec_id", "label", "embedding", F.col("bands.positive_id").alias("positives"), F.col("bands.low").alias("low"), F.col("bands.high").alias("high")
    )
    found = _found(rows, banded, negatives, same_label=False).join(own, ["anchor_id", "positive_id"])
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _floor_percent(score: Column, percent: int) -> Column:
    """The greatest whole number that is at most so many percent of a whole number."""
    divisor = 100 // math.gcd(100, percent)
    scaled = score * (percent * divisor // 100)
    return F.call_function("div", scaled - F.pmod(scaled, F.lit(divisor)), F.lit(divisor))
