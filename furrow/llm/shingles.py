"""Sets of word shingles, their MinHash values, and the components of similar sets."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import components, saved, stored

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bits of the filter that tells which sets are worth reading in full: 8 MB at any input.
FILTER_BITS = 1 << 26


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted 64-bit hashes, from the words' hashes.

    Fewer words form a single run, and no words an empty set. Two of a text's runs share a hash
    with a probability below 1e-7 even if it has a million words.
    """
    return np.unique(word_runs(words, min(size, len(words)))) if len(words) else words


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in order."""
    many = max(0, len(words) - size + 1)
    runs = words[:many]
    for k in range(1, size):
        runs = _mixed(runs) + words[k : many + k]
    return _mixed(runs)


def minhashes(values: np.ndarray, starts: np.ndarray, functions: int) -> np.ndarray:
    """A row of ``functions`` MinHash values for each set; the sets lie one after the other in
    ``values``, from ``starts`` on, and none is empty."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, (functions, 2), np.uint64)
    out = np.empty((len(starts), functions), np.uint64)
    for i, (a, b) in enumerate(factors):
        out[:, i] = np.minimum.reduceat(values * (a | np.uint64(1)) + b, starts)
    return out


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit for each id's remainder, in bytes: a filter that lets every one of ``ids`` pass."""
    place = F.pmod("id", F.lit(FILTER_BITS)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        found[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of ``ids`` the filter lets pass: all that it was made of and a few others."""
    place = ids % FILTER_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _similar(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m members with so many in common have that Jaccard similarity."""
    return 100 * common >= percent * (n + m - common)


def _sizes_allow(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(_similar(common, F.size("x"), F.size("y"), percent)).select("a", "b")


def similar_components(keyed: DataFrame, members: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Connects sets whose Jaccard similarity is at least ``percent``: (node, component).

    ``keyed`` has rows (id, n, key) for each different set: its size and each of its table keys, one
    of which similar sets share almost surely. A key may have several columns, all those after n.
    ``members`` gets a table of ids and returns their full sets (id, members).

    All sets with a key are compared with the least of them only, so a group of n near copies
    makes n pairs for each key and not their square. That can miss a link between two sets
    where the least one is unlike either. So wherever sets that met stay in different
    components, the links between these components are then searched for exactly.
    """
    least = F.min(F.struct("id", "n")).over(Window.partitionBy(*keyed.columns[2:]))
    met = keyed.select(F.col("id").alias("a"), F.col("n").alias("n_a"), least.alias("low")).where("a > low.id")
    met = stored(met.select("a", F.col("low.id").alias("b"), "n_a", F.col("low.n").alias("n_b")).distinct())
    likely = met.where(_sizes_allow(F.col("n_a"), F.col("n_b"), percent))
    ids = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(members(ids))
    links = saved(_confirmed(likely, sets, percent))
    found = components(links)
    more = _links_between(met, found, sets, percent)
    if more.isEmpty():
        return found
    return components(_stars(found).union(more))


def _stars(found: DataFrame) -> DataFrame:
    """Known components as links to their least node, so that only new links take rounds to settle."""
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _groups(met: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The sets that met each least one b: (b, id, n, c, step), c being their component and step
    that of their size on a logarithmic scale."""
    scale = math.log(100 / percent) + 1e-9
    named = found.select(F.col("node").alias("a"), "component")
    return met.join(named, "a", "left").select(
        "b", F.col("a").alias("id"), F.col("n_a").alias("n"), F.coalesce("component", "a").alias("c"), F.floor(F.log("n_a") / scale).alias("step")
    )


def _centred(changed: DataFrame) -> DataFrame:
    """``changed`` with differences from the members that most sets of a group have, not from its least one.

    What the least one alone has or lacks is in every difference from it, so these have much in common.
    """
    often = changed.select("b", F.explode("changes").alias("member")).groupBy("b", "member").agg(F.count("*").alias("often"))
    usual = often.join(changed.groupBy("b").agg(F.count("*").alias("sets")), "b").where("2 * often > sets")
    usual = usual.groupBy("b").agg(F.collect_list("member").alias("usual"))
    other = F.concat(F.array_except("changes", "usual"), F.array_except("usual", "changes"))
    return changed.join(usual, "b", "left").withColumn("changes", F.when(F.col("usual").isNull(), F.col("changes")).otherwise(other)).drop("usual")


def _links_between(met: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of sets that met, by their differences from what is usual there.

    Each set was compared with the least of every key it has. Left to compare are sets that met
    the same least one, lie in different components, and have sizes that allow a link: sizes in
    the same step of a logarithmic scale or in the next.

    A set's difference is what it has more or less than the members that most sets of its group
    have. Two sets differ by no more than their differences together. So all sets that are surely
    similar to the one with the least difference for its size are linked to it at once. Of any
    other similar pair at least one is far from the usual members, and the two
    share nearly half of either's difference or more. Near copies of a text each differ from it in
    their own way. So a large group of them makes few candidates, even beside many sets
    that are just not similar enough, whereas whole sets would share most members.

    That is an exact prefix filter on the differences: members that no other component has come
    first, then the others from the rarest to the most common.
    """
    groups = _groups(met, found, percent)
    around = Window.partitionBy("b").orderBy("step").rangeBetween(-1, 1)
    steps = groups.groupBy("b", "step").agg(F.min("c").alias("c0"), F.max("c").alias("c1"))
    steps = steps.select("b", "step", F.min("c0").over(around).alias("c0"), F.max("c1").over(around).alias("c1"))
    near = groups.join(steps.where("c0 < c1").select("b", "step"), ["b", "step"]).select("b", "id", "c")
    least = sets.select(F.col("id").alias("b"), F.col("members").alias("low"))
    changes = F.concat(F.array_except("members", "low"), F.array_except("low", "members"))
    changed = stored(near.join(sets, "id").join(least, "b").select("b", "id", "c", F.size("members").alias("n"), changes.alias("changes")))
    # Similar sets of n and m members differ in at most alike / total * (n + m) members. So sets
    # are surely similar if their spare differences add up to 0 or more.
    alike, total = 100 - percent, 100 + percent
    centred = _centred(changed).withColumn("d", F.size("changes"))
    centred = stored(centred.withColumn("spare", alike * F.col("n") - total * F.col("d")))
    best = centred.groupBy("b").agg(F.max(F.struct("spare", "id", "c")).alias("best"))
    centred = centred.join(best, "b").withColumn("sure", F.col("spare") + F.col("best.spare") >= 0)
    sure = centred.where("sure and c <> best.c").select(F.col("id").alias("a"), F.col("best.id").alias("b"))
    centred = centred.withColumn("c", F.when(F.col("sure"), F.col("best.c")).otherwise(F.col("c")))
    rows = stored(
        centred.select("b", "id", "c", "n", "d", (F.col("c") != F.col("best.c")).alias("far"), F.col("best.spare").alias("most"), F.explode("changes").alias("member"))
    )
    shared = rows.groupBy("b", "member").agg(F.count("*").alias("often"), F.min("c").alias("c0"), F.max("c").alias("c1"))
    shared = rows.join(shared.where("c0 < c1").select("b", "member", "often"), ["b", "member"])
    mine = Window.partitionBy("b", "id")
    place = F.col("d") - F.count("*").over(mine) + F.row_number().over(mine.orderBy("often", "member")) - 1
    # One set of each pair is far, and has less to spare than the best one lacks.
    front = 2 * total * F.col("place") < total * F.col("d") + alike * F.col("n") - F.col("most")
    shared = shared.withColumn("place", place).withColumn("front", front)
    shared = stored(shared.where("far or front").drop("most", "often"))
    x, y = shared.where("front").alias("x"), shared.where("far").alias("y")

    def early(one: str, other: str) -> Column:
        """Whether the member comes early enough in one set's difference for the two to be similar."""
        most = total * (F.col(f"{one}.d") - F.col(f"{other}.d")) + alike * (F.col("x.n") + F.col("y.n"))
        return 2 * total * F.col(f"{one}.place") <= most

    pairs = x.join(
        y,
        (F.col("x.b") == F.col("y.b")) & (F.col("x.member") == F.col("y.member")) & (F.col("x.c") != F.col("y.c"))
        & (~F.col("x.far") | (F.col("x.id") < F.col("y.id"))) & early("x", "y") & early("y", "x"),
    )
    likely = _confirmed(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), sets, percent)
    return saved(likely.union(sure).distinct())
