"""Mixing documents so that the tokens of each domain meet a target share."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import bounded_labels, documents, labels, saved, texts, word_array

# Domains by the labels of quality and toxicity, and the shares of words they should have.
TARGETS = {"good": 0.96, "poor": 0.03, "toxic": 0.01}

# Words are hashed into so many counters, so the classifier has that size at any input.
BUCKETS = 1 << 14
# Documents' worth of the usual share of a word that each domain starts with.
PRIOR = 2.0
# Counters with fewer documents tell nothing: a large domain would seem to avoid their words.
MIN_SEEN = 5
# Words are not independent, so their sum overstates what they show.
TEMPER = 0.3
MAX_ROUNDS = 25
TOLERANCE = 1e-4
# Rates this close to a whole number from 1 on count as that number of copies. Lower ones are left
# to chance, or a domain that should be thinned would vanish.
NEAR_WHOLE = 0.05


def labelled_domains(known: DataFrame) -> DataFrame:
    """(doc_id, domain) from rows of quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return known.select("doc_id", domain.alias("domain")).where(F.col("domain").isNotNull())


def _word_buckets(words: Column) -> Column:
    """The counters of the distinct ones of a text's words."""
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def _add_from(table: Column) -> Callable[[Column, Column], Column]:
    return lambda total, place: total + F.get(table, place)


def domain_posteriors(docs: DataFrame, known: DataFrame, domains: Sequence[str]) -> DataFrame:
    """For each document its words and the probability of each domain: (doc_id, tokens, p).

    A naive Bayes classifier on hashed words learns from the documents in ``known``
    (doc_id, domain), a table of bounded size. Without labels all domains are equally likely.
    """
    rows = texts(docs)
    learned = rows.join(F.broadcast(known), "doc_id")
    of = [F.count_if(F.col("domain") == d).alias(f"d{i}") for i, d in enumerate(domains)]
    seen = learned.select("domain", F.explode(F.concat(_word_buckets(word_array(F.col("text"))), F.array(F.lit(-1)))).alias("bucket"))
    counts = {r.bucket: r[1:] for r in seen.groupBy("bucket").agg(*of).collect()}
    sizes = counts.get(-1, (0,) * len(domains))

    def log_odds(i: int, bucket: int) -> float:
        """Of a document having the word if it is of domain i, against the first domain."""
        row = counts.get(bucket, (0,) * len(domains))
        if sum(row) < MIN_SEEN:
            return 0.0
        usual = sum(row) / sum(sizes)
        here, first = ((row[k] + PRIOR * usual) / (sizes[k] + PRIOR) for k in (i, 0))
        return math.log(here / first)

    scores = [F.lit(0.0)]
    for i in range(1, len(domains)):
        # One constant of text is quicker to plan with than thousands of numbers.
        table = F.split(F.lit(",".join(f"{log_odds(i, b):.4f}" for b in range(BUCKETS))), ",").cast("array<double>")
        total = F.aggregate("buckets", F.lit(0.0), _add_from(table))
        scores.append(F.lit(math.log((sizes[i] + 0.1) / (sizes[0] + 0.1))) + TEMPER * total)
    found = rows.select("doc_id", word_array(F.col("text")).alias("words"))
    found = found.select("doc_id", F.size("words").cast("long").alias("tokens"), _word_buckets(F.col("words")).alias("buckets"))
    found = found.select("doc_id", "tokens", *[s.alias(f"s{i}") for i, s in enumerate(scores)])
    top = F.greatest(*[F.col(f"s{i}") for i in range(len(domains))])
    likely = [F.exp(F.col(f"s{i}") - top) for i in range(len(domains))]
    return found.select("doc_id", "tokens", *[(x / sum(likely, F.lit(0.0))).alias(f"p_{d}") for x, d in zip(likely, domains)])


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float], whole: str, max_rate: float | None = None) -> DataFrame:
    """Adds to each document the rate at which it should be used, 1 being once.

    Least squares brings the expected words of each domain, which are the sum of words x
    posterior x rate, to their targets. The domain ``whole`` keeps as many words as it has, and
    the others are measured against it. With a ``max_rate``, a domain that is too small for its
    target gives all it has. Each round of projected gradient sums a few numbers
    over all documents; the rates follow from those sums, so none are gathered.
    """
    names = list(targets)
    p = [F.col(f"p_{d}") for d in names]
    size = range(len(names))

    def sums(columns: Sequence[Column]) -> list[float]:
        return [x or 0.0 for x in posteriors.agg(*[F.sum(F.col("tokens") * c).alias(f"c{i}") for i, c in enumerate(columns)]).first()]

    have = sums([*p, *[p[i] * p[j] for i in size for j in size]])
    total = have[names.index(whole)] / targets[whole]
    if not total:
        return posteriors.withColumn("rate", F.lit(1.0))
    most = math.inf if max_rate is None else max_rate
    want = [min(targets[d], most * have[i] / total) for i, d in enumerate(names)]
    # The gradient is scaled by the inverse of how the domains overlap, as in a Newton step.
    overlap = [[have[len(names) * (i + 1) + j] / total + (1e-6 if i == j else 0.0) for j in size] for i in size]

    def distance(rate: Column) -> tuple[float, list[float]]:
        off = [now / total - w for now, w in zip(sums([x * rate for x in p]), want)]
        return sum(x * x for x in off), off

    rate, scale = F.lit(1.0), 1.0
    error, off = distance(rate)
    for _ in range(MAX_ROUNDS):
        if math.sqrt(error) < TOLERANCE:
            break
        step = [scale * x for x in _solve(overlap, off)]
        nearer = F.greatest(F.lit(0.0), rate - sum((x * s for x, s in zip(p, step)), F.lit(0.0)))
        if max_rate is not None:
            nearer = F.least(F.lit(max_rate), nearer)
        new_error, new_off = distance(nearer)
        if new_error < error:
            rate, error, off = nearer, new_error, new_off
        else:
            scale /= 2
    return posteriors.withColumn("rate", rate)


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """The solution of a small, positive definite system of linear equations."""
    rows = [[*row, x] for row, x in zip(matrix, right)]
    for i, pivot in enumerate(rows):
        pivot[:] = [x / pivot[i] for x in pivot]
        for j, row in enumerate(rows):
            if j != i:
                row[:] = [x - row[i] * y for x, y in zip(row, pivot)]
    return [row[-1] for row in rows]


def copies(rate: Column, doc_id: Column) -> Column:
    """How often to use a document: its rate, rounded up or down by chance, the same in each run."""
    near = F.round(rate)
    chance = F.pmod(F.xxhash64(doc_id, F.lit("copies")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return F.when((near >= 1) & (F.abs(rate - near) <= NEAR_WHOLE), near).otherwise(F.floor(rate + chance)).cast("int")


def document_rates(docs: DataFrame, known: DataFrame, targets: Mapping[str, float] = TARGETS, whole: str = "good", max_rate: float | None = None) -> DataFrame:
    """The use of each document in a mix whose domains have the shares ``targets`` of all words.

    ``known`` has labels of quality and toxicity for some documents. Returns (doc_id, tokens, a
    posterior p_<domain> each, rate, copies), one row per row of ``docs``. A null or empty text
    has no words. A null doc_id is mixed like any other. An empty table gives an empty
    result.
    """
    posteriors = saved(domain_posteriors(docs, labelled_domains(bounded_labels(known)), list(targets)))
    return fit_rates(posteriors, targets, whole, max_rate).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use every document so that good, poor and toxic text have their target shares."""
    return document_rates(documents(spark, sf_dir), labels(spark, sf_dir))
