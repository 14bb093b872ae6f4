"""Near-duplicate documents by MinHash tables whose keys combine two small collections."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, spread_join, stored, texts
from furrow.llm.shingles import id_filter, minhashes, passes, shingle_set, similar_components
from furrow.llm.words import slices, text_words

# Each collection has 12 hashes of 3 MinHash values. The 144 pairs of one hash from either are
# the table keys, for which 72 MinHash values suffice instead of 864. At a similarity of 0.8,
# two sets share a key with probability (1 - (1 - 0.8 ** 3) ** 12) ** 2 = 0.9996.
HASHES, ROWS = 12, 3


def _shingle_sets(batch: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words = text_words(batch)
    return [shingle_set(words.hashes[a:b], shingle_words) for a, b in pairwise(words.texts)]


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n, same, left, right): the set's size, its digest and the two hash collections."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in (part for whole in batches for part in slices(whole, "text")):
            sets = _shingle_sets(batch.column("text"), shingle_words)
            full = [i for i, s in enumerate(sets) if len(s)]
            hashes: list = [None] * len(sets)
            if full:
                starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
                values = minhashes(np.concatenate([sets[i] for i in full]), starts, 2 * HASHES * ROWS)
                values = values.reshape(len(full), 2 * HASHES, ROWS)
                joined = values[:, :, 0]
                for k in range(1, ROWS):
                    joined = (joined ^ (joined >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + values[:, :, k]
                for i, row in zip(full, joined.view(np.int64)):
                    hashes[i] = row
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    *(pa.array([None if h is None else h[part] for h in hashes], longs) for part in (slice(HASHES), slice(HASHES, None))),
                ],
                names=["doc_id", "n", "same", "left", "right"],
            )

    return docs.mapInArrow(sign, "doc_id long, n long, same binary, left array<long>, right array<long>")


def _members(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """(id, members): the shingle sets of the documents in ``ids``.

    Tasks leave out nearly all other documents by themselves, so their texts are not shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            wanted = whole.filter(pa.array(passes(shared.value, whole.column("doc_id").to_numpy())))
            for batch in slices(wanted, "text"):
                sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"), shingle_words)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "members"])

    return docs.where("doc_id is not null").mapInArrow(read, "id long, members array<long>").join(ids, "id", "left_semi").dropDuplicates(["id"])


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by near-duplicate links: (doc_id, n_shingles, component_id, kept).

    Two documents are linked if the Jaccard similarity of their sets of word shingles, A-Z in
    lower case, is at least ``percent``. Candidates come from MinHash tables, and full sets
    confirm them. Equal sets count as one from the start, so groups of copies cost nothing.

    Returns one row per row of ``docs``. component_id is the least doc_id that links reach; that
    document stays. A null text or one without words has no shingles and is linked with nothing.
    A null doc_id stays only where no other document has its set. An empty table gives an empty
    result.
    """
    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    signed = stored(_signatures(rows, shingle_words))
    sets = signed.where("n > 0").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("size"), F.any_value("n").alias("n"),
        F.any_value("left").alias("left"), F.any_value("right").alias("right"),
    )
    sets = stored(sets.where("id is not null"))

    def numbered(hashes: str) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, i))

    # Sets are shuffled by the first half of their keys only; the second halves travel as short hashes.
    short = F.transform(numbered("right"), lambda h: h.bitwiseAND(0x7FFFFFFF).cast("int"))
    halves = sets.select("id", "n", F.explode(numbered("left")).alias("left"), short.alias("right")).repartition("left")
    keyed = halves.select("id", "n", "left", F.explode("right").alias("right"))

    found = similar_components(keyed, lambda ids: _members(rows, ids, shingle_words), percent)
    groups = sets.select("same", "id", "size").join(found, sets["id"] == found["node"], "left")
    groups = groups.where("size > 1 or component is not null").select("same", F.coalesce("component", "id").alias("component_id"))
    named = spread_join(signed.select("doc_id", "n", "same"), groups, ["same"], "doc_id")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near copies, by sets of two-word shingles."""
    return near_groups(documents(spark, sf_dir), shingle_words=2)
