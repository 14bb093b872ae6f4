"""Exact deduplication of documents by salted combining of equal texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, lower_ascii, saved, spread_join, texts


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def exact_groups(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 32
) -> DataFrame:
    """Which documents have equal texts once A-Z are in lower case, and which of them stays.

    Equal texts are combined in three stages, each grouping by the whole text and not by its
    digest alone: within each input partition, within each salted part of a digest's rows, and
    over the parts. So a text that fills a third of the table costs no task more than its
    share, and texts that merely share a digest stay apart.

    Returns (doc_id, keep_id, group_size, kept, digest), one row per row of ``docs``; the row
    with the largest doc_id stays. A null text equals an empty one. Rows that repeat both
    doc_id and text are one document and get the same answer. A null doc_id stays only where
    a text has no other. An empty table gives an empty result.
    """
    rows = texts(docs).select("doc_id", lower_ascii(F.col("text")).alias("text"))
    rows = rows.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("part")
    parts = rows.groupBy("digest", part, "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    # Partitioned by digest, both of the next groupings work where the rows already are.
    whole = (
        parts.repartition("digest")
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"))
    )
    digests = whole.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    digests = saved(digests.where("group_size > 1 or texts > 1"))
    clashes = digests.where("texts > 1").select("digest")
    # A digest of one text stands for that text, as the groupings above compared them in full.
    found = spread_join(rows.select("doc_id", "digest"), digests.drop("texts"), ["digest"], "doc_id", salts)
    if clashes.isEmpty():
        return _answers(found)
    apart = spread_join(
        rows.join(clashes, "digest", "left_semi"), whole, ["digest", "text"], "doc_id", salts
    )
    return _answers(found.join(clashes, "digest", "left_anti").unionByName(apart.drop("text")))


def _answers(found: DataFrame) -> DataFrame:
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "digest",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, and the text's SHA-256."""
    found = exact_groups(documents(spark, sf_dir))
    return found.withColumnRenamed("digest", "text_sha256")
