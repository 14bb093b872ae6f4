"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written as Parquet
before the next one reads it. A run that lost executors repeats only the work of its stage.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, keep_rows, labels
from furrow.llm.exact_dedup import exact_groups
from furrow.llm.mixing import document_rates
from furrow.llm.near_dedup import near_groups
from furrow.llm.packing import pack_documents
from furrow.llm.quality import quality_verdicts
from furrow.session import output_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_rows(docs, lambda rows: quality_verdicts(rows).where("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return keep_rows(docs, lambda rows: exact_groups(rows).where("kept"), merge=True)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_rows(docs, lambda rows: near_groups(rows).where("kept"), merge=True)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a mix with little poor and toxic text; none is used twice."""
    def used(rows: DataFrame) -> DataFrame:
        known = labels(spark, sf_dir)
        if "_own_id" in rows.columns:
            ids = rows.select(F.col("doc_id").alias("_row"), F.col("_own_id").alias("doc_id"))
            known = known.join(ids, "doc_id").select(F.col("_row").alias("doc_id"), "quality", "toxic")
        return document_rates(rows, known, max_rate=1.0).where("copies > 0")

    return keep_rows(docs, used)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of at most 2,048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each run writes to a folder of its own."""
    folder = posixpath.join(output_dir(spark, "corpus-pipeline"), uuid.uuid4().hex)
    docs = documents(spark, sf_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
