"""Helpers shared by the document operators: column expressions, skew-safe joins, components."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import shared_dir

# White space that separates words: the blank and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]+"

# Classifiers learn from about so many labelled documents at most.
MAX_LABELLED = 200_000


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of documents below ``sf_dir``."""
    return spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table of document labels below ``sf_dir``."""
    return spark.read.parquet(posixpath.join(sf_dir, "labels.parquet"))


def bounded_labels(known: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` rows of a labelled table at most, chosen by a hash of doc_id."""
    share = min(1.0, most / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads; a null text counts as an empty one.

    Other columns of ``docs``, whatever their names, play no part.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was.

    ``lower`` does just that to texts without characters beyond ASCII, and faster.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def word_array(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def remainder(doc_id: Column, of: int) -> Column:
    """The CRC-32 of the id's text modulo ``of``: a split that never changes."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % of


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as Parquet: for large tables, which take half the space or less that way.

    Readers load only the columns they use.
    """
    session = df.sparkSession
    path = posixpath.join(session.sparkContext.getCheckpointDir() or shared_dir(session), f"table-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return session.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, table: DataFrame, on: Sequence[str], by: str, salts: int = 32) -> DataFrame:
    """Left join to a table with one row per key, when few keys may hold most of ``rows``.

    Each key's rows are dealt over ``salts`` parts by their column ``by``, and the table's
    rows are repeated once for each part.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    parts = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(parts, [*on, "_salt"], "left").drop("_salt")


def keep_documents(docs: DataFrame, ids: DataFrame, merge: bool = True) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; a null id matches a null id.

    Where rows repeat a doc_id that stays, one of them is returned, or all without ``merge``.
    """
    chosen = saved(ids.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_n")))

    def among(few: DataFrame) -> DataFrame:
        return docs.join(few, docs["doc_id"].eqNullSafe(few["_id"]), "left_semi")

    repeated = chosen.where("_n > 1")
    if not merge or repeated.isEmpty():
        return among(chosen)
    return among(chosen.where("_n = 1")).unionByName(among(repeated).dropDuplicates(["doc_id"]))


def keep_rows(docs: DataFrame, chosen: Callable[[DataFrame], DataFrame], merge: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` keeps, each by its own text even if its doc_id is null or repeated.

    ``chosen`` gets the rows and returns the doc_id of those that stay. If ids are null or
    repeated, it gets a hash of id and text as doc_id, and the id itself as _own_id. With
    ``merge``, rows that are equal in id and text become one.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return keep_documents(docs, chosen(docs), merge)
    named = docs.withColumns({"_own_id": F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})
    return keep_documents(named, chosen(named), merge).withColumn("doc_id", F.col("_own_id")).drop("_own_id")


def components(links: DataFrame) -> DataFrame:
    """The connected components of a graph: (node, component), component being its least node.

    ``links`` has integer columns a and b. Rounds of large-star and small-star steps replace
    links by links to ever smaller nodes until each node has one, to the least of its
    component. Nodes without a link to another node are not returned.
    """
    def lowest(both: DataFrame) -> DataFrame:
        return both.groupBy("u").agg(F.min("v").alias("m"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = saved(links.where("a <> b").select(high, low).distinct())
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = lowest(both).select("u", F.least("u", "m").alias("m"))
        # Large star: every larger neighbour of u is linked to the least node around u.
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its smaller neighbours are linked to the least of them.
        small = large.join(lowest(large), "u")
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        links = saved(small)
        before, now = now, state(links)
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def tokenizer_dir(folder: str | None) -> str:
    """The folder of public tokenizer files: ``folder``, or what TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
