"""Small made-up documents with odd rows: nulls, empty texts, copies, long texts, clashing columns."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, id long, part int"


def table(spark: SparkSession, rows: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """A table of documents with further columns whose names operators also use."""
    pairs = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame([(i, t, None, None, None, False, 7, 1) for i, t in pairs], SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up sentences of eleven words that no other seed has."""
    made = [f"w{seed}x{i}" + ("." if i % 11 == 10 else "") for i in range(words)]
    return " ".join(made)
