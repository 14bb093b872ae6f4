"""Quality rules for documents: fixed minimum rules, and limits learned per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.common import documents, let, saved, texts, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# For each measure, how far above the usual range a document may lie at least.
MARGINS = {"symbol_share": 0.05, "upper_share": 0.3, "repeat_share": 0.35, "line_share": 0.5, "word_length": 4.0}
SPREAD = 3.0
# A group with fewer documents takes the limits of its language, and then those of the table.
MIN_GROUP = 200
# Ratio between the bounds of neighbouring bins: a quantile is right to within 2 percent.
BIN_RATIO = 1.04
SMALLEST = 1e-4


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Windows are sorted by a 64-bit hash, so that equal ones are neighbours.
    """
    def windows(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(
            F.transform(places, lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(3)]).alias("h"), i.alias("i")))
        )

    def covered(s: Column) -> Column:
        def same(k: Column) -> Column:
            mine = F.get(s, k)["h"]
            near = [F.coalesce(mine == F.get(s, k + step)["h"], F.lit(False)) for step in (-1, 1)]
            return near[0] | near[1]

        twice = F.filter(F.transform(s, lambda x, k: F.when(same(k), x["i"])), lambda i: i.isNotNull())
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))

    return F.when(F.size(words) < 3, 0).otherwise(let(let(words, windows), covered))


def text_counts(docs: DataFrame, *more: str) -> DataFrame:
    """Counts of words, symbols, capitals and repetition in every whole text, one row per document."""
    text = F.col("text")

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeated_lines = let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own")))
    rows = texts(docs, *more).select(
        "doc_id", *more,
        let(word_array(text), counts).alias("w"),
        repeated_lines.alias("l"),
        without(" \t\n\x0b\x0c\r").cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    return rows.select(
        "doc_id", *more, "w.n_words", "word_chars", "n_symbols",
        (F.col("l.all") - F.col("l.own")).cast("long").alias("n_dup_lines"),
        "w.n_repeat_words", "n_capitals", F.col("l.all").alias("n_lines"),
    )


def measures() -> dict[str, Column]:
    """The measures that learned limits apply to, from the columns of ``text_counts``."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "upper_share": share("n_capitals", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "line_share": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
    }


def quantile_sketches(values: DataFrame) -> DataFrame:
    """Quantile sketches of each measure per language and source: counts in logarithmic bins.

    Two sketches merge by adding the counts of equal bins, so they can be kept and added to
    as documents arrive. Returns (lang, source, measure, bin, n).
    """
    one = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in MARGINS]))
    place = F.floor(F.log(F.greatest(F.col("m.x"), F.lit(SMALLEST))) / F.log(F.lit(BIN_RATIO))).cast("int")
    rows = values.select("lang", "source", one.alias("m"))
    return rows.groupBy("lang", "source", "m.measure", place.alias("bin")).agg(F.count("*").alias("n"))


def limits(sketches: DataFrame) -> DataFrame:
    """The highest value that each measure may have, per language and source: (lang, source, limits).

    It lies above the third quartile by three times the range between the quartiles, and by a
    fixed margin at least. Small groups take the quartiles of the merged sketches of their
    language, or of the whole table.
    """
    def quartiles(keys: list[str], level: str) -> DataFrame:
        merged = sketches.groupBy(*keys, "measure", "bin").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*keys, "measure")
        ranked = merged.select(
            "*", F.sum("n").over(group.orderBy("bin")).alias("upto"), F.sum("n").over(group).alias("all")
        )
        middle = F.pow(F.lit(BIN_RATIO), F.col("bin") + 0.5)
        at = [F.min(F.when(F.col("upto") >= q * F.col("all"), middle)).alias(n) for q, n in ((0.25, "q1"), (0.75, "q3"))]
        found = ranked.groupBy(*keys, "measure").agg(*at, F.max("all").alias("all"))
        return found.select(*[F.col(k).alias(f"{level}_{k}") for k in [*keys, "measure"]], F.struct("all", "q1", "q3").alias(level))

    groups = sketches.select("lang", "source", "measure").distinct()
    fine, by_lang, every = quartiles(["lang", "source"], "fine"), quartiles(["lang"], "by_lang"), quartiles([], "every")
    same = F.col("measure") == F.col("fine_measure")
    found = groups.join(fine, same & F.col("lang").eqNullSafe(F.col("fine_lang")) & F.col("source").eqNullSafe(F.col("fine_source")))
    found = found.join(by_lang, (F.col("measure") == F.col("by_lang_measure")) & F.col("lang").eqNullSafe(F.col("by_lang_lang")))
    found = found.join(every, F.col("measure") == F.col("every_measure"))
    use = (
        F.when(F.col("fine.all") >= MIN_GROUP, F.col("fine"))
        .when(F.col("by_lang.all") >= MIN_GROUP, F.col("by_lang"))
        .otherwise(F.col("every"))
    )
    margin = F.create_map(*[F.lit(x) for pair in MARGINS.items() for x in pair])[F.col("measure")]
    limit = use["q3"] + F.greatest(margin, SPREAD * (use["q3"] - use["q1"]))
    return found.groupBy("lang", "source").agg(
        *[F.max(F.when(F.col("measure") == m, limit)).alias(f"max_{m}") for m in MARGINS]
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Which documents pass the quality rules, with the counts the rules use.

    A document fails the fixed rules with fewer than 50 words, or with over half of its words
    in repeated three-word windows. It fails the learned ones if its share of symbols, capitals,
    repeated words or repeated lines, or its mean word length, lies far above what is usual for
    its language and source. Languages and sources that are null form groups of their own. A
    null or empty text has no words and fails. An empty table gives an empty result.

    Returns one row per row of ``docs``.
    """
    counted = saved(text_counts(docs, "lang", "source"))
    values = counted.withColumns(measures())
    allowed = limits(quantile_sketches(values)).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "*").drop("lang", "source")
    found = values.join(
        allowed, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for m in MARGINS:
        usual = usual & (F.col(m) <= F.col(f"max_{m}"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & usual).alias("kept"), *MARGINS,
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its counts and whether it passes the quality rules."""
    return quality_verdicts(documents(spark, sf_dir))
