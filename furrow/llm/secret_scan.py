"""Incremental secret scans: each distinct text is scanned once per rule version, ever."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import documents, spread_join, texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``at_least`` characters are dropped.

    Give a rule a new ``version`` whenever its pattern changes, so that old texts are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    at_least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule(
        "assign", 1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8,
    ),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more, which are the matches of [0-9a-f]+ that are long enough.
    Rule("hex", 1, "[0-9a-f]{32,}", 0, 32),
)
# Forms that are published by their issuers and hardly occur by chance.
MORE_RULES = (
    Rule("pem", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", 1, "gh[pousr]_[A-Za-z0-9]{36}"),
)
RULES = BASE_RULES + MORE_RULES


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The spans of a rule's matches in ``text``: structs of start, end, place and kind.

    Offsets count code points; the end is exclusive. They are sums of the lengths of the
    matches and of what lies between them.
    """
    def all_of(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))

    lengths = F.zip_with(F.split(text, rule.pattern, -1), all_of(0), lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit).alias("hit")))
    if rule.group:
        lengths = F.zip_with(lengths, all_of(rule.group), lambda x, part: F.struct(x["gap"].alias("gap"), x["hit"].alias("hit"), F.length(part).alias("size")))
    else:
        lengths = F.transform(lengths, lambda x: F.struct(x["gap"].alias("gap"), x["hit"].alias("hit"), x["hit"].alias("size")))
    kind = "struct<start:int,end:int,place:int,kind:string>"
    none = F.array().cast(f"array<{kind}>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        span = F.struct(start.alias("start"), (start + x["hit"]).alias("end"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"))
        spans = F.when(x["size"] >= rule.at_least, F.concat(done["spans"], F.array(span.cast(kind)))).otherwise(done["spans"])
        return F.struct((start + F.coalesce(x["hit"], F.lit(0))).alias("at"), spans.alias("spans"))

    found = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger entries for the texts of ``versions`` (blob, text): (blob, rule, spans).

    ``blob`` is the SHA-256 of the text. A text is scanned once, however many paths and versions
    have it, and only for those rule versions that ``ledger``, the entries of earlier scans, lacks
    for it. Texts without findings have entries too, so they are not scanned again. Append the
    result to the ledger.
    """
    blobs = versions.groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        wanted = F.array(*[F.lit(r.key) for r in rules])
        blobs = blobs.join(done, "blob", "left").where(F.col("done").isNull() | (F.size(F.array_except(wanted, "done")) > 0))
    else:
        blobs = blobs.withColumn("done", F.lit(None).cast("array<string>"))
    scanned = [
        F.when(
            F.col("done").isNull() | ~F.array_contains("done", F.lit(r.key)),
            F.struct(F.lit(r.key).alias("rule"), rule_spans(F.col("text"), r, i).alias("spans")),
        )
        for i, r in enumerate(rules)
    ]
    entries = blobs.select("blob", F.filter(F.array(*scanned), lambda x: x.isNotNull()).alias("entries"))
    return entries.select("blob", F.inline("entries"))


def with_blob(docs: DataFrame) -> DataFrame:
    """(doc_id, text, blob): each row is a path's version, and blob its text's SHA-256."""
    return texts(docs).withColumn("blob", F.sha2(F.col("text").cast("binary"), 256))


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The spans of ``rules`` in each row of ``versions``, read from the ledger: (doc_id, spans).

    Spans are sorted by start and then in the order of ``rules``; a text without any has an
    empty array. A text may be on a third of all paths, so the join deals its rows out.
    """
    current = ledger.where(F.col("rule").isin([r.key for r in rules])).where(F.size("spans") > 0)
    found = current.groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    joined = spread_join(versions.select("doc_id", "blob"), found, ["blob"], "doc_id")
    none = F.array().cast(found.schema["spans"].dataType)
    return joined.select("doc_id", F.coalesce("spans", none).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document, with counts of the base kinds."""
    versions = with_blob(documents(spark, sf_dir))
    found = findings(versions, scan_new(versions))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["place"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"), span_text(spans).alias("spans")
    )
