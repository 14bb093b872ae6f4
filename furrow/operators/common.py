"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Items = Sequence[str] | DataFrame | None

def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    Spark still plans this as a hash or sort-merge join: ``<=>`` is an
    equi-join condition.  The right side's key columns are dropped.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def keep_items(df: DataFrame, items: Items, column: str = "item") -> DataFrame:
    """Rows whose item is chosen; ``None`` keeps every row, an empty list none.

    A DataFrame of items is applied as a semi-join, so long selections never
    travel through the driver.
    """
    if items is None:
        return df
    if isinstance(items, DataFrame):
        chosen = items.select(F.col(items.columns[0]).alias(column)).distinct()
        return df.join(chosen, column, "left_semi")
    items = [items] if isinstance(items, str) else list(items)
    if not items:
        return df.filter(F.lit(False))
    return df.filter(F.col(column).isin(items))


def byte_rank(order: Column, name: str = "position") -> Column:
    """1-based rank in the given order, as an INT.

    Used on bounded dimension lists (items, weeks), which a single task sorts.
    """
    return F.dense_rank().over(Window.orderBy(order)).cast("int").alias(name)


def axis(df: DataFrame, *cols: str) -> Column:
    """The rows of a calendar-sized DataFrame as one array, a scalar subquery.

    ``expand_over`` densifies another DataFrame along it without a join.  The
    array is computed once per query and has about 52 entries per year.
    """
    return df.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias("axis")).scalar()


def expand_over(df: DataFrame, along: Column, *keys: str) -> DataFrame:
    """Repeat every row of ``df`` once per element of the array ``along``.

    The rows are dealt by ``keys`` over as many tasks as a shuffle has.  Before
    the expansion they are few and small, so adaptive execution would otherwise
    leave them in one task, which would then make and write every dense row.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).select("*", F.inline(along))
