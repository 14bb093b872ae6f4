"""The hub's tables read from CSV exports give the same views as the Parquet tables (made-up rows)."""

import os

import pytest

from furrow.operators import pricing, shares
from furrow.plans import history, series, supply
from furrow.sources.tables import SCHEMAS, HubTables
from hub import rows, worked_example, write_hub


@pytest.fixture(scope="module")
def roots(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("csv")
    parquet = write_hub(spark, str(base / "parquet"), worked_example())
    csv_root = str(base / "csv")
    for name in SCHEMAS:
        df = spark.read.parquet(os.path.join(parquet, f"{name}.parquet"))
        # Pad the text cells as a sheet export would, and add a column the readers must ignore.
        padded = df.select(*[f"`{c}`" for c in df.columns]).selectExpr(
            *[f"concat(' ', cast(`{c}` as string), ' ') as `{c}`" for c in df.columns], "'x' as extra"
        )
        padded.coalesce(1).write.option("header", True).csv(os.path.join(csv_root, f"{name}.csv"))
    return parquet, csv_root


def test_csv_tables_match_parquet(spark, roots):
    parquet, csv_root = roots
    a, b = HubTables(spark, parquet), HubTables(spark, csv_root, fmt="csv")
    assert b.as_of == a.as_of
    for name in SCHEMAS:
        assert b.table(name).schema == a.table(name).schema
        # A CSV export cannot tell an empty cell from a missing one; both read as null.
        expected = [tuple(None if v == "" else v for v in r) for r in rows(a.table(name), *a.table(name).columns)]
        assert rows(b.table(name), *b.table(name).columns) == sorted(
            expected, key=lambda t: tuple((v is not None, v) for v in t)
        )
    views = [
        lambda t: series.weekly_frame(t),
        lambda t: supply.available_cells(supply.farm_cells(t), t),
        lambda t: pricing.card_rows(t),
        lambda t: history.share_frame(t),
        lambda t: shares.lines_with_members(shares.complete_lines(t), t),
    ]
    for view in views:
        x, y = view(a), view(b)
        assert rows(y, *y.columns) == rows(x, *x.columns)


def test_queries_accept_a_table_bundle(spark, roots):
    parquet, csv_root = roots
    x = supply.available_matrix(spark, parquet)
    y = supply.available_matrix(spark, HubTables(spark, csv_root, fmt="csv"))
    assert rows(y, *y.columns) == rows(x, *x.columns)
