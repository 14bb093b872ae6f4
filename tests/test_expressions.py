"""Column expressions checked against brute-force Python versions."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from furrow.functions.expressions import (
    farm_label,
    item_slug,
    money_text,
    order_ratio,
    parse_date,
    parse_double,
    parse_whole,
    percent_text,
    round2,
    share_label,
    strict_sum,
)


def brute_round2(x: float) -> float:
    lo_n = math.floor(x * 100)
    lo, hi = lo_n / 100, math.ceil(x * 100) / 100
    d_lo, d_hi = x - lo, hi - x
    if d_lo < d_hi:
        return lo
    if d_hi < d_lo:
        return hi
    return lo if lo_n % 2 == 0 else hi


def test_round2_matches_brute_force(spark):
    values = [i / 1000 for i in range(0, 20000, 7)] + [0.125, 2.625, 2.875, 2.675, 1 / 3, 28.999999999999996, -2.675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["x"]: r["r"] for r in df.select("x", round2("x").alias("r")).collect()}
    assert all(got[v] == brute_round2(v) for v in values)
    assert got[0.125] == 0.12 and got[2.625] == 2.62 and got[2.875] == 2.88


def test_text_formats(spark):
    df = spark.createDataFrame([(2.625, 1 / 3), (1250.0, 0.125), (2.0, 1.0), (None, None)], "x double, s double")
    got = [tuple(r) for r in df.select(money_text("x"), percent_text("s")).collect()]
    assert got == [("$2.62", "33%"), ("$1,250.00", "12%"), ("$2.00", "100%"), (None, None)]


def test_strict_sum_blanks_on_any_null(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), ("b", 3.0)], "k string, v double")
    got = dict(df.groupBy("k").agg(strict_sum("v").alias("s")).collect())
    assert got == {"a": None, "b": 5.0}


def test_order_ratio_cases(spark):
    df = spark.createDataFrame([(5.0, 40.0), (3.0, 0.0), (0.0, 0.0), (None, 4.0), (6.0, 4.0)], "o double, a double")
    got = [r[0] for r in df.select(order_ratio("o", "a")).collect()]
    assert got == [0.125, 1.0, 0.0, None, 1.5]


def test_labels_and_slugs(spark):
    df = spark.createDataFrame(
        [("Ash", "Primary"), ("Bo", "Primary - Specialty"), ("Cy", "Secondary"), ("Di", "Secondary - Specialty"),
         ("Ed", "Other"), ("Fa", None), ("Gil", "primary")],
        "farm string, detail string",
    )
    assert [r[0] for r in df.select(farm_label()).collect()] == ["Ash*", "Bo**", "Cy***", "Di****", "Ed", "Fa", "Gil"]
    items = spark.createDataFrame([("Lettuce - Salad Mix",), ("Leek-Baby",), ("a  b",)], "item string")
    assert [r[0] for r in items.select(item_slug()).collect()] == ["Lettuce_SaladMix", "Leek_Baby", "ab"]


def test_share_label_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 1, 8), (26, 2, 25), (25, 0, 25), (None, None, None), (3, 1, 8)],
                               "s bigint, p bigint, m bigint")
    got = [r[0] for r in df.select(share_label("s", "p", "m")).collect()]
    expected = []
    for s, p, m in [(1, 1, 8), (26, 2, 25), (25, 0, 25), (None, None, None), (3, 1, 8)]:
        if s is None:
            expected.append(None)
        elif p > 0:
            q = Fraction(s, m) * 100
            expected.append(f"{s}({round(q)}%)")
        else:
            expected.append(str(s))
    assert got == expected == ["1(12%)", "26(104%)", "25", None, "3(38%)"]


def test_cell_parsers(spark):
    cells = [" 12 ", "12.0", "7.5", "n/a", "", "  ", "1e3", "-3", "+.5", "0x10", "Infinity", "2147483648"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(parse_double("c").alias("d"), parse_whole("c").alias("i")).collect()
    assert [r["d"] for r in got] == [12.0, 12.0, 7.5, None, None, None, None, -3.0, 0.5, None, None, 2147483648.0]
    assert [r["i"] for r in got] == [12, 12, None, None, None, None, None, -3, None, None, None, None]
    dates = spark.createDataFrame([("2024-07-08",), (" 2024-07-08 ",), ("TBD",), ("2024-13-01",), ("",)], "c string")
    got = [r[0] for r in dates.select(parse_date(F.col("c"))).collect()]
    assert [str(d) if d else None for d in got] == ["2024-07-08", "2024-07-08", None, None, None]


def test_cells_trim_tabs_and_line_breaks(spark):
    # A no-break space (U+00A0) is not trimmed: only the ASCII white-space characters are.
    cells = ["\t7\r", "\n 12.5 \f", " 12", "\u00a012"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [tuple(r) for r in df.select(parse_whole("c"), parse_double("c")).collect()]
    assert got == [(7, 7.0), (None, 12.5), (12, 12.0), (None, None)]


def test_cell_band(spark):
    from furrow.functions.expressions import cell_band

    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (400.0,), (None,)], "v double")
    assert [r[0] for r in df.select(cell_band("v")).collect()] == ["<= 1", "<= 1", "> 1", "> 1", None]


def test_expanding_repeats_each_row_along_the_axis(spark):
    from pyspark.sql import functions as F

    from furrow.operators import common

    weeks = spark.range(5).select(F.col("id").cast("string").alias("season_week"))
    items = spark.createDataFrame([("Plum",), ("Leek",)], "item string")
    dense = common.expand_over(items, common.axis(weeks, "season_week"), "item")
    assert sorted(map(tuple, dense.collect())) == [(i, str(w)) for i in ("Leek", "Plum") for w in range(5)]
