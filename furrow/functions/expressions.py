"""Column expressions with the hub's arithmetic and display rules.

All of them are built from ``pyspark.sql.functions``, so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Farm tiers and the marks appended to a farm's name, in display order.
TIER_MARKS = {
    "Primary": "*",
    "Primary - Specialty": "**",
    "Secondary": "***",
    "Secondary - Specialty": "****",
}

# Categories the item search offers.
PRODUCE_CATEGORIES = ("Produce - Vegetables", "Produce - Fruits")

# Shown on an item card whose catalog note is missing.
NOTE_PLACEHOLDER = "FILL ME IN PLEASE!!!"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnOrName) -> Column:
    """Sum that is null when any input is null (one blank value blanks the total).

    Spark's ``sum`` skips nulls; the hub's totals must not, so that one blank
    order removes a cell instead of silently under-counting it.  Both parts are
    ordinary partial aggregates, so the map-side combine still applies.
    """
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def availability(av_min: ColumnOrName = "av_min", av_max: ColumnOrName = "av_max") -> Column:
    """Offered quantity of a line: the upper bound when given, else the lower bound."""
    return F.coalesce(_col(av_max), _col(av_min))


def is_positive_offer(av_min: ColumnOrName = "av_min", av_max: ColumnOrName = "av_max") -> Column:
    """Either bound above zero; a null bound is not above zero."""
    return F.coalesce(_col(av_min) > 0, F.lit(False)) | F.coalesce(_col(av_max) > 0, F.lit(False))


def round2(x: ColumnOrName) -> Column:
    """Round to two decimals: the nearer of floor(100x)/100 and ceil(100x)/100.

    Computed in double arithmetic; on a tie the candidate whose hundredths are
    even wins.  This is neither ``round`` nor ``bround``, which work on the
    decimal expansion and disagree with it on values such as 2.675.
    """
    x = _col(x)
    lo_n = F.floor(x * 100)
    lo = lo_n / 100
    hi = F.ceil(x * 100) / 100
    d_lo = x - lo
    d_hi = hi - x
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(d_lo < d_hi, lo)
        .when(d_hi < d_lo, hi)
        .when(F.pmod(lo_n, F.lit(2)) == 0, lo)
        .otherwise(hi)
    )


def whole_number(x: ColumnOrName) -> Column:
    """A double that is already whole up to residue, as a BIGINT."""
    return F.round(_col(x), 0).cast("long")


def order_ratio(order_qty: ColumnOrName, avail: ColumnOrName) -> Column:
    """Ordered over available, uncapped.

    With nothing available the ratio is 1 if anything was ordered and 0
    otherwise; a missing order gives a missing ratio.
    """
    o = _col(order_qty)
    a = _col(avail)
    return (
        F.when(o.isNull(), F.lit(None).cast("double"))
        .when(a.isNull() | (a == 0), F.when(o > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.try_divide(o, a))
    )


def farm_label(farm: ColumnOrName = "farm", detail: ColumnOrName = "detail") -> Column:
    """Farm name followed by its tier mark; other or missing tiers add nothing."""
    d = _col(detail)
    mark = None
    for tier, stars in TIER_MARKS.items():
        mark = F.when(d == tier, stars) if mark is None else mark.when(d == tier, stars)
    return F.concat(_col(farm), mark.otherwise(""))


def item_slug(item: ColumnOrName = "item") -> Column:
    """Column-safe item name: spaces deleted and every '-' turned into '_'."""
    return F.translate(_col(item), "- ", "_")


def money_text(x: ColumnOrName) -> Column:
    """Dollar text of ``round2(x)``: '$', thousands commas and two decimals."""
    r = round2(x)
    return F.when(r < 0, F.concat(F.lit("-$"), F.format_number(-r, 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(r, 2))
    )


def percent_text(share: ColumnOrName) -> Column:
    """Whole-percent text of ``round2(share)``, such as '33%' for 1/3."""
    return F.concat(whole_number(round2(share) * 100).cast("string"), F.lit("%"))


def members_served(prcnt_amnt: ColumnOrName, members: ColumnOrName) -> Column:
    """Members a share line served: fraction times head count, rounded up, in doubles."""
    return F.ceil(_col(prcnt_amnt).cast("double") * _col(members).cast("double")).cast("long")


def partial_share(served: ColumnOrName, members: ColumnOrName) -> Column:
    """1 when a line served other than the whole head count, else 0."""
    return (_col(served) != _col(members)).cast("int")


def share_label(served: ColumnOrName, partial_lines: ColumnOrName, members: ColumnOrName) -> Column:
    """``served`` as text, or ``served(p%)`` when some line was partial.

    ``p`` is served over head count times 100, rounded half to even.
    """
    s = _col(served)
    pct = F.bround(F.try_divide(s.cast("double"), _col(members).cast("double")) * 100, 0).cast("long")
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(_col(partial_lines) > 0, F.concat(s.cast("string"), F.lit("("), pct.cast("string"), F.lit("%)")))
        .otherwise(s.cast("string"))
    )


def legacy_share_label(served: ColumnOrName, partial_lines: ColumnOrName) -> Column:
    """Older label: ``served`` as text, with the literal '_(%)' when some line was partial."""
    s = _col(served)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(_col(partial_lines) > 0, F.concat(s.cast("string"), F.lit("_(%)")))
        .otherwise(s.cast("string"))
    )


def note_or_placeholder(note: ColumnOrName = "farmer_dashboard_notes") -> Column:
    """Catalog note, or the placeholder asking for one."""
    return F.coalesce(_col(note), F.lit(NOTE_PLACEHOLDER))


def month_start(d: ColumnOrName = "date") -> Column:
    """First day of the date's month, as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")


def cell_band(value: ColumnOrName, cut: float = 1.0) -> Column:
    """Display band of a matrix cell: '<= 1' for empty or token cells, '> 1' for real quantities."""
    v = _col(value)
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v <= cut, F.lit(f"<= {cut:g}")).otherwise(
        F.lit(f"> {cut:g}")
    )


# White space trimmed from sheet cells: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim leading and trailing white space; an empty result becomes null."""
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_double(c: ColumnOrName) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null."""
    t = blank_to_null(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_whole(c: ColumnOrName) -> Column:
    """Trimmed text as an INT when it is a whole plain number ('7.0' is 7), else null."""
    d = parse_double(c)
    return F.when((d == F.floor(d)) & (F.abs(d) <= 2147483647), d.cast("int"))


def parse_date(c: ColumnOrName) -> Column:
    """Trimmed ISO yyyy-mm-dd text as a DATE, else null ('TBD' and blanks included)."""
    t = blank_to_null(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def padded_week(week: ColumnOrName) -> Column:
    """Week number as text of at least two digits ('07')."""
    w = _col(week).cast("string")
    return F.when(F.length(w) < 2, F.lpad(w, 2, "0")).otherwise(w)


__all__ = [
    "ISO_DATE",
    "NOTE_PLACEHOLDER",
    "PLAIN_NUMBER",
    "PRODUCE_CATEGORIES",
    "TIER_MARKS",
    "availability",
    "blank_to_null",
    "cell_band",
    "farm_label",
    "is_positive_offer",
    "item_slug",
    "legacy_share_label",
    "members_served",
    "money_text",
    "month_start",
    "note_or_placeholder",
    "order_ratio",
    "padded_week",
    "parse_date",
    "parse_double",
    "parse_whole",
    "partial_share",
    "percent_text",
    "round2",
    "share_label",
    "strict_sum",
    "whole_number",
]
