"""Column expressions shared by the queries."""

from furrow.functions import expressions
from furrow.functions.expressions import (
    availability,
    farm_label,
    item_slug,
    money_text,
    order_ratio,
    percent_text,
    round2,
    share_label,
    strict_sum,
)

__all__ = [
    "availability",
    "expressions",
    "farm_label",
    "item_slug",
    "money_text",
    "order_ratio",
    "percent_text",
    "round2",
    "share_label",
    "strict_sum",
]
