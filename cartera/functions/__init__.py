"""Column expressions shared by every job: folding, dates, money, predicates."""

from cartera.functions.dates import month_name, parse_dmy
from cartera.functions.money import money_sum, money_sum_or_zero, percent
from cartera.functions.predicates import (
    NO_WRITEOFF_DATE,
    writeoff_date,
    written_off_by_amount,
    written_off_by_amount_or_date,
)
from cartera.functions.text import fold, fold_text, folded_contains, folded_equals, folded_startswith, label

__all__ = [
    "NO_WRITEOFF_DATE",
    "fold",
    "fold_text",
    "folded_contains",
    "folded_equals",
    "folded_startswith",
    "label",
    "money_sum",
    "money_sum_or_zero",
    "month_name",
    "parse_dmy",
    "percent",
    "writeoff_date",
    "written_off_by_amount",
    "written_off_by_amount_or_date",
]
