"""Joins, running totals and ordered folds for skewed data, such as a third of rows on one key."""

from tillbook.skew.fold import Fold
from tillbook.skew.joins import lookup
from tillbook.skew.windows import (
    earlier_values,
    first_rows,
    number_rows,
    running_totals,
)

__all__ = [
    "Fold",
    "earlier_values",
    "first_rows",
    "lookup",
    "number_rows",
    "running_totals",
]
