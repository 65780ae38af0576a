"""Text formatting expressions for account statements."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    greatest,
    length,
    lit,
    rpad,
)

from tillbook.functions.money import round_to_cents


def money_text(amount: Column | str) -> Column:
    """Format an amount with two decimal places and no thousands separators."""
    return round_to_cents(amount).cast("string")


def date_text(day: Column | str) -> Column:
    """Format a date like ``Mar 05, 2024``."""
    return date_format(day, "MMM dd, yyyy")


def pad_text(text: Column | str, width: int) -> Column:
    """Right-pad text with spaces to ``width`` characters, without truncating longer text."""
    text_or_empty = coalesce(text, lit(""))
    return rpad(text_or_empty, greatest(length(text_or_empty), lit(width)), " ")


def concat_line(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, skipping nulls."""
    return concat_ws("", *(lit(part).cast("string") for part in parts))
