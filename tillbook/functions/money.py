"""Exact decimal arithmetic for money. No floating-point types are used."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillbook.functions.codes import CASH_DEPOSIT, CASH_WITHDRAWAL, CHEQUE_DEPOSIT

MONEY = "decimal(19,4)"
WIDE_MONEY = "decimal(38,4)"
SMALLEST_UNIT = Decimal("0.0001")

# Python decimal precision needed to add WIDE_MONEY amounts and take percentages without rounding.
DECIMAL_DIGITS = 48


def to_wide_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for sums and other computed amounts."""
    return amount.cast(WIDE_MONEY)


def to_stored_money(amount: Column) -> Column:
    """Cast an amount to the storage type. Overflow fails the job, even with ANSI mode off."""
    cast_amount = amount.try_cast(MONEY)
    message = concat(lit("Too large to store: "), amount.cast("string"))
    return when(
        cast_amount.isNull() & amount.isNotNull(), raise_error(message)
    ).otherwise(cast_amount)


def or_zero(value: Column | str) -> Column:
    """Replace a null count or amount with 0."""
    return coalesce(value, lit(0))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return to_wide_money(F.sum(amount))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return to_wide_money(or_zero(F.sum(amount)))


def signed_amount(txn_type: str = "txn_type", amount: str = "amount") -> Column:
    """Return a transaction's signed balance change; 0 for unknown types and null amounts."""
    type_col = col(txn_type)
    amount_col = col(amount)
    return or_zero(
        when(type_col.isin(CASH_DEPOSIT, CHEQUE_DEPOSIT), amount_col).when(
            type_col == CASH_WITHDRAWAL, -amount_col
        )
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2)


def divide_truncated(amount: Column, parts: Column | int) -> Column:
    """Return ``amount / parts`` truncated to four decimals; null unless ``parts`` is positive.

    Spark rounds decimal division, so the remainder is subtracted first to truncate toward zero.
    """
    divisor = when(lit(parts) > 0, lit(parts)).cast("decimal(20,0)")
    return to_wide_money((amount - amount % (divisor * lit(SMALLEST_UNIT))) / divisor)
