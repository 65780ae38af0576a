"""Bank codes. Comparisons ignore case and trailing spaces, but leading spaces are significant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, rtrim, substring, upper

# Transaction types.
CASH_DEPOSIT = "CD"
CASH_WITHDRAWAL = "CW"
CHEQUE_DEPOSIT = "CQD"
TXN_TYPES = (CASH_DEPOSIT, CASH_WITHDRAWAL, CHEQUE_DEPOSIT)

# Account statuses.
OPEN = "O"
INOPERATIVE = "I"
CLOSED = "C"

CODE_COLUMNS = ("branch_id", "product_id", "txn_type", "new_txn_type", "status")


def normalise_code(code: Column | str) -> Column:
    """Uppercase a code and trim trailing spaces for comparison."""
    return upper(rtrim(code))


def get_code_columns(df: DataFrame) -> list[str]:
    """Return the names of the DataFrame's code columns."""
    return [name for name in df.columns if name in CODE_COLUMNS]


def normalise_codes(df: DataFrame) -> DataFrame:
    """Normalise every code column in the DataFrame."""
    codes = {name: normalise_code(name) for name in get_code_columns(df)}
    return df.withColumns(codes) if codes else df


def has_code(column: str, code: str) -> Column:
    """Return whether a normalised column matches a user-supplied code."""
    return col(column) == normalise_code(lit(code))


def is_type(*txn_types: str) -> Column:
    """Return whether the normalised ``txn_type`` is in ``txn_types``; null for a null type."""
    return col("txn_type").isin(*txn_types)


def is_manager() -> Column:
    """Return whether the normalised ``designation`` equals MANAGER, which excludes assistants."""
    return normalise_code("designation") == "MANAGER"


def is_teller() -> Column:
    """Return whether ``designation`` starts with T, which covers tellers and trainees."""
    return substring("designation", 1, 1).isin("T", "t")


def counts_by_type(condition: Column | None = None) -> list[Column]:
    """Build one count aggregate per transaction type, optionally filtered by ``condition``."""
    names = ("cash_deposits", "cash_withdrawals", "cheque_deposits")
    return [
        count_if(
            is_type(code) if condition is None else is_type(code) & condition
        ).alias(name)
        for code, name in zip(TXN_TYPES, names)
    ]
