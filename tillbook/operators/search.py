"""Search transactions and accounts. An omitted filter matches any value, including null."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.codes import has_code
from tillbook.sources.schemas import TXN_COLUMNS


def matching_transactions(
    log: DataFrame,
    account_id: int | None = None,
    txn_type: str | None = None,
    amount: Decimal | None = None,
) -> DataFrame:
    """Filter transactions by account, type and amount."""
    if account_id is not None:
        log = log.filter(col("account_id") == account_id)
    if txn_type is not None:
        log = log.filter(has_code("txn_type", txn_type))
    if amount is not None:
        log = log.filter(col("amount") == amount)
    return log.select(*TXN_COLUMNS)


def matching_accounts(
    accounts: DataFrame,
    account_ids: Iterable[int] | None = None,
    above: Decimal | None = None,
    below: Decimal | None = None,
    branch_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Filter accounts by id, cleared balance range (exclusive bounds), branch and product."""
    for column, code in (("branch_id", branch_id), ("product_id", product_id)):
        if code is not None:
            accounts = accounts.filter(has_code(column, code))
    if account_ids is not None:
        accounts = accounts.filter(col("account_id").isin(*account_ids))
    if above is not None:
        accounts = accounts.filter(col("cleared_balance") > above)
    if below is not None:
        accounts = accounts.filter(col("cleared_balance") < below)
    return accounts
