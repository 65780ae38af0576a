"""Search jobs. Each runs one ``custom`` search if given criteria, otherwise its saved searches."""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.operators import search
from tillbook.sources.books import Books

SAVED_TXN_SEARCHES = {
    "account_type_amount": {
        "account_id": 101,
        "txn_type": "CW",
        "amount": Decimal(2000),
    },
    "type_only": {"txn_type": "CQD"},
}

SAVED_ACCOUNT_SEARCHES = {
    "by_id": {"account_ids": (101, 102)},
    "by_balance": {"above": Decimal(1000), "below": Decimal(2000)},
}


def find_transactions(
    spark: SparkSession,
    input_dir: str,
    *,
    account_id: int | None = None,
    txn_type: str | None = None,
    amount: Decimal | None = None,
) -> DataFrame:
    """Look up logged transactions by any combination of account, type and amount."""
    criteria = {"account_id": account_id, "txn_type": txn_type, "amount": amount}
    log = Books(spark, input_dir).read("txn_log")
    return _run_searches(
        search.matching_transactions, log, criteria, SAVED_TXN_SEARCHES
    )


def find_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    account_id: int | None = None,
    above: Decimal | None = None,
    below: Decimal | None = None,
    branch_id: str | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Look up accounts by any combination of id, cleared balance range, branch and product."""
    account_ids = None if account_id is None else [account_id]
    criteria = {"account_ids": account_ids, "above": above, "below": below}
    criteria |= {"branch_id": branch_id, "product_id": product_id}
    accounts = Books(spark, input_dir).read("accounts")
    return _run_searches(
        search.matching_accounts, accounts, criteria, SAVED_ACCOUNT_SEARCHES
    )


def _run_searches(
    search_fn: Callable[..., DataFrame],
    rows: DataFrame,
    criteria: dict,
    saved_searches: dict[str, dict],
) -> DataFrame:
    has_criteria = any(value is not None for value in criteria.values())
    results = (
        search_fn(rows, **filters).select(lit(name).alias("search_name"), "*")
        for name, filters in (
            {"custom": criteria} if has_criteria else saved_searches
        ).items()
    )
    return reduce(DataFrame.unionByName, results)
