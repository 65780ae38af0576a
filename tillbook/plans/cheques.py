"""Jobs that process clearing house notices for deposited cheques."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.functions.periods import timestamp_ntz_lit
from tillbook.operators import cheques
from tillbook.operators.posting import BALANCE_COLUMNS
from tillbook.operators.steps import BOUNCED, CLEARED
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books
from tillbook.sources.journals import HANDLED_NOTICES


def cheques_in_transit(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the difference between each account's balances against its uncleared cheques."""
    tables = map(
        Books(spark, input_dir).read, ("accounts", "txn_log", "cheque_clearings")
    )
    return cheques.reconcile_in_transit(*tables, as_of)


def clear_cheques(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settled_until: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Settle cheques in transit from clearing notices and return the outcome of each notice.

    The input balances already reflect notices up to and including ``settled_until``. Later notices
    are split into ``applied_notices`` and ``refused_notices``, bounced cheques are copied to
    ``returned_cheques``, and the balances in ``accounts`` are updated.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    is_after_cutoff = col("cleared_at") > timestamp_ntz_lit(settled_until)
    with books.release("clear_cheques") as release:
        processed = books.read("cheque_clearings").filter(~is_after_cutoff)
        if books.has(HANDLED_NOTICES):
            processed = processed.unionByName(books.stored(HANDLED_NOTICES))
        pending = books.requests(
            "cheque_clearings", HANDLED_NOTICES, where=is_after_cutoff
        )
        pending = release.append(
            HANDLED_NOTICES, pending.select(*processed.columns)
        ).read()
        settled = cheques.settle(
            pending, processed, books.read("txn_log"), books.read("accounts")
        )
        is_applied = col("outcome").isin(CLEARED, BOUNCED)
        outcomes = release.split(
            settled, is_applied, "applied_notices", "refused_notices", append=True
        ).read()
        release.append("returned_cheques", outcomes.filter(col("outcome") == BOUNCED))
        release.replace(
            "accounts",
            cheques.apply_clearing_outcomes(books.stored("accounts"), outcomes),
        )
    return outcomes.select(
        "clearing_id", "txn_id", "account_id", "amount", "outcome", *BALANCE_COLUMNS
    )
