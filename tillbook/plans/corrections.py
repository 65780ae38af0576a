"""Jobs that apply amendments to logged transactions.

Each amendment is merged into the log by at most one job. If that job does not update balances, the
corrected rows are queued for ``repost_amended_balances``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillbook.functions.periods import day_of
from tillbook.operators import amendments, fee_lines, posting
from tillbook.plans.bookkeeping import Bookkeeper, bookkeeping
from tillbook.plans.requests import get_pending_amendments, require_up_to_date_balances
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.books import Books
from tillbook.sources.journals import (
    HANDLED_AMENDMENTS,
    OVER_LIMIT_AMENDMENTS,
    UNPOSTED_CORRECTIONS,
)


def amend_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    repost: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply amendments in order, rejecting invalid ones and large changes to teller entries.

    Accepted amendments are merged into ``txn_log`` and, if ``repost`` is set, posted to balances.
    Rejected ones are written to ``refused_amendments`` with the reason.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "amend_transactions", policy) as bookkeeper:
        txn_log = books.read("txn_log")
        users = books.read("bank_users")
        evaluated = amendments.validate_amendments(
            _consume_pending_corrections(bookkeeper), txn_log, users, policy
        )
        decisions = bookkeeper.release.split(
            evaluated,
            isnull("reason"),
            "accepted_amendments",
            "refused_amendments",
            append=True,
        ).read()
        accepted = decisions.filter(isnull("reason"))
        corrected = amendments.corrected_rows(accepted, txn_log)
        if repost:
            _repost_corrections(bookkeeper, corrected)
        else:
            bookkeeper.release.append(UNPOSTED_CORRECTIONS, corrected)
        bookkeeper.amend(accepted)
    return decisions.select(
        "amendment_id",
        "txn_id",
        "reason",
        "amount_before",
        "amount_after",
        "txn_type_after",
    )


def merge_amendments_with_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Merge amendments into the log without validation.

    Returns the before and after images of each changed row, also stored in ``amendment_images``.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "merge_amendments_with_images", policy) as bookkeeper:
        pending = _consume_pending_corrections(bookkeeper)
        corrected = amendments.corrected_rows(pending, books.read("txn_log"))
        unposted = bookkeeper.release.append(UNPOSTED_CORRECTIONS, corrected)
        bookkeeper.amend(pending)
        images = bookkeeper.release.append(
            "amendment_images", amendments.drop_unchanged(unposted.read())
        )
    return images.read()


def repost_amended_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Update balances by reversing each original row and posting its amended version.

    Covers amendments that other jobs merged into the log without posting, as well as pending ones.
    Pending amendments are merged in the same release, so a later one reverses the correct amount.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "repost_amended_balances", policy) as bookkeeper:
        pending = _consume_pending_corrections(bookkeeper)
        bookkeeper.amend(pending)
        return _repost_corrections(
            bookkeeper, amendments.corrected_rows(pending, books.read("txn_log"))
        )


def post_amendments_with_fees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate amendments against running balances, post the deltas and revise daily cash fees.

    The log, its high-value copies and the balances are updated together. Amendments are split into
    ``posted_amendments`` and ``unposted_amendments``. ``fee_revisions`` links each charge or refund
    in the fee journal to the amendment that caused it.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    require_up_to_date_balances(books)
    with bookkeeping(books, "post_amendments_with_fees", policy) as bookkeeper:
        evaluated = amendments.post_amendments(
            _consume_pending_corrections(bookkeeper), books.read_all(), policy
        )
        decisions = bookkeeper.release.split(
            evaluated,
            isnull("reason"),
            "posted_amendments",
            "unposted_amendments",
            append=True,
        ).read()
        accepted = decisions.filter(isnull("reason"))
        revisions = accepted.filter(col("fee_change") != 0).select(
            "amendment_id",
            "account_id",
            day_of("txn_ts").alias("txn_date"),
            "fee_change",
        )
        bookkeeper.release.append("fee_revisions", revisions)
        cash_fees = accepted.withColumnRenamed("fee_change", "withdrawal_fee")
        bookkeeper.charge(fee_lines.lines_from_decisions(cash_fees))
        bookkeeper.move(accepted, col("adjustment"))
        bookkeeper.amend(accepted)
    return decisions.select(
        "amendment_id", "reason", "adjustment", "fee_change", *posting.BALANCE_COLUMNS
    )


def amendment_limit_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reject amendments whose type change would exceed a cash withdrawal or deposit count limit.

    Rejected amendments are written to ``over_limit_amendments`` with the reason and skipped by
    downstream jobs. ``screened_amendments`` holds the rest as submitted, which those jobs process.
    """
    books = Books.for_job(spark, input_dir, output_dir)
    with bookkeeping(books, "amendment_limit_check", policy) as bookkeeper:
        release = bookkeeper.release
        pending = get_pending_amendments(books)
        evaluated = amendments.validate_type_changes(
            pending, books.read("txn_log"), policy
        )
        decisions = release.replace("type_change_decisions", evaluated).read()
        submitted = books.stored("txn_amendments").dropDuplicates(["amendment_id"])
        submitted = submitted.join(pending, "amendment_id", "left_semi")
        rejections = decisions.select("amendment_id", "reason").dropna()
        release.append(
            OVER_LIMIT_AMENDMENTS, submitted.join(rejections, "amendment_id")
        )
        release.replace(
            "screened_amendments",
            submitted.join(rejections, "amendment_id", "left_anti"),
        )
    return decisions


def teller_amendment_audit(
    spark: SparkSession, input_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List teller transactions whose pending amendments cumulatively exceed the change limit."""
    books = Books(spark, input_dir)
    txn_log = books.read("txn_log")
    corrected = amendments.corrected_rows(
        get_pending_amendments(books), txn_log, "user_id"
    )
    return amendments.teller_limit_breaches(corrected, books.read("bank_users"), policy)


def _consume_pending_corrections(bookkeeper: Bookkeeper) -> DataFrame:
    pending = get_pending_amendments(bookkeeper.books)
    bookkeeper.release.append(HANDLED_AMENDMENTS, pending.select("amendment_id"))
    return pending


def _repost_corrections(bookkeeper: Bookkeeper, corrected: DataFrame) -> DataFrame:
    books = bookkeeper.books
    release = bookkeeper.release
    if books.has(UNPOSTED_CORRECTIONS):
        corrected = corrected.unionByName(books.stored(UNPOSTED_CORRECTIONS))
        release.replace(UNPOSTED_CORRECTIONS, corrected.limit(0))
    reposted = amendments.repost(books.stored("accounts"), corrected)
    adjustments = release.append("balance_adjustments", reposted).read()
    bookkeeper.move(adjustments, col("adjustment"))
    return adjustments
