"""Render account and loan statements as printable text."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    inline,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillbook.functions.codes import counts_by_type
from tillbook.functions.money import or_zero
from tillbook.functions.periods import Period, day_of, filter_by_period
from tillbook.functions.rules import product_minimum
from tillbook.functions.text import date_text, concat_line, money_text, pad_text
from tillbook.operators import loans as loan_rules
from tillbook.operators.statements import (
    COUNT_COLUMNS,
    LINE_COLUMNS,
    last_day,
    build_statement_lines,
    number_statement_lines,
    build_statement_summaries,
)
from tillbook.policy import DEFAULT_POLICY, Policy
from tillbook.sources.scratch import materialise

# Statements up to this many lines stay in one file; longer ones continue in the next file.
LINES_PER_VOLUME = 100_000

HEADING = "No.   Date             Type      Cheque   Amount"
COMPLETE_HEADING = f"{HEADING}         Balance"

_HEADER_LINES = 3
# Footer count labels, in ``COUNT_COLUMNS`` order, and their padded width.
_COUNT_LABELS = ("Transactions", "Cash Deposits", "Cash Withdrawals", "Cheque Deposits")
_LABEL_WIDTH = 35
_LOW_DAYS_TITLE = (
    "Dates when the Balance dropped below the Minimum Balance for the Product:"
)
_RULE = "-" * 90


def statement_text(accounts: DataFrame, log: DataFrame, month: Period) -> DataFrame:
    """Render each account's statement as one row per line, so it scales to any statement length.

    ``section`` is header, body or footer. In the header and footer, ``place`` is the line's
    position within the section and ``is_last`` marks the final line.
    """
    txns = filter_by_period(log, month)
    body = number_statement_lines(
        txns.select(*LINE_COLUMNS), accounts.select("account_id")
    )
    counts = txns.groupBy("account_id").agg(
        F.count("*").alias("txn_count"), *counts_by_type()
    )
    return _render_lines(
        body, _txn_line(), accounts.join(counts, "account_id", "left"), _count_lines()
    )


def complete_statement_text(
    accounts: DataFrame,
    log: DataFrame,
    month: Period,
    opening_balances: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Render ``statement_text`` plus running and closing balances and days below the minimum."""
    body = materialise(
        build_statement_lines(accounts, log, month, opening_balances), "statement-lines"
    )
    daily_minimums = body.groupBy("account_id", day_of("txn_ts").alias("day")).agg(
        F.min("running_balance").alias("lowest")
    )
    minimums_by_account = daily_minimums.groupBy("account_id").agg(
        collect_list(struct("day", "lowest")).alias("days")
    )
    low_balance_days = F.filter(
        "days", lambda day: day["lowest"] < product_minimum(policy)
    )["day"]
    footer = concat(
        _count_lines(),
        array(lit(_LOW_DAYS_TITLE)),
        coalesce(transform(sort_array(low_balance_days), date_text), array()),
        array(concat_line("Closing Balance :", money_text("closing_balance"))),
    )
    body_line = concat_line(_txn_line(), " " * 8, money_text("running_balance"))
    summaries = build_statement_summaries(accounts, log, month, opening_balances).join(
        minimums_by_account, "account_id", "left"
    )
    return _render_lines(body, body_line, summaries, footer)


def frame_statements(
    text: DataFrame,
    month: Period,
    bank_name: str,
    closing_message: str,
    heading: str = HEADING,
) -> DataFrame:
    """Sort statement lines for printing and add a title, column headings and closing message."""
    title = f"Transactions from {month.start:%b %d} to {last_day(month):%b %d, %Y}"
    banner = [_RULE, bank_name.center(len(_RULE)).rstrip(), title, _RULE, ""]
    is_first = col("place") == 1
    is_last = col("is_last")

    def render_if(section: str, condition: Column, lines: list[str]) -> Column:
        return when((col("section") == section) & condition, "\n".join(lines))

    formatted_line = concat_line(
        render_if("header", is_first, banner),
        render_if("footer", is_first, [_RULE, ""]),
        col("line_text"),
        render_if("header", is_last, ["", _RULE, heading, _RULE]),
        render_if("footer", is_last, ["", _RULE, closing_message, _RULE, ""]),
    )
    return (
        text.repartitionByRange("account_id", floor(col("line_no") / LINES_PER_VOLUME))
        .sortWithinPartitions("account_id", "line_no")
        .select(formatted_line)
    )


def loan_text(loans: DataFrame, today: date) -> DataFrame:
    """Render one statement per payable loan, with a line per instalment followed by the total."""
    padding = " " * 10

    def format_instalment(number: Column) -> Column:
        due_date = date_text(add_months("start_date", number))
        return concat_line(number, padding, due_date, padding, col("instalment_text"))

    schedule = transform(sequence(lit(1), "months"), format_instalment)
    total_line = concat_line("Total Amount : INR ", money_text("total_amount"))
    return (
        loan_rules.get_schedulable_loans(loans, today)
        .filter(isnotnull("instalment"))
        .withColumn("instalment_text", money_text("instalment"))
        .transform(loan_rules.spread)
        .select(
            "loan_id",
            (col("months") + 1).alias("line_count"),
            concat_ws("\n", schedule, total_line).alias("statement_text"),
        )
    )


def frame_loan_statements(text: DataFrame) -> DataFrame:
    """Add a title, column headings and separator lines to each ``loan_text`` statement."""
    statement = col("statement_text")
    total_line = substring_index(statement, "\n", -1)
    schedule = left(statement, length(statement) - length(total_line))
    heading = "\n".join(
        ["", _RULE, "Month      Due date              Instalment", _RULE, ""]
    )
    return text.select(
        concat_line(
            "Loan statement ",
            col("loan_id"),
            heading,
            schedule,
            f"{_RULE}\n",
            total_line,
            f"\n{_RULE}\n",
        )
    )


def _render_lines(
    body: DataFrame, body_line: Column, accounts: DataFrame, footer: Column
) -> DataFrame:
    """Render numbered transactions and union them with each account's header and footer lines."""

    def build_section(name: str, offset: Column, lines_column: str) -> Column:
        return transform(
            lines_column,
            lambda text, index: struct(
                (offset + index + 1).cast("bigint").alias("line_no"),
                text.alias("line_text"),
                lit(name).alias("section"),
                (index + 1).alias("place"),
                (index + 1 == size(lines_column)).alias("is_last"),
            ),
        )

    header_footer_lines = concat(
        build_section("header", lit(0), "header"),
        build_section("footer", or_zero("txn_count") + _HEADER_LINES, "footer"),
    )
    account_sections = accounts.withColumns(
        {"header": array(*_header()), "footer": footer}
    )
    return body.select(
        "account_id",
        (col("line_no") + _HEADER_LINES).alias("line_no"),
        body_line.alias("line_text"),
        lit("body").alias("section"),
    ).unionByName(
        account_sections.select("account_id", inline(header_footer_lines)),
        allowMissingColumns=True,
    )


def _header() -> list[Column]:
    return [
        concat_line("Product Name : ", col("product_id")),
        concat_line(
            "Account No : ", col("account_id"), " " * 30, "Branch : ", col("branch_id")
        ),
        concat_line(
            "Customer Name : ",
            col("holder_name"),
            " " * 26,
            "Cleared balance : ",
            money_text("cleared_balance"),
            " INR",
        ),
    ]


def _txn_line() -> Column:
    return concat_line(
        col("line_no"),
        " " * 5,
        date_text(day_of("txn_ts")),
        " " * 5,
        pad_text("txn_type", 3),
        " " * 7,
        or_zero("cheque_no"),
        " " * 8,
        money_text("amount"),
    )


def _count_lines() -> Column:
    labels = (
        f"Total Number of {label} :".ljust(_LABEL_WIDTH) for label in _COUNT_LABELS
    )
    return array(
        *(
            concat_line(label, or_zero(count))
            for label, count in zip(labels, COUNT_COLUMNS)
        )
    )
