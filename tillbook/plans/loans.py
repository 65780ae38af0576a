"""Loan jobs. A missing loan start date defaults to the ``as_of`` date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import documents, loans
from tillbook.policy import DEFAULT_AS_OF
from tillbook.sources.books import Books


def loan_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute every loan's simple interest, total repayable and monthly instalment."""
    terms = loans.with_terms(Books(spark, input_dir).read("loans"))
    return terms.select(
        "loan_id", "interest", "total_amount", "instalment_count", "instalment"
    )


def loan_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Expand every loan into its dated instalments, and publish them as ``loan_schedule``."""
    books = Books.for_job(spark, input_dir, output_dir)
    books.verify("loans")
    with books.release("loan_schedule") as release:
        output = release.replace(
            "loan_schedule",
            loans.build_repayment_schedule(books.read("loans"), as_of.date()),
        )
    return output.read()


def loan_statement_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Render each loan's schedule and total as text files, and return only the body lines."""
    books = Books.for_job(spark, input_dir, output_dir)
    with books.release("loan_statement_documents") as release:
        rendered = documents.loan_text(books.read("loans"), as_of.date())
        body = release.replace("loan_statement_text", rendered).read()
        release.replace_text(
            "loan_statement_documents", documents.frame_loan_statements(body)
        )
    return body


def loan_receivables_by_month(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Project the instalments due each month and the outstanding balance afterwards."""
    return loans.compute_receivables(
        Books(spark, input_dir).read("loans"), as_of.date()
    )
