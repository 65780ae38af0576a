from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from dateutil.relativedelta import relativedelta
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from tests.checks import to_tuples
from tillbook.functions.codes import normalise_codes
from tillbook.functions.money import divide_truncated
from tillbook.functions.periods import Period, shift_months
from tillbook.functions.text import money_text, pad_text
from tillbook.operators.changes import append_rows, apply_updates, change_images

MAX_AMOUNT = Decimal("999999999999999.9999")
AMOUNTS = st.decimals(-MAX_AMOUNT, MAX_AMOUNT, places=4)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.tuples(AMOUNTS, st.integers(-1, 10**12)), min_size=20))
def test_division_truncates_toward_zero(spark, cases):
    df = spark.createDataFrame(cases, "amount decimal(19,4), parts bigint")
    for amount, divisor, quotient in to_tuples(
        df.select("*", divide_truncated(df.amount, df.parts))
    ):
        if divisor > 0:
            assert Fraction(quotient) * 10000 == int(Fraction(amount) * 10000 / divisor)
        else:
            assert quotient is None


@given(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), st.integers(-600, 600))
def test_shift_months_preserves_time_and_clamps_day(timestamp, months):
    assert shift_months(timestamp, months) == timestamp + relativedelta(months=months)


def test_calendar_trailing_and_complete_month_periods():
    now = datetime(2024, 3, 31, 15)
    assert Period.month(now, -1) == Period(datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert Period.last(now, months=1) == Period(datetime(2024, 2, 29, 15))
    assert Period.complete_months(now, 3) == Period.days(
        date(2023, 12, 1), date(2024, 2, 29)
    )


def test_only_case_and_trailing_spaces_are_normalised(spark):
    codes = [("cd ",), (" cd",), ("cd\t",), ("  ",), (None,)]
    df = spark.createDataFrame(codes, "txn_type string").withColumn(
        "address", col("txn_type")
    )
    expected = ["CD", " CD", "CD\t", "", None]
    assert to_tuples(normalise_codes(df)) == [
        (normalised, raw) for normalised, (raw,) in zip(expected, codes)
    ]


def test_money_formatting_and_text_padding(spark):
    amounts = (lit(Decimal(text)) for text in ("1234567.005", "-0.005", "-0.0049"))
    codes = (pad_text(lit(code), 3) for code in ("CD", "LONGER", None))
    formatted = (
        spark.range(1).select(array(*map(money_text, amounts), *codes)).first()[0]
    )
    assert formatted == ["1234567.01", "-0.01", "0.00", "CD ", "LONGER", "   "]


def test_append_update_and_change_images_support_arbitrary_schemas(spark):
    target_df = spark.createDataFrame(
        [(5, "a", None), (9, "b", 1)], "id bigint, name string, n int"
    )
    appended_df = append_rows(
        target_df, spark.createDataFrame([("z",), ("y",)], "name string"), "id"
    )
    assert sorted(to_tuples(appended_df))[2:] == [(10, "y", None), (11, "z", None)]

    updates_df = spark.createDataFrame([(5, 3), (9, None), (77, 4)], "id bigint, n int")
    updated_df = apply_updates(target_df, updates_df, "id")
    assert sorted(to_tuples(updated_df)) == [(5, "a", 3), (9, "b", 1)]
    assert to_tuples(change_images(target_df, updated_df, "id", "name", "n")) == [
        (5, "a", "a", None, 3)
    ]
