"""Tests for long amendment chains, where each amendment depends on the preceding amount."""

import random
from dataclasses import replace
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.bank import account, make_amendment, make_txn
from tests.checks import assert_same_rows, session_settings, to_tuples
from tests.serial import SerialBank
from tillbook import DEFAULT_POLICY
from tillbook.operators.steps import amend_row
from tillbook.operators.transitions import Transition
from tillbook.plans import corrections
from tillbook.skew.slices import SLICES_PER_PARTITION
from tillbook.skew.state import State

# Includes amounts that differ by exactly the tolerance, and by slightly more.
AMOUNTS = (
    "-1 0 0.0001 81 89.9999 90 99 100 109 110 110.0001 121 200 999999999999999.9999"
)
optional_amounts = st.none() | st.sampled_from(
    [Decimal(amount) for amount in AMOUNTS.split()]
)
type_amount_pairs = st.tuples(
    st.sampled_from([None, None, None, "CD", "CW", "CQD", "XX"]), optional_amounts
)


def make_request(
    original: tuple, requested: tuple, by_teller: bool = True, lacks_cheque: bool = True
):
    fields = dict(
        zip(
            ("txn_type", "amount", "new_txn_type", "new_amount"),
            (*original, *requested),
        )
    )
    return SimpleNamespace(
        **fields, txn_id=1, defect=None, by_teller=by_teller, lacks_cheque=lacks_cheque
    )


@settings(deadline=None, max_examples=500)
@given(
    type_amount_pairs,
    st.lists(st.lists(type_amount_pairs, max_size=8), max_size=5),
    st.tuples(st.sampled_from([True, True, None]), st.booleans()),
    st.sampled_from(["0.1", "0.1", "0", "1", "1.5"]),
)
def test_transition_tables_match_sequential_amendments(
    original, slices, flags, tolerance
):
    policy = replace(DEFAULT_POLICY, teller_tolerance=Decimal(tolerance))
    state = State({})
    amended = None
    expected = original
    for amendments in slices:
        transition = Transition()
        requests = [
            make_request(original, requested, *flags) for requested in amendments
        ]
        for forward_request, reverse_request in zip(requests, reversed(requests)):
            *_, amount, txn_type = amend_row(policy, state, forward_request)
            expected = (txn_type, amount)
            transition.prepend(reverse_request, policy)
        amended = transition.apply(amended)
        assert (amended or original) == expected


def test_transition_table_size_is_bounded_for_long_slices():
    rng, transition = random.Random(1), Transition()
    for _ in range(50_000):
        amount = round(Decimal(10 ** rng.uniform(-4, 15)), 4)
        transition.prepend(
            make_request(("CD", Decimal(5000)), (None, amount)), DEFAULT_POLICY
        )
        assert len(transition.bounds) < 1000


def write_amendment_chain_bank(bank, balance: int) -> str:
    """Write 1,200 teller amendments to one transaction. Rejections depend on earlier slices."""
    rng = random.Random(1)
    amount = 50_000
    requests = []
    for n in range(1200):
        drift = 1.02 if n // 150 % 2 else 0.98
        requested = round(amount * rng.uniform(0.86, 1.16) / drift)
        amount = requested if 10 * abs(requested - amount) <= amount else amount
        requests.append(
            make_amendment(
                n, 1, requested, rng.choice([None] * 40 + ["CD", "CW", "CW"])
            )
        )
    log = [make_txn(1, "CW", 50_000, "2024-03-05")]
    return bank(accounts=[account(101, balance)], txn_log=log, txn_amendments=requests)


@pytest.mark.parametrize(
    ("job", "serial_run", "balance", "most_passes"),
    [
        (corrections.amend_transactions, SerialBank.amend_rows, 0, 1),
        (corrections.post_amendments_with_fees, SerialBank.post_amendments, 10**12, 3),
        (corrections.post_amendments_with_fees, SerialBank.post_amendments, 20_000, 5),
    ],
    ids=["rows alone", "with fees", "short of funds"],
)
def test_pass_count_stays_bounded_from_24_to_96_slices(
    spark, bank, as_if_huge, fold_passes, job, serial_run, balance, most_passes
):
    input_dir = write_amendment_chain_bank(bank, balance)
    expected = serial_run(SerialBank(input_dir))
    assert 200 < sum("TELLER_LIMIT" in row for row in expected) < 1000
    assert any("BELOW_MINIMUM" in row for row in expected) == (balance == 20_000)
    for num_slices in (24, 96):
        fold_passes.clear()
        conf = {"spark.sql.shuffle.partitions": str(num_slices // SLICES_PER_PARTITION)}
        with session_settings(spark, conf):
            assert_same_rows(to_tuples(job(spark, input_dir)), expected)
        assert 0 < len(fold_passes) <= most_passes


def test_repeated_type_changes_on_hot_account_match_serial_reference(
    spark, bank, as_if_huge, fold_passes
):
    choice = random.Random(1).choice
    log = [make_txn(n, "CQD", 10, f"2024-03-0{n % 2 + 1}") for n in range(40)]
    requests = [
        make_amendment(n, choice(range(40)), None, choice(["CD", "CW", "CQD"]))
        for n in range(900)
    ]
    input_dir = bank(txn_log=log, txn_amendments=requests)
    expected = SerialBank(input_dir).change_types()
    assert 200 < sum(row[-1] is not None for row in expected) < 600
    assert_same_rows(
        to_tuples(corrections.amendment_limit_check(spark, input_dir)), expected
    )
    assert 0 < len(fold_passes) <= 5
