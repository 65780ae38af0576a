"""Stateful business rules, implemented as step functions for ``skew.Fold``.

This is the only business logic that runs in Python. Checks that can be expressed as column
expressions or joins run upstream, and their result arrives in the row's ``defect`` column.
"""

from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace
from typing import NamedTuple

from tillbook.functions.codes import (
    CASH_DEPOSIT,
    CASH_WITHDRAWAL,
    CHEQUE_DEPOSIT,
    CLOSED,
    OPEN,
)
from tillbook.functions.money import MONEY, WIDE_MONEY
from tillbook.operators.posting import BALANCE_COLUMNS
from tillbook.policy import Policy
from tillbook.skew.state import State, Trial
from tillbook.skew.walker import Step

# Write kinds, in the order they are applied when timestamps tie.
OPENING, TRANSACTION, AMENDMENT, UPDATE = KINDS = (
    "opening",
    "transaction",
    "amendment",
    "update",
)

# Account fields that can be set by a change and read by a rule.
ACCOUNT_STATE_FIELDS = ("status", "product_id", *BALANCE_COLUMNS)

# Input columns and output schemas of the step functions.
ENTRY_INPUT_COLUMNS = ("defect", "txn_type", "amount", "day", "month")
AMENDMENT_INPUT_COLUMNS = (
    *("defect", "txn_id", "txn_type", "amount"),
    *("new_txn_type", "new_amount", "lacks_cheque", "by_teller"),
)
WRITE_INPUT_COLUMNS = sorted(
    {
        "kind",
        *ENTRY_INPUT_COLUMNS,
        *AMENDMENT_INPUT_COLUMNS,
        *(f"new_{n}" for n in ACCOUNT_STATE_FIELDS),
    }
)
POSTING_OUTPUT_SCHEMA = "reason string, " + ", ".join(
    f"{name} {WIDE_MONEY}"
    for name in ("activity_fee", "withdrawal_fee", *BALANCE_COLUMNS)
)
AMENDMENT_OUTPUT_SCHEMA = (
    f"reason string, amount_before {MONEY}, amount_after {MONEY}, txn_type_after string"
)
REPOSTING_OUTPUT_SCHEMA = "reason string, " + ", ".join(
    f"{name} {WIDE_MONEY}" for name in ("adjustment", "fee_change", *BALANCE_COLUMNS)
)
RETYPING_INPUT_COLUMNS = (
    "account_id",
    "txn_id",
    "txn_type",
    "new_txn_type",
    "day",
    "month",
)
RETYPING_OUTPUT_SCHEMA = "txn_type_before string, other_rows bigint, reason string"
LEG_OUTPUT_SCHEMA = "failed_entry_id bigint, reason string"
CLEARING_OUTPUT_SCHEMA = "outcome string, " + ", ".join(
    f"{name} {WIDE_MONEY}" for name in BALANCE_COLUMNS
)

# Clearing notice outcomes that change a balance.
CLEARED, BOUNCED = "CLEARED", "BOUNCED"

_SIGNS = {CASH_DEPOSIT: 1, CHEQUE_DEPOSIT: 1, CASH_WITHDRAWAL: -1}
_NO_FEE = Decimal(0)
_CENT = Decimal("0.01")


class Form(NamedTuple):
    """The amendable fields of a logged transaction."""

    txn_type: str | None
    amount: Decimal | None

    @property
    def effect(self) -> Decimal | int:
        return _SIGNS.get(self.txn_type, 0) * (self.amount or 0)

    def changed(self, change: "Form") -> "Form":
        """Return a copy with the non-null fields of ``change`` applied."""
        return Form(
            self.txn_type if change.txn_type is None else change.txn_type,
            self.amount if change.amount is None else change.amount,
        )


def post_entry(policy: Policy, state: State, entry) -> tuple:
    """Validate an entry and, if it passes, post it to the account and charge fees."""
    if reason := entry.defect or _get_entry_rejection_reason(policy, state, entry):
        return _build_step_result(state, reason)
    return _build_step_result(state, None, *_post_and_charge(policy, state, entry))


def try_leg(policy: Policy, state: State, leg) -> tuple:
    """Stage a batch's entries for one account, and commit unless one fails or the leg is vetoed."""
    trial = Trial(state)
    if failure := find_first_failure(policy, trial, leg.items):
        return failure
    if not leg.vetoed:
        trial.commit()
    return None, None


def find_first_failure(
    policy: Policy, trial: Trial, items: Iterable[dict]
) -> tuple[int, str] | None:
    """Post a leg's items to the trial state until one fails, and return its entry ID and reason."""
    for fields in items:
        item = SimpleNamespace(**fields)
        if reason := _get_entry_rejection_reason(policy, trial, item):
            return item.entry_id, reason
        _post_and_charge(policy, trial, item, item.entries)
    return None


def after_cheques(step: Step, state: State, row) -> tuple:
    """Credit the pre-aggregated cheques preceding a row if the account is open, then run ``step``."""
    if state.read("status") == OPEN:
        _adjust_balances(state, row.carried)
    return step(state, row)


def settle_cheque(state: State, notice) -> tuple:
    """Clear or bounce a cheque, provided the account has at least that amount in transit."""
    cleared, uncleared = map(state.read, BALANCE_COLUMNS)
    if notice.defect:
        return notice.defect, cleared, uncleared
    if cleared is None or uncleared is None or uncleared - cleared < notice.amount:
        return "NOT_IN_TRANSIT", cleared, uncleared
    if notice.bounced:
        return BOUNCED, cleared, state.add("uncleared_balance", -notice.amount)
    return CLEARED, state.add("cleared_balance", notice.amount), uncleared


def post_amendment(
    policy: Policy, state: State, amendment, check_funds: bool = True
) -> tuple:
    """Validate an amendment against the running balance, and post the adjustment and fee change."""
    if amendment.defect:
        return _build_step_result(state, amendment.defect)
    old, new = _get_old_and_new_values(state, amendment)
    adjustment = new.effect - old.effect
    if reason := amendment_refusal(policy, amendment, old, new):
        return _build_step_result(state, reason)
    if state.read("status") != OPEN:
        return _build_step_result(state, "ACCOUNT_NOT_OPEN")
    if check_funds and new.txn_type == CASH_WITHDRAWAL and adjustment < 0:
        if _get_funds_rejection_reason(policy, state, -adjustment):
            return _build_step_result(state, "BELOW_MINIMUM")
    return _build_step_result(
        state, None, adjustment, _repost(policy, state, amendment, old, new)
    )


def amend_row(policy: Policy, state: State, amendment) -> tuple:
    """Validate and apply an amendment on top of the transaction's earlier accepted amendments."""
    if amendment.defect:
        return amendment.defect, None, None, None
    old, new = _get_old_and_new_values(state, amendment)
    if reason := amendment_refusal(policy, amendment, old, new):
        return reason, old.amount, old.amount, old.txn_type
    _save_amended_values(state, amendment)
    return None, old.amount, new.amount, new.txn_type


def amendment_refusal(policy: Policy, amendment, old: Form, new: Form) -> str | None:
    """Return the first row-level rule that the amended values would violate, if any."""
    if new.txn_type is not None and new.txn_type not in _SIGNS:
        return "BAD_TYPE"
    if new.amount is not None and new.amount < 0:
        return "NEGATIVE_AMOUNT"
    if new.txn_type == CHEQUE_DEPOSIT and amendment.lacks_cheque:
        return "CHEQUE_DETAILS"
    if amendment.by_teller and old.amount is not None:
        if abs(new.amount - old.amount) > policy.teller_tolerance * old.amount:
            return "TELLER_LIMIT"
    return None


def change_type(policy: Policy, state: State, amendment) -> tuple:
    """Change a transaction's type, unless the account has reached that type's limit for the period."""
    old_type = state.read("txn_type", amendment.txn_id, amendment.txn_type)
    new_type = amendment.new_txn_type
    other_count = None
    if amendment.account_id is not None and amendment.day is not None:
        if new_type == CASH_WITHDRAWAL:
            other_count = int(state.tally("withdrawals", amendment.day)) - (
                old_type == new_type
            )
        elif new_type == CASH_DEPOSIT:
            other_count = int(state.tally("deposits", amendment.month)) - (
                old_type == new_type
            )
        if old_type != new_type and (
            reason := _get_limit_rejection_reason(policy, state, amendment, new_type)
        ):
            return old_type, other_count, reason
        _record_usage(state, amendment, old_type, None, times=-1)
        _record_usage(state, amendment, new_type, None)
    state.put("txn_type", new_type, amendment.txn_id)
    return old_type, other_count, None


def apply_write(policy: Policy, state: State, write) -> tuple:
    """Apply a write to the account state, dispatching on its kind."""
    if write.kind == TRANSACTION:
        return post_entry(policy, state, write)
    if write.defect:
        return _build_step_result(state, write.defect)
    if write.kind == AMENDMENT:
        return _amend_and_repost(policy, state, write)
    return _build_step_result(state, _apply_account_change(policy, state, write))


def _build_step_result(
    state: State, reason: str | None, first=_NO_FEE, second=_NO_FEE
) -> tuple:
    """Return the rejection reason, the step's two output amounts and the current balances."""
    cleared = state.read("cleared_balance")
    uncleared = state.read("uncleared_balance")
    return reason, first, second, cleared, uncleared


def _adjust_balances(state: State, delta: Decimal | int) -> None:
    for balance_column in BALANCE_COLUMNS:
        state.add(balance_column, delta)


def _post_and_charge(
    policy: Policy, state: State | Trial, entry, entry_count: int = 1
) -> tuple:
    """Post an accepted entry, which may aggregate several cheques, and return both fees."""
    excess_count = (
        state.add("txns", entry_count, entry.month) - policy.free_txns_per_month
    )
    activity_fee = (
        policy.activity_fee * min(excess_count, entry_count)
        if excess_count > 0
        else _NO_FEE
    )
    delta, withdrawal_fee = entry.amount, _NO_FEE
    if entry.txn_type == CASH_WITHDRAWAL:
        prior_total = state.tally("withdrawn", entry.day)
        withdrawal_fee = _compute_withdrawal_fee(
            policy, prior_total + entry.amount
        ) - _compute_withdrawal_fee(policy, prior_total)
        delta = -entry.amount
    _record_usage(state, entry, entry.txn_type, entry.amount)
    _adjust_balances(state, delta - activity_fee - withdrawal_fee)
    return activity_fee, withdrawal_fee


def _get_entry_rejection_reason(policy: Policy, state: State, entry) -> str | None:
    if state.read("status") != OPEN:
        return "ACCOUNT_NOT_OPEN"
    reason = _get_limit_rejection_reason(policy, state, entry, entry.txn_type)
    if reason is None and entry.txn_type == CASH_WITHDRAWAL:
        return _get_funds_rejection_reason(policy, state, entry.amount)
    return reason


def _get_limit_rejection_reason(
    policy: Policy, state: State, row, txn_type: str | None
) -> str | None:
    """Return the daily or monthly count rule another ``txn_type`` transaction would violate, if any."""
    if txn_type == CASH_WITHDRAWAL:
        if state.tally("withdrawals", row.day) >= policy.withdrawals_per_day:
            return "DAILY_WITHDRAWAL_COUNT"
    elif txn_type == CASH_DEPOSIT:
        if state.tally("deposits", row.month) >= policy.deposits_per_month:
            return "MONTHLY_DEPOSIT_COUNT"
    return None


def _get_funds_rejection_reason(
    policy: Policy, state: State, debit: Decimal
) -> str | None:
    cleared = state.read("cleared_balance")
    if cleared is None or cleared < debit:
        return "INSUFFICIENT_FUNDS"
    return "BELOW_MINIMUM" if cleared - debit < policy.withdrawal_floor else None


def _record_usage(
    state: State, row, txn_type: str | None, amount, times: int = 1
) -> None:
    """Add a cash transaction to its daily or monthly counters; ``times=-1`` reverses it."""
    if txn_type == CASH_WITHDRAWAL:
        state.add("withdrawals", times, row.day)
        state.add("withdrawn", times * (amount or 0), row.day)
    elif txn_type == CASH_DEPOSIT:
        state.add("deposits", times, row.month)


def _compute_withdrawal_fee(policy: Policy, withdrawn: Decimal | int) -> Decimal:
    """Compute the scalar equivalent of ``fees.withdrawal_fee``."""
    chargeable = (
        Decimal(withdrawn).quantize(_CENT, ROUND_HALF_UP) - policy.free_cash_per_day
    )
    if chargeable <= 0:
        return _NO_FEE
    return (chargeable * policy.withdrawal_fee_rate).quantize(_CENT, ROUND_HALF_UP)


def _get_old_and_new_values(state: State, amendment) -> tuple[Form, Form]:
    """Return the transaction's current values and the values the amendment would produce."""
    old = Form(
        state.read("txn_type", amendment.txn_id, amendment.txn_type),
        state.read("amount", amendment.txn_id, amendment.amount),
    )
    return old, old.changed(Form(amendment.new_txn_type, amendment.new_amount))


def _save_amended_values(state: State, amendment) -> None:
    """Save the amended values to state so later amendments to the transaction build on them."""
    if amendment.new_txn_type is not None:
        state.put("txn_type", amendment.new_txn_type, amendment.txn_id)
    if amendment.new_amount is not None:
        state.put("amount", amendment.new_amount, amendment.txn_id)


def _amend_and_repost(policy: Policy, state: State, write) -> tuple:
    """Validate an amendment with the same limit and funds checks as a new entry, then repost it."""
    if state.read("status") != OPEN:
        return _build_step_result(state, "ACCOUNT_NOT_OPEN")
    old, new = _get_old_and_new_values(state, write)
    reason = amendment_refusal(policy, write, old, new)
    if reason is None and write.day is not None and new.txn_type != old.txn_type:
        reason = _get_limit_rejection_reason(policy, state, write, new.txn_type)
    if reason is None and new.effect < old.effect:
        reason = _get_funds_rejection_reason(policy, state, old.effect - new.effect)
    if reason:
        return _build_step_result(state, reason)
    return _build_step_result(
        state, None, _NO_FEE, _repost(policy, state, write, old, new)
    )


def _repost(policy: Policy, state: State, amendment, old: Form, new: Form) -> Decimal:
    """Reverse the old values, post the new ones, and return the change in the day's withdrawal fee."""
    _save_amended_values(state, amendment)
    fee_change = _NO_FEE
    if amendment.day is not None:
        fee_before = _compute_withdrawal_fee(
            policy, state.tally("withdrawn", amendment.day)
        )
        _record_usage(state, amendment, *old, times=-1)
        _record_usage(state, amendment, *new)
        fee_change = (
            _compute_withdrawal_fee(policy, state.tally("withdrawn", amendment.day))
            - fee_before
        )
    _adjust_balances(state, new.effect - old.effect - fee_change)
    return fee_change


def _apply_account_change(policy: Policy, state: State, write) -> str | None:
    requested = {name: getattr(write, f"new_{name}") for name in ACCOUNT_STATE_FIELDS}
    updates = {name: value for name, value in requested.items() if value is not None}
    if write.kind == OPENING:
        state.put("exists", 1)
    elif reason := _get_update_rejection_reason(policy, state, updates):
        return reason
    for name, value in updates.items():
        state.put(name, value)
    return None


def _get_update_rejection_reason(
    policy: Policy, state: State, updates: dict
) -> str | None:
    """Return an update's rejection reason, if any, checking only rules on the fields it sets."""
    if not state.read("exists"):
        return "UNKNOWN_ACCOUNT"
    current_balances = [state.read(name) for name in BALANCE_COLUMNS]
    cleared, uncleared = (
        updates.get(name, value)
        for name, value in zip(BALANCE_COLUMNS, current_balances)
    )
    if updates.get("status") == CLOSED and (
        _amount_in_transit(*current_balances) or _amount_in_transit(cleared, uncleared)
    ):
        return "CHEQUES_IN_TRANSIT"
    if updates.keys() & BALANCE_COLUMNS and _amount_in_transit(cleared, uncleared) < 0:
        return "BALANCE_ORDER"
    if updates.keys() & {"cleared_balance", "product_id"} and cleared is not None:
        product_id = updates.get("product_id", state.read("product_id"))
        if cleared < policy.product_minimums.get(product_id, cleared):
            return "BELOW_MINIMUM"
    return None


def _amount_in_transit(
    cleared: Decimal | None, uncleared: Decimal | None
) -> Decimal | int:
    return 0 if cleared is None or uncleared is None else uncleared - cleared
