"""Naive reference implementation of the sequential jobs.

Applies one write at a time and recomputes aggregates from the log. Shares no code with the library.
"""

from collections import defaultdict
from copy import deepcopy
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from operator import itemgetter

from dateutil.relativedelta import relativedelta

from tests.bank import read_bank_tables

SIGNS = {"CD": 1, "CQD": 1, "CW": -1}
CODE_COLUMNS = ("branch_id", "product_id", "txn_type", "new_txn_type", "status")
BALANCE_COLUMNS = ("cleared_balance", "uncleared_balance")
ACCOUNT_FIELDS = (
    "holder_name",
    "address",
    "branch_id",
    "product_id",
    "opened_at",
    *BALANCE_COLUMNS,
    "status",
)


def round_to_cents(amount) -> Decimal:
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def effect(row: dict):
    return SIGNS.get(row["txn_type"], 0) * (row["amount"] or 0)


def lacks_cheque(row: dict) -> bool:
    return row["txn_type"] == "CQD" and None in (row["cheque_no"], row["cheque_date"])


def apply_amendment(row: dict, request: dict) -> dict:
    updates = {name: request[f"new_{name}"] for name in ("amount", "txn_type")}
    return row | {name: value for name, value in updates.items() if value is not None}


class SerialBank:
    def __init__(self, data_dir: str):
        self.tables = read_bank_tables(data_dir)
        for row in (row for rows in self.tables.values() for row in rows):
            row.update(
                {
                    c: row[c].rstrip(" ").upper()
                    for c in CODE_COLUMNS
                    if row.get(c) is not None
                }
            )
        self.accounts = {row["account_id"]: row for row in self.tables["accounts"]}
        self.by_txn_id = {row["txn_id"]: row for row in self.tables["txn_log"]}
        self.history = defaultdict(list)
        for row in self.tables["txn_log"]:
            self.history[row["account_id"]].append(row)
        self.entries = self.once("txn_feed", "entry_id")
        for row in self.entries:
            row["txn_ts"] = row["txn_ts"] or row["submitted_at"]

    def once(self, table: str, key: str) -> list[dict]:
        return list({row[key]: row for row in self.tables[table]}.values())

    def balances(self, account_id) -> tuple:
        return tuple(
            self.accounts.get(account_id, {}).get(name) for name in BALANCE_COLUMNS
        )

    def move(self, account_id, delta) -> None:
        for name in BALANCE_COLUMNS:
            if self.accounts[account_id][name] is not None:
                self.accounts[account_id][name] += delta

    def is_open(self, account_id) -> bool:
        return self.accounts.get(account_id, {}).get("status") == "O"

    def is_unknown(self, row: dict, table: str, key: str) -> bool:
        return row[key] is not None and all(
            row[key] != master_row[key] for master_row in self.tables[table]
        )

    def that_month(self, row: dict) -> list[dict]:
        month = row["txn_ts"].timetuple()[:2]
        rows = self.history[row["account_id"]]
        return [
            r
            for r in rows
            if r["txn_ts"] and (r["txn_ts"].year, r["txn_ts"].month) == month
        ]

    def withdrawals_that_day(self, row: dict) -> list[dict]:
        day = row["txn_ts"].day
        return [
            r
            for r in self.that_month(row)
            if r["txn_type"] == "CW" and r["txn_ts"].day == day
        ]

    def cash_fee_that_day(self, row: dict) -> Decimal:
        total_withdrawn = round_to_cents(
            sum(r["amount"] or 0 for r in self.withdrawals_that_day(row))
        )
        return round_to_cents(max(total_withdrawn - 50000, Decimal(0)) / 100)

    def too_many(self, row: dict) -> str | None:
        if row["txn_type"] == "CW" and len(self.withdrawals_that_day(row)) >= 3:
            return "DAILY_WITHDRAWAL_COUNT"
        if row["txn_type"] == "CD":
            deposit_count = sum(r["txn_type"] == "CD" for r in self.that_month(row))
            return "MONTHLY_DEPOSIT_COUNT" if deposit_count >= 3 else None
        return None

    def short_of(self, account_id, debit) -> str | None:
        cleared_balance = self.accounts[account_id]["cleared_balance"]
        if cleared_balance is None or debit > cleared_balance:
            return "INSUFFICIENT_FUNDS"
        return "BELOW_MINIMUM" if debit + 1000 > cleared_balance else None

    def entry_refusal(self, row: dict, check_masters: bool) -> str | None:
        if None in (row["account_id"], row["txn_type"], row["amount"]):
            return "MISSING_FIELD"
        if row["txn_type"] not in SIGNS:
            return "BAD_TYPE"
        if row["amount"] < 0:
            return "NEGATIVE_AMOUNT"
        if lacks_cheque(row):
            return "CHEQUE_DETAILS"
        min_cheque_date = row["submitted_at"] - relativedelta(months=6)
        if row["cheque_date"] and row["cheque_date"] < min_cheque_date:
            return "STALE_CHEQUE"
        if check_masters and self.is_unknown(row, "branches", "branch_id"):
            return "UNKNOWN_BRANCH"
        if check_masters and self.is_unknown(row, "bank_users", "user_id"):
            return "UNKNOWN_USER"
        if not self.is_open(row["account_id"]):
            return "ACCOUNT_NOT_OPEN"
        if row["txn_type"] == "CW":
            return self.too_many(row) or self.short_of(row["account_id"], row["amount"])
        return self.too_many(row)

    def post(self, row: dict, check_masters: bool = False) -> tuple:
        """Post a valid entry. Return (rejection reason or ``None``, activity fee, withdrawal fee)."""
        if reason := self.entry_refusal(row, check_masters):
            return reason, 0, 0
        fee_before = self.cash_fee_that_day(row)
        self.history[row["account_id"]].append(row)
        activity_fee = 50 if len(self.that_month(row)) > 5 else 0
        fees = (activity_fee, self.cash_fee_that_day(row) - fee_before)
        self.move(row["account_id"], effect(row) - sum(fees))
        return None, *fees

    def amendment_refusal(self, old_txn: dict, new_txn: dict) -> str | None:
        if new_txn["txn_type"] not in (*SIGNS, None):
            return "BAD_TYPE"
        if (new_txn["amount"] or 0) < 0:
            return "NEGATIVE_AMOUNT"
        if lacks_cheque(new_txn):
            return "CHEQUE_DETAILS"
        designations = {
            user["user_id"]: user["designation"] for user in self.tables["bank_users"]
        }
        if (designations.get(old_txn["user_id"]) or "").startswith(
            ("T", "t")
        ) and old_txn["amount"] is not None:
            if abs(new_txn["amount"] - old_txn["amount"]) * 10 > old_txn["amount"]:
                return "TELLER_LIMIT"
        return None

    def repost(self, old_txn: dict, new_txn: dict) -> tuple:
        """Update a transaction and its account balances. Return (signed amount delta, daily fee delta)."""
        adjustment = effect(new_txn) - effect(old_txn)
        fee_before = old_txn["txn_ts"] and self.cash_fee_that_day(old_txn)
        old_txn.update(new_txn)
        fee_delta = (
            self.cash_fee_that_day(old_txn) - fee_before if old_txn["txn_ts"] else 0
        )
        self.move(old_txn["account_id"], adjustment - fee_delta)
        return adjustment, fee_delta

    def amend(self, request: dict) -> tuple:
        """Apply an amendment under new-entry limits. Return (rejection reason or ``None``, fee delta)."""
        old_txn = self.by_txn_id.get(request["txn_id"])
        if old_txn is None:
            return "UNKNOWN_TXN", 0
        if not self.is_open(old_txn["account_id"]):
            return "ACCOUNT_NOT_OPEN", 0
        new_txn = apply_amendment(old_txn, request)
        if reason := self.amendment_refusal(old_txn, new_txn):
            return reason, 0
        if (
            old_txn["txn_ts"]
            and new_txn["txn_type"] != old_txn["txn_type"]
            and (reason := self.too_many(new_txn))
        ):
            return reason, 0
        adjustment = effect(new_txn) - effect(old_txn)
        if adjustment < 0 and (
            reason := self.short_of(old_txn["account_id"], -adjustment)
        ):
            return reason, 0
        return None, self.repost(old_txn, new_txn)[1]

    def post_amendments(self) -> list[tuple]:
        """Post amendments in timestamp order.

        Return each amendment's ID, rejection reason, adjustment, fee delta and both balances.
        """
        decisions = []
        requests = self.once("txn_amendments", "amendment_id")
        for request in sorted(requests, key=itemgetter("amended_at", "amendment_id")):
            old_txn = self.by_txn_id.get(request["txn_id"])
            if old_txn is None:
                decisions.append(
                    (request["amendment_id"], "UNKNOWN_TXN", 0, 0, None, None)
                )
                continue
            new_txn = apply_amendment(old_txn, request)
            account_id = old_txn["account_id"]
            debit = effect(old_txn) - effect(new_txn)
            reason = self.amendment_refusal(old_txn, new_txn)
            if not reason and not self.is_open(account_id):
                reason = "ACCOUNT_NOT_OPEN"
            if not reason and new_txn["txn_type"] == "CW" and debit > 0:
                reason = self.short_of(account_id, debit) and "BELOW_MINIMUM"
            deltas = (0, 0) if reason else self.repost(old_txn, new_txn)
            balances_after = self.balances(account_id)
            decisions.append(
                (request["amendment_id"], reason, *deltas, *balances_after)
            )
        return decisions

    def amend_rows(self) -> list[tuple]:
        """Amend logged transactions without updating balances.

        Return each amendment's IDs, rejection reason, amounts before and after, and resulting type.
        """
        decisions = []
        requests = self.once("txn_amendments", "amendment_id")
        for request in sorted(requests, key=itemgetter("amended_at", "amendment_id")):
            row = self.by_txn_id[request["txn_id"]]
            old_amount = row["amount"]
            reason = self.amendment_refusal(row, apply_amendment(row, request))
            row.update({} if reason else apply_amendment(row, request))
            ids = (request["amendment_id"], row["txn_id"])
            decisions.append((*ids, reason, old_amount, row["amount"], row["txn_type"]))
        return decisions

    def change_types(self) -> list[tuple]:
        """Apply transaction type changes, subject to the daily and monthly count limits.

        Return each change's IDs, previous type, count of the account's other transactions of the
        new type in the same period, and rejection reason.
        """
        decisions = []
        requests = self.once("txn_amendments", "amendment_id")
        for request in sorted(requests, key=itemgetter("amended_at", "amendment_id")):
            row, new_type = (
                self.by_txn_id.get(request["txn_id"]),
                request["new_txn_type"],
            )
            if row is None or new_type not in SIGNS:
                continue
            old_type = row["txn_type"]
            other_txn_count = None
            reason = None
            if new_type != "CQD" and row["account_id"] is not None and row["txn_ts"]:
                period_txns = (
                    self.withdrawals_that_day(row)
                    if new_type == "CW"
                    else self.that_month(row)
                )
                other_txn_count = sum(
                    txn["txn_type"] == new_type and txn is not row
                    for txn in period_txns
                )
                reason = (
                    self.too_many(row | {"txn_type": new_type})
                    if old_type != new_type
                    else None
                )
            row["txn_type"] = old_type if reason else new_type
            ids = (request["amendment_id"], row["txn_id"], row["account_id"])
            decisions.append((*ids, old_type, other_txn_count, reason))
        return decisions

    def clear_cheques(self) -> list[tuple]:
        """Settle clearings after the cutoff. Return each one's IDs, amount, outcome and both balances."""
        outcomes = []
        resolved_txn_ids = set()
        clearings = self.once("cheque_clearings", "clearing_id")
        for clearing in sorted(clearings, key=itemgetter("cleared_at", "clearing_id")):
            row = self.by_txn_id.get(clearing["txn_id"], {})
            if clearing["cleared_at"] > datetime(2024, 4, 18, 15):
                outcome = self.settle(
                    clearing, row, clearing["txn_id"] in resolved_txn_ids
                )
                ids = (
                    clearing["clearing_id"],
                    clearing["txn_id"],
                    row.get("account_id"),
                )
                outcomes.append(
                    (*ids, row.get("amount"), outcome, *self.balances(ids[2]))
                )
            if clearing["bounced"] is not None:
                resolved_txn_ids.add(clearing["txn_id"])
        return outcomes

    def settle(self, clearing: dict, row: dict, already_resolved: bool) -> str:
        if not row:
            return "UNKNOWN_TXN"
        if row["txn_type"] != "CQD":
            return "NOT_A_CHEQUE"
        if row["amount"] is None or row["amount"] < 0:
            return "BAD_AMOUNT"
        if row["account_id"] not in self.accounts:
            return "UNKNOWN_ACCOUNT"
        if clearing["bounced"] is None:
            return "UNDECIDED"
        if already_resolved:
            return "DUPLICATE"
        cleared_balance, uncleared_balance = self.balances(row["account_id"])
        if (
            None in (cleared_balance, uncleared_balance)
            or cleared_balance + row["amount"] > uncleared_balance
        ):
            return "NOT_IN_TRANSIT"
        if clearing["bounced"]:
            self.accounts[row["account_id"]]["uncleared_balance"] -= row["amount"]
            return "BOUNCED"
        self.accounts[row["account_id"]]["cleared_balance"] += row["amount"]
        return "CLEARED"

    def post_batches(self) -> list[tuple]:
        """Post each batch atomically under all posting rules.

        Return each batch's ID, commit flag, failed entry ID and total fees.
        """
        batches = defaultdict(list)
        for row in sorted(self.entries, key=itemgetter("submitted_at", "batch_id")):
            batches[row["batch_id"]].append(row)
        results = []
        for batch_id, rows in batches.items():
            affected_account_ids = {
                row["account_id"] for row in rows
            } & self.accounts.keys()
            snapshot = {
                key: (dict(self.accounts[key]), list(self.history[key]))
                for key in affected_account_ids
            }
            failed_entry_id, total_fees = None, 0
            for row in sorted(rows, key=itemgetter("entry_id")):
                reason, *entry_fees = self.post(row)
                total_fees += sum(entry_fees)
                if reason:
                    failed_entry_id, total_fees = row["entry_id"], 0
                    for key in affected_account_ids:
                        self.accounts[key], self.history[key] = snapshot[key]
                    break
            results.append(
                (batch_id, failed_entry_id is None, failed_entry_id, total_fees)
            )
        return results

    def change(self, request: dict) -> str | None:
        account_id = request["account_id"]
        is_opening = request["is_opening"]
        updates = {
            name: request[name] for name in ACCOUNT_FIELDS if request[name] is not None
        }
        if is_opening and account_id is None:
            return "MISSING_ID"
        if self.is_unknown(request, "branches", "branch_id"):
            return "UNKNOWN_BRANCH"
        if self.is_unknown(request, "products", "product_id"):
            return "UNKNOWN_PRODUCT"
        if not is_opening and account_id not in self.accounts:
            return "UNKNOWN_ACCOUNT"

        opening_defaults = {
            "account_id": account_id,
            "opened_at": request["changed_at"],
        }
        old_account = (
            dict.fromkeys(ACCOUNT_FIELDS) | opening_defaults
            if is_opening
            else self.accounts[account_id]
        )
        new_account = old_account | updates
        balance_pairs = [
            [row[name] for name in BALANCE_COLUMNS]
            for row in (old_account, new_account)
        ]
        in_transit_amounts = [
            0 if None in pair else pair[1] - pair[0] for pair in balance_pairs
        ]
        if not is_opening and updates.get("status") == "C" and any(in_transit_amounts):
            return "CHEQUES_IN_TRANSIT"
        if in_transit_amounts[1] < 0 and any(
            name in updates for name in BALANCE_COLUMNS
        ):
            return "BALANCE_ORDER"
        if (
            new_account["product_id"] == "SB"
            and new_account["cleared_balance"] is not None
        ):
            if new_account["cleared_balance"] < 1000 and {
                "product_id",
                "cleared_balance",
            } & set(updates):
                return "BELOW_MINIMUM"
        if is_opening and account_id in self.accounts:
            return "DUPLICATE_ID"
        self.accounts[account_id] = new_account
        return None

    def post_feed(self, time_column: str) -> list[tuple]:
        """Post feed entries in ``time_column`` order.

        Return each entry's IDs, rejection reason, high-value flag, both fees and both balances.
        """
        decisions = []
        for row in sorted(
            self.entries, key=lambda row: (row[time_column], row["entry_id"])
        ):
            reason, *fees = self.post(row)
            is_high_value = reason is None and row["amount"] > 50000
            ids = (row["entry_id"], row["account_id"])
            balances_after = self.balances(row["account_id"])
            decisions.append((*ids, reason, is_high_value, *fees, *balances_after))
        return decisions

    def replay_batches(self) -> list[tuple]:
        """Replay each batch atomically. Return its ID, size, commit flag and failed entry ID."""
        batches = defaultdict(list)
        for row in sorted(
            self.entries, key=lambda row: (row["batch_id"], row["entry_id"])
        ):
            batches[row["batch_id"]].append(row)
        results = []
        for batch_id, rows in batches.items():
            affected_account_ids = {
                row["account_id"] for row in rows
            } & self.accounts.keys()
            snapshot = deepcopy(
                {
                    account_id: self.accounts[account_id]
                    for account_id in affected_account_ids
                }
            )
            failed_entry_id = None
            for row in rows:
                account_id, amount = row["account_id"], row["amount"]
                is_valid = self.is_open(account_id) and row["txn_type"] in SIGNS
                is_valid = is_valid and amount is not None and amount >= 0
                if not is_valid or (
                    row["txn_type"] == "CW" and self.short_of(account_id, amount)
                ):
                    failed_entry_id = row["entry_id"]
                    self.accounts.update(snapshot)
                    break
                self.move(account_id, effect(row))
            results.append(
                (batch_id, len(rows), failed_entry_id is None, failed_entry_id)
            )
        return results

    def replay_writes(self) -> list[tuple]:
        """Replay transactions, amendments and account changes in timestamp order.

        Return each write's kind, ID, account ID, rejection reason, total fee and both balances.
        """
        queue = []
        for row in self.entries:
            queue.append((row["submitted_at"], 1, row["entry_id"], "transaction", row))
        for row in self.once("txn_amendments", "amendment_id"):
            queue.append((row["amended_at"], 2, row["amendment_id"], "amendment", row))
        for row in self.once("account_changes", "change_id"):
            priority, kind = (0, "opening") if row["is_opening"] else (3, "update")
            queue.append((row["changed_at"], priority, row["change_id"], kind, row))

        decisions = []
        for _, _, write_id, kind, row in sorted(queue, key=lambda write: write[:3]):
            fees, account_id = (), row.get("account_id")
            if kind == "transaction":
                reason, *fees = self.post(row, check_masters=True)
            elif kind == "amendment":
                reason, *fees = self.amend(row)
                account_id = self.by_txn_id.get(row["txn_id"], {}).get("account_id")
            else:
                reason = self.change(row)
            balances_after = self.balances(account_id)
            decisions.append(
                (kind, write_id, account_id, reason, sum(fees), *balances_after)
            )
        return decisions
