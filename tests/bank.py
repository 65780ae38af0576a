"""Builders for small bank test datasets. All names, addresses and amounts are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(19,4)": Decimal,
}

TELLER, MANAGER = 1, 2


def account(account_id, cleared=100_000, **fields) -> dict:
    return {
        "account_id": account_id,
        "holder_name": f"Holder {account_id}",
        "address": f"{account_id} Test Street",
        "branch_id": "BR1",
        "product_id": "SB",
        "opened_at": "2022-01-10",
        "cleared_balance": cleared,
        "uncleared_balance": cleared,
        "status": "O",
    } | fields


def make_txn(txn_id, txn_type, amount, txn_ts, account_id=101, **fields) -> dict:
    return {
        "txn_id": txn_id,
        "txn_ts": txn_ts,
        "account_id": account_id,
        "branch_id": "BR1",
        "txn_type": txn_type,
        "amount": amount,
        "user_id": TELLER,
    } | fields


def make_entry(
    entry_id, txn_type, amount, txn_ts="2024-04-20 10:00", account_id=101, **fields
) -> dict:
    submission = {"entry_id": entry_id, "batch_id": entry_id, "submitted_at": txn_ts}
    return make_txn(None, txn_type, amount, txn_ts, account_id) | submission | fields


def make_amendment(
    amendment_id, txn_id, amount=None, txn_type=None, at="2024-04-20 10:00"
) -> dict:
    return {
        "amendment_id": amendment_id,
        "amended_at": at,
        "txn_id": txn_id,
        "new_amount": amount,
        "new_txn_type": txn_type,
    }


def update(change_id, account_id, at="2024-04-20 10:00", **fields) -> dict:
    request = {"change_id": change_id, "changed_at": at, "is_opening": False}
    return request | {"account_id": account_id} | fields


def make_account_opening(
    change_id, account_id, cleared=5000, at="2024-04-20 10:00", **fields
) -> dict:
    request = update(change_id, account_id, at, is_opening=True)
    return request | account(account_id, cleared, **fields)


def make_loan(loan_id, principal, rate_pct, tenure_years, start_date=None) -> dict:
    return dict(
        zip(TABLES["loans"], (loan_id, principal, rate_pct, tenure_years, start_date))
    )


def make_rows(table_name: str, *rows: tuple) -> list[dict]:
    return [dict(zip(TABLES[table_name], row)) for row in rows]


DEFAULT_TABLES = {
    "regions": make_rows("regions", (1, "North"), (2, "South")),
    "branches": make_rows(
        "branches", ("BR1", "Fort", 1), ("BR2", "Lake", 1), ("BR3", "Port", 2)
    ),
    "products": make_rows(
        "products", ("SB", "Savings"), ("FD", "Fixed"), ("RD", "Recurring")
    ),
    "bank_users": make_rows("bank_users", (TELLER, "Teller"), (MANAGER, "Manager")),
    "accounts": [
        account(101),
        account(102, branch_id="BR2"),
        account(105, 5000, product_id="FD", status="I"),
        account(123, 2000, branch_id="BR2", uncleared_balance=2500),
        account(135, 500, branch_id="BR3"),
        account(154, 1500),
    ],
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema. Dates, times and amounts may be strings."""
    columns = {}
    for column, dtype in TABLES[table_name].items():
        parse = _STRING_PARSERS.get(dtype, str)
        values = (row.get(column) for row in rows)
        parsed = [parse(value) if isinstance(value, str) else value for value in values]
        columns[column] = pa.array(parsed, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write_bank_tables(data_dir: Path, **tables: list[dict] | None) -> str:
    """Write all tables as Parquet. ``None`` creates an empty directory for a streaming source."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        rows = (DEFAULT_TABLES | tables).get(name, [])
        if rows is None:
            (data_dir / f"{name}.parquet").mkdir()
        else:
            pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_bank_tables(data_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in TABLES
    }
