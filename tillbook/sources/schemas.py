"""Declared schemas of the bank's input tables. The first column of each table is its key."""

from pyspark.sql.types import StructType

from tillbook.functions.money import MONEY

_TIMESTAMP_TYPE = "timestamp_ntz"

_TXN_FIELDS = {
    "txn_ts": _TIMESTAMP_TYPE,
    "account_id": "bigint",
    "branch_id": "string",
    "txn_type": "string",
    "cheque_no": "int",
    "cheque_date": _TIMESTAMP_TYPE,
    "amount": MONEY,
    "user_id": "bigint",
}

_ACCOUNT_FIELDS = {
    "holder_name": "string",
    "address": "string",
    "branch_id": "string",
    "product_id": "string",
    "opened_at": _TIMESTAMP_TYPE,
    "cleared_balance": MONEY,
    "uncleared_balance": MONEY,
    "status": "string",
}

# The bank's stored state.
STORED_TABLES = {
    "regions": {"region_id": "bigint", "region_name": "string"},
    "branches": {"branch_id": "string", "branch_name": "string", "region_id": "bigint"},
    "products": {"product_id": "string", "product_name": "string"},
    "bank_users": {"user_id": "bigint", "designation": "string"},
    "accounts": {"account_id": "bigint", **_ACCOUNT_FIELDS},
    "txn_log": {"txn_id": "bigint", **_TXN_FIELDS},
    "high_value_txns": {"txn_id": "bigint", **_TXN_FIELDS},
}

# Incoming requests to process.
REQUEST_TABLES = {
    "txn_feed": {
        "entry_id": "bigint",
        "batch_id": "bigint",
        "submitted_at": _TIMESTAMP_TYPE,
        **_TXN_FIELDS,
    },
    "txn_amendments": {
        "amendment_id": "bigint",
        "amended_at": _TIMESTAMP_TYPE,
        "txn_id": "bigint",
        "new_amount": MONEY,
        "new_txn_type": "string",
    },
    "account_changes": {
        "change_id": "bigint",
        "changed_at": _TIMESTAMP_TYPE,
        "is_opening": "boolean",
        "account_id": "bigint",
        **_ACCOUNT_FIELDS,
    },
    "delete_requests": {
        "request_id": "bigint",
        "product_id": "string",
        "branch_id": "string",
        "region_id": "bigint",
        "user_id": "bigint",
        "account_id": "bigint",
    },
    "loans": {
        "loan_id": "bigint",
        "principal": MONEY,
        "rate_pct": "int",
        "tenure_years": "int",
        "start_date": "date",
    },
    "cheque_clearings": {
        "clearing_id": "bigint",
        "cleared_at": _TIMESTAMP_TYPE,
        "txn_id": "bigint",
        "bounced": "boolean",
    },
}

TABLES = {**STORED_TABLES, **REQUEST_TABLES}

# In these tables, rows with the same ID are exact duplicates of a resubmitted request.
TABLES_WITH_EXACT_DUPLICATES = (
    "txn_feed",
    "txn_amendments",
    "account_changes",
    "cheque_clearings",
)

TXN_FIELDS = tuple(_TXN_FIELDS)
TXN_COLUMNS = tuple(TABLES["txn_log"])
ACCOUNT_FIELDS = tuple(_ACCOUNT_FIELDS)
ACCOUNT_COLUMNS = tuple(TABLES["accounts"])

# For each master table, the tables that reference it by a foreign key named like its key column.
DEPENDENTS = {
    "products": ("accounts",),
    "branches": ("accounts", "txn_log", "high_value_txns"),
    "regions": ("branches",),
    "bank_users": ("txn_log", "high_value_txns"),
    "accounts": ("txn_log", "high_value_txns"),
}


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


def get_key_column(table: str) -> str:
    """Return the name of the column that identifies a row or request in a table."""
    return next(iter(TABLES[table]))


def get_table_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` for a missing column or a type mismatch. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in TABLES[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
