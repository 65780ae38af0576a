"""Generate random synthetic bank tables with deliberate data quality issues.

Values are sampled from small pools so that ties, boundary values and nulls occur frequently.
The data is also skewed: a single account, batch, amended transaction, request and holder name
each cover about a third of the rows in their table.
"""

import random
from datetime import datetime, timedelta

from tests.bank import make_rows

ACCOUNT_IDS = range(101, 161)

_AMOUNTS = [
    *(
        None,
        "-50",
        "-0.004",
        "0",
        "0.005",
        "100",
        "450",
        "500",
        "550",
        "999.9999",
        "1000",
    ),
    *(
        "2000",
        "2000",
        "2200",
        "24999.9975",
        "30000",
        "50000",
        "50000.0001",
        "50000.495",
        "80000",
    ),
]
_BALANCES = [
    None,
    "-20",
    "0",
    "999.9999",
    "1000",
    "1500",
    "3000",
    "60000",
    "400000",
    "400000",
]
_TYPES = [*("CD", "CW", "CQD") * 5, "CW", "cw", "CD ", "cqd ", " CD", "TRFX", "", None]
_BRANCHES = [
    *("BR1",) * 4,
    "br1",
    "BR2",
    "BR2 ",
    "BR3",
    "BR4",
    "BR5",
    "ZZZ",
    "  ",
    None,
]
_PRODUCTS = [*("SB",) * 4, "sb ", "FD", "fd", "CA", "XX", None]
_STATUSES = [*("O",) * 9, "o ", "I", "C", "c", "X", None]
_DESIGNATIONS = [
    "Teller",
    "manager ",
    "trainee",
    None,
    "Assistant Manager",
    " Teller",
    "",
]
_NAMES = [None, "", "  ", "asha rao", "Asha Rao ", "Zoë", "Zoë", "आशा", "1 Hill Road"]
_ADDRESSES = [None, "", " ", "\t", "1 Hill Road", 'The "Nest",\nLane 2', "x" * 3000]
_LOG_TIMES = [
    *("2022-04-03 23:59:59.999999", "2022-04-04", "2023-04-30 23:59:59", "2023-05-01"),
    *(
        "2023-08-31 12:00",
        "2023-10-18 15:00",
        "2024-01-15",
        "2024-02-29 23:59:59.999999",
    ),
    *("2024-03-01", "2024-03-10 02:30", "2024-03-18 15:00", "2024-03-29 14:59:59"),
    *(
        "2024-03-31 23:59:59.999999",
        "2024-04-01",
        "2024-04-03 15:00",
        "2024-04-04 23:59",
    ),
    *(
        "2024-04-08 15:00",
        "2024-04-13 15:00",
        "2024-04-18 18:00",
        "2024-04-18",
        "2024-04-19",
    ),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def choose_skewed(hot_key, candidates):
        return hot_key if rng.random() < 1 / 3 else choice(candidates)

    def make_request_time() -> datetime:
        delay = timedelta(
            days=choice([0, 1, 1, 2, 12, 13]), seconds=choice([0, 60, 7200])
        )
        return datetime(2024, 4, 18, 15) + delay

    def make_transaction(timestamps: list, account_ids: range) -> tuple:
        txn_type = choice(_TYPES)
        cheque = (None, None)
        if (txn_type or "").upper().startswith("CQD") or rng.random() < 0.05:
            dates = [None, "2023-02-28 12:00", "2023-10-18 15:00", *("2024-04-01",) * 6]
            cheque = (choice([None, *range(1, 9)]), choice(dates))
        account_id = choose_skewed(101, [*account_ids, None, 999])
        user_id = choice([1, 1, 2, 3, 4, 5, 6, 99, None])
        return (
            choice(timestamps),
            account_id,
            choice(_BRANCHES),
            txn_type,
            *cheque,
            choice(_AMOUNTS),
            user_id,
        )

    def make_account_fields() -> tuple:
        cleared_balance = choice(_BALANCES)
        return (
            choose_skewed("Asha Rao", [*_NAMES, *(f"Holder {n}" for n in range(12))]),
            choice([*_ADDRESSES, *(f"{n} Test Street" for n in range(60))]),
            choice(_BRANCHES),
            choice(_PRODUCTS),
            choice([None, *_LOG_TIMES[:6]]),
            cleared_balance,
            choice([cleared_balance, cleared_balance, choice(_BALANCES)]),
            choice(_STATUSES),
        )

    def make_account_change(change_id: int) -> tuple:
        is_opening = rng.random() < 0.3
        fields = [
            value if is_opening or rng.random() < 0.3 else None
            for value in make_account_fields()
        ]
        if not is_opening and rng.random() < 0.15:
            fields[-1] = "C"
        return (
            change_id,
            make_request_time(),
            is_opening,
            choose_skewed(101, [None, *range(120, 175)]),
            *fields,
        )

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[:10] + rows[:1] * 30, len(rows) + 40)

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(-5, 2 * count), count)

    accounts = [(account_id, *make_account_fields()) for account_id in ACCOUNT_IDS]
    accounts[0] = (
        101,
        "Asha Rao",
        None,
        "BR1",
        "SB",
        "2021-01-04",
        "3000",
        "3000",
        "O",
    )
    logged_txns = [
        make_transaction([None, *_LOG_TIMES], ACCOUNT_IDS[:40]) for _ in range(1100)
    ]
    logged_txns += [
        make_transaction(_LOG_TIMES[:4], ACCOUNT_IDS[40:50]) for _ in range(30)
    ]
    duplicate_txn = ("2024-04-16", 102, "BR2", "CD", None, None, "80000", 1)
    logged_txns += [duplicate_txn] * 300
    txn_log = [
        (txn_id, *row) for txn_id, row in zip(sample_ids(len(logged_txns)), logged_txns)
    ]
    txn_log[0] = (txn_log[0][0], "2024-04-19", 101, "BR1", "CW", None, None, "500", 1)
    high_value_txns = [
        *rng.sample(logged_txns, 30),
        *[duplicate_txn] * 40,
        make_transaction(_LOG_TIMES, ACCOUNT_IDS),
    ]
    feed_times = [
        None,
        "2024-03-31",
        "2024-04-18",
        "2024-04-19 09:00",
        *(make_request_time() for _ in range(9)),
    ]
    txn_feed = [
        (
            entry_id,
            choose_skewed(40, range(400)),
            make_request_time(),
            *make_transaction(feed_times, range(101, 168)),
        )
        for entry_id in sample_ids(900)
    ]
    amended_txn_ids = [None, 10**9, *(row[0] for row in txn_log[1:60])]
    amendments = [
        (
            n,
            make_request_time(),
            choose_skewed(txn_log[0][0], amended_txn_ids),
            choice(_AMOUNTS),
            choice([None, None, choice(_TYPES)]),
        )
        for n in sample_ids(300)
    ]
    delete_key_pools = (
        ["RD", "rd ", *_PRODUCTS],
        ["BR9", "br9", *_BRANCHES],
        [1, 3, 4, 77],
        [1, 7, 99],
        [*range(135, 165), *(160,) * 15],
    )
    delete_requests = [
        (
            choose_skewed(1, range(70)),
            *(
                choice(keys) if rng.random() < 0.25 else None
                for keys in delete_key_pools
            ),
        )
        for _ in range(150)
    ]
    loans = [
        (
            loan_id,
            choice([*_AMOUNTS, "999999999999999.9999", "-999999999999999.9999"]),
            choice([None, 0, 7, 12, 255]),
            choice([None, -1, 0, 1, 1, 3, 7, 255, 256]),
            choice([None, "2024-01-31", "2024-02-29", "2023-06-15"]),
        )
        for loan_id in range(60)
    ]
    cheque_txn_ids = [row[0] for row in txn_log if row[4] == "CQD"]
    clearings = [
        (
            n,
            make_request_time(),
            choose_skewed(cheque_txn_ids[0], [*amended_txn_ids[:20], *cheque_txn_ids]),
            choice([None, True, False, False]),
        )
        for n in sample_ids(400)
    ]
    tables = {
        "regions": [(1, "North"), (2, None), (3, "North"), (4, "Empty")],
        "branches": [
            *(("BR1", "Fort", 1), ("br2", "Fort", 1), ("BR3 ", None, 2)),
            *(("BR4", "Adrift", None), ("BR5", "Lost", 55), ("BR9", "Unused", 3)),
        ],
        "products": [
            ("SB", "Savings"),
            ("fd", None),
            ("CA ", "Current"),
            ("RD", "Unused"),
        ],
        "bank_users": list(enumerate(_DESIGNATIONS, 1)),
        "accounts": accounts,
        "txn_log": txn_log,
        "high_value_txns": [
            (txn_id, *row)
            for txn_id, row in zip(sample_ids(len(high_value_txns)), high_value_txns)
        ],
        "txn_feed": add_duplicates_and_shuffle(txn_feed),
        "txn_amendments": add_duplicates_and_shuffle(amendments),
        "account_changes": add_duplicates_and_shuffle(
            [make_account_change(change_id) for change_id in sample_ids(240)]
        ),
        "delete_requests": add_duplicates_and_shuffle(delete_requests),
        "loans": loans,
        "cheque_clearings": add_duplicates_and_shuffle(clearings),
    }
    return {name: make_rows(name, *rows) for name, rows in tables.items()}
