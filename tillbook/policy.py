"""Central configuration for the bank's limits and fees."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Parameters for all business rules and fees. Amounts are in rupees."""

    # Minimum cleared balance per product. Unlisted products have no minimum.
    product_minimums: Mapping[str, Decimal] = field(
        default_factory=lambda: {"SB": Decimal(1000)}
    )
    # Minimum balance after a cash withdrawal, for any product.
    withdrawal_floor: Decimal = Decimal(1000)
    withdrawals_per_day: int = 3
    deposits_per_month: int = 3
    cheque_valid_months: int = 6
    high_value_threshold: Decimal = Decimal(50000)
    # Maximum relative change allowed to the amount of a teller-entered transaction.
    teller_tolerance: Decimal = Decimal("0.1")
    free_txns_per_month: int = 5
    activity_fee: Decimal = Decimal(50)
    free_cash_per_day: Decimal = Decimal(50000)
    withdrawal_fee_rate: Decimal = Decimal("0.01")
    # A repaired uncleared balance is set to the cleared balance plus this margin.
    repair_margin: Decimal = Decimal(10)
    inoperative_after_months: int = 12


DEFAULT_POLICY = Policy()

# Jobs never read the system clock, so reruns are deterministic. They use this as-of timestamp
# unless the caller passes another.
DEFAULT_AS_OF = datetime(2024, 4, 18, 15, 0)
