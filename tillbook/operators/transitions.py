"""Resolve long sequences of amendments to a transaction with a parallel prefix scan.

An amendment to a teller's entry is accepted only if its amount is within tolerance of the result of
earlier amendments, so a slice of the sequence cannot be validated independently. It can, however,
be reduced independently to a *transition table* that maps the input amount to the output values.
An ordered scan over a transaction's tables then gives the initial state of each slice.

The tables stay small. An amendment maps a whole range of amounts to one value and preserves their
order, and any two distinct outputs must differ by more than the tolerance. At 10% there are fewer
than 500 such outputs, regardless of slice length.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, inline, isnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.money import DECIMAL_DIGITS, MONEY, SMALLEST_UNIT, WIDE_MONEY
from tillbook.operators.steps import AMENDMENT_INPUT_COLUMNS, Form, amendment_refusal
from tillbook.policy import Policy
from tillbook.skew.slices import SLICE_COLUMN
from tillbook.skew.state import state_value

AMENDMENT_ORDER = ("amended_at", "amendment_id")

_UNCHANGED = Form(None, None)
_AMOUNT_UPPER_BOUND = Decimal(10**15)
_ROWS_PER_BATCH = 1000

_TXN_VALUES_TYPE = f"struct<txn_type: string, amount: {MONEY}>"
_SLICE_KEY_SCHEMA = "owner bigint, txn_id bigint, slice int"
_TRANSITION_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, bounds array<{WIDE_MONEY}>, changes array<{_TXN_VALUES_TYPE}>,"
    f" without_amount {_TXN_VALUES_TYPE}, from_log {_TXN_VALUES_TYPE}"
)


@dataclass
class Transition:
    """The net effect of a sequence of amendments on a transaction.

    After any accepted amendment the transaction is valid, and only its amount affects the next one.
    ``bounds`` splits the amounts into ranges, and ``changes`` holds the update for each range.
    """

    bounds: list[Decimal] = field(default_factory=list)
    changes: list[Form] = field(default_factory=lambda: [_UNCHANGED])
    # Update applied to a valid transaction with a null amount.
    without_amount: Form = _UNCHANGED
    # Result for a previously unamended transaction; ``None`` if no amendment is accepted.
    from_log: Form | None = None

    def apply(self, current: Form | None) -> Form | None:
        """Return the values after the amendments. ``None`` represents an unamended transaction."""
        return (
            self.from_log
            if current is None
            else current.changed(self._change(current.amount))
        )

    def prepend(self, amendment, policy: Policy) -> None:
        """Add an amendment to the start of the sequence."""
        requested = Form(amendment.new_txn_type, amendment.new_amount)
        original = Form(amendment.txn_type, amendment.amount)
        if amendment_refusal(policy, amendment, requested, requested):
            return
        if not amendment_refusal(
            policy, amendment, original, original.changed(requested)
        ):
            self.from_log = self.apply(original.changed(requested))
        self.without_amount = self.apply(requested)
        if requested.amount is None:
            self.changes = [
                requested.changed(later_change) for later_change in self.changes
            ]
        elif amendment.by_teller:
            self._set(
                *_get_source_amount_range(requested.amount, policy.teller_tolerance),
                self.without_amount,
            )
        else:
            self.bounds, self.changes = [], [self.without_amount]

    def _change(self, amount: Decimal | None) -> Form:
        if amount is None:
            return self.without_amount
        return self.changes[bisect_right(self.bounds, amount)]

    def _set(self, start: Decimal, end: Decimal, change: Form) -> None:
        """Assign ``change`` to ``[start, end)``, merging adjacent ranges with the same change."""
        start_idx = bisect_left(self.bounds, start)
        end_idx = bisect_right(self.bounds, end)
        bounds, changes = [], [self.changes[start_idx]]
        for bound, next_change in ((start, change), (end, self.changes[end_idx])):
            if next_change != changes[-1]:
                bounds.append(bound)
                changes.append(next_change)
        self.bounds[start_idx:end_idx], self.changes[start_idx : end_idx + 1] = (
            bounds,
            changes,
        )


def starting_forms(amendments: DataFrame, key: str, policy: Policy) -> DataFrame:
    """Return the initial state rows of amended transactions for each slice of a fold by ``key``.

    The result is exact for row-level rules; funds checks and count limits are not applied.
    """
    candidates = amendments.where(isnull("defect")).select(
        col(key).alias("owner"),
        col(SLICE_COLUMN).alias("slice"),
        *AMENDMENT_ORDER,
        *AMENDMENT_INPUT_COLUMNS,
    )
    latest_first = candidates.repartition("txn_id", "slice").sortWithinPartitions(
        "txn_id", "slice", *map(desc, AMENDMENT_ORDER)
    )
    tables = _map_partitions_in_batches(
        latest_first, partial(_build_transition_tables, policy), _TRANSITION_SCHEMA
    )
    sorted_tables = tables.repartition("txn_id").sortWithinPartitions("txn_id", "slice")
    state_values = array(
        state_value("txn_type", text=col("form.txn_type"), part=col("txn_id")),
        state_value("amount", number=col("form.amount"), part=col("txn_id")),
    )
    return _map_partitions_in_batches(
        sorted_tables,
        _scan_transitions,
        f"{_SLICE_KEY_SCHEMA}, form {_TXN_VALUES_TYPE}",
    ).select(
        col("owner").alias(key), col("slice").alias(SLICE_COLUMN), inline(state_values)
    )


def _get_source_amount_range(
    amount: Decimal, tolerance: Decimal
) -> tuple[Decimal, Decimal]:
    """Return the half-open range of amounts that can be amended to ``amount`` within tolerance."""
    context = Context(prec=DECIMAL_DIGITS)
    lower = context.divide(amount, 1 + tolerance).quantize(SMALLEST_UNIT, ROUND_CEILING)
    upper = (
        context.divide(amount, 1 - tolerance) if tolerance < 1 else _AMOUNT_UPPER_BOUND
    )
    return (
        lower,
        min(upper, _AMOUNT_UPPER_BOUND).quantize(SMALLEST_UNIT, ROUND_FLOOR)
        + SMALLEST_UNIT,
    )


def _build_transition_tables(policy: Policy, latest_first: Iterable) -> Iterator[dict]:
    key_columns = ("owner", "txn_id", "slice")
    for slice_key, amendments in groupby(latest_first, attrgetter(*key_columns)):
        transition = Transition()
        for amendment in amendments:
            transition.prepend(amendment, policy)
        yield dict(zip(key_columns, slice_key)) | vars(transition)


def _scan_transitions(tables: Iterable) -> Iterator[dict]:
    for _, txn_tables in groupby(tables, attrgetter("txn_id")):
        current = None
        for row in txn_tables:
            if current:
                yield vars(row) | {"form": current}
            changes = [Form(**change) for change in row.changes]
            from_log = row.from_log and Form(**row.from_log)
            current = Transition(
                row.bounds, changes, Form(**row.without_amount), from_log
            ).apply(current)


def _map_partitions_in_batches(
    df: DataFrame, transform: Callable[[Iterable], Iterator], ddl: str
) -> DataFrame:
    """Stream each partition's rows through a generator, one Arrow batch at a time."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            SimpleNamespace(**row) for batch in batches for row in batch.to_pylist()
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return df.mapInArrow(process_partition, ddl)
