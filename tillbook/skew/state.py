"""Per-key fold state, represented as rows for Spark and as an object for the step function.

A state holds named numeric and text values. A name may have several parts, such as a count per day.
"""

from collections.abc import Callable, Iterable
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tillbook.functions.money import to_wide_money

NAME, PART, NUMBER, TEXT = STATE_COLUMNS = (
    "state_name",
    "state_part",
    "state_number",
    "state_text",
)

Value = Decimal | int | str | None


def state_value(
    name: str,
    *,
    number: Column | None = None,
    text: Column | None = None,
    part: Column | int = 0
) -> Column:
    """Build a struct column holding one state value, for ``to_state_rows``."""
    return struct(
        lit(name).alias(NAME),
        lit(part).cast("bigint").alias(PART),
        to_wide_money(lit(number)).alias(NUMBER),
        lit(text).cast("string").alias(TEXT),
    )


def to_state_rows(df: DataFrame, key: str, values: Iterable[Column]) -> DataFrame:
    """Explode each row into one row per state value."""
    return df.select(key, inline(array(*values)))


class State:
    """A key's state during a fold. Records the assumed initial values so they can be validated.

    A name must have the same default wherever it is used.
    """

    def __init__(self, values: dict[tuple[str, int], Value]):
        self.values = values
        self.assumed = values.copy()
        self.overwritten: set[tuple[str, int]] = set()
        # Scratch space for the step. It is not propagated between slices, so use it only for hints.
        self.notes: dict[str, Any] = {}

    def read(self, name: str, part: int = 0, default: Value = None) -> Value:
        state_key = (name, part)
        if state_key not in self.values:
            self.values[state_key] = self.assumed[state_key] = default
        return self.values[state_key]

    def tally(self, name: str, part: int = 0) -> Decimal | int:
        """Return a count or sum, defaulting to 0."""
        return self.read(name, part, 0)

    def add(self, name: str, delta: Decimal | int, part: int = 0) -> Value:
        """Increment a number by ``delta`` and return the result. A null stays null."""
        value = self.read(name, part, 0)
        if value is not None:
            value = self.values[name, part] = value + delta
        return value

    def put(self, name: str, value: Value, part: int = 0) -> None:
        """Overwrite a value unconditionally."""
        self.read(name, part)
        self.values[name, part] = value
        self.overwritten.add((name, part))


class TrackedValues(State):
    """A view that shares a state's values and passes each one to ``report`` on first access."""

    def __init__(self, state: State, report: Callable[[tuple[str, int], Value], None]):
        super().__init__({})
        self.values, self._report = state.values, report

    def read(self, name: str, part: int = 0, default: Value = None) -> Value:
        state_key = (name, part)
        if state_key not in self.assumed:
            self.assumed[state_key] = self.values.setdefault(state_key, default)
            self._report(state_key, self.values[state_key])
        return self.values[state_key]


class Trial:
    """Buffers increments to a state until they are committed."""

    def __init__(self, state: State):
        self._state = state
        self._added: dict[tuple[str, int], Decimal | int] = {}

    def read(self, name: str, part: int = 0, default: Value = None) -> Value:
        value = self._state.read(name, part, default)
        delta = self._added.get((name, part))
        return value if value is None or delta is None else value + delta

    def tally(self, name: str, part: int = 0) -> Decimal | int:
        return self.read(name, part, 0)

    def add(self, name: str, delta: Decimal | int, part: int = 0) -> Value:
        self._added[name, part] = self._added.get((name, part), 0) + delta
        return self.tally(name, part)

    def again(self, multiplier: int) -> "Trial":
        """Return a new trial with these deltas times ``multiplier``; -1 reverses committed ones."""
        trial = Trial(self._state)
        trial._added = {
            state_key: multiplier * delta for state_key, delta in self._added.items()
        }
        return trial

    def commit(self) -> None:
        for (name, part), delta in self._added.items():
            self._state.add(name, delta, part)
