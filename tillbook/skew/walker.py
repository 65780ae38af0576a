"""Executor-side fold logic: a single pass over sorted Arrow batches.

Only one batch and one slice's state are held in memory at a time, regardless of partition size.
"""

from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import localcontext
from itertools import chain
from typing import Any

import pyarrow as pa

from tillbook.functions.money import DECIMAL_DIGITS
from tillbook.skew.state import NAME, STATE_COLUMNS, State, Value, TrackedValues

Batches = Iterable[pa.RecordBatch]
Step = Callable[[State, Any], tuple]


class PartitionFoldRunner:
    """Folds a partition. Expects rows grouped by ``group_columns``, each group's state rows first."""

    def __init__(
        self, group_columns: Sequence[str], step: Step, input_columns: Sequence[str]
    ):
        self._group_columns = group_columns
        self._step = step
        self._reads = input_columns

    def decide(
        self, passthrough_columns: list[str], step_schema: pa.Schema, batches: Batches
    ) -> Batches:
        """Yield each row's ``passthrough_columns``, followed by the step's output columns."""
        for data_batch, results in self._walk(batches, lambda group_key, state: None):
            if results:
                columns = [
                    *data_batch.select(passthrough_columns).columns,
                    *_to_arrow_arrays(results, step_schema),
                ]
                yield pa.record_batch(columns, passthrough_columns + step_schema.names)

    def report(self, schema: pa.Schema, batches: Batches) -> Batches:
        """Yield each group's state entries: assumed initial value, overwrite flag and final value."""
        buffer: list[tuple] = []
        folded_batches = self._walk(
            batches,
            lambda group_key, state: buffer.extend(
                _iter_state_report_rows(group_key, state)
            ),
        )
        # The extra iteration flushes the last group, which ends only when the input is exhausted.
        for _ in chain(folded_batches, [None]):
            if buffer:
                yield pa.record_batch(_to_arrow_arrays(buffer, schema), schema.names)
                buffer.clear()

    def trace(self, column: str, schema: pa.Schema, batches: Batches) -> Batches:
        """Yield a snapshot of each group's state whenever ``column`` changes value.

        A snapshot covers the entries in the initial state and any accessed before the next change.
        """
        buffer: list[tuple] = []
        key_columns, current_key, tracked_state = (
            [*self._group_columns, column],
            None,
            None,
        )
        make_row = namedtuple("Row", self._reads)._make

        def record_value(state_key: tuple, value: Value) -> None:
            buffer.append((*current_key, *state_key, *_encode_value(value)))

        def step(state: State, row: tuple) -> tuple:
            nonlocal current_key, tracked_state
            if row[: len(key_columns)] != current_key:
                current_key, tracked_state = row[: len(key_columns)], TrackedValues(
                    state, record_value
                )
                for state_key in state.assumed:
                    tracked_state.read(*state_key)
            return self._step(tracked_state, make_row(row[len(key_columns) :]))

        tracer = PartitionFoldRunner(
            self._group_columns, step, [*key_columns, *self._reads]
        )
        for _ in tracer._walk(batches, lambda group_key, state: None):
            if buffer:
                yield pa.record_batch(_to_arrow_arrays(buffer, schema), schema.names)
                buffer.clear()

    def _walk(
        self, batches: Batches, on_group_end: Callable[[tuple, State], None]
    ) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
        """Yield each batch's data rows and results, calling ``on_group_end`` after each group."""
        step = self._step
        make_row = namedtuple("Row", self._reads, rename=True)._make
        initial_states: dict[tuple, dict] = defaultdict(dict)
        current_key, state = None, None
        for batch in batches:
            state_batch = batch.filter(batch[NAME].is_valid())
            for group_key, (name, part, number, text) in self._grouped(
                state_batch, STATE_COLUMNS
            ):
                initial_states[group_key][name, part] = number if text is None else text

            data_batch = batch.filter(batch[NAME].is_null())
            results = []
            with localcontext(prec=DECIMAL_DIGITS):
                for group_key, row in self._grouped(data_batch, self._reads):
                    if group_key != current_key:
                        if state is not None:
                            on_group_end(current_key, state)
                        current_key, state = group_key, State(
                            initial_states.pop(group_key, {})
                        )
                    results.append(step(state, make_row(row)))
            # Of the unmatched initial states, only the last can have data rows in the next batch.
            initial_states = defaultdict(
                dict, [initial_states.popitem()] if initial_states else []
            )
            yield data_batch, results
        if state is not None:
            on_group_end(current_key, state)

    def _grouped(
        self, batch: pa.RecordBatch, columns: Sequence[str]
    ) -> Iterator[tuple]:
        return zip(
            _batch_to_tuples(batch, self._group_columns),
            _batch_to_tuples(batch, columns),
        )


def _batch_to_tuples(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple]:
    return zip(*(_to_python_list(batch[name]) for name in columns))


def _to_python_list(column: pa.Array) -> list:
    """Convert to a list via NumPy for speed, without coercing integers with nulls to floats."""
    if column.null_count and pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().astype(object)
        values[column.is_null().to_numpy(zero_copy_only=False)] = None
        return values.tolist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _to_arrow_arrays(rows: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, dtype)
        for values, dtype in zip(zip(*rows), schema.types, strict=True)
    ]


def _iter_state_report_rows(group_key: tuple, state: State) -> Iterator[tuple]:
    for state_key, value in state.values.items():
        initial_value = _encode_value(state.assumed[state_key])
        yield *group_key, *state_key, *initial_value, state_key in state.overwritten, *_encode_value(
            value
        )


def _encode_value(value: Value) -> tuple[Value, Value]:
    return (None, value) if isinstance(value, str) else (value, None)
