"""A word-level generalised suffix automaton over a set of items, stored in flat arrays.

Each state represents word sequences that are suffixes of one another and share the same end
positions in the items. Its *suffix link* points to the state of the next shorter suffix. While
scanning a text, the automaton tracks the longest sequence ending at each word that occurs in any
item. (Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.)

A *window* is an n-gram of an item with the minimum length that counts as a leak of that item.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges

_START, _NONE = 0, -1

# Long runs of in-vocabulary words are split into lanes of this length to vectorise the scan.
_LANE_WORDS = 128


class Matches(NamedTuple):
    """Window matches, with one entry per occurrence, sorted by exclusive end position."""

    ends: np.ndarray
    windows: np.ndarray
    # Length of the longest sequence that ends at the same word and occurs in any item.
    longest: np.ndarray


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton's transition table and the windows matched at each state."""

    vocabulary: pa.Array
    # Sorted transition keys (``state * len(vocabulary) + word``) and their target states.
    moves: np.ndarray
    targets: np.ndarray
    # Per state: suffix link, longest sequence length, and the longest window ending that sequence.
    links: np.ndarray
    lengths: np.ndarray
    last_window: np.ndarray
    # Per window: word count, next shorter window that is its suffix, and the items containing it.
    window_words: np.ndarray
    shorter_window: np.ndarray
    owner_offsets: np.ndarray
    owners: np.ndarray
    item_ids: pa.Array

    SCHEMA = (
        "vocabulary array<binary>, moves array<bigint>, targets array<int>, links array<int>,"
        " lengths array<int>, last_window array<int>, window_words array<int>,"
        " shorter_window array<int>, owner_offsets array<int>, owners array<int>,"
        " item_ids array<string>"
    )

    @classmethod
    def build(
        cls,
        item_ids: pa.Array,
        words: pa.Array,
        offsets: np.ndarray,
        window_words: Sequence[int],
    ) -> Self:
        """Build an automaton from the items' flattened words, offsets and window lengths."""
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        items = [word_ids[start:end] for start, end in pairwise(offsets.tolist())]
        builder = _AutomatonBuilder(items)
        vocabulary_size = len(encoded.dictionary)
        transitions = sorted(
            (state * vocabulary_size + word, target)
            for state, outgoing in enumerate(builder.moves)
            for word, target in outgoing.items()
        )
        keys, targets = np.array(transitions, np.int64).reshape(-1, 2).T
        int_fields = (
            targets,
            builder.links,
            builder.lengths,
            *builder.windows(items, window_words),
        )
        int32_arrays = (np.array(values, np.int32) for values in int_fields)
        return cls(encoded.dictionary, keys.copy(), *int32_arrays, item_ids)

    def to_row(self) -> pa.Table:
        """Serialise the automaton as a single-row table matching ``SCHEMA``."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)}
        return pa.table(
            {n: pa.ListArray.from_arrays([0, len(a)], a) for n, a in arrays.items()}
        )

    @classmethod
    def from_rows(cls, rows: pa.Table) -> Iterator[Self]:
        for row_index in range(len(rows)):
            arrays = (rows[field.name][row_index].values for field in fields(cls))
            yield cls(
                *(a.to_numpy() if pa.types.is_integer(a.type) else a for a in arrays)
            )

    def find(self, words: pa.Array, offsets: np.ndarray) -> Matches:
        """Find all window occurrences in ``words``, where ``offsets`` marks the text boundaries."""
        word_ids = pc.index_in(words, self.vocabulary).fill_null(_NONE).to_numpy()
        positions, is_run_start = self._known_stretches(word_ids, offsets)
        states, match_lengths = self._walk(word_ids[positions], is_run_start)

        matches = [(positions[:0],) * 3]
        ends = positions + 1
        windows = self.last_window[states]
        while (has_window := windows != _NONE).any():
            ends = ends[has_window]
            windows = windows[has_window]
            match_lengths = match_lengths[has_window]
            is_full_match = self.window_words[windows] <= match_lengths
            matches.append(
                (
                    ends[is_full_match],
                    windows[is_full_match],
                    match_lengths[is_full_match],
                )
            )
            windows = self.shorter_window[windows]
        columns = np.concatenate(matches, axis=1)
        return Matches(*columns[:, np.argsort(columns[0])])

    def items_of(self, windows: np.ndarray) -> pa.Array:
        """Return the ids of the items that contain any of the given windows."""
        windows = np.unique(windows)
        starts = self.owner_offsets[windows]
        ends = self.owner_offsets[windows + 1]
        return self.item_ids.take(
            np.unique(self.owners[concat_ranges(starts, ends - starts)])
        )

    def _known_stretches(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word positions to scan and a mask of where each in-vocabulary run starts.

        An out-of-vocabulary word ends any match, so runs shorter than every window are skipped.
        """
        in_vocabulary = word_ids != _NONE
        continues_run = np.zeros(len(word_ids) + 1, bool)
        continues_run[1:-1] = in_vocabulary[:-1] & in_vocabulary[1:]
        continues_run[offsets] = False
        starts = np.flatnonzero(in_vocabulary & ~continues_run[:-1])
        run_lengths = np.flatnonzero(in_vocabulary & ~continues_run[1:]) + 1 - starts
        is_long_enough = run_lengths >= self.window_words.min(
            initial=np.iinfo(np.int32).max
        )
        is_run_start = np.zeros(run_lengths[is_long_enough].sum() + 1, bool)
        is_run_start[lengths_to_offsets(run_lengths[is_long_enough])] = True
        return (
            concat_ranges(starts[is_long_enough], run_lengths[is_long_enough]),
            is_run_start,
        )

    def _walk(
        self, word_ids: np.ndarray, is_run_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and longest match length after each word.

        Each lane begins in the start state and continues into the next lane while its match is
        longer than the one recorded there, so the result equals a sequential left-to-right scan.
        """
        states, match_lengths = np.zeros((2, len(word_ids)), np.int64)
        positions = np.union1d(
            np.flatnonzero(is_run_start[:-1]), np.arange(0, len(word_ids), _LANE_WORDS)
        )
        lane_states, lane_match_lengths = np.zeros((2, len(positions)), np.int64)
        while len(positions):
            self._advance(lane_states, lane_match_lengths, word_ids[positions])
            is_longer = lane_match_lengths > match_lengths[positions]
            states[positions[is_longer]], match_lengths[positions[is_longer]] = (
                lane_states[is_longer],
                lane_match_lengths[is_longer],
            )
            is_active = is_longer & ~is_run_start[positions + 1]
            positions = positions[is_active] + 1
            lane_states = lane_states[is_active]
            lane_match_lengths = lane_match_lengths[is_active]
        return states, match_lengths

    def _advance(
        self, states: np.ndarray, match_lengths: np.ndarray, word_ids: np.ndarray
    ) -> None:
        """Advance each lane by one word in place, following suffix links until a transition exists.

        The start state has a transition for every word in the vocabulary.
        """
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * len(self.vocabulary) + word_ids[pending]
            transition_indices = np.searchsorted(self.moves, keys, "right") - 1
            has_transition = self.moves[transition_indices] == keys
            states[pending[has_transition]] = self.targets[
                transition_indices[has_transition]
            ]
            pending = pending[~has_transition]
            states[pending] = self.links[states[pending]]
            match_lengths[pending] = self.lengths[states[pending]]
        match_lengths += 1


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, one word at a time."""

    def __init__(self, items: Iterable[list[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [_NONE], [0]
        for item in items:
            state = _START
            for word in item:
                state = self._extend(state, word)

    def windows(
        self, items: list[list[int]], window_sizes: Sequence[int]
    ) -> tuple[Sequence[int], ...]:
        """Compute the ``Automaton`` fields from ``last_window`` through ``owners``."""
        items_by_window: dict[tuple[int, int], list[int]] = defaultdict(list)
        for item_index, (item, size) in enumerate(zip(items, window_sizes)):
            for state in set(self._window_states(item, size)):
                items_by_window[size, state].append(item_index)

        # Sort by length so that each state is visited after its suffix link and before its windows.
        link_lengths = (
            (self.lengths[link], state)
            for state, link in enumerate(self.links)
            if state
        )
        events = [(*window, True) for window in items_by_window]
        events += [(length + 1, state, False) for length, state in link_lengths]
        last_window = [_NONE] * len(self.links)
        window_words = []
        shorter_window = []
        owner_lists = []
        for size, state, is_window in sorted(events):
            if is_window:
                window_words.append(size)
                shorter_window.append(last_window[state])
                owner_lists.append(items_by_window[size, state])
            last_window[state] = (
                len(window_words) - 1 if is_window else last_window[self.links[state]]
            )
        return (
            last_window,
            window_words,
            shorter_window,
            lengths_to_offsets([*map(len, owner_lists)]),
            [*chain(*owner_lists)],
        )

    def _window_states(self, item: list[int], window_size: int) -> Iterator[int]:
        state = _START
        for n_words, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if n_words >= window_size:
                yield state

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._add({}, _START, self.lengths[state] + 1)
        while state != _NONE and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer sequences."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        self.links[target] = clone = self._add(
            dict(self.moves[target]), self.links[target], length
        )
        while state != _NONE and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
