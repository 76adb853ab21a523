"""Deterministic byte-level transducers that emit counts, evaluated in parallel over chunks.

The input is split into fixed-size chunks, which are processed in lockstep. Each chunk is summarised
by a *state map* from each possible entry state to its exit state and emitted count. Map composition
is associative, so a prefix scan of logarithmic depth gives the cumulative count at the end of every
chunk.
"""

from collections.abc import Hashable
from typing import Protocol

import numpy as np

CHUNK_BYTES = 256
CHUNKS_PER_SCAN = 2048

# Trailing bytes of a chunk to run from the start state to predict the next chunk's entry state.
LOOK_BACK_BYTES = 24

# Above this limit the table is cleared and recompiled, which costs time but does not affect results.
MAX_STATES = 400_000

START_STATE = 0
COUNT_BITS = 10


class TransitionRules(Protocol):
    """The transition function from which a transducer's table is compiled."""

    start: Hashable

    def step(self, state: Hashable, byte: int) -> tuple[Hashable, int]:
        """Return the next state and the emitted count after consuming ``byte``."""

    def forget(self) -> None:
        """Clear any caches used by ``step``."""


class CountingTransducer:
    """A transducer whose transitions are compiled lazily into a lookup table.

    Few of a state's 256 transitions are ever used, so they are stored in pages of 16, one per high
    nibble. A cell holds ``1 + (next state << COUNT_BITS | count)``, or 0 if not yet compiled.
    """

    def __init__(self, rules: TransitionRules) -> None:
        self.rules = rules
        self._clear()

    def running_counts(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative count after each chunk, given a matrix of consecutive chunks."""
        totals = [np.zeros(1, np.int64)]
        state = self.rules.start
        for offset in range(0, len(chunks), CHUNKS_PER_SCAN):
            if len(self._states) > MAX_STATES:
                self._clear()
            batch = chunks[offset : offset + CHUNKS_PER_SCAN]
            entries, targets, counts = self._state_maps(batch, self._number(state))
            targets, counts = compose_prefixes(targets, counts)
            totals.append(totals[-1][-1] + counts[:, 0])
            state = self._states[entries[-1, targets[-1, 0]]]
        return np.concatenate(totals)[1:]

    def _state_maps(
        self, chunks: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, ...]:
        """Build each chunk's state map over the possible exit states of the previous chunk.

        ``entries[i]`` lists the entry states of chunk ``i``. From ``entries[i, j]``, the chunk emits
        ``counts[i, j]`` and exits in ``entries[i + 1, targets[i, j]]``. The first column is
        speculative; columns are added until every exit state is an entry state of the next chunk.
        """
        n_chunks = len(chunks)
        predicted_states, _ = self._run(
            chunks[:, -LOOK_BACK_BYTES:], np.full(n_chunks, START_STATE)
        )
        entries = [np.concatenate([[initial_state], predicted_states])]
        targets = []
        counts = []
        while len(targets) < len(entries):
            active_idx = np.flatnonzero(entries[-1][:-1] >= 0)
            target, count = np.zeros((2, n_chunks), np.int64)
            exits, count[active_idx] = self._run(
                chunks[active_idx], entries[-1][active_idx]
            )
            matches = np.column_stack(entries)[active_idx + 1] == exits[:, None]
            is_new = ~matches.any(axis=1)
            target[active_idx] = np.where(is_new, len(entries), matches.argmax(axis=1))
            targets.append(target)
            counts.append(count)
            if is_new.any():
                entries.append(np.full(n_chunks + 1, -1))
                entries[-1][active_idx[is_new] + 1] = exits[is_new]
        return (
            np.column_stack(entries),
            np.column_stack(targets),
            np.column_stack(counts),
        )

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and emitted counts."""
        counts = np.zeros(len(states), np.int32)
        columns = np.ascontiguousarray(chunks.T)
        for column, high_nibble, low_nibble in zip(columns, columns >> 4, columns & 15):
            cells = self._cells.take(
                self._pages.take(states * 16 + high_nibble) + low_nibble
            )
            if not cells.all():
                missing = np.flatnonzero(cells == 0)
                uncompiled = zip(states[missing].tolist(), column[missing].tolist())
                cells[missing] = [
                    self._compile(state, byte) for state, byte in uncompiled
                ]
            cells -= 1
            counts += cells & (2**COUNT_BITS - 1)
            states = cells >> COUNT_BITS
        return states, counts

    def _compile(self, state_id: int, byte: int) -> int:
        next_state, count = self.rules.step(self._states[state_id], byte)
        if count >> COUNT_BITS:
            raise OverflowError(f"one transition cannot emit {count} tokens")
        cell = 1 + (self._number(next_state) << COUNT_BITS | count)
        slot = state_id * 16 + (byte >> 4)
        if not self._pages[slot]:
            self._pages[slot] = self._cells_in_use
            self._cells_in_use += 16
            self._cells = _ensure_capacity(self._cells, self._cells_in_use)
        self._cells[self._pages[slot] + (byte & 15)] = cell
        return cell

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._pages = _ensure_capacity(self._pages, 16 * len(self._states))
        return state_id

    def _clear(self) -> None:
        self.rules.forget()
        self._states, self._numbers = [self.rules.start], {
            self.rules.start: START_STATE
        }
        self._pages, self._cells = np.zeros(16, np.int32), np.zeros(16, np.int32)
        self._cells_in_use = 16


def compose_prefixes(
    targets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each row's state map with all preceding ones using a Hillis-Steele scan."""
    targets = targets.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(targets):
        prev_targets = targets[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_targets, axis=1
        )
        targets[stride:] = np.take_along_axis(targets[stride:], prev_targets, axis=1)
        stride *= 2
    return targets, counts


def _ensure_capacity(array: np.ndarray, size: int) -> np.ndarray:
    return array if len(array) >= size else np.pad(array, (0, size // 2))
