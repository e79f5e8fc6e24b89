"""A word-level generalised suffix automaton over test items (Blumer et al., 1987).

The automaton recognises every n-gram of every item, using space linear in the total item length. Scanning a
text yields the longest match ending at each word, with an amortised constant number of transitions per word.

A built automaton consists of flat arrays, so it can be written once and memory-mapped by every worker.
Items and texts are space-separated words.
"""

import json
import math
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROOT = 0
_NONE = -1
_END_OF_TEXT = b" \0"  # Sentinel word that occurs in no item, so matches cannot cross text boundaries
_LANE_WORDS = 32


class Matches(NamedTuple):
    """The overlap between one text and the indexed items."""

    words: int  # Total word count of the text
    spans: list[
        list[int]
    ]  # Half-open [start, stop) word ranges covered by matched windows
    items: set[str | None]  # IDs of the items that contain the matched windows
    longest: int  # Length in words of the longest match, even if shorter than a window


class SuffixAutomaton(NamedTuple):
    """Finds item *windows* in other texts. States, words, windows and item sets have integer IDs."""

    moves: (
        np.ndarray
    )  # Sorted transition keys (state << 32 | word), followed by a larger sentinel key
    targets: np.ndarray  # Per transition: target state (the root for the sentinel)
    links: (
        np.ndarray
    )  # Per state: suffix link, the state of the longest suffix not in this state
    lengths: np.ndarray  # Per state: length in words of its longest n-gram
    windows: np.ndarray  # Per state: longest window that is a suffix of that n-gram
    sizes: np.ndarray  # Per window: length in words
    shorter: np.ndarray  # Per window: longest window that is a proper suffix of it
    item_sets: np.ndarray  # Per window: ID of the set of items that contain it
    word_offsets: np.ndarray
    word_bytes: np.ndarray
    item_set_offsets: np.ndarray
    item_set_bytes: np.ndarray  # JSON-encoded lists of item IDs

    @classmethod
    def of(
        cls,
        items: Iterable[tuple[str | None, bytes]],
        window_size: int,
        coverage: float,
    ) -> "SuffixAutomaton":
        """Build an automaton from (item ID, text) pairs.

        A window is an n-gram of an item that has ``window_size`` words or covers the fraction ``coverage``
        of the item, whichever is shorter. Empty items have no windows.
        """
        builder = _AutomatonBuilder()
        items = [
            (item_id, builder.add(words))
            for item_id, text in items
            if (words := text.split())
        ]
        for item_id, words in items:
            builder.mark_windows(
                item_id, words, min(window_size, math.ceil(coverage * len(words)))
            )
        return builder.finish()

    def follow(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word.

        The words are split into lanes that start at the root and advance in lockstep. A lane continues into later
        lanes while its match is longer than theirs, so matches that cross lane boundaries are not lost.
        """
        vocab_ids = pc.index_in(
            words.dictionary, _unpack_binary(self.word_offsets, self.word_bytes)
        )
        word_ids = np.append(
            vocab_ids.fill_null(_NONE).to_numpy()[words.indices.to_numpy()], _NONE
        )
        states = np.zeros(len(word_ids), np.int32)
        lengths = np.append(np.full(len(words), _NONE), 0)
        positions = np.arange(0, len(words), _LANE_WORDS)
        state = length = np.zeros_like(positions)
        while len(positions):
            state, length = self._advance(state, length, word_ids[positions])
            is_longer = length > lengths[positions]
            positions = positions[is_longer]
            state = state[is_longer]
            length = length[is_longer]
            states[positions], lengths[positions] = state, length
            positions += 1
        return states[:-1], lengths[:-1]

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (end positions, window IDs) for all window matches, given the output of ``follow``."""
        positions = np.arange(len(states))
        windows = self.windows[states]
        while (has_window := windows != _NONE).any():
            positions = positions[has_window]
            windows = windows[has_window]
            is_full_match = self.sizes[windows] <= lengths[positions]
            yield positions[is_full_match], windows[is_full_match]
            windows = self.shorter[windows]

    def items(self, item_set_id: int) -> list[str | None]:
        """Return the item IDs in an item set."""
        start, stop = self.item_set_offsets[item_set_id : item_set_id + 2]
        return json.loads(self.item_set_bytes[start:stop].tobytes())

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one word, following suffix links until a state has a matching transition."""
        next_states, next_lengths = self.targets[words], (words != _NONE).astype(
            np.int32
        )  # Default: root transitions
        lanes = np.flatnonzero((states != _ROOT) & (words != _NONE))
        states, lengths = states[lanes], lengths[lanes]
        while len(lanes):
            keys = states.astype(np.int64) << 32 | words[lanes]
            indices = np.searchsorted(self.moves, keys)
            found = self.moves[indices] == keys
            next_states[lanes[found]], next_lengths[lanes[found]] = (
                self.targets[indices[found]],
                lengths[found] + 1,
            )
            states = self.links[states]
            pending = ~found & (states != _ROOT)
            lanes, states, lengths = (
                lanes[pending],
                states[pending],
                self.lengths[states[pending]],
            )
        return next_states, next_lengths


def scan(automata: Iterable[SuffixAutomaton], texts: Sequence[bytes]) -> list[Matches]:
    """Match the texts against each automaton. Equivalent to scanning with one automaton built from all their items."""
    if not texts:
        return []
    terminated_texts = pa.array(
        [(text + _END_OF_TEXT).lstrip() for text in texts], pa.large_binary()
    )
    word_lists = pc.ascii_split_whitespace(terminated_texts.view(pa.large_string()))
    words = word_lists.flatten().view(pa.large_binary()).dictionary_encode()
    starts = word_lists.offsets.to_numpy()
    longest = np.zeros(len(texts), np.int64)
    items = [set() for _ in texts]
    coverage_deltas = np.zeros(
        len(words), np.int64
    )  # Difference array: +1 at a window's start, -1 just past its end
    for automaton in automata:
        states, lengths = automaton.follow(words)
        longest = np.maximum(longest, np.maximum.reduceat(lengths, starts[:-1]))
        for end_positions, windows in automaton.occurrences(states, lengths):
            np.add.at(coverage_deltas, end_positions + 1 - automaton.sizes[windows], 1)
            coverage_deltas[end_positions + 1] -= 1
            rows = np.searchsorted(starts, end_positions, side="right") - 1
            for row, item_set_id in zip(
                *np.divmod(
                    np.unique(rows << 32 | automaton.item_sets[windows]), 1 << 32
                )
            ):
                items[row].update(automaton.items(item_set_id))
    all_spans = np.flatnonzero(
        np.diff(np.cumsum(coverage_deltas) > 0, prepend=False)
    ).reshape(-1, 2)
    span_ranges = pairwise(np.searchsorted(all_spans[:, 0], starts).tolist())
    spans = [
        (all_spans[first:stop] - start).tolist()
        for (first, stop), start in zip(span_ranges, starts.tolist())
    ]
    return list(
        map(Matches, (np.diff(starts) - 1).tolist(), spans, items, longest.tolist())
    )


class _AutomatonBuilder:
    """Builds an automaton incrementally. Add all items before marking windows, because adding can split states."""

    def __init__(self):
        self._numbers: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._links = [_NONE]
        self._lengths = [0]
        self._windows: dict[int, dict[int, set[str | None]]] = (
            {}
        )  # state -> window size -> item IDs

    def add(self, words: Sequence[bytes]) -> list[int]:
        """Add an item and return its word IDs."""
        state = _ROOT
        word_ids = [
            self._numbers.setdefault(word, len(self._numbers)) for word in words
        ]
        for word_id in word_ids:
            state = self._extend(state, word_id)
        return word_ids

    def mark_windows(
        self, item_id: str | None, word_ids: Sequence[int], size: int
    ) -> None:
        """Record each of the item's n-grams of ``size`` words on the state that recognises it."""
        state = _ROOT
        for prefix_length, word_id in enumerate(word_ids, 1):
            state = self._moves[state][word_id]
            while self._lengths[self._links[state]] >= size:
                state = self._links[state]
            if prefix_length >= size:
                self._windows.setdefault(state, {}).setdefault(size, set()).add(item_id)

    def finish(self) -> SuffixAutomaton:
        """Flatten the builder's data into an array-backed automaton."""
        windows = [_NONE] * len(self._moves)
        sizes = []
        window_links = []
        item_sets = []
        item_set_ids = {}
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            windows[state] = windows[self._links[state]]
            for size, items in sorted(self._windows.pop(state, {}).items()):
                window_links.append(windows[state])
                windows[state] = len(sizes)
                sizes.append(size)
                item_sets.append(
                    item_set_ids.setdefault(frozenset(items), len(item_set_ids))
                )
        keys = np.fromiter(
            (
                state << 32 | word
                for state, words in enumerate(self._moves)
                for word in words
            ),
            np.int64,
        )
        targets = np.fromiter(
            (target for transitions in self._moves for target in transitions.values()),
            np.int32,
        )
        order = np.argsort(keys)
        fields = (
            np.append(targets[order], _ROOT),
            self._links,
            self._lengths,
            windows,
            sizes,
            window_links,
            item_sets,
        )
        return SuffixAutomaton(
            np.append(keys[order], np.iinfo(np.int64).max),
            *(np.array(values, np.int32) for values in fields),
            *_pack_binary(self._numbers),
            *_pack_binary([json.dumps(list(items)).encode() for items in item_set_ids]),
        )

    def _extend(self, state: int, word_id: int) -> int:
        """Append a word to the sequence ending at ``state`` and return the state of the extended sequence."""
        if word_id in self._moves[state]:
            return self._successor(state, word_id)
        new_state = self._add_state(self._lengths[state] + 1, _ROOT, {})
        while state != _NONE and word_id not in self._moves[state]:
            self._moves[state][word_id] = new_state
            state = self._links[state]
        if state != _NONE:
            self._links[new_state] = self._successor(state, word_id)
        return new_state

    def _successor(self, state: int, word_id: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus the word, cloning the target if needed."""
        target = self._moves[state][word_id]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        self._links[target] = clone = self._add_state(
            length, self._links[target], dict(self._moves[target])
        )
        while state != _NONE and self._moves[state].get(word_id) == target:
            self._moves[state][word_id] = clone
            state = self._links[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._moves) - 1


def _pack_binary(values: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum([0, *map(len, values)], dtype=np.int64), np.frombuffer(
        b"".join(values), np.uint8
    )


def _unpack_binary(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )
