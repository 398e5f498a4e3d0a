"""A deterministic finite automaton (DFA) that accepts exactly the token sequences of byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from one state with a self-loop for every symbol, and applies two steps for each merge ``u v``:

1. wherever a ``u`` transition is followed by a ``v`` transition, add a ``uv`` transition that spans both;
2. redirect the ``u`` transitions to a new copy of their target state that has no ``v`` transition.

All transitions on a token lead to the same state, and most states have a transition for nearly every token. The
transition table is therefore stored as each token's target state and each state's missing transitions.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# A merge rule as (left, right, merged) token ids.
Merge = tuple[int, int, int]

START_STATE = 0
NO_STATE = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """Lookup tables for the DFA. All states are accepting. A *cell* index is ``row * (len(targets) + 1) + column``.

    Attributes:
        targets: Each token's target state, or ``NO_STATE`` if it has no transitions.
        columns: Each token's column in the transition table, which has one row per state.
        gaps: Sorted start and end indices of the cell ranges in that table that have no transition.
        lengths: Each token's length in symbols.
        shorter: For each token, the longest token that is a proper prefix of it.
        steps: The token trie. For each non-root node, the cell index of its parent (row) and symbol (column).
        longest: For each trie node, the longest token on the path from the root to that node.
    """

    targets: np.ndarray
    columns: np.ndarray
    gaps: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    steps: pd.Index
    longest: np.ndarray

    @classmethod
    def compile(
        cls, vocab_size: int, symbols: Iterable[int], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the automaton for token ids below ``vocab_size`` from the base symbols and the ordered merges.

        Raises:
            ValueError: If a merge uses a token that is not yet defined, or produces one that already exists.
        """
        symbols = list(symbols)
        token_symbols = _expand_token_symbols(symbols, merges)
        columns, removed_ranges = _column_layout(vocab_size, symbols, merges)

        gaps_by_token = dict.fromkeys(symbols, array("i"))
        for (left, right, merged), (start, end) in zip(merges, removed_ranges):
            if (
                left in gaps_by_token
                and right in gaps_by_token
                and not bisect_right(gaps_by_token[left], start) % 2
            ):
                gaps_by_token[merged] = gaps_by_token[right]
                gaps_by_token[left] = _add_range(gaps_by_token[left], start, end)

        states = {b"": START_STATE}
        targets = np.full(vocab_size, NO_STATE)
        for token, gaps in gaps_by_token.items():
            targets[token] = states.setdefault(gaps.tobytes(), len(states))
        gap_rows = [
            np.frombuffer(gaps, np.intc) + np.int64(state * (vocab_size + 1))
            for gaps, state in states.items()
        ]
        lengths = np.array(
            [len(token_symbols.get(token, ())) for token in range(vocab_size)]
        )
        trie = _build_token_trie(
            vocab_size, {token: token_symbols[token] for token in gaps_by_token}
        )
        return cls(targets, np.array(columns), np.concatenate(gap_rows), lengths, *trie)

    def transition(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each state and token, or ``NO_STATE`` if BPE never emits the token in that state."""
        cells = states * (len(self.targets) + 1) + self.columns[tokens]
        has_transition = (np.searchsorted(self.gaps, cells, "right") % 2 == 0) & (
            np.minimum(states, tokens) != NO_STATE
        )
        return np.where(has_transition, self.targets[tokens], NO_STATE)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning the token ids and the word offsets into them.

        Each word has exactly one accepting path. The search is vectorised across words: it tries the longest
        token first and backtracks at dead ends. Every prefix also has a unique path, so no position is reached
        twice and the running time is linear.
        """
        longest_matches = self._longest_tokens(symbols, offsets)
        selected_tokens, states, backpointers = (
            np.full(len(symbols), value) for value in (NO_STATE, START_STATE, 0)
        )
        word_ends = offsets[1:][np.diff(offsets) > 0]
        positions = offsets[:-1][np.diff(offsets) > 0]
        selected_tokens[positions] = longest_matches[positions]
        while len(positions):
            tokens = selected_tokens[positions]
            next_states = self.transition(states[positions], tokens)
            has_transition = next_states != NO_STATE

            retry_positions = np.where(
                tokens == NO_STATE, backpointers[positions], positions
            )[~has_transition]
            selected_tokens[retry_positions] = self.shorter[
                selected_tokens[retry_positions]
            ]

            can_advance = has_transition & (
                positions + self.lengths[tokens] < word_ends
            )
            next_positions = positions[can_advance] + self.lengths[tokens[can_advance]]
            selected_tokens[next_positions], states[next_positions] = (
                longest_matches[next_positions],
                next_states[can_advance],
            )
            backpointers[next_positions] = positions[can_advance]
            positions = np.append(retry_positions, next_positions)
            word_ends = np.append(word_ends[~has_transition], word_ends[can_advance])
        token_starts = np.flatnonzero(selected_tokens != NO_STATE)
        return selected_tokens[token_starts], np.searchsorted(token_starts, offsets)

    def _longest_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position without crossing a word boundary."""
        nodes = np.zeros(len(symbols), np.int64)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        active_positions = np.arange(len(symbols))
        depth = 0
        while len(active_positions):
            children = (
                self.steps.get_indexer(
                    nodes[active_positions] * (len(self.targets) + 1)
                    + symbols[active_positions + depth]
                )
                + 1
            )
            active_positions = active_positions[children > 0]
            depth = depth + 1
            nodes[active_positions] = children[children > 0]
            active_positions = active_positions[
                active_positions + depth < word_ends[active_positions]
            ]
        return self.longest[nodes]


def _expand_token_symbols(
    symbols: list[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    token_symbols = {symbol: (symbol,) for symbol in symbols}
    for left, right, merged in merges:
        if (
            left not in token_symbols
            or right not in token_symbols
            or merged in token_symbols
        ):
            raise ValueError(
                f"The merge of {left} and {right} does not make a new token from earlier ones."
            )
        token_symbols[merged] = token_symbols[left] + token_symbols[right]
    return token_symbols


def _column_layout(
    vocab_size: int, symbols: list[int], merges: Sequence[Merge]
) -> tuple[list[int], list[tuple[int, int]]]:
    """Return each token's column and, for each merge, the column range removed from its new state.

    A ``uv`` transition starts wherever a ``u`` transition did, so a state without ``v`` also lacks every token
    later formed by extending ``v`` to the right. Those tokens are placed directly after ``v``, most recent first,
    so they form one contiguous range and the first construction step has nothing to copy.
    """
    widths = [1] * vocab_size
    offsets = [0] * vocab_size
    removed_widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = widths[left]
        widths[left] += widths[merged]
        removed_widths.append(widths[right])

    columns, next_column = [0] * vocab_size, 0
    for symbol in symbols:
        columns[symbol], next_column = next_column, next_column + widths[symbol]
    for left, _, merged in merges:
        columns[merged] = columns[left] + offsets[merged]
    range_starts = [columns[right] for _, right, _ in merges]
    return columns, [
        (start, start + width)
        for start, width in zip(range_starts, reversed(removed_widths))
    ]


def _add_range(bounds: array, start: int, end: int) -> array:
    start_index = bisect_left(bounds, start)
    end_index = bisect_right(bounds, end)
    new_bounds = [
        bound
        for bound, index in ((start, start_index), (end, end_index))
        if index % 2 == 0
    ]
    return bounds[:start_index] + array("i", new_bounds) + bounds[end_index:]


def _build_token_trie(
    vocab_size: int, token_symbols: dict[int, tuple[int, ...]]
) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    prefix_tokens = [NO_STATE] * vocab_size
    edges = {}
    longest_matches = [NO_STATE]
    for token in sorted(token_symbols, key=lambda token: len(token_symbols[token])):
        node = 0
        for symbol in token_symbols[token]:
            parent = node
            node = edges.setdefault(
                node * (vocab_size + 1) + symbol, len(longest_matches)
            )
            if node == len(longest_matches):
                longest_matches.append(longest_matches[parent])
        prefix_tokens[token], longest_matches[node] = longest_matches[node], token
    return np.array(prefix_tokens), pd.Index(list(edges)), np.array(longest_matches)
