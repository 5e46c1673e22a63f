"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

Greedy longest match proposes the tokens of each word. A token sequence equals the BPE output if and only if every
adjacent pair is the BPE output for its own bytes (Berglund and van der Merwe, 2023). All pairs are therefore
verified, and only words with an invalid pair fall back to step-by-step merging.

Tokens are stored in an array with one *slot* per byte of the word; unused slots hold ``_EMPTY``.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from rallylab.llm.texts import lengths_to_offsets, concat_ranges

_EMPTY = -1
_NEVER = np.iinfo(np.int32).max
_MAX_VECTORIZED_MATCHES = 16
_MAX_VECTORIZED_LENGTH = 64


class _PairHashTable:
    """A hash table mapping pairs of small integers to integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        self._keys = pd.Index(
            self._key(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        )
        self._values = np.array([*entries.values(), default], np.int32)

    @staticmethod
    def _key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * 2_654_435_761 + second

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(self._key(first, second))]


class MergeRules:
    """The BPE merge rules of a vocabulary, given as (left id, right id, merged id) tuples in rank order."""

    def __init__(self, alphabet: Sequence[int], rules: Sequence[tuple[int, int, int]]):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._rank_of = _PairHashTable(self._ranks, _NEVER)
        self._results = np.array([result for *_, result in rules], np.int32)
        vocab_size = max(max(alphabet), self._results.max(initial=0)) + 1
        self._born, self._left, self._right = np.full((3, vocab_size), -1, np.int32)

        defining_rules, known_tokens = [], set(alphabet)
        for rank, (left, right, token) in enumerate(rules):
            if (
                token not in known_tokens
                and left in known_tokens
                and right in known_tokens
                and self._ranks[left, right] == rank
            ):
                self._born[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                known_tokens.add(token)
                defining_rules.append((left, right, token))

        # Only propose tokens that BPE produces from their own bytes; pair verification assumes this.
        left_ids, right_ids, tokens = (
            np.array(defining_rules, np.int32).reshape(-1, 3).T
        )
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        for (left, right, token), is_valid in zip(
            defining_rules, self.stay_apart(left_ids, right_ids, self._born[tokens])
        ):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._build_trie(token_symbols, vocab_size)

    def _build_trie(self, token_symbols: dict[int, tuple], vocab_size: int) -> None:
        """Build the trie for longest-match lookups. Single-symbol nodes use the symbol id as their node id."""
        edges, terminal_nodes = {}, {}
        for token, (node, *suffix) in token_symbols.items():
            for symbol in suffix:
                node = edges.setdefault((node, symbol), vocab_size + len(edges))
            terminal_nodes[node] = token
        self._child = _PairHashTable(edges, _EMPTY)
        self._token_at = np.full(vocab_size + len(edges), _EMPTY, np.int32)
        self._token_at[list(terminal_nodes)] = list(terminal_nodes.values())

    def _longest(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each of ``starts`` that fits within its word, and its end position."""
        nodes = symbols[starts]
        matches = nodes.astype(np.int32)
        match_ends = starts + 1
        active = np.arange(len(starts))
        positions = starts + 1
        while len(active):
            nodes = self._child(nodes, symbols.take(positions, mode="clip"))
            can_extend = (nodes != _EMPTY) & (positions < ends[active])
            nodes = nodes[can_extend]
            active = active[can_extend]
            positions = positions[can_extend] + 1
            tokens = self._token_at[nodes]
            is_terminal = tokens != _EMPTY
            matches[active[is_terminal]], match_ends[active[is_terminal]] = (
                tokens[is_terminal],
                positions[is_terminal],
            )
        return matches, match_ends

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize every word by greedy longest match and return the token slots.

        All words advance one match per step. The few still unfinished after ``_MAX_VECTORIZED_MATCHES`` steps are
        matched at all remaining positions at once, and the chain of consecutive matches is then selected.
        """
        slots = np.full(len(symbols), _EMPTY, np.int32)
        starts, ends, steps = offsets[:-1], offsets[1:], 0
        while len(starts) and steps < _MAX_VECTORIZED_MATCHES:
            slots[starts], match_ends = self._longest(symbols, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
            steps = steps + 1

        positions = concat_ranges(starts, ends - starts)
        tokens, match_ends = self._longest(
            symbols, positions, np.repeat(ends, ends - starts)
        )
        lengths = (match_ends - positions).tolist()
        selected = []
        index = 0
        while index < len(lengths):
            selected.append(index)
            index += lengths[index]
        slots[positions[selected]] = tokens[selected]
        return slots

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int = _NEVER
    ) -> np.ndarray:
        """Check that no rule ranked below ``rank_limit`` merges across each pair's boundary as its tokens are built.

        The more recently merged token is repeatedly split into its parts. Each pair this exposes at the boundary
        must rank after the merge that was undone; on equal ranks, the leftmost merge applies first.
        """
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            would_merge = self._rank_of(left, right) < rank_limit
            is_valid[active[would_merge]] = False
            is_pending = ~would_merge & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            active = active[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            split_left = self._born[left] > self._born[right]
            rank_limit = np.where(split_left, self._born[left], self._born[right] + 1)
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_valid

    def failing_words(self, slots: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the words containing an adjacent token pair that BPE would not produce."""
        is_filled = slots != _EMPTY
        tokens = slots[is_filled]
        word_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
            is_filled
        ]
        boundaries = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_invalid = np.zeros(len(offsets) - 1, bool)
        is_invalid[
            word_indices[
                boundaries[~self.stay_apart(tokens[boundaries], tokens[boundaries + 1])]
            ]
        ] = True
        return is_invalid

    def _merge_in_step(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        slots: np.ndarray,
    ) -> None:
        """Run exact BPE on short words as rows of a matrix, writing the tokens to ``slots``.

        Each step removes one column, and shorter words are added once the matrix width equals their length.
        """
        max_length = lengths.max(initial=0)
        row_starts = starts[:0]
        ids = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max(max_length - 1, 0)), np.int32)
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_starts = starts[lengths == length]
            new_ids = symbols[new_starts[:, None] + columns]
            new_ranks = self._rank_of(
                new_ids[:, :-1].ravel(), new_ids[:, 1:].ravel()
            ).reshape(len(new_ids), length - 1)
            row_starts = np.concatenate([row_starts, new_starts])
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, new_ranks])

            min_ranks = ranks.min(axis=1, initial=_NEVER)
            done = min_ranks == _NEVER
            slots[row_starts[done, None] + columns] = ids[done]
            row_starts = row_starts[~done]
            ids = ids[~done]
            ranks = ranks[~done]
            min_ranks = min_ranks[~done]
            if length > 1:
                merge_pos = ranks.argmin(axis=1)
                is_prefix = columns[:-1] < merge_pos[:, None]
                ids = np.where(is_prefix, ids[:, :-1], ids[:, 1:])
                ranks = np.where(is_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
                ids[np.arange(len(merge_pos)), merge_pos] = self._results[min_ranks]
                for boundary in (merge_pos - 1, merge_pos):
                    rows = np.flatnonzero((boundary >= 0) & (boundary < length - 2))
                    ranks[rows, boundary[rows]] = self._rank_of(
                        ids[rows, boundary[rows]], ids[rows, boundary[rows] + 1]
                    )

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Run exact heap-based BPE on a single word of any length and return its token slots."""
        next_pos = list(range(1, len(ids) + 2))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (self._ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in self._ranks
        ]
        heapq.heapify(heap)
        ids = [*ids, _EMPTY]
        while heap:
            rank, pos = heapq.heappop(heap)
            if self._ranks.get((ids[pos], ids[next_pos[pos]])) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._results[rank]), _EMPTY
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (ids[left], ids[right]) in self._ranks:
                        heapq.heappush(heap, (self._ranks[ids[left], ids[right]], left))
        return ids[:-1]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as contiguous, non-empty slices of ``symbols``, returning token ids and their offsets.

        Every word is tokenized greedily and verified. Words that fail are re-encoded with exact BPE; long ones use
        the heap-based merge because they would slow down the vectorized one.
        """
        slots = self.propose(symbols, offsets)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_invalid = self.failing_words(slots, offsets)
        is_long = lengths > _MAX_VECTORIZED_LENGTH

        slots[np.repeat(is_invalid, lengths)] = _EMPTY
        self._merge_in_step(
            symbols,
            starts[is_invalid & ~is_long],
            lengths[is_invalid & ~is_long],
            slots,
        )
        for word_slice in map(
            slice, starts[is_invalid & is_long], offsets[1:][is_invalid & is_long]
        ):
            slots[word_slice] = self._merge_alone(symbols[word_slice].tolist())
        return slots[slots != _EMPTY], lengths_to_offsets(slots != _EMPTY)[offsets]
