"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. The original algorithm
replaces one pair per step. Here each pass replaces all frequent pairs at once, so it takes only a
few vectorized operations. As in the original, overlaps resolve to the more frequent pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wellcast.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

# A rule stores two symbols and a length, so it saves no space with fewer occurrences than this.
MIN_PAIR_COUNT = 4

# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """Terminal ``i`` is token id ``alphabet[i]``; each nonterminal is a pair of earlier symbols."""

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the token ids in ``[start, stop)`` of the decompressed sequence.

        Expansion lengths give each symbol's offset, so only symbols in the range are expanded.
        """
        offsets = lengths_to_offsets(self.lengths[symbols])
        stop = offsets[-1] if stop is None else stop
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = symbols[first:last]
        positions = offsets[first:last] - offsets[first]

        # Precompute each symbol's first token, so expanding a rule only writes its right child's.
        leftmost = np.r_[np.arange(len(self.alphabet)), self.rules[:, 0]]
        while (leftmost >= len(self.alphabet)).any():
            leftmost = leftmost[leftmost]
        leftmost, (left_children, right_children) = (
            self.alphabet[leftmost],
            self.rules.T.copy(),
        )

        token_ids = np.empty(offsets[last] - offsets[first], np.uint32)
        token_ids[positions] = leftmost[symbols]
        while len(pending := np.flatnonzero(symbols >= len(self.alphabet))):
            rule_ids = symbols[pending] - len(self.alphabet)
            positions = positions[pending]
            left = left_children[rule_ids]
            right = right_children[rule_ids]
            right_positions = positions + self.lengths[left]
            token_ids[right_positions] = leftmost[right]
            symbols = np.r_[left, right]
            positions = np.r_[positions, right_positions]
        return token_ids[start - offsets[first] : stop - offsets[first]]


def compress(token_ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Return a grammar and the symbol sequence that expands to ``token_ids``."""
    is_used = np.bincount(token_ids) > 0
    alphabet = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used) - 1).astype(np.uint32)[token_ids]
    rules = [np.zeros((0, 2), np.int64)]
    lengths = np.ones(len(alphabet), np.int64)
    while len(symbols) >= 2 * MIN_PAIR_COUNT:
        n_before = len(symbols)
        symbols, pairs = _replace_pairs(symbols, len(lengths))
        rules.append(pairs)
        lengths = np.r_[lengths, lengths[pairs].sum(axis=1)]
        if n_before - len(symbols) < MIN_GAIN * n_before:
            break
    return Grammar(alphabet.astype(np.uint32), np.concatenate(rules), lengths), symbols


def _replace_pairs(
    symbols: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass; return the shortened sequence and new rules, numbered from ``n_symbols``."""
    dtype = np.uint32 if n_symbols < 2**16 else np.uint64
    pairs = symbols[:-1].astype(dtype) * dtype(n_symbols) + symbols[1:]
    frequent_pairs, ranks = _rank_pairs(pairs)

    # Pairs overlap within a run of identical symbols, so only every other one can be replaced.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    ranks[repeats[(repeats - run_starts) % 2 == 0]] = 0

    padded_ranks = np.pad(ranks, 1)
    positions = np.flatnonzero((ranks > padded_ranks[:-2]) & (ranks > padded_ranks[2:]))
    candidate_ranks = ranks[positions]
    meets_min_count = (
        np.bincount(candidate_ranks, minlength=len(frequent_pairs)) >= MIN_PAIR_COUNT
    )
    selected = np.flatnonzero(meets_min_count[candidate_ranks])
    positions = positions[selected]
    candidate_ranks = candidate_ranks[selected]

    symbols[positions] = (n_symbols - 1 + np.cumsum(meets_min_count))[candidate_ranks]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    children = np.divmod(frequent_pairs[meets_min_count].astype(np.int64), n_symbols)
    return symbols.compress(keep_mask), np.column_stack(children)


def _rank_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs in ascending count order, and the rank at each position.

    Ranks start at 1, with 0 for positions whose pair is unranked.
    """
    sorted_pairs = np.sort(pairs)
    run_bounds = np.r_[
        0, np.flatnonzero(sorted_pairs[1:] != sorted_pairs[:-1]) + 1, len(sorted_pairs)
    ]
    counts = np.diff(run_bounds)
    frequent_runs = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    frequent_pairs = sorted_pairs[
        np.r_[
            0,
            run_bounds[frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]],
        ]
    ]

    # On a hash collision, the less frequent pair is deferred to the next pass.
    n_bits = len(frequent_pairs).bit_length() + 3

    def hash_to_slot(values: np.ndarray) -> np.ndarray:
        return (values * GOLDEN_RATIO_64 >> np.uint64(64 - n_bits)).view(np.int64)

    rank_table = np.zeros(2**n_bits, np.int32)
    rank_table[hash_to_slot(frequent_pairs)] = np.arange(len(frequent_pairs))
    ranks = rank_table.take(hash_to_slot(pairs))
    return frequent_pairs, ranks * (frequent_pairs.take(ranks) == pairs)
