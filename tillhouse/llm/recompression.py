"""Recompression (Jeż, 2016): parse word sequences so that identical passages map to identical symbols.

Rounds alternate between compressing runs of one symbol and compressing pairs of a *left* and a *right* symbol.
A new symbol's id (``name``) is a hash of its parts, and a hash of that id assigns it to the left or right side.
All tasks therefore produce the same ids without a shared dictionary.

The parse near a passage's boundaries depends on the surrounding words. Each symbol therefore records its *context*,
the span of words that determined it, and is *interior* to any window containing that span. Identical windows have
the same interior symbols regardless of position, and so share the highest-ranked one: the window's *anchor*.

In a large corpus, short symbols recur by chance. An anchor is therefore hashed together with its context, which is
padded to a minimum of just over a third of the window width.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import pair_hashes, run_starts

# After this many rounds a typical symbol spans ten words, and its context is wider than a typical window.
_ROUNDS = 8

# Symbol length is capped at this value for ranking, so that more windows share an anchor.
_MIN_DISTINCTIVE_WORDS = 6

_MIN_CONTEXT_FRACTION = 0.37

_INDEX_BITS = 32


class Symbols(NamedTuple):
    """Symbols in text order, each with its word span ``start:end`` and its context span ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def window_anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and start position for each sliding window of ``width`` word hashes."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    candidates = [level]
    for step in range(2 * _ROUNDS):
        level, is_new = (
            _replace_pairs(level, step) if step % 2 else _replace_runs(level, words)
        )
        candidates.append(
            level.take(np.flatnonzero(is_new & (level.high - level.low <= width)))
        )
    symbols = Symbols(*map(np.concatenate, zip(*candidates)))
    padding = np.maximum(
        int(_MIN_CONTEXT_FRACTION * width) - (symbols.high - symbols.low), 0
    )
    low = symbols.low - padding // 2
    high = symbols.high + (padding + 1) // 2
    capped_lengths = np.minimum(
        symbols.end - symbols.start, _MIN_DISTINCTIVE_WORDS
    ).astype(np.uint64)
    rank = (
        capped_lengths << np.uint64(28) | symbols.name >> np.uint64(36)
    ) << np.uint64(_INDEX_BITS)
    rank |= np.arange(len(rank), dtype=np.uint64)
    window_count = len(words) - width + 1
    max_rank = _max_over_spans(
        np.maximum(high - width, 0),
        np.minimum(low + 1, window_count),
        rank,
        window_count,
    )
    anchor_idx = (max_rank & np.uint64((1 << _INDEX_BITS) - 1)).view(np.int64)
    # A sum of word hashes is enough to distinguish contexts, since a collision only costs an extra verification.
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    return (
        pair_hashes(
            symbols.name[anchor_idx],
            prefix_sums[high[anchor_idx]] - prefix_sums[low[anchor_idx]],
        ),
        symbols.start[anchor_idx],
    )


def _replace_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each run of identical symbols into one. Return the symbols and a mask of the new ones."""
    first_word = words[level.start]
    last_word = words[level.end - 1]
    low = np.minimum(level.low, level.start - 1)
    high = np.maximum(level.high, level.end + 1)
    # One adjacent word usually shows that a neighbouring symbol differs. Otherwise, include its whole context.
    np.copyto(low[1:], level.low[:-1], where=last_word[1:] == last_word[:-1])
    np.copyto(high[:-1], level.high[1:], where=first_word[1:] == first_word[:-1])
    first_idx = run_starts(level.name)
    last_idx = np.append(first_idx[1:], len(low)) - 1
    symbol_ids = level.name[first_idx]
    is_new = last_idx > first_idx
    symbol_ids[is_new] = pair_hashes(symbol_ids[is_new], (last_idx - first_idx)[is_new])
    return (
        Symbols(
            symbol_ids,
            level.start[first_idx],
            level.end[last_idx],
            low[first_idx],
            high[last_idx],
        ),
        is_new,
    )


def _replace_pairs(level: Symbols, salt: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol. Return the symbols and a mask of the new ones."""
    is_left = pair_hashes(level.name, salt).view(np.int64) < 0
    # The result depends on a symbol's potential partner, so include that context even if the two are not merged.
    low = np.where(is_left, level.low, np.append(level.low[:1], level.low[:-1]))
    high = np.where(is_left, np.append(level.high[1:], level.high[-1:]), level.high)
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    symbol_ids = level.name[first_idx]
    is_new = is_pair_start[first_idx]
    last_idx = first_idx + is_new
    new_idx = np.flatnonzero(is_new)
    symbol_ids[new_idx] = pair_hashes(
        symbol_ids[new_idx], level.name[last_idx[new_idx]]
    )
    return (
        Symbols(
            symbol_ids,
            level.start[first_idx],
            level.end[last_idx],
            low[first_idx],
            high[last_idx],
        ),
        is_new,
    )


def _max_over_spans(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the half-open spans that contain it.

    Uses a reverse sparse table: each span is split into two overlapping power-of-two spans, halved at each level.
    """
    sizes = ends - starts
    max_values = np.zeros(length, values.dtype)
    for power in reversed(range(int(sizes.max()).bit_length())):
        size = 1 << power
        max_values[size:] = np.maximum(max_values[size:], max_values[:-size])
        span_idx = np.flatnonzero(sizes >> power == 1)
        np.maximum.at(max_values, starts[span_idx], values[span_idx])
        np.maximum.at(max_values, ends[span_idx] - size, values[span_idx])
    return max_values
