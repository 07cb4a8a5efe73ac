"""Byte-level BPE by tree reduction.

Encodings form a monoid. Each text is recursively split in half into short chunks, which are encoded independently
and then combined bottom-up. When a split point falls inside a pre-token, a window of tokens around it is re-encoded,
and the window is doubled until its first and last tokens are unchanged.

This guarantees that the tokens outside the window are correct: a token sequence is the encoding of its bytes if and
only if each adjacent pair is the encoding of that pair's bytes (Berglund and van der Merwe, 2023), and every adjacent
pair lies in the left chunk, the window or the right chunk, each of which is a valid encoding. Running time is
therefore near-linear even for one very long word. Encoding is vectorized over all leaves in a batch, and then over
all split points in each tree level.
"""

import base64
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_array,
    flatten_strings,
    list_array,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    run_starts,
)
from tillhouse.llm.frames import text_or_empty, with_computed_columns
from tillhouse.llm.pre_tokens import character_classes, pre_token_boundaries

LEAF_BYTES = 256
LEAF_TOKENS = 4096

_NO_TOKEN = np.iinfo(np.int32).max


class BytePairEncoding:
    """BPE tokenizer loaded from a ``.tiktoken`` rank file, where each token's id is its merge rank."""

    def __init__(self, rank_file: str | Path, leaf_bytes: int = LEAF_BYTES):
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._leaf_bytes = leaf_bytes
        self._classes = character_classes()
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        data, offsets = flatten_strings(self._tokens)
        self._lengths = np.diff(offsets)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = _MergeRankTable(
            [
                (ranks[token[:split]], ranks[token[split:]], rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if ranks.get(token[:split], rank) < rank
                and ranks.get(token[split:], rank) < rank
            ]
        )
        if (
            self._merge(data, self._lengths[self._lengths > 0]) != _NO_TOKEN
        ).sum() != np.count_nonzero(self._lengths):
            raise ValueError(
                "every token must be what its own bytes merge into, in rising order of rank"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, byte_offsets = flatten_strings(texts)
        boundaries = pre_token_boundaries(data, byte_offsets, self._classes)
        levels = list(self._halvings(byte_offsets[:-1], byte_offsets[1:]))
        is_chunk_boundary = np.zeros(len(data) + 1, bool)
        is_chunk_boundary[
            np.concatenate([boundaries, *(splits for _, splits, _ in levels)])
        ] = True
        token_at_byte = self._encode_leaves(
            binary_array(data, np.flatnonzero(is_chunk_boundary))
        )
        for starts, splits, ends in reversed(levels):
            next_boundary = np.searchsorted(boundaries, splits)
            in_pre_token = boundaries[next_boundary] != splits
            low = np.maximum(starts, boundaries[next_boundary - 1])
            high = np.minimum(ends, boundaries[next_boundary])
            self._join(
                data,
                token_at_byte,
                low[in_pre_token],
                splits[in_pre_token],
                high[in_pre_token],
            )
        token_starts = np.flatnonzero(token_at_byte != _NO_TOKEN)
        return list_array(
            np.searchsorted(token_starts, byte_offsets), token_at_byte[token_starts]
        )

    def decode(self, id_lists: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to bytes, or to ``None`` if it is null or has a null or out-of-vocabulary id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        data, byte_offsets = flatten_strings(tokens)
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        valid_mask = id_lists.is_valid().to_numpy(zero_copy_only=False)
        valid_mask[
            group_indices(token_counts)[tokens.is_null().to_numpy(zero_copy_only=False)]
        ] = False

        def decode_span(start: int, end: int) -> bytes:
            if end - start <= LEAF_TOKENS:
                return data[byte_offsets[start] : byte_offsets[end]].tobytes()
            return decode_span(start, (start + end) // 2) + decode_span(
                (start + end) // 2, end
            )

        return [
            decode_span(*span) if is_valid else None
            for span, is_valid in zip(
                pairwise(counts_to_offsets(token_counts)), valid_mask
            )
        ]

    def _halvings(self, starts: np.ndarray, ends: np.ndarray):
        """Yield the start, split and end offsets of the internal nodes at each reduction tree level, top-down."""
        while (needs_split := ends - starts > self._leaf_bytes).any():
            starts = starts[needs_split]
            ends = ends[needs_split]
            splits = (starts + ends) // 2
            yield starts, splits, ends
            starts = np.concatenate([starts, splits])
            ends = np.concatenate([splits, ends])

    def _encode_leaves(self, chunks: pa.Array) -> np.ndarray:
        """Encode chunks with :meth:`_merge`, processing each distinct chunk only once."""
        chunks = chunks.dictionary_encode()
        data, offsets = flatten_strings(chunks.dictionary)
        encoded = binary_array(
            self._merge(data, np.diff(offsets)).view(np.uint8), 4 * offsets
        )
        return flatten_strings(encoded.take(chunks.indices))[0].view(np.int32).copy()

    def _join(
        self,
        data: np.ndarray,
        token_at_byte: np.ndarray,
        low: np.ndarray,
        splits: np.ndarray,
        high: np.ndarray,
    ):
        """Combine the encodings of ``low:splits`` and ``splits:high``, two chunks of one pre-token, in place."""
        radius = 8
        while len(splits):
            window_starts = self._token_start(
                token_at_byte, np.maximum(splits - radius, low)
            )
            last_token_starts = self._token_start(
                token_at_byte, np.minimum(splits + radius, high) - 1
            )
            lengths = (
                last_token_starts
                + self._lengths[token_at_byte[last_token_starts]]
                - window_starts
            )
            window_positions = concat_ranges(window_starts, lengths)
            offsets = counts_to_offsets(lengths)[:-1]
            reencoded = self._merge(data[window_positions], lengths)
            converged = (window_starts == low) | (
                reencoded[offsets] == token_at_byte[window_starts]
            )
            converged &= (window_starts + lengths == high) | (
                reencoded[offsets + last_token_starts - window_starts]
                == token_at_byte[last_token_starts]
            )
            update_mask = np.repeat(converged, lengths)
            token_at_byte[window_positions[update_mask]] = reencoded[update_mask]
            low = low[~converged]
            splits = splits[~converged]
            high = high[~converged]
            radius = 2 * radius

    @staticmethod
    def _token_start(token_at_byte: np.ndarray, positions: np.ndarray) -> np.ndarray:
        while (is_mid_token := token_at_byte[positions] == _NO_TOKEN).any():
            positions = positions - is_mid_token
        return positions

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode consecutive non-empty chunks of ``data`` independently.

        Each iteration applies every chunk's lowest-ranked merge to all matching pairs, from left to right.
        Returns the id of the token starting at each byte, or ``_NO_TOKEN`` where none starts.
        """
        token_at_byte = np.full(len(data), _NO_TOKEN, np.int32)
        ids = self._byte_ids[data]
        positions = np.arange(len(data), dtype=np.int32)
        offsets = counts_to_offsets(lengths)
        ranks = self._merges.ranks(ids, np.roll(ids, -1))
        while len(ids):
            ranks[offsets[1:] - 1] = _NO_TOKEN
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_TOKEN
            finished_indices = np.flatnonzero(~is_active)
            token_at_byte[positions[finished_indices]] = ids[finished_indices]
            matches = np.flatnonzero((ranks == target_ranks) & is_active)
            # When matches overlap, as in a run of identical tokens, merge only every other pair.
            run_lengths = np.diff(
                run_starts(matches - np.arange(len(matches))), append=len(matches)
            )
            matches = matches[
                concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
            ]
            ids[matches], ranks[matches], is_active[matches + 1] = (
                ranks[matches],
                -1,
                False,
            )
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int64)[
                min_ranks != _NO_TOKEN
            ]
            active_indices = np.flatnonzero(is_active)
            offsets = counts_to_offsets(lengths)
            ids = ids[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[stale_indices] = self._merges.ranks(
                ids[stale_indices], ids.take(stale_indices + 1, mode="wrap")
            )
        return token_at_byte


class _MergeRankTable:
    """Linear-probing hash table that maps token pairs to merge ranks, with vectorized lookups."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        pair_keys = left << 32 | right
        self._shift = np.uint64(64 - (3 * len(pair_keys) + 1).bit_length())
        initial_slots = self._home(pair_keys)
        sort_order = np.argsort(initial_slots, kind="stable")
        positions = np.arange(len(pair_keys))
        slots = np.maximum.accumulate(initial_slots[sort_order] - positions) + positions
        capacity = max(1 << (64 - int(self._shift)), slots.max(initial=0) + 1) + 1
        self._pairs = np.full(capacity, -1, np.int64)
        self._ranks = np.full(capacity, _NO_TOKEN, np.int32)
        self._pairs[slots], self._ranks[slots] = (
            pair_keys[sort_order],
            ranks[sort_order],
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        slots = self._home(pair_keys)
        stored_keys = self._pairs[slots]
        collisions = np.flatnonzero((stored_keys != pair_keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._pairs[slots[collisions]]
            collisions = collisions[
                (stored_keys != pair_keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots]

    def _home(self, pair_keys: np.ndarray) -> np.ndarray:
        return (
            pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift
        ).view(np.int64)


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairEncoding,
    packed: bool = False,
    decoded: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` without a shuffle. No special tokens are added, and null text has no tokens.

    ``token_ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers as read by training jobs.
    If ``decoded`` is set, the ids are also decoded into a ``decoded`` column, for a round trip in a single pass.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = tokenizer.encode(texts)
        columns = {"n_tokens": ids.value_lengths(), "token_ids": ids}
        if packed:
            data = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
            columns["token_ids"] = binary_array(data, 4 * ids.offsets.to_numpy())
        return columns | ({"decoded": tokenizer.decode(ids)} if decoded else {})

    schema = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}{', decoded binary' if decoded else ''}"
    return with_computed_columns(docs, encode_batch, schema, text_or_empty(text_column))


def decode_ids(
    df: DataFrame, tokenizer: BytePairEncoding, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; null if the array is null or has a null or unknown id."""
    return with_computed_columns(
        df,
        lambda ids: {"decoded": tokenizer.decode(ids)},
        "decoded binary",
        F.col(ids_column),
    )
