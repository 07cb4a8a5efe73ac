"""Split batches of texts into words. A word is a maximal run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    binary_array,
    flatten_strings,
    group_indices,
    concat_ranges,
    span_hashes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup table of the bytes that can start a Unicode whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Words:
    """Word boundaries for a batch of texts.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = flatten_strings(texts)
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_text_boundary = np.zeros(len(self.data) + 1, bool)
        is_text_boundary[self.byte_offsets] = True
        prev_in_word = np.append(False, self.in_word)
        next_in_word = np.append(self.in_word, False)
        self.starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
        self.ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return group_indices(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )


def split_on_spaces(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a word, and return the chunks and their byte offsets.

    Pre-tokens of a word-based tokenizer never cross these boundaries, so each distinct chunk can be
    pre-tokenized independently, once per batch.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries).dictionary_encode(), boundaries
