"""Text statistics used by the quality rules. All non-ASCII characters are treated as caseless letters."""

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    span_mask,
    group_indices,
    pair_hashes,
    run_starts,
    span_hashes,
    window_hashes,
)
from tillhouse.llm.words import Words

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a three-word phrase that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "letters",
    "n_capitals": "letters from A to Z",
    "n_exclamations": "exclamation marks",
    "n_short_words": "words of up to three bytes that begin and end with a letter",
    "n_non_words": "words that neither begin nor end with a letter",
    "n_top_word": "uses of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_sentences": "words that end in a full stop, question mark or exclamation mark",
}


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER_BYTE = _byte_mask(string.ascii_letters) | (np.arange(256) >= 0x80)
_IS_CHAR_START = np.arange(256) >> 6 != 0b10
_IS_SENTENCE_END = _byte_mask(".?!")
_COUNTED_BYTES = {
    "word_chars": _IS_CHAR_START & ~_byte_mask(string.whitespace),
    "n_symbols": _byte_mask("#*$%&|<>"),
    "n_letters": _IS_CHAR_START & _IS_LETTER_BYTE,
    "n_capitals": _byte_mask(string.ascii_uppercase),
    "n_exclamations": _byte_mask("!"),
}
_PHRASE_WORDS = 3


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASURES`` for each text."""
    words = Words(texts)
    text_idx = group_indices(words.counts)
    # Salt each hash with its text index so that words only match within the same text.
    hashes = pair_hashes(words.hashes(), text_idx)
    starts_with_letter = _IS_LETTER_BYTE[words.data[words.starts]]
    ends_with_letter = _IS_LETTER_BYTE[words.data[words.ends - 1]]
    word_selectors = {
        "n_repeat_words": _in_repeated_phrase(words, hashes),
        "n_short_words": starts_with_letter
        & ends_with_letter
        & (words.ends - words.starts <= 3),
        "n_non_words": ~starts_with_letter & ~ends_with_letter,
        "n_stutters": np.flatnonzero(hashes[1:] == hashes[:-1]),
        "n_sentences": _IS_SENTENCE_END[words.data[words.ends - 1]],
    }
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_idx, _occurrence_counts(hashes))
    histograms = np.bincount(
        group_indices(np.diff(words.byte_offsets)) * 256 + words.data,
        minlength=256 * len(texts),
    )
    return {
        "n_words": words.counts,
        "n_top_word": top_word_counts,
        **{
            name: np.bincount(text_idx[selector], minlength=len(texts))
            for name, selector in word_selectors.items()
        },
        **{
            name: histograms.reshape(-1, 256) @ mask
            for name, mask in _COUNTED_BYTES.items()
        },
        **_line_counts(words),
    }


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return the number of times each element's value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _in_repeated_phrase(words: Words, hashes: np.ndarray) -> np.ndarray:
    _, window_starts = words.windows(_PHRASE_WORDS)
    repeated_starts = window_starts[
        _occurrence_counts(window_hashes(hashes, _PHRASE_WORDS)[window_starts]) > 1
    ]
    return span_mask(repeated_starts, repeated_starts + _PHRASE_WORDS, len(hashes))


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.byte_offsets[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    text_idx = np.searchsorted(words.byte_offsets, starts, "right") - 1
    hashes = pair_hashes(span_hashes(words.data, starts, ends), text_idx)
    order = np.argsort(hashes)
    line_counts = np.bincount(text_idx, minlength=len(words.counts))
    distinct_counts = np.bincount(
        text_idx[order[run_starts(hashes[order])]], minlength=len(words.counts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
