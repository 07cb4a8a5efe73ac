"""Vectorised pre-tokenisation for byte-level BPE rank files, computed per batch from character classes."""

import sys

import numpy as np
import tiktoken

# The split pattern published with the rank files. Tokens never cross a match boundary.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = [
    alternative.encode()
    for alternative in PRE_TOKEN.split("|")
    if alternative.startswith("'")
]
_SPACE, _LETTER, _NUMBER = 1, 2, 3


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to class. Uses ``tiktoken``, since Unicode versions disagree on letters."""
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.r_[:0xD800, 0xE000 : len(classes)]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for class_id, pattern in [
        (_SPACE, r"\s"),
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
    ]:
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            class_id
        )
    return classes


def pre_token_boundaries(
    data: np.ndarray, byte_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all ``PRE_TOKEN`` match boundaries. The matches cover the texts without gaps."""
    size = len(data)
    is_char_start = data >> 6 != 0b10
    char_idx = np.cumsum(is_char_start, dtype=np.int32) - 1
    byte_classes = classes[_decode_code_points(data.tobytes())][char_idx]
    is_text_start = np.zeros(size + 1, bool)
    is_text_start[byte_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:size] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
    last_space = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_start[1:size]
    )
    is_boundary[last_space[data[last_space] == 0x20] + 1] = False
    while not (at_char_start := is_char_start[last_space]).all():
        last_space -= ~at_char_start
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero(is_boundary[:size] & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        is_boundary[starts + 1], is_boundary[starts + len(contraction)] = False, True
    return np.flatnonzero(is_boundary)


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
