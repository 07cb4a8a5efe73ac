"""Adapters that expose pre-tokenization and subword tokenization as separate steps for pretrained tokenizers."""

import re
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.arrays import binary_array, flatten_strings
from tillhouse.llm.words import split_on_spaces

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


class PreTokenizer(ABC):
    """A tokenizer whose tokens never cross pre-token boundaries. Pickled for tasks as file contents, not as a path."""

    def __init__(self, definition: bytes):
        self.__setstate__(definition)
        self._check()

    def __getstate__(self) -> bytes:
        return self._definition

    def __setstate__(self, definition: bytes) -> None:
        self._definition = definition
        self._load()

    @abstractmethod
    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return chunks that :meth:`split` can process independently, and each text's offset into those chunks."""

    @abstractmethod
    def split(self, chunk: str) -> list[str]:
        """Split a chunk into pre-tokens."""

    @abstractmethod
    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of subword tokens in each pre-token."""

    @abstractmethod
    def _load(self) -> None:
        """Load the underlying tokenizer from its serialized definition."""

    @abstractmethod
    def _check(self) -> None:
        """Raise ``ValueError`` if token counts would not be additive across pre-tokens."""


class TokenizersFile(PreTokenizer):
    """Adapter for a ``tokenizers`` file. Each added token is a separate pre-token, marked by a leading space."""

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, byte_offsets = flatten_strings(texts)
        chunks, boundaries = split_on_spaces(data, byte_offsets)
        return chunks, np.searchsorted(boundaries, byte_offsets)

    def split(self, chunk: str) -> list[str]:
        pre_tokens = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                pre_tokens.append(f" {part}")
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pre_tokens

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        tokenize = self._tokenizer.model.tokenize
        added_pre_tokens = {f" {token}" for token in self._added}
        return [
            1 if pre_token in added_pre_tokens else len(tokenize(pre_token))
            for pre_token in pre_tokens
        ]

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_buffer(self._definition)
        self._normalizer, self._splitter = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        self._added = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _check(self) -> None:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.normalized or token.lstrip or token.rstrip or token.single_word
            for token in added_tokens
        ):
            raise ValueError("added tokens must be matched exactly as they are written")
        if not self._splitter or self.split("a. b c") != sum(
            map(self.split, ["a.", " b", " c"]), []
        ):
            raise ValueError("the tokenizer must split texts at spaces")


class SentencePieceFile(PreTokenizer):
    """Adapter for a SentencePiece model. A pre-token is a normalized word with all its leading whitespace markers."""

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, byte_offsets = flatten_strings(
            pa.array(
                [self._model.normalize(text.as_py()) for text in texts], pa.string()
            )
        )
        marker = _SPACE_MARK.encode()
        marker_offsets = np.flatnonzero(data == marker[0])
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == marker[1])
            & (data[marker_offsets + 2] == marker[2])
        ]
        boundaries = np.union1d(
            np.setdiff1d(
                marker_offsets, marker_offsets + len(marker), assume_unique=True
            ),
            byte_offsets,
        )
        return binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, byte_offsets
        )

    def split(self, chunk: str) -> list[str]:
        return [chunk]

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        # Strip the first marker because the model prepends it again, unless the input is empty.
        return [len(self._model.encode(pre_token[1:])) or 1 for pre_token in pre_tokens]

    def _load(self) -> None:
        self._model = SentencePieceProcessor(model_proto=self._definition)

    def _check(self) -> None:
        if self._model.normalize("a") != f"{_SPACE_MARK}a":
            raise ValueError("the model must put a space mark before each text")
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        if any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces):
            raise ValueError("the tokenizer must split texts at spaces")


def load_tokenizer(path: str | Path) -> PreTokenizer:
    """Load a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""
    classes_by_suffix = {".json": TokenizersFile, ".model": SentencePieceFile}
    path = Path(path)
    if path.suffix not in classes_by_suffix:
        raise ValueError(f"{path.name} is neither a .json nor a .model file")
    return classes_by_suffix[path.suffix](path.read_bytes())
