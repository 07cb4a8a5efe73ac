"""A linear-chain conditional random field (Lafferty et al., 2001) for word-level language identification."""

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    flatten_strings,
    counts_to_offsets,
    group_indices,
    concat_ranges,
)

_FEATURE_BITS = 17
_GRAM_BYTES = (1, 2, 3, 4)

# Minimum frequency in the training data for a word to enter the lexicon and get its own weights.
_MIN_LEXICON_COUNT = 3

# Long texts are split into chunks and processed as a batch. This multiplies the arithmetic by the number of languages.
_CHUNK_WORDS = 2048
_MAX_LANGUAGES_FOR_CHUNKING = 24

_CHAIN_WORDS = 24
_CHAINS_PER_STEP = 128
_TRAINING_STEPS = 120
_CODE_SWITCH_FRACTION = 0.3
_LEARNING_RATE = 0.15
_TRANSITION_RATE = 1.0


class LetterWords(NamedTuple):
    """The words containing at least one letter, flattened across a batch of texts."""

    spellings: (
        pa.Array
    )  # vocabulary, lowercased and stripped of surrounding punctuation and digits
    spelling: np.ndarray  # each word's index into spellings
    number: np.ndarray  # each word's position in its text, before filtering
    counts: np.ndarray  # number of retained words per text

    @classmethod
    def of(cls, texts: pa.Array) -> "LetterWords":
        """Tokenize the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = token_lists.flatten().dictionary_encode()
        counts = token_lists.value_lengths().to_numpy()
        spellings = pc.utf8_lower(
            pc.ascii_trim(words.dictionary, string.punctuation + string.digits)
        )
        has_letter = pc.match_substring_regex(spellings, r"\pL").to_numpy(
            zero_copy_only=False
        )
        spelling_ids = words.indices.to_numpy()
        offsets = counts_to_offsets(counts)
        valid_idx = np.flatnonzero(has_letter[spelling_ids])
        counts = np.diff(np.searchsorted(valid_idx, offsets))
        return cls(
            spellings,
            spelling_ids[valid_idx],
            valid_idx - np.repeat(offsets[:-1], counts),
            counts,
        )


class WordCrf:
    """A word-level CRF with per-language feature weights and language-to-language transition weights."""

    def __init__(self, languages: Sequence[str], lexicon: pa.Array):
        self.languages = list(languages)
        self.lexicon = lexicon
        # Row layout: hashed n-grams and affixes, then lexicon entries, then one out-of-vocabulary feature.
        self.weights = np.zeros(
            ((1 << _FEATURE_BITS) + len(lexicon) + 1, len(languages)), np.float32
        )
        self.transitions = np.zeros((len(languages), len(languages)), np.float32)

    def marginals(self, words: LetterWords) -> np.ndarray:
        """Return each word's marginal probability for each language, conditioned on its full text."""
        potentials = self._potentials(self._features(words.spellings)).take(
            words.spelling, axis=0
        )
        lengths = words.counts
        transitions = np.exp(self.transitions)
        if len(self.languages) <= _MAX_LANGUAGES_FOR_CHUNKING:
            lengths = split_chains(potentials, lengths, transitions, _CHUNK_WORDS)
        return forward_backward(potentials, lengths, transitions)[0]

    @classmethod
    def fit(cls, texts: pa.Array, labels: Sequence[str], seed: int) -> "WordCrf":
        """Maximise the conditional likelihood with AdaGrad. Every text must be monolingual and contain a letter.

        Training chains are sampled uniformly across languages. Some are spliced from two texts so that the
        transition weights learn the cost of code-switching.
        """
        languages, label_ids = np.unique(np.array(labels, object), return_inverse=True)
        words = LetterWords.of(texts)
        freqs = pc.value_counts(words.spellings.take(words.spelling))
        model = cls(
            languages,
            freqs.field("values").filter(
                pc.greater_equal(freqs.field("counts"), _MIN_LEXICON_COUNT)
            ),
        )
        if len(languages) < 2:
            return model
        rng = np.random.default_rng(seed)
        text_starts = counts_to_offsets(words.counts)[:-1]
        sample_probs = 1 / np.bincount(label_ids)[label_ids] / len(languages)
        parameters = (model.weights, model.transitions)
        rates = (_LEARNING_RATE, _TRANSITION_RATE)
        grad_sq_sums = [np.full_like(param, 1e-2) for param in parameters]
        for _ in range(_TRAINING_STEPS):
            text_pairs = rng.choice(
                len(label_ids), (_CHAINS_PER_STEP, 2), p=sample_probs
            )
            switch_points = rng.integers(
                1, int(_CHAIN_WORDS / _CODE_SWITCH_FRACTION), (_CHAINS_PER_STEP, 1)
            )
            text_idx = np.where(
                np.arange(_CHAIN_WORDS) < switch_points,
                text_pairs[:, :1],
                text_pairs[:, 1:],
            )
            positions = rng.integers(1 << 30, size=switch_points.shape) + np.arange(
                _CHAIN_WORDS
            )
            word_idx = text_starts[text_idx] + positions % words.counts[text_idx]
            gradients = model._gradients(
                words.spellings.take(words.spelling[word_idx.ravel()]),
                label_ids[text_idx],
            )
            for param, gradient, grad_sq_sum, rate in zip(
                parameters, gradients, grad_sq_sums, rates
            ):
                grad_sq_sum += gradient**2
                param += rate * gradient / np.sqrt(grad_sq_sum)
        return model

    def _gradients(
        self, spellings: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected feature and transition counts. ``labels`` has one row per chain."""
        features = list(self._features(spellings))
        positions = np.arange(labels.size)
        lengths = np.full(len(labels), labels.shape[1])
        marginals, transition_counts = forward_backward(
            self._potentials(features), lengths, np.exp(self.transitions)
        )
        residuals = -marginals
        transition_grads = -transition_counts
        residuals[positions, labels.ravel()] += 1
        np.add.at(transition_grads, (labels[:, :-1], labels[:, 1:]), 1)
        feature_ids = np.concatenate([ids for ids, _ in features])
        word_idx = np.concatenate([group_indices(counts) for _, counts in features])
        weight_grads = [
            np.bincount(feature_ids, column[word_idx], len(self.weights))
            for column in residuals.T
        ]
        return np.stack(weight_grads, axis=1, dtype=np.float32), transition_grads

    def _features(self, spellings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened feature ids and per-word feature counts for each feature type."""
        data, offsets = flatten_strings(spellings)
        lengths = np.diff(offsets)
        ones = np.ones(len(spellings), np.int64)
        bytes_left = np.repeat(offsets[1:], lengths) - np.arange(len(data))
        padded = np.append(data, np.zeros(max(_GRAM_BYTES), np.uint8))
        ngrams = np.zeros(len(data) + 1, np.uint32)
        for size in _GRAM_BYTES:
            # Zero-pad n-grams that extend past the end of the word.
            ngrams[:-1] = ngrams[:-1] << 8 | padded[size - 1 :][: len(data)] * (
                bytes_left >= size
            )
            yield _hash_features(ngrams[:-1], 3 * size), lengths
            yield _hash_features(ngrams[offsets[:-1]], 3 * size + 1), ones
            yield _hash_features(
                ngrams[offsets[1:] - np.minimum(lengths, size)], 3 * size + 2
            ), ones
        lexicon_idx = (
            pc.index_in(spellings, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        yield (1 << _FEATURE_BITS) + lexicon_idx, ones

    def _potentials(self, features) -> np.ndarray:
        """Return each word's emission potentials, scaled relative to its highest-scoring language."""
        scores = 0
        for ids, counts in features:
            # The padding row keeps the sum defined for an empty spelling, which no chain uses.
            scores += np.add.reduceat(
                self.weights.take(np.append(ids, 0), axis=0), counts_to_offsets(counts)
            )[:-1]
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def _hash_features(ngrams: np.ndarray, feature_type: int) -> np.ndarray:
    salted = ngrams + np.uint32(feature_type * 0x85EBCA6B & 0xFFFFFFFF)
    return (salted * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)).astype(
        np.int64
    )


def split_chains(
    potentials: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int,
) -> np.ndarray:
    """Split chains into chunks of at most ``chunk_size`` positions and return the chunk lengths.

    Messages from the rest of the chain are multiplied, in place, into the ``potentials`` at both ends of each chunk,
    so the marginals are preserved exactly.
    """
    chunk_counts = -(-lengths // chunk_size)
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        np.repeat(lengths, chunk_counts) - chunk_size * chunk_idx, chunk_size
    )
    is_split = np.repeat(chunk_counts > 1, chunk_counts)
    starts = counts_to_offsets(chunk_lengths)[:-1][is_split]
    sizes = chunk_lengths[is_split]
    # Transfer matrix per chunk: the total path weight from each first label to each last label.
    transfer = potentials[starts, None] * np.eye(
        len(transitions), dtype=potentials.dtype
    )
    for step in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > step)
        extended = (
            transfer[active] @ transitions * potentials[starts[active] + step, None]
        )
        transfer[active] = extended / extended.sum(axis=(1, 2), keepdims=True)
    forward, backward = np.ones((2, len(starts), len(transitions)))
    continuation_chunks = np.flatnonzero(chunk_idx[is_split])
    for chunk in continuation_chunks:
        forward[chunk] = forward[chunk - 1] @ transfer[chunk - 1] @ transitions
        forward[chunk] /= forward[chunk].sum()
    for chunk in continuation_chunks[::-1]:
        backward[chunk - 1] = transitions @ transfer[chunk] @ backward[chunk]
        backward[chunk - 1] /= backward[chunk - 1].sum()
    potentials[starts] *= forward
    potentials[starts + sizes - 1] *= backward
    return chunk_lengths


def forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position label marginals and expected transition counts for concatenated chains.

    ``potentials`` has one row per position. Chains are batched by time step, longest first.
    """
    length_rank = np.empty(len(lengths), np.int64)
    length_rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    timesteps = concat_ranges(np.zeros_like(lengths), lengths)
    step_offsets = counts_to_offsets(np.bincount(timesteps))
    packed = step_offsets[timesteps] + np.repeat(length_rank, lengths)
    time_order = np.empty_like(packed)
    time_order[packed] = np.arange(len(packed))
    emissions = potentials.take(time_order, axis=0)
    steps = list(pairwise(step_offsets.tolist()))
    ones = np.ones_like(transitions)

    forward = emissions.copy()
    for (prev_start, _), (start, end) in pairwise(steps):
        current = forward[start:end]
        current *= forward[prev_start : prev_start + end - start].dot(transitions)
        current /= current.dot(ones)
    backward = np.ones_like(forward)
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        message = emissions[start:end]
        message *= backward[start:end]
        message /= message.dot(ones)
        np.dot(
            message, transitions.T, out=backward[prev_start : prev_start + end - start]
        )

    backward *= forward
    totals = backward.dot(ones)
    next_idx = np.flatnonzero(timesteps)
    transition_counts = transitions * (forward / totals).take(
        packed[next_idx - 1], axis=0
    ).T.dot(emissions.take(packed[next_idx], axis=0))
    return (backward / totals).take(packed, axis=0), transition_counts
