"""Test token counts and byte-pair encoding against the reference tokenizer libraries."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm import token_counts as counting
from tillhouse.llm.bpe import BytePairEncoding, decode_ids, encode_texts
from tillhouse.llm.pre_tokens import PRE_TOKEN
from tillhouse.llm.queries import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    bpe_round_trip,
    token_counts,
)
from tillhouse.llm.tokenizer_files import load_tokenizer
from tillhouse.llm.vocabularies import get_vocabulary_path

FRAGMENTS = [
    *"ab e  \n\t'sldt1.<|>éΣİ漢😀\xa0\u3000\u0301\x1c\x85\x00",
    "'re",
    "ing",
    "\r\n",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]


def reference_encoding(name: str = BYTE_VOCABULARY) -> tiktoken.Encoding:
    lines = map(bytes.split, get_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}
    )


def random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def library():
    return reference_encoding()


@pytest.fixture(scope="module")
def code():
    return BytePairEncoding(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def code_with_tiny_leaves():
    return BytePairEncoding(get_vocabulary_path(BYTE_VOCABULARY), leaf_bytes=1)


def test_counts_match_reference_tokenizer(spark, tables, corpus):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    expected = Counter()
    for row in corpus.to_pylist():
        n_tokens = len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        expected[
            row["doc_id"], len((row["text"] or "").encode()), n_tokens, n_tokens > 2048
        ] += 1
    assert Counter(collect_sorted_rows(token_counts(spark, tables))) == expected


@pytest.mark.parametrize("name", [WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_counts_edge_case_texts_with_low_frequent_word_limit(stored, monkeypatch, name):
    monkeypatch.setattr(counting, "FREQUENT_WORDS", 5)
    texts = [*random_texts(3000), prose(0, 200_000)]
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    counts_df = counting.count_tokens(
        stored(make_documents(texts)), get_vocabulary_path(name)
    )
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert [n_tokens for *_, n_tokens in collect_sorted_rows(counts_df)] == expected


def test_counts_match_sentencepiece(stored, corpus, monkeypatch):
    monkeypatch.setattr(counting, "FREQUENT_WORDS", 50)
    path = get_vocabulary_path("piece_bpe_32k.model")
    fuzz_texts = random_texts(10 * len(corpus))
    texts = [
        *corpus["text"].to_pylist(),
        *fuzz_texts,
        *(text.replace("e", "▁") + "<s>" for text in fuzz_texts),
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(
        [text or "" for text in texts]
    )
    counts_df = counting.count_tokens(
        with_conflicting_columns(stored(make_documents(texts))), path
    )
    assert [n_tokens for *_, n_tokens in collect_sorted_rows(counts_df)] == list(
        map(len, expected)
    )


def test_rejects_tokenizers_incompatible_with_per_word_counting(tmp_path):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    tokenizer.pre_tokenizer = None
    tokenizer.save(str(tmp_path / "unsplit.json"))
    with pytest.raises(ValueError, match="at spaces"):
        load_tokenizer(tmp_path / "unsplit.json")
    with pytest.raises(ValueError, match="neither"):
        load_tokenizer(get_vocabulary_path(BYTE_VOCABULARY))


def test_round_trip_digests_match_tiktoken(spark, tables, corpus, library):
    expected = Counter()
    for row in corpus.to_pylist():
        ids = np.array(library.encode_ordinary(row["text"] or ""), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), (row["text"] or "").encode())
        )
        expected[(row["doc_id"], len(ids), *digests)] += 1
    result = bpe_round_trip(spark, tables)
    assert Counter(collect_sorted_rows(result)) == expected
    assert "Exchange" not in get_physical_plan(result)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_with_single_byte_leaves_matches_tiktoken(
    code_with_tiny_leaves, library, texts
):
    ids = code_with_tiny_leaves.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert code_with_tiny_leaves.decode(ids) == [text.encode() for text in texts]


def test_encodes_very_long_words(code, library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=30_000))
    texts = [
        "a" * 30_001,
        "b" + "ab" * 9999,
        "=" * 20_003,
        "\n" * 5001 + "x",
        "0" * 7777,
        "漢" * 5000,
        letters,
    ]
    assert code.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]
    large_input = pa.array(["a" * 1_000_001])
    assert code.decode(code.encode(large_input)) == [b"a" * 1_000_001]


def test_unicode_pre_tokenization_matches_tiktoken(code, library):
    characters = list(map(chr, [*range(0xD800), *range(0xE000, 0x34000)]))
    texts = [
        "".join(f"{char}'s " for char in characters[n : n + 500])
        for n in range(0, len(characters), 500)
    ]
    assert code.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_multilingual_encoding_matches_tiktoken():
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [prose(0, 500, "cc"), *random_texts(300)]
    ids = BytePairEncoding(get_vocabulary_path(name), leaf_bytes=5).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == reference_encoding(name).encode_ordinary_batch(texts)


def test_decodes_stored_ids_and_returns_null_for_invalid_ids(spark, stored, code):
    encoded_df = encode_texts(
        with_conflicting_columns(stored(edge_case_documents())), code
    )
    assert all(
        row.decoded == (row.text or "").encode()
        for row in decode_ids(encoded_df, code).collect()
    )
    ids_df = stored(
        pa.table({"token_ids": [[64], [], None, [64, None], [-1], [50256]]}), files=1
    )
    assert [row.decoded for row in decode_ids(ids_df, code).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
