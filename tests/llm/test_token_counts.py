"""Test pre-tokenization and fast-path token counting against the reference tokenizer libraries."""

import json
import os
from functools import cache
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    sort_rows,
    edge_case_rows,
    read_column_by_doc_id,
    collect_sorted_tuples,
)
from tickloom.llm import queries
from tickloom.llm.token_counts import (
    TokenCounter,
    find_single_token_strings,
    with_token_count,
)
from tickloom.llm.vocabularies import (
    ID_TYPE,
    DocumentEncoder,
    JsonVocabulary,
    PreTokenEncoder,
    vocabulary_loader,
)

TOKENIZERS = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85 ▁^.,'1aÉß×Σİ́̌円🙂\x00",
    "   ",
    " " * 17,
    "the",
    "'s",
    "J",
    "<s>",
    "<|endoftext|>",
]


@cache
def tools(name: str) -> tuple[TokenCounter, DocumentEncoder]:
    vocabulary = vocabulary_loader(name)()
    return TokenCounter(
        vocabulary, find_single_token_strings(vocabulary)
    ), DocumentEncoder(vocabulary, 7)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
        "".join
    )
)
def test_token_ids_and_counts_match_reference_library(library_ids, name, text):
    counter, encoder = tools(name)
    assert np.frombuffer(*encoder.encode([text.encode()]), ID_TYPE).tolist() == [
        *library_ids(name, text),
        7,
    ]
    assert counter.count([text.encode()]) == [len(library_ids(name, text))]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counter_encodes_only_multi_token_words(name):
    vocabulary = vocabulary_loader(name)()
    encoded_pretokens = []
    counter = TokenCounter(vocabulary, find_single_token_strings(vocabulary))
    original_encode = vocabulary.encode
    vocabulary.encode = lambda pretokens: encoded_pretokens.extend(
        pretokens
    ) or original_encode(pretokens)
    counter.count([b"the house of the zxqv family and the zxqv garden"])
    assert b" ".join(encoded_pretokens).split() == [b"zxqv"]


def tokenizer_with_overrides(**overrides) -> JsonVocabulary:
    base_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    )
    return JsonVocabulary(json.dumps(base_config | overrides).encode())


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    vocabulary = tokenizer_with_overrides(
        model={"type": "BPE", "vocab": token_ids, "merges": ["b c", "a b", "ab c"]}
    )
    assert {b"ab", b"abc"} & find_single_token_strings(vocabulary) == {b"ab"}


def test_text_is_not_split_when_normalizer_can_match_across_spaces():
    vocabulary = tokenizer_with_overrides(
        normalizer={"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    )
    assert vocabulary.split(b"a b a") == [b"a b a"]


def test_encoder_cache_resets_when_full_without_changing_output():
    cache_misses = []
    vocabulary = SimpleNamespace(parts=lambda all_words: [all_words])
    vocabulary.encode = lambda new_words: cache_misses.extend(new_words) or map(
        bytes.upper, new_words
    )
    encoder = PreTokenEncoder(vocabulary, max_bytes=300)
    for words in ([b"a", b"bb", b"a"], [b"a"], [], [b"ccc"], [b"a"]):
        assert encoder.encode([words]) == [b"".join(words).upper()]
    assert cache_misses == [b"a", b"bb", b"ccc", b"a"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_tokens_in_edge_case_rows(odd_docs, library_ids, name):
    actual_df = with_token_count(odd_docs, name)
    assert actual_df.columns == odd_docs.columns
    expected = [
        (doc_id, len(library_ids(name, text))) for doc_id, text in edge_case_rows()
    ]
    assert collect_sorted_tuples(actual_df, "doc_id", "n_tokens") == sort_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert with_token_count(no_docs, TOKENIZERS[0]).collect() == []


def test_token_counts_query_covers_every_document(spark, sample_dir, library_ids):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    counts = {
        doc_id: len(library_ids(queries.COUNTING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, sample_dir)) == sort_rows(
        expected
    )
