"""Exact token counting with a fast path that skips subword merging for single-token words."""

from collections.abc import Sequence
from itertools import filterfalse

from pyspark.sql import DataFrame

from tickloom.llm.batches import map_texts, cache_per_worker
from tickloom.llm.vocabularies import (
    ID_TYPE,
    SLICE_BYTES,
    PreTokenEncoder,
    Vocabulary,
    vocabulary_loader,
)


def find_single_token_strings(vocabulary: Vocabulary) -> frozenset[bytes]:
    """Return the vocabulary strings that encode to exactly one token in isolation.

    Each string is encoded to check this, because the merge rules may not reproduce a vocabulary entry.
    """
    strings = vocabulary.strings()
    return frozenset(
        string
        for string, ids in zip(strings, vocabulary.encode(strings))
        if len(ids) == ID_TYPE.itemsize
    )


class TokenCounter:
    """Counts each pre-token in ``single_token_strings`` as one token and runs the tokenizer only on the rest."""

    def __init__(self, vocabulary: Vocabulary, single_token_strings: frozenset[bytes]):
        self._split = vocabulary.split
        self._whole = single_token_strings
        self._merger = PreTokenEncoder(vocabulary)

    def count(self, texts: Sequence[bytes]) -> list[int]:
        """Return the token count of each text."""
        pretokens = list(map(self._split, texts))
        to_encode = [
            list(filterfalse(self._whole.__contains__, words)) for words in pretokens
        ]
        encoded_counts = (
            len(ids) // ID_TYPE.itemsize for ids in self._merger.encode(to_encode)
        )
        return [
            len(words) - len(misses) + count
            for words, misses, count in zip(pretokens, to_encode, encoded_counts)
        ]


def with_token_count(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add or replace ``n_tokens`` with the token count that the tokenizer's own library would return.

    ``tokenizer`` is the path of a ``.model`` or ``.json`` file. No BOS or EOS token is added and text is not
    truncated. Null or empty text has zero tokens. Preserves all rows and does not shuffle.
    """
    load_vocabulary = vocabulary_loader(tokenizer)
    single_token_strings = find_single_token_strings(load_vocabulary())
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: TokenCounter(load_vocabulary(), single_token_strings)
    )
    counts = map_texts(
        lambda texts: get_counter().count(texts), "bigint", "text", limit=SLICE_BYTES
    )
    return docs.withColumn("n_tokens", counts)
