import os
from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import create_docs_df, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return edge-case documents with extra columns that test for name collisions."""
    return with_conflicting_columns(create_docs_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_docs_df(spark, [])


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a function that computes reference token IDs by passing the full text to the tokenizer library."""

    @cache
    def load_encoder(name: str) -> Callable[[str], list[int]]:
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        if name.endswith(".model"):
            return SentencePieceProcessor(model_file=path).encode
        tokenizer = Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    return lambda name, text: load_encoder(name)(text or "")
