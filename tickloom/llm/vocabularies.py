"""Load public tokenizer files and pre-tokenize text without changing the resulting tokens.

A *pre-token* is a substring that encodes to the same tokens in isolation as in context. Most pre-tokens
repeat, so each is encoded once and cached. Split points are derived from the tokenizer file. If it does not
guarantee any safe split points, the whole text is treated as one pre-token.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tickloom.llm.batches import cache_per_worker

ID_TYPE = np.dtype("<u4")  # Token IDs are packed into binary columns with this dtype
SLICE_BYTES = 4 << 20  # Larger batches benefit more from deduplicating words

_SPACE_MARK = "▁"
_SPACE_AFTER_WORD = re.compile(rb" (?<=[^ ] )")
_BEFORE_SPACE_AFTER_ASCII = re.compile(rb"(?<=[!-~])(?= )")
_WORDS_PER_CALL = 128
_CACHE_MAX_BYTES = 128 << 20
_CACHE_BYTES_PER_ENTRY = 120
_CACHE_BYTES_PER_CHARACTER = 3

# Tokenizer pipeline steps that process the text on either side of whitespace independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LETTER_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACE_DROPPING_SPLITS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _LETTER_SPLIT,
)

# UTF-8 encoded Latin-1 letters with optional trailing punctuation. No normalizer merges or splits these characters.
_TRAILING_PUNCTUATION = ".,;:!?)*#$%&"
_SIMPLE_WORD = (
    rf"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+[{_TRAILING_PUNCTUATION}]*$"
)


class SentencePieceVocabulary:
    """A vocabulary loaded from a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.size = self._model.get_piece_size()
        self._pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in self._model.id_to_piece(list(range(self.size)))
        ]
        self._cuts_at_spaces = self._only_marks_spaces() and not any(
            " " in piece.lstrip(" ") for piece in self._pieces
        )

    def split(self, text: bytes) -> list[bytes]:
        """Split a text into pre-tokens, omitting the single leading space that the model adds back to each."""
        if not text or not self._cuts_at_spaces:
            return [text] if text else []
        text = text.replace(_SPACE_MARK.encode(), b" ")
        has_extra_spaces = b"  " in text or text.startswith(b" ")
        return _SPACE_AFTER_WORD.split(text) if has_extra_spaces else text.split(b" ")

    def parts(self, pretokens: pa.Array) -> list[pa.Array]:
        """Return the pre-tokens as a single column, because a piece may mix letters and punctuation."""
        return [pretokens]

    def encode(self, pretokens: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each pre-token. An empty pre-token represents a trailing space in the text."""
        space_ids = [self._model.piece_to_id(_SPACE_MARK)]
        encoded = self._model.encode(list(pretokens), num_threads=1)
        return [
            _pack_ids(ids if pretoken else space_ids)
            for pretoken, ids in zip(pretokens, encoded)
        ]

    def strings(self) -> list[bytes]:
        """Return the vocabulary entries that could be a complete pre-token, in pre-token form."""
        return [piece[1:].encode() for piece in self._pieces if piece.startswith(" ")]

    def _only_marks_spaces(self) -> bool:
        """Check that normalization adds a leading space and preserves all characters, including repeated spaces."""
        probe = (
            "  "
            + "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x20000)]))
            + "  "
        )
        expected = _SPACE_MARK + probe.replace(" ", _SPACE_MARK)
        return " " in self._pieces and self._model.normalize(probe) == expected


class JsonVocabulary:
    """A vocabulary loaded from a ``tokenizers`` JSON file. Special-token strings in a text encode as special tokens."""

    def __init__(self, content: bytes):
        self._model = Tokenizer.from_buffer(content)
        self._model.no_padding()
        self._model.no_truncation()
        self.size = self._model.get_vocab_size()
        config = json.loads(content)
        normalizers = _component_steps(config["normalizer"], "normalizers")
        first, *rest = _component_steps(config["pre_tokenizer"], "pretokenizers") or [
            {}
        ]
        added = config["added_tokens"]
        can_split = not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added
        )
        self._drops_spaces = (
            can_split
            and all(step in _LOCAL_NORMALIZERS for step in normalizers)
            and first in _SPACE_DROPPING_SPLITS
            and all(step["type"] == "ByteLevel" for step in rest)
        )
        self._spaces_lead = (
            can_split
            and not normalizers
            and not rest
            and first.get("type") == "ByteLevel"
            and first.get("use_regex")
        )
        self._folds_words = (
            self._drops_spaces
            and first == _LETTER_SPLIT
            and {"type": "Lowercase"} in normalizers
            and all("<" in token["content"] for token in added)
        )
        self._divider = np.frombuffer(self._encode_one(b"^"), ID_TYPE)
        self._word_end = config["model"].get("end_of_word_suffix") or ""

    def split(self, text: bytes) -> list[bytes]:
        """Split a text into pre-tokens."""
        if self._drops_spaces or not text:
            return text.split()
        return _BEFORE_SPACE_AFTER_ASCII.split(text) if self._spaces_lead else [text]

    def parts(self, pretokens: pa.Array) -> list[pa.Array]:
        """Split pre-tokens into columns of more common parts with the same IDs, e.g. ``Word,`` -> ``word`` + ``,``."""
        if not self._folds_words:
            return [pretokens]
        words = pretokens.view(pa.string())
        is_simple = pc.match_substring_regex(pretokens, _SIMPLE_WORD)
        letters = pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).view(
            pa.binary()
        )
        punctuation = pc.ascii_ltrim(words, bytes(range(ord("A"), 256))).view(
            pa.binary()
        )
        return [
            pc.if_else(is_simple, letters, pretokens),
            pc.if_else(is_simple, punctuation, b""),
        ]

    def encode(self, pretokens: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each pre-token."""
        if not self._drops_spaces or len(self._divider) != 1:
            return list(map(self._encode_one, pretokens))
        return [
            ids
            for words in batched(pretokens, _WORDS_PER_CALL)
            for ids in self._encode_together(words)
        ]

    def strings(self) -> list[bytes]:
        """Return the vocabulary entries that could be a complete pre-token, in pre-token form."""
        entries = [
            entry.removesuffix(self._word_end) for entry in self._model.get_vocab()
        ]
        return [ByteLevel().decode([entry]).encode() for entry in entries]

    def _encode_one(self, text: bytes) -> bytes:
        [encoding] = self._model.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return _pack_ids(encoding.ids)

    def _encode_together(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words joined by a rare delimiter and split the result, to amortize per-call overhead."""
        ids = self._encode_one(b" ^ ".join(words))
        delimiter_offsets = (
            np.flatnonzero(np.frombuffer(ids, ID_TYPE) == self._divider)
            * ID_TYPE.itemsize
        )
        if len(delimiter_offsets) != len(words) - 1:
            return list(map(self._encode_one, words))
        boundaries = [-ID_TYPE.itemsize, *delimiter_offsets.tolist(), len(ids)]
        return [
            ids[offset + ID_TYPE.itemsize : stop]
            for offset, stop in pairwise(boundaries)
        ]


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def vocabulary_loader(tokenizer: str) -> Callable[[], Vocabulary]:
    """Read a tokenizer file and return a factory that builds the vocabulary without needing access to the file.

    Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    class_by_suffix = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"A tokenizer file ends in {' or '.join(class_by_suffix)}, unlike {path}."
        )
    return partial(class_by_suffix[path.suffix], path.read_bytes())


class PreTokenEncoder:
    """Encodes lists of pre-tokens and caches their token IDs. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(self, vocabulary: Vocabulary, max_bytes: int = _CACHE_MAX_BYTES):
        self._vocabulary = vocabulary
        self._max_bytes = max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, pretoken_lists: Sequence[Sequence[bytes]]) -> list[bytes]:
        """Return the concatenated token IDs for each list of pre-tokens."""
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        list_array = pa.array(pretoken_lists, pa.list_(pa.binary()))
        pretokens = list_array.flatten().dictionary_encode()
        part_ids = map(self._ids, self._vocabulary.parts(pretokens.dictionary))
        ids = pc.binary_join_element_wise(*part_ids, b"").take(pretokens.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(list_array.offsets, ids), b""
        ).to_pylist()

    def _ids(self, pretokens: pa.Array) -> pa.Array:
        dict_array = pretokens.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        is_cache_miss = np.equal(ids, None)
        if misses := distinct[is_cache_miss].tolist():
            ids[is_cache_miss] = np.fromiter(
                self._vocabulary.encode(misses), object, len(misses)
            )
            self._known.update(zip(misses, ids[is_cache_miss]))
            self._bytes += _CACHE_BYTES_PER_ENTRY * len(
                misses
            ) + _CACHE_BYTES_PER_CHARACTER * sum(map(len, misses))
        return pa.array(ids, pa.binary()).take(dict_array.indices)


class DocumentEncoder:
    """Tokenizes documents and appends ``end_id`` to each. Each distinct pre-token is encoded only once."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self.largest_id = max(vocabulary.size - 1, end_id)
        self._split = vocabulary.split
        self._merger = PreTokenEncoder(vocabulary)
        self._end = _pack_ids([end_id])

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each text, packed as ``ID_TYPE`` bytes."""
        return [
            ids + self._end
            for ids in self._merger.encode(list(map(self._split, texts)))
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Broadcast the tokenizer file (a few MB) and return a getter for the worker's cached encoder."""
    load_vocabulary = vocabulary_loader(tokenizer)
    return cache_per_worker(spark, lambda: DocumentEncoder(load_vocabulary(), end_id))


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
