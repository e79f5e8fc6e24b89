"""Restore obfuscated words such as ``1d10t``, ``i d i o t`` and ``idiooot`` with noisy-channel decoding.

Each input character has a few candidates: itself, a letter it resembles, a word boundary, or a deletion. These
form a lattice in which a path's cost is the sum of its candidates' channel costs and the character language
model's cost for the resulting words. The Viterbi algorithm finds the lowest-cost path.
"""

import math
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_texts, cache_per_worker
from tickloom.llm.character_model import BOUNDARY, CharacterModel

SLICE_BYTES = 4 << 20

# Maps each leetspeak digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Maps Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = dict(zip("аеорсухіѕкαεικορυν", "aeopcyxiskaeikopuv", strict=True))

# Channel model costs, as negative natural log probabilities.
_SUBSTITUTION_COST = 2.0
_FIRST_REPEAT, _LATER_REPEAT = 4.0, 0.3
_INSERTED_SPACE, _INSERTED_SIGN = 0.7, 2.5
_PUNCTUATION, _OTHER_SIGN = 2.0, 6.0

_MASK = "\0"  # Placeholder for an asterisk that masks a letter
_STARS_IN_WORD = re.compile(r"(?<=[a-z])\*{1,2}(?=[a-z])")
_SPACED_CHARACTERS = re.compile(
    r"[ \n\t](\S(?: +\S){2,})(?![^\s.,;:?!])"
)  # Three or more space-separated characters
_AMBIGUOUS_CHARACTER = re.compile(
    rf"[\W\d_{''.join(HOMOGLYPHS)}]|(?<=(.))\1"
)  # A character with several candidates
_COMMON_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûü"
_MAYBE_OBFUSCATED = "|".join(
    [f"[^{_COMMON_LETTERS}]", *(2 * letter for letter in _COMMON_LETTERS)]
)
_LETTER = re.compile(r"[^\W\d_]")
_LATIN = re.compile(r"[a-z]")
_NUMBER = re.compile(r"\d+")
_OUTER_PUNCTUATION = ".,;:?\"'()[]"
_COMMON_PUNCTUATION = _OUTER_PUNCTUATION + "!-/"
_CACHE_SIZE = 1 << 17
_SHORT_SEGMENT_LENGTH = 32

Candidates = list[tuple[str, float]]


def build_lattice(span: str) -> Iterator[Candidates]:
    """Yield the candidate replacements and their costs for each character of a lowercase span.

    Consecutive unambiguous letters are merged into a single candidate.
    """
    if "*" in span or _MASK in span:
        span = _STARS_IN_WORD.sub(
            lambda stars: _MASK * len(stars[0]), span.replace(_MASK, "*")
        )
    has_latin, cursor = _LATIN.search(span), 0
    for match in _AMBIGUOUS_CHARACTER.finditer(span):
        character, position = match[0], match.start()
        if cursor < position:
            yield [(span[cursor:position], 0.0)]
        candidates = _character_candidates(character)
        cursor = position + 1
        if has_latin and character in HOMOGLYPHS:
            candidates.append((HOMOGLYPHS[character], _SUBSTITUTION_COST))
        if span.endswith(character, 0, position):
            candidates.append(
                (
                    "",
                    (
                        _LATER_REPEAT
                        if span.endswith(character * 2, 0, position)
                        else _FIRST_REPEAT
                    ),
                )
            )
        yield candidates
    if cursor < len(span):
        yield [(span[cursor:], 0.0)]


def _character_candidates(character: str) -> Candidates:
    """Return the context-independent candidates for a character."""
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return [(character, 0.0)]
    if character == " ":
        return [(BOUNDARY, 0.0), ("", _INSERTED_SPACE)]
    letters = ascii_lowercase if character == _MASK else LEETSPEAK.get(character, "")
    substitutions = [(letter, _SUBSTITUTION_COST) for letter in letters]
    if character.isdigit():
        return [(character, _OTHER_SIGN), *substitutions]
    boundary_cost = _PUNCTUATION if character in _COMMON_PUNCTUATION else _OTHER_SIGN
    return [
        (BOUNDARY, boundary_cost),
        ("", _OTHER_SIGN if character in LEETSPEAK else _INSERTED_SIGN),
        *substitutions,
    ]


def viterbi(
    lattice: Iterable[Candidates],
    ngram_cost: Callable[[str], float],
    order: int,
    beam: float,
) -> str:
    """Return the words on the lowest-cost path through a lattice. The model treats a literal digit as a word boundary.

    Among paths that end in the same ``order - 1`` characters, only the lowest-cost one is kept, and it is pruned
    if its cost exceeds the best by more than ``beam``. Costs common to all paths are omitted.
    """
    paths = {
        BOUNDARY: (0.0, None)
    }  # context -> (cost, backpointer); a backpointer is (candidate, previous backpointer)
    context_size, best_cost = order - 1, 0.0
    for candidates in chain(lattice, [[(BOUNDARY, 0.0)]]):
        has_alternatives = len(paths) + len(candidates) > 2
        max_cost = best_cost + beam
        best_cost, next_paths = math.inf, {}
        for context, (cost, backpointer) in paths.items():
            for candidate, channel_cost in candidates if cost <= max_cost else ():
                ends_word = candidate == BOUNDARY or candidate.isdigit()
                extended = (
                    context.rstrip(BOUNDARY) + BOUNDARY
                    if ends_word
                    else context + candidate
                )
                total_cost = cost + channel_cost
                next_context = BOUNDARY if ends_word else extended[-context_size:]
                for i in (
                    range(len(context), min(len(extended), len(context) + context_size))
                    if has_alternatives
                    else ()
                ):
                    total_cost += ngram_cost(extended[max(i - context_size, 0) : i + 1])
                if (
                    next_context not in next_paths
                    or total_cost < next_paths[next_context][0]
                ):
                    next_paths[next_context] = (total_cost, (candidate, backpointer))
                    best_cost = min(best_cost, total_cost)
        paths = next_paths
    characters, backpointer = [], paths[BOUNDARY][1]
    while backpointer is not None:
        candidate, backpointer = backpointer
        characters.append(candidate)
    return " ".join("".join(reversed(characters)).split())


class Deobfuscator:
    """Decodes texts into their most likely words, lowercased and separated by single spaces."""

    def __init__(self, model: CharacterModel, beam: float = 10.0):
        ngram_cost = lru_cache(_CACHE_SIZE)(model.cost)
        self._reach = model.order - 1
        self._decode = lambda segment: viterbi(
            build_lattice(segment), ngram_cost, model.order, beam
        )
        self._decode_short = lru_cache(_CACHE_SIZE)(self._decode)

    def restore(self, texts: Sequence[bytes]) -> list[str]:
        """Deobfuscate a batch of texts, processing each distinct span only once."""
        preprocessed = [
            _SPACED_CHARACTERS.sub(
                _join_spaced_characters, " " + text.decode(errors="replace")
            )
            for text in texts
        ]
        spans = pc.ascii_split_whitespace(pa.array(preprocessed, pa.string()))
        encoded = spans.flatten().dictionary_encode()
        normalised = pc.ascii_trim(
            pc.utf8_lower(encoded.dictionary), _OUTER_PUNCTUATION
        )
        needs_decoding = pc.match_substring_regex(normalised, _MAYBE_OBFUSCATED)
        restored = map(
            self._restore_span,
            encoded.dictionary.filter(needs_decoding).to_numpy(zero_copy_only=False),
        )
        words = pc.replace_with_mask(
            normalised, needs_decoding, pa.array(list(restored), pa.string())
        )
        words = pc.if_else(
            pc.equal(words, ""), "", pc.binary_join_element_wise(words, "", " ")
        ).take(encoded.indices)
        return pc.ascii_rtrim(
            pc.binary_join(pa.ListArray.from_arrays(spans.offsets, words), ""), " "
        ).to_pylist()

    def _restore_span(self, span: str) -> str:
        """Decode only the ambiguous segment and its n-gram context, which gets more cache hits than whole words."""
        span = unicodedata.normalize("NFKC", span).lower().strip(_OUTER_PUNCTUATION)
        ambiguous_positions = [
            match.start() for match in _AMBIGUOUS_CHARACTER.finditer(span)
        ]
        if not ambiguous_positions:
            return span
        if not _LETTER.search(span):
            return " ".join(_NUMBER.findall(span))
        start = max(ambiguous_positions[0] - self._reach, 0)
        stop = ambiguous_positions[-1] + 1 + self._reach
        decode = (
            self._decode_short
            if stop - start <= _SHORT_SEGMENT_LENGTH
            else self._decode
        )
        return span[:start] + decode(span[start:stop]) + span[stop:]


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add or replace ``restored``, the deobfuscated text. Null text gives an empty string; all rows are kept."""
    get_deobfuscator = cache_per_worker(docs.sparkSession, lambda: Deobfuscator(model))
    restored = map_texts(
        lambda texts: get_deobfuscator().restore(texts),
        "string",
        "text",
        limit=SLICE_BYTES,
    )
    return docs.withColumn("restored", restored)


def _join_spaced_characters(spaced: re.Match) -> str:
    """Join space-separated characters with no-break spaces so that they are tokenized as one span."""
    return " " + spaced[1].replace(" ", "\N{NO-BREAK SPACE}")
