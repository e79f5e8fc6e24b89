"""Replace PII in text with format-preserving pseudonyms.

A pseudonym is a keyed permutation of the value within its format. The mapping is therefore consistent across
documents and collision-free without a lookup table, and the text still reads naturally.
Anyone with the key can reverse it. See ``identifiers`` for the supported formats.
"""

import re
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import map_texts, temp_column_name
from tickloom.llm.feistel import FeistelCipher
from tickloom.llm.identifiers import FORMATS, KINDS, IdentifierFormat

_RESULT_SCHEMA = "text binary, pii array<struct<kind: string, start: int, stop: int>>"
_PII_PREFILTER = re.compile(
    r"[0-9@]"
)  # every format contains a digit or @, and none spans multiple lines


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace each valid value of the given ``kinds`` in ``text`` with a pseudonym that always differs from it.

    Adds or overwrites ``pii``: the (kind, start, stop) of each pseudonym, as zero-based character offsets into
    the new text. Values that fail validation, such as a bad check digit or February 30, are left unchanged, as
    are null texts and texts without PII. Preserves all rows and does not shuffle.
    """
    return _rewrite_texts(docs, FeistelCipher(key), kinds)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Reverse ``pseudonymize``. A restored date may gain a leading zero or have its month spelled out."""
    return _rewrite_texts(docs, FeistelCipher(key, backward=True), kinds)


def rewrite_pii(
    text: str, cipher: FeistelCipher, formats: Sequence[IdentifierFormat] = FORMATS
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the rewritten text and each replacement's (kind, start, stop). On overlap, use the first valid match."""
    parts, spans = [], []
    input_pos = output_pos = 0
    for match, fmt in _find_candidates(text, formats):
        if match.start() >= input_pos and (pseudonym := fmt.pseudonym(match, cipher)):
            start = output_pos + match.start() - input_pos
            parts += [text[input_pos : match.start()], pseudonym]
            input_pos = match.end()
            output_pos = start + len(pseudonym)
            spans.append((fmt.kind, start, output_pos))
    return "".join([*parts, text[input_pos:]]), spans


def _find_candidates(
    text: str, formats: Sequence[IdentifierFormat]
) -> Iterator[tuple[re.Match, IdentifierFormat]]:
    """Yield all matches by start position, including overlaps, so an invalid match cannot hide a valid one."""
    line_end = 0
    while prefilter_match := _PII_PREFILTER.search(text, line_end):
        line_start = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = (
            newline_pos
            if (newline_pos := text.find("\n", prefilter_match.start())) >= 0
            else len(text)
        )
        candidates = []
        for fmt in formats:
            position = line_start
            while match := fmt.pattern.search(text, position, line_end):
                candidates.append((match, fmt))
                position = match.start() + 1
        yield from sorted(candidates, key=lambda candidate: candidate[0].start())


def _rewrite_texts(
    docs: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - set(KINDS):
        raise ValueError(f"Unknown kinds {sorted(unknown)}; choose from {list(KINDS)}.")
    formats = [fmt for fmt in FORMATS if fmt.kind in kinds]

    def rewrite_batch(texts: list[bytes]) -> list[tuple]:
        results = (
            rewrite_pii(text.decode(errors="surrogateescape"), cipher, formats)
            for text in texts
        )
        return [
            (text.encode(errors="surrogateescape") if spans else None, spans)
            for text, spans in results
        ]

    result_col = temp_column_name()
    rewritten = docs.withColumn(
        result_col, map_texts(rewrite_batch, _RESULT_SCHEMA, "text")
    )
    text = F.coalesce(F.col(result_col)["text"].cast("string"), F.col("text"))
    return rewritten.withColumns({"text": text, "pii": F.col(result_col)["pii"]}).drop(
        result_col
    )
