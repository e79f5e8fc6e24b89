"""JSON parsing and serialization for the two wire formats: feed messages and topic tick records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRAME_SCHEMA = (
    "type string, data array<struct<s string, p double, v double, t bigint>>"
)
_RECORD_SCHEMA = "symbol string, price double, volume double, timestamp double"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed",
}


def _replace_non_finite(text: Column, keys: Sequence[str], replacement: str) -> Column:
    """Replace quoted "NaN" and "Infinity" values for the given keys, since Spark reads and writes them as numbers."""
    pattern = rf'("(?:{"|".join(keys)})"\s*:\s*)"(NaN|[+-]?(?:INF|Infinity))"'
    may_match = (
        text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    )
    return F.when(
        may_match, F.regexp_replace(text, pattern, f"$1{replacement}")
    ).otherwise(text)


def _parse_json(text: Column, schema: str, numeric_keys: Sequence[str]) -> Column:
    """Parse JSON into a struct with the given schema plus the corrupt-record field ``flawed``.

    A field with a type mismatch becomes null, and the others keep their values. ``flawed`` is set for both type
    mismatches and malformed JSON, which may be partially parsed; use ``is_json_object`` to distinguish them.
    """
    return F.from_json(
        _replace_non_finite(text, numeric_keys, "null"),
        f"{schema}, flawed string",
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(text: Column, parsed: Column) -> Column:
    """Check for a single valid JSON object, allowing unquoted NaN and Infinity. Only corrupt records are reparsed."""
    variant = F.try_parse_json(F.regexp_replace(text, "NaN|Infinity", "0"))
    is_object = F.schema_of_variant(variant).startswith("OBJECT").eqNullSafe(True)
    return parsed.isNotNull() & (parsed["flawed"].isNull() | is_object)


def parse_frame(message: Column) -> Column:
    """Parse a feed message into a struct of ``type``, ``data`` and ``flawed``."""
    return _parse_json(message, _FRAME_SCHEMA, ["p", "v"])


def decode_tick(value: Column) -> Column:
    """Decode a record's bytes into a struct of the four wire fields and ``flawed``; null for invalid UTF-8."""
    return _parse_json(
        F.try_validate_utf8(value.cast("string")),
        _RECORD_SCHEMA,
        ["price", "volume", "timestamp"],
    )


def encode_tick(
    symbol: Column, price: Column, volume: Column, epoch_ms: Column
) -> Column:
    """Encode a tick as a UTF-8 JSON record, including null fields and leaving NaN and infinities unquoted."""
    tick = F.struct(
        symbol.alias("symbol"),
        price.alias("price"),
        volume.alias("volume"),
        epoch_ms.alias("timestamp"),
    )
    text = F.to_json(tick, {"ignoreNullFields": "false"})
    return _replace_non_finite(text, ["price", "volume"], "$2").cast("binary")
