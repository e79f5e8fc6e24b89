"""Detect and remove benchmark contamination in training documents.

Items and documents are normalised the same way: ASCII letters are lowercased, and words are split on any
non-alphanumeric ASCII character. Workers hold suffix automata of the benchmark items and stream the
documents through them, so the corpus is read once and never shuffled, regardless of benchmark size.
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.array_files import resolve_folder_uri, load_arrays, write_arrays
from tickloom.llm.batches import (
    map_texts,
    cache_per_worker,
    text_slices,
    temp_column_name,
    to_utf8,
)
from tickloom.llm.suffix_automaton import Matches, SuffixAutomaton, scan
from tickloom.sources.scratch import new_scratch_path

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else ord(" ") for byte in range(256)
).lower()
_BYTES_PER_ITEM = 16
_PART_FILL_FACTOR = 0.95  # Leave headroom for hash partition skew

_OVERLAP_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "item_ids": "array<string>",
    "spans": "array<struct<first_word: int, stop_word: int, first_byte: int, stop_byte: int>>",
}
_CUT_FIELDS = {
    "rest": "binary",
    "rejoined": "boolean",
}  # Text with hits removed, and whether removal created new hits
_OVERLAP_SCHEMA = (
    "struct<"
    + ", ".join(
        f"{name}: {dtype}" for name, dtype in (_OVERLAP_FIELDS | _CUT_FIELDS).items()
    )
    + ">"
)


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds and size limits for overlap detection.

    A matching word sequence is a hit if it has at least ``length`` words or covers at least the fraction
    ``coverage`` of its item.

    ``automaton_bytes`` limits the item text per automaton. An automaton needs about 100x that much memory to
    build and 10x to use. A benchmark within the limit is broadcast. For a larger one, tasks write several
    automata to the shared scratch folder and the workers memory-map them. The result is the same either way.
    """

    length: int = 10
    coverage: float = 1.0
    automaton_bytes: int = 2 << 20

    def __post_init__(self):
        if self.length < 1 or self.automaton_bytes < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "Need a length and a size of at least 1, and a coverage above 0, up to 1."
            )


def with_overlap(
    docs: DataFrame, benchmark: DataFrame, limits: OverlapLimits = OverlapLimits()
) -> DataFrame:
    """Add or replace these columns, which describe each document's overlap with ``benchmark`` (item_id, text):

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside hits;
    - ``longest_match``: the word count of the longest match with any item, whether or not it is a hit;
    - ``item_ids``: the distinct ids of the items with hits, as sorted strings;
    - ``spans``: the merged hits, as zero-based, end-exclusive word and UTF-8 byte offsets.

    All rows are kept. Null and empty texts have no words, in either input. An item with a null id produces
    hits but is omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    overlap_col = temp_column_name()
    overlap_df = docs.withColumn(
        overlap_col, _overlap_column(benchmark, limits, cutting=False)
    )
    return overlap_df.withColumns(
        {name: F.col(overlap_col)[name] for name in _OVERLAP_FIELDS}
    ).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Remove all hits from ``text`` and add ``n_hit``, the number of words removed. No output text contains a hit.

    A document is dropped if the fraction of its words inside hits exceeds ``max_hit_ratio``, or if the removal
    joins words that form a new hit. Documents without hits are unchanged, including those with null text.
    """
    overlap_col = temp_column_name()
    n_hit, n_words, cleaned_text, has_new_hits = (
        F.col(overlap_col)[name] for name in ("n_hit", "n_words", "rest", "rejoined")
    )
    overlap_df = docs.withColumn(
        overlap_col, _overlap_column(benchmark, limits, cutting=True)
    )
    filtered_df = overlap_df.filter((n_hit <= max_hit_ratio * n_words) & ~has_new_hits)
    return filtered_df.withColumns(
        {"text": F.coalesce(cleaned_text.cast("string"), "text"), "n_hit": n_hit}
    ).drop(overlap_col)


def _broadcast_automata(
    benchmark: DataFrame, limits: OverlapLimits
) -> Callable[[], list[SuffixAutomaton]]:
    """Return a worker-side getter for automata covering all distinct items. Computes the benchmark's size first."""
    spark = benchmark.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), to_utf8("text").alias("text")
    ).distinct()
    item_bytes = (
        F.length("text") + F.zeroifnull(F.octet_length("item_id")) + _BYTES_PER_ITEM
    )
    num_items, total_bytes = items.agg(
        F.count("*"), F.zeroifnull(F.sum(item_bytes))
    ).first()
    if total_bytes <= limits.automaton_bytes:
        automata = [_build_automaton(items.collect(), limits)]
        return cache_per_worker(spark, lambda: automata)

    folder_uri = resolve_folder_uri(spark, new_scratch_path(spark, "automata"))

    def write_automata(table: pa.Table) -> pa.Table:
        names = []
        for batch in text_slices(
            table.combine_chunks().to_batches(), limits.automaton_bytes
        ):
            automaton = _build_automaton(
                zip(batch["item_id"].to_pylist(), batch["text"].to_pylist()), limits
            )
            names.append(write_arrays(folder_uri, "automaton", automaton._asdict()))
        return pa.table({"name": names})

    num_partitions = min(
        math.ceil(total_bytes / (_PART_FILL_FACTOR * limits.automaton_bytes)), num_items
    )
    partitioned_df = items.withColumn(
        "task", F.pmod(F.hash("item_id", "text"), F.lit(num_partitions))
    ).repartitionById(num_partitions, "task")
    filenames = [
        row.name
        for row in partitioned_df.groupBy("task")
        .applyInArrow(write_automata, "name string")
        .collect()
    ]
    return cache_per_worker(
        spark,
        lambda: [
            SuffixAutomaton(**load_arrays(folder_uri, name)) for name in filenames
        ],
    )


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], limits: OverlapLimits
) -> SuffixAutomaton:
    normalised = (
        (item_id, bytes(text).translate(_NORMALISATION_TABLE))
        for item_id, text in items
    )
    return SuffixAutomaton.of(normalised, limits.length, limits.coverage)


def _overlap_column(
    benchmark: DataFrame, limits: OverlapLimits, cutting: bool
) -> Column:
    get_automata = _broadcast_automata(benchmark, limits)

    def find_matches(texts: Iterable[bytes]) -> list[Matches]:
        return scan(
            get_automata(), [text.translate(_NORMALISATION_TABLE) for text in texts]
        )

    def compute_overlaps(texts: list[bytes]) -> list[dict]:
        overlaps = [
            _summarize_overlap(text, matches, cutting)
            for text, matches in zip(texts, find_matches(texts))
        ]
        to_rescan = [overlap for overlap in overlaps if overlap["rest"]]
        for overlap, matches in zip(
            to_rescan, find_matches(overlap["rest"] for overlap in to_rescan)
        ):
            overlap["rejoined"] = bool(matches.spans)
        return overlaps

    return map_texts(compute_overlaps, _OVERLAP_SCHEMA, "text")


def _summarize_overlap(text: bytes, matches: Matches, cutting: bool) -> dict:
    word_offsets = (
        [word.span() for word in _WORD.finditer(text)] if matches.spans else []
    )
    spans = [
        (start, stop, word_offsets[start][0], word_offsets[stop - 1][1])
        for start, stop in matches.spans
    ]
    boundaries = [0, *(offset for span in spans for offset in span[2:]), len(text)]
    return {
        "n_words": matches.words,
        "n_hit": sum(stop - start for start, stop in matches.spans),
        "longest_match": matches.longest,
        "item_ids": sorted(matches.items - {None}),
        "spans": spans,
        "rest": (
            b"".join(text[start:stop] for start, stop in batched(boundaries, 2))
            if spans and cutting
            else None
        ),
        "rejoined": False,
    }
