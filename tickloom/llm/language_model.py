"""Text scoring with an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token.
The model is unpruned and is kept on shared storage as sorted hash arrays. Workers memory-map the arrays, so
scoring takes a single pass with no shuffle, and workers on the same machine share one copy.

The model grows with its corpus, and every text needs random access to all of it. When it is too large for one
machine, the lookups are shuffled by shard instead, so that each task maps only a few shards.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.array_files import resolve_folder_uri
from tickloom.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    cache_per_worker,
    temp_column_name,
    to_utf8,
)
from tickloom.llm.hash_arrays import (
    ENTRY_BYTES,
    HashArrays,
    distinct_hashes,
    shard_ranges,
)
from tickloom.llm.hashing import hash_columns, group_indices, windows
from tickloom.llm.ngram_counts import SLICE_BYTES, CountTable, Tokens, count_ngrams
from tickloom.sources.scratch import (
    clearing_intermediates,
    clearing_shuffles,
    materialize,
    new_scratch_path,
)

_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TYPES.items())
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# A lookup request from a text slice to a shard (sorted hashes), or its response (flattened count rows).
_LOOKUP_SCHEMA = "slice long, width long, shard long, numbers array<long>"
_BYTES_PER_ROW = 32
_SLICES_PER_TASK = 8


def estimate_discounts(spectrum: tuple[int, ...]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequency spectrum (counts of counts).

    Falls back to 0, 0.5, 1 and 1.5 if the corpus is too small to estimate them.
    """
    if all(spectrum[1:5]):
        ratio = spectrum[1] / (spectrum[1] + 2 * spectrum[2])
        estimates = [
            count - (count + 1) * ratio * spectrum[count + 1] / spectrum[count]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_DEFAULT_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight handle to a stored model, which can be pickled for use in a later job."""

    words: CountTable
    levels: list[CountTable]
    train_texts: int

    @property
    def train_tokens(self) -> int:
        """Number of tokens in the training corpus."""
        return self.words.total - self.train_texts

    @property
    def vocabulary_size(self) -> int:
        """Number of distinct tokens in the training corpus."""
        return sum(self.words.spectrum) - bool(self.train_texts)

    @property
    def ngram_tables(self) -> dict[int, HashArrays]:
        """Tables for orders 2 and up, keyed by order. Unlike the vocabulary, they grow about linearly with the corpus."""
        return {width: level.table for width, level in enumerate(self.levels[1:], 2)}

    def fits(self, machine_bytes: int) -> bool:
        """Return whether ``ngram_tables`` fit in ``machine_bytes`` and a worker can keep all their shards open."""
        sizes = {
            level.table: ENTRY_BYTES * sum(level.spectrum) for level in self.levels[1:]
        }
        can_cache_all = all(
            table.can_keep_open(1 << table.shard_bits, size)
            for table, size in sizes.items()
        )
        return can_cache_all and sum(sizes.values()) <= machine_bytes

    def lookups(self, texts: list[bytes]) -> dict[int, np.ndarray]:
        """Return the sorted distinct hashes to look up in each of the ``ngram_tables`` to score ``texts``."""
        words, codes, _ = Tokens.of(texts)
        ids = self.words.table.find_sorted(words)[0].take(codes)
        return {
            width: _sorted_unique(hash_columns(windows(ids, width)))
            for width in self.ngram_tables
        }

    def score(
        self,
        texts: list[bytes],
        prefetched_counts: Mapping[int, np.ndarray] | None = None,
    ) -> list[tuple]:
        """Return each text's token count, in-vocabulary token count, and baseline and model log10 probabilities.

        If ``prefetched_counts`` provides the count rows for ``lookups(texts)``, the ``ngram_tables`` are not opened.
        """
        words, codes, lengths = Tokens.of(texts)
        ids, counts = self.words.table.find_sorted(words)
        baseline = np.log10(
            (counts[:, 0] + 1) / (self.train_tokens + self.vocabulary_size + 1)
        )
        text_ids = group_indices(lengths)
        bos_positions = np.cumsum(lengths) - lengths

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            values[bos_positions] = 0
            return np.bincount(text_ids, values)

        num_known = sum_per_text((ids >= 0).take(codes)).astype(np.int64)
        scores = sum_per_text(
            np.log10(self._probabilities(ids, codes, prefetched_counts))
        )
        columns = (lengths - 1, num_known, sum_per_text(baseline.take(codes)), scores)
        return list(zip(*(column.tolist() for column in columns)))

    def _probabilities(
        self, ids: np.ndarray, codes: np.ndarray, prefetched_counts: Mapping | None
    ) -> np.ndarray:
        """Compute each token's probability given its context. Stored n-grams never cross text boundaries."""
        probabilities = np.full(
            len(codes), 1 / (self.vocabulary_size + 1)
        )  # unknown words share one vocabulary entry
        unigrams = self.levels[0]
        contexts = np.array(
            [[unigrams.total, *unigrams.spectrum[1:3], sum(unigrams.spectrum[3:])]]
        )
        context_indices, token_ids = 0, ids.take(codes)
        for width, level in enumerate(self.levels, 1):
            if width == 1:
                counts = level.table.find(hash_columns([ids]))[1]
                inverse = codes
            else:
                hashes, inverse = distinct_hashes(
                    hash_columns(windows(token_ids, width))
                )
                counts = (
                    prefetched_counts[width]
                    if prefetched_counts
                    else level.table.find_sorted(hashes)[1]
                )
            # Keep one count row per distinct n-gram, and expand only the derived terms to token positions.
            discounts, lower_order_probs = (
                estimate_discounts(level.spectrum),
                probabilities[width - 1 :],
            )
            mass = (
                sum(discounts[count] * contexts[:, count] for count in (1, 2, 3)).take(
                    context_indices
                )
                * lower_order_probs
            )
            mass += (counts[:, 0] - discounts.take(counts[:, 0], mode="clip")).take(
                inverse
            )
            total = contexts[:, 0].take(context_indices)
            np.divide(mass, total, out=lower_order_probs, where=total > 0)
            contexts, context_indices = counts[:, 1:], inverse[:-1]
        return probabilities


def fit_language_model(
    docs: DataFrame, path: str | None = None, order: int = 3, shard_bytes: int = 6 << 20
) -> LanguageModel:
    """Train a model on all texts and write it under ``path``, which defaults to the shared scratch folder.

    Null text is treated as empty and still contributes an EOS token. Rows are not deduplicated. Empty input
    produces a model that treats every token as unknown, with probability 1. There is at least one shard per
    ``shard_bytes`` of text, which bounds task memory. One small summary row per shard is collected to the driver.
    """
    if order < 1:
        raise ValueError("The order is at least 1.")
    spark = docs.sparkSession
    texts = docs.select(to_utf8("text").alias("text"))
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(F.length("text") + 1)
    ).first()
    num_shards = max(
        -(-(total_bytes or 0) // shard_bytes), spark.sparkContext.defaultParallelism, 2
    )
    folder = resolve_folder_uri(
        spark, path or new_scratch_path(spark, "language-model")
    )
    with clearing_intermediates(), clearing_shuffles(spark):
        return LanguageModel(
            *count_ngrams(texts, folder, order, (num_shards - 1).bit_length()),
            num_texts,
        )


def with_perplexity(
    docs: DataFrame, model: LanguageModel, machine_bytes: int = 16 << 30
) -> DataFrame:
    """Score each text, adding or replacing these columns:

    - ``n_tokens``, the token count including EOS, and ``n_known``, the in-vocabulary token count;
    - ``score``, the log10 probability of the text, and the per-token ``perplexity``;
    - ``base_score``, the log10 probability under a baseline unigram model with add-one smoothing.

    All rows are preserved, and null or empty text is scored as a single EOS token. ``machine_bytes`` is the page
    cache available per machine. If the model ``fits`` in it, no shuffle is needed; otherwise the texts and their
    lookups are shuffled. Both paths produce the same scores.
    """
    scores_col = temp_column_name()
    if model.fits(machine_bytes):
        get_model = cache_per_worker(docs.sparkSession, lambda: model)
        scores_expr = map_texts(
            lambda texts: get_model().score(texts),
            _SCORE_SCHEMA,
            "text",
            limit=SLICE_BYTES,
        )
        scored_df = docs.withColumn(scores_col, scores_expr)
    else:
        row_id_col = temp_column_name()
        # Materialize the row IDs so that they stay stable when a task is retried or recomputed.
        docs = materialize(
            docs.withColumn(row_id_col, F.monotonically_increasing_id()),
            "numbered-texts",
        )
        row_scores_df = _scores_by_shard(
            docs.select(F.col(row_id_col).alias("row"), to_utf8("text").alias("text")),
            model,
        )
        row_scores_df = row_scores_df.select(
            F.col("row").alias(row_id_col), F.struct(*_SCORE_TYPES).alias(scores_col)
        )
        scored_df = docs.join(row_scores_df.hint("merge"), row_id_col).drop(row_id_col)
    scored_df = scored_df.withColumns(
        {name: F.col(scores_col)[name] for name in _SCORE_TYPES}
    ).drop(scores_col)
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _scores_by_shard(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each (row, text) using shuffled lookups, so a task maps only the vocabulary and a few shards.

    Rows are hash-partitioned into slices by row ID, which spreads out duplicate texts. Each slice deduplicates
    its n-gram lookups, so frequent n-grams do not cause shard skew.
    """
    spark = texts.sparkSession
    get_model = cache_per_worker(spark, lambda: model)

    def build_requests(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        requests = [
            {
                "slice": key[0].as_py(),
                "width": width,
                "shard": shard,
                "numbers": hashes[shard_slice].view(np.int64),
            }
            for width, hashes in get_model()
            .lookups(rows.sort_by("row")["text"].to_pylist())
            .items()
            for shard, shard_slice in shard_ranges(
                hashes, get_model().ngram_tables[width].shard_bits
            )
        ]
        return pa.Table.from_pylist(requests)

    def fetch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, table in get_model().ngram_tables.items():
                requests = batch.filter(pc.equal(batch["width"], width))
                counts = table.find(
                    requests["numbers"].flatten().to_numpy().view(np.uint64)
                )[1]
                offsets = (
                    np.append(0, requests["numbers"].value_lengths()).cumsum()
                    * table.width
                )
                count_lists = pa.ListArray.from_arrays(offsets, counts.ravel())
                yield requests.drop_columns("numbers").append_column(
                    "numbers", count_lists
                )

    def score_slice(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows = rows.sort_by("row")
        responses = responses.sort_by("shard")
        counts = {}
        for width, table in get_model().ngram_tables.items():
            flat_counts = pc.list_flatten(
                responses["numbers"].filter(pc.equal(responses["width"], width))
            )
            counts[width] = flat_counts.to_numpy().reshape(-1, table.width)
        columns = zip(*get_model().score(rows["text"].to_pylist(), counts))
        return pa.table([rows["row"], *map(list, columns)], ["row", *_SCORE_TYPES])

    limit_arrow_batch_size(spark)
    num_slices = (
        texts.agg(F.zeroifnull(F.sum(F.length("text") + _BYTES_PER_ROW))).first()[0]
        // SLICE_BYTES
        + 1
    )
    num_partitions = max(
        num_slices // _SLICES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    sliced_df = texts.withColumn(
        "slice", F.pmod(F.xxhash64("row"), F.lit(num_slices))
    ).repartition(num_partitions, "slice")
    # When slices outnumber shards, salt the partition key to split each shard across tasks and keep task load constant.
    salt = F.floor(F.col("slice") / (1 << model.words.table.shard_bits))
    requests_df = (
        sliced_df.groupBy("slice")
        .applyInArrow(build_requests, _LOOKUP_SCHEMA)
        .repartition(num_partitions, "width", "shard", salt)
    )
    responses_df = (
        requests_df.sortWithinPartitions("width", "shard")
        .mapInArrow(fetch_counts, _LOOKUP_SCHEMA)
        .repartition(num_partitions, "slice")
    )
    return (
        sliced_df.groupBy("slice")
        .cogroup(responses_df.groupBy("slice"))
        .applyInArrow(score_slice, f"row long, {_SCORE_SCHEMA}")
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.diff(hashes, prepend=~hashes[:1]) != 0]
