"""Pack tokenized documents into fixed-capacity training sequences with minimal padding.

Spark builds a histogram of piece lengths, ``patterns`` plans the sequences from that histogram, and each piece
is then assigned a slot based on its rank among pieces of the same length.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    create_local_relation,
    map_partitions,
    temp_column_name,
    to_utf8,
)
from tickloom.llm.patterns import PackingPattern, plan_sequences
from tickloom.llm.vocabularies import ID_TYPE, SLICE_BYTES, broadcast_encoder
from tickloom.sources.scratch import materialize

_GROUPS_PER_PARTITION = 8


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one piece with only the end id.
    Rows with null or duplicate ids are processed like any other. All other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)
    bytes_per_id = ID_TYPE.itemsize
    numeric_fields = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    piece_type = pa.struct({**numeric_fields, "ids": pa.binary()})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                get_encoder().encode(batch["text"].to_pylist()),
            ):
                for piece_index, start in enumerate(
                    range(0, len(ids) // bytes_per_id, capacity)
                ):
                    piece_bytes = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // bytes_per_id,
                            piece_bytes,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8("text").alias("text")
    )
    return map_partitions(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
        SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, overwriting those columns if they exist.

    Sequences are numbered from 0, hold at most ``capacity`` tokens, and are contiguous from offset 0. Every row,
    including duplicates, gets its own slot; a hash breaks ties between equal lengths. Raises ``ValueError`` if a
    length is null or not between 1 and ``capacity``. The rows are materialized once and shuffled once.
    """
    hash_col, rank_col, placement_col = (temp_column_name() for _ in range(3))
    # Materialize the nondeterministic row hash so that retried tasks see the same values.
    pieces = materialize(
        pieces.withColumn(hash_col, F.xxhash64(F.monotonically_increasing_id())),
        "pieces",
        "zstd",
    )
    counts = pieces.groupBy(
        F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    ).count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts.collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length between 1 and {capacity}."
        )

    runs = _runs_by_length(plan_sequences(histogram))
    packed = _with_rank(pieces, histogram, hash_col, rank_col).withColumn(
        placement_col, _placement_for_rank(F.col(rank_col), runs)
    )
    return packed.withColumns(
        {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
    ).drop(hash_col, rank_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _with_rank(
    pieces: DataFrame, histogram: np.ndarray, hash_col: str, rank_col: str
) -> DataFrame:
    """Add a zero-based global rank by length. Frequent lengths are salted into evenly sized groups to avoid skew."""
    spark = pieces.sparkSession
    num_groups = _GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    salts_per_length = -(-histogram // (int(histogram.sum()) // num_groups + 1))
    salt_count = F.from_json(F.lit(str(salts_per_length.tolist())), "array<bigint>")[
        F.col("length").cast("int")
    ]
    length_col, salt_col, start_rank_col = (temp_column_name() for _ in range(3))
    pieces = pieces.withColumns(
        {
            length_col: F.col("length").cast("long"),
            salt_col: F.pmod(hash_col, salt_count),
        }
    )

    group_sizes = sorted(
        pieces.groupBy(length_col, salt_col).count().collect()
    )  # at most capacity + num_groups rows
    start_ranks = [
        (*group[:2], start)
        for group, start in zip(
            group_sizes, accumulate((row[2] for row in group_sizes), initial=0)
        )
    ]
    start_ranks = create_local_relation(
        spark, start_ranks, [length_col, salt_col, start_rank_col]
    )
    rank_in_group = (
        F.row_number().over(Window.partitionBy(length_col, salt_col).orderBy(hash_col))
        - 1
    )
    ranked = pieces.join(F.broadcast(start_ranks), [length_col, salt_col]).withColumn(
        rank_col, F.col(start_rank_col) + rank_in_group
    )
    return ranked.drop(length_col, salt_col, start_rank_col)


def _runs_by_length(plan: list[PackingPattern]) -> np.ndarray:
    """Return the plan's runs sorted by length, as arrays of length, count, repeats, first sequence id and offset."""
    runs, first_sequence_id = [], 0
    for pattern in plan:
        offset = 0
        for length, count in pattern.runs:
            runs.append((length, count, pattern.repeats, first_sequence_id, offset))
            offset += length * count
        first_sequence_id += pattern.repeats
    return np.array(sorted(runs), np.int64).reshape(-1, 5).T


def _placement_for_rank(rank: Column, runs: np.ndarray) -> Column:
    """Map a piece's rank to its sequence id and offset. Ranks and runs must both be ordered by length."""
    lengths, counts, repeats, first_sequence_ids, offsets = runs
    first_ranks = np.cumsum(counts * repeats) - counts * repeats

    def compute_placements(ranks: pa.Array) -> pa.Array:
        run_index = np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1
        repeat_index, position = np.divmod(
            ranks.to_numpy() - first_ranks[run_index], counts[run_index]
        )
        columns = [
            first_sequence_ids[run_index] + repeat_index,
            offsets[run_index] + position * lengths[run_index],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return F.arrow_udf(compute_placements, "sequence_id long, offset long")(rank)
