"""Read and write a tokenized corpus as binary files that a training job can memory-map.

A corpus folder contains the data files in ``tokens/`` and a Parquet table listing them in ``index/``. Each file
stores the token IDs of consecutive documents in one array, as 16-bit integers if the vocabulary fits. Document
boundaries and ``doc_id`` values are Elias-Fano encoded and together take about two bytes per document.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.array_files import resolve_folder_uri, load_arrays, write_arrays
from tickloom.llm.batches import (
    create_local_relation,
    map_partitions,
    split_ranges_by_size,
    to_utf8,
)
from tickloom.llm.elias_fano import EliasFano
from tickloom.llm.vocabularies import (
    ID_TYPE,
    SLICE_BYTES,
    DocumentEncoder,
    broadcast_encoder,
)
from tickloom.schemas import names
from tickloom.sources.folders import Folder
from tickloom.sources.scratch import clearing_intermediates, materialize

INDEX_SCHEMA = "file string, start long, n_tokens long, n_docs long, first_doc_id long, last_doc_id long"

_MAX_DOCS_PER_FILE = 1 << 17
_TOKENS_PER_BATCH = 1 << 20
_SIGN_BIT = (
    1 << 63
)  # Flipping this bit maps signed to unsigned integers while preserving sort order


class TokenFile:
    """Random-access reader for one corpus file. Documents with a null ``doc_id`` are stored first."""

    def __init__(self, corpus_uri: str, name: str):
        arrays = load_arrays(f"{corpus_uri}/tokens", name)
        self.ids = arrays["ids"]
        self.boundaries = EliasFano.from_arrays(arrays, "boundaries")
        self._doc_ids = EliasFano.from_arrays(arrays, "doc_ids")
        self._unnamed = len(self) - self._doc_ids.size

    def __len__(self) -> int:
        return self.boundaries.size - 1

    def __getitem__(self, position: int) -> np.ndarray:
        """Return the token IDs of the document at ``position`` in the file."""
        start, stop = self.boundaries.select([position, position + 1])
        return self.ids[start:stop]

    def doc_ids(self, positions: Iterable[int]) -> list[int | None]:
        """Return the ``doc_id`` at each position. Positions must be in ascending order."""
        indices = np.fromiter(positions, np.int64) - self._unnamed
        doc_ids = (self._doc_ids.select(indices[indices >= 0]) ^ _SIGN_BIT).view(
            np.int64
        )
        return [None] * (len(indices) - len(doc_ids)) + doc_ids.tolist()

    def positions_of(self, doc_id: int) -> range:
        """Return the positions of the documents with this ``doc_id``, or an empty range if there are none."""
        non_null = range(self._unnamed, len(self))
        bounds = (
            search(non_null, doc_id, key=lambda i: self.doc_ids([i])[0])
            for search in (bisect_left, bisect_right)
        )
        return non_null[slice(*bounds)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, file_bytes: int = 32 << 20
) -> None:
    """Tokenize each text, append ``end_id``, and write a new corpus sorted by ascending ``doc_id``.

    ``path`` must be unused and on storage shared by all executors. Writing the index commits the corpus.
    Null or empty text encodes to ``end_id`` alone. Null document IDs sort first. Rows with duplicate IDs are all
    written, ordered by text hash. Other columns are ignored. Documents are never split across files, and
    empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is in use; choose a new folder.")
    files_uri = resolve_folder_uri(spark, folder.child("tokens"))
    encoder = broadcast_encoder(spark, tokenizer, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, documents in _iter_file_contents(batches, encoder(), file_bytes):
            name = write_arrays(
                files_uri,
                f"{partition_id:06d}-{start:012d}",
                _build_file_arrays(doc_ids, documents),
            )
            n_tokens = sum(map(len, documents))
            index_values = (
                start,
                n_tokens,
                len(documents),
                doc_ids[0],
                doc_ids[-1],
                partition_id,
            )
            columns = [
                pa.array([name]),
                *(pa.array([value], pa.int64()) for value in index_values),
            ]
            yield pa.record_batch(columns, [*names(INDEX_SCHEMA), "partition"])
            start += n_tokens

    # The last two keys avoid skew by letting range partitioning split rows that share a doc_id.
    sort_keys = ("doc_id", "text_hash", "origin")
    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8("text").alias("text")
    )
    df = df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    index_df = map_partitions(
        df, write_partition, f"{INDEX_SCHEMA}, partition long", SLICE_BYTES
    )
    with clearing_intermediates():
        folder.create(
            "index",
            _with_global_offsets(materialize(index_df, "token-files"))
            .hint("rebalance")
            .write,
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds the token IDs as little-endian unsigned 32-bit integers.
    """
    folder = Folder(spark, path)
    corpus_uri = resolve_folder_uri(spark, path)
    if not folder.is_complete("index"):
        raise FileNotFoundError(f"No complete corpus at {folder.path}")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_document_batches(
                    TokenFile(corpus_uri, entry["file"]), entry["start"]
                )

    index_df = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(folder.child("index"))
        .select("file", "start")
    )
    partitioned_by_file_df = index_df.repartitionByRange(
        max(index_df.count(), 1), "start"
    )
    return partitioned_by_file_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, file_bytes: int
) -> Iterator[tuple]:
    """Yield the ``doc_id`` values and token ID arrays for each output file of a partition."""
    storage_dtype = "<u2" if encoder.largest_id < 1 << 16 else ID_TYPE
    doc_ids, documents, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
        ):
            doc_ids.append(doc_id)
            documents.append(np.frombuffer(token_ids, ID_TYPE).astype(storage_dtype))
            buffered_bytes += documents[-1].nbytes
            if buffered_bytes >= file_bytes or len(documents) == _MAX_DOCS_PER_FILE:
                yield doc_ids, documents
                doc_ids, documents, buffered_bytes = [], [], 0
    if documents:
        yield doc_ids, documents


def _build_file_arrays(
    doc_ids: list[int | None], documents: list[np.ndarray]
) -> dict[str, np.ndarray]:
    non_null_ids = np.array(
        [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
    )
    return {
        "ids": np.concatenate(documents),
        **EliasFano.encode([0, *accumulate(map(len, documents))]).to_arrays(
            "boundaries"
        ),
        **EliasFano.encode(non_null_ids.view(np.uint64) ^ _SIGN_BIT).to_arrays(
            "doc_ids"
        ),
    }


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert partition-local token offsets to global offsets. Collects one total per partition to the driver."""
    totals = sorted(index_df.groupBy("partition").sum("n_tokens").collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    offsets_df = create_local_relation(
        index_df.sparkSession, list(offsets), ["partition", "before"]
    )
    df = index_df.join(F.broadcast(offsets_df), "partition").withColumn(
        "start", F.col("start") + F.col("before")
    )
    return df.select(names(INDEX_SCHEMA))


def _read_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    boundaries = file.boundaries.select(np.arange(len(file) + 1)).astype(np.int64)
    for first, stop in split_ranges_by_size(np.diff(boundaries), _TOKENS_PER_BATCH):
        offsets = boundaries[first : stop + 1]
        documents = np.split(
            file.ids[offsets[0] : offsets[-1]].astype(ID_TYPE),
            offsets[1:-1] - offsets[0],
        )
        columns = {
            "doc_id": pa.array(file.doc_ids(range(first, stop)), pa.int64()),
            "start": file_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": [document.tobytes() for document in documents],
        }
        yield pa.record_batch(columns)
