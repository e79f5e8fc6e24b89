"""Crash-safe tables that stay consistent if a job is interrupted at any point.

Each write to a Parquet table goes to a new numbered subfolder and is committed only once that folder
has a success marker. Readers therefore never see partial writes, a failed refresh leaves the previous rows
in place, and a job can overwrite a table while reading it. Writes tagged with a batch ID are idempotent:
a second write with the same ID is skipped. A table supports only one writer at a time.

Tiered compaction combines every eight commits of similar age into one. After a million batches, a table
has a few dozen commits to read, and each row has been written about seven times.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from typing import NamedTuple, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.functions.times import utc_date
from tickloom.sources.folders import Folder
from tickloom.sources.layout import DATE_COLUMN, is_enriched, build_writer
from tickloom.sources.merge_rules import MERGE_RULES
from tickloom.sources.scratch import new_scratch_path

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-([a-z]+)(?:\.(\d{10}))?(?:-(.+))?")
_COMPACTION_TIER_BITS = 3
_PARTS_PER_COMPACTION = 1 << _COMPACTION_TIER_BITS


class Table(Protocol):
    """Common interface for job sinks: Parquet folders, catalog tables and database tables."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def append(self, rows: DataFrame, batch: str | None = None) -> None: ...

    def replace(self, rows: DataFrame, batch: str | None = None) -> None: ...


class _Commit(NamedTuple):
    name: str
    number: int
    kind: str  # "append", "replace", or the name of a merge rule
    first: int  # oldest commit number covered; equals ``number`` unless this is a compaction
    batch: str | None

    @property
    def is_fold(self) -> bool:
        return self.first < self.number

    @property
    def tier(self) -> int:
        return (
            max((self.number - self.first).bit_length() - 1, 0) // _COMPACTION_TIER_BITS
        )


class ParquetTable:
    """A folder-backed table. Plain Parquet files written by external tools are read-only.

    If ``schema`` is given, only its columns are read. ``seq`` keeps its stored type, either bigint or string.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._known_schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a completed commit or external files to read."""
        commits = self._writes()
        return commits is None or any(self._live(commits))

    def read(self, date_range: tuple[date, date] | None = None) -> DataFrame:
        """Read the current snapshot. Raise ``FileNotFoundError`` if the table was never written.

        With ``date_range``, return only rows whose ``timestamp`` falls within those UTC dates, inclusive.
        """
        commits = self._writes()
        active = list(self._live(commits or []))
        if commits is not None and not active:
            raise FileNotFoundError(f"No table at {self.folder.path}")
        df = (
            self._declared(self._combined(self._scan(active, date_range), active))
            if active
            else self._scan_foreign()
        )
        return (
            df.filter(utc_date("timestamp").between(*date_range)) if date_range else df
        )

    def read_before(
        self,
        batch: str,
        key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read the snapshot from before the given batch, so a retried batch does not see its own output.

        ``key_filter`` selects the keys of interest before any merge rule is applied.
        """
        active = list(
            self._live(
                [commit for commit in self._own_writes() if commit.batch != batch]
            )
        )
        return (
            self._declared(self._combined(key_filter(self._scan(active)), active))
            if active
            else self.empty()
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def read_stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the current snapshot and subsequent appends, reading at most ``max_files`` files per batch.

        Overwriting the table fails a running stream. After a restart, the stream continues with the new rows.
        """
        commits = self._writes()
        if any(commit.kind in MERGE_RULES for commit in commits or []):
            raise ValueError(
                f"The rows of {self.folder.path} are revised, so they cannot be read as a stream."
            )
        schema = (
            self._schema_to_read(self._newest_part()) if self.exists() else self.schema
        )
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        df = (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(self.folder.path)
        return df if commits is None else df.filter(self._is_streamed(commits))

    def stored_columns(self) -> list[str]:
        """Return the column names stored in the files, or an empty list if the table was never written."""
        return self._stored_schema(self._newest_part()).names if self.exists() else []

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows, creating the table on first use."""
        self._write(rows, "append", batch, build_writer(rows, small=batch is not None))

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table's data and schema with the given rows."""
        self._write(rows, "replace", batch, build_writer(rows))

    def merge(self, rows: DataFrame, rule_name: str, batch: str | None = None) -> None:
        """Write new and updated rows, to be merged on read using one of ``MERGE_RULES``."""
        self._write(
            rows,
            rule_name,
            batch,
            rows.sortWithinPartitions(*MERGE_RULES[rule_name].order).write,
        )

    def has_batch(self, batch: str) -> bool:
        """Return whether a write with this batch ID has been committed."""
        return self._holds(self._own_writes(), batch)

    def last_number(self) -> int:
        """Return the highest commit number, which increases with every write."""
        return max((commit.number for commit in self._own_writes()), default=0)

    def superseded(self) -> list[str]:
        """List obsolete subfolders for retention cleanup, excluding compacted appends that streams still need."""
        return self._superseded(self._own_writes())

    def _writes(self) -> list[_Commit] | None:
        """Return all commits, newest first, from a single listing, or None if the folder has external files."""
        matches = [
            _COMMIT_NAME_PATTERN.fullmatch(name)
            for name in reversed(self.folder.names())
        ]
        return (
            [_Commit(m[0], int(m[1]), m[2], int(m[3] or m[1]), m[4]) for m in matches]
            if all(matches)
            else None
        )

    def _own_writes(self) -> list[_Commit]:
        if (commits := self._writes()) is None:
            raise FileExistsError(
                f"{self.folder.path} holds files of another tool; choose a new folder."
            )
        return commits

    def _holds(self, commits: Sequence[_Commit], batch: str) -> bool:
        return any(
            commit.batch == batch and self.folder.is_complete(commit.name)
            for commit in commits
        )

    def _live(self, commits: Sequence[_Commit]) -> Iterator[_Commit]:
        """Yield the current snapshot's commits, newest first. Those covered by a compaction are skipped without I/O."""
        covered_from = float("inf")
        for commit in commits:
            if commit.number < covered_from and self.folder.is_complete(commit.name):
                yield commit
                covered_from = 0 if commit.kind == "replace" else commit.first

    def _superseded(self, commits: Sequence[_Commit]) -> list[str]:
        active = list(self._live(commits))
        inactive = (
            commit
            for commit in commits
            if active and commit.number < active[0].number and commit not in active
        )
        return [
            c.name
            for c in inactive
            if c.kind != "append" or c.is_fold or c.number < active[-1].first
        ]

    def _is_streamed(self, commits: Sequence[_Commit]) -> Column:
        """Build a predicate matching rows from the active overwrite or any later append that has not failed."""
        active = list(self._live(commits))
        min_number = active[-1].first if active else 0
        failed = [
            c.number
            for c in commits[1:]
            if c.number >= min_number and not self.folder.is_complete(c.name)
        ]
        path = F.col("_metadata.file_path")
        prefix = f"{self.folder.encoded_name()}/"
        is_partitioned = F.substring_index(path, "/", -2).startswith(f"{DATE_COLUMN}=")
        rel_path = F.when(is_partitioned, F.substring_index(path, "/", -4)).otherwise(
            F.substring_index(path, "/", -3)
        )
        number = rel_path.substr(len(prefix) + 1, 10).try_cast("long")
        kind = rel_path.substr(len(prefix) + 12, 7)
        is_active = (number >= min_number) & ~number.isin(failed)
        error = F.raise_error(
            F.lit(
                f"{self.folder.path} was replaced while a stream read it; start that again."
            )
        )
        # This is evaluated per row, so handle the common cases before the regex, which costs more than the scan.
        return (
            F.when(kind.isin("append-", "append/") & is_active, True)
            .when((kind == "replace") & (number == min_number), True)
            .when(~rel_path.rlike(rf"^{re.escape(prefix)}\d{{10}}-"), True)
            .when((kind == "replace") & is_active, error)
            .otherwise(False)
        )

    def _newest_part(self) -> str:
        return next((commit.name for commit in self._live(self._writes() or [])), "")

    def _stored_schema(self, commit_name: str) -> StructType:
        if commit_name not in self._known_schemas:
            self._known_schemas = {
                commit_name: self._files([commit_name], self.spark.read).schema
            }
        return self._known_schemas[commit_name]

    def _schema_to_read(self, commit_name: str) -> StructType | str:
        if self.schema and "seq bigint" not in self.schema:
            return self.schema
        file_schema = self._stored_schema(commit_name)
        is_string_seq = any(
            field.name.endswith("seq") and field.dataType.typeName() == "string"
            for field in file_schema
        )
        return (
            schemas.with_seq_type(self.schema, "string" if is_string_seq else "bigint")
            if self.schema
            else file_schema
        )

    def _scan(
        self, active: Sequence[_Commit], date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Scan the active commits, reading all stored columns if a merge rule will be applied."""
        names = [
            name
            for c in active
            for name in (self._on_dates(c.name, date_range) if date_range else [c.name])
        ]
        get_schema = (
            self._stored_schema
            if active[0].kind in MERGE_RULES
            else self._schema_to_read
        )
        return self._files(names, self.spark.read.schema(get_schema(active[0].name)))

    def _files(self, names: Sequence[str], reader: DataFrameReader) -> DataFrame:
        return reader.option("recursiveFileLookup", True).parquet(
            *map(self.folder.child, names)
        )

    def _scan_foreign(self) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema_to_read(""))
            if self.schema
            else self.spark.read
        )
        return reader.parquet(self.folder.path)

    def _on_dates(self, commit_name: str, date_range: tuple[date, date]) -> list[str]:
        """Return a commit's partition folders in the date range, or the commit folder if it is not partitioned."""
        start, end = (f"{DATE_COLUMN}={day.isoformat()}" for day in date_range)
        partitions = [
            name
            for name in self.folder.names(commit_name)
            if name.startswith(DATE_COLUMN)
        ]
        return (
            [f"{commit_name}/{name}" for name in partitions if start <= name <= end]
            if partitions
            else [commit_name]
        )

    def _combined(self, rows: DataFrame, active: Sequence[_Commit]) -> DataFrame:
        return (
            MERGE_RULES[active[0].kind].combine(rows)
            if active and active[0].kind in MERGE_RULES
            else rows
        )

    def _declared(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(StructType.fromDDL(self.schema).names) if self.schema else rows
        )

    def _write(
        self, rows: DataFrame, kind: str, batch: str | None, writer: DataFrameWriter
    ) -> None:
        commits = self._own_writes()
        if batch and self._holds(commits, batch):
            return
        if batch:
            for name in self._superseded(commits):
                self.folder.discard(name)
        number = commits[0].number + 1 if commits else 1
        if kind != "replace":
            number = self._fold(list(self._live(commits)), kind, number)
        # Publish appends atomically so that a downstream stream never reads a partial write.
        self._create(
            f"{number:010d}-{kind}" + (f"-{batch}" if batch else ""),
            rows,
            writer,
            at_once=kind == "append",
        )

    def _fold(self, active: list[_Commit], kind: str, number: int) -> int:
        """Compact the newest commits while there are enough in one tier. Return the next available commit number.

        Compaction runs before a write, so the latest batch, the only one that can be retried, is never compacted.
        """
        while (
            len(candidates := active[:_PARTS_PER_COMPACTION]) == _PARTS_PER_COMPACTION
        ):
            if candidates[-1].tier > candidates[0].tier or any(
                commit.kind != kind for commit in candidates
            ):
                break
            stored_df = self._files(
                [commit.name for commit in candidates],
                self.spark.read.option("mergeSchema", True),
            )
            merged_df = self._combined(stored_df, candidates)
            first_number = candidates[-1].first
            if kind in MERGE_RULES:
                writer = merged_df.orderBy(*MERGE_RULES[kind].order).write
            else:
                writer = build_writer(
                    merged_df if is_enriched(merged_df) else merged_df.hint("rebalance")
                )
            compacted = _Commit(
                f"{number:010d}-{kind}.{first_number:010d}",
                number,
                kind,
                first_number,
                None,
            )
            self._create(compacted.name, merged_df, writer)
            active = [compacted, *active[_PARTS_PER_COMPACTION:]]
            number = number + 1
        return number

    def _create(
        self, name: str, rows: DataFrame, writer: DataFrameWriter, at_once: bool = False
    ) -> None:
        self.folder.create(
            name,
            writer,
            at_once,
            if_empty=rows.limit(0).write if is_enriched(rows) else None,
        )
        self._known_schemas = {name: rows.schema}


def create_scratch_table(spark: SparkSession, purpose: str) -> ParquetTable:
    """Return a new table in shared scratch storage."""
    return ParquetTable(spark, new_scratch_path(spark, purpose))


def write_concurrently(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes to different tables as concurrent Spark jobs, and wait for all of them."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for future in [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]:
            future.result()
