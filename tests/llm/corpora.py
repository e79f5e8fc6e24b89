"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu ña ße".split()

# Names that could collide with an operator's output or temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint score label fold row restored n_tokens n_hit n_words spans pii start length piece ids offset "
    "sequence_id rank root least mask bits origin text_hash component_id perplexity toxic_words _salt count"
).split()


def generate_text(num_words: int, seed: int, vocab_size: int = 600) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    word_ids = rng.choices(
        range(vocab_size), [1 / (rank + 2) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(
        "".join(_SYLLABLES[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def edge_case_rows() -> list[Row]:
    """Return edge cases: null, empty, blank, Unicode and long text; null, extreme and duplicate IDs; duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "one"),
        (5, "Ünï 円円円 🙂 á  x y \x00 İ ▁z <s> <|endoftext|> ^ it's"),
        (6, generate_text(60_000, seed=6)),
        (7, "x" * 5000),
        (8, generate_text(40, seed=8)),
        (8, generate_text(40, seed=8)),
        (8, generate_text(30, seed=9)),
        (None, generate_text(20, seed=10)),
        (None, None),
        (-(2**63), "  Two  SPACES  "),
        (2**63 - 1, generate_text(40, seed=8)),
    ]


def enumerate_texts(texts: Iterable[str | None], first: int = 100) -> list[Row]:
    return list(enumerate(texts, first))


def create_docs_df(
    spark: SparkSession, rows: list[Row], id_col: str = "doc_id"
) -> DataFrame:
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, [id_col, "text"]))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add null columns with collision-prone names, plus one with a dotted name."""
    return docs.withColumns(
        dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "dotted.name"], F.lit(None).cast("date")
        )
    )


def create_labels_df(
    spark: SparkSession, label_col: str, rows: list[tuple[int | None, int | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def read_column_by_doc_id(data_dir: str, table: str, column: str) -> dict:
    """Read one column of a Parquet table into a dictionary keyed by ``doc_id``."""
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
