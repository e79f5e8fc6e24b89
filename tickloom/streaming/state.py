"""Per-symbol streaming state. Each batch reads and writes state only for the symbols it contains."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.identity import seq_type
from tickloom.operators.joins import join_lookup, filter_by_keys
from tickloom.sources.scratch import cached
from tickloom.sources.tables import ParquetTable

OUT_OF_ORDER = "seq_not_after_earlier_batch"


class SymbolState:
    """A state table for the ``source`` stream, in which a symbol's latest rows replace its previous ones.

    Each symbol has one row by default. With ``many_rows`` it can have several, but cannot be updated to zero rows.
    """

    def __init__(
        self, source: DataFrame, path: str, schema: str, many_rows: bool = False
    ):
        schema = schemas.with_seq_type(schema, seq_type(source))
        self.table = ParquetTable(
            source.sparkSession, path, f"{schema}, version bigint"
        )
        self._rule = "queues" if many_rows else "state"

    @contextmanager
    def of(self, df: DataFrame, batch_id: str) -> Iterator[DataFrame]:
        """Yield the cached state for the symbols in ``df``, as it was before ``batch_id``."""
        with cached(
            self.table.read_before(
                batch_id, lambda state: filter_by_keys(state, df.select("symbol"))
            )
        ) as state:
            yield state.drop("version")

    def update(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert the state for the symbols in ``df``."""
        self.table.merge(
            df.withColumn("version", F.lit(self.table.last_number()).cast("long")),
            self._rule,
            batch_id,
        )


def split_by_high_water_mark(
    df: DataFrame, high_water_marks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows after their symbol's ``last_seq``, and the deduplicated remainder with a ``reject_reason``.

    In a ``seq``-ordered stream the rejected rows are replays. Otherwise they arrived too late to be processed in order.
    """
    joined = join_lookup(
        df, high_water_marks.select("symbol", "last_seq"), ["symbol"], "left"
    )
    is_stale = (F.col("seq") <= F.col("last_seq")).eqNullSafe(True)
    skipped = (
        joined.filter(is_stale)
        .select(df.columns)
        .distinct()
        .withColumn("reject_reason", F.lit(OUT_OF_ORDER))
    )
    return joined.filter(~is_stale).select(df.columns), skipped
