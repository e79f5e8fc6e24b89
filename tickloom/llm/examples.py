"""Sample labelled examples for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` rows of (doc_id, text, label) deterministically by a hash of the id.

    ``labels`` must have ``doc_id`` and the column named by ``label_col``. Rows with a null id, a label other
    than 0 or 1, or null or empty text are excluded. Multiple labels for an id are averaged, and multiple
    texts for an id are deduplicated by keeping the last in sort order.
    """
    texts = docs.filter(F.octet_length("text") > 0).select("doc_id", "text")
    valid_labels = (
        labels.filter(F.col(label_col).cast("double").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled_docs.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("label").alias("label")
    )
