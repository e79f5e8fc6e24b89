"""Preprocess raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <data folder> <output folder>

The data directory contains ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Each stage reads
the output of the previous stage. All stages except the last preserve the input schema.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import queries
from tickloom.llm.batches import temp_column_name
from tickloom.llm.decontamination import decontaminate
from tickloom.llm.packing import tokenize_and_split, pack_pieces
from tickloom.llm.pii import pseudonymize
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.toxicity import drop_toxic
from tickloom.session import build_session
from tickloom.sources.scratch import (
    clearing_intermediates,
    clearing_shuffles,
    materialize,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity model."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from the text and drop documents that are mostly benchmark content."""
    benchmark = queries.load(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: decontaminate(df, benchmark))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms."""
    return _apply_text_transform(
        docs, lambda df: pseudonymize(df, queries.pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a training sequence."""
    pieces = tokenize_and_split(
        docs,
        queries.TRAINING_TOKENIZER,
        queries.SEQUENCE_END_ID,
        queries.SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = queries.load(spark, sf_dir, "documents")
    with clearing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform to ``text``, discarding any added columns. Recompute ``n_chars`` where the text changed."""
    struct_col = temp_column_name()
    transformed_df = transform(docs.select(F.struct("*").alias(struct_col), "text"))
    updated_struct = F.col(struct_col).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_unchanged = F.col("text").eqNullSafe(F.col(struct_col)["text"])
        updated_struct = updated_struct.withField(
            "n_chars",
            F.when(is_unchanged, F.col(struct_col)["n_chars"]).otherwise(length),
        )
    return transformed_df.select(updated_struct.alias(struct_col)).select(
        f"{struct_col}.*"
    )


def main() -> None:
    """Run the pipeline from the command line. The output directory must not already exist."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    with clearing_intermediates():
        run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
