"""Predefined queries over ``documents``, ``labels`` and ``benchmark``, stored as ``<data_dir>/<table>.parquet``.

Each query applies one operator to all documents using its production settings. Tokenizer files are loaded from
the ``TOKENIZER_DIR`` directory. A ``_SQL`` constant holds the equivalent DuckDB query.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import toxicity
from tickloom.llm.batches import to_utf8
from tickloom.llm.decontamination import with_overlap
from tickloom.llm.language_model import fit_language_model, with_perplexity
from tickloom.llm.packing import tokenize_and_split, pack_pieces
from tickloom.llm.pii import pseudonymize
from tickloom.llm.quality import fit_quality, with_quality
from tickloom.llm.simhash import near_duplicate_classes
from tickloom.llm.token_counts import with_token_count
from tickloom.llm.token_files import read_token_files, write_token_files
from tickloom.sources.datasets import get_table_path
from tickloom.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
FILE_END_ID = 1
SEQUENCE_END_ID = 0
QUALITY_THRESHOLD = 0.7

PSEUDONYM_SECRET_SETTING = "spark.tickloom.pseudonymSecret"  # Spark redacts configs with "secret" in the name from logs
_DEMO_SECRET = "a public key, for trying things out"

_LABEL_FOLDS = 4
_TEXT_FOLDS = 7
_HELD_OUT_FOLD = 2


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def held_out(num_folds: int) -> Column:
    """Flag rows in the held-out fold of a ``num_folds``-way hash split. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(_HELD_OUT_FOLD)
        .alias("held_out")
    )


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If it is unset, warn and fall back to a public demo key."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_SETTING} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    return (secret or _DEMO_SECRET).encode()


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the data directory, excluding the held-out labels."""
    return toxicity.fit_toxicity(
        load(spark, data_dir, "documents"), _load_training_labels(spark, data_dir)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counted = with_token_count(load(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    n_bytes = F.length(to_utf8("text")).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs = load(spark, data_dir, "documents")
    return _select_predictions(
        with_quality(docs, fit_quality(docs, _load_training_labels(spark, data_dir))),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic words and held-out flag."""
    scored = toxicity.with_toxicity(
        load(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, toxicity.THRESHOLD, "toxic_words")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages, and a digest of the matched item ids."""
    return with_overlap(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items
), document_windows AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS first_word,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(first_word, first_word + size)) AS word
          FROM document_windows JOIN item_windows USING (run))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and a checksum of its token ids."""
    corpus_path = new_scratch_path(spark, "token-corpus")
    write_token_files(
        load(spark, data_dir, "documents"), corpus_path, TRAINING_TOKENIZER, FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, corpus_path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = tokenize_and_split(
        load(spark, data_dir, "documents"),
        TRAINING_TOKENIZER,
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate component."""
    components = near_duplicate_classes(load(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the count and spans of its PII replacements."""
    rewritten = pseudonymize(load(spark, data_dir, "documents"), pseudonym_key(spark))
    return rewritten.select("doc_id", "text", F.size("pii").alias("n_pii"), "pii")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on the documents that are not held out."""
    docs = load(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~held_out(_TEXT_FOLDS)))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return with_perplexity(docs, model).select(
        "doc_id",
        held_out(_TEXT_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~held_out(_LABEL_FOLDS))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(_LABEL_FOLDS), "score", predicted, *extra_cols
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
