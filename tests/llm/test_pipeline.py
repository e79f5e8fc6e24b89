"""Tests that each pipeline stage handles its target cases and leaves other documents unchanged."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    create_docs_df,
    create_labels_df,
    enumerate_texts,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tickloom.llm import queries
from tickloom.sources.scratch import materialize

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")

# The benchmark question, card number and toxic text are synthetic.
BENCHMARK_QUESTION = (
    "Which river of the northern valley carries the most water in a dry summer"
)
CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = dict(enumerate_texts(generate_text(900, seed) for seed in range(100, 160)))
TOXIC_DOCS = {
    200
    + n: f"{generate_text(20, n)} idiot {generate_text(20, n + 1000)} moron {generate_text(20, n + 2000)}"
    for n in range(20)
}
CASES = {
    300: f"{generate_text(40, 300)} 1d10t {generate_text(20, 301)} m o r o n",
    301: CLEAN_DOCS[100],
    302: CLEAN_DOCS[101] + " ba",
    303: f"{generate_text(50, 303)} {BENCHMARK_QUESTION} {generate_text(50, 304)}",
    304: BENCHMARK_QUESTION,
    305: f"{generate_text(50, 305)} {CARD_NUMBER}",
}


def write_input_tables(
    spark, data_dir, rows: list[tuple], labels: list[tuple], benchmark_texts: list[str]
) -> str:
    docs = with_conflicting_columns(create_docs_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_labels_df(spark, "toxic", labels).write.parquet(f"{data_dir}/labels.parquet")
    create_docs_df(spark, enumerate_texts(benchmark_texts), "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> SimpleNamespace:
    """Return the pipeline input and each stage's output, accessible by stage name."""
    rows = [*edge_case_rows(), *(CLEAN_DOCS | TOXIC_DOCS | CASES).items()]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    data_dir = write_input_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [BENCHMARK_QUESTION]
    )
    results = {"input": (docs := queries.load(spark, data_dir, "documents"))}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return SimpleNamespace(**results)


def diff_rows(before, after) -> tuple[set, dict]:
    """Return the IDs of removed or modified rows, and the added or modified rows keyed by ID."""
    assert after.dtypes == before.dtypes
    before_rows = set(before.collect())
    after_rows = set(after.collect())
    return {row.doc_id for row in before_rows - after_rows}, {
        row.doc_id: row for row in after_rows - before_rows
    }


def test_removes_toxic_documents_even_if_obfuscated(after):
    assert diff_rows(after.input, after.toxicity) == ({*TOXIC_DOCS, 300}, {})


def test_keeps_one_document_per_duplicate_cluster(after):
    assert diff_rows(after.toxicity, after.simhash_near_dedup) == (
        {301, 302, 2, 3, None, 2**63 - 1},
        {},
    )
    assert after.simhash_near_dedup.filter("doc_id = 8").count() == 2


def test_removes_benchmark_passages(after):
    affected_ids, updated_rows = diff_rows(
        after.simhash_near_dedup, after.decontamination
    )
    assert affected_ids == {303, 304} and list(updated_rows) == [303]
    assert (updated_rows[303].text, updated_rows[303].n_chars) == (
        CASES[303].replace(BENCHMARK_QUESTION, ""),
        len(CASES[303]) - len(BENCHMARK_QUESTION),
    )


def test_pseudonymizes_pii(after):
    affected_ids, updated_rows = diff_rows(after.decontamination, after.pii)
    assert (
        affected_ids == {305}
        and CARD_NUMBER not in updated_rows[305].text
        and updated_rows[305].n_chars == len(updated_rows[305].text) == len(CASES[305])
    )


def test_packed_tokens_match_remaining_documents(after, library_ids):
    expected = [
        [*library_ids(queries.TRAINING_TOKENIZER, text), 0]
        for (text,) in collect_sorted_tuples(after.pii, "text")
    ]
    pieces = [
        np.frombuffer(ids, "<u4").tolist()
        for (ids,) in collect_sorted_tuples(after.packing, "ids")
    ]
    assert sorted(pieces) == sorted(
        ids[start : start + 2048]
        for ids in expected
        for start in range(0, len(ids), 2048)
    )


def test_handles_empty_input_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
