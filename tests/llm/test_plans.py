"""Tests that physical plans minimize text shuffles and that Arrow batches sent to Python workers are size-limited."""

import pytest

from tickloom.llm import queries
from tickloom.llm.batches import limit_arrow_batch_size
from tickloom.llm.decontamination import OverlapLimits, decontaminate
from tickloom.llm.fingerprints import with_fingerprint
from tickloom.llm.pii import pseudonymize
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.token_counts import with_token_count

NARROW_TRANSFORMS = {
    "fingerprints": lambda docs: with_fingerprint(docs).filter(
        "length(fingerprint) > 0"
    ),
    "token counts": lambda docs: with_token_count(
        docs, queries.COUNTING_TOKENIZER
    ).filter("n_tokens BETWEEN 9 AND 99"),
    "decontamination": lambda docs: decontaminate(
        docs, docs.selectExpr("doc_id AS item_id", "text").limit(1)
    ),
    "decontamination by many automata": lambda docs: decontaminate(
        docs,
        docs.selectExpr("doc_id AS item_id", "text"),
        OverlapLimits(automaton_bytes=100_000),
    ),
    "pseudonyms": lambda docs: pseudonymize(
        docs, b"a key that is made up for the test"
    ),
}


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Return a function that captures an operator's physical plan on the sample documents, selecting ID and text."""

    def explain(operator) -> str:
        operator(queries.load(spark, sample_dir, "documents")).select(
            "doc_id", "text"
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("operator", NARROW_TRANSFORMS.values(), ids=NARROW_TRANSFORMS)
def test_narrow_transforms_use_one_udf_pass_and_no_shuffle(plan, operator):
    physical_plan = plan(operator)
    assert (
        physical_plan.count("ArrowEvalPython"),
        physical_plan.count("Exchange"),
    ) == (1, 0)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in physical_plan


def test_deduplication_shuffles_text_once_after_map_side_group_limit(plan):
    plan_above_scan = plan(drop_near_duplicates).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan_above_scan.partition("Exchange")[2]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == str(4 << 20)
    session.conf.set(conf_key, "9m")
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "9m"
