"""Contract tests for all operators and stages: edge-case rows, column name collisions and empty input."""

import pytest

from corpus_pipeline import STAGES
from sluiceway.llm.bpe import Tokenizer, Vocabulary
from sluiceway.llm.curriculum import schedule_round_robin, plan_mix
from sluiceway.llm.quality_rules import apply_quality_rules, learn_quality_rules
from sluiceway.llm.quality_vote import fit_quality_model, score_quality
from sluiceway.llm.repeat_dedup import remove_repeats
from sluiceway.llm.secret_scan import find_secrets
from sluiceway.llm.sharding import assign_shards
from sluiceway.llm.simhash import near_duplicate_groups
from sluiceway.llm.substring_dedup import remove_seen_passages
from sluiceway.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)
from tests.support import sample_folder


def labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS label")


OPERATORS = {
    "tokenize": lambda docs: Tokenizer(
        docs.sparkSession, Vocabulary.from_file()
    ).tokenize(docs),
    "find_secrets": find_secrets,
    "quality_rules": lambda docs: apply_quality_rules(
        docs, learn_quality_rules(docs, labels(docs))
    ),
    "plan_mix": lambda docs: plan_mix(docs, schedule_round_robin((1, 2))),
    "score_quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, labels(docs))
    ),
    "remove_seen_passages": remove_seen_passages,
    "assign_shards": lambda docs: assign_shards(docs, 3),
    "remove_repeats": remove_repeats,
    "near_duplicate_groups": near_duplicate_groups,
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    *[(20, generate_prose(0, 70), "web")] * 3,
    (20, generate_prose(1, 70), ""),
    (None, generate_prose(0, 70)),
    (None, None),
]


def normalise_rows(rows, columns) -> list[str]:
    return sorted(
        str([round(row[name], 9) if name == "score" else row[name] for name in columns])
        for row in rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_row_count_and_ignore_extra_columns(spark, name):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    baseline = OPERATORS[name](docs)
    with_extras = OPERATORS[name](with_clashing_columns(docs)).collect()
    assert len(with_extras) == len(EDGE_CASE_ROWS)
    assert normalise_rows(with_extras, baseline.columns) == normalise_rows(
        baseline.collect(), baseline.columns
    )
    if "text" in baseline.columns:
        assert {
            row[column]
            for row in with_extras
            for column in CLASHING_NAMES
            if column not in baseline.columns
        } == {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_return_no_rows_for_empty_input(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(spark, name, stage):
    source = sample_folder("sf0.001")
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    baseline = stage(spark, docs, source)
    with_extras = stage(spark, with_clashing_columns(docs), source)
    assert (
        normalise_rows(with_extras.collect(), with_extras.columns)
        == normalise_rows(baseline.collect(), baseline.columns)
        != []
    )
    if name != STAGES[-1][0]:
        assert with_extras.dtypes == docs.select(DOCUMENT_COLUMNS).dtypes
    assert stage(spark, make_documents_df(spark, []), source).collect() == []
