from collections import Counter

import corpus_pipeline
from sluiceway.llm.bpe import Vocabulary
from sluiceway.runtime import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    load_sample_rows,
    load_sample_texts,
)
from tests.llm.test_secret_scan import base_spans
from tests.llm.test_simhash import plain_fingerprint, brute_force_components
from tests.support import physical_plan, sample_folder


def test_pipeline_applies_all_stages(spark):
    rows = corpus_pipeline.run(spark, sample_folder("sf0.01")).collect()
    texts = load_sample_texts()
    doc_counts = Counter(row.doc_id for row in rows)
    vocabulary = Vocabulary.from_file()

    assert not doc_counts.keys() & {
        row["doc_id"] for row in load_sample_rows("labels") if row["quality"] == 0
    }
    assert brute_force_components(
        [plain_fingerprint(texts[doc_id]) for doc_id in doc_counts]
    ) == list(range(len(doc_counts)))
    assert len(doc_counts) > len(texts) / 2 and {1, 2} <= set(doc_counts.values()) <= {
        1,
        2,
        3,
    }
    assert any(base_spans(texts[doc_id]) for doc_id in doc_counts)
    for row in rows:
        decoded = vocabulary.decode(row.token_ids)
        assert (
            row.round_trips
            and row.n_tokens == len(row.token_ids)
            and not base_spans(decoded)
        )
        assert (
            "[REDACTED]" in decoded
            if base_spans(texts[row.doc_id])
            else decoded == texts[row.doc_id]
        )


def test_encode_preserves_training_order_without_extra_shuffle(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    source = sample_folder("sf0.001")
    mixed = corpus_pipeline.mix_sources(
        spark, spark.read.parquet(f"{source}/documents.parquet"), source
    )
    tokens = corpus_pipeline.encode(spark, materialize(mixed), source)
    assert "hashpartitioning" not in physical_plan(tokens)
    expected_order = list(enumerate(row.doc_id for row in mixed.collect()))
    assert (
        sorted((row.sequence, row.doc_id) for row in tokens.collect()) == expected_order
    )


def test_quality_stage_keeps_all_good_documents(spark):
    source = sample_folder("sf0.01")
    filtered = corpus_pipeline.keep_good_documents(
        spark, spark.read.parquet(f"{source}/documents.parquet"), source
    )
    assert {
        row["doc_id"] for row in load_sample_rows("labels") if row["quality"]
    } <= set(collect_by_doc_id(filtered, "doc_id"))


def test_redaction_updates_n_chars_only_for_changed_texts(spark):
    # The password is fake test data.
    docs = make_documents_df(spark, ["é password=opensesame1 end", "clean"])
    redacted = corpus_pipeline.blank_secrets(spark, docs, sample_folder("sf0.001"))
    assert collect_by_doc_id(redacted, "text", "n_chars") == [
        ("é [REDACTED] end", 16),
        ("clean", None),
    ]
