import random
from collections import Counter

import numpy as np
import pytest

from sluiceway.llm import reports
from sluiceway.llm.curriculum import (
    schedule_by_name,
    schedule_round_robin,
    plan_mix,
    build_training_order,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    uses_python_worker,
    load_sample_rows,
    split,
)
from tests.support import physical_plan, sample_folder


def compute_rebalanced_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sizes.total() - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source for source, share in shares.items() if share > 3 * sizes[source]
            ]
        ):
            return targets | shares
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_target_mix(plan, rows: list[tuple]) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split(text)))
    targets = compute_rebalanced_targets(sizes)
    for (_, text, source), actual in zip(
        rows,
        collect_by_doc_id(plan, "size", "source_size", "target", "taken"),
        strict=True,
    ):
        size = len(split(text))
        assert actual[:3] == (size, sizes[source], pytest.approx(targets[source]))
        assert actual[3] in (0, size, 2 * size, 3 * size)
        sampled_sizes[source] += actual[3]
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_caps_targets_and_redistributes_excess(spark, as_if_large):
    rng = random.Random(0)
    counts = {
        "hot": 400,
        "B": 2,
        "a": 25,
        "é": 60,
        "😀": 90,
        "\uffee": 12,
        "": 1,
        None: 40,
    }
    texts = [
        ("w " * rng.randrange(40), source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, *text)
        for doc_id, text in enumerate([*texts, (None, "a"), ("", "only empty")])
    ]
    assert_matches_target_mix(
        plan_mix(
            make_documents_df(spark, rows), schedule_round_robin(*reports.SCHEDULES)
        ),
        rows,
    )


def test_source_mix_follows_schedules_throughout_training(spark):
    schedules = {"fading": (3, 0), "late": (0, 0, 4, 1), "steady": (1, 1)}
    rows = [
        (doc_id, "one two three", [*schedules, "unnamed"][doc_id % 4])
        for doc_id in range(2_400)
    ]
    order = build_training_order(
        plan_mix(make_documents_df(spark, rows), schedule_by_name(schedules))
    )
    samples = order.collect()
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    assert (
        0 < samples[0].position
        and samples[-1].position < 1
        and {sample.source for sample in samples} == set(schedules)
    )

    progress = (np.arange(30_000) + 0.5) / 30_000
    weights = {
        name: np.interp(progress, np.linspace(0, 1, len(knots)), knots)
        for name, knots in schedules.items()
    }
    rows_per_weight = len(rows) / sum(weight.sum() for weight in weights.values())
    for cutoff in (0.1, 0.33, 0.5, 0.8, 1.0):
        source_counts = Counter(
            sample.source for sample in samples if sample.position <= cutoff
        )
        for name, weight in weights.items():
            assert source_counts[name] == pytest.approx(
                weight[progress <= cutoff].sum() * rows_per_weight, abs=0.6
            )
    assert not uses_python_worker(order) and "rangepartitioning" in physical_plan(order)


def test_plan_depends_on_seed_but_not_partitioning(spark, configure):
    docs = make_documents_df(
        spark,
        [(doc_id, "w " * (doc_id % 9), f"s{doc_id % 4}") for doc_id in range(300)],
    )

    def collect_positions(df, seed=0):
        return collect_by_doc_id(
            plan_mix(df, schedule_round_robin((1, 1), (2, 6)), seed=seed), "positions"
        )

    baseline = collect_positions(docs)
    configure("spark.sql.shuffle.partitions", 37)
    assert (
        collect_positions(docs.repartition(5))
        == baseline
        != collect_positions(docs, seed=1)
    )


def test_corpus_without_words_produces_empty_mix(spark):
    plan = plan_mix(make_documents_df(spark, [None, " "]), schedule_round_robin((1, 1)))
    assert collect_by_doc_id(plan, "size", "target", "taken") == [(0, 0.0, 0)] * 2
    assert build_training_order(plan).isEmpty()


@pytest.mark.parametrize("weights", [(1,), (1, -1), (1, float("nan"))])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        schedule_round_robin(weights)


def test_report_matches_target_mix(spark):
    rows = sorted(
        (row["doc_id"], row["text"], row["source"])
        for row in load_sample_rows("documents")
    )
    assert_matches_target_mix(reports.source_mix(spark, sample_folder("sf0.01")), rows)
