import random
from collections import Counter

from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.decision_list import NUM_FOLDS, learn_decision_list
from sluiceway.llm.quality_rules import (
    apply_quality_rules,
    learn_quality_rules,
    with_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    held_out_labels,
    make_labels_df,
    generate_prose,
    uses_python_worker,
    load_sample_texts,
    split,
)
from tests.support import make_df, physical_plan, sample_folder

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def statistics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labelled_points(spark, count: int, seed: int, noise: float):
    """Generate points labelled bad for high a with low b, or for low c, plus label noise; d is uninformative."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        a, b, c, d = (rng.random() for _ in range(4))
        rows.append(
            (
                a,
                b,
                c,
                d,
                ((a > 0.7 and b <= 0.4) or c <= 0.1) != (rng.random() < noise),
                i % NUM_FOLDS,
            )
        )
    return make_df(
        spark, "a double, b double, c double, d double, is_bad boolean, fold int", rows
    ).coalesce(1)


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\nx\n x\n \n \nx\r\nx",
        "<a> #*$%&| ab c a bc ab c a",
        generate_prose(0, 60_000),
    ]
    texts += [
        f"{generate_prose(1, 15)} {generate_prose(2, n_filler)} {generate_prose(1, 15)}"
        for n_filler in (19, 20, 29, 30)
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "é\n", "cd ", "\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    result = with_statistics(make_documents_df(spark, texts))
    assert collect_by_doc_id(result, *BASE_COLUMNS) == list(map(statistics, texts))
    assert not uses_python_worker(result) and "Exchange" not in physical_plan(result)


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    rules = learn_decision_list(
        make_labelled_points(spark, 3_000, seed=1, noise=0.03), list("abcd")
    )
    assert {
        frozenset(condition.column for condition in rule.conditions[:2])
        for rule in rules.rules[:2]
    } >= {frozenset("ab")}
    held_out = make_labelled_points(spark, 2_000, seed=2, noise=0).withColumn(
        "kept", rules.first_match().isNull()
    )
    assert held_out.filter("kept = is_bad").count() <= 30
    assert held_out.filter(F.col("kept") != F.expr(rules.sql())).isEmpty()


def test_learns_no_rules_without_bad_examples(spark):
    docs = make_documents_df(
        spark, [generate_prose(seed, 80) for seed in range(5)] + ["too short"]
    )
    for labels in ([], [1, 1, None, 7, 1, 0]):
        rules = learn_quality_rules(docs, make_labels_df(spark, labels))
        assert rules.sql() == "true"
        assert collect_by_doc_id(apply_quality_rules(docs, rules), "kept") == [
            True
        ] * 5 + [False]


def test_report_has_exact_counts_and_meets_held_out_accuracy_target(spark):
    rows = {
        row.doc_id: row
        for row in reports.rule_verdicts(spark, sample_folder("sf0.01")).collect()
    }
    texts = load_sample_texts()
    assert [
        tuple(rows[doc_id][name] for name in BASE_COLUMNS) for doc_id in texts
    ] == list(map(statistics, texts.values()))
    assert not any(row.kept and row.base_failed for row in rows.values())
    predictions = [
        (rows[doc_id].kept, label)
        for doc_id, label in held_out_labels().items()
        if not rows[doc_id].base_failed
    ]
    assert {label for _, label in predictions} == {0, 1}
    assert sum(predicted == label for predicted, label in predictions) >= 0.98 * len(
        predictions
    )
