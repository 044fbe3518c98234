"""Filter documents with interpretable rules on text statistics, using only DataFrame functions.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts are classified by a
decision list learned from labels. All statistics are computed per row, so filtering needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.arrays import let
from sluiceway.functions.planning import prevent_inlining
from sluiceway.llm.decision_list import NUM_FOLDS, DecisionList, learn_decision_list
from sluiceway.llm.examples import sample_labelled_documents
from sluiceway.llm.expressions import WORD_PATTERN, text_or_empty, split_words
from sluiceway.llm.rows import PassthroughColumns
from sluiceway.runtime import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOL_PATTERN = "[#*$%&|<>]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)
# Maps each ratio to its (numerator, denominator) columns. The ratio is 0 when the denominator is 0.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "letter_share": ("n_letters", "word_chars"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``base_failed``, which flags texts rejected by a fixed rule.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text. An empty text has all-zero statistics and is rejected.
    """
    passthrough = PassthroughColumns(docs)
    counts_df = docs.select(
        *passthrough.hidden(),
        prevent_inlining(_counts(text_or_empty())).alias("counts"),
    )
    counts = {name: F.col("counts")[name] for name in COUNT_COLUMNS}
    ratios = {
        name: F.zeroifnull(F.try_divide(counts[numerator], counts[denominator]))
        for name, (numerator, denominator) in RATIO_COLUMNS.items()
    }
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return passthrough.restore(
        counts_df,
        counts
        | ratios
        | {"base_failed": (counts["n_words"] < MIN_WORDS) | is_repetitive},
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn a decision list that separates ``label`` 0 from 1 among documents that pass the fixed rules.

    At most ``max_examples`` labelled documents are used. The list is empty if there are no bad examples.
    """
    feature_cols = ["n_words", *RATIO_COLUMNS]
    examples_df = with_statistics(
        sample_labelled_documents(docs, labels, max_examples)
    ).filter("NOT base_failed")
    # Assign folds by text hash so that duplicates cannot leak between a rule's growing and pruning sets.
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).alias("fold")
    training_df = materialize(
        examples_df.select(
            *feature_cols, (F.col("label") == 0).alias("is_bad"), fold
        ).repartition(1)
    )
    return learn_decision_list(training_df.coalesce(1), feature_cols)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics, ``rule`` (the first learned rule that rejects the text, if any) and the ``kept`` flag."""
    evaluated_df = with_statistics(docs).withColumn("rule", rules.first_match())
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def _counts(text: Column) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_repeated_window_starts(words), _count_covered_words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letters": word_chars - F.regexp_count(text, F.lit(r"[^\p{L}\s]")),
        }
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(
            nonblank_lines, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of word windows that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each window is first packed into a long: hash in
    the high 32 bits, position in the low 32. Only windows that share a hash are compared word by word.
    """
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )

    def pack_window(first_word: Column, start: Column) -> Column:
        next_words = [F.get(words, start + offset) for offset in range(1, WINDOW_WORDS)]
        return F.shiftleft(F.xxhash64(first_word, *next_words), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        window = F.concat_ws(
            " ", *[F.get(words, start + offset) for offset in range(WINDOW_WORDS)]
        )
        return F.struct(window.alias("window"), start.alias("start"))

    candidates = _filter_to_duplicate_keys(
        F.transform(first_words, pack_window), lambda packed: F.shiftright(packed, 32)
    )
    return F.sort_array(
        _filter_to_duplicate_keys(
            F.transform(candidates, unpack_window), lambda x: x["window"]
        )["start"]
    )


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the values whose key occurs more than once. Values must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(F.get(sorted_values, i - 1)))
            | (key(x) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    disjoint_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(disjoint_lengths, F.lit(0), lambda acc, x: acc + x)
