"""Reports that run each operator on a source folder as ``(spark, source)``, hashing long outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.bpe import Tokenizer, Vocabulary
from sluiceway.llm.curriculum import schedule_round_robin, plan_mix
from sluiceway.llm.examples import is_held_out
from sluiceway.llm.expressions import text_or_empty
from sluiceway.llm.neighbours import VectorIndex
from sluiceway.llm.quality_rules import apply_quality_rules, learn_quality_rules
from sluiceway.llm.quality_vote import fit_quality_model, score_quality
from sluiceway.llm.repeat_dedup import remove_repeats
from sluiceway.llm.secret_scan import find_secrets
from sluiceway.llm.sharding import assign_shards
from sluiceway.llm.simhash import near_duplicate_groups
from sluiceway.llm.substring_dedup import remove_seen_passages
from sluiceway.llm.tables import read_documents, read_embeddings, read_quality_labels

MIN_QUALITY_SCORE = 0.3
SHARDS = 8
QUERY_ID_MODULUS = 20
# Sources start with equal weights and diverge during training, for overall weights of 1, 2 and 3.
SCHEDULES = ((1.5, 0.5), (1.5, 2.5), (1.5, 4.5))


def token_round_trip(
    spark: SparkSession, source: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded text."""
    tokenizer = Tokenizer(spark, Vocabulary.from_file(vocabulary_file))
    round_trips = read_documents(spark, source).select(
        "doc_id", tokenizer.round_trip("text", packed=True).alias("trip")
    )
    return round_trips.selectExpr(
        "doc_id",
        "length(trip.token_ids) DIV 4 AS n_tokens",
        "sha2(trip.token_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the pattern-matched spans, and all spans."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_documents(spark, source)).select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret["kind"] != "random")
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_kind("random"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, source)
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_documents(spark, source)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_quality_labels(spark, source))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    plan = plan_mix(read_documents(spark, source), schedule_round_robin(*SCHEDULES))
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality by a vote of its labelled neighbours, and flag held-out documents."""
    docs = read_documents(spark, source)
    scored = score_quality(
        docs, fit_quality_model(docs, read_quality_labels(spark, source))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def without_seen_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing passages of 20 or more words that occur earlier in the corpus."""
    deduplicated = remove_seen_passages(read_documents(spark, source))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    docs = read_documents(spark, source).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing substrings of 200 or more bytes that repeat anywhere in the corpus."""
    return remove_repeats(read_documents(spark, source)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(read_documents(spark, source))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
