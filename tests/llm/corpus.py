"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan, sample_folder

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  leading and trailing \n",
    "no\xa0break spaces\x1c\x85stay inside",
    "\ufeffÉtÉ İstanbul straße 😀 👨‍👩‍👧 日本語 ١٢٣",
    "nul\x00byte and\r\nline\n\nends\n",
]

# Names that the operators use for their own intermediate and output columns.
CLASHING_NAMES = [
    *"doc owner key row draw group offset size score secrets counts runs spans words rule kept".split(),
    *"shard slot position positions epoch target fingerprint token_ids copy _block _carried_0 Start a.b".split(),
]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate pseudo-word text in which no long passage repeats by chance."""
    rng = random.Random(str(seed))
    syllables = (
        "an ber co dé en fu gi ha in jo ka lu me no or pa qui re sa ti un vo".split()
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text[, source])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows],
    )


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    return make_df(spark, "doc_id long, label int", list(enumerate(labels)))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(sample_folder(scale), f"{table}.parquet")).to_pylist()


def load_sample_texts(scale: str = "sf0.01") -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in load_sample_rows("documents", scale)
        )
    )


def held_out_labels(scale: str = "sf0.01") -> dict[int, int]:
    labels = load_sample_rows("labels", scale)
    return {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect the columns sorted by ``doc_id``, as scalars for a single column and tuples otherwise."""
    rows = [
        row[1:]
        for row in sorted(
            df.select("doc_id", *columns).collect(), key=lambda row: row[0]
        )
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def uses_python_worker(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
