"""Recover the row order of a sorted table after it has been written to storage.

Spark writes sorted rows to files whose names follow the sort order, but reads the files back largest first.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.ordered import OrderedRows
from sluiceway.runtime import materialize, release

# Above this file count, the per-file offsets (16 bytes each) use a shuffle join instead of a broadcast join.
MAX_BROADCAST_FILES = 1_000_000


def with_sequence(rows: DataFrame) -> DataFrame:
    """Add ``sequence``, a zero-based row number ordered by Parquet file path and row index within the file.

    Only the per-file row counts are sorted, not the rows themselves. The column is null for non-Parquet sources.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed_df = rows.select(
            F.struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF("row", "path", "place")
    except AnalysisException:
        return rows.withColumn("sequence", F.lit(None).cast("long"))
    file_counts_df = materialize(
        indexed_df.groupBy("path").agg((F.max("place") + 1).alias("rows"))
    )
    end_offsets_df = (
        OrderedRows(file_counts_df, [], ["path"])
        .add(totals={"end": F.col("rows")})
        .rows
    )
    start_offsets_df = materialize(
        end_offsets_df.selectExpr("xxhash64(path) AS file", "end - rows AS start")
    )
    release(file_counts_df)
    lookup_df = (
        F.broadcast(start_offsets_df)
        if start_offsets_df.count() <= MAX_BROADCAST_FILES
        else start_offsets_df
    )
    joined_df = indexed_df.join(lookup_df, F.xxhash64("path") == F.col("file"), "left")
    return joined_df.select(
        F.col("row").withField("sequence", F.expr("start + place")).alias("row")
    ).select("row.*")
