"""Parquet tables that stay consistent and readable if a job fails at any point.

Spark's ``overwrite`` deletes the old files before the new ones exist, and its ``append`` picks up the
files that a killed job left in the same folder. Every write therefore goes to its own folder. A new
version gets a completion marker after the write, and readers use the latest complete version.

No stored row is ever deleted: ``superseded`` lists the folders that a retention job may remove once their
readers are done. Each table expects one writer at a time.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluiceway.operators.keyed import last_per_key, anti_join_on_keys
from sluiceway.operators.skew import lookup
from sluiceway.runtime import (
    estimated_bytes,
    input_bytes,
    create_literal_df,
    materialize,
    run_concurrently,
    union_all,
)
from sluiceway.schemas import (
    BOOLEAN,
    LONG,
    STRING,
    columns,
    conform_to_schema,
    select_fields,
)
from sluiceway.sources.buckets import (
    BUCKET_COL,
    bucket_count,
    build_bucket_filter,
    fits_one_bucket,
    assign_buckets,
)
from sluiceway.sources.folders import HadoopFolder

# Rebuild the key index once the unindexed rows exceed this fraction of the indexed rows.
MAX_UNINDEXED_SHARE = 1 / 16
# Fall back to a full scan when a lookup matches more files than this.
MAX_LISTED_FILES = 2_000
# Also use a full scan when the table has fewer bytes per lookup key than this: the index would cost more than it saves.
MIN_BYTES_PER_PROBE = 1_000

_COMPLETE = "_COMPLETE"
_ADOPTED = "_ADOPTED"
_SEAL = "_SEAL"
_INITIAL_VERSION_DIR = "version=0"


def _read_parquet(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], schema)
    return conform_to_schema(
        spark.read.schema(schema).options(**options).parquet(*paths), schema
    )


class Table:
    """A versioned table that supports appends, full replacement and, if it has a ``key``, patches and key lookups.

    ``version=N/base`` holds the base snapshot, and ``appends`` and ``patches`` hold the numbered changes
    since. A patch supersedes all earlier rows with the same keys. ``index`` maps keys to their data files.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str | None = None
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = schema
        self.key = key

    def read(self) -> DataFrame:
        """Return the current snapshot, unaffected by later writes. A table that was never written is empty."""
        version = self._current()
        return self._patched(self._stored(version), version)

    def read_near(self, lookup_keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in the single-column ``lookup_keys_df``.

        Large tables use the key index to prune files. If there are many keys relative to the table's size, all
        rows are returned. Otherwise the call may rebuild the index, so only the table's writer should call this.
        """
        version = self._current()
        stored_df = self._stored(version)
        table_bytes = input_bytes(stored_df)
        if (
            bucket_count(self.spark, table_bytes) > 1
            and lookup_keys_df.count() * MIN_BYTES_PER_PROBE <= table_bytes
        ):
            index_df, last_indexed_id = self._index(stored_df, version)
            matches_df = index_df.filter(build_bucket_filter(lookup_keys_df)).join(
                lookup_keys_df.toDF(self.key).distinct(), self.key, "left_semi"
            )
            files = [
                row[0]
                for row in matches_df.select("_file")
                .distinct()
                .limit(MAX_LISTED_FILES + 1)
                .collect()
            ]
            if len(files) <= MAX_LISTED_FILES:
                is_unindexed = F.col("append_id") > last_indexed_id
                stored_df = stored_df.filter(is_unindexed).union(
                    stored_df.filter(~is_unindexed & F.col("_file").isin(files))
                )
        return self._patched(stored_df, version)

    def append(
        self, df: DataFrame, before_commit: Callable[[], None] | None = None
    ) -> DataFrame:
        """Append rows and return them read back from storage. Empty input commits nothing."""
        commit_dir = self._commit(
            conform_to_schema(df, self.schema), "appends", before_commit
        )
        return _read_parquet(
            self.spark, self.schema, [self.folder / commit_dir] if commit_dir else []
        )

    def append_missing(self, df: DataFrame) -> DataFrame:
        """Append idempotently to a log table, skipping rows that match an existing row in every column."""
        return self.append(
            anti_join_on_keys(
                conform_to_schema(df, self.schema), self.read(), self.schema.names
            )
        )

    def patch(
        self,
        df: DataFrame,
        is_removal: Column | bool = False,
        before_commit: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Atomically upsert or delete rows by key, without rewriting any other row.

        ``df`` must have at most one row per key. Returns its rows read back from storage, including extra columns.
        """
        df = df.withColumns(
            {
                field.name: F.col(field.name).cast(field.dataType)
                for field in self.schema
            }
        )
        commit_dir = self._commit(
            df.withColumn("_is_removal", F.lit(is_removal)), "patches", before_commit
        )
        if commit_dir:
            self.folder.write_marker(f"{commit_dir}/{_COMPLETE}")
        return _read_parquet(
            self.spark, df.schema, [self.folder / commit_dir] if commit_dir else []
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from storage.

        ``partition_by`` may name columns outside the schema, which are stored and returned but excluded from
        later reads. ``verify`` receives the written rows before they become visible and can raise to abort the commit.
        """
        version = self._next()
        extra_fields = [
            df.schema[name] for name in partition_by if name not in self.schema.names
        ]
        base_path = self.folder / f"{version}/base"
        storage_schema = columns(self.schema, StructType(extra_fields))
        conform_to_schema(df, storage_schema).write.parquet(
            base_path, partitionBy=list(partition_by)
        )
        written_df = _read_parquet(self.spark, storage_schema, [base_path])
        if verify:
            verify(written_df)
        self.folder.write_marker(f"{version}/{_COMPLETE}")
        return written_df

    def read_seal(self) -> str | None:
        """Return the metadata stored by ``write_seal``, or None if there is none."""
        return self.folder.read_marker(_SEAL) if self.folder.has(_SEAL) else None

    def write_seal(self, metadata: str) -> None:
        """Store a short metadata string that persists across table versions."""
        self.folder.write_marker(_SEAL, metadata)

    def adopt(self, path: str) -> None:
        """Initialize a new table as a zero-copy clone of existing Parquet files.

        The source files are never modified. Does nothing if the table is already initialized.
        """
        if self._current() == _INITIAL_VERSION_DIR and not self.folder.has(
            _INITIAL_VERSION_DIR
        ):
            version = self._next()
            self.folder.write_marker(
                f"{version}/{_ADOPTED}", HadoopFolder(self.spark, path).absolute()
            )
            self.folder.write_marker(f"{version}/{_COMPLETE}")

    def superseded(self) -> list[str]:
        """Return the folders of all versions older than the current one."""
        current_version = self.folder.highest(f"version=*/{_COMPLETE}")
        all_versions = self.folder.numbered("version=*")
        return [
            self.folder / f"version={number}"
            for (number,) in all_versions
            if number < current_version
        ]

    def _stored(self, version: str) -> DataFrame:
        """Read the unpatched rows with their ``_file`` and ``append_id``, which is 0 for base rows."""
        read_schema = columns(self.schema, append_id=LONG)
        id_expr_by_dir = {f"{version}/base": "0L", f"{version}/appends": "append_id"}
        id_expr_by_path = {
            self.folder / subdir: id_expr
            for subdir, id_expr in id_expr_by_dir.items()
            if self.folder.has(subdir)
        }
        if self.folder.has(f"{version}/{_ADOPTED}"):
            id_expr_by_path[self.folder.read_marker(f"{version}/{_ADOPTED}")] = "0L"
        scans = [
            self.spark.read.schema(read_schema)
            .parquet(path)
            .select(
                *self.schema.names,
                F.expr(f"{id_expr} AS append_id"),
                F.expr("_metadata.file_name AS _file"),
            )
            for path, id_expr in id_expr_by_path.items()
        ]
        return (
            union_all(scans)
            if scans
            else create_literal_df(self.spark, [], columns(read_schema, _file=STRING))
        )

    def _patched(self, stored_df: DataFrame, version: str) -> DataFrame:
        patch_ids = (
            self.folder.numbered(f"{version}/patches/append_id=*/{_COMPLETE}")
            if self.key
            else []
        )
        if patch_ids:
            folder = self.folder / f"{version}/patches"
            schema = columns(self.schema, append_id=LONG, _is_removal=BOOLEAN)
            patches_df = _read_parquet(
                self.spark,
                schema,
                [f"{folder}/append_id={n}" for (n,) in patch_ids],
                basePath=folder,
            )
            combined_df = stored_df.drop("_file").union(
                patches_df.filter("NOT _is_removal").drop("_is_removal")
            )
            is_superseded = (F.col(self.key) == F.col("_key")) & (
                F.col("append_id") < F.col("_patch")
            )
            stored_df = combined_df.join(
                patches_df.select(self.key, "append_id").toDF("_key", "_patch"),
                is_superseded,
                "left_anti",
            )
        return stored_df.select(self.schema.names)

    def _index(self, stored_df: DataFrame, version: str) -> tuple[DataFrame, int]:
        """Return the bucketed key-to-file index, rebuilt if missing or stale, and the last ``append_id`` it covers."""
        index_id, last_indexed_id = max(
            self.folder.numbered(f"{version}/index=*/last=*/{_COMPLETE}"),
            default=(0, -1),
        )
        unindexed_count = stored_df.filter(F.col("append_id") > last_indexed_id).count()
        index_dir = f"{version}/index={index_id}/last={last_indexed_id}"
        if not index_id or unindexed_count > MAX_UNINDEXED_SHARE * int(
            self.folder.read_marker(f"{index_dir}/{_COMPLETE}") or 0
        ):
            last_indexed_id = self._last_change(version)
            keys_df = stored_df.select(self.key, "_file")
            index_dir = f"{version}/index={self.folder.highest(f'{version}/index=*') + 1}/last={last_indexed_id}"
            num_buckets = bucket_count(self.spark, estimated_bytes(keys_df))
            assign_buckets(keys_df, self.key, num_buckets).write.partitionBy(
                BUCKET_COL
            ).parquet(self.folder / index_dir)
            self.folder.write_marker(f"{index_dir}/{_COMPLETE}", str(stored_df.count()))
        schema = columns(
            select_fields(self.schema, self.key), _file=STRING, **{BUCKET_COL: LONG}
        )
        return (
            _read_parquet(self.spark, schema, [self.folder / index_dir]),
            last_indexed_id,
        )

    def _commit(
        self, df: DataFrame, change_type: str, before_commit: Callable[[], None] | None
    ) -> str | None:
        """Stage rows and commit them as the next numbered change. Return its folder, or None for empty input."""
        with self.folder.draft() as staging_dir:
            # Unlike an unpartitioned write, a partitioned write creates no data file for empty input.
            df.withColumn("part", F.lit(0)).write.partitionBy("part").parquet(
                self.folder / staging_dir
            )
            if not self.folder.has(f"{staging_dir}/part=0"):
                return None
            if before_commit:
                before_commit()
            version = self._current()
            commit_dir = (
                f"{version}/{change_type}/append_id={self._last_change(version) + 1}"
            )
            self.folder.rename(staging_dir, commit_dir)
            return commit_dir

    def _last_change(self, version: str) -> int:
        return max(
            self.folder.highest(f"{version}/{change_type}/append_id=*")
            for change_type in ("appends", "patches")
        )

    def _current(self) -> str:
        return f"version={self.folder.highest(f'version=*/{_COMPLETE}')}"

    def _next(self) -> str:
        return f"version={self.folder.highest('version=*') + 1}"


class BatchTable:
    """A table of numbered batches, where reloading a batch replaces its previous load."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, batch_column: str
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schema = schema
        self.batch_column = batch_column

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order, including empty batches."""
        return list(self._latest_loads())

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        latest_loads = self._latest_loads()
        selected_batches = (
            latest_loads
            if batches is None
            else [batch for batch in batches if batch in latest_loads]
        )
        return self._read_loads(
            [
                self._load_folder(batch, latest_loads[batch])
                for batch in selected_batches
            ]
        )

    def put(
        self, df: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one batch and return it read back from storage."""
        load_dir = self._load_folder(batch, self.folder.highest("load=*") + 1)
        output_df = conform_to_schema(
            df.withColumn(self.batch_column, F.lit(batch)), self.schema
        ).drop(self.batch_column)
        output_df.write.partitionBy(list(partition_by)).parquet(self.folder / load_dir)
        self.folder.write_marker(f"{load_dir}/{_COMPLETE}")
        return self._read_loads([load_dir])

    def superseded(self, obsolete_batches: Collection[int] = ()) -> list[str]:
        """Return the folders of superseded loads and of all loads of ``obsolete_batches``."""
        latest_loads = self._latest_loads()
        return [
            self.folder / self._load_folder(batch, load)
            for load, batch in self.folder.numbered(self._load_folder("*", "*"))
            if load < latest_loads.get(batch, 0) or batch in obsolete_batches
        ]

    def _read_loads(self, folders: Sequence[str]) -> DataFrame:
        return _read_parquet(
            self.spark,
            self.schema,
            [self.folder / name for name in folders],
            basePath=self.folder.path,
        )

    def _load_folder(self, batch: int | str, load: int | str) -> str:
        return f"load={load}/{self.batch_column}={batch}"

    def _latest_loads(self) -> dict[int, int]:
        committed_loads = self.folder.numbered(
            f"{self._load_folder('*', '*')}/{_COMPLETE}"
        )
        return dict(sorted((batch, load) for load, batch in committed_loads))


class RunTableGroup:
    """Tables that are loaded together, any number of runs at a time, and committed atomically by one marker.

    ``listing`` names the manifest table, with one row per ``run_id`` in a load. The load replaces those runs' data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType],
        listing: str,
    ):
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.schemas = schemas
        self.listing = listing

    def put(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write one load and return its tables read back from storage. Omitted tables have no rows in this load."""
        last_load_id = max(
            self.folder.highest(f"{name}/load=*") for name in self.schemas
        )
        load_dir = f"load={last_load_id + 1}"

        def write_table(name: str) -> DataFrame:
            conform_to_schema(tables[name], self.schemas[name]).write.parquet(
                self.folder / f"{name}/{load_dir}"
            )
            return _read_parquet(
                self.spark, self.schemas[name], [self.folder / f"{name}/{load_dir}"]
            )

        written_dfs = run_concurrently(
            self.spark, *[partial(write_table, name) for name in tables]
        )
        self.folder.write_marker(f"{self.listing}/{load_dir}/{_COMPLETE}")
        return dict(zip(tables, written_dfs, strict=True))

    def read(self, name: str) -> DataFrame:
        """Read one table, keeping only the latest load of each run."""
        df = self._all_loads(name)
        if len(self._complete()) > 1:
            df = lookup(
                df,
                self._latest_loads(),
                ["run_id", "load"],
                "left_semi",
                self.schemas[name].names,
            )
        return df.select(self.schemas[name].names)

    def superseded(self) -> list[str]:
        """Return the folders of loads whose runs have all been reloaded."""
        active_loads = {
            row.load for row in self._latest_loads().select("load").distinct().collect()
        }
        return [
            path
            for name in self.schemas
            for path in self._paths(name, self._complete() - active_loads)
        ]

    def _latest_loads(self) -> DataFrame:
        return (
            self._all_loads(self.listing)
            .groupBy("run_id")
            .agg(F.max("load").alias("load"))
        )

    def _all_loads(self, name: str) -> DataFrame:
        schema = columns(self.schemas[name], load=LONG)
        return _read_parquet(
            self.spark,
            schema,
            self._paths(name, self._complete()),
            basePath=self.folder / name,
        )

    def _paths(self, name: str, loads: Collection[int]) -> list[str]:
        return [
            self.folder / f"{name}/load={n}"
            for (n,) in self.folder.numbered(f"{name}/load=*")
            if n in loads
        ]

    def _complete(self) -> set[int]:
        return {
            load
            for (load,) in self.folder.numbered(f"{self.listing}/load=*/{_COMPLETE}")
        }


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts with ascending revision numbers.

    An upsert writes only the changed rows, which readers merge with the latest full snapshot. The first
    upsert in every ``REVISIONS_PER_COPY`` revisions compacts the table into a new snapshot, so reads don't
    slow down over time. Snapshots are bucketed by ``clustered_by`` (the first key column by default), whose
    value must never change for a given key.
    """

    REVISIONS_PER_COPY = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        clustered_by: str | None = None,
    ):
        self.keys = list(keys)
        self._clustered_by = clustered_by or keys[0]
        storage_schema = columns(
            schema, changed_in=LONG, revision=LONG, **{BUCKET_COL: LONG}
        )
        self._revisions = BatchTable(spark, path, storage_schema, "revision")

    def last_revision(self) -> int:
        """Return the latest committed revision number, or -1 if there is none."""
        return max(self._revisions.batches(), default=-1)

    def read(self) -> DataFrame:
        """Return the current rows. ``changed_in`` is the revision that last changed each row."""
        return self._combine(self._revisions.batches())

    def read_near(self, lookup_keys_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows for the given ``clustered_by`` values, using bucket pruning."""
        revisions = self._revisions.batches()
        if fits_one_bucket(self._revisions.read(self._live(revisions)[:1])):
            return self._combine(revisions)
        return self._combine(
            revisions, build_bucket_filter(lookup_keys_df.select(self._clustered_by))
        )

    def changes(self, revision: int) -> DataFrame:
        """Return the rows changed in the given revision."""
        return (
            self._revisions.read([revision])
            .filter(F.col("changed_in") == revision)
            .drop("revision", BUCKET_COL)
        )

    def upsert(self, df: DataFrame, revision: int) -> None:
        """Insert or replace rows, at most one per key. Rerunning the latest revision replaces it."""
        revisions = self._revisions.batches()
        if revision < max(revisions, default=0):
            raise ValueError(f"revision {revision} is older than the table")
        prior_revisions = [number for number in revisions if number < revision]
        df = df.withColumn("changed_in", F.lit(revision))
        is_snapshot = not prior_revisions or self._copy_of(
            prior_revisions[-1]
        ) != self._copy_of(revision)
        if prior_revisions and is_snapshot:
            df = materialize(df)
            unchanged_df = anti_join_on_keys(
                self._combine(prior_revisions), df, self.keys
            )
            df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        num_buckets = (
            bucket_count(df.sparkSession, input_bytes(df)) if is_snapshot else 1
        )
        self._revisions.put(
            assign_buckets(df, self._clustered_by, num_buckets), revision, [BUCKET_COL]
        )

    def superseded(self) -> list[str]:
        """Return the folders of revisions older than the latest snapshot and of upserts replaced by a rerun."""
        revisions = self._revisions.batches()
        return self._revisions.superseded(set(revisions) - set(self._live(revisions)))

    def _live(self, revisions: Sequence[int]) -> list[int]:
        """Return the revision of the latest snapshot and all later revisions."""
        return [
            number
            for number in revisions
            if self._copy_of(number) == self._copy_of(revisions[-1])
        ]

    def _copy_of(self, revision: int) -> int:
        return revision // self.REVISIONS_PER_COPY

    def _combine(
        self, revisions: Sequence[int], snapshot_filter: Column | str = "true"
    ) -> DataFrame:
        active_revisions = self._live(revisions)
        df = self._revisions.read(active_revisions[:1]).filter(snapshot_filter)
        if len(active_revisions) > 1:
            changes_df = self._revisions.read(active_revisions[1:])
            latest_df = (
                changes_df
                if len(active_revisions) == 2
                else last_per_key(changes_df, self.keys, ["revision"])
            )
            df = anti_join_on_keys(df, changes_df, self.keys).unionByName(latest_df)
        return df.drop("revision", BUCKET_COL)
