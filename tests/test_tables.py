import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sluiceway.schemas import LONG, STRING, columns
from sluiceway.sources.tables import BatchTable, KeyedTable, Table
from tests.support import assert_rows, list_parquet_files, make_df

SCHEMA = columns(number=LONG, name=STRING)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, "number")


@pytest.fixture
def crashing_rows(spark):
    return spark.range(4).selectExpr(
        "id AS number", "IF(id = 3, raise_error('stop'), 'x') AS name"
    )


def test_unwritten_table_is_empty(table):
    assert (table.read().count(), table.read().schema) == (0, SCHEMA)


def test_append_returns_only_new_rows(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    assert_rows(table.append(rows((2, None))), [(2, None)])
    assert_rows(table.read(), [(1, "a"), (2, None)])
    assert_rows(snapshot_df, [(1, "a")])


def test_empty_append_or_patch_leaves_no_new_files(table, rows, tmp_path):
    table.append(rows((1, "a")))
    paths_before = set(tmp_path.rglob("*"))
    assert table.append(rows()).isEmpty() and table.patch(rows()).isEmpty()
    assert set(tmp_path.rglob("*")) == paths_before


def test_patch_supersedes_only_earlier_rows_with_matching_keys(
    table, rows, crashing_rows
):
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    table.patch(rows((1, "A"), (2, None), (4, "d")), is_removal=F.isnull("name"))
    with pytest.raises(SparkRuntimeException):
        table.patch(crashing_rows)
    assert_rows(table.read(), [(1, "A"), (3, "c"), (4, "d")])
    table.append(rows((2, "back")))
    table.patch(rows((4, "D")))
    assert_rows(table.read(), [(1, "A"), (2, "back"), (3, "c"), (4, "D")])


def test_append_missing_skips_equal_rows_even_with_nulls(table, rows):
    table.append(rows((1, None)))
    assert_rows(table.append_missing(rows((1, None), (1, "a"))), [(1, "a")])


def test_replace_accepts_rows_derived_from_same_table(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", F.upper("name")))
    table.append(rows((2, "b")))
    assert_rows(table.read(), [(1, "A"), (2, "b")])
    assert_rows(snapshot_df, [(1, "a")])


def test_replace_keeps_existing_rows_when_write_or_verification_fails(
    table, rows, crashing_rows
):
    def fail_verification(_):
        raise ValueError("no")

    table.replace(rows((1, "a")))
    with pytest.raises(SparkRuntimeException):
        table.replace(crashing_rows)
    with pytest.raises(ValueError, match="no"):
        table.replace(rows((2, "b")), verify=fail_verification)
    assert_rows(table.read(), [(1, "a")])
    assert table.superseded() == []
    assert_rows(table.replace(rows((3, "c"))), table.read())
    assert [Path(folder).name for folder in table.superseded()] == [
        "version=1",
        "version=2",
        "version=3",
    ]


def test_adopted_files_stay_registered_and_unmodified(spark, table, rows, tmp_path):
    rows((1, "a")).write.parquet(str(tmp_path / "old"))
    files = list_parquet_files(tmp_path / "old")
    table.adopt(str(tmp_path / "old"))
    table.append(rows((2, "b")))
    table.adopt(str(tmp_path / "elsewhere"))
    assert_rows(Table(spark, table.folder.path, SCHEMA).read(), [(1, "a"), (2, "b")])
    table.replace(rows())
    assert list_parquet_files(tmp_path / "old") == files


def test_read_raises_when_adopted_files_are_missing(table, tmp_path):
    table.adopt(str(tmp_path / "gone"))
    with pytest.raises(AnalysisException):
        table.read()


def test_put_atomically_overwrites_only_target_batch(
    spark, tmp_path, rows, crashing_rows
):
    batch_table = BatchTable(spark, str(tmp_path), SCHEMA, "number")
    for batch_id, names in [(-1, "a"), (2, "b"), (3, "c"), (2, "B"), (3, "")]:
        batch_table.put(rows(*[(batch_id, name) for name in names]), batch_id)
    with pytest.raises(SparkRuntimeException):
        batch_table.put(crashing_rows, -1)
    assert_rows(batch_table.read(), [(-1, "a"), (2, "B")])
    assert_rows(batch_table.put(rows((0, "A")), -1), batch_table.read([-1, 9]))
    assert batch_table.batches() == [-1, 2, 3]


@pytest.mark.parametrize("kind", [Table, BatchTable])
def test_files_from_interrupted_write_never_become_visible(
    spark, tmp_path, rows, monkeypatch, kind
):
    table = (
        Table(spark, str(tmp_path), SCHEMA)
        if kind is Table
        else BatchTable(spark, str(tmp_path), SCHEMA, "number")
    )
    write = table.append if kind is Table else partial(table.put, batch=1)
    original_parquet = DataFrameWriter.parquet

    def fail_after_task_commit(writer, path):
        """Simulate a killed job by leaving task output that any later job commit to this path would pick up."""
        original_parquet(writer, f"{path}/_temporary/0/task_202603030000_0001_m_000000")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "parquet", fail_after_task_commit)
        write(rows((1, "a")))
    assert table.read().isEmpty()
    write(rows((1, "a")))
    assert_rows(table.read(), [(1, "a")])


def test_upserts_match_dict_semantics_across_full_snapshots(spark, tmp_path, rows):
    keyed_table, expected = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"]), {}
    upserts = [
        (3, "ab"),
        (4, ["b", None]),
        (4, ["b", None]),
        (9, [None]),
        (32, "c"),
        (32, "c"),
        (33, "a"),
    ]
    for revision, names in upserts:
        keyed_table.upsert(rows(*[(revision, name) for name in names]), revision)
        expected |= dict.fromkeys(names, revision)
        assert_rows(
            keyed_table.read(),
            [(number, name, number) for name, number in expected.items()],
        )
        assert keyed_table.changes(revision).count() == len(names)

    assert {Path(path).parents[1].name for path in keyed_table.read().inputFiles()} == {
        "revision=32",
        "revision=33",
    }
    superseded = [re.findall(r"=(\d+)", folder) for folder in keyed_table.superseded()]
    assert superseded == [["1", "3"], ["2", "4"], ["3", "4"], ["4", "9"], ["5", "32"]]
    with pytest.raises(ValueError, match="older"):
        keyed_table.upsert(rows(), 9)
