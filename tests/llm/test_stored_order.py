import pytest

from sluiceway.llm import stored_order
from sluiceway.llm.stored_order import with_sequence
from sluiceway.runtime import materialize
from tests.support import assert_rows


@pytest.mark.parametrize("max_files", [0, stored_order.MAX_BROADCAST_FILES])
def test_sequence_recovers_write_order(spark, monkeypatch, max_files):
    monkeypatch.setattr(stored_order, "MAX_BROADCAST_FILES", max_files)
    increasing_size_df = spark.range(0, 300, 1, 5).selectExpr(
        "id", "transform(sequence(0, id), n -> hash(id, n)) AS filler"
    )
    materialized_df = materialize(increasing_size_df)
    assert [row.id for row in materialized_df.collect()] != list(range(300))
    assert_rows(
        with_sequence(materialized_df).select("id", "sequence"),
        [(i, i) for i in range(300)],
    )


def test_preserves_columns_that_collide_with_internal_names(spark):
    column_names = ["_metadata", "row", "path", "place", "file", "start"]
    materialized_df = materialize(
        spark.range(1).selectExpr(
            *[f"'extra' AS {name}" for name in [*column_names, "sequence"]]
        )
    )
    assert with_sequence(materialized_df).first().asDict() == {
        **dict.fromkeys(column_names, "extra"),
        "sequence": 0,
    }


def test_empty_table_returns_no_rows(spark):
    assert with_sequence(materialize(spark.range(0))).collect() == []


def test_sequence_is_null_for_unmaterialized_rows(spark):
    assert_rows(with_sequence(spark.range(2)), [(0, None), (1, None)])
