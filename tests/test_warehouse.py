from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from hirelake.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.compare import rows_of


def test_multi_table_transaction_is_atomic(spark, warehouse):
    with warehouse.transaction() as draft:
        draft.write(replace={"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 5).isNull())
    with pytest.raises(PySparkException), warehouse.transaction() as draft:
        draft.write(replace={"a": spark.range(7), "b": failing_df})
    assert [warehouse.read(name).count() for name in "ab"] == [1, 2]


def test_overwriting_table_from_itself_preserves_earlier_snapshots(spark, warehouse):
    with warehouse.transaction() as draft:
        draft.replace("a", spark.range(2))
    original_df = warehouse.read("a")
    with warehouse.transaction() as draft:
        draft.replace("a", draft.read("a").selectExpr("id + 10 AS id"))
    assert rows_of(warehouse.read("a")) == [(10,), (11,)]
    assert (
        rows_of(original_df) == rows_of(warehouse.snapshot(1).read("a")) == [(0,), (1,)]
    )


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, warehouse):
    with warehouse.transaction() as draft:
        draft.append("a", spark.sql("SELECT 1 AS x, 'one' AS y"))
        draft.append("a", spark.sql("SELECT 'two' AS y, 2 AS x"))
        with pytest.raises(ValueError, match="has the columns"):
            draft.append("a", spark.sql("SELECT 3.0 AS x, 'three' AS y"))
    assert rows_of(warehouse.read("a")) == [(1, "one"), (2, "two")]


def test_second_concurrent_writer_fails_to_commit(warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    warehouse.publish(first)
    with pytest.raises(FileExistsError):
        warehouse.publish(second)


def test_snapshot_defaults_to_latest_version(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("a")
    for number in range(12):
        with warehouse.transaction() as draft:
            draft.notes["number"] = number
    assert (warehouse.snapshot().version, warehouse.snapshot().notes) == (
        12,
        {"number": 11},
    )


def test_unused_folders_lists_expired_versions_and_failed_writes(spark, warehouse):
    assert warehouse.unused_folders() == []
    failed_draft, parts = warehouse.draft(), []
    failed_draft.replace("a", spark.range(1))
    for _ in range(3):
        with warehouse.transaction() as draft:
            draft.write(replace={"a": spark.range(1)}, append={"b": spark.range(1)})
        parts += draft.parts("a")
    active_draft = warehouse.draft()
    active_draft.replace("a", spark.range(1))
    expected = [
        f"file:{warehouse.folder}/{part}"
        for part in (*failed_draft.parts("a"), parts[0])
    ]
    assert warehouse.unused_folders(keep_versions=2) == sorted(expected)


def test_scratch_scope_removes_only_its_own_directories(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        materialize(spark.range(3), "inside")
        assert list(checkpoint_dir.glob("inside-*"))
    assert not list(checkpoint_dir.glob("inside-*"))
    assert unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")
