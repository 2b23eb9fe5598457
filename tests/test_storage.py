"""Tests for catalog tables, scratch directories, runtime helpers and constraints."""

from __future__ import annotations

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F
from runsheet.operators.constraints import ConstraintViolation, require_unique
from runsheet.runtime import IterationCheckpointer, ScratchDir, run_concurrently
from runsheet.schema import BIGINT, columns
from runsheet.session import session_defaults
from runsheet.sources.catalog import LoadPartitionedTable, Namespace, Table
from runsheet.sources.filesystem import Folder, OwnedFolder
from runsheet.warehouse.layout import with_shared_load
from tests.builders import make_df, table, values
from tests.comparison import assert_same_rows

ID_SCHEMA = columns(id=BIGINT)


def create_failing_df(spark):
    value = F.when(F.col("id") == 7, F.raise_error("lost")).otherwise(F.col("id"))
    return spark.range(8).select(value.alias("id"))


def test_failed_replace_leaves_table_unchanged(spark):
    namespace = Namespace.temporary(spark)
    numbers_table = Table(namespace, "numbers", ID_SCHEMA)
    numbers_table.append(spark.range(2))
    numbers_table.replace(numbers_table.read().withColumn("id", F.col("id") + 10))
    numbers_table.append(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        numbers_table.replace(create_failing_df(spark))
    assert values(numbers_table.read(), "id") == [0, 10, 11]

    fresh_namespace = Namespace(f"{namespace.name}_again", namespace.folder)
    assert values(Table(fresh_namespace, "numbers", ID_SCHEMA).read(), "id") == [
        0,
        10,
        11,
    ]


def test_load_partitions_are_replaced_and_removed_independently(spark):
    numbers_table = LoadPartitionedTable(
        Namespace.temporary(spark), "numbers", ID_SCHEMA
    )
    numbers_table.write(
        make_df(spark, "id bigint, etl_load string", [(1, "a"), (2, "b"), (3, "c")])
    )
    numbers_table.write(with_shared_load(spark.range(9, 10), "a"), replacing=["a", "b"])
    with pytest.raises(Exception, match="lost"):
        numbers_table.write(
            with_shared_load(create_failing_df(spark), "c"), replacing=["c"]
        )
    assert_same_rows(numbers_table.read(), [(9, "a"), (3, "c")])
    numbers_table.remove(["c", "never"])
    assert numbers_table.loads() == {"a"}


def test_draft_is_not_visible_to_readers_until_published(spark):
    namespace = Namespace.temporary(spark)
    numbers_table = LoadPartitionedTable(namespace, "numbers", ID_SCHEMA)
    df = make_df(
        spark, "id bigint, etl_load string, note string", [(1, "a", "x"), (2, "b", "y")]
    )
    draft = numbers_table.draft(df, notes=["note"])
    assert values(draft.read(["b"]), "note") == ["y"]
    reopened_table = LoadPartitionedTable(
        Namespace(f"{namespace.name}_again", namespace.folder), "numbers", ID_SCHEMA
    )
    assert numbers_table.read().isEmpty() and reopened_table.read().isEmpty()

    draft.discard(["b"])
    numbers_table.publish(draft)
    assert_same_rows(numbers_table.read(), [(1, "a")])


def test_remove_deletes_current_run_files_and_soft_deletes_earlier_run_files(
    spark, tmp_path, start_new_run
):
    def open_table(run_id):
        return LoadPartitionedTable(
            Namespace(f"removal_{run_id}", Folder(spark, str(tmp_path))),
            "numbers",
            ID_SCHEMA,
        )

    df = make_df(spark, "id bigint, etl_load string", [(1, "old"), (2, "kept")])
    open_table(1).write(df)
    start_new_run()
    open_table(2).write(with_shared_load(spark.range(1), "new"))
    numbers_table = open_table(2)
    numbers_table.remove(["old", "new"])

    partitions_on_disk = {path.parent.name for path in tmp_path.rglob("*.parquet")}
    assert partitions_on_disk == {"etl_load=old", "etl_load=kept"}
    assert_same_rows(numbers_table.read(), [(2, "kept")])
    assert_same_rows(open_table(3).read(), [(2, "kept")])
    [retired_dir] = numbers_table.retired()
    assert retired_dir.path.endswith("numbers/v0/etl_load=old")


def test_table_recreated_at_same_path_keeps_new_files(spark, tmp_path):
    for run_id in range(2):
        folder = Folder(spark, str(tmp_path / "tables"))
        numbers_table = LoadPartitionedTable(
            Namespace(f"afresh_{run_id}", folder), "numbers", ID_SCHEMA
        )
        numbers_table.write(with_shared_load(spark.range(run_id, run_id + 1), "a"))
        assert values(numbers_table.read(), "id") == [run_id]
        (tmp_path / "tables").rename(tmp_path / f"archived_{run_id}")


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.keep(spark.range(3))
    first_files = first_df.inputFiles()
    assert values(checkpointer.keep(first_df.filter("id > 0")), "id") == [1, 2]
    assert not any(Folder(spark, path).exists() for path in first_files)


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        OwnedFolder(Folder(spark, str(tmp_path)), "theirs")


@pytest.mark.parametrize("name", ["batch-1", "a/b", "it's", ""])
def test_rejects_unsafe_load_names(spark, name):
    with pytest.raises(ValueError):
        with_shared_load(spark.range(1), name)


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_itself(spark):
    other_scratch = ScratchDir(spark)
    with ScratchDir(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch.path
    assert other_scratch.exists() and not scratch.exists()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(Exception, match="lost"):
        run_concurrently(
            spark, [spark.range(3).count, create_failing_df(spark).collect]
        )


def test_overlapping_session_defaults_apply_until_last_context_exits(spark):
    settings = {"spark.some.option": "on", "spark.sql.shuffle.partitions": "1"}
    with ExitStack() as stack:
        with session_defaults(spark, settings):
            stack.enter_context(session_defaults(spark, settings))
        assert [spark.conf.get(key) for key in settings] == ["on", "8"]
    assert [spark.conf.get(key, None) for key in settings] == [None, "8"]


def test_unique_constraint_treats_nulls_as_duplicates(spark):
    df = make_df(spark, "id int, name string", [(1, None), (2, None)])
    assert require_unique(df, "names", ["id"]) == 2
    with pytest.raises(ConstraintViolation):
        require_unique(df, "names", ["id"], ["name"])


def with_batch_id(df, batch_size):
    return df.withColumn("etl_batch_id", F.floor(F.col("id") / batch_size))
