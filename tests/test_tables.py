"""Test versioned table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martwright.session import create_local_dataframe, run_concurrently
from martwright.sources import files
from martwright.sources.scratch import create_scratch_folder, scratch_scope
from martwright.sources.table import Table
from martwright.sources.views import create_view
from tests.comparing import assert_rows
from tests.faults import stopped_at_commit

INITIAL_ROWS = [("a", 1), ("b", 2), ("c", None)]


def create_monthly_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id string, month long")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, f"{tmp_path}/with space", "month")
    assert not table.exists()
    table.replace(create_monthly_df(spark, *INITIAL_ROWS), {"note": "first"})
    return table


def test_replace_partitions_overwrites_or_clears_listed_partitions(spark, table):
    before_df = table.read()
    table.replace_partitions(create_monthly_df(spark, ("d", 2)), [2, None])
    assert_rows(table.read(), [("a", 1), ("d", 2)])
    assert_rows(before_df, INITIAL_ROWS)
    assert table.properties() == {"note": "first"}


def test_interrupted_write_leaves_table_unchanged(spark, table):
    with stopped_at_commit(table.path):
        table.replace(create_monthly_df(spark, ("z", 9)), {"note": "second"})
    assert_rows(table.read(), INITIAL_ROWS)
    assert table.properties() == {"note": "first"}
    assert [Path(folder).name for folder in table.unused_folders()] == ["month=9"]


def test_table_remains_usable_after_deleting_unused_files(spark, table):
    table.replace(create_monthly_df(spark, ("d", 2)))
    commit_file, *folders = map(Path, table.unused_folders())
    assert commit_file.name == "00000001.json" and len(folders) == 3
    for file in [
        commit_file,
        *(file for folder in folders for file in folder.iterdir()),
    ]:
        file.unlink()
    table.append(create_monthly_df(spark, ("e", 3)))
    assert table.version() == 3
    assert_rows(table.read(), [("d", 2), ("e", 3)])


def test_table_can_be_overwritten_from_itself_and_restored(table):
    table.replace(table.read().filter("month > 5"))
    assert table.exists() and table.read().isEmpty()
    table.restore(1)
    assert_rows(table.read(), INITIAL_ROWS)


def test_compaction_merges_fragmented_partitions_but_skips_the_active_one(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), "month")
    for row_id in "ab":
        table.append(
            create_monthly_df(spark, (row_id, 1), (row_id, 2)), {"last": row_id}
        )
    table.compact(min_folders=2)
    assert sorted(Path(folder).name for folder in table.folders()) == [
        "month=1",
        "month=2",
        "month=2",
    ]
    assert_rows(table.read(), [("a", 1), ("a", 2), ("b", 1), ("b", 2)])
    assert table.properties() == {"last": "b"}


def test_view_is_pinned_to_snapshot_until_recreated(spark, table):
    create_view("default.monthly", table, table.read().schema)
    table.replace(create_monthly_df(spark))
    assert_rows(spark.table("default.monthly"), INITIAL_ROWS)
    create_view("default.monthly", table, table.read().schema)
    assert_rows(spark.table("default.monthly"), [])


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="differs from the columns"):
        table.append(create_local_dataframe(spark, [(1, 1)], "id long, month long"))


def test_second_writer_cannot_overwrite_a_commit(spark, table):
    with pytest.raises(FileExistsError):
        files.publish_text(spark, f"{table.path}/_commits/00000001.json", "{}")
    assert table.version() == 1


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        inner_folders = [
            create_scratch_folder(spark),
            *run_concurrently(
                spark, lambda _: create_scratch_folder(spark), "ab"
            ).values(),
        ]
        assert all(files.exists(spark, folder) for folder in inner_folders)
    assert files.exists(spark, outer_folder) and not any(
        files.exists(spark, folder) for folder in inner_folders
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
