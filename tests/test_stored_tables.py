from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from marketloom import StoredTable
from marketloom.operators.summaries import create_dataframe
from marketloom.sources import stored
from marketloom.sources.files import UniqueFolder
from marketloom.sources.layout import Layout
from marketloom.sources.workspace import resolve_output_folder, get_shared_folder
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, output_dir, "pairs")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, rows, "key string, value int")


def test_reading_missing_table_raises_file_not_found(table):
    assert not table.exists() and table.notes() == {}
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_are_snapshot_isolated(spark, output_dir, table, pairs):
    reader = StoredTable(spark, output_dir, "pairs")
    table.replace(pairs(("a", 1)), batch=1)
    snapshot_df = reader.read()
    table.replace(pairs(("b", 2)), source="second")
    assert collect_rows(snapshot_df) == [("a", 1)]
    assert collect_rows(reader.read()) == [("b", 2)]
    assert reader.notes() == {"source": "second"}
    assert len(table.unused_folders()) == 1


def test_failed_write_or_validation_rolls_back(table, pairs):
    def fail_validation(_):
        raise ValueError("does not add up")

    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="task failed"):
        table.replace(
            pairs(("b", 2))
            .repartition(2)
            .withColumn("value", raise_error("task failed").cast("int"))
        )
    with pytest.raises(ValueError, match="does not add up"):
        table.replace(pairs(("c", 3)), fail_validation)
    assert collect_rows(table.read()) == [("a", 1)]
    assert table.version() == 1 and table.unused_folders() == []


def test_orphan_files_are_ignored_but_not_deleted(table, pairs):
    table.replace(pairs(("a", 1)))
    orphan_dir = Path(table.location.path) / "v000002-killed"
    orphan_dir.mkdir()
    # Simulate files truncated by an interrupted write.
    (orphan_dir / "part-0.parquet").write_text("PAR1")
    (orphan_dir.parent / "_commits" / "000002.json.0.draft").write_text("{")
    assert collect_rows(table.read()) == [("a", 1)]
    assert collect_rows(table.replace(pairs(("b", 2))).read()) == [("b", 2)]
    assert str(orphan_dir) in table.unused_folders()


def test_crash_during_write_leaves_table_unchanged(table, pairs, monkeypatch):
    def crash_during_write(_, rows, path, across_files):
        Path(path, "_temporary").mkdir(parents=True)
        raise SystemExit

    table.replace(pairs(("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Layout, "write", crash_during_write)
        # Disable cleanup, since a killed job would not run it.
        patch.setattr(UniqueFolder, "discard", lambda _: None)
        table.replace(pairs(("b", 2)))
    assert collect_rows(table.read()) == [("a", 1)] and table.unused_folders() == []


def test_commit_file_size_stays_bounded_across_appends(table, pairs):
    for batch_id in range(100):
        table.append(pairs(("a", batch_id)), batch=batch_id)
    assert sorted(collect_rows(table.read(), "value")) == [
        (batch_id,) for batch_id in range(100)
    ]
    assert (
        max(
            commit.stat().st_size
            for commit in Path(table.location.path).glob("_commits/*.json")
        )
        < 1200
    )


def test_concurrent_write_conflict_rejects_second_commit(
    spark, output_dir, table, pairs
):
    def commit_concurrent_write(_):
        StoredTable(spark, output_dir, "pairs").replace(pairs(("first", 1)))
        return {}

    with pytest.raises(FileExistsError):
        table.replace(pairs(("second", 2)), commit_concurrent_write)
    assert collect_rows(table.read()) == [("first", 1)]


def test_appends_add_rows_and_merge_metadata(table, pairs):
    table.append(pairs(("a", 1)), owner="x", batch=0).append(pairs(("a", 1)), batch=1)
    assert collect_rows(table.read()) == [("a", 1)] * 2
    assert table.notes() == {"owner": "x", "batch": 1}


@pytest.mark.parametrize("patch_share, folders_rewritten", [(0.25, 3), (100, 2)])
def test_upserts_replace_all_rows_for_key_and_are_compacted(
    table, pairs, monkeypatch, patch_share, folders_rewritten
):
    monkeypatch.setattr(stored, "MAX_PATCH_SHARE", patch_share)
    monkeypatch.setattr(stored, "MAX_PATCHES", 2)
    table.replace(
        pairs(("a", 1), ("a", 1), ("kept", 2), ("kept", 2), (None, 3)), origin="staging"
    )
    table.upsert(pairs(("a", 4), (None, 5)), ["key"]).upsert(
        pairs(("a", 0), ("new", 6)), ["key"]
    )
    expected = [("a", 0), ("kept", 2), ("kept", 2), (None, 5), ("new", 6)]
    assert_same_rows(collect_rows(table.read()), expected)
    assert table.unused_folders() == []

    table.upsert(pairs(), ["key"])
    assert_same_rows(collect_rows(table.read()), expected)
    assert len(table.unused_folders()) == folders_rewritten and table.notes() == {
        "origin": "staging"
    }


def test_default_output_is_unique_subfolder_of_shared_folder(spark):
    first_dir = resolve_output_folder(spark, None)
    second_dir = resolve_output_folder(spark, None)
    assert first_dir != second_dir and first_dir.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]
