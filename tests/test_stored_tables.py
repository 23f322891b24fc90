"""Test that writes to stored tables are atomic and idempotent."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tests.support import Crash, assert_same_rows, crash_before_commit, create_df
from tillwise.operators.merging import with_merge_action
from tillwise.sources.stored import AppendLog, KeyedTable

SCHEMA = "id int, value int"
INITIAL_ROWS = [(1, 1), (11, 2)]
STAGED_ROWS = [(11, None), (12, 3)]
MERGED_ROWS = [(1, 1), *STAGED_ROWS]


@pytest.fixture
def table(spark, folder):
    keyed_table = KeyedTable(spark, folder, SCHEMA, ["id"], expr("id div 10"))
    keyed_table.upsert(create_df(spark, SCHEMA, INITIAL_ROWS))
    return keyed_table


def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(spark, table):
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(create_df(spark, SCHEMA, STAGED_ROWS))
        assert_same_rows(table.read(), MERGED_ROWS)
    assert_same_rows(snapshot_df, INITIAL_ROWS)
    assert len(list(Path(table.path).glob("*/slice=0"))) == 1
    assert [path.rpartition("/")[2] for path in table.superseded_folders()] == [
        "slice=1"
    ] * 2


def test_merge_actions(spark):
    after_df = create_df(spark, SCHEMA, MERGED_ROWS)
    before_df = create_df(spark, SCHEMA, INITIAL_ROWS)
    actions_df = with_merge_action(
        after_df, before_df, ["id"], was_staged=col("id") > 10
    )
    assert_same_rows(
        actions_df, [(1, 1, "kept"), (11, None, "updated"), (12, 3, "inserted")]
    )


@pytest.mark.parametrize("staged", [[(5, 1), (5, 1)], [(None, 1)]])
def test_upsert_rejects_duplicate_and_null_keys(spark, table, staged):
    with pytest.raises(ValueError, match="repeated or null"):
        table.upsert(create_df(spark, SCHEMA, staged))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_uncommitted_upsert_does_not_affect_reads_or_next_upsert(spark, table):
    with crash_before_commit(), pytest.raises(Crash):
        table.upsert(create_df(spark, SCHEMA, [(1, 99), (99, 99)]))
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.upsert(create_df(spark, SCHEMA, STAGED_ROWS))
    assert_same_rows(table.read(), MERGED_ROWS)


def test_upsert_skips_replayed_batch_id_after_other_commits(spark, table):
    table.upsert(create_df(spark, SCHEMA, STAGED_ROWS[:1]), "z.a")
    table.upsert(create_df(spark, SCHEMA, STAGED_ROWS[1:]), "a")
    table.upsert(create_df(spark, SCHEMA, [(1, 99)]), "z.a")
    assert_same_rows(table.read(), MERGED_ROWS)


def test_read_uses_latest_commit_and_ignores_superseded_files(spark, table):
    for value in range(11):
        table.replace(create_df(spark, SCHEMA, [(11, value)]), batch=str(99 - value))
    for folder in table.superseded_folders():
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            file.write_bytes(b"")
    assert_same_rows(table.read(), [(1, 1), (11, 10)])


def test_load_preserves_existing_rows(spark, table):
    table.load(create_df(spark, SCHEMA, [(2, 5)]), "imported")
    assert_same_rows(table.read(), [*INITIAL_ROWS, (2, 5)])


def test_retried_batch_is_appended_exactly_once(spark, folder):
    log = AppendLog(spark, folder, SCHEMA)
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    assert log.append(df, "earlier") == 2
    with crash_before_commit(), pytest.raises(Crash):
        log.append(df, "run")
    assert (log.read().count(), log.read_batch("run").count()) == (2, 0)
    assert [log.append(df, "run") for _ in range(2)] == [2, 0]
    assert_same_rows(log.read(), INITIAL_ROWS * 2)


def test_plain_parquet_directory_is_read_only(spark, folder):
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    df.write.parquet(f"{folder}/plain")
    log = AppendLog(spark, f"{folder}/plain", SCHEMA)
    with pytest.raises(ValueError, match="ordinary files"):
        log.append(df, "run")
    assert_same_rows(log.read(), INITIAL_ROWS)


def test_read_raises_on_missing_path(spark, folder):
    with pytest.raises(FileNotFoundError):
        AppendLog(spark, f"{folder}/absent", SCHEMA).read()


def test_small_appends_are_compacted(spark, folder, monkeypatch):
    monkeypatch.setattr("tillwise.sources.stored._FOLD_AT", 5)
    log = AppendLog(spark, folder, SCHEMA)
    for i in range(12):
        log.append(create_df(spark, SCHEMA, [(i, 1)]), f"batch{i}")
    assert len({file.rpartition("/")[0] for file in log.read().inputFiles()}) < 6
    assert_same_rows(log.read(), [(i, 1) for i in range(12)])
    assert log.read_batch("batch2").collect() == [(2, 1)]
    assert log.append(create_df(spark, SCHEMA, INITIAL_ROWS), "batch2") == 0


def test_append_uses_next_commit_marker_after_concurrent_commit(spark, folder):
    class RacingAppendLog(AppendLog):
        def _mark_committed(self, commit, **contents):
            AppendLog(spark, folder, SCHEMA).append(
                create_df(spark, SCHEMA, STAGED_ROWS), "rival"
            )
            super()._mark_committed(commit, **contents)

    assert (
        RacingAppendLog(spark, folder, SCHEMA).append(
            create_df(spark, SCHEMA, INITIAL_ROWS), "mine"
        )
        == 2
    )
    assert_same_rows(
        AppendLog(spark, folder, SCHEMA).read(), INITIAL_ROWS + STAGED_ROWS
    )


def test_read_returns_latest_row_per_key_across_compaction(spark, table, monkeypatch):
    monkeypatch.setattr("tillwise.sources.stored._FOLD_AT", 5)
    for i in range(5):
        table.add(create_df(spark, SCHEMA, [(11, i), (13, i)]), f"batch{i}")
    table.add(create_df(spark, SCHEMA, STAGED_ROWS), "last")
    assert table.superseded_folders()
    assert_same_rows(table.read(), [*MERGED_ROWS, (13, 4)])
    assert_same_rows(table.read(slices=[0, 7]), INITIAL_ROWS[:1])
