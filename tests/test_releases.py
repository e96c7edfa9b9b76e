"""Tests for atomic table publishing and for staging intermediate results in the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cardsieve.errors import CardsieveError, ConcurrentWriteError, MissingTableError
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_database,
    create_scratch_dir,
    stage,
)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_is_not_visible_until_release_is_committed(spark, output):
    with output.publishing() as draft:
        draft.write("numbers", spark.range(2))
        with pytest.raises(MissingTableError, match="numbers"):
            output.read("numbers")
    assert ids(output.read("numbers")) == [0, 1]


def test_write_overwrites_and_append_adds_rows(spark, output):
    for start in (0, 5):
        with output.publishing() as draft:
            draft.write("replaced", spark.range(start, start + 1))
            draft.append("appended", spark.range(start, start + 1))
    reopened = Output(spark, output.path)
    assert ids(reopened.read("replaced")) == [5]
    assert ids(reopened.read("appended")) == [0, 5]
    assert reopened.obsolete_folders() == [
        output.location("replaced", output.releases()[0])
    ]


def test_compacted_table_has_one_directory_and_does_not_need_older_manifests(
    spark, output
):
    for start in range(3):
        with output.publishing() as draft:
            draft.append("numbers", spark.range(start, start + 1))
    assert output.compact_appended() == ["numbers"]
    assert (output.compact_appended(), len(output.obsolete_folders())) == ([], 3)

    for old_manifest in sorted(Path(output.path).glob("_releases/*.json"))[:-1]:
        old_manifest.write_text("unreadable")
    reopened = Output(spark, output.path)
    with reopened.publishing() as draft:
        draft.append("numbers", spark.range(3, 4))
    assert (ids(reopened.read("numbers")), len(reopened.parts("numbers"))) == (
        [0, 1, 2, 3],
        2,
    )


def test_failed_run_publishes_nothing_and_its_directory_becomes_obsolete(spark, output):
    with pytest.raises(InterruptedError), output.publishing() as draft:
        draft.write("numbers", spark.range(9))
        raise InterruptedError
    assert output.releases() == []
    assert output.obsolete_folders() == []
    orphaned_dirs = [str(directory) for directory in Path(output.path).iterdir()]

    with output.publishing() as draft:
        draft.write("numbers", spark.range(1))
    assert ids(output.read("numbers")) == [0]
    assert output.obsolete_folders() == orphaned_dirs


def test_concurrent_writer_that_commits_last_fails(spark, output):
    with pytest.raises(ConcurrentWriteError), output.publishing() as slow_draft:
        slow_draft.write("numbers", spark.range(9))
        with Output(spark, output.path).publishing() as fast_draft:
            fast_draft.write("numbers", spark.range(1))
    assert ids(output.read("numbers")) == [0]


def test_register_does_not_drop_managed_table(spark, output):
    with output.publishing() as draft:
        draft.write("numbers", spark.range(1))
    with scratch_database(spark) as database:
        spark.range(3).write.saveAsTable(f"{database}.numbers")
        with pytest.raises(CardsieveError, match="not an external table"):
            output.register(database, ["numbers"])
        assert ids(spark.table(f"{database}.numbers")) == [0, 1, 2]


def test_stage_writes_to_configured_checkpoint_directory(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert ids(staged_df) == [0, 1, 2]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file for file in staged_df.inputFiles()
    )


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(CardsieveError, match=CHECKPOINT_SETTING):
        create_scratch_dir(cluster_session, "numbers")
