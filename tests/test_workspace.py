"""Test that intermediate results are written to the shared directory and are stable when tasks are rerun."""

from types import SimpleNamespace

import pytest

from filmloom.errors import FilmloomError
from filmloom.operators.ranking import add_row_numbers
from filmloom.sources.files import Location
from filmloom.sources.versions import VersionedTable
from filmloom.sources.workspace import (
    SHARED_FOLDER_SETTING,
    new_folder,
    pin,
    scratch_tables,
    shared_folder,
    stage,
)


def make_stub_session(master: str, conf: dict):
    """Return a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app-1",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_is_read_from_session_conf():
    cluster_session = make_stub_session(
        "yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}
    )
    assert new_folder(cluster_session, "job").startswith(
        "hdfs:///shared/filmloom-app-1/job-"
    )
    assert cluster_session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_shared_folder_is_optional_only_in_local_mode():
    with pytest.raises(FilmloomError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_stub_session("yarn", {}))
    local_session = make_stub_session("local[2]", {})
    assert (
        shared_folder(local_session)
        == shared_folder(local_session)
        == local_session.sparkContext.getCheckpointDir()
    )


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_row_numbers_are_stable_for_nondeterministic_source(spark):
    random_df = spark.range(50, numPartitions=3).selectExpr(
        "reflect('java.util.UUID', 'randomUUID') AS film"
    )
    numbered_df = add_row_numbers(random_df, "movie_id")
    assert dict(numbered_df.filter("movie_id > 0").collect()) == dict(
        numbered_df.filter("movie_id < 99").collect()
    )


def test_compaction_requires_enough_appended_data(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "name, with comma")
    table.replace(spark.range(20_000, numPartitions=1))
    table.append(spark.range(10, numPartitions=1))
    assert not table.is_fragmented(every=2)
    table.append(spark.range(10_000, numPartitions=1))
    assert table.is_fragmented(every=3) and not table.is_fragmented(every=2)
    assert table.read().count() == 30_010


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    original_conf = spark.conf.getAll
    staged_df = stage(spark.range(3))
    with scratch_tables(spark) as stage_scratch:
        scratch_df = stage_scratch(spark.range(10).repartition(2))
        result_df = pin(scratch_df.groupBy().count())
        files = scratch_df.inputFiles()
    assert files and not any(Location(spark, file).exists() for file in files)
    assert (
        result_df.first()[0] == 10
        and staged_df.count() == 3
        and spark.conf.getAll == original_conf
    )
