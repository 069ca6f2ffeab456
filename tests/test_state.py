"""Tests for the versioned state store and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from lakerecon.sources.outputs import run_concurrently
from lakerecon.sources.scratch import scratch_scope, get_shared_folder, materialize
from lakerecon.sources.state import StoredTable, VersionedTables
from tests.support.results import collect_sorted_rows

LEFT_TABLE = StoredTable("left", ("key",), "key int, value int")
RIGHT_TABLE = StoredTable("right", ("key",), "key int, value int")


@pytest.fixture
def one_row(spark):
    return lambda value: spark.createDataFrame([(0, value)], LEFT_TABLE.schema)


def test_merges_match_reference_dict_and_rarely_rewrite_table(spark, tmp_path):
    rng = Random(2)
    expected = {key: rng.randrange(10**9) for key in range(4, 400)}
    initial_df = spark.createDataFrame(
        list(expected.items()), LEFT_TABLE.schema
    ).coalesce(1)
    VersionedTables(spark, tmp_path).commit(replace={LEFT_TABLE: initial_df})

    full_rewrites = 0
    for version in range(10):
        keys = rng.sample(range(8), 4) + rng.sample(range(8, 500), 60)
        changes = [(key, version, rng.random() < 0.3) for key in keys]
        changes_df = spark.createDataFrame(changes, LEFT_TABLE.edit_schema).coalesce(1)
        VersionedTables(spark, tmp_path).commit(merge={LEFT_TABLE: changes_df})
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }

        stored_df = VersionedTables(spark, tmp_path).read(LEFT_TABLE)
        assert collect_sorted_rows(stored_df) == sorted(
            item for item in expected.items() if item[1] is not None
        )
        dir_count = len({Path(file).parent for file in stored_df.inputFiles()})
        assert dir_count <= 4
        full_rewrites += dir_count == 1
    assert 1 <= full_rewrites <= 3


def test_failed_commit_exposes_no_partial_writes(spark, tmp_path, one_row):
    store = VersionedTables(spark, tmp_path)
    store.commit(replace={LEFT_TABLE: one_row(1), RIGHT_TABLE: one_row(1)})
    failing_df = one_row(2).withColumn("value", F.raise_error("lost").cast("int"))
    with pytest.raises(PySparkException, match="lost"):
        store.commit(replace={LEFT_TABLE: one_row(2), RIGHT_TABLE: failing_df})

    reopened = VersionedTables(spark, tmp_path)
    assert (
        collect_sorted_rows(reopened.read(LEFT_TABLE))
        == collect_sorted_rows(reopened.read(RIGHT_TABLE))
        == [(0, 1)]
    )


def test_reads_are_snapshot_isolated_and_conflicting_commit_is_rejected(
    spark, tmp_path, one_row
):
    VersionedTables(spark, tmp_path).commit(
        replace={LEFT_TABLE: one_row(1), RIGHT_TABLE: one_row(1)}
    )
    first = VersionedTables(spark, tmp_path)
    second = VersionedTables(spark, tmp_path)
    first.commit(replace={LEFT_TABLE: one_row(2)})

    assert collect_sorted_rows(second.read(LEFT_TABLE)) == [(0, 1)]
    with pytest.raises(FileExistsError):
        second.commit(replace={RIGHT_TABLE: one_row(3)})
    second.refresh()
    assert (
        collect_sorted_rows(second.read(LEFT_TABLE)),
        collect_sorted_rows(second.read(RIGHT_TABLE)),
    ) == ([(0, 2)], [(0, 1)])


def test_commit_rejects_dataframe_with_missing_column(spark, tmp_path, one_row):
    with pytest.raises(AnalysisException, match="value"):
        VersionedTables(spark, tmp_path).commit(
            replace={LEFT_TABLE: one_row(1).drop("value")}
        )


def test_scratch_scope_cleans_up_only_its_own_files(spark, one_row):
    def get_first_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_file(materialize(one_row(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_file(materialize(one_row(2)))
        )
        assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        get_shared_folder(make_fake_session({"spark.checkpoint.dir": "s3://b/x/"}))
        == "s3://b/x/lakerecon"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}))
