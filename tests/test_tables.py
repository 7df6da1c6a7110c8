"""Tests for atomic table writes and scratch data in the shared checkpoint directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfmart.jobs.audits import AuditError, require_unique
from shelfmart.session import run_concurrently
from shelfmart.sources import scratch
from shelfmart.sources.folders import Folder
from shelfmart.sources.tables import Table
from tests.support import create_df, values

COLUMNS = {"id": "bigint", "part": "int"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(
        spark, COLUMNS, [dict(zip(COLUMNS, pair)) for pair in pairs]
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), COLUMNS)


def test_new_table_reads_as_empty_if_schema_is_known(spark, table):
    assert not table.exists()
    assert table.read().dtypes == list(COLUMNS.items()) and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_append_adds_rows_and_replace_overwrites(table, rows):
    table.append(rows((1, 1)))
    table.append(rows((2, 1)))
    assert values(table.read(), "id") == [1, 2]
    table.replace(table.read().withColumn("id", F.col("id") * 10))
    table.append(rows((3, 1)).drop("part"))
    assert values(table.read()) == [(3, None), (10, 1), (20, 1)]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_start_from_references_files_without_copying(
    table, rows, tmp_path, partition_by
):
    source_dir = tmp_path / "given"
    rows((1, 1), (2, 2)).write.parquet(str(source_dir), partitionBy=partition_by)
    source_files = set(source_dir.rglob("*"))
    table.start_from(str(source_dir))
    assert not list(Path(table.path).rglob("*.parquet"))

    table.append(rows((3, 1)))
    table.start_from(str(tmp_path / "other"))
    assert values(table.read()) == [(1, 1), (2, 2), (3, 1)]

    table.compact()
    assert (
        values(table.read(), "id") == [1, 2, 3]
        and set(source_dir.rglob("*")) == source_files
    )
    assert all(
        path.startswith(table.path) for path in table.locations() + table.superseded()
    )


def test_read_newest_skips_empty_writes(table, rows):
    assert table.read_newest().isEmpty()
    for df in (rows((1, 1)), rows((2, 1)), rows()):
        table.append(df)
    assert values(table.read_newest(), "id") == [2]


def test_failed_write_or_audit_preserves_existing_data(table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(Exception, match="lost"):
        table.replace(rows((2, 1)).withColumn("id", F.raise_error(F.lit("lost"))))
    with pytest.raises(AuditError, match="twice"):
        table.replace(
            rows((3, 1), (3, 2)), lambda df: require_unique(df, "id", problem="twice")
        )
    assert values(table.read(), "id") == [1]
    table.append(rows((4, 1)))
    assert values(table.read(), "id") == [1, 4]


def test_append_once_is_idempotent_across_compaction(table, rows):
    for label, id_ in [("a-1", 1), ("a-11", 2), ("a-1", 3)]:
        table.append_once(rows((id_, 1)), label)
    table.compact()
    table.append_once(rows((4, 1)), "a-11")
    assert values(table.read(), "id") == [1, 2]
    assert (len(table.locations()), len(table.superseded())) == (1, 2)


def test_high_water_marks_are_monotonic_and_survive_overwrites(table, rows):
    table.replace(rows((1, 1)), peak=7)
    table.replace(rows(), peak=3, other=-1)
    table.mark(last=1)
    table.compact()
    assert table.marks() == {"peak": 7, "other": -1, "last": 1}


def test_long_commit_history_needs_no_directory_listing(table, rows, monkeypatch):
    for number in range(70):
        table.mark(number=number)
        assert table.marks() == {"number": number}
    calls, original_has = [], Folder.has
    monkeypatch.delattr(Folder, "glob")
    table.append_once(rows((1, 1)), "a-0")
    monkeypatch.setattr(
        Folder, "has", lambda *args: calls.append(args) or original_has(*args)
    )
    assert values(table.read(), "id") == [1] and len(calls) <= 15


def test_concurrent_write_fails_instead_of_losing_rows(table, rows):
    with pytest.raises(FileExistsError, match="Another job"):
        table.append(rows((1, 1)), audit=lambda _: table.append(rows((2, 1))))
    assert values(table.read(), "id") == [2]


def test_replaces_only_specified_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "with space"), COLUMNS, partition_by=["part"])
    table.replace(rows((1, 1), (2, 2), (3, -3)))
    untouched_df = table.read().filter("part = 1").select(F.input_file_name())
    files_before = values(untouched_df)
    table.replace_partitions(rows((20, 2)), [[2], [-3]])
    assert values(table.read()) == [(1, 1), (20, 2)]
    assert (
        values(table.read().filter("part = 1").select(F.input_file_name()))
        == files_before
    )
    with pytest.raises(ValueError, match="partitioned"):
        table.append(rows((5, 1)))


def test_writes_do_not_delete_files(table, rows):
    table.replace(rows((1, 1)))
    files_before = set(Path(table.path).rglob("*"))
    table.replace(rows((2, 1)))
    assert files_before < set(Path(table.path).rglob("*"))


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = scratch.materialize(rows((1, 1)))
    root = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        root.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )
    assert values(materialized_df) == [(1, 1)]


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark, rows):
    outer_df = scratch.materialize(rows((1, 1)))
    with scratch.short_lived_scratch(spark):
        [scoped_df] = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        folder = Folder(spark, scoped_df.inputFiles()[0].rsplit("/", 1)[0])
        assert folder.glob("*")
    assert not folder.glob("*")
    assert values(outer_df) == [(1, 1)]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_path(spark, "rows")
