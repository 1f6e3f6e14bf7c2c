"""Tests for atomic table publishing and keyed table upserts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from laborcost import TIMESHEETS, TableSpec
from laborcost.schemas import LONG, build_schema
from laborcost.sources import buckets, keyed, tables
from laborcost.sources.folders import Folder, create_scratch_folder, written
from laborcost.sources.keyed import ChangeCounts, KeyedTable, get_last_change_version
from laborcost.sources.tables import Table
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_dataframe,
    get_physical_plan,
)

PAIRS = TableSpec("pairs", build_schema(id=LONG, value=LONG), ("id",))


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_dataframe(spark, PAIRS.schema, rows)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "my pairs"), PAIRS)


def test_failed_write_preserves_previous_version_and_leaves_no_orphan_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    mtimes_before = get_file_mtimes(tmp_path)
    failing_df = spark.range(100, numPartitions=1).selectExpr(
        "if(id < 99, id, raise_error('on the last row'))"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("id"))
    assert_rows(Table(spark, str(tmp_path)).read(), [(0,), (1,)])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reader_keeps_snapshot_when_table_is_replaced_from_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 10))
    assert_rows(snapshot_df, [(0,), (1,)])
    assert_rows(table.read(), [(10,), (11,)])


def test_concurrent_publish_of_same_version_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    stale_version = second_writer.latest()
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.publish(stale_version, PAIRS.schema, {})
    assert_rows(second_writer.read(), [(0,)])


def test_upsert_fails_on_concurrent_write_conflict(spark, table, pairs):
    def write_concurrently(comparison_df):
        KeyedTable(spark, table.folder.location, PAIRS).upsert(pairs((1, 10)))
        return comparison_df

    with pytest.raises(FileExistsError):
        table.upsert(pairs((1, 20)), write_concurrently)
    assert_rows(table.read(), [(1, 10)])


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    table = Table(spark, str(tmp_path))
    assert [table.append(spark.range(n, n + 1)) for n in range(7)] == [1] * 7
    assert len(Table(spark, str(tmp_path)).latest().parts) == 3
    assert_rows(table.read(), zip(range(7)))


def test_unwritten_table_reads_as_empty_only_with_declared_schema(
    spark, tmp_path, table
):
    assert_rows(table.read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_writes_only_changed_rows_and_preserves_external_files(
    tmp_path, table, pairs
):
    pairs((1, 10), (2, 20), (3, 30)).write.parquet(str(tmp_path / "given"))
    source_mtimes = get_file_mtimes(tmp_path / "given")
    table.adopt(str(tmp_path / "given"))

    assert table.upsert(pairs((2, None), (3, 30), (4, 40))) == ChangeCounts(
        new=1, updated=1, unchanged=1
    )
    assert_rows(table.read(), [(1, 10), (2, None), (3, 30), (4, 40)])
    changes_df = table.changes_since(1, table.latest())
    assert_rows(
        changes_df.select("id", "_before.value", "value"),
        [(2, 20, None), (4, None, 40)],
    )
    assert get_file_mtimes(tmp_path / "given") == source_mtimes


def test_repeated_or_empty_upsert_writes_nothing(tmp_path, table, pairs):
    table.upsert(pairs((1, 10), (2, None)))
    mtimes_before = get_file_mtimes(tmp_path)
    assert table.upsert(pairs((1, 10), (2, None))) == ChangeCounts(unchanged=2)
    assert table.upsert(pairs()) == ChangeCounts()
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_reformatted_time_is_stored_but_counted_as_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TIMESHEETS)
    table.replace(
        make_dataframe(spark, TIMESHEETS.schema, [(1, 7, None, " 8:00:00", "")])
    )
    assert table.upsert(
        make_dataframe(spark, TIMESHEETS.schema, [(1, 7, None, "08:00:00", None)])
    ) == ChangeCounts(unchanged=1)
    assert_rows(table.read(), [(1, 7, None, "08:00:00", None)])
    assert get_last_change_version(table.latest()) == 1


def test_sequenced_table_ignores_stale_rows_but_accepts_rows_without_position(
    spark, tmp_path
):
    spec = replace(PAIRS, position=build_schema(position=LONG))
    table = KeyedTable(spark, str(tmp_path), spec)
    for row in [(1, 10, 1), (1, 10, 5), (1, 99, 3)]:
        table.upsert(make_dataframe(spark, spec.stored_schema, [row]))
    assert_rows(table.read(), [(1, 10)])
    table.upsert(make_dataframe(spark, spec.schema, [(1, 20)]))
    assert_rows(table.read_stored(), [(1, 20, 5)])


def test_redelivered_row_positions_survive_compaction_and_add_no_join_on_read(
    spark, tmp_path
):
    spec = replace(PAIRS, position=build_schema(position=LONG))
    table = KeyedTable(spark, str(tmp_path), spec)
    table.replace(make_dataframe(spark, spec.schema, [(1, 10), (2, 20)]))
    table.upsert(make_dataframe(spark, spec.stored_schema, [(1, 10, 5), (2, 20, 1)]))
    assert "Join" not in get_physical_plan(table.read())

    for position, compaction_threshold in enumerate([100, 0], start=2):
        table.upsert(
            make_dataframe(
                spark, spec.stored_schema, [(1, 99, position), (2, position, position)]
            )
        )
        table.compact(compaction_threshold)
        assert_rows(table.read_stored(), [(1, 10, 5), (2, position, position)])


@pytest.mark.parametrize("base_rows", [0, 50_000, 10])
def test_repeated_upserts_with_compaction_match_reference_dict(
    spark, tmp_path, pairs, monkeypatch, base_rows
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    table = KeyedTable(spark, str(tmp_path), PAIRS)
    rng = Random(base_rows)
    table.replace(spark.range(base_rows).withColumn("value", F.col("id")))
    expected = {key: key for key in range(base_rows)}
    change_count = 0
    for _ in range(6):
        updates = {rng.randrange(-5, 5): rng.choice([None, 1, 2]) for _ in range(5)}
        change_count += len(updates.items() - expected.items())
        expected |= updates
        table.upsert(pairs(*updates.items()))
        assert len(table.latest().parts) <= 3
    assert_rows(table.read(), expected.items())
    assert table.changes_since(1, table.latest()).count() == change_count


def test_bucket_count_adapts_to_data_size_only_when_base_is_written(
    spark, table, monkeypatch
):
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 40_000)
    large_df = spark.range(100_000).withColumn("value", F.xxhash64("id"))
    table.replace(spark.range(10).withColumn("value", F.col("id")))
    initial_version = table.latest()
    table.upsert(large_df)
    assert (table.latest().parts["base"], table.latest().notes["buckets"]) == (
        initial_version.parts["base"],
        initial_version.notes["buckets"],
    )
    table.compact()
    assert table.latest().notes["buckets"] > 2 * initial_version.notes["buckets"]

    new_table = KeyedTable(spark, table.folder.path("other"), PAIRS)
    new_table.replace(large_df)
    assert (
        len(new_table.read().inputFiles())
        == new_table.latest().notes["buckets"]
        > 2 * initial_version.notes["buckets"]
    )


def test_repeated_upserts_do_not_copy_external_base(
    tmp_path, table, pairs, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    pairs((1, 10)).write.parquet(str(tmp_path / "given"))
    table.adopt(str(tmp_path / "given"))
    for key in (2, 3):
        table.upsert(pairs((key, 0)))
    assert len(table.latest().parts) == 2 and table.latest().parts["base"].endswith(
        "/given"
    )


def test_bucketing_leaves_no_catalog_entries(spark, tmp_path, pairs, without_broadcast):
    KeyedTable(spark, str(tmp_path / "it's here"), PAIRS).replace(
        pairs((1, 10), (2, 20))
    )
    reopened = KeyedTable(spark, str(tmp_path / "it's here"), PAIRS)
    reopened.upsert(pairs((2, 21)))
    assert "Bucketed: true" in get_physical_plan(reopened.read())
    assert_rows(reopened.read(), [(1, 10), (2, 21)])
    assert not spark.catalog.listTables(pattern="laborcost_*")


def test_only_one_writer_succeeds_in_file_creation_race(spark, tmp_path, monkeypatch):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("version", "first")
    monkeypatch.setattr(folder, "exists", lambda name: False)
    with pytest.raises(FileExistsError):
        folder.create_text("version", "second")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_changes_since_returns_none_across_table_replacement(table, pairs):
    table.upsert(pairs((1, 10)))
    table.replace(pairs((2, 20)))
    assert table.changes_since(1, table.latest()) is None
    assert table.changes_since(2, table.latest()).isEmpty()


def test_only_folders_of_older_versions_are_listed_as_unused(table, pairs):
    table.replace(pairs((1, 10)))
    table.upsert(pairs((1, 11), (2, 20)))
    assert table.unused_folders(keep=1) == []
    old_folders = [table.folder.path(name) for name in table.folder.glob("data/*")]
    table.compact(fold_share=0)
    assert (table.unused_folders(keep=1), table.unused_folders(keep=2)) == (
        old_folders,
        [],
    )


def test_intermediate_files_are_deleted_after_use(spark):
    with written(spark.range(3)) as df:
        files = [Path(urlparse(location).path) for location in df.inputFiles()]
        assert df.count() == 3
    assert files and not any(path.exists() for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
