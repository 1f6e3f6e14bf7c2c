"""Tests for CSV ingestion, archiving and recovery. The malformed files and lines are synthetic test data."""

from __future__ import annotations

import gzip
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborcost import TableSpec
from laborcost.plans import csv_ingest
from laborcost.plans.csv_ingest import LoadReport, ingest_csv, load_csv
from laborcost.plans.quarantine import quarantine_csv_lines
from laborcost.plans.raw_archive import (
    build_archive_inventory,
    read_archived_drops,
    land_drops,
)
from laborcost.schemas import DROP_FILES, DROP_LINES, SchemaMismatchError
from laborcost.sources import csv_export, csv_files
from laborcost.sources.csv_export import as_csv_files, export_drops
from laborcost.sources.csv_files import infer_drop_date_and_file_id
from laborcost.sources.folders import Folder
from laborcost.sources.inputs import read_csv_drops
from laborcost.sources.keyed import ChangeCounts
from tests.support import (
    assert_rows,
    get_file_mtimes,
    make_dataframe,
    collect_sorted_rows,
    shared_data_dir,
    stopping_at,
    write_csv,
)

FULL_HEADER = '"employee_id","branch_id","salary","join_date","resign_date"'


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "daily inbox"


@pytest.mark.parametrize(
    ("path", "place"),
    [
        ("s3a://drops/2025-01-08/raises_17.csv", (date(2025, 1, 8), 17)),
        (
            "file:/2020-01-01/drop_date=2025-01-08/file_id=-3/part-00001.txt",
            (date(2025, 1, 8), -3),
        ),
        ("file:/drops/employees-2025-01-08-2.csv", (date(2025, 1, 8), 2)),
        ("file:/drops/2025-01-08/all%20staff.csv", (date(2025, 1, 8), 0)),
        ("file:/drops/2025-13-45/employees.csv", (date(1970, 1, 2), 0)),
    ],
)
def test_infers_drop_date_and_file_id_from_path_with_mtime_fallback(path, place):
    assert infer_drop_date_and_file_id(path, modified=86_400) == place


def test_uses_per_file_headers_and_preserves_omitted_columns(warehouse, inbox):
    write_csv(
        inbox / "2025-01-01/1.csv",
        FULL_HEADER,
        "1,3,100,2020-01-01,2024-05-01",
        "2,3,200,2020-01-01,2024-05-01",
    )
    write_csv(inbox / "2025-01-02/9.csv", "salary, employee_id", "150,1", "50.0,3")
    write_csv(
        inbox / "2025-01-02/10.csv",
        "employee_id,resign_date,salary",
        '" 2 ",,250',
        "3,,60",
    )

    assert ingest_csv(
        warehouse, warehouse.employees, str(inbox)
    ).counts == ChangeCounts(new=3)
    expected = [
        (1, 3, 150, "2020-01-01", "2024-05-01"),
        (2, 3, 250, "2020-01-01", None),
        (3, None, 60, None, None),
    ]
    assert_rows(warehouse.employees.read(), expected)
    assert sorted(warehouse.staging(warehouse.employees).latest().parts) == [
        "day=2025-01-01/1",
        "day=2025-01-02/1",
    ]


def test_quarantines_rejected_files_and_invalid_lines_with_location_and_text(
    warehouse, inbox
):
    write_csv(
        inbox / "2025-01-01/1.csv",
        "employee_id,salary",
        "1,12.5",
        "",
        " ,7",
        "employee_id,salary",
        "2,20",
        "3",
    )
    write_csv(inbox / "2025-01-01/2.csv", "employee_id,remark", "4,hello")
    write_csv(inbox / "2025-01-01/3.csv", "5,50")

    assert load_csv(warehouse, warehouse.employees, str(inbox)) == LoadReport(
        files=3, refused=2, quarantined=7
    )
    assert_rows(
        warehouse.quarantine(warehouse.employees, "csv")
        .read()
        .select("file_id", "line_no", "reason", "line"),
        [
            (1, 2, "malformed", "1,12.5"),
            (1, 4, "null_key", " ,7"),
            (1, 5, "malformed", "employee_id,salary"),
            (1, 7, "malformed", "3"),
            (2, 1, "unknown_column", "employee_id,remark"),
            (2, 2, "bad_file", "4,hello"),
            (3, 1, "no_key", "5,50"),
        ],
    )
    assert_rows(
        warehouse.staging(warehouse.employees).read().select("employee_id", "salary"),
        [(2, 20)],
    )


def test_preserves_line_order_across_blocks(warehouse, inbox, monkeypatch):
    write_csv(
        inbox / "2025-01-01/1.csv",
        "employee_id,salary",
        *[f"{n % 7},{n}" for n in range(300)],
    )
    write_csv(
        inbox / "2025-01-01/2.csv",
        "salary,employee_id",
        *[f"{n},{n % 7}" for n in range(300, 3000)],
    )
    monkeypatch.setattr(csv_files, "BLOCK_BYTES", 1000)
    load_csv(warehouse, warehouse.employees, str(inbox))
    staged = (
        warehouse.staging(warehouse.employees)
        .read()
        .select("file_id", "arrival_no", "salary")
    )
    assert_rows(
        staged, [(1, n + 1, n) if n < 300 else (2, n - 299, n) for n in range(3000)]
    )


def test_reads_gzip_file_with_bom_and_crlf(warehouse, inbox):
    inbox.mkdir()
    (inbox / "a.csv.gz").write_bytes(
        gzip.compress("employee_id,salary\r\n1,10\r\n2,20".encode("utf-8-sig"))
    )
    ingest_csv(warehouse, warehouse.employees, str(inbox))
    assert_rows(
        warehouse.employees.read().select("employee_id", "salary"), [(1, 10), (2, 20)]
    )


def test_skips_loaded_file_without_reopening_it(warehouse, inbox, tmp_path):
    inbox.mkdir()
    path = inbox / "a.csv.gz"
    content = gzip.compress(b"employee_id\n1\n")
    path.write_bytes(content)
    load_csv(warehouse, warehouse.employees, str(inbox))
    warehouse_mtimes = get_file_mtimes(tmp_path / "warehouse")
    original_stat = path.stat()

    # Corrupt the file but keep its size and mtime, so any attempt to read it would fail.
    path.write_bytes(b"x" * len(content))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert load_csv(warehouse, warehouse.employees, str(inbox)) == LoadReport()
    assert get_file_mtimes(tmp_path / "warehouse") == warehouse_mtimes


def test_deduplicates_touched_or_copied_files_only_within_a_drop_date(
    warehouse, inbox, tmp_path
):
    table = warehouse.employees
    lines = ["employee_id,salary\r", "1,10\r", "2,x"]
    original = write_csv(inbox / "2025-01-01/1.csv", *lines)
    assert load_csv(warehouse, table, str(inbox), date(2025, 1, 4)) == LoadReport(
        files=1, quarantined=1
    )
    os.utime(original, (0, 86_400))
    write_csv(inbox / "again/2025-01-01/1 (copy).csv", *lines)
    assert load_csv(warehouse, table, str(inbox)) == LoadReport()
    assert (
        warehouse.staging(table).read().count(),
        warehouse.quarantine(table, "csv").read().count(),
    ) == (1, 1)

    (landed,) = tmp_path.glob("warehouse/raw/employees_files/drop_date=*/*/*")
    assert landed.read_bytes() == original.read_bytes()
    assert landed.parts[-3:-1] == ("drop_date=2025-01-01", "received=2025-01-04")
    write_csv(inbox / "2025-01-02/1.csv", *lines)
    assert load_csv(warehouse, table, str(inbox)) == LoadReport(files=1, quarantined=1)


def test_recovers_landed_but_unstaged_file_from_raw_copy(warehouse, inbox):
    source_path = write_csv(inbox / "2025-01-01/1.csv", "employee_id,salary", "1,10")
    with stopping_at(csv_ingest, "parse_files"):
        load_csv(warehouse, warehouse.employees, str(inbox))
    source_path.unlink()
    assert ingest_csv(
        warehouse, warehouse.employees, str(inbox)
    ).counts == ChangeCounts(new=1)


def test_loads_overwritten_file_as_new_drop(warehouse, inbox):
    for salary in (10, 200, 10):
        path = write_csv(
            inbox / "employees.csv", "employee_id,salary", "1,5", f"1,{salary}"
        )
        ingest_csv(warehouse, warehouse.employees, str(path))
        assert_rows(warehouse.employees.read().select("salary"), [(salary,)])


def test_late_arriving_file_does_not_overwrite_newer_values(warehouse, inbox):
    write_csv(inbox / "2025-01-03/1.csv", "employee_id,salary", "1,300")
    ingest_csv(warehouse, warehouse.employees, str(inbox))
    write_csv(inbox / "2025-01-02/1.csv", "employee_id,salary,branch_id", "1,200,4")
    ingest_csv(warehouse, warehouse.employees, str(inbox))
    assert_rows(warehouse.employees.read().select("branch_id", "salary"), [(4, 300)])


def test_replays_staged_files_after_table_restore(warehouse, inbox):
    write_csv(inbox / "2025-01-03/1.csv", "employee_id,salary", "1,300")
    snapshot = warehouse.employees.read()
    ingest_csv(warehouse, warehouse.employees, str(inbox))
    warehouse.employees.replace(snapshot)
    assert ingest_csv(
        warehouse, warehouse.employees, str(inbox)
    ).counts == ChangeCounts(new=1)


def test_any_keyed_table_can_be_loaded_from_csv(warehouse, inbox):
    schema = StructType.fromDDL("code string, city string, rent double")
    branches = warehouse.keyed("clean", TableSpec("branches", schema, ("code",)))
    write_csv(
        inbox / "branches.csv",
        "city,code,rent",
        '"Port ""Royal"", East",PR,1.5',
        "Lakeside,LS,much",
    )
    write_csv(inbox / "runs on.csv", "code,city", 'UP,"Upper', 'Town,West"')
    assert ingest_csv(warehouse, branches, str(inbox)).quarantined == 3
    assert_rows(branches.read(), [("PR", 'Port "Royal", East', 1.5)])


@pytest.mark.parametrize("name", ["line", "Reason", "day"])
def test_rejects_reserved_column_names(warehouse, inbox, name):
    table = warehouse.keyed(
        "clean",
        TableSpec("notes", StructType.fromDDL(f"id long, {name} string"), ("id",)),
    )
    write_csv(inbox / "notes.csv", f"id,{name}", "1,text")
    with pytest.raises(SchemaMismatchError, match="reserved"):
        ingest_csv(warehouse, table, str(inbox))


def test_quarantines_same_lines_from_exported_files_and_source_tables(
    spark, warehouse, inbox
):
    files, lines = read_csv_drops(spark, shared_data_dir("sf0.01"))
    quarantine = warehouse.table("quarantine", "lines")
    folder = Folder(spark, str(inbox))
    counts = quarantine_csv_lines(quarantine, files, lines)
    assert_rows(quarantine.read().groupBy("reason").count(), counts.items())

    export_drops(files, lines, folder)
    quarantined_rows = []
    for table in (warehouse.employees, warehouse.timesheets):
        load_csv(warehouse, table, folder.path(f"target_table={table.spec.name}"))
        records = warehouse.quarantine(table, "csv").read().filter("line_no > 1")
        quarantined_rows += collect_sorted_rows(
            records.select("file_id", "reason", "line")
        )
    assert_rows(quarantine.read().drop("arrival_no"), quarantined_rows)


def test_multipart_export_loads_idempotently_as_one_file(
    spark, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(csv_export, "LINES_PER_PART", 170)
    files = make_dataframe(
        spark, DROP_FILES, [(1, "2025-01-01", "employees", "employee_id")]
    )
    lines = make_dataframe(
        spark, DROP_LINES, [(n * 10**12, 1, str(n)) for n in reversed(range(2000))]
    )
    export_drops(files, lines, Folder(spark, str(inbox)))
    parts = [path.read_text().splitlines() for path in inbox.rglob("part-*")]
    assert len(parts) == 12 and all(part[0] == "employee_id" for part in parts)

    table = warehouse.employees
    load_csv(warehouse, table, str(inbox))
    with as_csv_files(files, lines.repartition(3), [table.spec]) as (reexport_path,):
        assert load_csv(warehouse, table, reexport_path) == LoadReport()
    assert_rows(
        warehouse.staging(table).read().select("arrival_no", "employee_id"),
        enumerate(range(2000), 1),
    )


def test_raw_archive_round_trips_listed_files_and_lines(spark, warehouse, awkward_data):
    files, lines = read_csv_drops(spark, awkward_data)
    archive = warehouse.table("raw", "drops")
    land_drops(archive, files, lines)
    land_drops(archive, files, lines)
    archived_files, archived_lines = read_archived_drops(archive)
    assert_rows(archived_files, collect_sorted_rows(files))
    assert_rows(
        archived_lines,
        collect_sorted_rows(
            lines.join(files, "file_id", "left_semi").select(*lines.columns)
        ),
    )


def test_relanding_a_day_overwrites_only_its_partition(spark, warehouse):
    files = make_dataframe(
        spark,
        DROP_FILES,
        [(n, f"2025-01-0{n}", "employees", "employee_id") for n in (1, 2)],
    )
    archive = warehouse.table("raw", "drops")
    land_drops(
        archive,
        files,
        make_dataframe(spark, DROP_LINES, [(1, 1, "a"), (2, 2, "b"), (3, 2, None)]),
    )
    first_day_partition = archive.latest().parts["target=employees/day=2025-01-01"]
    land_drops(
        archive,
        files.filter(F.col("file_id") == 2),
        make_dataframe(spark, DROP_LINES, [(9, 2, "é😀")]),
    )
    assert_rows(
        build_archive_inventory(archive).select("file_id", "line_count", "char_count"),
        [(1, 1, 1), (2, 1, 2)],
    )
    assert (
        archive.latest().parts["target=employees/day=2025-01-01"] == first_day_partition
    )
