"""Specs for the keyed tables and schemas for their input formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
DATE = DateType()
STRING = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class SchemaMismatchError(ValueError):
    """Raised when a drop or key does not match its table's schema."""


def check_reserved_columns(reserved: Iterable[str], columns: Iterable[str]) -> None:
    """Raise if a column uses a reserved name (case-insensitive), since it would otherwise be overwritten."""
    if conflicts := sorted(
        {name.lower() for name in reserved} & {name.lower() for name in columns}
    ):
        raise SchemaMismatchError(f"these column names are reserved here: {conflicts}")


@dataclass(frozen=True)
class TableSpec:
    """Describes a table with one row per key, so the same ingestion code works for any table.

    Attributes:
        name: The table name used in drops.
        schema: The table schema.
        key: The primary key columns.
        clock_columns: String columns that hold a time of day. They are validated and compared by parsed value.
        csv_names: Mapping from column name to CSV header name, where the two differ.
        position: Sequence columns in the drops that order rows by recency. If set, the table is *sequenced*: they
            are stored with each row but hidden from readers, and an older row never overwrites a newer one.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    clock_columns: tuple[str, ...] = ()
    csv_names: Mapping[str, str] = field(default_factory=dict, hash=False)
    position: StructType = field(default_factory=StructType)

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.columns):
            raise SchemaMismatchError(
                f"the key of {self.name} must be among {self.columns}, got {list(self.key)}"
            )

    @property
    def columns(self) -> list[str]:
        """The column names in the table schema."""
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key columns, which are compared to detect updates."""
        return [name for name in self.columns if name not in self.key]

    @property
    def csv_columns(self) -> list[str]:
        """The column names as they appear in a CSV header."""
        return [self.csv_names.get(name, name) for name in self.columns]

    @property
    def sequence(self) -> tuple[str, ...]:
        """The sequence column names; empty unless the table is sequenced."""
        return tuple(self.position.fieldNames())

    @property
    def unsequenced(self) -> TableSpec:
        """A copy of this spec without sequence columns, as exposed to readers."""
        return replace(self, position=StructType())

    @property
    def stored_schema(self) -> StructType:
        """The storage schema: the table columns followed by the sequence columns."""
        return StructType(self.schema.fields + self.position.fields)


EMPLOYEES = TableSpec(
    name="employees",
    schema=build_schema(
        employee_id=LONG, branch_id=LONG, salary=LONG, join_date=DATE, resign_date=DATE
    ),
    key=("employee_id",),
)

TIMESHEETS = TableSpec(
    name="timesheets",
    schema=build_schema(
        timesheet_id=LONG,
        employee_id=LONG,
        work_date=DATE,
        checkin=STRING,
        checkout=STRING,
    ),
    key=("timesheet_id",),
    clock_columns=("checkin", "checkout"),
    csv_names={"work_date": "date"},
)

# Target tables for drops, in load order.
TARGET_TABLES = (EMPLOYEES, TIMESHEETS)

# Metadata columns that each input format prepends to the table columns.
ARCHIVE_POSITION = build_schema(arrival_no=LONG, ingest_date=DATE)
DROP_POSITION = build_schema(drop_date=DATE, arrival_no=LONG)
CSV_POSITION = build_schema(drop_date=DATE, file_id=LONG, arrival_no=LONG)

# Sort keys that define arrival order for each input format.
ARCHIVE_ORDER = ("arrival_no",)
DROP_ORDER = ("drop_date", "arrival_no")
CSV_ORDER = ("drop_date", "file_id", "arrival_no")

# Array column on CSV rows that lists the table columns missing from the source file.
ABSENT = "_absent"

# CSV drops stored as tables: one row per file, and one row per line after the header.
DROP_FILES = build_schema(
    file_id=LONG, drop_date=DATE, target_table=STRING, header_line=STRING
)
DROP_LINES = build_schema(arrival_no=LONG, file_id=LONG, line=STRING)

# Delivery log of when those files were actually received. A file may be delivered multiple times, or never.
FILE_DELIVERIES = build_schema(delivery_no=LONG, file_id=LONG, received_date=DATE)


def archive_schema(spec: TableSpec) -> StructType:
    """Return the schema of a table's raw archive, which holds every row ever received."""
    return StructType(ARCHIVE_POSITION.fields + spec.schema.fields)


def drop_schema(spec: TableSpec) -> StructType:
    """Return the schema of a table's daily drops that are already split into columns."""
    return StructType(DROP_POSITION.fields + spec.schema.fields)


def staging_schema(spec: TableSpec) -> StructType:
    """Return the typed schema for accepted lines from a table's CSV drops."""
    return StructType(CSV_POSITION.fields + spec.schema.fields).add(
        ABSENT, ArrayType(STRING)
    )
