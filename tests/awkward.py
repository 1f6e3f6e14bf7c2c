"""Small random tables with frequent edge cases. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so nulls, ties, duplicates and reverted changes are common. The data is skewed:
one badge, one timesheet, one employee and one file each account for about a third of their table. Arrival numbers
are not in date order.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from laborcost.schemas import EMPLOYEES, TIMESHEETS

MONTHS = [
    (2023, 5),
    (2023, 12),
    *[(2024, month) for month in (1, 2, 4, 5, 6, 7, 9, 10, 12)],
]
VALID_TIMES = [
    "08:00:00",
    "8:00:00",
    " 08:00:59 ",
    "09:15:30",
    "12:00:00",
    "17:30:10",
    "22:00:00",
]
VALID_TIMES += ["24:00:00", "0:00:00"]
BLANK_TIMES = [None, "", "   "]
MALFORMED_TIMES = [
    "24:00:01",
    "08:61:00",
    "8h30",
    "08:00",
    "\t08:00:00",
    "08:00:00\n",
    "０８:３０:００",
    "junk " * 2000,
]
MALFORMED_FIELDS = [
    "12.5",
    "1e3",
    "+7",
    "４２",
    "9" * 20,
    '"7,250"',
    '"7',
    "2024-02-30",
    "2024-2-3",
    "\t5",
    "5\n6",
    "25:00:00",
]

BRANCHES = [1, 1, 1, 2, 3, -4, None]
SALARIES = [1_000, 1_000, 2_500, 7_000_000_000, 0, -300, None]
EMPLOYEE_IDS = range(-2, 30)
TIMESHEET_IDS = range(-5, 2500)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every table in a data folder."""
    generator = _EdgeCaseGenerator(seed)
    employees = [(0, 1, 1_000, date(2015, 3, 2), None)] + [
        generator.employee(key) for key in EMPLOYEE_IDS[:-4] if key
    ]
    timesheets = [generator.sheet(key) for key in TIMESHEET_IDS[:-100]]
    files, lines = generator.csv_drops()
    return {
        "employees": employees,
        "timesheets": timesheets,
        "employees_staging": generator.archive(
            generator.resends(employees, generator.employee, EMPLOYEE_IDS, 200)
        ),
        "timesheets_staging": generator.archive(
            generator.resends(timesheets, generator.sheet, TIMESHEET_IDS, 4000)
        ),
        "employee_drops": generator.drops(
            generator.resends(employees, generator.employee, EMPLOYEE_IDS, 40),
            days=(1, 2, 3, 5, 8),
        ),
        "timesheet_drops": generator.drops(
            generator.resends(timesheets, generator.sheet, TIMESHEET_IDS[-300:], 900),
            days=(1, 3, 4, 5),
        ),
        "drop_files": files,
        "drop_lines": lines,
        "file_deliveries": generator.deliveries([file_id for file_id, *_ in files]),
    }


class _EdgeCaseGenerator(Random):
    def day(self) -> date:
        month_start = date(*self.choice(MONTHS), 1)
        return month_start + timedelta(self.choice([-1, 0, 0, 1, 14, 15, 16]))

    def time(self) -> str | None:
        return self.choice(
            self.choices([VALID_TIMES, BLANK_TIMES, MALFORMED_TIMES], [17, 2, 1])[0]
        )

    def key(self, keys: range) -> int | None:
        return self.choices([self.choice(keys), 0, None], [13, 7, 1])[0]

    def sometimes(self, value, probability: float):
        return value if self.random() < probability else None

    def employee(self, key: int | None) -> tuple:
        join_date = self.sometimes(min(self.day(), self.day()), 0.9)
        resign_date = self.sometimes(self.day(), 0.5)
        return key, self.choice(BRANCHES), self.choice(SALARIES), join_date, resign_date

    def sheet(self, key: int | None) -> tuple:
        return (
            key,
            self.key(EMPLOYEE_IDS[1:]),
            self.sometimes(self.day(), 0.95),
            self.time(),
            self.time(),
        )

    def resends(
        self, stored_rows: list[tuple], make_row, keys: range, count: int
    ) -> list[tuple]:
        """Generate rows that duplicate a stored row, update one of its values, or update all of them."""
        stored_by_key = {row[0]: row for row in stored_rows}
        rows = []
        for _ in range(count):
            new_row = make_row(self.key(keys))
            changed_indices = self.choice([[], [self.randrange(1, 5)], [1, 2, 3, 4]])
            rows.append(
                tuple(
                    new_row[i] if i in changed_indices else old_value
                    for i, old_value in enumerate(
                        stored_by_key.get(new_row[0], new_row)
                    )
                )
            )
        return [*rows, make_row(None)]

    def arrivals(self, count: int) -> list[int]:
        return self.sample(range(-1_000_000, 9_000_000), count)

    def archive(self, rows: list[tuple]) -> list[tuple]:
        return [
            (arrival_no, self.day(), *row)
            for arrival_no, row in zip(self.arrivals(len(rows)), rows)
        ]

    def drops(self, rows: list[tuple], days: tuple[int, ...]) -> list[tuple]:
        return [
            (date(2025, 1, self.choice(days)), arrival_no, *row)
            for arrival_no, row in zip(self.arrivals(len(rows)), rows)
        ]

    def csv_drops(self) -> tuple[list[tuple], list[tuple]]:
        layouts = [(spec, spec.csv_columns) for spec in (TIMESHEETS, EMPLOYEES)]
        for spec in (EMPLOYEES, TIMESHEETS) * 4:
            columns = [
                spec.key[0],
                *self.sample(spec.csv_columns[1:], self.randrange(5)),
            ]
            layouts.append((spec, self.sample(columns, len(columns))))
        headers = [
            (spec.name, ",".join(map(self.dressed, columns)))
            for spec, columns in layouts
        ]
        headers += [
            ("employees", None),
            ("employees", "employee_id,salary,salary"),
            ("employees", "Employee_id"),
        ]
        headers += [
            ("timesheets", "timesheet_id,work_date"),
            ("timesheets", ""),
            ("rotas", "employee_id"),
        ]
        *file_ids, unlisted_file_id, empty_file_id = self.sample(
            range(-3, 120), len(headers) + 2
        )
        files = [
            (file_id, date(2025, 1, self.randint(1, 4)), *header)
            for file_id, header in zip(file_ids, headers)
        ]
        files.append(
            (empty_file_id, date(2025, 1, 9), "employees", "employee_id,salary")
        )

        lines = []
        for arrival_no in self.arrivals(1500):
            file_index = self.choices([0, self.randrange(len(headers) + 1)], [1, 2])[0]
            lines.append(
                (
                    arrival_no,
                    [*file_ids, unlisted_file_id][file_index],
                    self.line(*layouts[file_index % len(layouts)]),
                )
            )
        return files, lines

    def deliveries(self, file_ids: list[int]) -> list[tuple]:
        """Generate deliveries on dates unrelated to the drop dates, with one file missing, some duplicated and one unlisted."""
        delivered_ids = [
            *file_ids[:4],
            *file_ids[5:],
            *self.sample(file_ids[5:], 6),
            999,
        ]
        days = [date(2025, 1, self.choice([2, 5, 8])) for _ in delivered_ids]
        return list(zip(self.arrivals(len(delivered_ids)), delivered_ids, days))

    def line(self, spec, columns: list[str]) -> str | None:
        row = (
            self.employee(self.key(range(10, 200)))
            if spec is EMPLOYEES
            else self.sheet(self.key(TIMESHEET_IDS[-300:]))
        )
        values = dict(zip(spec.csv_columns, row))
        fields = [
            (
                self.choice(MALFORMED_FIELDS)
                if self.random() < 0.03
                else self.dressed(values[name])
            )
            for name in columns
        ]
        edge_case_lines = [
            None,
            "",
            "  ",
            "\t",
            ",".join(columns),
            ",".join(fields[1:]),
            ",".join([*fields, ""]),
        ]
        return self.choice(edge_case_lines) if self.random() < 0.1 else ",".join(fields)

    def dressed(self, value) -> str:
        text = (
            ""
            if value is None
            else (
                f"{value}.0"
                if isinstance(value, int) and self.random() < 0.2
                else str(value)
            )
        )
        return self.choice(["{}", "{}", " {} ", '"{}"', ' " {} " ']).format(text)
