"""Small synthetic input tables covering edge cases such as nulls, duplicates and malformed values.

Each table is skewed, with one hot key holding about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources import schemas
from fitloom.sources.schemas import BACKGROUND, ITEMS, MEASURES, SCHOOL_ANSWERS, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NULL_AND_NON_FINITE_VALUES = (None, nan, inf, -inf)
_EDGE_CASE_CELLS = (
    None,
    "",
    " ",
    "NA",
    "nan",
    "0",
    "-3.5",
    "(D)",
    "inf",
    "12.5f",
    "1e999",
    "+7.",
    "\t1.2E+03\u00a0",
)


def to_arrow_table(table: Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def write_table(output_dir: Path, table: Table, rows: list[tuple]) -> None:
    pq.write_table(to_arrow_table(table, rows), output_dir / f"{table.name}.parquet")


class _EdgeCaseRowGenerator(random.Random):
    def mostly(self, value, edge_cases=_NULL_AND_NON_FINITE_VALUES):
        return self.choice(edge_cases) if self.random() < 0.08 else value

    def key(self, num_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(1, num_keys)

    def moment(self) -> datetime:
        return datetime(2025, 3, 1) + timedelta(
            microseconds=self.randrange(8 * 86_400_000_000)
        )

    def students(self) -> list[tuple]:
        rows = []
        for i in range(300):
            items = [self.mostly(self.randint(1, 4), (None, 9)) for _ in ITEMS]
            label = self.mostly(min(3, items[3] or 1), (None, 1, 7))
            background = [
                self.mostly(float(self.randint(0, 3))) for _ in BACKGROUND[2:]
            ]
            school_id = self.mostly(self.key(12), (None, 99))
            weight = self.mostly(self.random())
            rows.append(
                (
                    2**62 + i,
                    school_id,
                    weight,
                    label,
                    14.1,
                    None,
                    *background,
                    *items,
                    self.moment(),
                )
            )
        return rows + rows[:10] + [rows[1]] * 150

    def teachers(self) -> list[tuple]:
        rows = []
        for teacher_id in range(90):
            school_id = self.mostly(self.key(10), (None, 77))
            answers = [
                nan if school_id == 3 else self.mostly(float(self.randint(1, 5))),
                self.mostly(2.5),
            ]
            rows.append((teacher_id, school_id, *answers, self.moment()))
        return rows + rows[:5]

    def schools(self) -> list[tuple]:
        ids = (0, 2, 3, 4, 5, 6, 7, 8, 10, 50)
        return [
            (
                school_id,
                *(self.mostly(self.randint(0, 3), (None,)) for _ in SCHOOL_ANSWERS),
            )
            for school_id in ids
        ]

    def yearly_accounts(self) -> list[tuple]:
        keys = [
            (economy_id, year)
            for economy_id in range(6)
            for year in range(1992, 2021)
            if self.random() < 0.9
        ]
        keys += [(0, 2010)] * 80 + [
            (1, None),
            (7, None),
            (8, 2000),
            (9, 2016),
            (9, 2017),
        ]
        self.shuffle(keys)
        rows = []
        for record_id, (economy_id, year) in enumerate(keys):
            baseline = 900 * 1.04 ** ((year or 2000) - 1990)
            cells = [
                self.mostly(
                    f"{baseline * self.uniform(0.9, 1.1):,.1f}", _EDGE_CASE_CELLS
                )
                for _ in MEASURES
            ]
            released_at = datetime(self.randint(1975, 2025), 3, 1)
            rows.append(
                (
                    record_id,
                    economy_id,
                    year,
                    *(["0.1"] * len(cells) if economy_id == 5 else cells),
                    released_at,
                )
            )
        return rows

    def indicator_points(self) -> list[tuple]:
        rows = []
        for series_id, length in enumerate((200, 150, 120, 80, 30, 7, 6, 5, 2, 1)):
            for step in range(length):
                observed_at = datetime(2014, 12, 31) + timedelta(
                    days=(step - length * 2 // 3) // 3
                )
                amount = self.mostly(
                    round(self.uniform(-20, 200), 1),
                    (*_NULL_AND_NON_FINITE_VALUES, 0.0),
                )
                if series_id == 0 and 40 <= step < 120 or series_id == 6:
                    amount = None
                rows.append(
                    (
                        len(rows),
                        series_id,
                        observed_at,
                        0.1 if series_id == 4 else amount,
                    )
                )
        return rows

    def child_heights(self) -> list[tuple]:
        rows = []
        for child_id in range(300):
            clinic_id = (
                100 + child_id if child_id < 2 else self.mostly(self.key(8), (None,))
            )
            age = 60.1 if clinic_id == 1 else float(self.randint(12, 180))
            birth_length = (
                1.5 + age / 1000 if clinic_id == 2 else self.uniform(1.4, 1.9)
            )
            sex = (
                "F"
                if clinic_id == 3
                else self.mostly(self.choice("MF"), (None, "m", " M", "0", " 1", "NA"))
            )
            height = (
                4.1
                if clinic_id == 4
                else 1 + age / 50 + birth_length + self.gauss(0, 0.2)
            )
            rows.append(
                (
                    child_id,
                    clinic_id,
                    self.mostly(height),
                    self.mostly(age),
                    sex,
                    self.mostly(birth_length),
                    self.moment(),
                )
            )
        return rows + rows[5:15]

    def orders(self) -> list[tuple]:
        priorities = ("1-URGENT", "1-URGENT", "1-urgent", "5-LOW", "", None)
        months = [
            datetime(2000 + month // 12, month % 12 + 1, 15) for month in range(30)
        ]
        return [
            (
                self.mostly(float(self.randint(-2, 9))),
                self.choice([*months, None]),
                self.choice(priorities),
            )
            for _ in range(400)
        ]


def generate_edge_case_rows(table: Table) -> list[tuple]:
    """Generate deterministic edge-case rows for the table, in shuffled order."""
    generator = _EdgeCaseRowGenerator(1)
    rows = getattr(generator, table.name)()
    generator.shuffle(rows)
    return rows


def write_edge_case_tables(output_dir: Path) -> None:
    for table in (
        schemas.STUDENTS,
        schemas.TEACHERS,
        schemas.SCHOOLS,
        schemas.YEARLY_ACCOUNTS,
        schemas.INDICATOR_POINTS,
        schemas.CHILD_HEIGHTS,
        schemas.ORDERS,
    ):
        write_table(output_dir, table, generate_edge_case_rows(table))
