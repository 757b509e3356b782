"""Source table generators for tests. All people, addresses, payments and data quality issues are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from payloom.schemas import AMOUNT_COLUMNS, DATASETS, TABLE_SCHEMAS

FULL_LOAD = datetime(2026, 8, 25, 2, 0)
NAN = float("nan")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def load_timestamp(day_offset: int) -> datetime:
    """Return the load timestamp `day_offset` days after the full load."""
    return FULL_LOAD + timedelta(days=day_offset)


def employee(employee_id: str | None = "E1", **values) -> dict:
    return {
        "employee_id": employee_id,
        "first_name": "Ana",
        "last_name": f"Vell {employee_id}",
        "email": f"{employee_id}@payroll.example",
        "country_code": "US",
        "department": "Sales",
        "hire_date": "2023-05-01",
        "salary_usd": 12000.0,
        "is_active": True,
        "created_at": "2023-04-20T09:30:00",
        "_loaded_at": FULL_LOAD,
    } | values


def period(number: int = 1, **values) -> dict:
    start = date(2024, 1, 1) + timedelta(days=30 * (number - 1))
    return {
        "period_id": f"PP{number:04d}",
        "period_start": str(start),
        "period_end": str(start + timedelta(days=29)),
        "pay_date": str(start + timedelta(days=34)),
        "period_year": start.year,
        "period_month": start.month,
        "_loaded_at": FULL_LOAD,
    } | values


def payment(transaction_id: str | None = "T1", **values) -> dict:
    return {
        "transaction_id": transaction_id,
        "employee_id": "E1",
        "period_id": "PP0001",
        "gross_pay_usd": 1000.0,
        "deductions_usd": 200.0,
        "net_pay_usd": 800.0,
        "currency_code": "USD",
        "status": "PROCESSED",
        "processed_at": "2024-02-04T10:00:00",
        "_loaded_at": FULL_LOAD,
    } | values


def pay_request(number: int = 1, **values) -> dict:
    return {
        "request_no": number,
        "employee_id": "E1",
        "period_id": "PP0001",
        "deduction_rate": 0.2,
    } | values


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every source table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class MessyPayroll:
    """Random table generator. Low-cardinality values make ties, duplicates and boundary cases common."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._employee_ids = [f"E{number}" for number in range(1, 40)] + [
            "e1",
            "E1 ",
            "",
            "É9",
            "\U0001d508",
        ]
        self._period_ids = [f"PP{number:04d}" for number in [*range(9, 17), 24, 33]] + [
            "OC1",
            "pp0009",
        ]

    def tables(self) -> dict[str, list[dict]]:
        pick = self._pick
        return {
            "employees": self._with_repeats([self._employee(0) for _ in range(60)]),
            "pay_periods": self._calendar(),
            "pay_transactions": self._with_repeats(
                [self._payment(0) for _ in range(900)]
            ),
            "employee_loads": self._with_repeats(
                [self._employee(pick([-1, 0, 1, 2, 5, 9])) for _ in range(90)]
            ),
            "transaction_loads": self._with_repeats(
                [self._payment(pick([-1, 0, 1, 2, 8, 9, 16])) for _ in range(700)]
            ),
            "pay_requests": [
                self._request(number)
                for number in [*range(1, 80), 9_999_999, 123_456_789]
            ],
            "inbound_files": [self._file(number) for number in range(60)],
            "exchange_rates": self._with_repeats([self._quote() for _ in range(60)]),
        }

    def _with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.sample(rows, len(rows) // 15)

    def _with_nulls(self, row: dict, rate: float = 0.04) -> dict:
        required = ("_loaded_at", "request_no")
        return {
            name: (
                row[name] if name in required or self._random.random() > rate else None
            )
            for name in row
        }

    def _employee(self, day_offset: int) -> dict:
        pick = self._pick
        row = employee(
            pick(self._employee_ids + (["N1", "N2", "N3"] if day_offset else [])),
            first_name=pick(
                ["Ana", "ANA", "Anna", "Åna", "Bo", 'Bo "B"', "", "NA", "Юля"]
            ),
            last_name=pick(
                [
                    "Vell",
                    "Vel",
                    "Velle",
                    "Vell, Jr.",
                    "V\\ell",
                    " Vell ",
                    "タタフ",
                    "Li\nne",
                ]
            ),
            email=pick(
                [f"{pick('uU')}{self._random.randrange(90)}@payroll.example"] * 6
                + ["N/A", ""]
            ),
            country_code=pick(["US", "US", "us", "DE", "DE", "FR", "US ", "NA"]),
            department=pick(["Sales", "Sales", "sales", "HR", "HR", "", "R&D, Labs"]),
            hire_date=pick(
                ["2023-05-01", "2023-05-01", "2024-09-26", "2024-09-27", "2025-01-01"]
            ),
            salary_usd=pick(
                [
                    12000.0,
                    12000.0,
                    12000.06,
                    12000.13,
                    9000.005,
                    30000.0,
                    77777.77,
                    0.0,
                    -1.5,
                    NAN,
                ]
            ),
            is_active=pick([True, True, False]),
            created_at=pick(["2023-04-20T09:30:00", "2023-04-20 09:30:00.000123"]),
            _loaded_at=load_timestamp(day_offset),
        )
        return self._with_nulls(row)

    def _calendar(self) -> list[dict]:
        regular_periods = [
            self._with_nulls(period(number)) for number in [*range(9, 17), 24, 33]
        ]
        return [
            *regular_periods,
            regular_periods[1],
            period(12, pay_date="2025-01-02"),
            period(14, period_id="PP0013"),
            period(9, period_id="PP9"),
            period(11, period_id="OC1", period_end="2025-01-31", period_month=3),
            period(20, period_id="PP12345x", period_end="2025-07-01"),
            period(40, period_id=None),
        ]

    def _time(self, day_offset: int) -> str:
        """Return a random timestamp, usually on or near a boundary.

        02:30 on 9 March 2025 falls in a daylight saving gap in some time zones.
        """
        pick = self._pick
        loaded_at = load_timestamp(day_offset)
        recent = [loaded_at - timedelta(days=days) for days in (0, 1, 7, 7, 8, 30, 31)]
        base = pick(
            [
                *recent,
                datetime(2024, 10, 1),
                datetime(2024, 12, 31, 23),
                datetime(2025, 3, 9, 2, 30),
            ]
        )
        offset = timedelta(
            minutes=30 * pick([0, 0, 1, 2, 4]),
            microseconds=pick([0, 0, 0, 1, -1, 500_000]),
        )
        return (base + offset).isoformat(sep=pick("T "))

    def _payment(self, day_offset: int) -> dict:
        pick = self._pick
        row = payment(
            f"{pick('TTTTt')}{self._random.randrange(400 if day_offset else 1500)}",
            employee_id=pick(
                [
                    "E1",
                    pick(self._employee_ids),
                    pick([*self._employee_ids, "N1", "X1", "None"]),
                ]
            ),
            period_id=pick([*self._period_ids, "PP9", "PP9999"]),
            gross_pay_usd=pick(
                [1000.0] * 6 + [1000.01, 1000.015, 750.0, 6481.48, 0.0, -1000.125, NAN]
            ),
            deductions_usd=pick([200.0] * 6 + [149.99, 149.98, 300.01, 300.02, 1.005]),
            net_pay_usd=pick(
                [800.0] * 6
                + [800.005, 550.0, 612.33, 612.34, 0.0, -0.125, 260000.0, NAN]
            ),
            currency_code=pick(["USD", "USD", "usd", "EUR", "EUR ", "N/A"]),
            status=pick(
                ["PROCESSED"] * 6
                + ["processed", "PENDING", "Pending", "FAILED", "FAILED", "annulé", ""]
            ),
            processed_at=self._time(day_offset),
            _loaded_at=load_timestamp(day_offset),
        )
        return self._with_nulls(row)

    def _request(self, number: int) -> dict:
        pick = self._pick
        row = {
            "request_no": number,
            "employee_id": pick([*self._employee_ids, "X1"]),
            "period_id": pick(self._period_ids),
            "deduction_rate": pick([0.15, 0.2345, 0.17505, 0.3]),
        }
        return self._with_nulls(row)

    def _quote(self) -> dict:
        pick = self._pick
        row = {
            "currency_code": pick(["USD", "usd", "EUR", "eur", "GBP"]),
            "rate_date": pick(
                ["2024-10-02", "2024-10-31", "2024-12-31", "2025-03-10", "2026-08-18"]
            ),
            "units_per_usd": pick(
                [1.0, 0.9, 0.8000005, 1534.123456, 0.0000004, 0.0, -2.0, NAN]
            ),
            "_loaded_at": load_timestamp(pick([0, 1])),
        }
        return self._with_nulls(row)

    def _file(self, number: int) -> dict:
        pick = self._pick
        dataset = pick(DATASETS)
        columns = list(dataset.columns)
        header = pick(
            [columns] * 4 + [columns[::-1], columns[:-1], ["site", *columns, "site"]]
        )
        quoting = pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = [csv_line(header, quoting)]
        lines += [
            self._line(dataset.name, header, quoting)
            for _ in range(pick([0, 1, 12, 25]))
        ]
        line_ending = pick(["\n", "\r\n"])
        content = (
            pick(["", "", BYTE_ORDER_MARK])
            + line_ending.join(lines)
            + pick(["", line_ending])
        )
        return {
            "file_id": number,
            "delivery_id": self._random.randrange(12),
            "dataset": pick([dataset.name] * 9 + [dataset.name.title()]),
            "content": pick([content] * 9 + ["", content[:30]]),
        }

    def _line(self, dataset_name: str, header: list[str], quoting: int) -> str:
        pick = self._pick
        if dataset_name == "employees":
            row = self._employee(0) | {
                "is_active": pick(["on", "F", "YES", "0", "True", "#N/A"])
            }
        else:
            row = period() | self._payment(0)
            row[pick(["gross_pay_usd", "net_pay_usd"])] = pick(
                ["12.345"] * 12
                + [
                    "-7",
                    "1e3",
                    "4,210.50",
                    "5.",
                    " 5",
                    "9999999999.994",
                    "9999999999.995",
                    "NULL",
                ]
            )
            row["processed_at"] = pick(
                [row["processed_at"]] * 12
                + ["2026-02-30T10:00:00", "2026-01-01 24:00:00", "2026-01-01", "soon"]
            )
        fields = [str(row.get(name) or "").replace("\n", " ") for name in header]
        line = csv_line(fields, quoting)
        truncated_line = csv_line(fields[:3], quoting)
        malformed_lines = (
            []
            if dataset_name == "employees"
            else [f"{line},memo", f'"{line}', f'{line}"x']
        )
        return pick([line] * 15 + ["", truncated_line, *malformed_lines])


def extreme_payroll(seed: int) -> dict[str, list[dict]]:
    """Generate messy tables with values at their type limits and strings that could break files or paths."""
    max_usd = 9999999999.99
    texts = [
        " ",
        "\t",
        "a,b",
        'q"',
        "'",
        "\\",
        "a/b=c%20",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 999,
        "\uffee",
    ]
    dates = ["0001-01-01", "1582-10-10", "9999-12-31"]
    timestamps = [
        "0001-01-01T07:00:00",
        "1969-12-31T23:59:59.999999",
        "9999-12-30 23:59:59.9",
    ]
    extreme_values = {
        **dict.fromkeys(
            ["transaction_id", "employee_id", "period_id", "first_name", "email"], texts
        ),
        **dict.fromkeys(
            ["country_code", "department", "currency_code", "status"], texts
        ),
        **dict.fromkeys(
            [*AMOUNT_COLUMNS, "salary_usd"], [max_usd, -max_usd, -0.0, 1e-300, 0.005]
        ),
        **dict.fromkeys(["hire_date", "pay_date"], dates),
        **dict.fromkeys(["created_at", "processed_at"], timestamps),
        **dict.fromkeys(
            ["period_year", "period_month"], [0, -1, 13, 2**31 - 1, -(2**31)]
        ),
        "deduction_rate": [0.0, 1.0, 0.99995, NAN],
        "_loaded_at": [
            datetime(1969, 12, 31, 23, 59),
            datetime(2030, 1, 1),
            FULL_LOAD + datetime.resolution,
        ],
    }
    rng = random.Random(seed)
    tables = MessyPayroll(seed).tables()
    tables["pay_periods"] += [
        *(period(3, period_id=text) for text in texts),
        period(period_id="PP9999", period_start="1900-01-31", period_end="2100-02-28"),
        period(period_id="PP" + "9" * 25),
    ]
    tables["pay_requests"].append(pay_request(2**63 - 1))

    def inject_extreme_values(row: dict) -> dict:
        columns = [
            name for name in row if name in extreme_values and rng.random() < 0.07
        ]
        return row | {name: rng.choice(extreme_values[name]) for name in columns}

    return {
        name: list(map(inject_extreme_values, rows)) for name, rows in tables.items()
    }


def csv_line(fields: Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv_datasets(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write one CSV file per dataset in `tables`, which is keyed by table name."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset in DATASETS:
        if dataset.table in tables:
            records = (
                [row[name] for name in dataset.columns] for row in tables[dataset.table]
            )
            lines = map(csv_line, [list(dataset.columns), *records])
            (folder / f"{dataset.name}.csv").write_text(
                "\n".join(lines) + "\n", "utf-8"
            )
    return str(folder)


def clean_payroll() -> dict[str, list[dict]]:
    """Return tables with two employees and three pay periods that pass every data quality test."""
    return {
        "employees": [
            employee("E1"),
            employee("E2", country_code="de", department="HR"),
        ],
        "pay_periods": [period(number) for number in (1, 2, 3)],
        "pay_transactions": [
            payment("T1"),
            payment("T2", period_id="PP0002"),
            payment("T3", period_id="PP0003", status="failed"),
            payment("T4", employee_id="E2", period_id="PP0003", currency_code="eur"),
        ],
    }
