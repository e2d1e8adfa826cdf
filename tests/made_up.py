"""Small synthetic raw tables with far more data quality issues than any real export.

All data is fictitious, including the customers, their names and SSNs, and the malformed values.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendmart.catalog import ATTRIBUTES, CLICKSTREAM, FINANCIALS, SOURCES, Source

FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "source_name": pa.string(),
        "file_name": pa.string(),
        "content": pa.string(),
        "load_date": pa.date32(),
    }
)

BROKER_ID = "CU-broker"
EDGE_CASE_IDS = [None, "", " ", "cu-001", "CU-001 ", "CU-\U0001f600", "CU-Ａ"]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "31/12/2023",
    "2023-02-30",
    "2024",
    "2023-6",
    "1970-01-01",
    "2099-12-31",
    "2023-13-01",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "_",
    "n/a",
    "1,250.00",
    "1 2",
    "7_",
    "__9000__",
    " 3 ",
    "\t4\x7f",
    "3.0",
    "28.9",
    "1.2E+03",
]
EDGE_CASE_NUMBERS += [
    "-5",
    "0",
    "-0.0",
    "+8",
    "2d",
    "NaN",
    "-NaN",
    "inf",
    "-Infinity",
    "99999999999",
    "３",
    "21",
    "16",
]
EDGE_CASE_HEADER_NAMES = ["batch_ref", "fe_night", "Fe_22", "fee_total", "", "fe_a,b"]
CATEGORIES = {
    "occupation": [
        "Cook",
        "Cook",
        "Welder",
        "Welder",
        "cook",
        "_______",
        "______",
        "Unknown",
        "",
        None,
    ],
    "credit_mix": ["Good", "Standard", "Bad", "_", "__", "Unknown", None],
    "payment_of_min_amount": ["Yes", "No", "NM", "nm", None],
    "payment_behaviour": [
        "Light_spend",
        "Heavy_spend",
        "!@9#%8",
        "77\n",
        "77\n\n",
        "#9 9",
        "",
        None,
    ],
    "other_credit": [
        'car, "pay later" plan',
        "back\\slash",
        '\\"',
        "ends in \\",
        "loan, " * 900,
        " ",
        "",
        None,
    ],
    "name": ['Made "Up", Jr.', "Ñame Ünreal", "two\r\nlines", None],
    "credit_history_age": [
        *(f"{years} Years and {years % 12} Months" for years in range(1, 30)),
        *(
            "4 Months, 2 Years",
            "1 Year and 1 Month",
            "5 Months",
            "NA",
            "999999999 Years and 1 Months",
            None,
        ),
    ],
}

SAMPLE_REPORT = {
    "customer_id": "a",
    "snapshot_date": "2023",
    "annual_income": "100_",
    "outstanding_debt": "50",
}

# Minimal pipeline input: CSV files without ingestion metadata, with mixed-case headers and columns that have no cleaning rule.
SAMPLE_EXPORTS = {
    "clickstream": "fe_1,fe_night,Customer_ID,snapshot_date\n,2.5,a,2023-05-01\n9,9,a,2023-07-01\n",
    "attributes": "Customer_ID,Name,Age,SSN,Occupation,snapshot_date\na,Made Up,23_,900-00-0001,Cook,2023-06-01\n",
    "financials": (
        ",".join(["Loan_Kinds", *(name.title() for name in FINANCIALS.required)])
        + '\n"car, home",'
        + ",".join(SAMPLE_REPORT.get(name, "") for name in FINANCIALS.required)
    ),
    "loans": (
        "loan_id,Customer_ID,loan_start_date,installment_num,loan_amt,overdue_amt,snapshot_date\n"
        "1,a,2023-06-01,0,1000,,2023-06-01\n1,a,2023-06-01,1,1000,101,2023-07-01\n"
    ),
}


def write_text_files(directory: Path, file_contents: Mapping[str, str]) -> str:
    """Write text files from a mapping of file name to content and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, content in file_contents.items():
        (directory / name).write_text(content, encoding="utf-8")
    return str(directory)


def raw_schema(source: Source) -> pa.Schema:
    fields = [
        (field.name, pa.int32() if field.raw_type == "int" else pa.string())
        for field in source.fields
    ]
    return pa.schema([("record_id", pa.int64()), *fields, ("load_date", pa.date32())])


def make_raw_table(source: Source, rows: Sequence[Mapping]) -> pa.Table:
    """Build a raw table from partial rows, defaulting to sequential record IDs, a fixed load date and null elsewhere."""
    records = [
        {"record_id": record_id, "load_date": date(2024, 1, 1), **row}
        for record_id, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, raw_schema(source))


def raw_rows(spark: SparkSession, source: Source, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(source, rows))


def make_loan_rows(
    loan_id: str,
    customer_id: str,
    arrears: Sequence[float],
    principal: str | None = "1000",
) -> list[dict]:
    """Build raw rows for a loan starting on 2023-06-01: one per arrears amount, 30 days apart, from installment 0."""
    start = date(2023, 6, 1)
    loan = {
        "loan_id": loan_id,
        "customer_id": customer_id,
        "loan_start_date": str(start),
        "loan_amt": principal,
    }
    return [
        loan
        | {
            "installment_num": str(n),
            "snapshot_date": str(start + timedelta(30 * n)),
            "overdue_amt": str(amount),
        }
        for n, amount in enumerate(arrears)
    ]


def make_files_table(files: Sequence[tuple[str | None, str | None]]) -> pa.Table:
    """Build the inbound files table from (source name, content) pairs, with IDs from 1 and weekly load dates."""
    rows = [
        (
            file_id,
            source_name,
            f"{file_id}.csv",
            content,
            date(2024, 1, 1) + timedelta(weeks=file_id),
        )
        for file_id, (source_name, content) in enumerate(files, 1)
    ]
    return pa.Table.from_pylist(
        [dict(zip(FILES_SCHEMA.names, row)) for row in rows], FILES_SCHEMA
    )


def write_data_folder(
    data_dir: Path,
    rows_by_source: Mapping[str, Sequence[Mapping]],
    files: Sequence[tuple] = (),
) -> str:
    """Write the raw tables and the inbound files table as Parquet. Omitted sources are written as empty tables."""
    for source in SOURCES:
        pq.write_table(
            make_raw_table(source, rows_by_source.get(source.name, [])),
            data_dir / f"raw_{source.name}.parquet",
        )
    pq.write_table(make_files_table(files), data_dir / "inbound_files.parquet")
    return str(data_dir)


class SkewedLenderDataGenerator:
    """Generate skewed lending data in which one broker is a hot key with about a third of all records."""

    def __init__(self, seed: int, customers: int = 40):
        self.random = random.Random(seed)
        self.customers = [f"CU-{index:03}" for index in range(customers)]

    def write(self, data_dir: Path) -> str:
        rows_by_source = {
            "clickstream": self._exported(self._snapshots(CLICKSTREAM, 600)),
            "attributes": self._exported(self._snapshots(ATTRIBUTES, 300)),
            "financials": self._exported(self._snapshots(FINANCIALS, 300)),
            "loans": self._exported(
                [row for index in range(220) for row in self._loan(f"LN{index}")]
            ),
        }
        files = [
            self._file(source, rows_by_source[source.name])
            for _ in range(16)
            for source in SOURCES
        ]
        files += [("loans", None), ("attributes", " \n\t\r\n"), ("attributes", ",\n,")]
        files += [(None, "a,b\n1,2"), ("Loans", "")]
        return write_data_folder(data_dir, rows_by_source, files)

    def _mostly(
        self, value: object, alternatives: Sequence, replacement_rate: float = 0.08
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < replacement_rate
            else value
        )

    def _customer(self) -> str | None:
        return self._mostly(
            self._mostly(self.random.choice(self.customers), [BROKER_ID], 0.35),
            EDGE_CASE_IDS,
        )

    def _spelled(self, day: date) -> str | None:
        format_variants = [
            f" {day}\t",
            f"{day}T10:00:00",
            f"{day} noon",
            f"{day.year}-{day.month}-{day.day}",
        ]
        return self._mostly(
            self._mostly(str(day), format_variants), EDGE_CASE_DATES, 0.04
        )

    def _value(self, column: str, customer_id: str | None) -> object:
        if column.startswith("fe_"):
            return self._mostly(
                7 if column == "fe_7" else self.random.randint(-20, 200),
                [None],
                0.05 * (column != "fe_7"),
            )
        if column == "ssn":
            serial = (
                self.customers.index(customer_id)
                if customer_id in self.customers
                else 100 + 2 * len(customer_id or "")
            )
            # Sometimes use the next customer's SSN, so that shared SSNs link customers transitively.
            ssn = f"900-00-{serial + (self.random.random() < 0.25):04}"
            return self._mostly(
                ssn, [None, "000-00-0000", "#F%$D@", f" {ssn}", f"{ssn}\n"], 0.15
            )
        if column in CATEGORIES:
            return self.random.choice(CATEGORIES[column])
        return self._mostly(
            str(self.random.randint(0, 24 if column.startswith("num") else 110)),
            EDGE_CASE_NUMBERS,
            0.15,
        )

    def _snapshots(self, source: Source, min_rows: int) -> list[dict]:
        rows = []
        while len(rows) < min_rows:
            customer_id, day = self._customer(), date(2022, 7, 1) + timedelta(
                self.random.randrange(1020)
            )
            day = self._mostly(day, [day.replace(day=1)], 0.3)
            for _ in range(self._mostly(1, [2, 3], 0.15)):
                values = {
                    field.name: self._value(field.name, customer_id)
                    for field in source.fields
                }
                rows.append(
                    values
                    | {
                        "customer_id": customer_id,
                        "snapshot_date": self._spelled(day),
                        "day": day,
                    }
                )
        return rows

    def _loan(self, loan_id: str) -> list[dict]:
        customer_id = self._customer()
        start = date(2023, 1, 1) + timedelta(self.random.randrange(730))
        start = self._mostly(start, [start.replace(day=1)], 0.4)
        tenure = self.random.choice([3, 6, 10, 14])
        due = self.random.choice([40.25, 100, 333.33])
        principal = balance = round(due * tenure, 2)
        rows, arrears = [], 0.0
        for installment in range(self._mostly(tenure, [1, 2], 0.1) + 1):
            day = start + timedelta(30 * installment)
            paid = self._mostly(due + arrears, [0, due / 2], 0.12) if installment else 0
            paid = round(paid, 2)
            arrears = round(arrears + due * bool(installment) - paid, 2)
            balance = round(balance - paid, 2)
            for _ in range(self._mostly(1, [0, 2, 2], 0.15)):
                amounts = dict(
                    tenure=tenure,
                    installment_num=installment,
                    loan_amt=principal,
                    due_amt=due * bool(installment),
                )
                amounts |= dict(paid_amt=paid, overdue_amt=arrears, balance=balance)
                row = {
                    name: self._mostly(str(value), EDGE_CASE_NUMBERS, 0.02)
                    for name, value in amounts.items()
                }
                row["loan_id"] = self._mostly(loan_id, [None, "", "LN-shared"], 0.04)
                row["customer_id"] = self._mostly(customer_id, [self._customer()], 0.04)
                row["loan_start_date"] = self._spelled(
                    self._mostly(start, [day + timedelta(45)], 0.02)
                )
                rows.append(row | {"snapshot_date": self._spelled(day), "day": day})
        return rows

    def _exported(self, rows: list[dict]) -> list[dict]:
        """Add ingestion metadata in random order to simulate out-of-order arrival, and duplicate some rows."""
        self.random.shuffle(rows)
        for index, row in enumerate(rows):
            delay_days = self._mostly(
                self.random.randrange(3), [-5, 30, 31, 120, 400], 0.25
            )
            row.update(
                record_id=index - 10, load_date=row.pop("day") + timedelta(delay_days)
            )
        return rows + self.random.sample(rows, len(rows) // 20)

    def _file(self, source: Source, rows: list[dict]) -> tuple[str, str]:
        columns = [
            field.name
            for field in source.fields
            if self.random.random() > (0.3 if field.optional else 0.01)
        ]
        columns += self.random.sample(EDGE_CASE_HEADER_NAMES, self.random.randrange(3))
        columns += self._mostly([], [columns[:1]], 0.1)
        self.random.shuffle(columns)

        def format_csv_line(cells: list) -> str:
            texts = [
                "" if cell is None else str(cell).replace("\n", " ").replace("\r", " ")
                for cell in cells
            ]
            escaped = (
                '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
                for text in texts
            )
            return ",".join(
                q if set(t) & set(',"') else self._mostly(t, [q])
                for t, q in zip(texts, escaped)
            )

        lines = self._mostly([], [[" \t"]], 0.2) + [
            format_csv_line([self._mostly(name, [name.upper()]) for name in columns])
        ]
        records = self.random.choices(
            self.random.sample(rows, 6), k=self.random.choice([0, 1, 3, 9])
        )
        for record in records:
            cells = [
                record.get(name, self.random.choice([2**31, -(2**31), 2**63, "4.5"]))
                for name in columns
            ]
            lines += [
                format_csv_line(self._mostly(cells, [cells[:-2], [*cells, "x"]], 0.2)),
                *self._mostly([], [[""]]),
            ]
        line_ending = self.random.choice(["\n", "\r\n"])
        return source.name, line_ending.join(lines) + self.random.choice(
            ["", line_ending]
        )
