"""Schemas, keys and cleaning rules for the lender's four sources.

Readers, cleaning, audits and header checks all use these declarations, so new columns and rules are only added here.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column

from lendmart.functions.parsing import (
    zero_normalized_double,
    duration_in_months,
    lenient_date,
    lenient_double,
    lenient_int,
    stripped_double,
    stripped_int,
)
from lendmart.functions.repairs import (
    FILL_ZERO,
    Repair,
    cap_at,
    default_outside,
    replace_above,
    unknown_if_equal,
    unknown_if_matching,
)

# Metadata columns added by the export. Among versions of a key, the highest record_id is the latest.
METADATA_COLUMN_TYPES = {"record_id": "bigint", "load_date": "date"}

# Branches send additional records as CSV files, which are stored unparsed, one file per row.
INBOUND_FILES_SCHEMA = "file_id bigint, source_name string, file_name string, content string, load_date date"

ACTIVITY_PREFIX = "fe_"


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that its source requires."""


@dataclass(frozen=True)
class Field:
    """A source column and its cleaning rules.

    Cleaning parses the raw value with ``read``, then applies ``repair`` to the result. A field with a ``format``
    keeps its value and gets a 0/1 flag column ``<name>_valid``. ``personal`` (PII) fields never leave the silver layer.
    """

    name: str
    read: Callable[[Column], Column] | None = None
    repair: Repair | None = None
    format: str | None = None
    renamed: str | None = None
    raw_type: str = "string"
    optional: bool = False
    personal: bool = False

    @property
    def clean_name(self) -> str:
        return self.renamed or self.name

    @property
    def flag_name(self) -> str:
        return f"{self.name}_valid"


@dataclass(frozen=True)
class Source:
    """A feed of daily ``entity`` snapshots. Undeclared columns starting with ``measure_prefix`` are also measures."""

    name: str
    entity: str
    fields: tuple[Field, ...]
    measure_prefix: str | None = None

    @property
    def key(self) -> list[str]:
        return [self.entity, "snapshot_date"]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return sorted(field.name for field in self.fields if not field.optional)

    @property
    def raw_schema(self) -> str:
        """The schema of a complete export, as a Spark DDL string."""
        column_types = {
            field.name: field.raw_type for field in self.fields
        } | METADATA_COLUMN_TYPES
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def is_measure(self, column: str) -> bool:
        """Return whether the column name starts with the measure prefix (case-sensitive)."""
        return self.measure_prefix is not None and column.startswith(
            self.measure_prefix
        )

    def measures_among(self, columns: Iterable[str]) -> list[str]:
        """Return the measure columns, preserving input order."""
        return [column for column in columns if self.is_measure(column)]

    def check_columns(
        self, columns: Iterable[str], required: Iterable[str] | None = None
    ) -> None:
        """Raise if any required column is missing, ignoring case and order. ``required`` overrides the default list."""
        present = {column.lower() for column in columns}
        missing = [name for name in required or self.required if name not in present]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )


CLICKSTREAM = Source(
    "clickstream",
    entity="customer_id",
    measure_prefix=ACTIVITY_PREFIX,
    fields=(
        Field("customer_id"),
        Field("snapshot_date", lenient_date),
        *(
            Field(
                f"{ACTIVITY_PREFIX}{n}", repair=FILL_ZERO, raw_type="int", optional=True
            )
            for n in range(1, 21)
        ),
    ),
)

# Defines the valid age range and default age, the SSN format, and the placeholder for a missing occupation.
ATTRIBUTES = Source(
    "attributes",
    entity="customer_id",
    fields=(
        Field("customer_id"),
        Field("snapshot_date", lenient_date),
        Field("name", optional=True, personal=True),
        Field("age", stripped_int, default_outside(18, 100, default=35)),
        Field("ssn", format=r"^\d{3}-\d{2}-\d{4}$", personal=True),
        Field("occupation", repair=unknown_if_equal("_______")),
    ),
)

# Defines upper bounds for credit report counts and the placeholder values of categorical columns.
FINANCIALS = Source(
    "financials",
    entity="customer_id",
    fields=(
        Field("customer_id"),
        Field("snapshot_date", lenient_date),
        Field("annual_income", stripped_double),
        Field("monthly_inhand_salary", lenient_double),
        Field("num_bank_accounts", lenient_int, FILL_ZERO),
        Field("num_credit_card", lenient_int, replace_above(20, replacement=5)),
        Field("interest_rate", lenient_double, optional=True),
        Field("num_of_loan", stripped_int, cap_at(15)),
        Field("other_credit", optional=True),
        Field("delay_from_due_date", lenient_double, optional=True),
        Field("num_of_delayed_payment", stripped_int),
        Field("changed_credit_limit", stripped_double),
        Field("num_credit_inquiries", lenient_double, cap_at(20)),
        Field("credit_mix", repair=unknown_if_equal("_")),
        Field("outstanding_debt", lenient_double),
        Field("credit_utilization_ratio", lenient_double, optional=True),
        Field("payment_of_min_amount", repair=unknown_if_equal("NM")),
        Field("total_emi_per_month", lenient_double),
        Field("amount_invested_monthly", stripped_double),
        Field("payment_behaviour", repair=unknown_if_matching(r"^[!@#$%^&*\d]+$")),
        Field("monthly_balance", lenient_double),
        Field(
            "credit_history_age",
            duration_in_months,
            renamed="credit_history_age_months",
        ),
    ),
)

LOANS = Source(
    "loans",
    entity="loan_id",
    fields=(
        Field("loan_id"),
        Field("snapshot_date", lenient_date),
        Field("customer_id"),
        Field("loan_start_date", lenient_date),
        Field("tenure", lenient_double, optional=True),
        Field("installment_num", zero_normalized_double),
        Field("loan_amt", lenient_double),
        Field("due_amt", lenient_double, FILL_ZERO, optional=True),
        Field("paid_amt", lenient_double, FILL_ZERO, optional=True),
        Field("overdue_amt", lenient_double, FILL_ZERO),
        Field("balance", lenient_double, FILL_ZERO, optional=True),
    ),
)

CUSTOMER_SOURCES = (CLICKSTREAM, ATTRIBUTES, FINANCIALS)
SOURCES = (*CUSTOMER_SOURCES, LOANS)
SOURCE_BY_NAME = {source.name: source for source in SOURCES}
PERSONAL_COLUMNS = frozenset(
    field.name for source in SOURCES for field in source.fields if field.personal
)
