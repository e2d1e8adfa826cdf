"""Tests for inbound CSV processing against hand-computed results. All files and customer data are synthetic."""

from datetime import date

from lendmart.catalog import ATTRIBUTES, CLICKSTREAM, LOANS
from lendmart.inbound.checks import infer_column_types, validate_headers
from lendmart.inbound.reading import (
    clean_each_file,
    discover_measures,
    read_permissively,
)
from lendmart.inbound.records import RECORDS_PER_CHUNK
from tests.comparison import assert_same_rows
from tests.made_up import make_files_table


def delivered(spark, *files):
    return spark.createDataFrame(make_files_table(files))


def test_header_validation_returns_first_matching_status(spark):
    files_df = delivered(
        spark,
        ("Clickstream", "a\n1"),
        ("clickstream", " \r\n"),
        ("clickstream", "customer_id,CUSTOMER_ID\n1\n\n2,3,4\n"),
        ("clickstream", "fe_1, customer_id"),
        ("clickstream", '\n"Snapshot_Date",,,customer_id,batch_ref\r\n,'),
    )
    expected = [
        (1, "unknown_source", None, 1),
        (2, "empty", None, 0),
        (3, "repeated_column", "snapshot_date", 2),
        (4, "missing_column", "customer_id,snapshot_date", 0),
        (5, "ok", "", 1),
    ]
    assert_same_rows(validate_headers(files_df), expected)


def test_infers_narrowest_type_that_fits_all_values(spark):
    expected_types = {
        ("+1", ""): "int",
        ("1", "2147483648"): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", " 2"): "double",
        ("2024-02-29", "2024-01-01"): "date",
        ("2024-01-01", "2024-01-01T23:59:59"): "timestamp",
        ("2024-01-01", "2024-01-01 24:00:00"): "string",
        ("2024-01-01", "2024"): "string",
        ("1", "3_"): "string",
        ("", ""): "string",
    }
    lines = [["x"] * len(expected_types), *zip(*expected_types)]
    inferred_df = infer_column_types(
        delivered(spark, (None, "\n".join(map(",".join, lines))))
    )
    assert_same_rows(
        inferred_df.select("column_no", "inferred_type"),
        enumerate(expected_types.values(), 1),
    )


def test_permissive_read_pads_or_truncates_ragged_records(spark):
    files_df = delivered(
        spark, ("attributes", 'AGE,name,age\n 23_,"Up, Made",9\n40\n1,2,3,4')
    )
    expected = [
        (1, " 23_", "Up, Made", None, False),
        (2, "40", None, None, True),
        (3, "1", "2", None, True),
    ]
    assert_same_rows(
        read_permissively(files_df, ATTRIBUTES).select(
            "record_no", "age", "name", "ssn", "ragged"
        ),
        expected,
    )


def test_record_numbers_are_preserved_across_chunks(spark):
    numbers = range(1, 2 * RECORDS_PER_CHUNK + 2)
    files_df = delivered(
        spark, ("attributes", "age\n" + "\n\n".join(map(str, numbers)))
    )
    assert_same_rows(
        read_permissively(files_df, ATTRIBUTES).select("record_no", "age"),
        [(n, str(n)) for n in numbers],
    )


def test_fills_nulls_only_for_columns_present_in_file(spark):
    header = "loan_id,loan_amt,snapshot_date,customer_id,loan_start_date,installment_num,overdue_amt"
    files_df = delivered(
        spark,
        ("loans", f"{header}\nL,1\nL,2"),
        ("loans", f"{header},Balance\nL,3"),
        ("loans", "a\nL"),
    )
    cleaned_df = clean_each_file(files_df, LOANS).select(
        "file_id", "loan_amt", "overdue_amt", "balance"
    )
    assert_same_rows(cleaned_df, [(1, 2.0, 0.0, None), (2, 3.0, 0.0, 0.0)])


def test_discovers_measures_by_case_sensitive_prefix(spark):
    files_df = delivered(
        spark,
        (
            "clickstream",
            "Fe_22,fee_total,fe_night,customer_id,snapshot_date,fe_1\n1,2,3.5,a,2024",
        ),
    )
    snapshot_date = date(2024, 1, 1)
    expected = [
        (1, 1, "fe_night", "a", snapshot_date, 3.5),
        (1, 1, "fe_1", "a", snapshot_date, 0.0),
    ]
    assert_same_rows(discover_measures(files_df, CLICKSTREAM), expected)
