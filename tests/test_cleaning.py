"""Tests for the cleaning rules against hand-computed results. All names, numbers and malformed values are synthetic."""

from datetime import date

import pytest

from lendmart.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    SOURCES,
    MissingColumnsError,
)
from lendmart.cleaning.steps import clean, clean_by_name, clean_records
from lendmart.inputs import Inputs
from tests.comparison import assert_same_rows
from tests.made_up import raw_rows

CLEANING_CASES = [
    (CLICKSTREAM, "fe_1", {None: 0, -3: -3}),
    (
        ATTRIBUTES,
        "age",
        {
            "23_": 23,
            "17": 35,
            "18": 18,
            "100": 100,
            "101": 35,
            "28.9": 28,
            "abc": 35,
            None: 35,
        },
    ),
    (
        ATTRIBUTES,
        "ssn",
        {
            "900-00-0001": 1,
            "900-00-0001\n": 1,
            " 900-00-0001": 0,
            "９００-00-0001": 0,
            None: 0,
        },
    ),
    (
        ATTRIBUTES,
        "occupation",
        {"_______": "Unknown", "______": "______", " Cook": " Cook", None: None},
    ),
    (FINANCIALS, "annual_income", {"34847.84_": 34847.84, "-1": -1.0, "x": None}),
    (FINANCIALS, "monthly_inhand_salary", {"2900.5": 2900.5, "2900.5_": None}),
    (
        FINANCIALS,
        "num_of_loan",
        {"3_": 3, "15": 15, "16": 15, "-100": -100, None: None},
    ),
    (FINANCIALS, "num_bank_accounts", {None: 0, "x": 0, "-1": -1, "900": 900}),
    (FINANCIALS, "num_credit_card", {"20": 20, "21": 5, "4_": None, None: None}),
    (
        FINANCIALS,
        "num_credit_inquiries",
        {"19.5": 19.5, "1050": 20.0, "NaN": 20.0, None: None},
    ),
    (FINANCIALS, "num_of_delayed_payment", {"8_": 8, "4397": 4397}),
    (
        FINANCIALS,
        "credit_mix",
        {"_": "Unknown", "__": "__", "Good": "Good", None: None},
    ),
    (
        FINANCIALS,
        "payment_behaviour",
        {"!@9#%8": "Unknown", "77\n": "Unknown", "#9 9": "#9 9", "": "", None: None},
    ),
    (FINANCIALS, "payment_of_min_amount", {"NM": "Unknown", "nm": "nm", "Yes": "Yes"}),
    (FINANCIALS, "amount_invested_monthly", {"__10000__": 10000.0, "80.4": 80.4}),
    (FINANCIALS, "total_emi_per_month", {"49.5": 49.5, "49.5_": None}),
    (FINANCIALS, "changed_credit_limit", {"_": None, "-11.27": -11.27}),
    (FINANCIALS, "outstanding_debt", {"812.5_": None, "809.98": 809.98}),
    (FINANCIALS, "credit_history_age", {"22 Years and 1 Months": 265, "NA": None}),
    (
        LOANS,
        "loan_start_date",
        {"2023-6-5 08:00:00": date(2023, 6, 5), "05/06/2023": None},
    ),
    (LOANS, "overdue_amt", {None: 0.0, "n/a": 0.0, "-3": -3.0}),
    (LOANS, "loan_amt", {None: None, "1_000": None, "1e3": 1000.0}),
]
RESULT_COLUMNS = {"ssn": "ssn_valid", "credit_history_age": "credit_history_age_months"}


@pytest.mark.parametrize(
    "source, column, expected", CLEANING_CASES, ids=[case[1] for case in CLEANING_CASES]
)
def test_cleaning_rule(spark, source, column, expected):
    cleaned_df = clean_records(
        raw_rows(spark, source, [{column: value} for value in expected]), source
    )
    assert_same_rows(
        cleaned_df.select("record_id", RESULT_COLUMNS.get(column, column)),
        enumerate(expected.values(), 1),
    )


def test_deduplication_keeps_entire_latest_record_regardless_of_date_format(spark):
    versions = [
        {"record_id": 9, "customer_id": "a", "snapshot_date": "2023-6-5", "age": "40"},
        {
            "record_id": 1,
            "customer_id": "a",
            "snapshot_date": "2023-06-05",
            "age": "30",
            "occupation": "Cook",
        },
    ]
    silver_df = clean(raw_rows(spark, ATTRIBUTES, versions), ATTRIBUTES)
    assert_same_rows(
        silver_df.select("record_id", "age", "occupation"), [(9, 40, None)]
    )


def test_deduplication_uses_null_safe_exact_key_matching(spark):
    rows = [
        {"customer_id": customer_id} for customer_id in (None, None, "a", "A", "a ", "")
    ]
    silver_df = clean(raw_rows(spark, ATTRIBUTES, rows), ATTRIBUTES)
    assert sorted(row.record_id for row in silver_df.collect()) == [2, 3, 4, 5, 6]


@pytest.mark.parametrize(
    "dropped", [(), ("record_id", "load_date")], ids=["stamped", "unstamped"]
)
def test_duplicates_and_row_order_do_not_affect_output(spark, dirty_data, dropped):
    raw_df = Inputs(spark, dirty_data).raw(FINANCIALS).drop(*dropped)
    shuffled_df = (
        raw_df.union(raw_df)
        .repartition(5, "annual_income")
        .sortWithinPartitions("monthly_balance")
    )
    assert_same_rows(clean(shuffled_df, FINANCIALS), clean(raw_df, FINANCIALS))


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_missing_column_raises_only_when_required(spark, source):
    raw_df = raw_rows(spark, source, [{}])
    optional_columns = [field.name for field in source.fields if field.optional]
    assert_same_rows(
        clean(raw_df.drop(*optional_columns), source),
        clean(raw_df, source).drop(*optional_columns),
    )
    for name in source.required:
        with pytest.raises(MissingColumnsError, match=name):
            clean(raw_df.drop(name), source)


def test_prefixed_columns_are_cleaned_as_measures_and_others_pass_through(spark):
    extra_columns = [
        "int(NULL) AS fe_night",
        "'n/a' AS `fe_a.b`",
        "int(NULL) AS Fe_22",
        "int(NULL) AS fee_total",
    ]
    row = clean(
        raw_rows(spark, CLICKSTREAM, [{}]).selectExpr("*", *extra_columns), CLICKSTREAM
    ).first()
    assert [row[name] for name in ("fe_night", "fe_a.b", "Fe_22", "fee_total")] == [
        0,
        0.0,
        None,
        None,
    ]


def test_table_without_rules_is_returned_unchanged(spark):
    df = spark.range(3)
    assert clean_by_name(df, "branches") is df
