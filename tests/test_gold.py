"""Tests for labels and features against hand-computed results, including point-in-time correctness.

All customers, names and SSNs are synthetic.
"""

from datetime import date

import pytest

from lendmart.catalog import CUSTOMER_SOURCES, FINANCIALS, LOANS, PERSONAL_COLUMNS
from lendmart.cleaning.steps import clean
from lendmart.features.lookup import application_features, applications
from lendmart.features.queries import (
    asof_with_max_age,
    feature_store,
    feature_store_as_known,
    ml_ready_dataset,
)
from lendmart.features.views import (
    RATIOS,
    feature_names,
    numeric_feature_names,
    with_ratios,
)
from lendmart.inputs import Inputs
from lendmart.labels.rule import DefaultRule
from lendmart.labels.summary import summarize_loans
from lendmart.labels.timing import first_defaults
from lendmart.monitoring.queries import training_serving_skew
from lendmart.privacy import PersonalDataError, write_gold_table
from lendmart.sources.tables import write_table
from tests.comparison import assert_same_rows
from tests.made_up import make_loan_rows, raw_rows, write_data_folder

NOT_ARRIVED = object()
ARREARS_CASES = {
    "at the limit": ("1000", [0, 100]),
    "over the limit": ("1000", [0, 100.01, 0]),
    "twice": ("1000", [0, 1, 1]),
    "three times": ("1000", [0, 1, 0, 1, 1]),
    "both at once": ("1000", [0, 1, 1, 500]),
    "large without principal": (None, [0, 9999]),
    "often without principal": (None, [1, 1, 1]),
}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        row
        for name, (principal, arrears) in ARREARS_CASES.items()
        for row in make_loan_rows(name, "a", arrears, principal)
    ]
    return clean(raw_rows(spark, LOANS, rows), LOANS)


@pytest.fixture(scope="module")
def applicants(tmp_path_factory):
    """Write data for customers applying on 2023-06-01. Only "a", who has two loans, is in every source by then."""

    def make_snapshot(customer_id, day, **values):
        return {
            "customer_id": customer_id,
            "snapshot_date": day,
            "load_date": date.fromisoformat(day),
            **values,
        }

    rows_by_source = {
        "clickstream": [
            make_snapshot("a", "2023-05-01", fe_1=5),
            make_snapshot("a", "2023-06-01", fe_1=6, load_date=date(2023, 6, 2)),
            make_snapshot("a", "2023-06-02", fe_1=7),
            make_snapshot("a", "2023-04-01", fe_1=4, load_date=date(2023, 5, 20)),
            make_snapshot("b", "2023-03-03", fe_1=90),
            make_snapshot("c", "2023-03-02", fe_1=91),
        ],
        "attributes": [
            make_snapshot("a", "2023-01-01", age="30", occupation="Cook"),
            make_snapshot(
                "a", "2023-02-01", age="31", name="Made Up", ssn="900-00-0001"
            ),
            make_snapshot("a", "2023-02-01", age="32", load_date=date(2023, 9, 1)),
            make_snapshot("b", "2023-06-02"),
        ],
        "financials": [
            make_snapshot("a", "1970-01-01"),
            make_snapshot("b", "2023-01-01"),
        ],
        "loans": [
            *make_loan_rows("1", "a", [0]),
            *make_loan_rows("2", "a", [0, 500]),
            *make_loan_rows("3", "b", [0]),
        ],
    }
    rows_by_source["loans"] += make_loan_rows("4", "c", [0])
    return write_data_folder(tmp_path_factory.mktemp("applicants"), rows_by_source)


def defaulted(summary_df):
    return {row.loan_id for row in summary_df.filter("default_flag = 1").collect()}


def test_loan_defaults_by_overdue_amount_or_count(ledger):
    expected = {
        "over the limit",
        "three times",
        "both at once",
        "often without principal",
    }
    assert defaulted(summarize_loans(ledger)) == expected
    assert defaulted(
        summarize_loans(ledger, DefaultRule(0.4, min_overdue_payments=4))
    ) == {"both at once"}


def test_default_date_comes_from_first_row_matching_rule(ledger):
    expected = [
        ("over the limit", 30, "amount"),
        ("three times", 120, "count"),
        ("both at once", 90, "both"),
        ("often without principal", 60, "count"),
    ]
    assert_same_rows(
        first_defaults(ledger).select("loan_id", "days_to_default", "cause"), expected
    )


def test_computes_financial_ratios(spark):
    record = {
        "annual_income": "1200",
        "monthly_inhand_salary": "80",
        "outstanding_debt": "600",
    }
    record |= {
        "total_emi_per_month": "10",
        "amount_invested_monthly": "20",
        "monthly_balance": "60",
    }
    ratios_df = with_ratios(
        clean(raw_rows(spark, FINANCIALS, [record]), FINANCIALS)
    ).select(*RATIOS)
    assert_same_rows(ratios_df, [(0.5, 0.1, 0.2, 0.75, 0.125)])


def test_feature_store_uses_entire_latest_snapshot_on_or_before_application_date(
    spark, applicants
):
    features_df = feature_store(spark, applicants)
    assert_same_rows(
        features_df.select("customer_id", "fe_1", "age", "occupation"),
        [("a", 6, 32, None)],
    )
    assert (
        len(feature_names(features_df)),
        len(numeric_feature_names(features_df)),
    ) == (48, 43)


def test_feature_store_logs_feature_and_row_counts(spark, applicants, caplog):
    with caplog.at_level("INFO", logger="lendmart"):
        feature_store(spark, applicants)
    assert "48 features" in caplog.text and "stored 1 rows" in caplog.text


def test_same_day_loans_produce_separate_rows_without_pii(spark, applicants, tmp_path):
    ml_ready_dataset(spark, applicants, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        output_df.select("customer_id", "fe_1", "default_flag"),
        [("a", 6, 0), ("a", 6, 1)],
    )
    assert not PERSONAL_COLUMNS & set(output_df.columns)


def test_stale_snapshots_yield_nulls_and_max_age_is_inclusive(spark, applicants):
    features_df = asof_with_max_age(spark, applicants).select(
        "customer_id", "fe_1", "age", "debt_to_income_ratio"
    )
    assert_same_rows(
        features_df, [("a", 6, 32, None), ("b", 90, None, 0.0), ("c", None, None, None)]
    )


def test_features_as_known_exclude_late_arriving_records(spark, applicants):
    assert_same_rows(
        feature_store_as_known(spark, applicants).select("customer_id", "fe_1", "age"),
        [("a", 5, 31)],
    )


@pytest.fixture(scope="module")
def known_by_search(spark, dirty_data):
    """Compute the features available on each application date by brute-force search over all records."""
    inputs = Inputs(spark, dirty_data)
    features_df = feature_store(spark, dirty_data)
    records = inputs.all_records(CUSTOMER_SOURCES) | {
        "financials": with_ratios(inputs.records(FINANCIALS))
    }
    sources = [
        df.dropna(subset=["snapshot_date"]).sort("snapshot_date", "record_id")
        for df in records.values()
    ]
    sources = [df.collect() for df in sources]

    expected = {}
    for customer_id, day, *_ in features_df.collect():
        available_rows = [
            [
                row
                for row in rows
                if row.customer_id == customer_id
                and max(row.snapshot_date, row.load_date) <= day
            ]
            for rows in sources
        ]
        values = {
            name: value
            for rows in available_rows
            if rows
            for name, value in rows[-1].asDict().items()
        }
        expected[customer_id, day] = [
            values.get(name, NOT_ARRIVED) for name in feature_names(features_df)
        ]
    return expected


def test_features_as_known_match_brute_force_search(spark, dirty_data, known_by_search):
    expected = [
        (*key, *values)
        for key, values in known_by_search.items()
        if NOT_ARRIVED not in values
    ]
    assert len(expected) > 50
    assert_same_rows(feature_store_as_known(spark, dirty_data), expected)


def test_negative_zero_installment_counts_as_application_after_round_trip(
    spark, tmp_path
):
    rows = [
        row | {"installment_num": "-0.0"} for row in make_loan_rows("1", "a", [0] * 9)
    ]
    ledger_df = clean(raw_rows(spark, LOANS, rows), LOANS)
    assert applications(write_table(ledger_df, str(tmp_path)).read()).count() == 1


def test_future_snapshots_do_not_leak_into_application_features(spark, dirty_data):
    silver = Inputs(spark, dirty_data).all_silver()
    filtered = {
        source.name: silver[source.name].filter("snapshot_date <= '2024-01-01'")
        for source in CUSTOMER_SOURCES
    }
    predicate = "loan_start_date <= '2024-01-01'"
    assert_same_rows(
        application_features(silver | filtered).filter(predicate),
        application_features(silver).filter(predicate),
    )


def test_pii_column_raises_before_any_write(spark, tmp_path):
    with pytest.raises(PersonalDataError, match="SSN"):
        write_gold_table(spark.range(1).toDF("SSN"), str(tmp_path / "gold"))
    assert not (tmp_path / "gold").exists()
