"""Test reports against hand-calculated examples. All loans, customers and SSNs are synthetic."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from lendmart.audits.queries import shared_ssn_clusters, source_daily_volumes
from lendmart.catalog import SOURCES, MissingColumnsError
from lendmart.features.queries import application_velocity, early_warning_dataset
from lendmart.jobs import batch_jobs
from lendmart.monitoring.queries import training_serving_skew
from lendmart.portfolio.queries import (
    expected_credit_loss,
    installment_days_past_due,
    loss_given_default,
)
from lendmart.sources.workspace import Scratch
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_loan_rows, write_data_folder


def day(offset):
    return date(2023, 6, 1) + timedelta(offset)


def ledger(loan_id, arrears, **overrides):
    rows = make_loan_rows(loan_id, "a", arrears)
    return [
        row | {name: str(values[n]) for name, values in overrides.items()}
        for n, row in enumerate(rows)
    ]


def test_duplicate_first_installment_counts_as_one_loan(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, {"loans": ledger("1", [0, 0], installment_num=[0, 0])}
    )
    assert collect_rows(
        application_velocity(spark, data_dir).select("loans_7d", "principal_7d")
    ) == [(1, 1000.0)]


def test_late_arriving_source_skews_only_its_own_features(spark, tmp_path):
    late_row = {"customer_id": "a", "snapshot_date": "2023-01-01"}
    early_row = late_row | {"load_date": date(2023, 1, 1)}
    raw = {
        "loans": ledger("1", [0]),
        "clickstream": [late_row],
        "attributes": [early_row],
        "financials": [early_row],
    }
    report = {
        name: stats
        for name, *stats in collect_rows(
            training_serving_skew(spark, write_data_folder(tmp_path, raw))
        )
    }
    assert (report["fe_1"], report["age"]) == ([1, 1, 1, 1.0], [1, 0, 0, 0.0])


def test_stopped_feed_and_every_outage_day_are_flagged_silent(spark, tmp_path):
    load_days = {"loans": [*range(10), *range(40, 45)], "attributes": range(42)}
    raw = {
        name: [{"load_date": day(n)} for n in days] for name, days in load_days.items()
    }
    flagged_df = source_daily_volumes(spark, write_data_folder(tmp_path, raw)).filter(
        "status != 'normal'"
    )
    missing_days = [
        *(("loans", n) for n in range(10, 40)),
        *(("attributes", n) for n in range(42, 45)),
    ]
    assert_same_rows(
        flagged_df.drop("usual_rows"),
        [(name, day(n), 0, "silent") for name, n in missing_days],
    )


def test_payments_are_allocated_fifo_and_overpayments_carry_forward(spark, tmp_path):
    rows = ledger(
        "1",
        [0] * 5,
        due_amt=[0, 100, 100, 100, 100],
        paid_amt=[150, -5, 0, 80.005, "NaN"],
    )
    assert sorted(
        collect_rows(
            installment_days_past_due(
                spark, write_data_folder(tmp_path, {"loans": rows})
            )
        )
    ) == [
        ("1", day(30), 10000, day(30), 0, 0),
        ("1", day(60), 10000, day(90), 0, 30),
        ("1", day(90), 10000, None, 6999, 579),
        ("1", day(120), 10000, None, 10000, 549),
    ]


def test_expected_credit_loss_uses_lgd_of_resolved_defaults(spark, tmp_path):
    loans = [
        *ledger(
            "lost",
            [0, 500, 500],
            tenure=[2] * 3,
            paid_amt=[0, 200, 600],
            balance=[1000, 800, 200],
        ),
        *ledger("repaid", [0, 0], tenure=[1] * 2, balance=[1000, 0]),
        *ledger("young", [0], tenure=[6], balance=[1000]),
    ]
    data_dir = write_data_folder(tmp_path, {"loans": loans})
    assert collect_rows(loss_given_default(spark, data_dir)) == [
        ("lost", "a", day(30), 800.0, 600.0, 200.0, 0.25, True)
    ]
    expected = [
        ("lost", "a", "lost", 200.0, 1.0, 1.0, 200.0),
        ("young", "a", "performing", 1000.0, 0.5, 0.25, 125.0),
    ]
    assert_same_rows(expected_credit_loss(spark, data_dir), expected)
    warnings_df = early_warning_dataset(spark, data_dir).select(
        "loan_id", "age", "default_soon"
    )
    assert_same_rows(
        warnings_df,
        [
            ("lost", None, 1),
            ("repaid", None, 0),
            ("repaid", None, 0),
            ("young", None, 0),
        ],
    )


def test_ssn_is_not_persisted_during_clustering(spark, dirty_data, monkeypatch):
    stored_columns, store = set(), Scratch.store
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda scratch, df: stored_columns.update(df.columns) or store(scratch, df),
    )
    assert not shared_ssn_clusters(spark, dirty_data).isEmpty()
    assert "first_holder" in stored_columns and "ssn" not in stored_columns


@pytest.fixture(scope="module")
def without_optional_columns(tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("lean"), {"loans": ledger("1", [0] * 4)}
    )
    for source in SOURCES:
        path = f"{data_dir}/raw_{source.name}.parquet"
        pq.write_table(
            pq.read_table(path, columns=["record_id", *source.required, "load_date"]),
            path,
        )
    return data_dir


def test_maturity_depends_only_on_horizon_when_tenure_is_missing(
    spark, without_optional_columns
):
    labels_df = batch_jobs()["windowed_labels"](spark, without_optional_columns)
    assert_same_rows(
        labels_df.select("horizon", "mature"), [(3, True), (6, False), (12, False)]
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("prior_loan_features", "balance"),
        ("early_warning_dataset", "balance"),
        ("ledger_reconciliation", "due_amt"),
        ("portfolio_month_end", "balance"),
        ("delinquency_roll_rates", "balance"),
        ("delinquency_projection", "balance"),
        ("installment_days_past_due", "paid_amt"),
        ("loss_given_default", "paid_amt"),
        ("expected_credit_loss", "balance"),
        ("default_rate_by_other_credit", "other_credit"),
    ],
)
def test_job_raises_error_naming_missing_optional_column(
    spark, without_optional_columns, job, column
):
    with pytest.raises(MissingColumnsError, match=column):
        batch_jobs()[job](spark, without_optional_columns)
