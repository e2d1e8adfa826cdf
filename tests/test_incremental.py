"""Test incremental gold table updates against full builds, using synthetic ledger rows."""

from datetime import date
from itertools import count

import pytest

from lendmart.catalog import CLICKSTREAM, LOANS
from lendmart.cleaning.steps import clean_records
from lendmart.incremental import gold
from lendmart.incremental.derivations import ACTIVITY_MATCHES, FEATURES, LABELS
from lendmart.incremental.gold import GoldTable
from lendmart.incremental.queries import (
    feature_store_refresh,
    label_store_refresh,
    silver_loans_upsert,
)
from lendmart.inputs import Inputs
from lendmart.sources.partitioned import PartitionedTable
from tests.comparison import assert_same_rows
from tests.faults import (
    SimulatedCrash,
    inject_crash,
    list_data_files,
    simulate_data_file_loss,
)
from tests.made_up import make_loan_rows, raw_rows, write_data_folder

START_DATE = date(2023, 6, 1)


@pytest.fixture
def delivery(spark):
    def make_batch(loans=(), clickstream=()):
        raw = {LOANS: loans, CLICKSTREAM: clickstream}
        return {
            source.name: clean_records(raw_rows(spark, source, rows), source)
            for source, rows in raw.items()
        }

    return make_batch


@pytest.fixture(scope="module")
def two_exports(tmp_path_factory):
    """Write an export with two defaulted loans, and a later one that only corrects the first loan and an age."""
    ledger = make_loan_rows("1", "a", [0, 500]) + make_loan_rows("2", "a", [500])
    correction = ledger[1] | {
        "record_id": 9,
        "overdue_amt": "0",
        "load_date": date(2025, 6, 1),
    }
    snapshot = {"customer_id": "a", "snapshot_date": "2023-01-01"}
    age_correction = snapshot | {
        "record_id": 9,
        "age": "50",
        "load_date": date(2025, 6, 1),
    }
    initial = {
        "loans": ledger,
        "clickstream": [snapshot],
        "attributes": [snapshot],
        "financials": [snapshot],
    }
    updates = {"loans": [correction], "attributes": [age_correction]}
    return [
        write_data_folder(tmp_path_factory.mktemp("export"), raw)
        for raw in (initial, updates)
    ]


def read_default_flags(table):
    return {row.loan_id: row.default_flag for row in table.read().collect()}


def test_corrections_reassign_and_delete_application(spark, delivery, tmp_path):
    table = GoldTable(spark, str(tmp_path), ACTIVITY_MATCHES)
    (application,) = make_loan_rows("1", "a", [0])
    snapshots = [
        {"customer_id": customer, "snapshot_date": "2023-01-01"} for customer in "ab"
    ]
    steps = [
        (delivery([application]), []),
        (delivery(clickstream=snapshots), [("a", START_DATE)]),
        (
            delivery([application | {"record_id": 5, "customer_id": "b"}]),
            [("b", START_DATE)],
        ),
        (
            delivery(
                [
                    application
                    | {"record_id": 6, "customer_id": "c", "installment_num": "1"}
                ]
            ),
            [],
        ),
    ]
    for batch_id, (records, expected) in enumerate(steps):
        table.apply(records, batch_id)
        assert_same_rows(
            table.read().select("customer_id", "application_date"), expected
        )


def test_correction_clears_default_and_reports_only_changed_loan(
    spark, delivery, tmp_path
):
    table = GoldTable(spark, str(tmp_path), LABELS)
    ledger = make_loan_rows("1", "a", [0, 500])
    table.apply(delivery(ledger + make_loan_rows("2", "a", [0, 500])), 0)
    changes_df = table.apply(
        delivery([ledger[1] | {"record_id": 9, "overdue_amt": "0"}]), 1
    )
    assert_same_rows(
        changes_df.select("loan_id", "old.default_flag", "new.default_flag"),
        [("1", 1, 0)],
    )
    assert read_default_flags(table) == {"1": 0, "2": 1}


def test_table_corrupted_by_crash_is_rebuilt(spark, delivery, tmp_path):
    table = GoldTable(spark, str(tmp_path), LABELS)
    next_batch = delivery(make_loan_rows("2", "b", [0]))
    table.apply(delivery(make_loan_rows("1", "a", [0, 500])), 0)
    with inject_crash(PartitionedTable, "replace_partitions"):
        table.apply(next_batch, 1)
    simulate_data_file_loss(tmp_path / "gold")
    assert_same_rows(table.apply(next_batch, 1).select("loan_id", "old"), [("2", None)])
    assert read_default_flags(table) == {"1": 1, "2": 0}


def test_batch_zero_resets_table(spark, delivery, tmp_path):
    table = GoldTable(spark, str(tmp_path), LABELS)
    for loan_id, batch_id in (("1", 0), ("2", 1), ("3", 0)):
        table.apply(delivery(make_loan_rows(loan_id, "a", [0])), batch_id)
    assert read_default_flags(table) == {"3": 0}
    assert table.next_number() == 1


@pytest.mark.parametrize(
    "step", [(GoldTable, "_changes"), (PartitionedTable, "replace_partitions")]
)
def test_refresh_resumes_from_existing_labels_after_crash(
    spark, two_exports, tmp_path, step
):
    initial_dir, updates_dir = two_exports
    label_store_refresh(spark, initial_dir, str(tmp_path))
    with inject_crash(*step):
        label_store_refresh(spark, updates_dir, str(tmp_path))
    for expected in ([("1", "flipped")], []):
        assert_same_rows(
            label_store_refresh(spark, updates_dir, str(tmp_path)).select(
                "loan_id", "change_kind"
            ),
            expected,
        )
    assert read_default_flags(GoldTable(spark, str(tmp_path), LABELS)) == {
        "1": 0,
        "2": 1,
    }


@pytest.mark.parametrize("fatal_write", range(3))
@pytest.mark.parametrize(
    ("job", "kind"),
    [(label_store_refresh, "flipped"), (feature_store_refresh, "changed")],
)
def test_change_report_survives_marker_write_crash(
    spark, two_exports, tmp_path, monkeypatch, job, kind, fatal_write
):
    initial_dir, updates_dir = two_exports
    derivation = LABELS if job is label_store_refresh else FEATURES
    GoldTable(spark, str(tmp_path), derivation).apply(
        Inputs(spark, initial_dir).all_records(derivation.sources), 0
    )
    write_counter = count()
    write_marker = gold.write_marker

    def write_or_crash(*args):
        if next(write_counter) == fatal_write:
            raise SimulatedCrash
        write_marker(*args)

    monkeypatch.setattr(gold, "write_marker", write_or_crash)
    with pytest.raises(SimulatedCrash):
        job(spark, updates_dir, str(tmp_path))
    assert_same_rows(
        job(spark, updates_dir, str(tmp_path)).select("customer_id", "change_kind"),
        [("a", kind)],
    )


def test_single_loan_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, delivery, tmp_path
):
    table = GoldTable(spark, str(tmp_path), LABELS)
    ledger = make_loan_rows("1", "a", [0, 500])
    other_loan = ledger[0] | {
        "loan_id": "2",
        "loan_start_date": "2024-02-05",
        "snapshot_date": "2024-02-05",
    }
    table.apply(delivery([*ledger, other_loan]), 0)
    # Corrupt the unrelated files so that any attempt to read them fails.
    unrelated_files = [
        file for file in list_data_files(tmp_path) if "=2024-02" in file.parent.name
    ]
    for file in unrelated_files:
        file.write_text("no longer a Parquet file")
    assert (
        table.apply(
            delivery([ledger[1] | {"record_id": 9, "overdue_amt": "0"}]), 1
        ).count()
        == 1
    )
    assert [file.read_text() for file in unrelated_files] == [
        "no longer a Parquet file"
    ] * 2


def test_upsert_merges_into_existing_ledger(spark, two_exports, tmp_path):
    initial_dir, updates_dir = two_exports
    silver_loans_upsert(spark, initial_dir, str(tmp_path))
    merged_df = silver_loans_upsert(
        spark, updates_dir, str(tmp_path), since=date(2025, 6, 1)
    )
    assert_same_rows(
        merged_df.select("record_id", "change_kind"),
        [(1, "kept"), (9, "updated"), (3, "kept")],
    )
