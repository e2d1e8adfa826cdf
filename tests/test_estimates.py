"""Tests comparing sketch-based estimates with exact counts."""

from collections import Counter, defaultdict

import pytest

from lendmart.monitoring.accounts import find_heavy_hitters
from lendmart.monitoring.queries import (
    approx_active_customers,
    approx_feature_quantiles,
    approx_heavy_customers,
)
from tests.comparison import run_reference_query


@pytest.fixture(params=["medium_data", "dirty_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_month_index(day):
    return day.year * 12 + day.month


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    monthly_ids = defaultdict(list)
    for source, customer_id, snapshot_date, *_ in run_reference_query(
        "source_records", data_dir
    ):
        if customer_id is not None and snapshot_date is not None:
            monthly_ids[source, to_month_index(snapshot_date)].append(customer_id)
            monthly_ids["all", to_month_index(snapshot_date)].append(customer_id)

    report = approx_active_customers(spark, data_dir).collect()
    assert sorted(
        (row.source_name, to_month_index(row.snapshot_month)) for row in report
    ) == sorted(monthly_ids)
    for row in report:
        current, *previous = (
            monthly_ids[row.source_name, to_month_index(row.snapshot_month) - lag]
            for lag in range(3)
        )
        assert row.row_count == len(current)
        assert row.customers == pytest.approx(len(set(current)), rel=0.05, abs=2)
        assert row.customers_3m == pytest.approx(
            len(set(current).union(*previous)), rel=0.05, abs=2
        )


def test_finds_all_heavy_hitters_with_exact_row_counts(spark, data_dir):
    row_counts = Counter(
        record[:2]
        for record in run_reference_query("source_records", data_dir)
        if record[1] is not None
    )
    totals = Counter(source for source, _ in row_counts.elements())
    expected = [
        (*key, totals[key[0]], count)
        for key, count in row_counts.items()
        if count * 1000 >= totals[key[0]]
    ]
    assert sorted(approx_heavy_customers(spark, data_dir).collect()) == sorted(expected)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = {"broker": 100_000, "just heavy": 300}
    customer_expr = (
        "CASE WHEN id % 3 = 0 THEN 'broker' WHEN id % 3000 IN (1, 2, 4) THEN 'just heavy'"
        " WHEN id % 3000 = 5 THEN 'light' ELSE string(id) END AS customer_id"
    )
    report = find_heavy_hitters(
        {"loans": spark.range(300_000, numPartitions=7).selectExpr(customer_expr)}
    ).collect()
    assert {(row.customer_id, row.source_rows) for row in report} == {
        (name, 300_000) for name in exact_counts
    }
    assert all(
        0 <= row.estimated_rows - exact_counts[row.customer_id] <= 150 for row in report
    )
