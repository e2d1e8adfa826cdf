"""Tests for the early warning dataset with data skewed by a broker with many loans. All customers are synthetic."""

from pyspark.sql import functions as F

from lendmart.features.watchlist import build_early_warning_dataset
from lendmart.inputs import Inputs
from lendmart.operators import salting
from lendmart.sources.workspace import Scratch
from tests.comparison import assert_same_rows
from tests.made_up import make_loan_rows, write_data_folder


def test_no_shuffle_after_feature_lookup(spark, dirty_data, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxPlanStringLength", 10**7)
    with Scratch(spark) as scratch:
        build_early_warning_dataset(
            Inputs(spark, dirty_data).all_silver(), scratch
        ).explain()
    plan_after_lookup, _ = capsys.readouterr().out.split("Window [last(")
    assert "Exchange" not in plan_after_lookup


def test_every_salt_bucket_of_skewed_customer_joins_all_snapshots(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(salting, "ROWS_PER_SHARE", 5)
    customer_by_loan = {str(i): "broker" for i in range(100)} | {
        "small": "a",
        "unknown": "b",
    }
    loans = [
        row
        for loan, customer in customer_by_loan.items()
        for row in make_loan_rows(loan, customer, [0, 0])
    ]
    snapshot_dates = ["2023-01-01", loans[1]["snapshot_date"], "2025-01-01"]
    clickstream = [
        {
            "customer_id": customer,
            "snapshot_date": snapshot_date,
            "fe_1": base_value + i,
        }
        for customer, base_value in (("broker", 10), ("a", 20))
        for i, snapshot_date in enumerate(snapshot_dates)
    ]
    silver = Inputs(
        spark, write_data_folder(tmp_path, {"loans": loans, "clickstream": clickstream})
    ).all_silver()
    features = {"broker": [10, 11], "a": [20, 21], "b": [None, None]}
    expected = [
        (loan, float(n), value)
        for loan, customer in customer_by_loan.items()
        for n, value in enumerate(features[customer])
    ]
    with Scratch(spark) as scratch:
        result_df = build_early_warning_dataset(silver, scratch).withColumn(
            "task", F.spark_partition_id()
        )
        result_df = scratch.materialize(result_df)
        assert_same_rows(
            result_df.select("loan_id", "installment_num", "fe_1"), expected
        )
        assert (
            result_df.groupBy("task").count().agg(F.max("count")).first()[0]
            < len(loans) / 2
        )
