"""Check that the jobs' physical plans scale: few shuffles, pruned scans and no Cartesian products."""

import re
from datetime import date

import pytest

from lendmart.catalog import FINANCIALS, LOANS
from lendmart.cleaning.steps import clean_records
from lendmart.features.dataset import build_labelled_applications, explode_labels
from lendmart.incremental import gold
from lendmart.incremental.deliveries import loaded_between
from lendmart.incremental.derivations import LABELS
from lendmart.incremental.silver import SilverTable
from lendmart.inputs import Inputs
from lendmart.jobs import get_package_jobs
from lendmart.parallel import map_concurrently
from tests.made_up import make_loan_rows, raw_rows

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxPlanStringLength", 10**7)
    configure("spark.sql.maxMetadataStringLength", 10**4)

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def inputs(spark, small_data):
    return Inputs(spark, small_data)


def extract_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, starting with the last shuffle."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
    ]


def extract_scanned_columns(plan):
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_cleaning_partially_deduplicates_before_its_only_shuffle(inputs, plan_of):
    _, before_shuffle = plan_of(inputs.silver(LOANS)).split("Exchange")
    assert re.search(r"WindowGroupLimit .*, 1, Partial", before_shuffle)


def test_financials_codegen_method_size_stays_under_limit(inputs, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.maxPlanStringLength", 10**7)
    inputs.silver(FINANCIALS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 4000
    )


def test_dataset_scans_each_raw_table_once(inputs, plan_of):
    plan = plan_of(explode_labels(build_labelled_applications(inputs.all_silver())))
    assert plan.count("FileScan") == 4 and "Join" not in plan


def test_load_date_filter_is_pushed_down(inputs, plan_of):
    batch_df = loaded_between(inputs.records(LOANS), date(2024, 7, 1))
    assert "GreaterThanOrEqual(load_date,2024-07-01)" in plan_of(batch_df)


def test_merge_prunes_unaffected_month_partitions(spark, inputs, plan_of, tmp_path):
    ledger = SilverTable(spark, str(tmp_path), LOANS)
    ledger.load(inputs.records(LOANS))
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-07-01",
        plan_of(ledger.table.read(["2024-07-01"])),
    )


def test_refresh_reads_only_partitions_of_affected_keys(
    spark, plan_of, tmp_path, monkeypatch
):
    plans, write_table = [], gold.write_table
    monkeypatch.setattr(
        gold,
        "write_table",
        lambda df, path: plans.append(plan_of(df)) or write_table(df, path),
    )
    table = gold.GoldTable(spark, str(tmp_path), LABELS)
    for batch_id in range(2):
        table.apply(
            {
                "loans": clean_records(
                    raw_rows(spark, LOANS, make_loan_rows("1", "a", [batch_id])), LOANS
                )
            },
            batch_id,
        )
    assert re.search(
        r"PartitionFilters: \[[^]]*snapshot_month[^]]*2023-06-01", plans[0]
    )
    assert re.search(r"PartitionFilters: \[[^]]*start_week[^]]*2023-05-29", plans[0])


@pytest.mark.parametrize(
    "job",
    ["csv_header_validation", "clean_optional_columns", "prefix_feature_discovery"],
)
def test_header_regex_appears_once_in_plan(spark, small_data, plan_of, job):
    assert (
        plan_of(get_package_jobs("inbound")[job](spark, small_data)).count("(?md)^")
        == 1
    )


def test_unscalable_plans_are_detected(spark, plan_of):
    df = spark.range(9)
    for unscalable_df in (
        df.join(df),
        df.selectExpr("rank() OVER (ORDER BY id)"),
        df.selectExpr("sum(id) OVER ()"),
    ):
        assert re.search(UNSCALABLE_PLAN_PATTERN, plan_of(unscalable_df))


@pytest.mark.parametrize(
    "package", ["inbound", "labels", "features", "audits", "portfolio", "monitoring"]
)
def test_final_report_plans_have_no_unscalable_operators(
    spark, small_data, plan_of, package
):
    jobs = get_package_jobs(package)
    results = map_concurrently(spark, lambda job: job(spark, small_data), jobs.values())
    assert [
        name
        for name, result in zip(jobs, results)
        if re.search(UNSCALABLE_PLAN_PATTERN, plan_of(result))
    ] == []
