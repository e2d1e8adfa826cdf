"""Tests for running and restarting the pipeline from CSV exports to gold tables. All customer data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendmart.catalog import CLICKSTREAM, SOURCES, MissingColumnsError
from lendmart.cleaning import steps
from lendmart.definitions import render_definition
from lendmart.incremental.deliveries import loaded_between
from lendmart.inputs import Inputs
from lendmart.plans.reports import measure_column_completeness, summarize_tables
from lendmart.plans.run import run_datamart
from lendmart.sources.csv_files import read_source_csv
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.faults import SimulatedCrash, list_data_files, spy_row_counts
from tests.made_up import SAMPLE_EXPORTS, write_text_files

GOLD_TABLES = ("label_store", "feature_store", "ml_ready_dataset")


def export(spark, data_dir, output_dir, loaded_before=None):
    for name, df in Inputs(spark, data_dir).all_raw().items():
        writer = loaded_between(df, end=loaded_before).repartition(2).write
        writer.csv(
            f"{output_dir}/{name}",
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return str(output_dir)


def make_failure_hook(*tables):
    def before_table(layer, name):
        if f"{layer}/{name}" in tables:
            raise SimulatedCrash

    return before_table


@pytest.fixture(scope="module")
def landed_data(spark, dirty_data, tmp_path_factory):
    """Normalize the dirty tables for a CSV round trip: replace line breaks with spaces and empty strings with null."""
    output_dir = tmp_path_factory.mktemp("landed")
    inputs = Inputs(spark, dirty_data)
    inputs.inbound_files().write.parquet(f"{output_dir}/inbound_files.parquet")
    for name, df in inputs.all_raw().items():
        exprs = [
            f"nullif(translate({c}, '\\r\\n', '  '), '') AS {c}" if t == "string" else c
            for c, t in df.dtypes
        ]
        df.selectExpr(*exprs).write.parquet(f"{output_dir}/raw_{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def exports(spark, landed_data, tmp_path_factory):
    return export(spark, landed_data, tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def older_exports(spark, landed_data, tmp_path_factory):
    return export(
        spark,
        landed_data,
        tmp_path_factory.mktemp("older"),
        loaded_before=date(2024, 1, 1),
    )


@pytest.fixture(scope="module")
def layers(spark, exports, tmp_path_factory):
    return run_datamart(spark, exports, str(tmp_path_factory.mktemp("datamart")))


def assert_tables_match_definitions(spark, base_path, data_dir):
    """Assert that all eleven tables match their SQL definitions evaluated on `data_dir`."""
    connection = connect_duckdb(data_dir)
    queries = {f"bronze/{source.name}": f"FROM raw_{source.name}" for source in SOURCES}
    queries |= {
        f"silver/{source.name}": render_definition(f"silver_{source.name}")
        for source in SOURCES
    }
    queries |= {f"gold/{name}": render_definition(name) for name in GOLD_TABLES}
    for table, sql in queries.items():
        assert_matches_sql(spark.read.parquet(f"{base_path}/{table}"), sql, connection)


def get_base_path(layers):
    return str(Path(layers["gold"]["label_store"].path).parents[1])


def test_table_summary_matches_stored_data(layers):
    expected = []
    for layer, tables in layers.items():
        for name, table in tables.items():
            pdf = table.read().toPandas()
            default_count = pdf.default_flag.sum() if "default_flag" in pdf else None
            feature_count = 48 if name == "feature_store" else None
            expected.append(
                (
                    layer,
                    name,
                    len(pdf),
                    pdf.customer_id.nunique(),
                    feature_count,
                    default_count,
                )
            )
    assert sorted(summarize_tables(layers).collect()) == sorted(expected)


def test_completeness_report_counts_non_null_values_and_characters(layers):
    names = [row.name for row in layers["bronze"]["attributes"].read().collect()]
    non_null_names = [name for name in names if name is not None]
    report = {
        row[:2]: row[2:]
        for row in measure_column_completeness(layers["bronze"]).collect()
    }
    assert report["attributes", "name"] == (
        len(names),
        len(non_null_names),
        len("".join(non_null_names)),
    )
    assert report["attributes", "record_id"] == (len(names), len(names), None)


def test_accepts_exports_with_mixed_case_headers_and_no_ingestion_metadata(
    spark, tmp_path
):
    gold = run_datamart(
        spark, write_text_files(tmp_path / "in", SAMPLE_EXPORTS), str(tmp_path / "out")
    )["gold"]
    columns = [
        "customer_id",
        "fe_1",
        "fe_night",
        "age",
        "ssn_valid",
        "Loan_Kinds",
        "debt_to_income_ratio",
    ]
    expected = [("a", 0, 2.5, 23, 1, "car, home", 0.5, 1)]
    assert_same_rows(
        gold["ml_ready_dataset"].read().select(*columns, "default_flag"), expected
    )


def test_missing_required_column_raises_before_any_write(spark, tmp_path):
    source_dir = write_text_files(
        tmp_path / "in",
        SAMPLE_EXPORTS | {"attributes": "customer_id,snapshot_date,ssn\n"},
    )
    with pytest.raises(
        MissingColumnsError, match="attributes lacks required columns: age, occupation"
    ):
        run_datamart(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_type_inference_applies_only_to_measures_and_extra_columns(spark, tmp_path):
    source_dir = write_text_files(
        tmp_path,
        {
            "a.csv": "customer_id,snapshot_date,fe_1,fe_night,branch\n007,2024-01-01,0.5,1,2"
        },
    )
    inferred_df = read_source_csv(spark, source_dir, CLICKSTREAM, infer_types=True)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "string",
        "double",
        "int",
        "int",
    ]
    assert_same_rows(inferred_df, [("007", "2024-01-01", 0.5, 1, 2)])


def test_integer_measures_accept_decimal_notation(spark, tmp_path):
    source_dir = write_text_files(
        tmp_path,
        {
            "a.csv": "customer_id,snapshot_date,fe_1,fe_2,fe_3,fe_4\na,2024,3.0, -7 ,n/a,"
        },
    )
    df = read_source_csv(spark, source_dir, CLICKSTREAM)
    assert [dtype for _, dtype in df.dtypes[2:]] == ["int"] * 4
    assert_same_rows(df, [("a", "2024", 3, -7, None, None)])


@pytest.mark.parametrize("value", ["1.5", "2147483648"])
def test_fractional_or_overflowing_measure_raises(spark, tmp_path, value):
    source_dir = write_text_files(
        tmp_path, {"a.csv": f"customer_id,snapshot_date,fe_1\na,2024,{value}"}
    )
    with pytest.raises(
        Exception, match="fe_1 holds a number that is no 32-bit integer"
    ):
        read_source_csv(spark, source_dir, CLICKSTREAM).collect()


def test_header_mismatch_between_files_raises(spark, tmp_path):
    source_dir = write_text_files(
        tmp_path,
        {
            "a": "customer_id,snapshot_date\na,2024",
            "b": "snapshot_date,customer_id\n2024,b",
        },
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_source_csv(spark, source_dir, CLICKSTREAM).collect()


def test_pipeline_shuffles_only_duplicate_keys_and_compresses_output(
    spark, small_data, tmp_path, monkeypatch
):
    inputs = Inputs(spark, small_data)
    duplicate_key_dfs = [
        inputs.records(source).groupBy(source.key).count().where("count > 1")
        for source in SOURCES
    ]
    duplicate_row_count = sum(
        row["count"] for df in duplicate_key_dfs for row in df.collect()
    )
    ranked_row_counts = spy_row_counts(monkeypatch, steps, "latest_per_key")
    run_datamart(
        spark, export(spark, small_data, tmp_path / "exports"), f"{tmp_path}/mart"
    )
    assert 0 < duplicate_row_count <= sum(ranked_row_counts) < 1.1 * duplicate_row_count
    file_metadata = [
        pq.read_metadata(path) for path in list_data_files(tmp_path / "mart")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
