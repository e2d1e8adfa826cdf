"""Tests for the CLI, using the shared test SparkSession."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from lendmart.catalog import LOANS
from lendmart.cli import main, make_parser
from lendmart.jobs import batch_jobs, stream_jobs
from tests.comparison import assert_same_rows
from tests.made_up import (
    SAMPLE_EXPORTS,
    make_loan_rows,
    make_raw_table,
    write_text_files,
)


def test_build_accepts_custom_file_names_and_prints_table_summary(
    spark, tmp_path, capsys
):
    file_contents = {
        "ledger.csv" if name == "loans" else name: content
        for name, content in SAMPLE_EXPORTS.items()
    }
    source_dir = write_text_files(tmp_path / "in", file_contents)
    main(
        [
            "build",
            source_dir,
            f"{tmp_path}/out",
            "--file",
            "loans=ledger.csv",
            "--infer-types",
        ]
    )
    assert "|gold|ml_ready_dataset|1|1|NULL|1|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_run_passes_options_to_job_and_writes_output(spark, small_data, tmp_path):
    month_args = ["--first-month", "2024-01-01", "--last-month", "2024-02-01"]
    main(
        [
            "run",
            "portfolio_month_end",
            small_data,
            *month_args,
            "--output",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path)).select("month_end")
    assert_same_rows(output_df, [(date(2024, 1, 31),), (date(2024, 2, 29),)])


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "landing/loans").mkdir(parents=True)
    pq.write_table(
        make_raw_table(LOANS, make_loan_rows("1", "a", [0, 5])),
        tmp_path / "landing/loans/first.parquet",
    )
    main(
        [
            "stream",
            "silver_table",
            f"{tmp_path}/landing",
            f"{tmp_path}/out",
            "--source",
            "loans",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/silver/loans").select("overdue_amt"),
        [(0.0,), (5.0,)],
    )


@pytest.mark.parametrize(
    "command, jobs", [("run", batch_jobs()), ("stream", stream_jobs())]
)
def test_help_lists_every_job_with_description(capsys, command, jobs):
    with pytest.raises(SystemExit):
        make_parser().parse_args([command, "--help"])
    help_text = "".join(capsys.readouterr().out.split())
    assert all(
        name + "".join(job.__doc__.split()) in help_text for name, job in jobs.items()
    )


@pytest.mark.parametrize(
    "command_line",
    [
        "build in out --file branches=a.csv",
        "run no_such_job data",
        "run latest_customer_profile data --as-of yesterday",
        "run label_store data --output results --target results/labels",
        "stream application_features landing out",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command_line):
    with pytest.raises(SystemExit) as exc_info:
        main(command_line.split())
    assert exc_info.value.code == 2
