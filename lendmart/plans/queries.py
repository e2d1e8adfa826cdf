"""Jobs on the datamart layers, which are built under ``target`` from the raw tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendmart.inputs import Inputs
from lendmart.periods import DORMANT_BEFORE, REPORTING_DATE
from lendmart.plans.branches import build_with_branch_files, summarize_branch_snapshots
from lendmart.plans.reports import summarize_cleaning, summarize_gold_by_month
from lendmart.sources.run_state import RunState
from lendmart.sources.workspace import new_temp_path
