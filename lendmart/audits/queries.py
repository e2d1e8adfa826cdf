"""Entry points that run each audit on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lendmart.audits.coverage import (
    explain_attrition,
    explain_coverage,
    find_label_fanout,
)
from lendmart.audits.exports import (
    find_id_variants,
    check_daily_volumes,
    measure_arrival_delays,
)
from lendmart.audits.identities import cluster_by_identity
from lendmart.audits.ledger import find_loan_integrity_issues, find_ledger_discrepancies
from lendmart.audits.timeliness import find_late_arrivals, measure_staleness
from lendmart.audits.values import (
    count_rule_hits,
    find_duplicate_keys,
    find_parse_failures,
)
from lendmart.catalog import ATTRIBUTES, CUSTOMER_SOURCES, LOANS
from lendmart.inputs import Inputs


def cleaning_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each cleaning rule fires, showing how much silver data is imputed or replaced."""
    return count_rule_hits(Inputs(spark, data_dir).all_raw())


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values lost during cleaning because they cannot be parsed as a date or number."""
    return find_parse_failures(Inputs(spark, data_dir).all_raw())


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys, whether their versions conflict, and which version was kept."""
    return find_duplicate_keys(Inputs(spark, data_dir).all_raw())


def source_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per source and month, showing how long to wait before closing a month."""
    return measure_arrival_delays(Inputs(spark, data_dir).all_records())


def source_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts per source, flagging missing loads and unusually low or high volumes."""
    return check_daily_volumes(Inputs(spark, data_dir).all_raw())


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer ids that split a customer by differing only in case or leading/trailing spaces."""
    return find_id_variants(Inputs(spark, data_dir).all_raw())


def loan_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans with ledger integrity issues that make their label unreliable."""
    return find_loan_integrity_issues(Inputs(spark, data_dir).silver(LOANS))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List installments whose balance or arrears do not reconcile with the previous installment."""
    return find_ledger_discrepancies(
        Inputs(spark, data_dir).silver(LOANS, ["balance", "due_amt", "paid_amt"])
    )


def application_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each application reaches the feature store, and which sources have no matching snapshot."""
    inputs = Inputs(spark, data_dir)
    return explain_coverage(inputs.openings(), inputs.all_records(CUSTOMER_SOURCES))


def label_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels dropped from the joined dataset by reason, with default rates for dropped and retained labels."""
    inputs = Inputs(spark, data_dir)
    return explain_attrition(inputs.silver(LOANS), inputs.all_records(CUSTOMER_SOURCES))


def label_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List applications that fan out in the label join, flagging those with conflicting labels."""
    inputs = Inputs(spark, data_dir)
    return find_label_fanout(inputs.silver(LOANS), inputs.all_records(CUSTOMER_SOURCES))


def feature_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of the snapshots used for features, per source and application month."""
    inputs = Inputs(spark, data_dir)
    return measure_staleness(inputs.openings(), inputs.all_records(CUSTOMER_SOURCES))


def late_arrival_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feature records dated on or before the application but loaded after it, and the record known at the time."""
    inputs = Inputs(spark, data_dir)
    return find_late_arrivals(inputs.openings(), inputs.all_records(CUSTOMER_SOURCES))


def shared_ssn_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clusters of customers linked by shared SSNs, with each cluster's default count."""
    silver = Inputs(spark, data_dir).all_silver([ATTRIBUTES, LOANS])
    return cluster_by_identity(silver["attributes"], silver["loans"])
