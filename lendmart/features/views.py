"""Feature views over the silver tables: feature column selection and derived ratios."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lendmart.catalog import (
    CUSTOMER_SOURCES,
    FINANCIALS,
    PERSONAL_COLUMNS,
    METADATA_COLUMN_TYPES,
    Source,
)
from lendmart.functions.columns import cache_per_context, quote_all
from lendmart.functions.numbers import finite_or_null, safe_divide
from lendmart.operators.reshape import create_literal_df, union_tables

SNAPSHOT_KEY = ["customer_id", "snapshot_date"]
APPLICATION_KEY = ["customer_id", "loan_start_date"]
LABEL = "default_flag"
WEIGHT_COLUMN = "copies"
FREE_TEXT_COLUMNS = {"other_credit"}

_NON_FEATURE_COLUMNS = {
    *SNAPSHOT_KEY,
    *APPLICATION_KEY,
    *METADATA_COLUMN_TYPES,
    *PERSONAL_COLUMNS,
    LABEL,
    WEIGHT_COLUMN,
}


class Ratio(NamedTuple):
    """The ratio of an amount column, multiplied by ``times``, to an income column."""

    amount: str
    income: str
    times: int = 1

    def value(self) -> Column:
        return safe_divide(
            self.amount if self.times == 1 else F.col(self.amount) * self.times,
            self.income,
        )


# Affordability ratios. Monthly amounts are annualized when divided by annual income.
RATIOS = {
    "debt_to_income_ratio": Ratio("outstanding_debt", "annual_income"),
    "loan_to_income_ratio": Ratio("total_emi_per_month", "annual_income", times=12),
    "investment_to_income_ratio": Ratio(
        "amount_invested_monthly", "annual_income", times=12
    ),
    "balance_to_salary_ratio": Ratio("monthly_balance", "monthly_inhand_salary"),
    "payment_stress_ratio": Ratio("total_emi_per_month", "monthly_inhand_salary"),
}


def feature_names(df: DataFrame) -> list[str]:
    """Return all column names except key, metadata, label, weight and PII columns."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the numeric features."""
    return [
        name
        for name in feature_names(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def categorical_feature_names(df: DataFrame) -> list[str]:
    """Return the names of the string features, excluding free-text columns."""
    string_columns = [
        name
        for name in feature_names(df)
        if isinstance(df.schema[name].dataType, StringType)
    ]
    return [name for name in string_columns if name not in FREE_TEXT_COLUMNS]


def age_band() -> Column:
    """Return the applicant's age, rounded down to a multiple of ten."""
    return F.col("age") - F.pmod("age", 10)


@cache_per_context
def _build_ratio_columns() -> dict[str, Column]:
    return {name: ratio.value() for name, ratio in RATIOS.items()}


def with_ratios(financials: DataFrame) -> DataFrame:
    """Add the affordability ratios to cleaned credit reports. A ratio is 0 unless its income is positive."""
    return financials.withColumns(_build_ratio_columns())


def with_features(cleaned: DataFrame, source: Source) -> tuple[DataFrame, list[str]]:
    """Return a source's cleaned rows with derived features added, and the names of all its features."""
    if source is FINANCIALS:
        cleaned = with_ratios(cleaned)
    return cleaned, (
        source.measures_among(cleaned.columns)
        if source.measure_prefix
        else feature_names(cleaned)
    )


def build_feature_views(
    silver: Mapping[str, DataFrame], selected_features: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Select the key and feature columns of each customer source in ``silver``.

    Lookups shuffle snapshots as whole rows, so jobs that need few features should list them in ``selected_features``.
    """

    def build_view(source: Source) -> DataFrame:
        df, names = with_features(silver[source.name], source)
        return df.selectExpr(
            *SNAPSHOT_KEY,
            *quote_all(
                name
                for name in names
                if selected_features is None or name in selected_features
            )
        )

    return {
        source.name: build_view(source)
        for source in CUSTOMER_SOURCES
        if source.name in silver
    }


def unpivot_numeric_features(
    df: DataFrame, id_columns: Sequence[str] = (), names: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot numeric features to long format: ``id_columns``, ``feature_name`` and ``value`` (a double).

    NaN and infinite values become null. The long format lets one aggregation compute statistics for all features.
    """
    unpivoted = df.unpivot(
        list(id_columns),
        quote_all(names or numeric_feature_names(df)),
        "feature_name",
        "value",
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def pad_missing_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Append a row of nulls per feature, so features with no data still appear when grouping by ``feature_name``."""
    return union_tables(
        [
            df,
            create_literal_df(
                df.sparkSession, ([name] for name in names), "feature_name string"
            ),
        ]
    )
