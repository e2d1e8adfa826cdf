"""Features built only from records that had been loaded by the application date.

The feature store uses snapshot dates alone, so late-arriving or corrected records leak into applications decided
before they were loaded. A model trained on the table built here sees only data that is available at inference time.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import CUSTOMER_SOURCES
from lendmart.features.lookup import applications
from lendmart.features.views import (
    APPLICATION_KEY,
    SNAPSHOT_KEY,
    feature_names,
    pad_missing_features,
    with_features,
)
from lendmart.functions.columns import as_struct, quote_all
from lendmart.operators.asof import asof_join
from lendmart.operators.changes import compare_fields
from lendmart.operators.dedup import latest_per_key

_RECENCY_COLUMNS = ["snapshot_date", "record_id"]


def known_from() -> Column:
    """Return the date a record becomes known: the later of its snapshot date and load date."""
    return F.greatest("snapshot_date", "load_date")


def _join_known_records(
    spine: DataFrame, records: Mapping[str, DataFrame], how: str
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Join each source's latest record known on ``loan_start_date`` as a struct; also return feature names by source."""
    snapshots, names_by_source = {}, {}
    for source in CUSTOMER_SOURCES:
        df, names_by_source[source.name] = with_features(
            records[source.name].dropna(subset=SNAPSHOT_KEY), source
        )
        with_known_from = df.withColumn("known_from", known_from())
        projected = with_known_from.selectExpr(
            "customer_id",
            "known_from",
            *_RECENCY_COLUMNS,
            *quote_all(names_by_source[source.name]),
        )
        snapshots[source.name] = latest_per_key(
            projected, ["customer_id", "known_from"], _RECENCY_COLUMNS
        )
    date_columns = {"point_date": "loan_start_date", "snapshot_date": "known_from"}
    return (
        asof_join(
            spine,
            snapshots,
            key="customer_id",
            how=how,
            rank_by=_RECENCY_COLUMNS,
            **date_columns,
        ),
        names_by_source,
    )


def features_as_known(loans: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Build the feature store columns from each source's latest record known on the application date.

    ``records`` must include all versions, because a superseded version may have been the only one available at the time.
    """
    joined, names_by_source = _join_known_records(
        applications(loans, "loan_start_date"), records, "inner"
    )
    features = (
        f"{source}.{name}"
        for source in names_by_source
        for name in quote_all(names_by_source[source])
    )
    return joined.selectExpr(*APPLICATION_KEY, *features)


def compare_with_known(
    features: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Count, per feature, the feature store rows whose value differs from the one known on the application date.

    The count includes ``not_arrived`` rows, for which the source had delivered no record by that date.
    """
    spine = features.select(
        *APPLICATION_KEY, as_struct(feature_names(features)).alias("stored")
    )
    joined, names_by_source = _join_known_records(spine, records, "left")

    def build_match_flags(source: str) -> Column:
        null_flags = F.array_repeat(F.lit(None), len(names_by_source[source]))
        return F.when(
            F.isnotnull(source),
            compare_fields("stored", source, names_by_source[source]),
        ).otherwise(null_flags)

    all_names = [name for source in names_by_source for name in names_by_source[source]]
    flags_by_feature = F.map_from_arrays(
        F.lit(all_names), F.concat(*map(build_match_flags, names_by_source))
    )
    comparisons = joined.select(
        "customer_id", F.explode(flags_by_feature).alias("feature_name", "agrees")
    )
    application_count = F.count("customer_id")
    mismatch_count = application_count - F.count_if("agrees")
    return (
        pad_missing_features(comparisons, all_names)
        .groupBy("feature_name")
        .agg(
            application_count.alias("applications"),
            mismatch_count.alias("differing"),
            (application_count - F.count("agrees")).alias("not_arrived"),
            F.try_divide(mismatch_count, application_count).alias("differing_share"),
        )
    )
