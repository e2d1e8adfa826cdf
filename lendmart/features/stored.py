"""Gold table loaders that read from a datamart when available and otherwise compute from raw exports."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from lendmart.features.dataset import (
    build_labelled_applications,
    to_weighted_rows,
    with_label_counts,
)
from lendmart.features.lookup import application_features
from lendmart.inputs import Inputs


def feature_rows(inputs: Inputs) -> DataFrame:
    """Load the feature store rows."""
    return (
        inputs.gold("feature_store")
        if inputs.is_datamart
        else application_features(inputs.for_lookups())
    )


def load_application_rows(
    inputs: Inputs, needed: Collection[str] | None = None
) -> DataFrame:
    """Load the feature store rows with their ``label_counts``. Features not listed in ``needed`` may be omitted."""
    if inputs.is_datamart:
        return with_label_counts(
            inputs.gold("feature_store"), inputs.gold("label_store")
        )
    return build_labelled_applications(inputs.all_silver(), needed)


def load_weighted_dataset(
    inputs: Inputs, needed: Collection[str] | None = None
) -> DataFrame:
    """Load the joined features and labels as distinct rows weighted by ``copies``."""
    return to_weighted_rows(load_application_rows(inputs, needed))
