"""Build a datamart from the central exports and branch CSV files.

For the same entity and date, central records take precedence over branch records, and later files or lines take
precedence over earlier ones. Every activity measure found in a file header becomes a double column.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.catalog import CLICKSTREAM, CUSTOMER_SOURCES, SOURCES, Source
from lendmart.cleaning.steps import clean_records
from lendmart.features.lookup import join_latest_snapshots
from lendmart.features.views import APPLICATION_KEY, WEIGHT_COLUMN, SNAPSHOT_KEY
from lendmart.functions.columns import as_array, quote, quote_all
from lendmart.functions.numbers import array_sum
from lendmart.functions.parsing import as_text
from lendmart.inbound.records import (
    STATUS_OK,
    filter_source_files,
    map_fields_by_header,
    with_status,
)
from lendmart.operators.dedup import latest_per_key
from lendmart.operators.reshape import union_tables
from lendmart.operators.salting import repeat_rows
from lendmart.plans.layers import Datamart, Layer, build_bronze, build_gold, read_layer

_LINEAGE_COLUMNS = ["file_id", "record_no"]


def _resolve_columns(files: DataFrame, source: Source) -> list[str]:
    """Return the source's declared columns, followed by any extra measures found in the file headers."""
    if not source.measure_prefix:
        return source.columns
    names_df = files.select(F.explode("header").alias("name")).filter(
        F.col("name").startswith(source.measure_prefix)
    )
    header_measures = {
        name for (name,) in names_df.select(F.lower("name")).distinct().collect()
    }
    return [*source.columns, *sorted(header_measures - set(source.columns))]


def _union_file_records(
    raw: DataFrame, valid_files: DataFrame, source: Source
) -> DataFrame:
    """Union central and branch records, with measures as strings to preserve fractional values."""
    files = filter_source_files(valid_files, source)
    columns = _resolve_columns(files, source)
    branch_df = map_fields_by_header(files, columns, ["load_date"]).select(
        *quote_all(columns), "load_date", *_LINEAGE_COLUMNS
    )
    central_df = raw.withColumns(
        {name: as_text(quote(name)) for name in source.measures_among(raw.columns)}
    )
    return union_tables([central_df, branch_df])


def _clean_and_deduplicate(bronze: DataFrame, source: Source) -> DataFrame:
    return latest_per_key(
        clean_records(bronze, source), source.key, ["record_id", *_LINEAGE_COLUMNS]
    )


def build_with_branch_files(
    mart: Datamart, raw: Mapping[str, DataFrame], files: DataFrame
) -> dict[str, Layer]:
    """Build all layers. Files with invalid headers are quarantined in ``bronze/unusable_files`` with their status."""
    checked = with_status(files)
    is_valid = F.col("status") == STATUS_OK
    sources = {
        source.name: _union_file_records(
            raw[source.name], checked.filter(is_valid), source
        )
        for source in SOURCES
    }
    bronze = build_bronze(
        mart,
        sources
        | {"unusable_files": checked.filter(~is_valid).drop("header", "lower_names")},
    )
    silver = mart.store(
        "silver",
        {
            source.name: partial(
                _clean_and_deduplicate, bronze[source.name].read(), source
            )
            for source in SOURCES
        },
    )
    gold = build_gold(
        mart,
        {name: df.drop(*_LINEAGE_COLUMNS) for name, df in read_layer(silver).items()},
    )
    return {"bronze": bronze, "silver": silver, "gold": gold}


def summarize_branch_snapshots(layers: Mapping[str, Layer]) -> DataFrame:
    """Return the ML dataset with each row's activity measures summed and a count of its branch-sourced snapshots."""
    dataset = layers["gold"]["ml_ready_dataset"].read()
    silver = read_layer(layers["silver"])
    lineage = {
        source.name: silver[source.name].select(*SNAPSHOT_KEY, "file_id")
        for source in CUSTOMER_SOURCES
    }
    distinct_rows = dataset.groupBy(quote_all(dataset.columns)).agg(
        F.count("*").alias(WEIGHT_COLUMN)
    )
    measures = CLICKSTREAM.measures_among(dataset.columns)
    summary = join_latest_snapshots(distinct_rows, lineage, "loan_start_date").select(
        *APPLICATION_KEY,
        F.lit(len(measures)).alias("activity_features"),
        array_sum(as_array(measures)).alias("fe_total"),
        sum(F.isnotnull(f"{name}.file_id").cast("int") for name in lineage).alias(
            "branch_snapshots"
        ),
        *quote_all(
            name
            for name in distinct_rows.columns
            if name not in (*APPLICATION_KEY, *measures)
        ),
    )
    return repeat_rows(summary, WEIGHT_COLUMN, APPLICATION_KEY)
