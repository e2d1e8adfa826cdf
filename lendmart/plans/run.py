"""Entry point for the end-to-end pipeline from CSV sources to gold tables."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lendmart.catalog import SOURCES
from lendmart.plans.layers import (
    Datamart,
    Layer,
    build_bronze,
    build_gold,
    build_silver,
    open_sources,
    read_layer,
)
from lendmart.sources.run_state import RunState


def source_paths(
    source_dir: str, file_names: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return each source's export path, using the source name unless ``file_names`` overrides it."""
    overrides = file_names or {}
    return {
        source.name: f"{source_dir}/{overrides.get(source.name, source.name)}"
        for source in SOURCES
    }


def _fingerprint_sources(spark: SparkSession, paths: Mapping[str, str]) -> str:
    """Hash the paths, sizes and modification times of the source files without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths.values()))
    )
    file_count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}-{digest}"


def run_datamart(
    spark: SparkSession,
    source_dir: str,
    base_dir: str,
    *,
    file_names: Mapping[str, str] | None = None,
    infer_types: bool = False,
    before_table: Callable[[str, str], None] | None = None,
) -> dict[str, Layer]:
    """Build all eleven tables under ``base_dir`` from the CSV exports in ``source_dir``, and return them by layer.

    Existing tables are overwritten, unless the previous run was interrupted and its sources are unchanged. In that
    case the run is resumed: completed tables are kept and the remaining ones are built.
    """
    paths = source_paths(source_dir, file_names)
    sources = open_sources(spark, paths, infer_types)
    fingerprint = f"{_fingerprint_sources(spark, paths)}-{'inferred' if infer_types else 'declared'}"
    state = RunState.read(spark, base_dir)
    if state is None or state.finished or state.source_fingerprint != fingerprint:
        state = RunState(uuid.uuid4().hex, fingerprint)
        state.write(spark, base_dir)

    mart = Datamart(spark, base_dir, state.run_id, before_table)
    bronze = build_bronze(mart, sources)
    silver = build_silver(mart, read_layer(bronze))
    gold = build_gold(mart, read_layer(silver))
    replace(state, finished=True).write(spark, base_dir)
    return {"bronze": bronze, "silver": silver, "gold": gold}
