"""Run Python functions over size-bounded Arrow batches without requiring this package to be installed on executors."""

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import lengths_to_offsets, run_offsets
from lendmart.sources.files import write_bytes
from lendmart.sources.workspace import Scratch

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
BYTES_PER_SLICE = 2**20

_PACKAGE = Path(__file__).parents[1]
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, once per application."""
    if spark.sparkContext in _contexts_with_package:
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for file in _PACKAGE.rglob("*.py"):
            zip_file.write(file, file.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(
        write_bytes(spark, f"{Scratch(spark).new_path()}.zip", archive.getvalue())
    )
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory for a multi-step job and temporarily enable shuffle file cleanup after each step."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _slice_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Group whole strings or lists into slices of about ``target_size``. An oversized value ends its slice."""
    lengths = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    boundaries = run_offsets(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
    ).tolist()
    return map(slice, boundaries, boundaries[1:])


def select_texts_with_ids(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``, dropping rows with a null id."""
    doc_id = F.col(quote(id_column)).cast("bigint")
    text = F.col(quote(text_column)).cast("string")
    return docs.select(doc_id.alias("doc_id"), text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(doc_ids, texts)`` for each slice of the batches produced by ``select_texts_with_ids``."""
    for batch in batches:
        for row_slice in _slice_by_size(batch["text"], BYTES_PER_SLICE):
            yield batch["doc_id"][row_slice].to_numpy(), batch["text"][row_slice]


def _release_freed_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``work`` with ``mapInArrow``, releasing freed memory afterwards."""
    ship_package(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def compute_arrow_columns(
    rows: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence],
    fields: dict[str, str],
    slice_size: int = BYTES_PER_SLICE,
) -> dict[str, Column]:
    """Build named columns with an Arrow UDF. ``compute`` maps a slice of strings or lists to one array per field.

    ``fields`` maps column names to Spark types. Only ``input_column`` is serialized to Python, once for all fields.
    """
    ship_package(rows.sparkSession)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _slice_by_size(batch, slice_size):
                yield pa.StructArray.from_arrays(
                    compute(batch[row_slice]), names=list(fields)
                )
        _release_freed_memory()

    result = F.arrow_udf(compute_slices, ", ".join(map(" ".join, fields.items())))(
        input_column
    )
    return {name: result[name] for name in fields}
