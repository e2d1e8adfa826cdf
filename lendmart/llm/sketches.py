"""Bottom-k sketches of word shingles, implemented using only Spark built-in functions.

A sketch is the ascending array of the ``k`` smallest distinct shingle hashes (Broder, "On the resemblance and
containment of documents", 1997). The sketch of a union is the bottom ``k`` of the merged sketches, so chunks of a text
or corpus can be sketched independently. Estimates are exact for sets with fewer than ``k`` shingles; for larger sets
the error is about ``1 / sqrt(k)``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import ColumnOrName, as_column, quote, quote_all


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would re-evaluate it per element inside a lambda."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds sketches of ``k`` hashes over shingles of ``width`` lowercased words, split on ASCII whitespace.

    A text with fewer words yields one shingle. Null, empty or blank text yields an empty sketch. Two empty sketches
    have resemblance 1, and an empty sketch is contained in any other. Texts are never truncated and are processed in
    chunks of ``part_size`` shingles. Identical texts have identical sketches.
    """

    k: int = 128
    width: int = 5
    part_size: int = 4096

    def sketch(self, text: ColumnOrName) -> Column:
        """Compute the sketch of a text by merging its chunks incrementally."""

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.width, F.lit(0))

            def hash_shingle(position: Column) -> Column:
                return F.xxhash64(
                    *(F.get(words, position + shift) for shift in range(self.width))
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                positions = F.sequence(
                    chunk_start, F.least(chunk_start + self.part_size - 1, last_start)
                )
                return self.merge(acc, F.transform(positions, hash_shingle))

            empty = F.array().cast("array<bigint>")
            chunk_starts = F.sequence(F.lit(0), last_start, F.lit(self.part_size))
            return F.when(
                F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return _bind_once(
            F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), sketch_words
        )

    def merge(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Return the sketch of the union of two sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def distinct_count(self, sketch: ColumnOrName) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash (the KMV estimator)."""
        normalized_kth_hash = F.try_element_at(sketch, F.lit(self.k)) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), normalized_kth_hash), F.size(sketch)
        )

    def _samples(
        self, left: ColumnOrName, right: ColumnOrName, estimator: Callable[..., Column]
    ) -> Column:
        """Apply ``estimator`` to the two set sizes and their overlap within the hash range both sketches cover."""
        upper_bound = F.least(
            *(F.try_element_at(side, F.lit(self.k)) for side in (left, right)),
            F.lit(2**63 - 1)
        )

        def estimate_in_range(max_hash: Column) -> Column:
            sizes = (
                F.size(F.filter(side, lambda value: value <= max_hash))
                for side in (left, right)
            )
            return _bind_once(
                F.size(F.array_intersect(left, right)),
                lambda overlap: estimator(*sizes, overlap),
            )

        return _bind_once(upper_bound, estimate_in_range)

    def resemblance(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1."""
        return self._samples(
            left,
            right,
            lambda a, b, overlap: F.when(a + b == 0, 1.0).otherwise(
                overlap / (a + b - overlap)
            ),
        )

    def containment(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the fraction of ``left`` contained in ``right``. Null if ``left`` is comparatively too small."""
        estimate = self._samples(
            left, right, lambda a, _, overlap: F.try_divide(overlap, a)
        )
        return F.when(F.size(left) == 0, 1.0).otherwise(estimate)

    def with_sketches(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the ``sketch`` column without a shuffle. Duplicate rows are preserved."""
        return docs.withColumn("sketch", self.sketch(quote(text_column)))

    def merge_groups(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate to one ``sketch`` per group, e.g. per source. Null keys form a group; null sketches count as empty.

        Each task pre-aggregates its rows and shuffles at most ``k`` hashes per group, so groups can be of any size.
        """
        hashes = sketches.select(
            F.struct(*quote_all(keys)).alias("key"),
            F.explode_outer("sketch").alias("hash"),
        )
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("place", rank).filter(F.col("place") <= self.k)
        )
        return (
            bottom_k.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
            .select("key.*", "sketch")
        )


def to_fingerprint(sketch: ColumnOrName) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Parse a hexadecimal fingerprint back into a sketch."""
    hex_hashes = F.regexp_extract_all(as_column(fingerprint), F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("bigint"))
