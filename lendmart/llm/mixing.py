"""Mix sources to target weights by capped water-filling.

The budget is allocated in proportion to weight. A source that would be repeated more than ``max_epochs`` times is
capped, and its excess is redistributed to the other sources by weight until none exceeds its cap. Each document is then
repeated once per full epoch of its source. For the remaining fractional epoch, a source's documents are ordered by a
seeded hash (``lot``) and sampled once more, up to the cutoff that brings the total size closest to the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.tasks import scratch_space
from lendmart.operators.cumulative import with_running_counts
from lendmart.operators.salting import look_up
from lendmart.sources.tables import StoredTable
from lendmart.sources.workspace import write_temp_table

# Broadcast the sources table up to this size on disk; use a salted join above it.
BROADCAST_BYTES = 4 * 2**20

# Sizes are pre-aggregated into 2 ** _BAND_BITS hash ranges (bands), so only one band per source needs sorting.
_BAND_BITS = 12


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return F.zeroifnull(F.regexp_count(quote(text), F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern`` in ascending source order, nulls last."""
    sources = docs.select(F.col(quote(source_column)).alias("source")).distinct()
    sources = sources.withColumns(
        {"all": F.lit(0), "is_null": F.isnull("source"), "sources": F.lit(1)}
    )
    ranked = with_running_counts(sources, "all", ["is_null", "source"], ["sources"])
    weight = F.lit([float(weight) for weight in pattern])[
        F.col("sources_before") % len(pattern)
    ]
    return ranked.select("source", weight.alias("weight"))


def _null_safe_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(source.alias("name")).alias("key")


def _join_sources(rows: DataFrame, sources: StoredTable) -> DataFrame:
    if sources.size_in_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(sources.read()), "key", "left")
    return look_up(rows, sources.read(), "key", "lot")


def _with_remaining_quota(rows: DataFrame, order: str) -> DataFrame:
    """Subtract the cumulative ``size`` of the preceding rows in the same source from each row's ``need``."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order)
    ) - F.col("size")
    return rows.withColumn("need", F.col("need") - preceding_size)


@dataclass(frozen=True)
class SourceMix:
    """A data mixture of ``budget`` times the corpus size, with each source repeated at most ``max_epochs`` times.

    ``weights`` has ``source`` and ``weight`` columns; multiple weights for one source are summed. Null is treated as a
    regular source. Sources with no positive weight or no words are not sampled. If the budget exceeds the combined
    caps, every weighted source is sampled at its cap. Each source's sampled size is within half a document of its
    target.

    Size defaults to the word count unless ``size`` is given; a null or empty text has size 0, and long texts are never
    truncated. The sampling hash depends only on the ID and the seed, so reruns are deterministic. Rows with duplicate
    or null IDs are all counted, and are sampled as a group. Empty input yields empty output.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    size: Column | None = None
    id_column: str = "doc_id"
    source_column: str = "source"

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite each row's ``size`` and ``repeats``, and its source's ``source_size`` and ``target``."""
        added_columns = ("size", "source_size", "target", "repeats")
        other_columns = (
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in added_columns
        )
        return self._with_repeats(docs).select(*other_columns, *added_columns)

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each input row emitted unchanged ``repeats`` times."""
        return (
            self._with_repeats(docs)
            .select(F.explode(F.array_repeat("row", "repeats")))
            .select("col.*")
        )

    def _with_repeats(self, docs: DataFrame) -> DataFrame:
        size = (
            word_count()
            if self.size is None
            else F.greatest(self.size.cast("bigint"), F.lit(0))
        )
        sampling_hash = F.xxhash64(F.lit(self.seed), quote(self.id_column)).alias("lot")
        join_key = _null_safe_key(F.col(quote(self.source_column)))
        rows = docs.select(
            F.struct("*").alias("row"), join_key, sampling_hash, size.alias("size")
        )
        repeats = F.col("epochs") + F.when(
            F.col("lot") <= F.col("last_lot"), 1
        ).otherwise(0)
        return _join_sources(rows, self._plan(rows.drop("row"))).withColumn(
            "repeats", repeats.cast("int")
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each source's ``target`` by raising the size per unit of weight until no more sources are capped."""
        weight = F.col("weight")
        size = F.col("source_size")
        cap = size * float(self.max_epochs)
        size_per_weight, prev_n_capped = 0.0, -1
        while True:
            is_capped = (weight > 0) & (weight * size_per_weight >= cap)
            n_capped, capped_size, uncapped_weight, total_size = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
                F.sum(size),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return sources.withColumn(
                    "target", F.least(cap, weight * size_per_weight)
                )
            size_per_weight = (
                self.budget * total_size - (capped_size or 0)
            ) / uncapped_weight
            prev_n_capped = n_capped

    def _plan(self, rows: DataFrame) -> StoredTable:
        """Compute each source's size, target, full ``epochs`` and fractional-epoch hash cutoff (``last_lot``)."""
        with scratch_space(rows.sparkSession) as scratch:
            banded_rows = scratch.materialize(
                rows.withColumn("band", F.shiftright("lot", 64 - _BAND_BITS))
            )
            bands = scratch.materialize(
                banded_rows.groupBy("key", "band").agg(F.sum("size").alias("size"))
            )
            valid_weight = F.when(~F.isnan("weight"), F.col("weight").cast("double"))
            weights = self.weights.groupBy(_null_safe_key(F.col("source"))).agg(
                F.sum(valid_weight).alias("weight")
            )
            sources = (
                bands.groupBy("key")
                .agg(F.sum("size").alias("source_size"))
                .join(weights, "key", "left")
            )
            sources = self._targets(
                scratch.materialize(
                    sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
                )
            )
            sources = sources.withColumn(
                "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
            )

            quotas = sources.selectExpr("key", "target - epochs * source_size AS need")
            cutoff_bands = _with_remaining_quota(
                bands.join(quotas, "key"), "band"
            ).filter("need > 0 AND need <= size")
            cutoff_bands = scratch.store(
                cutoff_bands.selectExpr("key", "band AS last_band", "need")
            )
            cutoff_band_rows = _join_sources(banded_rows, cutoff_bands).filter(
                "band = last_band"
            )
            cutoff_band_rows = cutoff_band_rows.groupBy("key", "need", "lot").agg(
                F.sum("size").alias("size")
            )
            cutoff = F.coalesce(
                F.max(F.when(F.col("size") < 2 * F.col("need"), F.col("lot"))),
                F.min("lot") - 1,
            )
            cutoffs = (
                _with_remaining_quota(cutoff_band_rows, "lot")
                .groupBy("key")
                .agg(cutoff.alias("last_lot"))
            )
            return write_temp_table(sources.drop("weight").join(cutoffs, "key", "left"))
