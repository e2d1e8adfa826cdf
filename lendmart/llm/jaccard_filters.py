"""Candidate filters for the Jaccard similarity join. None of them produces false negatives."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import all_of, struct_of
from lendmart.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_segment_ids,
    sum_by_key,
)
from lendmart.llm.parcels import rebatch_matrices
from lendmart.llm.shingles import ShingleSets, Threshold
from lendmart.llm.tasks import compute_arrow_columns, map_batches, iter_text_slices
from lendmart.operators.salting import salted_lookup_join
from lendmart.sources.workspace import Scratch

# Each shingle's posting list is hash-partitioned into cells of roughly this many documents.
DOCUMENTS_PER_CELL = 1024

_BITMAPS, _BITMAP_WORDS = 4, 8
_SHINGLES_PER_SLICE = 2**17


def count_singleton_shingles(
    texts: DataFrame, width: int, hash_cutoff: int
) -> DataFrame:
    """Return ``n_lone`` per ``doc_id``: the number of shingles unique to it that hash below ``hash_cutoff``."""

    def extract_occurrences(doc_ids: np.ndarray, text_slice: pa.Array) -> np.ndarray:
        shingles, offsets = ShingleSets.of(text_slice, width)
        sampled = np.flatnonzero(shingles < hash_cutoff)
        return np.vstack(
            [
                shingles[sampled],
                np.ones_like(sampled),
                doc_ids[offsets_to_segment_ids(offsets)[sampled]],
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_matrices(
            extract_occurrences(*doc_slice) for doc_slice in iter_text_slices(batches)
        ):
            yield pa.record_batch(
                list(sum_by_key(chunk)), ["shingle", "holders", "id_sum"]
            )

    partial_counts = map_batches(
        texts, count_partition, "shingle bigint, holders bigint, id_sum bigint"
    )
    # A shingle that occurs in only one document has a single id_sum, which equals that document's ID.
    counts = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("id_sum").alias("doc_id")
    )
    return (
        counts.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("n_lone"))
    )


def _build_bitmaps(sets: pa.Array) -> list[pa.Array]:
    shingles, offsets = from_list_array(sets)
    shingles = shingles.to_numpy()
    set_ids = offsets_to_segment_ids(offsets)
    bitmaps = np.zeros((len(sets), _BITMAPS, _BITMAP_WORDS), dtype=np.int64)
    for bitmap_index in range(_BITMAPS):
        bits = shingles >> 12 * bitmap_index
        np.bitwise_xor.at(
            bitmaps[:, bitmap_index],
            (set_ids, (bits >> 6) % _BITMAP_WORDS),
            1 << (bits & 63),
        )
    return [
        to_list_array(
            bitmaps.ravel(), _BITMAPS * _BITMAP_WORDS * np.arange(len(offsets))
        )
    ]


def build_prefix_postings(
    sets: DataFrame, threshold: Threshold, scratch: Scratch
) -> DataFrame:
    """Build postings for each set's prefix: its rarest shared shingles, one of which any similar set must contain.

    ``rest`` is the number of shingles from this one onward, ordered by ascending document frequency. It bounds the
    overlap of two sets whose rarest common shingle is this one (Xiao, Wang, Lin and Yu, "Efficient similarity joins
    for near duplicate detection").

    Each shared shingle also toggles one bit in each of the set's ``bitmaps``, which are stored only on its first
    posting. The symmetric difference of two sets is at least their singleton counts (``lone``) plus the Hamming
    distance between any pair of corresponding bitmaps (Sandes, Teodoro and Melo, "Bitmap filter", 2017).
    """
    exploded = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    counts = scratch.materialize(
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared = salted_lookup_join(
        exploded, counts, ["shingle"], "holders", "doc_id"
    ).filter("holders IS NOT NULL")
    by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias(
        "shared"
    )
    sizes = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("size"))
    ranked = (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(by_frequency)
        .join(sizes, "doc_id")
    )

    n_shared = F.size("shared").cast("bigint")
    fields = {"bitmaps": "array<bigint>"}
    prefix = F.filter(
        "shared",
        lambda _, position: threshold.can_be_met(n_shared - position, F.col("size")),
    )
    bitmaps = compute_arrow_columns(
        ranked, F.col("shared.shingle"), _build_bitmaps, fields, _SHINGLES_PER_SLICE
    )
    prefixes = ranked.withColumns({"n_shared": n_shared, "prefix": prefix, **bitmaps})
    return prefixes.select("*", F.posexplode("prefix").alias("place", "posted")).select(
        "posted.shingle",
        F.ceil(F.col("posted.holders") / DOCUMENTS_PER_CELL).alias("cells"),
        "doc_id",
        "size",
        F.expr("n_shared - place AS rest"),
        F.expr("size - n_shared AS lone"),
        F.expr("if(place = 0, bitmaps, array()) AS bitmaps"),
    )


def _posting() -> Column:
    return F.struct("doc_id", "size", "rest", "lone", "component")


def find_cross_component_lists(postings: DataFrame) -> DataFrame:
    """Return the shingles whose postings span multiple components, with the ``largest`` component and a ``hub``.

    The hub is the document with the least rare content, typically the original in a cluster of edited copies.
    """
    priority = F.col("size") - 2 * F.col("rest")
    by_component = postings.groupBy("shingle", "cells", "component").agg(
        F.count("*").alias("members"),
        F.min(F.struct(priority.alias("priority"), _posting().alias("of"))).alias(
            "hub"
        ),
    )
    lists = by_component.groupBy("shingle", "cells").agg(
        F.sum("members").alias("length"),
        F.max(F.struct("members", "component")).alias("largest"),
        F.min("hub").alias("hub"),
    )
    return lists.filter("length > largest.members")


def _replicate_across_cells(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))


def _join_posting_lists(postings: DataFrame, lists: DataFrame) -> DataFrame:
    cell = F.pmod(F.xxhash64("doc_id"), F.col("cells")).alias("cell")
    return postings.select("shingle", cell, _posting().alias("b")).join(
        _replicate_across_cells(lists), ["shingle", "cell"]
    )


def _min_symmetric_difference(a: Column, b: Column, bitmap_index: int = 0) -> Column:
    word_indices = range(
        bitmap_index * _BITMAP_WORDS, (bitmap_index + 1) * _BITMAP_WORDS
    )
    hamming_distances = (
        F.bit_count(a["bitmaps"][i].bitwiseXOR(b["bitmaps"][i])) for i in word_indices
    )
    return sum(hamming_distances, start=a["lone"] + b["lone"])


def _passes_bitmap_filter(a: Column, b: Column, threshold: Threshold) -> Column:
    max_overlaps = (
        F.shiftright(a["size"] + b["size"] - _min_symmetric_difference(a, b, i), 1)
        for i in range(_BITMAPS)
    )
    return all_of(
        threshold.is_met(overlap, a["size"], b["size"]) for overlap in max_overlaps
    )


def _is_candidate_pair(a: Column, b: Column, threshold: Threshold) -> Column:
    return (a["component"] != b["component"]) & threshold.is_met(
        F.least(a["rest"], b["rest"]), a["size"], b["size"]
    )


def find_hub_candidates(
    postings: DataFrame, lists: DataFrame, threshold: Threshold
) -> DataFrame:
    """Pair each document ``b`` with its best candidate hub ``a`` from another component, if there is one."""
    pairs = _join_posting_lists(postings, lists).withColumn("a", F.col("hub.of"))
    pairs = pairs.filter(_is_candidate_pair(F.col("a"), F.col("b"), threshold))
    best_hub = F.min(
        F.struct("hub.priority", F.col("a.doc_id").alias("a"), "cells")
    ).alias("best")
    return (
        pairs.groupBy(F.col("b.doc_id").alias("b"))
        .agg(best_hub)
        .select("best.a", "b", "best.cells")
    )


def find_candidate_partners(
    postings: DataFrame,
    bitmaps: DataFrame,
    threshold: Threshold,
    scratch: Scratch,
    max_partners: int | None = None,
) -> DataFrame:
    """Return candidate ``partners`` from other components for each document ``a`` and cell, likeliest match first.

    Every cross-component pair has a document outside the largest component of its posting list. Only those documents
    probe the list, which avoids self-joining a large cluster that is already connected. If ``max_partners`` is set,
    ``has_more`` flags the rows with candidates left for a later call.
    """
    lists = scratch.materialize(find_cross_component_lists(postings))
    entries = _join_posting_lists(postings, lists).join(
        bitmaps, F.col("b.doc_id") == F.col("doc_id")
    )
    a = F.col("a")
    with_bitmaps = F.col("b").withField("bitmaps", F.col("bitmaps")).alias("b")
    entries = scratch.materialize(
        entries.select("shingle", "cell", "cells", "largest", with_bitmaps)
    )
    probes = entries.filter("b.component != largest.component").selectExpr(
        "shingle", "cells", "b AS a"
    )
    cells = entries.groupBy("shingle", "cell").agg(F.collect_list("b").alias("listed"))
    candidates = F.filter(
        "listed",
        lambda b: _is_candidate_pair(a, b, threshold)
        & _passes_bitmap_filter(a, b, threshold),
    )
    scored = F.transform(
        candidates,
        lambda b: struct_of(
            difference=_min_symmetric_difference(a, b), doc_id=b["doc_id"]
        ),
    )
    # Wrapping the candidate search in explode stops Spark from duplicating it in the downstream filter.
    partners = F.explode(F.array(F.sort_array(scored)["doc_id"])).alias("partners")
    matches = (
        _replicate_across_cells(probes)
        .join(cells, ["shingle", "cell"])
        .select("a.doc_id", "cells", partners)
    )
    limit = F.size("partners") if max_partners is None else F.lit(max_partners)
    limit_columns = {
        "partners": F.slice("partners", 1, limit),
        "has_more": F.size("partners") > limit,
    }
    return (
        matches.filter("size(partners) > 0")
        .withColumns(limit_columns)
        .withColumnRenamed("doc_id", "a")
    )


def to_candidate_pairs(partners: DataFrame) -> DataFrame:
    """Explode the output of ``find_candidate_partners`` into pairs, deduplicated regardless of direction."""
    pairs = partners.select("a", F.explode("partners").alias("b"), "cells")
    by_pair = pairs.groupBy(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    )
    return by_pair.agg(
        F.min("a").alias("a"), F.max("b").alias("b"), F.max("cells").alias("cells")
    ).drop("low", "high")
