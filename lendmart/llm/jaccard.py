"""Exact Jaccard similarity join on word n-grams using vertical partitioning.

Based on Rong, Lin, Silva, Wang, Lu and Du, "Fast and scalable distributed set similarity joins for big data analytics"
(ICDE 2017). N-grams are ordered by hash, and the hash range is partitioned into equal-width fragments. Each set is
split into one segment per fragment. The overlap of two documents is computed per fragment, and the partial overlaps
are summed per pair. Only this total determines whether the pair is linked.

Lossless filters reduce the number of candidate pairs. Identical sets form one equivalence class. A document is pruned
if its first fragments already contain too many n-grams that occur in no other document. The remaining documents are
paired only on their rarest shared n-grams (prefix filtering).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import to_list_array, offsets_to_segment_ids, run_offsets
from lendmart.llm.jaccard_filters import (
    to_candidate_pairs,
    find_hub_candidates,
    count_singleton_shingles,
    find_cross_component_lists,
    find_candidate_partners,
    build_prefix_postings,
)
from lendmart.llm.joins import broadcast_if_small, with_component_ids
from lendmart.llm.shingles import ShingleSets, Threshold
from lendmart.llm.tasks import (
    select_texts_with_ids,
    map_batches,
    iter_text_slices,
    scratch_space,
)
from lendmart.operators.components import connected_components
from lendmart.operators.dedup import latest_per_key
from lendmart.operators.reshape import union_tables
from lendmart.operators.salting import with_group_totals
from lendmart.sources.workspace import Scratch, materialize, write_temp_table

# Maximum unresolved candidates checked per document and cell in each pass. The final pass has no limit.
_CANDIDATE_LIMITS = (2, 64, None)


class _Index(NamedTuple):
    """The materialized ``members`` of all classes, plus the join inputs for the classes that may have a link."""

    members: DataFrame
    segments: DataFrame
    postings: DataFrame
    bitmaps: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are identified by a 64-bit hash. A text with
    fewer than ``width`` words is a single shingle. Null, empty or blank texts have no shingles and are never linked.
    Texts are never truncated, and the threshold is inclusive. Rows with a null id are dropped. Rows sharing an id count
    as one document, using their largest shingle set. Empty input gives empty output, and other columns are ignored.
    """

    width: int = 5
    threshold: float = 0.8
    fragment_bits: int = 3
    id_column: str = "doc_id"
    text_column: str = "text"

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between classes of identical shingle sets, and the class membership table.

        Links have columns ``a`` < ``b``, ``overlap`` and ``similarity``. Members have ``doc_id``, ``n_shingles`` and
        ``class_id`` (the smallest id with the same set). The link count is quadratic in the size of a near-duplicate
        cluster; ``components`` avoids enumerating all of them.
        """
        with scratch_space(docs.sparkSession) as scratch:
            index = self._index(docs, scratch)
            postings = index.postings.withColumn("component", F.col("doc_id"))
            candidates = find_candidate_partners(
                postings, index.bitmaps, self._threshold, scratch
            )
            matches = self._similar(to_candidate_pairs(candidates), index.segments)
            ordered_pairs = matches.withColumns(
                {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
            )
            return materialize(ordered_pairs), materialize(
                index.members.select("doc_id", "n_shingles", "class_id")
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` (smallest connected id) and ``class_id``."""
        with scratch_space(docs.sparkSession) as scratch:
            index = self._index(docs, scratch)
            labeled_df = with_component_ids(
                index.members, self._connect(index, scratch), "doc_id"
            )
            return materialize(
                labeled_df.select("doc_id", "n_shingles", "component_id", "class_id")
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Drop rows connected to a smaller id. All other rows, including those with a null id, are left unchanged."""
        duplicate_ids = (
            self.components(docs).filter("doc_id != component_id").select("doc_id")
        )
        duplicate_ids = broadcast_if_small(write_temp_table(duplicate_ids))
        return docs.join(
            duplicate_ids,
            docs[quote(self.id_column)] == duplicate_ids["doc_id"],
            "left_anti",
        )

    @property
    def _threshold(self) -> Threshold:
        return Threshold.of(self.threshold)

    def _members(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        def summarize_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, text_slice in iter_text_slices(batches):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **ShingleSets.of(text_slice, self.width).summary(),
                    }
                )

        summaries = map_batches(
            texts, summarize_shingles, "doc_id bigint, n_shingles bigint, digest binary"
        )
        largest_set = F.max(F.struct("n_shingles", "digest")).alias("largest")
        documents = summaries.groupBy("doc_id").agg(
            largest_set, F.count("*").alias("n_rows")
        )
        documents = scratch.materialize(
            documents.select("doc_id", "largest.*", "n_rows")
        )
        members = with_group_totals(
            documents, "digest", "doc_id", {"class_id": (F.min, "doc_id")}
        )
        return scratch.materialize(
            members.withColumn(
                "class_id", F.expr("if(n_shingles > 0, class_id, doc_id)")
            )
        )

    def _index(self, docs: DataFrame, scratch: Scratch) -> _Index:
        texts = select_texts_with_ids(docs, self.id_column, self.text_column)
        members = self._members(texts, scratch)

        # Scan enough fragments to cover well over the fraction of shingles that a matching set may be missing.
        n_fragments = 2**self.fragment_bits
        scan_fraction = (
            min(math.ceil(1.5 * (1 - self.threshold) * n_fragments + 0.01), n_fragments)
            / n_fragments
        )
        singleton_counts = count_singleton_shingles(
            texts, self.width, int(scan_fraction * 2**64) - 2**63 - 1
        )
        classes = members.filter("doc_id = class_id AND n_shingles > 0").join(
            singleton_counts, "doc_id", "left"
        )
        set_size = F.col("n_shingles")
        n_singletons = F.expr("if(n_rows = 1, zeroifnull(n_lone), 0)")
        candidates = classes.filter(
            self._threshold.can_be_met(set_size - n_singletons, set_size)
        )
        candidates = scratch.store(candidates.select("doc_id", "n_shingles"))

        candidate_texts = texts.join(
            broadcast_if_small(candidates).select("doc_id"), "doc_id", "left_semi"
        )
        segments = scratch.materialize(self._segments(candidate_texts))
        postings = scratch.materialize(
            build_prefix_postings(segments, self._threshold, scratch)
        )
        bitmaps = postings.filter("size(bitmaps) > 0").select("doc_id", "bitmaps")
        return _Index(members, segments, postings.drop("bitmaps"), bitmaps)

    def _segments(self, texts: DataFrame) -> DataFrame:
        """Vertically partition each document's ``shingles`` into one row per ``fragment``."""

        def split_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc_ids, text_slice in iter_text_slices(batches):
                sets = ShingleSets.of(text_slice, self.width)
                fragment_ids = (sets.shingles >> 64 - self.fragment_bits) + (
                    1 << self.fragment_bits >> 1
                )
                offsets = run_offsets(
                    (offsets_to_segment_ids(sets.offsets) << self.fragment_bits + 1)
                    + fragment_ids
                )
                field_arrays = [
                    pa.array(fragment_ids[offsets[:-1]]),
                    to_list_array(sets.shingles, offsets),
                ]
                segments = pa.StructArray.from_arrays(
                    field_arrays, ["fragment", "shingles"]
                )
                segments_by_doc = to_list_array(
                    segments, offsets.searchsorted(sets.offsets)
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, **sets.summary(), "segments": segments_by_doc}
                )

        segment_type = "struct<fragment: bigint, shingles: array<bigint>>"
        df = map_batches(
            texts,
            split_sets,
            f"doc_id bigint, n_shingles bigint, digest binary, segments array<{segment_type}>",
        )
        df = latest_per_key(df, ["doc_id"], ["n_shingles", "digest"])
        return df.select("doc_id", "n_shingles", F.inline("segments"))

    def _similar(self, candidates: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the candidate pairs whose total overlap across fragments meets the similarity threshold.

        A hub ``a`` may have very many candidates. To limit skew, they are grouped by cell and repartitioned before the
        hub's segments are replicated.
        """
        cell = F.pmod(F.xxhash64("b"), F.col("cells")).alias("cell")
        grouped = candidates.groupBy("a", cell).agg(
            F.collect_list("b").alias("partners")
        )
        repartitioned = grouped.join(
            segments.toDF("a", "a_size", "fragment", "of_a"), "a"
        ).repartition("a", "cell", "fragment")
        exploded = repartitioned.select(
            "a", "a_size", "fragment", "of_a", F.explode("partners").alias("b")
        )
        segment_pairs = exploded.join(
            segments.toDF("b", "b_size", "fragment", "of_b"), ["b", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("of_a", "of_b"))
        overlaps = segment_pairs.groupBy("a", "b", "a_size", "b_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        matches = overlaps.filter(
            self._threshold.is_met(F.col("overlap"), F.col("a_size"), F.col("b_size"))
        )
        return matches.selectExpr(
            "a", "b", "overlap", "overlap / (a_size + b_size - overlap) AS similarity"
        )

    def _connect(self, index: _Index, scratch: Scratch) -> DataFrame:
        """Compute exact connected components, skipping pairs that are already known to be connected.

        Documents are first compared with hubs, one pair each, and then with their top candidates in other components.
        Each new link eliminates more pairs, and iteration stops once a pass has checked every unresolved pair.
        """
        links = []

        def update_components(pairs: DataFrame) -> DataFrame:
            links.append(
                scratch.materialize(
                    self._similar(pairs, index.segments).select("a", "b")
                )
            )
            return connected_components(union_tables(links), scratch)

        initial_postings = index.postings.withColumn("component", F.col("doc_id"))
        components = update_components(
            find_hub_candidates(
                initial_postings,
                scratch.materialize(find_cross_component_lists(initial_postings)),
                self._threshold,
            )
        )
        for limit in _CANDIDATE_LIMITS:
            joined_df = index.postings.join(
                components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
            )
            postings = scratch.materialize(
                joined_df.withColumn("component", F.coalesce("component", "doc_id"))
            )
            candidates = scratch.materialize(
                find_candidate_partners(
                    postings, index.bitmaps, self._threshold, scratch, limit
                )
            )
            has_more = candidates.agg(F.bool_or("has_more")).first()[0]
            if has_more is not None:
                components = update_components(to_candidate_pairs(candidates))
            if not has_more:
                break
        return components
