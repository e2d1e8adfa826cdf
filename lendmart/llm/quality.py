"""Score document quality with ordinal regression on hashed text features, and filter by a minimum grade.

The model is fitted on a bounded sample of the rated documents. Scoring is a map over full texts with a broadcast
vector of ``BUCKETS`` weights, so the corpus is never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.columns import quote
from lendmart.llm.arrays import (
    to_list_array,
    from_list_array,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
)
from lendmart.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from lendmart.llm.spans import split_on_whitespace, encode_utf8_with_separators
from lendmart.llm.tasks import (
    compute_arrow_columns,
    select_texts_with_ids,
    map_batches,
    iter_text_slices,
)

BUCKET_BITS = 22
BUCKETS = 2**BUCKET_BITS
MAX_EXAMPLES = 10_000

_STEM_BYTES = 4
# A word shape that makes up an entire text is weighted like this many informative words.
_WORDS_PER_FREQUENCY_UNIT = 3
# A feature's prior widens once its texts' grades are this many standard errors from chance, saturating at twice that.
_MIN_EVIDENCE = 2.5
_PRIOR_STD = 8.0
_MIN_PRIOR_STD = 1.0


def _build_translation_table(default: str | None, **replacements: str) -> np.ndarray:
    table = (
        np.arange(256, dtype=np.uint8)
        if default is None
        else np.full(256, ord(default), dtype=np.uint8)
    )
    for char_class, replacement in replacements.items():
        table[list(getattr(string, char_class).encode())] = list(replacement.encode())
    return table


_WORD_NORMALIZATION_TABLE = _build_translation_table(
    None, punctuation=" ", ascii_uppercase=string.ascii_lowercase
)
_WORD_SHAPE_TABLE = _build_translation_table(
    "a", punctuation=string.punctuation, ascii_uppercase="A", digits="0", whitespace=" "
)


def _count_buckets(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and count for each distinct (text, bucket) pair."""
    pairs = np.sort(
        offsets_to_segment_ids(offsets) << BUCKET_BITS | hashes & (BUCKETS - 1)
    )
    runs = run_offsets(pairs)
    return (
        pairs[runs[:-1]] >> BUCKET_BITS,
        pairs[runs[:-1]] & (BUCKETS - 1),
        np.diff(runs),
    )


def extract_hashed_features(texts: pa.Array) -> SparseRows:
    """Extract text features into a single hashed feature space. A text without words has no features.

    Words and word prefixes are binary features, so an insult has the same weight regardless of text length.
    Word shapes, such as ``Aa,`` or ``A!``, and consecutive repeated words are weighted by relative frequency.
    """
    data, text_offsets = encode_utf8_with_separators(texts)
    words = split_on_whitespace(_WORD_NORMALIZATION_TABLE.take(data), text_offsets)
    hashes = words.hashes()
    stem_hashes = splitmix64(
        splitmix64(
            words._replace(
                ends=np.minimum(words.ends, words.starts + _STEM_BYTES)
            ).hashes()
        )
    )
    word_rows, word_buckets, _ = _count_buckets(
        np.stack([hashes, stem_hashes], axis=1).ravel(), 2 * words.offsets
    )

    char_classes = _WORD_SHAPE_TABLE.take(data)
    is_run_start = np.diff(char_classes, prepend=0) != 0
    is_run_start[text_offsets[-1] :] = True
    run_starts = np.flatnonzero(is_run_start)
    shapes = split_on_whitespace(
        char_classes[run_starts], np.searchsorted(run_starts, text_offsets)
    )
    shape_rows, shape_buckets, shape_counts = _count_buckets(
        splitmix64(shapes.hashes()), shapes.offsets
    )

    text_ids = offsets_to_segment_ids(words.offsets)
    repeat_counts = np.bincount(
        text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])],
        minlength=len(texts),
    )
    repeat_rows = np.flatnonzero(repeat_counts)

    shape_frequencies = np.sqrt(shape_counts / np.diff(shapes.offsets)[shape_rows])
    frequencies = np.concatenate(
        [
            shape_frequencies,
            repeat_counts[repeat_rows] / np.diff(words.offsets)[repeat_rows],
        ]
    )
    return SparseRows(
        len(texts),
        np.concatenate([word_rows, shape_rows, repeat_rows]),
        np.concatenate([word_buckets, shape_buckets, np.zeros_like(repeat_rows)]),
        np.concatenate(
            [np.ones(len(word_rows)), _WORDS_PER_FREQUENCY_UNIT * frequencies]
        ),
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with the observed ``grades`` (ascending), the ``thresholds`` between them, and bucket weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def _predictions(
        self, docs: DataFrame, min_grade: float, text_column: str
    ) -> dict[str, Column]:
        grades, thresholds = self.grades, self.thresholds
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def predict(texts: pa.Array) -> list[pa.Array]:
            if not len(grades):
                return [pa.nulls(len(texts), pa.float64())] * 2
            features = extract_hashed_features(texts)
            tail_probs = tail_probabilities(
                features.times(broadcast_weights.value), thresholds
            )
            tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0, 1:] = 0
            return [
                pa.array(-np.diff(tail_probs) @ grades),
                pa.array(tail_probs[:, np.searchsorted(grades, min_grade)].copy()),
            ]

        fields = {"expected_grade": "double", "tail_probability": "double"}
        return compute_arrow_columns(
            docs, F.col(quote(text_column)).cast("string"), predict, fields
        )

    def grade(
        self, docs: DataFrame, min_grade: float, text_column: str = "text"
    ) -> DataFrame:
        """Add ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher, to every row.

        Null, empty or blank texts get the lowest grade with probability 1. A model fitted without ratings gives nulls.
        Long texts are not truncated, duplicate rows get identical scores, and empty input gives empty output. Existing
        columns are preserved unless an output column has the same name.
        """
        return docs.withColumns(self._predictions(docs, min_grade, text_column))

    def select(
        self,
        docs: DataFrame,
        min_grade: float,
        min_probability: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter to the rows that satisfy ``is_selected``, leaving their columns unchanged."""
        tail_probability = self._predictions(docs, min_grade, text_column)[
            "tail_probability"
        ]
        return docs.filter(is_selected(tail_probability, min_probability))


def is_selected(tail_probability: Column, min_probability: float = 0.5) -> Column:
    """Check whether the probability meets the threshold. Nulls, from a model fitted without ratings, always pass."""
    return F.coalesce(tail_probability >= min_probability, F.lit(True))


def _estimate_prior_stds(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Estimate each weight's prior std from the significance and strength of its feature's association with the grade.

    Most words carry no quality signal. Setting their prior std to zero keeps noise from accumulating in long texts.
    """
    class_priors = np.bincount(labels) / len(labels)
    cell_indices = (
        features.columns * len(class_priors) + labels.astype(np.int32)[features.rows]
    )
    observed = np.bincount(
        cell_indices,
        features.values**2,
        (features.columns.max(initial=-1) + 1) * len(class_priors),
    )
    observed = observed.reshape(-1, len(class_priors))
    totals = observed.sum(axis=1)
    deviance = np.abs(
        2
        * (
            observed
            * np.log(np.maximum(observed, 1e-9) / np.outer(totals, class_priors))
        ).sum(axis=1)
    )
    prior_stds = (
        _PRIOR_STD
        * np.clip(np.sqrt(deviance) / _MIN_EVIDENCE - 1, 0, 1)
        * np.minimum(deviance / totals, 1)
    )
    return np.where(prior_stds >= _MIN_PRIOR_STD, prior_stds, 0)


def _drop_empty_columns(features: SparseRows) -> tuple[SparseRows, np.ndarray]:
    """Return the matrix without its empty columns, and the original indices of the remaining columns."""
    is_used = np.zeros(BUCKETS, dtype=bool)
    is_used[features.columns] = True
    return features._replace(
        columns=np.cumsum(is_used, dtype=np.int32)[features.columns] - 1
    ), np.flatnonzero(is_used)


def fit_features(features: SparseRows, ratings: np.ndarray) -> QualityModel:
    """Fit a model to the output of ``extract_hashed_features`` and the corresponding ratings."""
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    features, buckets = _drop_empty_columns(features)
    prior_stds = _estimate_prior_stds(features, labels)
    rows, columns, values = (
        array[(prior_stds > 0)[features.columns]] for array in features[1:]
    )
    scaled_features, selected_columns = _drop_empty_columns(
        SparseRows(features.height, rows, columns, values * prior_stds[columns])
    )
    coefficients, thresholds = fit_cumulative_link(
        scaled_features, labels, len(selected_columns)
    )
    weights[buckets[selected_columns]] = coefficients * prior_stds[selected_columns]
    return QualityModel(grades, thresholds, weights)


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a quality model to ``ratings``, which must have the id column and a numeric ``grade`` (higher is better).

    At most ``max_examples`` rated texts are sampled by a hash of their id, so reruns produce the same model.
    Ratings with a null grade, a null id or no matching document are ignored. Distinct grades or texts for the same id
    are separate examples, and exact duplicates are dropped.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_slices(batches):
            features = extract_hashed_features(texts)
            order = np.argsort(features.rows, kind="stable")
            offsets = np.searchsorted(features.rows[order], np.arange(len(texts) + 1))
            buckets = features.columns[order].astype(np.int32)
            values = features.values[order].astype(np.float32)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "buckets": to_list_array(buckets, offsets),
                    "values": to_list_array(values, offsets),
                }
            )

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return (
            df.distinct().orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_examples)
        )

    texts = select_texts_with_ids(docs, id_column, text_column)
    labels = ratings.select(
        F.col(quote(id_column)).cast("bigint").alias("doc_id"),
        F.col("grade").cast("double"),
    )
    sampled_labels = sample_by_hash(
        labels.dropna().join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        docs.sparkSession.createDataFrame(
            sampled_labels.toArrow(), sampled_labels.schema
        )
    )
    schema = "doc_id bigint, buckets array<int>, values array<float>"
    doc_features = map_batches(
        texts.join(sampled_labels, "doc_id", "left_semi"), featurize, schema
    )
    examples = sample_by_hash(doc_features.join(sampled_labels, "doc_id")).toArrow()
    (buckets, offsets), (values, _) = (
        from_list_array(examples[name].combine_chunks())
        for name in ("buckets", "values")
    )
    features = SparseRows(
        len(examples),
        offsets_to_segment_ids(offsets).astype(np.int32),
        buckets.to_numpy(),
        values.to_numpy(),
    )
    return fit_features(features, examples["grade"].to_numpy())
