"""Build training data from raw documents: quality filtering, near-deduplication, source mixing and tokenization.

Each stage is materialized as Parquet in the shared directory before the next one reads it, so losing an executor does
not recompute completed stages. Each stage consumes the full output of the previous one. Null and empty texts, duplicate
rows and extra columns are handled as documented by the stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lendmart.llm.jaccard import JaccardJoin
from lendmart.llm.quality import fit_quality_model
from lendmart.llm.queries import (
    CLEAN,
    labels_to_ratings,
    build_piece_records,
    read_table,
    build_training_mix,
)
from lendmart.sources.workspace import Scratch, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and keep documents more likely to be clean than junk or toxic."""
    ratings = labels_to_ratings(read_table(spark, sf_dir, "labels"))
    return fit_quality_model(read_table(spark, sf_dir), ratings).select(docs, CLEAN)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles (threshold 0.8) and keep the lowest id in each."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampled copies keep the original id."""
    return build_training_mix(docs).sample(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row of the training mix as SentencePiece ids and check that they decode to the original text."""
    return build_piece_records(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory. Only the final stage's output is retained in storage."""
    docs = read_table(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir))
