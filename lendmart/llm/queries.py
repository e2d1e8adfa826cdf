"""Entry points that run each operator with its production settings on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendmart.llm.embeddings import EmbeddingDeduplicator
from lendmart.llm.jaccard import JaccardJoin
from lendmart.llm.katz import fit_katz
from lendmart.llm.mixing import SourceMix, assign_cyclic_weights
from lendmart.llm.pieces import encode_pieces
from lendmart.llm.quality import fit_quality_model, is_selected
from lendmart.llm.token_counts import with_token_counts
from lendmart.llm.token_store import TokenStore
from lendmart.llm.tokenizing import tokenizer_path
from lendmart.sources.workspace import Scratch

JUNK, TOXIC, CLEAN = range(3)
CONTEXT_TOKENS = 2048

# DuckDB reference query for similar_documents. Compares every pair of documents that share a shingle.
SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), held AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
            AS shingle
        FROM split WHERE len(words) > 0
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN held USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM held x JOIN held y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b, 2 * shared.n = x.n + y.n AS is_copy
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_copy), doc_id) AS class_id
FROM sizes
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a ``grade``: junk, toxic or clean, or null if undetermined."""
    is_readable = F.col("quality") == 1
    is_toxic = F.col("toxic") == 1
    grade = (
        F.when(~is_readable, JUNK)
        .when(is_readable & is_toxic, TOXIC)
        .when(is_readable & ~is_toxic, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with a budget of 1.5x the corpus, cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return SourceMix(assign_cyclic_weights(docs, [5, 2, 1]), budget=1.5, max_epochs=2)


def build_piece_records(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's id, source, piece count, SentencePiece ids and round-trip check result."""
    encoded = encode_pieces(
        docs, tokenizer_path("piece_bpe_32k.model", tokenizer_dir), verify=True
    )
    return encoded.select("doc_id", "source", "n_pieces", "piece_ids", "round_trip")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir)
    graded = fit_quality_model(
        docs, labels_to_ratings(read_table(spark, data_dir, "labels"))
    ).grade(docs, CLEAN)
    is_kept = is_selected(F.col("tail_probability")).alias("kept")
    return graded.select("doc_id", "expected_grade", "tail_probability", is_kept)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.85 on four-word shingles)."""
    return JaccardJoin(width=4, threshold=0.85).components(read_table(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fit a Katz backoff model on an 80% training split, save it to ``target`` and score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_katz(docs.filter(~is_held_out), target or Scratch(spark).new_path())
    train_tokens = F.lit(model.train_tokens).cast("bigint")
    scores = model.score(docs).withColumns(
        {"held_out": is_held_out, "train_tokens": train_tokens}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store at ``target`` and read back their offsets, token counts and checksums."""
    store = TokenStore(spark, target or Scratch(spark).new_path())
    store.write(
        read_table(spark, data_dir),
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        end_id=0,
    )
    return store.read(["doc_id", "start", "n_tokens", "ids_crc32"])


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check whether they decode to the original text."""
    return build_piece_records(read_table(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir)
    mix = build_training_mix(docs).assign(docs.select("doc_id", "source", "text"))
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context length."""
    counts = with_token_counts(
        read_table(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label (cosine similarity >= 0.98) and keep one per cluster."""
    return EmbeddingDeduplicator(threshold=0.98).components(
        read_table(spark, data_dir, "embeddings")
    )
