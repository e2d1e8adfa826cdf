"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from lendmart.llm.queries import read_table
from lendmart.operators.reshape import create_literal_df
from lendmart.sources.workspace import materialize
from tests.llm.samples import generate_text

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_data_folder(spark, data_dir, docs, labels):
    create_literal_df(spark, docs, DOCS_SCHEMA).withColumn(
        "size", F.lit("own")
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def count_doc_ids(docs_df):
    return Counter(row.doc_id for row in docs_df.select("doc_id").collect())


def test_each_stage_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    # Synthetic data: every tenth text is uppercase junk, and the next contains "zork", a placeholder for a toxic word.
    transforms = {
        0: lambda text: text.upper().replace(" ", "!! "),
        1: lambda text: f"zork {text}",
    }
    texts = [
        (n, transforms.get(n % 10, str)(generate_text(n, 100))) for n in range(200)
    ]
    duplicates = [(300, generate_text(2, 100)), (301, generate_text(3, 103))]
    edge_cases = [
        (302, generate_text(302, 50_000)),
        texts[4],
        (None, generate_text(303, 100)),
        (304, None),
        (305, ""),
    ]
    rows = [
        (n, text, None, ("a", "b", None)[len(text or "") % 3], None)
        for n, text in texts + duplicates + edge_cases
    ]
    labels = [
        *((n, int(n % 10 != 0), int(n % 10 == 1)) for n in range(150)),
        (160, None, None),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows, labels)

    results = [read_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    docs_df, clean_df, deduped_df, mixed_df, encoded_df = results

    assert docs_df.dtypes == clean_df.dtypes == deduped_df.dtypes == mixed_df.dtypes
    assert count_doc_ids(clean_df) == Counter(
        [*(n for n in range(200) if n % 10 > 1), 300, 301, 302, 4, None]
    )
    assert count_doc_ids(deduped_df) == count_doc_ids(clean_df) - Counter([300, 301])
    assert (
        count_doc_ids(deduped_df)
        != count_doc_ids(mixed_df)
        <= count_doc_ids(deduped_df) + count_doc_ids(deduped_df)
    )
    assert count_doc_ids(
        encoded_df.filter("round_trip AND n_pieces = size(piece_ids)")
    ) == count_doc_ids(mixed_df)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
