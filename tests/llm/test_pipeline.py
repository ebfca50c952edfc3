"""Tests for the corpus pipeline on synthetic data with junk, duplicates and benchmark contamination."""

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from ratecast.sources.tables import get_table_path
from tests.llm.support import edge_case_rows, random_text, with_conflicting_columns
from tests.support import create_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}
BENCHMARK_ITEM = random_text(-1000, 30)
GOOD_DOCS = [(n, random_text(n, 60), "large" if n % 5 else "small") for n in range(200)]
JUNK_DOCS = [
    (n, random_text(n, 60).upper().replace(" ", "!! "), "large")
    for n in range(1000, 1060)
]
DUPLICATE_DOCS = [
    (2000, GOOD_DOCS[0][1], None),
    (2001, f"{GOOD_DOCS[1][1]} more", "small"),
]
CONTAMINATED_DOCS = [(3000, f"{random_text(3000, 60)} {BENCHMARK_ITEM}", "large")]
EDGE_CASE_DOCS = [(*row, None) for row in edge_case_rows() if row[0] != -5]


def write_corpus(data_dir, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    labels = [(row[0], 1) for row in GOOD_DOCS[::2]] + [
        (row[0], 0) for row in JUNK_DOCS[::2]
    ]
    rows = GOOD_DOCS + JUNK_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(get_table_path(data_dir, "documents"))
    ).withColumn("epoch", lit("own"))
    columns, stage_counts = docs_df.columns, []
    *filter_stages, (_, write_tokens) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == columns
        stage_counts.append(
            Counter(
                row.doc_id
                for row in docs_df.filter(
                    "doc_id BETWEEN 0 AND 9999 AND epoch = 'own'"
                ).collect()
            )
        )

    expected_by_stage = [
        GOOD_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        GOOD_DOCS + CONTAMINATED_DOCS,
        GOOD_DOCS,
    ]
    assert stage_counts[:3] == [
        Counter(row[0] for row in expected_rows) for expected_rows in expected_by_stage
    ]
    assert {stage_counts[3][n] for n, _, source in GOOD_DOCS if source == "large"} == {
        0,
        1,
    }
    assert {stage_counts[3][n] for n, _, source in GOOD_DOCS if source == "small"} == {
        1,
        2,
    }

    token_rows = sorted(
        write_tokens(spark, docs_df, data_dir).collect(), key=lambda row: row.start
    )
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in docs_df.collect()
    )
    assert [row.start for row in token_rows] == list(
        accumulate((row.n_tokens for row in token_rows[:-1]), initial=0)
    )


def test_empty_corpus_produces_empty_token_store(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
