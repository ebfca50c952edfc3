"""Build a mixed, tokenized training corpus from raw documents.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
but the last preserve the input columns. See each stage's operator in ``ratecast.llm`` for how it handles
nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ratecast.llm.decontamination import drop_contaminated
from ratecast.llm.documents import packed, unpack_rows
from ratecast.llm.mixing import mix_sources
from ratecast.llm.near_dedup import drop_near_duplicates
from ratecast.llm.quality import drop_low_quality, train_classifier
from ratecast.llm.queries import read_corpus_table, store_tokens, read_training_labels
from ratecast.session import create_session
from ratecast.sources.workspace import staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(
        docs, train_classifier(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their original id."""
    return unpack_rows(
        mix_sources(
            packed(docs, **{name: col(name) for name in ("doc_id", "text", "source")})
        )
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token store and return each row's start offset, length and checksum as read back from it."""
    return store_tokens(docs, out_dir)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing intermediate results as Parquet.

    The token store is written to ``out_dir``, which defaults to a new directory in the shared workspace.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *transform_stages, (_, output_stage) = STAGES
    with staging(spark, "corpus") as materialize:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return output_stage(spark, docs, sf_dir, out_dir)


def main() -> None:
    """Run the pipeline from the command line and show the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--data-path",
        required=True,
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--out-dir", required=True, help="a new folder for the token store"
    )
    args = parser.parse_args()
    token_index_df = run(create_session(), args.data_path, args.out_dir)
    token_index_df.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
