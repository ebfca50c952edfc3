"""Helpers for building small test corpora. All texts are synthetic, and many rows are deliberate edge cases."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratecast.sources.tables import get_table_path
from tests.support import create_dataframe

LETTERS = "abcdefghijklmnopqrstuvwxyzé"
DOCS_SCHEMA = "doc_id bigint, text string"
# Disable AQE partition coalescing so that groups and runs span multiple tasks.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "text_tag",
    "own_tag",
    "salt",
    "count",
    "label",
    "node",
    "cut",
    "word",
    "origin",
    "weight",
    "a.b`c",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words whose sequences are not repeated by other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, blank and very long texts, extreme and null IDs, a duplicate row, and an ID with two texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "\0 😀 \xa0 字 İ"),
        (-5, random_text(-500, 200_000)),
        (-6, "x" * 300_000),
        (-(2**63), random_text(-501, 30)),
        (2**63 - 1, random_text(-502, 30)),
        (None, random_text(-503, 30)),
        (None, None),
        *[(-7, random_text(-504, 30))] * 2,
        (-8, random_text(-505, 30)),
        (-8, random_text(-506, 30)),
    ]


def documents(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows``, distributed over four partitions."""
    return create_dataframe(spark, schema, rows).repartition(4)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(result_df: DataFrame) -> list[tuple]:
    """Assert that the ``CONFLICTING_COLUMNS`` are unchanged and return each row's remaining values."""
    rows = [row.asDict() for row in result_df.collect()]
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return [tuple(row.values()) for row in rows]


def read_table_rows(folder: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(
                get_table_path(str(folder), table_name), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
