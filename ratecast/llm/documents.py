"""Column expressions and DataFrame helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

# Word separators, formatted for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# The join key for results includes the text hash, so rows with colliding ids don't get each other's results.
DOCUMENT_KEY = ("doc_id", "text_tag")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_tag() -> Column:
    """Return the text hash used in ``DOCUMENT_KEY``."""
    return xxhash64(text_or_empty())


def word_count() -> Column:
    """Count the whitespace-separated words in a document."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return docs.select(
        col("doc_id").cast("long"),
        text_tag().alias("text_tag"),
        text_or_empty().alias("text"),
    )


def packed(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so ``temp_columns`` can be added without name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct built by ``packed``, adding or replacing ``result_columns`` by name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the ``packed`` documents to ``results`` on ``DOCUMENT_KEY``."""
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        col("own_tag") == col("text_tag")
    )
    return (
        packed(docs, own_tag=text_tag())
        .join(results, join_condition, "left")
        .drop("own_tag", *DOCUMENT_KEY)
    )
