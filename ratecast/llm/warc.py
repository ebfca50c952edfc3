"""Write pages as WARC files, and read WARC files record by record, tolerating corruption."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha2,
    substring_index,
)

from ratecast.sources.folders import resolve_hadoop_path

VERSION_PREFIX = "WARC/1."
LINE_END = "\r\n"
RECORD_SEPARATOR = f"\n{VERSION_PREFIX}"
RECORDS_PER_FILE = 50_000
# Hadoop's default local file system refuses to read a file that no longer matches its checksum file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new folder as WARC 1.1 resource records, without a shuffle.

    Null HTML becomes an empty block, and a null URL becomes ``about:blank``. Line breaks in a URL are
    percent-encoded. Record ids are derived from the page, so duplicate rows produce identical records.
    """
    block = coalesce("html", lit(""))
    target_uri = expr(
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    hashed_df = pages.select(
        "page_id",
        target_uri.alias("address"),
        block.alias("block"),
        sha2(block, 256).alias("sha"),
    )
    record_hash = md5(concat_ws(" ", "page_id", "address", "sha"))
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": col("address"),
        "WARC-Block-Digest": concat(lit("sha256:"), "sha"),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("block").cast("string"),
    }
    header = [concat(lit(f"{field}: "), value) for field, value in fields.items()]
    records_df = hashed_df.select(
        concat_ws(LINE_END, lit(f"{VERSION_PREFIX}1"), *header, lit(""), "block")
    )
    records_df.write.options(
        lineSep=2 * LINE_END, maxRecordsPerFile=records_per_file
    ).text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``record`` under a folder as bytes, with its file's relative path as ``archive``.

    Files are split at every line that starts with the version marker rather than by declared lengths,
    so they can be read in parallel splits and a corrupt record doesn't affect the next one. A block
    containing such a line is returned as multiple rows. Within a file, ``split`` and ``ordinal`` define
    the order, and joining the records with ``RECORD_SEPARATOR`` reproduces the file.

    ``*.gz`` files are decompressed; a truncated or corrupt one yields the records before the error.
    A read error in any other file fails the task, so Spark retries it instead of reporting false corruption.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    root_pattern = f"^[^:/]+:(//[^/]*)?(/[^/]+){{0,{file_system.makeQualified(hadoop_path).depth()}}}/"
    archive = expr(
        f"url_decode(replace(regexp_replace(_metadata.file_path, '{root_pattern}', ''), '+', '%2B'))"
    )

    def read_records(compressed: bool) -> DataFrame:
        reader = spark.read.options(
            **_NO_CHECKSUM_OPTIONS, ignoreCorruptFiles=compressed
        )
        raw_df = reader.text(folder, lineSep=RECORD_SEPARATOR, recursiveFileLookup=True)
        return raw_df.filter(
            col("_metadata.file_name").endswith(".gz") == compressed
        ).select(
            archive.alias("archive"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("ordinal"),
            col("value").cast("binary").alias("record"),
        )

    return read_records(compressed=False).union(read_records(compressed=True))


def get_header_field(record: Column, name: str) -> Column:
    """Return the value of a record's header field, or null if it is missing."""
    header = substring_index(record.cast("string"), 2 * LINE_END, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )
