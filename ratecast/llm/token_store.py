"""ORC storage for token ids, sorted by ascending ``doc_id``.

A store is a directory with two tables. ``tokens`` has one row per document and one file (shard) per
``doc_id`` range. ORC run-length encodes the integers and writes a row index and Bloom filters on
``doc_id`` for each stripe, so stripes can be read in parallel and a ``doc_id`` filter skips most of them.
``shards`` is written last and records each shard's start offset in the global token stream.

All rows are written, including duplicates. A null or empty text is encoded as just the EOS token. Rows
with a null ``doc_id`` sort first, and rows with the same ``doc_id`` are ordered by a hash of their text.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ratecast.llm.batches import split_text_batches
from ratecast.llm.documents import DOCUMENT_KEY, select_keyed_texts
from ratecast.llm.tokenizing import Encoder
from ratecast.operators.lookups import lookup
from ratecast.operators.running_totals import exclusive_running_total
from ratecast.session import session_settings

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"
# Keep Arrow batches small to leave worker memory for the encoder.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings: stripe size, row index stride, Bloom filter false positive rate and compression."""

    stripe_bytes: int = 16 * 2**20
    index_stride: int = 1000
    false_hit_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the layout as Spark ORC writer options."""
        return {
            "compression": self.compression,
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.index_stride),
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_hit_rate),
        }


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append the EOS token ``end_id`` and write a new store. Fail if the store already exists.

    ``tokenizer_path`` is read on the driver and broadcast, so executors don't need a local copy.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    sorted_docs = (
        select_keyed_texts(docs)
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    encoded = sorted_docs.mapInArrow(
        partial(_encode_shard, tokenizer_broadcast, end_id), TOKENS_SCHEMA
    )
    try:
        with session_settings(spark, _SMALL_BATCH_CONF):
            encoded.write.options(**layout.options()).orc(f"{store_dir}/tokens")
    finally:
        tokenizer_broadcast.destroy()

    aggregations = [F.min("doc_id"), F.max("doc_id"), count("*"), F.sum("n_tokens")]
    shards = (
        spark.read.schema(TOKENS_SCHEMA)
        .orc(f"{store_dir}/tokens")
        .groupBy("shard")
        .agg(*aggregations)
    )
    shards = shards.toDF("shard", "first_doc_id", "last_doc_id", "documents", "tokens")
    shards.withColumn(
        "shard_start", exclusive_running_total(col("tokens"), [], ["shard"])
    ).write.orc(f"{store_dir}/shards")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset) and token ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    shard_starts = (
        spark.read.schema(SHARDS_SCHEMA)
        .orc(f"{store_dir}/shards")
        .select("shard", "shard_start")
    )
    documents = lookup(
        spark.read.schema(TOKENS_SCHEMA).orc(f"{store_dir}/tokens"),
        shard_starts,
        ["shard"],
    )
    return documents.selectExpr("doc_id", "shard_start + shard_offset AS start", "ids")


def compute_token_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with their count ``n_tokens`` and ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy().astype("<i4", copy=False),
                batch["ids"].offsets.to_numpy(),
            )
            checksums = pa.array(
                [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(offsets.tolist())
                ],
                pa.int64(),
            )
            counts = pa.array(np.diff(offsets), pa.int64())
            yield batch.drop_columns("ids").append_column(
                "n_tokens", counts
            ).append_column("ids_crc32", checksums)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return tokens_df.select("doc_id", "start", "ids").mapInArrow(add_checksums, schema)


def _encode_shard(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in split_text_batches(batches):
        # Workers keep broadcast values between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["definition"])
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        tokens_written += len(ids)
